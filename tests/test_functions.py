import random
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from snaphist.functions import dates, html_text, json_text, numbers, periods, text
from snaphist.functions.columns import normalize_to_schema
from snaphist.registry import TAX_ID_PATTERN
from snaphist.session import create_small_df
from tests import plain


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, cases: dict, input_type: str = "string"):
        df = create_small_df(
            spark, [(value,) for value in cases], f"value {input_type}"
        )
        results = [result for (result,) in df.select(column_fn(col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_normalize_text(check):
    cases = {
        "\t ÑANDÚ   S.A.\n": "ñandú s.a.",
        "a  b　c\x85": "a b c",
        " A B ": "a b",
        "Ó": "ó",
        "   ": "",
        None: None,
    }
    check(text.normalize_text, cases)


def test_long_text_becomes_null_instead_of_truncated(check):
    check(
        lambda value: text.null_if_longer(value, 20),
        {"ñ" * 20: "ñ" * 20, "x" * 21: None, "": ""},
    )


def test_fold_text(check):
    check(
        text.fold_text,
        {'  Compañía "ÓX", S.R.L.': "compania ox s r l", "...": "", None: None},
    )


def test_coerce_number(check):
    integers = {
        "0012": 12,
        " 12 ": 12,
        "12.0": 12,
        "12.": 12,
        "+1e3": 1000,
        "-.5E1": -5,
        "1200e-2": 12,
    }
    extremes = {
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
        "0e999999999": 0,
    }
    zero_padded = {"0" * 50 + "7": 7, "7." + "0" * 50: 7, "0." + "0" * 49 + "7e50": 7}
    invalid = [
        "S/N",
        "12d",
        "12f",
        "12.5",
        "inf",
        "NaN",
        "1_0",
        "0x1F",
        "١٢",
        "",
        ".",
        "1e",
        "12\n",
        None,
    ]
    unrepresentable = [
        "9223372036854775808",
        "1." + "0" * 40 + "1",
        "0." + "9" * 40,
        "1e-999999999",
        "1e999999999",
    ]
    check(
        numbers.coerce_number,
        integers | extremes | zero_padded | dict.fromkeys(invalid + unrepresentable),
    )


def test_coerce_number_matches_decimal_reference_on_random_input(check):
    rng = random.Random(1)
    tokens = [
        "0",
        "0",
        "0" * 9,
        "1",
        "5",
        "9" * 9,
        "922337203",
        ".",
        "e",
        "e-",
        "-",
        " ",
    ]
    samples = {"".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(4000)}
    cases = {
        value: plain.parse_integer(value)
        for value in samples
        if not re.search(r"e-?\d{9}", value)
    }
    check(numbers.coerce_number, cases)


def test_valid_tax_id(check):
    valid = dict.fromkeys(["30123456789", "33123456789", "34123456789"], True)
    malformed = dict.fromkeys(
        ["20123456789", "3012345678", "30-12345678-9", " 30123456789"], False
    )
    with_suffix = ["301234567890", "30123456789x", "30123456789\n"]
    for strict in (False, True):
        cases = (
            valid | malformed | dict.fromkeys(with_suffix, not strict) | {None: None}
        )
        check(
            lambda value, strict=strict: numbers.is_valid_tax_id(
                value, TAX_ID_PATTERN, strict
            ),
            cases,
        )


def test_parse_date_prefix(check):
    valid = {"2020-02-29-00:00": date(2020, 2, 29), "1677-09-22": date(1677, 9, 22)}
    invalid = [
        "2020-02-30",
        "0201-05-05",
        "1677-09-21",
        "sin dato",
        "03/04/2020",
        "2020-2-3",
        " 2020-02-03",
    ]
    check(dates.parse_date_prefix, valid | dict.fromkeys(invalid))
    day_first = {"03/04/2020": date(2020, 4, 3), "03/04/0201": None}
    check(
        lambda value: dates.parse_date_prefix(value, ["dd/MM/yyyy"]), valid | day_first
    )


@pytest.mark.parametrize("allowed", [False, True])
def test_period_end_is_treated_as_future_date_unless_allowed(check, allowed):
    day_before = date(2020, 1, 30)
    month_end = date(2020, 1, 31)
    day_after = date(2020, 2, 1)
    cases = {
        day_before: day_before,
        month_end: month_end if allowed else None,
        day_after: None,
    }
    check(lambda day: dates.null_future_date(day, lit(202001), allowed), cases, "date")


def test_utc_date_ignores_session_time_zone(check):
    timestamps = [
        datetime(2020, 1, 31, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    check(dates.utc_date, {ts: ts.date() for ts in timestamps}, "timestamp")


def test_extracts_period_from_file_names(check):
    invalid_names = [
        "a-202113.csv",
        "a-202110.CSV",
        "a-202110.csv.tmp",
        "a-202110.csv\n",
        "a.csv",
    ]
    check(
        periods.period_from_name,
        {"a-202110.csv": 202110, "7202110.csv": 202110} | dict.fromkeys(invalid_names),
    )
    check(
        periods.period_from_member_name,
        {"2021/a-20211028.txt": 202110, "999999/202110": None, "2021/": None},
    )


def test_period_arithmetic_crosses_year_boundaries(check):
    check(
        lambda period: periods.shift_period(period, 1),
        {201912: 202001, None: None},
        "int",
    )
    check(lambda period: periods.shift_period(period, -1), {202001: 201912}, "int")
    check(periods.period_end, {202002: date(2020, 2, 29)}, "int")
    assert (periods.add_months(201912, 1), periods.add_months(202001, -13)) == (
        202001,
        201812,
    )
    assert periods.period_range(201911, 202001) == [201911, 201912, 202001]
    assert periods.period_bounds(202002) == (date(2020, 2, 1), date(2020, 2, 29))


def test_anchor_targets(check):
    cases = {
        """<a href="a"><A HREF='b'><a\n x = "1" href = c>""": ["a", "b", "c"],
        '<a title="1 > 0, href=no" data-href="no" href="a" href="no">': ["a"],
        '<!-- <a href="no"> --><script>"<a href=no>"</SCRIPT ><!--><a href=a>': ["a"],
        """<area href="no"><abbr href=no><img alt="<a href='no'>"><a name=x><a href>""": [],
        '1 < 2 <a href="it\'s"/><a href=a/>': ["it's", "a/"],
        '<a href="a"><!-- never closed <a href="no">': ["a"],
        '<a href="never closed>': [],
        "<p>" + "x " * 500_000 + "<a " + 'k="v" ' * 50_000 + "href=last>": ["last"],
        None: None,
    }
    check(html_text.anchor_targets, cases)


def test_decode_entities(check):
    cases = {
        "a?b=1&amp;c=2&amp;amp;": "a?b=1&c=2&amp;",
        "&#45;&#x2D;&#0045&period;&ntilde;&#x1F3ED;": "---.ñ\U0001f3ed",
        "?a=1&copy=2&nothing;&;&#;&": "?a=1&copy=2&nothing;&;&#;&",
        "&#0;&#xD800;&#x110000;&#99999999999;": "\N{REPLACEMENT CHARACTER}" * 4,
    }
    check(html_text.decode_entities, cases)


def test_parse_object_requires_single_complete_json_object(check):
    invalid = [
        "",
        "null",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}, {}',
        "{'a': 1}",
        '{"a": tru, "b": {}}',
    ]
    valid = {
        ' {"a": 1}\n': 1,
        '{"a": 1, "a": 2}': 2,
        '{"b": NaN, "a": 3}': 3,
        '{"a": "4"}': -1,
        "{}": -1,
    }

    def get_field_or_default(body):
        parsed = json_text.parse_object(body, "struct<a: variant>")
        return when(
            parsed.isNotNull(), coalesce(json_text.json_integer(parsed.a), lit(-1))
        )

    check(get_field_or_default, valid | dict.fromkeys(invalid))


def test_normalize_to_schema_makes_sources_comparable(spark):
    df = create_small_df(
        spark,
        [(float("nan"), date(2020, 1, 2)), (12.0, None)],
        "number double, day date",
    )
    normalized_df = normalize_to_schema(
        df, StructType.fromDDL("day string, number bigint")
    )
    assert [tuple(row) for row in normalized_df.collect()] == [
        ("2020-01-02", None),
        (None, 12),
    ]
