"""Data skew tests: hot keys lose no rows and are processed across multiple tasks."""

import random
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql.functions import count, count_distinct, spark_partition_id

from snaphist.analytics import identity
from snaphist.models import next_change, unusual_changes
from snaphist.operators import successions, temporal
from snaphist.operators.partitioning import tiled_join
from snaphist.registry import REGISTRY
from snaphist.session import create_small_df
from snaphist.sources.inputs import HISTORY
from tests.companies import A, B, make_history_row, make_inputs
from tests.shops import SHOPS_SPEC, make_history_df, version
from tests.support import assert_same_rows


def test_tiled_join_spreads_skewed_key_across_tasks_without_duplicates(spark):
    left_df, right_df = (
        spark.range(300).selectExpr("id DIV 300 AS key", f"id AS {name}")
        for name in "ab"
    )
    pairs_df = tiled_join(left_df, right_df, ["key"], tile_rows=50).withColumn(
        "task", spark_partition_id()
    )
    counts_df = pairs_df.agg(
        count("*"), count_distinct("a", "b"), count_distinct("task")
    )
    assert_same_rows(counts_df, [(90_000, 90_000, 4)])


def test_finds_reverts_for_skewed_key_without_tiled_join(spark, monkeypatch):
    monkeypatch.setattr(successions, "tiled_join", None)
    intervals = [
        ("a", None, "2019-12-31"),
        ("b", "2020-01-01", "2020-01-31"),
        ("a", "2020-02-01", None),
    ]
    history_df = make_history_df(
        spark,
        *(
            version(301, f"{name}{n}", *bounds)
            for n in range(8_000)
            for name, *bounds in intervals
        ),
    )
    assert_same_rows(
        successions.find_reverted_changes(history_df, SHOPS_SPEC),
        [(301, date(2020, 1, 1), date(2020, 2, 1), 31, 1)],
    )


def test_finds_revert_with_most_columns_beyond_first_candidate(spark):
    outer_intervals = [(None, "2019-12-31"), ("2020-02-01", None)]
    versions = [
        version(301, name, *bounds, town=town)
        for name, town in [("a", 1), ("b", 2)]
        for bounds in outer_intervals
    ]
    history_df = make_history_df(
        spark, *versions, version(301, "a", "2020-01-01", "2020-01-31")
    )
    assert_same_rows(
        successions.find_reverted_changes(history_df, SHOPS_SPEC, tile_rows=1).select(
            "n_columns"
        ),
        [(2,)],
    )


def test_point_in_time_join_with_thousands_of_overlapping_versions(spark):
    rng = random.Random(17)
    base_date = date(1965, 1, 1)
    intervals = [
        (start, start + rng.choice([-1, 0, 3, 40, 9_000]))
        for start in rng.choices(range(4_000), k=4_000)
    ]
    versions = [
        version(301, str(n), *(str(base_date + timedelta(offset)) for offset in bounds))
        for n, bounds in enumerate(intervals)
    ]
    days = [base_date + timedelta(offset) for offset in range(-5, 13_100, 37)]
    events_df = create_small_df(
        spark, [(301, day) for day in [*days, None]], "shop long, day date"
    )
    expected = [(301, None, 0, None, None)]
    for day in days:
        matches = [
            (start, name)
            for _, name, _, _, start, end, _, _ in versions
            if start <= day <= end
        ]
        expected.append((301, day, len(matches), *max(matches, default=(None, None))))
    joined_df = temporal.point_in_time_join(
        events_df, make_history_df(spark, *versions), SHOPS_SPEC, "day", ["name"]
    )
    assert_same_rows(joined_df, expected)


def test_similar_names_returns_all_pairs_for_skewed_name(spark):
    names = {key: "alfa sa" if key % 3 else "alfa s.a" for key in range(60)}
    history_df = make_inputs(
        spark, company_history=[make_history_row(*item) for item in names.items()]
    ).read(HISTORY)
    expected = [(a, b, int(names[a] != names[b])) for a, b in combinations(names, 2)]
    assert_same_rows(
        identity.find_similar_company_names(history_df, tile_rows=7), expected
    )


def test_multi_aspect_change_is_flagged_despite_routine_rows_on_same_day(spark):
    versions = [make_history_row(key, end="2019-12-31") for key in [*range(300), A]]
    versions += [
        make_history_row(key, "alfa", "2020-01-01") for key in [*range(300), A]
    ]
    versions += [
        make_history_row(
            A,
            "zeta",
            "2020-01-01",
            cd_tipo_societario=2,
            nb_calle_dom_fiscal="elsewhere",
        )
    ]
    changes_df = unusual_changes.flag_unusual_changes(
        make_inputs(spark, company_history=versions).read(HISTORY), tile_rows=1
    )
    assert changes_df.count() == 301
    assert_same_rows(
        changes_df.filter("is_unusual").select("nu_cuit", "aspects"),
        [(A, "name+legal_form+tax_address")],
    )


def test_old_changes_contribute_to_next_change_score(spark):
    def make_change_row(key, period):
        return make_history_row(
            key,
            "x",
            f"{period // 100}-{period % 100:02d}-01",
            cd_periodo_proceso=period,
        )

    versions = [make_history_row(key) for key in [*range(40), A, B]] + [
        make_change_row(key, 202101) for key in range(20)
    ]
    versions += [
        make_change_row(key, period)
        for key in [*range(20), A]
        for period in (201001, 201005, 201101)
    ]
    history_df = make_inputs(spark, company_history=versions).read(HISTORY)
    scores = dict(
        next_change.predict_next_change(history_df, REGISTRY, 202103)
        .drop("changed")
        .collect()
    )
    assert scores[A] > 0.8 > 0.2 > scores[B]
