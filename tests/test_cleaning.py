from snaphist.operators.cleaning import (
    clean_snapshot,
    drop_unused_columns,
    filter_valid,
    get_rejected_rows,
    require_fields,
)
from snaphist.registry import REGISTRY
from snaphist.session import create_small_df
from snaphist.spec import INITIAL
from tests.shops import SHOPS_SPEC
from tests.support import assert_same_rows

ROWS = [
    (1, 202001, "301", " ", None, "2020-01-31"),
    (2, 202001, "999", "malformed key", None, None),
    (3, 202001, "301x", "no number", None, None),
    (4, 202001, None, None, None, None),
]
SCHEMA = "row_id long, period int, id string, name string, town string, seen string"


def test_each_row_is_valid_or_rejected_with_all_reasons(spark):
    raw_df = create_small_df(spark, ROWS, SCHEMA)
    cleaned_df = clean_snapshot(raw_df, SHOPS_SPEC)
    assert_same_rows(filter_valid(cleaned_df), [(1, 202001, 301, True, "", None, None)])
    assert_same_rows(
        require_fields(cleaned_df, SHOPS_SPEC).select("row_id"), [(1,), (2,)]
    )
    assert_same_rows(
        get_rejected_rows(raw_df, SHOPS_SPEC).select(
            "row_id", "missing_id", "malformed_key", "missing_name"
        ),
        [(2, False, True, False), (3, True, False, False), (4, True, False, True)],
    )


def test_initial_rules_accept_malformed_keys_and_month_end_dates(spark):
    valid_df = filter_valid(
        clean_snapshot(create_small_df(spark, ROWS, SCHEMA), SHOPS_SPEC, INITIAL)
    )
    assert_same_rows(
        valid_df.selectExpr("id", "string(seen_on)"), [(301, "2020-01-31"), (999, None)]
    )


def test_drops_only_columns_not_stored_in_history(spark):
    raw_df = create_small_df(
        spark,
        [],
        ", ".join(f"{name} string" for name in ["origin", *REGISTRY.raw_columns]),
    )
    assert set(raw_df.columns) - set(drop_unused_columns(raw_df, REGISTRY).columns) == {
        "numero_inscripcion"
    }
