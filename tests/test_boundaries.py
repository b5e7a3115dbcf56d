"""Tests for boundary values that the sample tables may not cover."""

from collections import Counter
from datetime import date, timedelta

import pytest

from snaphist.analytics.population import count_companies_by_month
from snaphist.functions.periods import period_bounds, period_range
from snaphist.operators import quality, temporal, upkeep
from snaphist.queries.common import company_history
from snaphist.session import create_small_df
from snaphist.sources.inputs import SNAPSHOT_ROWS
from snaphist.spec import FIRST_START, Field, Kind, SnapshotSpec
from snaphist.streaming import monitoring
from snaphist.streaming.sinks import run_available_now
from tests.shops import (
    LANDED_AT,
    SHOPS_SPEC,
    make_history_df,
    make_shop_inputs,
    version,
)
from tests.support import append_rows, assert_same_rows, read_table


def test_null_rate_drift_equal_to_threshold_is_steady(spark):
    # In double precision, 0.2 - 0.15 is greater than 0.05.
    counts = {202001: (100, 15), 202003: (100, 20), 202004: (10**18, 15 * 10**16 - 1)}
    rows = [
        (period, "name", n_rows, n_null, n_null / n_rows)
        for period, (n_rows, n_null) in counts.items()
    ]
    profile_df = create_small_df(
        spark,
        rows,
        "period int, column_name string, n_rows long, n_null long, null_rate double",
    )
    drift_df = quality.null_rate_drift(profile_df).select(
        "period", "previous_period", "verdict"
    )
    assert_same_rows(drift_df, [(202003, 202001, "steady"), (202004, 202003, "fell")])


def test_late_row_exactly_at_session_gap_merges_adjacent_sessions(
    spark, tmp_path, output
):
    inputs = make_shop_inputs(spark, tmp_path)
    gap = timedelta(hours=12)
    batches = [
        [
            LANDED_AT,
            LANDED_AT + 2 * gap,
            LANDED_AT + 3 * gap + timedelta(microseconds=1),
        ],
        [LANDED_AT + gap],
    ]
    for timestamps, expected in zip(batches, ([1, 1, 1], [3, 1])):
        append_rows(
            inputs,
            SNAPSHOT_ROWS,
            [{"period": 202001, "landed_at": ts} for ts in timestamps],
        )
        run_available_now(
            monitoring.track_delivery_sessions(inputs.stream(SNAPSHOT_ROWS), output),
            most_partitions=2,
        )
        assert_same_rows(
            monitoring.sessions_table(spark, output).read().select("n_rows"),
            zip(expected),
        )


def test_validity_range_is_inclusive_at_both_ends(spark):
    history_df = make_history_df(
        spark,
        version(1, "a", end="2019-06-30"),
        version(1, "b", "2019-06-30", "2019-07-01"),
        version(1, "c", "2019-07-03"),
        version(2, "sound", end="2019-06-30"),
        version(2, "sound", "2019-07-01"),
    )
    days = [date(2019, 6, 29) + timedelta(days=n) for n in range(5)]
    events_df = create_small_df(
        spark,
        [*((1, day) for day in days), (1, None), (None, FIRST_START)],
        "shop long, day date",
    )
    joined_df = temporal.point_in_time_join(
        events_df, history_df, SHOPS_SPEC, "day", ["name"]
    ).select("day", "n_matches", "name")
    expected_by_day = zip(days, [1, 2, 1, 0, 1], ["a", "b", "b", None, "c"])
    assert_same_rows(
        joined_df, [*expected_by_day, (None, 0, None), (FIRST_START, 0, None)]
    )
    assert_same_rows(
        upkeep.check_history_integrity(history_df, SHOPS_SPEC).select(
            "shop", "n_overlaps", "gap_days"
        ),
        [(1, 1, 1)],
    )


def test_monthly_company_counts_span_multiple_bitsets(spark, data_dir):
    first_period, last_period = 201001, 202112
    versions = read_table(data_dir, "company_history")
    active = set()
    founded = set()
    for month_start, month_end in map(
        period_bounds, period_range(first_period, last_period)
    ):
        for row in versions:
            if (
                max(row["fh_inicio_registro"], row["fh_contrato_social"])
                <= month_end
                <= row["fh_fin_registro"]
            ):
                company = (
                    (
                        month_end,
                        row["cd_provincia_dom_fiscal"],
                        row["cd_tipo_societario"],
                    ),
                    row["nu_cuit"],
                )
                active.add(company)
                if row["fh_contrato_social"] >= month_start:
                    founded.add(company)
    n_active, n_founded = (
        Counter(group for group, _ in companies) for companies in (active, founded)
    )
    expected = [(*group, count, n_founded[group]) for group, count in n_active.items()]
    assert_same_rows(
        count_companies_by_month(
            company_history(spark, data_dir), first_period, last_period
        ),
        expected,
    )


def test_invalid_spec_raises_value_error():
    with pytest.raises(ValueError, match="lookup"):
        Field("town", "town_code", Kind.LABEL)
    with pytest.raises(ValueError, match="raw column"):
        SnapshotSpec(("id",), SHOPS_SPEC.fields)
    with pytest.raises(ValueError, match="required"):
        SnapshotSpec(("id",), (Field("id", "shop", Kind.NUMBER),))
