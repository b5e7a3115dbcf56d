"""Tests for SCD Type 2 merges, using hand-computed cases and randomized histories."""

import csv
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from snaphist.operators import successions, upkeep, versions
from snaphist.operators.cleaning import clean_snapshot
from snaphist.operators.encoding import conform_snapshot
from snaphist.operators.lookups import Lookups
from snaphist.registry import PROVINCES, REGISTRY
from snaphist.session import create_small_df
from snaphist.sources.inputs import LOOKUP_SCHEMA
from snaphist.spec import FIRST_START, OPEN_END
from tests import plain
from tests.shops import SHOPS_SPEC, make_history_df, make_snapshots_df, version
from tests.support import assert_same_rows, records

# Synthetic companies. Alfa has formatting-only changes and then drops out, Beta changes province and
# reverts, Ceta first appears in February, Delta skips a month, Eco's street number is null twice and then set,
# Faro only has unknown labels, Gala is incorporated on January 31, and Hilo has an individual's tax ID.
THREE_MONTHS_CSV = """\
period,cuit,razon_social,fecha_contrato_social,dom_fiscal_provincia,dom_fiscal_numero
202001,30000000001,Alfa SA,2010-05-01,Buenos Aires,100
202001,30000000002,Beta SA,2011-06-01,Córdoba,200
202001,34000000004,Delta SA,2013-08-01,Santa Fe,400
202001,30000000005,Eco SA,2014-09-01,Santa Fe,S/N
202001,30000000006,Faro SA,2015-10-01,Atlantis,600
202001,30000000007,Gala SA,2020-01-31,Santa Fe,700
202001,20000000008,Hilo SA,2016-11-01,Santa Fe,800
202002,30000000001,"  ALFA   SA ",2010-05-01,BUENOS AIRES,0100
202002,30000000002,Beta SA,2011-06-01,Santa Fe,200
202002,33000000003,Ceta SA,2020-02-10,Córdoba,300
202002,30000000005,Eco SA,2014-09-01,Santa Fe,
202002,30000000006,Faro SA,2015-10-01,Lemuria,600
202002,30000000007,Gala SA,2020-01-31,Santa Fe,700
202003,30000000002,Beta SA,2011-06-01,Córdoba,200
202003,33000000003,Ceta SA,2020-02-10,Córdoba,300
202003,34000000004,Delta SA,2013-08-01,Santa Fe,400
202003,30000000005,Eco SA,2014-09-01,Santa Fe,500
202003,30000000006,Faro SA,2015-10-01,,600
202003,30000000007,Gala SA,2020-01-31,Santa Fe,700
"""


def test_scd2_merge_of_three_monthly_registry_snapshots(spark):
    rows = [
        (
            row_id,
            int(row["period"]),
            *(row.get(name) or None for name in REGISTRY.raw_columns),
        )
        for row_id, row in enumerate(csv.DictReader(THREE_MONTHS_CSV.splitlines()))
    ]
    schema = ", ".join(
        [
            "row_id bigint, period int",
            *(f"{name} string" for name in REGISTRY.raw_columns),
        ]
    )
    entries = {PROVINCES: [(1, "buenos aires"), (2, "córdoba"), (3, "santa fe")]}
    lookups = Lookups(
        {
            name: create_small_df(spark, entries.get(name, []), LOOKUP_SCHEMA)
            for name in REGISTRY.lookups
        }
    )
    cleaned_df = clean_snapshot(create_small_df(spark, rows, schema), REGISTRY)
    snapshots_df = conform_snapshot(cleaned_df, REGISTRY, lookups, ["row_id"])
    empty_history_df = create_small_df(spark, [], REGISTRY.history_schema)

    merged_df = versions.scd2_merge(
        empty_history_df, snapshots_df, REGISTRY, col("period") - 202000
    )

    actual_df = merged_df.select(
        "nu_cuit",
        "cd_provincia_dom_fiscal",
        "nu_calle_dom_fiscal",
        *merged_df.columns[-4:],
    )
    expected = [
        (30000000001, 1, 100, FIRST_START, OPEN_END, 1, 202001),
        (30000000002, 2, 200, FIRST_START, date(2020, 1, 31), 1, 202001),
        (30000000002, 3, 200, date(2020, 2, 1), date(2020, 2, 29), 2, 202002),
        (30000000002, 2, 200, date(2020, 3, 1), OPEN_END, 3, 202003),
        (30000000005, 3, None, FIRST_START, date(2020, 2, 29), 1, 202001),
        (30000000005, 3, 500, date(2020, 3, 1), OPEN_END, 3, 202003),
        (30000000006, -1, 600, FIRST_START, OPEN_END, 1, 202001),
        (30000000007, 3, 700, FIRST_START, OPEN_END, 2, 202002),
        (33000000003, 2, 300, FIRST_START, OPEN_END, 2, 202002),
        (34000000004, 3, 400, FIRST_START, OPEN_END, 1, 202001),
    ]
    assert_same_rows(actual_df, expected)


@pytest.fixture(scope="module")
def damaged(spark):
    """Build a random history with duplicates, overlaps, gaps, inverted intervals and any number of open versions per key."""
    rng = random.Random(3)
    dates = [None, None, "2019-06-30", "2019-07-01", "2019-07-15", "2019-08-01"]
    rows = [
        version(
            shop,
            rng.choice("ab"),
            *rng.choices(dates, k=2),
            period=rng.choice([None, 201907, 201908]),
        )
        for shop in range(300)
        for _ in range(rng.randint(0, 5))
    ]
    return make_history_df(spark, *rows)


def test_multi_period_merge_matches_sequential_merges(spark, damaged):
    rng = random.Random(4)
    periods = [201912, 202001, 202003, 202004]
    snapshot_keys = [
        (period, shop)
        for period in periods
        for shop in range(350)
        if rng.random() < 0.7
    ]
    snapshots_df = make_snapshots_df(
        spark,
        *((*key, rng.choice(["a", "a", "b", "", None]), 1) for key in snapshot_keys),
    )
    expected = records(damaged)
    snapshot_rows = records(snapshots_df)
    for period in periods:
        period_rows = [
            {name: row[name] for name in SHOPS_SPEC.business}
            for row in snapshot_rows
            if row["period"] == period
        ]
        plain.merge_period(expected, period_rows, period, period, SHOPS_SPEC)

    changes_df = versions.diff_snapshot(
        snapshots_df, damaged, SHOPS_SPEC, col("period")
    )
    merged_df = versions.apply_changes(damaged, changes_df, SHOPS_SPEC)

    assert_same_rows(merged_df, expected)
    open_count_delta = sum(1 - change["n_closed"] for change in records(changes_df))
    assert (
        damaged.filter(versions.is_open(SHOPS_SPEC)).count() + open_count_delta
        == merged_df.filter(versions.is_open(SHOPS_SPEC)).count()
    )
    earlier_changes_df = changes_df.filter("load_period <= 202001")
    later_snapshots_df = snapshots_df.filter("period > 202001")
    assert_same_rows(
        earlier_changes_df.union(
            versions.diff_snapshot(
                later_snapshots_df,
                damaged,
                SHOPS_SPEC,
                col("period"),
                earlier_changes_df,
            )
        ),
        changes_df,
    )
    assert versions.diff_snapshot(
        snapshots_df.filter("period = 202004"), merged_df, SHOPS_SPEC, lit(0)
    ).isEmpty()


def test_repair_history_restores_integrity_and_is_idempotent(damaged):
    repaired_df = upkeep.repair_history(damaged, SHOPS_SPEC)
    assert not upkeep.check_history_integrity(damaged, SHOPS_SPEC).isEmpty()
    assert upkeep.check_history_integrity(repaired_df, SHOPS_SPEC).isEmpty()
    assert_same_rows(
        repaired_df.select("shop").distinct(), damaged.select("shop").distinct()
    )
    assert_same_rows(upkeep.repair_history(repaired_df, SHOPS_SPEC), repaired_df)


def test_change_feed_handles_many_same_day_versions_with_small_tiles(spark):
    old_versions = [version(1, f"name {n % 20}", end="2019-06-30") for n in range(30)]
    new_versions = [
        version(1, f"name {n}", "2019-07-01", town=1 + n % 2) for n in range(15, 25)
    ]
    name_changes = [
        ("name", f"name {old}", f"name {new}")
        for old in range(20)
        for new in range(15, 25)
        if old != new
    ]
    feed_df = successions.change_feed(
        make_history_df(spark, *old_versions, *new_versions), SHOPS_SPEC, tile_rows=4
    )
    assert_same_rows(
        feed_df.drop("shop", "changed_on"), [*name_changes, ("town_code", "1", "2")]
    )


def test_reverted_changes_report_max_column_count_across_matching_triples(spark):
    def make_surrounding_versions(shop, name, town):
        return version(shop, name, end="2019-06-30", town=town), version(
            shop, name, "2019-08-01", town=town
        )

    july = {"start": "2019-07-01", "end": "2019-07-31"}
    history_df = make_history_df(
        spark,
        *(
            *make_surrounding_versions(1, "a", 1),
            *make_surrounding_versions(1, "b", 2),
            version(1, "a", **july),
        ),
        *(
            *make_surrounding_versions(2, "a", 1),
            *make_surrounding_versions(2, "b", 2),
            version(2, "c", town=3, **july),
        ),
        *(
            *make_surrounding_versions(3, "a", 1),
            version(3, "a", seen="2019-07-01", **july),
        ),
    )
    reverts_df = successions.find_reverted_changes(history_df, SHOPS_SPEC)
    assert_same_rows(
        reverts_df.select("shop", "days_in_force", "n_columns"),
        [(1, 31, 2), (2, 31, 2)],
    )


def test_merge_rejects_stale_period_unless_noop(spark):
    history_df = make_history_df(spark, version(1, "a", "2019-12-01"))
    assert_same_rows(
        versions.scd2_merge(
            history_df,
            make_snapshots_df(spark, (201912, 1, "a", 1)),
            SHOPS_SPEC,
            lit(2),
        ),
        history_df,
    )
    with pytest.raises(ValueError, match="201911"):
        versions.scd2_merge(
            history_df,
            make_snapshots_df(spark, (201911, 1, "b", 1)),
            SHOPS_SPEC,
            lit(2),
        )


def test_rollback_reverts_merge(spark):
    original_df = make_history_df(
        spark,
        version(1, "a", end="2019-11-30"),
        version(1, "b", "2019-12-01"),
        version(2, "c"),
    )
    snapshots_df = make_snapshots_df(
        spark, (202001, 1, "x", 1), (202002, 2, "y", 1), (202002, 3, "z", 1)
    )
    merged_df = versions.scd2_merge(original_df, snapshots_df, SHOPS_SPEC, lit(2))
    assert_same_rows(
        upkeep.rollback_history(merged_df, SHOPS_SPEC, 201912), original_df
    )


def test_restate_period_changes_only_target_period_and_is_idempotent(spark):
    unchanged_versions = [
        version(2, "same"),
        version(3, "later", "2019-08-01"),
        version(1, "odd", "2019-07-20", "2019-07-10"),
    ]
    original_df = make_history_df(
        spark,
        version(1, "a"),
        version(1, "b", "2019-07-10", "2019-07-20"),
        *unchanged_versions,
    )
    late_snapshot_df = make_snapshots_df(
        spark, *((201907, shop, "same", 1) for shop in (1, 2, 3, 4))
    )
    expected = [
        version(1, "a", end="2019-06-30"),
        version(1, "same", "2019-07-01", "2019-07-31", load=9, period=201907),
        version(1, "a", "2019-08-01"),
        *unchanged_versions,
    ]
    restated_df = upkeep.restate_period(
        original_df, late_snapshot_df, SHOPS_SPEC, 201907, 9
    )
    assert_same_rows(restated_df, expected)
    assert_same_rows(
        upkeep.restate_period(restated_df, late_snapshot_df, SHOPS_SPEC, 201907, 10),
        expected,
    )


@pytest.mark.parametrize("inline_limit", [0, 100], ids=["joined", "inlined"])
def test_lookups_match_exactly_and_keep_every_row(spark, inline_limit):
    entries = [
        (7, "córdoba"),
        (2, "córdoba"),
        (3, None),
        (4, "North"),
        (5, "it's \"\\"),
    ]
    lookups = Lookups(
        {"towns": create_small_df(spark, entries, LOOKUP_SCHEMA)}, inline_limit
    )
    labels = ["córdoba", "cordoba", "north", "it's \"\\", "", None]
    towns_df = create_small_df(spark, [(label,) for label in labels], "town string")
    encoded_df = lookups.with_codes(towns_df, {"code": ("town", "towns")})
    expected = [
        (town, code, code and town)
        for town, code in zip(labels, [7, None, None, 5, None, None])
    ]
    assert_same_rows(
        lookups.with_labels(encoded_df, {"label": ("code", "towns")}), expected
    )
