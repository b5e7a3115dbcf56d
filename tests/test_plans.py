"""Tests for the physical plan properties that determine whether the jobs scale."""

import random
import re
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

from snaphist.analytics import identity, moves
from snaphist.functions.periods import add_months
from snaphist.operators import versions
from snaphist.operators.audit import exact_median
from snaphist.operators.lookups import INLINE_LIMIT
from snaphist.operators.partitioning import (
    attach,
    repartition_if_needed,
    with_global_row_number,
)
from snaphist.plans.discovery import discover_parsed_rows
from snaphist.queries import deliveries, snapshots
from snaphist.session import create_small_df
from snaphist.sources.inputs import ABBREVIATIONS, HISTORY, SNAPSHOT_ROWS, Inputs
from snaphist.storage.scratch import materialize
from tests.companies import make_history_row, make_inputs
from tests.shops import SHOPS_SPEC, make_snapshot_row, make_shop_inputs, version
from tests.support import append_rows, assert_same_rows, get_executed_plan


@pytest.fixture
def as_if_large(spark):
    """Temporarily configure Spark to plan small tables as it would large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_skewed_join_key_is_split_between_aggregations(spark, as_if_large):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    max_df = df.groupBy("key").agg(F.max("value").alias("highest"))
    result_df = (
        attach(df, max_df, ["key"])
        .groupBy("key")
        .agg(count_if(expr("value < highest")))
    )
    assert "skew=true" in get_executed_plan(result_df)


@pytest.mark.parametrize(("n_periods", "n_shuffles"), [(1, 2), (6, 2), (30, 3)])
def test_diff_uses_partial_aggregation_and_limits_shuffles(
    spark, tmp_path, as_if_large, n_periods, n_shuffles
):
    inputs = make_shop_inputs(spark, tmp_path, version(301, "old"))
    rows = [
        make_snapshot_row(n, add_months(202001, n), "301", f"name {n}")
        for n in range(n_periods)
    ]
    append_rows(inputs, SNAPSHOT_ROWS, rows)
    incoming = discover_parsed_rows(inputs, 201912).snapshots(
        SHOPS_SPEC, inputs.lookups()
    )
    plan = get_executed_plan(
        versions.diff_snapshot(incoming, inputs.read(HISTORY), SHOPS_SPEC, lit(2))
    )
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles
    assert len(re.findall(r"Join\b", plan)) == 1
    assert "partial_max" in plan and "partial_min" in plan
    assert (
        "GreaterThan(period,201912)" in plan and "EqualTo(valid_to,2100-12-31)" in plan
    )


def make_street_change_versions(
    key: int | None, old_streets: list[str | None], new_streets: list[str | None]
) -> list[dict]:
    closed = [
        make_history_row(key, end="2019-12-31", nb_calle_dom_legal=street)
        for street in old_streets
    ]
    return closed + [
        make_history_row(key, start="2020-01-01", nb_calle_dom_legal=street)
        for street in new_streets
    ]


def test_address_change_is_materialized_as_one_row_and_not_reshuffled(
    spark, as_if_large, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(moves, "materialize", materialize_spy)
    rows = [
        row
        for key in range(50)
        for row in make_street_change_versions(
            key, [f"Av. {key}"] * 2, [f"calle {key}"]
        )
    ]
    rows += make_street_change_versions(50, ["unchanged"], ["unchanged"])
    inputs = make_inputs(
        spark, company_history=rows, address_abbreviations=[(1, "av", "avenida")]
    )
    changes_df = moves.detect_address_changes(
        inputs.read(HISTORY), inputs.read(ABBREVIATIONS)
    )
    expected = [(key, f"avenida {key}", f"calle {key}") for key in range(50)]
    assert_same_rows(changes_df.select("nu_cuit", "old_street", "new_street"), expected)
    assert sum(df.count() for df in materialized_dfs) == 50
    assert "Exchange" not in get_executed_plan(changes_df)


@pytest.mark.parametrize("n_unused", [0, INLINE_LIMIT])
def test_address_changes_match_for_inlined_and_joined_abbreviations(
    spark, as_if_large, n_unused
):
    rows = make_street_change_versions(
        1, ["Av. Peña"], ["avenida pena"]
    ) + make_street_change_versions(2, ["Av. Peña"], ["Pje. Null"])
    rows += make_street_change_versions(
        3, ["-"], ["sol"]
    ) + make_street_change_versions(None, ["sol"], ["luna"])
    rows += make_street_change_versions(
        4, ["av. sol", "Av. Zonda", None], ["avenida sal", "AV SOL"]
    )
    rows += make_street_change_versions(5, ["av. sol", "avenida sol"], ["AV SOL"])
    rows += make_street_change_versions(6, ["Gral. Paz"], ["General Paz"])
    abbreviations = [
        (1, "av", "aviador"),
        (2, "av", "avenida"),
        (3, "gral", "general"),
        (4, "general", "twice"),
    ]
    abbreviations += [(5, None, "x"), (6, "pje", None)]
    abbreviations += [(10 + n, f"short{n}", "unused") for n in range(n_unused)]
    inputs = make_inputs(
        spark, company_history=rows, address_abbreviations=abbreviations
    )
    changes_df = moves.detect_address_changes(
        inputs.read(HISTORY), inputs.read(ABBREVIATIONS), tile_rows=1
    )
    expected = [
        (2, "avenida pena", "pje null"),
        (4, "avenida zonda", "avenida sal"),
        (6, "general paz", "twice paz"),
    ]
    assert_same_rows(changes_df.select("nu_cuit", "old_street", "new_street"), expected)


def test_scan_prunes_unused_columns(spark, sample_dir, as_if_large):
    (columns,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(snapshots.presence_spells(spark, sample_dir)),
    )
    assert re.findall(r"(\w+):", columns) == [
        "row_id",
        "period",
        "cuit",
        "razon_social",
        "fecha_contrato_social",
    ]


def test_duplicate_key_detection_does_not_shuffle_or_broadcast_values(
    spark, sample_dir, as_if_large
):
    plan = get_executed_plan(snapshots.duplicate_keys(spark, sample_dir))
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*)\), ENSURE_REQUIREMENTS", plan
    )
    assert [re.findall(r"(\w+)#", keys) for keys in shuffles] == [
        ["period", "cuit"],
        ["period", "cuit", "_variant"],
    ]
    assert "Broadcast" not in plan


def test_companies_without_similar_names_are_filtered_before_pair_join(
    spark, as_if_large, monkeypatch
):
    join_calls = []

    def attach_spy(left_df, right_df, keys, how):
        join_calls.append((how, left_df.count()))
        return attach(left_df, right_df, keys, how)

    monkeypatch.setattr(identity, "attach", attach_spy)
    companies = [
        (1, "alfa"),
        (2, "alfa"),
        (3, "alfas"),
        (None, "alfa"),
        (4, "omicron"),
        (None, "omicron"),
    ]
    companies += [(5, ""), (6, ""), (7, None), (8, None), (9, "epsilon srl")]
    rows = [make_history_row(*company) for company in companies] + [
        make_history_row(key, fh_contrato_social=None) for key in (10, 11)
    ]
    pairs_df = identity.find_similar_company_names(
        make_inputs(spark, company_history=rows * 2).read(HISTORY)
    )
    assert_same_rows(pairs_df, [(1, 2, 0), (1, 3, 1), (2, 3, 1)])
    assert [n_rows for how, n_rows in join_calls if how == "inner"] == [4, 4]


@pytest.mark.parametrize(
    "query",
    [
        snapshots.clean_snapshot,
        deliveries.read_snapshot_files,
        deliveries.select_archive,
    ],
)
def test_parsing_and_cleaning_use_no_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "EvalPython|InArrow|InPandas", get_executed_plan(query(spark, sample_dir))
    )


def test_repartition_is_skipped_when_input_is_large_enough_for_all_cores(
    spark, sample_dir
):
    df = Inputs(spark, sample_dir).read(SNAPSHOT_ROWS)
    assert repartition_if_needed(df, "row_id", bytes_per_core=1000) is df
    assert (
        repartition_if_needed(df, "row_id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, as_if_large):
    df = spark.range(20_000).selectExpr("string(xxhash64(id)) AS name")
    names = sorted(name for (name,) in df.collect())
    assert_same_rows(
        with_global_row_number(df, ["name"], "position"),
        zip(names, range(1, len(names) + 1)),
    )


def test_exact_median_handles_middle_values_in_different_buckets(spark):
    rng = random.Random(8)
    groups = [
        [rng.randint(-30, 30) for _ in range(rng.randint(1, 12))] for _ in range(200)
    ]
    rows = [
        (group_id, value)
        for group_id, values in enumerate(groups)
        for value in [*values, None]
    ]
    histogram_df = (
        create_small_df(spark, rows, "number int, value long")
        .groupBy("number", "value")
        .count()
    )
    medians_df = exact_median(histogram_df, ["number"], "value", 10)
    assert_same_rows(medians_df, enumerate(map(statistics.median, groups)))
