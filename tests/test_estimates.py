"""Tests for sketch error bounds and model performance on held-out data."""

import json
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col

from snaphist.models import missing_codes, next_change
from snaphist.operators import sketches
from snaphist.queries import estimates
from snaphist.queries.common import company_history
from snaphist.queries.common_sql import CLEANED, CONFORMED, OPEN, first_day
from snaphist.queries.estimates_sql import (
    CHANGE_OUTCOMES,
    LEGAL_FORM_EXAMPLES,
    PROVINCE_EXAMPLES,
)
from snaphist.registry import PLACEHOLDER_ID, REGISTRY
from tests.support import assert_same_rows, read_table, records


def read_report(output: str) -> dict:
    (path,) = Path(output, "reports").glob("[!.]*.json")
    return json.loads(path.read_text())


def is_close_count(estimate: int, exact_count: int) -> bool:
    return abs(estimate - exact_count) <= (
        max(0.05 * exact_count, 2) if exact_count else 0
    )


def test_approx_distinct_profile(spark, data_dir):
    rows = read_table(data_dir, "snapshot_rows")
    profile = records(estimates.approx_distinct_profile(spark, data_dir))
    assert len(profile) == len({row["period"] for row in rows}) * len(
        REGISTRY.raw_columns
    )
    for stats in profile:
        values = [
            row[stats["column_name"]]
            for row in rows
            if row["period"] == stats["period"]
        ]
        assert stats["n_values"] == len(values) - values.count(None)
        assert is_close_count(stats["approx_distinct"], len(set(values) - {None}))


def test_approx_companies_in_range(spark, duck, data_dir):
    period_keys = duck.sql(
        f"WITH {CLEANED} SELECT period, if(is_valid, cuit, NULL) FROM cleaned"
    ).fetchall()
    ranges = estimates.approx_companies_in_range(spark, data_dir).collect()
    n_periods = len(dict(period_keys))
    assert len(ranges) == n_periods * (n_periods + 1) // 2
    for first_period, last_period, n_rows, estimate in ranges:
        keys_in_range = [
            key
            for period, key in period_keys
            if key and first_period <= period <= last_period
        ]
        assert n_rows == len(keys_in_range) and is_close_count(
            estimate, len(set(keys_in_range))
        )


def test_approx_age_quantiles(spark, duck, data_dir):
    ages = f"list_sort(list(last_day({first_day('period')}) - fh_contrato_social))"
    sql = f"WITH {CONFORMED} SELECT period, cd_tipo_societario, {ages} FROM conformed GROUP BY ALL"
    ages_by_group = {
        (period, legal_form): ages
        for period, legal_form, ages in duck.sql(sql).fetchall()
    }
    for period, legal_form, n, *estimated_ages in estimates.approx_age_quantiles(
        spark, data_dir
    ).collect():
        ages = ages_by_group.pop((period, legal_form))
        assert n == len(ages) and estimated_ages == sorted(estimated_ages)
        for quantile, age in zip((0.1, 0.5, 0.9), estimated_ages):
            assert (
                age
                in ages[
                    max(math.floor((quantile - 0.01) * n) - 1, 0) : math.ceil(
                        (quantile + 0.01) * n
                    )
                ]
            )
    assert not ages_by_group


def test_approx_frequent_values(spark, data_dir):
    rows = read_table(data_dir, "snapshot_rows")
    counts = Counter(
        (name, row[name])
        for row in rows
        for name in REGISTRY.raw_columns
        if row[name] is not None
    )
    estimated_counts = {
        row[:2]: row[2]
        for row in estimates.approx_frequent_values(spark, data_dir).collect()
    }
    assert {item for item, count in counts.items() if count >= 0.01 * len(rows)} <= set(
        estimated_counts
    )
    for item, estimate in estimated_counts.items():
        assert counts[item] >= 0.005 * len(rows) >= abs(estimate - counts[item])


def test_approx_known_key_screen(spark, duck, data_dir):
    known_keys = {
        key
        for (key,) in duck.sql(
            f"SELECT nu_cuit FROM company_history WHERE {OPEN}"
        ).fetchall()
    }
    results = estimates.approx_known_key_screen(spark, data_dir).collect()
    incoming_keys = duck.sql(
        f"WITH {CLEANED} SELECT cuit, min(period) FROM valid GROUP BY cuit"
    ).fetchall()
    assert_same_rows([row[:2] for row in results], incoming_keys)
    assert all(row.maybe_known for row in results if row.nu_cuit in known_keys)
    false_positive_flags = [
        row.maybe_known for row in results if row.nu_cuit not in known_keys
    ]
    assert sum(false_positive_flags) <= max(0.02 * len(false_positive_flags), 5)


def test_bloom_filter_has_low_error_rate_and_matches_nothing_when_empty(spark):
    keys_df = spark.range(400_000)
    probed_df = sketches.probe_bloom_filter(
        keys_df, "id", sketches.build_bloom_filter(spark.range(200_000), "id")
    )
    hit_rates = dict(
        probed_df.groupBy(col("id") < 200_000)
        .agg(avg(col("maybe_known").cast("int")))
        .collect()
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.002
    assert (
        sketches.probe_bloom_filter(
            keys_df, "id", sketches.build_bloom_filter(spark.range(0), "id")
        )
        .filter("maybe_known")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("query", "examples", "inputs"),
    [
        (estimates.predict_legal_form, LEGAL_FORM_EXAMPLES, ["nb_razon_social"]),
        (
            estimates.predict_province,
            PROVINCE_EXAMPLES,
            ["nb_localidad_dom_fiscal", "cd_postal_dom_fiscal"],
        ),
    ],
    ids=["legal form", "province"],
)
def test_code_predictions_beat_majority_class_baseline(
    spark, duck, data_dir, output, query, examples, inputs
):
    result_table = query(spark, data_dir, output).toArrow()
    assert_same_rows(
        result_table.drop_columns("predicted_code"), duck.sql(examples).fetchall()
    )
    rows = records(result_table)
    label_col = result_table.column_names[3]
    test_rows = [row for row in rows if row["split"] == "test"]
    accuracy = sum(row[label_col] == row["predicted_code"] for row in test_rows) / len(
        test_rows
    )
    baseline = max(Counter(row[label_col] for row in test_rows).values()) / len(
        test_rows
    )
    assert accuracy >= baseline + 0.25
    assert read_report(output) == {
        "test_rows": len(test_rows),
        "accuracy": accuracy,
        "baseline": baseline,
    }
    assert {row["predicted_code"] for row in rows} <= {
        row[label_col] for row in rows if row["split"] == "train"
    }
    predictions = {
        (*(row[name] for name in inputs), row["predicted_code"]) for row in rows
    }
    assert len(predictions) == len({prediction[:-1] for prediction in predictions})


def test_predictions_are_null_without_training_rows(spark, data_dir):
    recent_df = company_history(spark, data_dir).filter(
        col("fh_contrato_social") >= missing_codes.TEST_START_DATE
    )
    assert {
        row.predicted_code
        for row in missing_codes.predict_province(recent_df).collect()
    } == {None}


def test_change_scores_meet_auc_threshold_without_data_leakage(
    spark, duck, data_dir, output
):
    scores = estimates.predict_next_change(spark, data_dir, output).collect()
    assert_same_rows([row[:2] for row in scores], duck.sql(CHANGE_OUTCOMES).fetchall())
    assert all(0 < row.score < 1 for row in scores)
    positives, negatives = (
        Counter(row.score for row in scores if row.changed == flag)
        for flag in (True, False)
    )
    u_statistic = sum(
        m * n * ((a > b) + (a == b) / 2)
        for a, m in positives.items()
        for b, n in negatives.items()
    )
    auc = u_statistic / positives.total() / negatives.total()
    assert auc >= 0.62 and read_report(output)["auc"] == pytest.approx(auc)

    history_at_cutoff_df = (
        company_history(spark, data_dir)
        .filter("coalesce(cd_periodo_proceso, 0) <= 202103")
        .repartition(3)
    )
    scores_at_cutoff = next_change.predict_next_change(
        history_at_cutoff_df, REGISTRY, 202103
    ).collect()
    assert {row.nu_cuit: row.score for row in scores_at_cutoff} == {
        row.nu_cuit: row.score for row in scores
    }


def test_flags_multi_aspect_changes_but_not_routine_changes(spark, sample_dir):
    changes = records(estimates.flag_unusual_changes(spark, sample_dir))
    multi_aspect = [
        row
        for row in changes
        if {"name", "legal_form", "tax_address"} <= set(row["aspects"].split("+"))
    ]
    routine = [
        row for row in changes if row["aspects"] in ("none", "tax_address", "name")
    ]
    assert multi_aspect and all(row["is_unusual"] for row in multi_aspect)
    assert routine and not any(row["is_unusual"] for row in routine)
    assert min(row["surprise"] for row in multi_aspect) > max(
        row["surprise"] for row in routine
    )
    assert sum(
        row["is_unusual"] for row in changes if row["nu_cuit"] != PLACEHOLDER_ID
    ) <= 0.01 * len(changes)
