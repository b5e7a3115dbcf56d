"""Queries over parsed snapshot rows: cleaning, data quality, label encoding and month-over-month changes."""

from pyspark.sql import DataFrame, SparkSession

from snaphist.analytics import identity, spelling
from snaphist.operators import cleaning, comparison, encoding, quality
from snaphist.queries.common import (
    read_cleaned_rows,
    company_history,
    read_conformed_rows,
    get_delivered_periods,
    publish,
    read_raw_rows,
)
from snaphist.registry import REGISTRY
from snaphist.sources.inputs import SNAPSHOT_ROWS, Data, as_inputs


def clean_snapshot(spark: SparkSession, data: Data) -> DataFrame:
    """Return all rows with typed, normalized values and a flag for valid company tax IDs."""
    return read_cleaned_rows(spark, data).drop("landed_at", cleaning.IS_VALID)


def conform_snapshot(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Publish one valid, encoded record per company and month, partitioned by period."""
    return publish(
        read_conformed_rows(spark, data), output, "conformed_snapshots", "period"
    )


def rejected_rows(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Return the rows a monthly load rejects, with reasons. The quarantine table keeps all their raw values."""
    quarantined = publish(
        cleaning.get_rejected_rows(read_raw_rows(spark, data), REGISTRY),
        output,
        "quarantine",
    )
    return quarantined.selectExpr(
        "row_id",
        "period",
        "cuit AS raw_cuit",
        "missing_cuit",
        "malformed_key AS malformed_cuit",
        "missing_razon_social AS missing_name",
        "missing_fecha_contrato_social AS missing_date",
    )


def duplicate_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Find tax IDs repeated within a month, whether as exact duplicates or conflicting records."""
    return quality.find_duplicate_keys(
        read_cleaned_rows(spark, data), REGISTRY, "row_id"
    )


def cleaning_losses(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize the values that cleaning sets to null, by month, column and reason."""
    return quality.cleaning_losses(read_raw_rows(spark, data), REGISTRY)


def unknown_labels(spark: SparkSession, data: Data) -> DataFrame:
    """List provinces, legal forms and address statuses missing from the lookup tables, by month and column."""
    lookups = as_inputs(spark, data).lookups()
    return encoding.summarize_unknown_labels(
        read_cleaned_rows(spark, data), REGISTRY, lookups, "row_id"
    )


def suggest_label_codes(spark: SparkSession, data: Data) -> DataFrame:
    """Suggest a code for each unknown label that is a misspelling of a known label."""
    lookups = as_inputs(spark, data).lookups()
    return encoding.suggest_label_codes(
        read_cleaned_rows(spark, data), REGISTRY, lookups
    )


def resolve_placeholder_ids(spark: SparkSession, data: Data) -> DataFrame:
    """Resolve placeholder IDs to real tax IDs where a record from another month identifies the company."""
    return identity.resolve_placeholder_ids(read_cleaned_rows(spark, data))


def recoverable_tax_ids(spark: SparkSession, data: Data) -> DataFrame:
    """Find rejected tax IDs fixable by stripping hyphens, padding or a suffix, and check them against the history."""
    snapshot_df = as_inputs(spark, data).read(SNAPSHOT_ROWS)
    return identity.find_recoverable_tax_ids(snapshot_df, company_history(spark, data))


def standardize_addresses(spark: SparkSession, data: Data) -> DataFrame:
    """Return each row's tax and legal addresses with standardized locality and street names."""
    return spelling.standardize_addresses(read_cleaned_rows(spark, data))


def null_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the null rate of each cleaned column per month."""
    return quality.null_profile(read_cleaned_rows(spark, data), REGISTRY)


def null_rate_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Flag columns whose null rate changed by more than five percentage points since the previous snapshot."""
    return quality.null_rate_drift(null_profile(spark, data))


def tax_id_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Count well-formed, malformed and missing tax IDs per month."""
    return quality.tax_id_audit(as_inputs(spark, data).read(SNAPSHOT_ROWS), REGISTRY)


def reject_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Count the rows per month that the initial and incremental load rules would reject."""
    return quality.reject_summary(read_raw_rows(spark, data), REGISTRY)


def period_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Report snapshot coverage by month, including missing months and late-arriving rows."""
    return quality.period_coverage(as_inputs(spark, data).read(SNAPSHOT_ROWS))


def column_changes(spark: SparkSession, data: Data) -> DataFrame:
    """Return column-level differences between the latest snapshot and the current versions in the history."""
    snapshot_df = read_conformed_rows(
        spark, data, get_delivered_periods(spark, data)[-1:]
    )
    return comparison.find_column_changes(
        snapshot_df, company_history(spark, data), REGISTRY
    )


def absent_companies(spark: SparkSession, data: Data) -> DataFrame:
    """Find companies with an open version in the history but no valid record in the latest snapshot."""
    latest_period = max(get_delivered_periods(spark, data), default=None)
    history_df = company_history(spark, data)
    return comparison.find_missing_keys(
        read_cleaned_rows(spark, data), history_df, REGISTRY, latest_period
    )


def snapshot_churn(spark: SparkSession, data: Data) -> DataFrame:
    """Count added, removed, changed and unchanged companies between consecutive snapshots."""
    periods = get_delivered_periods(spark, data)
    return comparison.compute_snapshot_churn(
        read_conformed_rows(spark, data, periods), REGISTRY, periods
    )


def presence_spells(spark: SparkSession, data: Data) -> DataFrame:
    """Return the intervals of consecutive snapshots in which each company appears."""
    periods = get_delivered_periods(spark, data)
    return comparison.find_presence_intervals(
        read_cleaned_rows(spark, data), REGISTRY, periods
    )
