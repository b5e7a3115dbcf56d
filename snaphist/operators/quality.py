"""Per-period data quality metrics. Each scans the input once and pre-aggregates before shuffling."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lag,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from snaphist.functions.columns import digest_of, quoted
from snaphist.functions.dates import parse_date_prefix, utc_date
from snaphist.functions.numbers import is_valid_tax_id
from snaphist.functions.periods import period_end, period_of, period_start, shift_period
from snaphist.operators.cleaning import IS_VALID, clean_value, filter_valid, is_valid
from snaphist.spec import INCREMENTAL, INITIAL, Field, Kind, Rules, SnapshotSpec


def id_validity_counts(is_valid_id: Column) -> list[Column]:
    """Return aggregates counting valid, invalid and null IDs. Any invalid or null ID sets the status to WARNING."""
    n_valid = count_if(is_valid_id)
    return [
        n_valid.alias("n_valid"),
        count_if(~is_valid_id).alias("n_invalid"),
        count_if(is_valid_id.isNull()).alias("n_null"),
        invalid_id_rate(is_valid_id).alias("invalid_rate"),
        when(n_valid == count("*"), "OK").otherwise("WARNING").alias("status"),
    ]


def invalid_id_rate(is_valid_id: Column) -> Column:
    """Return an aggregate for the fraction of non-null IDs that are invalid."""
    return try_divide(count_if(~is_valid_id), count(is_valid_id))


def period_profile(cleaned: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Compute `n_rows`, `n_accepted`, ID validity counts and a `null_counts` map for each period."""
    columns = [field.cleaned for field in spec.fields_in_file_order]
    null_counts_sql = ", ".join(
        f"'{name}', count_if({quoted(name)} IS NULL)" for name in columns
    )
    return cleaned.groupBy("period").agg(
        count("*").alias("n_rows"),
        count_if(IS_VALID).alias("n_accepted"),
        *id_validity_counts(col(spec.key_flag)),
        expr(f"map({null_counts_sql})").alias("null_counts"),
    )


def null_profile(cleaned: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Compute the null rate per period and cleaned column, including rejected rows."""
    counts = period_profile(cleaned, spec).select(
        "period", "n_rows", explode_outer("null_counts").alias("column_name", "n_null")
    )
    return counts.selectExpr(
        "period", "column_name", "n_rows", "n_null", "n_null / n_rows AS null_rate"
    )


def null_rate_drift(
    profile: DataFrame, threshold: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Flag the rates in a `null_profile` that rose or fell by more than `threshold` since the previous period.

    The comparison uses exact arithmetic, so a change equal to the threshold is reported as steady.
    """
    period_window = Window.partitionBy("column_name").orderBy("period")
    previous = lag(struct("period", "n_rows", "n_null", "null_rate")).over(
        period_window
    )
    with_previous = profile.withColumn("earlier", previous).filter(
        "earlier IS NOT NULL"
    )

    def multiply(left: str, right: str) -> Column:
        return col(left).cast("decimal(19,0)") * col(right).cast("decimal(19,0)")

    delta = (
        multiply("n_null", "earlier.n_rows") - multiply("earlier.n_null", "n_rows")
    ) * threshold.denominator
    tolerance = multiply("n_rows", "earlier.n_rows") * threshold.numerator
    return with_previous.select(
        "period",
        "column_name",
        col("earlier.period").alias("previous_period"),
        "null_rate",
        col("earlier.null_rate").alias("previous_rate"),
        when(delta > tolerance, "rose")
        .when(-delta > tolerance, "fell")
        .otherwise("steady")
        .alias("verdict"),
    )


def tax_id_audit(raw: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Compute tax ID validity counts per period. `n_strict` counts valid IDs with no trailing characters."""
    key = col(spec.key_field.raw)
    flags = raw.select(
        "period",
        is_valid_tax_id(key, spec.key_pattern).alias("well_formed"),
        is_valid_tax_id(key, spec.key_pattern, strict=True).alias("strict"),
    )
    n_valid, *other_metrics = id_validity_counts(col("well_formed"))
    return flags.groupBy("period").agg(
        count("*").alias("n_rows"),
        n_valid,
        count_if("strict").alias("n_strict"),
        *other_metrics,
    )


def reject_summary(
    raw: DataFrame,
    spec: SnapshotSpec,
    rule_sets: Sequence[Rules] = (INCREMENTAL, INITIAL),
) -> DataFrame:
    """Count the rows that each rule set would reject in each period."""
    reject_counts = [
        count_if(~is_valid(spec, rules)).alias(rules.name) for rules in rule_sets
    ]
    counts = raw.groupBy("period").agg(count("*").alias("n_rows"), *reject_counts)
    rule_set_names = [rules.name for rules in rule_sets]
    return counts.unpivot(
        ["period", "n_rows"], rule_set_names, "rule_set", "n_rejected"
    ).selectExpr(
        "period",
        "rule_set",
        "n_rows",
        "n_rejected",
        "100 * n_rejected / n_rows AS pct_rejected",
    )


def cleaning_losses(
    raw: DataFrame, spec: SnapshotSpec, rules: Rules = INCREMENTAL
) -> DataFrame:
    """Count the values nulled by cleaning per period, column and reason, and report the most frequent one."""
    loss_exprs = [
        _loss_reason(field, rules)
        for field in spec.fields
        if field.kind not in (Kind.TEXT, Kind.LABEL)
    ]
    losses = raw.select("period", explode(array(*loss_exprs)).alias("loss")).filter(
        "loss IS NOT NULL"
    )
    value_counts = losses.groupBy(
        "period", "loss.column_name", "loss.reason", "loss.value"
    ).count()
    return value_counts.groupBy("period", "column_name", "reason").agg(
        F.sum("count").alias("n_values"),
        min_by("value", struct(-col("count"), "value")).alias("top_value"),
    )


def _loss_reason(field: Field, rules: Rules) -> Column:
    value = col(field.raw)
    if field.kind is Kind.DATE:
        reason = when(parse_date_prefix(value).isNull(), "bad_date").otherwise("future")
    else:
        reason = lit("not_integer" if field.kind is Kind.NUMBER else "too_long")
    loss = struct(
        lit(field.raw).alias("column_name"),
        reason.alias("reason"),
        value.alias("value"),
    )
    return when(value.isNotNull() & clean_value(field, rules).isNull(), loss)


def find_duplicate_keys(
    cleaned: DataFrame, spec: SnapshotSpec, row_id: str
) -> DataFrame:
    """Find keys with multiple valid rows in a period. One variant means exact duplicates; more means a conflict.

    Only the variant count is needed, so a hash is shuffled instead of the values. Grouping by the hash first
    distributes a hot key across tasks.
    """
    variants = (
        filter_valid(cleaned)
        .withColumn("_variant", digest_of(field.cleaned for field in spec.fields))
        .groupBy("period", spec.key_field.cleaned, "_variant")
        .agg(
            count("*").alias("n"),
            F.min(row_id).alias("first"),
            F.max(row_id).alias("last"),
        )
    )
    key_stats = variants.groupBy(
        "period", col(spec.key_field.cleaned).alias(spec.key)
    ).agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("n_variants"),
        F.min("first").alias(f"first_{row_id}"),
        F.max("last").alias(f"kept_{row_id}"),
    )
    return key_stats.filter("n_rows > 1")


def period_coverage(rows: DataFrame) -> DataFrame:
    """Report row counts and landing times for every month from the first period to the last.

    A row is late if it landed after the end of the month that follows its period.
    """
    period = col("period")
    is_late = utc_date(col("landed_at")) >= add_months(period_start(period), 2)
    arrival_stats = rows.groupBy("period").agg(
        count("*").alias("n_rows"),
        count_if(is_late).alias("n_late"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    date_range = rows.agg(
        period_start(F.min(period)).alias("first"),
        period_start(F.max(period)).alias("last"),
    )
    months = date_range.selectExpr(
        "explode(sequence(first, last, INTERVAL 1 MONTH)) AS first_day"
    )
    calendar = months.withColumn("period", period_of(col("first_day"))).select(
        "period",
        "first_day",
        period_end(period).alias("last_day"),
        shift_period(period, -1).alias("previous_period"),
        shift_period(period, 1).alias("next_period"),
    )
    return calendar.join(arrival_stats, "period", "left").fillna(
        0, ["n_rows", "n_late"]
    )
