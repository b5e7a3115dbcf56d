"""Encode cleaned rows, conform them to the history schema, and maintain the lookup tables involved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    levenshtein,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from snaphist.functions.columns import quoted
from snaphist.functions.text import normalize_text
from snaphist.operators.cleaning import filter_valid
from snaphist.operators.lookups import Lookups
from snaphist.operators.partitioning import attach, latest_per_key, latest_per_period
from snaphist.operators.versions import is_open
from snaphist.spec import UNKNOWN_CODE, Kind, SnapshotSpec


def encode_labels(
    cleaned: DataFrame, spec: SnapshotSpec, lookups: Lookups
) -> DataFrame:
    """Add each label column's code under its stored name, using UNKNOWN_CODE when there is no match."""
    encoded = lookups.with_codes(
        cleaned, {field.stored: (field.raw, field.lookup) for field in spec.labels}
    )
    return encoded.fillna(UNKNOWN_CODE, [field.stored for field in spec.labels])


def conform_schema(
    encoded: DataFrame, spec: SnapshotSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then the business columns renamed and ordered to match the history schema."""
    source_cols = (
        field.stored if field.kind is Kind.LABEL else field.cleaned
        for field in spec.fields
    )
    rename_exprs = (
        f"{quoted(source)} AS {quoted(name)}"
        for source, name in zip(source_cols, spec.business)
    )
    return encoded.selectExpr(*map(quoted, keep), *rename_exprs)


def get_valid_records(
    cleaned: DataFrame, spec: SnapshotSpec, lookups: Lookups, keep: Sequence[str] = ()
) -> DataFrame:
    """Return all valid rows, including duplicates, encoded and conformed to the history schema."""
    return conform_schema(
        encode_labels(filter_valid(cleaned), spec, lookups), spec, keep
    )


def conform_snapshot(
    cleaned: DataFrame,
    spec: SnapshotSpec,
    lookups: Lookups,
    order: Sequence[str],
    periods: Sequence[int] = (),
) -> DataFrame:
    """Conform and deduplicate the valid rows, keeping the latest per period and key by the `order` columns.

    Passing all `periods` saves a shuffle when the caller then compares each key across periods.
    """
    records = get_valid_records(cleaned, spec, lookups, keep=["period", *order])
    return latest_per_period(records, spec.key, order, periods).drop(*order)


def find_unknown_label_cells(
    cleaned: DataFrame, spec: SnapshotSpec, lookups: Lookups, keep: Sequence[str] = ()
) -> DataFrame:
    """Return (`keep`, column_name, lookup, label) for each label in a valid row that is missing from its lookup."""
    columns = {f"_code_{field.raw}": (field.raw, field.lookup) for field in spec.labels}
    encoded = lookups.with_codes(filter_valid(cleaned), columns)
    stack_args = (
        f"'{name}', '{lookup}', if({quoted(code)} IS NULL, {quoted(name)}, NULL)"
        for code, (name, lookup) in columns.items()
    )
    unpivot_expr = f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_name, lookup, label)"
    return encoded.selectExpr(*map(quoted, keep), unpivot_expr).filter(
        "label IS NOT NULL"
    )


def summarize_unknown_labels(
    cleaned: DataFrame, spec: SnapshotSpec, lookups: Lookups, row_id: str
) -> DataFrame:
    """Return the row count and first row ID of each unknown label, per period and column."""
    unknown_labels = find_unknown_label_cells(
        cleaned, spec, lookups, keep=["period", row_id]
    )
    return unknown_labels.groupBy("period", "column_name", "label").agg(
        count("*").alias("n_rows"), F.min(row_id).alias(f"first_{row_id}")
    )


def suggest_label_codes(
    cleaned: DataFrame, spec: SnapshotSpec, lookups: Lookups, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest lookup entry, if any, within a Levenshtein distance of `max_edits` for each unknown label.

    Ties go to the highest code. Only entries whose length differs by at most `max_edits` are compared.
    """
    unknown_labels = find_unknown_label_cells(cleaned, spec, lookups)
    unknown_counts = unknown_labels.groupBy("lookup", "label").agg(
        count("*").alias("n_values")
    )
    length = F.length("label")
    known_labels = lookups.entries.select(
        "lookup",
        explode(sequence(length - max_edits, length + max_edits)).alias("length"),
        col("code").alias("suggested_code"),
        col("label").alias("suggested_label"),
    )
    candidates = attach(
        unknown_counts.withColumn("length", length), known_labels, ["lookup", "length"]
    ).withColumn("distance", levenshtein("label", "suggested_label", max_edits))
    sort_key = when(col("distance") >= 0, struct(-col("distance"), "suggested_code"))
    nearest = max_by(struct("suggested_code", "suggested_label", "distance"), sort_key)
    best_matches = candidates.groupBy("lookup", "label", "n_values").agg(
        nearest.alias("nearest")
    )
    return best_matches.select("lookup", "label", "n_values", "nearest.*")


def recode_unknown(
    versions: DataFrame, cleaned: DataFrame, spec: SnapshotSpec, added: Lookups
) -> DataFrame:
    """Replace UNKNOWN_CODE in open versions with the codes of newly `added` labels.

    The history does not store labels, so they are taken from the key's latest valid row in `cleaned`.
    Versions loaded after that row's period are left unchanged. No version is opened or closed.
    """
    labels = filter_valid(cleaned).select(
        col(spec.key_field.cleaned).alias(spec.key),
        "period",
        "row_id",
        *(field.raw for field in spec.labels),
    )
    columns = {
        f"_added_{field.stored}": (field.raw, field.lookup) for field in spec.labels
    }
    updates = added.with_codes(
        latest_per_key(labels, [spec.key], ["period", "row_id"]), columns
    )
    updates = updates.select(spec.key, "period", *columns).dropna(
        how="all", subset=list(columns)
    )
    can_recode = is_open(spec) & (col("period") >= coalesce(spec.load_period, lit(0)))
    codes = {
        name: coalesce(when(col(name) == UNKNOWN_CODE, col(f"_added_{name}")), name)
        for name in (field.stored for field in spec.labels)
    }
    return (
        attach(versions, updates, [spec.key], condition=can_recode)
        .withColumns(codes)
        .drop("period", *columns)
    )


def audit_lookups(
    history: DataFrame, spec: SnapshotSpec, lookups: Lookups
) -> DataFrame:
    """Report usage counts and a status for every code in the lookups or the history.

    A code is `unlisted` if it is missing from its lookup. A listed code can never be assigned if it
    has a `null_label`, has an `unclean_label` that no normalized text can match, or is `shadowed` by
    a higher code with the same label.
    """
    stack_args = ", ".join(
        f"'{field.lookup}', {quoted(field.stored)}" for field in spec.labels
    )
    codes = expr(f"stack({len(spec.labels)}, {stack_args})").alias("lookup", "code")
    usage_counts = (
        history.select(spec.valid_to, codes)
        .groupBy("lookup", "code")
        .agg(count("*").alias("n_uses"), count_if(is_open(spec)).alias("n_open_uses"))
    )
    entries = lookups.entries.withColumn(
        "winner", F.max("code").over(Window.partitionBy("lookup", "label"))
    )
    code = col("code")
    label = col("label")
    max_code = col("winner")
    status = (
        when(code == UNKNOWN_CODE, "unknown")
        .when(max_code.isNull(), "unlisted")
        .when(label.isNull(), "null_label")
        .when(label != normalize_text(label), "unclean_label")
        .when(code < max_code, "shadowed")
        .otherwise("ok")
    )
    audited = entries.join(usage_counts, ["lookup", "code"], "full").fillna(
        0, ["n_uses", "n_open_uses"]
    )
    return audited.select(
        "lookup", "code", "label", status.alias("status"), "n_uses", "n_open_uses"
    )
