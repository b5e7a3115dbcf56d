"""Parse raw text into typed, normalized values and validate each row."""

from collections.abc import Callable
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, when

from snaphist.functions.columns import prevent_pushdown, let
from snaphist.functions.dates import null_future_date, parse_date_prefix
from snaphist.functions.numbers import coerce_number, is_valid_tax_id
from snaphist.functions.text import normalize_text, null_if_longer
from snaphist.spec import INCREMENTAL, Field, Kind, Rules, SnapshotSpec

# Flag column added by `clean_snapshot` that indicates whether the row passes validation. Never null.
IS_VALID = "is_valid"


def drop_unused_columns(raw: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Drop the raw columns that are not loaded into the history."""
    used_cols = {field.raw for field in spec.fields}
    return raw.drop(*(name for name in spec.raw_columns if name not in used_cols))


def clean_snapshot(
    raw: DataFrame, spec: SnapshotSpec, rules: Rules = INCREMENTAL
) -> DataFrame:
    """Clean rows that have a `period` and the raw columns. The input may span multiple periods.

    All rows are kept and extra columns are passed through. Adds IS_VALID and a flag that indicates
    whether the key is well formed.
    """
    passthrough_cols = [name for name in raw.columns if name not in spec.raw_columns]
    validation_inputs, valid_expr, output_cols = _build_cleaning_steps(spec, rules)
    return (
        raw.withColumns(validation_inputs)
        .withColumn(IS_VALID, valid_expr)
        .select(*passthrough_cols, *output_cols)
    )


def filter_valid(cleaned: DataFrame) -> DataFrame:
    """Return the rows that passed validation under the rules used to clean them."""
    return cleaned.filter(IS_VALID).drop(IS_VALID)


def require_fields(cleaned: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Drop rows with a null required field, without checking the key format. Empty strings count as present."""
    return cleaned.dropna(subset=[field.cleaned for field in spec.required])


def get_rejected_rows(
    raw: DataFrame, spec: SnapshotSpec, rules: Rules = INCREMENTAL
) -> DataFrame:
    """Return the invalid raw rows, with `malformed_key` and a `missing_<column>` flag per required field."""
    missing_flags = {
        f"missing_{field.raw}": clean_value(field, rules).isNull()
        for field in spec.required
    }
    is_malformed = _has_valid_key(spec).eqNullSafe(False)
    rejected = raw.withColumn(IS_VALID, prevent_pushdown(is_valid(spec, rules))).filter(
        ~col(IS_VALID)
    )
    return rejected.drop(IS_VALID).withColumns(
        {**missing_flags, "malformed_key": is_malformed}
    )


# Column expressions are immutable and take many JVM calls to build, so they are cached.


@cache
def is_valid(spec: SnapshotSpec, rules: Rules = INCREMENTAL) -> Column:
    """Return a predicate that is true when a raw row passes validation."""
    return _passes_validation(
        spec, rules, lambda field: clean_value(field, rules), _has_valid_key(spec)
    )


@cache
def clean_value(field: Field, rules: Rules = INCREMENTAL) -> Column:
    """Return the expression that cleans one field of a raw row."""
    text = col(field.raw)
    if field.kind is Kind.NUMBER:
        return coerce_number(text)
    if field.kind is Kind.DATE:
        return _null_if_future(parse_date_prefix(text), rules)
    if field.kind is Kind.SHORT_TEXT and rules.short_text_limit is not None:
        # The normalized length never exceeds the raw byte length, so most values can skip the length check.
        normalized = normalize_text(text)
        limit = rules.short_text_limit
        length_checked = let(normalized, lambda value: null_if_longer(value, limit))
        return when(octet_length(text) > limit, length_checked).otherwise(normalized)
    return normalize_text(text)


@cache
def _build_cleaning_steps(
    spec: SnapshotSpec, rules: Rules
) -> tuple[dict[str, Column], Column, list[Column]]:
    """Build the validation inputs, the validation predicate and the output columns, to be applied in that order.

    This lets a filter on IS_VALID avoid parsing values twice and skip the final projection for rejected rows.
    """
    validation_inputs = {spec.key_flag: _has_valid_key(spec)}
    field_exprs = {}
    for field in spec.fields_in_file_order:
        if field.kind is Kind.DATE:
            validation_inputs[field.cleaned] = parse_date_prefix(col(field.raw))
            field_exprs[field] = _null_if_future(col(field.cleaned), rules)
        elif field.kind is Kind.NUMBER and field.required:
            validation_inputs[field.cleaned] = clean_value(field, rules)
            field_exprs[field] = col(field.cleaned)
        else:
            field_exprs[field] = clean_value(field, rules)
    valid_expr = _passes_validation(spec, rules, field_exprs.get, col(spec.key_flag))
    key, *other_cols = (
        expr.alias(field.cleaned) for field, expr in field_exprs.items()
    )
    return (
        validation_inputs,
        prevent_pushdown(valid_expr),
        [key, col(spec.key_flag), *other_cols, col(IS_VALID)],
    )


def _passes_validation(
    spec: SnapshotSpec,
    rules: Rules,
    get_col: Callable[[Field], Column],
    key_flag: Column,
) -> Column:
    checks = [get_col(field).isNotNull() for field in spec.required]
    if rules.reject_malformed_keys:
        checks.append(key_flag.eqNullSafe(True))
    return reduce(and_, checks)


def _null_if_future(date_col: Column, rules: Rules) -> Column:
    return null_future_date(date_col, col("period"), rules.allow_month_end)


def _has_valid_key(spec: SnapshotSpec) -> Column:
    return is_valid_tax_id(col(spec.key_field.raw), spec.key_pattern)
