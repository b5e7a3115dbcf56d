"""Read CSV files from a table with one row per file and the file's bytes in `content`.

Each file is read in full or rejected entirely. A malformed file gets an error status instead of failing the job.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count_if,
    expr,
    floor,
    get,
    greatest,
    is_valid_utf8,
    lit,
    posexplode_outer,
    startswith,
    substr,
    substring_index,
    transform,
    when,
)

from snaphist.functions.columns import prevent_pushdown, let, quoted
from snaphist.functions.csv_text import (
    closes_all_quotes,
    fits_fields,
    is_broken_off,
    split_fields,
    split_records,
)
from snaphist.functions.periods import period_from_name
from snaphist.operators.partitioning import (
    repartition_if_needed,
    with_global_row_number,
)
from snaphist.spec import SnapshotSpec

# Field values parsed as null, whether quoted or not. Matching is case-sensitive.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Statuses for a readable file and for one whose content is unavailable. See `file_status` for the rest.
READABLE = "ok"
NO_CONTENT = "no_content"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Size limit of a column value, and so of a file. With this much input per core, no file can cause a straggler task.
_MAX_FILE_BYTES = 2**31

_RECORDS_PER_BLOCK = 256


def filter_pending_snapshots(
    files: DataFrame, watermark: int | None = None
) -> DataFrame:
    """Parse `period` from `file_name` and keep files with a valid period later than the watermark, if set."""
    return files.withColumn("period", period_from_name(col("file_name"))).filter(
        col("period") > (watermark or 0)
    )


def order_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return file metadata with a `load_order` assigned by period, file name and file ID."""
    metadata_df = snapshots.select("file_id", "file_name", "period")
    return with_global_row_number(
        metadata_df, ["period", "file_name", "file_id"], "load_order"
    )


def detect_headers(files: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Replace `content` with `has_bom` and a `status` of `header`, `no_header` or `invalid`."""
    content = col("content")
    header_cols = {
        "has_bom": _has_bom(content),
        "status": header_status(decode_content(content), spec),
    }
    return files.withColumns(header_cols).drop("content")


def header_status(text: Column, spec: SnapshotSpec) -> Column:
    """Return `header` if the first field names the key column, `no_header` if it has a key prefix, else `invalid`."""
    key = spec.raw_columns[0]
    key_prefixes = [
        f"{quote}{prefix}"
        for prefix in spec.data_prefixes or "0123456789"
        for quote in ("", '"')
    ]
    is_header = substring_index(text, ",", 1).isin(key, f'"{key}"')
    is_data = greatest(*(text.startswith(prefix) for prefix in key_prefixes))
    return when(is_header, "header").when(is_data, "no_header").otherwise("invalid")


def file_status(
    header_result: Column,
    is_utf8: Column,
    has_open_quote: Column,
    has_long_record: Column,
) -> Column:
    """Return a file's first validation error, or READABLE. `header_result` is its `header_status`."""
    return (
        when(header_result == "invalid", "bad_header")
        .when(~is_utf8, "bad_encoding")
        .when(has_open_quote, "open_quote")
        .when(has_long_record, "long_record")
        .otherwise(READABLE)
    )


def column_positions(header: Column, spec: SnapshotSpec) -> Column:
    """Return the zero-based index of each raw column's first occurrence in the header, or -1 if missing."""
    names = lit(list(spec.raw_columns))
    indices = let(
        split_fields(header),
        lambda fields: transform(names, lambda name: array_position(fields, name)),
    )
    return transform(indices, lambda position: position.cast("int") - 1)


def find_unreadable_files(files: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return the files that fail validation, with their `status`, without splitting them into records."""
    decoded_df = files.withColumn("text", decode_content(col("content")))
    validated_df = decoded_df.withColumn(
        "broken", ~fits_fields(col("text"), len(spec.raw_columns))
    )
    status = prevent_pushdown(_status(col("text"), col("broken"), spec)).alias("status")
    return validated_df.select(*files.columns, status).filter(col("status") != READABLE)


def scan_csv(files: DataFrame, spec: SnapshotSpec, by_name: bool = False) -> DataFrame:
    """Validate and parse files in one pass. All columns except `content` are passed through.

    Every file produces one row with `record_no` 0 that holds its `status` and, in the raw columns,
    its header if present. A readable file also produces its records, numbered from 1. `n_fields` is
    the actual number of fields in each record.

    Fields map to columns by position. With `by_name`, files with a header are mapped by column name.

    Only record boundary detection runs per file. Records are then repartitioned in blocks if needed,
    so that parsing uses all cores even when file sizes are skewed.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    status, positions, numbered_records = _record_parsing_columns(spec)
    validated_df = (
        files.select(*passthrough_cols, decode_content(col("content")).alias("text"))
        .withColumn("lines", split_records(col("text"), len(spec.raw_columns)))
        .withColumns({"status": status, "start": header_status(col("text"), spec)})
    )
    if by_name:
        validated_df = validated_df.withColumn("positions", positions)
    records = validated_df.select("*", numbered_records).drop("text", "lines", "start")
    block_id = floor(col("record_no") / _RECORDS_PER_BLOCK)
    repartitioned_df = repartition_if_needed(
        records, *passthrough_cols, block_id, bytes_per_core=_MAX_FILE_BYTES
    )
    return split_into_columns(repartitioned_df, spec, passthrough_cols, by_name)


def split_into_columns(
    records: DataFrame,
    spec: SnapshotSpec,
    passthrough_cols: Sequence[str],
    by_name: bool,
) -> DataFrame:
    """Split each `record` into the raw columns as the final scan step, using `positions` if `by_name` is set."""
    position = "coalesce(positions[{0}], {0})" if by_name else "{0}"
    raw_exprs = (
        f"get(fields, {position.format(i)}) AS {quoted(name)}"
        for i, name in enumerate(spec.raw_columns)
    )
    return records.select("*", _parse_fields()).selectExpr(
        *map(quoted, passthrough_cols),
        "status",
        "record_no",
        "array_size(fields) AS n_fields",
        *raw_exprs,
    )


def get_scan_records(scan: DataFrame) -> DataFrame:
    """Return the data records from a `scan_csv` result."""
    records = scan.filter("record_no > 0").drop("status", "n_fields")
    return records.withColumn("record_no", col("record_no").cast("bigint"))


def get_scan_files(scan: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per file from a `scan_csv` result, with the given columns and its status."""
    return scan.filter("record_no = 0").select(*columns, "status")


def read_snapshot(
    files: DataFrame, spec: SnapshotSpec, by_name: bool = False
) -> DataFrame:
    """Return the raw records from all readable files."""
    return get_scan_records(scan_csv(files, spec, by_name))


def validate_files(files: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Replace `content` with the file's status and, for readable files, validation metrics.

    `n_short` counts records with too few fields, and `header_mismatches` counts header positions
    that lack the expected name. The remaining input columns must uniquely identify the file.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    mismatches = expr(
        " + ".join(f"int(NOT {quoted(name)} <=> '{name}')" for name in spec.raw_columns)
    )
    is_record = col("record_no") > 0
    n_fields = col("n_fields")
    is_readable = col("status") == READABLE
    return (
        scan_csv(files, spec)
        .groupBy(*passthrough_cols, "status")
        .agg(
            when(is_readable, count_if(is_record)).alias("n_records"),
            when(
                is_readable, count_if(is_record & (n_fields < len(spec.raw_columns)))
            ).alias("n_short"),
            F.max(when(~is_record & n_fields.isNotNull(), mismatches)).alias(
                "header_mismatches"
            ),
        )
    )


def decode_content(content: Column) -> Column:
    """Cast a file's bytes to a string, stripping any byte-order mark. Invalid UTF-8 bytes are preserved."""
    start_position = when(_has_bom(content), len(_BYTE_ORDER_MARK) + 1).otherwise(1)
    return substr(content, start_position).cast("string")


def null_if_token(value: Column) -> Column:
    return when(~value.isin(*NULL_TOKENS), value)


def _status(text: Column, invalid: Column, spec: SnapshotSpec) -> Column:
    """Derive a file's status from its text and whether it contains an invalid record."""
    status = file_status(
        header_status(text, spec),
        is_valid_utf8(text),
        invalid & ~closes_all_quotes(text),
        invalid,
    )
    return when(text.isNull(), NO_CONTENT).otherwise(status)


@cache
def _record_parsing_columns(spec: SnapshotSpec) -> tuple[Column, Column, Column]:
    """Build expressions for a file's status, raw column positions and numbered records (the header is record 0)."""
    lines = col("lines")
    is_readable = col("status") == READABLE
    has_header = is_readable & (col("start") == "header")
    null_header = array(lit(None).cast("string"))
    lines_with_header = (
        when(has_header, lines)
        .when(is_readable, concat(null_header, lines))
        .otherwise(null_header)
    )
    return (
        _status(col("text"), is_broken_off(lines), spec),
        when(has_header, column_positions(get(lines, 0), spec)),
        posexplode_outer(lines_with_header).alias("record_no", "record"),
    )


@cache
def _parse_fields() -> Column:
    return prevent_pushdown(
        transform(split_fields(col("record")), null_if_token)
    ).alias("fields")


def _has_bom(content: Column) -> Column:
    return startswith(content, lit(_BYTE_ORDER_MARK))
