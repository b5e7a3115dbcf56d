"""Read downloaded ZIP archives from a table with `archive_id`, `url` and either `content` or `location`.

Python only extracts the archives. Their members are parsed in the JVM like any other CSV file.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    is_valid_utf8,
    lit,
    posexplode_outer,
    split,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaphist.functions.periods import period_from_member_name
from snaphist.sources import unzip
from snaphist.sources.csv_blocks import read_both_ways, scan_lines
from snaphist.sources.csv_files import (
    READABLE,
    get_scan_files,
    scan_csv,
    decode_content,
)
from snaphist.spec import SnapshotSpec

# Status of an archive whose central directory can't be read.
CORRUPT = "corrupt"

# Lineage columns identifying the source of each `scan_archives` record.
MEMBER_COLUMNS = ("archive_id", "member_no", "member_name", "period")

# Approximate limit on how much of a decompressed member a task holds in memory.
BLOCK_BYTES = 64 * 2**20

_ROW_SCHEMA = (
    "archive_id bigint, url string, member_no int, member_name string, n_bytes bigint, "
    "block bigint, content binary"
)


def list_archive_members(archives: DataFrame) -> DataFrame:
    """List every archive entry with its period and uncompressed size, without extracting it.

    A corrupt archive produces a single row with `member_no` 0.
    """
    entries = _open_volumes(archives, unzip.list_only).withColumn(
        "status", lit(READABLE)
    )
    columns = [
        "archive_id",
        "member_no",
        "url",
        "status",
        "member_name",
        "period",
        "n_bytes",
    ]
    return _flag_corrupt_volumes(entries).select(columns)


def scan_archives(
    archives: DataFrame,
    spec: SnapshotSpec,
    min_period: int = 1_01,
    block_bytes: int = BLOCK_BYTES,
    max_period: int = 9999_12,
    members: DataFrame | None = None,
) -> DataFrame:
    """Extract only the members from `min_period` to `max_period` and parse them as `scan_csv` does.

    A corrupt archive appears as a file with status CORRUPT and no period. Members larger than
    `block_bytes` are streamed from their archive and parsed in parallel. Pass a stored
    `list_archive_members` result as `members` to avoid listing the archives again.
    """
    limits = {"periods": range(min_period, max_period + 1), "block_bytes": block_bytes}
    in_range = col("period").between(min_period, max_period)
    small_members = _open_volumes(archives, partial(unzip.whole_if_small, **limits))
    scan = scan_csv(
        small_members.where(in_range | (col("member_no") == 0)).select(
            *MEMBER_COLUMNS, "content"
        ),
        spec,
    )

    members = list_archive_members(archives) if members is None else members
    large_members = members.where(in_range & (col("n_bytes") > block_bytes))
    if not large_members.isEmpty():
        path = concat_ws("/", "archive_id", "member_no").alias("path")
        blocks = _open_volumes(
            archives, partial(unzip.blocks_if_large, **limits)
        ).where(in_range)
        lines = read_both_ways(
            _split_lines(blocks.select(path, "block", "content")), spec
        )
        scan = scan.unionByName(
            scan_lines(large_members.select(path, *MEMBER_COLUMNS), lines, spec)
        )
    return _flag_corrupt_volumes(scan)


def find_unreadable_members(scan: DataFrame) -> DataFrame:
    """Return the corrupt archives and unreadable members in a `scan_archives` result, with their status."""
    return get_scan_files(scan, MEMBER_COLUMNS).where(col("status") != READABLE)


def _open_volumes(archives: DataFrame, unpack: unzip.Unpack) -> DataFrame:
    schema = StructType.fromDDL(_ROW_SCHEMA)
    unzip_fn = partial(
        unzip.unzip_batches, schema=to_arrow_schema(schema), unpack=unpack
    )
    input_cols = [
        name
        for name in ("archive_id", "url", "content", "location")
        if name in archives.columns
    ]
    entries = archives.select(input_cols).mapInArrow(unzip_fn, schema)
    return entries.withColumn("period", period_from_member_name(col("member_name")))


def _split_lines(blocks: DataFrame) -> DataFrame:
    """Split blocks into lines. Invalid UTF-8 blocks stay whole, since splitting would replace the invalid bytes."""
    content = col("content")
    text = when(col("block") == 0, decode_content(content)).otherwise(
        content.cast("string")
    )
    lines = when(is_valid_utf8("text"), split("text", "\n")).otherwise(array("text"))
    repartitioned_df = blocks.repartition("path", "block").withColumn("text", text)
    return repartitioned_df.select(
        "path", "block", posexplode_outer(lines).alias("position", "line")
    )


def _flag_corrupt_volumes(entries: DataFrame) -> DataFrame:
    return entries.withColumn(
        "status", when(col("member_no") == 0, CORRUPT).otherwise(col("status"))
    )
