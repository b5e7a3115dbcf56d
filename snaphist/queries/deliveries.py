"""Queries over landed files, download pages and archives."""

from pyspark.sql import DataFrame, SparkSession

from snaphist.functions.columns import select_columns
from snaphist.functions.periods import period_range
from snaphist.operators.partitioning import repartition_if_needed
from snaphist.plans import discovery
from snaphist.queries.common import publish
from snaphist.registry import REGISTRY
from snaphist.sources import archives, csv_files, portal
from snaphist.sources.inputs import (
    PORTAL_PAGES,
    RUN_LOGS,
    SNAPSHOT_ARCHIVES,
    SNAPSHOT_FILES,
    Data,
    as_inputs,
)
from snaphist.sources.run_logs import get_current_watermark
from snaphist.storage.scratch import materialize


def discover_updates(
    spark: SparkSession, data: Data, first: int = 202109, last: int = 202212
) -> DataFrame:
    """Return what a run would load (files, an archive or nothing) for each watermark from `first` to `last`."""
    return discovery.discover_updates(as_inputs(spark, data), period_range(first, last))


def pending_files(spark: SparkSession, data: Data) -> DataFrame:
    """List the landed snapshot files that have not been loaded yet, in load order."""
    inputs = as_inputs(spark, data)
    watermark = get_current_watermark(inputs.read(RUN_LOGS))
    return csv_files.order_snapshots(
        csv_files.filter_pending_snapshots(inputs.read(SNAPSHOT_FILES), watermark)
    )


def detect_headers(spark: SparkSession, data: Data) -> DataFrame:
    """Detect whether each landed file has a header, has no header, or is invalid."""
    return csv_files.detect_headers(
        as_inputs(spark, data).read(SNAPSHOT_FILES).drop("landed_at"), REGISTRY
    )


def read_snapshot_files(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Read the raw records of all landed snapshots. Unreadable files are listed in a table under `output`."""
    scan = materialize(
        csv_files.scan_csv(_read_landed_snapshots(spark, data), REGISTRY), "records"
    )
    statuses = csv_files.get_scan_files(scan, ["file_id", "file_name", "period"])
    publish(
        statuses.filter(statuses.status != csv_files.READABLE),
        output,
        "unreadable_files",
    )
    return select_columns(
        csv_files.get_scan_records(scan),
        ["file_id", "record_no", "period", *REGISTRY.raw_columns],
    )


def validate_snapshot_files(spark: SparkSession, data: Data) -> DataFrame:
    """Validate each landed snapshot, reporting its failure reason or its short records and header drift."""
    return csv_files.validate_files(
        _read_landed_snapshots(spark, data).drop("file_name"), REGISTRY
    )


def extract_archive_links(spark: SparkSession, data: Data) -> DataFrame:
    """Extract the snapshot archive links from every fetched page."""
    return portal.extract_links(*_read_pages_and_stem(spark, data))


def select_archive(spark: SparkSession, data: Data) -> DataFrame:
    """Select the archive to download for each of the twelve months up to a page's fetch date."""
    return portal.select_archive(
        *_read_pages_and_stem(spark, data), portal.months_up_to_fetch(12)
    )


def latest_archive(spark: SparkSession, data: Data) -> DataFrame:
    """Select the latest archive per page and year, using the legacy rule that compares link suffixes."""
    return portal.select_latest_archive(*_read_pages_and_stem(spark, data))


def list_archive_members(spark: SparkSession, data: Data) -> DataFrame:
    """List the members of the downloaded ZIP archives and flag corrupt archives."""
    return archives.list_archive_members(as_inputs(spark, data).read(SNAPSHOT_ARCHIVES))


def read_archives(
    spark: SparkSession, data: Data, output: str | None = None, min_period: int = 202110
) -> DataFrame:
    """Read the raw archived records from `min_period` onward. Unreadable members are listed under `output`."""
    scan = archives.scan_archives(
        as_inputs(spark, data).read(SNAPSHOT_ARCHIVES), REGISTRY, min_period
    )
    scan = materialize(scan, "records")
    publish(archives.find_unreadable_members(scan), output, "unreadable_members")
    lineage_columns = ["archive_id", "member_no", "record_no", "period"]
    return select_columns(
        csv_files.get_scan_records(scan), [*lineage_columns, *REGISTRY.raw_columns]
    )


def _read_landed_snapshots(spark: SparkSession, data: Data) -> DataFrame:
    return csv_files.filter_pending_snapshots(
        as_inputs(spark, data).read(SNAPSHOT_FILES).drop("landed_at")
    )


def _read_pages_and_stem(spark: SparkSession, data: Data) -> tuple[DataFrame, str]:
    inputs = as_inputs(spark, data)
    return (
        repartition_if_needed(inputs.read(PORTAL_PAGES), "page_id"),
        inputs.archive_stem,
    )
