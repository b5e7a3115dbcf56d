"""Queries that publish, validate and analyse the version history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snaphist.analytics import addresses, identity, moves, population
from snaphist.functions.columns import select_columns
from snaphist.functions.periods import period_of
from snaphist.operators import comparison, encoding, successions, temporal, upkeep
from snaphist.operators.cleaning import clean_snapshot, clean_value
from snaphist.operators.partitioning import get_distinct_periods
from snaphist.operators.versions import is_open
from snaphist.queries.common import (
    read_cleaned_rows,
    company_history,
    resolve_output_location,
    publish,
    read_raw_rows,
)
from snaphist.registry import REGISTRY
from snaphist.sources import archives
from snaphist.sources.csv_files import get_scan_records
from snaphist.sources.inputs import (
    ABBREVIATIONS,
    RETYPED_HISTORY,
    RUN_LOGS,
    SNAPSHOT_ARCHIVES,
    Data,
    as_inputs,
)
from snaphist.sources.run_logs import get_current_watermark
from snaphist.storage import files
from snaphist.storage.csv_export import export_csv, read_csv_export
from snaphist.storage.scratch import materialize

AS_OF_DAYS = (date(2019, 12, 31), date(2020, 12, 31), date(2021, 6, 1))


def current_versions(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Publish the current register: all open versions, with lookup labels for their codes."""
    lookups = as_inputs(spark, data).lookups()
    register = population.get_current_register(company_history(spark, data), lookups)
    return publish(register, output, "current_register")


def export_current_csv(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Export the current register as CSV partitioned by tax province, and read it back as strings."""
    location = files.join(resolve_output_location(spark, output), "current_csv")
    current = select_columns(
        company_history(spark, data).filter(is_open(REGISTRY)), REGISTRY.business
    )
    export_csv(current, location, "cd_provincia_dom_fiscal")
    return read_csv_export(spark, location)


def history_as_of(
    spark: SparkSession, data: Data, days: Sequence[date] = AS_OF_DAYS
) -> DataFrame:
    """Return the register as of each date in `days`."""
    return temporal.history_as_of(company_history(spark, data), REGISTRY, days)


def point_in_time_join(spark: SparkSession, data: Data) -> DataFrame:
    """Join each snapshot row to the company version valid on the row's last-update date."""
    key, last_update = (
        clean_value(REGISTRY.field(name))
        for name in (REGISTRY.key, REGISTRY.last_update)
    )
    snapshot_rows = read_raw_rows(spark, data).select(
        "row_id", key.alias(REGISTRY.key), last_update.alias("as_of")
    )
    columns = ["nb_razon_social", "cd_provincia_dom_fiscal"]
    return temporal.point_in_time_join(
        snapshot_rows, company_history(spark, data), REGISTRY, "as_of", columns
    )


def lookup_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Audit the lookups for codes that are in use but missing, and for labels that can never match."""
    lookups = as_inputs(spark, data).lookups()
    return encoding.audit_lookups(company_history(spark, data), REGISTRY, lookups)


def history_integrity(spark: SparkSession, data: Data) -> DataFrame:
    """Return the companies whose version history fails integrity checks, with their violations."""
    return upkeep.check_history_integrity(company_history(spark, data), REGISTRY)


def verify_history_against_archives(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Reconcile the history with each archived record up to the watermark to detect lost writes.

    Corrupt archives and unreadable members are listed in the `unchecked` table under `output`.
    """
    inputs = as_inputs(spark, data)
    watermark = get_current_watermark(inputs.read(RUN_LOGS))
    scan = archives.scan_archives(
        inputs.read(SNAPSHOT_ARCHIVES), inputs.spec, max_period=watermark or 0
    )
    cleaned = materialize(clean_snapshot(scan, inputs.spec), "cleaned")
    publish(archives.find_unreadable_members(cleaned), output, "unchecked")
    records = get_scan_records(cleaned)
    order_columns = ["archive_id", "member_no", "record_no"]
    snapshots = encoding.conform_snapshot(
        records, inputs.spec, inputs.lookups(), order_columns
    )
    return comparison.verify_history(
        snapshots,
        company_history(spark, data),
        inputs.spec,
        get_distinct_periods(records),
    )


def repair_history(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Rebuild consistent validity intervals from the load periods and publish the result as a new table."""
    repaired = upkeep.repair_history(company_history(spark, data), REGISTRY)
    return publish(repaired, output, "repaired_history")


def compact_history(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Compact the history into a new table, ignoring changes to the last-update date."""
    compacted = upkeep.compact_history(company_history(spark, data), REGISTRY)
    return publish(compacted, output, "compacted_history")


def history_change_feed(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Publish the field-level change feed, partitioned by month of change."""
    feed = successions.change_feed(company_history(spark, data), REGISTRY)
    feed_with_month = feed.withColumn("month", period_of(col("changed_on")))
    return publish(feed_with_month, output, "change_feed", "month").drop("month")


def reverted_changes(spark: SparkSession, data: Data) -> DataFrame:
    """Find changes reverted by the next version, which suggest errors in a snapshot."""
    return successions.find_reverted_changes(company_history(spark, data), REGISTRY)


def monthly_company_stock(
    spark: SparkSession, data: Data, first: int = 201909, last: int = 202109
) -> DataFrame:
    """Count registered companies at each month end from `first` to `last`, by province and legal form."""
    return population.count_companies_by_month(
        company_history(spark, data), first, last
    )


def province_moves(spark: SparkSession, data: Data) -> DataFrame:
    """Count tax address moves between provinces per year, with the net flow."""
    return population.compute_province_flows(company_history(spark, data))


def real_moves(spark: SparkSession, data: Data) -> DataFrame:
    """Detect address changes that remain after standardizing street and locality names."""
    inputs = as_inputs(spark, data)
    versions = company_history(spark, data).unionByName(inputs.read(RETYPED_HISTORY))
    return moves.detect_address_changes(versions, inputs.read(ABBREVIATIONS))


def version_survival(
    spark: SparkSession, data: Data, until: date = date(2021, 9, 30)
) -> DataFrame:
    """Estimate the survival curve of company versions per legal form, right-censored at `until`."""
    return population.estimate_version_survival(company_history(spark, data), until)


def incorporation_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Count current companies by year of incorporation, province and legal form, with subtotals."""
    return population.incorporation_rollup(company_history(spark, data))


def shared_addresses(spark: SparkSession, data: Data) -> DataFrame:
    """Return the top ten shared legal addresses per province by company count."""
    return addresses.find_top_shared_addresses(company_history(spark, data))


def linked_company_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group current companies into connected components linked by shared addresses."""
    return addresses.group_companies_by_address(company_history(spark, data))


def address_link_distance(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each company's hop distance, via shared addresses, from the register's most common address."""
    return addresses.compute_address_hops(company_history(spark, data))


def similar_company_names(spark: SparkSession, data: Data) -> DataFrame:
    """Find potential duplicate companies with the same incorporation date and near-identical names."""
    return identity.find_similar_company_names(company_history(spark, data))


def resolve_company_entities(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Build one golden record per company and write the record-to-entity mapping under `output`."""
    linked = identity.link_records(
        read_cleaned_rows(spark, data), company_history(spark, data)
    )
    return identity.build_golden_records(publish(linked, output, "entity_records"))
