"""Discover snapshots newer than the watermark in each supported source."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from snaphist.functions.periods import add_months
from snaphist.operators.cleaning import clean_snapshot
from snaphist.operators.encoding import conform_snapshot
from snaphist.operators.lookups import Lookups
from snaphist.operators.partitioning import repartition_if_needed
from snaphist.session import run_concurrently, create_small_df
from snaphist.sources import archives, portal
from snaphist.sources.csv_files import (
    READABLE,
    get_scan_files,
    filter_pending_snapshots,
    get_scan_records,
)
from snaphist.sources.inputs import (
    PORTAL_PAGES,
    SNAPSHOT_ARCHIVES,
    SNAPSHOT_FILES,
    SNAPSHOT_ROWS,
    Inputs,
)
from snaphist.sources.landing import scan_landed_files
from snaphist.sources.run_logs import ERROR, NOTHING_NEW, OK
from snaphist.spec import SnapshotSpec
from snaphist.storage.scratch import materialize


@dataclass(frozen=True)
class LoadFailure:
    """The failed step and error message for a period that could not be loaded."""

    period: int
    step: str
    error: str


@dataclass(frozen=True)
class Delivery:
    """The batch of snapshots discovered for a run to load.

    Attributes:
        status: the discovery status: OK, NOTHING_NEW or ERROR.
        periods: the periods that can be loaded, oldest first.
        rows: the cleaned rows for those periods.
        n_rows: the row count per period.
        order: the ordering columns for deduplication; the last row per key and period is kept.
        failure: the first period with an unreadable file; `periods` contains only earlier periods.
        files: the `name`, `period`, `status` and `origin` of every scanned file.
        url: the selected archive link.
        error: the error message if discovery failed.
        read: a deferred reader that returns the full delivery. It is set only while the files are
            unread, in which case `periods` contains only the first period.
    """

    status: str
    periods: Sequence[int] = ()
    rows: DataFrame | None = None
    n_rows: Mapping[int, int] = field(default_factory=dict)
    order: Sequence[str] = ()
    failure: LoadFailure | None = None
    files: DataFrame | None = None
    url: str | None = None
    error: str | None = None
    read: Callable[[], "Delivery"] | None = None

    def snapshots(self, spec: SnapshotSpec, lookups: Lookups) -> DataFrame:
        """Return one conformed record per period and key."""
        return conform_snapshot(self.rows, spec, lookups, self.order, self.periods)


def discover_parsed_rows(
    inputs: Inputs, watermark: int | None, max_periods: int | None = None
) -> Delivery:
    """Discover pending periods in the parsed rows table, optionally limited to the oldest `max_periods`."""
    pending = inputs.read(SNAPSHOT_ROWS).filter(col("period") > (watermark or 0))
    n_rows = dict(pending.groupBy("period").count().collect())
    periods = sorted(n_rows)[:max_periods]
    rows = pending.filter(col("period") <= max(periods, default=0))
    cleaned = clean_snapshot(repartition_if_needed(rows, "row_id"), inputs.spec)
    return Delivery(
        OK if periods else NOTHING_NEW, periods, cleaned, n_rows, ["row_id"]
    )


def discover_landed_files(inputs: Inputs, watermark: int | None) -> Delivery:
    """Discover CSV files for pending periods in the landing folder."""
    (min_period,) = (
        filter_pending_snapshots(inputs.read(SNAPSHOT_FILES), watermark)
        .agg(F.min("period"))
        .first()
    )

    def read() -> Delivery:
        return _delivery_from_scan(
            inputs,
            scan_landed_files(inputs, col("period") >= min_period),
            "file_name",
            ["file_id"],
        )

    return (
        Delivery(OK, [min_period], read=read) if min_period else Delivery(NOTHING_NEW)
    )


def discover_publisher_archive(inputs: Inputs, watermark: int | None) -> Delivery:
    """Discover pending members of the archive that the latest download page links to for the next period."""
    if watermark is None:
        return Delivery(ERROR, error="without a watermark no archive can be chosen")
    next_period = add_months(watermark, 1)
    link = _choose_links(inputs, [next_period])[next_period]
    if link.status == portal.NO_LINK:
        return Delivery(NOTHING_NEW)
    if link.status == portal.AMBIGUOUS:
        return Delivery(
            ERROR,
            error=f"none of the page's {link.n_links} links is clearly for {next_period}",
        )
    volumes = inputs.read(SNAPSHOT_ARCHIVES).filter(
        col("url") == _volume_url(inputs, link.href)
    )
    if volumes.select("url").isEmpty():
        return Delivery(
            ERROR, url=link.href, error="the archive hasn't been downloaded"
        )
    members = materialize(archives.list_archive_members(volumes), "members")
    min_period, corrupt_archive_id = members.selectExpr(
        f"min(period) FILTER (WHERE period >= {next_period})",
        f"min(archive_id) FILTER (WHERE status = '{archives.CORRUPT}')",
    ).first()
    origin_cols = ["archive_id", "member_no"]
    if corrupt_archive_id is not None:
        files = _build_file_listing(
            members.filter(col("status") == archives.CORRUPT),
            "member_name",
            origin_cols,
        )
        return Delivery(
            ERROR,
            files=files,
            url=link.href,
            error=f"volume {corrupt_archive_id} is corrupt",
        )

    def read() -> Delivery:
        scan = archives.scan_archives(
            volumes, inputs.spec, next_period, members=members
        )
        return replace(
            _delivery_from_scan(inputs, scan, "member_name", origin_cols), url=link.href
        )

    return (
        Delivery(OK, [min_period], url=link.href, read=read)
        if min_period
        else Delivery(NOTHING_NEW, url=link.href)
    )


def discover_files_or_archive(inputs: Inputs, watermark: int | None) -> Delivery:
    """Discover pending landed files, falling back to the publisher's archive if there are none."""
    landed = discover_landed_files(inputs, watermark)
    return landed if landed.periods else discover_publisher_archive(inputs, watermark)


def discover_updates(inputs: Inputs, watermarks: Sequence[int]) -> DataFrame:
    """Dry-run `discover_files_or_archive`, returning the source and file count for each watermark.

    No files are parsed. The result is derived from file and archive member counts per period.
    """
    next_periods = [add_months(watermark, 1) for watermark in watermarks]
    landed_counts, links = run_concurrently(
        inputs.spark,
        lambda: dict(
            filter_pending_snapshots(inputs.read(SNAPSHOT_FILES))
            .groupBy("period")
            .count()
            .collect()
        ),
        lambda: _choose_links(inputs, next_periods),
    )
    plans = []
    for watermark, period in zip(watermarks, next_periods):
        n_landed = sum(
            count
            for landed_period, count in landed_counts.items()
            if landed_period >= period
        )
        href = None if n_landed else links[period].href
        is_ambiguous = links[period].status == portal.AMBIGUOUS
        plans.append(
            (
                watermark,
                period,
                n_landed,
                is_ambiguous,
                href,
                href and _volume_url(inputs, href),
            )
        )
    schema = "watermark int, next_period int, n_landed bigint, ambiguous boolean, href string, url string"
    volumes = inputs.read(SNAPSHOT_ARCHIVES).filter(
        col("url").isin([url for *_, url in plans if url])
    )
    member_counts = (
        archives.list_archive_members(volumes)
        .groupBy("url", "period", "status")
        .count()
    )
    downloaded = (
        volumes.selectExpr("url", "true AS downloaded")
        .distinct()
        .join(member_counts, "url", "left")
    )
    summary = (
        create_small_df(inputs.spark, plans, schema)
        .join(downloaded, "url", "left")
        .groupBy("watermark", "next_period", "n_landed", "ambiguous", "href")
        .agg(
            expr(
                "coalesce(sum(count) FILTER (WHERE period >= next_period), 0) AS n_members"
            ),
            expr(
                f"bool_and(downloaded IS NOT NULL AND NOT status <=> '{archives.CORRUPT}') AS sound"
            ),
        )
    )
    n_files = expr(
        "if(n_landed > 0, n_landed, if(NOT ambiguous AND (href IS NULL OR sound), n_members, NULL))"
    )
    return summary.select(
        "watermark",
        "next_period",
        expr("if(n_landed > 0, 'local', 'portal') AS source"),
        when(n_files > 0, OK)
        .when(n_files == 0, NOTHING_NEW)
        .otherwise(ERROR)
        .alias("status"),
        col("href").alias("url"),
        n_files.alias("n_files"),
    )


def _choose_links(inputs: Inputs, periods: Sequence[int]) -> dict[int, Row]:
    page = portal.get_latest_page(inputs.read(PORTAL_PAGES))
    links = portal.select_archive(
        page, inputs.archive_stem, lit(list(periods))
    ).collect()
    defaults = dict.fromkeys(periods, Row(status=portal.NO_LINK, href=None))
    return defaults | {link.period: link for link in links}


def _volume_url(inputs: Inputs, href: str) -> str:
    """Return the `url` value that identifies a volume: its file name if read from a folder, otherwise `href`."""
    return (
        urlsplit(href).path.rpartition("/")[2]
        if SNAPSHOT_ARCHIVES in inputs.file_folders
        else href
    )


def _delivery_from_scan(
    inputs: Inputs, scan: DataFrame, name_col: str, origin_cols: Sequence[str]
) -> Delivery:
    """Parse and clean the scan once, keeping only the periods before the first one with an unreadable file."""
    cleaned = materialize(clean_snapshot(scan, inputs.spec), "cleaned")
    files = _build_file_listing(
        get_scan_files(cleaned, [name_col, "period", *origin_cols]),
        name_col,
        origin_cols,
    )
    file_error = when(
        col("status") != READABLE, concat_ws(" ", "status", "name", "origin")
    )
    errors, n_rows = run_concurrently(
        inputs.spark,
        lambda: dict(files.groupBy("period").agg(F.min(file_error)).collect()),
        lambda: dict(
            cleaned.groupBy("period").agg(count_if(col("record_no") > 0)).collect()
        ),
    )
    failed_period = min((period for period in errors if errors[period]), default=None)
    periods = sorted(
        period for period in errors if failed_period is None or period < failed_period
    )
    return Delivery(
        status=OK,
        periods=periods,
        rows=get_scan_records(cleaned).filter(col("period") <= max(periods, default=0)),
        n_rows=n_rows,
        order=[*origin_cols, "record_no"],
        failure=failed_period
        and LoadFailure(failed_period, "read", errors[failed_period]),
        files=files,
    )


def _build_file_listing(
    files: DataFrame, name_col: str, origin_cols: Sequence[str]
) -> DataFrame:
    return files.select(
        col(name_col).alias("name"),
        "period",
        "status",
        to_json(struct(*origin_cols)).alias("origin"),
    )
