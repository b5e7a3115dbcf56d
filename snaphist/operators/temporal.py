"""Point-in-time queries on a history table. Corrupt histories with overlapping intervals are supported."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, expr, last, lit

from snaphist.functions.columns import select_columns, struct_of
from snaphist.operators.partitioning import attach
from snaphist.operators.versions import has_valid_interval
from snaphist.spec import SnapshotSpec
from snaphist.storage.scratch import materialize

# Dates are grouped into buckets of 2**level days. The largest bucket spans over 10,000 years.
_LEVELS = "explode(sequence(0, 22)) AS level"


def history_as_of(
    history: DataFrame, spec: SnapshotSpec, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return each key's version as of each given date, with the number of rows valid on that date.

    Overlaps are resolved by latest start date, then latest end date, then greatest tracked values.
    """
    active_versions = history.withColumn(
        "as_of", explode(lit(sorted(set(as_of_dates))))
    ).filter(col("as_of").between(col(spec.valid_from), col(spec.valid_to)))
    latest = active_versions.groupBy("as_of", spec.key).agg(
        F.max(struct_of([spec.valid_from, spec.valid_to, *spec.tracked])).alias(
            "version"
        ),
        count("*").alias("n_covering"),
    )
    columns = ["as_of", *spec.business, spec.valid_from, spec.valid_to, "n_covering"]
    return select_columns(latest.select("*", "version.*"), columns)


def point_in_time_join(
    records: DataFrame,
    history: DataFrame,
    spec: SnapshotSpec,
    date_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Join each record to the version valid on its `date_col`, adding the start date, `columns` and `n_matches`.

    Overlaps are resolved by latest start date, then greatest values. Versions are resolved once per key
    and date, so the join never fans out and skewed partitions can be split.
    """
    intervals = history.filter(has_valid_interval(spec)).select(
        spec.key,
        col(spec.valid_from).alias("start"),
        date_add(spec.valid_to, 1).alias("stop"),
        struct_of([spec.valid_from, *columns]).alias("version"),
    )
    matches = materialize(
        _sweep_intervals(
            intervals,
            records.select(spec.key, col(date_col).alias("day")).dropna(),
            spec.key,
        ),
        "days",
    )
    resolved = matches.filter("version IS NOT NULL")
    unresolved = matches.filter("version IS NULL").drop("version")
    if not unresolved.isEmpty():
        resolved = resolved.unionByName(
            _search_buckets(intervals, unresolved, spec.key)
        )
    resolved = resolved.select(
        spec.key, col("day").alias(date_col), "n_matches", "version.*"
    )
    return attach(records, resolved, [spec.key, date_col]).fillna(0, ["n_matches"])


def _sweep_intervals(
    intervals: DataFrame, query_dates: DataFrame, key: str
) -> DataFrame:
    """Return query dates covered by an interval, with `n_matches` as a running sum of +1 per start and -1 per stop.

    `version` is the greatest of the most recently started versions, or null if it has already ended. Events
    are aggregated by day first, so a key's window is bounded by its distinct dates, not its row count.
    """
    events = (
        intervals.select(
            key,
            expr(
                "stack(2, start, 1, struct(version, stop), stop, -1, NULL) AS (day, step, begun)"
            ),
        )
        .unionByName(
            query_dates.withColumn("is_asked", lit(True)), allowMissingColumns=True
        )
        .groupBy(key, "day")
        .agg(
            F.sum("step").alias("step"),
            F.max("begun").alias("begun"),
            F.max("is_asked").alias("is_asked"),
        )
    )
    date_window = Window.partitionBy(key).orderBy("day")
    states = events.withColumns(
        {
            "n_matches": F.sum("step").over(date_window),
            "begun": last("begun", ignorenulls=True).over(date_window),
        }
    )
    version = expr("if(begun.stop > day, begun.version, NULL) AS version")
    return states.filter("is_asked AND n_matches > 0").select(
        key, "day", "n_matches", version
    )


def _search_buckets(
    intervals: DataFrame, query_dates: DataFrame, key: str
) -> DataFrame:
    """Resolve `version` for dates on which a newer interval has ended but an older one is still valid.

    An interval is covered by the first and last buckets it fully contains at each level. Each interval is
    therefore indexed under only a few buckets, and each date probes its own bucket at every level.
    """
    levels = attach(
        intervals, query_dates.select(key).distinct(), [key], "left_semi"
    ).selectExpr("*", _LEVELS)
    bucket_ranges = levels.selectExpr(
        "*",
        "shiftright(unix_date(start) - 1, level) + 1 AS first",
        "shiftright(unix_date(stop), level) - 1 AS last",
    )
    indexed = bucket_ranges.filter("first <= last").withColumn(
        "bucket", expr("explode(array(first, last))")
    )
    latest = F.max("version").alias("version")
    probes = query_dates.selectExpr("*", _LEVELS).withColumn(
        "bucket", expr("shiftright(unix_date(day), level)")
    )
    matches = attach(
        probes,
        indexed.groupBy(key, "level", "bucket").agg(latest),
        [key, "level", "bucket"],
        "inner",
    )
    return matches.groupBy(key, "day", "n_matches").agg(latest)
