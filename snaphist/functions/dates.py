"""Date parsing, validation and timestamp-to-date conversion."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    substring,
    try_to_date,
    unix_seconds,
    when,
)

from snaphist.functions.periods import period_end

# Earlier dates are typos, such as the year 0201, and are out of range for a nanosecond timestamp.
EARLIEST_DATE = "1677-09-22"

_SECONDS_PER_DAY = 86_400


def parse_date_prefix(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse the first ten characters as YYYY-MM-DD, returning null if invalid or before EARLIEST_DATE.

    `other_formats` are fallback datetime patterns, such as `dd/MM/yyyy`, tried in order.
    """
    prefix = substring(text, 1, 10)
    iso_date = when(
        text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}") & (text >= EARLIEST_DATE),
        prefix.try_cast("date"),
    )
    fallbacks = [try_to_date(prefix, pattern) for pattern in other_formats]
    return coalesce(
        iso_date, *(when(fallback >= EARLIEST_DATE, fallback) for fallback in fallbacks)
    )


def null_future_date(
    date_col: Column, period: Column, allow_month_end: bool = False
) -> Column:
    """Null out dates after the snapshot `period`, and on its last day unless `allow_month_end` is set."""
    last_day = period_end(period)
    return when(
        date_col <= last_day if allow_month_end else date_col < last_day, date_col
    )


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )
