"""Helpers for periods: calendar months encoded as YYYYMM integers."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import last_day, lit, make_date, regexp_extract, when

_PERIOD_PATTERN = r"\A(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])\z"


def parse_period(text: Column) -> Column:
    """Parse a YYYYMM string as a period, returning null if it is not a valid month."""
    return when(text.rlike(_PERIOD_PATTERN), text.try_cast("int"))


def period_from_name(file_name: Column) -> Column:
    """Extract the period from a landing file name ending in YYYYMM.csv, returning null for other names."""
    return parse_period(regexp_extract(file_name, r"([0-9]{6})\.csv\z", 1))


def period_from_member_name(member_name: Column) -> Column:
    """Extract the period from the first six consecutive digits of an archive member's name."""
    return parse_period(regexp_extract(member_name, r"[0-9]{6}", 0))


def period_of(date_col: Column) -> Column:
    return F.year(date_col) * 100 + F.month(date_col)


def period_start(period: Column) -> Column:
    return make_date((period / 100).cast("int"), period % 100, lit(1))


def period_end(period: Column) -> Column:
    return last_day(period_start(period))


def shift_period(period: Column, months: int) -> Column:
    """Shift a period by `months` (backwards if negative), handling year boundaries."""
    return period_of(F.add_months(period_start(period), months))


def add_months(period: int, months: int) -> int:
    """Shift a period by `months`, like `shift_period` but for a Python int."""
    year, month = divmod(period // 100 * 12 + period % 100 - 1 + months, 12)
    return year * 100 + month + 1


def period_bounds(period: int) -> tuple[date, date]:
    """Return the first and last day of a period. Raises ValueError if it is not a valid month."""
    first_day = date(period // 100, period % 100, 1)
    return first_day, first_day.replace(
        day=monthrange(first_day.year, first_day.month)[1]
    )


def period_range(start: int, end: int) -> list[int]:
    """List all periods from `start` to `end`, inclusive."""
    return [period for period in range(start, end + 1) if 1 <= period % 100 <= 12]
