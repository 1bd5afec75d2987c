"""Date keys and calendar parts."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    lpad,
    month,
    quarter,
    to_date,
    trunc,
    year,
)

# A row is late if it arrives at least this many calendar days after its load date.
LATE_AFTER_DAYS = 2


def date_key(date: Column | str) -> Column:
    """Convert a date column to an integer yyyymmdd date key."""
    return (year(date) * 10_000 + month(date) * 100 + dayofmonth(date)).cast("bigint")


def key_of_day(day: datetime.date) -> int:
    """Convert a Python date to an integer yyyymmdd date key."""
    return day.year * 10_000 + day.month * 100 + day.day


def date_of_key(key: Column | str) -> Column:
    """Convert an integer yyyymmdd date key to a date."""
    return to_date(lpad(key, 8, "0"), "yyyyMMdd")


def extract_date_parts(date: Column | str) -> dict[str, Column]:
    """Return the year, quarter, month and day of a date, keyed by name."""
    return {
        "year": year(date),
        "quarter": quarter(date),
        "month": month(date),
        "day": dayofmonth(date),
    }


def month_start(date: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(date, "month")


def calendar_months_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar months from `start_date` to `end_date`."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def is_late(received_at: Column | str, load_date: Column | str) -> Column:
    """Return whether a row arrived after the reporting cutoff for its load date."""
    return datediff(received_at, load_date) >= LATE_AFTER_DAYS
