"""Date expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# Timestamp format of the news feed, e.g. 2024-01-06T02:30:00+0000.
PUBLICATION_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]([01]\d|2[0-3])[0-5]\d\z"


def parse_publication_date(timestamp_col: str) -> Column:
    """Extract the date from a feed timestamp without time zone conversion; null if the timestamp is invalid."""
    return F.when(
        F.col(timestamp_col).rlike(PUBLICATION_TIME_PATTERN),
        F.substring(timestamp_col, 1, 10).try_cast("date"),
    )


def to_local_date(timestamp_col: Column | str, time_zone: str = "UTC") -> Column:
    """Convert a timestamp to its local date in ``time_zone``."""
    seconds = F.unix_seconds(F.from_utc_timestamp(timestamp_col, time_zone))
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def previous_local_day(timestamp_col: Column | str, time_zone: str) -> Column:
    """Return the day before the timestamp's local date in ``time_zone``, accounting for daylight saving time."""
    return F.date_sub(to_local_date(timestamp_col, time_zone), 1)


def next_business_day(date_col: Column | str) -> Column:
    """Return the next weekday (Monday to Friday). Holidays are not skipped."""
    weekday = F.weekday(date_col)
    return F.date_add(date_col, F.when(weekday >= 4, 7 - weekday).otherwise(1))


def format_date_key(date_col: Column | str, pattern: str = "yyyyMMdd") -> Column:
    """Format a date as the string used in feed requests."""
    return F.date_format(date_col, pattern)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive; no rows if the range is reversed."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def explode_month_range(start: Column, end: Column) -> Column:
    """Generate the first day of each month that overlaps the range; no rows if the range is reversed."""
    months = F.sequence(
        month_start(start), month_start(end), F.expr("interval 1 month")
    )
    return F.explode(F.when(start <= end, months))


def is_in_period(date_col: str, year: int, month: int | None = None) -> Column:
    """Check whether a date is in the given year or month, using a range filter to allow predicate pushdown."""
    start = date(year, month or 1, 1)
    end_exclusive = (
        date(year + 1, 1, 1) if month in (None, 12) else date(year, month + 1, 1)
    )
    return (F.col(date_col) >= start) & (F.col(date_col) < end_exclusive)
