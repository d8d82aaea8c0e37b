"""Helpers for UTC hour, day and month buckets and for reporting periods.

Buckets are computed from epoch seconds. Unlike ``date_trunc`` and ``to_date``, this does
not depend on the session time zone.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start and end of the trailing year (both at midnight), in days before the first of the month.
TRAILING_YEAR_DAYS_BACK = (366, 1)

MICROS_PER_DAY = 86_400_000_000


def utc_day_sql(timestamp: str) -> str:
    """Return the SQL expression for the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    seconds = f"unix_seconds({timestamp})"
    return F.expr(f"timestamp_seconds({seconds} - pmod({seconds}, 3600))")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(utc_day_sql(timestamp))


def utc_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.expr(f"trunc({utc_day_sql(timestamp)}, 'month')")


def local_day(timestamp: str, zone: str) -> Column:
    """Return the local date of a timestamp in time zone ``zone``."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, zone))
    return F.date_from_unix_date(F.floor(local_seconds / 86400).cast("int"))


def day_start(day: str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.expr(f"timestamp_seconds(unix_date({day}) * 86400L)")


def to_aware_datetime(value: date | datetime) -> datetime:
    """Convert to an aware datetime, treating dates as midnight UTC and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min, UTC)
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def trailing_year_bounds(as_of: date) -> tuple[date, date]:
    """Return the trailing year's start and end dates. Both bounds are at midnight, inclusive."""
    start, end = (
        month_start(as_of) - timedelta(days) for days in TRAILING_YEAR_DAYS_BACK
    )
    return start, end
