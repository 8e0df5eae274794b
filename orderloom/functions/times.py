"""Date and ``timestamp_ntz`` helpers. All are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, rint, trunc

MICROS_PER_HOUR = 3_600_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how all timestamps are stored."""
    return datetime.now(UTC).replace(tzinfo=None)


def utc_today() -> date:
    """Return the current UTC date."""
    return utc_now().date()


def timestamp_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def date_literal(day: date) -> Column:
    """Build a date literal. ``F.lit`` cannot handle very early dates such as ``date.min``."""
    return expr(f"DATE '{day.isoformat()}'")


def day_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(day_of(column), "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in whole microseconds, as a double."""
    return rint((end - start).cast("decimal(18,6)").cast("double") * 1e6)


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional hours; negative if ``end`` is before ``start``."""
    return micros_between(start, end) / MICROS_PER_HOUR
