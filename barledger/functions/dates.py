"""Date and time expressions that do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

# The start date of a full backfill, and the watermark of a series that has never been loaded.
FLOOR_DATE = date(1900, 1, 1)


def date_literal(day: date) -> Column:
    """Return a date literal, built from a string to avoid time zone conversion."""
    return expr(f"DATE '{day.isoformat()}'")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def time_slot(timestamp: str, seconds: int) -> Column:
    """Return the index of the fixed-length time bucket that contains a timestamp."""
    return expr(f"floor(unix_seconds({timestamp}) / {seconds})")


def seconds_between(start: str, end: str) -> Column:
    """Return the difference between two timestamps in whole seconds."""
    return expr(f"unix_seconds({end}) - unix_seconds({start})")
