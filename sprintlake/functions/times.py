"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    dayofweek,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    trunc,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_literal(value: datetime) -> Column:
    """Create a timestamp literal. A naive ``value`` is interpreted as UTC, as it is in the tracker."""
    return lit(value if value.tzinfo else value.replace(tzinfo=UTC))


def end_of_day(day: date) -> Column:
    """Return midnight at the end of ``day``. Filters on it can be pushed down, unlike filters on :func:`utc_date`."""
    return timestamp_literal(datetime(day.year, day.month, day.day) + timedelta(days=1))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``. Divide by a unit constant such as ``HOUR`` to convert."""
    return unix_micros(end) - unix_micros(start)


def floor_time(timestamp: Column | str, unit: int) -> Column:
    """Truncate ``timestamp`` to a whole ``MINUTE``, ``HOUR`` or ``DAY``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(unit)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        (unix_micros(floor_time(timestamp, DAY)) / DAY).cast("int")
    )


def to_utc_ntz(column: str) -> Column:
    """Convert a timestamp column to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * unix_micros(`{column}`)"
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Sunday on or before the date of ``timestamp``."""
    day = utc_date(timestamp)
    return date_sub(day, dayofweek(day) - 1)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return trunc(utc_date(timestamp), "month")


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format ``timestamp`` in UTC with ``pattern``, returning an empty string for null.

    Uses ``to_csv`` because it accepts a time zone, whereas ``date_format`` always uses the session time zone.
    """
    formatted = to_csv(
        struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"}
    )
    return when(isnotnull(timestamp), formatted).otherwise("")
