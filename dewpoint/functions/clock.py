"""UTC calendar arithmetic on epoch milliseconds.

Integer arithmetic keeps every window, date and label independent of the session time zone.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_millis,
    unix_date,
    unix_millis,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

WATERMARK_DELAY_MS = 5 * SECOND_MS


def floor_to(epoch_ms: Column | str, window_ms: Column | int) -> Column:
    """Round `epoch_ms` down to the start of its epoch-aligned window, in epoch milliseconds."""
    epoch_ms = col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return epoch_ms - pmod(epoch_ms, lit(window_ms))


def window_start(epoch_ms: Column | str, window_ms: Column | int) -> Column:
    """Return the start timestamp of the epoch-aligned window containing `epoch_ms`."""
    return timestamp_millis(floor_to(epoch_ms, window_ms))


def is_before(timestamp_col: str, epoch_ms: int) -> Column:
    """Check whether a timestamp column is before `epoch_ms`. Supports predicate pushdown."""
    return col(timestamp_col) < timestamp_millis(lit(epoch_ms))


def to_epoch_day(day: datetime.date) -> int:
    """Convert a date to days since the epoch."""
    return (day - datetime.date(1970, 1, 1)).days


def is_on_day(timestamp_col: str, day: datetime.date) -> Column:
    """Check whether a timestamp column falls on a UTC date. Supports predicate pushdown."""
    start_ms = to_epoch_day(day) * DAY_MS
    return ~is_before(timestamp_col, start_ms) & is_before(
        timestamp_col, start_ms + DAY_MS
    )


def period_index(epoch_ms: Column | str, period_ms: int) -> Column:
    """Return the number of whole periods between the epoch and `epoch_ms`."""
    return (floor_to(epoch_ms, period_ms) / period_ms).cast("long")


def utc_date_from_millis(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(period_index(epoch_ms, DAY_MS).cast("int"))


def utc_date_from_timestamp(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return utc_date_from_millis(unix_millis(timestamp))


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format a timestamp as 24-hour `HH:mm` in UTC."""
    minute_of_day = pmod(period_index(unix_millis(timestamp), MINUTE_MS), lit(24 * 60))
    parts = (floor(minute_of_day / 60), minute_of_day % 60)
    return concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))


def parse_time_of_day(date: Column | str, time_of_day: Column | str) -> Column:
    """Build a timestamp from a UTC date and an `HH:mm` string. Inverse of `format_time_of_day`."""
    hour, minute = (substring(time_of_day, start, 2).cast("long") for start in (1, 4))
    epoch_day = unix_date(date).cast("long")
    return timestamp_millis(epoch_day * DAY_MS + hour * HOUR_MS + minute * MINUTE_MS)


def format_duration(duration_ms: int) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration_ms} milliseconds"
