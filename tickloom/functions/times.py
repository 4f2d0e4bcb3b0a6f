"""Time arithmetic on epoch microseconds, so days and hours are UTC in any session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    unix_micros,
)

from tickloom.functions.columns import ColumnOrName, floor_div

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(time: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the `interval`-sized bucket containing `time`, counted from the epoch."""
    return floor_div(unix_micros(time), micros(interval))


def floor_time(time: ColumnOrName, interval: timedelta) -> Column:
    """Round `time` down to the start of its `interval`-sized bucket."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(interval))))


def is_whole_minute(time: ColumnOrName) -> Column:
    return unix_micros(time) % micros(MINUTE) == 0


def shift_time(time: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed `duration` to `time`, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(time) + micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed whole milliseconds, rounded towards negative infinity."""
    return floor_div(micros_between(start, end), micros(MILLISECOND))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / micros(SECOND)


def utc_date(time: ColumnOrName) -> Column:
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def day_label(time: ColumnOrName) -> Column:
    """Format `time` as a UTC date, e.g. 2024-03-01."""
    return utc_date(time).cast("string")


def hour_label(time: ColumnOrName, separator: str = "T") -> Column:
    """The UTC hour, as in 2024-03-01T05."""
    hour = pmod(time_bucket(time, HOUR), lit(24)).cast("string")
    return concat(day_label(time), lit(separator), lpad(hour, 2, "0"))


def hour_from_label(label: ColumnOrName) -> Column:
    """Parse an `hour_label` string into the timestamp at the start of that hour."""
    return concat(label, lit(":00:00Z")).try_cast("timestamp")
