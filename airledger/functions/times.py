"""Timestamp arithmetic. The session time zone is UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def floor_to_interval(ts: Column | str, seconds: int) -> Column:
    """Round `ts` down to the start of its epoch-aligned interval of length `seconds`."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, seconds * MICROS_PER_SECOND))


def hour_start(ts: Column | str) -> Column:
    """Truncate `ts` to the hour."""
    return floor_to_interval(ts, 3600)


def is_whole_hour(ts: Column | str) -> Column:
    """Return whether `ts` is exactly on the hour."""
    return F.pmod(F.unix_micros(ts), MICROS_PER_HOUR) == 0


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month containing `ts`."""
    return F.trunc(F.to_date(ts), "month")


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add a whole number of hours to `ts`."""
    return F.timestamp_micros(F.unix_micros(ts) + hours * MICROS_PER_HOUR)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from `start` to `end` in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from `start` to `end` in seconds, rounded down."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def round_to_second(ts: Column | str) -> Column:
    """Round `ts` half up to seconds, the precision of stored packet timestamps."""
    return floor_to_interval(
        F.timestamp_micros(F.unix_micros(ts) + MICROS_PER_SECOND // 2), 1
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds from a node's clock to a timestamp, rounded half up to seconds."""
    return F.timestamp_seconds(F.floor((F.floor(millis) + 500) / 1000))
