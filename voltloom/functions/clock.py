"""Time arithmetic in UTC on epoch microseconds, whatever the session's time zone is."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltloom.functions.exact import FixedPoint, divide_truncated

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# How often devices report, the length of a reporting window, and how late a streamed row may be.
READING_INTERVAL = timedelta(seconds=30)
WINDOW_DURATION = timedelta(minutes=15)
ALLOWED_LATENESS = timedelta(minutes=15)


def to_micros(length: timedelta) -> int:
    """A length of time in microseconds."""
    return length // timedelta(microseconds=1)


def to_interval_string(length: timedelta) -> str:
    """A length of time as the text that windows, watermarks and triggers take."""
    return f"{to_micros(length)} microseconds"


def period_index(time: Column | str, length: timedelta) -> Column:
    """The number of the epoch-aligned period that holds `time`; negative before 1970."""
    instant = F.unix_micros(time)
    return divide_truncated(
        instant - F.pmod(instant, F.lit(to_micros(length))), to_micros(length)
    )


def period_start(time: Column | str, length: timedelta) -> Column:
    """The start of the epoch-aligned period that holds `time`."""
    instant = F.unix_micros(time)
    return F.timestamp_micros(instant - F.pmod(instant, F.lit(to_micros(length))))


def overlapping_periods(
    time: Column | str, before: timedelta, after: timedelta, length: timedelta
) -> Column:
    """The numbers of all periods that overlap `[time - before, time + after]`, as an array."""
    return F.sequence(
        period_index(shift_timestamp(time, -before), length),
        period_index(shift_timestamp(time, after), length),
    )


def shift_timestamp(time: Column | str, offset: timedelta) -> Column:
    """`time` moved by elapsed time, which daylight saving cannot stretch."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_second_minutes(start: Column | str, end: Column | str) -> FixedPoint:
    """Minutes from `start` to `end` to two places, with both cut down to whole seconds."""
    return FixedPoint(F.unix_seconds(end) - F.unix_seconds(start)).divide(60, 2)


def utc_date(time: Column | str) -> Column:
    """The UTC calendar date of `time`."""
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))
