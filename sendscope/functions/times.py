"""Date and time expressions that are independent of the session time zone.

Jobs use timezone-naive timestamps interpreted as UTC. Only the published event table stores
timezone-aware timestamps; ``utc_instant`` and ``utc_time`` convert between the two.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sendscope.functions.draws import uniform_int


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return midnight(date(1970, 1, 1))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def utc_instant(time: Column) -> Column:
    """Convert a timezone-naive UTC timestamp to a timezone-aware timestamp."""
    return F.timestamp_seconds(seconds_between(_epoch(), time))


def utc_time(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a timezone-naive UTC timestamp."""
    return _epoch() + F.unix_micros(instant) * F.lit(timedelta(microseconds=1))


def event_day(time: Column | str = "event_date") -> Column:
    """Return the date part of a timestamp."""
    return F.to_date(time)


def month_start(time: Column | str = "event_date") -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(event_day(time), "month")


def month_label(time: Column | str = "event_date") -> Column:
    """Format a timestamp as a ``yyyy-MM`` partition value, or ``undated`` if it is null."""
    return F.coalesce(F.date_format(event_day(time), "yyyy-MM"), F.lit("undated"))


def week_start(time: Column | str = "event_date") -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(event_day(time), "week")


def at_time_of_day(day: Column, hour: Column | int, minute: Column | int = 0) -> Column:
    """Combine a date, hour and minute into a timestamp."""
    offset = F.make_dt_interval(
        F.lit(0), F.lit(hour).cast("int"), F.lit(minute).cast("int")
    )
    return day.cast("timestamp_ntz") + offset


def time_bucket_start(time: Column | str, minutes: int) -> Column:
    """Floor ``time`` to a bucket of ``minutes`` minutes, with buckets restarting at midnight."""
    minute_of_day = F.hour(time) * 60 + F.minute(time)
    return at_time_of_day(event_day(time), 0, minute_of_day - minute_of_day % minutes)


def date_window(
    as_of: date,
    years_back: int,
    days_range: tuple[int, int],
    start_draw: Column,
    length_draw: Column,
) -> tuple[Column, Column]:
    """Sample a start and end date.

    The start is within ``years_back`` years up to ``as_of``. ``days_range`` bounds the duration.
    """
    latest_start = F.lit(as_of)
    lookback_days = F.datediff(
        latest_start, F.add_months(latest_start, -12 * years_back)
    )
    start = F.date_sub(
        latest_start, uniform_int(0, lookback_days, start_draw).cast("int")
    )
    return start, F.date_add(start, uniform_int(*days_range, length_draw).cast("int"))
