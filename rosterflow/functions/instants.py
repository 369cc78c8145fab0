"""Date and time arithmetic in UTC. Unlike Spark's built-in date functions, these ignore the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.text import ColumnOrName

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def count_whole_intervals(elapsed_micros: Column, interval: timedelta) -> Column:
    """Divide the elapsed time by ``interval``, rounding towards negative infinity."""
    return F.call_function(
        "div",
        elapsed_micros - F.pmod(elapsed_micros, to_micros(interval)),
        F.lit(to_micros(interval)),
    )


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def period_number(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the Unix epoch."""
    return count_whole_intervals(F.unix_micros(timestamp), period)


def period_start(period_index: Column, period: timedelta) -> Column:
    """Return the start timestamp for a period index from ``period_number``."""
    return F.timestamp_micros(period_index * to_micros(period))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's hour in UTC, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR), 24)


def age_in_years(date_of_birth: ColumnOrName, as_of: date) -> Column:
    """Return the age in whole years as of the given date."""
    is_before_birthday = (
        F.month(date_of_birth) * 100 + F.dayofmonth(date_of_birth)
        > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(date_of_birth) - is_before_birthday.cast("int")
