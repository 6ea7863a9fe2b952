"""Date arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc`, `timestamp_diff` and `unix_timestamp` convert these values through the session time zone and give
wrong results around DST transitions, so the expressions here use dates and plain subtraction instead.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_sub,
    datediff,
    dayofweek,
    element_at,
    expr,
    extract,
    lit,
    rint,
    trunc,
)

from crossfoot.functions.columns import ColumnOrName, as_column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
_UNBOUNDED_INTERVAL = timedelta(days=10_000_000)

MONTH_NAMES = "January February March April May June July August September October November December".split()


def subtract_period(
    as_of: datetime, *, years: int = 0, months: int = 0, days: int = 0
) -> datetime:
    """Subtract a period from `as_of`, keeping the time of day and clamping to the end of the month if needed."""
    year, month = divmod(12 * (as_of.year - years) + as_of.month - 1 - months, 12)
    day = min(as_of.day, calendar.monthrange(year, month + 1)[1])
    return as_of.replace(year=year, month=month + 1, day=day) - timedelta(days=days)


def start_of_day(as_of: datetime) -> datetime:
    """Truncate `as_of` to midnight."""
    return datetime.combine(as_of.date(), time.min)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. Plain `lit` would apply the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_lit(value: timedelta) -> Column:
    """Return an interval literal."""
    return expr(f"INTERVAL {value // timedelta(microseconds=1)} MICROSECONDS")


def is_since(
    column: ColumnOrName,
    as_of: datetime,
    *,
    years: int = 0,
    months: int = 0,
    days: int = 0,
) -> Column:
    """Return true at or after `as_of` minus the period. There is no upper bound, so future-dated rows match."""
    return as_column(column) >= timestamp_ntz_lit(
        subtract_period(as_of, years=years, months=months, days=days)
    )


def to_calendar_date(column: ColumnOrName) -> Column:
    """Cast a timestamp to its calendar date."""
    return as_column(column).cast("date")


def days_since(origin: date, column: ColumnOrName) -> Column:
    """Return the number of calendar days from `origin` to the value's date."""
    return datediff(column, lit(origin))


def week_start(column: ColumnOrName) -> Column:
    """Return the Sunday on or before the value."""
    day = to_calendar_date(column)
    return date_sub(day, dayofweek(day) - 1)


def month_start(column: ColumnOrName) -> Column:
    """Return the first day of the value's month."""
    return trunc(to_calendar_date(column), "month")


def month_name(month_number: ColumnOrName) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return element_at(lit(MONTH_NAMES), as_column(month_number))


def calendar_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the day boundaries crossed: 23:00 to 01:00 on the next day is 1."""
    return datediff(end, start)


def whole_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count elapsed 24-hour days, rounded down: 23:00 to 01:00 on the next day is 0, and the reverse is -1."""
    # Extracting days truncates toward zero, so add a large offset to make the interval positive and get the floor.
    shifted = as_column(end) - as_column(start) + interval_lit(_UNBOUNDED_INTERVAL)
    return extract(lit("DAY"), shifted) - _UNBOUNDED_INTERVAL.days


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional hours."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
    return rint(seconds * 1e6) / 3600e6


def time_bucket(column: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp. `width` must be in whole seconds."""
    seconds = (as_column(column) - timestamp_ntz_lit(datetime.min)).cast("long")
    return call_function("div", seconds, lit(width // timedelta(seconds=1)))


def time_bucket_start(bucket: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return timestamp_ntz_lit(datetime.min) + interval_lit(width) * as_column(bucket)


def clock_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute boundaries crossed: 10:00:59 to 10:01:01 is 1."""
    return time_bucket(end, MINUTE) - time_bucket(start, MINUTE)
