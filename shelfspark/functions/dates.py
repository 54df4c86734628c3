"""Date and time expressions over ``timestamp_ntz`` columns, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.numbers import column
from shelfspark.policy import Period


def timestamp_ntz_literal(text: str | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Takes a string because a datetime would be interpreted as local time."""
    return F.lit(text).cast("timestamp_ntz")


def start_of_day(day: date) -> Column:
    """Return the timestamp for midnight at the start of ``day``."""
    return timestamp_ntz_literal(day.isoformat())


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return F.make_dt_interval(F.lit(count))


def in_period(ts: Column | str, period: Period) -> Column:
    """Check whether a timestamp is in a period, using a range on the raw column to allow predicate pushdown."""
    ts = column(ts)
    return (ts >= start_of_day(period.first)) & (
        ts < start_of_day(period.last + timedelta(days=1))
    )


def in_any_period(ts: Column | str, periods: Sequence[Period]) -> Column:
    """Check whether a timestamp is in any of the given periods."""
    return reduce(or_, [in_period(ts, period) for period in periods])


def date_of(ts: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return column(ts).cast("date")


def week_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(date_of(ts), "week")


def month_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(date_of(ts), "month")


def month_index(ts: Column | str) -> Column:
    """Return a month index whose differences count calendar month boundaries: 31 January to 1 February is 1."""
    return F.year(ts) * 12 + F.month(ts)


def hour_of_week(ts: Column | str) -> Column:
    """Return the number of hours since Monday 00:00, from 0 to 167."""
    return F.weekday(ts) * 24 + F.hour(ts)
