"""Time expressions that do not depend on the session time zone.

Event times are wall-clock UTC ``timestamp_ntz`` values.  Times recovered from
ids (first 8 hex digits = epoch seconds) or epoch milliseconds are built by
adding seconds to the NTZ epoch, so the result is the same whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"
HEX8 = "^[0-9a-fA-F]{8}"


def ntz(value: str | dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; dates mean their midnight."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def epoch_seconds(day: dt.date) -> int:
    """UTC epoch seconds of a day's midnight."""
    return calendar.timegm(day.timetuple())


def seconds_to_time(seconds: Column) -> Column:
    """UTC wall-clock time of epoch seconds."""
    return F.timestamp_add("SECOND", seconds, ntz(_EPOCH))


def hex_prefix_seconds(id_col: Column) -> Column:
    """Epoch seconds held by an id's first 8 hex digits (either case); NULL when it has none."""
    return F.when(id_col.rlike(HEX8), F.conv(F.substring(id_col, 1, 8), 16, 10).cast("long"))


def id_time(id_col: Column) -> Column:
    """Creation time encoded in an id, or NULL for ids that cannot carry one."""
    return seconds_to_time(hex_prefix_seconds(id_col))


def ms_to_time(ms: Column) -> Column:
    """Epoch milliseconds cut to whole seconds, as UTC wall-clock time."""
    return seconds_to_time(ms_to_seconds(ms))


def ms_to_seconds(ms: Column) -> Column:
    """Epoch milliseconds to whole seconds, truncating toward zero.  The double
    quotient is exact enough: a fractional part is at least 0.001, far above
    its rounding error, so truncation never crosses a whole second."""
    return (ms / 1000).cast("long")


def day_in(day: Column, start: dt.date, end: dt.date) -> Column:
    """``start <= day <= end`` on a date column."""
    return (day >= F.lit(start)) & (day <= F.lit(end))


def time_in(ts: Column, start: dt.date | dt.datetime, end_exclusive: dt.date | dt.datetime) -> Column:
    """``start <= ts < end_exclusive`` on a timestamp column; prunable at the scan."""
    return (ts >= ntz(start)) & (ts < ntz(end_exclusive))


def month_start(day: Column) -> Column:
    """First day of ``day``'s calendar month."""
    return F.trunc(day, "month")


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(day, "week")


def pay_period_end(day: Column, close_day: int = 25) -> Column:
    """Closing date of the pay period holding ``day``: periods run from the day after
    ``close_day`` of one month to ``close_day`` of the next."""
    same_month = F.make_date(F.year(day), F.month(day), F.lit(close_day))
    return F.when(F.dayofmonth(day) > close_day, F.add_months(same_month, 1)).otherwise(same_month)
