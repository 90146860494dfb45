"""Calendar attributes of a date column.

The calendar follows ISO weeks, numbers days of the week from 0 (Sunday) to 6
(Saturday), and has a fiscal year that starts in February: January belongs to
month 12 of the previous fiscal year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 2


def day_of_week(d: Column) -> Column:
    """0 = Sunday ... 6 = Saturday."""
    return F.dayofweek(d) - 1


def month_name(d: Column, short: bool = False) -> Column:
    return F.date_format(d, "MMM" if short else "MMMM")


def day_name(d: Column, short: bool = False) -> Column:
    return F.date_format(d, "EEE" if short else "EEEE")


def fiscal_year(d: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """Year in which the fiscal year containing ``d`` starts."""
    return F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1)


def fiscal_month(d: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """1 for the start month of the fiscal year, 12 for the month before it."""
    return F.when(F.month(d) >= start_month, F.month(d) - (start_month - 1)) \
        .otherwise(F.month(d) + (13 - start_month))


def year_month(d: Column) -> Column:
    """'2021-01'."""
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0"))


def is_weekend(d: Column) -> Column:
    return day_of_week(d).isin(0, 6)


def is_month_start(d: Column) -> Column:
    return d == F.trunc(d, "month")


def is_month_end(d: Column) -> Column:
    return d == F.last_day(d)


def is_year_start(d: Column) -> Column:
    return d == F.trunc(d, "year")


def is_year_end(d: Column) -> Column:
    return d == F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1)


def in_range(d: Column, start: dt.date, end: dt.date) -> Column:
    """``start <= d < end``; NULL dates give false."""
    return F.coalesce((d >= F.lit(start)) & (d < F.lit(end)), F.lit(False))


def ts_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, the type of every audit and validity time."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def now_column(now: dt.datetime | str | Column | None) -> Column:
    """The run time as ``timestamp_ntz``: the given value, or the session's clock."""
    if now is None:
        return F.localtimestamp()
    if isinstance(now, Column):
        return now.cast("timestamp_ntz")
    return ts_literal(now)
