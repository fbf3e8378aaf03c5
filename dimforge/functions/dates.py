"""Calendar attributes as column expressions of a ``date`` column, and time helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)  # end of an open-ended validity range

# Quarter names, first to fourth quarter.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]


def ts_lit(value: dt.datetime | str | None) -> Column:
    """A timestamp-without-time-zone literal (null for ``None``)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def _short(c: Column) -> Column:
    return c.cast("smallint")


def calendar_columns(d: Column) -> dict[str, Column]:
    """The 27 calendar attributes of date ``d`` (weeks start on Sunday, except the ISO week)."""
    day = F.dayofmonth(d)
    weekday = F.dayofweek(d)  # Sunday 1 .. Saturday 7
    month_first = F.trunc(d, "month")
    year_first = F.trunc(d, "year")
    quarter_first = F.trunc(d, "quarter")
    suffix = (
        F.when(day.isin(1, 21, 31), "st")
        .when(day.isin(2, 22), "nd")
        .when(day.isin(3, 23), "rd")
        .otherwise("th")
    )
    return {
        "day": _short(day),
        "day_suffix": suffix,
        "weekday": _short(weekday),
        "weekday_name": F.date_format(d, "EEEE"),
        "is_weekend": weekday.isin(1, 7),
        "dow_in_month": _short(F.floor((day - 1) / 7) + 1),
        "day_of_year": _short(F.dayofyear(d)),
        "week_of_month": _short(F.floor((day + F.dayofweek(month_first) - 2) / 7) + 1),
        "week_of_year": _short(F.floor((F.dayofyear(d) + F.dayofweek(year_first) - 2) / 7) + 1),
        "iso_week_of_year": _short(F.weekofyear(d)),
        "month": _short(F.month(d)),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": _short(F.quarter(d)),
        "quarter_name": F.element_at(F.lit(QUARTER_NAMES), F.quarter(d)),
        "year": F.year(d),
        "mmyyyy": F.date_format(d, "MMyyyy"),
        "month_year": F.date_format(d, "MMMyyyy"),
        "first_day_of_month": month_first,
        "last_day_of_month": F.last_day(d),
        "first_day_of_quarter": quarter_first,
        "last_day_of_quarter": F.last_day(F.add_months(quarter_first, 2)),
        "first_day_of_year": year_first,
        "last_day_of_year": F.make_date(F.year(d), F.lit(12), F.lit(31)),
        "first_day_of_next_month": F.date_add(F.last_day(d), 1),
        "first_day_of_next_year": F.make_date(F.year(d) + 1, F.lit(1), F.lit(1)),
    }


def half_year_start(d: Column) -> Column:
    """January 1 or July 1 of the half year holding ``d``."""
    return F.make_date(F.year(d), F.when(F.month(d) <= 6, 1).otherwise(7), F.lit(1))
