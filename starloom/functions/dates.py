"""Calendar and clock attributes of invoice times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.rules import DAY_PARTS, NIGHT_LABEL


def date_key(col: Column) -> Column:
    """Integer YYYYMMDD of a date or timestamp."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def time_key(ts: Column) -> Column:
    """Hour of day 0..23; minutes are dropped."""
    return F.hour(ts).cast("int")


def day_of_week(d: Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def is_weekend(d: Column) -> Column:
    return day_of_week(d).isin(6, 7)


def time_of_day(hour: Column) -> Column:
    """Part-of-day label of an hour."""
    expr = None
    for lo, hi, label in DAY_PARTS:
        cond = (hour >= lo) & (hour <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NIGHT_LABEL)


def calendar_columns(d: Column) -> list[Column]:
    """The dim_date attributes of a date column, in table order."""
    return [
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        day_of_week(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    ]


def month_start(col: Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(col), "month")


def hour_start(ts: Column) -> Column:
    """The clock hour of a timestamp_ntz, built from its fields so no time zone applies."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def week_start(col: Column) -> Column:
    """Monday of the week of a date or timestamp_ntz."""
    d = F.to_date(col)
    return F.date_sub(d, F.weekday(d))
