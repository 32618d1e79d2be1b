"""Calendar arithmetic for collection periods, all in UTC.

A collection week runs Wednesday to Tuesday. Week 1 of year Y starts on Y's
first Wednesday; days before it belong to the last week of Y-1. Days are
1-based days of the UTC calendar year. Everything is integer and date
arithmetic on native columns, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from countypulse.functions.columns import ColumnOrName, _col

SECONDS_PER_DAY = 86400


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def first_wednesday(year: ColumnOrName) -> Column:
    """Date of the first Wednesday of a year (the start of its week 1)."""
    return F.next_day(F.make_date(_col(year) - 1, F.lit(12), F.lit(31)), "Wed")


def week_start(year: ColumnOrName, week: ColumnOrName) -> Column:
    """First day (a Wednesday) of a collection week."""
    return F.date_add(first_wednesday(year), (_col(week) - 1) * 7)


def week_year(d: ColumnOrName) -> Column:
    """Year that owns the collection week holding date ``d``."""
    d = _col(d)
    y = F.year(d)
    return F.when(d >= first_wednesday(y), y).otherwise(y - 1)


def week_of(d: ColumnOrName) -> Column:
    """1-based collection week of date ``d`` within :func:`week_year`."""
    d = _col(d)
    return (F.floor(F.datediff(d, first_wednesday(week_year(d))) / 7) + 1).cast("int")


def week_of_in(d: ColumnOrName, year: int) -> Column:
    """Week of ``d`` counted from ``year``'s first Wednesday; null outside that year's weeks."""
    d = _col(d)
    n = F.datediff(d, first_wednesday(F.lit(year)))
    return F.when(week_year(d) == year, (F.floor(n / 7) + 1).cast("int"))


def day_of_year(d: ColumnOrName) -> Column:
    """1-based day of year of a date."""
    return F.dayofyear(_col(d)).cast("int")


def day_start(year: ColumnOrName, day: ColumnOrName) -> Column:
    """Date of a 1-based day of year."""
    return F.date_add(F.make_date(_col(year), F.lit(1), F.lit(1)), _col(day) - 1)


def with_week(df, ts: str = "ts", date_col: str = "date"):
    """Add ``year`` and ``week`` (collection week) columns from a timestamp column."""
    return (
        df.withColumn(date_col, utc_date(ts))
        .withColumn("year", week_year(date_col).cast("int"))
        .withColumn("week", week_of(date_col))
    )


def week_bounds(year: ColumnOrName, week: ColumnOrName) -> Column:
    """``struct(start, end)`` dates of a collection week, end exclusive."""
    start = week_start(year, week)
    return F.struct(start.alias("start"), F.date_add(start, 7).alias("end"))


def day_bounds(year: ColumnOrName, day: ColumnOrName) -> Column:
    """``struct(start, end)`` epoch seconds (UTC) of a 1-based day of year, end exclusive."""
    d = F.unix_date(day_start(year, day)).cast("long") * SECONDS_PER_DAY
    return F.struct(d.alias("start"), (d + SECONDS_PER_DAY).alias("end"))


def year_bounds(year: ColumnOrName) -> Column:
    """``struct(start, end)`` dates of a calendar year, end exclusive."""
    y = _col(year)
    return F.struct(F.make_date(y, F.lit(1), F.lit(1)).alias("start"),
                    F.make_date(y + 1, F.lit(1), F.lit(1)).alias("end"))
