"""Nationwide German public holidays and the special-day flags built on them.

A date is a holiday when it matches one of the fixed or Easter-relative rules
below and its year lies in the year range being considered. Everything is a
scalar expression, so flags need no join and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.functions.timecols import col_

# Fixed-date nationwide holidays as (month, day, name).
FIXED_HOLIDAYS = [
    (1, 1, "New Year's Day"),
    (5, 1, "Labour Day"),
    (10, 3, "German Unity Day"),
    (12, 25, "Christmas Day"),
    (12, 26, "Second Day of Christmas"),
]
# Holidays relative to Easter Sunday as (days after Easter Sunday, name).
EASTER_HOLIDAYS = [
    (-2, "Good Friday"),
    (1, "Easter Monday"),
    (39, "Ascension Day"),
    (50, "Whit Monday"),
]
# One-off nationwide holidays as (year, month, day, name).
ONE_OFF_HOLIDAYS = [(2017, 10, 31, "Reformation Day")]
# Easter period: Good Friday, Easter Sunday and Easter Monday (not the Saturday).
EASTER_PERIOD_OFFSETS = [-2, 0, 1]


def easter_sunday(year: str | Column) -> Column:
    """Gregorian Easter Sunday of a year (anonymous Gregorian computus)."""
    y = col_(year).cast("int")

    def div(a: Column, b: int) -> Column:
        return F.floor(a / F.lit(b)).cast("int")

    a = y % 19
    b = div(y, 100)
    c = y % 100
    d = div(b, 4)
    e = b % 4
    f = div(b + 8, 25)
    g = div(b - f + 1, 3)
    h = (a * 19 + b - d - g + 15) % 30
    i = div(c, 4)
    k = c % 4
    l_ = F.pmod(e * 2 + i * 2 - h - k + 32, F.lit(7))
    m = div(a + h * 11 + l_ * 22, 451)
    t = h + l_ - m * 7 + 114
    return F.make_date(y, div(t, 31), (t % 31) + 1)


def _fixed_name(d: Column) -> Column:
    """Name of the fixed-date or one-off holiday on a date, or null."""
    expr = None
    for month, day, name in FIXED_HOLIDAYS:
        cond = (F.month(d) == month) & (F.dayofmonth(d) == day)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    for year, month, day, name in ONE_OFF_HOLIDAYS:
        expr = expr.when((F.year(d) == year) & (F.month(d) == month) & (F.dayofmonth(d) == day), F.lit(name))
    return expr


def _easter_name(since_easter: Column) -> Column:
    expr = None
    for offset, name in EASTER_HOLIDAYS:
        cond = since_easter == offset
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def holiday_name(date: str | Column) -> Column:
    """Name of the nationwide holiday on a date, or null."""
    d = col_(date)
    return F.coalesce(_fixed_name(d), _easter_name(F.datediff(d, easter_sunday(F.year(d)))))


def with_special_day_flags(df: DataFrame, date: str, first_year: str, last_year: str) -> DataFrame:
    """Adds is_holiday, is_bridge_day, is_easter_period, is_christmas_period and is_special_day as 0/1.

    Holidays count only for years in [first_year, last_year] (column names), so a
    holiday in a year outside the data never makes a bridge day. A bridge day is
    a weekday that is not a holiday and is a Friday after a holiday or a Monday
    before one. Easter is computed once per row: Easter-relative holidays lie
    between March and June, so the day before or after shares the year.
    """
    d = F.col(date)
    y0, y1 = F.col(first_year), F.col(last_year)
    staged = df.withColumn("_since_easter", F.datediff(d, easter_sunday(F.year(d))))
    se = F.col("_since_easter")

    def holiday_at(shift: int) -> Column:
        day = F.date_add(d, shift) if shift else d
        named = F.coalesce(_fixed_name(day), _easter_name(se + shift))
        return named.isNotNull() & F.year(day).between(y0, y1)

    holiday = holiday_at(0)
    weekday = F.dayofweek(d)  # 1 = Sunday ... 7 = Saturday
    bridge = (
        ~holiday
        & ~weekday.isin(1, 7)
        & (((weekday == 6) & holiday_at(-1)) | ((weekday == 2) & holiday_at(1)))
    )
    easter = se.isin(*EASTER_PERIOD_OFFSETS)
    christmas = ((F.month(d) == 12) & (F.dayofmonth(d) >= 24)) | ((F.month(d) == 1) & (F.dayofmonth(d) == 1))
    return (
        staged.withColumn("is_holiday", holiday.cast("int"))
        .withColumn("is_bridge_day", bridge.cast("int"))
        .withColumn("is_easter_period", easter.cast("int"))
        .withColumn("is_christmas_period", christmas.cast("int"))
        .withColumn(
            "is_special_day",
            F.greatest("is_holiday", "is_bridge_day", "is_easter_period", "is_christmas_period"),
        )
        .drop("_since_easter")
    )
