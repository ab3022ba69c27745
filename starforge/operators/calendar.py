"""Calendar dimension: one row per day with civil and fiscal parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.times import date_key

# Column order of the calendar dimension.
CALENDAR_COLUMNS = [
    "DateInt", "CalendarDate", "CalendarYear", "CalendarMonth", "MonthOfYear", "CalendarDay",
    "DayOfWeek", "DayOfWeekStartMonday", "IsWeekDay", "DayOfMonth", "IsLastDayOfMonth",
    "DayOfYear", "WeekOfYearIso", "QuarterOfYear", "FiscalYearOctToSep", "FiscalMonthOctToSep",
    "FiscalYearJulToJun", "FiscalMonthJulToJun",
]


def _fiscal_year(d, first_month: int):
    """Fiscal years are named after the calendar year in which they end."""
    return (F.year(d) + F.when(F.month(d) >= first_month, 1).otherwise(0)).cast("int")


def _fiscal_month(d, first_month: int):
    return ((F.month(d) - first_month + 12) % 12 + 1).cast("int")


def calendar_columns(d) -> list:
    """The calendar's columns derived from a date column."""
    return [
        date_key(d).alias("DateInt"),
        d.alias("CalendarDate"),
        F.year(d).cast("int").alias("CalendarYear"),
        F.date_format(d, "MMMM").alias("CalendarMonth"),
        F.month(d).cast("int").alias("MonthOfYear"),
        F.date_format(d, "EEEE").alias("CalendarDay"),
        F.dayofweek(d).cast("int").alias("DayOfWeek"),
        (F.weekday(d) + 1).cast("int").alias("DayOfWeekStartMonday"),
        F.when(F.weekday(d) < 5, "Y").otherwise("N").alias("IsWeekDay"),
        F.dayofmonth(d).cast("int").alias("DayOfMonth"),
        F.when(d == F.last_day(d), "Y").otherwise("N").alias("IsLastDayOfMonth"),
        F.dayofyear(d).cast("int").alias("DayOfYear"),
        F.weekofyear(d).cast("int").alias("WeekOfYearIso"),
        F.quarter(d).cast("int").alias("QuarterOfYear"),
        _fiscal_year(d, 10).alias("FiscalYearOctToSep"),
        _fiscal_month(d, 10).alias("FiscalMonthOctToSep"),
        _fiscal_year(d, 7).alias("FiscalYearJulToJun"),
        _fiscal_month(d, 7).alias("FiscalMonthJulToJun"),
    ]


def dim_calendar(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, generated as a distributed range."""
    start = dt.date.fromisoformat(str(start))
    end = dt.date.fromisoformat(str(end))
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, max(days, 0)).select(d.alias("_d")).select(calendar_columns(F.col("_d")))
