"""The generic dimension, fact and calendar operators on another domain: orders and line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.times import date_key
from starforge.jobs.common import source_table
from starforge.operators.calendar import dim_calendar
from starforge.operators.dimensions import DimensionSpec, load_dimension
from starforge.operators.joins import attach_key

CUSTOMER = DimensionSpec(("c_custkey",), "customer_sk")
PART = DimensionSpec(("p_partkey",), "part_sk")


def customer_dimension(customers: DataFrame, nations: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Customers with their nation's name and dense surrogates by customer key; ``existing`` members keep theirs."""
    named = attach_key(customers, nations, {"c_nationkey": "n_nationkey"}, ["n_name"], "left", null_safe=False)
    return load_dimension(named, CUSTOMER, existing, attributes=["c_name", "c_mktsegment", "n_name"])


def customer_dimension_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension: dense keys in customer-key order, with nation names."""
    return customer_dimension(source_table(spark, tables_dir, "customer"), source_table(spark, tables_dir, "nation"))


CUSTOMER_DIMENSION_GENERIC_SQL = """
SELECT (row_number() OVER (ORDER BY c.c_custkey))::BIGINT AS customer_sk, c.c_custkey, c.c_name, c.c_mktsegment,
       n.n_name
FROM customer c LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey"""


def lineitem_fact(lineitems: DataFrame, orders: DataFrame, customers: DataFrame, parts: DataFrame) -> DataFrame:
    """Line items with customer, part and order-date keys; no row is dropped for a missing match."""
    cust = load_dimension(customers, CUSTOMER)
    part = load_dimension(parts, PART)
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    f = attach_key(lineitems, o, {"l_orderkey": "o_orderkey"}, ["o_custkey", "o_orderdate"], "left", null_safe=False)
    f = attach_key(f, cust, {"o_custkey": "c_custkey"}, ["customer_sk"], "left", null_safe=False)
    f = attach_key(f, part, {"l_partkey": "p_partkey"}, ["part_sk"], "left", null_safe=False)
    return f.select("l_orderkey", "l_linenumber", "customer_sk", "part_sk",
                    date_key("o_orderdate").alias("DateInt"), "l_quantity", "l_extendedprice")


def lineitem_fact_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-item fact keyed to the customer and part dimensions and the order date."""
    return lineitem_fact(*[source_table(spark, tables_dir, t) for t in ("lineitem", "orders", "customer", "part")])


LINEITEM_FACT_GENERIC_SQL = """
WITH cust AS (SELECT c_custkey, row_number() OVER (ORDER BY c_custkey) AS customer_sk FROM customer),
part_d AS (SELECT p_partkey, row_number() OVER (ORDER BY p_partkey) AS part_sk FROM part)
SELECT l.l_orderkey, l.l_linenumber, c.customer_sk::BIGINT AS customer_sk, p.part_sk::BIGINT AS part_sk,
       CAST(strftime(o.o_orderdate, '%Y%m%d') AS INTEGER) AS DateInt, l.l_quantity, l.l_extendedprice
FROM lineitem l
LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey
LEFT JOIN cust c ON c.c_custkey = o.o_custkey
LEFT JOIN part_d p ON p.p_partkey = l.l_partkey"""


def order_calendar_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar of every day from the earliest to the latest order date."""
    bounds = source_table(spark, tables_dir, "orders").agg(
        F.min(F.to_date("o_orderdate")).alias("lo"), F.max(F.to_date("o_orderdate")).alias("hi")).first()
    if bounds["lo"] is None:
        return dim_calendar(spark, "2000-01-01", "1999-12-31")
    return dim_calendar(spark, bounds["lo"], bounds["hi"])


ORDER_CALENDAR_RANGE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS d FROM range(
    (SELECT min(CAST(o_orderdate AS DATE)) FROM orders)::TIMESTAMP,
    (SELECT max(CAST(o_orderdate AS DATE)) FROM orders)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateInt, d AS CalendarDate, year(d)::INTEGER AS CalendarYear,
  strftime(d, '%B') AS CalendarMonth, month(d)::INTEGER AS MonthOfYear, strftime(d, '%A') AS CalendarDay,
  (dayofweek(d) + 1)::INTEGER AS DayOfWeek, isodow(d)::INTEGER AS DayOfWeekStartMonday,
  CASE WHEN isodow(d) <= 5 THEN 'Y' ELSE 'N' END AS IsWeekDay, day(d)::INTEGER AS DayOfMonth,
  CASE WHEN d = last_day(d) THEN 'Y' ELSE 'N' END AS IsLastDayOfMonth, dayofyear(d)::INTEGER AS DayOfYear,
  week(d)::INTEGER AS WeekOfYearIso, quarter(d)::INTEGER AS QuarterOfYear,
  (year(d) + CASE WHEN month(d) >= 10 THEN 1 ELSE 0 END)::INTEGER AS FiscalYearOctToSep,
  ((month(d) + 2) % 12 + 1)::INTEGER AS FiscalMonthOctToSep,
  (year(d) + CASE WHEN month(d) >= 7 THEN 1 ELSE 0 END)::INTEGER AS FiscalYearJulToJun,
  ((month(d) + 5) % 12 + 1)::INTEGER AS FiscalMonthJulToJun
FROM days"""
