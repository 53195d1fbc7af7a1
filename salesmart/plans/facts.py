"""Daily sales and activity facts.

Bootstrap facts cover every snapshot row: clicks summed per action and day;
mean unit price, units and payment per day, item and customer, every row
counted as a shipped sale.  Daily facts cover one report date and split sales
by status, negating the payment of refunds (quantity and price stay
positive).  Rows are keyed to the calendar by their day; a day the calendar
lacks gives a NULL date key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import to_day
from salesmart.functions.money import signed_payment
from salesmart.operators.filters import filter_report_day
from salesmart.operators.grouping import PRICE_TYPE, avg_unit_price
from salesmart.operators.keys import lookup_date_key
from salesmart.plans.dimensions import BUILD_CALENDAR_SQL, NEW_CALENDAR_DAYS_SQL, bootstrap_state, new_calendar_days
from salesmart.plans.staging import CLEANED_ACTIVITY_ROWS_SQL, CLEANED_ORDER_ROWS_SQL, Feeds, cleaned_increment
from salesmart.schemas import DEFAULT_STATUS
from salesmart.sources.landing import Landing

SALES_COLUMNS = ["date_id", "item_id", "customer_id", "price", "quantity", "payment_amount", "status"]
ACTIVITY_COLUMNS = ["action_id", "date_id", "click_number"]


def _keyed(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows with their calendar key; the calendar is broadcast, so no shuffle."""
    return lookup_date_key(rows.withColumn("_day", to_day("date_time")), "_day", calendar, "date_id")


def activity_fact(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Summed click quantity per (action_id, date_id); not a row count."""
    return (
        _keyed(activity, calendar)
        .groupBy(F.col("action_id").cast("bigint").alias("action_id"), "date_id")
        .agg(F.sum("quantity").cast("bigint").alias("click_number"))
        .select(*ACTIVITY_COLUMNS)
    )


def _sales_measures(integer_division: bool = False) -> list:
    return [
        avg_unit_price("payment_amount", "quantity", integer_division).alias("price"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("payment_amount").alias("_paid"),
    ]


def build_activity(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Activity fact at bootstrap."""
    return activity_fact(activity, calendar)


def build_daily_sales(orders: DataFrame, calendar: DataFrame, integer_division: bool = False) -> DataFrame:
    """Sales fact at bootstrap: per (date_id, item_id, customer_id), all shipped."""
    grouped = (
        _keyed(orders, calendar)
        .groupBy("date_id", "item_id", "customer_id")
        .agg(*_sales_measures(integer_division))
    )
    return grouped.select(
        "date_id",
        F.col("item_id").cast("bigint"),
        F.col("customer_id").cast("bigint"),
        "price",
        "quantity",
        F.col("_paid").cast(PRICE_TYPE).alias("payment_amount"),
        F.lit(DEFAULT_STATUS).alias("status"),
    )


def sales_fact(orders: DataFrame, calendar: DataFrame, integer_division: bool = False) -> DataFrame:
    """Refund-aware sales per (date_id, item_id, customer_id, status)."""
    grouped = (
        _keyed(orders, calendar)
        .groupBy("date_id", "item_id", "customer_id", "status")
        .agg(*_sales_measures(integer_division))
    )
    return grouped.select(
        "date_id",
        F.col("item_id").cast("bigint"),
        F.col("customer_id").cast("bigint"),
        "price",
        "quantity",
        signed_payment("status", "_paid").cast(PRICE_TYPE).alias("payment_amount"),
        "status",
    )


def activity_for_day(activity: DataFrame, calendar: DataFrame, day: dt.date | str, literal: bool = False) -> DataFrame:
    """Activity fact rows of one day: rows dated anywhere on it (or exactly at
    its midnight with `literal=True`)."""
    return activity_fact(filter_report_day(activity, "date_time", day, literal), calendar)


def sales_for_day(
    orders: DataFrame, calendar: DataFrame, day: dt.date | str, literal: bool = False, integer_division: bool = False
) -> DataFrame:
    """Sales fact rows of one day, grouped by item, customer and status."""
    return sales_fact(filter_report_day(orders, "date_time", day, literal), calendar, integer_division)


def day_after_load(landing: Landing, report_date: dt.date | str) -> tuple[Feeds, DataFrame]:
    """Staged feeds and calendar once bootstrap and `report_date`'s load ran."""
    snap, calendar, _, _ = bootstrap_state(landing)
    increment = cleaned_increment(landing, report_date)
    # Every snapshot day is already in the calendar, so only the increment
    # can bring new days.
    extended = calendar.unionByName(new_calendar_days(increment, calendar)).checkpoint(eager=True)
    return snap.union(increment), extended


def run_build_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Activity fact of the cleaned snapshot."""
    snap, calendar, _, _ = bootstrap_state(Landing.open(spark, landing_dir))
    return build_activity(snap.activity, calendar)


def run_build_daily_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales fact of the cleaned snapshot."""
    snap, calendar, _, _ = bootstrap_state(Landing.open(spark, landing_dir))
    return build_daily_sales(snap.orders, calendar)


def run_activity_for_day(spark: SparkSession, landing_dir: str, report_date: dt.date | str) -> DataFrame:
    """Activity fact rows a daily load for `report_date` writes."""
    staged, calendar = day_after_load(Landing.open(spark, landing_dir), report_date)
    return activity_for_day(staged.activity, calendar, report_date)


def run_sales_for_day(spark: SparkSession, landing_dir: str, report_date: dt.date | str) -> DataFrame:
    """Sales fact rows a daily load for `report_date` writes."""
    staged, calendar = day_after_load(Landing.open(spark, landing_dir), report_date)
    return sales_for_day(staged.orders, calendar, report_date)


def run_sales_for_day_literal(spark: SparkSession, landing_dir: str, report_date: dt.date | str) -> DataFrame:
    """Sales fact rows of orders stamped exactly at `report_date`'s midnight."""
    staged, calendar = day_after_load(Landing.open(spark, landing_dir), report_date)
    return sales_for_day(staged.orders, calendar, report_date, literal=True)


# Reference SQL (DuckDB) for testing the fact builders.

# Mean of per-row unit prices rounded half up to cents, in exact integer
# arithmetic: each ratio is rounded to 13 decimals and the mean to 17, as
# Spark's decimal division and average do.
PRICE_SQL = """
CAST(((2 * sum((2 * CAST(payment_amount * 100 AS HUGEINT) * 100000000000 + quantity) // (2 * quantity)) * 10000
       + count(payment_amount * quantity)) // (2 * count(payment_amount * quantity)) + 500000000000000)
     // 1000000000000000 AS DECIMAL(18,0)) / 100
"""

BUILD_ACTIVITY_SQL = f"""
SELECT CAST(a.action_id AS BIGINT) AS action_id, CAST(c.date_id AS BIGINT) AS date_id,
       CAST(sum(a.quantity) AS BIGINT) AS click_number
FROM ({CLEANED_ACTIVITY_ROWS_SQL}) a LEFT JOIN ({BUILD_CALENDAR_SQL}) c ON CAST(a.date_time AS DATE) = CAST(c.fact_date AS DATE)
WHERE a.kind = 'snapshot'
GROUP BY 1, 2
"""

BUILD_DAILY_SALES_SQL = f"""
SELECT CAST(c.date_id AS BIGINT) AS date_id, CAST(o.item_id AS BIGINT) AS item_id, o.customer_id,
       CAST({PRICE_SQL} AS DECIMAL(14,2)) AS price,
       CAST(sum(o.quantity) AS BIGINT) AS quantity, CAST(sum(o.payment_amount) AS DECIMAL(14,2)) AS payment_amount,
       'shipped' AS status
FROM ({CLEANED_ORDER_ROWS_SQL}) o LEFT JOIN ({BUILD_CALENDAR_SQL}) c ON CAST(o.date_time AS DATE) = CAST(c.fact_date AS DATE)
WHERE o.kind = 'snapshot'
GROUP BY 1, 2, 3
"""

_DAY_CALENDAR_SQL = f"""
SELECT date_id, fact_date FROM ({BUILD_CALENDAR_SQL}) b
UNION ALL SELECT date_id, fact_date FROM ({NEW_CALENDAR_DAYS_SQL}) n
"""

ACTIVITY_FOR_DAY_SQL = f"""
SELECT CAST(a.action_id AS BIGINT) AS action_id, CAST(c.date_id AS BIGINT) AS date_id,
       CAST(sum(a.quantity) AS BIGINT) AS click_number
FROM ({CLEANED_ACTIVITY_ROWS_SQL}) a LEFT JOIN ({_DAY_CALENDAR_SQL}) c ON CAST(a.date_time AS DATE) = CAST(c.fact_date AS DATE)
WHERE (a.kind = 'snapshot' OR a.report_date = DATE '{{report_date}}') AND CAST(a.date_time AS DATE) = DATE '{{report_date}}'
GROUP BY 1, 2
"""

_SALES_FOR_DAY_TEMPLATE = f"""
SELECT CAST(c.date_id AS BIGINT) AS date_id, CAST(o.item_id AS BIGINT) AS item_id, o.customer_id,
       CAST({PRICE_SQL} AS DECIMAL(14,2)) AS price,
       CAST(sum(o.quantity) AS BIGINT) AS quantity,
       CAST(CASE WHEN o.status = 'refunded' THEN -sum(o.payment_amount) ELSE sum(o.payment_amount) END AS DECIMAL(14,2))
         AS payment_amount,
       o.status
FROM ({CLEANED_ORDER_ROWS_SQL}) o LEFT JOIN ({_DAY_CALENDAR_SQL}) c ON CAST(o.date_time AS DATE) = CAST(c.fact_date AS DATE)
WHERE (o.kind = 'snapshot' OR o.report_date = DATE '{{report_date}}') AND {{day_filter}}
GROUP BY c.date_id, o.item_id, o.customer_id, o.status
"""

SALES_FOR_DAY_SQL = _SALES_FOR_DAY_TEMPLATE.replace(
    "{day_filter}", "CAST(o.date_time AS DATE) = DATE '{report_date}'"
)

SALES_FOR_DAY_LITERAL_SQL = _SALES_FOR_DAY_TEMPLATE.replace(
    "{day_filter}", "o.date_time = CAST(DATE '{report_date}' AS TIMESTAMP)"
)
