"""Calendar, customer and item dimensions: at bootstrap and per daily load.

Calendar: one row per day seen in any feed, numbered in date order.  Daily
loads add the staged days the calendar lacks, numbered after the existing
keys, which never change.

Customers: one row per customer id and name spelling, with the greatest city
id seen (not the latest).  Items: at bootstrap, one row per item with the
name on its latest order; daily loads add every distinct name of items not
yet present.  Existing members are never updated.

The `literal` variants reproduce the relational source's quirks: a NULL
timestamp adding an all-NULL calendar row, untruncated timestamps compared
against calendar midnights, and `NOT IN` letting one stored NULL key block
every new customer.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import date_parts, day_start, month_name, to_day
from salesmart.operators.grouping import distinct_rows, group_max, latest_value, union_distinct
from salesmart.operators.keys import (
    assign_surrogate_keys,
    next_key_after,
    unseen_dates,
    unseen_keys,
    unseen_keys_not_in,
    unseen_timestamps,
)
from salesmart.plans.staging import (
    CLEANED_ACTIVITY_ROWS_SQL,
    CLEANED_ORDER_ROWS_SQL,
    CLEANED_RESEARCH_ROWS_SQL,
    Feeds,
    cleaned_increment,
    cleaned_snapshot,
)
from salesmart.schemas import ACTIVITY, ORDERS, RESEARCH, TIME_COLUMN
from salesmart.sources.landing import Landing


def feed_timestamps(feeds: Feeds) -> DataFrame:
    """Distinct timestamps (`ts`) of the three feeds, NULL included."""
    parts = [feeds.of(f).select(F.col(TIME_COLUMN[f]).alias("ts")) for f in (ACTIVITY, ORDERS, RESEARCH)]
    return union_distinct(*parts)


def feed_days(feeds: Feeds) -> DataFrame:
    """Distinct days (`day`) of the three feeds' timestamps, NULL included."""
    parts = [feeds.of(f).select(to_day(TIME_COLUMN[f]).alias("day")) for f in (ACTIVITY, ORDERS, RESEARCH)]
    return union_distinct(*parts)


def calendar_rows(days: DataFrame, start: Column | int = 0, *load: str) -> DataFrame:
    """Calendar rows for distinct days, numbered after `start` in date order, or by
    load and then date where a column `load` is given.

    A NULL day, if present, is numbered last and has NULL date parts.
    """
    numbered = assign_surrogate_keys(days, [*map(F.col, load), F.asc_nulls_last("day")], start, "date_id")
    day_num, month_num, year_num = date_parts("day")
    return numbered.select(
        *load,
        "date_id",
        day_start("day").alias("fact_date"),
        day_num.alias("day_num"),
        month_num.alias("month_num"),
        month_name("day").alias("month_name"),
        year_num.alias("year_num"),
    )


def build_calendar(feeds: Feeds, literal: bool = False) -> DataFrame:
    """Calendar dimension from cleaned rows: one numbered row per day seen.

    NULL timestamps give no row, unless `literal=True`, where they add one
    all-NULL row numbered after every real day.
    """
    days = feed_days(feeds)
    if not literal:
        days = days.where(F.col("day").isNotNull())
    return calendar_rows(days, 0)


def new_calendar_days(staged: Feeds, calendar: DataFrame, literal: bool = False) -> DataFrame:
    """Calendar rows for staged days the calendar lacks, numbered after its keys.

    `literal=True` compares raw timestamps with the calendar's midnights, so a
    day with any timed row is added again even when the calendar has it.
    """
    start = next_key_after(calendar, "date_id")
    if literal:
        stamps = unseen_timestamps(feed_timestamps(staged), calendar, "ts")
        days = stamps.select(to_day("ts").alias("day")).distinct()
    else:
        days = unseen_dates(feed_days(staged), calendar, "day")
    return calendar_rows(days, start)


def build_customers(orders: DataFrame) -> DataFrame:
    """Customer dimension: one row per (customer_id, first_name, last_name).

    NULL is a value of each key and text is compared exactly.  `city_id` is
    the greatest non-NULL city id of those rows.
    """
    grouped = group_max(orders, ["customer_id", "first_name", "last_name"], "city_id")
    return grouped.select("customer_id", "first_name", "last_name", F.col("city_id").cast("bigint"))


def build_items(orders: DataFrame) -> DataFrame:
    """Item dimension: one row per item id (NULL one item) with its latest name.

    Latest means the greatest date_time, a NULL date_time counting as latest;
    ties go to the greatest name, NULL counting greatest.
    """
    latest = latest_value(
        orders,
        "item_id",
        [F.desc_nulls_first("date_time"), F.desc_nulls_first("item_name")],
        ["item_name"],
    )
    return latest.select(F.col("item_id").cast("bigint"), "item_name")


def new_customers(orders: DataFrame, d_customer: DataFrame, literal: bool = False) -> DataFrame:
    """Customer rows for non-NULL customer ids the dimension lacks.

    Rows are grouped per customer and spelling before the anti-join, so the
    join shuffles one row per spelling rather than every order line.
    `literal=True` applies `NOT IN`: one stored NULL id blocks every customer.
    """
    candidates = build_customers(orders.where(F.col("customer_id").isNotNull()))
    if literal:
        return unseen_keys_not_in(candidates, d_customer, "customer_id")
    return unseen_keys(candidates, d_customer, "customer_id")


def new_items(orders: DataFrame, d_item: DataFrame) -> DataFrame:
    """Item rows for non-NULL item ids the dimension lacks: every distinct name."""
    candidates = distinct_rows(
        orders.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("bigint"), "item_name"),
        ["item_id", "item_name"],
    )
    return unseen_keys(candidates, d_item, "item_id")


def of_first_load(rows: DataFrame, key: str, load: str) -> DataFrame:
    """Of new members staged by several loads, the rows of the first load that has
    their key: the later ones find it in the dimension.  `rows` are grouped already."""
    first = F.min(load).over(Window.partitionBy(key))
    return rows.withColumn("_first", first).where(F.col(load) == F.col("_first")).drop("_first")


def new_calendar_days_by_load(staged: Feeds, calendar: DataFrame, load: str) -> DataFrame:
    """`new_calendar_days` of several loads at once, run in the order of the column
    `load`: each day comes with the first load that has it."""
    parts = [staged.of(f).select(load, to_day(TIME_COLUMN[f]).alias("day")) for f in (ACTIVITY, ORDERS, RESEARCH)]
    days = reduce(DataFrame.unionByName, parts).groupBy("day").agg(F.min(load).alias(load))
    return calendar_rows(unseen_dates(days, calendar, "day"), next_key_after(calendar, "date_id"), load)


def new_customers_by_load(orders: DataFrame, d_customer: DataFrame, load: str) -> DataFrame:
    """`new_customers` of several loads at once, each row with its `load`."""
    grouped = group_max(orders.where(F.col("customer_id").isNotNull()), [load, "customer_id", "first_name", "last_name"], "city_id")
    new = of_first_load(unseen_keys(grouped, d_customer, "customer_id"), "customer_id", load)
    return new.select(load, "customer_id", "first_name", "last_name", F.col("city_id").cast("bigint"))


def new_items_by_load(orders: DataFrame, d_item: DataFrame, load: str) -> DataFrame:
    """`new_items` of several loads at once, each row with its `load`."""
    named = orders.where(F.col("item_id").isNotNull()).select(load, F.col("item_id").cast("bigint"), "item_name")
    grouped = named.groupBy("item_id", "item_name").agg(F.min(load).alias(load))
    return of_first_load(unseen_keys(grouped, d_item, "item_id"), "item_id", load)


def bootstrap_state(landing: Landing) -> tuple[Feeds, DataFrame, DataFrame, DataFrame]:
    """Cleaned snapshot and the three dimensions a bootstrap builds from it.

    The calendar is read several times downstream (broadcast lookups, the
    next free key, anti-joins), so it is checkpointed once rather than
    recomputed from the three feeds each time; it holds one row per day.
    """
    snap = cleaned_snapshot(landing)
    calendar = build_calendar(snap).checkpoint(eager=True)
    return snap, calendar, build_customers(snap.orders), build_items(snap.orders)


def run_build_calendar(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Calendar dimension of the cleaned snapshot."""
    return build_calendar(cleaned_snapshot(Landing.open(spark, landing_dir)))


def run_bootstrap_calendar_literal(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Snapshot calendar where a NULL timestamp adds an all-NULL row."""
    return build_calendar(cleaned_snapshot(Landing.open(spark, landing_dir)), literal=True)


def run_build_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer dimension of the cleaned snapshot."""
    return build_customers(cleaned_snapshot(Landing.open(spark, landing_dir)).orders)


def run_build_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Item dimension of the cleaned snapshot."""
    return build_items(cleaned_snapshot(Landing.open(spark, landing_dir)).orders)


def run_new_calendar_days(spark: SparkSession, landing_dir: str, report_date: dt.date | str) -> DataFrame:
    """Calendar rows a daily load for `report_date` adds after bootstrap.

    Every snapshot day is already in the bootstrap calendar, so only the
    increment's days are compared.
    """
    landing = Landing.open(spark, landing_dir)
    _, calendar, _, _ = bootstrap_state(landing)
    return new_calendar_days(cleaned_increment(landing, report_date), calendar)


def run_new_calendar_days_literal(spark: SparkSession, landing_dir: str, report_date: dt.date | str) -> DataFrame:
    """As `run_new_calendar_days`, comparing untruncated timestamps."""
    landing = Landing.open(spark, landing_dir)
    snap, calendar, _, _ = bootstrap_state(landing)
    staged = snap.union(cleaned_increment(landing, report_date))
    return new_calendar_days(staged, calendar, literal=True)


def run_new_customers(spark: SparkSession, landing_dir: str, report_date: dt.date | str) -> DataFrame:
    """Customer rows a daily load for `report_date` adds after bootstrap."""
    landing = Landing.open(spark, landing_dir)
    snap = cleaned_snapshot(landing)
    return new_customers(cleaned_increment(landing, report_date).orders, build_customers(snap.orders))


def run_new_customers_literal(spark: SparkSession, landing_dir: str, report_date: dt.date | str) -> DataFrame:
    """As `run_new_customers` with `NOT IN` semantics."""
    landing = Landing.open(spark, landing_dir)
    snap = cleaned_snapshot(landing)
    return new_customers(cleaned_increment(landing, report_date).orders, build_customers(snap.orders), literal=True)


def run_new_items(spark: SparkSession, landing_dir: str, report_date: dt.date | str) -> DataFrame:
    """Item rows a daily load for `report_date` adds after bootstrap."""
    landing = Landing.open(spark, landing_dir)
    snap = cleaned_snapshot(landing)
    return new_items(cleaned_increment(landing, report_date).orders, build_items(snap.orders))


# Reference SQL (DuckDB) for testing the dimension builders.

# Snapshot timestamps of all three feeds.
SNAPSHOT_STAMPS_SQL = f"""
SELECT date_time AS ts FROM ({CLEANED_ORDER_ROWS_SQL}) o WHERE kind = 'snapshot'
UNION ALL SELECT date_time FROM ({CLEANED_ACTIVITY_ROWS_SQL}) a WHERE kind = 'snapshot'
UNION ALL SELECT date_id FROM ({CLEANED_RESEARCH_ROWS_SQL}) r WHERE kind = 'snapshot'
"""

# Snapshot plus one report date's increment timestamps.
STAGED_STAMPS_SQL = f"""
SELECT date_time AS ts FROM ({CLEANED_ORDER_ROWS_SQL}) o WHERE kind = 'snapshot' OR report_date = DATE '{{report_date}}'
UNION ALL SELECT date_time FROM ({CLEANED_ACTIVITY_ROWS_SQL}) a WHERE kind = 'snapshot' OR report_date = DATE '{{report_date}}'
UNION ALL SELECT date_id FROM ({CLEANED_RESEARCH_ROWS_SQL}) r WHERE kind = 'snapshot' OR report_date = DATE '{{report_date}}'
"""

_CALENDAR_COLUMNS_SQL = """
       CAST(d AS TIMESTAMP) AS fact_date,
       CAST(day(d) AS INTEGER) AS day_num, CAST(month(d) AS INTEGER) AS month_num,
       rpad(strftime(d, '%B'), 9, ' ') AS month_name, CAST(year(d) AS INTEGER) AS year_num
"""

BUILD_CALENDAR_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS date_id, {_CALENDAR_COLUMNS_SQL}
FROM (SELECT DISTINCT CAST(ts AS DATE) AS d FROM ({SNAPSHOT_STAMPS_SQL}) s WHERE ts IS NOT NULL) days
"""

BOOTSTRAP_CALENDAR_LITERAL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY d NULLS LAST) AS INTEGER) AS date_id, {_CALENDAR_COLUMNS_SQL}
FROM (SELECT DISTINCT CAST(ts AS DATE) AS d FROM ({SNAPSHOT_STAMPS_SQL}) s) days
"""

NEW_CALENDAR_DAYS_SQL = f"""
WITH cal AS ({BUILD_CALENDAR_SQL}),
new_days AS (
  SELECT DISTINCT CAST(ts AS DATE) AS d FROM ({STAGED_STAMPS_SQL}) s
  WHERE ts IS NOT NULL AND CAST(ts AS DATE) NOT IN (SELECT CAST(fact_date AS DATE) FROM cal)
)
SELECT CAST((SELECT coalesce(max(date_id), 0) FROM cal) + row_number() OVER (ORDER BY d) AS INTEGER) AS date_id,
       {_CALENDAR_COLUMNS_SQL}
FROM new_days
"""

NEW_CALENDAR_DAYS_LITERAL_SQL = f"""
WITH cal AS ({BUILD_CALENDAR_SQL}),
new_days AS (
  SELECT DISTINCT CAST(ts AS DATE) AS d FROM ({STAGED_STAMPS_SQL}) s
  WHERE ts IS NOT NULL AND ts NOT IN (SELECT fact_date FROM cal)
)
SELECT CAST((SELECT coalesce(max(date_id), 0) FROM cal) + row_number() OVER (ORDER BY d) AS INTEGER) AS date_id,
       {_CALENDAR_COLUMNS_SQL}
FROM new_days
"""

BUILD_CUSTOMERS_SQL = f"""
SELECT customer_id, first_name, last_name, CAST(max(city_id) AS BIGINT) AS city_id
FROM ({CLEANED_ORDER_ROWS_SQL}) o WHERE kind = 'snapshot'
GROUP BY customer_id, first_name, last_name
"""

BUILD_ITEMS_SQL = f"""
SELECT CAST(item_id AS BIGINT) AS item_id, item_name FROM (
  SELECT item_id, item_name,
         row_number() OVER (PARTITION BY item_id ORDER BY date_time DESC NULLS FIRST, item_name DESC NULLS FIRST) AS rn
  FROM ({CLEANED_ORDER_ROWS_SQL}) o WHERE kind = 'snapshot') x
WHERE rn = 1
"""

NEW_CUSTOMERS_SQL = f"""
SELECT customer_id, first_name, last_name, CAST(max(city_id) AS BIGINT) AS city_id
FROM ({CLEANED_ORDER_ROWS_SQL}) o
WHERE report_date = DATE '{{report_date}}' AND customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM ({BUILD_CUSTOMERS_SQL}) d WHERE customer_id IS NOT NULL)
GROUP BY customer_id, first_name, last_name
"""

NEW_CUSTOMERS_LITERAL_SQL = f"""
SELECT customer_id, first_name, last_name, CAST(max(city_id) AS BIGINT) AS city_id
FROM ({CLEANED_ORDER_ROWS_SQL}) o
WHERE report_date = DATE '{{report_date}}' AND customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM ({BUILD_CUSTOMERS_SQL}) d)
GROUP BY customer_id, first_name, last_name
"""

NEW_ITEMS_SQL = f"""
SELECT DISTINCT CAST(item_id AS BIGINT) AS item_id, item_name
FROM ({CLEANED_ORDER_ROWS_SQL}) o
WHERE report_date = DATE '{{report_date}}' AND item_id IS NOT NULL
  AND item_id NOT IN (SELECT item_id FROM ({BUILD_ITEMS_SQL}) d WHERE item_id IS NOT NULL)
"""
