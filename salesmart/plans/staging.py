"""Cleaning landed files into stage rows.

Orders and activity lose every row whose `uniq_id` repeats within its file
(the first copy too) and their row-id columns; order files without a status
column get status 'shipped'.  Research files carry no row ids and are staged
unchanged, repeated rows included.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.clean import attach_file_flags, default_status, drop_repeated_keys, drop_technical_columns
from salesmart.schemas import ACTIVITY, ORDERS, RESEARCH, STAGE_COLUMNS, column_names
from salesmart.sources.landing import INCREMENT, SNAPSHOT, Landing


@dataclass(frozen=True)
class Feeds:
    """Cleaned rows of the three feeds."""

    orders: DataFrame
    activity: DataFrame
    research: DataFrame

    def of(self, feed: str) -> DataFrame:
        return {ORDERS: self.orders, ACTIVITY: self.activity, RESEARCH: self.research}[feed]

    def union(self, other: "Feeds") -> "Feeds":
        return Feeds(
            self.orders.unionByName(other.orders),
            self.activity.unionByName(other.activity),
            self.research.unionByName(other.research),
        )


def clean_feed(landing: Landing, feed: str, files: DataFrame | None = None, keep_uniq_id: bool = False) -> DataFrame:
    """Cleaned rows of one feed's files (all its landed files by default).

    Output: `file_name` and the feed's staged columns, plus `uniq_id` when
    `keep_uniq_id` is set (for tracing rows across files).
    """
    files = landing.files(feed) if files is None else files
    return clean_rows(landing.rows(feed, files), files, feed, landing.manifest_rows(), keep_uniq_id)


def clean_rows(
    raw: DataFrame, files: DataFrame, feed: str, files_bound: int | None = None, keep_uniq_id: bool = False
) -> DataFrame:
    """Clean raw feed rows (from the landed tables or read from CSV files).

    `files` is the manifest of the files to clean, giving each file's header;
    rows of other files are dropped.  `files_bound` is a known upper bound on
    its size, used to decide the broadcast without counting.
    """
    rows = attach_file_flags(raw, files, files_bound)
    ids = []
    if feed in (ORDERS, ACTIVITY):
        rows = drop_repeated_keys(rows, "uniq_id", "file_name", applies=F.col("has_uniq_id"))
        ids = ["uniq_id"] if keep_uniq_id else []
        rows = rows.drop("id") if keep_uniq_id else drop_technical_columns(rows)
    if feed == ORDERS:
        rows = default_status(rows, "has_status")
    return rows.select("file_name", *ids, *column_names(STAGE_COLUMNS[feed]))


def clean_orders(landing: Landing, files: DataFrame | None = None) -> DataFrame:
    return clean_feed(landing, ORDERS, files)


def clean_activity(landing: Landing, files: DataFrame | None = None) -> DataFrame:
    return clean_feed(landing, ACTIVITY, files)


def clean_research(landing: Landing, files: DataFrame | None = None) -> DataFrame:
    return clean_feed(landing, RESEARCH, files)


def cleaned(landing: Landing, kind: str | None = None, report_date: dt.date | str | None = None) -> Feeds:
    """Cleaned rows of all three feeds, restricted to a kind and report date."""
    return Feeds(
        *[clean_feed(landing, f, landing.files(f, kind, report_date)) for f in (ORDERS, ACTIVITY, RESEARCH)]
    )


def cleaned_snapshot(landing: Landing) -> Feeds:
    return cleaned(landing, SNAPSHOT)


def cleaned_increment(landing: Landing, report_date: dt.date | str) -> Feeds:
    return cleaned(landing, INCREMENT, report_date)


def run_clean_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cleaned order rows of every landed file."""
    return clean_orders(Landing.open(spark, landing_dir))


def run_clean_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cleaned activity rows of every landed file."""
    return clean_activity(Landing.open(spark, landing_dir))


def run_clean_research(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Research rows of every landed file, unchanged."""
    return clean_research(Landing.open(spark, landing_dir))


# Reference SQL (DuckDB) over the landed tables, for testing the cleaning.
# Rows of each feed with their file's kind, report date and header flags,
# keeping a row unless its uniq_id occurs more than once in its file.
_CLEAN_ROWS_SQL = """
SELECT r.*, f.kind, f.report_date,
       list_contains(f.header, 'uniq_id') AS has_uid,
       list_contains(f.header, 'status') AS has_status,
       count(*) OVER (PARTITION BY r.file_name, r.uniq_id) AS uid_rows
FROM {table} r JOIN feed_files f ON f.file_name = r.file_name
"""

CLEANED_ORDER_ROWS_SQL = f"""
SELECT file_name, kind, report_date, date_time, city_id, city_name, customer_id, first_name, last_name,
       item_id, item_name, quantity, payment_amount,
       CASE WHEN has_status THEN status ELSE 'shipped' END AS status
FROM ({_CLEAN_ROWS_SQL.format(table='user_order_log')}) x
WHERE NOT has_uid OR uid_rows = 1
"""

CLEANED_ACTIVITY_ROWS_SQL = f"""
SELECT file_name, kind, report_date, date_time, action_id, customer_id, quantity
FROM ({_CLEAN_ROWS_SQL.format(table='user_activity_log')}) x
WHERE NOT has_uid OR uid_rows = 1
"""

CLEANED_RESEARCH_ROWS_SQL = """
SELECT r.file_name, f.kind, f.report_date, r.date_id, r.category_id, r.geo_id, r.sales_qty, r.sales_amt
FROM customer_research r JOIN feed_files f ON f.file_name = r.file_name
"""

CLEAN_ORDERS_SQL = f"""
SELECT file_name, date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name,
       quantity, payment_amount, status
FROM ({CLEANED_ORDER_ROWS_SQL}) c
"""

CLEAN_ACTIVITY_SQL = f"""
SELECT file_name, date_time, action_id, customer_id, quantity FROM ({CLEANED_ACTIVITY_ROWS_SQL}) c
"""

CLEAN_RESEARCH_SQL = f"""
SELECT file_name, date_id, category_id, geo_id, sales_qty, sales_amt FROM ({CLEANED_RESEARCH_ROWS_SQL}) c
"""
