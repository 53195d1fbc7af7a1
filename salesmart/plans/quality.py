"""Data-quality reports on the landed files: what cleaning removes, late and
replayed rows, missing or late deliveries, unknown statuses and rows the
declared stage schema would reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import to_day
from salesmart.functions.money import REFUND_STATUS
from salesmart.operators.clean import attach_file_flags
from salesmart.operators.joins import MANIFEST_BROADCAST_ROWS
from salesmart.plans.staging import (
    CLEAN_ORDERS_SQL,
    CLEANED_ACTIVITY_ROWS_SQL,
    CLEANED_ORDER_ROWS_SQL,
    CLEANED_RESEARCH_ROWS_SQL,
    clean_feed,
    clean_orders,
)
from salesmart.schemas import ACTIVITY, DEFAULT_STATUS, FEEDS, ORDERS, TIME_COLUMN, VARCHAR_LENGTHS
from salesmart.sources.landing import INCREMENT, Landing


def dedup_report(landing: Landing) -> DataFrame:
    """Per order or activity file, header-only files included: raw rows, rows
    kept and dropped by the repeated-uniq_id rule, and dropped rows whose
    uniq_id is NULL.  Computed from per-(file, uniq_id) counts alone."""
    parts = []
    for feed in (ORDERS, ACTIVITY):
        files = landing.files(feed)
        rows = attach_file_flags(landing.rows(feed), files, landing.manifest_rows())
        per_key = rows.groupBy("file_name", "uniq_id", "has_uniq_id").agg(F.count(F.lit(1)).alias("n"))
        dropped = F.col("has_uniq_id") & (F.col("n") > 1)
        per_file = per_key.groupBy("file_name").agg(
            F.sum("n").alias("raw_rows"),
            F.sum(F.when(dropped, F.col("n")).otherwise(0)).alias("dropped_rows"),
            F.sum(F.when(dropped & F.col("uniq_id").isNull(), F.col("n")).otherwise(0)).alias("null_id_dropped"),
        )
        parts.append(files.select("file_name", "feed").join(per_file, "file_name", "left"))
    report = parts[0].unionByName(parts[1])
    zero = F.lit(0).cast("bigint")
    raw = F.coalesce("raw_rows", zero)
    dropped_rows = F.coalesce("dropped_rows", zero)
    return report.select(
        "file_name",
        "feed",
        raw.cast("bigint").alias("raw_rows"),
        (raw - dropped_rows).cast("bigint").alias("kept_rows"),
        dropped_rows.cast("bigint").alias("dropped_rows"),
        F.coalesce("null_id_dropped", zero).cast("bigint").alias("null_id_dropped"),
    )


def late_rows_report(landing: Landing) -> DataFrame:
    """Per increment file: cleaned rows, rows dated before its report date
    (which no daily fact will count), undated rows and the earliest day."""
    parts = []
    for feed in FEEDS:
        files = landing.files(feed, INCREMENT)
        dates = files.select("file_name", "report_date")
        if landing.manifest_rows() <= MANIFEST_BROADCAST_ROWS:
            dates = F.broadcast(dates)
        day = F.col("day")
        stats = (
            clean_feed(landing, feed, files)
            .select("file_name", to_day(TIME_COLUMN[feed]).alias("day"))
            .join(dates, "file_name")
            .groupBy("file_name")
            .agg(
                F.count(F.lit(1)).alias("cleaned_rows"),
                F.count(F.when(day < F.col("report_date"), 1)).alias("late_rows"),
                F.count(F.when(day.isNull(), 1)).alias("undated_rows"),
                F.min(day).alias("earliest_day"),
            )
        )
        parts.append(files.select("file_name", "feed", "report_date").join(stats, "file_name", "left"))
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    zero = F.lit(0).cast("bigint")
    return report.select(
        "file_name",
        "feed",
        "report_date",
        F.coalesce("cleaned_rows", zero).alias("cleaned_rows"),
        F.coalesce("late_rows", zero).alias("late_rows"),
        F.coalesce("undated_rows", zero).alias("undated_rows"),
        "earliest_day",
    )


def replayed_rows(landing: Landing) -> DataFrame:
    """Source row ids kept by cleaning in two or more files of the same feed."""
    parts = []
    for feed in (ORDERS, ACTIVITY):
        kept = clean_feed(landing, feed, keep_uniq_id=True).where(F.col("uniq_id").isNotNull())
        parts.append(
            kept.groupBy("uniq_id")
            .agg(
                F.countDistinct("file_name").alias("files"),
                F.min("file_name").alias("first_file"),
                F.max("file_name").alias("last_file"),
            )
            .where(F.col("files") >= 2)
            .select(F.lit(feed).alias("feed"), "uniq_id", "files", "first_file", "last_file")
        )
    return parts[0].unionByName(parts[1])


def incomplete_deliveries(manifest: DataFrame) -> DataFrame:
    """(report_date, feed) pairs between the first and last report date for
    which no increment file landed.  The spine is bounded by the time span."""
    inc = manifest.where((F.col("kind") == INCREMENT) & F.col("report_date").isNotNull())
    dates = inc.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("report_date")
    )
    feeds = F.array(*[F.lit(f) for f in FEEDS])
    expected = dates.select("report_date", F.explode(feeds).alias("feed"))
    delivered = inc.select("report_date", "feed").distinct()
    return expected.join(delivered, ["report_date", "feed"], "left_anti")


def file_arrival_lag(manifest: DataFrame) -> DataFrame:
    """Per increment file: whole minutes from the end of its report date to its
    landing, and whether a file of the same feed for an earlier report date
    landed later.

    The latest landing per (feed, report date) is aggregated first; the running
    maximum over earlier dates is a window over those per-date rows, bounded by
    the time span rather than the number of files.
    """
    inc = manifest.where(F.col("kind") == INCREMENT)
    day_end = F.date_add("report_date", 1).cast("timestamp_ntz")
    lag_minutes = F.floor(F.timestamp_diff("SECOND", day_end, F.col("landed_at")) / 60).cast("bigint")
    per_date = (
        inc.where(F.col("report_date").isNotNull())
        .groupBy("feed", "report_date")
        .agg(F.max("landed_at").alias("_latest"))
    )
    earlier = Window.partitionBy("feed").orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_date.select("feed", "report_date", F.max("_latest").over(earlier).alias("_latest_earlier"))
    joined = inc.join(bounds, ["feed", "report_date"], "left")
    out_of_order = F.coalesce(F.col("_latest_earlier") > F.col("landed_at"), F.lit(False))
    return joined.select(
        "file_name", "feed", "report_date", lag_minutes.alias("lag_minutes"), out_of_order.alias("out_of_order")
    )


def status_audit(orders: DataFrame) -> DataFrame:
    """Every distinct staged status with its line and file counts; canonical
    marks exactly 'shipped' and 'refunded'."""
    canonical = F.coalesce(F.col("status").isin(DEFAULT_STATUS, REFUND_STATUS), F.lit(False))
    return (
        orders.groupBy("status")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("file_name").alias("files"))
        .withColumn("canonical", canonical)
    )


def _order_rules() -> list[tuple[str, Column, Column]]:
    rules = [
        (name, F.length(name) > limit, F.col(name))
        for name, limit in VARCHAR_LENGTHS[ORDERS].items()
    ]
    rules.append(("zero_quantity", F.col("quantity") == 0, F.col("quantity").cast("string")))
    return rules


def staging_rejects(orders: DataFrame) -> DataFrame:
    """One row per cleaned order row and rule it breaks: text longer than its
    declared varchar length (in characters) or a zero quantity, which would
    fail the unit price.  A row breaking two rules gives two rows."""
    failures = F.array(
        *[F.when(broken, F.struct(F.lit(rule).alias("rule"), value.alias("bad_value"))) for rule, broken, value in _order_rules()]
    )
    return (
        orders.select("file_name", F.explode(F.filter(failures, lambda f: f.isNotNull())).alias("_f"))
        .select("file_name", "_f.rule", "_f.bad_value")
    )


def accepted_orders(orders: DataFrame) -> DataFrame:
    """Cleaned order rows that break none of the staging rules."""
    broken = F.lit(False)
    for _, rule, _ in _order_rules():
        broken = broken | F.coalesce(rule, F.lit(False))
    return orders.where(~broken)


def run_dedup_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dedup_report(Landing.open(spark, landing_dir))


def run_late_rows_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    return late_rows_report(Landing.open(spark, landing_dir))


def run_replayed_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    return replayed_rows(Landing.open(spark, landing_dir))


def run_incomplete_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    return incomplete_deliveries(Landing.open(spark, landing_dir).manifest)


def run_file_arrival_lag(spark: SparkSession, landing_dir: str) -> DataFrame:
    return file_arrival_lag(Landing.open(spark, landing_dir).manifest)


def run_status_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    return status_audit(clean_orders(Landing.open(spark, landing_dir)))



# Reference SQL (DuckDB) for testing the data-quality reports.
DEDUP_REPORT_SQL = """
WITH r AS (SELECT file_name, uniq_id FROM user_order_log UNION ALL SELECT file_name, uniq_id FROM user_activity_log),
k AS (SELECT r.file_name, r.uniq_id, count(*) AS n, any_value(list_contains(f.header, 'uniq_id')) AS has_uid
      FROM r JOIN feed_files f USING (file_name) GROUP BY 1, 2)
SELECT f.file_name, f.feed, coalesce(sum(k.n), 0) AS raw_rows,
       coalesce(sum(k.n) FILTER (WHERE NOT (k.has_uid AND k.n > 1)), 0) AS kept_rows,
       coalesce(sum(k.n) FILTER (WHERE k.has_uid AND k.n > 1), 0) AS dropped_rows,
       coalesce(sum(k.n) FILTER (WHERE k.has_uid AND k.n > 1 AND k.uniq_id IS NULL), 0) AS null_id_dropped
FROM feed_files f LEFT JOIN k USING (file_name)
WHERE f.feed IN ('user_order_log', 'user_activity_log')
GROUP BY 1, 2
"""

LATE_ROWS_REPORT_SQL = f"""
WITH c AS (
  SELECT file_name, CAST(date_time AS DATE) AS day FROM ({CLEANED_ORDER_ROWS_SQL}) o
  UNION ALL SELECT file_name, CAST(date_time AS DATE) FROM ({CLEANED_ACTIVITY_ROWS_SQL}) a
  UNION ALL SELECT file_name, CAST(date_id AS DATE) FROM ({CLEANED_RESEARCH_ROWS_SQL}) r)
SELECT f.file_name, f.feed, f.report_date, count(c.file_name) AS cleaned_rows,
       count(c.file_name) FILTER (WHERE c.day < f.report_date) AS late_rows,
       count(c.file_name) FILTER (WHERE c.file_name IS NOT NULL AND c.day IS NULL) AS undated_rows,
       min(c.day) AS earliest_day
FROM feed_files f LEFT JOIN c USING (file_name)
WHERE f.kind = 'increment'
GROUP BY 1, 2, 3
"""

REPLAYED_ROWS_SQL = """
WITH k AS (
  SELECT r.*, f.feed, list_contains(f.header, 'uniq_id') AS has_uid,
         count(*) OVER (PARTITION BY r.file_name, r.uniq_id) AS n
  FROM (SELECT file_name, uniq_id FROM user_order_log UNION ALL SELECT file_name, uniq_id FROM user_activity_log) r
  JOIN feed_files f USING (file_name))
SELECT feed, uniq_id, count(DISTINCT file_name) AS files, min(file_name) AS first_file, max(file_name) AS last_file
FROM k WHERE uniq_id IS NOT NULL AND (NOT has_uid OR n = 1)
GROUP BY 1, 2 HAVING count(DISTINCT file_name) >= 2
"""

INCOMPLETE_DELIVERIES_SQL = """
WITH inc AS (SELECT * FROM feed_files WHERE kind = 'increment' AND report_date IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series((SELECT min(report_date) FROM inc), (SELECT max(report_date) FROM inc), INTERVAL 1 DAY)) AS DATE) AS report_date),
fe AS (SELECT unnest(['user_order_log', 'user_activity_log', 'customer_research']) AS feed)
SELECT d.report_date, fe.feed FROM d CROSS JOIN fe
WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.report_date = d.report_date AND inc.feed = fe.feed)
"""

FILE_ARRIVAL_LAG_SQL = """
SELECT a.file_name, a.feed, a.report_date,
       CAST(floor(date_diff('second', CAST(a.report_date + 1 AS TIMESTAMP), a.landed_at) / 60) AS BIGINT) AS lag_minutes,
       coalesce(EXISTS (SELECT 1 FROM feed_files b WHERE b.kind = 'increment' AND b.feed = a.feed
                        AND b.report_date < a.report_date AND b.landed_at > a.landed_at), false) AS out_of_order
FROM feed_files a WHERE a.kind = 'increment'
"""

STATUS_AUDIT_SQL = f"""
SELECT status, count(*) AS lines, count(DISTINCT file_name) AS files,
       coalesce(status IN ('shipped', 'refunded'), false) AS canonical
FROM ({CLEAN_ORDERS_SQL}) o GROUP BY 1
"""

STAGING_REJECTS_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL})
SELECT file_name, 'city_name' AS rule, city_name AS bad_value FROM o WHERE length(city_name) > 100
UNION ALL SELECT file_name, 'first_name', first_name FROM o WHERE length(first_name) > 100
UNION ALL SELECT file_name, 'last_name', last_name FROM o WHERE length(last_name) > 100
UNION ALL SELECT file_name, 'item_name', item_name FROM o WHERE length(item_name) > 150
UNION ALL SELECT file_name, 'status', status FROM o WHERE length(status) > 50
UNION ALL SELECT file_name, 'zero_quantity', CAST(quantity AS VARCHAR) FROM o WHERE quantity = 0
"""
