"""Looking after a warehouse that daily loads have filled.

restate_late_days     republishes the days whose facts late rows made out of date.
stage_reconciliation  proves that staging lost and doubled no cleaned row.
daily_overview        answers the dashboard question in SQL over the mart's tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs import backfilled_warehouse, load_day, scratch_warehouse, stage_increment, stage_increments, stage_snapshot
from salesmart.plans.facts import activity_fact, sales_fact
from salesmart.plans.staging import clean_feed
from salesmart.schemas import FEEDS, STAGE_COLUMNS
from salesmart.session import concurrently, scratch_folder, written_in_pieces
from salesmart.sources.landing import INCREMENT, Landing
from salesmart.warehouse import MART, Warehouse

SALES = f"{MART}.f_daily_sales"
CLICKS = f"{MART}.f_activity"
MONEY = "decimal(24,2)"


def _total(column: str, dtype: str = "bigint") -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(dtype)


def changed_days(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The `date_id`s whose rows differ between two states of a fact, copies counted
    and the price left out.  One aggregation, so nothing is joined row by row."""
    columns = [c for c in stored.columns if c != "price"]
    both = stored.select(*columns, F.lit(1).alias("_n")).unionByName(fresh.select(*columns, F.lit(-1).alias("_n")))
    return both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").select("date_id").distinct()


def day_figures(sales: DataFrame, clicks: DataFrame, suffix: str) -> DataFrame:
    """Per `date_id`: fact rows, units, payment and clicks, named with `suffix`."""
    sold = sales.groupBy("date_id").agg(
        F.count(F.lit(1)).alias(f"sales_rows{suffix}"),
        _total("quantity").alias(f"units{suffix}"),
        _total("payment_amount", MONEY).alias(f"payment{suffix}"),
    )
    return sold.join(clicks.groupBy("date_id").agg(_total("click_number").alias(f"clicks{suffix}")), "date_id", "full")


FIGURES = ("sales_rows", "units", "payment", "clicks")


def late_days(stored: dict[str, DataFrame], fresh: dict[str, DataFrame]) -> DataFrame:
    """The `date_id`s whose stored and recomputed facts differ, with their figures before
    and after.

    A day whose figures differ has changed.  Only the others are compared row by row.
    """
    before = day_figures(stored[SALES], stored[CLICKS], "_before")
    days = before.join(day_figures(fresh[SALES], fresh[CLICKS], "_after"), "date_id", "full").fillna(0).checkpoint()
    differs = reduce(Column.__or__, [F.col(f"{n}_before") != F.col(f"{n}_after") for n in FIGURES])
    alike = F.broadcast(days.where(~differs).select("date_id"))
    rows = [changed_days(*[facts[t].join(alike, "date_id", "left_semi") for facts in (stored, fresh)]) for t in (SALES, CLICKS)]
    return days.where(differs).unionByName(days.join(rows[0].union(rows[1]), "date_id", "left_semi")).checkpoint()


def restate_late_days(wh: Warehouse) -> DataFrame:
    """Recompute both facts over all staged rows and replace those days that differ
    from the stored facts; one row per such day with its figures before and after.

    The recomputed facts and the report are stored before anything is
    written.  A run after a failure finds the days still to do, and a second run
    finds none.  Facts without a day stay as they are.
    """
    calendar, staged = wh.read(f"{MART}.d_calendar"), wh.staged()
    stored = {t: wh.read(t).where(F.col("date_id").isNotNull()) for t in (SALES, CLICKS)}
    computed = {SALES: sales_fact(staged.orders, calendar), CLICKS: activity_fact(staged.activity, calendar)}
    folder = scratch_folder(wh.spark, "restated")

    def keep(table: str):
        def run() -> DataFrame:
            rows = wh.conformed(table, computed[table].where(F.col("date_id").isNotNull()))
            rows.write.parquet(f"{folder}/{table}")
            return wh.spark.read.schema(rows.schema).parquet(f"{folder}/{table}")

        return run

    def restate(table: str, late: DataFrame):
        def run() -> None:
            rows = fresh[table].join(F.broadcast(late), "date_id", "left_semi")
            # Days without any row left, looked up before their files change.
            old = stored[table].select("date_id").distinct().join(late, "date_id", "left_semi")
            emptied = old.join(rows.select("date_id").distinct(), "date_id", "left_anti").collect()
            wh.replace_partitions(table, rows)
            for day in emptied:
                wh.replace_partition(table, day.date_id, rows.where("false"))

        return run

    with written_in_pieces(wh.spark):
        fresh = concurrently({t: keep(t) for t in computed})
        # One row per calendar day at most, so it can be broadcast.
        late = late_days(stored, fresh)
        dated = late.join(calendar.select("date_id", F.to_date("fact_date").alias("fact_date")), "date_id").groupBy("fact_date")
        names = [f"{n}{s}" for n in FIGURES for s in ("_before", "_after")]
        report = dated.agg(*[_total(n, MONEY if n.startswith("payment") else "bigint").alias(n) for n in names]).checkpoint()
        concurrently({t: restate(t, late.select("date_id")) for t in fresh})
    return report


def stage_reconciliation(landing: Landing, wh: Warehouse) -> DataFrame:
    """Per feed and batch (kind and report date): landed, cleaned and staged rows, and
    how many cleaned rows staging misses or holds too often.

    Rows are compared by source file and all staged columns, NULL equal to NULL,
    copies counted.  Equal rows are counted within tasks before the shuffle.
    """

    def one(feed: str) -> DataFrame:
        columns = ["file_name", *[n for n, _ in STAGE_COLUMNS[feed]]]
        cleaned = clean_feed(landing, feed).select(*columns, F.lit(1).alias("_c"), F.lit(0).alias("_s"))
        staged = wh.staged().of(feed).select(*columns, F.lit(0).alias("_c"), F.lit(1).alias("_s"))
        rows = cleaned.unionByName(staged).groupBy(*columns).agg(F.sum("_c").alias("_c"), F.sum("_s").alias("_s"))
        compared = rows.groupBy("file_name").agg(
            F.sum("_c").alias("cleaned_rows"),
            F.sum("_s").alias("staged_rows"),
            F.sum(F.greatest(F.col("_c") - F.col("_s"), F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(F.col("_s") - F.col("_c"), F.lit(0))).alias("surplus_rows"),
        )
        landed = landing.rows(feed).groupBy("file_name").agg(F.count(F.lit(1)).alias("landed_rows"))
        files = landing.files(feed).join(landed, "file_name", "left").join(compared, "file_name", "left")
        counts = ("landed_rows", "cleaned_rows", "staged_rows", "missing_rows", "surplus_rows")
        return files.groupBy("feed", "kind", "report_date").agg(
            F.count(F.lit(1)).alias("files"), *[_total(c).alias(c) for c in counts]
        )

    return reduce(DataFrame.unionByName, [one(feed) for feed in FEEDS])


# Clicks, units, payments and buyers of every calendar day; fact rows without a
# day come last, as a row without a date.
DAILY_OVERVIEW_SQL = """
WITH days AS (
  SELECT CAST(date_id AS BIGINT) AS date_id, CAST(fact_date AS DATE) AS fact_date FROM mart.d_calendar
  UNION ALL
  SELECT DISTINCT date_id, CAST(NULL AS DATE) FROM (
    SELECT date_id FROM mart.f_activity UNION ALL SELECT date_id FROM mart.f_daily_sales) f
  WHERE date_id IS NULL),
clicks AS (SELECT date_id, sum(click_number) AS clicks FROM mart.f_activity GROUP BY date_id),
sales AS (
  SELECT date_id, sum(quantity) AS units, sum(payment_amount) AS payment, count(DISTINCT customer_id) AS buyers
  FROM mart.f_daily_sales GROUP BY date_id)
SELECT d.fact_date, CAST(coalesce(c.clicks, 0) AS BIGINT) AS clicks, CAST(coalesce(s.units, 0) AS BIGINT) AS units,
       CAST(coalesce(s.payment, 0) AS DECIMAL(24,2)) AS payment, CAST(coalesce(s.buyers, 0) AS BIGINT) AS buyers
FROM days d
LEFT JOIN clicks c ON d.date_id IS NOT DISTINCT FROM c.date_id
LEFT JOIN sales s ON d.date_id IS NOT DISTINCT FROM s.date_id
"""


def daily_overview(spark: SparkSession) -> DataFrame:
    """The dashboard question over the registered tables (`Warehouse.register`)."""
    return spark.sql(DAILY_OVERVIEW_SQL)


def run_restate_late_days(spark: SparkSession, landing_dir: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Backfill a fresh warehouse over a range, then restate its late days."""
    return restate_late_days(backfilled_warehouse(Landing.open(spark, landing_dir), start, end))


def run_mart_daily_overview(spark: SparkSession, landing_dir: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Backfill a fresh warehouse over a range and ask its tables by name."""
    backfilled_warehouse(Landing.open(spark, landing_dir), start, end)
    return daily_overview(spark)


def run_load_audit(spark: SparkSession, landing_dir: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Backfill over a range, load its last loaded date again; the audit table."""
    landing = Landing.open(spark, landing_dir)
    wh = backfilled_warehouse(landing, start, end)
    last = wh.loads().agg(F.max("report_date").alias("day")).first().day
    if last is not None:
        load_day(landing, wh, last)
    return wh.loads()


def run_stage_reconciliation(spark: SparkSession, landing_dir: str, again: dt.date | str) -> DataFrame:
    """Stage the snapshot and every report date, one date twice, and compare."""
    landing, wh = Landing.open(spark, landing_dir), scratch_warehouse(spark)
    stage_snapshot(landing, wh)
    dated = landing.files(None, INCREMENT).where(F.col("report_date").isNotNull())
    days = sorted(r.report_date for r in dated.select("report_date").distinct().collect())
    stage_increments(landing, wh, days)
    stage_increment(landing, wh, again)
    return stage_reconciliation(landing, wh)
