"""Key handling: date-key lookup, anti-joins against dimensions, surrogate keys
and checks of the constraints a relational mart would enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_calendar


def lookup_date_key(df: DataFrame, day_col: str, calendar: DataFrame, out: str = "date_id") -> DataFrame:
    """Left-join rows to the calendar on their day; a day it lacks gives NULL.

    A day held twice by the calendar matches both rows, as an equi-join does.
    """
    cal = calendar.select(F.to_date("fact_date").alias("_cal_day"), F.col("date_id").cast("bigint").alias(out))
    return df.join(broadcast_calendar(cal), F.col(day_col) == F.col("_cal_day"), "left").drop("_cal_day")


def unseen_dates(days: DataFrame, calendar: DataFrame, day_col: str = "day") -> DataFrame:
    """Days (DATE) that no calendar row has; NULL days are dropped."""
    cal = calendar.select(F.to_date("fact_date").alias("_cal_day")).where(F.col("_cal_day").isNotNull())
    return days.where(F.col(day_col).isNotNull()).join(
        broadcast_calendar(cal), F.col(day_col) == F.col("_cal_day"), "left_anti"
    )


def unseen_timestamps(stamps: DataFrame, calendar: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Timestamps equal to no calendar `fact_date`, compared to the microsecond.

    A timestamp with a time of day never equals a calendar midnight, so its
    day always qualifies.  NULL timestamps are dropped.
    """
    cal = calendar.select(F.col("fact_date").alias("_cal_ts")).where(F.col("_cal_ts").isNotNull())
    return stamps.where(F.col(ts_col).isNotNull()).join(
        broadcast_calendar(cal), F.col(ts_col) == F.col("_cal_ts"), "left_anti"
    )


def unseen_keys(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL key no dimension row has; NULL keys stored in the
    dimension are ignored.

    The dimension's keys are deduplicated first; that aggregate already
    hash-partitions them by key, so the join adds no shuffle on that side.
    Written as an outer join and a NULL test rather than an anti-join: the
    optimizer would push an anti-join on a grouping key below an aggregate
    in `df`, undoing a pre-aggregation that collapses hot keys.
    """
    dim_keys = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    joined = df.where(F.col(key).isNotNull()).join(dim_keys, key, "left")
    return joined.where(F.col("_known").isNull()).drop("_known")


def unseen_keys_not_in(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """`key NOT IN (SELECT key FROM dim)` semantics for non-NULL incoming keys.

    One NULL key stored in the dimension makes the predicate unknown for every
    row, so nothing qualifies.  The NULL check is a scalar subquery, so the
    dimension is never broadcast.
    """
    dim_has_null = dim.select(F.max(F.col(key).isNull().cast("int"))).scalar()
    return unseen_keys(df, dim, key).where(F.coalesce(dim_has_null, F.lit(0)) == 0)


def assign_surrogate_keys(df: DataFrame, order_by: list[Column], start: Column | int = 0, key: str = "date_id") -> DataFrame:
    """Number rows 1, 2, ... in the given order, after `start`, without gaps.

    The numbering is global, so it runs in one partition: use it only on
    small inputs such as new calendar days, never on a large dimension.
    """
    offset = start if isinstance(start, Column) else F.lit(start)
    w = Window.orderBy(*order_by)
    return df.withColumn(key, (F.row_number().over(w) + offset).cast("int"))


def next_key_after(dim: DataFrame, key: str = "date_id") -> Column:
    """The greatest existing key, or 0 for an empty dimension, as a scalar subquery."""
    return dim.select(F.coalesce(F.max(key), F.lit(0))).scalar()


def key_violations(calendar: DataFrame, daily_sales: DataFrame, activity: DataFrame) -> DataFrame:
    """Rows a relational mart's key constraints would have rejected.

    kind 'orphan': fact rows whose non-NULL date_id the calendar lacks, per
    fact table and date_id.  kind 'repeated': calendar date_ids held by
    several rows.  kind 'null': calendar rows with a NULL date_id.  Facts
    with a NULL date_id are allowed.
    """
    cal_keys = calendar.select(F.col("date_id").cast("bigint").alias("date_id")).where(F.col("date_id").isNotNull()).distinct()

    def orphans(fact: DataFrame, name: str) -> DataFrame:
        return (
            fact.where(F.col("date_id").isNotNull())
            .groupBy("date_id")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .join(cal_keys, "date_id", "left_anti")
            .select(F.lit("orphan").alias("kind"), F.lit(name).alias("table_name"), "date_id", "row_count")
        )

    counts = calendar.groupBy(F.col("date_id").cast("bigint").alias("date_id")).agg(F.count(F.lit(1)).alias("row_count"))
    repeated = counts.where(F.col("date_id").isNotNull() & (F.col("row_count") > 1)).select(
        F.lit("repeated").alias("kind"), F.lit("d_calendar").alias("table_name"), "date_id", "row_count"
    )
    nulls = counts.where(F.col("date_id").isNull()).select(
        F.lit("null").alias("kind"), F.lit("d_calendar").alias("table_name"), "date_id", "row_count"
    )
    return (
        orphans(daily_sales, "f_daily_sales")
        .unionByName(orphans(activity, "f_activity"))
        .unionByName(repeated)
        .unionByName(nulls)
    )
