"""Exact global ranks without gathering all rows in one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct values are split into about this many value ranges; raise it when
# the distinct values number in the billions, so that each range task stays small.
RANK_BUCKETS = 64


def count_below(df: DataFrame, col: str, out: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add `out`: how many rows of `df` have a strictly smaller non-NULL `col`."""
    return df.join(counts_below(df, col, out, buckets), col, "left")


def counts_below(df: DataFrame, col: str, out: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """One row per distinct non-NULL `col` with `out`: how many rows of `df`
    have a strictly smaller value.

    Rows are first reduced to distinct values with their counts (a partial
    aggregate, so a value shared by many rows costs one row per map task).
    Approximate quantiles of the distinct values, computed once as a scalar
    subquery, cut them into value ranges; each range's running counts come
    from a window within the range, and a prefix sum over the range totals
    (one row per range) shifts them into global counts.  The range of a value
    depends only on the value, so recomputing a lost task gives the same
    assignment, and no step holds every value in one task.
    """
    values = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    fractions = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    bounds = values.select(F.percentile_approx(col, fractions, 10 * buckets)).scalar()
    # The value's 0-based position among the sorted bounds plus itself is the
    # number of bounds below it: its range.
    position = F.array_position(F.sort_array(F.array_union(bounds, F.array(F.col(col)))), F.col(col))
    ranged = values.withColumn("_bucket", (position - 1).cast("int"))
    within = Window.partitionBy("_bucket").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_cnt").over(within), F.lit(0)))
    totals = ranged.groupBy("_bucket").agg(F.sum("_cnt").alias("_total"))
    prefix_w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_total").over(prefix_w), F.lit(0)).alias("_offset"))
    # One row per value range, so the offsets are bounded by `buckets`.
    return local.join(F.broadcast(offsets), "_bucket").select(
        col, (F.col("_local") + F.col("_offset")).cast("bigint").alias(out)
    )
