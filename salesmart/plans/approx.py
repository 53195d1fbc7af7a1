"""Approximate reports: bounded-memory sketches for distinct counts, quantiles
and heavy hitters, for use where exact answers cost too much at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import to_day
from salesmart.plans.staging import clean_activity, clean_orders
from salesmart.sources.landing import Landing

# HLL sketch size: 2^14 registers give about 0.8% standard error.  Small
# sets stay in the sketch's exact list mode, so counts below a few hundred
# are exact.
HLL_LG_K = 14

# Quantile sketch accuracy: rank error at most lines / accuracy.
QUANTILE_ACCURACY = 10_000

# Heavy hitters: candidates are keys above this share of rows, found with a
# frequent-items summary; their counts are then taken exactly.
HEAVY_SHARE = 0.01
CANDIDATE_SHARE = 0.009


def approx_daily_active_customers(activity: DataFrame, orders: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day: estimated distinct ordering, active and either customers.

    One HLL sketch per day and feed; `either` is the union of the two
    sketches, so no customer list is ever gathered.
    """

    def sketches(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("customer_id").isNotNull() & F.col("date_time").isNotNull())
            .groupBy(to_day("date_time").alias("day"))
            .agg(F.hll_sketch_agg("customer_id", lg_k).alias(name))
        )

    both = sketches(orders, "_o").join(sketches(activity, "_a"), "day", "full")
    return both.select(
        "day",
        F.coalesce(F.hll_sketch_estimate("_o"), F.lit(0)).cast("bigint").alias("ordering"),
        F.coalesce(F.hll_sketch_estimate("_a"), F.lit(0)).cast("bigint").alias("acting"),
        F.hll_sketch_estimate(
            F.when(F.col("_o").isNull(), F.col("_a"))
            .when(F.col("_a").isNull(), F.col("_o"))
            .otherwise(F.hll_union("_o", "_a", True))
        ).cast("bigint").alias("either"),
    )


def approx_unit_price_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per item: exact line count and approximate median and 90th percentile of
    the unit price; each returned value is one of the item's unit prices."""
    priced = orders.where(
        F.col("item_id").isNotNull() & F.col("payment_amount").isNotNull() & F.col("quantity").isNotNull()
    ).select("item_id", (F.col("payment_amount").cast("double") / F.col("quantity")).alias("unit_price"))
    q = F.percentile_approx("unit_price", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        priced.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("item_id", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_heavy_customers(orders: DataFrame, share: float = HEAVY_SHARE, candidate_share: float = CANDIDATE_SHARE) -> DataFrame:
    """Customers holding at least `share` of all order lines, with their counts.

    A frequent-items pass (bounded memory) lists every key above
    `candidate_share`: at most 1 / candidate_share keys.  Their lines are then
    counted exactly against a broadcast of that bounded list.  NULL is a key
    like any other; it is carried as a flag so the summary can track it.
    """
    keyed = orders.select(F.struct(F.col("customer_id").isNull().alias("n"), F.col("customer_id").alias("c")).alias("_k"))
    freq = keyed.stat.freqItems(["_k"], candidate_share)
    candidates = freq.select(F.explode(F.col("_k_freqItems")).alias("_k")).select(
        F.col("_k.c").alias("_candidate")
    )
    total = orders.select(F.count(F.lit(1))).scalar()
    counted = (
        orders.join(F.broadcast(candidates), F.col("customer_id").eqNullSafe(F.col("_candidate")), "left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counted.where(F.col("lines") >= F.lit(share) * total)


def run_approx_daily_active_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing.open(spark, landing_dir)
    return approx_daily_active_customers(clean_activity(landing), clean_orders(landing))


def run_approx_unit_price_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return approx_unit_price_quantiles(clean_orders(Landing.open(spark, landing_dir)))


def run_approx_heavy_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return approx_heavy_customers(clean_orders(Landing.open(spark, landing_dir)))
