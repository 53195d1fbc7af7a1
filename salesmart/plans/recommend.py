"""Items to recommend: what most other customers have ordered and this one never has.

All items are ranked once by how many customers ordered them.  A customer's list
then is the first places missing from those they have ordered, read off the gaps
between them; no customer is ever paired with every item.  Letting old orders count
less found no more of the purchases of held-out days, so they count in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import to_day
from salesmart.operators.ranking import counts_below
from salesmart.plans.staging import clean_orders
from salesmart.sources.landing import Landing

LIST_LENGTH = 10
HELD_OUT_DAYS = 14


def ordered_items(orders: DataFrame) -> DataFrame:
    """One row per customer and item they ordered, with the first day (NULL where no
    such line has a date)."""
    known = orders.where(F.col("customer_id").isNotNull() & F.col("item_id").isNotNull())
    return known.groupBy("customer_id", "item_id").agg(F.min(to_day("date_time")).alias("first_day"))


def item_places(ordered: DataFrame) -> DataFrame:
    """Every item with its `place`, 1 for the most customers; equal items by id."""
    # One distinct number an item, customers before the 32-bit id, so that the many
    # items with few customers are ranked in value ranges like all others.
    order = (F.col("item_id") - F.count(F.lit(1)) * (1 << 32)).alias("order")
    wanted = ordered.groupBy("item_id").agg(order)
    return wanted.join(counts_below(wanted, "order", "better"), "order").select("item_id", (F.col("better") + 1).alias("place"))


def recommend_items(ordered: DataFrame, places: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """For every customer the `length` best-placed items they never ordered, or all
    such items if there are fewer."""
    customers = ordered.select("customer_id").distinct().withColumn("place", F.lit(0).cast("bigint"))
    taken = ordered.join(places, "item_id").select("customer_id", "place").unionByName(customers)
    by_place = Window.partitionBy("customer_id").orderBy("place")
    # Places not ordered up to this one, then the gap that follows it.
    gaps = taken.select(
        "customer_id",
        F.col("place"),
        (F.col("place") - F.row_number().over(by_place) + 1).alias("passed"),
        F.coalesce(F.lead("place").over(by_place), places.select(F.max("place") + 1).scalar()).alias("next"),
    ).where((F.col("passed") < length) & (F.col("next") > F.col("place") + 1))
    last = F.least(F.col("next") - 1, F.col("place") + length - F.col("passed"))
    chosen = gaps.select("customer_id", "passed", F.posexplode(F.sequence(F.col("place") + 1, last)).alias("k", "place"))
    return chosen.join(places, "place").select(
        "customer_id", (F.col("passed") + F.col("k") + 1).cast("int").alias("item_rank"), F.col("item_id").cast("int").alias("item_id")
    )


def held_out_hits(orders: DataFrame, days: int = HELD_OUT_DAYS) -> int:
    """How many of the (customer, item) pairs first ordered in the last `days` days
    the lists learned from the days before would have named."""
    cut = F.date_sub(orders.select(F.max(to_day("date_time"))).scalar(), days)
    before = ordered_items(orders.where(to_day("date_time") <= cut))
    new = ordered_items(orders).where(F.col("first_day") > cut)
    lists = recommend_items(before, item_places(before))
    return lists.join(new, ["customer_id", "item_id"], "left_semi").count()


def run_item_recommendations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ten items for every customer, from the orders of every landed file."""
    # Both the places and the lists start from these rows.
    ordered = ordered_items(clean_orders(Landing.open(spark, landing_dir))).checkpoint()
    return recommend_items(ordered, item_places(ordered).checkpoint())
