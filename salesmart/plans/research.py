"""Reports over the market research feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.plans.staging import CLEAN_RESEARCH_SQL, clean_research
from salesmart.sources.landing import Landing


def research_category_share(research: DataFrame) -> DataFrame:
    """Each category's share of the month's research sales amount.

    The month total comes from a window over one month's category rows,
    which number at most the categories.
    """
    per_cat = (
        research.where(F.col("date_id").isNotNull())
        .groupBy(month_start("date_id").alias("month"), "category_id")
        .agg(
            F.coalesce(F.sum("sales_amt"), F.lit(0)).cast("bigint").alias("amount"),
            F.coalesce(F.sum("sales_qty"), F.lit(0)).cast("bigint").alias("qty"),
        )
    )
    total = F.sum("amount").over(Window.partitionBy("month"))
    return per_cat.withColumn("share", F.when(total != 0, F.col("amount") / total).cast("double"))


def research_top_geos(research: DataFrame, top: int = 5) -> DataFrame:
    """The `top` regions by research sales amount per category; ties to the smaller geo."""
    per_geo = (
        research.where(F.col("geo_id").isNotNull())
        .groupBy("category_id", "geo_id")
        .agg(F.coalesce(F.sum("sales_amt"), F.lit(0)).cast("bigint").alias("amount"))
    )
    w = Window.partitionBy("category_id").orderBy(F.desc("amount"), F.asc("geo_id"))
    ranked = per_geo.withColumn("geo_rank", F.row_number().over(w)).where(F.col("geo_rank") <= top)
    return ranked.select("category_id", F.col("geo_rank").cast("int"), "geo_id", "amount")


def run_research_category_share(spark: SparkSession, landing_dir: str) -> DataFrame:
    return research_category_share(clean_research(Landing.open(spark, landing_dir)))


def run_research_top_geos(spark: SparkSession, landing_dir: str) -> DataFrame:
    return research_top_geos(clean_research(Landing.open(spark, landing_dir)))


# Reference SQL (DuckDB) for testing the research reports.
RESEARCH_CATEGORY_SHARE_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('month', date_id) AS DATE) AS month, category_id,
                  CAST(coalesce(sum(sales_amt), 0) AS BIGINT) AS amount, CAST(coalesce(sum(sales_qty), 0) AS BIGINT) AS qty
           FROM ({CLEAN_RESEARCH_SQL}) r WHERE date_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT month, sum(amount) AS total FROM c GROUP BY 1)
SELECT c.month, c.category_id, c.amount, c.qty, CASE WHEN t.total = 0 THEN NULL ELSE c.amount::DOUBLE / t.total END AS share
FROM c JOIN t USING (month)
"""

RESEARCH_TOP_GEOS_SQL = f"""
SELECT category_id, CAST(geo_rank AS INTEGER) AS geo_rank, geo_id, amount FROM (
  SELECT category_id, geo_id, amount, row_number() OVER (PARTITION BY category_id ORDER BY amount DESC, geo_id) AS geo_rank
  FROM (SELECT category_id, geo_id, CAST(coalesce(sum(sales_amt), 0) AS BIGINT) AS amount
        FROM ({CLEAN_RESEARCH_SQL}) r WHERE geo_id IS NOT NULL GROUP BY 1, 2) g) x
WHERE geo_rank <= 5
"""
