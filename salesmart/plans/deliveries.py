"""Files delivered again under another name, wholly or in part.

Two rows are equal if all their columns but the file's name and the line id are, NULL
equal to NULL.  Order and line ids do not matter, so a shuffled, renumbered copy of a
file is found before its rows count twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.schemas import ACTIVITY, FEEDS, ORDERS, RAW_COLUMNS, RESEARCH
from salesmart.operators.joins import MANIFEST_BROADCAST_ROWS
from salesmart.sources.landing import Landing


def compare_deliveries(rows: DataFrame, files: DataFrame, files_bound: int) -> DataFrame:
    """One row per file of a feed, those without rows included: row_count, known_rows
    (rows that an earlier file has too), closest_file (the earlier file with most rows
    in common, copies counted), common_rows and same_content.

    Rows are first reduced to contents, each with the files that hold it and how often.
    Contents with the same such list are counted together, so files are compared once
    for each distinct list and not for every row they share.
    """
    order = Window.orderBy("landed_at", "file_name")
    placed = files.select("file_name", F.row_number().over(order).alias("file"))  # a row per file, so one task numbers them
    place = F.broadcast(placed) if files_bound <= MANIFEST_BROADCAST_ROWS else placed
    content = [c for c in rows.columns if c not in ("file_name", "id")]
    copies = rows.join(place, "file_name").groupBy(*content, "file").agg(F.count(F.lit(1)).alias("copies"))
    held = copies.groupBy(*content).agg(F.sort_array(F.collect_list(F.struct("file", "copies"))).alias("held"))
    lists = held.groupBy("held").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    each = lists.select("n", F.posexplode("held").alias("place", "own"))
    totals = each.groupBy(F.col("own.file").alias("file")).agg(
        F.sum(F.col("n") * F.col("own.copies")).alias("row_count"),
        F.sum(F.when(F.col("place") > 0, F.col("n") * F.col("own.copies")).otherwise(0)).alias("known_rows"),
    )
    pairs = lists.where(F.size("held") > 1).select("n", "held", F.posexplode("held").alias("place", "own"))
    pairs = pairs.select("n", "own", F.explode(F.slice("held", F.lit(1), F.col("place"))).alias("other"))
    shared = pairs.groupBy(F.col("own.file").alias("file"), F.col("other.file").alias("closest")).agg(
        F.sum(F.col("n") * F.least("own.copies", "other.copies")).alias("common_rows")
    )
    others = totals.select(F.col("file").alias("closest"), F.col("row_count").alias("closest_rows"))
    best = Window.partitionBy("file").orderBy(F.desc("common_rows"), "closest_rows", "closest")
    closest = shared.join(others, "closest").withColumn("k", F.row_number().over(best)).where("k = 1").drop("k")
    names = placed.select(F.col("file").alias("closest"), F.col("file_name").alias("closest_file"))
    found = placed.join(totals, "file", "left").join(closest, "file", "left").join(names, "closest", "left")
    same = (F.col("common_rows") == F.col("row_count")) & (F.col("common_rows") == F.col("closest_rows"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return found.select("file_name", count("row_count"), count("known_rows"), "closest_file", count("common_rows"), F.coalesce(same, F.lit(False)).alias("same_content"))


def repeated_deliveries(landing: Landing) -> DataFrame:
    """Every landed file compared with the earlier files of its feed."""
    return reduce(DataFrame.unionByName, [compare_deliveries(landing.rows(f), landing.files(f), landing.manifest_rows()) for f in FEEDS])


def run_repeated_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """For every landed file, how much of it earlier files had already delivered."""
    return repeated_deliveries(Landing.open(spark, landing_dir))


# Reference SQL (DuckDB): every file compared with every earlier one, row by row.
def _contents_sql(feed: str) -> str:
    columns = ", ".join(n for n, _ in RAW_COLUMNS[feed] if n not in ("file_name", "id"))
    return f"SELECT file_name, CAST(row({columns}) AS VARCHAR) AS content, count(*) AS copies FROM {feed} GROUP BY file_name, {columns}"


REPEATED_DELIVERIES_SQL = f"""
WITH c AS ({" UNION ALL ".join(_contents_sql(feed) for feed in (ORDERS, ACTIVITY, RESEARCH))}),
f AS (SELECT file_name, feed, row_number() OVER (PARTITION BY feed ORDER BY landed_at, file_name) AS k FROM feed_files),
h AS (SELECT file_name, feed, k, content, copies FROM c JOIN f USING (file_name)),
n AS (SELECT file_name, sum(copies) AS row_count FROM h GROUP BY file_name),
known AS (
  SELECT a.file_name, sum(a.copies) AS known_rows FROM h a
  WHERE EXISTS (SELECT 1 FROM h b WHERE b.feed = a.feed AND b.content = a.content AND b.k < a.k) GROUP BY a.file_name),
common AS (
  SELECT a.file_name, b.file_name AS other, b.k, sum(least(a.copies, b.copies)) AS common_rows
  FROM h a JOIN h b ON a.feed = b.feed AND a.content = b.content AND b.k < a.k GROUP BY a.file_name, b.file_name, b.k),
best AS (
  SELECT common.*, n.row_count AS other_rows,
         row_number() OVER (PARTITION BY common.file_name ORDER BY common_rows DESC, n.row_count, k) AS place
  FROM common JOIN n ON n.file_name = other)
SELECT f.file_name, CAST(coalesce(row_count, 0) AS BIGINT) AS row_count, CAST(coalesce(known_rows, 0) AS BIGINT) AS known_rows,
       other AS closest_file, CAST(coalesce(common_rows, 0) AS BIGINT) AS common_rows,
       coalesce(common_rows = row_count AND common_rows = other_rows, false) AS same_content
FROM f LEFT JOIN n USING (file_name) LEFT JOIN known USING (file_name)
LEFT JOIN (SELECT * FROM best WHERE place = 1) b USING (file_name)
"""
