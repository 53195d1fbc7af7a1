"""Training shards that each match the mixture of sources.

Proportional stratified interleaving: the rows of every source are shuffled by a
seeded hash and ranked, the rank is divided by the size of the source, and all
rows are sorted by that fraction.  Any stretch of the result holds each source
in proportion, so cutting it into equal counts gives shards with the same
mixture whose row counts differ by one at most.

Ranks are exact but never one task's work: rows are counted by fine hash ranges
first, ranked within a range, and offset by the counts before it.  A source with
a third of all rows is cut into as many ranges as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

RANGES = 8192


def assign_shards(df: DataFrame, source_col: str = "source", shards: int = 16, seed: int = 7) -> DataFrame:
    """Each row as a struct `row` with its `shard` (from 0) and `slot` (its place
    in the shard, without gaps from 0).

    A null source is a source of its own.  The order follows the rows' content
    alone; equal rows are interchangeable.  Select narrow columns first, as the
    rows are shuffled twice.
    """
    keyed = df.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 1).alias("key"),
    ).withColumn("range", F.shiftright("key", 50))
    by_range = W.partitionBy("source").orderBy("range")
    ranges = (
        keyed.groupBy("source", "range")
        .agg(F.count("*").alias("n"))
        .select(
            "source",
            "range",
            (F.sum("n").over(by_range) - F.col("n")).alias("before"),
            F.sum("n").over(W.partitionBy("source")).alias("of_source"),
        )
    )
    rank = F.row_number().over(W.partitionBy("source", "range").orderBy("key", "row")) + F.col("before")
    mixed = (
        keyed.join(ranges, ["source", "range"])
        .withColumn("place", (rank - 0.5) / F.col("of_source"))
        .select("row", "source", "key", "place", F.floor(F.col("place") * RANGES).alias("range"))
    )
    slices = mixed.groupBy("range").agg(F.count("*").alias("n"))
    slices = slices.select(
        "range",
        (F.sum("n").over(W.orderBy("range")) - F.col("n")).alias("before"),
        F.sum("n").over(W.partitionBy()).alias("rows"),
    )
    at = F.row_number().over(W.partitionBy("range").orderBy("place", "source", "key", "row")) + F.col("before") - 1
    return (
        mixed.join(slices, "range")
        .withColumn("at", at)
        .withColumn("shard", F.expr(f"at * {shards} div rows"))
        .select("row", F.col("shard").cast("int"), F.expr(f"at - (shard * rows + {shards - 1}) div {shards}").alias("slot"))
    )


def write_shards(df: DataFrame, path: str, source_col: str = "source", shards: int = 16, seed: int = 7) -> None:
    """Write all columns of `df` as one Parquet folder a shard, rows in slot order."""
    (
        assign_shards(df, source_col, shards, seed)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def run_source_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(docs).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
