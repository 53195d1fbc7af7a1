"""Cleaning rules applied to every landed file before it is staged.

Each rule looks at one file at a time: a file's cleaned rows depend on that
file alone.  What a file's header holds decides which rules apply, so rows are
first joined to their file's header flags from the manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import MANIFEST_BROADCAST_ROWS, broadcast_if_small
from salesmart.schemas import DEFAULT_STATUS, ROW_ID_COLUMNS

# Words of 64 bits in the bitmap of repeated keys: 64 million bits in some 30 MB.
BITMAP_WORDS = 1 << 20


def header_flags(files: DataFrame) -> DataFrame:
    """Per manifest file: whether its header has `uniq_id` and `status` columns."""
    return files.select(
        "file_name",
        F.coalesce(F.array_contains("header", "uniq_id"), F.lit(False)).alias("has_uniq_id"),
        F.coalesce(F.array_contains("header", "status"), F.lit(False)).alias("has_status"),
    )


def attach_file_flags(rows: DataFrame, files: DataFrame, files_bound: int | None = None) -> DataFrame:
    """Keep the rows of the listed files and add their header flags.

    The manifest side is broadcast when its size check passes, so the feed
    rows are not shuffled for this join.  `files_bound`, a known upper bound
    on the number of files, saves counting them.
    """
    flags = header_flags(files)
    if files_bound is not None:
        flags = F.broadcast(flags) if files_bound <= MANIFEST_BROADCAST_ROWS else flags
    else:
        flags = broadcast_if_small(flags, MANIFEST_BROADCAST_ROWS)
    return rows.join(flags, "file_name", "inner")


def repeated_keys(rows: DataFrame, key: str = "uniq_id", file_col: str = "file_name") -> DataFrame:
    """(file, key) pairs that occur more than once in a file, with their row count.

    NULL is one key value.  Counting is a hash aggregate with a map-side
    partial count, so even a key holding a large share of a file's rows
    shuffles one row per map task.
    """
    return rows.groupBy(file_col, key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def key_hash(file_col: str, key: str) -> Column:
    return F.xxhash64(F.col(file_col), F.col(key))


def repeated_bitmap(rows: DataFrame, key: str, file_col: str, applies: Column | None = None) -> DataFrame:
    """A bitmap of the hashed (file, key) pairs that occur more than once, as rows of 64
    bits: `_word` and `_bits`.  Words without a bit are absent, so it has BITMAP_WORDS
    rows at most.

    Rows are counted by hash: a number takes a fraction of the time and shuffle space
    of the texts.  Equal pairs have equal hashes, so no repeat is missed.
    """
    source = rows if applies is None else rows.where(applies)
    counted = source.groupBy(key_hash(file_col, key).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    bit = F.col("_hash").bitwiseAND(64 * BITMAP_WORDS - 1)
    bits = counted.select(F.shiftright(bit, 6).alias("_word"), bit.bitwiseAND(63).cast("int").alias("_bit"))
    return bits.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))


def drop_repeated_keys(rows: DataFrame, key: str = "uniq_id", file_col: str = "file_name", applies: Column | None = None) -> DataFrame:
    """Remove every row whose key repeats within its file, the first copy included.

    Two NULL keys in a file count as a repeat, so both go; a lone NULL stays.
    Repeats in different files are kept.  Rows where `applies` is false
    (files without the key column) are never dropped.

    Few keys repeat, so few rows need comparing.  A broadcast bitmap of hashed
    repeated keys, of bounded size, tells which rows may match; all others pass
    without a shuffle.  Only the candidates, a few of them by hash collision, are
    counted by their exact keys and go through a null-safe anti-join, where adaptive
    execution can split a hot key.
    """
    bit = key_hash(file_col, key).bitwiseAND(64 * BITMAP_WORDS - 1)
    bitmap = F.broadcast(repeated_bitmap(rows, key, file_col, applies))
    marked = rows.join(bitmap, F.shiftright(bit, 6) == F.col("_word"), "left")
    candidate = F.coalesce(F.getbit("_bits", bit.bitwiseAND(63).cast("int")), F.lit(0)) == 1
    if applies is not None:
        candidate = candidate & applies
    dup = repeated_keys(marked.where(candidate), key, file_col).select(F.col(file_col).alias("_dup_file"), F.col(key).alias("_dup_key"))
    # Referencing the bitmap keeps the optimizer from pushing the anti-join below the
    # join that marks candidates, which would shuffle every row again.
    same = (F.col(file_col) == F.col("_dup_file")) & F.col(key).eqNullSafe(F.col("_dup_key")) & F.col("_bits").isNotNull()
    compared = marked.where(candidate).join(dup, same, "left_anti")
    return marked.where(~candidate).unionByName(compared).drop("_word", "_bits")


def drop_technical_columns(df: DataFrame) -> DataFrame:
    """Drop the row-id columns `uniq_id` and `id` when present."""
    return df.drop(*[c for c in ROW_ID_COLUMNS if c in df.columns])


def default_status(df: DataFrame, has_status: Column | str = "has_status") -> DataFrame:
    """Set `status` to 'shipped' for rows of files whose header lacks a status column.

    Only a missing column is defaulted; a blank status in a file that has
    the column stays NULL.
    """
    flag = F.col(has_status) if isinstance(has_status, str) else has_status
    status = F.col("status") if "status" in df.columns else F.lit(None).cast("string")
    return df.withColumn("status", F.when(flag, status).otherwise(F.lit(DEFAULT_STATUS)))
