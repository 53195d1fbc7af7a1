"""Arrow batches of text: bounded slices, words, and folds of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about `max_bytes` of `column` at
    most, or a single row; working memory then follows the longest text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    prepare: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
    schema,
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a batch function to every row.  `prepare` runs once a task and
    returns the function, so models load once and not per batch."""

    def run(batches):
        work = prepare()
        for batch in batches:
            for part in slices(batch, column, max_bytes):
                yield work(part)

    return df.mapInArrow(run, schema)


def id_and_text(df: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """The two columns an operator needs, under fixed names, so that further
    columns of any name neither clash nor travel."""
    return df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *more)


def fold_of(id_col: str, folds: int) -> Column:
    """A fold from 0 to folds - 1 that depends on the id alone."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % folds


@dataclass
class Words:
    """The words of several texts, one after another."""

    row: np.ndarray  # the text that each word belongs to, ascending
    id: np.ndarray  # index of each word in `vocabulary`
    vocabulary: pa.Array  # distinct words
    counts: np.ndarray  # words in each text


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space; a null text has no words."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    flat = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(counts)), counts)
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    if not filled.all():
        flat, row = flat.filter(pa.array(filled)), row[filled]
        counts = np.bincount(row, minlength=len(counts))
    coded = flat.dictionary_encode()
    return Words(row, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary, counts)


def sum_by_row(row: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(row, weights=values, minlength=rows).astype(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread integers over 64 bits (the finaliser of splitmix64)."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
