"""Benchmark decontamination: find benchmark passages in training documents.

Benchmark items are lower-cased and cut into windows of ten words; an item with
fewer words is one window.  The windows form a hash set that Spark broadcasts;
each document is scanned once with rolling hashes, and every hit is verified word
by word.  A benchmark too large for one broadcast is scanned in blocks of bounded
size, one pass over the documents each.

Words are runs of ASCII letters, digits and non-ASCII characters.  A null text
has no words.  Items with a null id still count as passages but name no item.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.batches import map_texts, mix

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # of lower-cased UTF-8
WINDOW = 10
BLOCK_BYTES = 16 << 20  # benchmark text in one broadcast
STEP = np.uint64(0x9E3779B97F4A7C55)


class Passages:
    """The windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.word_ids: dict[bytes, int] = {}
        found: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = np.array([self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in WORD.findall(text.lower())], np.int32)
            size = min(window, len(ids))
            for at in range(len(ids) - size + 1 if size else 0):
                found[size][ids[at : at + size].tobytes()].add(item)
        self.windows = {
            size: (np.unique(self.hashes(np.array([np.frombuffer(k, np.int32) for k in keys]).T)), {k: sorted(v - {None}) for k, v in keys.items()})
            for size, keys in found.items()
        }

    @staticmethod
    def hashes(columns) -> np.ndarray:
        rolled = np.zeros(len(columns[0]), np.uint64)
        for ids in columns:
            rolled = rolled * STEP + mix(ids)
        return rolled

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, list[str]]:
        """Positions of the words inside a window, and the items found."""
        ids = np.fromiter((self.word_ids.get(w, 0) for w in words), np.int32, len(words))
        hit, items = np.zeros(len(ids), bool), set()
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for size, (hashes, exact) in self.windows.items():
            starts = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(ids) >= size else []
            if len(starts):
                rolled = self.hashes([ids[starts + k] for k in range(size)])
                near = np.minimum(np.searchsorted(hashes, rolled), len(hashes) - 1)
                for at in starts[hashes[near] == rolled].tolist():
                    names = exact.get(ids[at : at + size].tobytes())
                    if names is not None:
                        hit[at : at + size] = True
                        items.update(names)
        return np.flatnonzero(hit), sorted(items)


def cut_words(text: bytes, hit: np.ndarray) -> bytes:
    """The text without the hit words and what follows them up to the next word."""
    spans = [m.start() for m in WORD.finditer(text.lower())] + [len(text)]
    drop, kept = set(hit.tolist()), [text[: spans[0]]]
    for at in range(len(spans) - 1):
        if at not in drop:
            kept.append(text[spans[at] : spans[at + 1]])
    return b"".join(kept)


def scan_blocks(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str, window: int, want_text: bool) -> DataFrame:
    """Rows as (row, text, n_words, hit_words, items): `row` holds all columns
    but the text, which comes back without its benchmark passages if wanted."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text")).dropna(subset="text")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    state = docs.select(
        F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != text_col]).alias("row"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hit_words"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        passages = docs.sparkSession.sparkContext.broadcast(Passages([(r.item, bytes(r.text)) for r in rows], window))
        last = block == blocks - 1

        def prepare(passages=passages, last=last):
            def work(batch):
                texts, counts, hits, names = batch.column("text").cast(pa.binary()).to_pylist(), [], [], []
                for k, (hit, found) in enumerate(zip(batch.column("hit_words").to_pylist(), batch.column("items").to_pylist())):
                    words = WORD.findall((texts[k] or b"").lower())
                    more, items = passages.value.scan(words)
                    hits.append(np.union1d(hit, more).astype(np.int32))
                    names.append(sorted({*found, *items}))
                    counts.append(len(words))
                    if last and want_text and len(hits[-1]):
                        texts[k] = cut_words(texts[k], hits[-1])
                text = pa.nulls(len(texts), pa.string()) if last and not want_text else pa.array(texts, pa.binary()).cast(pa.string())
                columns = [batch.column("row"), text, pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string()))]
                return pa.RecordBatch.from_arrays(columns, ["row", "text", "n_words", "hit_words", "items"])

            return work

        state = map_texts(state, prepare, state.schema)
        if not last:
            state = state.checkpoint()
    return state


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row per document: doc_id, n_words, hit_words (positions of the words
    inside benchmark passages) and items (the ids of the items found, as text)."""
    found = scan_blocks(docs.select(id_col, text_col), benchmark, text_col, item_col, item_text_col, window, want_text=False)
    return found.select(F.col("row")[id_col].alias("doc_id"), "n_words", "hit_words", "items")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, remove: str = "documents"
) -> DataFrame:
    """The documents, with all their columns, without those that hold a
    benchmark passage (`remove="documents"`) or without just the passages
    (`remove="spans"`)."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    found = scan_blocks(docs, benchmark, text_col, item_col, item_text_col, window, want_text=True)
    if remove == "documents":
        found = found.where(F.size("hit_words") == 0)
    return found.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages and
    which items they come from."""
    found = find_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
