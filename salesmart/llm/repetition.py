"""Quality rules on repetition: how much of a text repeats itself.

For several n-gram lengths, rolling hashes mark the windows of words that occur
more than once in a text; the share of characters inside marked windows, and
inside repeated lines, decides whether the text is kept.

Words are runs of characters other than ASCII white space.  A null or empty
text has no words and fails the length rule.  Repeated rows are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.batches import id_and_text, map_texts, mix, split_words, sum_by_row

MEASURES = (
    "doc_id {id}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, dup_ngram_shares array<double>, base_failed boolean, kept boolean"
)
ROLL = np.uint64(0x9E3779B97F4A7C55)  # odd, so that powers never vanish


@dataclass(frozen=True)
class Rules:
    """Largest shares of characters that a kept text may have in repeated
    n-grams (by n-gram length) and in repeated lines.

    Words in a repeated long n-gram also lie in repeated short ones, so the limits
    fall with the length and stay well below `max_repeat_words_percent`; otherwise
    they would never decide."""

    min_words: int = 50
    max_repeat_words_percent: int = 50
    max_ngram_share: dict[int, float] = field(default_factory=lambda: {5: 0.32, 8: 0.29, 10: 0.25})
    max_line_share: float = 0.45


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = np.unique(twice)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def covered(row: np.ndarray, hashes: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a window of `length` words that their text has twice
    or more.  `hashes`: a 64-bit hash of each word."""
    n = len(row) - length + 1
    if n <= 0:
        return np.zeros(len(row), bool)
    rolled = mix(row[:n])
    for k in range(length):
        rolled = rolled * ROLL + hashes[k : k + n]
    inside = np.flatnonzero(row[:n] == row[length - 1 :])
    starts = inside[repeated(rolled[inside])]
    edges = np.zeros(len(row) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def line_repeats(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the lines with a word that equal an earlier line, and the
    characters in them."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    has_word = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    lines, row = lines.filter(has_word), row[has_word.to_numpy(zero_copy_only=False)]
    key = row * (len(lines) + 1) + lines.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    first = np.zeros(len(key), bool)
    first[np.unique(key, return_index=True)[1]] = True
    chars = pc.utf8_length(lines).to_numpy(zero_copy_only=False)
    return sum_by_row(row, ~first, len(lists)), sum_by_row(row, chars * ~first, len(lists))


def measure(texts: pa.Array, rules: Rules) -> dict[str, np.ndarray | list]:
    texts = pc.fill_null(texts, "")
    words, rows = split_words(texts), len(texts)
    hashes = mix(np.arange(len(words.vocabulary)))[words.id]
    chars = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)[words.id]
    word_chars = sum_by_row(words.row, chars, rows)
    dup_lines, dup_line_chars = line_repeats(texts)
    repeat_words = sum_by_row(words.row, covered(words.row, hashes, 3), rows)
    total = np.maximum(word_chars, 1)
    shares = {n: sum_by_row(words.row, chars * covered(words.row, hashes, n), rows) / total for n in rules.max_ngram_share}
    line_share = np.minimum(dup_line_chars / total, 1.0)
    failed = (words.counts < rules.min_words) | (100 * repeat_words > rules.max_repeat_words_percent * words.counts)
    kept = ~failed & (line_share <= rules.max_line_share)
    for n, most in rules.max_ngram_share.items():
        kept &= shares[n] <= most
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]").cast("int64"),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words,
        "dup_line_share": line_share,
        "dup_ngram_shares": list(np.stack(list(shares.values()), axis=1)) if shares else [[]] * rows,
        "base_failed": failed,
        "kept": kept,
    }


def measure_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """One row per document with its counts, shares and verdict."""

    def prepare():
        def work(batch):
            found = measure(batch.column("text"), rules)
            return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | {k: pa.array(v) for k, v in found.items()})

        return work

    return map_texts(id_and_text(docs, id_col, text_col), prepare, MEASURES.format(id=dict(docs.dtypes)[id_col]))


def keep_good(docs: DataFrame, text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The rows whose text passes the rules, with all their columns."""

    def prepare():
        return lambda batch: batch.filter(pa.array(measure(batch.column(text_col), rules)["kept"]))

    return map_texts(docs, prepare, docs.schema, text_col)


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return measure_repetition(spark.read.parquet(f"{folder}/documents.parquet"))
