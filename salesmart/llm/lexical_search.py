"""Ranked lexical search: the documents that match each query text best.

A document scores a query by the terms they share: rare terms weigh more, and a
term counts for more where it is frequent in a short document.  Weights and impacts
are integers, so scores are exact and do not depend on how the work is split.

Tasks read documents in blocks.  The impacts of a document's terms are folded into
a sketch of fixed width, which keeps the greatest impact of all terms that hash to
a place.  One matrix product of sketches and queries bounds every score from above.
Each query then scores documents exactly in the order of falling bounds, and stops
where no bound can reach its best list any more.  Spark merges the lists of all
tasks.  Queries are broadcast in blocks of bounded size, with one search each.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower
case.  A null text has none, and queries or documents without terms match nothing.
Repeated documents each take a place, and repeated queries each get a list.  Of
equal scores the smaller id comes first, a null id last.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.batches import Words, id_and_text, slices, split_words

TOP = 10
WIDTH = 1024  # places in a sketch
SLICE = 16 << 20  # bytes of text at once
ROWS = 2048  # documents in one matrix product
QUERIES = 1024  # queries in one matrix product
BLOCK_BYTES = 16 << 20  # query text in one broadcast
FIRST = 32  # documents scored exactly at first; later steps double
SEPARATORS = np.array([c if chr(c).isalnum() or c > 127 else 32 for c in range(256)], np.uint8)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)[SEPARATORS]


def terms_of(texts: pa.Array) -> Words:
    """The terms of several texts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    plain = LOWER[np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]] if data is not None else np.empty(0, np.uint8)
    return split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer((ends - ends[0]).copy()), pa.py_buffer(plain)))


def term_counts(words: Words, known: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place in `known`, times) of every known term of each text, in order."""
    place = pc.fill_null(pc.index_in(words.vocabulary, value_set=known), -1).to_numpy(zero_copy_only=False).astype(np.int64)[words.id]
    size = max(len(known), 1)
    pairs, times = np.unique((words.row * size + place)[place >= 0], return_counts=True)
    return pairs // size, pairs % size, times


@dataclass
class Queries:
    """A block of queries: their distinct terms, each query's terms, and, once the
    documents are counted, what scores need."""

    keys: list[int]
    terms: pa.Array
    begin: np.ndarray  # where the terms of each query begin, and the end
    term: np.ndarray
    documents: int = 0
    total_terms: int = 1
    weights: np.ndarray | None = None

    @staticmethod
    def of(keys: list[int], texts: list[str]) -> "Queries":
        words = terms_of(pa.array(texts, pa.string()))
        query, term, _ = term_counts(words, words.vocabulary)
        return Queries(keys, words.vocabulary, np.searchsorted(query, np.arange(len(keys) + 1)), term)

    def sketched(self, first: int, last: int) -> np.ndarray:
        """The summed weights of the queries' terms at each place of a sketch."""
        at = np.arange(self.begin[first], self.begin[last])
        query = np.searchsorted(self.begin, at, side="right") - 1 - first
        return np.bincount(query * WIDTH + self.term[at] % WIDTH, weights=self.weights[self.term[at]], minlength=(last - first) * WIDTH).reshape(-1, WIDTH)


def count_documents(docs: DataFrame, queries: Queries) -> Queries:
    """Add the number of documents and terms, and the weight of each query term."""
    known = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def run(batches):
        seen = np.zeros(len(known.value) + 2, np.int64)
        for part in (part for batch in batches for part in slices(batch, "text", SLICE)):
            words = terms_of(part.column("text"))
            _, term, _ = term_counts(words, known.value)
            seen[:-2] += np.bincount(term, minlength=len(seen) - 2)
            seen[-2:] += [np.count_nonzero(words.counts), len(words.row)]
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["term", "n"])

    sums = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(len(queries.terms) + 2, np.int64)
    seen[sums.column("term").to_numpy()] = sums.column("n").to_numpy()
    n = int(seen[-2])
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in seen[:-2].tolist()], np.int64)
    return Queries(queries.keys, queries.terms, queries.begin, queries.term, n, max(int(seen[-1]), 1), weights)


class Search:
    """The best documents of each query among those that one task has read."""

    def __init__(self, queries: Queries, top: int):
        self.queries, self.top = queries, top
        self.best: dict[int, tuple[np.ndarray, pa.Array]] = {}

    def add(self, ids: pa.Array, texts: pa.Array) -> None:
        q, words = self.queries, terms_of(texts)
        row, term, times = term_counts(words, q.terms)
        length = np.array([10 + 90 * n * q.documents // q.total_terms for n in words.counts.tolist()], np.int64)
        impact = 1_000_000_000 * times // (1000 * times + 8 * length[row])
        begin = np.searchsorted(row, np.arange(len(texts) + 1))
        for first in range(0, len(texts), ROWS):
            last = min(first + ROWS, len(texts))
            part = slice(begin[first], begin[last])
            sketch = np.zeros((last - first, WIDTH))
            np.maximum.at(sketch, (row[part] - first, term[part] % WIDTH), impact[part])
            for query in range(0, len(q.keys), QUERIES):
                end = min(query + QUERIES, len(q.keys))
                bounds = q.sketched(query, end) @ sketch.T
                for k in range(query, end):
                    self.rescore(k, bounds[k - query], first, ids, begin, term, impact)

    def rescore(self, k: int, bounds: np.ndarray, first: int, ids: pa.Array, begin: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Score documents exactly, highest bound first, until the rest fall short."""
        q = self.queries
        scores, names = self.best.get(k, (np.empty(0, np.int64), ids.slice(0, 0)))
        least = scores[-1] if len(scores) == self.top else 1
        left = np.flatnonzero(bounds >= least)
        left, step = left[np.argsort(-bounds[left], kind="stable")], FIRST
        weights = np.zeros(len(q.terms), np.int64)
        own = q.term[q.begin[k] : q.begin[k + 1]]
        weights[own] = q.weights[own]
        while len(left) and bounds[left[0]] >= least:
            docs, left, step = left[:step] + first, left[step:], 2 * step
            sizes = begin[docs + 1] - begin[docs]
            at = np.repeat(begin[docs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            sums = np.zeros(len(docs), np.int64)
            np.add.at(sums, np.repeat(np.arange(len(docs)), sizes), weights[term[at]] * impact[at])
            good = sums >= least
            scores, names = np.concatenate([scores, sums[good]]), pa.concat_arrays([names, ids.take(pa.array(docs[good]))])
            order = pc.sort_indices(pa.table({"score": scores, "id": names}), sort_keys=[("score", "descending"), ("id", "ascending")])[: self.top]
            scores, names = scores[order.to_numpy()], names.take(order)
            least = scores[-1] if len(scores) == self.top else 1
        if len(scores):
            self.best[k] = scores, names


def best_documents(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """(query, doc_id, score) of each query's best documents in every task."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def run(batches):
        search = Search(shared.value, top)
        for part in (part for batch in batches for part in slices(batch, "text", SLICE)):
            search.add(part.column("doc_id"), part.column("text"))
        for k, (scores, names) in search.best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(scores), shared.value.keys[k])), names, pa.array(scores)], ["query", "doc_id", "score"])

    return docs.mapInArrow(run, f"query long, doc_id {dict(docs.dtypes)['doc_id']}, score long")


def search(
    docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """The `top` best documents of each query: query_id, rank, doc_id and score."""
    docs = id_and_text(docs, id_col, text_col)
    numbered = queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_col).alias("query_id"), F.col(query_text_col).alias("text")).checkpoint()
    blocks = (numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        rows = numbered.where((F.pmod(F.xxhash64("query"), F.lit(blocks)) == block) & F.col("text").isNotNull()).select("query", "text").collect()
        found.append(best_documents(docs, count_documents(docs, Queries.of([r.query for r in rows], [r.text for r in rows])), top))
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionByName(more)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(numbered.select("query", "query_id"), "query").select("query_id", "rank", "doc_id", "score")


def run_benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to each benchmark item by the words they share."""
    found = search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.withColumnRenamed("query_id", "item_id")


# Reference SQL (DuckDB): every document scored against every item.
BENCHMARK_NEIGHBOURS_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS r, doc_id,
         regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS terms
  FROM documents),
q AS (
  SELECT row_number() OVER () AS k, item_id,
         list_distinct(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS terms
  FROM benchmark),
docs AS (SELECT r, doc_id, terms, CAST(len(terms) AS BIGINT) AS n FROM d WHERE len(terms) > 0),
total AS (SELECT CAST(count(*) AS BIGINT) AS n_docs, CAST(sum(n) AS BIGINT) AS n_terms FROM docs),
tf AS (SELECT r, term, CAST(count(*) AS BIGINT) AS tf FROM (SELECT r, unnest(terms) AS term FROM docs) GROUP BY r, term),
w AS (
  SELECT term, CAST(floor(1000 * ln(CAST(2 * n_docs + 2 AS DOUBLE) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM tf, total GROUP BY term, n_docs),
scored AS (
  SELECT k, item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_docs) // n_terms)))) AS score
  FROM (SELECT k, item_id, unnest(terms) AS term FROM q) JOIN tf USING (term) JOIN w USING (term) JOIN docs USING (r), total
  GROUP BY k, item_id, r, doc_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY score DESC, doc_id NULLS LAST) AS rank FROM scored WHERE score > 0)
SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, CAST(score AS BIGINT) AS score FROM ranked WHERE rank <= 10
"""
