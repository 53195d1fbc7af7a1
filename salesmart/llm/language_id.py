"""The language of each document, learned from labelled ones.

A text becomes the TF-IDF weights of its character n-grams, hashed into a fixed
number of buckets.  A sparse multinomial logistic regression is trained on a
bounded sample of labelled documents with the follow-the-regularised-leader rule
and elastic-net penalties; a temperature fitted to documents it has not seen then
makes its scores match how often it is right.  Document frequencies come from all
labelled documents.

Texts that are null or have no letter are `und` with score 0.  Repeated rows are
predicted alike.  Without any labelled document every text is `und`.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.batches import fold_of, id_and_text, map_texts
from salesmart.llm.samples import bounded_sample

LENGTHS = (1, 2, 3)  # characters in an n-gram
BUCKETS = 1 << 15
SCALE = 40.0  # brings the weights of a text to the size the learning rate expects
PER_LANGUAGE = 1000  # labelled documents of each language to train on, about
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
log = logging.getLogger(__name__)


def ngram_buckets(text: str) -> np.ndarray:
    """The bucket of every character n-gram of a text, in lower case."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found, rolled = [], np.zeros(len(chars), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        rolled = rolled[: len(chars) - n + 1] * np.uint64(0x9E3779B97F4A7C55) + chars[n - 1 :]
        if n in LENGTHS:
            found.append(((rolled + np.uint64(n)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(49)).astype(np.int32))
    return np.concatenate(found)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets x languages, with inverse document frequencies and temperature applied
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or text is None or not LETTER.search(text):
            return UNKNOWN, 0.0
        logits = self.weights[ngram_buckets(text)].mean(axis=0, dtype=np.float64) + self.bias
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


class Ftrl:
    """Follow-the-regularised-leader for a multinomial model of sparse rows."""

    def __init__(self, buckets: int, labels: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02):
        self.z, self.n = np.zeros((buckets, labels)), np.zeros((buckets, labels))
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, rows=slice(None)) -> np.ndarray:
        z, n = self.z[rows], self.n[rows]
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, rows: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(rows)
        logits = values @ w
        p = np.exp(logits - logits.max())
        p /= p.sum()
        p[label] -= 1
        g = values[:, None] * p
        squared = self.n[rows] + g * g
        self.z[rows] += g - (np.sqrt(squared) - np.sqrt(self.n[rows])) / self.alpha * w
        self.n[rows] = squared


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""

    def loss(t):
        scaled = logits / t
        scaled = scaled - scaled.max(axis=1, keepdims=True)
        return (np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(labels)), labels]).mean()

    return min(np.geomspace(0.05, 20, 60).tolist(), key=loss) if len(labels) else 1.0


def document_frequencies(labelled: DataFrame) -> tuple[np.ndarray, int]:
    """Documents that hold each bucket, and all documents; tasks add up their own
    documents before anything is shuffled."""

    def count(batches):
        seen, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                seen[np.unique(ngram_buckets(text.as_py()))] += 1
                n += 1
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": np.append(held, -1), "n": np.append(seen[held], n)})

    found = labelled.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out, known = np.zeros(BUCKETS, np.int64), found[found.bucket >= 0]
    out[known.bucket] = known.n
    return out, int(found.n[found.bucket < 0].sum())


def fit_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE, epochs: int = 3) -> LanguageModel:
    """Learn from (text, lang) rows; those with a null in either are left out."""
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")).dropna()

    def features(batches):
        for batch in batches:
            held = [np.unique(ngram_buckets(t.as_py()), return_counts=True) for t in batch.column("text")]
            columns = [batch.column("lang"), pa.array([b for b, _ in held], pa.list_(pa.int32())), pa.array([c / c.sum() for _, c in held], pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "buckets", "shares"])

    sample = bounded_sample(labelled, "lang", per_language, "text").mapInArrow(features, "lang string, buckets array<int>, shares array<float>").toArrow()
    languages = sorted(set(sample.column("lang").to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    frequency, n = document_frequencies(labelled)
    idf = SCALE * np.log((1 + n) / (1 + frequency))
    bias_row = BUCKETS
    rows = []
    for lang, buckets, shares in zip(sample.column("lang").to_pylist(), sample.column("buckets"), sample.column("shares")):
        held = buckets.values.to_numpy()
        rows.append((np.append(held, bias_row), np.append(shares.values.to_numpy() * idf[held], 1.0), languages.index(lang)))
    order = np.random.default_rng(0).permutation(len(rows))
    tuning, training = order[: len(order) // 5], order[len(order) // 5 :]
    model = Ftrl(BUCKETS + 1, len(languages))
    for _ in range(epochs):
        for k in training:
            model.learn(*rows[k])
    weights = model.weights()
    logits = np.array([rows[k][1] @ weights[rows[k][0]] for k in tuning]).reshape(len(tuning), len(languages))
    weights = weights / temperature(logits, np.array([rows[k][2] for k in tuning], int))
    return LanguageModel(languages, (weights[:BUCKETS] * idf[:, None]).astype(np.float32), weights[BUCKETS])


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred and score (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        def work(batch):
            found = [shared.value.predict(t.as_py()) for t in batch.column("text")]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])], ["doc_id", "lang_pred", "score"])

        return work

    return map_texts(id_and_text(docs, id_col, text_col), prepare, f"doc_id {dict(docs.dtypes)[id_col]}, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose language is recognised with
    at least `min_score`.  A model that has learned no language can't reject any
    document: all stay, and a warning says so."""
    if not model.languages:
        log.warning("no labelled documents to learn languages from: all documents are kept")
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        def work(batch):
            found = [shared.value.predict(t.as_py()) for t in batch.column(text_col)]
            return batch.filter(pa.array([lang != UNKNOWN and score >= min_score for lang, score in found]))

        return work

    return map_texts(docs, prepare, docs.schema, text_col)


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.  A third of the documents,
    chosen by id, is held out from learning to measure accuracy."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold_of("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
