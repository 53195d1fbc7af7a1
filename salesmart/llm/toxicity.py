"""Toxicity scores from class-conditional Kneser-Ney models.

Two models, one of toxic and one of ordinary documents, give the likelihood of
every word.  Each counts the texts of its class that hold a word after the one
before it, backs off to the word alone, and from there to the word's spelling.
Backoff counts are shared by both models, so an expression seen in neither class,
or in a single text, speaks for neither.  Toxic texts consist mostly of ordinary
words, so the toxic model says that only a small share of a text is typical of its
class: a few insults count, and the topic of a text hardly does.  The difference
of the log-likelihoods, by the root of the length that chance differences grow
with, is turned into a score between 0 and 1 with labelled documents that the
counts did not use.

The models are fitted to a bounded sample of labelled documents.  Empty and null
texts get the score of an undecided text.  Repeated rows are scored alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.batches import Words, fold_of, id_and_text, map_texts, mix, split_words
from salesmart.llm.samples import bounded_sample

ORDER = 6  # bytes in the longest n-grams
DISCOUNT = 0.75  # of the shared backoff counts
CLASS_DISCOUNT = 1  # of a class's own counts, so that a single text does not speak for it
TOXIC_SHARE = 0.001  # of the words in a toxic text that are drawn from its class alone
SPELLING, WORD, PAIR = range(3)  # kinds of counts
PER_CLASS = 6000  # labelled documents of each class to fit to, about
THRESHOLD = 0.7


def word_windows(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each word, and the space that ends it, the code of the
    ORDER bytes up to there; and the index of its word."""
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + ORDER
    pad = b" " * (ORDER - 1)
    data = np.frombuffer(b"".join([pad + w + b" " for w in words.cast(pa.binary()).to_pylist()]), np.uint8)
    codes = np.zeros(max(len(data) - ORDER + 1, 0), np.uint64)
    for k in range(ORDER):
        codes = codes << np.uint64(8) | data[k : k + len(codes)].astype(np.uint64)
    word = np.repeat(np.arange(len(sizes)), sizes)
    inside = word[: len(codes)] == word[ORDER - 1 :]
    return codes[inside], word[: len(codes)][inside]


def word_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each distinct word, and of each word together with the one before
    it in its text."""
    own = np.array([xxhash.xxh64_intdigest(w) for w in words.vocabulary.cast(pa.binary()).to_pylist()], np.uint64)
    each = own[words.id]
    before = np.concatenate([np.zeros(1, np.uint64), each[:-1]])[: len(each)]
    before[np.diff(words.row, prepend=-1) > 0] = 0
    return own, mix(before) + each


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of keys in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def backoff(codes: np.ndarray, order: int) -> np.ndarray:
    """The shared probability of the last byte of each distinct n-gram of the
    given order after the bytes before it, by Kneser-Ney continuation counts.
    `codes`: sorted distinct n-grams, one byte longer than the order."""
    if order == 0:
        return np.full(len(codes), 1 / 256)
    shorter = codes & np.uint64((1 << 8 * order) - 1)
    grams, where, ways = np.unique(shorter, return_inverse=True, return_counts=True)
    _, context, types = np.unique(grams >> np.uint64(8), return_inverse=True, return_counts=True)
    total = np.bincount(context, weights=ways)[context]
    p = np.maximum(ways - DISCOUNT, 0) / total + DISCOUNT * types[context] / total * backoff(grams, order - 1)
    return p[where]


@dataclass
class ClassCounts:
    """What each class's own counts of known words or pairs weigh against the
    share that both classes leave to backoff."""

    keys: np.ndarray
    toxic: np.ndarray
    ordinary: np.ndarray

    @classmethod
    def fit(cls, keys: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, totals: tuple[int, int, int]) -> ClassCounts:
        """From sorted keys and their counts.  `totals`: all toxic and ordinary
        counts, and what the discounts take from them."""
        shared = totals[2] * CLASS_DISCOUNT * (toxic + ordinary) / max(totals[0] + totals[1], 1) ** 2
        weigh = lambda n, total: (np.maximum(n - CLASS_DISCOUNT, 0) / max(total, 1) / shared).astype(np.float32)
        return cls(keys, weigh(toxic, totals[0]), weigh(ordinary, totals[1]))

    def refine(self, keys: np.ndarray, ratio: np.ndarray) -> np.ndarray:
        """Likelihood ratios of the keys, given those to back off to."""
        at, known = find(self.keys, keys)
        out = ratio.copy()
        out[known] = (self.toxic[at[known]] + ratio[known]) / (self.ordinary[at[known]] + 1)
        return out


@dataclass
class ToxicityModel:
    """Spelling as log-likelihood ratios, toxic to ordinary, of each known n-gram
    and of an unknown byte after each known context; and counts of words and pairs."""

    grams: np.ndarray
    gram_ratio: np.ndarray
    contexts: np.ndarray
    context_ratio: np.ndarray
    words: ClassCounts
    pairs: ClassCounts
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(cls, grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, words: ClassCounts, pairs: ClassCounts) -> ToxicityModel:
        """From sorted distinct n-grams and their counts in each class."""
        contexts, context = np.unique(grams >> np.uint64(8), return_inverse=True)
        shared, likelihoods, weights = backoff(grams, ORDER - 1), [], []
        for counts in (toxic, ordinary):
            total = np.maximum(np.bincount(context, weights=counts, minlength=len(contexts)), 1)
            own = np.maximum(counts - CLASS_DISCOUNT, 0) / total[context]
            weight = 1 - np.bincount(context, weights=own, minlength=len(contexts))
            likelihoods.append(own + weight[context] * shared)
            weights.append(weight)
        gram_ratio, context_ratio = (np.log(t / o).astype(np.float32) for t, o in (likelihoods, weights))
        return cls(grams, gram_ratio, contexts, context_ratio, words, pairs)

    def spelling(self, vocabulary: pa.Array) -> np.ndarray:
        """The likelihood ratio of each word by a typical byte of it."""
        codes, word = word_windows(vocabulary)
        at, known = find(self.grams, codes)
        value = np.zeros(len(codes))
        value[known] = self.gram_ratio[at[known]]
        at, near = find(self.contexts, codes[~known] >> np.uint64(8))
        value[np.flatnonzero(~known)[near]] = self.context_ratio[at[near]]
        size = len(vocabulary)
        return np.exp(np.bincount(word, weights=value, minlength=size) / np.maximum(np.bincount(word, minlength=size), 1))

    def ratios(self, texts: pa.Array) -> np.ndarray:
        """Toxic less ordinary log-likelihood of each text, by the root of its length."""
        words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
        own, pairs = word_keys(words)
        ratio = self.pairs.refine(pairs, self.words.refine(own, self.spelling(words.vocabulary))[words.id])
        evidence = np.bincount(words.row, weights=np.log1p(TOXIC_SHARE * (ratio - 1)), minlength=len(texts))
        return evidence / np.sqrt(np.maximum(words.counts, 1))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.ratios(texts) + self.offset, -50, 50)))


def calibrate(ratios: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps; both classes weigh
    the same."""
    if not 0 < toxic.sum() < len(toxic):
        return 1.0, 0.0
    scale = max(np.abs(ratios).mean(), 1e-9)
    x = np.stack([ratios / scale, np.ones(len(ratios))], axis=1)
    weight = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum()))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-4
        beta -= np.linalg.solve(hessian, x.T @ (weight * (p - toxic)) + 1e-4 * beta)
    return float(beta[0] / scale), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from the texts of (doc_id, text) rows and their (doc_id, toxic)
    labels, toxic being 0 or 1; others are left out.  The labels are sampled
    before the join, so texts are never shuffled.  Every fifth sampled document
    serves to calibrate the scores."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    sample = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(bounded_sample(labels, "toxic", per_class, "doc_id")), "doc_id")
        .select("text", "toxic", (F.pmod(F.hash("text"), F.lit(5)) == 0).alias("tuning"))
        .checkpoint()
    )

    def texts_with(row, key):
        """The distinct keys and the number of texts that hold each."""
        keys, at = np.unique(key, return_inverse=True)
        return keys, np.bincount(np.unique(row * max(len(keys), 1) + at) % max(len(keys), 1), minlength=len(keys))

    def count(batches):
        for batch in batches:
            for toxic in (0, 1):
                words = split_words(pc.ascii_lower(batch.filter(pc.equal(batch.column("toxic"), toxic)).column("text")))
                own, pairs = word_keys(words)
                codes, word = word_windows(words.vocabulary)
                ids, texts = texts_with(words.row, words.id)
                grams, where = np.unique(codes, return_inverse=True)
                spelled = grams, np.bincount(where, weights=texts[word], minlength=len(grams)).astype(np.int64)
                for kind, (keys, n) in {SPELLING: spelled, WORD: (own[ids], texts), PAIR: texts_with(words.row, pairs)}.items():
                    zero = np.zeros(len(n), np.int64)
                    yield pa.RecordBatch.from_pydict(
                        {"kind": np.full(len(n), kind, np.int32), "key": keys.view(np.int64), "toxic": n if toxic else zero, "ordinary": zero if toxic else n}
                    )

    counts = (
        sample.where("not tuning")
        .mapInArrow(count, "kind int, key long, toxic long, ordinary long")
        .groupBy("kind", "key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .checkpoint()
    )
    freed = F.least("toxic", F.lit(1)) + F.least("ordinary", F.lit(1))
    totals = {r[0]: tuple(r[1:]) for r in counts.groupBy("kind").agg(F.sum("toxic"), F.sum("ordinary"), F.sum(freed)).collect()}

    def sorted_counts(kind):
        # Discounts leave nothing of words and pairs that each class has in one text at most.
        speaking = F.lit(kind == SPELLING) | (F.greatest("toxic", "ordinary") > CLASS_DISCOUNT)
        found = counts.where((F.col("kind") == kind) & speaking).select("key", "toxic", "ordinary").toArrow()
        key, toxic, ordinary = (found.column(c).to_numpy() for c in ("key", "toxic", "ordinary"))
        order = np.argsort(key.view(np.uint64))
        return key.view(np.uint64)[order], toxic[order], ordinary[order]

    words, pairs = (ClassCounts.fit(*sorted_counts(kind), totals.get(kind, (0, 0, 0))) for kind in (WORD, PAIR))
    model = ToxicityModel.fit(*sorted_counts(SPELLING), words, pairs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"ratio": shared.value.ratios(batch.column("text")), "toxic": batch.column("toxic")})

    tuning = sample.where("tuning").mapInArrow(measure, "ratio double, toxic int").distinct().toPandas()
    model.slope, model.offset = calibrate(tuning.ratio.to_numpy(), tuning.toxic.to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score (0 to 1, higher: more likely toxic)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        return lambda b: pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(shared.value.scores(b.column("text")))], ["doc_id", "score"])

    return map_texts(id_and_text(docs, id_col, text_col), prepare, f"doc_id {dict(docs.dtypes)[id_col]}, score double")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document.  A third of the documents, chosen
    by id, is held out from learning to measure accuracy."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold_of("doc_id", 3) == 1
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
