"""Language-model scores against a model of plain dictionaries."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import lm_score
from salesmart.llm.trie import EliasFano, Level

END = b"\n"


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


class Model:
    """Counts of word n-grams, and the probability of each next word."""

    def __init__(self, texts):
        lines = [[END, *tokens(t)] for t in texts]
        self.n = Counter(tuple(line[k - size + 1 : k + 1]) for line in lines for k in range(1, len(line)) for size in range(1, lm_score.ORDER + 1) if k - size + 1 >= 0)
        self.total = sum(n for gram, n in self.n.items() if len(gram) == 1)
        self.once = max(1, sum(n == 1 for gram, n in self.n.items() if len(gram) == 1))

    def probability(self, before, word):
        p = (self.n[word,] or self.once) / (self.total + self.once)
        for size in range(1, lm_score.ORDER):
            context = tuple(before[-size:])
            if len(context) == size:
                weight = lm_score.WEIGHT[size + 1]
                p = (self.n[*context, word] + weight * p) / (self.n[context] + weight)
        return p

    def score(self, text):
        line = [END, *tokens(text)]
        return sum(math.log10(self.probability(line[max(0, k - 2) : k], line[k])) for k in range(1, len(line)))


@pytest.mark.parametrize("shard", [lm_score.SHARD, 400])
def test_scores_equal_plain_counting(docs, monkeypatch, shard):
    monkeypatch.setattr(lm_score, "SHARD", shard)  # many shards, and contexts spread over several
    rows = docs.collect()
    texts = {r.doc_id: r.text for r in rows}
    model = Model([r.text for r in rows if r.doc_id % 3])
    counts = {gram[0]: n for gram, n in model.n.items() if len(gram) == 1}
    found = lm_score.score_texts(docs, F.col("doc_id") % 3 > 0).collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in rows)
    for r in found:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), model.total)
        assert r.base_score == pytest.approx(sum(math.log10((counts.get(t, 0) + 1) / (model.total + len(counts) + 1)) for t in own))
        assert r.score == pytest.approx(model.score(texts[r.doc_id]), abs=3e-4 * len(own))


def test_next_words_and_the_unknown_class_add_up_to_one(texts):
    model = Model(texts)
    words = [gram[0] for gram in model.n if len(gram) == 1] + [b"never seen"]
    for before in ([END], [b"the", b"of"], [END, b"the"], [b"unknown", b"der"], [b"x", b"y"]):
        assert sum(model.probability(before, w) for w in words) == pytest.approx(1)


def test_word_order_counts(spark):
    learned = [(k, f"the river {k % 7} runs deep under the old bridge", True) for k in range(60)]
    asked = [(100, "the river 3 runs deep under the old bridge", False), (101, "bridge deep 3 the under runs the old river", False), (102, "xqzvk7 jjqq wwpp", False)]
    scores = {r.doc_id: r for r in lm_score.score_texts(spark.createDataFrame(learned + asked, "doc_id long, text string, learn boolean"), F.col("learn")).collect()}
    assert scores[100].score > scores[101].score + 3 and scores[100].base_score == pytest.approx(scores[101].base_score)


def test_empty_tables(docs, no_docs):
    assert lm_score.score_texts(no_docs, F.lit(True)).count() == 0
    # With nothing learned, every word is of the unknown class, which is then certain.
    assert lm_score.score_texts(docs, F.lit(False)).where("n_known > 0 or score <> 0 or base_score <> 0").count() == 0


def test_pointers_in_elias_fano_form():
    rng = np.random.default_rng(2)
    for top in (0, 3, 1000, 10**7):
        values = np.sort(rng.integers(0, top + 1, 700))
        stored, bits = EliasFano.parts(values)
        assert (EliasFano(stored["low"], stored["high"], stored["ones"], bits)[np.arange(700)] == values).all()


def test_a_level_finds_its_n_grams_and_no_others():
    rng = np.random.default_rng(3)
    grams = np.unique(rng.integers(-40, 40, (600, 2)), axis=0)
    level = Level(grams[:, 0], grams[:, 1], -np.arange(len(grams)) / 100)
    asked = np.array([(a, b) for a in range(-42, 43) for b in range(-42, 43)])
    places = {tuple(g): k for k, g in enumerate(grams.tolist())}
    found = level.find(asked[:, 0], asked[:, 1])
    assert found.tolist() == [places.get(tuple(q), -1) for q in asked.tolist()]
    np.testing.assert_allclose(level.log_probabilities(np.arange(len(grams))), -np.arange(len(grams)) / 100, atol=2e-4)
    assert (Level(grams[:0, 0], grams[:0, 1], np.empty(0)).find(asked[:, 0], asked[:, 1]) == -1).all()
