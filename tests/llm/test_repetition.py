"""Repetition counts against a plain count of words, lines and windows."""

import re
from collections import Counter

from salesmart.llm import repetition


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    seen, repeats = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered), failed


def test_counts_equal_brute_force(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = repetition.measure_repetition(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute_force(texts[r.doc_id])


def test_repeated_passages_are_rejected_and_varied_text_is_kept(spark):
    varied = " ".join(f"w{k * 7919 % 1009}" for k in range(400))
    passage = " ".join(f"p{k}" for k in range(30))
    half_repeated = varied + " " + " ".join(f"{passage} x{k}" for k in range(12))
    lines = "\n".join([varied[:150]] * 2 + [varied])
    df = spark.createDataFrame([(1, varied, "a"), (2, half_repeated, "b"), (3, lines, "c"), (4, None, "d")], "doc_id int, text string, kept string")
    assert [tuple(r) for r in repetition.keep_good(df).collect()] == [(1, varied, "a"), (3, lines, "c")]
    shares = {r.doc_id: r.dup_ngram_shares for r in repetition.measure_repetition(df).collect()}
    assert shares[1] == [0.0, 0.0, 0.0] and all(s > 0.3 for s in shares[2])


def test_a_third_in_repeated_passages_is_too_much(spark):
    fresh = lambda name, n: [f"{name}{k:03}" for k in range(n)]

    def text(length, percent):
        """400 words, `percent` of them in passages of `length` words that occur twice."""
        passages = [fresh(f"p{k:02}", length) for k in range(round(4 * percent / 2 / length))]
        other = fresh("oth", 400 - 2 * length * len(passages))
        parts = [word for k, passage in enumerate(passages * 2) for word in [*passage, *other[k : k + 1]]]
        return " ".join(parts + other[2 * len(passages) :])

    shares = [(10, 15), (10, 30), (10, 35), (10, 45), (8, 24), (8, 32), (5, 25), (5, 35)]
    df = spark.createDataFrame([(k, text(*s)) for k, s in enumerate(shares)], "doc_id int, text string")
    found = {shares[r.doc_id]: r for r in repetition.measure_repetition(df).collect()}
    assert not any(r.base_failed for r in found.values())
    assert {s for s, r in found.items() if r.kept} == {(10, 15), (8, 24), (5, 25)}


def test_empty_table(no_docs):
    assert repetition.keep_good(no_docs).count() == 0
