"""Benchmark decontamination against a search for every window in every text."""

import re

import pytest

from salesmart.llm import decontaminate as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(text, items, window=10):
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item, item_text in items:
        its = WORD.findall(lower(item_text))
        size = min(window, len(its))
        windows = [its[k : k + size] for k in range(len(its) - size + 1)] if size else []
        for at in range(len(words) - size + 1):
            if words[at : at + size] in windows:
                hit.update(range(at, at + size))
                found |= {str(item)} - {"None"}
    return len(words), sorted(hit), sorted(found)


@pytest.fixture(scope="module")
def items(texts):
    words = texts[0].split()
    return [(1, texts[40][200:700]), (2, "THE river"), (3, None), (4, "..."), (5, " ".join(words[:12])), (5, " ".join(words[:12])), (None, texts[41][3000:3200]), (12, texts[1])]


@pytest.fixture(scope="module")
def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [dc.BLOCK_BYTES, 400])
def test_passages_equal_brute_force(docs, benchmark, items, monkeypatch, block_bytes):
    monkeypatch.setattr(dc, "BLOCK_BYTES", block_bytes)
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = dc.find_passages(docs, benchmark).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r.n_words, r.hit_words, r["items"]) == brute_force(texts[r.doc_id], items)


def test_removal_keeps_clean_rows_and_all_columns(docs, benchmark, items):
    clean = [r for r in docs.collect() if not brute_force(r.text, items)[1]]
    kept = dc.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns
    key = lambda r: (r.doc_id, r.text or "")
    assert sorted(kept.collect(), key=key) == sorted(clean, key=key)


def test_removed_spans_leave_the_other_words(docs, benchmark, items):
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in dc.decontaminate(docs, benchmark, remove="spans").collect():
        hit = brute_force(texts[r.doc_id], items)[1]
        words = WORD.findall(lower(texts[r.doc_id]))
        assert WORD.findall(lower(r.text)) == [w for k, w in enumerate(words) if k not in set(hit)]
        assert hit or r.text == texts[r.doc_id]


def test_empty_tables(docs, no_docs, benchmark):
    assert dc.find_passages(no_docs, benchmark).count() == 0
    assert dc.decontaminate(docs, benchmark.limit(0)).count() == docs.count()
