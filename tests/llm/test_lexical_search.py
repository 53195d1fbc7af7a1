"""Ranked search against SQL that scores every document for every query."""

import os

import duckdb
import pytest

from salesmart.llm import lexical_search
from salesmart.llm.lexical_search import BENCHMARK_NEIGHBOURS_SQL, run_benchmark_neighbours, search


def by_sql(**tables):
    con = duckdb.connect()
    for name, df in tables.items():
        con.register(name, df.toArrow())
    return sorted(con.execute(BENCHMARK_NEIGHBOURS_SQL).fetchall(), key=str)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def queries(spark, texts):
    asked = [(1, "river der Shard shard idiot99"), (2, "東京 naïve é1"), (2, "the of and the"), (None, "que"), (4, None), (5, ""), (6, "absent-word"), (7, texts[40])]
    return spark.createDataFrame(asked, "item_id long, text string")


def test_ranks_equal_scoring_everything(docs, queries):
    want = by_sql(documents=docs, benchmark=queries)
    assert want and rows(search(docs, queries)) == want


def test_small_sketches_and_blocks_lose_nothing(docs, queries, monkeypatch):
    # Worker processes don't see patched settings, so the search runs in this one.
    for name, value in {"WIDTH": 3, "ROWS": 4, "QUERIES": 2, "FIRST": 1}.items():
        monkeypatch.setattr(lexical_search, name, value)
    table, asked = docs.select("doc_id", "text").toArrow().combine_chunks().to_batches()[0], [q for q in queries.collect() if q.text]
    block = lexical_search.count_documents(docs, lexical_search.Queries.of(list(range(len(asked))), [q.text for q in asked]))
    found = lexical_search.Search(block, 10)
    for start in range(0, table.num_rows, 9):
        part = table.slice(start, 9)
        found.add(part.column("doc_id"), part.column("text"))
    got = [(asked[k].item_id, rank, d, s) for k, (scores, ids) in found.best.items() for rank, (d, s) in enumerate(zip(ids.to_pylist(), scores.tolist()), 1)]
    assert sorted(got, key=str) == rows(search(docs, queries))


def test_several_blocks_of_queries(docs, queries, monkeypatch):
    want = rows(search(docs, queries))
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 20_000)
    assert rows(search(docs, queries)) == want


def test_empty_tables(docs, no_docs, queries):
    assert search(no_docs, queries).count() == 0
    assert search(docs, queries.limit(0)).count() == 0


def test_benchmark_neighbours_equal_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    assert rows(run_benchmark_neighbours(spark, folder)) == by_sql(documents=read("documents"), benchmark=read("benchmark"))
