"""Shards: whole, gapless, level, and with the mixture of all rows."""

from collections import Counter

from salesmart.llm.sharding import assign_shards, write_shards


def test_shards_are_level_and_gapless(docs):
    found = assign_shards(docs, shards=4).collect()
    assert Counter(r.row for r in found) == Counter(docs.collect())
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(4))
    for s, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == s) == list(range(n))


def test_every_shard_has_the_mixture(spark):
    df = spark.range(9000).selectExpr("id", "case when id % 3 > 0 then 'hot' when id % 90 = 0 then null else concat('s', id % 7) end as source")
    found = assign_shards(df, shards=8).selectExpr("row.source", "shard").collect()
    total, each = Counter(r.source for r in found), Counter(found)
    assert all(abs(each[(source, s)] - n / 8) <= 1 for source, n in total.items() for s in range(8))


def test_more_shards_than_rows_and_empty_tables(docs, no_docs):
    few = docs.where("doc_id < 3")
    assert sorted(r.slot for r in assign_shards(few, shards=16).collect()) == [0, 0, 0]
    assert assign_shards(no_docs).count() == 0


def test_written_shards_hold_all_rows(spark, docs, tmp_path):
    write_shards(docs.drop("shard"), str(tmp_path / "out"), shards=3)
    assert spark.read.parquet(str(tmp_path / "out")).count() == docs.count()
