"""The corpus pipeline over documents whose fate is known.  Texts are made up."""

import random

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(3)
    fresh = lambda n=120: " ".join("".join(rng.choices(["ka", "lo", "mi", "ru", "te", "sa", "no", "lu"], k=4)) for _ in range(n))
    clean = [fresh() for _ in range(60)]
    item = fresh(20)
    rows = [(k, t, "aa") for k, t in enumerate(clean)]
    rows += [(100, "12 34 " * 60, "aa"), (101, "short text", "aa"), (102, "again and again " * 60, "aa"), (103, clean[5], "aa"), (104, None, None), (105, fresh() + " " + item + " " + fresh(), None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    whole = set(range(60))
    assert kept["language"] == whole | {101, 102, 103, 105}
    assert kept["quality"] == whole | {103, 105}
    assert kept["near_duplicates"] == whole | {105}
    assert kept["decontamination"] == kept["encoding"] == whole
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == whole


def test_unlabelled_and_empty_corpora(spark, tmp_path):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices(["ka", "lo", "mi", "ru", "te", "sa"], k=4)) for _ in range(90)) for _ in range(12)]
    for name, rows in {"unlabelled": [(k, t, None) for k, t in enumerate(texts)] + [(3, texts[3], None), (None, None, None)], "empty": []}.items():
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        kept = sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).collect())
        assert kept == (list(range(12)) if rows else [])
