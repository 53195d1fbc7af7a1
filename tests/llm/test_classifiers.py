"""Language and toxicity models on held-out texts.  All texts are made up."""

import random

from salesmart.llm import language_id, toxicity
from salesmart.llm.samples import bounded_sample

STEMS = {"aa": ["kalo", "miru", "tesa", "nolu"], "bb": ["strk", "vlgt", "prsk", "ngth"], "cc": ["ueio", "éaoi", "oaéu", "iueo"]}


def text(rng, lang, insults=0):
    words = ["".join(rng.choices(STEMS[lang], k=2)) for _ in range(60)]
    for _ in range(insults):
        words[rng.randrange(60)] = "zwgrob" + rng.choice(STEMS[lang])
    return " ".join(words)


def test_languages_of_held_out_texts(spark, docs, no_docs):
    rng = random.Random(1)
    rows = [(k, text(rng, lang), lang) for k, lang in enumerate(list(STEMS) * 60)]
    odd = [(1000, None, "aa"), (1001, "123 !?", "aa"), (1002, "", "bb"), (1003, text(rng, "aa"), None)]
    df = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    model = language_id.fit_languages(df.where("doc_id % 5 > 0 or doc_id >= 1000"))
    found = {r.doc_id: r for r in language_id.predict_languages(df, model).collect()}
    held_out = [(k, lang) for k, _, lang in rows if k % 5 == 0]
    assert sum(found[k].lang_pred == lang for k, lang in held_out) >= 0.95 * len(held_out)
    assert [(found[k].lang_pred, found[k].score) for k in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = language_id.keep_known_languages(df, model)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} >= {k for k, _, _ in rows}
    assert language_id.predict_languages(docs, model).count() == docs.count()
    assert language_id.predict_languages(no_docs, model).count() == 0


def test_without_labels_every_language_is_unknown(spark, docs):
    model = language_id.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.predict_languages(docs, model).collect()} == {"und"}


def test_toxic_held_out_texts(spark, docs, no_docs):
    rng = random.Random(2)
    rows = [(k, text(rng, "aa", insults=3 if k % 4 == 0 else 0), int(k % 4 == 0)) for k in range(600)]
    df = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", 0), (1002, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df.where("doc_id < 400 or doc_id >= 1000"))
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(df, model).collect()}
    right = [(found[k] >= toxicity.THRESHOLD) == bool(toxic) for k, _, toxic in rows if k >= 400]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= s <= 1 for s in found.values()) and found[1000] == found[1001] < toxicity.THRESHOLD
    assert toxicity.score_toxicity(docs, model).count() == docs.count()
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_toxic_phrases_of_ordinary_words(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abdegiklmnoprstu", k=6)) for _ in range(300)]
    first, second = words[:2]

    def sample(toxic):
        """Both words three times in any text, side by side only in toxic ones."""
        pieces = [[w] for w in rng.choices(words[2:], k=60)]
        for _ in range(3):
            pieces[rng.randrange(60)] = [first, second] if toxic else [second, rng.choice(words[2:]), first]
        return " ".join(w for piece in pieces for w in piece)

    rows = [(k, sample(k % 8 == 0), int(k % 8 == 0)) for k in range(1200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df.where("doc_id < 800"))
    found = {r.doc_id: r.score >= toxicity.THRESHOLD for r in toxicity.score_toxicity(df, model).collect()}
    held_out = [(found[k], toxic) for k, _, toxic in rows if k >= 800]
    assert sum(f for f, toxic in held_out if toxic) >= 45
    assert sum(f for f, toxic in held_out if not toxic) <= 7


def test_no_labels_give_no_verdict(spark, docs):
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {0.5}


def test_samples_are_bounded(spark):
    df = spark.range(20000).selectExpr("id", "if(id % 10 = 0, 'few', 'many') as label", "id % 3 as same")
    counts = {r[0]: r[1] for r in bounded_sample(df, "label", 300, "id").groupBy("label").count().collect()}
    assert all(200 < n < 400 for n in counts.values())
    assert bounded_sample(df, "label", 300, "same").count() <= 1200
