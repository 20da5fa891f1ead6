"""The language field against summing over all label sequences, and on switching text."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from agebook.llm import language


def test_marginals_sum_over_all_paths(monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 3)
    rng = np.random.default_rng(0)
    evidence, moves = rng.normal(size=(8, 3)), rng.normal(size=(3, 3))
    begins = np.array([1, 0, 0, 0, 0, 1, 0, 0], bool)
    want = np.zeros((8, 3))
    for first, last in ((0, 5), (5, 8)):
        for path in product(range(3), repeat=last - first):
            weight = np.exp(sum(evidence[first + k, y] for k, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            for k, y in enumerate(path):
                want[first + k, y] += weight
    want /= want.sum(axis=1, keepdims=True)
    assert np.allclose(language.marginals(evidence, begins, moves), want)


def test_switching_text_is_labelled_word_by_word(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    model = language.fit(docs)
    one, two = (r.text for r in docs.where("lang IN ('en', 'es') AND n_chars > 300").dropDuplicates(["lang"]).orderBy("lang").collect())
    a, b = language._words(one)[:25], language._words(two)[:25]
    found = model.label_words([a + b]).argmax(axis=1)
    right = [model.languages.index("en")] * 25 + [model.languages.index("es")] * 25
    assert (found == right).mean() > 0.85


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = language.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").where("held_out").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert found["score"].between(0, 1).all()


def test_long_and_odd_texts(spark, data_dir):
    model = language.fit(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))
    got = list(model.predict(iter([None, "", "12 !", "the " * 450_000, "x" * 100_000, "of the and"])))
    assert got[:3] == [("und", 0.0)] * 3 and got[3][0] == got[5][0] == "en"


def test_short_and_unspaced_texts_are_learnt(spark):
    rows = [(k, t, lang) for k, (t, lang) in enumerate([("good day", "en"), ("今日は良い天気です", "ja"), ("guten tag", "de")] * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs)
    assert [lang for lang, _ in model.predict(iter(["good day", "良い天気", "guten tag"]))] == ["en", "ja", "de"]
    assert [lang for lang, _ in language.fit(docs.where("doc_id = 0")).predict(iter(["day"]))] == ["en"]


def test_mixed_texts_go_and_all_stay_without_labels(spark):
    words = {"en": "the house is on a green hill near our river", "es": "una casa verde con flores junto al camino", "de": "und dieses schöne haus steht zwischen hohen bäumen"}
    rows = [(k, " ".join([t] * 3), lang) for k in range(40) for lang, t in words.items()]
    rows += [(1000, " ".join(words.values()), None), (1001, "12 !", None), (1000, words["en"], None), (None, words["de"], "de")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, score int")
    kept = language.with_one_language(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert language.with_one_language(docs.withColumn("lang", F.lit(None).cast("string"))).count() == docs.count()
    assert language.with_one_language(docs.limit(0)).count() == 0
