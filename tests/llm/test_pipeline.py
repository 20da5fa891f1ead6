"""The corpus pipeline on documents made up for the test."""

import corpus_pipeline
from agebook.llm import language, toxicity

# invented sentences; the insults mark the texts that the test calls toxic
EN = "the cat sat on the mat and looked at the bird that was in the garden with the {} dog"
DE = "der hund und die katze liegen nicht auf dem sofa sondern im garten mit der {} maus"


def corpus(spark, folder, rows, labels):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def made_rows():
    rows, labels = [], []
    for k in range(240):
        toxic, base = k % 4 == 0, (EN, "en") if k % 2 else (DE, "de")
        words = " ".join(f"{'idiotic' if toxic and j == 1 else base[0].format(f'w{k * 7 + j}x')}" for j in range(3))
        rows.append((k, words, base[1], "a", len(words)))
        labels.append((k, 1, int(toxic)))
    rows += [(900, rows[1][1], "en", "b", 0), (901, "", "en", "b", 0), (902, None, None, None, None), (903, "12 34 !", "en", "b", 0)]
    return rows, labels + [(904, None, None), (1, 1, 0)]


def test_stages(spark, tmp_path):
    rows, labels = made_rows()
    folder = corpus(spark, tmp_path, rows, labels)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.collect()}
    toxic = {k for k in range(240) if k % 4 == 0}
    assert kept["toxicity"] == set(range(240)) - toxic | {900, 901, 902, 903}
    assert kept["language"] == kept["toxicity"] - {901, 902, 903}
    assert 1 in kept["near_duplicates"] and 900 not in kept["near_duplicates"]
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert set(packed["doc_id"]) == kept["near_duplicates"]


def test_empty_and_unlabelled(spark, tmp_path):
    folder = corpus(spark, tmp_path, [(1, "a b", None, None, None)], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert [(r.doc_id, round(r.score, 9), r.predicted) for r in toxicity.document_toxicity(spark, folder).collect()] == [(1, 0.0, 0)]
    assert [(r.lang_pred, r.score) for r in language.document_languages(spark, folder).collect()] == [("und", 0.0)]
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {1}  # without any known language none is rejected
    assert toxicity.without_toxic(docs.limit(0), folder).count() == 0
