"""Language prediction: held-out documents, unseen words and odd rows."""

from pyspark.sql import functions as F

from eventide.llm import languages
from tests.helpers import sf_dir


def test_held_out_documents(spark):
    found = languages.document_languages(spark, sf_dir("sf0.01"))
    told = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    rows = found.where("held_out").join(told, "doc_id").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


# Made up for the tests: two languages with words and letter groups of their own.
TAUGHT = [("kala kalo kola sama", "aa"), ("kalasa", "aa"), ("thwir thwor wirth", "bb"), ("Thwir", "bb"), ("kala", None), (None, "aa"), ("12", "cc")]


def test_unseen_words_by_their_letters(spark):
    model = languages.learn(spark.createDataFrame(TAUGHT, "text string, lang string"))
    assert model.languages == ["aa", "bb"]
    reader = languages.Reader(model, remembered=1000)
    assert reader.predict("KALA")[0] == "aa" and reader.predict("kalami lakalo")[0] == "aa"
    assert reader.predict("worthwi")[0] == "bb"
    language, score = reader.predict(" ".join(f"kalo{'st'[i % 2]}{i:b}x" for i in range(3000)) + " kala" * 5000)
    assert language == "aa" and 0.5 < score <= 1
    assert reader.predict("ЖЖ")[0] in ("aa", "bb")


def test_forgetting_words_changes_nothing(spark):
    model = languages.learn(spark.createDataFrame(TAUGHT, "text string, lang string"))
    texts = ["kalami lako thwa", "worthwi kalu", "kalami lako thwa"]
    few, many = languages.Reader(model, 2), languages.Reader(model, 100)
    assert [few.predict(t)[0] for t in texts] == [many.predict(t)[0] for t in texts]
    assert all(abs(few.predict(t)[1] - many.predict(t)[1]) < 1e-6 for t in texts)


def test_odd_rows(spark):
    taught = spark.createDataFrame(TAUGHT, "text string, lang string")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 ² _ !"), (4, "kala"), (4, "kala")], "doc_id long, text string")
    docs = docs.withColumn("language", F.lit("clash")).withColumn("score", F.lit("clash"))
    rows = languages.with_language(docs, languages.learn(taught), docs.columns).collect()
    assert [(r.row.doc_id, r.language) for r in rows] == [(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa")]
    assert all(r.score == 0 if r.language == "und" else 0 < r.score <= 1 for r in rows)
    nothing = languages.learn(taught.limit(0))
    assert {(r.language, r.score) for r in languages.with_language(docs, nothing, ["doc_id"]).collect()} == {("und", 0.0)}
    assert languages.with_language(docs.limit(0), nothing, ["doc_id"]).collect() == []
