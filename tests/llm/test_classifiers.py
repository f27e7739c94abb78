"""Held-out accuracy of the language and quality models, and what they do with odd texts."""

import pytest
from pyspark.sql import functions as F

from vitalframe.llm import language_id, quality_classifier


def test_held_out_languages(spark, sf01):
    found = language_id.document_languages(spark, sf01).where("held_out")
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("lang is not null and text is not null")
    rows = docs.join(found, "doc_id").select("lang", "lang_pred", "score").collect()
    assert len(rows) > 100 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_odd_texts_have_no_language(spark):
    rows = [(i, t, lang, "clash") for i, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("le chat et le chien", "fr"), ("the dog and a cat", "en"), ("x", "fr"), (None, "en"),
         ("", None), ("12 %% 34", "en"), ("the " * 40_000, None), ("le chien", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language_id.fit(docs)
    out = {r.doc_id: r.p for r in docs.select("doc_id", language_id.predict(spark, F.col("text"), model).alias("p")).collect()}
    assert [out[i].lang for i in (4, 5, 6)] == ["und"] * 3 and out[4].score == 0
    assert out[7].lang == "en" and out[8].lang == "fr"
    assert language_id.fit(docs.where("lang is null")) is None
    assert docs.select(language_id.predict(spark, F.col("text"), None)["lang"]).distinct().collect()[0][0] == "und"


def test_held_out_quality(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("quality is not null")
    rows = quality_classifier.document_quality(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    good, bad = [r for r in rows if r.quality == 1], [r for r in rows if r.quality == 0]
    assert sum(r.predicted == 1 for r in good) / len(good) > 0.97
    assert sum(r.predicted == 0 for r in bad) / len(bad) > 0.8


def test_quality_of_odd_texts(spark):
    rows = [(None, 1), ("", 0), ("plain words here", 1), ("*** *** ***", 0), ("more plain words", 1), ("$$ $$", 0), ("a" * 90_000, None)]
    docs = spark.createDataFrame(rows, "text string, label int").withColumn("x", quality_classifier.text_statistics(F.col("text")))
    model = quality_classifier.fit(docs)
    scores = [r[0] for r in docs.select(quality_classifier.score(spark, F.col("text"), model)).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
    assert quality_classifier.fit(docs.where("label = 1")) == 1.0
    assert quality_classifier.fit(docs.where("label is null")) == pytest.approx(0.5)
