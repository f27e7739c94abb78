"""The stages keep clean documents and their columns, and drop what they are for."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_odd_rows(spark):
    text = " ".join(f"the word {k} and the thing" for k in range(60))
    rows = [(1, None, "en", "a"), (2, "", None, None), (3, "12 34 %%", "en", "a"), (4, text, "en", "a"), (5, text, None, "b"),
            (6, text + " changed", "en", "a"), (None, "the odd row and the word", "en", None)]
    rows += [(k, f"le mot {k} et la chose numero {k * 7}", "fr", "b") for k in range(10, 30)]
    docs = spark.createDataFrame([(*r, None, "x") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, tokens string")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "tokens"]
    copies = set(range(10, 30))
    assert kept[0] == {None, 4, 5, 6} | copies
    assert kept[1] == {None, 5, 6} | copies
    assert kept[2] == {None, 5} | copies
    assert kept[3] <= kept[2]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert last.count() == docs.count() and last.where(~F.col("round_trip")).count() == 0
    assert all(stage(spark, docs.limit(0), "").count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_texts_with_letters_stay_without_labels(spark):
    rows = [(1, "some clean prose", None), (2, "12 34 %%", None), (3, None, None), (4, "ещё один текст", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 4}


def test_texts_in_no_learned_language_leave(spark):
    rows = [(k, f"the word {k} and the other thing that was said in the house " * (1 + k % 9), "en") for k in range(40)]
    rows += [(k, f"le mot {k} et la chose qui est dans la maison avec les autres " * (1 + k % 9), "fr") for k in range(40, 80)]
    rows += [(80, "the thing and the word that was in the other house " * 3, None), (81, "это предложение написано на другом языке " * 3, None),
             (82, "zq9 xk7 vj4 wq8 " * 12, None), (83, "the", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {*range(81), 83}
