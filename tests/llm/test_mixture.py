"""Raked rates meet the targets where the corpus allows it, and sampling follows the rates."""

import pytest
from pyspark.sql import functions as F

from vitalframe.llm import mixture

SCHEMA = "doc_id long, text string, source string, lang string, probability string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "word " * (20 + i % 7) + ("licence" if i % 3 == 0 else ""), "hot" if i % 10 < 7 else f"s{i % 10}",
             ["en", "en", "de"][i % 11 % 3], "clash") for i in range(3000)]
    return spark.createDataFrame(rows, SCHEMA)


def test_given_targets_are_met(spark, docs):
    profile = mixture._profile(docs)
    wanted = {"hot": 0.4, "s7": 0.2, "s8": 0.2, "s9": 0.2}
    given = {"source": spark.createDataFrame(list(wanted.items()), "source string, weight double")}
    rates = mixture.cell_rates(profile, given, keep_share=0.3, sweeps=12)
    kept = {r.source: r.kept for r in rates.groupBy("source").agg(F.sum(F.col("rate") * F.col("tokens")).alias("kept")).collect()}
    total = profile.agg(F.sum("n_tokens")).first()[0]
    for source, share in wanted.items():
        assert kept[source] / total == pytest.approx(0.3 * share, rel=0.02)
    assert rates.agg(F.max("rate"), F.min("rate")).first()[0] <= 1


def test_others_make_up_for_a_value_that_is_short(spark):
    rows = [(i, "one two three four", "rare" if i % 20 == 0 else f"s{i % 2}", "en" if i % 3 else "de", None) for i in range(2000)]
    profile = mixture._profile(spark.createDataFrame(rows, SCHEMA))
    # "rare" has 5 % of the tokens: all of them are a tenth of what is kept, not the fifth it should have.
    given = {"source": spark.createDataFrame([("rare", 0.2), ("s0", 0.2), ("s1", 0.6)], "source string, weight double")}
    rates = mixture.cell_rates(profile, given, keep_share=0.5).collect()
    shares = {r.source: (r.target_source, r.planned_source) for r in rates}
    assert shares["rare"] == pytest.approx((0.2, 0.1), rel=0.01)
    assert shares["s0"] == pytest.approx((0.2, 0.225), rel=0.01) and shares["s1"] == pytest.approx((0.6, 0.675), rel=0.01)
    assert sum(r.rate * r.tokens for r in rates) == pytest.approx(0.5 * 8000, rel=0.01)


def test_sample_follows_the_rates_and_repeats(docs):
    first = mixture.sampled(docs, keep_share=0.5).collect()
    assert len(first) == 3000
    assert sum(r.kept for r in first) == pytest.approx(sum(r.probability for r in first), rel=0.08)
    again = {r.doc_id: r.kept for r in mixture.sampled(docs.repartition(3), keep_share=0.5).collect()}
    assert sum(again[r.doc_id] != r.kept for r in first) <= 3  # rates may differ in their last digits


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (2, "", "a", "en", None), (None, "some words", None, "en", None),
            (3, "some words", None, "en", None), (3, "some words", None, "en", None), (4, "x " * 50_000, "a", None, None)]
    result = mixture.sampled(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(result) == len(rows) and all(r.probability is not None and r.kept is not None for r in result)
    assert mixture.sampled(spark.createDataFrame([], SCHEMA)).count() == 0
