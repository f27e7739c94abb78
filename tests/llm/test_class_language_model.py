"""Counts equal a plain recount; the model is a distribution and beats word counts on held-out text."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalframe.llm import class_language_model as lm

SCHEMA = "doc_id long, text string, train boolean, n string"


def test_exchange_separates_two_vocabularies():
    rng = np.random.default_rng(3)
    bigrams = np.zeros((40, 40))
    for k in (0, 1):  # words of even and of odd number only follow each other
        bigrams[k::2, k::2] = rng.integers(20, 60, (20, 20))
    place = lm.exchange(bigrams, classes=2)
    assert len(set(place[::2])) == len(set(place[1::2])) == 1 and place[0] != place[1]


def plain_score(tokens: list[str], counts: dict[str, int], kinds: dict[str, int], texts: list[list[str]]) -> float:
    """The model's formula for one text, from Python's own counts of words, classes and class bigrams."""
    total, end, unseen = sum(counts.values()), lm.CLASSES, lm.CLASSES + 1
    sizes, steps = Counter(), Counter()
    for word, n in counts.items():
        sizes[kinds[word]] += n
    for text in texts:
        path = [end, *(kinds[w] for w in text)]
        steps.update(zip(path, path[1:]))
    leaving = Counter()
    for (k, _), n in steps.items():
        leaving[k] += n
    fresh = max(sum(n == 1 for n in counts.values()), 0.5) / (total + 1)
    score, previous = 0.0, end
    for word in tokens:
        k = kinds[word] if word in counts else unseen
        if k == unseen:
            score += math.log10(fresh)
        else:
            step = (steps[previous, k] + lm.PRIOR * sizes[k] / total) / (leaving[previous] + lm.PRIOR)
            score += math.log10((1 - fresh) * counts[word] / sizes[k] * step)
        previous = k
    return score


def test_scores_equal_a_recount(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 200)
    monkeypatch.setattr(lm, "FIRST", 3)
    kept = []
    monkeypatch.setattr(lm, "summary", lambda classed, summary=lm.summary: kept.append(classed) or summary(classed))
    rows = [(i, f"The cat {w} on the mat", i % 5 != 1, "clash") for i, w in enumerate(["sat", "lay", "sat", "stood", "Sat", "É", "unseen"] * 6)]
    rows += [(100, "", True, None), (101, "rare " * 30_000, False, None), (102, "new\twords\nhere", False, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    scored, model, steps = lm.scores(docs)
    counts = Counter(w for _, t, train, _ in rows if train for w in [*lm.words_of(t), b"\n"])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    kinds = {r.word.encode(): r.kind for r in kept[0].collect()}
    assert {r.word.encode(): r.n for r in kept[0].collect()} == counts
    learned = [[*lm.words_of(t), b"\n"] for _, t, train, _ in rows if train]
    result = {r.doc_id: r for r in scored.collect()}
    assert len(result) == len(rows)
    for doc_id, text, *_ in rows:
        tokens = [*lm.words_of(text), b"\n"]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        got = result[doc_id]
        assert (got.n_tokens, got.n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert got.base_score == pytest.approx(base)
        assert got.score == pytest.approx(plain_score(tokens, counts, kinds, learned))


def test_rarer_words_join_the_class_of_words_used_alike(spark):
    rng = np.random.default_rng(5)
    animals, verbs = [f"animal{k}" for k in range(12)], [f"verb{k}" for k in range(12)]
    texts = [" ".join(w for _ in range(20) for w in ("the", rng.choice(animals[:10]), rng.choice(verbs[:10]))) for _ in range(60)]
    texts += [f"the {a} {v} the animal1 verb1" for a in animals[10:] for v in verbs[10:]]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = Counter(w for t in texts for w in [*t.split(), "\n"])
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    kinds = {r.word: r.kind for r in lm.word_classes(docs, words, first=21, classes=3).collect()}
    assert kinds.keys() == counts.keys() and kinds["\n"] == 3
    assert len({kinds[a] for a in animals}) == len({kinds[v] for v in verbs}) == 1
    assert len({kinds["the"], kinds[animals[0]], kinds[verbs[0]]}) == 3


def test_held_out_text_is_likelier_than_by_counts(spark, sf01):
    total = lm.document_scores(spark, sf01).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > 0.9 * total[1]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", False, None)], SCHEMA)
    row = lm.scores(docs)[0].collect()[0]
    assert (row.n_known, row.score, row.base_score) == (0, 0, 0)
    assert lm.scores(docs.where("doc_id = 2"))[0].count() == 0
