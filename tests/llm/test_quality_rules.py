"""Counts and probabilities equal a plain recount, the character model is a distribution, and the bands reject only outliers."""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from vitalframe.llm import quality_rules as rules
from vitalframe.session import work_dir

SCHEMA = "doc_id long, text string, lang string, kept string"


def recount(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_recount(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a ", "b ", "é ", "\n", "#", "c\n", "\t", " ", " | "]) for _ in range(rng.randint(0, 90))) for _ in range(300)]
    texts += [None, "", " \n ", "x " * 40_000, "one\r\none\r\n\x85"]
    docs = spark.createDataFrame([(i, t, None if i % 2 else "en", "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = rules.judged(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == recount(texts[r.doc_id] or "")
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_trigram_model_is_a_distribution():
    words = [b"the", b"then", b"hen", b"tent", b"net"]
    grams, sizes = rules.word_grams(words)
    assert list(sizes) == [3, 4, 3, 4, 3] and len(grams) == 17
    keys, counts = np.unique(grams, return_counts=True)
    model = rules.smoothed(keys.astype(np.int64), counts)
    for context in (b"th", b"en", b"zz"):
        every = (context[0] << 16 | context[1] << 8) + np.arange(256)
        assert np.exp(model.log_probability(every)).sum() == pytest.approx(1)


def test_only_outliers_are_rejected(spark):
    rng = random.Random(4)

    def text(syllables: list[str]) -> str:
        return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(500))

    rows = [(i, text(["the", "an", "er", "in", "on", "re"]), "en", None) for i in range(300)]
    rows.append((300, text([chr(c) for c in range(48, 123)]), "en", None))
    assert [r.doc_id for r in rules.judged(spark.createDataFrame(rows, SCHEMA)).where("not kept").collect()] == [300]


def test_word_model_equals_a_recount(spark, monkeypatch):
    monkeypatch.setattr(rules, "PART_BYTES", 700)
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["a", "b", "c", "dd", "é", "a b", "b c a"]) for _ in range(rng.randint(1, 12))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], SCHEMA)
    halves = {r.doc_id: r.half for r in docs.selectExpr("doc_id", "pmod(xxhash64(text), 2) half").collect()}
    model = rules.fit(docs)
    got = {r.doc_id: r for r in rules.measured(docs, model).collect()}

    def learned(half: int):
        counts = [Counter(), Counter(), Counter()]
        for i, t in enumerate(texts):
            words = ["", "", *t.split()]
            if halves[i] == half:
                counts[2].update(zip(words, words[1:], words[2:]))
        for k in (1, 0):
            counts[k].update(gram[1:] for gram in counts[k + 1])
        cuts = []
        for c in counts:
            n = [0, *(sum(v == k for v in c.values()) for k in (1, 2, 3, 4))]
            y = n[1] / (n[1] + 2 * n[2] or 1)
            cuts.append([0, *(min(max(k - (k + 1) * y * n[k + 1] / (n[k] or 1), 0.1), k - 0.1) for k in (1, 2, 3))])
        return counts, cuts

    def chance(gram: tuple, counts: list, cuts: list) -> float:
        k = len(gram) - 1
        after = [v for g, v in counts[k].items() if g[:-1] == gram[:-1]]
        lower = chance(gram[1:], counts, cuts) if k else np.exp(model.log_probability(rules.word_grams([gram[0].encode()])[0]).sum())
        if not after:
            return lower
        own = counts[k][gram]
        return (own - cuts[k][min(own, 3)] + sum(cuts[k][min(v, 3)] for v in after) * lower) / sum(after)

    models = [learned(0), learned(1)]
    for i, t in enumerate(texts[:60]):
        words, model_of_others = ["", "", *t.split()], models[1 - halves[i]]
        assert got[i].log_probability == pytest.approx(np.mean([np.log(chance(g, *model_of_others)) for g in zip(words, words[1:], words[2:])]))
        assert got[i].alone == pytest.approx(np.mean([np.log(chance((w,), *model_of_others)) for w in words[2:]]))


def test_packed_numbers_are_restored_and_take_little_room():
    rng = np.random.default_rng(7)
    keys = rng.integers(0, 1 << 48, 50_000, dtype=np.uint64)
    for numbers, most in ((np.sort(keys), 5), (keys, 6.1), (rng.integers(1, 4, 50_000), 0.5), (np.array([5, 2**64 - 1, 0], np.uint64), 99), (keys[:0], 0)):
        packed = rules._packed(numbers)
        assert np.array_equal(rules._unpacked(packed), numbers.astype(np.uint64))
        assert len(packed) <= most * len(numbers) + 100
    stats = rng.integers(0, 9, (1000, rules.STATS))
    assert np.array_equal(rules._unpacked_stats(rules._packed(rules._packed_stats(stats))), stats)


def test_kept_files_are_smaller_than_the_texts(spark):
    rng = random.Random(9)
    texts = [" ".join(f"word{rng.randint(0, 3000)}" for _ in range(500)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], SCHEMA)

    def kept() -> int:
        return sum(f.stat().st_size for f in Path(work_dir(spark).removeprefix("file:")).rglob("*.parquet"))

    before = kept()
    assert rules.judged(docs).count() == len(texts)
    assert kept() - before < sum(map(len, texts)) / 2


def test_rows_with_large_numbers_are_restored():
    stats = np.array([[0, 1, 2, 3, 7], [8, 0, 0, 0, 0], [0, 0, 0, 0, 10**12], [1, 0, 0, 0, 0]])
    for rows in (stats, stats[:, :1], stats[:0]):
        assert np.array_equal(rules._unpacked_stats(rules._packed(rules._packed_stats(rows)), rows.shape[1]), rows)


def test_shuffled_words_symbols_and_tables_are_rejected(spark):
    """The texts are made up: each word has three that may follow it."""
    rng = random.Random(8)
    names = ["".join(rng.choice(["the", "an", "er", "in", "on", "re"]) for _ in range(3)) + str(k) for k in range(300)]
    follow = {w: rng.sample(names, 3) for w in names}

    def prose() -> list[str]:
        words = [rng.choice(names)]
        while len(words) < 400:
            words.append(rng.choice(follow[words[-1]]))
        return words

    rows = [(i, " ".join(prose()), "en", None) for i in range(300)]
    rows += [(300 + i, " ".join(rng.sample(words := prose(), len(words))), "en", None) for i in range(5)]
    rows += [(305 + i, " ".join(w + rng.choice(["###", "%%%", "&&&"]) for w in prose()), "en", None) for i in range(5)]
    rows += [(310 + i, " | ".join(prose()), "en", None) for i in range(5)]
    found = {r.doc_id for r in rules.judged(spark.createDataFrame(rows, SCHEMA)).where("not kept").collect()}
    assert found == set(range(300, 315))


def test_empty_table(spark):
    assert rules.judged(spark.createDataFrame([], SCHEMA)).count() == 0
