"""Signatures lose no pair, and groups equal a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from vitalframe.llm import near_duplicates as near
from vitalframe.llm.components import components

SCHEMA = "doc_id long, text string, node string"


def words(text):
    found = (text or "").encode().lower().split()
    return {tuple(found[k:k + 5]) for k in range(max(len(found) - 4, 1))} if found else set()


def brute_force(rows) -> dict:
    sets = {doc_id: words(text) for doc_id, text, _ in rows}
    parent = {d: d for d in sets}

    def top(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {d: top(d) for d in ids}


def meet_without_spare_signatures(a, b) -> bool:
    """Whether two sets still share a signature if all that they can spare are shared ones."""
    (sigs_a, spare_a), (sigs_b, spare_b) = a, b
    shared, at_a, at_b = np.intersect1d(sigs_a, sigs_b, return_indices=True)
    spare = np.maximum(spare_a[at_a], spare_b[at_b])
    level = shared & near.LEVEL_BITS
    return any((level == k).sum() > spare[level == k].max() for k in set(level))


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for _ in range(3000):
        size = int(rng.integers(1, 400))
        pool = near.mixed(rng.integers(0, 1 << 62, 2 * size, dtype=np.uint64))
        common = -(-size * 8 // 9) if rng.random() < 0.5 else -(-size * 8 // 10)
        other = int(common / 0.8 - size + common + 1e-9) if size <= common / 0.8 else common
        a, b = np.sort(pool[:size]), np.sort(np.concatenate([pool[:common], pool[size:size + max(other - common, 0)]]))
        shared, union = len(np.intersect1d(a, b)), len(np.union1d(a, b))
        if 100 * shared >= 80 * union:
            assert meet_without_spare_signatures(near.signatures(a), near.signatures(b))


@pytest.mark.parametrize("centres", [2, 32])
def test_groups_equal_brute_force(spark, monkeypatch, centres):
    monkeypatch.setattr(near, "CENTRES", centres)
    rng = random.Random(centres)
    vocabulary = [f"w{k}" for k in range(500)]
    rows, texts = [], [[rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 5, 8, 20, 60, 150]))] for _ in range(40)]
    for _ in range(260):   # chains of edits, so that groups hold pairs that are not similar themselves
        text = list(rng.choice(texts))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        texts.append(text)
    order = rng.sample(range(1000), len(texts))
    rows = [(d, " ".join(t), "clash") for d, t in zip(order, texts)]
    rows += [(1000, None, None), (1001, "", None), (1002, " \n", None), (1003, "W1  w2", None), (1004, "w1 W2", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = brute_force(rows)
    for row in near.near_duplicate_groups(docs).collect():
        text = next(t for d, t, _ in rows if d == row.doc_id)
        assert (row.component_id, row.n_shingles) == (want[row.doc_id], len(words(text)))


def test_first_document_signs_for_all_equal_sets(spark, monkeypatch):
    signing, signed = [], near.signed
    monkeypatch.setattr(near, "signed", lambda docs: signing.extend(r.doc_id for r in docs.select("doc_id").collect()) or signed(docs))
    text = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(k, text if k else "another text", None) for k in range(9)], SCHEMA).repartition(4)
    assert {r.doc_id: r.component_id for r in near.near_duplicate_groups(docs).collect()} == {0: 0} | {k: 1 for k in range(1, 9)}
    assert sorted(signing) == [0, 1]


def test_common_passage_makes_few_pairs(spark, monkeypatch):
    compared, linked = [], near.linked
    monkeypatch.setattr(near, "linked", lambda docs, pairs, sketches: compared.append(pairs.count()) or linked(docs, pairs, sketches))
    passage = " ".join(f"common{k}" for k in range(60))
    rows = [(d, passage + " " + " ".join(f"own{d}x{k}" for k in range(60)), None) for d in range(80)]
    found = near.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert sum(compared) < len(rows)


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(200, k) for k in range(100, 150)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 61)}, **{k: 100 for k in [*range(100, 150), 200]}}


def test_empty_table(spark):
    assert near.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
