"""Roots, proofs and folded roots equal those of whole trees hashed anew for every document."""

import hashlib

import pytest

from vitalframe.llm import dataset_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received_text string, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(level, at):
    """The top of a tree, and the siblings on the path of the node ``at``."""
    siblings = []
    while len(level) > 1:
        first = at - at % 8
        siblings += [d for i, d in enumerate(level[first:first + 8], first) if i != at]
        level, at = [sha(*level[i:i + 8]) for i in range(0, len(level), 8)], at // 8
    return level[0], siblings


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(*row[:5]), leaf(row[0], row[5], *row[2:5]), row[0]))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: sorted(trees[name], key=lambda node: node[:3]) for name in names}
    subroots = [climb([node[2] for node in trees[name]], 0)[0] for name in names]
    found = []
    for at, name in enumerate(names):
        leaves = [node[2] for node in trees[name]]
        root, above = climb(subroots, at)
        for i, (_, _, own, received, doc_id) in enumerate(trees[name]):
            subroot, siblings = climb(leaves, i)
            folded, _ = climb(subroots[:at] + [climb(leaves[:i] + [received] + leaves[i + 1:], i)[0]] + subroots[at + 1:], at)
            found.append((doc_id, own, subroot, root, sha(*siblings, *above), folded, folded == root))
    return sorted(found, key=str)


def documents(count, lang):
    # made-up texts; every fifth one arrives changed
    return [(i * 3, f"Text {i} é", lang, None if i % 4 else "web", i, f"text {i} é" if i % 5 == 0 else f"Text {i} é", "x") for i in range(count)]


@pytest.mark.parametrize("rows", [
    documents(1, "en"),
    documents(8, "en") + documents(9, "fr") + documents(1, None),
    documents(75, "en") + [(None, None, "de", None, None, None, "x"), (None, "", "de", None, None, None, "x"), (7, "a", "", "s", 1, "A", "x")],
    documents(20, "en") + documents(3, "en") + [(1, "long " * 50_000, "é", "s", 1, "long " * 50_000, "x")],
    [row for name in range(10) for row in documents(2, f"l{name}")],
])
def test_equals_trees_hashed_anew(spark, rows):
    result = dataset_manifest.checked_copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((tuple(r) for r in result), key=str) == expected(rows)


def test_trees_of_several_blocks(spark):
    rows = documents(4_100, "en") + documents(30, "fr")
    found = {r["doc_id"]: tuple(r) for r in dataset_manifest.checked_copies(spark.createDataFrame(documents(4_100, "en"), SCHEMA)).collect()}
    leaves = [leaf(*row[:5]) for row in rows[:4_100]]
    root = climb(leaves, 0)[0]
    assert len(found) == 4_100
    for i in (0, 5, 4_095, 4_096, 4_099):
        received = leaf(rows[i][0], rows[i][5], *rows[i][2:5])
        folded = climb(leaves[:i] + [received] + leaves[i + 1:], i)[0]
        assert found[rows[i][0]] == (rows[i][0], leaves[i], root, root, sha(*climb(leaves, i)[1]), folded, folded == root)


def test_empty_table(spark):
    assert dataset_manifest.checked_copies(spark.createDataFrame([], SCHEMA)).count() == 0
