"""The trie equals one that is built from the spliced conversations' whole texts. All chat turns are made up for the test."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from vitalframe.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, part string"


def expected(turns, splices):
    own = defaultdict(list)
    for conv_id, turn, role, text, _ in turns:
        if conv_id is not None:
            role, text = role or "", text or ""
            ref = hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).digest()
            own[conv_id].append(((turn is not None, turn or 0), role, ref, text))
    own = {c: [(role, text) for _, role, _, text in sorted(rows)] for c, rows in own.items()}
    splice = {c: (base, head) for c, base, head in splices}
    whole = {}
    for c in own:
        base, head = splice.get(c, (None, 0))
        whole[c] = tuple(own.get(base, [])[:head] + own[c][head:])
    members = defaultdict(list)
    for c, rows in whole.items():
        for depth in range(len(rows) + 1):
            members[rows[:depth]].append(c)
    found = []
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        ends = sorted(c for c in convs if len(whole[c]) == len(prefix))
        found.append((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
            sum(len(p) == len(prefix) + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(found, key=str)


def chats(count, seed, words=3, longest=7):
    made = np.random.default_rng(seed)
    return [(c, turn, "user" if turn % 2 == 0 else "assistant", f"é{made.integers(words)}" * int(made.integers(1, 3)), "x")
            for c in range(count) for turn in range(made.integers(1, longest))]


ODD = [(7, None, None, None, "x"), (7, None, "", "", "x"), (7, 1, "user", "twice", "x"), (7, 1, "user", "twice", "x"), (None, 1, "user", "lost", "x"),
       (-150, 2, "user", "late", "x"), (-150, 1, "user", "early", "x"), (8, 1, "user", "long " * 20_000, "x"), (9, 1, "user", "long " * 20_000, "x")]


@pytest.mark.parametrize("turns, splices", [
    (chats(60, 1), [(c, c - c % 10, c % 6) for c in range(60)]),
    (chats(60, 2, words=1), [(c, 3, c % 9) for c in range(60)]),
    (chats(30, 3), []),
    (ODD, [(7, 8, 3), (9, 404, 1), (-150, 7, 2), (404, 7, 1), (None, 7, 1), (8, None, 0)]),
    ([(c, 0, "user", "same", "x") for c in range(1_500)] + [(2_000, 0, "user", "other", "x")], [(2_000, 5, 1)]),
    ([], []),
])
def test_equals_trie_of_whole_texts(spark, turns, splices):
    result = conversation_trie.prefix_trie(spark.createDataFrame(turns, TURNS).repartition(3), spark.createDataFrame(splices, "conv_id long, base_id long, head int"))
    assert sorted((tuple(r) for r in result.collect()), key=str) == expected(turns, splices)


def test_conversation_spread_over_parts(spark):
    """One conversation holds most turns, so the range partitions split it."""
    turns = [(5, turn, "user", f"turn {turn % 7}", "x") for turn in range(120)] + [(6, turn, "user", f"turn {turn % 7}", "x") for turn in range(90)] + chats(10, 5)[:3]
    splices = [(6, 5, 40), (5, 6, 3)]
    result = conversation_trie.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame(splices, "conv_id long, base_id long, head int"))
    assert sorted((tuple(r) for r in result.collect()), key=str) == expected(turns, splices)


def test_powers(spark):
    exponents = [0, 1, -1, -5, 255, 256, 70_000, conversation_trie.PRIME - 1, conversation_trie.PRIME]
    rows = spark.createDataFrame([(e,) for e in exponents], "e long")
    for lane, base in enumerate(conversation_trie.BASES):
        found = [r[0] for r in rows.select(conversation_trie.power(lane, rows["e"])).collect()]
        assert found == [pow(base, e, conversation_trie.PRIME) for e in exponents]
