"""Removal equals a brute-force search for repeated passages."""

import random
from collections import Counter

from vitalframe.llm import repeated_passages as rp


def brute_force(texts: list[bytes]) -> list[tuple[bytes, int]]:
    times = Counter(t[p:p + 200] for t in texts for p in range(len(t) - 199))
    rows = []
    for t in texts:
        cut = bytearray(len(t))
        for p in range(len(t) - 199):
            if times[t[p:p + 200]] > 1:
                cut[p:p + 200] = b"\1" * 200
        rows.append((bytes(c for c, gone in zip(t, cut) if not gone), cut.replace(b"\0\1", b"\0\2").count(2) + (cut[:1] == b"\1")))
    return rows


def test_removal_equals_brute_force(spark):
    rng = random.Random(11)

    def prose(size: int) -> str:
        return "".join(rng.choice(["the ", "an", "er ", "é", "in", "on\n", "re"]) for _ in range(size))

    texts = [prose(rng.randint(0, 500)) for _ in range(40)]
    for _ in range(80):  # passages of about the least length, moved between texts, cut and edited
        source, target = rng.choice(texts), rng.choice(texts)
        at, to = rng.randrange(len(source) + 1), rng.randrange(len(target) + 1)
        texts.append(target[:to] + source[at:at + rng.choice([150, 185, 199, 200, 201, 260, 900])] + prose(rng.randint(0, 60)))
    texts += [texts[3], texts[3], None, "", "a" * 700, "ab" * 300, "x" * 200, "y" * 199, "z" * 201]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, token string").repartition(4)
    want = brute_force([(t or "").encode() for t in texts])
    result = rp.without_repeats(docs).collect()
    assert len(result) == len(texts)
    for row in result:
        assert (bytes(row.kept), row.n_spans) == want[row.doc_id], row.doc_id


def test_null_and_repeated_ids(spark):
    rng = random.Random(5)
    common, *own = ("".join(rng.choice("abcdef ") for _ in range(size)) for size in (230, 300, 900, 40, 250, 260))
    rows = [(1, own[0] + common), (1, own[1] + common + own[2]), (None, common + own[3]), (None, own[3]), (2, own[4]), (2, own[4]), (3, own[2]), (None, None)]
    want = brute_force([(t or "").encode() for _, t in rows])
    result = rp.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept), r.n_spans) for r in result) == sorted(
        (str(i), len(t or ""), *found) for (i, t), found in zip(rows, want))


def test_empty_table(spark):
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
