"""The search returns what comparing every pair returns."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalframe.llm import inner_product_search as search

SCHEMA = "vec_id long, embedding array<float>, score int, row string"


def expected(rows, every, k):
    whole = [(i, vec_id, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, (vec_id, vector, *_) in enumerate(rows)
             if vec_id is not None and vector is not None and all(x is not None and math.isfinite(x) and abs(256 * x) <= search.LARGEST for x in vector)]
    found = []
    for i, query_id, query in whole:
        if query_id % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, vector)), vec_id) for j, vec_id, vector in whole if j != i)
            found += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:k], 1)]
    return sorted(found)


def vectors(count, size, seed, spread=1.0):
    made = np.random.default_rng(seed)
    return [(i, [float(x) for x in made.normal(size=size) * made.exponential(spread)], 1, "x") for i in range(count)]


ODD = [(100, None, 1, "x"), (101, [1.0, None], 1, "x"), (150, [math.nan] * 4, 1, "x"), (103, [math.inf], 1, "x"), (None, [9.0], 1, "x"),
       (104, [1e30], 1, "x"), (50, [], 1, "x"), (105, [3.0], 1, "x"), (106, [1.0] * 9, 1, "x"), (0, [0.5] * 4, 1, "x"), (0, [0.5] * 4, 1, "x")]


@pytest.mark.parametrize("rows", [
    vectors(700, 12, 1),
    vectors(60, 4, 2) + ODD,
    [(i, [0.25, -0.5], 1, "same") for i in range(300)] + vectors(50, 2, 3),
    [(0, [1.0, 2.0], 1, "alone")],
    [(i, [65000.0 - i, -65000.0 + i], 1, "long") for i in range(30)],
    [(7, [1.0], 1, "no query")],
    [(i, [], 1, "no component") for i in range(20)],
    [],
])
def test_equals_comparing_all_pairs(spark, rows):
    result = search.largest_products(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, 5)
    assert sorted(tuple(r) for r in result.collect()) == expected(rows, 10, 5)


def test_many_blocks_and_shares(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_QUERIES", 40)
    monkeypatch.setattr(search, "SHARE_ROWS", 25)
    rows = vectors(400, 6, 4)
    result = search.largest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 2 == 0, 3)
    assert sorted(tuple(r) for r in result.collect()) == expected(rows, 2, 3)
