"""Exact medians equal those of the sorted values."""

import statistics

import numpy as np

from vitalframe.operators.medians import group_medians


def test_equal_sorted_values(spark):
    made = np.random.default_rng(3)
    groups = {f"n{n}": list(made.integers(0, spread, n) / 4) for n in (1, 2, 3, 4, 5, 50, 999, 1000, 25_000) for spread in (30,)}
    groups |= {"distinct": list(map(float, made.permutation(40_001))), "even": list(map(float, made.permutation(30_000))), None: [2.0, 1.0],
               "half": [0.0] * 6_000 + [1.0] * 6_000, "large": [1e300, -1e300, 5e299]}
    rows = [(key, float(v), "x") for key, values in groups.items() for v in values] + [("n3", None, "x"), ("all null", None, "x")]
    df = spark.createDataFrame(rows, "key string, v double, other string").repartition(7)
    assert {r.key: r.m for r in group_medians(df, ["key"], "v", "m").collect()} == {key: statistics.median(v) for key, v in groups.items()}


def test_no_rows(spark):
    assert group_medians(spark.createDataFrame([], "a int, b string, v int"), ["a", "b"], "v", "m").count() == 0
