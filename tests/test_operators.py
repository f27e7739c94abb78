"""Operators: row picking, percentile ranks, tiers, shares, upsert, reshaping, positions."""

from pyspark.sql import functions as F

from vitalframe.operators import aggregates, ranking, relational, reshape


def test_pct_rank_avg_ties_and_nulls(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", 20.0), ("c", 20.0), ("d", 30.0), ("e", None)], "k string, v double")
    up = {r.k: r.p for r in df.select("k", ranking.pct_rank_avg("v", True).alias("p")).collect()}
    assert up == {"a": 25.0, "b": 62.5, "c": 62.5, "d": 100.0, "e": None}
    down = {r.k: r.p for r in df.select("k", ranking.pct_rank_avg("v", False).alias("p")).collect()}
    assert down == {"a": 100.0, "b": 62.5, "c": 62.5, "d": 25.0, "e": None}


def test_rank_and_tercile(spark):
    df = spark.createDataFrame([(f"s{i}", float(i % 7)) for i in range(9)], "k string, v double")
    out = df.select("k", "v", ranking.rank_desc_min("v").alias("r")).withColumn("t", ranking.tercile_tier("r", 9))
    rows = out.collect()
    for r in rows:
        assert r.r == 1 + sum(1 for o in rows if o.v > r.v)
    tiers = [r.t for r in sorted(rows, key=lambda x: x.r)]
    assert tiers.count("High") >= 3 and tiers[-1] == "Low"


def test_pick_max_nulls_lowest_and_ties(spark):
    df = spark.createDataFrame([(1, 2020, None, 5, 1.0), (1, 2020, 3, 9, 2.0), (1, 2020, 3, 4, 3.0), (2, None, None, 1, 4.0)],
                               "k int, y int, m int, id int, v double")
    out = ranking.pick_max(df, ["k"], [F.col("y"), F.col("m"), -F.col("id")], payload=["id", "v"])
    assert {r.k: (r.id, r.v) for r in out.collect()} == {1: (4, 3.0), 2: (1, 4.0)}


def test_category_shares_sum_to_100(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", "z")], "k string, c string")
    out = aggregates.category_shares(df, ["k"], "c", ["x", "y", "z"]).collect()
    by = {}
    for r in out:
        by.setdefault(r.k, {})[r.c] = r.share
    assert by["a"] == {"x": 200 / 3, "y": 100 / 3, "z": 0.0}
    assert by["b"] == {"x": 0.0, "y": 0.0, "z": 100.0}


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    existing = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    batch = spark.createDataFrame([("b", 20), ("c", 30), ("c", 31)], "k string, v int")
    once = relational.upsert(existing, batch, ["k"], order=[F.col("v")])
    twice = relational.upsert(once, batch, ["k"], order=[F.col("v")])
    want = {("a", 1), ("b", 20), ("c", 31), (None, 3)}
    assert {(r.k, r.v) for r in once.collect()} == want
    assert {(r.k, r.v) for r in twice.collect()} == want


def test_melt_then_pivot_round_trip(spark):
    df = spark.createDataFrame([(1, 1.5, None), (2, None, 4.0)], "id int, a double, b double")
    long = reshape.melt(df, ["id"], ["a", "b"])
    assert long.count() == 2
    back = reshape.pivot_known(long, ["id"], "metric_name", ["a", "b"], F.first("metric_value"))
    assert sorted(back.collect()) == sorted(df.collect())


def test_ordinal_position_is_total_and_dense(spark):
    df = spark.createDataFrame([(f"k{i:03d}", f"L{(i * 37) % 50}") for i in range(200)], "k string, label string")
    out = ranking.ordinal_position(df, [F.lower("label"), F.col("k")], partitions=4).collect()
    pos = sorted(r.position for r in out)
    assert pos == list(range(1, 201))
    ordered = sorted(out, key=lambda r: (r.label.lower(), r.k))
    assert [r.position for r in ordered] == list(range(1, 201))
