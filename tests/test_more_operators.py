"""Display helpers, filters, series and set operators, CSV source."""

import os

from pyspark.sql import functions as F

from vitalframe.functions import display
from vitalframe.operators import filters, series
from vitalframe.sources.tables import read_csv


def vals(df, col="x"):
    return [r[col] for r in df.collect()]


def test_display_helpers(spark):
    df = spark.createDataFrame([("Alpha, Beta",), ("Solo",), ("  Heart Disease (All) ",)], "t string")
    assert vals(df.select(display.after_first("t").alias("x"))) == ["Beta", "Solo", "  Heart Disease (All) "]
    assert vals(df.select(display.slug("t", {"heart_disease_all": "hd"}).alias("x"))) == ["alpha_beta", "solo", "hd"]
    assert vals(df.select(display.extract_or_self("t", r"\((\w+)\)").alias("x")))[2] == "All"
    n = spark.createDataFrame([(1234567890.0,), (2500000.0,), (999.0,), (None,)], "v double")
    assert vals(n.select(display.humanise("v").alias("x"))) == ["1.2B", "2.5M", "999", None]
    y = spark.createDataFrame([(" Yes",), ("no",), (None,), ("Y",)], "v string")
    assert vals(y.select(display.yes_flag("v").alias("x"))) == [1, 0, 0, 1]
    a = spark.createDataFrame([(10.0, "2024 (Q1-Q2)"), (30.0, "2024 (Q1-Q3)"), (5.0, "2023")], "v double, l string")
    assert vals(a.select(display.annualise("v", "l").alias("x"))) == [20.0, 40.0, 5.0]
    q = spark.createDataFrame([(1.0,), (5.0,), (9.0,), (None,)], "v double")
    assert vals(q.select(display.quartile_class("v", F.lit(2.0), F.lit(8.0)).alias("x"))) == ["good", "mid", "bad", "muted"]
    r = spark.createDataFrame([("Age 65 and over",), ("Age under 65",), ("All ages",)], "t string")
    rules = [("65 and over", "ge65"), ("under 65", "lt65"), ("all", "all")]
    assert vals(r.select(display.rule_parse("t", rules, strip_prefix="age").alias("x"))) == ["ge65", "lt65", "all"]


def test_filters_null_semantics(spark):
    df = spark.createDataFrame([("CA",), ("US",), (None,), ("National ",)], "state string")
    assert sorted(vals(filters.filter_in(df, "state", ["CA"], negate=True), "state"), key=str) == sorted(
        ["US", None, "National "], key=str)
    assert sorted(vals(filters.states_only(df), "state"), key=str) == sorted(["CA", None], key=str)
    assert vals(filters.require(df, "state"), "state") == ["CA", "US", "National "]


def test_trend_and_change(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 7.0), ("b", 1, 3.0), ("c", 1, 2.0), ("c", 2, 2.0)],
                               "s string, t int, v double")
    got = {r.s: r.trend for r in series.trend_latest(df, ["s"], "t", "v").collect()}
    assert got == {"a": "▲", "b": "▪", "c": "▪"}
    ch = {(r.s, r.t): r.change_pct for r in series.period_change(df, ["s"], "t", "v").collect()}
    assert ch[("a", 2)] == 40.0 and ch[("a", 1)] is None


def test_forward_fill_and_dedupe(spark):
    df = spark.createDataFrame([(1, "A"), (2, None), (3, "B"), (4, None)], "i int, h string")
    assert vals(series.forward_fill(df, "h", [], "i").orderBy("i"), "h") == ["A", "A", "B", "B"]
    arr = spark.createDataFrame([(["x", "y", "x"],)], "a array<string>")
    assert arr.select(series.dedupe_ordered(F.col("a"), ["z", "y"]).alias("x")).first().x == ["x", "y", "z"]


def test_pivot_top_n(spark):
    df = spark.createDataFrame([("k1", "a", 5.0), ("k1", "b", 1.0), ("k2", "a", 1.0), ("k3", "b", 9.0)],
                               "k string, c string, v double")
    out = series.pivot_top_n(df, "k", "c", "v", ["a", "b"], 2)
    assert sorted({r.k for r in out.collect()}) == ["k1", "k3"]


def test_read_csv_bom_pipe_and_pruning(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    path = os.path.join(scratch, "t.csv")
    # Made-up published file with a byte-order mark and pipe delimiter.
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿State|Value|Note\nCA|1,234|x\nTX|*|y\n")
    df = read_csv(spark, path, columns=["State", "Value"], sep="|")
    assert df.columns == ["State", "Value"] and df.count() == 2
