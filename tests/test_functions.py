"""Column functions on small inline frames, including odd inputs."""

import datetime as dt

from pyspark.sql import functions as F

from vitalframe.functions import codes, geo, numeric, text


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_strict_number_grammar(spark):
    cases = {" 12 ": 12.0, "+3.5": 3.5, ".5": 0.5, "5.": 5.0, "1e3": 1000.0, "-2.5E-1": -0.25,
             "12d": None, "NaN": None, "Infinity": None, "1,234": None, "12%": None, "": None, "abc": None,
             None: None}
    rows = one_col(spark, list(cases)).select("v", numeric.strict_number("v").alias("x")).collect()
    assert {r.v: r.x for r in rows} == cases


def test_measured_value_drops_sentinels(spark):
    rows = one_col(spark, ["-999", "-900", "-899.5", "7"]).select(numeric.measured_value("v").alias("x")).collect()
    assert [r.x for r in rows] == [None, None, -899.5, 7.0]


def test_parse_measure_kinds(spark):
    # Made-up published values covering every kind.
    cases = [("12.5%", 12.5, "percent"), ("1,234", 1234.0, "value"), ("$5", 5.0, "value"), ("*", None, "suppressed"),
             ("Not Available", None, "suppressed"), ("n/a", None, "suppressed"), ("-999", None, "suppressed"),
             ("", None, "empty"), ("  ", None, "empty"), ("NaN", None, "unparsed"), ("abc", None, "unparsed"),
             (" 3e2 ", 300.0, "value"), ("-1,000", -1000.0, "value"), ("Infinity", None, "unparsed"),
             ("12%%", None, "unparsed")]
    df = one_col(spark, [c[0] for c in cases]).select("v", numeric.parse_measure("v").alias("p"))
    got = {r.v: (r.p.value, r.p.kind) for r in df.collect()}
    assert got == {c[0]: (c[1], c[2]) for c in cases}


def test_half_even(spark):
    df = spark.createDataFrame([(0.125,), (2.5,), (3.5,), (-2.5,)], "v double")
    assert [r.x for r in df.select(numeric.half_even("v", 2).alias("x")).collect()][:1] == [0.12]
    assert [r.x for r in df.select(numeric.half_even("v", 0).alias("x")).collect()][1:] == [2.0, 4.0, -2.0]


def test_safe_ratio_and_weighted_mean(spark):
    df = spark.createDataFrame([(1, 10.0, 2.0), (1, None, 5.0), (1, 20.0, -1.0), (1, 30.0, 2.0), (2, 5.0, 0.0)],
                               "k int, v double, w double")
    out = {r.k: r.m for r in df.groupBy("k").agg(numeric.weighted_mean("v", "w").alias("m")).collect()}
    assert out == {1: 20.0, 2: None}
    r = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double") \
        .select(numeric.safe_ratio("a", "b").alias("x")).collect()
    assert [x.x for x in r] == [None, None, 1.5]


def test_state_code_spellings(spark):
    vals = ["CA", " ca ", "California", "CALIFORNIA", "District of Columbia", "US", "PR", "Guam", None, "New York City"]
    got = [r.s for r in one_col(spark, vals).select(geo.state_code("v").alias("s")).collect()]
    assert got == ["CA", "CA", "CA", "CA", "DC", None, None, None, None, None]
    area = [r.s for r in one_col(spark, ["NEW YORK CITY", "NEW YORK", "TOTAL"]).select(
        geo.area_state_code("v").alias("s")).collect()]
    assert area == ["NY", "NY", None]


def test_repair_ccn_and_county(spark):
    got = [r.c for r in one_col(spark, [" 15001 ", "015001", "A1234"]).select(text.repair_ccn("v").alias("c")).collect()]
    assert got == ["015001", "015001", "0A1234"]
    got = [r.c for r in one_col(spark, ["Kings County", "Kings county ", "Kings", "County"]).select(
        text.strip_county("v").alias("c")).collect()]
    assert got == ["Kings", "Kings", "Kings", "County"]


def test_tag_list(spark):
    got = [r.t for r in one_col(spark, ["a|b", "a, b ,", "None", "", None, " x "]).select(
        text.tag_list("v").alias("t")).collect()]
    assert got == [["a", "b"], ["a", "b"], [], [], [], ["x"]]


def test_severity_band_and_advisory_rank(spark):
    got = [r.b for r in one_col(spark, ["d", " J ", "G", "Z", None]).select(codes.severity_band("v").alias("b")).collect()]
    assert got == ["No harm", "Immediate jeopardy", "Actual harm", None, None]
    df = one_col(spark, ["Health Alert", " Health Update ", "health alert", "", None])
    got = [(r.t, r.r) for r in df.select(codes.advisory_type("v").alias("t"), codes.advisory_rank("v").alias("r")).collect()]
    assert got == [("Health Alert", 4), ("Health Update", 2), ("Unspecified", 0), ("Unspecified", 0), ("Unspecified", 0)]


def test_window_start_clips_leap_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29),)], "t timestamp_ntz")
    got = df.select((F.col("t") - F.expr("INTERVAL 3 YEARS")).alias("s")).first().s
    assert got == dt.datetime(2021, 2, 28)


def test_stable_mean_rounds_true_ties_half_even(spark):
    from decimal import Decimal, ROUND_HALF_EVEN
    from fractions import Fraction
    from vitalframe.functions.numeric import half_even, stable_mean
    # Made-up scores whose exact mean is a half-way point at three decimals (9.9235),
    # plus a group whose double sum drifts (0.1 + 0.2 + 0.3).
    rows = [("a", 9.919), ("a", 9.925), ("a", 9.9265), ("b", 0.1), ("b", 0.2), ("b", 0.3), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in df.groupBy("g").agg(half_even(stable_mean("v"), 3).cast("double").alias("m")).collect()}
    for g in ("a", "b"):
        vals = [Fraction(Decimal(repr(v))) for k, v in rows if k == g and v is not None]
        mean = sum(vals) / len(vals)
        want = (Decimal(mean.numerator) / Decimal(mean.denominator)).quantize(Decimal("0.001"), ROUND_HALF_EVEN)
        assert got[g] == float(want), (g, got[g], want)


def test_stable_mean_keeps_very_large_and_small_values(spark):
    from vitalframe.functions.numeric import stable_mean
    rows = [("large", 1e31), ("large", 3e31), ("small", 4e-10), ("none", None)]
    means = spark.createDataFrame(rows, "g string, v double").groupBy("g").agg(stable_mean("v").alias("m"))
    assert {r.g: r.m for r in means.collect()} == {"large": 2e31, "small": 4e-10, "none": None}
