"""Column profiling and publication pruning against a brute-force row-by-row reference."""

import math

from pyspark.sql import Row

from vitalframe.plans import registry

SCHEMA = ("a string, b string, c string, d double, e double, f int, g bigint, h string, i double, "
          "j string, k string")


def _rows():
    # Small made-up rows with the awkward cases: copies with nulls, a column that differs from
    # another only inside an exactly repeated row (an XOR fingerprint cancels that row out),
    # -0.0 against 0.0, NaN, blanks, numbers written as text and same values under different types.
    base = [
        ("x", "x", "x", 0.0, -0.0, 1, 1, " 1.5 ", float("nan"), None, "1"),
        ("y", "y", "y", 2.0, 2.0, 2, 2, "abc", float("nan"), None, "1"),
        (None, None, None, None, None, None, None, "", 1.0, None, "1"),
        ("z", "z", "Z", 3.0, 3.0, 3, 3, "1e3", 2.0, "", "2"),
        ("z", "z", "Z", 3.0, 3.0, 3, 3, "1e3", 2.0, "", "2"),
    ]
    # Twenty filler rows, empty in h to k, so that empty shares land on both sides of the 90% line.
    pad = [("p", "p", "p", 5.0, 5.0, 5, 5, None, None, None, None)] * 20
    return base + pad


def _brute(rows, columns, types):
    n = len(rows)

    def empty(v, text):
        return v is None or (text and v.strip() == "")

    def same(u, v):
        if u is None or v is None:
            return u is None and v is None
        if isinstance(u, float) and isinstance(v, float) and math.isnan(u) and math.isnan(v):
            return True
        return u == v

    def is_num(v):
        import re
        return re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v.strip()) is not None

    out = {}
    for i, c in enumerate(columns):
        text = types[i] == "string"
        vals = [r[i] for r in rows]
        empties = sum(empty(v, text) for v in vals)
        dup = next((columns[j] for j in range(i) if types[j] == types[i] and n > 0
                    and all(same(r[i], r[j]) for r in rows)), None)
        nonempty = [v for v in vals if not empty(v, text)]
        numeric = (sum(is_num(v) for v in nonempty) / len(nonempty)) if text and nonempty else None
        share = empties / n if n else None
        out[c] = (i + 1, share, dup, numeric, (share is not None and share > 0.9) or dup is not None)
    return out


def test_profile_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    columns = df.columns
    types = [f.dataType.simpleString() for f in df.schema.fields]
    want = _brute(rows, columns, types)
    got = {r.column_name: r for r in registry.column_profile(df, "t").collect()}
    assert set(got) == set(columns)
    for c in columns:
        pos, share, dup, numeric, dropped = want[c]
        r = got[c]
        assert r.position == pos and r.duplicate_of == dup and r.dropped == dropped, (c, r, want[c])
        assert math.isclose(r.empty_share, share)
        assert (r.numeric_share is None) == (numeric is None) and (numeric is None or math.isclose(r.numeric_share, numeric))
    # b copies a; c differs from a only in case; e equals d (-0.0 == 0.0); g has f's values but another type.
    assert got["b"].duplicate_of == "a" and got["c"].duplicate_of is None
    assert got["e"].duplicate_of == "d" and got["g"].duplicate_of is None


def test_xor_cancelled_difference_is_not_a_copy(spark):
    # Made-up rows: u and v differ only in a row that appears exactly twice.
    rows = [Row(u="a", v="a"), Row(u="b", v="c"), Row(u="b", v="c")]
    df = spark.createDataFrame(rows, "u string, v string")
    got = {r.column_name: r for r in registry.column_profile(df, "t").collect()}
    assert got["v"].duplicate_of is None


def test_publication_keeps_first_of_copies(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    kept, dropped = registry.keep_columns(df)
    # j is empty in every row; b copies a and e copies d, both kept earlier columns.
    assert kept == ["a", "c", "d", "f", "g", "h", "i", "k"]
    assert dropped == ["b", "e", "j"]


def test_empty_table_profile(spark):
    df = spark.createDataFrame([], "a string, b string")
    got = {r.column_name: r for r in registry.column_profile(df, "t").collect()}
    assert got["a"].empty_share is None and got["b"].duplicate_of is None and got["b"].dropped is False
