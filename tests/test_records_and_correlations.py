"""Facility records and correlations on made-up rows, worked out by hand."""

import datetime as dt
import os

import pytest

from tests.conftest import data_root
from tests.sqlcheck import assert_same, duck
from tests.test_summaries_and_history import reading
from vitalframe.plans import correlations, facility_record
from vitalframe.sources.tables import SCHEMAS, read_table


def test_facility_record(spark):
    old, new = dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)
    facilities = spark.createDataFrame([("012345", "Oak’s", "tx"), ("2", "Elm", "UT")], "ccn string, provider_name string, state string")
    cited = [("12345", old, "f", 7, "own text", "d "), (" 012345", new, "F", 689, "own", "G"), ("012345", None, "F", 1, "resident’s ", None),
             ("012345", new, "F", 689, "own", None), ("9", new, "F", 1, "lost", "A")]
    citations = spark.createDataFrame([(c, day, "Health", s, p, t, text, "Yes", None, 1) for c, day, p, t, text, s in cited], SCHEMAS["deficiencies"])
    codes = spark.createDataFrame([("F", 689, "Alpha "), ("f ", 689, "Beta ")], SCHEMAS["citation_codes"])
    penalties = spark.createDataFrame([("012345", new, "Fine", None, None, 3), ("12345", new, "Fine", 5.0, None, None)], SCHEMAS["penalties"])
    measures = spark.createDataFrame([("12345", "B", "1", "TX", None, "x"), ("12345", "A", None, "TX", None, "x"), ("12345", "A", "2", "TX", None, "x")], SCHEMAS["snf_measures"])
    oak, elm = facility_record.facility_records(facilities, citations, codes, penalties, measures).orderBy("ccn").collect()
    assert [tuple(c) for c in oak.citations] == [
        (new, "F0689", "Beta", "G"), (new, "F0689", "Beta", None), (old, "F0007", "own text", "D"), (None, "F0001", "resident's", None)]
    assert [tuple(p) for p in oak.penalties] == [(new, "Fine", 5.0, None), (new, "Fine", None, 3)]
    assert [tuple(m) for m in oak.measures] == [("A", "2"), ("A", None), ("B", "1")]
    assert tuple(oak)[:3] == ("012345", "Oak’s", "tx") and tuple(elm) == ("2", "Elm", "UT", [], [], [])


def test_no_citation_is_lost(spark):
    path = os.path.join(data_root(), "sf0.01")
    records = facility_record.facility_record(spark, path)
    known = records.selectExpr("ccn").distinct().count()
    assert records.count() == known == read_table(spark, path, "facilities").count()
    listed = records.selectExpr("sum(size(citations))").first()[0]
    assert listed == duck(path).execute("""
        WITH f AS (SELECT trim(ccn) AS c FROM facilities), d AS (SELECT trim(ccn) AS c FROM deficiencies)
        SELECT count(*) FROM d WHERE CASE length(c) WHEN 5 THEN '0' || c ELSE c END IN (SELECT CASE length(c) WHEN 5 THEN '0' || c ELSE c END FROM f)
        """).fetchone()[0]


def test_correlations(spark):
    states = ["TX", "UT", "CA", "NY"]
    rows = [reading(i, "a", s, 2023, "up", str(i)) for i, s in enumerate(states)] + [reading(i, "b", s, 2022, "down", str(-i)) for i, s in enumerate(states[:3])]
    rows += [reading(9, "b", s, 2022, "flat", "5") for s in states] + [reading(9, "c", s, 2022, "few", s and "1") for s in states[:2]]
    rows += [reading(9, "a", "TX", 2020, "up", "99"), reading(9, "a", "US", 2024, "up", "99")]
    result = correlations.correlations(spark.createDataFrame(rows, SCHEMAS["observations"])).collect()
    assert sorted(tuple(r) for r in result) == [("a", "up", "b", "down", 3, pytest.approx(-1.0)), ("a", "up", "b", "flat", 4, None)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reference_sql(spark, tables):
    path = os.path.join(data_root(), tables)
    assert_same(correlations.metric_correlations(spark, path), duck(path), correlations.CORRELATIONS_SQL, rtol=1e-6)
