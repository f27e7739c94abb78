"""Repeated citations, opioid rates among peers, outbreak signals and reporting delay on made-up rows, worked out by hand."""

import datetime as dt
import os

import pytest

from tests.conftest import data_root
from tests.sqlcheck import assert_same, duck
from vitalframe.plans import accountability, drugs, surveillance
from vitalframe.sources.tables import SCHEMAS


def day(text):
    return text and dt.datetime.fromisoformat(text)


def test_repeat_citations(spark):
    rows = [
        ("12345", "2023-01-01T09:00", " d", 689, "2023-02-01"), ("012345", "2023-01-01T15:00", "G", 689, None), (" 012345", "2023-03-01", None, 689, None),
        ("012345", "2023-03-11", "Z", 689, "2023-03-01"), ("1", "2023-01-01", "B", 7, "2023-05-01"), ("1", "2023-05-01", None, 7, None),
        ("2", "2023-01-01", "B", 7, None), ("2", None, "B", 7, None), ("3", "2023-01-05", "B", 7, "2023-01-01"), ("3", "2023-01-09", "C", 7, None)]
    df = spark.createDataFrame([(c, day(d), "Health", s, " f ", t, None, "Yes", day(fixed), 1) for c, d, s, t, fixed in rows], SCHEMAS["deficiencies"])
    d = dt.date
    assert sorted(tuple(r) for r in accountability.repeat_citations(df).collect()) == [
        ("012345", "F0689", 3, d(2023, 1, 1), d(2023, 3, 11), 10, "G", True), ("1", "F0007", 2, d(2023, 1, 1), d(2023, 5, 1), 120, "B", False),
        ("3", "F0007", 2, d(2023, 1, 5), d(2023, 1, 9), 4, "C", False)]


def test_opioid_rates_among_peers(spark):
    rows = [(1, "Surgery", 10.0), (2, " surgery ", 20.0), (3, "SURGERY", 20.0), (4, "Surgery", 30.0), (5, "Surgery", None), (6, " ", 1.0), (7, None, 1.0),
            (8, "Dentist", 0.0)]
    df = spark.createDataFrame(rows, "npi long, specialty string, opioid_prscrbr_rate double")
    assert sorted(tuple(r) for r in drugs.opioid_vs_peers(df).collect()) == [
        (1, "SURGERY", 10.0, 4, 20.0, 25.0), (2, "SURGERY", 20.0, 4, 20.0, 62.5), (3, "SURGERY", 20.0, 4, 20.0, 62.5), (4, "SURGERY", 30.0, 4, 20.0, 100.0),
        (8, "DENTIST", 0.0, 1, 0.0, 100.0)]


def weekly(spark, rows):
    return spark.createDataFrame([(area, year, week, "Lyme", cases, None, total, None, day(at)) for area, year, week, cases, total, at in rows], SCHEMAS["notifiable_weekly"])


def test_outbreak_signals(spark):
    at = "2024-01-01"
    df = weekly(spark, [
        ("TEXAS", 2023, 9, "50", 1, at), ("TEXAS", 2023, 10, "7", 1, at), ("texas ", 2023, 53, "3", 1, at), ("TEXAS", 2024, 1, "-", 1, at),
        ("TEXAS", 2024, 10, "8", 1, at), ("TEXAS", 2024, 10, "2", 1, "2023-12-01"), ("NEW YORK", 2024, 2, "1", 1, at), ("NEW YORK CITY", 2024, 2, "4", 1, at),
        ("TOTAL", 2024, 2, "99", 1, at)])
    assert sorted(tuple(r) for r in surveillance.outbreak_signals(df).collect()) == [
        ("NY", "Lyme", 2024, 2, 5, 0, None, None), ("TX", "Lyme", 2023, 9, 50, 0, None, None), ("TX", "Lyme", 2023, 10, 7, 1, 50, False),
        ("TX", "Lyme", 2023, 53, 3, 2, 50, False), ("TX", "Lyme", 2024, 10, 8, 2, 7, True)]


def test_reporting_delay(spark):
    df = weekly(spark, [
        ("US RESIDENTS", 2024, 1, "9", 1, "2024-01-10"), ("TEXAS", 2024, 1, "2", 1, "2024-01-20"), ("TEXAS", 2024, 1, "5", 1, "2024-02-07"),
        ("TEXAS", 2024, 1, "6", 1, "2024-02-08"), ("UTAH", 2024, 1, "4", 1, "2024-06-01"), ("UTAH", 2024, 2, "-", 1, "2024-06-01"), ("GUAM", 2024, 3, "1", 1, "2024-06-01")])
    first, late = day("2024-01-10"), day("2024-06-01")
    assert sorted(tuple(r) for r in surveillance.reporting_delay(df).select("disease", "year", "week", "released", "cases_4w", "cases_13w", "cases_now", "complete_4w").collect()) == [
        ("Lyme", 2024, 1, first, 5, 6, 10, 0.5), ("Lyme", 2024, 2, late, 0, 0, 0, None)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (accountability.acct_repeat_citations, accountability.REPEAT_CITATIONS_SQL), (drugs.prescriber_opioid_vs_peers, drugs.OPIOID_PEERS_SQL),
    (surveillance.notifiable_outbreak_signals, surveillance.OUTBREAK_SIGNALS_SQL), (surveillance.notifiable_reporting_delay, surveillance.REPORTING_DELAY_SQL)])
def test_reference_sql(spark, tables, job, sql):
    path = os.path.join(data_root(), tables)
    assert_same(job(spark, path), duck(path), sql)
