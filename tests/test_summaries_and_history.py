"""State summaries, alert history and drug comparison on made-up rows, worked out by hand."""

import datetime as dt
import os

import pytest

from tests.conftest import data_root
from tests.sqlcheck import assert_same, duck
from vitalframe.plans import drugs, etl, outbreak, state_summaries
from vitalframe.sources.tables import SCHEMAS


def reading(obs_id, dataset, state, year, metric, value, sex=None, county=None):
    return (obs_id, dataset, state, county, "state", year, None, metric, value, "x", sex, None, "All", f"note {obs_id}")


def test_state_summaries(spark):
    rows = [
        reading(1, "workforce_supply", "TX", 2023, "nurses", "30"), reading(2, "workforce_supply", "TX", 2023, "nurses", "30"),  # one reading, loaded twice
        reading(3, "workforce_supply", "texas ", 2023, "nurses", " 5e1 "), reading(4, "workforce_supply", "TX", 2023, "population", "20000"),
        reading(5, "workforce_supply", "UT", 2023, "nurses", "7"), reading(6, "workforce_supply", "UT", 2022, "population", "100"),
        reading(7, "workforce_supply", "US", 2024, "nurses", "99"), reading(8, "workforce_supply", "TX", 2024, "nurses", "-999"),
        reading(9, "workforce_supply", "TX", 2024, "nurses", "9", sex="Female"), reading(10, "chronic_prevalence", "TX", 2020, "asthma", "4"),
        reading(11, "chronic_prevalence", "TX", 2021, "stroke", "3"), reading(12, "chronic_prevalence", "TX", 2019, "asthma", "9"),
        reading(13, "hiv_diagnoses", "TX", 2021, "hiv", "3")]
    catalog = spark.createDataFrame([("workforce_supply", "Health workforce")], "dataset_key string, name string")
    result = state_summaries.state_summaries(spark.createDataFrame(rows, SCHEMAS["observations"]), catalog)
    assert sorted(tuple(r) for r in result.collect()) == [
        ("chronic_prevalence", "chronic_prevalence", "TX", "asthma", 2020, 1, 4.0, 4.0, None),
        ("chronic_prevalence", "chronic_prevalence", "TX", "stroke", 2021, 1, 3.0, 3.0, None),
        ("workforce_supply", "Health workforce", "TX", "nurses", 2023, 2, 40.0, 80.0, 200.0),
        ("workforce_supply", "Health workforce", "TX", "population", 2023, 1, 20000.0, 20000.0, None),
        ("workforce_supply", "Health workforce", "UT", "nurses", 2023, 1, 7.0, 7.0, None)]
    texts = {r.dataset_key: r.text for r in state_summaries.text_blocks(result).collect()}
    assert texts["chronic_prevalence"] == ("chronic_prevalence\nstate_abbr,metric_name,year,readings,mean_value,total_value,per_100k\n"
                                           "TX,asthma,2020,1,4.0,4.0,\nTX,stroke,2021,1,3.0,3.0,")


def test_alert_history(spark):
    sent = [(2024, "Health Alert"), (2024, " Health Alert "), (2020, "Info Service"), (2019, "Health Update"), (2022, "health alert"), (2021, None), (None, "Health Alert")]
    rows = [(str(i), year and dt.datetime(year, 12, 31, 23), kind, "t", "s", None, "", "") for i, (year, kind) in enumerate(sent)]
    result = outbreak.alert_history(spark.createDataFrame(rows, SCHEMAS["advisories"])).collect()
    counts = {("Health Alert", 2024): 2, ("Info Service", 2020): 1, ("Unspecified", 2021): 1, ("Unspecified", 2022): 1}
    types = [("Health Alert", 2, 1), ("Unspecified", 2, 2), ("Info Service", 1, 3)]
    assert sorted(tuple(r) for r in result) == sorted((t, y, counts.get((t, y), 0), total, position) for t, total, position in types for y in range(2020, 2025))


def test_drug_comparison(spark):
    def used(product, year, amount, prescriptions, state="TX"):
        return ("FFSU", state, "1", "1", "1", "1", year, 1, "false", product, 1.0, prescriptions, amount, None, None)

    rows = [used("A ", 2023, 10.0, 2.0), used("A", 2023, 5.0, 3.0), used("A", 2024, None, None), used("B", 2024, 8.0, 0.0), used("C", 2024, None, 5.0),
            used("A", 2024, 999.0, 9.0, " xx"), used("D", 2024, 1.0, 1.0)]
    drug = spark.createDataFrame(rows, SCHEMAS["drug_utilization"])
    a, b, d = [("A", 2023, 15.0, 15.0, 5.0, 3.0), ("A", 2024, None, 15.0, 5.0, 3.0)], [("B", 2024, 8.0, 8.0, 0.0, None)], [("D", 2024, 1.0, 1.0, 1.0, 1.0)]
    assert sorted((tuple(r) for r in drugs.compare_by_year(drug, n=3).collect()), key=str) == a + b + d
    assert sorted((tuple(r) for r in drugs.compare_by_year(drug, ["C", "B"]).collect()), key=str) == b + [("C", 2024, None, None, 5.0, None)]
    with pytest.raises(ValueError):
        drugs.compare_by_year(drug, ["A"])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (state_summaries.dataset_state_summaries, state_summaries.STATE_SUMMARIES_SQL), (outbreak.ob_alert_history, outbreak.ALERT_HISTORY_SQL),
    (drugs.drug_compare_by_year, drugs.COMPARE_SQL), (etl.facility_extract_flags, etl.FACILITY_FLAGS_SQL)])
def test_reference_sql(spark, tables, job, sql):
    path = os.path.join(data_root(), tables)
    assert_same(job(spark, path), duck(path), sql)
