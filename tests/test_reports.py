"""Report sheets become tidy rows. The workbooks are made up for the test, and their rows worked out by hand."""

import os

import pytest

from tests.conftest import data_root
from tests.sqlcheck import assert_same, duck
from vitalframe.plans import reports
from vitalframe.sources.tables import SCHEMAS


def sheet(spark, report_id, name, rows, state=None):
    cells = [(report_id, name, r, c, value, 2020, state) for r, row in rows.items() for c, value in row.items()]
    return spark.createDataFrame(cells, SCHEMAS["report_cells"])


def test_two_level_header(spark):
    females = sheet(spark, "r1", "Females", {
        0: {0: "A title"}, 3: {2: " Females All ages", 4: "", 5: "Females less than 65", 7: "FEMALES 65 Years and Over ", 9: "Under 18"},
        4: {0: "State", 1: "FIPS", 2: "Heart  Failure", 3: "COPD (any)", 4: "Asthma", 5: "Asthma", 6: None, 7: "Asthma", 8: "***", 9: "Asthma"},
        6: {0: " Texas ", 1: "48 ", 2: " 1.5 ", 3: "*", 4: "4", 5: "5", 6: "6", 7: "7%", 9: "9"}, 7: {1: "99", 2: "3"}, 8: {0: "Utah", 7: "2e1"}})
    other = sheet(spark, "r1", "Notes", {3: {2: "All"}, 4: {2: "Asthma"}, 6: {0: "Texas", 2: "1"}})
    result = sorted((tuple(r) for r in reports.two_level_tables(females.union(other).union(females)).collect()), key=str)
    texas, utah = ("r1", 2020, "Texas", "48", "female"), ("r1", 2020, "Utah", "", "female")
    assert result == sorted([
        (*texas, "all", "heart_failure", 1.5), (*texas, "all", "copd_any", None), (*texas, "all", "asthma", 4.0), (*texas, "lt65", "asthma", 5.0),
        (*texas, "ge65", "asthma", None), (*utah, "all", "heart_failure", None), (*utah, "all", "copd_any", None), (*utah, "all", "asthma", None),
        (*utah, "lt65", "asthma", None), (*utah, "ge65", "asthma", 20.0)], key=str)


def test_estimates_with_error(spark):
    first = sheet(spark, "a", "Table II", {
        0: {0: "A title"}, 1: {0: "Table No.", 1: "Description", 3: " Std. Err. Total ", 4: "Total", 5: "Total", 2: "Total "},
        2: {0: "II.A ", 1: " Premium", 2: "x", 3: "12.5**", 4: "$1,234.5 *"}, 3: {0: "II.B", 1: "Share", 3: "0.4%", 4: "45.2%"},
        4: {0: "II.C", 1: "Hidden", 3: "--", 4: "--"}, 5: {0: "II.D", 1: "Blank", 4: " † "}, 6: {0: "II.E", 1: "Text", 4: "see note 3"},
        7: {0: "II.F", 1: "Absent"}, 8: {0: "Source: a survey"}}, "Utah")
    second = sheet(spark, "b", "Table II", {1: {2: "All firms"}, 2: {0: "1", 1: "Count", 2: "7"}})
    result = sorted((tuple(r) for r in reports.estimates_with_error(first.union(second)).collect()), key=str)
    assert result == [
        ("a", 2, 2020, "Utah", "II.A", "Premium", 1234.5, 12.5, "value", "$1,234.5 *"), ("a", 3, 2020, "Utah", "II.B", "Share", 45.2, 0.4, "percent", "45.2%"),
        ("a", 4, 2020, "Utah", "II.C", "Hidden", None, None, "suppressed", "--"), ("a", 5, 2020, "Utah", "II.D", "Blank", None, None, "suppressed", " † "),
        ("a", 6, 2020, "Utah", "II.E", "Text", None, None, "unparsed", "see note 3"), ("a", 7, 2020, "Utah", "II.F", "Absent", None, None, None, None),
        ("b", 2, 2020, None, "1", "Count", 7.0, None, "value", "7")]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reference_sql(spark, tables):
    path = os.path.join(data_root(), tables)
    assert_same(reports.report_tables_two_level(spark, path), duck(path), reports.TWO_LEVEL_SQL)
    assert reports.report_estimates_with_error(spark, path).where("unit = 'value' and std_error is not null").count() > 0
