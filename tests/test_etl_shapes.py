"""Small landed-file shapes: derived percentages, facility extract, grain split, additive columns."""

from vitalframe.plans import etl


def test_derived_percentages(spark):
    # Made-up county rows: two counties of state A, one of B with a zero denominator, one of C all null.
    rows = [("A", 10, 90, 5), ("A", 0, 100, None), ("B", 0, 0, 1), ("C", None, None, None)]
    df = spark.createDataFrame(rows, "state string, uninsured int, insured int, served int")
    out = {r.state: r for r in etl.derived_percentages(
        df, ["state"], {"uninsured_pct": (["uninsured"], ["insured", "uninsured"]),
                        "served_pct": (["served"], ["insured"])}).collect()}
    assert out["A"].uninsured_pct == 5.0 and out["A"].served_pct == 2.63
    assert out["B"].uninsured_pct is None and out["B"].served_pct is None
    assert out["C"].uninsured_pct is None


def test_facilities_flagged(spark):
    # Made-up facility extract rows (names, phones and services are invented).
    rows = [
        (3, "Alpha Clinic", "Austin", "TX", "555-0100", "Mental health; CO-OCCURRING care"), (1, "Alpha Clinic", "Austin", "TX", "555-0100", "Substance Use treatment"),
        (2, "Beta House", "Reno", "NV", None, None), (4, "Beta House", "Reno", "NV", None, "Mental health"), (5, "beta house", "Reno", "NV", None, "MENTAL HEALTH"),
        (6, "Alpha Clinic ", "Austin", "TX", "555-0100", "Residential"),
    ]
    df = spark.createDataFrame(rows, "record_id long, name string, city string, state string, phone string, service_text string")
    assert sorted(tuple(r) for r in etl.facilities_flagged(df).collect()) == [
        (1, "Alpha Clinic", "Austin", "TX", "555-0100", True, False, False, 2), (2, "Beta House", "Reno", "NV", None, False, False, False, 2),
        (5, "beta house", "Reno", "NV", None, False, True, False, 1), (6, "Alpha Clinic ", "Austin", "TX", "555-0100", False, False, False, 1)]


def test_split_by_code_length(spark):
    df = spark.createDataFrame([("06",), ("06037",), (" 48 ",), ("1",), (None,)], "fips string")
    states, counties = etl.split_by_code_length(df, "fips")
    assert sorted(r.fips for r in states.collect()) == [" 48 ", "06"]
    assert [r.fips for r in counties.collect()] == ["06037"]


def test_additive_columns(spark):
    df = spark.createDataFrame([("CA", 2024, 1.0, 2.0), ("United States", 2024, 3.0, 4.0), ("texas ", 2024, 5.0, 6.0)],
                               "state string, year int, shared double, extra double")
    out = etl.additive_columns(df, ["state", "year", "shared"], ["state", "year"])
    assert out.columns == ["state", "year", "extra"]
    assert sorted(r.state for r in out.collect()) == ["CA", "texas "]


def test_metric_slice(spark):
    from vitalframe.operators.reshape import metric_slice
    wide = spark.createDataFrame([("CA", 2023, 1.5, 7), ("TX", 2024, None, 8)], "state string, year int, rate double, n int")
    out = metric_slice(wide, "rate")
    assert out.columns == ["state", "year", "metric_name", "metric_value"]
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == [("CA", 2023, "rate", 1.5), ("TX", 2024, "rate", None)]
    assert metric_slice(wide, "absent").count() == 0



def test_report_table_with_late_header_and_percent_values(spark):
    cells = [("f", 40, 0, "State"), ("f", 40, 1, "Adults Estimate"), ("f", 40, 2, "Adults Lower"), ("f", 41, 0, "Ohio"),
             ("f", 41, 1, "12.3%"), ("f", 41, 2, "1,011.0"), ("f", 42, 0, "Source: made up for the test")]
    cells = spark.createDataFrame(cells, "file string, row int, col int, value string")
    assert [tuple(r) for r in etl.tidy_report_tables(cells).collect()] == [("f", "Ohio", "Adults", 12.3, 1011.0, None)]


def test_broadband_units_add_up_by_county(spark):
    rows = [("1001", 100, 50, -1), ("01001", 300, 50, 30), ("01003", 0, 0, 0), ("01005", -1, 5, 5), ("x", 9, 9, 9)]
    raw = spark.createDataFrame([(c, n, a, b, b, a) for c, n, a, b in rows],
                                "county_fips string, housing_units long, units_25_3 long, units_100_20 long, units_fiber long, units_any long")
    found = {r.county_fips: tuple(r)[1:] for r in etl.broadband_coverage(raw).collect()}
    assert found == {"01001": ("AL", 400, 25.0, 10.0, 10.0, 25.0), "01003": ("AL", 0, None, None, None, None),
                     "01005": ("AL", None, None, None, None, None)}
