"""County supply and outcomes on a few made-up counties, worked out by hand."""

import os

import pytest

from tests.conftest import data_root
from tests.sqlcheck import assert_same, duck
from vitalframe.plans import atlas
from vitalframe.sources.tables import SCHEMAS

CARE = "Patient Care"
COUNTIES = [
    ("01001", "AL", "Oak County", 1_000, [("Asthma", 30.0, 20.0), ("Stroke", 5.0, 9.0)],
     [("Cardiology", CARE, "1-9", 2), ("Cardiology", CARE, "10-19", 1), ("Cardiology", "Research", "1-9", 50), (None, CARE, "1-9", 1), ("Surgery", CARE, "1-9", None)]),
    ("01003", "AL", "Elm County", 3_000, [("Asthma", 10.0, 20.0), ("Stroke", None, 9.0)], [("Cardiology", CARE, "1-9", 1)]),
    ("01005", "AL", "Ash County", -999, [("Asthma", 21.0, 20.0)], [("Cardiology", CARE, "1-9", 4), ("Surgery", CARE, "1-9", 0)]),
    ("01007", "AL", "Fir County", 6_000, [], []),
    ("02001", "AK", "Ice County", None, [], [("Cardiology", CARE, "1-9", 4)]),
]


def test_specialty_supply(spark):
    result = {(r.county_fips, r.specialty): tuple(r)[3:] for r in atlas.specialty_supply_gap(spark.createDataFrame(COUNTIES, SCHEMAS["counties"])).collect()}
    assert result == {
        ("01001", "Cardiology"): (3, 300.0, 80.0, False), ("01001", None): (1, 100.0, 10.0, False),
        ("01003", "Cardiology"): (1, pytest.approx(100 / 3), 80.0, True), ("01005", "Cardiology"): (4, None, 80.0, None),
        ("01005", "Surgery"): (0, None, 0.0, None), ("02001", "Cardiology"): (4, None, None, None)}


def test_quadrants_and_priority(spark):
    found = atlas.supply_and_outcomes(spark.createDataFrame(COUNTIES, SCHEMAS["counties"]))
    assert {(r.county, r.condition): r.quadrant for r in found.collect()} == {
        ("Oak", "Asthma"): "high supply, worse outcome", ("Oak", "Stroke"): "high supply, better outcome",
        ("Elm", "Asthma"): "low supply, better outcome", ("Elm", "Stroke"): None, ("Ash", "Asthma"): None,
        ("Fir", None): None, ("Ice", None): None}
    ranked = atlas.priority_counties(found).where("state = 'AL'").orderBy("priority").collect()
    assert [(r.county, r.condition, r.outcome_gap) for r in ranked] == [
        ("Elm", "Asthma", -10.0), ("Fir", None, None), ("Oak", "Asthma", 10.0), ("Ash", "Asthma", 1.0)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reference_sql(spark, tables):
    path = os.path.join(data_root(), tables)
    assert_same(atlas.atlas_specialty_supply_gap(spark, path), duck(path), atlas.SPECIALTY_SUPPLY_SQL)
