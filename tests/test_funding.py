"""Payments land with typed dates, and none is lost. All records are made up for the test."""

import datetime as dt
import os

import pytest

from tests.conftest import data_root
from tests.sqlcheck import assert_same, duck
from vitalframe.plans import funding
from vitalframe.sources.tables import SCHEMAS

DATES = {
    "12/04/2023": dt.datetime(2023, 12, 4), " 2024-02-29 ": dt.datetime(2024, 2, 29), "02/30/2023": None, "2023-02-29": None, "1/2/2023": None,
    "unknown": None, "": None, None: None, "2023-13-01": None, "12/04/2023\n": None, "0000-01-01": None, "12/04/23": None, "2023-01-01 10:00": None,
    "01/01/0001": dt.datetime(1, 1, 1)}


def test_dates_are_read_or_set_aside(spark):
    rows = [(i, "payments", 2023, state, 1.5, None, None, None, text, None, None)
            for i, (text, state) in enumerate(zip(DATES, ["tx ", " ", None, "", "CA"] * 3))]
    rows.append((99, "grants", 2023, "TX", 1.0, None, None, None, None, "CA", "NCI"))
    result = sorted(tuple(r) for r in funding.land_payments(spark.createDataFrame(rows, SCHEMAS["funding"])).collect())
    states = ["TX", None, None, None, "CA"] * 3
    assert result == [(i, day, states[i], 1.5, day is None) for i, day in enumerate(DATES.values())]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (funding.payments_land_typed, funding.PAYMENTS_TYPED_SQL), (funding.payments_by_state, funding.PAYMENTS_BY_STATE_SQL),
    (funding.grants_by_institute, funding.GRANTS_BY_INSTITUTE_SQL)])
def test_reference_sql(spark, tables, job, sql):
    path = os.path.join(data_root(), tables)
    assert_same(job(spark, path), duck(path), sql, atol=0.011)
