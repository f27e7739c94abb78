"""Datasets are loaded from where the registry says they are stored. All rows are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.sqlcheck import assert_same, duck
from vitalframe.plans import stored_datasets
from vitalframe.sources.catalog import load_datasets
from vitalframe.sources.tables import SCHEMAS

CATALOG = "dataset_key string, storage_location string, row_count long"


def observations(spark, keys):
    blank = [F.lit(None).cast(t).alias(c) for c, t in (f.strip().split(" ") for f in SCHEMAS["observations"].split(",")) if c != "dataset_key"]
    return spark.createDataFrame([(k,) for k in keys], "dataset_key string").select(*blank, "dataset_key").select(
        *[f.strip().split(" ")[0] for f in SCHEMAS["observations"].split(",")])


def test_registry_chooses_the_source(spark):
    catalog = spark.createDataFrame([
        ("a", "r2", 5), ("b", "postgres", 7), ("c", "s3", None), ("d", "r2", 9), ("e", "", 1), ("2024", "r2", 0), ("A", "r2", 3), ("f", "R2", 4)], CATALOG)
    rows = observations(spark, ["a", "a", "b", "c", "c", "c", "2024", "unregistered", "f", None])
    result = {r.dataset_key: tuple(r)[1:] for r in stored_datasets.refresh_registry(catalog, rows).collect()}
    assert result == {
        "a": ("published", "loaded", 2, 2), "b": ("observations", "loaded", 1, 7), "c": ("fallback", "loaded", 3, None),
        "d": ("published", "missing", None, 9), "e": ("fallback", "missing", None, 1), "2024": ("published", "loaded", 1, 1),
        "A": ("published", "missing", None, 3), "f": ("fallback", "loaded", 1, 4)}


def test_load_one_dataset(spark):
    catalog = spark.createDataFrame([("a", "r2", 5), ("b", "postgres", 7)], CATALOG)
    old, new = (spark.createDataFrame([("a", text), ("b", text)], "dataset_key string, text string") for text in ("old", "new"))
    sources = {"published": new, "observations": old, "fallback": old}
    assert [tuple(r) for r in load_datasets(catalog.where("dataset_key = 'a'"), sources).collect()] == [("a", "new", "published")]
    assert sorted(r.text for r in load_datasets(catalog, sources).collect()) == ["new", "old"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reference_sql(spark, tables):
    path = os.path.join(data_root(), tables)
    assert_same(stored_datasets.registry_load_refresh(spark, path), duck(path), stored_datasets.REGISTRY_LOAD_SQL)
