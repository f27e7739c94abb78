"""Registry-driven scans: resolve a dataset key in the catalog, then scan with pushed-down filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import union_all
from .tables import read_table

# Logical column -> accepted physical spellings, first present wins (case-exact).
LOGICAL_COLUMNS = {
    "state": ["state", "State", "state_abbr", "STATE", "state_territory", "reporting_area"],
    "county": ["county", "county_name", "County"],
    "year": ["year", "YEAR", "Year", "mmwr_year"],
    "month": ["month", "Month"],
    "metric_name": ["metric_name"],
    "sex": ["sex"], "race": ["race"], "age_group": ["age_group"],
}


def resolve(df: DataFrame, logical: str) -> str | None:
    """Physical column for a logical name (schema lookup only, no data read)."""
    for candidate in LOGICAL_COLUMNS.get(logical, [logical]):
        if candidate in df.columns:
            return candidate
    return None


def filter_condition(column: str, value) -> Column:
    """Equality for a scalar, membership for a list/tuple/set (null never matches)."""
    if isinstance(value, (list, tuple, set, frozenset)):
        return F.col(column).isin(list(value))
    return F.col(column) == F.lit(value)


def scan(df: DataFrame, filters: Mapping[str, object] | None) -> DataFrame:
    """Apply logical filters conjunctively; filters on absent columns or with a None value are skipped.

    Equality / IN predicates on a Parquet scan are pushed into the reader by Catalyst.
    """
    for logical, value in (filters or {}).items():
        if value is None:
            continue
        column = resolve(df, logical)
        if column is not None:
            df = df.where(filter_condition(column, value))
    return df


def lookup(catalog: DataFrame, key: str) -> dict:
    """The catalog row of ``key`` (one small row brought to the driver); KeyError when absent."""
    rows = catalog.where(F.col("dataset_key") == key).limit(1).collect()
    if not rows:
        raise KeyError(f"dataset {key!r} is not registered")
    return rows[0].asDict()


def carried_columns(df: DataFrame, logical_names) -> set[str]:
    """Logical columns the frame actually carries: present in the schema with at least one non-null value."""
    present = {name: resolve(df, name) for name in logical_names}
    present = {k: v for k, v in present.items() if v is not None}
    return {k for k, v in present.items() if not df.where(F.col(v).isNotNull()).isEmpty()}


def scan_observations(spark: SparkSession, tables_dir: str, key: str, filters: Mapping[str, object] | None = None,
                      catalog: DataFrame | None = None) -> DataFrame:
    """Observations of one registered dataset with logical filters pushed into the scan.

    A key missing from the registry raises; a filter on a column the dataset does not carry (absent,
    or never filled for this dataset) is skipped.
    """
    catalog = catalog if catalog is not None else read_table(spark, tables_dir, "catalog")
    lookup(catalog, key)
    rows = read_table(spark, tables_dir, "observations").where(F.col("dataset_key") == key)
    filters = dict(filters or {})
    carried = carried_columns(rows, list(filters))
    return scan(rows, {k: v for k, v in filters.items() if k in carried})


# Where a registered storage location keeps its datasets; every other location falls back to the landed copy.
SOURCES = {"r2": "published", "postgres": "observations"}
FALLBACK = "fallback"


def storage_source(location: Column) -> Column:
    """The source that a storage location stands for (compared exactly)."""
    source = F.lit(FALLBACK)
    for name, value in SOURCES.items():
        source = F.when(location == name, value).otherwise(source)
    return source


def load_datasets(catalog: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of the datasets in ``catalog``, each read from the source that the registry names for it.

    ``sources`` maps published, observations and fallback to frames keyed by dataset_key. Pass one catalog row to load
    one dataset. A dataset without rows in its source is simply absent. ``source`` says where a row came from.
    """
    wanted = catalog.select("dataset_key", storage_source(F.col("storage_location")).alias("source"))
    return union_all([rows.join(wanted.where(F.col("source") == name), "dataset_key", "left_semi").withColumn("source", F.lit(name))
                      for name, rows in sources.items()])
