"""Stored copies of the observation datasets, loaded by their registry keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.catalog import load_datasets, storage_source
from ..sources.sinks import publish, run_folder
from ..sources.tables import SCHEMAS, read_table


def publish_observations(observations: DataFrame) -> DataFrame:
    """Store every dataset's observations under its key, in one write, and return the stored copies.

    Rows are dealt by key in parts of similar size, so that a large dataset is written by several tasks and a small one
    is a single file.
    """
    spark = observations.sparkSession
    path = run_folder(spark, "datasets")
    observations.hint("rebalance", "dataset_key").write.partitionBy("dataset_key").parquet(path)
    return spark.read.schema(SCHEMAS["observations"]).parquet(path)


def refresh_registry(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """Load all registered datasets from where they are stored, and store the registry with their new row counts.

    Only published copies refresh a count; a missing dataset keeps the one it had. Returns for each catalog row its
    source, status, the rows loaded and the row count.
    """
    sources = {"published": publish_observations(observations), "observations": observations, "fallback": observations}
    rows = load_datasets(catalog, sources).groupBy("dataset_key", "source").agg(F.count(F.lit(1)).alias("rows_loaded"))
    loaded = catalog.withColumn("source", storage_source(F.col("storage_location"))).join(rows, ["dataset_key", "source"], "left")
    fresh = F.when(F.col("source") == "published", F.col("rows_loaded"))
    loaded = publish(loaded.withColumn("row_count", F.coalesce(fresh, "row_count")), "registry_loads")
    publish(loaded.select(*catalog.columns), "registry")
    status = F.when(F.col("rows_loaded").isNull(), "missing").otherwise("loaded")
    return loaded.select("dataset_key", "source", status.alias("status"), "rows_loaded", "row_count")


def registry_load_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_registry(read_table(spark, tables_dir, "catalog"), read_table(spark, tables_dir, "observations"))


# Reference SQL (DuckDB dialect) for the loads and refreshed counts.
REGISTRY_LOAD_SQL = """
WITH stored AS (SELECT dataset_key, count(*) AS n FROM observations GROUP BY dataset_key),
loads AS (
  SELECT catalog.*, n, CASE storage_location WHEN 'r2' THEN 'published' WHEN 'postgres' THEN 'observations' ELSE 'fallback' END AS source
  FROM catalog LEFT JOIN stored USING (dataset_key))
SELECT dataset_key, source, CASE WHEN n IS NULL THEN 'missing' ELSE 'loaded' END AS status, n AS rows_loaded,
       CASE WHEN source = 'published' AND n IS NOT NULL THEN n ELSE row_count END AS row_count
FROM loads
"""
