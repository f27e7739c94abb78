"""How strongly health metrics from different datasets move together across states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import state_code, states_values_sql
from ..functions.numeric import measured_value
from ..sources.tables import read_table
from .state_summaries import STRATA

MIN_STATES = 3


def latest_state_means(observations: DataFrame) -> DataFrame:
    """Mean of each metric by state, in the latest year that any usable row of the metric has."""
    whole = [F.coalesce(F.col(c) == "All", F.lit(True)) for c in STRATA]
    rows = (observations.where(whole[0] & whole[1] & whole[2])
            .select("dataset_key", "metric_name", "year", state_code("state").alias("state"), measured_value("metric_value").alias("value"))
            .where(F.col("state").isNotNull() & F.col("value").isNotNull()))
    means = rows.groupBy("dataset_key", "metric_name", "year", "state").agg(F.avg("value").alias("value"))
    latest = F.max("year").over(Window.partitionBy("dataset_key", "metric_name"))
    return means.withColumn("latest", latest).where("year = latest").select("dataset_key", "metric_name", "state", "value")


def correlations(observations: DataFrame) -> DataFrame:
    """Pearson's correlation for each pair of metrics from different datasets with three common states or more.

    Null if a metric has the same value in all common states.
    """
    means = latest_state_means(observations)
    a, b = (means.select("state", F.col("dataset_key").alias(f"dataset_{x}"), F.col("metric_name").alias(f"metric_{x}"), F.col("value").alias(x)) for x in "ab")
    # One row for each pair and state: the pairs are the result, and a state has one value of each metric.
    pairs = a.join(b, "state").where("dataset_a < dataset_b")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    found = F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson)))
    return (pairs.groupBy("dataset_a", "metric_a", "dataset_b", "metric_b").agg(F.count(F.lit(1)).alias("states"), found.alias("correlation"))
            .where(F.col("states") >= MIN_STATES))


def metric_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlations(read_table(spark, tables_dir, "observations"))


# Reference SQL (DuckDB dialect) for the correlations.
CORRELATIONS_SQL = rf"""
WITH v AS (
  SELECT dataset_key AS d, metric_name AS m, year, code AS s, CAST(trim(metric_value) AS DOUBLE) AS v
  FROM observations JOIN {states_values_sql()} ON upper(trim(state)) IN (code, upper(name))
  WHERE coalesce(sex, 'All') = 'All' AND coalesce(race, 'All') = 'All' AND coalesce(age_group, 'All') = 'All'
    AND regexp_full_match(trim(metric_value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
l AS (SELECT *, max(year) OVER (PARTITION BY d, m) AS latest FROM v WHERE v > -900),
g AS (SELECT d, m, s, avg(v) AS v FROM l WHERE year = latest GROUP BY d, m, s)
SELECT a.d AS dataset_a, a.m AS metric_a, b.d AS dataset_b, b.m AS metric_b, count(*) AS states,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM g a JOIN g b ON a.s = b.s AND a.d < b.d GROUP BY ALL HAVING count(*) >= 3
"""
