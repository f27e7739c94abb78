"""State summaries of the main datasets, as tables and as the text blocks that the question assistant reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import state_code, states_values_sql
from ..functions.numeric import measured_value, per_100k
from ..sources.sinks import publish
from ..sources.tables import read_table

DATASETS = ["geo_variation", "workforce_supply", "chronic_prevalence", "shortage_areas", "birth_outcomes", "poverty_estimates", "hospital_ratings",
            "sti_cases"]
# Surveys that ask for different conditions in different years: each series has a latest year of its own.
ROTATING = ["chronic_prevalence"]
WORKFORCE, POPULATION = "workforce_supply", "population"
STRATA = ["sex", "race", "age_group"]


def state_values(observations: DataFrame) -> DataFrame:
    """Usable state readings: repeated loads count once, and only rows over the whole population remain."""
    whole = [F.coalesce(F.col(c) == "All", F.lit(True)) for c in STRATA]
    content = [c for c in observations.columns if c not in ("obs_id", "notes")]
    rows = observations.where(whole[0] & whole[1] & whole[2]).select(*content).distinct()
    return (rows.select("dataset_key", state_code("state").alias("state_abbr"), "metric_name", "year", measured_value("metric_value").alias("value"))
            .where(F.col("state_abbr").isNotNull() & F.col("value").isNotNull()))


def display_name(catalog: DataFrame, datasets: DataFrame) -> DataFrame:
    """``datasets`` with their ``display_name``: the registry's name, or the key itself if it is not registered."""
    names = catalog.groupBy("dataset_key").agg(F.min("name").alias("name"))
    return datasets.join(names, "dataset_key", "left").withColumn("display_name", F.coalesce("name", "dataset_key")).drop("name")


def state_summaries(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings, mean and total of each metric by state in the latest year; health workers also per 100,000 residents."""
    values = state_values(observations.where(F.col("dataset_key").isin(DATASETS)))
    years = values.groupBy("dataset_key", "state_abbr", "metric_name", "year").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value"), F.sum("value").alias("total_value"))
    series = Window.partitionBy("dataset_key", "state_abbr", "metric_name")
    latest = F.when(F.col("dataset_key").isin(ROTATING), F.max("year").over(series)).otherwise(F.max("year").over(Window.partitionBy("dataset_key")))
    rows = years.withColumn("latest", latest).where("year = latest")
    residents = F.max(F.when(F.col("metric_name") == POPULATION, F.col("mean_value"))).over(Window.partitionBy("dataset_key", "state_abbr"))
    counts_people = (F.col("dataset_key") == WORKFORCE) & (F.col("metric_name") != POPULATION)
    rows = rows.withColumn("per_100k", F.when(counts_people, per_100k("mean_value", residents)))
    return display_name(catalog, rows).select("dataset_key", "display_name", "state_abbr", "metric_name", "year", "readings", "mean_value", "total_value", "per_100k")


def text_blocks(summaries: DataFrame) -> DataFrame:
    """One text for each dataset: its display name, then its rows as CSV. A text has a line for each state and metric."""
    columns: list[Column] = [F.col(c) for c in summaries.columns if c not in ("dataset_key", "display_name")]
    lines = F.array_sort(F.collect_list(F.struct("state_abbr", "metric_name", F.to_csv(F.struct(*columns)).alias("line"))))
    header = ",".join(c for c in summaries.columns if c not in ("dataset_key", "display_name"))
    blocks = summaries.groupBy("dataset_key", "display_name").agg(lines.alias("lines"))
    return blocks.select("dataset_key", F.concat_ws("\n", "display_name", F.lit(header), F.transform("lines", lambda x: x["line"])).alias("text"))


def dataset_state_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the summary table and its text blocks, and returns the table."""
    summaries = publish(state_summaries(read_table(spark, tables_dir, "observations"), read_table(spark, tables_dir, "catalog")), "state_summaries")
    publish(text_blocks(summaries), "state_summary_texts")
    return summaries


# Reference SQL (DuckDB dialect) for the summary table.
STATE_SUMMARIES_SQL = r"""
WITH raw AS (SELECT DISTINCT * EXCLUDE (obs_id, notes) FROM observations
  WHERE dataset_key IN ('geo_variation', 'workforce_supply', 'chronic_prevalence', 'shortage_areas', 'birth_outcomes', 'poverty_estimates',
                        'hospital_ratings', 'sti_cases')
    AND coalesce(sex, 'All') = 'All' AND coalesce(race, 'All') = 'All' AND coalesce(age_group, 'All') = 'All'),
vals AS (
  SELECT dataset_key, code AS state_abbr, metric_name, year, CAST(trim(metric_value) AS DOUBLE) AS v
  FROM raw JOIN {states} ON upper(trim(state)) IN (code, upper(name))
  WHERE regexp_full_match(trim(metric_value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
used AS (SELECT *, max(year) OVER (PARTITION BY dataset_key) AS d, max(year) OVER (PARTITION BY dataset_key, state_abbr, metric_name) AS s FROM vals WHERE v > -900),
agg AS (
  SELECT dataset_key, state_abbr, metric_name, year, count(*) AS readings, avg(v) AS mean_value, sum(v) AS total_value
  FROM used WHERE year = CASE dataset_key WHEN 'chronic_prevalence' THEN s ELSE d END GROUP BY ALL),
pop AS (SELECT state_abbr, mean_value AS p FROM agg WHERE dataset_key = 'workforce_supply' AND metric_name = 'population' AND mean_value > 0)
SELECT agg.dataset_key, coalesce(name, agg.dataset_key) AS display_name, agg.state_abbr, metric_name, year, readings, mean_value, total_value,
       CASE WHEN agg.dataset_key = 'workforce_supply' AND metric_name <> 'population' THEN mean_value / p * 100000 END AS per_100k
FROM agg LEFT JOIN pop USING (state_abbr) LEFT JOIN catalog ON catalog.dataset_key = agg.dataset_key
""".replace("{states}", states_values_sql())
