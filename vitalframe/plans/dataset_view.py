"""Universal dataset view over long observations: headline KPI, top/bottom states, yearly trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import is_national, state_code
from ..functions.numeric import measured_value, stable_mean
from .observations import _obs_prelude, all_strata, state_values
from ..sources.tables import read_table

METRIC = ["dataset_key", "metric_name"]
# A metric is averaged across states (not summed) when its unit or name marks it as a rate.
RATE_UNITS = ["%", "per 100k", "score", "stars"]
RATE_NAME_PARTS = ["rate", "pct", "per_capita"]


def is_rate_like(unit: Column, name: Column) -> Column:
    cond = F.coalesce(unit.isin(RATE_UNITS), F.lit(False))
    for part in RATE_NAME_PARTS:
        cond = cond | name.contains(part)
    return cond


def _state_year_means(obs: DataFrame) -> DataFrame:
    """Each state's mean per metric and year. Equal means tie under any partitioning, so top and bottom
    lists are stable."""
    rows = state_values(obs).where(F.col("value").isNotNull())
    return rows.groupBy(*METRIC, "year", "state_abbr").agg(stable_mean("value").alias("value"))


def kpis(obs: DataFrame) -> DataFrame:
    """Headline figure per metric at its latest year: state mean for rates, else national row, else sum."""
    parsed = (obs.where(all_strata()).withColumn("value", measured_value("metric_value"))
              .where(F.col("value").isNotNull()))
    # Rows shrink to one per metric, year and area before anything is joined, so a frequent metric stays cheap.
    areas = (parsed.select(*METRIC, "year", "unit", "value", state_code("state").alias("state_abbr"),
                           is_national("state").alias("national"))
             .groupBy(*METRIC, "year", "state_abbr", "national")
             .agg(F.avg("value").alias("v"), F.max("unit").alias("unit")))
    meta = areas.groupBy(*METRIC).agg(F.max("year").alias("year"), F.max("unit").alias("unit"))
    latest = areas.join(meta.select(*METRIC, "year"), [*METRIC, "year"])
    state_agg = (latest.where(F.col("state_abbr").isNotNull()).groupBy(*METRIC)
                 .agg(F.avg("v").alias("state_mean"), F.sum("v").alias("state_sum")))
    national = latest.where(F.col("national")).groupBy(*METRIC).agg(F.avg("v").alias("national_mean"))
    out = meta.join(state_agg, METRIC, "left").join(national, METRIC, "left")
    rate = is_rate_like(F.col("unit"), F.col("metric_name"))
    method = (F.when(rate, F.lit("mean")).when(F.col("national_mean").isNotNull(), F.lit("national_row"))
              .otherwise(F.lit("sum")))
    kpi = (F.when(rate, F.col("state_mean")).when(F.col("national_mean").isNotNull(), F.col("national_mean"))
           .otherwise(F.col("state_sum")))
    return out.select(*METRIC, "year", kpi.alias("kpi"), method.alias("method"))


def dataset_view_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis(read_table(spark, tables_dir, "observations"))


def top_bottom(obs: DataFrame, n: int = 10) -> DataFrame:
    """Top and bottom ``n`` states per metric at its latest year with state values, plus the state mean."""
    means = _state_year_means(obs)
    latest = means.groupBy(*METRIC).agg(F.max("year").alias("year"))
    at_latest = means.join(latest, [*METRIC, "year"])
    # Per-metric windows over at most 51 state rows each.
    by_metric = Window.partitionBy(*METRIC)
    ranked = (at_latest
              .withColumn("mean_all", F.avg("value").over(by_metric))
              .withColumn("__top", F.row_number().over(by_metric.orderBy(F.col("value").desc(), "state_abbr")))
              .withColumn("__bottom", F.row_number().over(by_metric.orderBy(F.col("value").asc(), "state_abbr"))))
    top = ranked.where(F.col("__top") <= n).select(*METRIC, "year", F.lit("top").alias("side"),
                                                   F.col("__top").alias("position"), "state_abbr", "value", "mean_all")
    bottom = ranked.where(F.col("__bottom") <= n).select(*METRIC, "year", F.lit("bottom").alias("side"),
                                                         F.col("__bottom").alias("position"), "state_abbr", "value",
                                                         "mean_all")
    return top.unionByName(bottom).withColumn("position", F.col("position").cast("int"))


def dataset_view_top_bottom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_bottom(read_table(spark, tables_dir, "observations"))


def trend(obs: DataFrame, min_years: int = 3) -> DataFrame:
    """Mean across states per metric and year, for metrics with state values in ``min_years`` years."""
    means = _state_year_means(obs)
    yearly = means.groupBy(*METRIC, "year").agg(F.avg("value").alias("mean_value"),
                                                F.count(F.lit(1)).alias("n_states"))
    covered = yearly.groupBy(*METRIC).agg(F.count(F.lit(1)).alias("__years")).where(F.col("__years") >= min_years)
    return yearly.join(covered.select(*METRIC), METRIC, "left_semi").select(*METRIC, "year", "mean_value", "n_states")


def dataset_view_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend(read_table(spark, tables_dir, "observations"))

# Reference SQL (DuckDB dialect) for the yearly trend of metrics covering at least three years.
TREND_SQL = "WITH " + _obs_prelude() + r""",
sv AS (SELECT dataset_key, metric_name, year, state_abbr,
              CAST(sum(CAST(value AS DECIMAL(38,9))) / count(value) AS DOUBLE) AS v FROM obs_s
       WHERE strata_ok AND state_abbr IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
yr AS (SELECT dataset_key, metric_name, year, avg(v) AS mean_value, count(*) AS n_states FROM sv GROUP BY ALL),
keep AS (SELECT dataset_key, metric_name FROM yr GROUP BY ALL HAVING count(DISTINCT year) >= 3)
SELECT yr.* FROM yr JOIN keep ON yr.dataset_key = keep.dataset_key AND yr.metric_name = keep.metric_name
"""

# Reference SQL (DuckDB dialect) for the top and bottom ten states per metric at its latest year.
TOP_BOTTOM_SQL = "WITH " + _obs_prelude() + r""",
sv AS (SELECT dataset_key, metric_name, year, state_abbr,
              CAST(sum(CAST(value AS DECIMAL(38,9))) / count(value) AS DOUBLE) AS v FROM obs_s
       WHERE strata_ok AND state_abbr IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
ly AS (SELECT dataset_key, metric_name, max(year) AS year FROM sv GROUP BY ALL),
latest_sv AS (SELECT sv.* FROM sv JOIN ly ON sv.dataset_key = ly.dataset_key AND sv.metric_name = ly.metric_name
       AND sv.year = ly.year),
r AS (SELECT *, avg(v) OVER (PARTITION BY dataset_key, metric_name) AS mean_all,
             row_number() OVER (PARTITION BY dataset_key, metric_name ORDER BY v DESC, state_abbr) AS t,
             row_number() OVER (PARTITION BY dataset_key, metric_name ORDER BY v ASC, state_abbr) AS b FROM latest_sv)
SELECT dataset_key, metric_name, year, 'top' AS side, CAST(t AS INTEGER) AS position, state_abbr, v AS value, mean_all
FROM r WHERE t <= 10
UNION ALL
SELECT dataset_key, metric_name, year, 'bottom', CAST(b AS INTEGER), state_abbr, v, mean_all FROM r WHERE b <= 10
"""

# Reference SQL (DuckDB dialect) for the headline figure of every dataset metric.
KPIS_SQL = "WITH " + _obs_prelude() + r""",
p AS (SELECT *, upper(trim(state)) IN ('US', 'UNITED STATES', 'NATIONAL', 'U.S. TOTAL') AS national
      FROM obs_s WHERE strata_ok AND value IS NOT NULL),
meta AS (SELECT dataset_key, metric_name, max(year) AS year, max(unit) AS unit FROM p GROUP BY ALL),
lat AS (SELECT p.* FROM p JOIN meta ON p.dataset_key = meta.dataset_key AND p.metric_name = meta.metric_name
        AND p.year = meta.year),
ps AS (SELECT dataset_key, metric_name, state_abbr, avg(value) AS v FROM lat WHERE state_abbr IS NOT NULL GROUP BY ALL),
sa AS (SELECT dataset_key, metric_name, avg(v) AS state_mean, sum(v) AS state_sum FROM ps GROUP BY ALL),
na AS (SELECT dataset_key, metric_name, avg(value) AS national_mean FROM lat WHERE national GROUP BY ALL),
m AS (SELECT meta.*, coalesce(unit IN ('%', 'per 100k', 'score', 'stars'), false) OR contains(metric_name, 'rate')
             OR contains(metric_name, 'pct') OR contains(metric_name, 'per_capita') AS rate FROM meta)
SELECT m.dataset_key, m.metric_name, m.year,
       CASE WHEN rate THEN state_mean WHEN national_mean IS NOT NULL THEN national_mean ELSE state_sum END AS kpi,
       CASE WHEN rate THEN 'mean' WHEN national_mean IS NOT NULL THEN 'national_row' ELSE 'sum' END AS method
FROM m LEFT JOIN sa ON m.dataset_key = sa.dataset_key AND m.metric_name = sa.metric_name
LEFT JOIN na ON m.dataset_key = na.dataset_key AND m.metric_name = na.metric_name
"""
