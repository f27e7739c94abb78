"""Reading the weekly disease feed as it comes in: unusual weeks, and how complete the newest counts are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import area_state_code, states_values_sql
from ..functions.text import upper_trim
from ..sources.tables import read_table
from .outbreak import counting_rows


def whole_count(text: Column) -> Column:
    """Cases published as digits; null for '-' and any other text."""
    text = F.trim(text)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def outbreak_signals(notifiable: DataFrame) -> DataFrame:
    """Weeks in which a state has more cases of a disease than in any week of the year before.

    That year runs from the same week of the last year up to the week before. Weeks without a count are unknown: they
    neither signal nor count as past weeks.
    """
    cases = (counting_rows(notifiable).where(F.col("state_abbr").isNotNull()).withColumn("cases", whole_count(F.col("current_week")))
             .where(F.col("cases").isNotNull()).groupBy("state_abbr", "disease", F.col("mmwr_year").alias("year"), F.col("mmwr_week").alias("week"))
             .agg(F.sum("cases").alias("cases")))
    # Weeks end at 53, so a hundred steps of year * 100 + week span one year.
    past = Window.partitionBy("state_abbr", "disease").orderBy(F.col("year") * 100 + F.col("week")).rangeBetween(-100, -1)
    seen = cases.select("*", F.count(F.lit(1)).over(past).alias("past_weeks"), F.max("cases").over(past).alias("past_max"))
    return seen.withColumn("signal", F.col("cases") > F.col("past_max"))


def notifiable_outbreak_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outbreak_signals(read_table(spark, tables_dir, "notifiable_weekly"))


def reporting_delay(notifiable: DataFrame) -> DataFrame:
    """National cases of each disease and week as known 4 and 13 weeks after the week's first release, and now.

    For each state area the newest row published by then counts; text other than digits counts as no case.
    """
    week = ["mmwr_year", "mmwr_week"]
    released = notifiable.groupBy(*week).agg(F.min("published_at").alias("released"))  # one row for each week
    areas = notifiable.where(area_state_code("reporting_area").isNotNull()).withColumn("area", upper_trim("reporting_area"))
    version = F.struct("published_at", "cum_ytd_current", "current_week")

    def known(days: int) -> Column:
        return F.max(F.when(F.col("published_at") <= F.col("released") + F.expr(f"INTERVAL {days} DAYS"), version))

    def total(version: str) -> Column:
        return F.coalesce(F.sum(whole_count(F.col(f"{version}.current_week"))), F.lit(0))

    by_area = (areas.join(F.broadcast(released), week).groupBy("area", "disease", *week, "released")
               .agg(known(28).alias("v4"), known(91).alias("v13"), F.max(version).alias("now")))
    sums = by_area.groupBy("disease", F.col("mmwr_year").alias("year"), F.col("mmwr_week").alias("week"), "released").agg(
        total("v4").alias("cases_4w"), total("v13").alias("cases_13w"), total("now").alias("cases_now"))
    return sums.withColumn("complete_4w", F.when(F.col("cases_now") != 0, F.col("cases_4w") / F.col("cases_now")))


def notifiable_reporting_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting_delay(read_table(spark, tables_dir, "notifiable_weekly"))


_AREAS_SQL = f"""
areas AS (
  SELECT *, upper(trim(reporting_area)) AS area, coalesce(code, 'NY') AS state_abbr,
         CASE WHEN regexp_full_match(trim(current_week), '[0-9]+') THEN CAST(trim(current_week) AS BIGINT) END AS n
  FROM notifiable_weekly LEFT JOIN {states_values_sql()} ON upper(name) = upper(trim(reporting_area))
  WHERE code IS NOT NULL OR upper(trim(reporting_area)) = 'NEW YORK CITY')"""

# Reference SQL (DuckDB dialect) for the outbreak signals.
OUTBREAK_SIGNALS_SQL = f"""
WITH {_AREAS_SQL},
latest AS (
  SELECT * FROM areas QUALIFY row_number() OVER (PARTITION BY area, disease, mmwr_year, mmwr_week
    ORDER BY published_at DESC, cum_ytd_current DESC NULLS LAST, current_week DESC) = 1),
c AS (SELECT state_abbr, disease, mmwr_year AS year, mmwr_week AS week, CAST(sum(n) AS BIGINT) AS cases FROM latest WHERE n IS NOT NULL GROUP BY ALL)
SELECT c.*, count(p.cases) AS past_weeks, max(p.cases) AS past_max, c.cases > max(p.cases) AS signal
FROM c LEFT JOIN c p ON p.state_abbr = c.state_abbr AND p.disease = c.disease
  AND (p.year = c.year AND p.week < c.week OR p.year = c.year - 1 AND p.week >= c.week)
GROUP BY c.state_abbr, c.disease, c.year, c.week, c.cases
"""

# Reference SQL (DuckDB dialect) for the reporting delay.
REPORTING_DELAY_SQL = f"""
WITH {_AREAS_SQL},
r AS (SELECT mmwr_year, mmwr_week, min(published_at) AS released FROM notifiable_weekly GROUP BY ALL),
v AS (SELECT areas.*, released, d FROM areas JOIN r USING (mmwr_year, mmwr_week), (VALUES (28), (91), (999999)) AS t(d)),
k AS (
  SELECT * FROM v WHERE published_at <= released + to_days(d)
  QUALIFY row_number() OVER (PARTITION BY d, area, disease, mmwr_year, mmwr_week ORDER BY published_at DESC, cum_ytd_current DESC NULLS LAST, current_week DESC) = 1),
s AS (
  SELECT disease, mmwr_year AS year, mmwr_week AS week, released, coalesce(sum(n) FILTER (d = 28), 0)::BIGINT AS cases_4w,
         coalesce(sum(n) FILTER (d = 91), 0)::BIGINT AS cases_13w, coalesce(sum(n) FILTER (d = 999999), 0)::BIGINT AS cases_now
  FROM k GROUP BY ALL)
SELECT *, cases_4w / nullif(cases_now, 0) AS complete_4w FROM s
"""
