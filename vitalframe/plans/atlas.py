"""County workforce atlas: where physicians are scarce, and where preventable hospital stays are frequent.

The physician lists name a person once for each activity. Only patient care counts, which also keeps people from being
counted several times. Missing populations (null or not positive) give no rates and add nothing to a state's population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import per_100k, safe_ratio
from ..functions.text import strip_county
from ..sources.tables import read_table


def _patient_care(counties: DataFrame) -> DataFrame:
    """One row for each county and specialty with patient-care physicians."""
    entries = counties.select("county_fips", "state", F.inline("physicians"))
    return (entries.where((F.col("activity_category") == "Patient Care") & F.col("estimated_count").isNotNull())
            .groupBy("county_fips", "state", "specialty").agg(F.sum("estimated_count").alias("physicians")))


def _populations(counties: DataFrame) -> DataFrame:
    """Known population of each county and of its state."""
    known = F.when(F.col("population") > 0, F.col("population"))
    return counties.select("county_fips", known.alias("population"), F.sum(known).over(Window.partitionBy("state")).alias("state_population"))


def specialty_supply_gap(counties: DataFrame) -> DataFrame:
    """Patient-care physicians per 100,000 residents by county and specialty, against the whole state.

    The state's rate counts the residents of all its counties, also those without the specialty.
    """
    supply = _patient_care(counties).join(_populations(counties), "county_fips")
    # At most one row for each county of the state.
    in_state = F.sum("physicians").over(Window.partitionBy("state", "specialty"))
    rates = supply.select("county_fips", "specialty", "state", "physicians", per_100k("physicians", "population").alias("per_100k"),
                          per_100k(in_state, "state_population").alias("state_per_100k"))
    return rates.withColumn("under_supplied", F.col("per_100k") < F.col("state_per_100k"))


def atlas_specialty_supply_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return specialty_supply_gap(read_table(spark, tables_dir, "counties"))


def supply_and_outcomes(counties: DataFrame) -> DataFrame:
    """Each county's physician supply and its rate of preventable stays by condition, both against the state.

    ``quadrant`` is null where a rate is missing. A county without any outcome has one row without a condition.
    """
    total = _patient_care(counties).groupBy("county_fips").agg(F.sum("physicians").alias("physicians"))
    places = (counties.select("county_fips", "state", strip_county("county_name").alias("county")).join(_populations(counties), "county_fips")
              .join(total, "county_fips", "left").withColumn("physicians", F.coalesce("physicians", F.lit(0))))
    in_state = F.sum("physicians").over(Window.partitionBy("state"))
    places = places.select("county_fips", "state", "county", per_100k("physicians", "population").alias("supply_per_100k"),
                           per_100k(in_state, "state_population").alias("state_supply_per_100k"))
    rates = counties.select("county_fips", F.inline("outcomes"))
    low, worse = F.col("supply_per_100k") < F.col("state_supply_per_100k"), F.col("county_rate") > F.col("state_rate")
    quadrant = F.when(low.isNotNull() & worse.isNotNull(), F.concat(
        F.when(low, "low supply").otherwise("high supply"), F.when(worse, ", worse outcome").otherwise(", better outcome")))
    return places.join(rates, "county_fips", "left").select(
        *places.columns, "condition", "county_rate", "state_rate", (F.col("county_rate") - F.col("state_rate")).alias("outcome_gap"),
        safe_ratio("county_rate", "state_rate").alias("outcome_vs_state"), low.alias("low_supply"), quadrant.alias("quadrant"))


def atlas_supply_outcome_quadrant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply_and_outcomes(read_table(spark, tables_dir, "counties"))


def priority_counties(atlas: DataFrame) -> DataFrame:
    """Counties ranked within their state: those of low supply first, then by their widest outcome gap.

    One row for each county, with the condition of the widest gap. Counties without any rate come last.
    """
    gap = F.max(F.when(F.col("outcome_gap").isNotNull(), F.struct("outcome_gap", "condition")))
    counties = (atlas.groupBy("state", "county_fips", "county", "supply_per_100k", "state_supply_per_100k", "low_supply")
                .agg(gap.alias("widest")).select("*", "widest.*").drop("widest"))
    order = Window.partitionBy("state").orderBy(F.desc_nulls_last("low_supply"), F.desc_nulls_last("outcome_gap"), "county_fips")
    return counties.withColumn("priority", F.row_number().over(order))


def atlas_priority_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return priority_counties(supply_and_outcomes(read_table(spark, tables_dir, "counties")))


# Reference SQL (DuckDB dialect) for the supply by specialty.
SPECIALTY_SUPPLY_SQL = """
WITH entries AS (SELECT county_fips, state, unnest(physicians) AS p FROM counties),
care AS (
  SELECT county_fips, state, p.specialty AS specialty, sum(p.estimated_count)::BIGINT AS physicians
  FROM entries WHERE p.activity_category = 'Patient Care' AND p.estimated_count IS NOT NULL GROUP BY ALL),
known AS (SELECT county_fips, state, CASE WHEN population > 0 THEN population END AS population FROM counties),
states AS (SELECT state, sum(population) AS state_population FROM known GROUP BY state),
totals AS (SELECT state, specialty, sum(physicians) AS state_physicians FROM care GROUP BY state, specialty),
rates AS (
  SELECT care.*, care.physicians / known.population * 100000 AS per_100k, state_physicians / state_population * 100000 AS state_per_100k
  FROM care JOIN known USING (county_fips) JOIN states ON states.state = care.state
  JOIN totals ON totals.state = care.state AND totals.specialty IS NOT DISTINCT FROM care.specialty)
SELECT county_fips, specialty, state, physicians, per_100k, state_per_100k, per_100k < state_per_100k AS under_supplied FROM rates
"""
