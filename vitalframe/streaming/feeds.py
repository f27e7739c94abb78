"""Streaming refresh jobs: notifiable upsert, wastewater latest revision, drug rollup, citation counts.

Every job takes an optional ``root``, where its batches and checkpoint live; calling it again with the same one resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import severity_band
from ..functions.numeric import exact_sum, half_even
from ..functions.text import upper_trim
from ..operators.ranking import pick_max
from ..plans.drugs import DRUG_SUMS, state_rows
from ..sources.sinks import publish, run_folder
from ..sources.tables import read_stream
from .incremental import reduced_batches

NOTIFIABLE_KEY = ["area", "mmwr_year", "mmwr_week", "disease"]
NOTIFIABLE_COLUMNS = NOTIFIABLE_KEY + ["current_week", "current_week_flag", "cum_ytd_current", "cum_ytd_previous",
                                       "published_at"]
# Newest publication wins; then the greater cumulative count (nulls lowest), then the greater weekly text.
NOTIFIABLE_ORDER = ["published_at", "cum_ytd_current", "current_week", "current_week_flag", "cum_ytd_previous"]


def latest_by_key(rows: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    best = pick_max(rows, keys, [F.col(c) for c in order], payload=[c for c in columns if c not in keys])
    return best.select(*columns)


def notifiable_latest(rows: DataFrame) -> DataFrame:
    return latest_by_key(rows, NOTIFIABLE_KEY, NOTIFIABLE_ORDER, NOTIFIABLE_COLUMNS)


def notifiable_stream_upsert(spark: SparkSession, tables_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The current notifiable table by key, kept from the weekly feed read as a stream."""
    stream = read_stream(spark, tables_dir, "notifiable_weekly", max_files_per_trigger)
    batches = reduced_batches(stream, lambda rows: notifiable_latest(rows.withColumn("area", upper_trim("reporting_area"))),
                              root or run_folder(spark, "notifiable_stream_upsert"))
    return publish(notifiable_latest(batches), "notifiable_current")


WASTEWATER_KEY = ["state", "week_end", "pathogen_target"]
WASTEWATER_COLUMNS = WASTEWATER_KEY + ["wval_pop_weighted_mean", "n_sites_reporting", "date_updated"]
WASTEWATER_ORDER = ["date_updated", "n_sites_reporting", "wval_pop_weighted_mean"]


def wastewater_latest(rows: DataFrame) -> DataFrame:
    return latest_by_key(rows, WASTEWATER_KEY, WASTEWATER_ORDER, WASTEWATER_COLUMNS)


def wastewater_stream_latest(spark: SparkSession, tables_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest revision of each (state, week, pathogen) wastewater value from the feed read as a stream."""
    stream = read_stream(spark, tables_dir, "wastewater", max_files_per_trigger)
    named = stream.where(F.col("state_territory").isNotNull()).withColumn("state", F.lower(F.trim("state_territory")))
    batches = reduced_batches(named, wastewater_latest, root or run_folder(spark, "wastewater_stream_latest"))
    return publish(wastewater_latest(batches), "wastewater_current")


SUM_COLUMNS = [dst for _, dst in DRUG_SUMS]


def drug_partials(drug: DataFrame) -> DataFrame:
    """Counts and exact sums for each state, year and drug code; suppressed rows have no code and add to no sum."""
    counted = ~F.col("suppressed")
    return state_rows(drug).groupBy("state", "year", F.when(counted, F.col("ndc")).alias("code")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("suppressed").alias("suppressed_records"),
        *[exact_sum(F.when(counted, F.col(src))).alias(dst) for src, dst in DRUG_SUMS])


def drug_utilization_stream_rollup(spark: SparkSession, tables_dir: str, root: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """State x year drug rollup maintained incrementally as quarterly files land."""
    stream = read_stream(spark, tables_dir, "drug_utilization", max_files_per_trigger)
    batches = reduced_batches(stream, drug_partials, root or run_folder(spark, "drug_utilization_stream_rollup"))
    sums = ["records", "suppressed_records", *SUM_COLUMNS]
    codes = batches.groupBy("state", "year", "code").agg(*[F.sum(c).alias(c) for c in sums])
    years = codes.groupBy("state", "year").agg(*[F.sum(c).alias(c) for c in sums], F.count("code").alias("distinct_ndc"))
    return publish(years.select(
        "state", "year", "records", "suppressed_records",
        *[half_even(F.coalesce(F.col(c), F.lit(0)), 2).cast("double").alias(c) for c in SUM_COLUMNS], "distinct_ndc"), "drug_rollup_current")


def citation_partials(deficiencies: DataFrame) -> DataFrame:
    """Citations of each facility by survey month and severity band."""
    return (deficiencies.where(F.col("survey_date").isNotNull())
            .groupBy(F.trunc(F.to_date("survey_date"), "month").alias("month"),
                     severity_band("scope_severity_code", default="Unknown").alias("band"), F.trim("ccn").alias("ccn"))
            .agg(F.count(F.lit(1)).alias("citations")))


def citations_monthly_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Citations and distinct facilities per survey month and band; late records still count."""
    stream = read_stream(spark, tables_dir, "deficiencies", max_files_per_trigger)
    batches = reduced_batches(stream, citation_partials, root or run_folder(spark, "citations_monthly_stream"))
    facilities = batches.groupBy("month", "band", "ccn").agg(F.sum("citations").alias("citations"))
    return publish(facilities.groupBy("month", "band").agg(F.sum("citations").alias("citations"), F.count("ccn").alias("facilities")),
                   "citations_current")


# Reference SQL (DuckDB dialect): the whole-table rule the notifiable stream must converge to.
NOTIFIABLE_CURRENT_SQL = r"""
SELECT area, mmwr_year, mmwr_week, disease, current_week, current_week_flag, cum_ytd_current, cum_ytd_previous,
       published_at
FROM (SELECT *, upper(trim(reporting_area)) AS area FROM notifiable_weekly)
QUALIFY row_number() OVER (PARTITION BY area, mmwr_year, mmwr_week, disease
                           ORDER BY published_at DESC NULLS LAST, cum_ytd_current DESC NULLS LAST,
                                    current_week DESC NULLS LAST, current_week_flag DESC NULLS LAST,
                                    cum_ytd_previous DESC NULLS LAST) = 1
"""

# Reference SQL (DuckDB dialect): the whole-table rule the wastewater stream must converge to.
WASTEWATER_LATEST_SQL = r"""
SELECT state, week_end, pathogen_target, wval_pop_weighted_mean, n_sites_reporting, date_updated
FROM (SELECT *, lower(trim(state_territory)) AS state FROM wastewater WHERE state_territory IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY state, week_end, pathogen_target
                           ORDER BY date_updated DESC NULLS LAST, n_sites_reporting DESC NULLS LAST,
                                    wval_pop_weighted_mean DESC NULLS LAST) = 1
"""
