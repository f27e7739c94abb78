"""Declared schemas of the landed feeds and a reader that applies them.

Reading with a declared schema means a drifted or partially typed file fails loudly (or yields nulls
for missing columns) instead of silently changing column types, and spares schema inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "catalog": (
        "dataset_key string, name string, agency string, category string, granularity string, "
        "storage_location string, parquet_path string, year_start int, year_end int, refresh_schedule string, "
        "last_refreshed timestamp_ntz, row_count bigint, contributor string, status string, created_at timestamp_ntz"
    ),
    "observations": (
        "obs_id bigint, dataset_key string, state string, county string, granularity string, year int, month int, "
        "metric_name string, metric_value string, unit string, sex string, race string, age_group string, notes string"
    ),
    "facilities": (
        "ccn string, provider_name string, provider_address string, city_town string, state string, zip_code string, "
        "county_name string, ownership_type string, certified_beds int, avg_residents_per_day string, "
        "overall_rating string, processing_date timestamp_ntz"
    ),
    "deficiencies": (
        "ccn string, survey_date timestamp_ntz, survey_type string, scope_severity_code string, "
        "deficiency_prefix string, deficiency_tag_number int, deficiency_description string, "
        "deficiency_corrected string, correction_date timestamp_ntz, inspection_cycle int"
    ),
    "penalties": (
        "ccn string, penalty_date timestamp_ntz, penalty_type string, fine_amount double, "
        "payment_denial_start_date timestamp_ntz, payment_denial_length_days int"
    ),
    "citation_codes": "deficiency_prefix string, deficiency_tag_number int, deficiency_description string",
    "snf_measures": (
        "ccn string, measure_code string, score string, state string, footnote string, measure_period string"
    ),
    "prescribers": (
        "npi bigint, last_org_name string, first_name string, state string, state_fips string, specialty string, "
        "tot_clms bigint, tot_30day_fills double, tot_drug_cst double, tot_day_suply bigint, tot_benes bigint, "
        "ge65_tot_clms bigint, ge65_tot_drug_cst double, brnd_tot_clms bigint, gnrc_tot_clms bigint, "
        "opioid_tot_clms bigint, opioid_tot_drug_cst double, opioid_prscrbr_rate double, antbtc_tot_clms bigint, "
        "bene_avg_age double, bene_avg_risk_scre double"
    ),
    "drug_utilization": (
        "utilization_type string, state string, ndc string, labeler_code string, product_code string, "
        "package_size string, year int, quarter int, suppression_used string, product_name string, "
        "units_reimbursed double, number_of_prescriptions double, total_amount_reimbursed double, "
        "medicaid_amount_reimbursed double, non_medicaid_amount_reimbursed double"
    ),
    "notifiable_weekly": (
        "reporting_area string, mmwr_year int, mmwr_week int, disease string, current_week string, "
        "current_week_flag string, cum_ytd_current bigint, cum_ytd_previous bigint, published_at timestamp_ntz"
    ),
    "wastewater": (
        "state_territory string, week_end timestamp_ntz, pathogen_target string, wval_pop_weighted_mean double, "
        "n_sites_reporting int, date_updated timestamp_ntz"
    ),
    "advisories": (
        "han_number string, issue_date timestamp_ntz, message_type string, title string, summary string, "
        "pathogen_mentions string, geographic_mentions string, source_url string"
    ),
    "funding": (
        "record_id bigint, feed string, year int, state string, amount_usd double, recipient_id string, "
        "manufacturer_id string, nature string, payment_date string, institute_code string, institute_abbrev string"
    ),
    "counties": (
        "county_fips string, state string, county_name string, population bigint, "
        "outcomes array<struct<condition: string, county_rate: double, state_rate: double>>, "
        "physicians array<struct<specialty: string, activity_category: string, hours_bucket: string, estimated_count: bigint>>"
    ),
    "report_cells": "report_id string, sheet string, row_no int, col_no int, value string, year int, state string",
    "facility_extract": "record_id bigint, name string, city string, state string, phone string, service_text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# Raw feeds that a publication run lands and profiles (the registry itself excluded).
RAW_FEEDS = [
    "observations", "facilities", "deficiencies", "penalties", "snf_measures", "prescribers",
    "drug_utilization", "notifiable_weekly", "wastewater", "advisories",
]


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table: ``<dir>/<name>.parquet`` (a file or a folder of part files)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema (unknown tables fall back to the file schema)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """Path a file stream watches for a feed.

    A feed stored as a folder is watched as is; a feed landed as sibling files
    (``name.parquet``, ``name-2025w07.parquet``, ...) is watched through a glob over its prefix.
    """
    path = table_path(tables_dir, name)
    if os.path.isdir(path):
        return path
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the appended files of a feed with its fixed schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(tables_dir, name))


def read_csv(spark: SparkSession, path: str, columns: list[str] | None = None, sep: str = ",",
             encoding: str | None = None, drop_malformed: bool = False) -> DataFrame:
    """Read published CSV with every column as text (numbers are parsed explicitly later).

    A byte-order mark is stripped from the header names, columns can be pruned, the delimiter
    overridden (e.g. '|'), and malformed lines dropped instead of failing the job.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("sep", sep)
    if encoding:
        reader = reader.option("encoding", encoding)
    if drop_malformed:
        reader = reader.option("mode", "DROPMALFORMED")
    df = reader.csv(path)
    df = df.toDF(*[c.lstrip("﻿").strip() for c in df.columns])
    return df.select(*columns) if columns else df
