"""The whole public record of a nursing home in one row: citations, penalties and quality measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import severity
from ..functions.text import clean_text, repair_ccn, upper_trim, zero_pad
from ..sources.sinks import publish
from ..sources.tables import read_table


def citation_code(prefix: str = "deficiency_prefix", tag: str = "deficiency_tag_number") -> Column:
    """Prefix letter and tag number in four digits, such as F0689."""
    return F.concat(upper_trim(prefix), zero_pad(F.col(tag).cast("string"), 4))


def entries(rows: DataFrame, name: str, fields: list[str], newest_first: bool) -> DataFrame:
    """One list for each facility. Newest entries stand first and undated ones last; ties, and lists without a date, follow
    the fields in their order, nulls last."""
    order = []
    for i, field in enumerate(fields):
        value = -F.unix_micros(F.col(field).cast("timestamp")) if newest_first and i == 0 else F.col(field)
        order += [F.col(field).isNull().alias(f"no_{i}"), value.alias(f"by_{i}")]
    listed = F.array_sort(F.collect_list(F.struct(*order, F.struct(*fields).alias("entry"))))
    return rows.groupBy(repair_ccn("ccn").alias("code")).agg(F.transform(listed, lambda e: e["entry"]).alias(name))


def facility_records(facilities: DataFrame, deficiencies: DataFrame, citation_codes: DataFrame, penalties: DataFrame, measures: DataFrame) -> DataFrame:
    """Each facility with its lists of citations, penalties and measures, which are empty if it has none."""
    wording = citation_codes.groupBy(citation_code().alias("code")).agg(F.max(F.trim("deficiency_description")).alias("standard"))
    citations = (deficiencies.withColumn("code", citation_code()).join(wording, "code", "left")
                 .select("ccn", "survey_date", "code", clean_text(F.coalesce("standard", "deficiency_description")).alias("description"),
                         severity("scope_severity_code").alias("severity")))
    lists = {
        "citations": entries(citations, "citations", ["survey_date", "code", "description", "severity"], True),
        "penalties": entries(penalties, "penalties", ["penalty_date", "penalty_type", "fine_amount", "payment_denial_length_days"], True),
        "measures": entries(measures, "measures", ["measure_code", "score"], False)}
    records = facilities.select("ccn", "provider_name", "state", repair_ccn("ccn").alias("code"))
    for name, found in lists.items():
        records = records.join(found, "code", "left").withColumn(name, F.coalesce(name, F.array().cast(found.schema[name].dataType)))
    return records.select("ccn", "provider_name", "state", *lists)


def facility_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the records sorted by ccn, so that a lookup reads one file's row group, and returns the stored copy."""
    tables = (read_table(spark, tables_dir, name) for name in ("facilities", "deficiencies", "citation_codes", "penalties", "snf_measures"))
    return publish(facility_records(*tables), "facility_records", sort_by=["ccn"])
