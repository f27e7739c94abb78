"""Published report workbooks, landed cell by cell, as tidy rows.

Rows and columns count from 0. A workbook's cells are put back together row by row, so a sheet may be of any length and
an absent cell is simply null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.display import rule_parse, slug
from ..functions.numeric import strict_number
from ..sources.tables import read_table

SEX_OF_SHEET = {"Males": "male", "Females": "female"}
# Wording in the age labels, and the band that it stands for.
AGE_RULES = [("less than 65", "lt65"), ("<65", "lt65"), ("65 years and over", "ge65"), ("65 years and older", "ge65"), ("65 and over", "ge65"), ("65+", "ge65")]


def sheet_rows(cells: DataFrame) -> DataFrame:
    """One row for each row of a sheet: its ``cells`` by column number, and the year and state of its first cell.

    Repeated cells count once; should they differ, the greatest value stays.
    """
    place = ["report_id", "sheet", "row_no"]
    once = cells.groupBy(*place, "col_no").agg(F.max(F.struct("value", "year", "state")).alias("cell"))
    first = F.max(F.when(F.col("col_no") == 0, F.col("cell")))
    by_column = F.map_from_entries(F.collect_list(F.struct("col_no", "cell.value")))
    return once.groupBy(*place).agg(by_column.alias("cells"), first.alias("first")).select(*place, "cells", "first.year", "first.state")


def age_band(label: Column) -> Column:
    """'all', 'lt65' or 'ge65' from an age label that may name the sheet's sex first; null for other ages."""
    text = F.trim(F.regexp_replace(F.lower(F.trim(label)), "^(fe)?males", ""))
    return F.when((text == "") | text.startswith("all"), "all").otherwise(rule_parse(text, AGE_RULES))


def two_level_tables(cells: DataFrame) -> DataFrame:
    """Prevalence by state, sex, age band and condition from sheets with ages in row 3 and conditions in row 4.

    Age labels stand in merged cells: each holds up to the next one to its right. An empty label means all ages. Columns
    without a known age band or condition are skipped; a state's cell without a number stays as null.
    """
    rows = sheet_rows(cells.where(F.col("sheet").isin(list(SEX_OF_SHEET))))
    sheet = ["report_id", "sheet"]
    ages = rows.where("row_no = 3").select(*sheet, F.filter(F.map_entries("cells"), lambda c: c["value"].isNotNull()).alias("ages"))
    columns = (rows.where("row_no = 4").join(ages, sheet).select(*sheet, "ages", F.explode("cells").alias("col_no", "label")).where("col_no >= 2")
               .select(*sheet, "col_no", slug("label").alias("condition"),
                       age_band(F.array_max(F.filter("ages", lambda c: c["key"] <= F.col("col_no")))["value"]).alias("age_band"))
               .where(F.col("age_band").isNotNull() & (F.col("condition") != "")))
    header = columns.groupBy(*sheet).agg(F.collect_list(F.struct("col_no", "age_band", "condition")).alias("columns"))
    first, second = F.col("cells")[0], F.col("cells")[1]
    states = rows.where((F.col("row_no") >= 6) & first.isNotNull()).join(header, sheet)
    sex = F.lit(None)
    for name, value in SEX_OF_SHEET.items():
        sex = F.when(F.col("sheet") == name, value).otherwise(sex)
    return (states.select("*", F.inline("columns"))
            .select("report_id", "year", F.trim(first).alias("state"), F.coalesce(F.trim(second), F.lit("")).alias("state_fips"), sex.alias("sex"),
                    "age_band", "condition", strict_number(F.col("cells")[F.col("col_no")]).alias("prevalence_pct")))


def report_tables_two_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return two_level_tables(read_table(spark, tables_dir, "report_cells"))


def published_estimate(cell: Column) -> Column:
    """Value and unit of a published figure: struct(value, unit).

    Footnote marks after the figure are cut. ``unit`` is percent or value, suppressed where nothing or '--' is left, and
    unparsed for any other text.
    """
    text = F.trim(F.regexp_replace(cell, r"[^0-9.,%-]+\z", ""))
    percent = text.endswith("%")
    number = strict_number(F.regexp_replace(text, r"%\z|[,$]", ""))
    hidden = text.isin("", "--")
    unit = F.when(hidden, "suppressed").when(number.isNull(), "unparsed").when(percent, "percent").otherwise("value")
    return F.struct(F.when(~hidden, number).alias("value"), F.when(cell.isNotNull(), unit).alias("unit"))


def estimates_with_error(cells: DataFrame) -> DataFrame:
    """State estimates with their standard error from the sheets 'Table II', whose columns change places.

    The header in row 1 tells the columns: 'Total' (column 2 if there is none) and 'Std. Err. Total'. Rows without a table
    number or an indicator, such as source notes, are left out.
    """
    rows = sheet_rows(cells.where("sheet = 'Table II'"))

    def column_of(heading) -> Column:
        found = F.filter(F.map_entries("cells"), heading)
        return F.array_min(F.transform(found, lambda c: c["key"]))

    header = rows.where("row_no = 1").select(
        "report_id", column_of(lambda c: c["value"] == "Total").alias("value_at"), column_of(lambda c: F.trim(c["value"]) == "Std. Err. Total").alias("error_at"))
    raw, error = F.col("cells")[F.coalesce("value_at", F.lit(2))], F.col("cells")[F.col("error_at")]
    body = rows.where((F.col("row_no") >= 2) & F.col("cells")[0].isNotNull() & F.col("cells")[1].isNotNull()).join(header, "report_id", "left")
    estimate = published_estimate(raw)
    return body.select("report_id", "row_no", "year", "state", F.trim(F.col("cells")[0]).alias("table_no"), F.trim(F.col("cells")[1]).alias("indicator"),
                       estimate["value"].alias("value"), published_estimate(error)["value"].alias("std_error"), estimate["unit"].alias("unit"), raw.alias("raw_value"))


def report_estimates_with_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates_with_error(read_table(spark, tables_dir, "report_cells"))


# Reference SQL (DuckDB dialect) for the two-level sheets.
TWO_LEVEL_SQL = r"""
WITH cells AS (SELECT DISTINCT * FROM report_cells WHERE sheet IN ('Males', 'Females')),
heads AS (
  SELECT c.report_id, c.sheet, c.col_no,
         regexp_replace(regexp_replace(lower(trim(c.value)), '\s+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS condition,
         (SELECT arg_max(trim(regexp_replace(lower(trim(a.value)), '^(fe)?males', '')), a.col_no) FROM cells a
          WHERE a.report_id = c.report_id AND a.sheet = c.sheet AND a.row_no = 3 AND a.col_no <= c.col_no AND a.value IS NOT NULL) AS age
  FROM cells c WHERE c.row_no = 4 AND c.col_no >= 2 AND c.value IS NOT NULL),
bands AS (
  SELECT *, CASE WHEN age = '' OR age LIKE 'all%' THEN 'all' WHEN age LIKE '%less than 65%' OR age LIKE '%<65%' THEN 'lt65'
                 WHEN regexp_matches(age, '65 years and over|65 years and older|65 and over|65\+') THEN 'ge65' END AS age_band
  FROM heads WHERE condition <> ''),
states AS (SELECT * FROM cells WHERE row_no >= 6 AND col_no = 0 AND value IS NOT NULL)
SELECT s.report_id, s.year, trim(s.value) AS state, coalesce(trim(f.value), '') AS state_fips,
       CASE s.sheet WHEN 'Males' THEN 'male' ELSE 'female' END AS sex, age_band, condition,
       CASE WHEN regexp_full_match(trim(v.value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(v.value) AS DOUBLE) END AS prevalence_pct
FROM states s JOIN bands b ON b.report_id = s.report_id AND b.sheet = s.sheet AND age_band IS NOT NULL
LEFT JOIN cells f ON f.report_id = s.report_id AND f.sheet = s.sheet AND f.row_no = s.row_no AND f.col_no = 1
LEFT JOIN cells v ON v.report_id = s.report_id AND v.sheet = s.sheet AND v.row_no = s.row_no AND v.col_no = b.col_no
"""
