"""Nursing-home accountability: citations, severity bands, penalties and quality against medians.

All facility-level results share one rule set: facility codes are repaired (trimmed, a 5-character
code regains its leading zero) and the reporting window is the three calendar years before the
latest inspection in the citation feed (anchored on the data, never on the wall clock).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import BAND_ORDER, severity, severity_band
from ..functions.numeric import exact_mean_sql, half_even, stable_mean, strict_number
from ..functions.text import clean_text, repair_ccn, upper_trim, zero_pad
from ..operators.aggregates import category_shares
from ..operators.medians import group_medians
from ..operators.periods import data_max
from ..operators.ranking import ordinal_position
from ..sources.tables import read_table

WINDOW = "3 YEARS"

# Quality measures of the facility report: (measure code, lower value is better).
QUALITY_MEASURES = [
    ("S_004_01_PPR_PD_RSRR", True),
    ("S_005_02_DTC_RS_RATE", False),
    ("S_006_01_MSPB_SCORE", True),
    ("S_039_01_HAI_RS_RATE", True),
    ("S_007_02_OBS_RATE", False),
]


def window_start(deficiencies: DataFrame) -> Column:
    """Scalar: latest survey_date of the citation feed minus three calendar years (Feb 29 -> Feb 28)."""
    return data_max(deficiencies, "survey_date") - F.expr(f"INTERVAL {WINDOW}")


def recent_citations(deficiencies: DataFrame) -> DataFrame:
    """Citations in the window with repaired ccn, severity letter and harm band."""
    start = window_start(deficiencies)
    return (deficiencies.where(F.col("survey_date") >= start)
            .select(repair_ccn("ccn").alias("ccn"), "survey_date",
                    severity("scope_severity_code").alias("severity"),
                    severity_band("scope_severity_code").alias("band"),
                    "deficiency_prefix", "deficiency_tag_number", "deficiency_description"))


def facility_states(facilities: DataFrame) -> DataFrame:
    """(ccn, state) of the register, state trimmed and upper-cased."""
    return facilities.select(repair_ccn("ccn").alias("ccn"), upper_trim("state").alias("state"))


def with_medians(rows: DataFrame, measure: str, value: str) -> DataFrame:
    """Adds the median of ``value`` over the row's state and over the nation, for each ``measure``.

    The state median of rows without a state is taken over those rows.
    """
    levels = F.explode(F.array(F.struct(F.lit(True).alias("national"), F.lit(None).cast("string").alias("area")),
                               F.struct(F.lit(False).alias("national"), F.col("state").alias("area"))))
    medians = group_medians(rows.select(measure, value, levels.alias("level")).select(measure, value, "level.*"), [measure, "national", "area"], value, "median")
    # One row for each measure and state, and one for each measure.
    nation = medians.where("national").select(F.col(measure).alias("nation_measure"), F.col("median").alias("national_median"))
    states = medians.where("not national").select(F.col(measure).alias("state_measure"), "area", F.col("median").alias("state_median"))
    return (rows.join(F.broadcast(nation), F.col(measure) == F.col("nation_measure"), "left")
            .join(F.broadcast(states), (F.col(measure) == F.col("state_measure")) & F.col("state").eqNullSafe(F.col("area")), "left"))


def band_shares_vs_median(facilities: DataFrame, deficiencies: DataFrame) -> DataFrame:
    """Share of each facility's recent banded citations per band, against state and national medians."""
    cites = recent_citations(deficiencies).where(F.col("band").isNotNull())
    shares = category_shares(cites, ["ccn"], "band", BAND_ORDER)
    states = facility_states(facilities)
    per_fac = shares.join(states, "ccn", "left")
    out = with_medians(per_fac, "band", "share")
    return out.select("ccn", "state", "band", F.col("share").cast("double").alias("share"),
                      "state_median", "national_median")


def acct_band_shares_vs_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return band_shares_vs_median(read_table(spark, tables_dir, "facilities"),
                                 read_table(spark, tables_dir, "deficiencies"))


def header(facilities: DataFrame, deficiencies: DataFrame, penalties: DataFrame) -> DataFrame:
    """One row per facility: identity, occupancy, star rating, 3-year citation and penalty counts."""
    start = window_start(deficiencies)
    cites = (recent_citations(deficiencies).groupBy("ccn")
             .agg(F.count(F.lit(1)).alias("citations_3y"),
                  F.count_if(F.col("band") == "Immediate jeopardy").alias("ij_3y")))
    ptype = F.lower(F.trim("penalty_type"))
    pens = (penalties.where(F.col("penalty_date") >= start)
            .select(repair_ccn("ccn").alias("ccn"), ptype.alias("ptype"), "fine_amount")
            .groupBy("ccn")
            .agg(F.sum(F.when(F.col("ptype") == "fine", F.col("fine_amount"))).alias("fines_3y"),
                 F.count_if(F.col("ptype") == "payment denial").alias("denials_3y")))
    beds = F.col("certified_beds")
    residents = strict_number("avg_residents_per_day")
    rating = strict_number("overall_rating")
    fac = facilities.select(
        repair_ccn("ccn").alias("ccn"),
        clean_text("provider_name").alias("name"),
        "state", "ownership_type", "certified_beds",
        half_even(F.when(beds.isNotNull() & (beds != 0), F.try_divide(residents, beds) * 100.0), 1).alias("occupancy_pct"),
        F.when(rating.isin(1.0, 2.0, 3.0, 4.0, 5.0), rating.cast("int")).alias("rating"),
    )
    out = fac.join(cites, "ccn", "left").join(pens, "ccn", "left")
    return out.select(
        "ccn", "name", "state", "ownership_type", "certified_beds", "occupancy_pct", "rating",
        F.coalesce("citations_3y", F.lit(0)).cast("bigint").alias("citations_3y"),
        F.coalesce("ij_3y", F.lit(0)).cast("bigint").alias("ij_3y"),
        F.coalesce("fines_3y", F.lit(0.0)).cast("double").alias("fines_3y"),
        F.coalesce("denials_3y", F.lit(0)).cast("bigint").alias("denials_3y"),
    )


def acct_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header(read_table(spark, tables_dir, "facilities"), read_table(spark, tables_dir, "deficiencies"),
                  read_table(spark, tables_dir, "penalties"))


def standard_texts(citation_codes: DataFrame) -> DataFrame:
    """One standard text per (prefix, tag): the greatest trimmed wording when an edition repeats it."""
    return (citation_codes
            .select(upper_trim("deficiency_prefix").alias("prefix"),
                    F.col("deficiency_tag_number").alias("tag"),
                    F.trim("deficiency_description").alias("std_text"))
            .groupBy("prefix", "tag").agg(F.max("std_text").alias("std_text")))


def citation_timeline(deficiencies: DataFrame, citation_codes: DataFrame) -> DataFrame:
    """Each citation in the window with its decoded code, standard description and band."""
    cites = recent_citations(deficiencies).select(
        "ccn", "survey_date", "severity", "band", upper_trim("deficiency_prefix").alias("prefix"),
        F.col("deficiency_tag_number").alias("tag"), "deficiency_description")
    # The code table has a fixed size (a few hundred rows), so broadcasting it is bounded.
    decoded = cites.join(F.broadcast(standard_texts(citation_codes)), ["prefix", "tag"], "left")
    code = F.when(F.col("tag").isNull(), F.col("prefix")).otherwise(
        F.concat(F.col("prefix"), zero_pad(F.col("tag").cast("string"), 4)))
    return decoded.select(
        "ccn", "survey_date", code.alias("code"),
        clean_text(F.coalesce("std_text", "deficiency_description")).alias("description"),
        "severity", "band")


def acct_citation_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citation_timeline(read_table(spark, tables_dir, "deficiencies"),
                             read_table(spark, tables_dir, "citation_codes"))


def penalty_record(penalties: DataFrame, deficiencies: DataFrame) -> DataFrame:
    """Penalties in the window with type and a display text for the fine amount or denial length."""
    start = window_start(deficiencies)
    t = F.trim("penalty_type")
    lt = F.lower(t)
    amount = F.when(F.col("fine_amount").isNotNull(),
                    F.concat(F.lit("$"), F.format_number(F.bround("fine_amount", 0), 0)))
    days = F.when(F.col("payment_denial_length_days").isNotNull(),
                  F.concat(F.col("payment_denial_length_days").cast("string"), F.lit(" days")))
    return (penalties.where(F.col("penalty_date") >= start)
            .select(repair_ccn("ccn").alias("ccn"), "penalty_date",
                    F.when(lt == "fine", F.lit("Fine")).when(lt == "payment denial", F.lit("Payment Denial"))
                    .otherwise(t).alias("type"),
                    F.when(lt == "fine", amount).when(lt == "payment denial", days).alias("amount_text")))


def acct_penalty_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalty_record(read_table(spark, tables_dir, "penalties"), read_table(spark, tables_dir, "deficiencies"))


def quality_vs_median(snf_measures: DataFrame, facilities: DataFrame) -> DataFrame:
    """Facility quality measures against state and national medians, direction-aware."""
    directions = snf_measures.sparkSession.createDataFrame(QUALITY_MEASURES, "measure_code string, lower_is_better boolean")
    vals = (snf_measures
            .select(repair_ccn("ccn").alias("ccn"), "measure_code", strict_number("score").alias("value"))
            .where(F.col("value").isNotNull())
            .join(F.broadcast(directions), "measure_code"))
    vals = vals.join(facility_states(facilities), "ccn", "left")
    out = with_medians(vals, "measure_code", "value")
    better = F.when(F.col("lower_is_better"), F.col("value") < F.col("national_median")).otherwise(
        F.col("value") > F.col("national_median"))
    return out.select("ccn", "measure_code", "state", "value", "state_median", "national_median", better.alias("better"))


def acct_quality_vs_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_vs_median(read_table(spark, tables_dir, "snf_measures"), read_table(spark, tables_dir, "facilities"))


def orphans(deficiencies: DataFrame, facilities: DataFrame) -> DataFrame:
    """Citation facility codes (after repair) that the facility register does not hold."""
    known = facilities.select(repair_ccn("ccn").alias("ccn"))
    # Aggregate per facility first: the anti-join then sees one row per code, however skewed the citations.
    per_ccn = (deficiencies.select(repair_ccn("ccn").alias("ccn"), "survey_date").groupBy("ccn")
               .agg(F.count(F.lit(1)).alias("rows"), F.min("survey_date").alias("first_survey"),
                    F.max("survey_date").alias("last_survey")))
    return per_ccn.join(known, "ccn", "left_anti")


def orphan_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans(read_table(spark, tables_dir, "deficiencies"), read_table(spark, tables_dir, "facilities"))


def repeat_citations(deficiencies: DataFrame) -> DataFrame:
    """Violations that a facility was cited for on two days or more, and whether it was cited anew after it reported a fix.

    Several citations of one day count once. A correction dated before its own survey is a typing error and ignored.
    """
    day, fixed, letter = F.to_date("survey_date"), F.to_date("correction_date"), severity("scope_severity_code")
    code = F.concat(upper_trim("deficiency_prefix"), zero_pad(F.col("deficiency_tag_number").cast("string"), 4))
    days = (deficiencies.where(F.col("survey_date").isNotNull())
            .groupBy(repair_ccn("ccn").alias("ccn"), code.alias("code"), day.alias("day"))
            .agg(F.max(F.when(severity_band(letter).isNotNull(), letter)).alias("worst"), F.min(F.when(fixed >= day, fixed)).alias("fixed")))
    # At most one row for each day.
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy("ccn", "code").orderBy("day")))
    return (days.withColumn("gap", gap).groupBy("ccn", "code")
            .agg(F.count(F.lit(1)).alias("days_cited"), F.min("day").alias("first_cited"), F.max("day").alias("last_cited"),
                 F.min("gap").alias("shortest_gap_days"), F.max("worst").alias("worst_severity"),
                 F.coalesce(F.min("fixed") < F.max("day"), F.lit(False)).alias("recited_after_fix"))
            .where(F.col("days_cited") >= 2))


def acct_repeat_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_citations(read_table(spark, tables_dir, "deficiencies"))


# Reference SQL (DuckDB dialect) for repeated citations.
REPEAT_CITATIONS_SQL = """
WITH d AS (
  SELECT CASE WHEN length(trim(ccn)) = 5 THEN '0' || trim(ccn) ELSE trim(ccn) END AS ccn,
         upper(trim(deficiency_prefix)) || lpad(CAST(deficiency_tag_number AS VARCHAR), 4, '0') AS code, CAST(survey_date AS DATE) AS day,
         CASE WHEN upper(trim(scope_severity_code)) BETWEEN 'A' AND 'L' AND length(trim(scope_severity_code)) = 1 THEN upper(trim(scope_severity_code)) END AS sev,
         CAST(correction_date AS DATE) AS fixed
  FROM deficiencies WHERE survey_date IS NOT NULL),
g AS (SELECT DISTINCT ccn, code, day FROM d),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY ccn, code ORDER BY day) AS gap FROM g),
t AS (SELECT ccn, code, count(*) AS days_cited, min(day) AS first_cited, max(day) AS last_cited, min(gap) AS shortest_gap_days FROM gaps GROUP BY ccn, code)
SELECT t.*, (SELECT max(sev) FROM d WHERE d.ccn = t.ccn AND d.code = t.code) AS worst_severity,
       EXISTS (SELECT 1 FROM d JOIN g USING (ccn, code) WHERE ccn = t.ccn AND code = t.code AND d.fixed >= d.day AND g.day > d.fixed) AS recited_after_fix
FROM t WHERE days_cited >= 2
"""


def clean_deficiencies(deficiencies: DataFrame) -> DataFrame:
    """Standardised citation feed; exact repeated raw rows collapse into one with a copy count."""
    grouped = deficiencies.groupBy(*deficiencies.columns).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        repair_ccn("ccn").alias("ccn"), "survey_date", "survey_type",
        severity("scope_severity_code").alias("severity"), severity_band("scope_severity_code").alias("band"),
        upper_trim("deficiency_prefix").alias("prefix"), F.col("deficiency_tag_number").alias("tag"),
        clean_text("deficiency_description").alias("description"),
        F.when(~F.coalesce(F.col("correction_date") < F.col("survey_date"), F.lit(False)), F.col("correction_date"))
        .alias("correction_date"),
        "copies")


def fine_quantiles(penalties: DataFrame, facilities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of fines per facility state (mergeable sketches)."""
    fines = (penalties.where((F.lower(F.trim("penalty_type")) == "fine") & F.col("fine_amount").isNotNull())
             .select(repair_ccn("ccn").alias("ccn"), "fine_amount")
             .join(facility_states(facilities), "ccn"))
    q = F.percentile_approx("fine_amount", [0.5, 0.9], accuracy)
    return (fines.groupBy("state").agg(F.count(F.lit(1)).alias("fines"), q.alias("q"))
            .select("state", "fines", F.col("q")[0].alias("approx_median"), F.col("q")[1].alias("approx_p90")))


def fine_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fine_quantiles(read_table(spark, tables_dir, "penalties"), read_table(spark, tables_dir, "facilities"))


def directory(facilities: DataFrame) -> DataFrame:
    """Facility picker: one display label per facility and its case-insensitive sort position."""
    part = lambda c: F.coalesce(F.trim(c), F.lit(""))
    label = F.concat(part("provider_name"), F.lit(" — "), part("city_town"), F.lit(", "), part("state"),
                     F.lit(" ("), F.coalesce("ccn", F.lit("")), F.lit(")"))
    labelled = facilities.select("ccn", label.alias("label"))
    ranked = ordinal_position(labelled, [F.lower("label"), F.col("ccn")])
    return ranked.select("ccn", "label", "position")


def facility_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory(read_table(spark, tables_dir, "facilities"))


def state_rollup(facilities: DataFrame) -> DataFrame:
    """Per state: facilities, rated facilities, mean star rating, total beds, mean residents."""
    rating = strict_number("overall_rating")
    residents = strict_number("avg_residents_per_day")
    return (facilities.select(upper_trim("state").alias("state"), rating.alias("rating"),
                              residents.alias("residents"), "certified_beds")
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias("nursing_homes"), F.count("rating").alias("rated"),
                 half_even(F.avg("rating"), 2).alias("avg_overall_rating"),
                 F.sum("certified_beds").cast("bigint").alias("total_certified_beds"),
                 half_even(F.avg("residents"), 2).alias("avg_residents"))
            .select("state", "nursing_homes", "rated", "avg_overall_rating", "total_certified_beds", "avg_residents"))


def nursing_home_state_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_rollup(read_table(spark, tables_dir, "facilities"))


# Skilled-nursing measures summarised per state, with their output column names.
STATE_MEASURES = [
    ("S_004_01_PPR_PD_RSRR", "avg_readmission_rate"),
    ("S_005_02_DTC_RS_RATE", "avg_discharge_to_community"),
    ("S_006_01_MSPB_RATIO", "avg_mspb_ratio"),
]


def state_measure_pivot(snf_measures: DataFrame) -> DataFrame:
    """Mean score per state of three measures, one column each (explicit pivot values)."""
    codes = [c for c, _ in STATE_MEASURES]
    scored = (snf_measures.where(F.col("measure_code").isin(codes))
              .select(upper_trim("state").alias("state"), "measure_code", strict_number("score").alias("score"))
              .where(F.col("score").isNotNull()))
    wide = scored.groupBy("state").pivot("measure_code", codes).agg(stable_mean("score"))
    return wide.select("state", *[half_even(F.col(c), 3).cast("double").alias(n) for c, n in STATE_MEASURES])


def snf_state_measure_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_measure_pivot(read_table(spark, tables_dir, "snf_measures"))


def apportion(facilities: DataFrame, total: float = 1_000_000_000.0) -> DataFrame:
    """Split a known total over facilities by their share of certified beds; flagged as an estimate."""
    beds = F.col("certified_beds")
    eligible = beds.isNotNull() & (beds > 0)
    bed_sum = facilities.where(eligible).select(F.sum("certified_beds").cast("double")).scalar()
    estimate = F.when(eligible, half_even(F.lit(total) * beds / bed_sum, 2))
    return facilities.select("ccn", "certified_beds", estimate.alias("estimate"), F.lit(True).alias("is_estimate"))


def apportion_by_beds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apportion(read_table(spark, tables_dir, "facilities"))


def deficiencies_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned citation feed, written as a dataset; returns the stored copy."""
    from ..sources.sinks import publish
    cleaned = clean_deficiencies(read_table(spark, tables_dir, "deficiencies"))
    return publish(cleaned, "deficiencies_clean")


# Reference SQL (DuckDB dialect) for the facility band shares, used to cross-check the Spark plan.
BAND_SHARES_SQL = r"""
WITH d AS (
  SELECT CASE WHEN length(trim(ccn)) = 5 THEN '0' || trim(ccn) ELSE trim(ccn) END AS ccn,
         CASE WHEN upper(trim(scope_severity_code)) IN ('A','B','C','D','E','F') THEN 'No harm'
              WHEN upper(trim(scope_severity_code)) IN ('G','H','I') THEN 'Actual harm'
              WHEN upper(trim(scope_severity_code)) IN ('J','K','L') THEN 'Immediate jeopardy' END AS band
  FROM deficiencies
  WHERE survey_date >= (SELECT max(survey_date) FROM deficiencies) - INTERVAL 3 YEAR
), banded AS (SELECT * FROM d WHERE band IS NOT NULL),
fac AS (SELECT ccn, count(*) AS n FROM banded GROUP BY ccn),
bands AS (SELECT * FROM (VALUES ('No harm'), ('Actual harm'), ('Immediate jeopardy')) t(band)),
grid AS (SELECT fac.ccn, bands.band, fac.n FROM fac CROSS JOIN bands),
shares AS (
  SELECT g.ccn, g.band, (SELECT count(*) FROM banded b WHERE b.ccn = g.ccn AND b.band = g.band) * 100.0 / g.n AS share
  FROM grid g
), st AS (
  SELECT CASE WHEN length(trim(ccn)) = 5 THEN '0' || trim(ccn) ELSE trim(ccn) END AS ccn, upper(trim(state)) AS state
  FROM facilities
), j AS (SELECT s.ccn, st.state, s.band, s.share FROM shares s LEFT JOIN st ON s.ccn = st.ccn)
SELECT ccn, state, band, share,
       median(share) OVER (PARTITION BY state, band) AS state_median,
       median(share) OVER (PARTITION BY band) AS national_median
FROM j
"""

# Reference SQL (DuckDB dialect) for the facility header.
HEADER_SQL = r"""
WITH lim AS (SELECT max(survey_date) - INTERVAL 3 YEAR AS start FROM deficiencies),
d AS (
  SELECT CASE WHEN length(trim(ccn)) = 5 THEN '0' || trim(ccn) ELSE trim(ccn) END AS ccn,
         upper(trim(scope_severity_code)) IN ('J','K','L') AS ij
  FROM deficiencies, lim WHERE survey_date >= lim.start
), dc AS (SELECT ccn, count(*) AS citations_3y, count(*) FILTER (WHERE ij) AS ij_3y FROM d GROUP BY ccn),
p AS (
  SELECT CASE WHEN length(trim(ccn)) = 5 THEN '0' || trim(ccn) ELSE trim(ccn) END AS ccn,
         lower(trim(penalty_type)) AS t, fine_amount
  FROM penalties, lim WHERE penalty_date >= lim.start
), pc AS (SELECT ccn, sum(fine_amount) FILTER (WHERE t = 'fine') AS fines_3y,
                 count(*) FILTER (WHERE t = 'payment denial') AS denials_3y FROM p GROUP BY ccn),
f AS (
  SELECT CASE WHEN length(trim(ccn)) = 5 THEN '0' || trim(ccn) ELSE trim(ccn) END AS ccn,
         trim(replace(replace(provider_name, '’', ''''), '‘', '''')) AS name, state, ownership_type, certified_beds,
         CASE WHEN regexp_full_match(trim(avg_residents_per_day), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(avg_residents_per_day) AS DOUBLE) END AS residents,
         CASE WHEN trim(overall_rating) IN ('1','2','3','4','5') THEN CAST(trim(overall_rating) AS INTEGER) END AS rating
  FROM facilities
)
SELECT f.ccn, name, state, ownership_type, certified_beds,
       CASE WHEN certified_beds IS NOT NULL AND certified_beds <> 0 THEN round_even(residents / certified_beds * 100, 1) END
         AS occupancy_pct,
       rating, coalesce(citations_3y, 0) AS citations_3y, coalesce(ij_3y, 0) AS ij_3y,
       coalesce(fines_3y, 0.0) AS fines_3y, coalesce(denials_3y, 0) AS denials_3y
FROM f LEFT JOIN dc ON f.ccn = dc.ccn LEFT JOIN pc ON f.ccn = pc.ccn
"""

# Reference SQL (DuckDB dialect) for citations of unregistered facilities.
ORPHANS_SQL = r"""
WITH d AS (SELECT CASE WHEN length(trim(ccn)) = 5 THEN '0' || trim(ccn) ELSE trim(ccn) END AS ccn, survey_date
           FROM deficiencies),
f AS (SELECT CASE WHEN length(trim(ccn)) = 5 THEN '0' || trim(ccn) ELSE trim(ccn) END AS ccn FROM facilities)
SELECT ccn, count(*) AS rows, min(survey_date) AS first_survey, max(survey_date) AS last_survey
FROM d WHERE ccn NOT IN (SELECT ccn FROM f WHERE ccn IS NOT NULL) GROUP BY ccn
"""

# Reference SQL (DuckDB dialect) for the nursing-home state rollup.
STATE_ROLLUP_SQL = r"""
WITH f AS (
  SELECT upper(trim(state)) AS state, certified_beds,
         CASE WHEN regexp_full_match(trim(overall_rating), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(overall_rating) AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(trim(avg_residents_per_day), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(avg_residents_per_day) AS DOUBLE) END AS residents
  FROM facilities
)
SELECT state, count(*) AS nursing_homes, count(rating) AS rated, round_even(avg(rating), 2) AS avg_overall_rating,
       CAST(sum(certified_beds) AS BIGINT) AS total_certified_beds, round_even(avg(residents), 2) AS avg_residents
FROM f GROUP BY state
"""

# Reference SQL (DuckDB dialect) for facility quality measures against state and national medians.
QUALITY_VS_MEDIAN_SQL = r"""
WITH m(measure_code, lower_is_better) AS (VALUES ('S_004_01_PPR_PD_RSRR', true), ('S_005_02_DTC_RS_RATE', false),
       ('S_006_01_MSPB_SCORE', true), ('S_039_01_HAI_RS_RATE', true), ('S_007_02_OBS_RATE', false)),
fac AS (SELECT CASE WHEN length(trim(ccn)) = 5 THEN '0' || trim(ccn) ELSE trim(ccn) END AS ccn,
               upper(trim(state)) AS state FROM facilities),
v AS (SELECT CASE WHEN length(trim(s.ccn)) = 5 THEN '0' || trim(s.ccn) ELSE trim(s.ccn) END AS ccn, s.measure_code,
             CASE WHEN regexp_full_match(trim(score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(trim(score) AS DOUBLE) END AS value, m.lower_is_better
      FROM snf_measures s JOIN m ON s.measure_code = m.measure_code),
vv AS (SELECT v.*, fac.state FROM v LEFT JOIN fac ON v.ccn = fac.ccn WHERE value IS NOT NULL),
nat AS (SELECT measure_code, median(value) AS national_median FROM vv GROUP BY measure_code),
sm AS (SELECT measure_code, state, median(value) AS state_median FROM vv GROUP BY measure_code, state)
SELECT vv.ccn, vv.measure_code, vv.state, vv.value, sm.state_median, nat.national_median,
       CASE WHEN lower_is_better THEN value < national_median ELSE value > national_median END AS better
FROM vv JOIN nat ON vv.measure_code = nat.measure_code
LEFT JOIN sm ON sm.measure_code = vv.measure_code AND sm.state IS NOT DISTINCT FROM vv.state
"""

# Reference SQL (DuckDB dialect) for the penalty record in the accountability window.
PENALTY_RECORD_SQL = r"""
WITH ws AS (SELECT max(survey_date) - INTERVAL 3 YEAR AS s FROM deficiencies)
SELECT CASE WHEN length(trim(ccn)) = 5 THEN '0' || trim(ccn) ELSE trim(ccn) END AS ccn, penalty_date,
       CASE WHEN lower(trim(penalty_type)) = 'fine' THEN 'Fine'
            WHEN lower(trim(penalty_type)) = 'payment denial' THEN 'Payment Denial' ELSE trim(penalty_type) END AS type,
       CASE WHEN lower(trim(penalty_type)) = 'fine' AND fine_amount IS NOT NULL
              THEN '$' || format('{:,}', CAST(round_even(fine_amount, 0) AS BIGINT))
            WHEN lower(trim(penalty_type)) = 'payment denial' AND payment_denial_length_days IS NOT NULL
              THEN CAST(payment_denial_length_days AS VARCHAR) || ' days' END AS amount_text
FROM penalties, ws WHERE penalty_date >= ws.s
"""

# Reference SQL (DuckDB dialect) for the state means of three skilled-nursing measures.
MEASURE_PIVOT_SQL = r"""
WITH s AS (
  SELECT upper(trim(state)) AS state, measure_code,
         CASE WHEN regexp_full_match(trim(score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(score) AS DOUBLE) END AS value
  FROM snf_measures WHERE measure_code IN ('S_004_01_PPR_PD_RSRR', 'S_005_02_DTC_RS_RATE', 'S_006_01_MSPB_RATIO'))
SELECT state, """ + ", ".join(
    exact_mean_sql("value", f"measure_code = '{code}'", 3) + f" AS {name}" for code, name in STATE_MEASURES) + """
FROM s WHERE value IS NOT NULL GROUP BY state
"""

# Reference SQL (DuckDB dialect) for the cleaned citation feed with copy counts.
DEFICIENCIES_CLEAN_SQL = r"""
WITH g AS (SELECT *, count(*) AS copies FROM deficiencies GROUP BY ALL)
SELECT CASE WHEN length(trim(ccn)) = 5 THEN '0' || trim(ccn) ELSE trim(ccn) END AS ccn, survey_date, survey_type,
       upper(trim(scope_severity_code)) AS severity,
       CASE WHEN upper(trim(scope_severity_code)) IN ('A','B','C','D','E','F') THEN 'No harm'
            WHEN upper(trim(scope_severity_code)) IN ('G','H','I') THEN 'Actual harm'
            WHEN upper(trim(scope_severity_code)) IN ('J','K','L') THEN 'Immediate jeopardy' END AS band,
       upper(trim(deficiency_prefix)) AS prefix, deficiency_tag_number AS tag,
       trim(translate(deficiency_description, '‘’', '''''')) AS description,
       CASE WHEN correction_date < survey_date THEN NULL ELSE correction_date END AS correction_date, copies
FROM g
"""

# Reference SQL (DuckDB dialect) for the facility picker list.
DIRECTORY_SQL = r"""
SELECT ccn, label, CAST(row_number() OVER (ORDER BY lower(label), ccn) AS INTEGER) AS position FROM (
  SELECT ccn, coalesce(trim(provider_name), '') || ' — ' || coalesce(trim(city_town), '') || ', '
              || coalesce(trim(state), '') || ' (' || coalesce(ccn, '') || ')' AS label
  FROM facilities)
"""

# Reference SQL (DuckDB dialect) for the decoded citation timeline of the accountability window.
CITATION_TIMELINE_SQL = r"""
WITH ws AS (SELECT max(survey_date) - INTERVAL 3 YEAR AS s FROM deficiencies),
codes AS (SELECT upper(trim(deficiency_prefix)) AS prefix, deficiency_tag_number AS tag,
                 max(trim(deficiency_description)) AS std_text
          FROM citation_codes GROUP BY upper(trim(deficiency_prefix)), deficiency_tag_number),
d AS (SELECT CASE WHEN length(trim(ccn)) = 5 THEN '0' || trim(ccn) ELSE trim(ccn) END AS ccn, survey_date,
             upper(trim(scope_severity_code)) AS severity, upper(trim(deficiency_prefix)) AS prefix,
             deficiency_tag_number AS tag, deficiency_description
      FROM deficiencies, ws WHERE survey_date >= ws.s)
SELECT d.ccn, d.survey_date,
       CASE WHEN d.tag IS NULL THEN d.prefix
            WHEN length(CAST(d.tag AS VARCHAR)) < 4 THEN d.prefix || lpad(CAST(d.tag AS VARCHAR), 4, '0')
            ELSE d.prefix || CAST(d.tag AS VARCHAR) END AS code,
       trim(translate(coalesce(c.std_text, d.deficiency_description), '‘’', '''''')) AS description,
       d.severity,
       CASE WHEN d.severity IN ('A','B','C','D','E','F') THEN 'No harm'
            WHEN d.severity IN ('G','H','I') THEN 'Actual harm'
            WHEN d.severity IN ('J','K','L') THEN 'Immediate jeopardy' END AS band
FROM d LEFT JOIN codes c ON d.prefix = c.prefix AND d.tag = c.tag
"""

# Reference SQL (DuckDB dialect) for a national total apportioned by certified beds.
APPORTION_SQL = r"""
WITH t AS (SELECT CAST(sum(certified_beds) AS DOUBLE) AS s FROM facilities WHERE certified_beds > 0)
SELECT ccn, certified_beds,
       CASE WHEN certified_beds > 0 THEN round_even(1000000000.0 * certified_beds / t.s, 2) END AS estimate,
       true AS is_estimate
FROM facilities, t
"""
