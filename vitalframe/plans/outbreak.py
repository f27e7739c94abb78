"""Outbreak situation report: alert messages, notifiable-disease counts and wastewater signals.

The notifiable feed republishes rows: for each (area, year, week, disease) only the latest publication
counts. Areas are upper-cased state names (plus NEW YORK CITY, which counts toward NY); regions,
totals and territories are kept out of state figures so nothing is double counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import advisory_rank, advisory_type
from ..functions.geo import area_state_code, states_values_sql
from ..functions.numeric import half_even
from ..functions.text import tag_list, truncate_text, upper_trim
from ..operators.aggregates import dense_year_grid
from ..operators.periods import data_max, last_n_values, latest_complete
from ..operators.ranking import pick_max, top_n
from ..operators.relational import union_all
from ..operators.series import series_order
from ..sources.tables import read_table

DEFAULT_AS_OF = "2026-01-01 00:00:00"
SUMMARY_CHARS = 600
ALERT_TYPES = ["Health Alert", "Health Advisory"]
# Substrings (case-insensitive) that mark a vector-borne disease label.
VECTOR_BORNE = ["lyme", "west nile", "spotted fever"]

NOTIFIABLE_KEY = ["area", "mmwr_year", "mmwr_week", "disease"]


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def counting_rows(notifiable: DataFrame) -> DataFrame:
    """One row per (area, year, week, disease): the latest publication (ties: greater cumulative count)."""
    rows = notifiable.select(
        upper_trim("reporting_area").alias("area"), "mmwr_year", "mmwr_week", "disease", "current_week",
        "current_week_flag", "cum_ytd_current", "cum_ytd_previous", "published_at")
    latest = pick_max(rows, NOTIFIABLE_KEY, [F.col("published_at"), F.col("cum_ytd_current"), F.col("current_week")])
    return latest.withColumn("state_abbr", area_state_code("area"))


def _latest_year_week(notifiable: DataFrame) -> tuple[Column, Column]:
    """Greatest year and greatest week within it, from one pass (a struct compares year, then week)."""
    latest = notifiable.select(F.max(F.struct("mmwr_year", "mmwr_week")).alias("yw")).scalar()
    return latest.getField("mmwr_year"), latest.getField("mmwr_week")


def top_diseases_ytd(notifiable: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` diseases with the most year-to-date cases over state areas at the latest week."""
    year, week = _latest_year_week(notifiable)
    rows = counting_rows(notifiable).where(
        (F.col("mmwr_year") == year) & (F.col("mmwr_week") == week) & F.col("state_abbr").isNotNull())
    per_disease = rows.groupBy("disease").agg(F.sum("cum_ytd_current").alias("ytd"))
    top = top_n(per_disease, n, [F.col("ytd").desc_nulls_last(), F.col("disease").asc()])
    return top.select(year.cast("int").alias("year"), week.cast("int").alias("week"),
                      F.col("position").cast("int").alias("position"), "disease", "ytd")


def ob_top_diseases_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_diseases_ytd(read_table(spark, tables_dir, "notifiable_weekly"))


def state_map(notifiable: DataFrame, disease: str | None = None) -> DataFrame:
    """Year-to-date cases per state at the latest week, for all diseases or one."""
    year, week = _latest_year_week(notifiable)
    rows = counting_rows(notifiable).where(
        (F.col("mmwr_year") == year) & (F.col("mmwr_week") == week) & F.col("state_abbr").isNotNull())
    if disease is not None:
        rows = rows.where(F.col("disease") == disease)
    return (rows.groupBy("state_abbr").agg(F.coalesce(F.sum("cum_ytd_current"), F.lit(0)).alias("cases"))
            .select("state_abbr", year.cast("int").alias("year"), week.cast("int").alias("week"),
                    F.col("cases").cast("bigint").alias("cases")))


def ob_state_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_map(read_table(spark, tables_dir, "notifiable_weekly"))


def is_vector_borne(col: Column | str) -> Column:
    d = F.lower(F.col(col) if isinstance(col, str) else col)
    cond = None
    for word in VECTOR_BORNE:
        cond = d.contains(word) if cond is None else cond | d.contains(word)
    return cond


def vector_top(notifiable: DataFrame, n: int = 8) -> DataFrame:
    """Top (state, vector-borne disease) pairs by cases at the last week of the last complete year."""
    # Both anchors come from one column-pruned pass over the raw feed: the distinct years, and the
    # (year, week) pairs of vector-borne state rows (bounded by years x 53). De-duplication keeps one
    # row per (area, year, week, disease) key, so the greatest week over raw rows equals the one over
    # counting rows, without running the de-duplicating aggregation twice.
    vb = is_vector_borne("disease") & area_state_code(upper_trim("reporting_area")).isNotNull()
    anchors = notifiable.select(
        F.sort_array(F.collect_set("mmwr_year"), asc=False).alias("years"),
        F.collect_set(F.when(vb, F.struct("mmwr_year", "mmwr_week"))).alias("weeks")).select(
        F.try_element_at("years", F.lit(2)).alias("y"), "weeks").select(
        F.struct("y", F.array_max(F.transform(F.filter("weeks", lambda x: x["mmwr_year"] == F.col("y")),
                                               lambda x: x["mmwr_week"])).alias("w"))).scalar()
    year, week = anchors.getField("y"), anchors.getField("w")
    rows = counting_rows(notifiable).where(
        F.col("state_abbr").isNotNull() & is_vector_borne("disease") & (F.col("mmwr_year") == year))
    pairs = (rows.where(F.col("mmwr_week") == week).groupBy("state_abbr", "disease")
             .agg(F.sum("cum_ytd_current").alias("cases")).where(F.col("cases") > 0))
    top = top_n(pairs, n, [F.col("cases").desc(), F.col("state_abbr").asc(), F.col("disease").asc()])
    return top.select(year.cast("int").alias("year"), F.col("position").cast("int").alias("position"),
                      "state_abbr", "disease", F.col("cases").cast("bigint").alias("cases"))


def ob_vector_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vector_top(read_table(spark, tables_dir, "notifiable_weekly"))


def annual_cases(notifiable: DataFrame) -> DataFrame:
    """Annual cases per (state, disease, year) from the cumulative weekly feed.

    Each area's annual count is its cumulative count at its last reported week of the year; areas
    that share a state (NEW YORK and NEW YORK CITY) are added together.
    """
    rows = counting_rows(notifiable).where(F.col("state_abbr").isNotNull() & F.col("cum_ytd_current").isNotNull())
    last = pick_max(rows, ["area", "disease", "mmwr_year"], [F.col("mmwr_week")],
                    payload=["state_abbr", "mmwr_week", "cum_ytd_current"])
    return (last.groupBy("state_abbr", "disease", F.col("mmwr_year").alias("year"))
            .agg(F.sum("cum_ytd_current").alias("cases"), F.max("mmwr_week").alias("last_week"))
            .select("state_abbr", "disease", F.col("year").cast("int").alias("year"),
                    F.col("cases").cast("bigint").alias("cases"), F.col("last_week").cast("int").alias("last_week")))


def notifiable_annual_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual case table, written as a dataset partitioned by year; returns the stored copy."""
    from ..sources.sinks import publish
    stored = publish(annual_cases(read_table(spark, tables_dir, "notifiable_weekly")), "notifiable_annual_cases",
                     partition_by=["year"])
    return stored.select("state_abbr", "disease", F.col("year").cast("int").alias("year"), "cases", "last_week")


def annual_yoy(notifiable: DataFrame) -> DataFrame:
    """Change in national annual cases per disease between the last two complete years."""
    cur = latest_complete(notifiable, "mmwr_year")
    prev = cur - 1
    per_year = annual_cases(notifiable).where(F.col("year").isin(cur, prev))
    totals = per_year.groupBy("disease").agg(
        F.sum(F.when(F.col("year") == prev, F.col("cases"))).alias("prev_cases"),
        F.sum(F.when(F.col("year") == cur, F.col("cases"))).alias("cur_cases"))
    pct = F.when(F.col("prev_cases") != 0,
                 half_even((F.col("cur_cases") - F.col("prev_cases")) / F.col("prev_cases") * 100.0, 1))
    return totals.select("disease", prev.cast("int").alias("prev_year"), cur.cast("int").alias("cur_year"),
                         F.col("prev_cases").cast("bigint").alias("prev_cases"),
                         F.col("cur_cases").cast("bigint").alias("cur_cases"), pct.alias("yoy_pct"))


def ob_annual_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annual_yoy(read_table(spark, tables_dir, "notifiable_weekly"))


def wastewater_trend(wastewater: DataFrame, weeks: int = 26) -> DataFrame:
    """National weekly level per pathogen over the last ``weeks`` weeks, trend on the newest week."""
    newest = data_max(wastewater, "week_end")
    weekly = (wastewater.where(F.col("week_end") >= newest - F.expr(f"INTERVAL {weeks * 7} DAYS"))
              .groupBy("pathogen_target", "week_end")
              .agg(F.avg("wval_pop_weighted_mean").alias("level"),
                   F.sum("n_sites_reporting").cast("bigint").alias("sites"))
              .where(F.col("level").isNotNull()))
    # Windows run over (pathogen x week) aggregates: at most a few dozen rows per pathogen.
    w = Window.partitionBy("pathogen_target").orderBy("week_end")
    with_prev = (weekly.withColumn("__prev", F.lag("level").over(w))
                 .withColumn("is_latest", F.col("week_end") == F.max("week_end").over(Window.partitionBy("pathogen_target"))))
    prev = F.when(F.col("is_latest"), F.col("__prev"))
    trend = (F.when(~F.col("is_latest"), F.lit(None).cast("string"))
             .when(F.col("__prev").isNull(), F.lit("▪"))
             .when(F.col("level") > F.col("__prev"), F.lit("▲"))
             .when(F.col("level") < F.col("__prev"), F.lit("▼"))
             .otherwise(F.lit("▪")))
    return with_prev.select("pathogen_target", "week_end", "level", "sites", "is_latest",
                            prev.alias("prev_level"), trend.alias("trend"))


def ob_wastewater_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wastewater_trend(read_table(spark, tables_dir, "wastewater"))


def recent_weeks(wastewater: DataFrame, n: int = 4) -> DataFrame:
    """State levels for the ``n`` most recent reported weeks (state spelling case-insensitive)."""
    weeks = last_n_values(wastewater, "week_end", n)
    key = F.lower(F.trim("state_territory"))
    rows = (wastewater.where(F.col("state_territory").isNotNull())
            .join(F.broadcast(weeks), "week_end")
            .withColumn("__state", key))
    return (rows.groupBy("__state", "pathogen_target", "week_end")
            .agg(F.avg("wval_pop_weighted_mean").alias("level"),
                 F.sum("n_sites_reporting").cast("bigint").alias("sites"),
                 F.count(F.lit(1)).alias("rows"))
            .select(F.initcap("__state").alias("state"), "pathogen_target", "week_end", "level", "sites", "rows"))


def wastewater_recent_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_weeks(read_table(spark, tables_dir, "wastewater"))


def pathogen_counts(advisories: DataFrame) -> DataFrame:
    """Messages and health alerts per (issue year, mentioned pathogen)."""
    tags = F.explode(F.array_distinct(tag_list("pathogen_mentions"))).alias("pathogen")
    rows = advisories.where(F.col("issue_date").isNotNull()).select(
        F.year("issue_date").alias("year"), (F.trim("message_type") == "Health Alert").alias("is_alert"), tags)
    return (rows.groupBy("year", "pathogen")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.coalesce("is_alert", F.lit(False))).alias("alerts")))


def advisory_pathogen_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pathogen_counts(read_table(spark, tables_dir, "advisories"))


def short_summary(col: str) -> Column:
    t = F.trim(col)
    return F.when(t.isNull() | (t == "") | (t == "None"), F.lit(None).cast("string")).otherwise(
        truncate_text(t, SUMMARY_CHARS))


def latest_advisory(advisories: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The most recent alert or advisory message with its age in days, short summary and tags."""
    typed = advisories.select("*", advisory_type("message_type").alias("type"),
                              advisory_rank("message_type").alias("rank"))
    candidates = typed.where(F.col("type").isin(ALERT_TYPES) & F.col("issue_date").isNotNull())
    newest = candidates.orderBy(F.col("issue_date").desc(), F.col("han_number").desc()).limit(1)
    return newest.select(
        "han_number", "issue_date", "type", F.col("rank").cast("int").alias("rank"),
        F.datediff(F.to_date(_ts(as_of)), F.to_date("issue_date")).alias("days_since"),
        "title", short_summary("summary").alias("summary_short"),
        tag_list("pathogen_mentions").alias("pathogens"), tag_list("geographic_mentions").alias("places"))


def ob_latest_advisory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_advisory(read_table(spark, tables_dir, "advisories"))


def advisory_timeline(advisories: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90, wide_days: int = 365,
                      min_rows: int = 3) -> DataFrame:
    """Messages of the last ``days`` days, widened to ``wide_days`` when fewer than ``min_rows``."""
    now = _ts(as_of)
    dated = advisories.where(F.col("issue_date").isNotNull())
    in_short = (F.col("issue_date") >= now - F.expr(f"INTERVAL {days} DAYS")) & (F.col("issue_date") <= now)
    in_wide = (F.col("issue_date") >= now - F.expr(f"INTERVAL {wide_days} DAYS")) & (F.col("issue_date") <= now)
    widened = dated.select((F.count_if(in_short) < min_rows).alias("w")).scalar()
    return (dated.where(F.when(widened, in_wide).otherwise(in_short))
            .select("han_number", "issue_date", advisory_type("message_type").alias("type"),
                    advisory_rank("message_type").cast("int").alias("rank"), widened.alias("widened")))


def ob_advisory_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advisory_timeline(read_table(spark, tables_dir, "advisories"))


def vintage(advisories: DataFrame, notifiable: DataFrame, wastewater: DataFrame, deficiencies: DataFrame,
            penalties: DataFrame) -> DataFrame:
    """Latest period each feed covers, so reports can state their data vintage."""
    def dated(name: str, df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.lit(name).alias("source"), F.max(col).alias("latest_date"), F.count(F.lit(1)).alias("rows"))

    frames = [dated("advisories", advisories, "issue_date"), dated("wastewater", wastewater, "week_end"),
              dated("deficiencies", deficiencies, "survey_date"), dated("penalties", penalties, "penalty_date")]
    dated_all = union_all(frames).select(
        "source", "latest_date", F.date_format("latest_date", "yyyy-MM-dd").alias("latest_label"), "rows")
    top = F.max(F.when(F.col("mmwr_year").isNotNull() & F.col("mmwr_week").isNotNull(),
                       F.struct("mmwr_year", "mmwr_week")))
    weekly = notifiable.agg(top.alias("t"), F.count(F.lit(1)).alias("rows")).select(
        F.lit("notifiable_weekly").alias("source"), F.lit(None).cast("timestamp_ntz").alias("latest_date"),
        F.when(F.col("t").isNotNull(), F.concat(F.col("t.mmwr_year").cast("string"), F.lit("-W"),
                                                F.lpad(F.col("t.mmwr_week").cast("string"), 2, "0"))).alias("latest_label"),
        "rows")
    return dated_all.unionByName(weekly)


def vintage_disclosure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return vintage(t("advisories"), t("notifiable_weekly"), t("wastewater"), t("deficiencies"), t("penalties"))


_COUNTING_ROWS_SQL = r"""
counting AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT upper(trim(reporting_area)) AS area, mmwr_year, mmwr_week, disease, cum_ytd_current, published_at,
           row_number() OVER (PARTITION BY upper(trim(reporting_area)), mmwr_year, mmwr_week, disease
                              ORDER BY published_at DESC, cum_ytd_current DESC NULLS LAST, current_week DESC) AS rn
    FROM notifiable_weekly) WHERE rn = 1
), areas AS (SELECT upper(name) AS area, code FROM {states} UNION ALL SELECT 'NEW YORK CITY', 'NY'),
st AS (SELECT c.*, a.code AS state_abbr FROM counting c LEFT JOIN areas a ON c.area = a.area)
"""

HISTORY_YEARS = 5


def alert_history(advisories: DataFrame, years: int = HISTORY_YEARS) -> DataFrame:
    """Alert messages per type and year over the last ``years`` years, with zeros, most frequent type first.

    The last year is that of the newest message. Types without a message in these years are left out.
    """
    messages = advisories.where(F.col("issue_date").isNotNull()).select(advisory_type("message_type").alias("type"), F.year("issue_date").alias("year"))
    last = messages.select(F.max("year")).scalar()
    counts = messages.where(F.col("year") > last - years).groupBy("type", "year").agg(F.count(F.lit(1)).alias("alerts"))
    spans = counts.select("type").distinct().select("type", (last - years + 1).alias("first"), last.alias("last"))
    grid = dense_year_grid(spans, "type", "first", "last").join(counts, ["type", "year"], "left").withColumn("alerts", F.coalesce("alerts", F.lit(0)))
    return series_order(grid, "type", "alerts").select("type", "year", "alerts", F.col("series_total").alias("total"), F.col("series_rank").alias("position"))


def ob_alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_history(read_table(spark, tables_dir, "advisories"))


# Reference SQL (DuckDB dialect) for the alert history.
ALERT_HISTORY_SQL = """
WITH m AS (
  SELECT CASE WHEN trim(message_type) IN ('Health Alert', 'Health Advisory', 'Health Update', 'Info Service') THEN trim(message_type)
              ELSE 'Unspecified' END AS type, CAST(year(issue_date) AS INTEGER) AS year
  FROM advisories WHERE issue_date IS NOT NULL),
w AS (SELECT * FROM m WHERE year > (SELECT max(year) FROM m) - 5),
t AS (SELECT type, count(*) AS total, row_number() OVER (ORDER BY count(*) DESC, type) AS position FROM w GROUP BY type),
y AS (SELECT unnest(range((SELECT max(year) FROM m) - 4, (SELECT max(year) FROM m) + 1)) AS year)
SELECT t.type, y.year, (SELECT count(*) FROM w WHERE w.type = t.type AND w.year = y.year) AS alerts, total, position FROM t, y
"""

# Reference SQL (DuckDB dialect) for the top diseases at the latest week.
TOP_DISEASES_SQL = "WITH " + _COUNTING_ROWS_SQL.format(states=states_values_sql()) + r""",
yw AS (SELECT max(mmwr_year) AS y FROM notifiable_weekly),
ww AS (SELECT max(mmwr_week) AS w FROM notifiable_weekly, yw WHERE mmwr_year = yw.y),
per AS (SELECT disease, sum(cum_ytd_current) AS ytd FROM st, yw, ww
        WHERE mmwr_year = yw.y AND mmwr_week = ww.w AND state_abbr IS NOT NULL GROUP BY disease)
SELECT (SELECT y FROM yw) AS year, (SELECT w FROM ww) AS week,
       CAST(row_number() OVER (ORDER BY ytd DESC NULLS LAST, disease) AS INTEGER) AS position, disease, ytd
FROM per QUALIFY position <= 8
"""

# Reference SQL (DuckDB dialect) for annual cases per state, disease and year.
ANNUAL_CASES_SQL = "WITH " + _COUNTING_ROWS_SQL.format(states=states_values_sql()) + r""",
last AS (
  SELECT * FROM st WHERE state_abbr IS NOT NULL AND cum_ytd_current IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY area, disease, mmwr_year ORDER BY mmwr_week DESC) = 1
)
SELECT state_abbr, disease, mmwr_year AS year, CAST(sum(cum_ytd_current) AS BIGINT) AS cases, max(mmwr_week) AS last_week
FROM last GROUP BY state_abbr, disease, mmwr_year
"""

# Reference SQL (DuckDB dialect) for the state wastewater levels of the last four weeks.
RECENT_WEEKS_SQL = r"""
WITH w AS (SELECT DISTINCT week_end FROM wastewater WHERE week_end IS NOT NULL ORDER BY week_end DESC LIMIT 4)
SELECT array_to_string(list_transform(string_split(lower(trim(state_territory)), ' '), lambda w: upper(w[1]) || w[2:]), ' ')
         AS state, pathogen_target, week_end, avg(wval_pop_weighted_mean) AS level,
       CAST(sum(n_sites_reporting) AS BIGINT) AS sites, count(*) AS rows
FROM wastewater WHERE state_territory IS NOT NULL AND week_end IN (SELECT week_end FROM w)
GROUP BY lower(trim(state_territory)), pathogen_target, week_end
"""

# Reference SQL (DuckDB dialect) for year-to-date cases per state at the latest week.
STATE_MAP_SQL = "WITH " + _COUNTING_ROWS_SQL.format(states=states_values_sql()) + r""",
yw AS (SELECT max(mmwr_year) AS y FROM notifiable_weekly),
ww AS (SELECT max(mmwr_week) AS w FROM notifiable_weekly, yw WHERE mmwr_year = yw.y)
SELECT state_abbr, CAST(yw.y AS INTEGER) AS year, CAST(ww.w AS INTEGER) AS week,
       CAST(coalesce(sum(cum_ytd_current), 0) AS BIGINT) AS cases
FROM st, yw, ww WHERE mmwr_year = yw.y AND mmwr_week = ww.w AND state_abbr IS NOT NULL
GROUP BY state_abbr, yw.y, ww.w
"""

# Reference SQL (DuckDB dialect) for the top state and vector-borne disease pairs.
VECTOR_TOP_SQL = "WITH " + _COUNTING_ROWS_SQL.format(states=states_values_sql()) + r""",
cy AS (SELECT max(mmwr_year) AS y FROM notifiable_weekly
       WHERE mmwr_year < (SELECT max(mmwr_year) FROM notifiable_weekly)),
vb AS (SELECT st.* FROM st, cy WHERE state_abbr IS NOT NULL AND mmwr_year = cy.y
       AND (lower(disease) LIKE '%lyme%' OR lower(disease) LIKE '%west nile%' OR lower(disease) LIKE '%spotted fever%')),
lw AS (SELECT max(mmwr_week) AS w FROM vb),
pairs AS (SELECT state_abbr, disease, sum(cum_ytd_current) AS cases FROM vb, lw WHERE mmwr_week = lw.w
          GROUP BY state_abbr, disease HAVING sum(cum_ytd_current) > 0)
SELECT CAST((SELECT y FROM cy) AS INTEGER) AS year,
       CAST(row_number() OVER (ORDER BY cases DESC, state_abbr, disease) AS INTEGER) AS position,
       state_abbr, disease, CAST(cases AS BIGINT) AS cases
FROM pairs QUALIFY position <= 8
"""

# Reference SQL (DuckDB dialect) for the year-over-year change in annual cases per disease.
ANNUAL_YOY_SQL = "WITH " + _COUNTING_ROWS_SQL.format(states=states_values_sql()) + r""",
last AS (
  SELECT * FROM st WHERE state_abbr IS NOT NULL AND cum_ytd_current IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY area, disease, mmwr_year ORDER BY mmwr_week DESC) = 1
),
annual AS (SELECT state_abbr, disease, mmwr_year AS year, sum(cum_ytd_current) AS cases FROM last GROUP BY ALL),
cy AS (SELECT max(mmwr_year) AS cur FROM notifiable_weekly
       WHERE mmwr_year < (SELECT max(mmwr_year) FROM notifiable_weekly)),
tot AS (SELECT disease, sum(CASE WHEN year = cur - 1 THEN cases END) AS prev_cases,
               sum(CASE WHEN year = cur THEN cases END) AS cur_cases
        FROM annual, cy WHERE year IN (cur, cur - 1) GROUP BY disease)
SELECT disease, CAST(cur - 1 AS INTEGER) AS prev_year, CAST(cur AS INTEGER) AS cur_year,
       CAST(prev_cases AS BIGINT) AS prev_cases, CAST(cur_cases AS BIGINT) AS cur_cases,
       CASE WHEN prev_cases <> 0 THEN round_even((cur_cases - prev_cases) / prev_cases * 100.0, 1) END AS yoy_pct
FROM tot, cy
"""

# Reference SQL (DuckDB dialect) for the national wastewater trend over the last 26 weeks.
WASTEWATER_TREND_SQL = r"""
WITH mx AS (SELECT max(week_end) AS m FROM wastewater),
wk AS (SELECT pathogen_target, week_end, avg(wval_pop_weighted_mean) AS level,
              CAST(sum(n_sites_reporting) AS BIGINT) AS sites
       FROM wastewater, mx WHERE week_end >= mx.m - INTERVAL 182 DAY
       GROUP BY pathogen_target, week_end HAVING avg(wval_pop_weighted_mean) IS NOT NULL),
r AS (SELECT *, lag(level) OVER (PARTITION BY pathogen_target ORDER BY week_end) AS p,
             week_end = max(week_end) OVER (PARTITION BY pathogen_target) AS is_latest FROM wk)
SELECT pathogen_target, week_end, level, sites, is_latest, CASE WHEN is_latest THEN p END AS prev_level,
       CASE WHEN NOT is_latest THEN NULL WHEN p IS NULL THEN '▪' WHEN level > p THEN '▲'
            WHEN level < p THEN '▼' ELSE '▪' END AS trend
FROM r
"""

# Reference SQL (DuckDB dialect) for alert messages per mentioned pathogen and year.
PATHOGEN_COUNTS_SQL = r"""
WITH a AS (SELECT year(issue_date) AS year, trim(message_type) = 'Health Alert' AS is_alert,
                  trim(pathogen_mentions) AS t
           FROM advisories WHERE issue_date IS NOT NULL),
tags AS (SELECT year, is_alert,
                list_distinct(list_filter(list_transform(string_split_regex(t, '[|,]'), lambda x: trim(x)), lambda x: x <> ''))
                  AS tl
         FROM a WHERE t IS NOT NULL AND t <> '' AND t <> 'None')
SELECT year, pathogen, count(*) AS messages, count(*) FILTER (WHERE is_alert) AS alerts
FROM (SELECT year, is_alert, unnest(tl) AS pathogen FROM tags) GROUP BY year, pathogen
"""

# Reference SQL (DuckDB dialect) for the data vintage of every feed.
VINTAGE_SQL = r"""
SELECT 'advisories' AS source, max(issue_date) AS latest_date, strftime(max(issue_date), '%Y-%m-%d') AS latest_label,
       count(*) AS rows FROM advisories
UNION ALL SELECT 'wastewater', max(week_end), strftime(max(week_end), '%Y-%m-%d'), count(*) FROM wastewater
UNION ALL SELECT 'deficiencies', max(survey_date), strftime(max(survey_date), '%Y-%m-%d'), count(*) FROM deficiencies
UNION ALL SELECT 'penalties', max(penalty_date), strftime(max(penalty_date), '%Y-%m-%d'), count(*) FROM penalties
UNION ALL SELECT 'notifiable_weekly', CAST(NULL AS TIMESTAMP),
       (SELECT CAST(mmwr_year AS VARCHAR) || '-W' || lpad(CAST(mmwr_week AS VARCHAR), 2, '0') FROM notifiable_weekly
        WHERE mmwr_year IS NOT NULL AND mmwr_week IS NOT NULL ORDER BY mmwr_year DESC, mmwr_week DESC LIMIT 1),
       (SELECT count(*) FROM notifiable_weekly)
"""

_TYPED_ADVISORIES_SQL = r"""
typed AS (SELECT *, CASE WHEN trim(message_type) IN ('Health Alert', 'Health Advisory', 'Health Update', 'Info Service')
                         THEN trim(message_type) ELSE 'Unspecified' END AS type,
                    CASE trim(message_type) WHEN 'Health Alert' THEN 4 WHEN 'Health Advisory' THEN 3
                         WHEN 'Health Update' THEN 2 WHEN 'Info Service' THEN 1 ELSE 0 END AS rnk
          FROM advisories)"""


def _tags_sql(column: str) -> str:
    t = f"trim({column})"
    return (f"CASE WHEN {t} IS NULL OR {t} IN ('', 'None') THEN []::VARCHAR[] ELSE "
            f"list_filter(list_transform(string_split_regex({t}, '[|,]'), lambda s: trim(s)), lambda s: s <> '') END")


# Reference SQL (DuckDB dialect) for the newest alert or advisory, as of 2026-01-01.
LATEST_ADVISORY_SQL = "WITH " + _TYPED_ADVISORIES_SQL + r"""
SELECT han_number, issue_date, type, CAST(rnk AS INTEGER) AS rank,
       CAST(date_diff('day', CAST(issue_date AS DATE), DATE '2026-01-01') AS INTEGER) AS days_since, title,
       CASE WHEN trim(summary) IS NULL OR trim(summary) IN ('', 'None') THEN NULL
            WHEN length(trim(summary)) > 600 THEN left(trim(summary), 600) || '…' ELSE trim(summary) END
         AS summary_short,
       """ + _tags_sql("pathogen_mentions") + """ AS pathogens, """ + _tags_sql("geographic_mentions") + """ AS places
FROM typed WHERE type IN ('Health Alert', 'Health Advisory') AND issue_date IS NOT NULL
ORDER BY issue_date DESC, han_number DESC LIMIT 1
"""

# Reference SQL (DuckDB dialect) for the adaptive alert timeline, as of 2026-01-01.
ADVISORY_TIMELINE_SQL = "WITH " + _TYPED_ADVISORIES_SQL + r""",
d AS (SELECT * FROM typed WHERE issue_date IS NOT NULL),
w AS (SELECT count(*) FILTER (WHERE issue_date >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 90 DAY
                                AND issue_date <= TIMESTAMP '2026-01-01 00:00:00') < 3 AS widened FROM d)
SELECT han_number, issue_date, type, CAST(rnk AS INTEGER) AS rank, w.widened
FROM d, w
WHERE issue_date <= TIMESTAMP '2026-01-01 00:00:00'
  AND issue_date >= TIMESTAMP '2026-01-01 00:00:00' - CASE WHEN w.widened THEN INTERVAL 365 DAY ELSE INTERVAL 90 DAY END
"""
