"""Jobs over the long-format observations table (one metric value per row, published as text).

Shared rules: values are parsed with the strict number grammar and sentinel codes (<= -900) count
as missing; state spellings (codes, full names, any case and padding) map to the 50 states + DC and
everything else (territories, national rows) is left out of state figures; "all strata" rows are
those whose sex, race and age group are each null or 'All'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import state_code
from ..functions.numeric import exact_mean_sql, half_even, is_number, measured_value, parse_measure, stable_mean
from ..functions.text import strip_county, title_label, upper_trim
from ..operators.aggregates import dense_year_grid
from ..operators.ranking import pick_max
from ..sources.tables import read_table

ALL = "All"
STRATA = ["sex", "race", "age_group"]
SERIES = ["dataset_key", "state", "county", "metric_name", "sex", "race", "age_group"]


def all_strata() -> Column:
    cond = F.lit(True)
    for c in STRATA:
        cond = cond & (F.col(c).isNull() | (F.col(c) == ALL))
    return cond


def state_values(obs: DataFrame, strata: bool = True) -> DataFrame:
    """Observations of the 50 states + DC with ``state_abbr`` and parsed ``value`` columns."""
    out = obs.withColumn("state_abbr", state_code("state")).where(F.col("state_abbr").isNotNull())
    if strata:
        out = out.where(all_strata())
    return out.withColumn("value", measured_value("metric_value"))


def numeric_parse(obs: DataFrame) -> DataFrame:
    parsed = parse_measure("metric_value")
    return obs.select("obs_id", F.col("metric_value").alias("raw"), parsed.value.alias("value"),
                      parsed.kind.alias("kind"))


def observations_numeric_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numeric_parse(read_table(spark, tables_dir, "observations"))


PREVALENCE = ["diabetes_pct", "obesity_pct", "chd_pct"]


def long_to_wide(obs: DataFrame, dataset: str = "chronic_prevalence", metrics=tuple(PREVALENCE)) -> DataFrame:
    """One row per (state, year) with one mean column per measure (explicit pivot values)."""
    rows = (state_values(obs).where((F.col("dataset_key") == dataset) & F.col("metric_name").isin(list(metrics))
                                    & F.col("value").isNotNull()))
    wide = rows.groupBy("state_abbr", "year").pivot("metric_name", list(metrics)).agg(F.avg("value"))
    return wide.select("state_abbr", "year", *metrics)


def metric_long_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_to_wide(read_table(spark, tables_dir, "observations"))


def yearly_state_means(obs: DataFrame, annual_only: bool = False) -> DataFrame:
    rows = state_values(obs).where(F.col("value").isNotNull())
    if annual_only:
        rows = rows.where(F.col("month").isNull())
    return rows.groupBy("dataset_key", "state_abbr", "metric_name", "year").agg(F.avg("value").alias("value"))


def yoy_change(obs: DataFrame) -> DataFrame:
    """Change of every annual state series between its last two years with data."""
    yearly = yearly_state_means(obs, annual_only=True)
    series = ["dataset_key", "state_abbr", "metric_name"]
    # Each series holds one row per year, so the window partitions stay small whatever the skew of raw rows.
    w = Window.partitionBy(*series).orderBy(F.col("year").desc())
    top2 = yearly.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= 2)
    pairs = top2.groupBy(*series).agg(
        F.max(F.when(F.col("__rn") == 2, F.col("year"))).alias("prev_year"),
        F.max(F.when(F.col("__rn") == 1, F.col("year"))).alias("cur_year"),
        F.max(F.when(F.col("__rn") == 2, F.col("value"))).alias("prev_value"),
        F.max(F.when(F.col("__rn") == 1, F.col("value"))).alias("cur_value"),
    ).where(F.col("prev_year").isNotNull())
    change = F.when(F.col("prev_value") > 0,
                    half_even((F.col("cur_value") - F.col("prev_value")) / F.col("prev_value") * 100.0, 1))
    return pairs.select(*series, "prev_year", "cur_year", "prev_value", "cur_value", change.alias("change_pct"))


def metric_yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yoy_change(read_table(spark, tables_dir, "observations"))


def county_rollup(obs: DataFrame, dataset: str = "sti_cases") -> DataFrame:
    """County counts re-aggregated to states after normalising state and county spellings."""
    rows = (state_values(obs, strata=False)
            .where((F.col("dataset_key") == dataset) & (F.col("granularity") == "county"))
            .withColumn("county", strip_county("county")).where(F.col("county").isNotNull()))
    per_county = rows.groupBy("state_abbr", "county", "year", "metric_name").agg(F.avg("value").alias("county_value"))
    return (per_county.groupBy("state_abbr", "year", "metric_name")
            .agg(F.sum("county_value").alias("cases"), F.count("county_value").alias("counties")))


def county_to_state_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return county_rollup(read_table(spark, tables_dir, "observations"))


def year_coverage(obs: DataFrame) -> DataFrame:
    """Dense (dataset, year) grid over each dataset's span with rows, states and parsable values."""
    spans = obs.groupBy("dataset_key").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    grid = dense_year_grid(spans.where(F.col("lo").isNotNull()), "dataset_key", "lo", "hi")
    counts = (obs.select("dataset_key", "year", state_code("state").alias("state_abbr"),
                         is_number("metric_value").alias("ok"))
              .groupBy("dataset_key", "year")
              .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("state_abbr").alias("states"),
                   F.count_if("ok").alias("parsed")))
    out = grid.join(counts, ["dataset_key", "year"], "left")
    return out.select("dataset_key", "year", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                               for c in ("rows", "states", "parsed")])


def dataset_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_coverage(read_table(spark, tables_dir, "observations"))


def dedupe(obs: DataFrame) -> DataFrame:
    """Collapse re-loaded rows (equal in all but obs_id and notes) into the smallest obs_id."""
    keys = [c for c in obs.columns if c not in ("obs_id", "notes")]
    first = F.min(F.struct("obs_id", "notes")).alias("__first")
    out = obs.groupBy(*keys).agg(first, F.count(F.lit(1)).alias("copies"))
    return out.select(F.col("__first.obs_id").alias("obs_id"), *keys, F.col("__first.notes").alias("notes"), "copies")


def observations_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe(read_table(spark, tables_dir, "observations"))


# Unit inferred from a metric name: (substrings of the lower-cased name, unit); first rule that applies wins.
UNIT_RULES = [
    (["per_100k", "per 100k"], "per 100k"),
    (["pct", "rate", "percent"], "%"),
    (["spending", "amount", "dollars", "_usd"], "USD"),
]
# Direction of goodness: the first substring found, in this order, decides lower_is_better.
DIRECTION_RULES = [
    ("sir", True), ("readmission", True), ("uninsured", True), ("unemployment", True), ("wait", True),
    ("od_deaths", True), ("poverty", True), ("shortage", True), ("mortality", True),
    ("physicians", False), ("rn_per", False), ("beds", False), ("vaccination", False),
]


def infer_unit(name: Column) -> Column:
    n = F.lower(name)
    expr = None
    for words, unit in UNIT_RULES:
        cond = None
        for w in words:
            cond = n.contains(w) if cond is None else cond | n.contains(w)
        expr = F.when(cond, F.lit(unit)) if expr is None else expr.when(cond, F.lit(unit))
    return expr.otherwise(F.lit(None).cast("string"))


def infer_lower_is_better(name: Column) -> Column:
    n = F.lower(name)
    expr = None
    for word, lower in DIRECTION_RULES:
        expr = F.when(n.contains(word), F.lit(lower)) if expr is None else expr.when(n.contains(word), F.lit(lower))
    return expr.otherwise(F.lit(True))


def metric_registry_rows(obs: DataFrame) -> DataFrame:
    names = obs.select("dataset_key", "metric_name").distinct()
    m = F.col("metric_name")
    return names.select("dataset_key", "metric_name", infer_unit(m).alias("unit"), title_label(m).alias("label"),
                        infer_lower_is_better(m).alias("lower_is_better"))


def metric_unit_inference(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Infer unit, label and direction per metric and upsert them into the metric registry."""
    from ..operators.relational import upsert
    from ..sources.sinks import run_folder
    from ..sources.store import VersionedTable
    rows = metric_registry_rows(read_table(spark, tables_dir, "observations"))
    table = VersionedTable(spark, registry_root or run_folder(spark, "metric_registry"))
    existing = table.read()
    merged = rows if existing is None else upsert(existing.select(*rows.columns), rows, ["dataset_key", "metric_name"])
    table.commit(merged)
    return table.read()


def latest_values(obs: DataFrame) -> DataFrame:
    """Most recent observation with a usable value per series (ties: smallest obs_id)."""
    rows = (obs.select("obs_id", "dataset_key", upper_trim("state").alias("state"), strip_county("county").alias("county"),
                       "metric_name", "sex", "race", "age_group", "year", "month",
                       measured_value("metric_value").alias("value"))
            .where(F.col("state").isNotNull() & F.col("value").isNotNull()))
    latest = pick_max(rows, SERIES, [F.col("year"), F.col("month"), -F.col("obs_id")],
                      payload=["year", "month", "value", "obs_id"])
    return latest


def latest_value_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_values(read_table(spark, tables_dir, "observations"))


def overdose_latest(obs: DataFrame) -> DataFrame:
    """Overdose deaths per state at its last reported month of the latest year, as a whole count."""
    rows = (state_values(obs, strata=False)
            .where((F.col("dataset_key") == "overdose_deaths") & (F.col("metric_name") == "overdose_deaths")
                   & F.col("value").isNotNull()))
    year = rows.select(F.max("year")).scalar()
    monthly = rows.where(F.col("year") == year).groupBy("state_abbr", "month").agg(F.avg("value").alias("v"))
    last = pick_max(monthly, ["state_abbr"], [F.col("month")], payload=["month", "v"])
    return last.select("state_abbr", year.cast("int").alias("year"), "month",
                       half_even("v", 0).cast("bigint").alias("deaths"))


def overdose_latest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overdose_latest(read_table(spark, tables_dir, "observations"))


def hospital_ratings(obs: DataFrame) -> DataFrame:
    rows = state_values(obs, strata=False).where(
        (F.col("dataset_key") == "hospital_ratings") & (F.col("metric_name") == "overall_rating"))
    year = rows.where(F.col("value").isNotNull()).select(F.max("year")).scalar()
    return (rows.where(F.col("year") == year).groupBy("state_abbr")
            .agg(F.count(F.lit(1)).alias("hospitals"), F.count("value").alias("rated"),
                 half_even(F.avg("value"), 2).alias("avg_rating"))
            .select("state_abbr", year.cast("int").alias("year"), "hospitals", "rated", "avg_rating"))


def hospital_rating_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hospital_ratings(read_table(spark, tables_dir, "observations"))


def shortage_rollup(obs: DataFrame) -> DataFrame:
    rows = state_values(obs, strata=False).where(F.col("dataset_key") == "shortage_areas")
    year = rows.where(F.col("value").isNotNull()).select(F.max("year")).scalar()
    rows = (rows.where(F.col("year") == year).withColumn("county", strip_county("county"))
            .where(F.col("county").isNotNull()))
    return (rows.groupBy("state_abbr")
            .agg(F.countDistinct("county").alias("counties"),
                 half_even(stable_mean(F.when(F.col("metric_name") == "hpsa_score", F.col("value"))), 2)
                 .cast("double").alias("mean_score"),
                 half_even(F.sum(F.when(F.col("metric_name") == "hpsa_fte", F.col("value"))), 2).alias("total_fte"))
            .select("state_abbr", year.cast("int").alias("year"), "counties", "mean_score", "total_fte"))


def shortage_area_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shortage_rollup(read_table(spark, tables_dir, "observations"))


# Workforce professions reported per 100,000 residents: (metric name, profession label).
PROFESSIONS = [("physicians", "physicians"), ("registered_nurses", "registered_nurses"), ("dentists", "dentists")]


def workforce_supply(obs: DataFrame, n_states: int = 15) -> DataFrame:
    """Supply per 100k residents for the ``n_states`` most populous states, long by profession."""
    rows = state_values(obs).where((F.col("dataset_key") == "workforce_supply") & F.col("value").isNotNull())
    year = rows.where(F.col("metric_name") == "population").select(F.max("year")).scalar()
    metrics = ["population"] + [m for m, _ in PROFESSIONS]
    wide = (rows.where(F.col("year") == year).groupBy("state_abbr")
            .pivot("metric_name", metrics).agg(F.avg("value")).where(F.col("population").isNotNull()))
    top = wide.orderBy(F.col("population").desc(), F.col("state_abbr")).limit(n_states)
    long = top.select("state_abbr", "population", F.explode(F.array(*[
        F.struct(F.lit(label).alias("profession"), F.col(m).alias("count")) for m, label in PROFESSIONS])).alias("p"))
    return long.select("state_abbr", half_even("population", 0).cast("bigint").alias("population"), "p.profession",
                       half_even(F.col("p.count") / F.col("population") * 100000.0, 1).alias("per_100k"))


def workforce_supply_per_100k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce_supply(read_table(spark, tables_dir, "observations"))


def _obs_prelude() -> str:
    from ..functions.geo import states_values_sql
    return r"""
sn AS (SELECT code, upper(name) AS uname FROM {states}),
obs_s AS (
  SELECT o.*,
         coalesce(c.code, n.code) AS state_abbr,
         CASE WHEN regexp_full_match(trim(metric_value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND TRY_CAST(trim(metric_value) AS DOUBLE) > -900
              THEN TRY_CAST(trim(metric_value) AS DOUBLE) END AS value,
         (sex IS NULL OR sex = 'All') AND (race IS NULL OR race = 'All') AND (age_group IS NULL OR age_group = 'All')
           AS strata_ok
  FROM observations o
  LEFT JOIN sn c ON upper(trim(o.state)) = c.code
  LEFT JOIN sn n ON upper(trim(o.state)) = n.uname
)""".format(states=states_values_sql())


# Reference SQL (DuckDB dialect) for the latest usable value of every series.
LATEST_VALUES_SQL = "WITH " + _obs_prelude() + r"""
SELECT dataset_key, upper(trim(state)) AS state, regexp_replace(trim(county), ' [Cc][Oo][Uu][Nn][Tt][Yy]$', '') AS county,
       metric_name, sex, race, age_group, year, month, value, obs_id
FROM obs_s WHERE state IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY dataset_key, upper(trim(state)), regexp_replace(trim(county), ' [Cc][Oo][Uu][Nn][Tt][Yy]$', ''),
               metric_name, sex, race, age_group
  ORDER BY year DESC NULLS LAST, month DESC NULLS LAST, obs_id) = 1
"""

# Reference SQL (DuckDB dialect) for re-loaded observation collapse.
DEDUPE_SQL = r"""
SELECT min(obs_id) AS obs_id, dataset_key, state, county, granularity, year, month, metric_name, metric_value, unit,
       sex, race, age_group, first(notes ORDER BY obs_id) AS notes, count(*) AS copies
FROM observations
GROUP BY dataset_key, state, county, granularity, year, month, metric_name, metric_value, unit, sex, race, age_group
"""

# Reference SQL (DuckDB dialect) for the dense (dataset, year) coverage grid.
YEAR_COVERAGE_SQL = "WITH " + _obs_prelude() + r""",
spans AS (SELECT dataset_key, min(year) AS lo, max(year) AS hi FROM observations GROUP BY dataset_key),
grid AS (SELECT dataset_key, unnest(range(lo, hi + 1)) AS year FROM spans WHERE lo IS NOT NULL),
counts AS (
  SELECT dataset_key, year, count(*) AS rows, count(DISTINCT state_abbr) AS states,
         count(*) FILTER (WHERE regexp_full_match(trim(metric_value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
           AS parsed
  FROM obs_s GROUP BY dataset_key, year)
SELECT g.dataset_key, CAST(g.year AS INTEGER) AS year, coalesce(rows, 0) AS rows, coalesce(states, 0) AS states,
       coalesce(parsed, 0) AS parsed
FROM grid g LEFT JOIN counts c ON g.dataset_key = c.dataset_key AND g.year = c.year
"""

# Reference SQL (DuckDB dialect) for the county-to-state case rollup.
COUNTY_ROLLUP_SQL = "WITH " + _obs_prelude() + r""",
c AS (
  SELECT state_abbr, regexp_replace(trim(county), ' [Cc][Oo][Uu][Nn][Tt][Yy]$', '') AS county, year, metric_name,
         avg(value) AS county_value
  FROM obs_s WHERE dataset_key = 'sti_cases' AND granularity = 'county' AND state_abbr IS NOT NULL
                   AND county IS NOT NULL
  GROUP BY ALL)
SELECT state_abbr, year, metric_name, sum(county_value) AS cases, count(county_value) AS counties
FROM c GROUP BY state_abbr, year, metric_name
"""

# Reference SQL (DuckDB dialect) for the last reported overdose month per state.
OVERDOSE_LATEST_SQL = "WITH " + _obs_prelude() + r""",
r AS (SELECT * FROM obs_s WHERE dataset_key = 'overdose_deaths' AND metric_name = 'overdose_deaths'
      AND state_abbr IS NOT NULL AND value IS NOT NULL),
y AS (SELECT max(year) AS y FROM r),
m AS (SELECT state_abbr, month, avg(value) AS v FROM r, y WHERE year = y.y GROUP BY state_abbr, month)
SELECT state_abbr, (SELECT y FROM y) AS year, month, CAST(round_even(v, 0) AS BIGINT) AS deaths
FROM m QUALIFY row_number() OVER (PARTITION BY state_abbr ORDER BY month DESC NULLS LAST) = 1
"""

# Reference SQL (DuckDB dialect) for hospital star ratings per state.
HOSPITAL_RATINGS_SQL = "WITH " + _obs_prelude() + r""",
r AS (SELECT * FROM obs_s WHERE dataset_key = 'hospital_ratings' AND metric_name = 'overall_rating'
      AND state_abbr IS NOT NULL),
y AS (SELECT max(year) AS y FROM r WHERE value IS NOT NULL)
SELECT state_abbr, (SELECT y FROM y) AS year, count(*) AS hospitals, count(value) AS rated,
       round_even(avg(value), 2) AS avg_rating
FROM r, y WHERE year = y.y GROUP BY state_abbr
"""

# Reference SQL (DuckDB dialect) for year-over-year change of annual state metrics.
YOY_SQL = "WITH " + _obs_prelude() + r""",
yv AS (SELECT dataset_key, state_abbr, metric_name, year, avg(value) AS value FROM obs_s
       WHERE state_abbr IS NOT NULL AND strata_ok AND month IS NULL AND value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_key, state_abbr, metric_name ORDER BY year DESC) AS rn FROM yv),
p AS (SELECT dataset_key, state_abbr, metric_name,
             max(year) FILTER (WHERE rn = 2) AS prev_year, max(year) FILTER (WHERE rn = 1) AS cur_year,
             max(value) FILTER (WHERE rn = 2) AS prev_value, max(value) FILTER (WHERE rn = 1) AS cur_value
      FROM r WHERE rn <= 2 GROUP BY ALL)
SELECT *, CASE WHEN prev_value > 0 THEN round_even((cur_value - prev_value) / prev_value * 100, 1) END AS change_pct
FROM p WHERE prev_year IS NOT NULL
"""

# Reference SQL (DuckDB dialect) for shortage designations by state at the latest year.
SHORTAGE_ROLLUP_SQL = "WITH " + _obs_prelude() + r""",
r AS (SELECT * FROM obs_s WHERE dataset_key = 'shortage_areas' AND state_abbr IS NOT NULL),
y AS (SELECT max(year) AS y FROM r WHERE value IS NOT NULL),
c AS (SELECT r.*, regexp_replace(trim(county), ' [Cc][Oo][Uu][Nn][Tt][Yy]$', '') AS cty FROM r, y WHERE year = y.y)
SELECT state_abbr, CAST((SELECT y FROM y) AS INTEGER) AS year, count(DISTINCT cty) AS counties,
       """ + exact_mean_sql("value", "metric_name = 'hpsa_score'", 2) + r""" AS mean_score,
       round_even(sum(value) FILTER (WHERE metric_name = 'hpsa_fte'), 2) AS total_fte
FROM c WHERE cty IS NOT NULL GROUP BY state_abbr
"""

# Reference SQL (DuckDB dialect) for chronic-disease prevalence, one column per measure.
LONG_TO_WIDE_SQL = "WITH " + _obs_prelude() + r"""
SELECT state_abbr, year,
       avg(value) FILTER (WHERE metric_name = 'diabetes_pct') AS diabetes_pct,
       avg(value) FILTER (WHERE metric_name = 'obesity_pct') AS obesity_pct,
       avg(value) FILTER (WHERE metric_name = 'chd_pct') AS chd_pct
FROM obs_s WHERE dataset_key = 'chronic_prevalence' AND strata_ok AND state_abbr IS NOT NULL AND value IS NOT NULL
  AND metric_name IN ('diabetes_pct', 'obesity_pct', 'chd_pct')
GROUP BY state_abbr, year
"""

# Reference SQL (DuckDB dialect) for the kind and value of every published text value.
NUMERIC_PARSE_SQL = r"""
WITH t AS (SELECT obs_id, metric_value AS raw, trim(metric_value) AS t FROM observations),
s AS (SELECT *, replace(replace(t, ',', ''), '$', '') AS stripped FROM t),
b AS (SELECT *, suffix(stripped, '%') AS is_pct,
             CASE WHEN suffix(stripped, '%') THEN left(stripped, length(stripped) - 1) ELSE stripped END AS body FROM s),
k AS (SELECT *, CASE WHEN regexp_full_match(body, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(body AS DOUBLE) END AS number,
                CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(t AS DOUBLE) END AS plain FROM b),
c AS (SELECT *, CASE WHEN t IS NULL OR t = '' THEN 'empty'
                     WHEN lower(t) IN ('*', '-', '#', 'n/a', 'not available', 'suppressed') THEN 'suppressed'
                     WHEN plain <= -900 THEN 'suppressed'
                     WHEN number IS NULL THEN 'unparsed' WHEN is_pct THEN 'percent' ELSE 'value' END AS kind FROM k)
SELECT obs_id, raw, CASE WHEN kind IN ('value', 'percent') THEN number END AS value, kind FROM c
"""

# Reference SQL (DuckDB dialect) for workforce supply per 100,000 residents of the 15 most populous states.
WORKFORCE_SQL = "WITH " + _obs_prelude() + r""",
r AS (SELECT * FROM obs_s WHERE dataset_key = 'workforce_supply' AND strata_ok AND state_abbr IS NOT NULL
        AND value IS NOT NULL),
y AS (SELECT max(year) AS y FROM r WHERE metric_name = 'population'),
w AS (SELECT state_abbr, avg(value) FILTER (WHERE metric_name = 'population') AS population,
             avg(value) FILTER (WHERE metric_name = 'physicians') AS physicians,
             avg(value) FILTER (WHERE metric_name = 'registered_nurses') AS registered_nurses,
             avg(value) FILTER (WHERE metric_name = 'dentists') AS dentists
      FROM r, y WHERE year = y.y GROUP BY state_abbr),
top AS (SELECT * FROM w WHERE population IS NOT NULL ORDER BY population DESC, state_abbr LIMIT 15),
long AS (SELECT state_abbr, population, 'physicians' AS profession, physicians AS cnt FROM top
         UNION ALL SELECT state_abbr, population, 'registered_nurses', registered_nurses FROM top
         UNION ALL SELECT state_abbr, population, 'dentists', dentists FROM top)
SELECT state_abbr, CAST(round_even(population, 0) AS BIGINT) AS population, profession,
       round_even(cnt / population * 100000.0, 1) AS per_100k
FROM long
"""

# Reference SQL (DuckDB dialect) for the unit, label and direction inferred from each metric name.
METRIC_REGISTRY_SQL = r"""
WITH m AS (SELECT DISTINCT dataset_key, metric_name, lower(metric_name) AS n FROM observations)
SELECT dataset_key, metric_name,
       CASE WHEN contains(n, 'per_100k') OR contains(n, 'per 100k') THEN 'per 100k'
            WHEN contains(n, 'pct') OR contains(n, 'rate') OR contains(n, 'percent') THEN '%'
            WHEN contains(n, 'spending') OR contains(n, 'amount') OR contains(n, 'dollars') OR contains(n, '_usd')
              THEN 'USD' END AS unit,
       array_to_string(list_transform(string_split(replace(replace(metric_name, '_', ' '), '.', ' '), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS label,
       CASE WHEN contains(n, 'sir') THEN true WHEN contains(n, 'readmission') THEN true
            WHEN contains(n, 'uninsured') THEN true WHEN contains(n, 'unemployment') THEN true
            WHEN contains(n, 'wait') THEN true WHEN contains(n, 'od_deaths') THEN true
            WHEN contains(n, 'poverty') THEN true WHEN contains(n, 'shortage') THEN true
            WHEN contains(n, 'mortality') THEN true WHEN contains(n, 'physicians') THEN false
            WHEN contains(n, 'rn_per') THEN false WHEN contains(n, 'beds') THEN false
            WHEN contains(n, 'vaccination') THEN false ELSE true END AS lower_is_better
FROM m
"""
