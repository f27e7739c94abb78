"""Landed-file jobs: roll raw extracts (payments, grants, labour series, broadband, vaccination feeds,
programme reports, weekly deaths, environmental block groups, report-table cells) up to the grain the analytics use, plus the small extract shapes (derived percentages, facility
extracts with service flags, grain split by code length, additive columns). Each job takes the
landed rows as a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import fips_state
from ..functions.numeric import exact_sum, half_even, null_if, per_100k, safe_ratio, strict_number, weighted_mean
from ..functions.text import upper_trim, zero_pad
from ..operators.relational import union_all
from ..operators.reshape import melt
from ..sources.tables import read_table


def payments_by_state(payments: DataFrame) -> DataFrame:
    """Industry payments per recipient state: payments, distinct recipients and manufacturers, dollars.

    Input: recipient_state, recipient_id, manufacturer, amount.
    """
    rows = payments.withColumn("state", upper_trim("recipient_state")).where(F.col("state").isNotNull())
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("payments"), F.countDistinct("recipient_id").alias("recipients"),
        F.countDistinct("manufacturer").alias("manufacturers"),
        half_even(F.coalesce(exact_sum("amount"), F.lit(0)), 2).cast("double").alias("total_usd"))


UNKNOWN_INSTITUTE = "UNK"


def grants_by_institute(grants: DataFrame) -> DataFrame:
    """Grants per fiscal year x state x institute: award sum (missing awards as 0) and count.

    Input: fiscal_year, state, institute, award. A missing or blank institute is coded UNK.
    """
    inst = F.upper(F.trim("institute"))
    rows = grants.select(F.col("fiscal_year").cast("int").alias("fiscal_year"), upper_trim("state").alias("state"),
                         F.when(inst.isNull() | (inst == ""), F.lit(UNKNOWN_INSTITUTE)).otherwise(inst).alias("institute"),
                         F.coalesce(F.col("award"), F.lit(0.0)).alias("award"))
    return rows.groupBy("fiscal_year", "state", "institute").agg(
        half_even(exact_sum("award"), 2).cast("double").alias("award_total"), F.count(F.lit(1)).alias("grants"))


def unemployment_series(series: DataFrame) -> DataFrame:
    """Labour-statistics state series -> (state, fips, year, month, rate); the annual average (M13) is dropped.

    Input: series_id (e.g. LASST060000000000003: positions 6-7 are the state FIPS code), year, period
    (M01..M13), value (text).
    """
    period = F.trim("period")
    rows = series.where(period.rlike(r"^M(0[1-9]|1[0-2])$"))
    fips = F.substring(F.trim("series_id"), 6, 2)
    return rows.select(fips_state(fips).alias("state_abbr"), fips.alias("fips"), F.col("year").cast("int").alias("year"),
                       F.substring(period, 2, 2).cast("int").alias("month"), strict_number("value").alias("rate"))


BROADBAND_TIERS = ["25_3", "100_20", "fiber", "any"]


def broadband_coverage(raw: DataFrame) -> DataFrame:
    """County broadband coverage: 5-digit county code, state, and the share of housing units per tier.

    Input: county_fips (text or number, may have lost leading zeros), housing_units, units_<tier>; a county may come
    in several rows, whose units are added up. Negative counts are sentinels (missing): a share is taken over the rows
    that have both counts. A zero or missing denominator gives null shares.
    """
    code = zero_pad(F.trim(F.col("county_fips").cast("string")), 5)
    total = null_if("housing_units", F.col("housing_units") < 0)
    units = {t: null_if(f"units_{t}", F.col(f"units_{t}") < 0) for t in BROADBAND_TIERS}
    shares = [safe_ratio(F.sum(F.when(total.isNotNull(), u)), F.sum(F.when(u.isNotNull(), total)), 100.0) for u in units.values()]
    out = (raw.groupBy(code.alias("code")).agg(F.sum(total).alias("units"), *[x.alias(f"pct_{t}") for t, x in zip(units, shares)])
           .where(F.col("code").rlike(r"^[0-9]{5}$")))
    return out.select(F.col("code").alias("county_fips"), fips_state(F.substring("code", 1, 2)).alias("state_abbr"),
                      F.col("units").alias("housing_units"), *[half_even(f"pct_{t}", 2).alias(f"pct_{t}") for t in units])


VACCINATION_COLUMNS = ["geography", "period", "vaccine", "group", "coverage_pct", "sample_size"]


def stack_feeds(feeds: Mapping[str, tuple[DataFrame, Mapping[str, str]]], columns: Sequence[str] = VACCINATION_COLUMNS,
                tag: str = "source") -> DataFrame:
    """Stack feeds with different column names into one schema with a source tag.

    ``feeds`` maps a source tag to (frame, {common column: feed column}); common columns a feed lacks are null.
    """
    parts = []
    for source, (df, mapping) in feeds.items():
        cols = [(F.col(mapping[c]) if c in mapping else F.lit(None)).cast("string").alias(c) for c in columns]
        parts.append(df.select(F.lit(source).alias(tag), *cols))
    out = union_all(parts)
    return out.withColumn("coverage_pct", strict_number("coverage_pct")).withColumn(
        "sample_size", strict_number("sample_size").cast("bigint"))


def awardee_profile(tables: Sequence[DataFrame], key: str = "awardee_id") -> DataFrame:
    """Join programme report tables into one row per awardee (full outer join on the key)."""
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, key, "full_outer")
    return out


def weekly_deaths_to_annual(eras: Sequence[tuple[DataFrame, Mapping[str, str]]], population: DataFrame) -> DataFrame:
    """Weekly wide death counts by cause -> annual (state, year, cause) totals with crude rates per 100k.

    ``eras``: (weekly frame with state, year, week and one column per cause, {column: cause name}); eras
    use different column names for the same causes. A cause whose weekly cells are all missing in a
    year stays missing (not 0). ``population``: state, year, population.
    """
    longs = []
    for df, causes in eras:
        long = melt(df.withColumn("state", upper_trim("state")), ["state", "year", "week"], list(causes), "column", "deaths")
        mapping = F.create_map(*[F.lit(x) for kv in causes.items() for x in kv])
        longs.append(long.select("state", "year", F.element_at(mapping, F.col("column")).alias("cause"), "deaths"))
    annual = union_all(longs).groupBy("state", "year", "cause").agg(F.sum("deaths").alias("deaths"))
    pop = population.groupBy(upper_trim("state").alias("state"), "year").agg(F.avg("population").alias("population"))
    out = annual.join(pop, ["state", "year"], "left")
    return out.select("state", F.col("year").cast("int").alias("year"), "cause", "deaths",
                      half_even(per_100k("deaths", "population"), 1).alias("crude_rate_per_100k"))


def county_from_block_groups(years: Mapping[int, tuple[DataFrame, Mapping[str, str]]], indicators: Sequence[str],
                             population: str = "population") -> DataFrame:
    """Environmental block-group indicators -> county x year population-weighted means.

    ``years`` maps a year to (block-group frame, {standard name: that year's column}); the map must
    name ``geoid``, ``population`` and each indicator. GEOIDs are zero-padded to 12 digits and their
    first five digits are the county. Values at or below -900 (and negative populations) are missing.
    """
    parts = []
    for year, (df, mapping) in years.items():
        cols = [F.col(mapping[c]).alias(c) for c in ["geoid", population, *indicators]]
        parts.append(df.select(F.lit(year).alias("year"), *cols))
    rows = union_all(parts)
    geoid = zero_pad(F.trim(F.col("geoid").cast("string")), 12)
    pop = null_if(F.col(population).cast("double"), F.col(population).cast("double") < 0)
    rows = rows.select("year", F.substring(geoid, 1, 5).alias("county_fips"), pop.alias(population),
                       *[null_if(F.col(i).cast("double"), F.col(i).cast("double") <= -900).alias(i) for i in indicators])
    out = rows.where(F.col("county_fips").rlike(r"^[0-9]{5}$")).groupBy("county_fips", "year").agg(
        F.count(F.lit(1)).alias("block_groups"), F.sum(population).alias(population),
        *[weighted_mean(i, population).alias(i) for i in indicators])
    return out.select("county_fips", fips_state(F.substring("county_fips", 1, 2)).alias("state_abbr"),
                      F.col("year").cast("int").alias("year"), "block_groups", population,
                      *[half_even(i, 3).alias(i) for i in indicators])


FOOTER_PREFIXES = ["source", "note", "*", "†"]


def tidy_report_tables(cells: DataFrame) -> DataFrame:
    """Published report tables as raw cells (file, row, col, value) -> tidy estimate rows.

    Per file the header is the first row holding a 'State' cell and an 'Estimate' cell;
    header text '<group> Estimate', '<group> ... Lower', '<group> ... Upper' assigns each column a group
    and a role. Rows below the header become (file, state, group, estimate, lower, upper); footers
    (Source / Note / footnote marks), blank states and all-empty triplets are skipped.
    """
    v = F.lower(F.trim("value"))
    head = (cells.groupBy("file", "row")
            .agg(F.bool_or(v == "state").alias("s"), F.bool_or(v.contains("estimate")).alias("e"))
            .where("s AND e").groupBy("file").agg(F.min("row").alias("header_row")))
    hcells = (cells.alias("c").join(head.alias("h"), (F.col("c.file") == F.col("h.file"))
                                    & (F.col("c.row") == F.col("h.header_row")))
              .select(F.col("c.file").alias("file"), F.col("c.col").alias("col"), F.trim(F.col("c.value")).alias("h")))
    low = F.lower("h")
    kind = (F.when(low == "state", "state").when(low.contains("estimate"), "est")
            .when(low.contains("lower"), "lo").when(low.contains("upper"), "hi"))
    group = F.trim(F.regexp_replace("h", r"(?i)\s*(estimate|95%\s*ci|\(?lower\)?|\(?upper\)?)\s*", " "))
    roles = hcells.select("file", "col", kind.alias("kind"), group.alias("grp")).where(F.col("kind").isNotNull())
    body = cells.join(head, "file").where(F.col("row") > F.col("header_row")).join(roles, ["file", "col"])
    states = (body.where(F.col("kind") == "state").select("file", "row", F.trim("value").alias("state"))
              .where(F.col("state").isNotNull() & (F.col("state") != "")))
    for prefix in FOOTER_PREFIXES:
        states = states.where(~F.lower("state").startswith(prefix))
    values = body.where(F.col("kind") != "state").select("file", "row", "grp", "kind", strict_number(
        F.regexp_replace("value", r"[,%\s]", "")).alias("x"))
    tidy = values.groupBy("file", "row", "grp").pivot("kind", ["est", "lo", "hi"]).agg(F.first("x", ignorenulls=True))
    out = tidy.join(states, ["file", "row"])
    return (out.where(F.col("est").isNotNull() | F.col("lo").isNotNull() | F.col("hi").isNotNull())
            .select("file", "state", F.col("grp").alias("group"), F.col("est").alias("estimate"),
                    F.col("lo").alias("lower"), F.col("hi").alias("upper")))


def derived_percentages(df: DataFrame, keys: Sequence[str], spec: Mapping[str, tuple[Sequence[str], Sequence[str]]],
                        digits: int = 2) -> DataFrame:
    """Percentages derived from summed subcomponent columns, per ``keys``.

    ``spec`` maps an output name to (numerator columns, denominator columns): the numerator and the
    denominator are sums of those columns over the group (nulls skipped), and the result is
    numerator / denominator * 100 rounded half-even, null when the denominator is null or not positive.
    Example spec: {"uninsured_pct": (["uninsured"], ["insured", "uninsured"])}.
    """
    needed = sorted({c for num, den in spec.values() for c in (*num, *den)})
    sums = df.groupBy(*keys).agg(*[F.sum(c).alias(f"__s_{c}") for c in needed])

    def total(cols: Sequence[str]) -> Column:
        parts = [F.col(f"__s_{c}") for c in cols]
        any_present = F.lit(False)
        for p in parts:
            any_present = any_present | p.isNotNull()
        return F.when(any_present, sum((F.coalesce(p, F.lit(0)) for p in parts), F.lit(0)))

    return sums.select(*keys, *[half_even(safe_ratio(total(num), total(den), 100.0), digits).alias(name)
                                for name, (num, den) in spec.items()])


# Services of treatment facilities: the flag, and the wording that stands for it.
SERVICE_FLAGS = {"is_substance_use": "substance use", "is_mental_health": "mental health", "is_co_occurring": "co-occurring"}


def facilities_flagged(extract: DataFrame, flags: Mapping[str, str] = SERVICE_FLAGS) -> DataFrame:
    """Treatment facilities without repeats, and which services each of them offers.

    Records equal in name, city, state and phone (exactly, null equals null) are one facility. Its first record stays and
    alone decides the flags: whether the service text holds the wording, in any case.
    """
    same = ["name", "city", "state", "phone"]
    kept = extract.groupBy(*same).agg(F.min(F.struct("record_id", "service_text")).alias("kept"), F.count(F.lit(1)).alias("copies"))
    services = F.lower(F.coalesce("kept.service_text", F.lit("")))
    return kept.select("kept.record_id", *same, *(services.contains(wording).alias(flag) for flag, wording in flags.items()), "copies")


def facility_extract_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facilities_flagged(read_table(spark, tables_dir, "facility_extract"))


# Reference SQL (DuckDB dialect) for the facility extract.
FACILITY_FLAGS_SQL = """
SELECT min(record_id) AS record_id, name, city, state, phone,
       coalesce(contains(lower(arg_min(coalesce(service_text, ''), record_id)), 'substance use'), false) AS is_substance_use,
       coalesce(contains(lower(arg_min(coalesce(service_text, ''), record_id)), 'mental health'), false) AS is_mental_health,
       coalesce(contains(lower(arg_min(coalesce(service_text, ''), record_id)), 'co-occurring'), false) AS is_co_occurring, count(*) AS copies
FROM facility_extract GROUP BY name, city, state, phone
"""


def split_by_code_length(df: DataFrame, code: str) -> tuple[DataFrame, DataFrame]:
    """Split a mixed-grain file by the length of its trimmed geographic code: 2 = state, 5 = county.

    Rows with any other code length belong to neither part.
    """
    n = F.length(F.trim(F.col(code)))
    return df.where(n == 2), df.where(n == 5)


def additive_columns(df: DataFrame, base_columns: Sequence[str], keys: Sequence[str],
                     state: str = "state") -> DataFrame:
    """Extract only what a base dataset lacks: key columns plus columns not already in the base,
    state rows only (the 50 states and DC, any spelling), so loading it next to the base adds
    information without repeating it."""
    from ..functions.geo import state_code
    extra = [c for c in df.columns if c not in set(base_columns) and c not in set(keys)]
    return df.where(state_code(state).isNotNull()).select(*keys, *extra)
