"""Dataset registry and data-quality jobs: publication, upserts, sanity and contract checks, profiles."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, MapType, StringType

from ..functions.numeric import is_number
from ..operators.relational import union_all, upsert
from ..sources.catalog import scan_observations
from ..sources.sinks import run_folder
from ..sources.store import VersionedTable
from ..sources.tables import RAW_FEEDS, read_table

log = logging.getLogger(__name__)

VALID_LOCATIONS = ["r2", "local", "postgres"]
# Registered feeds stored as tables of their own rather than as rows of the observations table.
OWN_TABLE_FEEDS = [
    "notifiable_weekly", "nursing_home_providers", "nursing_home_deficiencies", "nursing_home_penalties",
    "snf_quality_measures", "partd_prescribers", "medicaid_drug_utilization", "wastewater_levels",
    "health_advisories",
]
NULL_SHARE_LIMIT = 0.9


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def _empty(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    return c.isNull() | (F.trim(c) == "") if _is_text(df, column) else c.isNull()


def _hash_input(df: DataFrame, column: str) -> Column:
    """The value as hashed for copy detection: -0.0 and NaN spellings folded, as equality folds them."""
    c = F.col(column)
    t = df.schema[column].dataType
    if isinstance(t, (DoubleType, FloatType)):
        return F.when(F.isnan(c), F.lit(float("nan")).cast(t)).when(c == 0, F.lit(0.0).cast(t)).otherwise(c)
    return c


def table_profile(df: DataFrame, extra: Sequence[Column] = ()) -> dict:
    """Statistics of every column of ``df`` in at most two passes, with exact copy detection.

    Pass one aggregates, per column, the empty count, the numeric count of text columns and a
    fingerprint: the XOR over rows of ``xxhash64(row hash, value)``. Two columns equal on every row
    (null equals null) have equal fingerprints, so only same-typed pairs with equal fingerprints can
    be copies; pass two, run only when such pairs exist, counts their mismatching rows exactly. The
    work per row grows with the number of columns, not with its square. ``extra`` aggregates ride
    along in pass one. Returns the row count, per-column statistics, the set of equal (earlier, later)
    position pairs and the extra values.
    """
    cols = df.columns
    types = [df.schema[c].dataType.simpleString() for c in cols]
    hashable = [c for c in cols if not isinstance(df.schema[c].dataType, MapType)]
    row_hash = F.xxhash64(*[F.col(c) for c in hashable]) if hashable else F.lit(0)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(_empty(df, c)).alias(f"e{i}"))
        if _is_text(df, c):
            nonempty = F.col(c).isNotNull() & (F.trim(F.col(c)) != "")
            aggs.append(F.count_if(nonempty & is_number(c)).alias(f"n{i}"))
        if c in hashable:
            aggs.append(F.bit_xor(F.xxhash64(row_hash, _hash_input(df, c))).alias(f"h{i}"))
    aggs += [e.alias(f"x{k}") for k, e in enumerate(extra)]
    first = df.agg(*aggs).first()
    rows = first["__rows"]
    candidates = [(j, i) for i in range(len(cols)) for j in range(i)
                  if types[i] == types[j] and cols[i] in hashable and cols[j] in hashable
                  and first[f"h{i}"] == first[f"h{j}"]]
    equal = set()
    if candidates and rows > 0:
        check = df.agg(*[F.count_if(~F.col(cols[i]).eqNullSafe(F.col(cols[j]))).alias(f"d{k}")
                         for k, (j, i) in enumerate(candidates)]).first()
        equal = {pair for k, pair in enumerate(candidates) if check[f"d{k}"] == 0}
    stats = []
    for i, c in enumerate(cols):
        empty = first[f"e{i}"]
        numeric = None
        if _is_text(df, c) and rows - empty > 0:
            numeric = first[f"n{i}"] / (rows - empty)
        stats.append({"column_name": c, "position": i + 1,
                      "empty_share": empty / rows if rows else None, "numeric_share": numeric})
    return {"rows": rows, "columns": stats, "equal": equal,
            "extra": [first[f"x{k}"] for k in range(len(extra))]}


PROFILE_SCHEMA = ("table_name string, column_name string, position int, empty_share double, "
                  "duplicate_of string, numeric_share double, dropped boolean")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: empty share, first earlier identical column, numeric share of text, dropped.

    The result has one row per column (metadata sized); the data work is :func:`table_profile`.
    """
    prof = table_profile(df)
    cols = df.columns
    out = []
    for i, st in enumerate(prof["columns"]):
        dup = next((cols[j] for j in range(i) if (j, i) in prof["equal"]), None)
        share = st["empty_share"]
        dropped = (share is not None and share > NULL_SHARE_LIMIT) or dup is not None
        out.append((table_name, st["column_name"], st["position"], share, dup, st["numeric_share"], dropped))
    return df.sparkSession.createDataFrame(out, PROFILE_SCHEMA)


def column_null_profile(spark: SparkSession, tables_dir: str, tables: Sequence[str] = tuple(RAW_FEEDS)) -> DataFrame:
    return union_all([column_profile(read_table(spark, tables_dir, t), t) for t in tables])


def kept_columns(columns: Sequence[str], prof: dict) -> tuple[list[str], list[str]]:
    """Columns kept and dropped on publication: more than 90% empty, or a copy of an earlier kept column."""
    cols = list(columns)
    kept_pos: list[int] = []
    for i, st in enumerate(prof["columns"]):
        share = st["empty_share"]
        if share is not None and share > NULL_SHARE_LIMIT:
            continue
        if any((k, i) in prof["equal"] for k in kept_pos):
            continue
        kept_pos.append(i)
    kept = [cols[i] for i in kept_pos]
    return kept, [c for c in cols if c not in kept]


def keep_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    return kept_columns(df.columns, table_profile(df))


def detect_granularity(columns: Sequence[str]) -> str:
    cols = set(columns)
    if ({"county", "county_name"} & cols) and "state" in cols:
        return "county"
    if {"state", "state_territory", "reporting_area"} & cols:
        return "state"
    return "national"


def publish_datasets(spark: SparkSession, sources: Mapping[str, Callable[[], DataFrame]], warehouse: str,
                     catalog: VersionedTable, base_catalog: DataFrame) -> DataFrame:
    """Publish each source as a dataset and upsert its catalog row.

    Each source is a function that opens it. One that cannot be opened, read or written is logged and
    recorded as failed, and the others go on.
    """
    results = []
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for key, opened in sources.items():
        columns: list[str] = []
        try:
            df = opened()
            columns = df.columns
            year_col = next((c for c in ("year", "mmwr_year") if c in df.columns
                             and df.schema[c].dataType.typeName() in ("integer", "long", "short")), None)
            extra = [F.min(year_col), F.max(year_col)] if year_col else []
            # One profiling pass (plus an exact check of candidate copies) gives the kept columns,
            # the row count and the year span; the write is the only other pass.
            prof = table_profile(df, extra)
            kept, dropped = kept_columns(df.columns, prof)
            lo, hi = prof["extra"] if year_col else (None, None)
            path = f"{warehouse.rstrip('/')}/{key}.parquet"
            df.select(*kept).write.mode("overwrite").option("compression", "snappy").parquet(path)
            results.append((key, int(prof["rows"]), kept, dropped, detect_granularity(df.columns),
                            lo, hi, "published", path))
        except Exception:
            log.exception("dataset %s was not published", key)
            results.append((key, None, [], columns, detect_granularity(columns), None, None, "failed", None))
    summary = spark.createDataFrame(
        results, "dataset_key string, row_count bigint, kept_columns array<string>, dropped_columns array<string>, "
                 "granularity string, year_start int, year_end int, status string, path string")
    published = summary.where(F.col("status") == "published")
    existing = catalog.read()
    existing = existing if existing is not None else base_catalog
    old = existing.alias("o")
    new = published.alias("n").join(old, F.col("n.dataset_key") == F.col("o.dataset_key"), "left")
    rows = new.select(
        F.col("n.dataset_key").alias("dataset_key"), F.coalesce("o.name", "n.dataset_key").alias("name"),
        F.coalesce("o.agency", F.lit("unknown")).alias("agency"), F.coalesce("o.category", F.lit("uncategorised")).alias("category"),
        F.col("n.granularity").alias("granularity"), F.lit("local").alias("storage_location"),
        F.col("n.path").alias("parquet_path"), F.col("n.year_start").alias("year_start"), F.col("n.year_end").alias("year_end"),
        F.coalesce("o.refresh_schedule", F.lit("manual")).alias("refresh_schedule"),
        F.lit(now).cast("timestamp_ntz").alias("last_refreshed"), F.col("n.row_count").alias("row_count"),
        F.col("o.contributor").alias("contributor"), F.coalesce("o.status", F.lit("active")).alias("status"),
        F.coalesce("o.created_at", F.lit(now).cast("timestamp_ntz")).alias("created_at"))
    catalog.commit(upsert(existing, rows.select(*existing.columns), ["dataset_key"]))
    return summary.drop("path")


def publish_dataset(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish every landed raw feed under its table name and refresh the registry."""
    root = warehouse or run_folder(spark, "warehouse")
    sources = {t: partial(read_table, spark, tables_dir, t) for t in RAW_FEEDS}
    catalog = VersionedTable(spark, f"{root}/_catalog")
    return publish_datasets(spark, sources, root, catalog, read_table(spark, tables_dir, "catalog"))


def upsert_catalog(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Registry upsert by exact key; a repeated batch key keeps its latest refresh, then greatest row count."""
    return upsert(existing, batch, ["dataset_key"], order=[F.col("last_refreshed"), F.col("row_count")])


def store_catalog(spark: SparkSession, merged: DataFrame, root: str) -> DataFrame:
    """Commit a new registry version atomically and return the stored copy."""
    table = VersionedTable(spark, root)
    table.commit(merged)
    return table.read()


def sanity(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """Per registered dataset: the first failing check (location, row count, path, data) or pass."""
    with_data = observations.select("dataset_key").distinct().withColumn("__has", F.lit(True))
    joined = catalog.join(with_data, "dataset_key", "left")
    loc = F.lower(F.trim("storage_location"))
    path = F.col("parquet_path")
    has_data = F.coalesce(F.col("__has"), F.lit(False)) | F.col("dataset_key").isin(OWN_TABLE_FEEDS)
    reason = (F.when(~F.coalesce(loc.isin(VALID_LOCATIONS), F.lit(False)), F.lit("bad_location"))
              .when(~F.coalesce(F.col("row_count") > 0, F.lit(False)), F.lit("no_row_count"))
              .when(path.isNull() | (F.trim(path) == ""), F.lit("no_path"))
              .when(~has_data, F.lit("no_data")))
    return joined.select("dataset_key", reason.isNull().alias("passed"), reason.alias("reason"))


def registry_sanity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sanity(read_table(spark, tables_dir, "catalog"), read_table(spark, tables_dir, "observations"))


# Columns each consumer requires per dataset.
DEFAULT_CONTRACT = {
    "facilities": ["ccn", "provider_name", "state", "zip_code", "ownership_type", "certified_beds",
                   "avg_residents_per_day", "overall_rating"],
    "deficiencies": ["ccn", "survey_date", "scope_severity_code", "deficiency_prefix", "deficiency_tag_number",
                     "deficiency_description"],
    "penalties": ["ccn", "penalty_date", "penalty_type", "fine_amount", "payment_denial_length_days", "penalty_reason"],
    "snf_measures": ["ccn", "measure_code", "score", "state"],
    "prescribers": ["npi", "state", "specialty", "tot_clms", "tot_drug_cst", "tot_benes"],
}


def contract_check(spark: SparkSession, frames: Mapping[str, DataFrame],
                   contract: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per (dataset, required column): presence and filled share, one aggregation per dataset."""
    parts = []
    for name, required in contract.items():
        df = frames[name]
        present = [c for c in required if c in df.columns]
        filled = [F.count_if(~_empty(df, c)).alias(f"f{i}") for i, c in enumerate(present)]
        stats = df.agg(F.count(F.lit(1)).alias("__rows"), *filled)
        rows = []
        for pos, c in enumerate(required):
            if c in df.columns:
                i = present.index(c)
                share = F.when(F.col("__rows") > 0, F.col(f"f{i}") / F.col("__rows"))
                rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"),
                                     share.cast("double").alias("filled_share")))
            else:
                rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("present"),
                                     F.lit(None).cast("double").alias("filled_share")))
        parts.append(stats.select(F.lit(name).alias("dataset_name"), F.explode(F.array(*rows)).alias("r"))
                     .select("dataset_name", "r.*"))
    return union_all(parts).withColumn("passed", F.col("present"))


def dataset_contract_check(spark: SparkSession, tables_dir: str,
                           contract: Mapping[str, Sequence[str]] = DEFAULT_CONTRACT) -> DataFrame:
    return contract_check(spark, {n: read_table(spark, tables_dir, n) for n in contract}, contract)


SAMPLE_KEYS = ["state", "year", "metric_name"]


def round_trip(source: DataFrame, stored: DataFrame, key: str = "dataset_key", sample_size: int = 10,
               seed: int = 42, tolerance: float = 0.05) -> DataFrame:
    """Row-count drift and seeded-sample lookup of a stored copy against its source, per dataset."""
    src_counts = source.groupBy(key).agg(F.count(F.lit(1)).alias("source_rows"))
    dst_counts = stored.groupBy(key).agg(F.count(F.lit(1)).alias("loaded_rows"))
    # row_number <= k per dataset is planned with a partial per-task group limit before the shuffle.
    order = F.xxhash64(*[F.col(c) for c in source.columns], F.lit(seed))
    w = Window.partitionBy(key).orderBy(order)
    sample = source.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= sample_size)
    probe = stored.select(key, *SAMPLE_KEYS).distinct().withColumn("__hit", F.lit(True))
    cond = [sample[key] == probe[key]] + [sample[c].eqNullSafe(probe[c]) for c in SAMPLE_KEYS]
    found = sample.join(probe, cond, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("sample_found"))
    sizes = sample.groupBy(key).agg(F.count(F.lit(1)).alias("sample_size"))
    out = (src_counts.join(dst_counts, key, "left").join(sizes, key, "left").join(found, key, "left")
           .fillna(0, subset=["loaded_rows", "sample_found"]))
    drift = F.abs(F.col("loaded_rows") - F.col("source_rows")) / F.col("source_rows")
    return out.select(key, "source_rows", "loaded_rows", drift.cast("double").alias("drift"),
                      F.col("sample_size").cast("int").alias("sample_size"),
                      F.col("sample_found").cast("int").alias("sample_found"),
                      ((drift <= tolerance) & (F.col("sample_found") * 3 >= F.col("sample_size"))).alias("passed"))


def round_trip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the observations per dataset, re-read the stored files, and compare with the source."""
    source = read_table(spark, tables_dir, "observations")
    path = run_folder(spark, "round_trip")
    source.write.mode("overwrite").option("compression", "snappy").partitionBy("dataset_key").parquet(path)
    stored = spark.read.parquet(path)
    return round_trip(source, stored)


def inventory_kpis(catalog: DataFrame) -> DataFrame:
    return catalog.agg(
        F.count(F.lit(1)).alias("datasets"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.countDistinct("agency").alias("agencies"), F.countDistinct("category").alias("categories"),
        F.count_if(F.col("status") == "active").alias("active_datasets"),
        F.min("year_start").alias("first_year"), F.max("year_end").alias("last_year"))


def source_inventory_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_kpis(read_table(spark, tables_dir, "catalog"))


SEARCH_FIELDS = ["name", "agency", "category"]
SEARCH_COLUMNS = ["dataset_key", "name", "agency", "category", "granularity", "year_start", "year_end", "row_count"]


def search(catalog: DataFrame, q: str | None = None, agency: str | None = None,
           category: str | None = None) -> DataFrame:
    """Free-text search (literal, case-insensitive) over name/agency/category plus exact facets."""
    out = catalog
    if q:
        needle = F.lit(q.lower())
        cond = reduce(lambda a, b: a | b,
                      [F.coalesce(F.contains(F.lower(F.col(f)), needle), F.lit(False)) for f in SEARCH_FIELDS])
        out = out.where(cond)
    if agency is not None:
        out = out.where(F.col("agency") == agency)
    if category is not None:
        out = out.where(F.col("category") == category)
    return out.select(*SEARCH_COLUMNS)


def source_inventory_search(spark: SparkSession, tables_dir: str, q: str | None = "surveil",
                            agency: str | None = None, category: str | None = "Surveillance") -> DataFrame:
    return search(read_table(spark, tables_dir, "catalog"), q, agency, category)


def scan_dataset_filtered(spark: SparkSession, tables_dir: str, key: str = "unemployment_rates",
                          filters: Mapping[str, object] | None = None) -> DataFrame:
    if filters is None:
        filters = {"state": ["CA", "TX", "ny"], "year": 2024, "county": "Any"}
    return scan_observations(spark, tables_dir, key, filters)


# Reference SQL (DuckDB dialect) for the registry headline figures.
INVENTORY_KPIS_SQL = r"""
SELECT count(*) AS datasets, CAST(coalesce(sum(row_count), 0) AS BIGINT) AS total_rows,
       count(DISTINCT agency) AS agencies, count(DISTINCT category) AS categories,
       count(*) FILTER (WHERE status = 'active') AS active_datasets, min(year_start) AS first_year,
       max(year_end) AS last_year
FROM catalog
"""

# Reference SQL (DuckDB dialect) for the registry sanity check.
SANITY_SQL = r"""
WITH has AS (SELECT DISTINCT dataset_key FROM observations),
r AS (SELECT c.dataset_key,
       CASE WHEN lower(trim(storage_location)) IS NULL OR lower(trim(storage_location)) NOT IN ('r2','local','postgres')
              THEN 'bad_location'
            WHEN row_count IS NULL OR row_count <= 0 THEN 'no_row_count'
            WHEN parquet_path IS NULL OR trim(parquet_path) = '' THEN 'no_path'
            WHEN h.dataset_key IS NULL AND c.dataset_key NOT IN ('notifiable_weekly', 'nursing_home_providers',
                 'nursing_home_deficiencies', 'nursing_home_penalties', 'snf_quality_measures', 'partd_prescribers',
                 'medicaid_drug_utilization', 'wastewater_levels', 'health_advisories') THEN 'no_data'
       END AS reason
FROM catalog c LEFT JOIN has h ON c.dataset_key = h.dataset_key)
SELECT dataset_key, reason IS NULL AS passed, reason FROM r
"""

# Reference SQL (DuckDB dialect) for the filtered scan with its default filters (county is never filled
# for unemployment rates, so that filter is skipped).
SCAN_FILTERED_SQL = r"""
SELECT * FROM observations
WHERE dataset_key = 'unemployment_rates' AND state IN ('CA', 'TX', 'ny') AND year = 2024
"""

# Reference SQL (DuckDB dialect) for the registry search 'surveil' within the Surveillance category.
SEARCH_SQL = r"""
SELECT dataset_key, name, agency, category, granularity, year_start, year_end, row_count FROM catalog
WHERE (contains(lower(name), 'surveil') OR contains(lower(agency), 'surveil') OR contains(lower(category), 'surveil'))
  AND category = 'Surveillance'
"""


def _contract_sql(contract: Mapping[str, Sequence[str]] = DEFAULT_CONTRACT) -> str:
    """Reference SQL built from the declared schemas: presence is a schema fact, the filled share a count."""
    from ..sources.tables import SCHEMAS
    parts = []
    for name, required in contract.items():
        types = dict(field.strip().split(" ", 1) for field in SCHEMAS[name].split(","))
        for c in required:
            if c in types:
                text = types[c].strip() == "string"
                cond = f"{c} IS NOT NULL" + (f" AND trim({c}) <> ''" if text else "")
                share = f"(SELECT count(*) FILTER (WHERE {cond}) / nullif(count(*), 0) FROM {name})"
                parts.append(f"SELECT '{name}' AS dataset_name, '{c}' AS column_name, true AS present, "
                             f"CAST({share} AS DOUBLE) AS filled_share, true AS passed")
            else:
                parts.append(f"SELECT '{name}', '{c}', false, CAST(NULL AS DOUBLE), false")
    return "\nUNION ALL ".join(parts) + "\n"


# Reference SQL (DuckDB dialect) for the consumer contract of the published feeds.
CONTRACT_SQL = _contract_sql()
