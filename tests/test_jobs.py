"""Laws the jobs must satisfy on the test tables."""

import os

import pytest
from pyspark.sql import functions as F

from vitalframe.plans import accountability, drugs, observations, registry
from vitalframe.sources.store import VersionedTable
from vitalframe.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(sf01):
    return sf01


def test_band_shares_sum_to_100(spark, tables):
    df = accountability.acct_band_shares_vs_median(spark, tables)
    sums = df.groupBy("ccn").agg(F.sum("share").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    assert sums and all(abs(r.s - 100) < 1e-9 and r.n == 3 for r in sums)


def test_clean_deficiencies_keeps_every_row(spark, tables):
    raw = read_table(spark, tables, "deficiencies")
    cleaned = accountability.clean_deficiencies(raw)
    assert cleaned.agg(F.sum("copies")).first()[0] == raw.count()


def test_apportion_sums_to_total(spark, tables):
    df = accountability.apportion_by_beds(spark, tables)
    total = df.agg(F.sum("estimate")).first()[0]
    assert abs(total - 1e9) < 0.01 * df.count()


def test_dedupe_copies_sum(spark, tables):
    raw = read_table(spark, tables, "observations")
    out = observations.dedupe(raw)
    assert out.agg(F.sum("copies")).first()[0] == raw.count()
    keys = [c for c in raw.columns if c not in ("obs_id", "notes")]
    assert out.select(*keys).distinct().count() == out.count()


def test_risk_tail_from_published_dims(spark):
    # Rows shaped like the published index: score = mean of dims, rank by score, tiers of n div 3.
    dims = [(f"S{i:02d}", float(i), float(100 - i), None) for i in range(51)]
    df = spark.createDataFrame(dims, "state_abbr string, a double, b double, c double")
    present = F.filter(F.array("a", "b", "c"), lambda x: x.isNotNull())
    scored = df.withColumn("score", F.aggregate(present, F.lit(0.0), lambda s, x: s + x) / F.size(present))
    from vitalframe.operators.ranking import rank_desc_min, tercile_tier
    out = scored.withColumn("r", rank_desc_min("score")).withColumn("t", tercile_tier("r", 51)).collect()
    assert all(r.score == 50.0 for r in out)
    assert {r.r for r in out} == {1} and {r.t for r in out} == {"High"}


def test_prescribers_melt_round_trip(spark, tables):
    raw = read_table(spark, tables, "prescribers")
    long = drugs.prescribers_long(raw)
    cells = sum(raw.where(F.col(c).isNotNull()).count() for c in drugs.PRESCRIBER_MEASURES)
    assert long.count() == cells


def test_round_trip_faithful_store(spark, tables):
    out = registry.round_trip_check(spark, tables).collect()
    assert out and all(r.passed and r.drift == 0 and r.sample_found == r.sample_size for r in out)


def test_catalog_upsert_law(spark, tables, scratch):
    cat = read_table(spark, tables, "catalog")
    batch = cat.where(F.col("row_count").isNull() | (F.col("row_count") == 0)) \
        .withColumn("row_count", F.lit(1).cast("bigint")).withColumn("status", F.lit("active"))
    merged = registry.upsert_catalog(cat, batch)
    stored = registry.store_catalog(spark, merged, f"{scratch}/catalog")
    assert stored.count() == cat.count()
    again = registry.upsert_catalog(stored, batch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, stored.collect()))


def test_scan_filters_skip_absent_and_unknown_key(spark, tables):
    from vitalframe.sources.catalog import scan_observations
    df = scan_observations(spark, tables, "unemployment_rates", {"state": ["CA", "TX", "ny"], "year": 2024,
                                                                 "county": "Any"})
    assert df.where(~F.col("state").isin("CA", "TX", "ny")).count() == 0
    with pytest.raises(KeyError):
        scan_observations(spark, tables, "no_such_dataset", {})


def test_summary_catalogue_caps_and_filters(spark, tables):
    from vitalframe.plans import summaries
    out = {r.summary: r for r in summaries.summary_catalogue_run(spark, tables).collect()}
    assert set(out) == {s.key for s in summaries.CATALOGUE}
    for spec in summaries.CATALOGUE:
        r = out[spec.key]
        lines = r.text.split("\n") if r.text else []
        assert len(lines) == min(r.rows, spec.cap or r.rows)
    assert all(not line.endswith(",") for line in out["overdose_latest_month"].text.split("\n"))


def test_orphans_have_no_registered_facility(spark, tables):
    out = accountability.orphan_citations(spark, tables)
    fac = read_table(spark, tables, "facilities").select(F.trim("ccn").alias("ccn"))
    assert out.join(fac, "ccn").count() == 0
    assert out.agg(F.sum("rows")).first()[0] > 0


def test_one_missing_feed_does_not_stop_publication(spark, scratch, tables):
    sources = {"gone": lambda: spark.read.parquet(f"{scratch}/gone"), "penalties": lambda: read_table(spark, tables, "penalties")}
    result = registry.publish_datasets(spark, sources, scratch, VersionedTable(spark, f"{scratch}/_catalog"),
                                       read_table(spark, tables, "catalog"))
    assert {r.dataset_key: r.status for r in result.collect()} == {"gone": "failed", "penalties": "published"}
