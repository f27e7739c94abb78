"""Streaming refresh jobs: equal to the batch rule whatever the batch split, and restart-safe."""

import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from vitalframe.operators.ranking import pick_max
from vitalframe.plans import drugs
from vitalframe.sources.tables import SCHEMAS, read_table
from vitalframe.streaming import feeds


def _land(df, tables_dir, name, parts, mode="overwrite"):
    df.repartition(parts).write.mode(mode).parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_notifiable_upsert_equals_batch_rule(spark, sf01, scratch):
    raw = read_table(spark, sf01, "notifiable_weekly")
    landed = f"{scratch}/landed"
    _land(raw, landed, "notifiable_weekly", 5)
    got = feeds.notifiable_stream_upsert(spark, landed, root=f"{scratch}/job", max_files_per_trigger=1)
    whole = raw.withColumn("area", F.upper(F.trim("reporting_area")))
    want = pick_max(whole, feeds.NOTIFIABLE_KEY, [F.col(c) for c in feeds.NOTIFIABLE_ORDER],
                    payload=[c for c in feeds.NOTIFIABLE_COLUMNS if c not in feeds.NOTIFIABLE_KEY])
    assert _rows(got, feeds.NOTIFIABLE_COLUMNS) == _rows(want, feeds.NOTIFIABLE_COLUMNS)


def test_drug_rollup_restart_matches_batch(spark, sf01, scratch):
    raw = read_table(spark, sf01, "drug_utilization")
    landed = f"{scratch}/landed"
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    _land(first, landed, "drug_utilization", 3)
    job_root = f"{scratch}/job"
    feeds.drug_utilization_stream_rollup(spark, landed, root=job_root, max_files_per_trigger=1)
    # New quarterly files land; the restarted query resumes from its checkpoint.
    _land(second, landed, "drug_utilization", 2, mode="append")
    got = feeds.drug_utilization_stream_rollup(spark, landed, root=job_root, max_files_per_trigger=2)
    want = drugs.state_year_rollup(raw)
    cols = want.columns
    assert _rows(got, cols) == _rows(want, cols)


def test_crash_between_writing_and_committing(spark, sf01, scratch, monkeypatch):
    """A batch is stored, but the job ends before the stream knows; the restarted job replays it."""
    raw = read_table(spark, sf01, "drug_utilization")
    landed, root = f"{scratch}/landed", f"{scratch}/job"
    _land(raw, landed, "drug_utilization", 3)
    partials, calls = feeds.drug_partials, []

    def failing(rows):
        calls.append(rows)
        if len(calls) == 3:  # the empty table and the first batch are written
            raise RuntimeError("stopped for the test")
        return partials(rows)

    monkeypatch.setattr(feeds, "drug_partials", failing)
    with pytest.raises(Exception, match="stopped for the test"):
        feeds.drug_utilization_stream_rollup(spark, landed, root=root, max_files_per_trigger=1)
    monkeypatch.setattr(feeds, "drug_partials", partials)
    commits = os.path.join(urlparse(root).path, "checkpoint", "commits")
    os.rename(os.path.join(commits, "0"), os.path.join(urlparse(scratch).path, "lost_commit"))
    got = feeds.drug_utilization_stream_rollup(spark, landed, root=root, max_files_per_trigger=1)
    want = drugs.state_year_rollup(raw)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_no_file_has_landed(spark, scratch):
    spark.createDataFrame([], SCHEMAS["deficiencies"]).write.parquet(f"{scratch}/landed/deficiencies.parquet")
    assert feeds.citations_monthly_stream(spark, f"{scratch}/landed").count() == 0


def test_citations_stream_counts(spark, sf01, scratch):
    raw = read_table(spark, sf01, "deficiencies")
    landed = f"{scratch}/landed"
    _land(raw, landed, "deficiencies", 4)
    got = feeds.citations_monthly_stream(spark, landed, root=f"{scratch}/job", max_files_per_trigger=1)
    dated = raw.where(F.col("survey_date").isNotNull())
    assert got.agg(F.sum("citations")).first()[0] == dated.count()
    assert got.where(F.col("facilities") > F.col("citations")).count() == 0


def test_wastewater_latest_one_row_per_key(spark, sf01, scratch):
    raw = read_table(spark, sf01, "wastewater")
    landed = f"{scratch}/landed"
    _land(raw, landed, "wastewater", 3)
    got = feeds.wastewater_stream_latest(spark, landed, root=f"{scratch}/job", max_files_per_trigger=1)
    keys = got.select(*feeds.WASTEWATER_KEY).distinct().count()
    assert keys == got.count()
    expected = raw.where(F.col("state_territory").isNotNull()).select(
        F.lower(F.trim("state_territory")), "week_end", "pathogen_target").distinct().count()
    assert keys == expected
