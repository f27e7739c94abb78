"""Exact medians of groups that are too large for one task's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000  # a sketch is off by at most one in this many rows
MARGIN = 4 / ACCURACY


def group_medians(rows: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """The median of ``value`` for each key, nulls skipped; an even number of values averages the middle two.

    A sketch of fixed size brackets the middle of each group. What lies below the bracket is only counted, and the exact
    median is picked from the distinct values inside it, a small share of the group. ``keys`` must have few combinations
    (states, measures), as their brackets are broadcast; null keys form groups of their own.
    """
    rows = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("value"))
    edges = F.percentile_approx("value", [0.5 - MARGIN, 0.5 + MARGIN], ACCURACY)
    groups = [f"group{i}" for i in range(len(keys))]
    brackets = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"), edges.alias("edges")).toDF(*groups, "total", "edges")
    near = rows.join(F.broadcast(brackets), [F.col(k).eqNullSafe(F.col(g)) for k, g in zip(keys, groups)])
    near = near.where(F.col("value") <= F.col("edges")[1]).select(*keys, "total", F.when(F.col("value") >= F.col("edges")[0], F.col("value")).alias("inside"))
    counts = near.groupBy(*keys, "total", "inside").agg(F.count(F.lit(1)).alias("n"))
    through = F.sum("n").over(Window.partitionBy(*keys).orderBy(F.col("inside").asc_nulls_first()))
    found = F.struct("through", "inside")
    low = F.min(F.when(F.col("through") >= F.floor((F.col("total") + 1) / 2), found))["inside"]
    high = F.min(F.when(F.col("through") >= F.floor(F.col("total") / 2) + 1, found))["inside"]
    missed = F.raise_error(F.lit("the bracket misses the median")).cast("double")
    return counts.withColumn("through", through).groupBy(*keys).agg(F.coalesce((low + high) / 2, missed).alias(name))
