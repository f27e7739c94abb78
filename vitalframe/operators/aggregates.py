"""Aggregation helpers: category shares, per-group statistics joined back, dense grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_shares(df: DataFrame, keys: Sequence[str], category: str, categories: Sequence[str],
                    share: str = "share") -> DataFrame:
    """Within-group percentage of rows per category; categories absent from a group get 0.

    Pivot with an explicit value list (no extra job to discover values), zero fill, divide by the row
    total, then unpivot back to (keys..., category, share) in the given category order.
    """
    counts = df.groupBy(*keys).pivot(category, list(categories)).count().fillna(0, subset=list(categories))
    total = sum((F.col(f"`{c}`") for c in categories), F.lit(0))
    shares = counts.select(
        *keys,
        *[F.try_divide(F.col(f"`{c}`") * 100.0, total).alias(f"s{i}") for i, c in enumerate(categories)],
    )
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias(category), F.lit(i).alias("__pos"), F.col(f"s{i}").alias(share))
        for i, c in enumerate(categories)
    ])).alias("__c")
    return shares.select(*keys, stack).select(*keys, f"__c.{category}", "__c.__pos", f"__c.{share}")


def with_group_stat(df: DataFrame, keys: Sequence[str], stat: Column, name: str) -> DataFrame:
    """Attach a per-group aggregate to every row (aggregate then join back, not a window).

    A window over a hot group sorts that whole group in one task; the aggregate pre-combines per task
    and the joined-back result has one row per group.
    """
    stats = df.groupBy(*keys).agg(stat.alias(name))
    return df.join(stats, [df[k].eqNullSafe(stats[k]) for k in keys], "left").drop(*[stats[k] for k in keys])



def dense_year_grid(spans: DataFrame, key: str, lo: str, hi: str, axis: str = "year") -> DataFrame:
    """Every (key, axis) from ``lo`` to ``hi`` inclusive, one row per step."""
    return spans.select(key, F.explode(F.sequence(F.col(lo), F.col(hi))).alias(axis))
