"""Joins and set operations: keyed upsert, union by name, anti/semi helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import pick_max


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing on one side become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def upsert(existing: DataFrame, batch: DataFrame, keys: Sequence[str],
           order: Sequence[Column] | None = None) -> DataFrame:
    """Insert-or-overwrite by key: batch rows replace existing rows with the same key entirely.

    A batch that repeats a key keeps its greatest ``order`` row. Keys match exactly (null-safe).
    Idempotent: applying the same batch twice yields the same table.
    """
    keys = list(keys)
    if order is not None:
        batch = pick_max(batch, keys, order, payload=[c for c in batch.columns if c not in keys])
        batch = batch.select(*existing.columns)
    cond = [existing[k].eqNullSafe(batch[k]) for k in keys]
    kept = existing.join(batch.select(*keys), cond, "left_anti")
    return kept.unionByName(batch.select(*existing.columns))


def tag(df: DataFrame, column: str, value) -> DataFrame:
    """Add a literal source tag column."""
    return df.withColumn(column, F.lit(value))
