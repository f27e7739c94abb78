"""Row picking and ranking: latest row per group, average-tie percentile ranks, rank-based tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (nulls lowest, field by field).

    ``order`` entries are compared left to right; negate a numeric column to prefer the smallest.
    Returns ``keys`` plus ``payload`` columns (default: every other column of ``df``). Implemented as
    ``max(struct(order..., payload...))``: a partial + final aggregation (sort-based, as the buffer
    is a struct), so a hot key is pre-combined in every task before the shuffle and no group is
    ever gathered whole.
    """
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    fields = [_col(o).alias(f"__order{i}") for i, o in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    best = F.max(F.struct(*fields)).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{p}").alias(p) for p in payload])


def pick_min(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             payload: Sequence[str] | None = None) -> DataFrame:
    """Like :func:`pick_max` with the least ``order`` tuple (nulls lowest, so they win here)."""
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    fields = [_col(o).alias(f"__order{i}") for i, o in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    out = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__best"))
    return out.select(*keys, *[F.col(f"__best.{p}").alias(p) for p in payload])


def pct_rank_avg(value: Column | str, higher_is_greater_rank: bool = True,
                 partition_by: Sequence[str] = ()) -> Column:
    """Percentile rank 0-100 with ties sharing their average rank, nulls excluded (and null).

    rank_avg / count(non-null) * 100; with ``higher_is_greater_rank`` the largest value ranks highest.
    10, 20, 20, 30, null -> 25, 62.5, 62.5, 100, null. Unlike SQL ``percent_rank`` (which is
    (rank-1)/(n-1)). Meant for entity-level frames (states, facilities), not raw facts.
    """
    v = _col(value)
    ordered = v.asc_nulls_last() if higher_is_greater_rank else v.desc_nulls_last()
    w_order = Window.partitionBy(*partition_by).orderBy(ordered)
    # A RANGE frame up to the current row reaches the last peer, so its count is the tie group's
    # highest rank; all three windows share one partitioning (no exchange per value).
    through_peers = w_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*partition_by)
    avg_rank = (F.rank().over(w_order) + F.count(F.lit(1)).over(through_peers)) / 2.0
    return F.when(v.isNotNull(), avg_rank / F.count(v).over(w_all) * 100.0)


def rank_desc_min(value: Column | str, partition_by: Sequence[str] = ()) -> Column:
    """1 + number of rows with a strictly greater value (ties share the minimum rank); null stays null."""
    v = _col(value)
    return F.when(v.isNotNull(), F.rank().over(Window.partitionBy(*partition_by).orderBy(v.desc_nulls_last())))


def tercile_tier(rank: Column | str, n: Column | int, labels=("High", "Medium", "Low")) -> Column:
    """Tier from a rank: rank <= n div 3 first label, rank > n - n div 3 last label, else middle."""
    r = _col(rank)
    n_col = F.lit(n) if isinstance(n, int) else n
    third = F.floor(n_col / 3)
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(r <= third, F.lit(labels[0]))
            .when(r > n_col - third, F.lit(labels[2]))
            .otherwise(F.lit(labels[1])))


def top_n(df: DataFrame, n: int, order: Sequence[Column], partition_by: Sequence[str] = (),
          position: str = "position") -> DataFrame:
    """First ``n`` rows per partition under a total order, numbered 1..n in ``position``.

    Without a partition the frame is cut with ``orderBy().limit()`` first (a bounded top-k per task,
    then a merge of k rows), so the numbering window only ever sees ``n`` rows.
    """
    if not partition_by:
        head = df.orderBy(*order).limit(n)
        return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def ordinal_position(df: DataFrame, order: Sequence[Column], position: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """1-based position of every row under a total order, without funnelling rows into one task.

    Range-partitions and sorts the rows, counts rows per partition (a frame with one row per
    partition), turns the counts into offsets, and adds each row's place inside its partition.
    The sorted frame is checkpointed to the shared folder so both passes see the same partitioning;
    it is held in memory (spilling to disk) while the checkpoint is written, so the sort runs once.
    """
    from ..session import work_dir
    work_dir(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    held = sorted_df.withColumn("__part", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    sorted_df = held.checkpoint(eager=True)
    held.unpersist()
    counts = sorted_df.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    local = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    out = sorted_df.join(F.broadcast(offsets), "__part").withColumn(position, (F.col("__off") + local).cast("int"))
    return out.drop("__part", "__off")
