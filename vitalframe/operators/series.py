"""Series helpers: trends, period-over-period change, forward fill, ordering, set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import half_even

TREND_UP, TREND_DOWN, TREND_FLAT = "▲", "▼", "▪"


def trend_latest(df: DataFrame, series: Sequence[str], order: str, value: str) -> DataFrame:
    """Newest point of each series with its previous value and a trend arrow (flat when no previous)."""
    w = Window.partitionBy(*series).orderBy(F.col(order))
    marked = df.withColumn("prev_value", F.lag(value).over(w)) \
               .withColumn("__rn", F.row_number().over(Window.partitionBy(*series).orderBy(F.col(order).desc())))
    v, p = F.col(value), F.col("prev_value")
    trend = (F.when(p.isNull(), F.lit(TREND_FLAT)).when(v > p, F.lit(TREND_UP)).when(v < p, F.lit(TREND_DOWN))
             .otherwise(F.lit(TREND_FLAT)))
    return marked.where(F.col("__rn") == 1).withColumn("trend", trend).drop("__rn")


def period_change(df: DataFrame, keys: Sequence[str], period: str, value: str, base_min: float | None = None,
                  break_flag: str | None = None, digits: int = 1) -> DataFrame:
    """Percent change against the previous period of each series; null when the base is below
    ``base_min``, not positive, or the row is flagged as a method break."""
    w = Window.partitionBy(*keys).orderBy(period)
    prev = F.lag(value).over(w)
    out = df.withColumn("prev_value", prev)
    ok = F.col("prev_value") > 0
    if base_min is not None:
        ok = ok & (F.col("prev_value") >= base_min)
    if break_flag is not None:
        ok = ok & ~F.coalesce(F.col(break_flag), F.lit(False))
    pct = (F.col(value) - F.col("prev_value")) / F.col("prev_value") * 100.0
    return out.withColumn("change_pct", F.when(ok, half_even(pct, digits)))


def forward_fill(df: DataFrame, column: str, partition_by: Sequence[str], order: str) -> DataFrame:
    """Fill nulls with the last non-null value above them (merged header cells)."""
    w = Window.partitionBy(*partition_by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(column, F.last(column, ignorenulls=True).over(w))


def latest_n_series(df: DataFrame, order: str, n: int, partition_by: Sequence[str] = ()) -> DataFrame:
    """The newest ``n`` points (per series), returned in ascending order for plotting."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(order).desc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn") \
             .orderBy(*partition_by, order)


def category_order(column: str, categories: Sequence[str]) -> Column:
    """Sort key placing categories in the given order, unknown values last."""
    expr = None
    for i, c in enumerate(categories):
        expr = F.when(F.col(column) == c, F.lit(i)) if expr is None else expr.when(F.col(column) == c, F.lit(i))
    return expr.otherwise(F.lit(len(categories)))


def top_n_then_order(df: DataFrame, by: str, n: int, display: Sequence[Column], tiebreak: str) -> DataFrame:
    """Top ``n`` rows by one column, then shown in another order."""
    return df.orderBy(F.col(by).desc_nulls_last(), F.col(tiebreak)).limit(n).orderBy(*display)


def series_order(df: DataFrame, series: str, value: str) -> DataFrame:
    """Rank series by their total (largest first) for legend order; totals are aggregated, then joined.

    Meant for legend-sized series sets (pathogens, diseases): the ranking runs over one row per series.
    The join carries no broadcast hint, so adaptive execution picks the strategy from the real size.
    """
    totals = df.groupBy(series).agg(F.sum(value).alias("series_total"))
    ranked = totals.withColumn("series_rank", F.row_number().over(Window.orderBy(F.col("series_total").desc(), series)))
    return df.join(ranked, series)


def pivot_top_n(df: DataFrame, key: str, column: str, value: str, values: Sequence[str], n: int) -> DataFrame:
    """Pivot to one column per value, keep the ``n`` keys with the greatest row total, back to long."""
    wide = df.groupBy(key).pivot(column, list(values)).agg(F.sum(value)).fillna(0, subset=list(values))
    total = sum((F.col(f"`{v}`") for v in values), F.lit(0))
    top = wide.withColumn("__total", total).orderBy(F.col("__total").desc(), F.col(key)).limit(n)
    return top.unpivot([key, "__total"], list(values), column, value).withColumnRenamed("__total", "total")


def intersect_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    return a.select(key).intersect(b.select(key))


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under a total order (a deterministic drop-duplicates)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dedupe_ordered(items: Column, append: Sequence[str] = ()) -> Column:
    """Array with duplicates removed keeping first appearances, then ``append`` values not yet present."""
    first = F.array_distinct(items)
    if not append:
        return first
    return F.concat(first, F.array_except(F.array(*[F.lit(a) for a in append]), first))


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required columns the frame lacks (schema only)."""
    return [c for c in required if c not in df.columns]


def span(df: DataFrame, column: str) -> DataFrame:
    """Least and greatest value of a column."""
    return df.agg(F.min(column).alias("first"), F.max(column).alias("last"))
