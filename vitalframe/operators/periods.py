"""Period slicing anchored on the data itself: latest period, rolling windows, last N periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def data_max(df: DataFrame, column: str) -> Column:
    """Scalar-subquery column holding the greatest value of ``column`` in ``df``.

    Runs once as a subquery; when used in a filter on a scan Spark applies it as a runtime filter.
    """
    return df.select(F.max(column)).scalar()


def latest_slice(df: DataFrame, period: str) -> DataFrame:
    """Rows whose period equals the frame's greatest period."""
    return df.where(F.col(period) == data_max(df, period))


def since_data_max(df: DataFrame, ts: str, interval: str, anchor: Column | None = None) -> DataFrame:
    """Rows with ``ts >= anchor - interval``; the anchor defaults to the frame's own greatest ``ts``."""
    anchor = anchor if anchor is not None else data_max(df, ts)
    return df.where(F.col(ts) >= anchor - F.expr(f"INTERVAL {interval}"))


def latest_complete(df: DataFrame, period: str) -> Column:
    """Scalar: greatest period strictly below the greatest period (the last complete one).

    One pass: the distinct periods (years, weeks: a handful per feed, whatever the row count) are
    gathered in a single aggregation and the second greatest is read off; null when there is none.
    """
    periods = F.sort_array(F.collect_set(period), asc=False)
    return df.select(F.try_element_at(periods, F.lit(2))).scalar()


def last_n_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` greatest distinct values of ``column`` (a small frame, safe to broadcast)."""
    return df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(F.col(column).desc()).limit(n)
