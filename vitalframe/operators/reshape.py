"""Wide <-> long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], variable: str = "metric_name",
         value: str = "metric_value", value_type: str = "double") -> DataFrame:
    """Unpivot ``values`` columns into (variable, value) rows, dropping null values.

    All value columns are cast to one type first (exact for integer counts up to 2**53).
    """
    cast = df.select(*ids, *[F.col(v).cast(value_type).alias(v) for v in values])
    long = cast.unpivot(list(ids), list(values), variable, value)
    return long.where(F.col(value).isNotNull())


def pivot_known(df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str], agg,
                names: Sequence[str] | None = None) -> DataFrame:
    """Long -> wide with an explicit value list (one job, no value discovery), optional renames."""
    out = df.groupBy(*keys).pivot(column, list(values)).agg(agg)
    if names:
        for v, n in zip(values, names):
            out = out.withColumnRenamed(v, n)
    return out


# Geographic and period columns a long slice carries when the wide frame has them, in output order.
SLICE_COLUMNS = ["state", "county", "year", "month"]


def metric_slice(df: DataFrame, metric: str) -> DataFrame:
    """One metric of a wide frame as a long slice: (state, county, year, month, metric_name, metric_value).

    Only the geographic and period columns the frame has are carried; a metric the frame lacks gives
    an empty slice with the same columns. Filters belong on ``df`` (they push into its scan).
    """
    keep = [c for c in SLICE_COLUMNS if c in df.columns]
    if metric not in df.columns:
        return df.select(*keep, F.lit(metric).alias("metric_name"),
                         F.lit(None).cast("string").alias("metric_value")).limit(0)
    return df.select(*keep, F.lit(metric).alias("metric_name"), F.col(metric).alias("metric_value"))
