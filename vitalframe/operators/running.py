"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import publish


def running_totals(rows: DataFrame, keys: Sequence[str], order: str, amount: str) -> DataFrame:
    """Adds ``through``, the sum of ``amount`` up to each row in its key, and ``total``, the sum over the key.

    Rows are sorted by range, and each part starts with what the parts before it hold, so that a key that makes up most of
    the rows is spread over all tasks. ``order`` has no ties within a key. ``keys`` are not null.
    """
    keys = list(keys)
    parts = publish(rows.repartitionByRange(*keys, order).withColumn("part", F.spark_partition_id()), "running_totals")
    sums = parts.groupBy(*keys, "part").agg(F.sum(amount).alias("own"))
    whole = Window.partitionBy(*keys)
    starts = sums.select(*keys, "part", (F.sum("own").over(whole.orderBy("part")) - F.col("own")).alias("before"), F.sum("own").over(whole).alias("total"))
    within = F.sum(amount).over(Window.partitionBy(*keys, "part").orderBy(order))
    return parts.withColumn("within", within).join(starts, [*keys, "part"]).select(*rows.columns, (F.col("before") + F.col("within")).alias("through"), "total")
