"""Runner for scheduled refreshes: reduced micro-batches in one partitioned table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reduced_batches(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], root: str) -> DataFrame:
    """Process every file available now, then stop; return the reduced rows of all batches so far.

    The checkpoint under ``root`` makes the next call resume where this one stopped.
    """
    spark, table = stream.sparkSession, f"{root}/batches"

    def store(batch: DataFrame, batch_id: int) -> None:
        (reduce(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(table))

    nothing = spark.createDataFrame([], stream.schema)
    store(nothing, -1)  # the table exists even if no file has landed yet
    query = stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    reduced = reduce(nothing)
    return spark.read.schema(reduced.schema).parquet(table).select(*reduced.columns)
