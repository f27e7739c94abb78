"""Dataset sinks: compressed Parquet under a key, CSV exports, versioned atomic replacement."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..session import work_dir


def write_dataset(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  sort_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as Snappy Parquet at ``path`` (optionally partitioned / sorted within files)."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by) if partition_by else df.orderBy(*sort_by)
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, float_digits: int = 2) -> str:
    """Write ``df`` as one headered CSV with floats formatted to a fixed number of decimals."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            # format_string renders a null as a truncated "null"; keep nulls empty instead.
            c = F.col(field.name)
            cols.append(F.when(c.isNotNull(), F.format_string(f"%.{float_digits}f", c)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    df.select(*cols).coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's written outputs, under the session's shared work folder."""
    return f"{work_dir(spark)}/vitalframe/{purpose}/{uuid.uuid4().hex}"


def publish(df: DataFrame, purpose: str, **write_options) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the stored copy (lineage cut at the write)."""
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    write_dataset(df, path, **write_options)
    return spark.read.parquet(path)
