"""Reading the documents table, and small pieces the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.sources.sinks import run_folder

# Texts are handed to Python code in slices of about this many bytes, whatever Spark's batch size.
SLICE_BYTES = 8 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The frame computed once and written to a new folder in the cluster's shared work folder.

    Later steps start from the files, so they survive lost executors, and Spark knows the true size for its joins.
    """
    path = run_folder(df.sparkSession, "text")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only doc_id and text (null as empty), so that no other column of the input can clash."""
    return docs.select(F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def fold_bucket(doc_id: Column, folds: int = 5) -> Column:
    """Fold of a document: the CRC-32 of its id in decimal, modulo ``folds``. A null id falls in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def slices(batches: Iterator[pa.RecordBatch], text_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part holds about ``text_bytes`` bytes (one row at least)."""
    for batch in batches:
        if batch.num_rows:
            rows = max(1, int(batch.num_rows * text_bytes / max(batch.nbytes, 1)))
            for start in range(0, batch.num_rows, rows):
                yield batch.slice(start, rows)
