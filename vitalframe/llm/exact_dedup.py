"""Exact deduplication of texts, safe when one text makes up much of the corpus.

Copies are combined in three steps, and each groups by the text itself beside its digest, so texts that merely
share a digest are never merged:

1. each task combines the copies it holds (the partial aggregation before the first exchange),
2. the rows that tasks send are merged within salted digest groups, so no task receives a whole hot group,
3. the salts' winners, a few rows for each text, are combined into one.

Of equal texts the row with the largest doc_id stays. A null text counts as empty; a null doc_id as the smallest
one. Repeated rows count as copies, and one of them stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.documents import id_and_text, read_documents

SALTS = 32


def _winners(rows: DataFrame, payload: Column, salts: int) -> DataFrame:
    """One row per distinct text: digest, text, payload of its row with the largest doc_id, and group_size."""
    rank = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    local = rows.select("digest", (F.spark_partition_id() % salts).alias("salt"), "text",
                        rank.alias("rank"), payload.alias("payload"))
    salted = local.groupBy("digest", "salt", "text").agg(
        F.max_by("payload", "rank").alias("payload"), F.max("rank").alias("rank"), F.count(F.lit(1)).alias("n"))
    return (salted.repartition("digest").groupBy("digest", "text")
            .agg(F.max_by("payload", "rank").alias("payload"), F.sum("n").alias("group_size")))


def _digested(docs: DataFrame) -> DataFrame:
    return id_and_text(docs).withColumn("digest", F.sha2("text", 256))


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """For each document the id that stays for its text, the number of equal texts, and the text's SHA-256.

    Documents find their group by the digest alone. Should two different texts ever share one, the job stops
    with an error rather than mix them up.
    """
    rows = _digested(docs)
    groups = (_winners(rows, F.col("doc_id"), salts).groupBy("digest")
              .agg(F.max("payload").alias("keep_id"), F.max("group_size").alias("group_size"),
                   F.count(F.lit(1)).alias("texts"))
              .where(F.col("group_size") > 1)
              .withColumn("keep_id", F.when(F.col("texts") == 1, F.col("keep_id"))
                          .otherwise(F.raise_error(F.lit("two different texts share a SHA-256 digest")))))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (rows.select("doc_id", "digest").join(groups, "digest", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256")))


def distinct_texts(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The documents that stay, whole rows with all their columns: exactly one for each text."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.struct(*(docs[c] for c in docs.columns if c != "text"),
                                docs["text"].isNull().alias("__null_text")).alias("row"))
    best = _winners(rows.withColumn("digest", F.sha2("text", 256)), F.col("row"), salts)
    text = F.when(~F.col("payload.__null_text"), F.col("text"))
    return best.select(*(text.alias(c) if c == "text" else F.col("payload")[c].alias(c) for c in docs.columns))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text exactly, and which copy stays."""
    return duplicate_groups(read_documents(spark, tables_dir))


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
