"""From raw documents to a mixed, tokenized training corpus.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the columns of the documents
table; the last one returns their tokens. Stages are written and read again in between, so a lost executor costs
no more than the stage at hand. Null and empty texts have no language and leave in the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm import bpe, exact_dedup, language_id, mixture, near_duplicates
from vitalframe.llm.documents import read_documents, stored

FOREIGN = 0.55  # a text in none of the languages scores about 0.5
LONG_TEXT = 10  # texts of 2 to this power characters and more are held against one bound

def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a language: those with no letter, and those in none of the languages that the labels teach.

    The latter fit no language better than FOREIGN, and less than every labelled text of their length or longer whose
    language is recognized. Short texts give little to go by: there is no bound for those shorter than all labelled ones,
    and none at all without labels.
    """
    model = language_id.fit(docs.select("doc_id", "text", "lang"))
    if model is None:
        return docs.where(language_id.has_letters(docs["text"]))
    size = F.least(F.floor(F.log2(F.length(docs["text"]))), F.lit(LONG_TEXT))
    rows = stored(docs.select(F.struct("*").alias("doc"), language_id.predict(spark, docs["text"], model).alias("found"), size.alias("size")))
    rows = rows.where(F.col("found.lang") != language_id.UNKNOWN)
    least = dict(rows.where("doc.lang = found.lang").groupBy("size").agg(F.min("found.score")).collect())
    bound = F.lit(0.0)
    for reached in sorted(least):
        bound = F.when(F.col("size") >= reached, min(FOREIGN, *(v for k, v in least.items() if k >= reached))).otherwise(bound)
    return rows.where(F.col("found.score") >= bound).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample the documents so that sources, languages and topics near their target weights."""
    left_out = mixture.sampled(docs).where("not kept").select("doc_id")
    return docs.join(left_out, "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    coded = bpe.tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens",
                        (F.col("decoded") == F.col("text").cast("binary")).alias("round_trip"))


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
