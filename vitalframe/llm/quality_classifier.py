"""Text quality by regularised quadratic discriminant analysis.

Each text is described by a few statistics, transformed so that they are roughly bell-shaped. Spark sums their
moments per class over all labelled documents. A class's covariance is shrunk towards the pooled one and
towards a diagonal, and its Cholesky factor is computed once; a score is the difference of the classes'
log-densities, with their shares as prior, mapped to 0 to 1.

Null and empty texts have the statistics of a text without words, and are scored like any other. Without labels
of both classes every score is the share of label 1 (0.5 without any label).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalframe.llm.documents import fold_bucket, id_and_text, read_documents

STATISTICS = ("words", "word_length", "distinct_words", "repeated_neighbours", "symbols", "capitals", "digits",
              "sentence_marks", "exclamations", "repeated_lines")
POOLED, DIAGONAL = 0.1, 0.05   # shares of the pooled covariance and of its diagonal in a class's covariance
THRESHOLD = 0.3

SYMBOLS = b"#*$%&|<>=_~^\\{}[]"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"


class Discriminant(NamedTuple):
    means: np.ndarray      # class x statistic
    factors: np.ndarray    # class x inverse Cholesky factor
    offsets: np.ndarray    # class log share less half the log determinant


def statistics(text: str) -> list[float]:
    """Transformed statistics of a text, in the order of STATISTICS."""
    raw = text.encode()
    words, lines = raw.split(), raw.split(b"\n")
    n, size = len(words), max(len(raw), 1)
    neighbours = sum(map(bytes.__eq__, words, words[1:]))

    def share(chars: bytes) -> float:
        return ((len(raw) - len(raw.translate(None, chars))) / size) ** 0.5

    return [np.log1p(n), np.log1p(sum(map(len, words)) / max(n, 1)), (len(set(words)) / max(n, 1)) ** 0.5,
            (neighbours / max(n, 1)) ** 0.5, share(SYMBOLS), share(CAPITALS), share(DIGITS), share(b".,;:"), share(b"!?"),
            (1 - len(set(lines)) / len(lines)) ** 0.5]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([statistics(t.as_py() or "") for t in texts], pa.list_(pa.float64()))


def fit(labelled: DataFrame) -> Discriminant | float:
    """Fit on all rows of ``x``, a text's statistics, and ``label`` (0 or 1); without both classes, the share of label 1."""
    d = len(STATISTICS)
    x = [F.col("x")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    moments = (labelled.where("label in (0, 1)")
               .groupBy("label").agg(F.count(F.lit(1)), *(F.sum(v) for v in x), *(F.sum(x[i] * x[j]) for i, j in pairs)))
    rows = {int(r[0]): np.array(r[1:], dtype=float) for r in moments.collect()}  # two rows at most
    if len(rows) < 2:
        return float(next(iter(rows), 0.5))
    counts = np.array([rows[k][0] for k in (0, 1)])
    means = np.array([rows[k][1:d + 1] / rows[k][0] for k in (0, 1)])
    scatter = np.zeros((2, d, d))
    for k in (0, 1):
        for (i, j), total in zip(pairs, rows[k][d + 1:]):
            scatter[k, i, j] = scatter[k, j, i] = total - counts[k] * means[k, i] * means[k, j]
    pooled = scatter.sum(axis=0) / counts.sum()
    floor = np.diag(np.maximum(np.diag(pooled), 1e-6))
    own = scatter / counts[:, None, None]
    shrunk = (1 - POOLED - DIAGONAL) * own + POOLED * pooled + DIAGONAL * floor + 1e-9 * np.eye(d)
    lower = np.linalg.cholesky(shrunk)
    offsets = np.log(counts / counts.sum()) - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(lower), offsets)


def score(spark: SparkSession, text: Column, model: Discriminant | float) -> Column:
    """Probability of label 1 for a text column."""
    if isinstance(model, float):
        return F.lit(model)
    shared = spark.sparkContext.broadcast(model)  # two matrices of a few statistics

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        means, factors, offsets = shared.value
        for texts in batches:
            x = np.array([statistics(t.as_py() or "") for t in texts]).reshape(-1, len(STATISTICS))
            density = [offsets[k] - 0.5 * (((x - means[k]) @ factors[k].T) ** 2).sum(axis=1) for k in (0, 1)]
            yield pa.array(1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500))))

    return scored(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learned from four of five folds of the labelled ones."""
    docs = id_and_text(read_documents(spark, tables_dir))
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold_bucket(F.col("doc_id")) != 0)
              .groupBy("doc_id").agg(F.max("quality").alias("label")))
    described = docs.select("doc_id", text_statistics(F.col("text")).alias("x"))  # so that no text goes through the join
    model = fit(described.join(labels, "doc_id"))
    return (docs.withColumn("score", score(spark, F.col("text"), model))
            .select("doc_id", (fold_bucket(F.col("doc_id")) == 0).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
