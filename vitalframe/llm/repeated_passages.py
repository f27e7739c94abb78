"""Removing passages that occur more than once, by sorted suffixes at anchors.

A passage of LENGTH bytes is removed wherever it starts more than once in the corpus. Comparing the suffixes at all
positions would sort many times the corpus, so each start is represented by its anchor, the position within REACH
bytes whose next few bytes hash lowest: equal passages have the same anchor, and the bytes that surely follow it
within the passage are the suffix's leading token. Neighbouring starts of one anchor form a run.

1. Suffixes are range-partitioned by leading token between sampled splitters and sorted within their buckets. A
   token never spans two buckets, so no comparison crosses a boundary.
2. Runs whose token occurs once hold no repeated passage. Runs that are equal throughout are repeated whole.
3. Only where runs share a token but differ elsewhere, as at the edges of copied text, are their passages compared
   one by one, with one run standing for all that are equal.

Tokens are 64-bit hashes, and runs are equal if both their hashes are. Null and empty texts, and texts shorter than
LENGTH, lose nothing. Overlapping repeats within a text count. Rows of
equal or null doc_id are documents of their own, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from vitalframe.llm.documents import id_and_text, read_documents, slices, stored
from vitalframe.llm.near_duplicates import mixed

LENGTH = 200
REACH = 128        # a power of two; a run has at most as many starts
GRAM = 8           # bytes that an anchor is chosen by
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64, for texts below 2**bits bytes."""
    one = np.ones(1, dtype=np.uint64)
    return tuple(np.cumprod(np.concatenate([one, np.full(1 << bits, b, dtype=np.uint64)]))
                 for b in (BASE, pow(BASE, -1, 1 << 64)))


def runs(raw: bytes) -> tuple[np.ndarray, ...]:
    """First and last start of each run of a text, hash of its leading token and of all its bytes."""
    size = len(raw)
    if size < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    power, inverse = _powers(max(14, size.bit_length()))
    letters = mixed(np.arange(1, 257, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[np.frombuffer(raw, np.uint8)] * power[:size])])

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * inverse[start])

    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:size - GRAM + 1])
    lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)  # the leftmost of equals
    step = 1
    while step < REACH:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    anchor = (lowest[:size - LENGTH + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    last = np.flatnonzero(np.append(anchor[1:] != anchor[:-1], True))
    first = np.concatenate([[0], last[:-1] + 1])
    at = anchor[last]
    return first, last, hashed(at, at + LENGTH - REACH).view(np.int64), hashed(first, last + LENGTH).view(np.int64)


def anchored(docs: DataFrame) -> DataFrame:
    """Runs of all texts: doc_id, first and last start, leading token, hash of all bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [runs(t.encode()) for t in batch["text"].to_pylist()]
            places = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            first, last, token, whole = (np.concatenate(c) for c in zip(*found))
            yield pa.record_batch([batch["doc_id"].take(pa.array(places)), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                                   pa.array(token), pa.array(whole)], names=["doc_id", "first", "last", "token", "whole"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, first int, last int, token long, whole long")


def repeated_starts(docs: DataFrame) -> DataFrame:
    """Runs with a repeated passage: doc_id, first and last start, and two bit masks of those repeated."""
    token, equal = W.partitionBy("token"), W.partitionBy("token", "whole")
    suffixes = (anchored(docs).repartitionByRange("token")
                .withColumns({"low": F.min("whole").over(token), "high": F.max("whole").over(token), "copies": F.count(F.lit(1)).over(equal),
                              "copy": F.row_number().over(equal.orderBy("doc_id", "first"))})
                .where("copies > 1 or low != high"))
    shared = stored(suffixes.select("doc_id", "first", "last", "token", "copies", ((F.col("low") != F.col("high")) & (F.col("copy") == 1)).alias("open")))
    every = F.lit(-1).cast("long")
    whole = shared.where("copies > 1").select("doc_id", "first", "last", every.alias("mask_0"), every.alias("mask_1"))

    # passages of the open runs, compared within their token's group
    texts = id_and_text(docs).select(F.col("doc_id").alias("of"), F.col("text").cast("binary").alias("bytes"))
    opened = shared.where("open")
    content = (opened.join(texts, opened["doc_id"] == texts["of"])
               .select("token", "doc_id", "first", "last", "copies", F.expr(f"substring(bytes, first + 1, last - first + {LENGTH})").alias("content")))
    passages = (content.repartition("token")
                .select("token", "doc_id", "first", "last", "copies", "content", F.explode(F.expr(f"sequence(0, length(content) - {LENGTH})")).alias("k"))
                .select("token", "doc_id", "first", "last", "copies", "k", F.xxhash64(F.expr(f"substring(content, k + 1, {LENGTH})")).alias("passage")))
    met = passages.withColumn("times", F.count(F.lit(1)).over(W.partitionBy("token", "passage"))).where("times > 1 and copies = 1")

    def mask(half: int) -> Column:
        bit = F.expr(f"shiftleft(1L, k - {64 * half})")
        return F.bit_or(F.when(F.floor(F.col("k") / 64) == half, bit).otherwise(0)).alias(f"mask_{half}")

    return whole.union(met.groupBy("doc_id", "first", "last").agg(mask(0), mask(1)))


def without(raw: bytes, found: list[dict] | None) -> tuple[bytes, int]:
    """The text without its repeated passages, and the number of stretches cut out."""
    change = np.zeros(len(raw) + 1, dtype=np.int64)
    for run in found or ():
        bits = np.array([run["mask_0"], run["mask_1"]], dtype=np.int64).view(np.uint8)
        starts = run["first"] + np.flatnonzero(np.unpackbits(bits, bitorder="little"))
        starts = starts[starts <= run["last"]]
        change[starts] += 1
        change[starts + LENGTH] -= 1
    cut = np.cumsum(change[:-1]) > 0
    return np.frombuffer(raw, np.uint8)[~cut].tobytes(), int(np.count_nonzero(cut & ~np.concatenate([[False], cut[:-1]])))


def keyed(docs: DataFrame) -> DataFrame:
    """The texts under a key of their own: ``doc_id``, or a hash of id and text where ids are null or repeated.

    ``given_id`` is the id as it came. Rows of equal id and text share a key, and also their passages.
    """
    rows = id_and_text(docs)
    repeated = stored(rows.groupBy(F.col("doc_id").alias("repeated")).agg(F.count(F.lit(1)).alias("n")).where("n > 1 and repeated is not null").drop("n"))
    unclear = F.col("doc_id").isNull() | F.col("repeated").isNotNull()
    return rows.join(repeated, rows["doc_id"] == repeated["repeated"], "left").select(
        F.when(unclear, F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id")).alias("doc_id"), "text", F.col("doc_id").alias("given_id"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, the bytes that are kept, and the number of stretches removed; one row per document."""
    docs = keyed(docs)
    found = (repeated_starts(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "mask_0", "mask_1")).alias("runs"))
             .withColumnRenamed("doc_id", "of"))  # no more runs than the document has starts

    @F.arrow_udf("struct<kept: binary, n_spans: long>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs_ in batches:
            rows = [without(t.as_py(), r.as_py()) if r.is_valid else (t.as_py(), 0) for t, r in zip(texts, runs_)]
            yield pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64())],
                                             ["kept", "n_spans"])

    texts = docs.select("doc_id", "given_id", F.col("text").cast("binary").alias("bytes"))
    return (texts.join(found, texts["doc_id"] == found["of"], "left").withColumn("cut", cut(F.col("bytes"), F.col("runs")))
            .select(F.col("given_id").alias("doc_id"), F.length("bytes").cast("long").alias("n_bytes"), F.col("cut.kept").alias("kept"), F.col("cut.n_spans").alias("n_spans")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of each document."""
    return without_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
