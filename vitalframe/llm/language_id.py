"""Language identification by a blended-spectrum string kernel.

Two texts are as similar as the share of character n-grams (lengths 1 to 3, lower-cased) present in both. A
kernel ridge regression, one language against the rest, is fitted in the space of a few hundred landmark texts
(Nyström approximation). As the kernel is a product of presence vectors, landmarks and weights multiply out to
one matrix beforehand, and a batch of texts is scored by one matrix product.

The model is fitted on a bounded sample: ``per_language`` labelled texts of each language, and SAMPLE in all. Every text
is scored whole. Texts that are null or have no letter are ``und`` with score 0, and so is everything if nothing was
labelled. An equal score goes to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.documents import fold_bucket, id_and_text, read_documents

LENGTHS = (1, 2, 3)
FEATURES = 1 << 15    # n-grams are hashed to this many presence bits
PER_LANGUAGE = 400
SAMPLE = 12_800
LANDMARKS = 256
RIDGE = 1e-2
BATCH = 128
UNKNOWN = "und"


class KernelModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray   # features x languages


def spectrum(text: str) -> np.ndarray:
    """Hashed character n-grams of the text, repeats included."""
    chars = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    grams, found = np.zeros(len(chars) + 1, dtype=np.uint32), []
    for length in LENGTHS:
        grams = grams[:-1] * np.uint32(0x01000193) + chars[length - 1:] + np.uint32(length)
        found.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(17))
        if len(grams) < 2:
            break
    return np.concatenate(found)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Presence vectors scaled to length one."""
    rows = rows.astype(np.float32, copy=False)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def presence(texts: list[str | None]) -> np.ndarray:
    """Presence vectors of texts, scaled to length one."""
    rows = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for row, text in zip(rows, texts):
        if text:
            row[spectrum(text)] = 1
    return unit_rows(rows)


def unpacked(bits: list[bytes]) -> np.ndarray:
    return unit_rows(np.unpackbits(np.frombuffer(b"".join(bits), dtype=np.uint8)).reshape(len(bits), FEATURES))


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE, landmarks: int = LANDMARKS) -> KernelModel | None:
    """Fit on about ``per_language`` texts of each value of ``lang``; columns doc_id, text, lang."""
    labelled = labelled.where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(per_language, SAMPLE / len(counts)) / n))), F.col("lang"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                bits = np.packbits(presence(part["text"].to_pylist()) > 0, axis=1)
                yield pa.record_batch({"doc_id": part["doc_id"], "lang": part["lang"],
                                       "bits": pa.array([row.tobytes() for row in bits], pa.binary())})

    sample = (labelled.where(draw < share).select("doc_id", "text", "lang")
              .mapInArrow(packed, "doc_id long, lang string, bits binary").toPandas())
    if sample.empty:
        return None
    sample = sample.sort_values(["doc_id", "lang"])
    languages = sorted(set(sample["lang"]))
    bits = sample.pop("bits").tolist()  # the vectors are unpacked a few at a time
    place = sample.groupby("lang").cumcount().to_numpy()  # landmarks take the languages in turn
    marks = unpacked([bits[k] for k in np.argsort(place, kind="stable")[:landmarks]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    mapped = np.concatenate([unpacked(bits[at:at + BATCH]) @ marks.T for at in range(0, len(bits), BATCH)]) @ root
    wanted = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages, dtype=object), 1.0, -1.0)
    weight = 1 / wanted.shape[0] * np.ones(len(wanted))
    for language in languages:  # languages count alike, however many texts the sample has of each
        weight[sample["lang"] == language] = 1 / (sample["lang"] == language).sum()
    gram = mapped.T @ (mapped * weight[:, None]) + RIDGE * np.eye(mapped.shape[1]) / len(languages)
    ridge = np.linalg.solve(gram, mapped.T @ (wanted * weight[:, None]))
    return KernelModel(languages, (marks.T @ (root @ ridge)).astype(np.float32))


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(spark: SparkSession, text: Column, model: KernelModel | None) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column."""
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(model)  # FEATURES rows, one column for each language

    @F.arrow_udf("struct<lang: string, score: double>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, weights = shared.value
        for texts in batches:
            margins = [np.zeros((0, len(languages)), np.float32)]
            for at in range(0, len(texts), BATCH):
                margins.append(presence(texts.slice(at, BATCH).to_pylist()) @ weights)
            margins = np.concatenate(margins)
            best = margins.argmax(axis=1)
            score = np.clip((margins.max(axis=1) + 1) / 2, 0, 1).astype(np.float64)
            yield pa.StructArray.from_arrays([pa.array([languages[k] for k in best], pa.string()), pa.array(score)],
                                             ["lang", "score"])

    letters = has_letters(text)
    found = scored(text)
    return F.struct(F.when(letters, found["lang"]).otherwise(UNKNOWN).alias("lang"),
                    F.when(letters, found["score"]).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from four of five folds of the labelled ones."""
    docs = read_documents(spark, tables_dir)
    model = fit(docs.where(fold_bucket(F.col("doc_id")) != 0).select("doc_id", "text", "lang"))
    return (id_and_text(docs).withColumn("found", predict(spark, F.col("text"), model))
            .select("doc_id", (fold_bucket(F.col("doc_id")) == 0).alias("held_out"),
                    F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
