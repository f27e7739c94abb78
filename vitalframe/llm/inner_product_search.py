"""Exact search for the largest inner products between integer vectors.

The rotation of a singular value decomposition moves most of the vectors' length into the first dimensions. Candidates
come in order of descending length, and three bounds spare work without changing any result. No score exceeds the
product of both lengths, so a query is done once that falls below its k-th best score. A partial sum over the first
rotated dimensions, plus the product of the lengths that remain, bounds each pair (Cauchy-Schwarz). Only pairs that
pass it get their exact integer score.

Queries are dealt into blocks that fit a task's memory and candidates into shares. Each task streams one share past one
block and keeps k rows for each query, and the best of all shares are ranked in the end. Rows are dealt by a hash, so
copies of one vector spread out.

Vectors that are null, hold a null, NaN or infinite component or one beyond LARGEST, or have no vec_id take no part.
Shorter vectors count as ending in zeros. Repeated rows are separate queries and candidates; only the query's own row is
left out. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.llm.documents import stored

SCALE = 256  # steps a unit when components are rounded down to integers
LARGEST = 1 << 24  # integer components up to this keep all scores within 64 bits
BLOCK_QUERIES = 1 << 16  # queries that a task holds
SHARE_ROWS = 1 << 20  # candidates that a task reads, unless there are fewer tasks than cores
TILE = 2048  # queries and candidates that are compared at once
FEW = 0.05  # share of a tile's pairs that is scored one by one
PIECE = 1 << 16  # pairs scored at once
ROTATION_SAMPLE = 4096  # vectors, about, that the rotation is fitted to; results do not depend on it

BEST = "query_row long, query_id long, vec_id long, score long"


def quantized(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``row``, ``vec_id``, integer ``vector`` and its ``length``, for the vectors that take part."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), whole.cast("array<int>").alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return rows.withColumn("length", F.sqrt(square))


def matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def fitted_rotation(vectors: DataFrame, count: int, size: int) -> np.ndarray:
    """Right singular vectors of about ROTATION_SAMPLE vectors, chosen by a hash, in order of falling weight."""
    sample = vectors.where(F.pmod(F.xxhash64("row"), F.lit(max(1, count // ROTATION_SAMPLE))) == 0).select("vector").toArrow()
    rows = sample["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


class Rotated:
    """Vectors with their rotated form and the length that is left after each step of dimensions."""

    def __init__(self, batch: pa.RecordBatch, rotation: np.ndarray, steps: list[int]):
        self.rows, self.ids = batch["row"].to_numpy(), batch["vec_id"].to_numpy()
        self.whole = matrix(batch, len(rotation))
        self.turned = self.whole @ rotation
        self.length = np.linalg.norm(self.whole, axis=1)
        squares = np.cumsum((self.turned ** 2)[:, ::-1], axis=1)[:, ::-1]
        self.left = np.sqrt(np.column_stack([squares, np.zeros(len(squares))])[:, steps])


class Tile:
    """Some queries and the best candidates that they have met."""

    def __init__(self, queries: Rotated, k: int, steps: list[int]):
        self.queries, self.k, self.steps = queries, k, steps
        self.at, self.ids, self.scores = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.full(len(queries.rows), -np.inf)  # the k-th best score of each query

    def meet(self, found: Rotated) -> None:
        """Takes up candidates, none of them longer than any before."""
        own = self.queries
        slack = 0.5 + 1e-9 * own.length * found.length[0]  # scores are whole numbers, the bounds are rounded
        active = np.flatnonzero(own.length * found.length[0] >= self.least - slack)
        if not len(active):
            return
        least = (self.least - slack)[active, None]
        sums = np.zeros((len(active), len(found.rows)))
        for step, (start, end) in enumerate(zip(self.steps, self.steps[1:]), 1):
            sums += own.turned[active, start:end] @ found.turned[:, start:end].T
            open_pairs = sums + np.outer(own.left[active, step], found.left[:, step]) >= least
            if np.count_nonzero(open_pairs) <= FEW * open_pairs.size:
                break
        at, to = np.nonzero(open_pairs)
        at = active[at]
        for start in range(0, len(at), PIECE):
            self.add(found, at[start:start + PIECE], to[start:start + PIECE])

    def add(self, found: Rotated, at: np.ndarray, to: np.ndarray) -> None:
        """Scores pairs of queries and candidates exactly, and keeps the k best of each query."""
        scores = np.einsum("ij,ij->i", self.queries.whole[at], found.whole[to])
        good = (scores >= self.least[at]) & (self.queries.rows[at] != found.rows[to])
        at = np.concatenate([self.at, at[good]])
        ids = np.concatenate([self.ids, found.ids[to[good]]])
        scores = np.concatenate([self.scores, scores[good]])
        order = np.lexsort((ids, -scores, at))
        at, ids, scores = at[order], ids[order], scores[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        kept = rank < self.k
        self.at, self.ids, self.scores = at[kept], ids[kept], scores[kept]
        last = rank == self.k - 1
        self.least[at[last]] = scores[last]

    def best(self) -> pa.RecordBatch:
        own = self.queries
        return pa.RecordBatch.from_arrays([pa.array(own.rows[self.at]), pa.array(own.ids[self.at]), pa.array(self.ids), pa.array(self.scores)],
                                          ["query_row", "query_id", "vec_id", "score"])


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts sorted batches into tiles with one cell, and either queries or candidates. A cell's first candidates come in
    small tiles, so that the scores to beat are known early."""
    last, size = None, TILE
    for batch in batches:
        if not batch.num_rows:
            continue
        kind = batch["cell"].to_numpy() * 2 + batch["is_candidate"].to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(kind)) + 1
        for start, end in zip([0, *edges], [*edges, batch.num_rows]):
            if kind[start] != last:
                last, size = kind[start], 64 if kind[start] % 2 else TILE
            while start < end:
                yield batch.slice(start, min(size, end - start))
                start, size = start + size, min(2 * size, TILE)


def best_in_cells(rotation: np.ndarray, k: int):
    """A function that runs over partitions sorted by cell, queries before candidates, and falling length."""
    size = len(rotation)
    steps = sorted({0, size, *(size * part // 8 for part in range(4, 8))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, tiles = None, []
        for batch in cells(batches):
            if batch["cell"][0].as_py() != cell:
                yield from (tile.best() for tile in tiles)
                cell, tiles = batch["cell"][0].as_py(), []
            rows = Rotated(batch, rotation, steps)
            if batch["is_candidate"][0].as_py():
                for tile in tiles:
                    tile.meet(rows)
            else:
                tiles.append(Tile(rows, k, steps))
        yield from (tile.best() for tile in tiles)

    return run


def largest_products(vectors: DataFrame, is_query: Column, k: int, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows with the largest inner products for each row of ``vectors`` that ``is_query`` picks by its vec_id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Of equal scores the smaller vec_id comes first.
    """
    rows = stored(quantized(vectors, scale))
    count, queries, size = rows.agg(F.count(F.lit(1)), F.count_if(is_query), F.max(F.size("vector"))).first()
    size = max(size or 0, 1)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), size - F.size("vector"))))
    rotation = fitted_rotation(rows, count, size)
    blocks = max(1, -(-queries // BLOCK_QUERIES))
    shares = max(-(-count // SHARE_ROWS), -(-2 * rows.sparkSession.sparkContext.defaultParallelism // blocks))

    def dealt(part: DataFrame, own: int, other: int, is_candidate: bool) -> DataFrame:
        """Each row goes to one of its ``own`` groups, in as many copies as there are ``other`` ones."""
        return part.select("*", F.pmod(F.xxhash64("row", F.lit(is_candidate)), F.lit(own)).alias("own"),
                           F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("other"), F.lit(is_candidate).alias("is_candidate"))

    cell = F.when(F.col("is_candidate"), F.col("other") * shares + F.col("own")).otherwise(F.col("own") * shares + F.col("other"))
    both = dealt(rows.where(is_query), blocks, shares, False).union(dealt(rows, shares, blocks, True)).withColumn("cell", cell.cast("long"))
    best = (both.repartition(blocks * shares, "cell").sortWithinPartitions("cell", "is_candidate", F.desc("length"))
            .select("cell", "is_candidate", "row", "vec_id", "vector").mapInArrow(best_in_cells(rotation, k), BEST))
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows with the largest inner products for every fiftieth embedding."""
    return largest_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)
