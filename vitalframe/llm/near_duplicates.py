"""Near-duplicate texts: an exact Jaccard join of word shingles by partition-and-enumerate signatures.

Two sets of a size band that are similar enough differ in at most k shingles. So if the shingles' domain is cut
into more than k parts, the sets agree in one part at least, and a hash of each part's content is a signature
that they share. Bands are so wide that similar sets lie in the same or in neighbouring ones, and each set signs
for both levels. A part that is empty in both sets tells nothing, so only filled parts are signed; a set with too
few of them (k or less) signs with another partition as well. If a similar pair agrees in empty parts only, both
sets are of that kind, so no pair is lost.

Sets that share a signature are candidates. Equal sets count as one, and the first document of each signs for all.
A similar pair shares at least as many signatures as a set has beyond k. So each set leaves all but one of that number
of shared signatures, those of the largest groups first; the pair still meets in another. Texts that have little more
than a common passage in them mostly part here.

Each set has a sketch, the parities of its shingles in SKETCH_BITS cells; two sketches differ in no more cells than
the sets do in shingles, which rules out most pairs without the sets. A folded sketch stands beside each signature, so
that most pairs are ruled out before they are made. The others are linked if their exact similarity suffices. Groups
of copies stay cheap: the members of a signature's group are first compared with its smallest one alone. What remains
takes further rounds, each with a few more members to compare with, until every pair of a group is linked, compared,
or joined through others.

Words are what stands between ASCII white space, with A-Z lower-cased. A text of fewer words than a shingle is
one shingle; null and empty texts have none and are linked with nothing. Rows of equal doc_id share their fate.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from vitalframe.llm.components import components
from vitalframe.llm.documents import id_and_text, read_documents, slices, stored

SHINGLE = 5            # words
SIMILAR = 80           # percent of the union that two sets must share
CENTRES = 128         # members of an open group that the others are compared with in one round
SKETCH_BITS = 2048     # parities of a set's shingles
BRIEF_WORDS = 8        # 64-bit words of the folded sketch that pairs of a group are first compared by
LEVEL_BITS = 127       # the bits of a signature that hold its level

ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    ids = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in (t.encode().lower().split() for t in texts)]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
    sets = []
    for row in ids:
        words, width = hashes[row], min(SHINGLE, len(row))
        grams = np.full(max(len(words) - width + 1, 0) if width else 0, width, dtype=np.uint64)
        for k in range(width):
            grams = (grams + words[k:k + len(grams)]) * ODD
        sets.append(np.unique(mixed(grams)))
    return sets


def band_edges(size: int) -> list[int]:
    """Smallest sizes of the bands up to the one after the next of ``size``."""
    edges = [1]
    while len(edges) < 3 or edges[-3] <= size:
        edges.append(edges[-1] * 100 // SIMILAR + 1)
    return edges


def signatures(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a set for its own level and the next, and how many of that level the set could do without."""
    size, found, spare = len(shingles), [], []
    if not size:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    edges = band_edges(size)
    own = next(k for k in range(len(edges)) if edges[k + 1] > size)
    for level in (own, own + 1):
        # shared >= S * union, so what differs is at most (1 - S) / (1 + S) of both sizes together
        differing = (100 - SIMILAR) * 2 * (edges[level + 1] - 1) // (100 + SIMILAR)
        parts = differing + differing // 8 + 3 if differing else 1
        features, seed, filled = shingles, 0, 0
        while filled <= differing:
            part = ((features >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)   # rises with the feature
            last = np.flatnonzero(np.append(part[1:] != part[:-1], True))
            sums = np.cumsum(mixed(features + np.uint64(1)))[last]
            content = np.diff(sums, prepend=np.uint64(0))
            hashes = mixed(content + part[last] * ODD + np.uint64(level << 16 | seed))
            found.append(hashes & ~np.uint64(LEVEL_BITS) | np.uint64(level))
            filled, seed = len(last), seed + 1
            spare.append(np.full(filled, max(filled - differing - 1, 0) if seed == 1 else 0, np.int32))
            features = np.sort(mixed(shingles + np.uint64(seed * int(ODD) % (1 << 64))))
    return np.concatenate(found).view(np.int64), np.concatenate(spare)


def _per_document(docs: DataFrame, schema: str, rows_of: Callable[[], Callable]) -> DataFrame:
    """Apply a function of (doc_ids, sets), made anew for each task, to slices of the documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = rows_of()
        for batch in slices(batches):
            yield rows(batch["doc_id"], shingle_sets(batch["text"].to_pylist()))

    return id_and_text(docs).mapInArrow(run, schema)


def set_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the set (null if it is empty) and its sketch."""
    def rows(doc_ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        cells = [np.bincount((s & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1 for s in sets]
        sketches = [np.packbits(c.astype(np.uint8)).view(np.int64) for c in cells]
        return pa.record_batch([doc_ids, pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()),
                                pa.array(sketches, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "sketch"])

    return _per_document(docs, "doc_id long, n_shingles long, digest binary, sketch array<long>", lambda: rows)


def signed(docs: DataFrame) -> DataFrame:
    """Rows (sig, doc_id, spare). Of the equal sets that a task meets, only the first signs."""
    def task() -> Callable:
        met: set[bytes] = set()

        def rows(doc_ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
            found = []
            for s in sets:
                digest = hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                found.append(signatures(s[:0] if digest in met else s))
                met.add(digest)
            sigs, spare = zip(*found)
            places = np.repeat(np.arange(len(sets)), [len(f) for f in sigs])
            return pa.record_batch([pa.array(np.concatenate(sigs)), doc_ids.take(pa.array(places)), pa.array(np.concatenate(spare))],
                                   names=["sig", "doc_id", "spare"])

        return rows

    return _per_document(docs, "sig long, doc_id long, spare int", task).where("doc_id is not null")


def candidate_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Shingle sets of the documents whose ids are in ``nodes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"].to_pylist())]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.record_batch([batch["doc_id"], pa.ListArray.from_arrays(ends, np.concatenate(sets))], names=["node", "shingles"])

    # Written first, a few ids are known to be few, and no text is shuffled for the join.
    wanted = stored(nodes.select("node"))
    texts = id_and_text(docs)
    return texts.join(wanted, texts["doc_id"] == wanted["node"], "left_semi").mapInArrow(run, "node long, shingles array<long>")


def possible(n_a: Column, n_b: Column, differing: Column) -> Column:
    """Whether sets of these sizes, which differ in so many shingles at least, may be similar enough."""
    return (100 * F.least(n_a, n_b) >= SIMILAR * F.greatest(n_a, n_b)) & ((100 + SIMILAR) * differing <= (100 - SIMILAR) * (n_a + n_b))


def brief(sketch: Column) -> Column:
    """A sketch folded to few cells: the parity of a cell is that of all it is made of."""
    cells = ([sketch[k] for k in range(word, SKETCH_BITS // 64, BRIEF_WORDS)] for word in range(BRIEF_WORDS))
    return F.struct(*(reduce(Column.bitwiseXOR, c).alias(f"w{k}") for k, c in enumerate(cells)))


def plausible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) that sizes and sketches do not rule out."""
    first, second = (sketches.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
                     for c in ("a", "b"))
    differing = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, k: n + k)
    return (pairs.join(first, "a").join(second, "b")
            .where(possible(F.col("n_a"), F.col("n_b"), differing)).select("a", "b"))


def linked(docs: DataFrame, pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose sets are similar enough."""
    # Written first, a few pairs are known to be few, and the sketches need no shuffle.
    pairs = stored(plausible(stored(pairs), sketches))
    if pairs.isEmpty():
        return pairs
    sets = stored(candidate_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())).dropDuplicates(["node"])
    first, second = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in ("a", "b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return stored(pairs.join(first, "a").join(second, "b").where(100 * both >= SIMILAR * union).select("a", "b"))


def differing_cells(one: Column, other: Column) -> Column:
    """In how many cells two folded sketches differ, which is no more than their sets do in shingles."""
    return reduce(Column.__add__, (F.bit_count(one[f"w{k}"].bitwiseXOR(other[f"w{k}"])) for k in range(BRIEF_WORDS)))


def needed(rows: DataFrame) -> DataFrame:
    """Rows (sig, doc_id) of the groups of several documents, without the largest ones of each document and level.

    As many are left out as the document can spare, so one that shares no more than these with others is done with.
    """
    same = W.partitionBy("sig")
    shared = (rows.select("*", F.min("doc_id").over(same).alias("low"), F.max("doc_id").over(same).alias("high"), F.count("*").over(same).alias("size"))
              .where("low != high"))
    largest = W.partitionBy("doc_id", F.col("sig").bitwiseAND(LEVEL_BITS)).orderBy(F.desc("size"), "sig")
    return (shared.repartition("doc_id").withColumn("rank", F.row_number().over(largest)).where("rank > spare")
            .select("sig", "doc_id").distinct())


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each document the size of its shingle set and the smallest doc_id that links lead to."""
    sized = stored(set_digests(docs))
    first = sized.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    sketches = sized.select(F.col("doc_id").alias("node"), "n_shingles", "sketch")
    members = stored(sized.join(first, "digest", "left")
                           .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("node")))
    # The first document of each set signs for its copies. Written first, a few copies are known to be few.
    copies = stored(members.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("node")).alias("copy")).where("copy").select("doc_id"))
    signers = id_and_text(docs).join(copies, "doc_id", "left_anti")

    briefs = sketches.select(F.col("node").alias("member"), "n_shingles", brief(F.col("sketch")).alias("brief")).distinct()
    rows = stored(needed(signed(signers)).withColumnRenamed("doc_id", "member").join(briefs, "member"))
    same = W.partitionBy("sig")
    near = (rows.withColumn("centre", F.min(F.struct("member", "n_shingles", "brief")).over(same)).where("member != centre.member")
            .where(possible(F.col("n_shingles"), F.col("centre.n_shingles"), differing_cells(F.col("brief"), F.col("centre.brief"))))
            .select(F.col("member").alias("a"), F.col("centre.member").alias("b")).distinct())
    links = linked(docs, near, sketches)
    found = components(links)
    while not rows.isEmpty():
        placed = (rows.join(found, rows["member"] == found["node"], "left")
                  .select(*rows.columns, F.coalesce("component", "member").alias("component")))
        # The fewest of a component come first: when they are done, those left may all be of one component.
        ranked = stored(placed.withColumns({"low": F.min("component").over(same), "high": F.max("component").over(same)})
                              .where("low != high").withColumn("joined", F.count("*").over(W.partitionBy("sig", "component")))
                              .select(*rows.columns, "component", F.row_number().over(same.orderBy("joined", "member")).alias("rank")))
        centres = ranked.where(F.col("rank") <= CENTRES).select("sig", F.col("member").alias("b"), F.col("component").alias("other"),
                                                                F.col("rank").alias("place"), F.col("n_shingles").alias("other_n"),
                                                                F.col("brief").alias("other_brief"))
        pairs = (ranked.join(centres, "sig").where("rank > place and component != other")
                 .where(possible(F.col("n_shingles"), F.col("other_n"), differing_cells(F.col("brief"), F.col("other_brief"))))
                 .select(F.col("member").alias("a"), "b").distinct())
        more = linked(docs, pairs, sketches)
        if not more.isEmpty():
            links = links.union(more)
            found = components(links)
        rows = ranked.where(F.col("rank") > CENTRES).select(*rows.columns)
    return (members.join(found, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", members["node"]).alias("component_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(read_documents(spark, tables_dir))
