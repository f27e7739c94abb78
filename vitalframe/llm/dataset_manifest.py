"""Merkle manifest of a documents table: one root digest, and a proof for every document.

Each document is a leaf. The leaves of one language, in the order of doc_id, form a tree in which every eight siblings
are hashed into their parent; the languages' subroots, in the order of their names, form the top tree. All digests are
SHA-256 and enter the next hash as lowercase hex text.

A received copy is checked by folding: its own leaf takes the place of the original one, and the path to the root is
hashed anew. A parent keeps a copy of its hash state from before each child, so a replaced child resumes that state and
only the siblings to its right are hashed again.

Spark cuts the trees into blocks of four levels (at most 4,096 nodes). Blocks are hashed side by side, and their tops
are the leaves of the next layer, so no task or driver ever holds a whole tree.

Null columns have a mark of their own in the leaf, unlike empty ones. Documents without a language form the first tree,
and those without a doc_id lead their tree. Repeated rows are leaves of their own, in the order of their digests. An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.llm.documents import stored

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT ** BLOCK_LEVELS
STEPS = "array<struct<left: string, right: string>>"
STEPS_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


class Slot(NamedTuple):
    """A child's place in its parent: the parent's hash state before it, and the digests around it."""
    state: object
    left: str
    right: str


def parents(digests: list[str]) -> tuple[list[Slot], list[str]]:
    """The slots of one level's nodes, and the digests of the level above."""
    slots, above = [], []
    for start in range(0, len(digests), FANOUT):
        run = digests[start:start + FANOUT]
        state = hashlib.sha256()
        for i, digest in enumerate(run):
            slots.append(Slot(state.copy(), "".join(run[:i]), "".join(run[i + 1:])))
            state.update(digest.encode())
        above.append(state.hexdigest())
    return slots, above


def block_levels(digests: list[str], tree_size: int) -> tuple[list[list[Slot]], str]:
    """The slots of each level of a block, lowest first, and the digest of its top.

    ``tree_size`` is the number of nodes in the block's layer of the tree: every block of a tree has equally many levels.
    """
    levels = []
    while FANOUT ** len(levels) < min(tree_size, BLOCK):
        slots, digests = parents(digests)
        levels.append(slots)
    return levels, digests[0]


def _value(column: Column) -> Column:
    text = column.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf_digest(docs: DataFrame, text: str = "text") -> Column:
    """Digest of a document: its columns with their lengths in bytes, so that no two rows are written alike."""
    return F.sha2(F.concat(*(_value(docs[c]) for c in ("doc_id", "source", "lang", "n_chars", text))), 256)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds each node's ``place`` in its ``tree`` (from 0, by ``order``), its ``block`` and the ``tree_size``.

    Rows are sorted by range, and each part starts where the parts before it end, so a tree may span all tasks.
    """
    rows = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    starts = stored(parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("tree_size")))
    return _blocked(rows.join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift"))


def _blocked(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _block_tops(key: tuple, nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    size = nodes["tree_size"][0].as_py()
    _, top = block_levels(nodes["digest"].to_pylist(), size)
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "digest": [top], "tree_size": [-(-size // BLOCK)]})


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of these nodes' blocks, and so on up to one node for each tree."""
    layers = [nodes]
    while layers[-1].where("tree_size > 1").head(1):
        tops = (layers[-1].select("tree", "block", "place", "digest", "tree_size").groupBy("tree", "block")
                .applyInArrow(_block_tops, "tree string, place long, digest string, tree_size long"))
        layers.append(_blocked(stored(tops)))
    return layers


def _block_paths(key: tuple, nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Steps from each node of a block to the root: those inside the block, then those of its top."""
    nodes = nodes.sort_by("place")
    levels, _ = block_levels(nodes["digest"].to_pylist(), nodes["tree_size"][0].as_py())
    top = above["steps"][0].as_py()
    steps = [[{"left": level[i // FANOUT ** depth].left, "right": level[i // FANOUT ** depth].right}
              for depth, level in enumerate(levels)] + top for i in range(nodes.num_rows)]
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "steps": pa.array(steps, STEPS_TYPE)})


def _paths(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Steps to the root for the nodes of the lowest of ``layers``, given those of the highest (tree, place, steps)."""
    for nodes in reversed(layers[:-1]):
        below = nodes.select("tree", "block", "place", "digest", "tree_size").groupBy("tree", "block")
        tops = stored(below.cogroup(tops.groupBy("tree", "place")).applyInArrow(_block_paths, f"tree string, place long, steps {STEPS}"))
    return tops


def _block_proofs(key: tuple, leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Each leaf's proof, and the root that its received digest leads to."""
    leaves = leaves.sort_by("place")
    levels, _ = block_levels(leaves["digest"].to_pylist(), leaves["tree_size"][0].as_py())
    levels += [[Slot(hashlib.sha256(step["left"].encode()), step["left"], step["right"])] for step in above["steps"][0].as_py()]
    proofs, roots = [], []
    for i, digest in enumerate(leaves["received"].to_pylist()):
        proof = hashlib.sha256()
        for slots in levels:
            slot = slots[i]
            proof.update((slot.left + slot.right).encode())
            state = slot.state.copy()
            state.update((digest + slot.right).encode())
            digest = state.hexdigest()
            i //= FANOUT
        proofs.append(proof.hexdigest())
        roots.append(digest)
    return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["digest"], "tree": leaves["tree"],
                     "proof_sha256": proofs, "folded_root": roots})


def checked_copies(docs: DataFrame) -> DataFrame:
    """Checks received texts against the manifest of the original documents.

    ``docs`` has the columns of the documents table and ``received_text``. Returns for each document its ``leaf``, the
    ``subroot`` of its language, the ``root``, the digest of its proof (all siblings on the path to the root, from the
    lowest level up and left to right), the ``folded_root`` that the received text leads to, and whether it ``verified``.
    """
    leaf = leaf_digest(docs)
    received = F.when(docs["received_text"].eqNullSafe(docs["text"]), F.lit(None)).otherwise(leaf_digest(docs, "received_text"))
    name = F.when(docs["lang"].isNull(), "").otherwise(F.concat(F.lit("="), docs["lang"]))
    leaves = docs.select(name.alias("tree"), docs["doc_id"].cast("long").alias("doc_id"), leaf.alias("digest"), received.alias("received"))
    leaves = leaves.withColumn("received", F.coalesce("received", "digest"))
    layers = _layers(_placed(leaves, "doc_id", "digest"))

    subroots = stored(layers[-1].select("tree", "digest"))
    top_layers = _layers(_placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), "of"))
    root = top_layers[-1].select("digest")
    at_root = top_layers[-1].select("tree", "place", F.array().cast(STEPS).alias("steps"))
    subroot_paths = (_paths(top_layers, at_root).join(top_layers[0].select("of", "place"), "place")
                     .select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "steps"))

    blocks = layers[0].groupBy("tree", "block")
    above = _paths(layers[1:], subroot_paths) if len(layers) > 1 else subroot_paths
    proofs = blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(
        _block_proofs, "doc_id long, leaf string, tree string, proof_sha256 string, folded_root string")
    return (proofs.join(subroots.withColumnRenamed("digest", "subroot"), "tree").withColumn("root", root.scalar())
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
