"""Prefix trie of conversations that may start with another conversation's first turns.

Branched chats repeat their parent's opening. The trie of all prefixes shows which turns a cache or a packed training
set can share. A splice says that a conversation takes the first ``head`` turns of another one in place of its own; the
spliced texts are never put together. Instead every run of turns has a fingerprint, a polynomial in the turns' hashes,
and fingerprints multiply: that of a spliced prefix follows from those of its two pieces. In the same way the
fingerprints of a conversation that is spread over many tasks are joined from those of its parts.

Prefixes with one fingerprint are one node. Their last turns' references (SHA-256 of role and text) and their parent
nodes must agree as well, or the job stops with an error. A node is named by its smallest conversation and its depth.
That conversation alone counts the node's turn and leaf, so sums over subtrees are sums along conversations, and no
subtree is ever gathered.

Turns are ordered by turn number, null first, then by role and reference. A null role or text counts as empty; turns
without a conv_id are left out. Repeated rows are turns of their own. An empty table has no conversation and no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.llm.documents import stored

PRIME = 2**31 - 1
BASES = (16807, 48271, 69621)  # primitive roots of PRIME: together they make fingerprints of 93 bits
LANES = range(len(BASES))
SALTS = 32
ID_BLOCK = 512  # conversation ids written into one piece of a hash's input
NO_ENDS = hashlib.sha256().hexdigest()


def power(lane: int, exponent: Column) -> Column:
    """The lane's base to a power, which may be negative, modulo PRIME: one table for each byte of the exponent."""
    rest, product = F.pmod(exponent, F.lit(PRIME - 1)), None
    for shift in range(0, 32, 8):
        table = F.expr("array(" + ",".join(f"{pow(BASES[lane], i << shift, PRIME)}L" for i in range(256)) + ")")
        factor = F.get(table, F.shiftright(rest, shift).bitwiseAND(255).cast("int"))
        product = factor if product is None else product * factor % PRIME
    return product


def _parts(turns: DataFrame) -> DataFrame:
    """The turns in order, cut into parts that may split a conversation: ``n`` is a turn's place in its conversation's
    part, and ``u0``... the fingerprint of that part up to it."""
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    ref = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "ref"]
    rows = (turns.where(turns["conv_id"].isNotNull())
            .select(turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].alias("turn"), role.alias("role"), ref.alias("ref"),
                    F.char_length(text).cast("long").alias("chars"))
            .repartitionByRange(*order).sortWithinPartitions(*order))
    rows = stored(rows.select("conv_id", "ref", "chars", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    so_far = Window.partitionBy("conv_id", "part").orderBy("row")
    rows = rows.withColumn("n", F.row_number().over(so_far).cast("long"))
    terms = [F.pmod(F.xxhash64("ref", F.lit(lane)), F.lit(PRIME)) * power(lane, F.col("n")) % PRIME for lane in LANES]
    return stored(rows.select("conv_id", "part", "n", "ref", "chars",
                              *((F.sum(term).over(so_far) % PRIME).alias(f"u{lane}") for lane, term in enumerate(terms))))


def _spans(parts: DataFrame) -> DataFrame:
    """One row for each part of a conversation: the turns ``before`` it, their fingerprint ``v0``..., and all ``turns``."""
    last = F.max(F.struct("n", *(f"u{lane}" for lane in LANES)))
    spans = parts.groupBy("conv_id", "part").agg(last.alias("last")).select("conv_id", "part", "last.*")
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    joined = [F.coalesce(F.sum(F.col(f"u{lane}") * power(lane, F.col("before")) % PRIME).over(earlier) % PRIME, F.lit(0)) for lane in LANES]
    return spans.select("conv_id", "part", "before", F.sum("n").over(whole).alias("turns"), F.min("part").over(whole).alias("first_part"),
                        *(v.alias(f"v{lane}") for lane, v in enumerate(joined)))


def _openings(parts: DataFrame, spans: DataFrame, longest: int) -> DataFrame:
    """The first turns of all conversations, ``longest`` at most, with their fingerprints from the first turn on."""
    near = parts.where(F.col("n") <= longest).join(spans.where(F.col("before") < longest), ["conv_id", "part"])
    place = F.col("before") + F.col("n")
    return near.where(place <= longest).select(
        "conv_id", place.alias("depth"), "ref", "chars",
        F.array(*((F.col(f"v{lane}") + F.col(f"u{lane}") * power(lane, F.col("before"))) % PRIME for lane in LANES)).alias("print"))


def _prefixes(turns: DataFrame, splices: DataFrame) -> DataFrame:
    """Every prefix of every spliced conversation: its depth, fingerprint and last turn, and whether it is the whole."""
    parts = _parts(turns)
    splices = splices.where("conv_id is not null").groupBy("conv_id").agg(F.max(F.struct("base_id", "head")).alias("s")).select("conv_id", "s.*")
    spans = stored(_spans(parts).join(splices, "conv_id", "left").withColumn("head", F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)).cast("long")))
    openings = stored(_openings(parts, spans, spans.agg(F.max("head")).first()[0] or 0))
    convs = (spans.where("part = first_part").select("conv_id", "part", "base_id", "head", "turns")
             .withColumn("salt", F.pmod(F.col("part"), F.lit(SALTS))))

    # A conversation that many others start with is copied to the salts that need it.
    needed = convs.groupBy("base_id", "salt").agg(F.max("head").alias("longest"))
    copies = (openings.withColumnRenamed("conv_id", "base_id").join(needed, "base_id").where("depth <= longest").drop("longest"))
    heads = stored(convs.join(copies, ["base_id", "salt"]).where("depth <= head").select("conv_id", "part", "depth", "ref", "chars", "print"))

    zero = F.array(*(F.lit(0).cast("long") for _ in LANES))
    taken = heads.groupBy("conv_id").agg(F.max(F.struct("depth", "print")).alias("taken"))
    left_out = openings.select("conv_id", F.col("depth").alias("head"), F.col("print").alias("left_out"))
    spliced = (spans.join(taken, "conv_id", "left").join(left_out, ["conv_id", "head"], "left")
               .withColumn("kept", F.coalesce("taken.depth", F.lit(0)).cast("long"))
               .withColumn("taken", F.coalesce("taken.print", zero)).withColumn("left_out", F.coalesce("left_out", zero)))
    # The fingerprint of a spliced prefix is start + factor * u, with one start and factor for each part.
    shift, shapes = F.col("kept") - F.col("head"), []
    for lane in LANES:
        own = F.pmod(F.col(f"v{lane}") - F.col("left_out")[lane], F.lit(PRIME))
        shapes += [((F.col("taken")[lane] + own * power(lane, shift)) % PRIME).alias(f"start{lane}"), power(lane, shift + F.col("before")).alias(f"factor{lane}")]
    spliced = stored(spliced.select("conv_id", "part", "first_part", "before", "head", "kept", *shapes,
                                    (F.col("kept") + F.greatest(F.col("turns") - F.col("head"), F.lit(0))).alias("length")))

    place = F.col("before") + F.col("n")
    prints = F.array(*((F.col(f"start{lane}") + F.col(f"factor{lane}") * F.col(f"u{lane}")) % PRIME for lane in LANES))
    own = (parts.join(spliced, ["conv_id", "part"]).where(place > F.col("head"))
           .select("conv_id", "part", (place - F.col("head") + F.col("kept")).alias("depth"), "ref", "chars", prints.alias("print"), "length"))
    first = spliced.where("part = first_part").select("conv_id", "part", "length")
    roots = first.select("conv_id", "part", F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("ref"), F.lit(0).cast("long").alias("chars"),
                         zero.alias("print"), "length")
    rows = own.union(heads.join(first.select("conv_id", "length"), "conv_id").select(*own.columns)).union(roots)
    return stored(rows.select("conv_id", "part", "depth", "ref", "chars", *(F.col("print")[lane].alias(f"p{lane}") for lane in LANES),
                              (F.col("depth") == F.col("length")).alias("whole"), F.pmod(F.col("part"), F.lit(SALTS)).alias("salt")))


def _with_nodes(prefixes: DataFrame) -> DataFrame:
    """The prefixes with their node: its smallest member ``node``, its ``members``, and whether it is ``childless``."""
    key = ["depth", *(f"p{lane}" for lane in LANES)]
    salted = prefixes.groupBy(*key, "salt").agg(
        F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("members"), F.count_if("whole").alias("ends"),
        F.min("ref").alias("low"), F.max("ref").alias("high"))
    nodes = salted.groupBy(*key).agg(
        F.min("node").alias("node"), F.sum("members").alias("members"), F.sum("ends").alias("ends"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.collect_set("salt").alias("salts"))
    same = F.when(F.col("low") == F.col("high"), F.col("node")).otherwise(F.raise_error(F.lit("different turns share a fingerprint")).cast("long"))
    nodes = nodes.select(*key, F.explode("salts").alias("salt"), same.alias("node"), "members", (F.col("members") == F.col("ends")).alias("childless"))
    return stored(prefixes.join(nodes, [*key, "salt"]).select("conv_id", "part", "depth", "chars", "whole", "node", "members", "childless"))


def _along_conversations(rows: DataFrame) -> DataFrame:
    """Adds each prefix's ``parent`` node, whether its conversation names the ``next`` node, and the leaves and saved
    text that its conversation counts from here on."""
    named = F.col("node") == F.col("conv_id")
    rows = rows.select("*", named.cast("long").alias("named"), (named & F.col("childless")).cast("long").alias("leaf"),
                       F.when(named, (F.col("members") - 1) * F.col("chars")).otherwise(0).alias("saved"))
    spans = rows.groupBy("conv_id", "part").agg(F.min_by("named", "depth").alias("first"), F.max_by("node", "depth").alias("last"),
                                                F.sum("leaf").alias("leaves"), F.sum("saved").alias("texts"))
    parts = Window.partitionBy("conv_id").orderBy("part")
    later = parts.rowsBetween(1, Window.unboundedFollowing)
    spans = spans.select("conv_id", "part", F.lag("last").over(parts).alias("last"), F.lead("first").over(parts).alias("first"),
                         F.sum("leaves").over(later).alias("leaves"), F.sum("texts").over(later).alias("texts"))
    inside = Window.partitionBy("conv_id", "part").orderBy("depth")
    onward = inside.rowsBetween(0, Window.unboundedFollowing)
    return rows.join(spans, ["conv_id", "part"]).select(
        "node", "depth", "members", F.coalesce(F.lag("node").over(inside), "last").alias("parent"),
        F.coalesce(F.lead("named").over(inside), "first", F.lit(0)).alias("next"),
        (F.sum("leaf").over(onward) + F.coalesce("leaves", F.lit(0))).alias("leaves"),
        (F.sum("saved").over(onward) + F.coalesce("texts", F.lit(0))).alias("texts"))


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each node over its pieces, which arrive in order."""
    node, state = None, None

    def digests(done: list[tuple]) -> pa.RecordBatch:
        nodes, depths, hashes = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(depths), pa.array(hashes)], ["node", "depth", "ends_sha256"])

    for batch in batches:
        done = []
        for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key == node:
                state.update(b"," + ids.encode())
            else:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
        if done:
            yield digests(done)
    if node:
        yield digests([(*node, state.hexdigest())])


def _ends(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in ascending order and joined by commas."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = rows.where("whole").groupBy("node", "depth", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(ids.alias("ids"))
    return (pieces.repartition("node", "depth").sortWithinPartitions("node", "depth", "block").select("node", "depth", "ids")
            .mapInArrow(_hashed_ends, "node long, depth long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, splices: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations in ``turns`` (conv_id, turn, role, text).

    ``splices`` (conv_id, base_id, head) lists conversations whose first ``head`` turns give way to those of ``base_id``:
    all of them if there are fewer, none if that conversation is absent. Of several splices the greatest one counts.

    Returns for each node ``conv_id`` (its smallest conversation), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of its subtree (code points of repeated turns), and ``ends_sha256``.
    """
    rows = _with_nodes(_prefixes(turns, splices))
    parent = F.when(F.min("parent").eqNullSafe(F.max("parent")), F.min("parent")).otherwise(
        F.raise_error(F.lit("different prefixes share a fingerprint")).cast("long"))
    nodes = _along_conversations(rows).groupBy("node", "depth").agg(
        parent.alias("parent_conv_id"), F.max("members").alias("n_convs"), F.sum("next").alias("n_children"),
        F.sum("leaves").alias("n_leaves"), F.sum("texts").alias("saved_tokens"))
    return (nodes.join(_ends(rows), ["node", "depth"], "left")
            .select(F.col("node").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
