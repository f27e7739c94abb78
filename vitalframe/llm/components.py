"""Connected components of a graph given by its links, computed in Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.documents import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of the links ``a``, ``b``.

    In each round every node moves to its first neighbour and the graph shrinks to the nodes moved to, until no link
    is left. First means smallest in even rounds, so a star takes one round; in odd ones it follows a hash, which
    also shortens long chains quickly. Null ends and links to itself are ignored.
    """
    links = stored(links.where("a != b").select("a", "b").distinct())
    found, rounds = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("place", F.col("node")), 0
    while not links.isEmpty():
        def order(node: str) -> Column:
            return F.struct((F.xxhash64(F.lit(rounds), node) if rounds % 2 else F.col(node)).alias("rank"), F.col(node).alias("to"))

        both = links.union(links.select("b", "a"))
        moves = stored(both.groupBy("a").agg(F.min(order("b")).alias("first"))
                       .select(F.col("a").alias("of"), F.least(F.col("first"), order("a"))["to"].alias("to")))
        found = stored(found.join(moves, found["place"] == moves["of"], "left").select("node", F.coalesce("to", "place").alias("place")))
        first, second = (moves.select(F.col("of").alias(c), F.col("to").alias(f"to_{c}")) for c in ("a", "b"))
        links = stored(links.join(first, "a").join(second, "b").where("to_a != to_b")
                       .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
        rounds += 1
    smallest = found.groupBy("place").agg(F.min("node").alias("component"))
    return stored(found.join(smallest, "place").select("node", "component"))
