"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b; any orderable type): one root per component.

    Each round ranks the nodes at random and merges every node into the best
    node within two steps; a star therefore collapses in one round and long
    chains lose a constant share of their nodes per round. Rounds go on until
    no edge is left. Nulls and self-links are ignored.
    """
    links = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    both = lambda e: e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = both(links).select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    step = 0
    while not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(step)).alias("rank"), F.col(c).alias("node"))
        near = both(links)
        best = near.groupBy("a").agg(F.min(rank("b")).alias("best")).select("a", F.least("best", rank("a")).alias("best"))
        moves = near.join(best.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("best").alias("second"))
        moves = stored(best.join(moves, "a").select("a", F.least("best", "second")["node"].alias("to")), "moves")
        merged = links.join(moves, "a").select(F.col("to").alias("x"), F.col("b").alias("a")).join(moves, "a").select("x", F.col("to").alias("y"))
        links = stored(merged.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        roots = roots.join(moves.withColumnRenamed("a", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        step += 1
    return stored(roots, "roots")
