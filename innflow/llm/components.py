"""Connected components of a large graph, by alternating star contractions.

Each round links every node's larger neighbours to its smallest one, then all
its smaller neighbours likewise; the graph turns into stars around the smallest
node of each component in a number of rounds that grows with the logarithm of
its size, however long its chains are.  Rounds are written to the shared
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.llm.text import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from a larger node ``a`` to a smaller node ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .where("a <> b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)),
                           F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a, b``), where the root is
    the smallest node that can be reached.  Loops are ignored; no edges, no rows."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.where("a <> b").distinct(), "components")
    state = _state(edges)
    while state[0]:
        edges = stored(_small_star(_large_star(edges)), "components")
        before, state = state, _state(edges)
        if before == state:
            break
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b"), F.col("b"))).distinct()
