"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlens.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    links has the columns a and b (long), in any direction, repeats and
    self-links allowed. Returns node and root for each node with a link to
    another one. Each round moves every node's links to the smallest of its
    neighbours (Kiveris et al., "Connected Components in MapReduce and
    Beyond"), so long chains take a logarithmic number of rounds; every round
    is written to the shared folder.
    """
    edges = stored(_distinct(links), "links")
    state = _state(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _distinct(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger id a to the smaller b."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to its smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _distinct(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _distinct(moved.union(least))
