"""Compares two replicas of a WARC archive by hash trees.

Every record is hashed, the records of each stretch of SPAN bytes of a file
form a node, and every FANOUT neighbouring nodes form one of the next level, up
to a root for each file. Replicas whose roots agree are equal. Where they
differ, the audit goes down only below nodes that differ, until it reaches the
records that do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlens.llm.scratch import stored

SPAN = 1 << 16
FANOUT = 16


def record_digests(records: DataFrame) -> DataFrame:
    """file, start, digest of the records that start at each place of each file.

    records has file, offset and record (string or binary). A repeated row
    counts once, and different records at one offset count together. A null
    file counts as "", a null offset as -1 and a null record as empty.
    """
    return (
        records.select(
            F.coalesce("file", F.lit("")).alias("file"),
            F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("start"),
            F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("digest"),
        )
        .groupBy("file", "start")
        .agg(F.array_join(F.array_sort(F.collect_set("digest")), "+").alias("digest"))
    )


def _parents(children: DataFrame, position: Column) -> DataFrame:
    """Nodes over children (file, start, digest), hashed in order of start."""
    parts = F.array_sort(F.collect_list(F.struct("start", "digest")))
    text = F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["start"], p["digest"])), ",")
    return children.groupBy("file", position.alias("node")).agg(F.sha2(text, 256).alias("digest")).select(
        "file", F.col("node").alias("start"), "digest"
    )


def _position(level: int) -> Column:
    """The place of a parent among the nodes of this level."""
    return F.floor(F.col("start") / (SPAN if level == 0 else FANOUT))


def hash_tree(digests: DataFrame, height: int) -> list[DataFrame]:
    """The levels above the records, each (file, start, digest); the last one
    has a root for each file if height suffices."""
    levels = [digests]
    for level in range(height):
        levels.append(stored(_parents(levels[-1], _position(level)), "hash-tree"))
    return levels[1:]


def _differing(one: DataFrame, other: DataFrame) -> DataFrame:
    """Places whose digests differ, or that only one side has."""
    other = other.withColumnRenamed("digest", "replica_digest")
    return one.join(other, ["file", "start"], "full_outer").where(~F.col("digest").eqNullSafe(F.col("replica_digest")))


def audit_replica(archive: DataFrame, replica: DataFrame) -> DataFrame:
    """The records (file, offset, record) in which a replica differs: file,
    offset, state (changed, missing or extra), digest and replica_digest.

    Equal or empty archives give no row. Other columns are left out.
    """
    sides = [stored(record_digests(side), "record-digests") for side in (archive, replica)]
    last = max(side.agg(F.max("start")).first()[0] or 0 for side in sides)
    height, nodes = 1, last // SPAN + 1
    while nodes > 1:
        height, nodes = height + 1, -(-nodes // FANOUT)
    trees = [hash_tree(side, height) for side in sides]
    found = _differing(trees[0][-1], trees[1][-1])
    for level in reversed(range(height)):
        # The children of differing nodes, on both sides.
        below = [tree[level - 1] if level else side for tree, side in zip(trees, sides)]
        above = found.select("file", F.col("start").alias("parent"))
        one, other = (
            b.withColumn("parent", _position(level)).join(above, ["file", "parent"], "left_semi").drop("parent") for b in below
        )
        found = stored(_differing(one, other), "differing")
    state = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed")
    return found.select("file", F.col("start").alias("offset"), state.alias("state"), "digest", "replica_digest")
