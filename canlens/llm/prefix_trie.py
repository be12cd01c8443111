"""The prefix tree of all conversations, to see what a prompt cache would save.

1. A turn is reduced to a digest, and a conversation to the digests of its
   prefixes.
2. A count-min sketch counts all prefixes. It never counts too few, so an
   estimate of one proves that no other conversation has the prefix. From there
   on, the conversation's nodes are made where it stands.
3. Only the other prefixes are shuffled and grouped exactly. A full sketch
   sends more of them there, but changes no result.
4. Each node belongs to its smallest conversation, so a conversation's own nodes
   are the end of its path, and sums over subtrees are sums over paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canlens.llm.scratch import stored

# Rows of the sketch, and the largest width of one: 96 MB in all.
HASHES, WIDEST = 3, 1 << 25
# Counters that a task sends as one value.
PIECE = 1 << 16
# Conversation ids that are joined to one text at once.
ID_RANGE = 1024


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, and for each prefix from the empty one on, its digest and the
    bytes of its last text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)))
    said = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("said"))
    said = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    ids = conversations.select("conv_id").where("conv_id is not null").distinct()
    rows = ids.join(said, "conv_id", "left").select(
        "conv_id", *[F.coalesce(f"said.{c}", F.array()).alias(c) for c in ("digest", "size")]
    )

    def chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = []
            for digests in batch.column("digest").to_pylist():
                running = hashlib.md5()
                own = [running.digest()]
                for turn in digests:
                    running.update(turn)
                    own.append(running.digest())
                prefixes.append(own)
            columns = [batch.column("conv_id"), pa.array(prefixes, pa.list_(pa.binary())), batch.column("size")]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "digests", "sizes"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    chained = rows.mapInArrow(chain, f"conv_id {id_type}, digests array<binary>, sizes array<long>")
    return chained.withColumn("sizes", F.concat(F.array(F.lit(0).cast("long")), "sizes"))


def _slots(digests: pa.Array, width: int) -> np.ndarray:
    """The counters of each digest, one row of the sketch after another."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 2)
    steps = np.arange(HASHES, dtype=np.uint64)[:, None]
    return ((halves[:, 0] + steps * (halves[:, 1] | np.uint64(1))) % np.uint64(width)).astype(np.int64) + steps.astype(np.int64) * width


def _sketch(paths: DataFrame, width: int) -> np.ndarray:
    """How often each counter was met: 0, 1 or 2, which stands for more."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(HASHES * width, np.uint8)
        for batch in batches:
            met, times = np.unique(_slots(batch.column(0).flatten(), width), return_counts=True)
            table[met] = np.minimum(table[met] + np.minimum(times, 2), 2)
        yield from _pieces({k: table[k * PIECE : (k + 1) * PIECE] for k in range(-(-len(table) // PIECE))})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(*(column.to_pylist() for column in batch.columns)):
                own = np.frombuffer(counts, np.uint8)
                total[piece] = np.minimum(total[piece] + own, 2) if piece in total else own
        yield from _pieces(total)

    schema = "piece int, counts binary"
    pieces = paths.select("digests").mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema)
    table = np.zeros(HASHES * width, np.uint8)
    for row in pieces.toLocalIterator():
        table[row.piece * PIECE :][: len(row.counts)] = np.frombuffer(row.counts, np.uint8)
    return table


def _pieces(tables: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The pieces that counted anything, one at a time."""
    for piece, counts in tables.items():
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([counts.tobytes()])], ["piece", "counts"])


def _screened(paths: DataFrame) -> DataFrame:
    """conv_id, n_turns, and digests and sizes of the prefixes that others may
    share (the empty one first)."""
    prefixes = paths.agg(F.sum(F.size("digests"))).first()[0] or 0
    width = max(PIECE, min(1 << (4 * prefixes).bit_length(), WIDEST))
    table = paths.sparkSession.sparkContext.broadcast(_sketch(paths, width))

    def screen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column("digests")
            single = table.value[_slots(digests.flatten(), width)].min(axis=0) == 1
            ends = np.cumsum(digests.value_lengths().to_numpy())
            proven = np.flatnonzero(single)
            # The first prefix proven to be the conversation's own, or its end.
            at = np.append(proven, len(single))[np.searchsorted(proven, ends - digests.value_lengths().to_numpy())]
            shared = np.minimum(at, ends) - (ends - digests.value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.maximum(shared, 1), pa.int32())], [*batch.schema.names, "shared"])

    columns = ", ".join(f"{name} {kind}" for name, kind in paths.dtypes)
    return paths.mapInArrow(screen, f"{columns}, shared int").select(
        "conv_id",
        (F.size("digests") - 1).alias("n_turns"),
        *[F.slice(c, F.lit(1), F.col("shared")).alias(c) for c in ("digests", "sizes")],
    )


def _ends(heads: DataFrame) -> DataFrame:
    """digest and ends_sha256, the hash of the conversations that end there.

    Ids are joined by ranges first, so that the task that hashes a node's ids in
    order reads few rows and holds one at a time.
    """
    ranges = (
        heads.where("depth = n_turns")
        .groupBy("digest", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done: list[tuple[bytes, str]] = []
            for own, ids in zip(*(batch.column(c).to_pylist() for c in ("digest", "ids"))):
                if own == node:
                    running.update(b",")
                else:
                    if node is not None:
                        done.append((node, running.hexdigest()))
                    node, running = own, hashlib.sha256()
                running.update(ids.encode())
            yield _hashes(done)
        if node is not None:
            yield _hashes([(node, running.hexdigest())])

    ordered = ranges.repartition("digest").sortWithinPartitions("digest", "range")
    return ordered.mapInArrow(digest, "digest binary, ends_sha256 string")


def _hashes(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["digest", "ends_sha256"]
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct prefix (a node) of all conversations.

    turns has conv_id, turn, role and text; conversations has every conv_id (a
    whole number), also of those without turns. Returns

    - conv_id, the smallest conversation that starts with the prefix, and depth,
      its number of turns; together they are unique
    - parent_conv_id, the conv_id of the prefix without its last turn
    - n_convs, conversations that start with it; n_children, distinct next
      turns; n_leaves, nodes in its subtree that nothing follows
    - saved_bytes, the text that a cache of the subtree needn't process again:
      each node's last text, for every conversation but the first
    - ends_sha256, of the ids of conversations that end here, ascending and
      joined by commas

    Turns are ordered by turn, null first, then by content. Null roles and
    texts count as empty, repeated rows are turns of their own, and rows without
    conv_id belong to no conversation. Without conversations there is no node.
    Other columns are left out. One conversation is handled as a whole, reduced
    to 24 bytes a turn.
    """
    screened = stored(_screened(stored(_paths(turns, conversations), "prefixes")), "shared-prefixes")
    heads = screened.select("conv_id", "n_turns", F.posexplode(F.arrays_zip("digests", "sizes")).alias("depth", "node")).select(
        "conv_id", "n_turns", "depth", F.col("node.digests").alias("digest"), F.col("node.sizes").alias("size")
    )
    nodes = heads.groupBy("digest").agg(
        F.min(F.struct("conv_id", "n_turns")).alias("first"), F.min("depth").alias("depth"), F.min("size").alias("size"), F.count("*").alias("n_convs")
    )
    nodes = stored(nodes.select("digest", "first.*", "depth", "size", "n_convs"), "trie-nodes")

    # Where a conversation's own nodes begin, below a node of another one.
    own = heads.join(nodes.select("conv_id", "depth", "n_convs"), ["conv_id", "depth"], "left")
    forks = own.where("n_convs is null").groupBy("conv_id", "n_turns").agg(F.max(F.struct("depth", "digest")).alias("above"))
    forks = stored(forks.where("above.depth < n_turns").select("conv_id", "above.*"), "forks")
    parents = forks.join(nodes.select("digest", F.col("conv_id").alias("parent")), "digest").select(
        "conv_id", (F.col("depth") + 1).alias("depth"), "parent"
    )
    nodes = nodes.join(forks.groupBy("digest").agg(F.count("*").alias("n_forks")), "digest", "left").fillna(0, ["n_forks"])

    # A conversation adds what lies on its own nodes to all prefixes above them.
    saved = F.when(F.col("n_convs").isNotNull(), (F.col("n_convs") - 1) * F.col("size")).otherwise(0)
    is_leaf = (F.col("depth") == F.col("last")) & ((F.col("last") < F.col("n_turns")) | F.coalesce(F.col("n_forks") == 0, F.lit(False)))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (
        heads.join(nodes.select("conv_id", "depth", "n_convs", "n_forks"), ["conv_id", "depth"], "left")
        .withColumn("last", F.first("depth").over(upwards))
        .select("digest", F.sum(saved).over(upwards).alias("saved"), F.sum(is_leaf.cast("long")).over(upwards).alias("leaves"))
        .groupBy("digest")
        .agg(F.sum("saved").alias("saved_bytes"), F.sum("leaves").alias("n_leaves"))
    )

    nothing = F.sha2(F.lit("").cast("binary"), 256)
    shared = (
        nodes.join(sums, "digest").join(_ends(heads), "digest", "left").join(parents, ["conv_id", "depth"], "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            F.coalesce("parent", F.when(F.col("depth") > 0, F.col("conv_id"))).alias("parent_conv_id"),
            "n_convs",
            (F.col("n_forks") + (F.col("depth") < F.col("n_turns")).cast("long")).alias("n_children"),
            "n_leaves",
            "saved_bytes",
            F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
        )
    )

    # The rest of each path is its conversation's alone.
    tails = screened.select("conv_id", "n_turns", F.size("digests").alias("depth")).where("depth <= n_turns")
    tops = tails.join(parents, ["conv_id", "depth"], "left").withColumn("parent", F.coalesce("parent", "conv_id"))
    rest = tails.where("depth < n_turns").withColumn("depth", F.explode(F.sequence(F.col("depth") + 1, "n_turns")))
    one = F.lit(1).cast("long")
    alone = tops.unionByName(rest.withColumn("parent", F.col("conv_id"))).select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        F.col("parent").alias("parent_conv_id"),
        one.alias("n_convs"),
        (F.col("depth") < F.col("n_turns")).cast("long").alias("n_children"),
        one.alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_bytes"),
        F.when(F.col("depth") == F.col("n_turns"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    return shared.unionByName(alone)
