"""Groups near-duplicate embeddings by sorted projection passes.

1. Each pass sorts the vectors of a label by the signs of random projections,
   most significant first, so that near vectors stand close together. All passes
   are one sort.
2. The order is cut into blocks that overlap. Each vector is compared with its
   block, so with at least `WINDOW` neighbours on either side.
3. The links of all passes merge into components.
4. Links are then counted over whole components, since a window may be smaller
   than a group. Two vectors within half the allowed angle of the component's
   mean are linked for certain, which settles groups of any size without
   comparing their members; the others are compared with their whole component.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlens.llm.components import connected_components
from canlens.llm.scratch import stored
from canlens.llm.vectors import matrices

WINDOW, BLOCK = 256, 1024
# Projections that one pass sorts by.
SIGNS = 64
# Share of the pairs right at the threshold that the passes should find; nearer
# pairs are found more often.
RECALL = 0.999


def pass_count(largest: int, cosine: float) -> int:
    """Passes needed when the largest label has so many vectors. A pair is
    found in a pass if it agrees in the signs that narrow the label down to a
    window."""
    signs = max(math.log2(max(largest, 1) / WINDOW), 0)
    found = (1 - math.acos(cosine) / math.pi) ** signs
    return 1 if found >= RECALL else math.ceil(math.log(1 - RECALL) / math.log(1 - found))


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """row, vec_id, kind (label and length as a hash) and unit, the vector at
    length 1. kind and unit are null for vectors that are linked with nothing."""

    def scale(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [None] * batch.num_rows
            for places, found in matrices(batch.column("embedding")):
                largest = np.abs(found).max(axis=1, keepdims=True)
                # Scaled first, so that no square is too large or too small.
                found = found[largest[:, 0] > 0] / largest[largest[:, 0] > 0]
                found /= np.linalg.norm(found, axis=1, keepdims=True)
                for place, unit in zip(places[largest[:, 0] > 0].tolist(), found):
                    units[place] = unit
            columns = [*batch.columns[:-1], pa.array(units, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "vec_id", "kind", "unit"])

    kind = F.when(F.col("label").isNotNull(), F.xxhash64("label", F.size("embedding")))
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", kind.alias("kind"), "embedding")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(scale, f"row long, vec_id {id_type}, kind long, unit array<double>")


def _in_order(units: DataFrame, passes: int) -> DataFrame:
    """row, unit and a hash of pass and kind, with each vector's position in
    the order of all passes."""

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, found in matrices(batch.column("unit")):
                planes = np.random.default_rng(found.shape[1]).normal(size=(found.shape[1], passes * SIGNS))
                signs = np.packbits((found @ planes > 0).reshape(-1, passes, SIGNS), axis=2)
                own = batch.take(pa.array(places))
                keys = pa.array([[key.tobytes() for key in row] for row in signs], pa.list_(pa.binary()))
                yield pa.RecordBatch.from_arrays([*own.columns, keys], ["row", "kind", "unit", "keys"])

    keyed = units.select("row", "kind", "unit").mapInArrow(project, "row long, kind long, unit array<double>, keys array<binary>")
    order = ["turn", "kind", "key", "row"]
    tasks = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        keyed.select("row", "kind", "unit", F.posexplode("keys").alias("turn", "key"))
        .repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
        .select("row", F.xxhash64("turn", "kind").alias("list"), "unit", F.monotonically_increasing_id().alias("place"))
    )
    placed = stored(placed, "projection-passes")
    # The place holds the task's number in its upper bits and counts within the task.
    task = F.shiftright("place", 33)
    before, starts = 0, []
    for row in sorted(placed.groupBy(task.alias("task")).count().collect()):
        starts.append((row["task"], before))
        before += row["count"]
    offsets = F.broadcast(units.sparkSession.createDataFrame(starts, "task long, start long"))
    position = F.col("start") + F.col("place") - F.shiftleft("task", 33)
    return placed.withColumn("task", task).join(offsets, "task").select("row", "list", "unit", position.alias("position"))


def _links(placed: DataFrame, cosine: float) -> DataFrame:
    """Links (a, b) that connect all near vectors of each block."""

    def compare(block: pa.Table) -> pa.Table:
        rows, lists = (block.column(c).to_numpy() for c in ("row", "list"))
        ends: list[tuple[np.ndarray, np.ndarray]] = []
        for places, found in matrices(block.column("unit")):
            near = (found @ found.T >= cosine) & (lists[places][:, None] == lists[places])
            # Every vector takes the smallest root among its neighbours until none changes.
            root, before = np.arange(len(places)), None
            while not np.array_equal(root, before):
                before = root
                root = np.where(near, root, len(root)).min(axis=1, initial=len(root))
                root = np.minimum(root, before)
                root = root[root]
            linked = root != np.arange(len(root))
            ends.append((rows[places[linked]], rows[places[root[linked]]]))
        a, b = (np.concatenate([e[k] for e in ends] or [np.empty(0, np.int64)]) for k in (0, 1))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    block = F.floor(F.col("position") / BLOCK)
    overlap = (F.col("position") % BLOCK < WINDOW) & (block > 0)
    blocks = placed.withColumn("block", F.explode(F.when(overlap, F.array(block, block - 1)).otherwise(F.array(block))))
    return blocks.groupBy("block").applyInArrow(compare, "a long, b long")


def _count_links(members: DataFrame, cosine: float) -> DataFrame:
    """row and n_links of all members (row, component, unit) of components."""
    means = members.groupBy("component").agg(Summarizer.mean(array_to_vector("unit")).alias("mean"))
    means = means.select("component", vector_to_array("mean").alias("mean"))

    def product(a: str, b: str):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    # Half the angle, and a little less, so that rounding makes no link.
    inside = product("unit", "mean") >= F.lit(math.cos(math.acos(cosine) / 2) + 1e-9) * F.sqrt(product("mean", "mean"))
    placed = stored(members.join(means, "component").select("row", "component", "unit", inside.alias("inner")), "near-vectors")
    sizes = placed.groupBy("component").agg(F.count("*").alias("n"), F.count_if("inner").alias("n_inner"))
    known = placed.join(sizes, "component").withColumn("outer", F.col("n") - F.col("n_inner"))

    def count(group: pa.Table) -> pa.Table:
        """Compares the outer vectors of one part of a component with another
        part's vectors. Two outer ones meet in both directions."""
        rows, inner, is_asked = (group.column(c).to_numpy() for c in ("row", "inner", "asked"))
        (_, units), = matrices(group.column("unit"))
        near = units[is_asked] @ units[~is_asked].T >= cosine
        near &= rows[is_asked][:, None] != rows[~is_asked]
        met = np.concatenate([rows[is_asked], rows[~is_asked][inner[~is_asked]]])
        links = np.concatenate([near.sum(axis=1), near.sum(axis=0)[inner[~is_asked]]])
        return pa.table({"row": pa.array(met, pa.int64()), "links": pa.array(links, pa.int64())})

    parts, slices = F.ceil(F.col("n") / BLOCK), F.ceil(F.col("outer") / BLOCK)

    def each(n):
        return F.explode(F.sequence(F.lit(1).cast("long"), n))

    def dealt(n):
        return F.pmod(F.xxhash64("row"), n) + 1

    mixed = known.where("outer > 0")
    held = mixed.select("component", dealt(parts).alias("part"), each(slices).alias("slice"), "row", "inner", "unit", F.lit(False).alias("asked"))
    asked = mixed.where("not inner").select(
        "component", each(parts).alias("part"), dealt(slices).alias("slice"), "row", "inner", "unit", F.lit(True).alias("asked")
    )
    compared = held.union(asked).groupBy("component", "part", "slice").applyInArrow(count, "row long, links long")
    certain = known.select("row", F.when(F.col("inner"), F.col("n_inner") - 1).otherwise(0).alias("links"))
    return certain.union(compared).groupBy("row").agg(F.sum("links").alias("n_links"))


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Near duplicates among vectors of the same label.

    vectors has vec_id, embedding and label. Two vectors are linked when their
    labels are equal and their cosine is at least `cosine`, in double
    precision. Returns vec_id, n_links (vectors linked directly), component_id
    (the smallest vec_id reachable by links, itself included) and kept (vec_id
    is component_id) for every row.

    Vectors that are null, empty or zero, or hold null or non-finite components
    are linked with nothing, as are those without a label; vectors of different
    lengths are not linked. Repeated rows are vectors of their own. A null
    vec_id takes part but names no component unless all its members are null.
    Other columns are left out.
    """
    units = stored(_unit_vectors(vectors), "unit-vectors")
    able = units.where("kind is not null and unit is not null").select("row", "kind", "unit")
    largest = able.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    roots = connected_components(_links(_in_order(able, pass_count(largest, cosine)), cosine))
    roots = roots.select(F.col("node").alias("row"), F.col("root").alias("component"))
    linked = stored(units.join(_with_roots(roots), "row").select("row", "vec_id", "component", "unit"), "linked-vectors")
    names = linked.groupBy("component").agg(F.min("vec_id").alias("first_id"))
    found = linked.select("row", "component").join(names, "component").join(_count_links(linked, cosine), "row")
    first = F.coalesce("first_id", "vec_id")
    return units.select("row", "vec_id").join(found, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), first.alias("component_id"), F.col("vec_id").eqNullSafe(first).alias("kept")
    )


def _with_roots(roots: DataFrame) -> DataFrame:
    """The roots are members of their components too."""
    return roots.union(roots.select("component", "component")).distinct()
