"""Groups documents whose sets of word n-grams are similar.

The join is exact for its threshold (n-grams and whole sets are told apart by
64-bit hashes):

1. A document's set is split into parts by hash. Each n-gram in which two sets
   differ spoils one part at most, so similar sets have a known number of
   parts in common. Equal sets are one set from here on.
2. Sets that share enough parts are partitioned into groups around the set
   that shares most. A set has to look into a group only if the group's members
   together have enough of its parts.
3. Each group's union of n-grams is built, in blocks. A set is compared with a
   block's members only if enough of its n-grams lie in the union for any
   member to be similar.
4. Links merge into components. A block reports no more links than connect
   its sets, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canlens.llm.components import connected_components
from canlens.llm.scratch import stored
from canlens.llm.words import NOT_SPACE, chunks, expand, mix, shingles, split_words

# N-grams of one block of a group, and of the queries it is opened for.
BLOCK = 1 << 18
# N-grams of the blocks and queries that one task holds at once, on average.
BIN = 1 << 21


class Parts:
    """How sets of each size are split, for sets similar by `percent` %.

    Sizes fall into ranges. A pair belongs to the range of its larger set, so
    a set also takes the split of every range whose sets may be larger than it
    and still similar.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.ranges: list[tuple[int, int, int, int]] = []

    def splits(self, n: int) -> list[tuple[int, int, int]]:
        """For each range that a set of size n takes part in: the range's
        start, the number of parts, and how many of them can differ."""
        largest = n * 100 // self.percent
        while not self.ranges or self.ranges[-1][1] <= largest:
            low = self.ranges[-1][1] if self.ranges else 1
            high = max(low + 1, low * 13 // 10)
            differ = 2 * (high - 1) * (100 - self.percent) // (100 + self.percent)
            self.ranges.append((low, high, differ * 5 // 4 + 2, differ))
        return [(low, parts, differ) for low, high, parts, differ in self.ranges if low <= largest and high > n and differ]

    def _sparse(self, low: int, parts: int, differ: int) -> bool:
        """Whether the smallest sets of a range fill no more than `differ` parts on average."""
        return parts * (1 - math.exp(-low * self.percent / 100 / parts)) <= differ

    def signatures(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the parts of a set (distinct), and for each how many with
        the same number a similar set must share.

        At least parts - differ parts are equal. Either some of them hold
        n-grams, then as many as the set's filled parts less `differ`, or all
        are empty. Only a set with no more than `differ` filled parts can have
        a partner of the second kind, which then is such a set too. Where so
        few filled parts are common, all sets share empty parts instead.
        """
        out, needs, mixed = [np.empty(0, np.uint64)], [np.empty(0, np.int32)], mix(grams)
        for low, parts, differ in self.splits(len(grams)):
            part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            starts = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1])
            base = np.uint64(low) << np.uint64(32)
            own = mix(np.add.reduceat(mixed, starts) + mix(base + part[starts]))
            need, sparse = len(starts) - differ, self._sparse(low, parts, differ)
            if need < 1 or sparse:
                empty = mix(base + np.setdiff1d(np.arange(parts, dtype=np.uint64), part[starts]))
                out.append(empty)
                needs.append(np.full(len(empty), parts - differ, np.int32))
            out.append(own)
            needs.append(np.full(len(own), parts - differ if sparse else max(need, 1), np.int32))
        return np.concatenate(out), np.concatenate(needs)


def gram_sets(chunk: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Each text's distinct word n-grams as ascending hashes."""
    words = split_words(chunk.column("text"), NOT_SPACE)
    grams = shingles(words.hashes, width)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            own = np.sort(grams[a : b - width + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(shingles(words.hashes[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return sets


def set_id(grams: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(grams), keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _keyed_by() -> Column:
    """A key that rows with equal doc_id and text share, and no others."""
    return F.xxhash64("doc_id", F.col("doc_id").isNull(), "text")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _keyed_by().alias("key"), "text")


def _set_ids(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, key, n_shingles and set_id (null if empty)."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "text"):
                sets = gram_sets(chunk, width)
                sizes = pa.array([len(s) for s in sets], pa.int64())
                ids = pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())
                columns = [chunk.column("doc_id"), chunk.column("key"), sizes, ids]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n_shingles", "set_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _keyed(docs).mapInArrow(read, f"doc_id {kind}, key long, n_shingles long, set_id long")


def _parts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """signature, set_id and need for each part of each set. A task gives equal
    sets once, so that thousands of copies bring no more rows than tasks."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, met = Parts(percent), set()
        for batch in batches:
            for chunk in chunks(batch, "text"):
                new = {set_id(s): s for s in gram_sets(chunk, width) if len(s)}
                new = {key: parts.signatures(s) for key, s in new.items() if key not in met}
                met.update(new)
                if new:
                    keys = np.repeat(np.array([*new], np.int64), [len(own) for own, _ in new.values()])
                    own, needs = (np.concatenate(x) for x in zip(*new.values()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own.view(np.int64)), pa.array(keys), pa.array(needs)], ["signature", "set_id", "need"]
                    )

    return docs.select("text").mapInArrow(read, "signature long, set_id long, need int")


def _candidates(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which group each set with a possible partner is in (set_id, group), and
    which groups it must be compared with (set_id, group), its own included
    and of any two groups one way only."""
    same = Window.partitionBy("signature")
    shared = parts.withColumn("first", F.min("set_id").over(same)).withColumn("last", F.max("set_id").over(same))
    shared = stored(shared.where("first <> last").select("signature", "set_id", "need").distinct(), "shared-parts")
    able = shared.groupBy("set_id", "need").agg(F.count("*").alias("n")).where("n >= need").select("set_id", "need")
    shared = stored(shared.join(able, ["set_id", "need"], "left_semi"), "shared-parts")

    sizes = shared.groupBy("signature").agg(F.count("*").alias("n"))
    weights = shared.join(sizes, "signature").groupBy("set_id").agg(F.sum("n").alias("weight"))
    centres = shared.join(weights, "set_id").groupBy("signature").agg(F.max(F.struct("weight", "set_id")).alias("centre"))
    groups = shared.join(centres, "signature").groupBy("set_id").agg(F.max("centre")["set_id"].alias("group"))
    groups = stored(groups, "groups")

    grouped = shared.join(groups, "set_id")
    there = grouped.groupBy("signature", F.col("group").alias("other")).agg(F.count("*").alias("n"))
    # In its own group, a set's part counts if another member has it too.
    found = grouped.join(there, "signature").where("other < group or other = group and n > 1")
    found = found.groupBy("set_id", "need", "other").agg(F.count("*").alias("n")).where("n >= need")
    return groups, stored(found.select("set_id", F.col("other").alias("group")).distinct(), "queries")


def _grams_of(docs: DataFrame, sets: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """set_id, n and grams (hashes as bytes) of the wanted sets, from the text
    of one document each."""
    chosen = sets.join(wanted.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("key").alias("key"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "text"):
                own = gram_sets(chunk, width)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([set_id(s) if len(s) else None for s in own], pa.int64()),
                        pa.array([len(s) for s in own], pa.int64()),
                        pa.array([s.tobytes() for s in own], pa.binary()),
                    ],
                    ["set_id", "n", "grams"],
                )

    texts = _keyed(docs).join(chosen.select("key"), "key", "left_semi").select("text")
    # Equal rows bring one set several times.
    return texts.mapInArrow(read, "set_id long, n long, grams binary").dropDuplicates(["set_id"])


def _links(groups: DataFrame, queries: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets among queries and groups."""
    members, asked = groups.join(grams, "set_id"), queries.join(grams, "set_id")
    sizes = (
        members.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
        .join(asked.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK).alias("slices"), F.sum("n").alias("total")), "group")
    )
    sizes = stored(sizes, "group-sizes")
    total = sizes.agg(F.sum(F.col("total") * F.col("blocks"))).first()[0] or 0
    bins = F.lit(int(total // BIN) + 1)

    def spread(df: DataFrame, own: str, other: str) -> DataFrame:
        """Deals a group's sets into parts, each sent to all parts of the other side."""
        df = df.join(sizes, "group").withColumn(own[:-1], F.pmod(F.xxhash64("set_id"), F.col(own)))
        df = df.withColumn(other[:-1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        place = F.xxhash64("group", "block", "slice")
        # New names for both columns, since both sides come from the same tables.
        kept = (F.col(c).alias(c) for c in ("set_id", "grams"))
        return df.select(F.pmod(place, bins).alias("bin"), place.alias("place"), *kept)

    def open_groups(left: pa.Table, right: pa.Table) -> pa.Table:
        links = _open(left, right, percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return (
        spread(asked, "slices", "blocks").groupBy("bin")
        .cogroup(spread(members, "blocks", "slices").groupBy("bin"))
        .applyInArrow(open_groups, "a long, b long")
    )


def _by_place(table: pa.Table) -> dict[int, list[tuple[int, np.ndarray]]]:
    out: dict[int, list[tuple[int, np.ndarray]]] = {}
    columns = (table.column(c).to_pylist() for c in ("place", "set_id", "grams"))
    for place, key, grams in zip(*columns):
        out.setdefault(place, []).append((key, np.frombuffer(grams, np.uint64)))
    return out


def _open(queries: pa.Table, members: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Compares queries with the members of the blocks they are to open."""
    links, blocks = [], _by_place(members)
    for place, asked in _by_place(queries).items():
        if place not in blocks:
            continue
        ids = [key for key, _ in blocks[place]]
        sizes = np.array([len(g) for _, g in blocks[place]])
        grams = np.concatenate([g for _, g in blocks[place]])
        order = np.argsort(grams, kind="stable")
        owners = np.repeat(np.arange(len(ids)), sizes)[order]
        union, first = np.unique(grams[order], return_index=True)
        first = np.append(first, len(grams))
        part = np.arange(len(ids))
        for key, own in asked:
            at = np.minimum(np.searchsorted(union, own), len(union) - 1)
            at = at[union[at] == own]
            if 100 * len(at) < percent * len(own):
                continue
            shared = np.bincount(owners[expand(first[at], first[at + 1] - first[at])], minlength=len(ids))
            near = np.flatnonzero(100 * shared >= percent * (len(own) + sizes - shared))
            # One link to each part of the block that isn't connected yet.
            parts, some = np.unique(part[near], return_index=True)
            links += [(key, ids[k]) for k in near[some].tolist() if ids[k] != key]
            if len(parts) > 1:
                part[np.isin(part, parts)] = parts[0]
    return links


def _components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, key, n_shingles and component (null for documents without words) of every row."""
    sets = stored(_set_ids(docs, width), "sets")
    groups, queries = _candidates(_parts(docs, width, percent))
    # Groups that no set looks into are done with.
    groups = groups.join(queries.select("group").distinct(), "group", "left_semi")
    wanted = groups.select("set_id").union(queries.select("set_id"))
    grams = stored(_grams_of(docs, sets, wanted, width), "grams")
    roots = connected_components(_links(groups, queries, grams, percent))
    known = sets.join(roots, F.col("set_id") == F.col("node"), "left")
    return known.select("doc_id", "key", "n_shingles", F.coalesce("root", "set_id").alias("component"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by similar sets of word n-grams.

    Words are what white space separates, with A-Z as a-z. A text's set holds
    its distinct runs of `width` words, or all its words as one if it has
    fewer. Two documents are linked when their intersection has at least
    `percent` % as many n-grams as their union.

    Returns doc_id, n_shingles and component_id (the smallest doc_id reachable
    by links, itself included) for every row. Null and empty texts have no
    n-grams and no links; rows that repeat a doc_id each keep their own text's
    set; a null doc_id takes part but names no component unless all its
    members are null. Other columns of docs are left out.
    """
    known = _components(docs, width, percent)
    smallest = known.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return known.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def without_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """docs with one row of each component that `similar_documents` finds, and
    the same columns.

    The row with the smallest doc_id stays; rows without one come last, and
    rows that repeat a doc_id are told apart by their texts. Of rows with equal
    doc_id and text, any one stays. All null and empty texts stay.
    """
    known = stored(_components(docs, width, percent).where("component is not null").drop("n_shingles"), "components")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    kept = known.groupBy("component").agg(first.alias("key"))
    gone = known.select("key").distinct().join(kept, "key", "left_anti")
    again = known.join(kept, ["component", "key"], "left_semi").groupBy("key").count().where("count > 1").select("key")
    # The row as a whole, so that no column of docs can clash with the key.
    rows = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in docs.columns)).alias("row"), _keyed_by().alias("key"))
    rows = rows.join(gone.union(again), "key", "left_anti").union(rows.join(again, "key", "left_semi").dropDuplicates(["key"]))
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns])
