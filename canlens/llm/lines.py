"""Removes lines that many documents repeat.

Lines are told apart by hashes; those in few documents are set aside first.
Documents then come in batches, the largest doc_ids first. An index holds the
lines that earlier batches kept, in levels of sorted runs: a batch's lines are
anti-joined with the runs, and what is left is new. The last document with a new
line keeps it, and the batch adds these lines as a run of level 0. As soon as a
level has FANOUT runs, they are compacted into one of the next level.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canlens.llm.scratch import new_folder, stored

FANOUT = 2
SPACE = " \t\n\x0b\x0c\r"


def fold_case(text: Column) -> Column:
    """A-Z as a-z, all else as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def line_key(line: Column, min_chars: int) -> Column:
    """A 64-bit hash of the line without outer white space and case; null if
    that leaves fewer than min_chars characters."""
    bare = F.btrim(line, F.lit(SPACE))
    return F.when(F.length(bare) >= min_chars, F.xxhash64(fold_case(bare)))


class LineRuns:
    """Levelled runs of (key, last_doc), each sorted by key, in tables below one
    shared folder. No key is in two runs."""

    SCHEMA = "key long, last_doc long"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.levels: list[list[str]] = []
        self.written = 0

    def new_lines(self, lines: DataFrame) -> DataFrame:
        """The lines whose key no run has."""
        paths = [path for level in self.levels for path in level]
        return lines.join(self._read(paths), "key", "left_anti") if paths else lines

    def add(self, new: DataFrame) -> DataFrame:
        """Adds new lines (key, doc_id), each with the last document that holds it,
        and returns the run as written."""
        run = self._read([self._write(new.groupBy("key").agg(F.max("doc_id").alias("last_doc")), 0)])
        self._compact(0)
        return run

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(*paths)

    def _write(self, run: DataFrame, level: int) -> str:
        path = f"{self.folder}/level-{level}-run-{self.written}"
        self.written += 1
        run.sortWithinPartitions("key").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        return path

    def _compact(self, level: int) -> None:
        if len(self.levels[level]) == FANOUT:
            self._write(self._read(self.levels[level]).repartition("key"), level + 1)
            self.levels[level] = []
            self._compact(level + 1)


def _repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """doc_id, text_hash, place and key of each line that min_docs documents have."""
    lines = F.split("text", "\n", -1)
    keys = F.transform(lines, lambda line: line_key(line, min_chars))
    keyed = stored(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), keys.alias("keys")), "line-keys")
    counts = keyed.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null").groupBy("key").count()
    # Stored, so that the join below has plain shuffles on both sides and can split very common lines.
    repeated = stored(counts.where(F.col("count") >= min_docs).select("key"), "repeated-keys")
    placed = keyed.select("doc_id", "text_hash", F.posexplode("keys").alias("place", "key")).where("key is not null")
    return stored(placed.join(repeated, "key"), "repeated-lines")


def _batches(lines: DataFrame, batches: int) -> list[DataFrame]:
    """The lines by descending doc_id, in parts of about the same size. A document
    is in one part; those without doc_id come last, on their own."""
    shares = [k / batches for k in range(1, batches)]
    found = lines.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] if shares else None
    edges = [None, *sorted(set(found or ()), reverse=True), None]
    parts = []
    for above, below in zip(edges, edges[1:]):
        part = lines.where("doc_id is not null")
        part = part if above is None else part.where(F.col("doc_id") <= above)
        parts.append(part if below is None else part.where(F.col("doc_id") > below))
    return [*parts, lines.where("doc_id is null")]


def _dropped_places(docs: DataFrame, min_chars: int, min_docs: int, batches: int) -> DataFrame:
    """of, of_text (a document's doc_id and hash) and dropped: a byte for each of
    its lines up to the last dropped one, "1" for those that go."""
    lines = _repeated_lines(docs, min_chars, min_docs)
    runs = LineRuns(docs.sparkSession, new_folder(docs.sparkSession, "line-runs"))
    found = lines.select("doc_id", "text_hash", "place", F.lit(False).alias("kept"))
    for batch in _batches(lines, batches):
        new = stored(runs.new_lines(batch), "new-lines")
        run = runs.add(new).withColumnRenamed("key", "run_key")
        holds = (F.col("key") == F.col("run_key")) & F.col("doc_id").eqNullSafe(F.col("last_doc"))
        found = found.union(new.join(run, holds).select("doc_id", "text_hash", "place", F.lit(True)))
    places = F.array_sort(F.array_except(F.collect_set("place"), F.collect_set(F.when(F.col("kept"), F.col("place")))))
    gone = found.groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text")).agg(places.alias("places"))
    marks = F.transform("places", lambda p, k: F.lpad(F.lit("1"), p - F.coalesce(F.get("places", k - 1), F.lit(-1)), F.lit("0")))
    return gone.where(F.size("places") > 0).select("of", "of_text", F.array_join(marks, "").cast("binary").alias("dropped"))


def _with_kept_lines(docs: DataFrame, min_chars: int, min_docs: int, batches: int) -> DataFrame:
    """row (a struct of the columns of docs), lines and kept (arrays of lines)."""
    dropped = _dropped_places(docs, min_chars, min_docs, batches)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    same = F.col("row.doc_id").cast("long").eqNullSafe(F.col("of")) & (F.xxhash64("row.text") == F.col("of_text"))
    joined = rows.join(dropped, same, "left")
    lines = F.split(F.coalesce("row.text", F.lit("")), "\n", -1)
    left = F.filter(lines, lambda line, place: F.substring("dropped", place + 1, F.lit(1)) != F.lit(b"1"))
    return joined.select("row", lines.alias("lines"), F.when(F.col("dropped").isNull(), lines).otherwise(left).alias("kept"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """docs without the lines that at least min_docs documents share.

    Lines are compared without outer white space and A-Z as a-z, if that
    leaves min_chars characters. The document with the largest doc_id keeps
    them. doc_id must be a whole number. A changed text gets a new n_chars if
    docs has that column; nothing else changes. Null texts stay null. Rows that repeat a doc_id count as
    documents of their own and lose the same lines; rows without a doc_id count
    too and lose every repeated line that a row with one holds.
    """
    found = _with_kept_lines(docs, min_chars, min_docs, batches)
    changed = F.size("kept") < F.size("lines")
    text = F.array_join("kept", "\n")
    new = {"text": text, "n_chars": F.length(text)}
    return found.select(
        *(
            F.when(changed, new[c].cast(docs.schema[c].dataType)).otherwise(F.col("row")[c]).alias(c)
            if c in new else F.col("row")[c].alias(c)
            for c in docs.columns
        )
    )


def line_report(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """What drop_repeated_lines does to each row: doc_id, n_lines, n_dropped and
    kept_sha256 (of the lines left, joined again). A null text is one empty line."""
    found = _with_kept_lines(docs.select("doc_id", "text"), min_chars, min_docs, batches)
    return found.select(
        "row.doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"),
    )
