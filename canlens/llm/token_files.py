"""Binary files of token ids, each id in the fewest bits its vocabulary needs.

A file holds, in this order: packed blocks of BLOCK_IDS ids; the documents'
ids (signed 64-bit) and whether each is null (one byte each); the documents'
first positions and the end of the last one; the blocks' byte offsets and
their end; and a footer. All numbers are little-endian and of 64 bits unless
said otherwise. Any range of ids can be read by unpacking only its blocks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canlens.llm.bpe import encoder, read_definition
from canlens.llm.words import chunks

BLOCK_IDS = 1 << 16
MAGIC = 0x3153444954494B50
# Magic number, bits an id, ids, documents, blocks.
FOOTER = 5


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Each id's lowest `bits` bits, one after another."""
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(each.reshape(-1), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, n: int) -> np.ndarray:
    """The n ids that pack() wrote."""
    each = np.unpackbits(np.frombuffer(packed, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    whole = np.zeros((n, 32), np.uint8)
    whole[:, :bits] = each
    return np.packbits(whole.reshape(-1), bitorder="little").view("<u4")


class TokenFileWriter:
    """Writes one file; memory holds one block and 25 bytes a document."""

    def __init__(self, out, bits: int):
        self.out, self.bits = out, bits
        self.doc_ids: list[np.ndarray] = []
        self.nulls: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.offsets = [0]
        self.rest = np.empty(0, np.uint32)

    def add(self, doc_ids: np.ndarray, nulls: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.nulls.append(nulls)
        self.counts.append(counts)
        self.rest = np.concatenate([self.rest, ids])
        while len(self.rest) >= BLOCK_IDS:
            self._write(self.rest[:BLOCK_IDS])
            self.rest = self.rest[BLOCK_IDS:]

    def _write(self, ids: np.ndarray) -> None:
        self.offsets.append(self.offsets[-1] + self.out.write(pack(ids, self.bits)))

    def close(self) -> tuple[int, int]:
        """Ends the file; how many documents and ids it has."""
        if len(self.rest):
            self._write(self.rest)
        starts = np.cumsum(np.concatenate([[0], *self.counts]))
        n_docs = len(starts) - 1
        footer = [MAGIC, self.bits, starts[-1], n_docs, len(self.offsets) - 1]
        for part in (*self.doc_ids, *self.nulls, starts, self.offsets, footer):
            self.out.write(np.asarray(part, "u1" if getattr(part, "dtype", None) == bool else "<i8").tobytes())
        return n_docs, int(starts[-1])


class TokenFile:
    """Random access to one file."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        magic, self.bits, self.n_ids, n_docs, n_blocks = self._numbers(size - 8 * FOOTER, FOOTER)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = size - 8 * (FOOTER + n_blocks + 1)
        self.offsets = self._numbers(at, n_blocks + 1)
        self.starts = self._numbers(at := at - 8 * (n_docs + 1), n_docs + 1)
        self.nulls = np.frombuffer(self.file.read_at(n_docs, at := at - n_docs), bool)
        self.doc_ids = self._numbers(at - 8 * n_docs, n_docs)

    def _numbers(self, at: int, n: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(8 * int(n), int(at)), "<i8")

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from position start to end."""
        if end <= start:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK_IDS, (end - 1) // BLOCK_IDS
        packed = self.file.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        n = min((last + 1) * BLOCK_IDS, int(self.n_ids)) - first * BLOCK_IDS
        return unpack(packed, int(self.bits), n)[start - first * BLOCK_IDS : end - first * BLOCK_IDS]


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = 0, separate: bool = True
) -> DataFrame:
    """Encodes each row's whole text and writes all ids, in ascending doc_id
    order, to files below the new folder (a URI or path all executors share).

    With `separate`, end_id follows each document. A null text is empty, a null
    doc_id comes first, rows that repeat a doc_id stand in the order of their
    texts; other columns are left out. A retried task writes a file of its own
    and then gives it the file's final name, so no reader sees half a file.

    Returns one row for each file: file_no, path, n_docs, n_ids.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(vocabulary))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(definition.value)
        store, root = fs.FileSystem.from_uri(folder)
        number = TaskContext.get().partitionId()
        path = f"{root}/{number:08d}.ids"
        own = f"{path}.{uuid.uuid4().hex}"
        writer, out = None, None
        for batch in batches:
            for chunk in chunks(batch, "text", 4 << 20):
                if writer is None:
                    store.create_dir(root)
                    out = store.open_output_stream(own)
                    writer = TokenFileWriter(out, max(1, (bpe.vocabulary_size - 1).bit_length()))
                ids, first = bpe.encode(chunk.column("text"))
                if separate:
                    ids, first = np.insert(ids, first[1:], end_id), first + np.arange(len(first))
                doc_ids = chunk.column("doc_id")
                nulls = doc_ids.is_null().to_numpy(zero_copy_only=False)
                writer.add(doc_ids.fill_null(0).to_numpy(zero_copy_only=False), nulls, np.diff(first), ids)
        if writer is not None:
            n_docs, n_ids = writer.close()
            out.close()
            store.move(own, path)
            yield pa.RecordBatch.from_pydict(
                {"file_no": [number], "path": [f"{folder}/{number:08d}.ids"], "n_docs": [n_docs], "n_ids": [n_ids]}
            )

    files = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "file_no long, path string, n_docs long, n_ids long")
    )
    files.write.parquet(f"{folder}/files")
    return spark.read.schema(files.schema).parquet(f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """What the listed files hold, one row for each document: doc_id, start
    (ids of all documents before it), n_tokens and ids_crc32 (of its ids as
    little-endian unsigned 32-bit integers). No listed file gives no row."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                store, local = fs.FileSystem.from_uri(path)
                with store.open_input_file(local) as file:
                    yield from _documents(TokenFile(file), before)

    # One row for each file, so that this window is small.
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        files.select("path", before.alias("before"), "file_no")
        .repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "file_no")
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def _documents(tokens: TokenFile, before: int) -> Iterator[pa.RecordBatch]:
    """Reads about 16 blocks at a time; a longer document alone."""
    at, n = 0, len(tokens.doc_ids)
    while at < n:
        end = max(at + 1, int(np.searchsorted(tokens.starts, tokens.starts[at] + 16 * BLOCK_IDS, side="right")) - 1)
        starts = tokens.starts[at : end + 1]
        ids = tokens.read(int(starts[0]), int(starts[-1])).astype("<u4")
        cuts = starts - starts[0]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(tokens.doc_ids[at:end], pa.int64(), mask=tokens.nulls[at:end]),
                pa.array(starts[:-1] + before, pa.int64()),
                pa.array(np.diff(starts), pa.int64()),
                pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.int64()),
            ],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )
        at = end
