"""Splitting batches of text into pieces and hashing them with numpy.

A batch's texts lie in one buffer, so words are found and hashed for many
documents at once: a piece's hash is a difference of prefix sums over the
buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text bytes handled at once; a longer document is handled alone.
CHUNK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Pieces of a chunk's texts, in order. Document d has pieces
    first[d] to first[d + 1]; starts and ends are byte positions in data."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most `limit` text bytes or one row."""
    _, offsets = buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offset; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value's information over all its bits (splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def byte_codes(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit code for each byte; A-Z share those of a-z if asked."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of an odd number and of its inverse, modulo 2**64."""
    if n <= CHUNK_BYTES + 1:
        if not _powers:
            _powers[0] = _power_table(CHUNK_BYTES + 1)
        return _powers[0]
    return _power_table(n)


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (int(_ODD), pow(int(_ODD), -1, 2**64)):
        row = np.full(n, base, np.uint64)
        row[0] = 1
        tables.append(np.cumprod(row, dtype=np.uint64))
    return tables[0], tables[1]


def hash_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """A 64-bit hash of the bytes of each piece, wherever it stands."""
    power, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes(fold_case)[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def split_words(texts: pa.Array, is_word: np.ndarray, fold_case: bool = True) -> Pieces:
    """The maximal runs of bytes for which is_word (256 entries) holds, by
    default hashed with A-Z as a-z. No word spans two documents."""
    data, offsets = buffer(texts)
    inside = is_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Pieces(data, offsets, np.searchsorted(starts, offsets), starts, ends, hash_pieces(data, starts, ends, fold_case))


def byte_class(excluded: str) -> np.ndarray:
    """The 256 truth values of a word class, given the ASCII it excludes."""
    inside = np.ones(256, bool)
    inside[[ord(c) for c in excluded]] = False
    return inside


# White space is space, tab, line feed, vertical tab, form feed and return.
NOT_SPACE = byte_class(" \t\n\x0b\x0c\r")
# ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` consecutive entries (none if fewer)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n]
    for k in range(1, width):
        out = mix(out) * _ODD + hashes[k : k + n]
    return mix(out)


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)
