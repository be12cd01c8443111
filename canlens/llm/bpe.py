"""Byte-pair encoding and decoding by forced boundaries.

A pair of bytes that stands inside no token of the vocabulary is a certain
cut: no merge can reach across it. Texts are cut there, each distinct
fragment is encoded once, and the fragments' ids are joined again.

The vocabulary's pre-tokenizer also looks at what surrounds a character, so
only those forced pairs cut a text at which it always ends a piece or cannot
tell the difference: white space after any other character, and two ASCII
letters.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from canlens.llm.words import buffer, chunks, expand, hash_pieces

# Fragments whose ids a task remembers, about 30 bytes each.
CACHE_FRAGMENTS = 1_500_000


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class FragmentEncoder:
    """Encodes and decodes with one byte-level vocabulary (its JSON text)."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        as_byte = byte_characters()
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        tokens = [b""] * (1 + max(self.tokenizer.get_vocab(with_added_tokens=True).values()))
        for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items():
            tokens[i] = special[i].encode() if i in special else bytes(as_byte[c] for c in token)
        self.vocabulary_size = len(tokens)
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.cuts = self._cuts()
        self._forget()

    def _cuts(self) -> np.ndarray:
        """For each byte pair (first * 256 + second), whether it cuts a text."""
        pairs = self.token_bytes[:-1].astype(np.int64) * 256 + self.token_bytes[1:]
        inside = np.ones(len(pairs), bool)
        ends = self.token_starts[1:][self.token_starts[1:] > 0] - 1
        inside[ends[ends < len(pairs)]] = False
        forced = np.ones(1 << 16, bool)
        forced[pairs[inside]] = False
        first, second = np.divmod(np.arange(1 << 16), 256)
        space = np.isin(second, [9, 10, 13, 32]) & (((first > 32) & (first < 127)) | (first > 127))
        letter = [np.isin(x | 32, np.arange(97, 123)) & (x < 128) for x in (first, second)]
        return forced & (space | letter[0] & letter[1])

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.known_starts = np.empty(0, np.int64)
        self.known_counts = np.empty(0, np.int64)
        self.stored, self.n_stored = np.empty(1 << 16, np.uint32), 0

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encodes new fragments of data (hashes ascending) and keeps their ids.

        Fragments of the common form, a blank and a word, also cut each other
        when they stand side by side, so they are encoded as one text; where
        each ends shows from the tokens' lengths.
        """
        last = data[ends - 1]
        wide = (last > 127) & (data[np.maximum(ends - 2, 0)] >= 0xC3) & (data[np.maximum(ends - 2, 0)] <= 0xDF)
        plain = (data[starts] == 32) & (ends - starts > 2) & ((last > 32) & (last < 127) | wide)
        counts = np.empty(len(hashes), np.int64)
        text = data[expand(starts[plain], (ends - starts)[plain])].tobytes().decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        stops = np.searchsorted(np.cumsum(self.token_lengths[ids]), np.cumsum((ends - starts)[plain]))
        counts[plain] = np.diff(stops + 1, prepend=0)
        odd = [data[a:b].tobytes().decode() for a, b in zip(starts[~plain], ends[~plain])]
        alone = [e.ids for e in self.tokenizer.encode_batch_fast(odd, add_special_tokens=False)]
        counts[~plain] = [len(x) for x in alone]
        ids = np.concatenate([ids, np.array([*chain.from_iterable(alone)], np.uint32)])
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        positions = np.empty(len(hashes), np.int64)
        positions[order] = self.n_stored + np.cumsum(counts[order]) - counts[order]
        while self.n_stored + len(ids) > len(self.stored):
            self.stored = np.concatenate([self.stored, np.empty_like(self.stored)])
        self.stored[self.n_stored : self.n_stored + len(ids)] = ids
        self.n_stored += len(ids)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.known_starts = np.insert(self.known_starts, at, positions)
        self.known_counts = np.insert(self.known_counts, at, counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and each text's first position in them.

        Fragments are told apart by 64-bit hashes. Texts that don't decode to
        themselves (two fragments with one hash) are encoded whole instead.
        """
        data, offsets = buffer(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cut = np.ones(len(data), bool)
        cut[1:] = self.cuts[data[:-1].astype(np.int32) * 256 + data[1:]]
        # White space beyond ASCII ends in bytes that letters end in too. Two-byte
        # characters from U+00C0 on are never white space; after others don't cut.
        wide = np.flatnonzero(cut[1:] & (data[:-1] > 127)) + 1
        lead = data[np.maximum(wide - 2, 0)]
        cut[wide[(lead < 0xC3) | (lead > 0xDF)]] = False
        edges = offsets[offsets < len(data)]
        cut[edges] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = hash_pieces(data, starts, ends, False)
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > CACHE_FRAGMENTS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        there = at < len(self.known)
        new[there] = self.known[at[there]] != distinct[there]
        if new.any():
            self._learn(distinct[new], data, starts[sample[new]], ends[sample[new]])
            at = np.searchsorted(self.known, distinct)
        counts = self.known_counts[at][which]
        ids = self.stored[expand(self.known_starts[at][which], counts)]
        first = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        if np.array_equal(self.decode(ids), data):
            return ids, first
        whole = [e.ids for e in self.tokenizer.encode_batch_fast(texts.fill_null("").to_pylist(), add_special_tokens=False)]
        return (
            np.fromiter((i for e in whole for i in e), np.uint32),
            np.cumsum([0, *map(len, whole)]),
        )

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return self.token_bytes[expand(self.token_starts[ids], self.token_lengths[ids])]


@lru_cache(maxsize=1)
def encoder(definition: str) -> FragmentEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return FragmentEncoder(definition)


def read_definition(path: str | None = None) -> str:
    """The JSON text of a vocabulary file, by default byte_bpe_50k.json in the
    folder that the environment variable TOKENIZER_DIR names. It is read once
    and sent to the tasks, so executors need no such file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encodes and decodes each row's whole text.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded text) for every row,
    repeated rows included; a null text counts as empty, doc_id may be null,
    and other columns of docs are left out.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(vocabulary))

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(definition.value)
        for batch in batches:
            for chunk in chunks(batch, "text", 4 << 20):
                ids, first = bpe.encode(chunk.column("text"))
                rows = [ids[a:b] for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        chunk.column("doc_id"),
                        pa.array(np.diff(first), pa.int64()),
                        pa.array([hashlib.sha256(r.astype("<u4")).hexdigest() for r in rows], pa.string()),
                        pa.array([hashlib.sha256(_text(bpe.decode(r))).hexdigest() for r in rows], pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def _text(raw: np.ndarray) -> bytes:
    """Decoded bytes as UTF-8 text, with U+FFFD for what is no valid text."""
    return raw.tobytes().decode("utf-8", "replace").encode()
