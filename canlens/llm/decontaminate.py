"""Finds passages of benchmark items inside documents, and cuts them out.

Each shard of documents gets an FM-index over its words: a suffix array's
Burrows-Wheeler transform in a wavelet matrix, with every SAMPLE-th suffix
position kept. Backward search narrows all test phrases down to their suffix
ranges at once, the sampled positions locate the occurrences, and overlapping
occurrences merge into one span.

Words are runs of letters, digits and characters beyond ASCII, with A-Z as
a-z. A phrase is PHRASE consecutive words of an item, or all words of a
shorter item. Stretches of a document with no word of any phrase, or too short
for the shortest phrase, cannot hold one and stay out of the index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canlens.llm.words import ALPHANUMERIC, Pieces, buffer, chunks, expand, split_words

PHRASE = 10
# What `split_words` takes for a word here: letters, digits and all beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Text bytes of the documents that share one index.
SHARD_BYTES = 24 << 20
# Text bytes of the benchmark items that are sent to the tasks at once. A
# larger benchmark is searched for in several blocks, one after another.
BLOCK_BYTES = 16 << 20
SAMPLE = 16
END, GAP, FIRST_WORD = 0, 1, 2

SPANS = T.ArrayType(
    T.StructType([T.StructField(n, T.LongType()) for n in ("first_word", "end_word", "start", "end")])
)


class Phrases:
    """The distinct phrases of a block of items, as rows of word numbers."""

    def __init__(self, item_ids: list[str], texts: list[str | None]):
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        numbers = numbers + FIRST_WORD
        n_words = np.diff(words.first)
        n_phrases = np.where(n_words > 0, np.maximum(n_words - PHRASE + 1, 1), 0)
        starts = expand(words.first[:-1], n_phrases)
        lengths = np.repeat(np.minimum(n_words, PHRASE), n_phrases)
        rows = np.full((len(starts), PHRASE + 1), GAP, np.int64)
        rows[:, PHRASE] = lengths
        for k in range(PHRASE):
            there = lengths > k
            rows[there, k] = numbers[starts[there] + k]
        distinct, which = np.unique(rows, axis=0, return_inverse=True)
        self.words, self.lengths = distinct[:, :PHRASE], distinct[:, PHRASE]
        order = np.argsort(which.reshape(-1), kind="stable")
        self.items = np.repeat(np.arange(len(texts)), n_phrases)[order]
        self.first_item = np.searchsorted(which.reshape(-1)[order], np.arange(len(distinct) + 1))
        self.item_ids = np.array(item_ids, object)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array, by doubling the length that is sorted by."""
    _, rank = np.unique(text, return_inverse=True)
    n, width = len(text), 1
    while True:
        later = np.zeros(n, np.int64)
        later[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        width *= 2
        if rank[order[-1]] == n - 1 or width >= n:
            return order


class FMIndex:
    """Occurrences of word sequences in a text whose last entry alone is END."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        sampled = order % SAMPLE == 0
        self.positions = order[sampled]
        self.sampled_before = np.concatenate([[0], np.cumsum(sampled)])
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        column = text[order - 1]
        self.levels = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (column >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            column = np.concatenate([column[ones == 0], column[ones == 1]])

    def rank(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each word stands in the transform before each row."""
        start = np.zeros_like(rows)
        for bit, ones, zeros in self.levels:
            up = (words >> bit) & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            rows = np.where(up, zeros + ones[rows], rows - ones[rows])
        return rows - start

    def step_back(self, rows: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that start one word earlier."""
        words, start, at = np.zeros_like(rows), np.zeros_like(rows), rows
        for bit, ones, zeros in self.levels:
            up = ones[at + 1] > ones[at]
            words = words | (up.astype(np.int64) << bit)
            start = np.where(up, zeros + ones[start], start - ones[start])
            at = np.where(up, zeros + ones[at], at - ones[at])
        return self.before[words] + at - start

    def search(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each row's first words."""
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.before[-1])
        for k in range(words.shape[1]):
            on = np.flatnonzero((lengths > k) & (low < high))
            word = words[on, lengths[on] - 1 - k]
            there = word < len(self.before) - 1
            high[on[~there]] = low[on[~there]]
            on, word = on[there], word[there]
            low[on] = self.before[word] + self.rank(word, low[on])
            high[on] = self.before[word] + self.rank(word, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of these rows start."""
        rows, steps = rows.copy(), np.zeros_like(rows)
        while True:
            on = np.flatnonzero(self.sampled_before[rows + 1] == self.sampled_before[rows])
            if not len(on):
                return self.positions[self.sampled_before[rows]] + steps
            rows[on] = self.step_back(rows[on])
            steps[on] += 1


def _stretches(words: Pieces, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """The chunk's words that an index needs, with a GAP after each stretch,
    and each entry's word (for a GAP, the word before it)."""
    at = np.searchsorted(phrases.vocabulary, words.hashes)
    at[at == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[at] == words.hashes
    begins, ends = known.copy(), known.copy()
    begins[1:] &= ~known[:-1]
    ends[:-1] &= ~known[1:]
    edges = words.first[(words.first > 0) & (words.first < len(known))]
    begins[edges], ends[edges - 1] = known[edges], known[edges - 1]
    starts, lengths = np.flatnonzero(begins), np.flatnonzero(ends) + 1 - np.flatnonzero(begins)
    long = lengths >= phrases.lengths.min()
    starts, lengths = starts[long], lengths[long]
    index = expand(starts, lengths + 1)
    gaps = np.cumsum(lengths + 1) - 1
    index[gaps] -= 1
    text = at[index] + FIRST_WORD
    text[gaps] = GAP
    return text, index


def _search_shard(shard: list[pa.RecordBatch], phrases: Phrases) -> Iterator[pa.RecordBatch]:
    """The shard's chunks with what was found added to n_words, spans, items."""
    split = [split_words(c.column("text"), ALPHANUMERIC) for c in shard]
    parts = [_stretches(w, phrases) for w in split]
    text = np.concatenate([*(t for t, _ in parts), [END]])
    bounds = np.cumsum([0, *(len(t) for t, _ in parts)])
    which, places = np.empty(0, np.int64), np.empty(0, np.int64)
    if len(text) > 1:
        index = FMIndex(text)
        low, high = index.search(phrases.words, phrases.lengths)
        which = np.repeat(np.arange(len(low)), high - low)
        places = index.locate(expand(low, high - low))
    for k, (chunk, words) in enumerate(zip(shard, split)):
        own = (places >= bounds[k]) & (places < bounds[k + 1])
        yield _with_found(chunk, words, parts[k][1][places[own] - bounds[k]], which[own], phrases)


def _with_found(
    chunk: pa.RecordBatch, words: Pieces, first: np.ndarray, which: np.ndarray, phrases: Phrases
) -> pa.RecordBatch:
    """Adds occurrences (first word in the chunk, phrase) to a chunk's columns."""
    spans, items = chunk.column("spans").to_pylist(), chunk.column("items").to_pylist()
    order = np.argsort(first, kind="stable")
    first, which = first[order], which[order]
    docs = np.searchsorted(words.first, first, side="right") - 1
    for doc in np.unique(docs):
        own = slice(*np.searchsorted(docs, [doc, doc + 1]))
        base, letters = words.first[doc], words.data[words.offsets[doc] : words.offsets[doc + 1]]
        points = np.concatenate([[0], np.cumsum((letters & 0xC0) != 0x80)])
        found = [(s["first_word"], s["end_word"]) for s in spans[doc]]
        found += zip((first[own] - base).tolist(), (first[own] - base + phrases.lengths[which[own]]).tolist())
        merged: list[list[int]] = []
        for a, b in sorted(found):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], b)
            else:
                merged.append([a, b])
        spans[doc] = [
            {
                "first_word": a,
                "end_word": b,
                "start": int(points[words.starts[base + a] - words.offsets[doc]]),
                "end": int(points[words.ends[base + b - 1] - words.offsets[doc]]),
            }
            for a, b in merged
        ]
        hit = np.unique(which[own])
        new = phrases.items[expand(phrases.first_item[hit], phrases.first_item[hit + 1] - phrases.first_item[hit])]
        items[doc] = sorted({*items[doc], *phrases.item_ids[new]})
    found = {
        "n_words": pa.array(np.diff(words.first), pa.int64()),
        "spans": pa.array(spans, chunk.schema.field("spans").type),
        "items": pa.array(items, chunk.schema.field("items").type),
    }
    return pa.RecordBatch.from_arrays([found.get(n, chunk.column(n)) for n in chunk.schema.names], chunk.schema.names)


def _blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(item or "")
        texts.append(text)
        size += 4 * len(text or "")
        if size > BLOCK_BYTES:
            yield Phrases(ids, texts)
            ids, texts, size = [], [], 0
    yield Phrases(ids, texts)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each row of docs (doc_id, text and any more columns) with the benchmark
    text in it.

    Returns row (a struct of the columns of docs but text), text, n_words,
    spans (merged, by first word; ends are exclusive and start and end count
    characters) and items (item_ids as sorted strings). A null text has no
    words, a null item_id counts as an empty one, and items without words
    match nothing. Repeated rows each give a row.
    """
    found = docs.select(
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"),
        "text",
        F.lit(None).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in _blocks(benchmark):
        found = _search_block(found, block)
    return found


def _search_block(found: DataFrame, block: Phrases) -> DataFrame:
    sent = found.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = sent.value
        shard, size = [], 0
        for batch in batches:
            for chunk in chunks(batch, "text"):
                if not len(phrases.lengths):
                    words = split_words(chunk.column("text"), ALPHANUMERIC)
                    yield _with_found(chunk, words, np.empty(0, np.int64), np.empty(0, np.int64), phrases)
                    continue
                shard.append(chunk)
                size += len(buffer(chunk.column("text"))[0])
                if size > SHARD_BYTES:
                    yield from _search_shard(shard, phrases)
                    shard, size = [], 0
        if shard:
            yield from _search_shard(shard, phrases)

    return found.mapInArrow(search, found.schema)


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, shortest: int = 1) -> DataFrame:
    """docs with every span of benchmark text cut out of its text, and the same
    columns. n_chars, if docs has it, is set anew where the text changed.

    Items of fewer than `shortest` words stay in the texts: a benchmark's
    one-word answers say nothing about where a text comes from."""
    long_enough = benchmark.where(F.regexp_count("text", F.lit(WORD)) >= shortest)
    found = find_benchmark_text(docs, long_enough)
    # The text between the spans: before the first, between two, after the last.
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.length("text").cast("long")))
    rest = F.transform(
        F.arrays_zip(starts.alias("a"), ends.alias("b")),
        lambda x: F.substring(F.col("text"), (x["a"] + 1).cast("int"), (x["b"] - x["a"]).cast("int")),
    )
    changed = F.size("spans") > 0
    text = F.when(changed, F.concat_ws("", rest)).otherwise(F.col("text"))
    out = {c: F.col("row")[c] for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in out:
        kind = docs.schema["n_chars"].dataType
        cut = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
        out["n_chars"] = F.when(changed, (F.length("text") - cut).cast(kind)).otherwise(out["n_chars"])
    return found.select(*(out[c].alias(c) for c in docs.columns))
