"""Rejects low-quality documents by rules that run as a short-circuit cascade.

A document has to pass every rule, so each rule looks only at what the earlier
ones left. A sample shows what each rule costs and how much it rejects; those
that reject most for their cost run first. The order changes the time taken,
never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlens.llm.words import NOT_SPACE, Pieces, chunks, hash_pieces, mix, shingles, split_words

# Documents that the rules' costs are estimated on.
SAMPLE_DOCUMENTS = 2000


class Texts:
    """Measures of a chunk's texts, each worked out when first asked for."""

    def __init__(self, chunk: pa.RecordBatch):
        self.column = chunk.column("text")

    @cached_property
    def words(self) -> Pieces:
        return split_words(self.column, NOT_SPACE, fold_case=False)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words.first)

    def _count(self, chosen: np.ndarray) -> np.ndarray:
        """How many bytes of each text are chosen."""
        return np.diff(np.concatenate([[0], np.cumsum(chosen)])[self.words.offsets])

    @cached_property
    def word_chars(self) -> np.ndarray:
        starts_character = (np.arange(256) & 0xC0) != 0x80
        return self._count((NOT_SPACE & starts_character)[self.words.data])

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count(np.isin(np.arange(256), list(b"#*$%&|<>"))[self.words.data])

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self._count(np.isin(np.arange(256), np.arange(65, 91))[self.words.data])

    @cached_property
    def n_letters(self) -> np.ndarray:
        return self._count(np.isin(np.arange(256) | 32, np.arange(97, 123))[self.words.data])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """The text and the hash of every line that has a word."""
        data, offsets = self.words.data, self.words.offsets
        breaks = np.flatnonzero(data == 10)
        starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
        starts = starts[starts < len(data)]
        ends = np.append(starts[1:], len(data))[: len(starts)]
        ends = ends - (data[ends - 1] == 10)
        at = np.searchsorted(self.words.starts, [starts, ends])
        starts, ends = starts[at[1] > at[0]], ends[at[1] > at[0]]
        texts = np.searchsorted(offsets, starts, side="right") - 1
        return texts, hash_pieces(data, starts, ends, False)

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.bincount(self.lines[0], minlength=len(self.column))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        texts, hashes = self.lines
        _, first = np.unique(mix(hashes + texts.astype(np.uint64)), return_index=True)
        return self.n_lines - np.bincount(texts[first], minlength=len(self.column))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in three-word windows that the text has more than once."""
        texts = np.repeat(np.arange(len(self.column)), self.n_words)
        covered = np.zeros(len(texts) + 1, np.int64)
        if len(texts) > 2:
            windows = np.flatnonzero(texts[2:] == texts[:-2])
            keys = mix(shingles(self.words.hashes, 3)[windows] + texts[windows].astype(np.uint64))
            _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
            again = windows[counts[which] > 1]
            for k in range(3):
                covered[again + k] = 1
        return np.diff(np.concatenate([[0], np.cumsum(covered)])[self.words.first])


# Each rule tells which texts it rejects.
RULES: dict[str, Callable[[Texts], np.ndarray]] = {
    "few words": lambda t: t.n_words < 50,
    "repeated words": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "repeated lines": lambda t: 2 * t.n_dup_lines > t.n_lines,
    "word length": lambda t: (t.word_chars < 3 * t.n_words) | (t.word_chars > 12 * t.n_words),
    "capitals": lambda t: 2 * t.n_capitals > t.n_letters,
}


def rule_order(docs: DataFrame, rules: dict = RULES, sample: int = SAMPLE_DOCUMENTS) -> list[str]:
    """The rules' names, those that reject most per second on a sample first.

    The sample has about `sample` rows from all over docs. Each task measures its
    own part of it, so no text is moved."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = dict.fromkeys(rules, 1e-9), dict.fromkeys(rules, 0)
        for batch in batches:
            for chunk in chunks(batch, "text"):
                for name, rule in rules.items():
                    start = time.perf_counter()
                    rejected[name] += int(rule(Texts(chunk)).sum())
                    seconds[name] += time.perf_counter() - start
        names = list(rules)
        yield pa.RecordBatch.from_pydict(
            {"name": names, "seconds": [seconds[n] for n in names], "rejected": [rejected[n] for n in names]}
        )

    share = min(1.0, sample / max(docs.count(), 1))
    found = docs.select("text").sample(share, seed=1).mapInArrow(measure, "name string, seconds double, rejected long")
    totals = {r.name: r.gain for r in found.groupBy("name").agg((F.sum("rejected") / F.sum("seconds")).alias("gain")).collect()}
    return sorted(rules, key=lambda name: -totals.get(name, 0))


def passes(chunk: pa.RecordBatch, order: list[str], rules: dict = RULES) -> np.ndarray:
    """Whether each text passes all rules, tried in this order."""
    left = np.arange(chunk.num_rows)
    texts = Texts(chunk)
    for name in order:
        rejected = rules[name](texts)
        if rejected.any():
            left = left[~rejected]
            texts = Texts(chunk.select(["text"]).take(pa.array(left)))
    kept = np.zeros(chunk.num_rows, bool)
    kept[left] = True
    return kept


def keep_good_documents(docs: DataFrame, rules: dict = RULES) -> DataFrame:
    """The rows of docs (text and any more columns) whose text passes all rules.

    A null or empty text has no words and is rejected; repeated rows are judged
    alike.
    """
    order = rule_order(docs, rules)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "text"):
                yield chunk.filter(pa.array(passes(chunk, order, rules)))

    return docs.mapInArrow(keep, docs.schema)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every row's measures and verdict: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (fewer than 50 words, or more than
    half of them in repeated three-word windows) and kept (passes all rules).

    A null text counts as empty; other columns of docs are left out.
    """
    order = rule_order(docs)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "text"):
                texts = Texts(chunk)
                failed = RULES["few words"](texts) | RULES["repeated words"](texts)
                kept = ~failed
                rest = chunk.select(["text"]).take(pa.array(np.flatnonzero(kept)))
                kept[kept] = passes(rest, [n for n in order if n not in ("few words", "repeated words")])
                columns = [pa.array(getattr(texts, m), pa.int64()) for m in measures]
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id"), *columns, pa.array(failed), pa.array(kept)],
                    ["doc_id", *measures, "base_failed", "kept"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {', '.join(f'{m} long' for m in measures)}, base_failed boolean, kept boolean"
    )
