"""Benchmark passages inside training documents, found by Wu-Manber search.

The words of the benchmark form the patterns: every run of ``WINDOW``
consecutive words of an item, or the whole item if it is shorter. All patterns
are searched at once over the documents' words. A shift table, indexed by the
hash of a block of words, tells how far the search may jump because no pattern
has that block nearer to its end; where it may not jump, the patterns that end
in the very block are compared word by word.

Words are case-folded over A-Z and hold ASCII letters, digits and any character
beyond ASCII; everything else separates them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.wordhash import BASE, NON_ALPHANUMERIC, mix, portions, word_hashes

WINDOW = 13
#: Words in a block of the shift table.
BLOCK = 2
#: Words that one lane of the search walks over.
LANE = 512
#: Benchmark text held in an executor's memory at once.
BLOCK_BYTES = 16 << 20


class PatternTable:
    """Patterns of one length, with their shift table and suffix buckets."""

    def __init__(self, patterns: np.ndarray, items: list[list[str]]) -> None:
        self.width = patterns.shape[1]
        self.block = min(BLOCK, self.width)
        ends = self._blocks(patterns, self.width)
        order = np.argsort(ends)
        self.patterns, self.ends, self.items = patterns[order], ends[order], [items[i] for i in order]
        size = 1 << max(12, (8 * patterns.size).bit_length())
        self.mask = np.uint64(size - 1)
        self.shifts = np.full(size, self.width - self.block + 1, np.uint8)
        for end in range(self.block, self.width + 1):
            np.minimum.at(self.shifts, (self._blocks(patterns, end) & self.mask).astype(np.int64), self.width - end)

    def _blocks(self, rows: np.ndarray, end: int) -> np.ndarray:
        return self._join([rows[:, i] for i in range(end - self.block, end)])

    @staticmethod
    def _join(words: list[np.ndarray]) -> np.ndarray:
        total = np.zeros(len(words[0]), np.uint64)
        for word in words:
            total = total * np.uint64(BASE) + word
        return mix(total)

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, pattern) of every occurrence. The text is
        cut into lanes, each with a position of its own that jumps ahead."""
        at = np.arange(self.width - 1, len(words), LANE)
        stop = np.minimum(at + LANE, len(words))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while len(at):
            key = self._join([words[at - i] for i in range(self.block - 1, -1, -1)])
            shift = self.shifts[(key & self.mask).astype(np.int64)]
            if len(here := np.flatnonzero(shift == 0)):
                found.append(self._compare(words, at[here], key[here]))
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _compare(self, words: np.ndarray, at: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.searchsorted(self.ends, key, "left"), np.searchsorted(self.ends, key, "right")
        n = high - low
        start = np.repeat(at - self.width + 1, n)
        pattern = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        for i in range(self.width):
            same = words[start + i] == self.patterns[pattern, i]
            start, pattern = start[same], pattern[same]
        return start, pattern


def pattern_tables(items: list[tuple[object, str]]) -> list[PatternTable]:
    """A table for each pattern length that the (item_id, text) rows have."""
    owners: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words, _ = word_hashes(pa.array([text], pa.string()), NON_ALPHANUMERIC)
        width = min(WINDOW, len(words))
        for i in range(len(words) - width + 1 if width else 0):
            owners[width][words[i : i + width].tobytes()].update([] if item is None else [str(item)])
    return [
        PatternTable(np.frombuffer(b"".join(found), np.uint64).reshape(-1, width), [sorted(x) for x in found.values()])
        for width, found in sorted(owners.items())
    ]


def _search(tables) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def lists(rows: np.ndarray, values: pa.Array, n: int) -> pa.Array:
        return pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32), values)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in portions(batch["text"]):
                words, first = word_hashes(batch["text"][low:high], NON_ALPHANUMERIC)
                edges, owned = np.zeros(len(words) + 1, np.int64), set()
                for table in tables.value:
                    start, pattern = table.occurrences(words)
                    doc = np.searchsorted(first, start, "right") - 1
                    whole = start + table.width <= first[doc + 1]  # within one document
                    start, pattern, doc = start[whole], pattern[whole], doc[whole]
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + table.width, -1)
                    pairs = np.unique(np.stack([doc, pattern]), axis=1)
                    owned.update((int(d), item) for d, p in pairs.T for item in table.items[p])
                hit = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
                doc = np.searchsorted(first, hit, "right") - 1
                named = sorted(owned)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][low:high].cast(pa.int64()),
                        batch["row_key"][low:high],
                        pa.array(np.diff(first).astype(np.int64)),
                        lists(doc, pa.array((hit - first[doc]).astype(np.int32)), high - low),
                        lists(np.array([d for d, _ in named], np.int64), pa.array([i for _, i in named], pa.string()), high - low),
                    ],
                    ["doc_id", "row_key", "n_words", "hits", "items"],
                )

    return search


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``hits`` (positions of the
    words inside any occurrence, from 0), ``items`` (item_ids whose patterns
    occur, sorted as strings), ``contaminated``: at least one word in twenty is
    hit, and ``row_key``, the ``xxhash64`` of doc_id and text.

    Reads ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text``
    of the benchmark. Null and blank texts have no words and no patterns; hits
    by an item without id count, but it isn't named. Repeated documents each
    have their row. An empty benchmark hits nothing.

    A benchmark of more than ``block_bytes`` is searched for in blocks of about
    that size, each in a pass of its own, and the hits are put together.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    blocks = math.ceil((benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes)
    passes = []
    for block in range(blocks):
        rows = benchmark.where(F.col("text").isNotNull()).where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        tables = spark.sparkContext.broadcast(pattern_tables([(r[0], r[1]) for r in rows.select("item_id", "text").toLocalIterator()]))
        passes.append(texts.mapInArrow(_search(tables), "doc_id long, row_key long, n_words long, hits array<int>, items array<string>"))
    found = passes[0]
    if blocks > 1:
        for more in passes[1:]:
            found = found.unionByName(more)
        joined = {c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items")}
        found = found.groupBy("doc_id", "row_key", "n_words").agg(*joined.values())
        every = texts.select(F.col("doc_id").alias("id"), F.col("row_key").alias("key"))
        found = every.join(found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("row_key")))
    n_hit = F.size("hits")
    return found.select("doc_id", "n_words", "hits", "items", ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"), "row_key")
