"""64-bit hashes of the words (or lines) of many texts at once.

The functions work on the bytes of a whole Arrow column, so that splitting and
hashing cost a few array operations for thousands of documents. A word's hash
is a polynomial over its bytes modulo 2**64; ASCII letters hash alike in either
case where ``fold_case`` is set. Equal words always have equal hashes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd, so that its powers can be undone modulo 2**64.
BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 19
MASK = (1 << 64) - 1


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry membership table of inclusive byte ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII that is neither a letter nor a digit.
NON_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
LINE_FEED = byte_set((0x0A, 0x0A))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        steps = np.full(PIECE + 1, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return table(BASE), table(pow(BASE, -1, 1 << 64))


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset at which each row
    starts, with the end as last offset. Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def portions(texts: pa.Array, size: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes, so that temporary arrays stay small.
    A longer text has a range of its own."""
    _, bounds = column_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + size, "right")) - 1)
        yield low, high
        low = high


def word_spans(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run without separators; runs never
    cross from one text into the next."""
    inside = ~separators[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[bounds] = True
    before = np.concatenate([[False], inside])[: len(data)] & ~fresh[:-1]
    after = np.concatenate([inside[1:], [False]])[: len(data)] & ~fresh[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """One hash for each span of bytes; spans are in order and don't overlap."""
    out = np.zeros(len(begin), np.uint64)
    values, (powers, inverses) = _byte_values(fold_case), _powers()
    i = 0
    while i < len(begin):
        start = begin[i]
        j = int(np.searchsorted(end, start + PIECE, "right"))
        if j <= i:  # a single word longer than a piece
            total = 0
            for k, at in enumerate(range(start, end[i], PIECE)):
                part = values[data[at : min(at + PIECE, end[i])]]
                total += int((part * powers[: len(part)]).sum()) * pow(BASE, k * PIECE, 1 << 64)
            out[i], i = total & MASK, i + 1
            continue
        part = values[data[start : end[j - 1]]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers[: len(part)])])
        out[i:j] = (sums[end[i:j] - start] - sums[begin[i:j] - start]) * inverses[begin[i:j] - start]
        i = j
    return mix(out)


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, in order, and for each row the
    index of its first word, with the number of words as last entry."""
    data, bounds = column_bytes(texts)
    begin, end = word_spans(data, bounds, separators)
    return span_hashes(data, begin, end, fold_case), np.searchsorted(begin, bounds)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive entries."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(BASE) + words[i : i + n]
    return mix(total + np.uint64(width))
