"""Word and shingle hashes of many texts at once, computed on whole Arrow buffers.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``, with A-Z lower-cased. Hashes
have 64 bits and are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * 2 + 1
BYTE_CODES[65:91] = BYTE_CODES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@dataclass
class Rows:
    """Values of several texts in one array; those of text ``i`` lie in ``offsets[i]:offsets[i + 1]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        for a, b in zip(self.offsets[:-1], self.offsets[1:], strict=True):
            yield self.values[a:b]


def powers(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base (``up``) or of its inverse (``down``), modulo 2**64."""
    if len(_powers[kind]) < n:
        factors = np.full(max(n, 1 << 20), BASE if kind == "up" else BASE_INVERSE, np.uint64)
        factors[0] = 1
        _powers[kind] = np.multiply.accumulate(factors)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start, done = 0, 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield start, stop
        start, done = stop, int(ends[stop - 1])


def text_bytes(texts: pa.Array) -> Rows:
    """The UTF-8 bytes of the texts; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return Rows(data, offsets - offsets[0] if len(texts) else np.zeros(1, np.int64))


def word_hashes(texts: pa.Array, separators: np.ndarray = IS_SPACE) -> Rows:
    """The hash of every word of every text, in order; ``separators`` tells which bytes end a word."""
    data = text_bytes(texts)
    n = len(data.values)
    if not n:
        return Rows(np.empty(0, np.uint64), np.zeros(len(data.offsets), np.int64))
    filled = ~separators[data.values]
    cut = np.zeros(n + 1, bool)
    cut[data.offsets] = True
    before = np.concatenate(([False], filled[:-1])) & ~cut[:-1]
    after = np.concatenate((filled[1:], [False])) & ~cut[1:]
    starts, ends = np.flatnonzero(filled & ~before), np.flatnonzero(filled & ~after) + 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data.values] * powers("up", n))))
    hashes = mix((sums[ends] - sums[starts]) * powers("down", n)[starts])
    return Rows(hashes, np.searchsorted(starts, data.offsets))


def shingle_hashes(words: Rows, size: int) -> Rows:
    """The hash of every run of ``size`` words; a shorter text has one shingle of all its words."""
    counts = np.diff(words.offsets)
    per_row = np.where(counts >= size, counts - size + 1, counts > 0)
    offsets = np.concatenate(([0], np.cumsum(per_row)))
    row = np.repeat(np.arange(len(counts)), per_row)
    first = np.arange(offsets[-1]) - offsets[row] + words.offsets[row]
    end = words.offsets[row + 1]
    total = np.zeros(len(first), np.uint64)
    for j in range(size):
        at = first + j
        inside = at < end
        total += np.where(inside, words.values[np.where(inside, at, 0)] if len(words.values) else 0, 0).astype(np.uint64) * np.uint64(pow(BASE, 2 * j + 1, 2**64))
    return Rows(mix(total), offsets)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, in rising order."""
    return [np.unique(x) for x in shingle_hashes(word_hashes(texts), size)]
