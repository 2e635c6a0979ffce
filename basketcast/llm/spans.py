"""Vectorised work on the UTF-8 bytes of Arrow text columns: word bounds, span hashes, shingles.

Used inside Spark tasks on one Arrow batch at a time. Temporary arrays are bounded by ``BLOCK``
bytes of text (or one longer word), whatever the length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column in a row, and where each text begins (one more entry than
    texts). A null text counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def small_parts(batch: pa.RecordBatch, column: int, most: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``most`` bytes of text, or one longer text."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        before = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes; spans are in order and don't overlap.

    ``lower`` hashes A-Z as a-z.
    """
    out = np.empty(len(starts), np.uint64)
    values, i = _byte_values(lower), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
        s, e = starts[i:j] - starts[i], ends[i:j] - starts[i]
        up, down = _powers(BLOCK) if e[-1] <= BLOCK else _powers.__wrapped__(int(e[-1]))
        weighted = np.zeros(e[-1] + 1, np.uint64)
        np.multiply(values[data[starts[i] : ends[j - 1]]], up[: e[-1]], out=weighted[:-1])
        sums = np.add.reduceat(weighted, np.stack([s, e], 1).ravel())[::2]
        out[i:j] = mix(sums * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


def word_bounds(data: np.ndarray, bounds: np.ndarray, letters: bool = False, digits: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words that begin before each bound.

    A word is a run without the space characters U+0020 and U+0009 to U+000D; with ``letters``, a run of
    ASCII letters and characters beyond ASCII, and with ``digits`` also of ASCII digits.
    """
    inside = np.zeros(len(data) + 1, bool)
    if letters:
        inside[:-1] = (data >= 128) | (((data | 32) >= 97) & ((data | 32) <= 122))
        if digits:
            inside[:-1] |= (data >= 48) & (data <= 57)
    else:
        inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts] = inside[cuts]
    last = inside[:-1] & ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text as sorted 64-bit hashes, A-Z lower-cased.

    Returns all hashes in a row and the bounds of each text's set. A text with fewer words than
    ``width`` has its whole word sequence as one shingle; one without words has none.
    """
    data, bounds = text_bytes(column)
    starts, ends, words = word_bounds(data, bounds)
    hashes = span_hashes(data, starts, ends, lower=True)
    n_windows = max(0, len(hashes) - width + 1)
    rolled = np.zeros(n_windows, np.uint64)
    for k in range(width):
        rolled = mix(rolled + hashes[k : k + n_windows] + np.uint64(k + 1))
    sets, sizes = [np.zeros(0, np.uint64)], np.zeros(len(column), np.int64)
    for i, (a, b) in enumerate(zip(words[:-1], words[1:])):
        if b - a >= width:
            own = np.sort(rolled[a : b - width + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif b > a:
            own = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                own = mix(own * np.uint64(_BASE) + hashes[k : k + 1])
        else:
            continue
        sets.append(own)
        sizes[i] = len(own)
    return np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
