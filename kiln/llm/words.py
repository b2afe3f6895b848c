"""Vectorized word hashing over Arrow string columns.

A word is a maximal run of bytes other than space and the control characters
9 to 13; A-Z are lower-cased.  Both rules act on single ASCII bytes, so they
hold on UTF-8 text without decoding it.  Texts are worked through in slices of
about a megabyte, which bounds memory whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: One random 64-bit value per (lower-cased) byte.
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 19)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, text offsets) for runs of whole texts of ``size`` bytes or one text.

    Nulls count as empty texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = _IN_WORD
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more at the end).

    ``in_word`` tells for each of the 256 bytes whether words hold it.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A text border parts words that would otherwise run together.
    border = offsets[(offsets > 0) & (offsets < len(data))]
    border = border[inside[border] & inside[border + 1]]
    starts[border] = True
    ends[border] = True
    starts = np.flatnonzero(starts[: len(data)])
    ends = np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = _IN_WORD
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word, and the index of each text's first word."""
    starts, ends, firsts = word_bounds(data, offsets, in_word)
    if not len(starts):
        return np.zeros(0, np.uint64), firsts
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), firsts


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by the position of its first word.

    The last ``size - 1`` positions of a text run into the next text; callers
    leave them out.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += words[k : k + n]
    return mix(out)


class HashLookup:
    """Positions of hashes in a sorted array, with a bit table that passes over most others."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.table = np.zeros(1 << 20, bool)
        self.table[(self.values & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes into ``hashes`` of those known, and their indexes in ``values``."""
        at = np.flatnonzero(self.table[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
        if not len(at) or not len(self.values):
            return at[:0], at[:0]
        where = np.minimum(np.searchsorted(self.values, hashes[at]), len(self.values) - 1)
        known = self.values[where] == hashes[at]
        return at[known], where[known]
