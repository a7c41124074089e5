"""Words of whole texts as numpy arrays, for operators that work on Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words are hashed to 64 bits with numpy over the UTF-8
bytes of a slice of texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# One word, as a pattern for Spark SQL and Python.
WORD = r"[^\x20\x09-\x0D]+"

# UTF-8 bytes handled at once; a longer text makes a slice of its own.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

_powers = {base: np.ones(1, dtype=np.uint64) for base in (_BASE, _INVERSE)}


def _powers_of(base: int, count: int) -> np.ndarray:
    """``base ** 0, 1, ...`` modulo 2**64, at least ``count`` of them."""
    if len(_powers[base]) < count:
        steps = np.full(count + (count >> 2), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows holding at most ``max_bytes`` of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all ``texts`` and each text's first offset, closed by the end; a null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_sums(data: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors that give any stretch's hash: ``(sums[end] - sums[start]) * factors[start]``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    terms = (_LOWER_CODES if lower else _CODES)[data]
    terms *= _powers_of(_BASE, len(data))[: len(data)]
    np.cumsum(terms, out=sums[1:])
    return sums, _powers_of(_INVERSE, len(data) + 1)


class Words(NamedTuple):
    """All words of a slice of texts, in order."""

    hashes: np.ndarray
    bounds: np.ndarray  # where each text's words begin, closed by their number
    starts: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray  # byte after it
    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text begins in ``data``, closed by its length


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """The words of ``texts``; ``lower`` treats A-Z as a-z. A null text has none."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64), none, none, data, offsets)
    inside = _IN_WORD[data]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    sums, inverse = hash_sums(data, lower)
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data, offsets)


def window_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a text, with the texts' bounds among them.

    A text of fewer words has one window holding all of them; one without words has none.
    """
    counts = np.diff(bounds)
    windows = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(windows)])
    total = int(out_bounds[-1])
    at = np.arange(total) + np.repeat(bounds[:-1] - out_bounds[:-1], windows)
    left = np.repeat(np.minimum(counts, width), windows)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    short = bool((left < width).any())
    hashes = np.zeros(total, dtype=np.uint64)
    for k in range(width):
        term = padded[at + k]
        if short:
            term[left <= k] = 0
        hashes = hashes * np.uint64(_BASE) + term
    return mix(hashes), out_bounds
