"""Hashes of the words of many texts at once, with numpy over the texts' UTF-8 bytes.

A word is a run of characters other than space, tab and line breaks. Its hash depends only on its
bytes, so it is the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 20
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts texts into slices of about a megabyte, at least one text each, to keep arrays small.

    Yields first row, row after the last, word hashes, and the first word of each row and of the
    next slice. Null texts have no words.
    """
    texts = pa.array(texts.fill_null(""), pa.large_string()) if texts.null_count else texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, "right")) - 1)
        hashes, starts = _hash_words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        yield first, last, hashes, starts
        first = last


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial hash of each word, from differences of one running sum over all bytes."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letters = ~_IS_SPACE[data]
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    begins, ends = letters.copy(), letters.copy()
    begins[1:] &= ~letters[:-1] | border[1:n]
    ends[:-1] &= ~letters[1:] | border[1:n]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, n), out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * _powers(_INVERSE, n)[begin])
    return hashes, np.searchsorted(begin, offsets)


def runs_of_words(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash for each run of ``k`` words, in order; the last ``k - 1`` places have none."""
    if len(hashes) < k:
        return np.zeros(0, np.uint64)
    out = hashes[: len(hashes) - k + 1].copy()
    for i in range(1, k):
        out = out * np.uint64(_BASE) + hashes[i : len(hashes) - k + 1 + i]
    return mix(out)
