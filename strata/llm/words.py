"""Words of Arrow text columns as NumPy arrays: positions, document numbers and hashes.

A word is a run of ASCII digits, ASCII letters (lower-cased) and bytes of non-ASCII
characters.  Everything works on the UTF-8 bytes of many texts at once, so that no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Lower-cased byte for bytes inside words, 0 for separators.
FOLD = np.zeros(256, np.uint8)
FOLD[0x30:0x3A] = np.arange(0x30, 0x3A)
FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
FOLD[0x80:] = np.arange(0x80, 0x100)

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES * 2), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of the texts, and len + 1 offsets; null is an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of the array with about ``most`` bytes each, and where they begin."""
    if not len(texts):
        return
    _, offsets = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1)
        yield low, texts.slice(low, high - low)
        low = high


@dataclass
class Words:
    """Words of several texts: text i has words first[i] to first[i + 1] - 1."""

    raw: np.ndarray
    low: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def strings(self, i: int, j: int) -> list[str]:
        """Words i to j - 1."""
        return [self.low[a:b].tobytes().decode("utf-8", "replace")
                for a, b in zip(self.start[i:j].tolist(), self.stop[i:j].tolist())]


def find_words(texts: pa.Array) -> Words:
    raw, offsets = text_bytes(texts)
    low = FOLD[raw]
    n = len(low)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = low != 0
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    here = inside[1:-1]
    start = np.flatnonzero(here & (~inside[:-2] | edge[:-1]))
    stop = np.flatnonzero(here & (~inside[2:] | edge[1:])) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(low * _power(_BASE, n + 1)[:n], out=total[1:], dtype=np.uint64)
    hashes = mix((total[stop] - total[start]) * _power(_INVERSE, n + 1)[start])
    return Words(raw, low, start, stop, np.searchsorted(start, offsets), hashes)


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of k consecutive words, by their first word."""
    n = max(0, len(hashes) - k + 1)
    out = np.full(n, k, np.uint64)
    for j in range(k):
        out = out * np.uint64(_BASE) + hashes[j:j + n]
    return mix(out)
