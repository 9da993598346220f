"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow batches.

A word is a maximal run of bytes other than space and the five ASCII controls
from tab to carriage return, with ``A``-``Z`` lower-cased.  The bytes of many
texts are hashed together in NumPy, so the cost per text is a few array
operations, not a Python call per word.  Two different words (or shingles)
share a hash with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15
SEPARATORS = [9, 10, 11, 12, 13, 32]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class WordHasher:
    """Splits texts into words and hashes each word."""

    def __init__(self) -> None:
        self.lower = np.arange(256, dtype=np.uint64) + 1
        self.lower[65:91] += 32
        self.inside = np.ones(256, bool)
        self.inside[SEPARATORS] = False
        self.up = self.down = np.empty(0, np.uint64)

    def _hash(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of ``data``, and where each word starts; no word crosses ``breaks``."""
        if len(self.up) <= len(data):
            size = max(len(data), CHUNK_BYTES) + 1
            self.up, self.down = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self.inside[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[breaks] = True
        starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
        ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.lower[data] * self.up[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64)), starts

    def batches(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Runs of texts as (index of the first, word hashes, offset of each text's words).

        A null text has no words.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        if not len(texts):
            return
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
            breaks = offsets[first : last + 1] - offsets[first]
            hashes, starts = self._hash(data[offsets[first] : offsets[last]], breaks)
            yield first, hashes, np.searchsorted(starts, breaks)
            first = last


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``size`` words; fewer words make one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    value = np.full(runs, size, np.uint64)
    for k in range(size):
        value = mix(value * np.uint64(BASE) + words[k : k + runs])
    return np.unique(value)
