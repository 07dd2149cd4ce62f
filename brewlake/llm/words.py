"""Vectorised word hashing over Arrow text columns.

A word is a maximal run of bytes other than space and 0x09-0x0D.  Words are
found and hashed with numpy over the UTF-8 buffer of many documents at once,
so no Python object is made per word.  Hashes are 64-bit and the same in
every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_R = np.uint64(0x9E3779B97F4A7C15 | 1)
_R_INV = np.uint64(pow(int(_R), -1, 1 << 64))

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Parts text at everything in ASCII that is neither a letter nor a digit.
PUNCTUATION_GAPS = np.arange(256) < 128
PUNCTUATION_GAPS[[ord(c) for c in "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = False

_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTES.copy()
_LOWER[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n + 1, _R), np.full(n + 1, _R_INV)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """r^i and r^-i modulo 2^64 for i in 0..n, kept for the next call of similar size."""
    size = max(SLICE_BYTES, 1 << max(int(n), 1).bit_length())
    return _powers(size)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n+1 offsets of its rows; nulls count as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with at most ``max_bytes`` of text (a longer row stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, end - at), data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
            at = end


class Spans:
    """Hashes of byte spans of one text: equal bytes have equal hashes, here and in any other text."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTES):
        up, self._down = powers(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def every(self, size: int) -> np.ndarray:
        """Hashes of the ``size`` bytes from each position on."""
        n = max(len(self._sums) - size, 0)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n])


class Words:
    """Words of a run of documents: byte spans, 64-bit hashes and the index of each document's first word.

    ``lower`` makes A-Z equal a-z; ``gaps`` marks the byte values that part words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True, gaps: np.ndarray = _SPACE):
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~gaps[data]
        change = inside[1:] != inside[:-1]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        joined = cuts[inside[cuts] & inside[cuts + 1]]  # two documents meet without a space
        edges = np.flatnonzero(change)
        if len(joined):
            joined = np.unique(joined)
            edges = np.sort(np.concatenate([edges, joined, joined]))
        self.start, self.end = edges[0::2], edges[1::2]
        self.spans = Spans(data, _LOWER if lower else _BYTES)
        self.hash = self.spans(self.start, self.end)
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    def doc(self) -> np.ndarray:
        """Index of the document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words inside a document, and each one's document index.

    A document with 1 to k-1 words gives one hash, that of its whole sequence.
    """
    h, counts = words.hash, np.diff(words.first)
    n = max(len(h) - k + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = (out ^ h[i:i + n]) * _R + np.uint64(i)
    doc = words.doc()
    inside = doc[:n] == doc[k - 1:k - 1 + n]
    parts, docs = [mix(out[inside])], [doc[:n][inside]]
    for size in range(1, k):
        short = np.flatnonzero(counts == size)
        if len(short):
            one = np.full(len(short), size, np.uint64)
            for i in range(size):
                one = (one ^ h[words.first[short] + i]) * _R_INV + np.uint64(i)
            parts.append(mix(one))
            docs.append(short)
    return np.concatenate(parts), np.concatenate(docs)
