"""Cached tokenization of whole documents, one distinct text segment at a time.

Byte-level BPE tokenizers first split a text into pre-tokens and then merge
inside each one.  A pre-token never crosses the start of a run of white space,
nor the place where an ASCII letter meets ASCII punctuation other than an
apostrophe.  Cutting a text there gives short segments whose ids, joined, equal
those of the whole text, so each distinct segment is encoded once and the rest
is numpy gathering.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from brewlake.llm.words import Spans

WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"

_ASCII_SPACE = np.zeros(256, bool)
_ASCII_SPACE[[ord(c) for c in WHITE_SPACE if c < "\x7f"]] = True
_WIDE = [c.encode() for c in WHITE_SPACE if c > "\x7f"]
_LEAD = np.zeros(256, bool)
_LEAD[[c[0] for c in _WIDE]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[ord(c) for c in '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~']] = True


def white_space(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of all Unicode white space characters."""
    found = _ASCII_SPACE[data]
    leads = np.flatnonzero(_LEAD[data])
    for c in _WIDE if len(leads) else ():
        at = leads[(leads + len(c) <= len(data)) & (data[leads] == c[0])]
        for i in range(1, len(c)):
            at = at[data[at + i] == c[i]]
        for i in range(len(c)):
            found[at + i] = True
    return found


class SegmentEncoder:
    """Token ids of many documents at once; ``encode`` maps distinct segments to their ids.

    At most ``limit`` distinct segments are remembered; beyond it the memory starts anew.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], limit: int = 2_000_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.slot = np.zeros(0, np.int64)
        self.start, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, hashes: np.ndarray, segments: list[str]) -> None:
        ids = self.encode(segments)
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        total = int(count.sum())
        if self.used + total > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros(max(total, len(self.flat)), np.uint32)])
        self.flat[self.used:self.used + total] = np.concatenate([np.asarray(x, np.uint32) for x in ids])
        slot = np.arange(len(self.start), len(self.start) + len(ids))
        self.start = np.concatenate([self.start, self.used + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.used += total
        at = np.searchsorted(self.known, hashes)  # both are sorted
        self.known, self.slot = np.insert(self.known, at, hashes), np.insert(self.slot, at, slot)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in a row, and the offset of each document's first id (one more at the end)."""
        n = len(data)
        if not n:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        space = white_space(data)
        cut = np.empty(n, bool)
        cut[0] = True
        cut[1:] = (space[1:] & ~space[:-1]) | (_PUNCTUATION[data[1:]] & _LETTER[data[:-1]])
        cut[offsets[:-1][offsets[:-1] < n]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], n)
        distinct, one, inverse = np.unique(Spans(data)(start, end), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.limit:
            self._clear()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        if len(self.known):
            new = self.known[np.minimum(at, len(self.known) - 1)] != distinct
        if new.any():
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b].decode("utf-8", "replace")
                                        for a, b in zip(start[one[new]].tolist(), end[one[new]].tolist())])
            at = np.searchsorted(self.known, distinct)
        slot = self.slot[at][inverse]
        count = self.count[slot]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.flat[np.repeat(self.start[slot] - before[:-1], count) + np.arange(before[-1])]
        return ids, before[np.searchsorted(start, offsets)]
