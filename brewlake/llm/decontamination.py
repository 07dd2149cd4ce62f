"""Passages of benchmark items inside documents.

An item is in a document where one window of the item's length holds enough of
its five-word shingles.  Every window that holds any benchmark shingle gets a
SimHash fingerprint of 64 bits.  Fingerprints that differ in few bits differ in
few bits of some byte too, so items are looked up byte by byte and no
fingerprint within the radius is missed.  The exact similarity of the windows
decides.

Without a radius, items are looked up by their rarest shingles instead.  A
similar window can't miss all of a few shingles that weigh more than the part
that may be missing, so that search finds every such window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.storage import stored
from brewlake.llm.words import PUNCTUATION_GAPS, Words, slices, text_buffer

SHINGLE = 5
PLACES_AT_ONCE = 1 << 20
WINDOWS_AT_ONCE = 1 << 12
_BITS = np.arange(64, dtype=np.uint64)


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges low..high-1, with the range of each."""
    count = high - low
    owner = np.repeat(np.arange(len(low)), count)
    return np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + low[owner], owner


class BenchmarkIndex:
    """Items with at least five words: their distinct shingles with weights, and the items to look up by each shingle.

    A shingle weighs as much as it has bytes, so that a passage counts by its text.  ``known`` has the hashes of all
    shingles; elsewhere a shingle is its place in there.
    """

    def __init__(self, ids: list, texts: pa.Array, threshold: float):
        data, offsets = text_buffer(texts)
        words = Words(data, offsets, gaps=PUNCTUATION_GAPS)
        count = np.diff(words.first)
        keep = np.flatnonzero(count >= SHINGLE)
        self.ids, self.length = [ids[i] for i in keep.tolist()], count[keep]
        at, item = _expand(words.first[keep], words.first[keep + 1] - SHINGLE + 1)
        self.known, shingle = np.unique(shingles_at(words, at), return_inverse=True)
        total = np.zeros((len(keep) + 1, 64), np.int64)
        np.add.at(total, item, _votes(self.known[shingle], words.end[at + SHINGLE - 1] - words.start[at]))
        self.fingerprint = np.packbits(total[:-1] > 0, axis=1)
        distinct, one = np.unique(item * max(len(self.known), 1) + shingle, return_index=True)
        item, self.shingle = item[one], shingle[one]
        self.weight = words.end[at[one] + SHINGLE - 1] - words.start[at[one]]
        self.first = np.searchsorted(item, np.arange(len(keep) + 1))
        self.total = np.bincount(item, self.weight, len(keep)).astype(np.int64)
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.known >> np.uint64(48)] = True

        order = np.lexsort((self.shingle, np.bincount(self.shingle, minlength=1)[self.shingle], item))
        before = np.cumsum(self.weight[order]) - self.weight[order]
        before -= before[self.first[:-1]][item] if len(item) else 0
        needed = order[before <= (1 - threshold) * self.total[item] + 1e-6]
        needed = needed[np.argsort(self.shingle[needed], kind="stable")]
        self.items = item[needed]
        self.items_first = np.searchsorted(self.shingle[needed], np.arange(len(self.known) + 1))

    def near(self, radius: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Per item length, its items and which of them are near each value of each of the eight bytes.

        Fingerprints within the radius differ in at most an eighth of it in some byte.
        """
        values = np.arange(256, dtype=np.uint8)
        out = {}
        for length in np.unique(self.length).tolist():
            items = np.flatnonzero(self.length == length)
            differ = np.bitwise_count(values[None, :, None] ^ self.fingerprint[items].T[:, None, :])
            out[length] = items, differ <= radius // 8
        return out

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the shingle hashes that belong to some item, and which shingles they are."""
        found = np.flatnonzero(self.seen[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(self.known, hashes[found]), len(self.known) - 1)
        same = self.known[at] == hashes[found]
        return found[same], at[same]


def _votes(shingles: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """What each shingle adds to the 64 sums whose signs make a fingerprint."""
    return np.where(shingles[:, None] >> _BITS & np.uint64(1), weight[:, None], -weight[:, None])


def _within(radius: int, near: dict, fingerprint: np.ndarray, shingles: np.ndarray, weight: np.ndarray,
            known: np.ndarray, whole: int) -> np.ndarray:
    """Items within the radius of a window with a ``known`` shingle, among the ``shingles`` of one part of a document.

    ``whole``: the number of shingles in the document, which is the window for items that are longer.
    """
    sums = np.zeros((len(shingles) + 1, 64), np.int64)
    np.cumsum(_votes(shingles, weight), axis=0, out=sums[1:])
    held = np.concatenate([[0], np.cumsum(known)])
    found = []
    for length, (items, table) in near.items():
        size = min(length - SHINGLE + 1, whole)
        start = np.flatnonzero(held[size:] > held[:max(len(held) - size, 0)])
        window = np.packbits(sums[start + size] > sums[start], axis=1)
        at, item = np.nonzero(np.logical_or.reduce([table[byte, window[:, byte]] for byte in range(8)]))
        differ = np.bitwise_count(window[at] ^ fingerprint[items[item]]).sum(1, dtype=np.int64)
        found.append(items[item[differ <= radius]])
    return np.unique(np.concatenate(found))


def _by_fingerprint(words: Words, hashes: np.ndarray, place: np.ndarray, doc: np.ndarray, index: BenchmarkIndex, near: dict,
                    radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and items with windows of similar fingerprints; long documents are taken part by part."""
    known = np.zeros(len(hashes), bool)
    known[place] = True
    reach = max(near) - SHINGLE + 1
    docs, items = [], []
    for d in np.unique(doc[place]).tolist():
        first, last = int(words.first[d]), int(words.first[d + 1]) - SHINGLE + 1
        found = []
        for start in range(first, last, WINDOWS_AT_ONCE):
            part = slice(start, min(start + WINDOWS_AT_ONCE + reach, last))
            if known[part].any():
                weight = words.end[part.start + SHINGLE - 1:part.stop + SHINGLE - 1] - words.start[part]
                found.append(_within(radius, near, index.fingerprint, hashes[part], weight, known[part], last - first))
        one = np.unique(np.concatenate(found))
        docs.append(np.full(len(one), d))
        items.append(one)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *docs]), np.concatenate([none, *items])


def _by_rare_shingles(key: np.ndarray, index: BenchmarkIndex) -> tuple[np.ndarray, np.ndarray]:
    """Documents and items that share one of the item's rarest shingles; ``key``: document and shingle of each hit."""
    known = len(index.known)
    distinct = np.unique(key)
    at, owner = _expand(index.items_first[distinct % known], index.items_first[distinct % known + 1])
    return np.divmod(np.unique(distinct[owner] // known * len(index.ids) + index.items[at]), len(index.ids))


def shingles_at(words: Words, start: np.ndarray) -> np.ndarray:
    """Hashes of the five words from each ``start`` on, by their bytes and order."""
    return _combined([words.hash[start + i] for i in range(SHINGLE)])


def _combined(hashes: list[np.ndarray]) -> np.ndarray:
    out = np.zeros(len(hashes[0]), np.uint64)
    for h in hashes:
        out = (out ^ h) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def _best_windows(owner: np.ndarray, place: np.ndarray, again: np.ndarray, weight: np.ndarray, first: np.ndarray,
                  room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per owner, the most weight of distinct shingles in one window, and the first window with it.

    ``place``: where a shingle starts; ``again``: where the same one started before, or -1; ``first``: the document's
    first word; ``room``: how many words after the window's first one a shingle may start.
    """
    # A shingle counts for the windows that start after its copy before and reach it.
    low = np.maximum(np.maximum(place - room, first), again + 1)
    owner, start, change = np.tile(owner, 2), np.concatenate([low, place + 1]), np.concatenate([weight, -weight])
    order = np.lexsort((start, owner))
    owner, start, held = owner[order], start[order], np.cumsum(change[order])
    last = np.append((np.diff(owner) != 0) | (np.diff(start) != 0), True)
    owner, start, held = owner[last], start[last], held[last]
    order = np.lexsort((start, -held, owner))
    top = order[np.insert(np.diff(owner[order]) != 0, 0, True)]
    return owner[top], held[top], start[top]


def find_passages(words: Words, index: BenchmarkIndex, threshold: float, near: dict | None = None,
                  radius: int | None = None) -> list[tuple[int, int, float, int]]:
    """(document, item, similarity, first word) of each item found in each document, at its most similar window.

    ``near`` holds the lookup tables for fingerprints within ``radius``; without a radius the search is exact.
    """
    n, known, out = len(words) - SHINGLE + 1, len(index.known), []
    if n <= 0 or not known:
        return out
    hashes = _combined([words.hash[i:i + n] for i in range(SHINGLE)])
    place, shingle = index.hits(hashes)
    doc = words.doc()
    inside = doc[place] == doc[place + SHINGLE - 1]
    place, shingle = place[inside], shingle[inside]
    key = doc[place] * known + shingle
    order = np.argsort(key, kind="stable")
    place, key = place[order], key[order]

    docs, items = (_by_rare_shingles(key, index) if radius is None
                   else _by_fingerprint(words, hashes, place, doc, index, near, radius))
    if not len(items):
        return out
    size = np.cumsum(index.first[items + 1] - index.first[items])
    for part in np.split(np.arange(len(items)), np.flatnonzero(np.diff(size // PLACES_AT_ONCE)) + 1):
        at, pair = _expand(index.first[items[part]], index.first[items[part] + 1])
        wanted = docs[part][pair] * known + index.shingle[at]
        where, one = _expand(np.searchsorted(key, wanted, "left"), np.searchsorted(key, wanted, "right"))
        again = np.where(np.diff(one, prepend=-1) == 0, place[where - 1], -1)
        pair = part[pair[one]]
        pair, held, start = _best_windows(pair, place[where], again, index.weight[at[one]], words.first[docs[pair]],
                                          index.length[items[pair]] - SHINGLE)
        similarity = held / index.total[items[pair]]
        good = similarity >= threshold
        pair, start = pair[good], start[good]
        out += zip(docs[pair].tolist(), items[pair].tolist(), similarity[good].tolist(),
                   (start - words.first[docs[pair]]).tolist())
    return out


def contaminated(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, items_at_once: int = 20_000,
                 radius: int | None = 23) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, similarity, first_word.

    The similarity is the share of the item's five-word shingles, weighted by their bytes, that lie in one window of
    the item's length, or in the whole of a shorter document; case and ASCII punctuation don't count.  Items with under
    five words, and null or empty texts, match nothing.  Rows that repeat a ``doc_id`` are searched one by one.

    ``radius``: in how many of 64 bits the fingerprints of an item and a window may differ.  At 23, about one in a
    thousand windows that are just similar enough is missed; None searches exactly.  A larger benchmark is searched in
    blocks of about ``items_at_once`` items, so that the driver and the tasks hold one block at a time.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    blocks = -(-benchmark.count() // items_at_once) or 1

    def search(block: int) -> DataFrame:
        items = (benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                 .select("item_id", "text").toArrow())
        index = BenchmarkIndex(items["item_id"].to_pylist(), items["text"].combine_chunks(), threshold)
        near = index.near(radius) if radius is not None else None

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in slices(batches):
                found = find_passages(Words(data, offsets, gaps=PUNCTUATION_GAPS), index, threshold, near, radius)
                if found:
                    doc, item, similarity, first = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id").take(pa.array(doc)), pa.array([index.ids[i] for i in item], kind),
                         pa.array(similarity), pa.array(first, pa.int64())],
                        ["doc_id", "item_id", "similarity", "first_word"])

        kind = items.schema.field("item_id").type
        found = documents.select("doc_id", "text").mapInArrow(
            run, f"doc_id bigint, item_id {id_type}, similarity double, first_word bigint")
        return stored(found, "benchmark-passages") if blocks > 1 else found

    return reduce(DataFrame.unionAll, map(search, range(blocks)))
