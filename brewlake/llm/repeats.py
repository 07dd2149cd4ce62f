"""Long byte strings that occur more than once in a corpus, found with suffix arrays.

A suffix array of a whole corpus fits no machine, so the text is first cut into
regions whose repeats are bound to meet.  Of the byte runs inside a window of the
wanted length, the one with the least hash is its anchor.  Neighbouring windows
with one anchor form a region, and equal windows have equal anchors.  So regions
are grouped by anchor: where all regions of a group are equal, all or none of
their windows repeat.  The others go, one of each, into suffix arrays, in which
the neighbours of a window show its matches before and after it.  Groups too
large for one array have their windows counted by hash instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.storage import stored
from brewlake.llm.words import Spans, slices

ANCHOR = 64
PIECE = 4 << 20
ARRAY_BYTES = 2 << 20
GROUP_REGIONS = 20_000
_PLACE = np.uint64((1 << 30) - 1)


def regions(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor hash and text hash of each region, in order."""
    size = min(ANCHOR, length)
    span, n = length - size + 1, len(data) - length + 1
    room = np.diff(offsets) >= length
    if not room.any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    edge = np.zeros(n + 1, np.int8)
    edge[offsets[:-1][room]] += 1
    edge[offsets[1:][room] - length + 1] -= 1
    spans = Spans(data)
    grams = spans.every(size)
    placed = np.full(-(-len(grams) // span) * span, np.iinfo(np.uint64).max)
    placed[:len(grams)] = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    rows = placed.reshape(-1, span)
    to_left = np.minimum.accumulate(rows, axis=1).reshape(-1)
    to_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    anchor = (np.minimum(to_right[:n], to_left[span - 1:span - 1 + n]) & _PLACE).astype(np.int64)
    window = np.flatnonzero(np.cumsum(edge[:n]))
    new = np.ones(len(window), bool)
    new[1:] = (np.diff(anchor[window]) != 0) | (np.diff(window) != 1)
    first = np.flatnonzero(new)
    start, count = window[first], np.diff(np.append(first, len(window)))
    return start, count, grams[anchor[start]], spans(start, start + count - 1 + length)


def repeated_windows(text: np.ndarray, window: np.ndarray, length: int, only_later: bool) -> np.ndarray:
    """Which windows (ascending starts) have an equal one elsewhere, or earlier, among them.

    The starts are sorted by the text that follows, in steps of doubled depth up to ``length``, and then by place.
    Equal windows are then neighbours, and the next smaller and next larger places stand beside each.
    """
    depth = 1 << min(int(length).bit_length() - 1, 3)
    rank = np.zeros(len(text), np.uint64)
    for i in range(depth):
        rank[:len(text) - i] |= text[i:].astype(np.uint64) << np.uint64(8 * (depth - 1 - i))
    rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)
    while 2 * depth <= length:
        pair = rank * (len(text) + 1)
        pair[:-depth] += rank[depth:] + 1
        rank = np.unique(pair, return_inverse=True)[1]
        depth *= 2
    key = rank[window] * (len(text) + 1) + rank[window + length - depth]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    earlier = np.insert(same, 0, False) if len(order) else same  # the smaller position is the neighbour before
    later = np.append(same, False) if len(order) else same
    out = np.zeros(len(window), bool)
    out[order] = earlier if only_later else earlier | later
    return out


def _find_regions(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            for at in range(0, max(len(data) - length + 1, 1), PIECE) if rows.num_rows == 1 else (0,):
                piece = data[at:at + PIECE + length - 1] if rows.num_rows == 1 else data
                cuts = np.array([0, len(piece)]) if rows.num_rows == 1 else offsets
                start, count, anchor, text = regions(piece, cuts, length)
                doc = np.searchsorted(cuts, start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.astype(np.int64)), pa.array(text.astype(np.int64)),
                     rows.column("doc_id").take(pa.array(doc)), rows.column("key").take(pa.array(doc)),
                     pa.array(start - cuts[doc] + at), pa.array(count)],
                    ["anchor", "region", "doc_id", "key", "start", "windows"])

    return run


def _fetch_text(length: int):
    """The text of each wanted region."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, key, doc_id, wanted in zip(*(batch.column(c) for c in ("text", "key", "doc_id", "wanted"))):
                data = text.as_buffer().to_pybytes()
                out = [w | {"text": data[w["start"]:w["start"] + w["windows"] - 1 + length]} for w in wanted.as_py()]
                columns = {c: [x[c] for x in out] for c in ("anchor", "start", "text")}
                yield pa.RecordBatch.from_pydict(columns | {"doc_id": [doc_id.as_py()] * len(out),
                                                            "key": [key.as_py()] * len(out)})

    return run


def _windows(size: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of joined texts with these sizes, all windows inside one text: the text's number and the window's start."""
    begin, count = np.cumsum(size) - size, size - length + 1
    owner = np.repeat(np.arange(len(size)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + begin[owner]


def _runs(owner: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first and last window of each run of neighbours with one owner."""
    new = np.ones(len(window), bool)
    new[1:] = (np.diff(window) != 1) | (np.diff(owner) != 0)
    return np.flatnonzero(new), np.flatnonzero(np.roll(new, -1))


def _match_regions(length: int, only_later: bool):
    """Repeated stretches of regions, which come sorted by group and then by place in the corpus."""

    def match(rows: list[tuple]) -> pa.RecordBatch:
        text = np.frombuffer(b"".join(r[-1] for r in rows), np.uint8)
        size = np.fromiter((len(r[-1]) for r in rows), np.int64, len(rows))
        owner, window = _windows(size, length)
        again = repeated_windows(text, window, length, only_later)
        owner, window = owner[again], window[again]
        first, last = _runs(owner, window)
        base = np.fromiter((r[1] for r in rows), np.int64, len(rows)) - (np.cumsum(size) - size)
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[i][2] for i in owner[first].tolist()], pa.int64()),
             pa.array(window[first] + base[owner[first]]), pa.array(window[last] + base[owner[first]] + length)],
            ["key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "start", "key", "text"))):
                if held >= ARRAY_BYTES and row[0] != rows[-1][0]:
                    yield match(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[-1])
        if rows:
            yield match(rows)

    return run


def _count_windows(texts: DataFrame, length: int, only_later: bool) -> DataFrame:
    """Repeated stretches of regions in groups of any size; no task holds a group."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            owner, window = _windows(np.diff(offsets), length)
            start = rows.column("start").to_numpy()[owner] + window - offsets[owner]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c).take(pa.array(owner)) for c in ("anchor", "doc_id", "key")), pa.array(start),
                 pa.array(Spans(data).every(length)[window].astype(np.int64))], ["anchor", "doc_id", "key", "start", "hash"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, start = (batch.column(c).to_numpy() for c in ("key", "start"))
            first, last = _runs(key, start)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key[first], start[first], start[last] + length)],
                                             ["key", "start", "end"])

    windows = texts.mapInArrow(hashes, "anchor bigint, doc_id bigint, key bigint, start bigint, hash bigint")
    place = F.struct("doc_id", "key", "start")
    repeated = (windows.groupBy("anchor", "hash").agg(F.count("*").alias("n"), F.min(place).alias("first"))
                .filter("n > 1").drop("n"))
    copies = windows.join(repeated, ["anchor", "hash"])
    return ((copies.filter(place > F.col("first")) if only_later else copies).select("key", "start")
            .repartition("key").sortWithinPartitions("key", "start").mapInArrow(join, "key bigint, start bigint, end bigint"))


def repeated_spans(documents: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``key``, ``start``, ``end`` (bytes) of text covered by repeated strings; ``documents``: doc_id, text, key."""
    group = Window.partitionBy("anchor")
    in_order = group.orderBy("region", "doc_id", "key", "start")
    places = documents.mapInArrow(_find_regions(length), "anchor bigint, region bigint, doc_id bigint, key bigint, "
                                                         "start bigint, windows bigint")
    if keep_first:  # rows that repeat a whole document are no later copies of it
        place = F.struct("region", "key", "start")
        places = places.withColumn("same", F.lag(place).over(in_order).eqNullSafe(place)).filter("not same").drop("same")
    found = stored(
        places.withColumns({"before": F.lag("region").over(in_order), "after": F.lead("region").over(in_order)})
        .filter("before is not null or after is not null")
        .withColumns({"regions": F.sum(F.when(F.col("before").eqNullSafe(F.col("region")), 0).otherwise(1)).over(group),
                      "mixed": F.min("region").over(group) != F.max("region").over(group),
                      "later": F.coalesce(F.col("before") == F.col("region"), F.lit(False)),
                      "earlier": F.coalesce(F.col("after") == F.col("region"), F.lit(False))})
        .drop("before", "after", "region"), "regions")
    whole = (found.filter("later" if keep_first else "later or earlier")
             .select("key", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end")))

    def texts(groups: str) -> DataFrame:
        wanted = (found.filter("mixed and not later").filter(groups)
                  .groupBy("key").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("wanted")))
        return (documents.join(wanted, "key").dropDuplicates(["key"]).select("doc_id", "key", "text", "wanted")
                .mapInArrow(_fetch_text(length), "anchor bigint, start bigint, text binary, doc_id bigint, key bigint"))

    small, large = f"regions <= {GROUP_REGIONS}", f"regions > {GROUP_REGIONS}"
    matched = (texts(small).repartition("anchor").sortWithinPartitions("anchor", "doc_id", "key", "start")
               .mapInArrow(_match_regions(length, keep_first), "key bigint, start bigint, end bigint"))
    spans = whole.unionAll(matched)
    if found.filter(large).isEmpty():
        return spans
    return spans.unionAll(_count_windows(stored(texts(large), "large-groups"), length, keep_first))


def cut_repeats(documents: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    With ``keep_first``, the first copy by doc_id and place stays.  Strings never cross documents, and all are judged on
    the given texts.  A null text counts as empty, and texts shorter than ``length`` stay as they are.  Rows that repeat
    both doc_id and text are copies of each other, or one document with ``keep_first``.

    Texts that share a passage are compared in suffix arrays.  Where more than ``GROUP_REGIONS`` places share one, their
    strings are counted by hash instead, with the same result and bounded memory.

    Returns ``document`` (a struct of all given columns), ``kept_text`` (without the
    parts of characters that a cut leaves), n_bytes, n_removed, n_spans
    (removed runs) and kept_sha256 (of the remaining bytes).
    """
    keyed = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"),
                             F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("key"))
    spans = (repeated_spans(keyed.select(F.col("document.doc_id").alias("doc_id"), "text", "key"), length, keep_first)
             .groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, runs, digests = [], [], [], [], []
            for text, starts, ends in zip(*(batch.column(c) for c in ("text", "starts", "ends"))):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                gone = np.zeros(len(data), bool)
                if starts.is_valid:
                    edge = np.bincount(starts.values.to_numpy(), minlength=len(data) + 1)
                    edge -= np.bincount(ends.values.to_numpy(), minlength=len(data) + 1)
                    gone = np.cumsum(edge[:-1]) > 0
                rest = data[~gone].tobytes()
                kept.append(rest.decode("utf-8", "ignore"))
                sizes.append(len(data))
                removed.append(len(data) - len(rest))
                runs.append(int(np.count_nonzero(np.diff(gone, prepend=False) & gone)))
                digests.append(hashlib.sha256(rest).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(kept, pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string())],
                ["document", "kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document")).schema
    out = kind.add("kept_text", "string").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return (keyed.join(spans, "key", "left").select("document", "text", "starts", "ends")
            .mapInArrow(cut, out.add("kept_sha256", "string")))
