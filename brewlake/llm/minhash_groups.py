"""Near-duplicate documents by SuperMinHash signatures of their word shingles.

Every shingle brings one rank for each place of a signature.  The ranks are its
steps through the places in an order of its own: 0.x at the first place, 1.x at
the next, and so on.  A signature keeps the smallest rank at each place.  So it
is done as soon as all places are filled, after a step or two for long texts,
and it varies less than one with independent ranks.

Documents that agree in all rows of some band are candidates.  A group of copies
never expands into all its pairs: equal sets count once, and each band's group
is first compared with one member only.  Members that are still apart after that
are compared with one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.llm.components import connected_components
from brewlake.llm.jaccard_join import fold, may_link, parity_sketch, whole_sets
from brewlake.llm.storage import stored
from brewlake.llm.words import Words, mix, shingles, slices

PLACES = 127  # a prime, so that steps of any width visit all places
BANDS, ROWS = 25, 5
CHUNK = 1024
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SALTS = mix(np.arange(1, PLACES + 1, dtype=np.uint64))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all documents, sorted by document and hash, and the index of each document's first."""
    h, doc = shingles(Words(data, offsets), k)
    order = np.lexsort((h, doc))
    h, doc = h[order], doc[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    return h[new], np.searchsorted(doc[new], np.arange(len(offsets)))


def super_minhash(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One signature row per set; ``first`` has the index of each set's first element and the end.  Empty sets give zeros."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    own = mix(h ^ _STEP)
    place = (own % np.uint64(PLACES)).astype(np.int64)
    width = 1 + (own // np.uint64(PLACES) % np.uint64(PLACES - 1)).astype(np.int64)
    out = np.full(n * PLACES, np.iinfo(np.uint64).max, np.uint64)
    filled = np.zeros((n, PLACES), bool)
    filled[np.diff(first) == 0] = True
    flat = filled.reshape(-1)
    for step in range(PLACES):
        if not len(h):
            break
        at = owner * PLACES + place
        free = ~flat[at]  # a later step never beats an earlier one
        np.minimum.at(out, at[free], mix(h[free] ^ _SALTS[step]))
        flat[at[free]] = True
        on = ~filled.all(1)[owner]
        h, owner, width = h[on], owner[on], width[on]
        place = (place[on] + width) % PLACES
    out = out.reshape(n, PLACES)
    out[np.diff(first) == 0] = 0
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash per band and set: equal where all rows of the band are equal."""
    rows = signatures[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for i in range(ROWS):
        key = mix(key * _STEP ^ rows[:, :, i])
    return key.astype(np.int64)


def _features(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            h, first = shingle_sets(data, offsets, k)
            signature = super_minhash(h, first)
            size = np.diff(first)
            total = lambda x: np.diff(np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)])[first]).astype(np.int64)
            keys = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(signature).reshape(-1)), BANDS).cast(pa.list_(pa.int64()))
            small = np.ascontiguousarray(signature.astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(size), pa.array(total(mix(h))), pa.array(total(mix(h ^ _STEP))), keys,
                 pa.array([s.tobytes() for s in small], pa.binary()),
                 pa.array([parity_sketch(h[a:b]) for a, b in zip(first, first[1:])], pa.binary())],
                ["doc_id", "n_shingles", "f1", "f2", "bands", "signature", "sketch"])

    return run


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether signatures (one byte a place) agree as often as the similarity asks, less six standard deviations."""
    share = percent / 100
    least = PLACES * share - 6 * (PLACES * share * (1 - share)) ** 0.5
    return np.count_nonzero(x == y, axis=-1) >= least


def _comparable(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, PLACES)


def confirmed(documents: DataFrame, classes: DataFrame, pairs: DataFrame, k: int, percent: int) -> DataFrame:
    """Of pairs ``a``, ``b``, those whose whole sets are similar enough; signatures and sketches rule most others out."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(_alike(*(_matrix(batch.column(c)) for c in ("signature_a", "signature_b")), percent)))
            sketches = (batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "sizes"))
            yield batch.select(["a", "b"]).filter(pa.array([may_link(x, y, n, percent) for x, y, n in zip(*sketches)], pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = (np.frombuffer(s.as_buffer(), "<u8") for s in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def sided(table: DataFrame, side: str, *columns: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])

    known = ["signature", "sketch", "n_shingles"]
    likely = stored(pairs.join(sided(classes, "a", *known), "a").join(sided(classes, "b", *known), "b")
                    .select("a", "b", "signature_a", "signature_b", "sketch_a", "sketch_b",
                            (F.col("n_shingles_a") + F.col("n_shingles_b")).alias("sizes"))
                    .mapInArrow(sift, "a bigint, b bigint"), "likely-pairs")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(whole_sets(documents, wanted, k), "shingles")
    return stored(likely.join(sided(sets, "b", "shingles"), "b").join(sided(sets, "a", "shingles"), "a")
                  .select("a", "b", "shingles_a", "shingles_b").mapInArrow(compare, "a bigint, b bigint"), "links")


def joined(links: DataFrame) -> DataFrame:
    """Components of a graph of links: union-find within each batch of links, then over what the batches leave."""

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            root: dict[int, int] = {}

            def find(x: int) -> int:
                while root.setdefault(x, x) != x:
                    root[x] = x = root[root[x]]
                return x

            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                a, b = sorted((find(a), find(b)))
                root[b] = a
            yield pa.RecordBatch.from_pydict({"a": pa.array(root, pa.int64()), "b": pa.array(map(find, root), pa.int64())})

    return stored(connected_components(links.mapInArrow(unite, "a bigint, b bigint")), "components")


def _sketches_allow(sketches: pa.ChunkedArray, size: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether parity sketches allow the similarity of the sets ``a[i]`` and ``b[i]``; the wider one is folded."""
    raw = [np.frombuffer(s.as_buffer(), np.uint8) for s in sketches]
    width = np.fromiter(map(len, raw), np.int64, len(raw))
    narrow = np.minimum(width[a], width[b])
    differ = np.zeros(len(a), np.int64)
    for w in np.unique(narrow).tolist():
        here = narrow == w
        at_width = np.zeros((len(raw), w), np.uint8)
        for row in np.unique([a[here], b[here]]).tolist():
            sketch = raw[row]
            while len(sketch) > w:
                sketch = fold(sketch)
            at_width[row] = sketch
        differ[here] = np.bitwise_count(at_width[a[here]] ^ at_width[b[here]]).sum(1, dtype=np.int64)
    return (100 + percent) * differ <= (100 - percent) * (size[a] + size[b])


def _apart(percent: int):
    """Similar signatures of different components in each (key, i, j): between parts ``i`` and ``j``, or within one part."""

    def pairs(i: int, j: int, sketches: pa.ChunkedArray, part: np.ndarray, rep: np.ndarray, size: np.ndarray,
              component: np.ndarray, signature: np.ndarray) -> Iterator[np.ndarray]:
        left, right = np.flatnonzero(part == i), np.flatnonzero(part == j)
        for x in (left[at:at + 64] for at in range(0, len(left), 64)):
            low, high = np.minimum(size[x][:, None], size[right]), np.maximum(size[x][:, None], size[right])
            open_ = (component[x][:, None] != component[right]) & (100 * low >= percent * high)
            at, to = np.nonzero(open_)
            at, to = x[at], right[to]
            good = _alike(signature[at], signature[to], percent)
            at, to = at[good], to[good]
            good = _sketches_allow(sketches, size, at, to, percent) if len(at) else slice(0)
            yield np.sort(np.stack([rep[at[good]], rep[to[good]]]), axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; the one that a batch leaves open goes on in the next."""
        rest: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches(rest + [batch] if batch is not None else rest) if rest or batch is not None else None
            if rows is None or not rows.num_rows:
                continue
            names = ("key", "i", "j", "part", "rep", "n_shingles", "component")
            key, i, j, *columns = (rows[c].to_numpy() for c in names)
            columns.append(_matrix(rows["signature"]))
            new = np.flatnonzero((np.diff(key) != 0) | (np.diff(i) != 0) | (np.diff(j) != 0)) + 1
            cuts = [0, *new.tolist()] + ([rows.num_rows] if batch is None else [])
            found = [np.zeros((2, 0), np.int64)]
            for a, b in zip(cuts, cuts[1:]):
                found += pairs(i[a], j[a], rows["sketch"].slice(a, b - a), *(c[a:b] for c in columns))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], ["a", "b"])
            rest = rows.slice(cuts[-1]).to_batches()

    return run


def _candidates_apart(placed: DataFrame, groups: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Candidates that share a band but no component yet.

    The members of a band's largest component only meet the others, so the work grows with a group of copies and not
    with its square.  Long groups are dealt out by pairs of parts of about ``CHUNK`` members.
    """
    members = (placed.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
               .withColumn("component", F.coalesce("component", "rep")))
    parts = lambda n: F.ceil(n / CHUNK).cast("int")
    mixed = (members.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
             .agg(F.max_by("component", "n").alias("largest"), F.max("n").alias("n"), F.sum("n").alias("total"))
             .filter("total > n").select("key", "largest", parts(F.col("n")).alias("m"), parts(F.col("total") - F.col("n")).alias("r")))
    # Parts 0 to m - 1 hold the largest component, the next r parts all others.
    own = F.when(F.col("component") == F.col("largest"), F.pmod(F.xxhash64("rep"), "m")).otherwise(
        F.col("m") + F.pmod(F.xxhash64("rep"), "r")).cast("int")
    others = F.when(F.col("part") < F.col("m"), F.sequence("m", F.col("m") + F.col("r") - 1)).otherwise(
        F.sequence(F.lit(0), F.col("m") + F.col("r") - 1))
    return (members.join(mixed, "key").withColumn("part", own).withColumn("other", F.explode(others))
            .select("key", F.greatest("part", "other").alias("i"), F.least("part", "other").alias("j"), "part", "rep",
                    "n_shingles", "component")
            .join(classes.select(F.col("doc_id").alias("rep"), "signature", "sketch"), "rep")
            .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInArrow(_apart(percent), "a bigint, b bigint").distinct())


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets with 100 * intersection >= ``percent`` * union; keep one of each group.

    Words are in lower case (A-Z).  A document with fewer than ``shingle`` words has its whole sequence as its one
    shingle; one without words, or with a null text, has none and is linked with nothing.  Returns doc_id, n_shingles (set
    size), component_id (the smallest doc_id reachable by links, itself included) and kept (whether that is its own).

    All links are confirmed on whole sets.  Two documents of a similarity of 0.85 become candidates with a probability
    of 1 - 4e-7, of 0.8 with 1 - 5e-5.  Repeated rows are all returned.  Different texts should
    not share a ``doc_id``; where they do, links are confirmed on one of them.  Rows without ``doc_id`` stand alone, with a null component, and are kept.
    """
    features = stored(documents.select("doc_id", "text").mapInArrow(
        _features(shingle), "doc_id bigint, n_shingles bigint, f1 bigint, f2 bigint, bands array<bigint>, signature binary, "
        "sketch binary"), "signatures")
    same = ["f1", "f2", "n_shingles"]
    classes = stored(features.filter("n_shingles > 0 and doc_id is not null").groupBy(*same)
                     .agg(F.min(F.struct("doc_id", "bands", "signature", "sketch")).alias("r")).select(*same, "r.*"), "classes")
    placed = classes.select(F.explode("bands").alias("key"), F.col("doc_id").alias("rep"), "n_shingles")
    shared = (placed.groupBy("key").agg(F.min(F.struct("rep", "n_shingles")).alias("hub"), F.count("*").alias("members"))
              .filter("members > 1").select("key", "hub"))
    placed = stored(placed.join(shared, "key"), "shared-bands")
    with_hub = (placed.filter("rep <> hub.rep").filter(_comparable("n_shingles", "hub.n_shingles", percent))
                .select(F.col("hub.rep").alias("a"), F.col("rep").alias("b")).distinct())
    links = confirmed(documents, classes, with_hub, shingle, percent)
    groups = joined(links)
    more = confirmed(documents, classes, _candidates_apart(placed.drop("hub"), groups, classes, percent), shingle, percent)
    if not more.isEmpty():
        groups = joined(links.unionAll(more))

    named = classes.select(*same, F.col("doc_id").alias("node")).join(groups, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return (features.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))
