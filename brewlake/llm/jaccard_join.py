"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

Shingles have one order for all documents, rare ones first.  Two similar sets
must share a shingle among their first few, and share l of them if both
prefixes are l - 1 longer.  Documents whose prefix would meet many others take
longer prefixes and so need more shared shingles before they are compared.

Large groups of copies never expand into all their pairs.  Equal sets count
once.  Then each list of documents with a common prefix shingle is compared with
its most typical member, and only documents still apart after that are compared
with one another, most of them by a bound from small parity sketches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.components import connected_components
from brewlake.llm.storage import stored
from brewlake.llm.words import Words, mix, shingles, slices

BUCKETS = 1 << 20
PART = 1 << 12
LONGEST = 4
CHUNK = 1024


def bucket_totals(hashes: DataFrame) -> np.ndarray:
    """How many values fall into each of 2^20 buckets, from rows with ``part`` and ``counts`` (sums per task)."""

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(c.as_py(), "<i8") for c in rows["counts"]], axis=0)
        return pa.table({"part": rows["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    out = np.zeros(BUCKETS, np.int64)
    rows = hashes.groupBy("part").applyInArrow(add, "part int, counts binary").toArrow()  # 256 rows of fixed size
    for part, counts in zip(*rows.columns):
        out[part.as_py() * PART:][:PART] = np.frombuffer(counts.as_py(), "<i8")
    return out


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _bucket_rows(total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"part": np.arange(BUCKETS // PART, dtype=np.int32),
                                       "counts": [c.astype("<i8").tobytes() for c in total.reshape(-1, PART)]})


def _sets(data: np.ndarray, offsets: np.ndarray, k: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each document."""
    h, doc = shingles(Words(data, offsets), k)
    order = np.argsort(doc, kind="stable")
    return [np.unique(part) for part in np.split(h[order], np.searchsorted(doc[order], np.arange(1, len(offsets) - 1)))]


def parity_sketch(h: np.ndarray) -> bytes:
    """Parities of the numbers of shingles in buckets, as many or more as there are shingles.

    Two sets differ in at least as many shingles as their parities differ in.
    """
    width = max(64, 1 << max(len(h) - 1, 0).bit_length())
    odd = np.bincount((mix(h) & np.uint64(width - 1)).astype(np.int64), minlength=width).astype(np.uint8) & 1
    return np.packbits(odd).tobytes()


def fold(sketch: np.ndarray) -> np.ndarray:
    """Sketches with half as many buckets."""
    half = sketch.shape[-1] // 2
    return sketch[..., :half] ^ sketch[..., half:]


def _prefixes(k: int, percent: int, excess: np.ndarray):
    """Per document: set size, 128-bit fingerprint, sketch, rank and prefix.  ``excess``: documents expected per shingle."""
    level = np.where(excess > 0, np.log2(np.maximum(excess, 1)).astype(np.uint64) + np.uint64(1), np.uint64(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            out: dict = {"doc_id": rows.column("doc_id"), "n_shingles": [], "f1": [], "f2": [], "rank": [], "prefix": [],
                         "sketch": []}
            for h in _sets(data, offsets, k):
                n = len(h)
                bucket = _bucket(h)
                order = np.argsort((level[bucket] << np.uint64(58)) | (h >> np.uint64(6)), kind="stable")
                short = n - -(-percent * n // 100)
                met = float(excess[bucket[order[:short + 1]]].sum())
                need = min(1 + int(np.log2(1 + met / 64)), LONGEST, max(n - short, 1))
                common = int(999 * np.count_nonzero(excess[bucket] > 0) / max(n, 1))
                out["n_shingles"].append(n)
                out["f1"].append(int(mix(h).sum().astype(np.int64)))
                out["f2"].append(int(mix(h ^ np.uint64(0xA5A5A5A5)).sum().astype(np.int64)))
                out["rank"].append((999 - common << 44) + (n << 4) + need)
                out["sketch"].append(parity_sketch(h))
                out["prefix"].append(h[order[:short + need]].astype(np.int64))
            out["prefix"] = pa.array(out["prefix"], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(out)

    return run


def _size(rank: str) -> Column:
    return F.shiftright(F.col(rank), 4).bitwiseAND((1 << 40) - 1)


def _need(rank: str) -> Column:
    return F.col(rank).bitwiseAND(15)


def _comparable(percent: int) -> Column:
    """Sizes of ``rank_a`` and ``rank_b`` that allow the similarity."""
    return 100 * F.least(_size("rank_a"), _size("rank_b")) >= percent * F.greatest(_size("rank_a"), _size("rank_b"))


def may_link(a: bytes, b: bytes, sizes: int, percent: int) -> bool:
    """Whether two parity sketches allow the similarity of sets with ``sizes`` shingles together."""
    x, y = (np.frombuffer(s, np.uint8) for s in (a, b))
    while len(x) != len(y):
        x, y = (fold(x), y) if len(x) > len(y) else (x, fold(y))
    return (100 + percent) * int(np.bitwise_count(x ^ y).sum()) <= (100 - percent) * sizes


def _linked(documents: DataFrame, pairs: DataFrame, sketches: DataFrame, k: int, percent: int) -> DataFrame:
    """Of pairs ``a``, ``b``, those whose whole sets are similar enough; sketches rule most others out."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "sizes"))
            keep = [may_link(x, y, n, percent) for x, y, n in zip(*columns)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), "<u8") for s in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda df, s, c: df.select(F.col("doc_id").alias(s), F.col(c).alias(f"{c}_{s}"), F.col("n_shingles").alias(f"n_{s}"))
    likely = stored(pairs.select("a", "b").join(side(sketches, "a", "sketch"), "a").join(side(sketches, "b", "sketch"), "b")
                    .select("a", "b", "sketch_a", "sketch_b", (F.col("n_a") + F.col("n_b")).alias("sizes"))
                    .mapInArrow(sift, "a bigint, b bigint"), "likely-pairs")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(whole_sets(documents, wanted, k), "shingles")
    whole = lambda s: sets.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"set_{s}"))
    return stored(likely.join(whole("b"), "b").join(whole("a"), "a").select("a", "b", "set_a", "set_b")
                  .mapInArrow(compare, "a bigint, b bigint"), "links")


def whole_sets(documents: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """``shingles`` of the documents in ``wanted``; a table of bucket marks keeps most others out of the join."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total[_bucket(mix(batch.column("doc_id").to_numpy().astype(np.uint64)))] = 1
        yield _bucket_rows(total)

    marked = bucket_totals(wanted.mapInArrow(mark, "part int, counts binary")) > 0

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), 0).to_numpy().astype(np.uint64)
            yield batch.filter(pa.array(marked[_bucket(mix(ids))]))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(
                [s.astype("<u8").tobytes() for s in _sets(data, offsets, k)], pa.binary())], ["doc_id", "shingles"])

    found = documents.select("doc_id", "text").mapInArrow(pick, "doc_id bigint, text string")
    return (found.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .mapInArrow(build, "doc_id bigint, shingles binary"))


def _apart(percent: int):
    """Pairs of different components within each (token, i, j), as far as sizes and sketches allow a link."""

    def pairs(rows: pa.Table) -> tuple | None:
        rep, rank, component, chunk = (rows[c].to_numpy() for c in ("rep", "rank", "component", "chunk"))
        i, j = rows["i"][0].as_py(), rows["j"][0].as_py()
        left, right = np.flatnonzero(chunk == i), np.flatnonzero(chunk == j)
        size = rank >> 4 & (1 << 40) - 1
        raw = [np.frombuffer(x.as_buffer(), np.uint8) for chunked in rows["sketch"].chunks for x in chunked]
        width = np.fromiter(map(len, raw), np.int64, len(raw))
        at_width = {}  # sketches by width, with those of the next larger one folded
        for w in np.unique(np.concatenate([width, width // 2])).tolist():
            at_width[w] = np.zeros((len(raw), w), np.uint8)
            for row in np.flatnonzero((width == w) | (width == 2 * w)).tolist():
                at_width[w][row] = raw[row] if width[row] == w else fold(raw[row])
        found = []
        for x in left.tolist():
            y = right[right > x] if i == j else right
            y = y[(component[y] != component[x])
                  & (100 * np.minimum(size[x], size[y]) >= percent * np.maximum(size[x], size[y]))]
            differ = np.zeros(len(y), np.int64)
            for w in {int(width[x]), int(width[x]) // 2}:  # comparable sizes have equal or neighbouring widths
                here = np.minimum(width[y], width[x]) == w
                differ[here] = np.bitwise_count(at_width[w][y[here]] ^ at_width[w][x]).sum(1, dtype=np.int64)
            y = y[(100 + percent) * differ <= (100 - percent) * (size[x] + size[y])]
            if len(y):
                found.append((np.minimum(rep[x], rep[y]), np.maximum(rep[x], rep[y]),
                              np.minimum(rank[x] & 15, rank[y] & 15)))
        return tuple(map(np.concatenate, zip(*found))) if found else None

    def summed(found: list[tuple]) -> pa.RecordBatch:
        """One row for each pair, with the number of shingles at which it was found."""
        a, b, need = map(np.concatenate, zip(*found))
        order = np.lexsort((b, a))
        a, b, need = a[order], b[order], need[order]
        first = np.flatnonzero(np.insert((np.diff(a) != 0) | (np.diff(b) != 0), 0, True))
        shared = np.diff(np.append(first, len(a)))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (a[first], b[first], np.minimum.reduceat(need, first),
                                                                 shared)], ["a", "b", "need", "shared"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; one that a batch leaves open goes on in the next."""
        rest: pa.Table | None = None
        found: list[tuple] = []
        held = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            keys = np.stack([table[c].to_numpy() for c in ("token", "i", "j")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()]
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1 and (new := pairs(table.slice(a, b - a))):
                    found.append(new)
                    held += len(new[0])
                if held > 2_000_000:
                    yield summed(found)
                    found, held = [], 0
            rest = table.slice(cuts[-1]).combine_chunks()
        if rest is not None and rest.num_rows > 1 and (new := pairs(rest)):
            found.append(new)
        if found:
            yield summed(found)

    return run


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets with 100 * intersection >= ``percent`` * union.

    Words are in lower case (A-Z).  A document with fewer than ``shingle`` words has its whole sequence as its one
    shingle; one without words has none and is linked with nothing.  Returns doc_id, n_shingles (set size) and
    component_id (the smallest doc_id reachable by links, itself included).  Repeated rows are all returned; rows
    without ``doc_id`` stand alone, with a null component.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, data, offsets in slices(batches):
            total += np.bincount(_bucket(shingles(Words(data, offsets), shingle)[0]), minlength=BUCKETS)
        yield _bucket_rows(total)

    totals = bucket_totals(documents.select("text").mapInArrow(count, "part int, counts binary"))
    usual = totals.mean()
    excess = np.where(totals > usual + 6 * np.sqrt(usual) + 8, totals - usual, 0)

    features = stored(documents.select("doc_id", "text").mapInArrow(
        _prefixes(shingle, percent, excess),
        "doc_id bigint, n_shingles bigint, f1 bigint, f2 bigint, rank bigint, prefix array<bigint>, sketch binary"),
        "prefixes")
    classes = (features.filter("n_shingles > 0 and doc_id is not null").groupBy("f1", "f2", "n_shingles")
               .agg(F.min(F.struct("doc_id", "rank", "prefix")).alias("r")))
    by_token = Window.partitionBy("token").orderBy("rank", "rep")
    lists = stored(
        classes.select(F.explode("r.prefix").alias("token"), F.col("r.doc_id").alias("rep"), F.col("r.rank").alias("rank"))
        .withColumn("hub", F.first(F.struct("rep", "rank")).over(by_token))
        .withColumn("alone", F.lag("rep").over(by_token).isNull() & F.lead("rep").over(by_token).isNull())
        .filter("not alone").select("token", "rep", "rank", F.col("hub.rep").alias("hub"),
                                    F.col("hub.rank").alias("hub_rank")), "shared-prefixes")
    sketches = features.filter("doc_id is not null").select("doc_id", "sketch", "n_shingles").dropDuplicates(["doc_id"])

    enough = F.count("*") >= F.min("need")
    with_hub = (lists.filter("rep <> hub")
                .select(F.col("hub").alias("a"), F.col("rep").alias("b"), F.col("hub_rank").alias("rank_a"),
                        F.col("rank").alias("rank_b"), F.least(_need("rank"), _need("hub_rank")).alias("need"))
                .filter(_comparable(percent)).groupBy("a", "b").agg(enough.alias("enough")).filter("enough"))
    links = _linked(documents, with_hub, sketches, shingle, percent)
    groups = stored(connected_components(links), "components")

    placed = (lists.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
              .withColumn("component", F.coalesce("component", "rep")))
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_lists = stored(placed.join(mixed.filter("low <> high"), "token")
                        .select("token", "rep", "rank", "component", "hub"),
                        "open-lists")
    # Lists longer than CHUNK are split, and each pair of parts is a group of its own.
    chunked = (open_lists.withColumn("chunk", F.floor((F.row_number().over(by_token) - 1) / CHUNK).cast("int"))
               .withColumn("chunks", F.max("chunk").over(Window.partitionBy("token")) + 1)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
               .select("token", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"), "chunk",
                       "rep", "rank", "component", "hub"))
    pairs = (chunked.join(sketches.select(F.col("doc_id").alias("rep"), "sketch"), "rep")
             .repartition("hub", "i", "j")  # lists of one group of copies meet in a task, which sums up their pairs
             .select("token", "i", "j", "chunk", "rep", "rank", "component", "sketch")
             .sortWithinPartitions("token", "i", "j")
             .mapInArrow(_apart(percent), "a bigint, b bigint, need bigint, shared bigint")
             .groupBy("a", "b").agg((F.sum("shared") >= F.min("need")).alias("enough")).filter("enough"))
    more = _linked(documents, pairs, sketches, shingle, percent)
    if not more.isEmpty():
        groups = stored(connected_components(links.unionAll(more)), "components")

    members = classes.select("f1", "f2", "n_shingles", F.col("r.doc_id").alias("node")).join(groups, "node", "left")
    return (features.select("doc_id", "n_shingles", "f1", "f2").join(members, ["f1", "f2", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(),
                                                   F.coalesce("component", "node", "doc_id")).alias("component_id")))
