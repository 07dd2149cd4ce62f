"""Ranked search for documents by their terms, over bit-sliced Bloom signatures.

An index holds documents in blocks.  Each block has a table of bits with one
column per document.  A term sets bits of its document in three of the rows, and
again in others for occurring twice, four and eight times.  Where all rows of a
term have a document's bit, the document may hold the term; where one is
missing, it can't.  The sum of what all these terms could be worth bounds a
document's score from above.  Only documents whose bound reaches the worst score
that still counts are scored by their text.  No document is left out otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.words import PUNCTUATION_GAPS, Words, mix, slices, text_buffer

TIMES = np.array([1, 2, 4, 8])
ROWS_PER_TERM = 3
BITS_PER_TERM = 8
BLOCK_DOCUMENTS = 512
_SALTS = mix(np.arange(1, len(TIMES) * ROWS_PER_TERM + 1, dtype=np.uint64)).reshape(len(TIMES), ROWS_PER_TERM)

INDEX = "doc_ids array<bigint>, n_terms array<bigint>, slices binary, texts array<string>, terms binary, frequencies binary"


def _rows_of(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The signature rows of each term for one level of occurrence."""
    return (mix(terms[:, None] ^ _SALTS[level]) % np.uint64(width)).astype(np.int64)


def _blocks(size: np.ndarray) -> Iterator[np.ndarray]:
    """Documents dealt into blocks of similar numbers of terms, so that short ones don't take the room of long ones."""
    kind = np.log2(size + 1).astype(np.int64) // 2
    for k in np.unique(kind):
        members = np.flatnonzero(kind == k)
        yield from (members[at:at + BLOCK_DOCUMENTS] for at in range(0, len(members), BLOCK_DOCUMENTS))


def build_index(documents: DataFrame) -> DataFrame:
    """Signature blocks of all documents, to be written once and searched many times.

    Terms are runs of ASCII letters, digits and characters outside ASCII; A-Z count as a-z.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            words = Words(data, offsets, gaps=PUNCTUATION_GAPS)
            doc, n_terms = words.doc(), np.diff(words.first)
            order = np.lexsort((words.hash, doc))
            doc, term = doc[order], words.hash[order]
            new = np.flatnonzero(np.insert((np.diff(doc) != 0) | (term[1:] != term[:-1]), 0, True)[:len(doc)])
            times = np.diff(np.append(new, len(doc)))
            doc, term = doc[new], term[new]
            size = np.bincount(doc, np.searchsorted(TIMES, times, "right"), len(rows)).astype(np.int64)
            for members in _blocks(size):
                column = np.full(len(rows), -1)
                column[members] = np.arange(len(members))
                here = column[doc] >= 0
                at, held, often = column[doc[here]], term[here], times[here]
                bits = np.zeros((max(64, BITS_PER_TERM * int(size[members].max())), len(members)), bool)
                for level, least in enumerate(TIMES):
                    enough = often >= least
                    bits[_rows_of(held[enough], level, len(bits)), at[enough][:, None]] = True
                terms, frequencies = np.unique(held, return_counts=True)
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), values)
                ids, texts = (rows.column(c).take(pa.array(members)) for c in ("doc_id", "text"))
                yield pa.RecordBatch.from_arrays(
                    [one(ids.cast(pa.int64())), one(pa.array(n_terms[members])), pa.array([np.packbits(bits, axis=1).tobytes()]),
                     one(texts), pa.array([terms.tobytes()], pa.binary()), pa.array([frequencies.astype("<i8").tobytes()])],
                    ["doc_ids", "n_terms", "slices", "texts", "terms", "frequencies"])

    return documents.select("doc_id", "text").mapInArrow(run, INDEX)


class Queries:
    """The distinct terms of some items: ``terms`` sorted, and the places in it of each item's terms, item by item."""

    def __init__(self, ids: list, texts: pa.Array):
        known: dict = {}
        row_item = np.array([known.setdefault(i, len(known)) for i in ids], np.int64)
        words = Words(*text_buffer(texts), gaps=PUNCTUATION_GAPS)
        self.terms, place = np.unique(words.hash, return_inverse=True)
        pairs = np.unique(np.stack([row_item[words.doc()], place]), axis=1) if len(words) else np.zeros((2, 0), np.int64)
        asked, self.first = np.unique(pairs[0], return_index=True)
        self.ids, self.of_item = [list(known)[i] for i in asked], pairs[1]

    def per_item(self, values: np.ndarray) -> np.ndarray:
        """Sums over each item's terms of ``values``, which has a row for each term."""
        return np.add.reduceat(values[self.of_item], self.first, axis=0)


def corpus_statistics(index: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms with repeats, and how many documents hold each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            n = batch.column("n_terms").flatten().to_numpy()
            total[-2:] += np.count_nonzero(n), n.sum()
            for held, frequencies in zip(batch.column("terms"), batch.column("frequencies")):
                held, frequencies = np.frombuffer(held.as_buffer(), "<u8"), np.frombuffer(frequencies.as_buffer(), "<i8")
                at = np.searchsorted(held, terms)
                found = np.flatnonzero(np.append(held, 0)[at] == terms) if len(held) else np.zeros(0, np.int64)
                found = found[at[found] < len(held)]
                total[found] += frequencies[at[found]]
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "n": total})

    sums = (index.select("n_terms", "terms", "frequencies").mapInArrow(run, "at bigint, n bigint")
            .groupBy("at").agg(F.sum("n").alias("n")).toArrow())  # one row for each term asked for
    out = np.zeros(len(terms) + 2, np.int64)
    out[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return int(out[-2]), int(out[-1]), out[:-2]


def _worth(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + 20 * length)


def _search(queries: Queries, weight: np.ndarray, documents: int, all_terms: int, k: int):
    def bounds(slices_: bytes, n_terms: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The most that each document can score for each item."""
        bits = np.frombuffer(slices_, np.uint8).reshape(-1, -(-len(n_terms) // 8))
        level = np.zeros((len(queries.terms), len(n_terms)), np.int64)
        may = np.uint8(255)
        for i in range(len(TIMES)):
            may = may & np.bitwise_and.reduce(bits[_rows_of(queries.terms, i, len(bits))], axis=1)
            level += np.unpackbits(may, axis=1, count=len(n_terms))
        most = np.append(TIMES[1:] - 1, np.iinfo(np.int32).max)
        worth = np.stack([np.zeros_like(length), *(_worth(np.minimum(times, n_terms), length) for times in most)])
        return queries.per_item(weight[:, None] * worth[level, np.arange(len(n_terms))])

    def scores(texts: pa.Array, length: np.ndarray) -> np.ndarray:
        words = Words(*text_buffer(texts), gaps=PUNCTUATION_GAPS)
        at = np.minimum(np.searchsorted(queries.terms, words.hash), len(queries.terms) - 1)
        asked = queries.terms[at] == words.hash
        times = np.bincount(at[asked] * len(texts) + words.doc()[asked], minlength=len(queries.terms) * len(texts))
        return queries.per_item(weight[:, None] * _worth(times.reshape(-1, len(texts)), length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(queries.ids), k), np.int64)
        best_id = np.full_like(best, np.iinfo(np.int64).max)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, n_terms, texts = (batch.column(c)[row].values for c in ("doc_ids", "n_terms", "texts"))
                named = ids.is_valid().to_numpy(zero_copy_only=False)
                n_terms, ids = n_terms.to_numpy(), ids.fill_null(0).to_numpy()
                length = 50 + 50 * n_terms * documents // max(all_terms, 1)
                bound = bounds(batch.column("slices")[row].as_buffer(), n_terms, length)
                open_ = (bound > 0) & (bound >= best[:, -1:]) & named
                column = np.flatnonzero(open_.any(0))
                if not len(column):
                    continue
                score = np.where(open_[:, column], scores(texts.take(pa.array(column)), length[column]), 0)
                item = np.flatnonzero((score >= np.maximum(best[:, -1:], 1)).any(1))
                both = np.concatenate([best[item], score[item]], axis=1)
                both_id = np.concatenate([best_id[item], np.broadcast_to(ids[column], score[item].shape)], axis=1)
                order = np.lexsort((both_id, -both), axis=1)[:, :k]
                best[item], best_id[item] = np.take_along_axis(both, order, 1), np.take_along_axis(both_id, order, 1)
        item, rank = np.nonzero(best)
        yield pa.RecordBatch.from_pydict({"item": item, "doc_id": best_id[item, rank], "score": best[item, rank]})

    return run


def search(index: DataFrame, items: DataFrame, k: int = 50, items_at_once: int = 500) -> DataFrame:
    """The ``k`` best documents of an index for each item: item_id, rank (from 1), doc_id, score.

    Rare terms weigh more, repeats add less and less, and long documents need more of them.  Only scores above 0 are
    listed; equal ones are ranked by ``doc_id``.  Rows that share an ``item_id`` are one item; one without terms finds
    nothing.  Null texts have no terms.  Repeated documents are ranked one by one; those without ``doc_id`` count for
    the weights only.  Tasks hold the terms of about ``items_at_once`` items, and more items take more passes.
    """
    spark = index.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    groups = -(-items.count() // items_at_once) or 1

    def find(group: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).select("item_id", "text").toArrow()
        queries = Queries(rows["item_id"].to_pylist(), rows["text"].combine_chunks())
        if not queries.ids:
            return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
        documents, all_terms, holders = corpus_statistics(index, queries.terms)
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"item bigint, item_id {kind}")
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        return (index.select("doc_ids", "n_terms", "slices", "texts")
                .mapInArrow(_search(queries, weight, documents, all_terms, k), "item bigint, doc_id bigint, score bigint")
                .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                .join(F.broadcast(names), "item")  # at most ``items_at_once`` rows
                .select("item_id", "rank", "doc_id", "score"))

    return reduce(DataFrame.unionAll, map(find, range(groups)))
