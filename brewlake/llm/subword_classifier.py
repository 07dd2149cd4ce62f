"""Document classifier on learned subword embeddings.

Every word, pair of neighbouring words and run of four bytes of a text has a
learned vector, found by hashing; pairs of equal words share one.  A document is the mean of its vectors, and a
softmax layer turns it into class probabilities.  Vectors and layer are trained
together by stochastic gradient descent.  For scoring, vectors and layer reduce
to one number per hash bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.labelled import held_out, labelled_sample
from brewlake.llm.words import Words, shingles, slices

BUCKET_BITS = 17
GRAM = 4
SAME_TWICE = np.uint64(0x5DEECE66D1234567)  # stands for every pair of equal words


def _features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of words, word pairs and byte runs, each with the offset of every document's first one."""
    words = Words(data, offsets, lower=False)
    pairs, doc = shingles(words, 2)
    whole = np.arange(len(doc)) < len(doc) - np.count_nonzero(np.diff(words.first) == 1)  # no single words
    pairs, doc = pairs[whole], doc[whole]
    at = words.first[doc] + np.arange(len(doc)) - np.searchsorted(doc, doc)
    pairs[words.hash[at] == words.hash[at + 1]] = SAME_TWICE
    n = len(offsets) - 1
    start = np.arange(max(len(data) - GRAM + 1, 0))
    owner = np.repeat(np.arange(n), np.diff(offsets))
    start = start[owner[:len(start)] == owner[GRAM - 1:GRAM - 1 + len(start)]]
    grams = words.spans(start, start + GRAM)
    firsts = (words.first, np.searchsorted(doc, np.arange(n + 1)), np.searchsorted(start, offsets))
    shift = np.uint64(64 - BUCKET_BITS)
    return [((h >> shift).astype(np.int64), first) for h, first in zip((words.hash, pairs, grams), firsts)]


@dataclass(frozen=True)
class SubwordClassifier:
    """``weights``: each bucket's vector times the difference of the two classes' softmax weights."""

    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each document; one without features gets the bias alone."""
        total = np.zeros(len(offsets) - 1)
        count = np.zeros(len(offsets) - 1)
        for buckets, first in _features(data, offsets):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
            total += sums[first[1:]] - sums[first[:-1]]
            count += np.diff(first)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(texts: pa.Table, dim: int = 8, epochs: int = 4, batch: int = 32, rate: float = 0.6,
          seed: int = 7) -> SubwordClassifier:
    """Fit on a table of ``text`` and ``label``; with one class or none, every score is that class's share."""
    ids, counts, sizes, labels = [], [], [], []
    for rows, data, offsets in slices(iter(texts.combine_chunks().to_batches())):
        parts = _features(data, offsets)
        for d in range(rows.num_rows):
            own, n = np.unique(np.concatenate([b[first[d]:first[d + 1]] for b, first in parts]), return_counts=True)
            ids.append(own)
            counts.append((n / max(n.sum(), 1)).astype(np.float32))
            sizes.append(len(own))
        labels.append(rows.column("label").to_numpy())
    y = np.concatenate(labels).astype(np.float32) if labels else np.zeros(0, np.float32)
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(share / (1 - share)))
    if not 0 < y.sum() < len(y):
        return SubwordClassifier(np.zeros(1 << BUCKET_BITS, np.float32), bias)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / dim, (1 << BUCKET_BITS, dim)).astype(np.float32)
    layer = np.zeros((dim, 2), np.float32)
    offset = np.array([0, bias], np.float32)
    squares, layer_squares = np.full(1 << BUCKET_BITS, 1e-8, np.float32), np.float32(1e-8)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            docs = order[at:at + batch]
            own = np.concatenate([ids[d] for d in docs])
            weight = np.concatenate([counts[d] for d in docs])
            row = np.repeat(np.arange(len(docs)), [sizes[d] for d in docs])
            mean = np.stack([np.bincount(row, vectors[own, k] * weight, len(docs)) for k in range(dim)], 1)
            logits = mean @ layer + offset
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(docs)), y[docs].astype(int)] -= 1  # gradient of the log loss by the logits
            back = (p @ layer.T).astype(np.float32)
            touched, place = np.unique(own, return_inverse=True)
            step = np.stack([np.bincount(place, back[row, k] * weight, len(touched)) for k in range(dim)], 1)
            squares[touched] += (step ** 2).mean(1)
            vectors[touched] -= rate * 0.1 * step / np.sqrt(squares[touched])[:, None]
            grad = mean.T @ p / len(docs)
            layer_squares += (grad ** 2).mean()
            layer -= (rate * grad / np.sqrt(layer_squares)).astype(np.float32)
            offset -= (0.05 * p.mean(0)).astype(np.float32)
    difference = layer[:, 1] - layer[:, 0]
    return SubwordClassifier((vectors @ difference).astype(np.float32), float(offset[1] - offset[0]))


def score_documents(documents: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 5,
                    threshold: float = 0.3, sample: int = 3_000) -> DataFrame:
    """Score every whole text by a model of ``labels.<label>``, fitted on at most ``sample`` labelled documents.

    Returns doc_id, held_out (never learned from), score (probability of label 1) and predicted (1 from
    ``threshold`` on).  Null and empty texts get the score of a text without features.
    """
    model = train(labelled_sample(documents, labels, label, folds, sample))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(model.score(data, offsets))],
                                             ["doc_id", "score"])

    return (documents.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
            .select("doc_id", held_out(folds).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
