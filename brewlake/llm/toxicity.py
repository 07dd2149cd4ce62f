"""Toxic sentences, learned from labels on whole documents.

A document is a bag of sentences.  Each sentence has a probability of being
toxic, from the weights of its words and word beginnings, and a document is
toxic unless all its sentences are harmless (noisy-or).  Training by gradient
descent needs labels for documents only, yet the model points at sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.labelled import held_out, labelled_sample
from brewlake.llm.words import PUNCTUATION_GAPS, Words, slices

BEGINNINGS = (4, 5, 6)

_END = np.zeros(256, bool)
_END[[ord(c) for c in ".!?\n"]] = True


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offset of each sentence's start (and the end of the text), and of each document's first sentence."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:] = _END[data]
    cut[offsets] = True
    start = np.flatnonzero(cut)
    return start, np.searchsorted(start, offsets)


def _features(data: np.ndarray, offsets: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and of their first bytes, with the sentence of each."""
    words = Words(data, offsets, gaps=PUNCTUATION_GAPS)
    sentence = np.searchsorted(start, words.start, "right") - 1
    hashes, owners = [words.hash], [sentence]
    for n in BEGINNINGS:
        longer = words.end - words.start > n
        at = words.start[longer]
        hashes.append(words.spans(at, at + n) ^ np.uint64(n))
        owners.append(sentence[longer])
    return np.concatenate(hashes), np.concatenate(owners)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features in ``known`` (sorted hashes); all others weigh nothing."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each sentence's probability, the sentences' starts and each document's first sentence."""
        start, first = _sentences(data, offsets)
        logits = np.full(max(len(start) - 1, 0), self.bias)
        if len(self.known):
            hashes, owner = _features(data, offsets, start)
            seen = np.zeros(1 << 16, bool)
            seen[self.known >> np.uint64(48)] = True
            maybe = seen[hashes >> np.uint64(48)]
            hashes, owner = hashes[maybe], owner[maybe]
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            hit = self.known[at] == hashes
            logits += np.bincount(owner[hit], self.weights[at[hit]], len(logits))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30))), start, first


def noisy_or(probabilities: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability that at least one sentence of each document is toxic; 0 for a document without sentences."""
    sums = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(probabilities, 1 - 1e-12)))])
    return -np.expm1(np.minimum(sums[first[1:]] - sums[first[:-1]], 0))


def train(texts: pa.Table, min_documents: int = 4, steps: int = 600, rate: float = 0.1,
          decay: float = 1e-5) -> ToxicityModel:
    """Fit on a table of ``text`` and ``label`` (1: toxic).

    Features are those in at least ``min_documents`` toxic documents and at least five times as common there as in
    the others.  Without any, the model scores every sentence as harmless.
    """
    hashes, sentences, docs, labels, owner = [], [], [], [], []
    n_docs = n_sentences = 0
    for rows, data, offsets in slices(iter(texts.combine_chunks().to_batches())):
        start, first = _sentences(data, offsets)
        h, s = _features(data, offsets, start)
        doc = np.repeat(np.arange(rows.num_rows), np.diff(first))
        hashes.append(h)
        sentences.append(s + n_sentences)
        docs.append(doc[s] + n_docs)
        owner.append(doc + n_docs)
        labels.append(rows.column("label").to_numpy())
        n_docs, n_sentences = n_docs + rows.num_rows, n_sentences + len(doc)
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -12.0)
    if not n_sentences or not (y := np.concatenate(labels).astype(float)).any():
        return nothing
    h, s, d, owner = map(np.concatenate, (hashes, sentences, docs, owner))
    known, feature = np.unique(h, return_inverse=True)
    pair = np.unique(feature * n_docs + d)
    toxic = np.bincount(pair // n_docs, y[pair % n_docs], len(known))
    clean = np.bincount(pair // n_docs, 1 - y[pair % n_docs], len(known))
    good = (toxic >= min_documents) & (toxic * max((1 - y).sum(), 1) >= 5 * clean * y.sum())
    if not good.any():
        return nothing
    new_id = np.cumsum(good) - 1
    keep = good[feature]
    active, s = np.unique(s[keep], return_inverse=True)  # the other sentences have the bias alone
    feature, doc = new_id[feature[keep]], owner[active]
    plain = np.bincount(owner, minlength=n_docs) - np.bincount(doc, minlength=n_docs)
    weights, bias = np.zeros(int(good.sum())), -5.0
    moments = np.zeros((2, len(weights) + 1))
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(s, weights[feature], len(active)), -30, 30)))
        p0 = 1 / (1 + np.exp(-np.clip(bias, -30, 30)))
        harmless = np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), n_docs) + plain * np.log1p(-p0)
        pull = np.where(y == 1, 1 - 1 / np.clip(-np.expm1(harmless), 1e-9, 1), 1.0)
        slope = p * pull[doc]  # gradient of the log loss by each active sentence's logit
        grad = np.append(np.bincount(feature, slope[s], len(weights)), slope.sum() + (p0 * pull * plain).sum()) / n_docs
        grad[:-1] += decay * weights
        moments = np.array([0.9, 0.99])[:, None] * moments + np.array([[0.1], [0.01]]) * np.stack([grad, grad ** 2])
        move = rate * moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(known[good], weights, float(bias))


def score_documents(documents: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 5,
                    threshold: float = 0.5, sample: int = 6_000) -> DataFrame:
    """Score every whole text by a model of ``labels.<label>``, fitted on at most ``sample`` labelled documents.

    Returns doc_id, held_out (never learned from), score (probability that some sentence is toxic), predicted (1 from
    ``threshold`` on) and sentences (those that reach ``threshold`` by themselves).  Null and empty texts have no
    sentence and score 0.
    """
    model = train(labelled_sample(documents, labels, label, folds, sample))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            p, start, first = model.sentence_scores(data, offsets)
            toxic: list[list[str]] = [[] for _ in range(rows.num_rows)]
            for i in np.flatnonzero(p >= threshold).tolist():
                doc = int(np.searchsorted(first, i, "right")) - 1
                toxic[doc].append(data[start[i]:start[i + 1]].tobytes().decode("utf-8", "replace").strip())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(noisy_or(p, first)), pa.array(toxic, pa.list_(pa.string()))],
                ["doc_id", "score", "sentences"])

    return (documents.select("doc_id", "text")
            .mapInArrow(score, "doc_id bigint, score double, sentences array<string>")
            .select("doc_id", held_out(folds).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted"), "sentences"))
