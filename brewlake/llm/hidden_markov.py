"""Language model with hidden states: a text's words come from states that follow one another.

A state emits word classes: frequent words by hash, other words by their ending,
and one class for words seen at most once.  Inside a class, words are as likely
as they are frequent.  The corpus is first written as blocks of documents with
word numbers in place of text, so that each block meets the corpus counts of
its own words only and no task needs the whole vocabulary.  Baum-Welch counts
are summed over all blocks; the scaled forward recursion then gives the exact
likelihood of each text, however long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.storage import stored
from brewlake.llm.words import Words, mix, slices

END = np.uint64(0x1D8E4E27C47D124F)  # the token after every text's last word
SLOTS, ENDINGS = 4096, 1024
CLASSES = 1 + SLOTS + ENDINGS
RARE = 0
BLOCK_BYTES = 32 << 20
GROUP_TOKENS = 100_000


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpack(data: pa.Scalar, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data.as_py()), kind)


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: numbers of their words in the block's own list, with training counts and marks."""
    rows, hashes, marks, numbers, size, seq = [], [], [], [], 0, 0

    def block() -> pa.RecordBatch:
        distinct, one, merged = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        parts = np.split(merged.astype("<u4"), np.cumsum([len(h) for h in hashes])[:-1])
        number = np.concatenate([part[n] for part, n in zip(parts, numbers)])
        n_tokens = np.concatenate([n for _, n in rows])
        held = np.concatenate([b.column("held_out").to_numpy(zero_copy_only=False) for b, _ in rows])
        seen = number[~np.repeat(held, n_tokens)]
        return pa.RecordBatch.from_pydict({
            "block": pa.array([(rows[0][0].column("part")[0].as_py() << 32) + seq], pa.int64()),
            "doc_ids": pa.array([[x for b, _ in rows for x in b.column("doc_id").to_pylist()]], pa.list_(pa.int64())),
            "held_out": pa.array([held.tolist()], pa.list_(pa.bool_())),
            "n_tokens": pa.array([n_tokens], pa.list_(pa.int64())), "train_tokens": pa.array([len(seen)], pa.int64()),
            "numbers": [_pack(number)], "marks": [_pack(np.concatenate(marks)[one])],
            "words": [distinct.astype("<u8").tobytes()],
            "counts": [_pack(np.bincount(seen, minlength=len(distinct)).astype("<u4"))]})

    for batch, data, offsets in slices(batches):
        words = Words(data, offsets)
        ending = words.spans(np.maximum(words.end - 3, words.start), words.end) % np.uint64(ENDINGS)
        mark = (words.hash % np.uint64(SLOTS) * np.uint64(ENDINGS) + ending).astype("<u4")
        # Each slice keeps its distinct words, so a block never sorts all its tokens at once, and no texts.
        distinct, one, number = np.unique(np.insert(words.hash, words.first[1:], END), return_index=True, return_inverse=True)
        hashes.append(distinct)
        marks.append(np.insert(mark, words.first[1:], 0)[one])
        numbers.append(number.astype("<u4"))
        rows.append((batch.select(["doc_id", "held_out", "part"]), np.diff(words.first) + 1))
        size += len(data)
        if size >= BLOCK_BYTES:
            yield block()
            rows, hashes, marks, numbers, size, seq = [], [], [], [], 0, seq + 1
    if rows:
        yield block()


BLOCKS = ("block bigint, doc_ids array<bigint>, held_out array<boolean>, n_tokens array<bigint>, train_tokens bigint, "
          "numbers binary, marks binary, words binary, counts binary")


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, words, counts in zip(*batch.columns):
            word, count = np.frombuffer(words.as_py(), "<i8"), _unpack(counts, "<u4")
            for at in range(0, len(word), 1 << 17):
                part = slice(at, at + (1 << 17))
                yield pa.RecordBatch.from_pydict({
                    "block": np.full(len(word[part]), block.as_py()), "word": word[part],
                    "number": np.arange(at, at + len(word[part]), dtype=np.int32), "count": count[part].astype(np.int64)})


def _block_counts(rows: pa.Table) -> pa.Table:
    """Corpus counts of a block's words in their order, and how many known words it is the first block to hold."""
    total, count = np.zeros(rows.num_rows, "<u8"), rows["total"].to_numpy()
    total[rows["number"].to_numpy()] = count
    first = rows["first"].to_numpy()
    return pa.table({"block": rows["block"][:1], "totals": pa.array([_pack(total)], pa.binary()),
                     "known": [int((first & (count > 0)).sum())], "once": [int((first & (count == 1)).sum())]})


def _with_classes(train_tokens: int):
    """Turn word numbers into word classes, with each document's sums over its words."""
    frequent = max(2.0, train_tokens * 1e-5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, held, n_tokens, numbers, marks, totals = (c[row] for c in batch.columns)
                count, mark = _unpack(totals, "<u8").astype(np.int64), _unpack(marks, "<u4")
                kind = np.where(count >= frequent, 1 + mark // ENDINGS, 1 + SLOTS + mark % ENDINGS)
                kind[count <= 1] = RARE
                number, n = _unpack(numbers, "<u4"), n_tokens.values.to_numpy()
                first = np.cumsum(n) - n
                sums = lambda x: np.add.reduceat(x[number], first)
                yield pa.RecordBatch.from_pydict({
                    "doc_ids": [ids.as_py()], "held_out": [held.as_py()], "n_tokens": [n],
                    "n_known": [sums((count > 0).astype(np.int64))], "n_once": [sums((count == 1).astype(np.int64))],
                    "smoothed": [sums(np.log10(count + 0.1))], "inside": [sums(np.log10(np.maximum(count, 1)))],
                    "classes": [_pack(kind.astype("<u2")[number])]})

    return run


SEQUENCES = ("doc_ids array<bigint>, held_out array<boolean>, n_tokens array<bigint>, n_known array<bigint>, "
             "n_once array<bigint>, smoothed array<double>, inside array<double>, classes binary")


@dataclass
class HiddenMarkovModel:
    """Start (K), transition (K x K) and emission (K x classes) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def _groups(self, classes: np.ndarray, n_tokens: np.ndarray):
        """Documents of similar length together, their tokens by place and then by document."""
        order = np.argsort(-n_tokens, kind="stable")
        first = np.cumsum(n_tokens) - n_tokens
        group = np.cumsum(n_tokens[order]) // GROUP_TOKENS
        for docs in np.split(order, np.flatnonzero(np.diff(group)) + 1):
            n = n_tokens[docs]
            active = np.searchsorted(-n, -np.arange(n[0]), "left")  # documents longer than each place
            place = np.repeat(np.arange(n[0]), active)
            begin = np.cumsum(active) - active
            token = first[docs][np.arange(len(place)) - begin[place]] + place
            yield docs, active, begin, classes[token]

    def _forward(self, active, begin, likely):
        """Scaled state probabilities of each token and the scales, whose product is the likelihood."""
        state, scale = np.empty_like(likely), np.empty(len(likely))
        for t, (n, b) in enumerate(zip(active.tolist(), begin.tolist())):
            now = self.start * likely[:n] if t == 0 else (last[:n] @ self.move) * likely[b:b + n]
            total = now.sum(1)
            last = now / total[:, None]
            state[b:b + n], scale[b:b + n] = last, total
        return state, scale

    def log10_likelihood(self, classes: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Of the class sequence of each document."""
        out = np.zeros(len(n_tokens))
        for docs, active, begin, x in self._groups(classes, n_tokens):
            _, scale = self._forward(active, begin, self.emit.T[x])
            doc = np.arange(len(x)) - np.repeat(begin, active)
            out[docs] = np.bincount(doc, np.log10(scale), len(docs))
        return out

    def expected_counts(self, classes: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Expected starts, moves and emissions over documents, as a K x (1 + K + classes) table."""
        k = len(self.start)
        out = np.zeros((k, 1 + k + self.emit.shape[1]))
        for docs, active, begin, x in self._groups(classes, n_tokens):
            likely = self.emit.T[x]
            state, scale = self._forward(active, begin, likely)
            later = np.ones((len(docs), k))
            share = np.empty_like(state)
            for t in range(len(active) - 1, -1, -1):
                n, b = int(active[t]), int(begin[t])
                share[b:b + n] = state[b:b + n] * later[:n]
                if t:
                    ahead = likely[b:b + n] * later[:n] / scale[b:b + n, None]
                    before = state[begin[t - 1]:begin[t - 1] + n]
                    out[:, 1:1 + k] += self.move * (before.T @ ahead)
                    later[:n] = ahead @ self.move.T
            out[:, 0] += share[:len(docs)].sum(0)
            for s in range(k):
                out[s, 1 + k:] += np.bincount(x, share[:, s], self.emit.shape[1])
        return out

    @staticmethod
    def from_counts(counts: np.ndarray) -> HiddenMarkovModel:
        """Probabilities from expected counts; emissions lean a little on the classes' overall shares."""
        k = len(counts)
        start, move, emit = counts[:, 0] + 0.1, counts[:, 1:1 + k] + 0.1, counts[:, 1 + k:]
        overall = emit.sum(0) + 1e-3
        emit = emit + 50 * overall / overall.sum()
        return HiddenMarkovModel(start / start.sum(), move / move.sum(1, keepdims=True),
                                 emit / emit.sum(1, keepdims=True))


def _training(row: dict[str, pa.Scalar], one_in: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes and lengths of the documents of a block that are learned from, or of one in so many by hash of their id."""
    n, used = row["n_tokens"].values.to_numpy(), ~row["held_out"].values.to_numpy(zero_copy_only=False)
    if one_in > 1:
        used &= mix(row["doc_ids"].values.fill_null(0).to_numpy().astype(np.uint64)) % np.uint64(one_in) == 0
    return _unpack(row["classes"], "<u2")[np.repeat(used, n)], n[used]


def _random_model(states: int) -> HiddenMarkovModel:
    """States that tend to last and emit the classes in shares of their own, the same for every corpus."""
    rng = np.random.default_rng(11)
    emit = rng.uniform(0.3, 1.7, (states, CLASSES))
    move = np.full((states, states), 0.02 / max(states - 1, 1))
    np.fill_diagonal(move, 0.98)
    return HiddenMarkovModel(np.full(states, 1 / states), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def _baum_welch(sequences: DataFrame, model: HiddenMarkovModel, one_in: int = 1) -> np.ndarray:
    """Expected counts over all training documents, or one in so many: summed in each task, then over the tasks."""
    width = 1 + len(model.start) + CLASSES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.start), width))
        for batch in batches:
            for row in range(batch.num_rows):
                classes, n = _training({c: batch.column(c)[row] for c in batch.schema.names}, one_in)
                if len(n):
                    total += model.expected_counts(classes, n)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": cell, "n": total.reshape(-1)[cell]})

    out = np.zeros(len(model.start) * width)
    sums = (sequences.select("doc_ids", "held_out", "n_tokens", "classes").mapInArrow(run, "cell bigint, n double")
            .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())  # at most states x classes rows
    out[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return out.reshape(len(model.start), width)


def score_documents(documents: DataFrame, held_out, states: int = 8, rounds: int = 3, early_rounds: int = 12,
                    early_share: int = 16) -> DataFrame:
    """Log10 probability of every whole text, learned from the documents for which ``held_out`` is false.

    Tokens are words in lower case (A-Z) and one end after each text; null and empty texts have the end alone.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (add-0.1 smoothed
    word frequencies) and score (the hidden Markov model).  Both count all unseen words as one.  Repeated rows are scored one by one.

    Training starts from the same random model for every corpus.  ``early_rounds`` passes shape the states on one in
    ``early_share`` documents, picked by hash of their id from all of the corpus; ``rounds`` passes over all documents
    follow.  So the order of the rows makes no difference.
    """
    blocks = stored(documents.select("doc_id", "text", held_out.alias("held_out"), F.spark_partition_id().alias("part"))
                    .mapInArrow(_number_words, BLOCKS), "word-numbers")
    train_tokens = blocks.agg(F.coalesce(F.sum("train_tokens"), F.lit(0))).first()[0]
    same_word = Window.partitionBy("word").orderBy("block")
    totals = stored(
        blocks.select("block", "words", "counts")
        .mapInArrow(_word_rows, "block bigint, word bigint, number int, count bigint")
        .withColumn("total", F.sum("count").over(same_word.rowsBetween(Window.unboundedPreceding,
                                                                       Window.unboundedFollowing)))
        .withColumn("first", F.row_number().over(same_word) == 1)
        .select("block", "number", "total", "first")
        .groupBy("block").applyInArrow(_block_counts, "block bigint, totals binary, known bigint, once bigint"), "totals")
    known, once = totals.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("once"), F.lit(0))).first()
    sequences = stored(blocks.join(totals, "block")
                       .select("doc_ids", "held_out", "n_tokens", "numbers", "marks", "totals")
                       .mapInArrow(_with_classes(train_tokens), SEQUENCES), "word-classes")
    model = _random_model(states)
    for _ in range(early_rounds):
        counts = _baum_welch(sequences, model, early_share)
        if not counts.any():
            break
        model = HiddenMarkovModel.from_counts(counts)
    counts = np.zeros((states, 1 + states + CLASSES))
    for _ in range(rounds):
        counts = _baum_welch(sequences, model)
        model = HiddenMarkovModel.from_counts(counts)
    class_total = np.maximum(counts[:, 1 + states:].sum(0), 1)
    class_total[RARE] = 1
    shared = HiddenMarkovModel(model.start, model.move, model.emit / class_total)  # emits words, but for their counts
    log_all = np.log10(train_tokens + 0.1 * (known + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = {c: batch.column(c)[row] for c in batch.schema.names}
                n, n_once = (r[c].values.to_numpy() for c in ("n_tokens", "n_once"))
                n_rare = n - r["n_known"].values.to_numpy() + n_once
                inside = r["inside"].values.to_numpy() + n_rare * np.log10(0.5) - n_once * np.log10(max(once, 1))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": r["doc_ids"].values, "held_out": r["held_out"].values, "n_tokens": n,
                    "n_known": r["n_known"].values, "base_score": r["smoothed"].values.to_numpy() - n * log_all,
                    "score": shared.log10_likelihood(_unpack(r["classes"], "<u2"), n) + inside})

    return (sequences.mapInArrow(score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                        "base_score double, score double")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))
