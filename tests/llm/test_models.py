"""Rules, classifiers and the language model on small made-up corpora."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewlake.llm import hidden_markov, quality_rules, subword_classifier, toxicity
from brewlake.llm.preferences import format_preferences


@pytest.fixture(scope="module")
def corpus(spark):
    """Plain texts, a fifth of them in capitals and marks (poor) and a fifth with a rude word (toxic)."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = [rng.choice(["tea", "leaf", "cup", "warm", "green", "water", "pot"]) + str(rng.randrange(40)) for _ in range(80)]
        if i % 5 == 1:
            words = [w.upper() + "!!" for w in words]
        if i % 5 == 2:
            words[rng.randrange(80)] = "rudeword"
        rows.append((i, ". ".join(" ".join(words[k:k + 10]) for k in range(0, 80, 10)), int(i % 5 != 1), int(i % 5 == 2)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


def test_rules_reject_poor_texts_only(spark, corpus, odd_documents):
    docs, labels = corpus
    rules = quality_rules.learn_from_labels(docs, labels)
    kept = quality_rules.judge(docs, rules).join(labels, "doc_id")
    assert kept.filter("kept <> (quality = 1)").count() == 0
    assert quality_rules.learn_from_labels(docs, labels.limit(0)) == []
    found = {r.doc_id: r for r in quality_rules.text_statistics(odd_documents).collect()}
    assert (found[0].n_words, found[12].n_dup_lines, found[13].n_repeat_words, found[13].n_words) == (0, 2, 900, 900)


@pytest.mark.parametrize("module, label", [(subword_classifier, "quality"), (toxicity, "toxic")])
def test_classifiers_on_held_out_documents(corpus, odd_documents, module, label):
    docs, labels = corpus
    scored = module.score_documents(docs, labels).join(labels, "doc_id").filter("held_out")
    assert scored.filter(F.col("predicted") == F.col(label)).count() >= 0.95 * scored.count() > 0
    assert module.score_documents(odd_documents, labels.limit(0)).filter("score between 0 and 1").count() == 17


def test_offending_sentences_are_located(corpus):
    for r in toxicity.score_documents(*corpus).filter("predicted = 1").collect():
        assert r.sentences and all("rudeword" in s for s in r.sentences)


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(4)
    share = lambda *n: (x := rng.random(n)) / x.sum(-1, keepdims=True)
    model = hidden_markov.HiddenMarkovModel(share(3), share(3, 3), share(3, 5))
    lengths, classes = np.array([4, 1, 3]), rng.integers(0, 5, 8)
    expected = []
    for x in np.split(classes, np.cumsum(lengths)[:-1]):
        expected.append(np.log10(sum(
            model.start[p[0]] * np.prod([model.move[a, b] for a, b in zip(p, p[1:])])
            * np.prod([model.emit[s, c] for s, c in zip(p, x)]) for p in itertools.product(range(3), repeat=len(x)))))
    assert np.allclose(model.log10_likelihood(classes, lengths), expected)
    counts = model.expected_counts(classes, lengths)
    assert np.allclose([counts[:, 0].sum(), counts[:, 1:4].sum(), counts[:, 4:].sum()], [3, 5, 8])


def test_language_model_scores_every_document(odd_documents):
    rows = hidden_markov.score_documents(odd_documents, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))).collect()
    assert len(rows) == 17 and all(np.isfinite([r.score, r.base_score]).all() and r.score < 0 for r in rows)


def test_the_order_of_rows_does_not_change_the_language_model(corpus):
    docs, _ = corpus
    found = []
    for rows in (docs.repartitionByRange(4, "doc_id"), docs.repartitionByRange(3, F.desc(F.xxhash64("text")))):
        scored = hidden_markov.score_documents(rows, F.col("doc_id") % 10 == 0).orderBy("doc_id").collect()
        found.append(np.array([(r.n_known, r.base_score, r.score) for r in scored]))
    assert np.allclose(*found, rtol=1e-6) and len(found[0]) == 400


def test_base_scores_equal_plain_counts(odd_documents):
    rows = odd_documents.collect()
    tokens = lambda r: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")) + [None]
    seen = Counter(t for r in rows if r.doc_id is None or r.doc_id % 5 for t in tokens(r))
    n, v = sum(seen.values()), len(seen)
    expected = sorted((str(r.doc_id), len(tokens(r)), sum(t in seen for t in tokens(r)),
                       round(sum(np.log10((seen[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens(r)), 6)) for r in rows)
    scored = hidden_markov.score_documents(odd_documents, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in scored) == expected
    assert {r.train_tokens for r in scored} == {n}


def test_shared_turns_become_the_prompt(spark):
    turns = "conv_id bigint, turn int, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 1, "assistant", "good"),
                                    (2, 0, "user", None), (3, 0, "user", "alone"), (None, 0, "user", "x")], turns)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (2, 0, "user", None),
                                      (2, 1, None, "more")], turns)
    first, second = format_preferences(chosen, rejected).orderBy("conv_id").collect()
    assert (first.shared_turns, first.prompt) == (1, "<|user|>\nhi\n")
    assert (first.chosen, first.rejected) == ("<|assistant|>\ngood\n", "<|assistant|>\nbad\n")
    assert [tuple(s) for s in first.chosen_segments] == [("<|assistant|>\n", False), ("good\n", True)]
    assert (second.shared_turns, second.chosen, second.rejected) == (1, "", "<||>\nmore\n")
