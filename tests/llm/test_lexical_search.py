"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from brewlake.llm import lexical_search
from brewlake.llm.lexical_search import build_index, search
from brewlake.llm.storage import stored

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def score_all(docs, items, k):
    held = [(r.doc_id, Counter(terms(r.text))) for r in docs]
    n = sum(bool(c) for _, c in held)
    total = sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    asked: dict = {}
    for item in items:
        asked.setdefault(item.item_id, set()).update(terms(item.text))
    out = set()
    for item, wanted in asked.items():
        found = []
        for doc_id, c in held:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in wanted)
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)}
    return out


def corpus(spark, odd_documents):
    """Made-up texts of very different lengths, some of them copies."""
    rng = random.Random(2)
    texts = [" ".join(f"W{int(rng.paretovariate(0.4)) % 3000}" for _ in range(int(rng.paretovariate(0.6)) % 2000 + 1)) for _ in range(400)]
    texts += texts[:60]
    return odd_documents.select("doc_id", "text").unionAll(
        spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string"))


def test_best_documents_equal_scoring_everything(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 16)  # so that later blocks meet scores to beat
    docs = corpus(spark, odd_documents)
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.4)) % 3000}" for _ in range(30))) for i in range(12)]
    rows += [(20, None), (21, " ,, "), (22, "é 漢字 IT'S word5"), (3, "word7 w1"), (3, "word7 w1"), (None, "one two")]
    items = spark.createDataFrame(rows, "item_id bigint, text string")
    index = stored(build_index(docs.coalesce(2)), "search-index")
    for k, at_once in ((10, 500), (50, 5)):
        assert {tuple(r) for r in search(index, items, k, at_once).collect()} == score_all(docs.collect(), items.collect(), k)


def test_documents_below_the_worst_score_are_not_read(spark, monkeypatch):
    """Made-up texts, in which half of the documents hold none of the wanted terms."""
    rows = [(i, f"wanted rare{i % 3} text" if i % 2 else f"other words {i}") for i in range(64)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    items = spark.createDataFrame([(1, "wanted rare1")], "item_id bigint, text string")
    index = stored(build_index(docs), "search-index").toArrow().to_batches()
    queries = lexical_search.Queries([1], items.toArrow()["text"].combine_chunks())
    read = []
    text_buffer = lexical_search.text_buffer
    monkeypatch.setattr(lexical_search, "text_buffer", lambda texts: read.extend(texts.to_pylist()) or text_buffer(texts))
    list(lexical_search._search(queries, lexical_search.np.array([5, 5]), 64, 200, 5)(iter(index)))
    assert read and sum("wanted" not in t for t in read) < 5


def test_empty_tables(spark, odd_documents):
    items = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert search(build_index(odd_documents.limit(0)), items).count() == 0
    assert search(build_index(odd_documents), items.limit(0)).count() == 0
