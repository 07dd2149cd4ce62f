"""Near duplicates by signatures against brute force, and the signatures against true similarities."""

import numpy as np
import pytest
from test_duplicates import edited_documents, groups

from brewlake.llm import minhash_groups
from brewlake.llm.minhash_groups import PLACES, near_duplicates, super_minhash


def pair_of_sets(rng, n, shared):
    a = rng.integers(0, 2**63, n, dtype=np.uint64)
    b = np.concatenate([a[:shared], rng.integers(0, 2**63, n - shared, dtype=np.uint64)])
    return np.concatenate([a, b]), np.array([0, n, 2 * n])


@pytest.mark.parametrize("n, shared", [(6, 4), (90, 60), (1500, 1000)])
def test_signatures_agree_as_often_as_the_sets_overlap(n, shared):
    rng = np.random.default_rng(n)
    seen = []
    for _ in range(300):
        a, b = super_minhash(*pair_of_sets(rng, n, shared))
        seen.append(np.mean(a == b))
    independent = (0.5 * 0.5 / PLACES) ** 0.5
    assert abs(np.mean(seen) - 0.5) < 0.01
    assert np.std(seen) < independent  # ranks that are steps through all places vary less


def test_groups_equal_brute_force(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(minhash_groups, "CHUNK", 4)  # so that groups are dealt out by parts
    for docs in (edited_documents(spark), odd_documents.filter("doc_id is not null")):
        found = near_duplicates(docs, 3, 85).collect()
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == groups(docs.collect(), 3, 85)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == docs.count()


def test_members_far_from_the_first_one_are_linked(spark, monkeypatch):
    """Made-up texts form a chain in which each is close to the next one only."""
    monkeypatch.setattr(minhash_groups, "CHUNK", 3)
    words = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(i, " ".join(words[i * 6:i * 6 + 150])) for i in range(30)], "doc_id bigint, text string")
    expected = groups(docs.collect(), 3, 85)
    assert {c for *_, c in expected} == {0}
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs, 3, 85).collect()} == expected


def test_rows_without_id_and_empty_tables(spark, odd_documents):
    alone = near_duplicates(odd_documents).filter("doc_id is null").collect()
    assert [(r.component_id, r.kept) for r in alone] == [(None, True)]
    assert near_duplicates(odd_documents.limit(0)).count() == 0
