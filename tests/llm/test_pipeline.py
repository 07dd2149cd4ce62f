"""Every stage of the corpus pipeline on made-up documents with nulls, copies and unusual columns."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, rule string, component_id string, item_id string"


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('abcdefgh')}word{rng.randrange(5000)}" for _ in range(n))


ITEM = prose("item", 40)
SHARED = prose("shared", 60)


@pytest.fixture(scope="module")
def folder(spark):
    from brewlake.session import new_root

    path = new_root(spark, "test")
    labels = [(i, int(i % 2 == 0), 0) for i in range(1, 9)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run(spark, folder, stage, texts):
    """Ids and texts that a stage keeps; the other columns stay as they were."""
    rows = [(i, t, "a", f"{i}", "c") for i, t in texts]
    out = stage(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert out.columns == ["doc_id", "text", "rule", "component_id", "item_id"]
    kept = out.collect()
    assert all((r.rule, r.component_id, r.item_id) == ("a", f"{r.doc_id}", "c") for r in kept)
    return sorted(((r.doc_id, r.text) for r in kept), key=repr)


def test_quality_rules_judge_rows_by_their_text(spark, folder):
    good, junk = prose(1), "spam " * 200
    texts = [(20, good), (20, good), (None, good), (21, junk), (22, None), (23, ""), (None, junk)]
    assert run(spark, folder, pipeline.keep_good_documents, texts) == [(20, good), (20, good), (None, good)]


def test_one_document_of_each_group_stays(spark, folder):
    one, other = prose(1), prose(2)
    texts = [(3, one), (1, one + " end"), (2, one), (2, one), (5, other), (None, other), (6, None), (7, "")]
    assert run(spark, folder, pipeline.keep_one_of_each_group, texts) == sorted(
        [(1, one + " end"), (5, other), (None, other), (6, None), (7, "")], key=repr)


def test_later_copies_of_a_passage_are_cut(spark, folder):
    a, b = prose(1, 20), prose(2, 20)
    texts = [(1, f"{a} {SHARED}"), (2, f"{SHARED} {b}"), (2, f"{SHARED} {b}"), (3, SHARED), (4, None), (5, "")]
    kept = run(spark, folder, pipeline.cut_repeated_passages, texts)
    assert kept[0] == (1, f"{a} {SHARED}") and {i for i, _ in kept} == {1, 2}
    assert all(text.strip() == b for i, text in kept if i == 2)


def test_the_new_length_is_written(spark, folder):
    docs = spark.createDataFrame([(1, SHARED, 0), (2, SHARED + " end", 0)], "doc_id bigint, text string, n_chars int")
    assert all(r.n_chars == len(r.text) for r in pipeline.cut_repeated_passages(spark, docs, folder).collect())


def test_benchmark_passages_go_with_or_without_an_id(spark, folder):
    clean, leak = prose(3), f"{prose(3)} {ITEM} {prose(4)}"
    texts = [(1, clean), (1, leak), (None, leak), (None, clean), (2, leak), (2, leak), (3, None), (4, "")]
    assert run(spark, folder, pipeline.drop_benchmark_passages, texts) == sorted([(1, clean), (None, clean), (3, None), (4, "")], key=repr)


def test_every_row_is_encoded(spark, folder):
    texts = [(1, "one text"), (1, "one text"), (None, "é 漢字"), (2, None), (3, "")]
    rows = spark.createDataFrame([(i, t, "", "", "") for i, t in texts], SCHEMA)
    out = pipeline.encode_documents(spark, rows, folder).collect()
    assert sorted(r.doc_id or 0 for r in out) == [0, 1, 1, 2, 3]
    assert all((r.n_tokens == len(r.ids)) and (r.n_tokens > 0) == (r.doc_id in (None, 1)) for r in out)


def test_empty_tables_pass_all_stages(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
