"""The corpus operators applied to the tables of a folder, each as fn(spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm import (byte_bpe, decontamination, filter_audit, hidden_markov, jaccard_join, lexical_search, minhash_groups, quality_rules,
                          repeats, subword_classifier, token_files, toxicity)
from brewlake.llm.labelled import held_out
from brewlake.llm.storage import stored
from brewlake.session import new_root

END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents in packed blocks, read the files back and check-sum each document."""
    path = new_root(spark, "token-ids")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"), END_ID)
    return token_files.token_file_digests(spark, path)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary and decode it again."""
    return byte_bpe.encode_decode(_table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    documents = _table(spark, folder, "documents")
    rules = quality_rules.learn_from_labels(documents, _table(spark, folder, "labels"))
    return quality_rules.judge(documents, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, by learned subword embeddings."""
    return subword_classifier.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, and the sentences that make it so."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a hidden Markov model learned from nine tenths of them."""
    return hidden_markov.score_documents(_table(spark, folder, "documents"), held_out(10))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in groups linked by a similarity of 0.85 or more of their four-word shingles."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"), shingle=4, percent=85)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once in the corpus."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return repeats.cut_repeats(documents, length=200, keep_first=False).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source, for every order in which they could run."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each benchmark item."""
    index = stored(lexical_search.build_index(_table(spark, folder, "documents")), "search-index")
    return lexical_search.search(index, _table(spark, folder, "benchmark"), k=50)


def minhash_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in groups linked by a similarity of 0.85 or more of their three-word shingles, found by signatures."""
    return minhash_groups.near_duplicates(_table(spark, folder, "documents"), shingle=3, percent=85)
