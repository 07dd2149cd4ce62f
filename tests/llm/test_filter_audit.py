"""The filter audit against a run of every filter order, document by document."""

import re
from collections import Counter
from itertools import permutations

from brewlake.llm.filter_audit import audit_filters


def run_every_order(docs, labels):
    good = {r.doc_id for r in labels if r.quality == 1}
    toxic = {r.doc_id for r in labels if r.toxic == 1}
    lowest: dict = {}
    for r in docs:
        if r.doc_id is not None:
            lowest[r.text or ""] = min(r.doc_id, lowest.get(r.text or "", r.doc_id))
    count, removed_by = Counter(), Counter()
    for r in docs:
        text, part = r.text or "", r.source or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": r.doc_id is not None and r.doc_id > lowest[text]}
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, f in enumerate(order, 1):
                removed = fails[f] and not gone
                for name, true in (("kept", not gone and not removed), ("removed", removed), ("redundant", fails[f] and gone),
                                   ("unique_fails", fails[f] and sum(fails.values()) == 1),
                                   ("good_lost", removed and r.doc_id in good), ("toxic_lost", removed and r.doc_id in toxic)):
                    count[part, order, step, name] += true
                removed_by[part, f] += removed
                gone |= removed
    return count, removed_by


def test_counts_equal_a_run_of_every_order(spark, odd_documents):
    long = " ".join(f"Word{i}" for i in range(60))
    more = [(100 + i, long + end, "en", source, 0, "") for i, (end, source) in enumerate(
        [("", "b"), ("", None), (" $", ""), (" $", "b"), ("", "b")])]
    docs = odd_documents.unionAll(spark.createDataFrame([*more, more[0]], odd_documents.schema))
    labels = spark.createDataFrame([(6, 1, 0), (7, 1, 1), (7, 0, 0), (101, 1, 0), (103, None, 1), (104, 1, None)],
                                   "doc_id bigint, quality int, toxic int")
    found = audit_filters(docs, labels).collect()
    count, removed_by = run_every_order(docs.collect(), labels.collect())
    assert len(found) == 600 * len({part for part, *_ in count})
    for r in found:
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[name] == count[r.part, r.filter_order, r.step, name], (r, name)
        assert r.shapley == removed_by[r.part, r.filter_order[r.step - 1]]


def test_an_empty_table_has_no_audit(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert audit_filters(odd_documents.limit(0), labels).count() == 0
