"""Near duplicates, repeated passages and benchmark passages against brute force."""

import random
import re

import numpy as np
import pyarrow as pa

from brewlake.llm import jaccard_join, repeats
from brewlake.llm.decontamination import BenchmarkIndex, contaminated
from brewlake.llm.jaccard_join import _apart, near_duplicates, parity_sketch
from brewlake.llm.repeats import cut_repeats


def edited_documents(spark, n=60):
    """Made-up texts in groups that differ by a few words."""
    rng = random.Random(8)
    rows = []
    for i in range(n):
        if i % 6 == 0:
            words = [f"w{rng.randrange(4000)}" for _ in range(rng.randint(3, 150))]
        copy = [w if rng.random() > 0.02 else "changed" for w in words]
        rows.append((i, " ".join(copy)))
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def groups(rows, k, percent):
    sets = []
    for r in rows:
        w = re.findall(r"[^ \t-\r]+", (r.text or "").lower())
        sets.append({tuple(w[i:i + k]) for i in range(max(len(w) - k + 1, 1))} if w else set())
    label = [r.doc_id for r in rows]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {(r.doc_id, len(s), x) for r, s, x in zip(rows, sets, label)}


def test_groups_equal_brute_force(spark, odd_documents):
    for docs in (edited_documents(spark), odd_documents.filter("doc_id is not null")):
        assert set(near_duplicates(docs, 4, 85).collect()) == groups(docs.collect(), 4, 85)
    alone = near_duplicates(odd_documents).filter("doc_id is null").collect()
    assert [r.component_id for r in alone] == [None]


def removed_bytes(docs, length, keep_first):
    data = [(r.text or "").encode() for r in docs]
    places: dict = {}
    for d, b in enumerate(data):
        for i in range(len(b) - length + 1):
            places.setdefault(b[i:i + length], []).append((d, i))
    gone = [bytearray(len(b)) for b in data]
    for found in places.values():
        for d, i in found[1:] if keep_first else found if len(found) > 1 else ():
            gone[d][i:i + length] = b"\1" * length
    return {(r.doc_id, sum(g)) for r, g in zip(docs, gone)}


def test_repeats_equal_brute_force(spark, odd_documents):
    for keep_first in (False, True):
        docs = odd_documents.dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
        cut = cut_repeats(odd_documents.dropDuplicates(["doc_id"]), 40, keep_first)
        assert {(r.document.doc_id, r.n_removed) for r in cut.collect()} == removed_bytes(docs, 40, keep_first)


def test_a_repeated_row_keeps_its_text(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id bigint, text string")
    for keep_first, kept in ((True, ["", text, text]), (False, ["", "", ""])):
        assert sorted(r.kept_text for r in cut_repeats(docs, 100, keep_first).collect()) == kept


def test_no_array_holds_a_large_group(spark, monkeypatch):
    """Made-up texts hold one passage between different words, some of which a few texts share."""
    monkeypatch.setattr(repeats, "GROUP_REGIONS", 10)
    monkeypatch.setattr(repeats, "ARRAY_BYTES", 1)
    in_array = repeats.repeated_windows

    def bounded(text, *args):
        assert len(text) <= 10 * 2 * 100
        return in_array(text, *args)

    monkeypatch.setattr(repeats, "repeated_windows", bounded)
    rng = random.Random(4)
    words = lambda n: " ".join(f"w{rng.randrange(9000)}" for _ in range(n))
    passage, ends = words(22), [words(12) for _ in range(40)]
    docs = spark.createDataFrame([(i, f"{words(12)} {passage} {ends[i % 40]}") for i in range(60)], "doc_id bigint, text string")
    for keep_first in (False, True):
        cut = cut_repeats(docs, 100, keep_first).collect()
        assert {(r.document.doc_id, r.n_removed) for r in cut} == removed_bytes(docs.orderBy("doc_id").collect(), 100, keep_first)


def test_benchmark_passages_are_found_in_any_case_and_with_an_edit(spark):
    item = " ".join(f"item{i} word{i}" for i in range(20))
    other = " ".join(f"clean{i}" for i in range(200))
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id bigint, text string")
    docs = spark.createDataFrame(
        [(1, f"{other} {item.upper()}. {other}"), (2, other), (3, None), (4, item.replace("item0 ", "edit ")), (5, "too short"),
         (6, " ".join(item.split()[:20]) + " " + other)], "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()} == {(1, 1), (4, 1)}
    assert contaminated(docs.limit(0), benchmark).count() == contaminated(docs, benchmark.limit(0)).count() == 0


def most_similar_window(item, text, size=5):
    """The largest share of the item's shingles in one window, and that window's first word."""
    item, text = item.split(), text.split()
    if not set(item) & set(text):
        return 0.0, 0
    weight = {tuple(item[i:i + size]): len(" ".join(item[i:i + size])) for i in range(len(item) - size + 1)}
    best = (0.0, 0)
    for a in range(max(len(text) - len(item), 0) + 1):
        window = text[a:a + len(item)]
        inside = {tuple(window[i:i + size]) for i in range(len(window) - size + 1)}
        best = max(best, (sum(w for s, w in weight.items() if s in inside) / sum(weight.values()), -a))
    return best[0], -best[1]


def test_cut_benchmark_items_equal_brute_force(spark):
    """Made-up items that lost words at one end stand between other words; some items share most of their text."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    opening = words(20)
    items = [(opening if i % 3 == 0 else []) + words(rng.randint(8, 60)) for i in range(60)]
    items.append(["same"] * 12 + words(12))
    texts = []
    for item in items:
        for share in (0.0, 0.1, 0.15, 0.2, 0.3):
            cut = round(share * len(item))
            texts.append(words(70) + (item[cut:] if rng.random() < 0.5 else item[:len(item) - cut]) + words(70))
    items, texts = ([" ".join(w) for w in group] for group in (items, texts))
    expected = {(d, i): best for d, text in enumerate(texts) for i, item in enumerate(items)
                if (best := most_similar_window(item, text))[0] >= 0.8}
    found = contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
                         spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id): (r.similarity, r.first_word) for r in found} == expected
    assert len(expected) > 150


def test_documents_shorter_than_the_item_are_compared_whole(spark):
    item = [f"word{i}" for i in range(40)]
    texts = [item[:-1], item[1:], item[:20] + item[21:], item[:20]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    found = {r.doc_id: (r.similarity, r.first_word) for r in contaminated(docs, benchmark).collect()}
    assert found == {i: most_similar_window(" ".join(item), " ".join(texts[i])) for i in range(3)}


def sketched_sets(n, wide):
    """A batch of ``n`` equal sets, each its own component, in two chunks; the set at ``wide`` has a wider sketch."""
    sizes = [65 if i == wide else 60 for i in range(n)]
    shingle = np.arange(65, dtype=np.uint64)
    return pa.RecordBatch.from_pydict({
        "token": [7] * n, "i": [0] * n, "j": [1] * n, "chunk": [i % 2 for i in range(n)], "rep": list(range(n)),
        "rank": [(size << 4) + 1 for size in sizes], "component": list(range(n)),
        "sketch": [parity_sketch(shingle[:size]) for size in sizes]})


def test_every_pair_of_two_chunks_is_compared_once():
    n = 8
    for wide in range(n):
        found = [r for batch in _apart(80)(iter([sketched_sets(n, wide)])) for r in batch.to_pylist()]
        assert {(r["a"], r["b"]): r["shared"] for r in found} == {
            (a, b): 1 for a in range(n) for b in range(a + 1, n) if a % 2 != b % 2}


def test_long_lists_of_different_sets_equal_brute_force(spark, monkeypatch):
    """Made-up texts that all share a passage, so that its shingles have lists of several chunks."""
    monkeypatch.setattr(jaccard_join, "CHUNK", 8)
    rng = random.Random(3)
    shared = [f"shared{i}" for i in range(30)]
    rows = []
    for i in range(60):
        if i % 3 == 0:
            own = [f"w{rng.randrange(9000)}" for _ in range(rng.randint(20, 60))]
        rows.append((i, " ".join(shared + own + [f"end{i}"])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert set(near_duplicates(docs, 4, 85).collect()) == groups(docs.collect(), 4, 85)


def test_every_fingerprint_within_the_radius_is_a_candidate():
    """Bits of made-up items' fingerprints are flipped at random places."""
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 3000, 30)) for _ in range(200)]
    index = BenchmarkIndex(list(range(200)), pa.array(texts), 0.8)
    (items, table), = index.near(23).values()
    for item in items.tolist():
        flipped = np.zeros(64, np.uint8)
        flipped[rng.choice(64, rng.integers(0, 24), replace=False)] = 1
        seen = index.fingerprint[item] ^ np.packbits(flipped)
        assert any(table[byte, seen[byte], item] for byte in range(8))
