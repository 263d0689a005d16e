"""Exact and near copies against plain versions."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickweave.llm.components import connected_components
from clickweave.llm.exact_dedup import drop_copies, mark_copies
from clickweave.llm.simhash import drop_near_copies, fingerprint, group_near_copies, near_links, nearest_anchor


def ascii_lower(text):
    return (text or "").encode().lower()


def test_equal_texts_keep_the_largest_id(spark):
    rng = random.Random(3)
    texts = ["common words"] * 300 + [f"text {rng.randrange(60)} É" for _ in range(200)] + ["É", "é", None, ""]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(ascii_lower(text), []).append(i)
    rows = mark_copies(docs, support=0.1).collect()
    assert len(rows) == len(texts)
    for row in rows:
        key = ascii_lower(texts[row.doc_id])
        assert (row.keep_id, row.group_size, row.kept) == (max(groups[key]), len(groups[key]), row.doc_id == max(groups[key]))
        assert row.text_sha256 == hashlib.sha256(key).hexdigest()
    kept = {r.doc_id for r in drop_copies(docs, support=0.1).collect()}
    assert kept == {max(g) for g in groups.values()}


def test_dropping_copies_leaves_one_row_per_text(spark, odd_docs):
    many = odd_docs.unionByName(spark.createDataFrame([(7, "again", None, None, None)] * 50, odd_docs.schema))
    left = drop_copies(many, support=0.2)
    assert left.columns == odd_docs.columns
    texts = [ascii_lower(r.text) for r in left.collect()]
    assert sorted(texts) == sorted({ascii_lower(r.text) for r in many.collect()})
    assert drop_copies(odd_docs.limit(0)).count() == mark_copies(odd_docs.limit(0)).count() == 0


def test_frequent_copies_are_settled_without_python(spark, odd_docs):
    plan = drop_copies(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "WindowGroupLimit" in plan and "Arrow" not in plan


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert {(r.node, r.component) for r in found.collect()} == set(expected.items()) and found.count() == len(expected)


def test_every_value_lies_within_the_covering_radius():
    values = np.random.default_rng(1).integers(0, 1 << 63, 2000).astype(np.uint64)
    anchors = nearest_anchor(values)
    assert (anchors >= 0).all() and (anchors < 1 << 30).all()
    # Any one-bit change of an anchor itself is drawn back to it: the Golay and the triple codes correct it.
    zero = nearest_anchor(np.uint64(1) << np.arange(64, dtype=np.uint64))
    assert (zero == nearest_anchor(np.zeros(1, np.uint64))[0]).all()


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("A b c d e f a b c", "one two", "x " * 40_000, "é è ê ë"):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode()) == expected
    assert fingerprint(b" \n") == 0


def test_links_join_all_fingerprints_within_two_bits(spark):
    rng = np.random.default_rng(2)
    seeds = rng.integers(-(1 << 62), 1 << 62, 60)
    values = {int(s) for s in seeds}
    for s in seeds:  # clouds and chains around each
        for _ in range(12):
            s = int(s) ^ (1 << int(rng.integers(0, 63))) ^ (1 << int(rng.integers(0, 63)))
            values.add(s)
    values = sorted(values)
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                high, low = max(top(a), top(b)), min(top(a), top(b))
                root[high] = low
    prints = spark.createDataFrame([(v,) for v in values], "print long")
    found = {r.node: r.component for r in connected_components(near_links(prints)).collect()}
    assert {v: found.get(v, v) for v in values} == {v: top(v) for v in values}


def test_near_copies_of_odd_documents(spark, odd_docs):
    rows = group_near_copies(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].fingerprint == "0" * 16 and by_id[1].component_id == by_id[2].component_id == 0
    assert by_id[4].component_id == by_id[5].component_id == 3
    left = drop_near_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert {1, 2, 4, 5}.isdisjoint(r.doc_id for r in left.collect()) and left.where(F.col("doc_id").isNull()).count() == 1
    assert group_near_copies(odd_docs.limit(0)).count() == 0


def test_a_repeated_id_loses_only_the_text_that_is_a_copy(spark):
    copied, unique = "one two three four five six", "nothing like the other text at all"
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, unique)], "doc_id long, text string")
    assert sorted(map(tuple, drop_near_copies(docs).collect())) == [(1, copied), (2, unique)]


def test_columns_of_any_name_survive_the_removal_of_near_copies(spark):
    rows = [(1, "a b c d e f", 1, 2, 3, 4), (2, "a b c d e f", 1, 2, 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, digest int, document int, _dropped_id int")
    assert list(map(tuple, drop_near_copies(docs).collect())) == rows[:1]
