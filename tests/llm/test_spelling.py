"""Spelling variants against comparing every pair of words."""

import random
from collections import Counter

import pytest

from clickweave.llm.spelling import group_spellings, text_words


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= ratio * counts[w] else None for w, f in form.items()}
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize(("min_length", "ratio"), [(1, 2), (3, 5)])
def test_variants_equal_a_comparison_of_all_pairs(spark, min_length, ratio):
    dice = random.Random(3)
    spellings = ["".join(dice.choices("aabé", k=dice.randint(1, 5))) for _ in range(120)]
    words = [w for w in spellings for _ in range(dice.choice((1, 2, 3, 11, 60, 400)))] + [None, ""]
    table = spark.createDataFrame([(w, "mine") for w in words], "word string, root string")
    rows = group_spellings(table, min_length, 2, ratio).collect()
    assert len(rows) == len({r.word for r in rows})
    assert set(map(tuple, rows)) == expected(words, min_length, 2, ratio)


def test_chains_lead_to_their_root_and_long_words_are_compared_whole(spark):
    long = "ab" * 2000
    counts = {"kettle": 1, "kettlé": 4, "kottlé": 16, "kottléd": 70, long: 1, long + "a": 5}
    table = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    roots = {r.word: r.root for r in group_spellings(table, 6, 1, 4).collect()}
    assert roots == {**dict.fromkeys(["kettle", "kettlé", "kottlé", "kottléd"], "kottléd"), long: long + "a", long + "a": long + "a"}


def test_words_of_odd_documents(spark, odd_docs):
    words = Counter(r.word for r in text_words(odd_docs, ["doc_id"]).collect())
    assert words["same"] == 4 and words["a" * 3000] == 1 and words["ﬁ"] == 0
    named_alike = odd_docs.withColumnRenamed("source", "word")
    assert text_words(named_alike, ["word", "doc_id"]).columns == ["doc_id", "word"]
    assert group_spellings(text_words(odd_docs.limit(0), [])).count() == 0
