from collections import Counter
from datetime import datetime

from clickweave.operators import cells as C
from clickweave.operators import sales as S
from clickweave.operators import words as W
from tests.conftest import bag, lines_df


def test_word_count_drops_empty_pieces(spark):
    lines = ["a,,b,,", "", ",,,", "a  b ", "Spark spark", "ñ,ñ"]
    got = dict(W.word_count(lines_df(spark, lines)).collect())
    assert got == {"a": 2, "b": 2, "Spark": 1, "spark": 1, "ñ": 2}
    ordered = [tuple(r) for r in W.words_by_frequency(lines_df(spark, lines)).collect()]
    assert ordered == [("Spark", 1), ("spark", 1), ("a", 2), ("b", 2), ("ñ", 2)]


def test_flag_and_observe(spark):
    counts = W.word_count(lines_df(spark, ["river Stone ember", "stone"]))
    terms = spark.createDataFrame([("river",), ("river",), ("ember ",), ("Stone",), ("",)], "term string")
    flags = {r["word"]: r["watched"] for r in W.flag_side_terms(counts, terms).collect()}
    assert flags == {"river": True, "Stone": True, "ember": False, "stone": False}
    observed, obs = W.observe_count(lines_df(spark, ["a", "b", "c"]), "lines")
    assert observed.count() == 3 and obs.get["lines"] == 3


def test_windows_and_rolling_totals(spark):
    def t(second):
        return datetime(2026, 3, 2, 10, 0, second)

    rows = [(t(4), 0, 1, "a b"), (t(5), 0, 2, "a"), (t(9), 1, 1, "b,a"), (t(4), 1, 0, "3, 4,x,,")]
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, value string")
    words = W.tokens(df.where("offset > 0"), keep=("timestamp",))
    got = bag((r["window_start"].second, r["word"], r["count"]) for r in W.windowed_counts(words).collect())
    assert got == Counter({(0, "a", 1): 1, (0, "b", 1): 1, (5, "a", 2): 1, (5, "b", 1): 1})
    sums = W.windowed_sums(W.integers(df.where("offset = 0"), keep=("timestamp",))).collect()
    assert [(r["window_start"].second, r["total"]) for r in sums] == [(0, 7)]
    occ = W.tokens(df.where("offset > 0"), keep=("timestamp", "partition", "offset"), position="position")
    totals = W.rolling_totals(occ, "word", ["timestamp", "partition", "offset", "position"], chunk_seconds=5)
    got = sorted((r["word"], r["offset"], r["position"], r["total"]) for r in totals.collect())
    assert got == [("a", 1, 1, 1), ("a", 1, 2, 3), ("a", 2, 1, 2), ("b", 1, 1, 2), ("b", 1, 2, 1)]


def test_cells(spark):
    cells = spark.createDataFrame([
        ("r1", "basic", "age", "30", 1), ("r1", "basic", "age", "31", 2), ("r1", "basic", "age", "31", 2),
        ("r1", "basic", "name", "Ann", 1), ("r1", "extra", "city", "X", 1), ("r2", "basic", "id", "2", 5),
        ("r2", "basic", "age", "old", 5), ("r7", "basic", "name", "Bo", 3)],
        "row_key string, family string, qualifier string, value string, version long")
    scan = bag(C.scan_cells(cells, "basic", {"id": "bigint", "name": "string", "age": "int"}).collect())
    assert scan == bag([("r1", None, "Ann", 31), ("r2", 2, None, None), ("r7", None, "Bo", None)])
    keys = spark.createDataFrame([("r7",), ("r9",)], "row_key string")
    assert bag(C.get_cells(cells, keys).collect()) == bag([("r7", "basic", "name", "Bo", 3)])
    targets = spark.createDataFrame([("r1", "basic", "age")], "row_key string, family string, qualifier string")
    left = C.visible_cells(C.delete_cells(cells, targets)).where("row_key = 'r1'")
    assert sorted(r["qualifier"] for r in left.collect()) == ["city", "name"]
    rows = spark.createDataFrame([(5, "E", None, 9)], "id long, name string, age int, version long")
    put = bag(C.put_cells(rows, "id", "basic", ["name", "age"], "version").collect())
    assert put == bag([("5", "basic", "name", "E", 9)])


def test_purchases(spark):
    # Made-up purchase lines.
    lines = ["transaction_id,customer_id,item_id,amount_paid", "T1,C1,I1,10.5", "T2,C1,I2,-2.5",
             "transaction_id,customer_id,item_id,amount_paid", "T3,C2,I1,free", "T4,C2,I1,", "T5,C3", "",
             "T1,C1,I1,10.5"]
    sales = S.purchase_rows(lines_df(spark, lines))
    assert sales.count() == 5
    assert bag(S.customer_spend(sales).collect()) == bag([("C1", 3, 18.5), ("C2", 2, None)])


def test_rolling_totals_hot_word_across_chunks(spark):
    from datetime import timedelta

    start = datetime(2026, 3, 2, 0, 0, 0)
    rows = []
    for i in range(3000):
        word = "hot" if i % 3 else f"w{i % 7}"
        rows.append((start + timedelta(seconds=7 * i), i % 3, i, 1, word))
    occ = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, position int, word string")
    got = W.rolling_totals(occ, "word", ["timestamp", "partition", "offset", "position"], chunk_seconds=60)
    seen = Counter()
    expect = set()
    for ts, part, off, pos, word in sorted(rows):
        seen[word] += 1
        expect.add((off, word, seen[word]))
    assert {(r["offset"], r["word"], r["total"]) for r in got.collect()} == expect
