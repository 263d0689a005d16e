"""Models on rule-made labels, so the rule is the oracle."""

from collections import Counter

from pyspark.sql import functions as F

from clickweave.operators import models as M
from clickweave.plans import models as plans
from tests.conftest import bag


def rule_lines(spark, n=1500):
    # Made-up measurements labelled by a fixed rule: low when c1 < 3, else mid when c2 < 4, else high.
    rows = []
    for i in range(n):
        c1, c2, c3, c4 = i % 10, (i // 10) % 8, i % 3, i % 7
        label = "low" if c1 < 3 else ("mid" if c2 < 4 else "high")
        rows.append((f"{c1}.0,{c2}.0,{c3}.0,{c4}.0,{label}",))
    rows += [("1,2,3",), ("NA,1,1,1,low",), ("1,1,1,1,",), ("",)]
    return spark.createDataFrame(rows, "value string")


def test_labelled_rows_and_label_index(spark):
    rows = M.parse_labelled_rows(rule_lines(spark))
    assert rows.count() == 1500
    counts = Counter(r["species"] for r in rows.collect())
    expected_order = sorted(counts, key=lambda s: (-counts[s], s))
    index = {r["species"]: (r["label_index"], r["rows"]) for r in M.label_index(rows).collect()}
    assert index == {s: (i, counts[s]) for i, s in enumerate(expected_order)}
    assert M.fit_label_indexer(rows).labels == expected_order
    tied = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "species string")
    assert [tuple(r) for r in M.label_index(tied).orderBy("label_index").collect()] == [
        ("c", 0, 2), ("a", 1, 1), ("b", 2, 1)]
    assert M.fit_label_indexer(tied).labels == ["c", "a", "b"]


def test_shuffle_and_split_are_seeded(spark):
    rows = M.identify_rows(M.parse_labelled_rows(rule_lines(spark)))
    keyed = rows.withColumn("_h", M.row_hash(7, "value"))
    numbered = M.number_rows(keyed, "_h", buckets=16)
    positions = sorted(r["position"] for r in numbered.collect())
    assert positions == list(range(1, 1501))
    again = M.number_rows(rows.withColumn("_h", M.row_hash(7, "value")), "_h", buckets=16)
    assert bag(numbered.select("value", "position").collect()) == bag(again.select("value", "position").collect())
    split = M.split_train_test(rows, seed=3)
    share = split.where(F.col("split") == "test").count() / 1500
    assert abs(share - 0.3) <= max(0.02, 2 / 1500 ** 0.5)
    assert bag(split.collect()) == bag(M.split_train_test(rows, seed=3).collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    shuffled_split = M.split_train_test(M.shuffle_rows(rows, 3), seed=3)
    first = bag(shuffled_split.select("value", "split").collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = bag(M.split_train_test(M.shuffle_rows(rows, 3), seed=3).select("value", "split").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == again


def test_tree_learns_rule_and_reloads(spark, tmp_path):
    rows = M.parse_labelled_rows(rule_lines(spark))
    indexer = M.fit_label_indexer(rows)
    split = M.split_train_test(rows)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    model = M.decision_tree_pipeline(indexer).fit(train)
    metrics = M.accuracy(model.transform(test)).collect()[0]
    assert metrics["accuracy"] == 1.0
    path = str(tmp_path / "model")
    M.save_model(model, path)
    reloaded = M.load_model(path)
    features = test.select(*M.FEATURES)
    assert bag(M.score(model, features).collect()) == bag(M.score(reloaded, features).collect())
    labels = {r["predicted_label"] for r in M.score(reloaded, features).collect()}
    assert labels == {"low", "mid", "high"}


def test_libsvm_rows_match_file_reader(spark, tmp_path):
    # Made-up LIBSVM samples.
    text = ["1 1:0.5 3:2.0", "0 2:1.5", "1 1:1.0 2:1.0 3:1.0"]
    path = str(tmp_path / "s.txt")
    with open(path, "w") as fh:
        fh.write("\n".join(text) + "\n")
    parsed = M.libsvm_rows(spark.createDataFrame([(t,) for t in text], "value string"), 3)
    got = [tuple(r) for r in parsed.collect()]
    assert got == [(1.0, 0.5, 0.0, 2.0), (0.0, 0.0, 1.5, 0.0), (1.0, 1.0, 1.0, 1.0)]
    from clickweave.sources.files import read_libsvm
    dense = [(r["label"], tuple(r["features"].toArray())) for r in read_libsvm(spark, path, 3).collect()]
    assert dense == [(g[0], g[1:]) for g in got]


def test_boosted_trees_learn_a_binary_rule(spark, tmp_path):
    from pyspark.sql import functions as F

    # Made-up LIBSVM samples: label 1 exactly when feature 3 is above 1.0; feature 2 has 3 values.
    lines = []
    for i in range(1200):
        f3 = (i % 17) / 8.0
        lines.append((f"{int(f3 > 1.0)} 2:{i % 3 + 1} 3:{f3} 5:{(i * 7) % 11}",))
    samples = M.identify_rows(M.libsvm_rows(spark.createDataFrame(lines, "value string"), 6))
    cols = [f"f{i}" for i in range(1, 7)]
    samples = M.assemble_features(samples.withColumn("label_text", F.col("label").cast("string")), cols)
    label_indexer = M.fit_label_indexer(samples, "label_text", out="label_index")
    feature_indexer = M.index_features(samples)
    assert set(feature_indexer.categoryMaps) == {0, 1, 3, 5}   # constant f1, f4, f6 and 3-valued f2
    split = M.split_train_test(samples, by=tuple(cols))
    model = M.boosted_trees_pipeline(label_indexer, feature_indexer, max_iter=5, label="label_index").fit(
        split.where("split = 'train'"))
    metrics = M.accuracy(model.transform(split.where("split = 'test'")), label="label_index").collect()[0]
    assert metrics["accuracy"] == 1.0
    labels = {r["predicted_label"] for r in model.transform(split).collect()}
    assert labels == {"0.0", "1.0"}


def test_the_best_depth_is_chosen_and_its_model_saved(spark, tmp_path):
    # Species alternate along the first measurement, so one split can't tell them apart.
    lines = [f"{i % 40},{i % 7},1,1,{'vel-alba' if i % 40 // 10 % 2 else 'vel-rosea'}" for i in range(400)] + ["", "NA,1,1,1,vel-alba"]
    rows = spark.createDataFrame([(v,) for v in lines], "value string")
    runs = [{r.max_depth: tuple(r)[1:] for r in
             plans.select_flower_model(spark, rows, str(tmp_path / f"model{i}"), depths=(1, 2, 3)).collect()} for i in (0, 1)]
    assert runs[0] == runs[1]
    assert {rows for rows, _, _ in runs[0].values()} == {400}
    best = max(runs[0], key=lambda d: (runs[0][d][1], -d))
    assert [d for d, row in runs[0].items() if row[2]] == [best] and best > 1
    flower = spark.createDataFrame([(12.0, 1.0, 1.0, 1.0)], "c1 double, c2 double, c3 double, c4 double")
    assert M.score(M.load_model(str(tmp_path / "model0")), flower).first().predicted_label == "vel-alba"
