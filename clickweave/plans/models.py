"""Model jobs: flower species tree, boosted trees on LIBSVM samples, and
scoring of stored and streamed measurements."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.operators import models as M
from clickweave.operators.records import measurements
from clickweave.session import scratch_path
from clickweave.sinks.files import write_documents
from clickweave.sources.files import read_table, table_path
from clickweave.sources.messages import read_message_stream, topic_values
from clickweave.streaming.runner import start


def _flowers(spark: SparkSession, tables: str) -> DataFrame:
    return M.identify_rows(M.parse_labelled_rows(read_table(spark, tables, "flower_train")))


def train_flower_model(spark: SparkSession, train_path: str, model_path: str,
                       seed: int = M.DEFAULT_SEED) -> DataFrame:
    """Train the species tree on a table of CSV lines and save it with its
    species order. Returns ``train_rows, test_rows, accuracy, test_error``."""
    rows = M.identify_rows(M.parse_labelled_rows(spark.read.parquet(train_path))).persist()
    indexer = M.fit_label_indexer(rows)
    split = M.split_train_test(M.shuffle_rows(rows, seed), seed=seed).persist()
    try:
        train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
        model = M.decision_tree_pipeline(indexer, seed=seed).fit(train)
        M.save_model(model, model_path)
        metrics = M.accuracy(model.transform(test)).collect()[0]
        train_rows = train.count()
    finally:
        split.unpersist()
        rows.unpersist()
    return spark.createDataFrame(
        [(train_rows, metrics["test_rows"], metrics["accuracy"], metrics["test_error"])],
        "train_rows bigint, test_rows bigint, accuracy double, test_error double")


def flower_train_model(spark: SparkSession, tables: str) -> DataFrame:
    """Species tree trained on 70% of the valid rows, tested on the rest."""
    return train_flower_model(spark, table_path(tables, "flower_train"),
                              scratch_path(spark, "flower_model"))


def select_flower_model(spark: SparkSession, rows: DataFrame, model_path: str, depths: tuple[int, ...] = (1, 3, 5, 8),
                        seed: int = M.DEFAULT_SEED, parts: int = 5, at_once: int = 4) -> DataFrame:
    """Find the depth at which species trees name unseen flowers best, train such a tree on all
    valid ``rows`` (CSV lines) and save it with its species order.

    The lines are divided into ``parts`` by a seeded hash, copies of a line together; each
    part is named by trees that learned from the others. Returns ``max_depth, rows,
    accuracy, chosen``. ``at_once`` trees are trained at a time.
    """
    part = F.pmod(F.xxhash64(F.lit(seed), "value"), F.lit(parts)).cast("int")
    # A fixed order of the rows, since the trees choose their thresholds from samples of them.
    flowers = (M.parse_labelled_rows(rows).withColumn("part", part)
               .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "value").sortWithinPartitions("value").persist())
    try:
        indexer = M.fit_label_indexer(flowers)

        def named(trial: tuple[int, int]) -> DataFrame:
            depth, part = trial
            model = M.decision_tree_pipeline(indexer, max_depth=depth, seed=seed).fit(flowers.where(F.col("part") != part))
            right = (F.col("species") == F.col("predicted_label")).cast("double")
            return model.transform(flowers.where(F.col("part") == part)).select(F.lit(depth).alias("max_depth"), right.alias("right"))

        with ThreadPool(at_once) as pool:
            judged = reduce(DataFrame.unionByName, pool.map(named, [(d, p) for d in depths for p in range(parts)]))
        found = judged.groupBy("max_depth").agg(F.count("*").alias("rows"), F.avg("right").alias("accuracy")).collect()
        best = min(found, key=lambda row: (-row.accuracy, row.max_depth)).max_depth
        M.save_model(M.decision_tree_pipeline(indexer, max_depth=best, seed=seed).fit(flowers), model_path)
    finally:
        flowers.unpersist()
    return spark.createDataFrame([(r.max_depth, r.rows, r.accuracy, r.max_depth == best) for r in found],
                                 "max_depth int, rows bigint, accuracy double, chosen boolean")


def flower_model_selection(spark: SparkSession, tables: str) -> DataFrame:
    """How well species trees of several depths name unseen flowers; the best one is saved."""
    return select_flower_model(spark, read_table(spark, tables, "flower_train"), scratch_path(spark, "flower_model"))


def flower_label_index(spark: SparkSession, tables: str) -> DataFrame:
    """Species and their index, most frequent first."""
    return M.label_index(_flowers(spark, tables))


def split_flower_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Valid rows assigned 70/30 to train and test by a seeded hash."""
    return M.split_train_test(_flowers(spark, tables)).select("value", "split")


def shuffle_flower_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Valid rows numbered 1..n in a seeded random order."""
    keyed = _flowers(spark, tables).withColumn("_h", M.row_hash(M.DEFAULT_SEED, "value"))
    return M.number_rows(keyed, "_h").select("value", "position")


def _trained(spark: SparkSession, tables: str) -> str:
    model_path = scratch_path(spark, "flower_model")
    train_flower_model(spark, table_path(tables, "flower_train"), model_path)
    return model_path


def score_measurements(spark: SparkSession, model_path: str, messages_path: str, target: str) -> DataFrame:
    """Score the log's measurement messages with the model saved at ``model_path`` and
    store them as documents at ``target``."""
    rows = measurements(topic_values(spark.read.parquet(messages_path), "flower_readings"))
    write_documents(M.score(M.load_model(model_path), rows), target)
    return spark.read.parquet(target)


def stream_scores(spark: SparkSession, model_path: str, source: str, target: str, checkpoint: str,
                  fmt: str = "parquet", options: dict[str, str] | None = None,
                  interval: str | None = None) -> StreamingQuery:
    """Score measurement messages as they arrive with the model saved at ``model_path``,
    which is loaded once, and append them to ``target``. Returns the running query: it stops
    when the available messages are used up, or goes on every ``interval``."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options)
    scored = M.score(M.load_model(model_path), measurements(topic_values(stream, "flower_readings")))
    writer = scored.writeStream.outputMode("append").format("parquet").option("path", target)
    return start(writer, checkpoint, available_now=interval is None, interval=interval)


def score_flower_table(spark: SparkSession, tables: str) -> DataFrame:
    """Stored measurements scored with the saved model, stored as documents."""
    return score_measurements(spark, _trained(spark, tables), table_path(tables, "messages"),
                              scratch_path(spark, "scored_flowers"))


def score_flower_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The measurement stream scored with the saved model."""
    root = scratch_path(spark, "scored_flower_stream")
    stream_scores(spark, _trained(spark, tables), table_path(tables, "messages"), f"{root}/out",
                  f"{root}/checkpoint").awaitTermination()
    return spark.read.schema("c1 double, c2 double, c3 double, c4 double, prediction double, "
                             "predicted_label string").parquet(f"{root}/out")


def boosted_trees_train(spark: SparkSession, tables: str, num_features: int = 20,
                        seed: int = M.DEFAULT_SEED) -> DataFrame:
    """Boosted trees on LIBSVM samples: labels indexed most frequent first,
    features with at most 4 values categorical, 70/30 seeded split, 10
    rounds. Prints the fitted trees and saves the whole pipeline."""
    cols = [f"f{i}" for i in range(1, num_features + 1)]
    samples = M.identify_rows(M.libsvm_rows(read_table(spark, tables, "boost_samples"), num_features))
    samples = M.assemble_features(samples.withColumn("label_text", F.col("label").cast("string")),
                                  cols).persist()
    label_indexer = M.fit_label_indexer(samples, "label_text", out="label_index")
    feature_indexer = M.index_features(samples)
    split = M.split_train_test(samples, seed=seed, by=tuple(cols)).persist()
    try:
        train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
        pipeline = M.boosted_trees_pipeline(label_indexer, feature_indexer, seed=seed,
                                            label="label_index")
        model = pipeline.fit(train)
        print(model.stages[2].toDebugString)
        M.save_model(model, scratch_path(spark, "boosted_trees"))
        metrics = M.accuracy(model.transform(test), label="label_index").collect()[0]
    finally:
        split.unpersist()
        samples.unpersist()
    return spark.createDataFrame([(metrics["test_rows"], metrics["accuracy"], metrics["test_error"])],
                                 "test_rows bigint, accuracy double, test_error double")


def evaluate_flower_model(spark: SparkSession, model_path: str, rows_path: str, target: str) -> DataFrame:
    """Score labelled measurements with the model saved at ``model_path``, store each
    scored row at ``target`` and count how often each species is taken for another:
    ``species, predicted_label, rows, species_rows``, pairs that never occur included."""
    model = M.load_model(model_path)
    scored = model.transform(M.parse_labelled_rows(spark.read.parquet(rows_path)))
    write_documents(scored.select(*M.FEATURES, "species", "prediction", "predicted_label"), target)
    counts = spark.read.parquet(target).groupBy("species", "predicted_label").agg(F.count("*").alias("n"))
    species = model.stages[0].labels
    pairs = spark.createDataFrame([(a, b) for a in species for b in species], "species string, predicted_label string")
    rows = F.coalesce("n", F.lit(0)).cast("bigint")
    return (pairs.join(counts, ["species", "predicted_label"], "left").select("species", "predicted_label", rows.alias("rows"))
            .withColumn("species_rows", F.sum("rows").over(Window.partitionBy("species"))))


def flower_model_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """How often the saved species model takes each species for another."""
    return evaluate_flower_model(spark, _trained(spark, tables), table_path(tables, "flower_train"),
                                 scratch_path(spark, "evaluated_flowers"))
