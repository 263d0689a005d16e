"""Tree classifiers: label indexing, repeatable shuffles and splits,
training, persistence and scoring of tables and streams (Spark MLlib)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.text import double_or_null, split_keep

FEATURES = ["c1", "c2", "c3", "c4"]
DEFAULT_SEED = 42
# Rows per bucket for the distributed position numbering below.
ROWS_PER_BUCKET = 1_000_000


def parse_labelled_rows(lines: DataFrame, features: list[str] = FEATURES, label: str = "species",
                        value: str = "value") -> DataFrame:
    """Valid training rows of headerless CSV ``c1,..,cN,label``: numeric
    features and a non-empty label; ``value`` (the line) is kept."""
    f = split_keep(F.col(value), ",")
    cols = {c: double_or_null(F.get(f, i)) for i, c in enumerate(features)}
    parsed = lines.select(value, F.size(f).alias("_n"), *[e.alias(c) for c, e in cols.items()],
                          F.get(f, len(features)).alias(label))
    ok = (F.col("_n") >= len(features) + 1) & (F.col(label) != "")
    for c in features:
        ok = ok & F.col(c).isNotNull()
    return parsed.where(ok).drop("_n")


ROW_ID = "_row_id"


def identify_rows(df: DataFrame) -> DataFrame:
    """Numbers equal rows from 1, so that repeated lines are told apart and seeded
    hashes depend on the rows alone, not on files, tasks or shuffles."""
    if ROW_ID in df.columns:
        return df
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return counted.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias(ROW_ID))


def row_hash(seed: int, *cols: str):
    """A seeded 64-bit hash of the given columns and the row id; the input
    must carry the id (see ``identify_rows``)."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col(ROW_ID))


def shuffle_rows(df: DataFrame, seed: int = DEFAULT_SEED, by: tuple[str, ...] = ("value",)) -> DataFrame:
    """A seeded random order: rows sorted by a seeded hash (a distributed
    range sort)."""
    return identify_rows(df).withColumn("_h", row_hash(seed, *by)).orderBy("_h").drop("_h")


def number_rows(df: DataFrame, key: str, position: str = "position",
                buckets: int | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number rows 1..n in ascending ``key`` (a 64-bit hash) order without a
    single-task sort.

    Rows go to contiguous key ranges (by the key's top bits), about
    ``rows_per_bucket`` rows each unless ``buckets`` is given; each bucket
    is numbered on its own and shifted by the sizes of the buckets before
    it, taken from a tiny per-bucket count table.
    """
    if buckets is None:
        buckets = max(1, -(-df.count() // rows_per_bucket))
    bucket = F.floor((F.col(key).cast("double") + 9.223372036854776e18) / 1.8446744073709552e19
                     * buckets).cast("int")
    rows = df.withColumn("_b", bucket)
    sizes = rows.groupBy("_b").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    within = F.row_number().over(Window.partitionBy("_b").orderBy(key))
    return (rows.withColumn("_w", within).join(F.broadcast(offsets), "_b")
            .withColumn(position, (F.col("_before") + F.col("_w")).cast("bigint"))
            .drop("_b", "_w", "_before"))


def split_train_test(df: DataFrame, test_fraction: float = 0.3, seed: int = DEFAULT_SEED,
                     by: tuple[str, ...] = ("value",), split: str = "split") -> DataFrame:
    """Adds ``split``: ``test`` for a seeded-hash share of ``test_fraction``
    of the rows, ``train`` for the rest; the same seed and input give the
    same assignment."""
    u = F.pmod(row_hash(seed + 1, *by), F.lit(1_000_000)) / 1_000_000.0
    return identify_rows(df).withColumn(split, F.when(u < test_fraction, "test").otherwise("train"))


def label_index(df: DataFrame, label: str = "species", index: str = "label_index") -> DataFrame:
    """``label, index, rows``: index 0 for the most frequent label, ties in
    label order (the order the fitted indexer uses)."""
    counts = df.groupBy(label).agg(F.count("*").alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.asc(label))
    return counts.withColumn(index, (F.row_number().over(w) - 1).cast("int")).select(label, index, "rows")


def fit_label_indexer(df: DataFrame, label: str = "species", out: str = "label"):
    """A label indexer fitted on all valid rows (most frequent first, ties
    alphabetical), before any split."""
    return StringIndexer(inputCol=label, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid="keep").fit(df)


def decision_tree_pipeline(indexer, features: list[str] = FEATURES, max_depth: int = 5,
                           seed: int = DEFAULT_SEED) -> Pipeline:
    """Indexer, feature vector, tree, and prediction back to label."""
    return Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=features, outputCol="features"),
        DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels),
    ])


def boosted_trees_pipeline(label_indexer, feature_indexer, max_iter: int = 10,
                           seed: int = DEFAULT_SEED, label: str = "label") -> Pipeline:
    """Label and feature indexers, gradient-boosted trees (binary labels),
    and prediction back to label."""
    return Pipeline(stages=[
        label_indexer, feature_indexer,
        GBTClassifier(labelCol=label, featuresCol="indexed_features", maxIter=max_iter, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=label_indexer.labels),
    ])


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``test_rows, accuracy, test_error`` of scored rows."""
    right = F.avg((F.col(label) == F.col(prediction)).cast("double"))
    return (predictions.agg(F.count("*").alias("test_rows"), right.alias("accuracy"))
            .withColumn("test_error", 1 - F.col("accuracy")))


def save_model(model: PipelineModel, path: str) -> None:
    """Persist the whole fitted pipeline, label order included."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Features plus ``prediction`` and ``predicted_label``; works on batch
    and streaming rows alike (the label indexer skips its absent input)."""
    return model.transform(rows).select(*features, "prediction", "predicted_label")


def libsvm_rows(lines: DataFrame, num_features: int, value: str = "value") -> DataFrame:
    """``label`` and dense feature columns ``f1..fN`` from LIBSVM text lines
    (``LABEL i:v ...``, indices from 1, absent features 0)."""
    parts = F.split(F.trim(F.col(value)), " +", -1)
    pairs = F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))),
                        lambda p: F.struct(F.substring_index(p, ":", 1).try_cast("int").alias("k"),
                                           F.substring_index(p, ":", -1).try_cast("double").alias("v")))
    as_map = F.map_from_entries(F.filter(pairs, lambda e: e["k"].isNotNull()))
    cols = [F.coalesce(F.try_element_at(F.col("_m"), F.lit(i)), F.lit(0.0)).alias(f"f{i}")
            for i in range(1, num_features + 1)]
    return (lines.where(F.trim(F.col(value)) != "")
            .select(F.get(parts, 0).try_cast("double").alias("label"), as_map.alias("_m"))
            .select("label", *cols))


def assemble_features(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out).transform(df)


def index_features(df: DataFrame, max_categories: int = 4, features: str = "features"):
    """A feature indexer treating features with at most ``max_categories``
    distinct values as categorical."""
    return VectorIndexer(inputCol=features, outputCol="indexed_features",
                         maxCategories=max_categories).fit(df)
