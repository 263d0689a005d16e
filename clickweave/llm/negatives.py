"""Hard negatives for contrastive training, mined by threshold joins.

For each anchor the best rows of its own label are its positives; its hard negatives
are rows of other labels that score just below a positive. Both are the best few rows
inside a window of scores. A join with a threshold finds them: an inverted index over
blocks of rows leaves out the last dimensions of a row where the norms of what is left
show that they cannot lift it over the threshold; partial scores are added up, pairs
that cannot reach the threshold are dropped, and the rest are scored exactly. Windows
that did not fill are asked for again with a lower threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.common import map_batches, named, settled
from clickweave.llm.store import open_store
from clickweave.session import scratch_path

# Rows and queries compared at once, and pairs scored at once, which bound a worker's memory.
BLOCK_ROWS, BLOCK_QUERIES, BLOCK_PAIRS = 1 << 14, 256, 1 << 16
# Dimensions that share a list of the index.
STEP = 8
# Thresholds tried before a window's own lower end, as shares of a query's scale.
POSITIVE_STEPS, NEGATIVE_STEPS = (0.5, 0.25), (0.75, 0.5)
# Room for rounding in the bounds; scores themselves are whole numbers.
SLACK = 1e-9
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def matrix(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """The vectors' components times ``scale``, rounded down; short vectors end with zeros."""
    lengths = np.asarray(vectors.value_lengths())
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten(), np.float64)
    return np.floor(out * scale).astype(np.int64)


def rest_norms(values: np.ndarray) -> np.ndarray:
    """Norms of each row from every ``STEP``-th dimension on, and zero for nothing left."""
    squares = np.add.reduceat(values.astype(np.float64) ** 2, np.arange(0, values.shape[1], STEP), axis=1)
    left = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
    return np.concatenate([left, np.zeros((len(left), 1))], axis=1)


class BlockIndex:
    """An inverted index over a block of rows; every list covers ``STEP`` dimensions."""

    def __init__(self, values: np.ndarray) -> None:
        # Dimensions that carry most come first, so that little is left soon.
        self.order = np.argsort(-(values.astype(np.float64) ** 2).sum(0), kind="stable")
        self.values = values[:, self.order]
        self.plain = self.values.astype(np.float64)
        self.rest = rest_norms(self.values)

    def pairs(self, queries: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and queries whose product may reach the query's threshold; none that does is missing."""
        queries = queries[:, self.order].astype(np.float64)
        rest = rest_norms(queries)
        room = SLACK * self.rest[:, :1].max(initial=0) * rest[:, 0].max(initial=0) + 1
        covered = self.rest * rest.max(0) + room < thresholds.min()
        covered[:, -1] = True
        depth = covered.argmax(1)
        # With the deepest rows first, each list of the index is a prefix of the block.
        deepest = np.argsort(-depth, kind="stable")
        listed = len(depth) - np.cumsum(np.bincount(depth, minlength=self.rest.shape[1]))
        scores = np.zeros((len(depth), len(queries)))
        plain = self.plain[deepest[:listed[0]]]
        for i, n in enumerate(listed[:-1]):
            if n:
                part = slice(i * STEP, (i + 1) * STEP)
                scores[:n] += plain[:n, part] @ queries[:, part].T
        depth = depth[deepest]
        scores += self.rest[deepest, depth][:, None] * rest[:, depth].T
        row, query = np.nonzero(scores + room >= thresholds)
        return deepest[row], query

    def scores(self, row: np.ndarray, query: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Exact products of pairs."""
        queries = queries[:, self.order]
        out = np.empty(len(row), np.int64)
        for at in range(0, len(row), BLOCK_PAIRS):
            part = slice(at, at + BLOCK_PAIRS)
            out[part] = np.einsum("ij,ij->i", self.values[row[part]], queries[query[part]])
        return out


def threshold_join(rows: DataFrame, asked: str, want: int, same_label: bool, width: int, scale: int) -> DataFrame:
    """The best ``want`` rows of every block for each query in the folder ``asked``: ``query``, ``score``, ``found``.

    A query has ``query``, ``own`` (an id that it must not find), ``label``, ``vector``,
    ``threshold`` and ``top``; rows score between the last two. Queries are read in blocks by each task.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids, labels = (np.asarray(block.column(i)) for i in (0, 1))
            index = BlockIndex(matrix(block.column(2), width, scale))
            store, path = open_store(asked)
            for batch in dataset.dataset(path, filesystem=store, format="parquet").to_batches(batch_size=BLOCK_QUERIES):
                if batch.num_rows:
                    own, label, threshold, top, number = (np.asarray(batch.column(c)) for c in ("own", "label", "threshold", "top", "query"))
                    vectors = matrix(batch.column("vector"), width, scale)
                    row, query = index.pairs(vectors, threshold)
                    fits = ((labels[row] == label[query]) == same_label) & (ids[row] != own[query])
                    row, query = row[fits], query[fits]
                    score = index.scores(row, query, vectors)
                    fits = (score >= threshold[query]) & (score <= top[query])
                    row, query, score = row[fits], query[fits], score[fits]
                    order = np.lexsort((ids[row], ~score, query))
                    best = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < want]
                    yield pa.RecordBatch.from_arrays([pa.array(number[query[best]]), pa.array(score[best]), pa.array(ids[row[best]])],
                                                     names=["query", "score", "found"])

    return map_batches(rows, join, "query long, score long, found long")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``BLOCK_ROWS``, but for the last one."""
    waiting, size = [], 0
    for batch in batches:
        while batch.num_rows:
            waiting.append(batch.slice(0, BLOCK_ROWS - size))
            batch = batch.slice(BLOCK_ROWS - size)
            size += waiting[-1].num_rows
            if size == BLOCK_ROWS:
                yield pa.concat_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def fill_windows(rows: DataFrame, queries: DataFrame, want: int, same_label: bool, steps: tuple[float, ...],
                 width: int, scale: int) -> DataFrame:
    """The best ``want`` rows for each query that score from ``bottom`` to ``top``: ``query``, ``score``, ``found``, ``place``.

    Each round lowers the threshold of the windows that are not full yet, to the next share
    of ``size`` and at last to ``bottom``.
    """
    done = None
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    for share in (*steps, None):
        lowered = F.col("bottom") if share is None else F.greatest(F.col("bottom"), (F.col("size") * share).cast("long"))
        asked = scratch_path(rows.sparkSession, "asked")
        queries.withColumn("threshold", lowered).write.parquet(asked)
        found = settled(threshold_join(rows, asked, want, same_label, width, scale)
                        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= want), "window-rows")
        if share is not None:
            full = found.where(F.col("place") == want).select("query")
            queries = settled(queries.join(full, "query", "left_anti"), "open-windows")
            found = found.join(full, "query", "left_semi")
        done = found if done is None else done.unionByName(found)
        if share is not None and queries.isEmpty():
            break
    return settled(done, "full-windows")


def mine_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives``
    best rows of other labels that score ``lowest`` to ``highest`` percent of the positive:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``anchors`` says which rows are anchors. A score is the inner product after each component is
    multiplied by ``scale`` and rounded down, and must fit a long; ties go to the smaller id. Rows
    without an id or a label, without a vector, or with a null or non-finite component take no part.
    Vectors of unequal length are filled up with zeros. Repeated rows are found each, but an anchor
    asks once and never finds its own id. Anchors without positives, and positives below zero,
    have no negatives. An empty table gives an empty result.
    """
    usable = F.forall(named(vector_col), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    ready = (rows.where(named(id_col).isNotNull() & named(label_col).isNotNull() & usable)
             .select(named(id_col).cast("long").alias("id"), named(label_col).cast("long").alias("label"),
                     named(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks")))
    width = ready.agg(F.max(F.size("vector"))).first()[0] or 1
    against = ready.drop("asks")
    asking = settled(ready.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                     .select("id", "row.*"), "anchors")
    whole = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * scale), F.lit(2)))
    near = fill_windows(against, asking.select(
        F.col("id").alias("query"), F.col("id").alias("own"), "label", "vector", whole.alias("size"),
        F.lit(LOWEST).alias("bottom"), F.lit(HIGHEST).alias("top")), positives, True, POSITIVE_STEPS, width, scale)
    # Positives with equal scores have the same negatives.
    windows = settled(near.where("score >= 0").select(F.col("query").alias("id"), F.col("score").alias("positive_score")).distinct()
                      .withColumn("window", F.monotonically_increasing_id()), "negative-windows")
    top = F.expr(f"positive_score * {highest} div 100")
    bottom = F.expr(f"(positive_score * {lowest} + 99) div 100")
    hard = fill_windows(against, windows.join(asking, "id").select(
        F.col("window").alias("query"), F.col("id").alias("own"), "label", "vector", top.alias("size"),
        bottom.alias("bottom"), top.alias("top")), negatives, False, NEGATIVE_STEPS, width, scale)
    return (near.select(F.col("query").alias("id"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(windows, ["id", "positive_score"])
            .join(hard.select(F.col("query").alias("window"), F.col("place").alias("rank"), F.col("found").alias("negative_id"),
                              F.col("score").alias("negative_score")), "window")
            .select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
