"""Hard negatives against scoring every row for every anchor."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickweave.llm import negatives
from clickweave.llm.negatives import BlockIndex, mine_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def expected(rows, every, positives=5, wanted=10):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    score = {(a[0], b[0]): sum(math.floor(256 * np.float32(x).item()) * math.floor(256 * np.float32(y).item())
                               for x, y in zip(a[2], b[2], strict=False)) for a in rows if a[0] % every == 0 for b in rows}
    out = []
    for a in rows:
        if a[0] % every == 0:
            best = sorted(rows, key=lambda r: (-score[a[0], r[0]], r[0]))
            for p in [r for r in best if r[1] == a[1] and r[0] != a[0]][:positives]:
                top = score[a[0], p[0]]
                hard = [r for r in best if r[1] != a[1] and 30 * top <= 100 * score[a[0], r[0]] <= 90 * top][:wanted]
                out += [(a[0], p[0], i, n[0], top, score[a[0], n[0]]) for i, n in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_negatives_equal_scoring_everything(spark, spread):
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 19))
    rows = [(i, int(random.integers(3)), (centres[i % 6] + spread * random.normal(size=19)).tolist(), "mine") for i in range(600)]
    rows += [(600 + i, i % 3, [0.5] * 19, None) for i in range(60)]  # many equal vectors
    rows += [(700, None, [1.0] * 19, None), (701, 1, None, None), (710, 1, [1.0, None], None), (720, 1, [math.nan] * 19, None),
             (730, 1, [math.inf] * 19, None), (740, 2, [0.0] * 19, None), (750, 2, [0.4, 0.5], None), (760, 9, [-1.0] * 19, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = mine_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, 10)
    assert mine_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_index_leaves_out_dimensions_but_no_pair():
    random = np.random.default_rng(2)
    values = np.floor(256 * random.normal(size=(500, 40)) * np.linspace(2, 0.01, 40)).astype(np.int64)
    queries = values[:20]
    exact = values @ queries.T
    thresholds = np.sort(exact, axis=0)[-10]
    row, query = BlockIndex(values).pairs(queries, thresholds)
    found = set(zip(row.tolist(), query.tolist(), strict=True))
    assert found >= set(zip(*map(np.ndarray.tolist, np.nonzero(exact >= thresholds)), strict=True))
    assert len(found) < exact.size / 5
    assert (BlockIndex(values).scores(row, query, queries) == exact[row, query]).all()


def test_blocks_keep_every_row():
    batches = [pa.RecordBatch.from_pydict({"a": list(range(n))}) for n in (5, 0, negatives.BLOCK_ROWS * 2, 7)]
    made = list(negatives.blocks(iter(batches)))
    assert [b.num_rows for b in made] == [negatives.BLOCK_ROWS] * 2 + [12]
