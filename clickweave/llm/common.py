"""What several corpus operators share: settling intermediate tables in the
shared folder, native text keys, and Arrow-batched text functions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import clickweave
from clickweave.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
# Text handed to one call of a text function, so that its arrays stay small.
SLICE_BYTES = 4 << 20


def settled(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Cuts the lineage: later steps neither recompute ``df`` nor depend on the
    executors that made it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def named(column: str) -> Column:
    """A top-level column by its exact name, dots included."""
    return F.col(f"`{column}`")


def columns_but(df: DataFrame, *taken: str) -> list[str]:
    """``df``'s columns without those whose names (in any case) are taken."""
    lowered = {t.lower() for t in taken}
    return [c for c in df.columns if c.lower() not in lowered]


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow`` with workers that look for this package where the caller
    has it too. On a cluster, ship the package with ``--py-files``."""
    environment = df.sparkSession.sparkContext.environment
    home = str(Path(clickweave.__file__).parents[1])
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [home, *paths]))
    return df.mapInArrow(function, schema)


def slices(batch: pa.RecordBatch, at: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` so that column ``at`` holds about ``limit`` bytes a piece;
    a longer single text makes a piece of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(at)), 0), np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def map_texts(docs: DataFrame, text_col: str, keep: list[str], fields: T.StructType,
              compute: Callable[[list[bytes]], list[pa.Array]], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The ``keep`` columns of ``docs`` followed by ``fields``, which
    ``compute`` derives from a list of whole texts (UTF-8, null as empty).

    Columns in ``keep`` that share a name with a field are replaced by it.
    No shuffle: each task streams its rows through in slices of bounded size.
    """
    keep = [c for c in keep if c.lower() not in {n.lower() for n in fields.fieldNames()}]
    carried = text_col in keep
    at = keep.index(text_col) if carried else len(keep)
    texts = [] if carried else [named(text_col).alias("_text")]
    source = docs.select(*map(named, keep), *texts)
    schema = T.StructType([*source.schema.fields[:len(keep)], *fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, at, slice_bytes):
                made = compute(utf8_texts(piece.column(at)))
                yield pa.RecordBatch.from_arrays([*piece.columns[:len(keep)], *made], names=names)

    return map_batches(source, run, schema)
