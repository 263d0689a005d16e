"""State that a ``foreachBatch`` job carries from batch to batch in two folders by turns.

A batch reads what the batch before it left and writes to the other folder, so a
batch that is run again, after a failure at any point, finds the same state as before,
and the storage stays at two versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.sources.files import path_exists


def earlier_state(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before ``batch_id`` left; no rows for the first batch."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/turn={(batch_id - 1) % 2}")


def leave_state(state: DataFrame, folder: str, batch_id: int) -> None:
    """Leaves ``state`` to the next batch."""
    state.write.mode("overwrite").parquet(f"{folder}/turn={batch_id % 2}")


def newest_state(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The complete state of the latest batch, by the greatest ``batch_id`` in its rows; no
    rows before the first batch has ended. Readable while the stream runs."""
    found = [spark.read.schema(schema).parquet(f"{folder}/turn={t}") for t in (0, 1)
             if path_exists(spark, f"{folder}/turn={t}/_SUCCESS")]
    latest = [(state.agg({"batch_id": "max"}).first()[0], i) for i, state in enumerate(found)]
    known = [pair for pair in latest if pair[0] is not None]
    return found[max(known)[1]] if known else spark.createDataFrame([], schema)
