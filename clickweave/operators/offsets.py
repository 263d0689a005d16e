"""Read positions in a message log: ledgers and resuming from saved offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.common import broadcast_if_small

LEDGER_KEYS = ["topic", "partition"]


def batch_ledger(envelopes: DataFrame) -> DataFrame:
    """Per topic and partition of one batch: ``from_offset`` (lowest),
    ``until_offset`` (highest + 1, exclusive) and ``rows``."""
    return envelopes.groupBy(*LEDGER_KEYS).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count("*").alias("rows"))


def merge_ledgers(ledger: DataFrame) -> DataFrame:
    """All batches of a ledger merged per topic and partition."""
    return ledger.groupBy(*LEDGER_KEYS).agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("rows").alias("rows"))


def after_saved_offsets(envelopes: DataFrame, saved: DataFrame) -> DataFrame:
    """Rows not yet processed: at or after the saved ``until_offset`` of
    their topic and partition, or anywhere when none is saved. The saved
    positions (one per partition) are broadcast when proven small."""
    positions = saved.select(*LEDGER_KEYS, "until_offset").dropDuplicates(LEDGER_KEYS)
    positions = broadcast_if_small(positions)
    return (envelopes.join(positions, LEDGER_KEYS, "left")
            .where(F.col("until_offset").isNull() | (F.col("offset") >= F.col("until_offset")))
            .drop("until_offset"))


def starting_offsets_json(saved: DataFrame, topics: list[str],
                          partitions: dict[str, list[int]] | None = None) -> str:
    """Saved positions as a broker ``startingOffsets`` JSON document, for
    seeding a new stream. ``partitions`` lists each topic's partitions; those
    without a saved position start at the earliest offset (-2), since a broker
    start document must name every partition of a topic it names. Positions
    are one row per partition, so the collected table stays small."""
    import json

    positions: dict[str, dict[str, int]] = {t: {} for t in topics}
    for topic, parts in (partitions or {}).items():
        if topic in positions:
            positions[topic].update({str(p): -2 for p in parts})
    for row in saved.where(F.col("topic").isin(topics)).dropDuplicates(LEDGER_KEYS).collect():
        positions[row["topic"]][str(row["partition"])] = int(row["until_offset"])
    return json.dumps({t: p for t, p in positions.items() if p})


def consumer_backlog(envelopes: DataFrame, saved: DataFrame) -> DataFrame:
    """``topic, partition, until_offset, waiting, oldest_waiting`` of every partition
    with messages or a saved position: how many distinct offsets wait at or after
    the position (all where none is saved), and since when."""
    positions = saved.groupBy(*LEDGER_KEYS).agg(F.max("until_offset").alias("until_offset"))
    messages = envelopes.groupBy(*LEDGER_KEYS, "offset").agg(F.min("timestamp").alias("timestamp"))
    waits = F.col("until_offset").isNull() | (F.col("offset") >= F.col("until_offset"))
    counted = (messages.join(broadcast_if_small(positions), LEDGER_KEYS, "left").groupBy(*LEDGER_KEYS)
               .agg(F.max("until_offset").alias("until_offset"), F.count(F.when(waits, F.col("offset"))).alias("waiting"),
                    F.min(F.when(waits, F.col("timestamp"))).alias("oldest_waiting")))
    idle = positions.select("*", F.lit(0).cast("bigint").alias("waiting"), F.lit(None).cast("timestamp").alias("oldest_waiting"))
    return counted.unionByName(idle).groupBy(*LEDGER_KEYS).agg(
        F.max("until_offset").alias("until_offset"), F.max("waiting").alias("waiting"),
        F.min("oldest_waiting").alias("oldest_waiting"))
