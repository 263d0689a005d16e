"""Message logs: a partitioned, offset-ordered log of binary key/value pairs.

A message source is either a live broker (``fmt="kafka"`` with its usual
options) or a folder of envelope files with the same columns, which is what
an archived topic dump looks like. Both give the envelope schema below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.text import utf8
from clickweave.sources.files import stream_files

MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, "
                  "offset long, timestamp timestamp")


def read_messages(spark: SparkSession, source: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """A bounded read of a message log (a topic dump or a broker range)."""
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **(options or {})}
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.schema(MESSAGE_SCHEMA).format(fmt).options(**(options or {})).load(source)


def read_message_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                        starting: str = "earliest", max_per_trigger: int | None = None,
                        fail_on_data_loss: bool = True,
                        options: dict[str, str] | None = None) -> DataFrame:
    """An unbounded read of a message log.

    For a broker, ``starting`` is ``earliest``, ``latest`` or per-partition
    JSON offsets, ``max_per_trigger`` caps offsets per micro-batch and
    ``options`` carries ``subscribe`` or ``assign``. For envelope files the
    cap counts files per micro-batch. After the first run the checkpoint,
    not ``starting``, decides where reading resumes.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": starting, "failOnDataLoss": str(fail_on_data_loss).lower(),
                **(options or {})}
        if max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load()
    if starting != "earliest":
        raise ValueError("files are always read from the earliest on")
    return stream_files(spark, source, MESSAGE_SCHEMA, fmt=fmt,
                        max_files_per_trigger=max_per_trigger, options=options)


def project_messages(envelopes: DataFrame) -> DataFrame:
    """Readable rows: key and value as UTF-8 text with their position."""
    return envelopes.select(utf8("key").alias("key"), utf8("value").alias("value"),
                            "topic", "partition", "offset")


def topic_values(envelopes: DataFrame, topic: str, *keep: str) -> DataFrame:
    """The UTF-8 values of one topic, plus any envelope columns to keep."""
    return (envelopes.where(F.col("topic") == topic)
            .select(utf8("value").alias("value"), *keep))
