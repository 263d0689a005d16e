"""Streams over the message and access logs that remember a bounded past: producer
retries, course pages that led to a start, and clients with many requests.

Each job takes its source, output and checkpoint locations. Without an ``interval`` it
ends when all is read, otherwise it runs on; a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.functions.text import utf8
from clickweave.functions.times import digits_of, wall_clock
from clickweave.operators.access import format_access_log
from clickweave.operators.clicks import course_visits
from clickweave.sinks.files import overwrite_batch
from clickweave.sources.files import stream_files
from clickweave.sources.messages import read_message_stream
from clickweave.streaming.runner import Store, for_each_batch, run_until_read
from clickweave.streaming.state import earlier_state, leave_state, newest_state

MESSAGE_ROWS = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
SEEN_SCHEMA = "topic string, key binary, value binary, last timestamp"
VISIT_SCHEMA = "kind string, ip string, course_id int, time timestamp"
START_ROWS = "ip string, course_id int, started_at timestamp, viewed_at timestamp"
HEAVY_SCHEMA = ("day string, requests bigint, clients struct<sketch: binary, maxItemsTracked: int, itemDataType: string, "
                "itemDataTypeDDL: string>, batch_id bigint")
# How long before a start its page may have been seen, and how late a click may arrive.
VIEW_DAYS, LATE_DAYS = 7, 3
# Counters per day. Counts err by 3.5 / COUNTERS of the day's requests at most, which is 4% of the least heavy client.
COUNTERS = 1 << 13


def first_of_retries(messages: DataFrame, seen: DataFrame, delay: int) -> DataFrame:
    """The ``messages`` that are no retries: nothing with the same topic, key and value came at
    most ``delay`` seconds before, neither among them nor in ``seen`` (``last``: when it last came).

    Two messages in the same slot of ``delay`` seconds are always close enough, so only the
    first of each slot can be new, and only slots are put in order, however often a message repeats.
    """
    content = ["topic", "key", "value"]
    micros = F.unix_micros("timestamp")
    slots = (messages.groupBy(*content, F.floor(micros / (delay * 1_000_000)).alias("slot"))
             .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"), F.max("timestamp").alias("last")))
    earlier = seen.select(*content, F.lit(None).cast("bigint").alias("slot"),
                          F.lit(None).cast(slots.schema["first"].dataType).alias("first"), "last")
    order = Window.partitionBy(*content).orderBy(F.asc_nulls_first("slot"))
    pause = F.unix_micros("first.timestamp") - F.unix_micros(F.lag("last").over(order))
    return (slots.unionByName(earlier).withColumn("pause", pause)
            .where(F.col("first").isNotNull() & (F.col("pause").isNull() | (F.col("pause") > delay * 1_000_000)))
            .select("topic", "first.partition", "first.offset", "first.timestamp", utf8("key").alias("key"), utf8("value").alias("value")))


def messages_without_retries(spark: SparkSession, source: str, target: str, checkpoint: str, delay: int = 60,
                             fmt: str = "parquet", options: dict[str, str] | None = None, max_per_trigger: int | None = None,
                             interval: str | None = None, store: Store | None = None) -> StreamingQuery:
    """Pass on every message that is no producer's retry.

    Messages arrive in order of timestamp, in any order within a batch. A batch's rows replace those of
    an earlier attempt at it. Only contents seen within ``delay`` seconds of the newest message are remembered.
    """
    stream = read_message_stream(spark, source, fmt=fmt, options=options, max_per_trigger=max_per_trigger)
    keep = store or (lambda rows, batch_id: overwrite_batch(rows, f"{target}/messages", batch_id))

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = earlier_state(batch.sparkSession, f"{target}/seen", batch_id, SEEN_SCHEMA)
        batch = batch.select("topic", "partition", "offset", "timestamp", "key", "value").persist()
        try:
            keep(first_of_retries(batch, seen, delay), batch_id)
            known = seen.unionByName(batch.select("topic", "key", "value", F.col("timestamp").alias("last")))
            newest = known.agg(F.max(F.unix_micros("last"))).first()[0]
            still = F.unix_micros("last") >= F.lit(newest) - delay * 1_000_000
            leave_state(known.where(still).groupBy("topic", "key", "value").agg(F.max("last").alias("last")), f"{target}/seen", batch_id)
        finally:
            batch.unpersist()

    return run_until_read(for_each_batch(stream, handle), checkpoint, interval)


def starts_after_views(visits: DataFrame, days: int = VIEW_DAYS) -> DataFrame:
    """``ip, course_id, started_at, viewed_at``: each start with the latest view of the course's page by
    the same address, at most ``days`` days before it.

    ``visits`` has one row per kind (``view`` or ``start``), address, course and second, so a very
    busy address has no more rows for a course than the time has seconds.
    """
    order = (Window.partitionBy("ip", "course_id").orderBy("time", F.desc("kind"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    viewed = F.last(F.when(F.col("kind") == "view", F.col("time")), ignorenulls=True).over(order)
    return (visits.withColumn("viewed_at", viewed).where("kind = 'start'")
            .where(F.unix_seconds("time") - F.unix_seconds("viewed_at") <= days * 86_400)
            .select("ip", "course_id", F.col("time").alias("started_at"), "viewed_at"))


def course_starts(spark: SparkSession, source: str, target: str, checkpoint: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None, max_per_trigger: int | None = None,
                  interval: str | None = None, store: Store | None = None) -> StreamingQuery:
    """Tie starts of courses to the page visits that led to them, whichever arrives first.

    Messages over ``LATE_DAYS`` days late are left out. Clicks are remembered until no message can
    arrive that they belong to. A view that arrives after a start may give the start a later
    ``viewed_at``: a store must keep the greatest one, as ``read_course_starts`` does.
    """
    stream = read_message_stream(spark, source, fmt=fmt, options=options, max_per_trigger=max_per_trigger)
    keep = store or (lambda rows, batch_id: overwrite_batch(rows, f"{target}/starts", batch_id))
    clicks = stream.where("topic = 'course_clicks'").select(utf8("value").alias("value"), "timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            arrived = course_visits(batch)
            in_time = F.unix_micros("timestamp") - F.unix_micros("time") <= LATE_DAYS * 86_400_000_000
            known = (earlier_state(spark, f"{target}/clicks", batch_id, VISIT_SCHEMA)
                     .unionByName(arrived.where(in_time).select("kind", "ip", "course_id", "time")).distinct())
            keep(starts_after_views(known), batch_id)
            now = batch.agg(F.max(F.unix_seconds("timestamp"))).first()[0]
            # A view serves starts up to a week later, and both may still come late.
            span = F.when(F.col("kind") == "view", VIEW_DAYS + LATE_DAYS).otherwise(LATE_DAYS) * 86_400
            still = F.lit(True) if now is None else F.unix_seconds("time") + span >= now
            leave_state(known.where(still), f"{target}/clicks", batch_id)
        finally:
            batch.unpersist()

    return run_until_read(for_each_batch(clicks, handle), checkpoint, interval)


def read_course_starts(spark: SparkSession, target: str) -> DataFrame:
    """``ip, course_id, started_at, viewed_at, wait_seconds`` of every start that a view led to; times as yyyyMMddHHmmss."""
    pairs = spark.read.schema(START_ROWS).parquet(f"{target}/starts")
    latest = pairs.groupBy("ip", "course_id", "started_at").agg(F.max("viewed_at").alias("viewed_at"))
    digits = [digits_of(wall_clock(F.col(c))).alias(c) for c in ("started_at", "viewed_at")]
    return latest.select("ip", "course_id", *digits,
                         (F.unix_seconds("started_at") - F.unix_seconds("viewed_at")).alias("wait_seconds"))


def heavy_clients(spark: SparkSession, log_folder: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
                  interval: str | None = None) -> StreamingQuery:
    """Keep a summary of each day's most frequent client addresses current from arriving log files.

    A day's summary has a fixed number of counters, however many addresses appear, and
    summaries of batches are merged without loss of their bounds.
    """
    lines = stream_files(spark, log_folder, "value string", max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = format_access_log(batch).select(F.substring("time", 1, 10).alias("day"), "ip")
        arrived = requests.groupBy("day").agg(F.count("*").alias("requests"), F.expr(f"approx_top_k_accumulate(ip, {COUNTERS})").alias("clients"))
        known = earlier_state(batch.sparkSession, f"{target}/days", batch_id, HEAVY_SCHEMA)
        merged = (known.drop("batch_id").unionByName(arrived).groupBy("day")
                  .agg(F.sum("requests").alias("requests"), F.expr(f"approx_top_k_combine(clients, {COUNTERS})").alias("clients")))
        leave_state(merged.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{target}/days", batch_id)

    return run_until_read(for_each_batch(lines, handle), checkpoint, interval)


def read_heavy_clients(spark: SparkSession, target: str, share: float = 0.015) -> DataFrame:
    """``day, ip, approx_requests`` of the addresses with about ``share`` of a day's requests or more."""
    days = newest_state(spark, f"{target}/days", HEAVY_SCHEMA)
    top = F.expr(f"approx_top_k_estimate(clients, {int(2 / share)})")
    return (days.select("day", "requests", F.explode(top).alias("top"))
            .where(F.col("top.count") >= F.col("requests") * share)
            .select("day", F.col("top.item").alias("ip"), F.col("top.count").cast("double").alias("approx_requests")))
