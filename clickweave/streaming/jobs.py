"""Restart-safe streaming jobs over message logs and arriving files.

Every job takes its source, its output location and its checkpoint
location. The checkpoint decides where a restarted job resumes. Jobs that
keep lasting counters never increment in place: each micro-batch rewrites
its own ``batch_id`` partition of a delta table (so a replayed batch
replaces, not adds) and readers sum the deltas. One output location belongs
to one checkpoint, since batch ids restart with a new checkpoint.

Without an ``interval`` a job returns its ended query once everything available is
processed; with one it returns the query that runs on. A ``store`` receives each batch's
rows and id in place of the Parquet output. Spark may hand it a batch again after a
failure, so it must replace what it holds of a repeated id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.functions.jsonx import is_json_object
from clickweave.operators import clicks as K
from clickweave.operators import offsets as O
from clickweave.operators import people as P
from clickweave.operators import records as R
from clickweave.operators import words as W
from clickweave.operators.access import clean_access_log
from clickweave.operators.common import broadcast_if_small
from clickweave.sinks.files import batches_in, latest_in, overwrite_batch
from clickweave.sources.files import path_exists, stream_files
from clickweave.sources.messages import read_message_stream, topic_values
from clickweave.streaming.runner import Store, for_each_batch, run_until_read
from clickweave.streaming.state import earlier_state, leave_state

ENVELOPE = ("topic", "partition", "offset")
TRAFFIC_COLUMNS = ["kind", "metric_key", "member", "n"]


def _append(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
            interval: str | None = None, store: Store | None = None) -> StreamingQuery:
    """Append the stream's rows to the table at ``path``, or hand them to ``store``."""
    if store:
        return run_until_read(for_each_batch(stream, store), checkpoint, interval)
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", path)
    return run_until_read(writer.partitionBy(*partition_by) if partition_by else writer, checkpoint, interval)


# ------------------------------------------------------------ access log

def clean_access_stream(spark: SparkSession, log_folder: str, ranges_path: str, output: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        zone: str = "UTC", interval: str | None = None, store: Store | None = None) -> StreamingQuery:
    """Clean log files as they arrive in ``log_folder`` (Parquet files of
    ``value`` lines) and append the rows to the day-partitioned table at
    ``output``. The file sink's commit log and the checkpoint make a restart
    neither lose nor repeat lines."""
    lines = stream_files(spark, log_folder, "value string",
                         max_files_per_trigger=max_files_per_trigger)
    clean = clean_access_log(lines, spark.read.parquet(ranges_path), zone=zone)
    return _append(clean, output, checkpoint, partition_by=["day"], interval=interval, store=store)


# ---------------------------------------------------------------- clicks

def course_click_counters(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_per_trigger: int | None = None, fmt: str = "parquet",
                          options: dict[str, str] | None = None, interval: str | None = None,
                          store: Store | None = None) -> StreamingQuery:
    """Keep per-day course click counters current from the click topic.
    Each batch writes its own ``daily_course_clicks`` deltas."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options, max_per_trigger=max_per_trigger)
    clicks = K.course_clicks(topic_values(stream, "course_clicks"))
    keep = store or batches_in(f"{target}/deltas")

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep(K.daily_course_clicks(batch), batch_id)

    return run_until_read(for_each_batch(clicks, handle), checkpoint, interval)


def newest_rows(spark: SparkSession, target: str, schema: str, last: int | None = None) -> DataFrame:
    """Committed rows of a delta table: the newest compacted base under
    ``target/base/through=N`` (if any) plus the deltas of batches after N, up to
    batch ``last`` if given."""
    deltas = spark.read.schema(schema + ", batch_id bigint").parquet(f"{target}/deltas")
    if last is not None:
        deltas = deltas.where(F.col("batch_id") <= last)
    if path_exists(spark, f"{target}/base"):
        base = spark.read.schema(schema + ", through bigint").parquet(f"{target}/base")
        # Files of a base appear one by one; the marker comes last.
        versions = sorted((r.through for r in base.select("through").distinct().collect()), reverse=True)
        through = next((v for v in versions if path_exists(spark, f"{target}/base/through={v}/_SUCCESS")), None)
        if through is not None:
            return deltas.where(F.col("batch_id") > through).drop("batch_id").unionByName(
                base.where(F.col("through") == through).drop("through"))
    return deltas.drop("batch_id")


CLICK_COUNTER_SCHEMA = "day_course string, click_count bigint"


def read_course_click_counters(spark: SparkSession, target: str, last: int | None = None) -> DataFrame:
    """Current counter totals, or those after batch ``last``; readable while the stream runs."""
    rows = newest_rows(spark, target, CLICK_COUNTER_SCHEMA, last)
    return rows.groupBy("day_course").agg(F.sum("click_count").cast("bigint").alias("click_count"))


def compact_course_click_counters(spark: SparkSession, target: str) -> int | None:
    """Fold every committed delta into a new base version ``through=N``
    (N the last batch folded in) and return N. Readers switch to the new
    base once it is complete; deltas and older bases are left in place, so
    a reader that started earlier still sees a consistent table, and a
    replayed batch after N still replaces its own delta."""
    deltas = spark.read.schema(CLICK_COUNTER_SCHEMA + ", batch_id bigint").parquet(f"{target}/deltas")
    through = deltas.agg(F.max("batch_id")).collect()[0][0]
    if through is None:
        return None
    totals = read_course_click_counters(spark, target, through)
    totals.write.mode("overwrite").parquet(f"{target}/base/through={through}")
    return int(through)


def traffic_counters(spark: SparkSession, source: str, target: str, checkpoint: str,
                     max_per_trigger: int | None = None, fmt: str = "parquet",
                     options: dict[str, str] | None = None, interval: str | None = None,
                     store: Store | None = None) -> StreamingQuery:
    """Keep hourly page views, site-hour page views and daily visitor sets
    current. Each batch writes one delta partition holding its counts, its
    visitor members and its end offsets, so the three metrics and the read
    position commit together."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options, max_per_trigger=max_per_trigger)
    beacons = topic_values(stream, "pageviews", *ENVELOPE)
    keep = store or batches_in(f"{target}/deltas")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            views = K.pageviews(batch)
            pv = K.hourly_pageviews(views).select(
                F.lit("count").alias("kind"), F.concat(F.lit("pv_"), "hour").alias("metric_key"),
                F.lit(None).cast("string").alias("member"), F.col("pv").alias("n"))
            site_pv = K.site_hourly_pageviews(views).select(
                F.lit("count").alias("kind"),
                F.concat(F.lit("site_pv_"), "site_id", F.lit("_"), "hour").alias("metric_key"),
                F.lit(None).cast("string").alias("member"), F.col("pv").alias("n"))
            members = K.visitor_members(views).select(
                F.lit("member").alias("kind"), F.concat(F.lit("uv_"), "day").alias("metric_key"),
                F.col("user_id").alias("member"), F.lit(None).cast("bigint").alias("n"))
            ends = O.batch_ledger(batch).select(
                F.lit("offset").alias("kind"),
                F.concat_ws("/", "topic", F.col("partition").cast("string")).alias("metric_key"),
                F.lit(None).cast("string").alias("member"), F.col("until_offset").alias("n"))
            keep(pv.unionByName(site_pv).unionByName(members).unionByName(ends), batch_id)
        finally:
            batch.unpersist()

    return run_until_read(for_each_batch(beacons, handle), checkpoint, interval)


TRAFFIC_ROW_SCHEMA = "kind string, metric_key string, member string, n bigint"


def _traffic_rows(spark: SparkSession, target: str, last: int | None = None) -> DataFrame:
    return newest_rows(spark, target, TRAFFIC_ROW_SCHEMA, last)


def read_traffic_counters(spark: SparkSession, target: str) -> DataFrame:
    """``metric_key, n``: summed page-view counts and distinct visitor-set
    sizes across all committed batches."""
    rows = _traffic_rows(spark, target)
    counts = (rows.where(F.col("kind") == "count").groupBy("metric_key")
              .agg(F.sum("n").cast("bigint").alias("n")))
    visitors = (rows.where(F.col("kind") == "member").select("metric_key", "member")
                .dropDuplicates().groupBy("metric_key").agg(F.count("*").alias("n")))
    return counts.unionByName(visitors)


def read_committed_offsets(spark: SparkSession, target: str) -> DataFrame:
    """``topic, partition, until_offset`` committed with the counters."""
    ends = _traffic_rows(spark, target).where(F.col("kind") == "offset")
    key = F.split(F.col("metric_key"), "/")
    return (ends.groupBy("metric_key").agg(F.max("n").alias("until_offset"))
            .select(F.get(key, 0).alias("topic"), F.get(key, 1).cast("int").alias("partition"),
                    "until_offset"))


def compact_traffic_counters(spark: SparkSession, target: str) -> int | None:
    """Fold every committed traffic delta into a new base version
    ``through=N``: counts summed, visitor members deduplicated (still members,
    never sizes), end offsets at their maximum. Earlier files stay in place."""
    deltas = spark.read.schema(TRAFFIC_ROW_SCHEMA + ", batch_id bigint").parquet(f"{target}/deltas")
    through = deltas.agg(F.max("batch_id")).collect()[0][0]
    if through is None:
        return None
    rows = _traffic_rows(spark, target, through)
    counts = rows.where(F.col("kind") == "count").groupBy("kind", "metric_key").agg(
        F.lit(None).cast("string").alias("member"), F.sum("n").cast("bigint").alias("n"))
    members = rows.where(F.col("kind") == "member").select(*TRAFFIC_COLUMNS).dropDuplicates(
        ["metric_key", "member"])
    ends = rows.where(F.col("kind") == "offset").groupBy("kind", "metric_key").agg(
        F.lit(None).cast("string").alias("member"), F.max("n").alias("n"))
    base = counts.unionByName(members).unionByName(ends)
    base.write.mode("overwrite").parquet(f"{target}/base/through={through}")
    return int(through)


def route_clicks(spark: SparkSession, source: str, target: str, checkpoint: str,
                 fmt: str = "parquet",
                 options: dict[str, str] | None = None, interval: str | None = None,
                 store: Store | None = None) -> StreamingQuery:
    """Route click records by status into one sub-collection per route, in
    one pass over the stream."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options)
    routed = K.route_clicks_by_status(topic_values(stream, "course_clicks"))
    return _append(routed, target, checkpoint, partition_by=["route"], interval=interval, store=store)


# ---------------------------------------------------------------- people

def ingest_people(spark: SparkSession, source: str, collection: str, checkpoint: str,
                  starting: str = "earliest", max_per_trigger: int | None = None,
                  fmt: str = "parquet",
                  options: dict[str, str] | None = None, interval: str | None = None,
                  store: Store | None = None) -> StreamingQuery:
    """``name:country:age`` messages appended as typed documents."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options, starting=starting,
                                 max_per_trigger=max_per_trigger)
    people = P.people_records(topic_values(stream, "people"))
    return _append(people, collection, checkpoint, interval=interval, store=store)


def route_people(spark: SparkSession, source: str, target: str, checkpoint: str,
                 routes: dict[str, str] | None = None, default: str | None = None,
                 fmt: str = "parquet",
                 options: dict[str, str] | None = None, interval: str | None = None,
                 store: Store | None = None) -> StreamingQuery:
    """Person JSON messages routed per message by their name."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options)
    routed = P.route_by_json_field(topic_values(stream, "people_json"), "name",
                                   routes or P.NAME_ROUTES, default)
    return _append(routed, target, checkpoint, partition_by=["route"], interval=interval, store=store)


def enrich_city_metrics(spark: SparkSession, source: str, load_dimension: Callable[[], DataFrame],
                        target: str, checkpoint: str, missing_id: int = 0,
                        fmt: str = "parquet",
                        options: dict[str, str] | None = None, interval: str | None = None,
                        store: Store | None = None) -> StreamingQuery:
    """City metric messages left-joined to a city dimension that is loaded
    again for every batch, so added cities take effect at once. An id equal
    to ``missing_id`` reads as null, like no match."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options)
    metrics = R.city_metrics(topic_values(stream, "city_metrics"))
    keep = store or batches_in(target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dim = load_dimension().select(F.col("city").alias("_city"), "city_id")
        joined = P.join_dimension(batch, dim, "city", "_city", how="left")
        out = joined.select("city", F.nullif(F.col("city_id"), F.lit(missing_id)).alias("city_id"),
                            "five", "four", "three", "two", "one")
        keep(out, batch_id)

    return run_until_read(for_each_batch(metrics, handle), checkpoint, interval)


def select_json_events(spark: SparkSession, source: str, target: str, checkpoint: str,
                       view: str = "json_events", fmt: str = "parquet",
                       options: dict[str, str] | None = None, interval: str | None = None,
                       store: Store | None = None) -> StreamingQuery:
    """JSON messages parsed into ``a, b, c`` text, registered as a streaming
    view and selected with SQL, appended to ``target``."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options)
    R.parse_json_events(topic_values(stream, "json_events")).createOrReplaceTempView(view)
    return _append(spark.sql(f"SELECT a, b, c FROM {view}"), target, checkpoint, interval=interval, store=store)


def people_group_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                        view: str = "people_stream", fmt: str = "parquet",
                        options: dict[str, str] | None = None, interval: str | None = None,
                        store: Store | None = None) -> StreamingQuery:
    """Counts of arriving person JSON records by name and age, computed with
    SQL over a streaming view; the complete result replaces ``target`` on
    every trigger."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options)
    values = topic_values(stream, "people_json")
    doc = F.when(is_json_object(F.col("value")), F.from_json("value", "name string, age int"))
    return _count_by_name_and_age(values.select(doc.alias("_p")).select("_p.name", "_p.age"), target, checkpoint, view,
                                  interval, store)


def _count_by_name_and_age(people: DataFrame, target: str, checkpoint: str, view: str, interval: str | None = None,
                           store: Store | None = None) -> StreamingQuery:
    people.createOrReplaceTempView(view)
    counts = people.sparkSession.sql(f"SELECT name, age, count(*) AS cnt FROM {view} GROUP BY name, age")

    return run_until_read(for_each_batch(counts, store or latest_in(target), mode="complete"), checkpoint, interval)


def ingest_people_files(spark: SparkSession, folder: str, collection: str, counts: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, separator: str | None = None,
                        interval: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Person JSON documents picked up from text files as they arrive in ``folder``, each
    file once, and appended to ``collection`` under fixed types. ``counts`` holds how many
    there are by name and age, replaced on every trigger. Returns the queries of both.

    Documents stand on a line each, or end with ``separator`` where they may hold
    line breaks. Text that is not one complete JSON object is left out.
    """
    options = {"lineSep": separator} if separator else None
    texts = stream_files(spark, folder, "value string", "text", max_files_per_trigger, options)
    people = P.person_documents(texts)
    return (_append(people, collection, f"{checkpoint}/documents", interval=interval),
            _count_by_name_and_age(people, counts, f"{checkpoint}/counts", "people_from_files", interval))


# ----------------------------------------------------------------- words

def batch_word_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_per_trigger: int | None = None, fmt: str = "parquet",
                      options: dict[str, str] | None = None, interval: str | None = None,
                      store: Store | None = None) -> StreamingQuery:
    """Word counts of each micro-batch on its own, tagged with ``batch_id``."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options, max_per_trigger=max_per_trigger)
    lines = topic_values(stream, "words")
    keep = store or batches_in(target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep(W.word_count(batch), batch_id)

    return run_until_read(for_each_batch(lines, handle), checkpoint, interval)


def running_word_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_per_trigger: int | None = None, fmt: str = "parquet",
                        options: dict[str, str] | None = None, interval: str | None = None,
                        store: Store | None = None) -> StreamingQuery:
    """Cumulative word counts kept in the state store (never expiring); the
    whole table replaces ``target`` on every trigger."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options, max_per_trigger=max_per_trigger)
    counts = W.word_count(topic_values(stream, "words"))

    return run_until_read(for_each_batch(counts, store or latest_in(target), mode="complete"), checkpoint, interval)


def word_count_snapshots(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_per_trigger: int | None = None, fmt: str = "parquet",
                         options: dict[str, str] | None = None, interval: str | None = None,
                         store: Store | None = None) -> StreamingQuery:
    """After each batch, append ``time, word, total`` for every known word
    (one snapshot per ``batch_id``, replaced if the batch is replayed)."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options, max_per_trigger=max_per_trigger)
    counts = W.word_count(topic_values(stream, "words"))
    keep = store or batches_in(target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        snap = batch.select(F.current_timestamp().alias("time"), "word",
                            F.col("count").alias("total"))
        keep(snap, batch_id)

    return run_until_read(for_each_batch(counts, handle, mode="complete"), checkpoint, interval)


# --------------------------------------------------------------- offsets

def offset_ledger(spark: SparkSession, source: str, target: str, checkpoint: str,
                  max_per_trigger: int | None = None, fmt: str = "parquet",
                  options: dict[str, str] | None = None, interval: str | None = None,
                  store: Store | None = None) -> StreamingQuery:
    """Append one ledger row per batch, topic and partition."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options, max_per_trigger=max_per_trigger)
    keep = store or batches_in(target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep(O.batch_ledger(batch), batch_id)

    return run_until_read(for_each_batch(stream.select(*ENVELOPE), handle), checkpoint, interval)


def read_ledger(spark: SparkSession, target: str) -> DataFrame:
    ledger = spark.read.schema("topic string, partition int, from_offset bigint, "
                               "until_offset bigint, rows bigint, batch_id bigint").parquet(target)
    return O.merge_ledgers(ledger)


def resume_from_saved(spark: SparkSession, source: str, saved: DataFrame, target: str,
                      checkpoint: str, fmt: str = "parquet", starting: str = "earliest",
                      options: dict[str, str] | None = None, interval: str | None = None,
                      store: Store | None = None) -> StreamingQuery:
    """Consume messages from saved positions: rows before a partition's saved
    ``until_offset`` are skipped, partitions without one start at the
    earliest offset. After each batch's rows are written, the batch's end
    positions are written next to them. After a stop the checkpoint, not the
    saved positions, decides where reading resumes.

    For a broker, pass ``starting`` built by
    ``operators.offsets.starting_offsets_json`` so the broker itself skips
    what was processed; the offset filter stays as a guard."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options, starting=starting)
    fresh = O.after_saved_offsets(stream, saved)
    keep = store or batches_in(f"{target}/rows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = batch.select(F.col("key").cast("string").alias("key"),
                                F.col("value").cast("string").alias("value"),
                                "topic", "partition", "offset", "timestamp")
            keep(rows, batch_id)
            overwrite_batch(O.batch_ledger(batch).select("topic", "partition", "until_offset"),
                            f"{target}/positions", batch_id)
        finally:
            batch.unpersist()

    return run_until_read(for_each_batch(fresh, handle), checkpoint, interval)


# ---------------------------------------------------- lasting running totals

ROLLING_OUTPUT = "partition int, offset long, position int, word string, total long"
ROLLING_ORDER = ["timestamp", "partition", "offset", "position"]


def rolling_word_totals(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_per_trigger: int | None = None, chunk_seconds: int = 60,
                        fmt: str = "parquet",
                        options: dict[str, str] | None = None, interval: str | None = None,
                        store: Store | None = None) -> StreamingQuery:
    """Emit each word occurrence with the word's running total over the
    whole stream, one output row per occurrence.

    Within a micro-batch, occurrences are numbered per word in the order of
    message timestamp, partition, offset and position, with the batch job's
    time-chunked numbering (a hot word is spread over its chunks, never
    gathered in one task). Each batch then adds the word's total from earlier
    batches, which the batch before left in ``target/totals``; a replayed batch
    finds the same totals again. Totals match the batch computation when
    micro-batches arrive in time order.
    """
    stream = read_message_stream(spark, source, fmt=fmt, options=options, max_per_trigger=max_per_trigger)
    envelope = ("timestamp", "partition", "offset")
    lines = topic_values(stream, "words", *envelope)
    totals = f"{target}/totals"
    keep = store or batches_in(f"{target}/rows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            occurrences = W.tokens(batch, keep=envelope, position="position")
            within = W.rolling_totals(occurrences, "word", ROLLING_ORDER, chunk_seconds=chunk_seconds)
            earlier = earlier_state(batch.sparkSession, totals, batch_id, "word string, n bigint")
            before = broadcast_if_small(earlier.withColumnRenamed("n", "_before"))
            total = F.col("total") + F.coalesce("_before", F.lit(0))
            keep(within.join(before, "word", "left")
                 .select("partition", "offset", "position", "word", total.cast("bigint").alias("total")), batch_id)
            arrived = occurrences.groupBy("word").agg(F.count("*").alias("n"))
            leave_state(earlier.unionByName(arrived).groupBy("word").agg(F.sum("n").alias("n")), totals, batch_id)
        finally:
            batch.unpersist()

    return run_until_read(for_each_batch(lines, handle), checkpoint, interval)


def read_rolling_word_totals(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(ROLLING_OUTPUT + ", batch_id bigint").parquet(f"{target}/rows") \
        .drop("batch_id")


def windowed_word_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                         size: str = "5 seconds", max_per_trigger: int | None = None,
                         fmt: str = "parquet",
                         options: dict[str, str] | None = None, interval: str | None = None,
                         store: Store | None = None) -> StreamingQuery:
    """Word counts per tumbling window of message time, kept without expiry
    so a late row still updates its own window; the complete table replaces
    ``target`` on every trigger."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options, max_per_trigger=max_per_trigger)
    words = W.tokens(topic_values(stream, "words", "timestamp"), keep=("timestamp",))
    counts = W.windowed_counts(words, size=size)

    return run_until_read(for_each_batch(counts, store or latest_in(target), mode="complete"), checkpoint, interval)


def windowed_number_sums(spark: SparkSession, source: str, target: str, checkpoint: str,
                         size: str = "5 seconds", max_per_trigger: int | None = None,
                         fmt: str = "parquet",
                         options: dict[str, str] | None = None, interval: str | None = None,
                         store: Store | None = None) -> StreamingQuery:
    """Sums of comma-separated integers per tumbling window of message time,
    kept without expiry; the complete table replaces ``target`` on every
    trigger."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options, max_per_trigger=max_per_trigger)
    numbers = W.integers(topic_values(stream, "numbers", "timestamp"), keep=("timestamp",))
    sums = W.windowed_sums(numbers, size=size)

    return run_until_read(for_each_batch(sums, store or latest_in(target), mode="complete"), checkpoint, interval)


GATEWAY_SCHEMA = ("gateway string, day string, lines bigint, warnings bigint, readings bigint, alerts bigint, "
                  "max_temp bigint")


def gateway_health(spark: SparkSession, source: str, target: str, checkpoint: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None, starting: str = "earliest",
                   max_per_trigger: int | None = None, interval: str | None = None,
                   store: Store | None = None) -> StreamingQuery:
    """Keep each gateway's daily health current from the device log.

    Each batch's counts are the batch's own delta at ``target``."""
    stream = read_message_stream(spark, source, fmt=fmt, options=options, starting=starting,
                                 max_per_trigger=max_per_trigger)
    keep = store or batches_in(f"{target}/deltas")
    writer = for_each_batch(topic_values(stream, "device_log"),
                            lambda batch, batch_id: keep(R.gateway_health(batch), batch_id))
    return run_until_read(writer, checkpoint, interval)


def read_gateway_health(spark: SparkSession, target: str) -> DataFrame:
    """Current totals per gateway and day; readable while the stream runs."""
    sums = [F.sum(c).alias(c) for c in ("lines", "warnings", "readings", "alerts")]
    return newest_rows(spark, target, GATEWAY_SCHEMA).groupBy("gateway", "day").agg(*sums, F.max("max_temp").alias("max_temp"))
