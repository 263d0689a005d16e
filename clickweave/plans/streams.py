"""Streaming jobs run over a folder of tables until the available input is
consumed, with their outputs read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.plans.access import read_clean
from clickweave.session import scratch_path
from clickweave.sources.files import read_table, table_path
from clickweave.streaming import jobs as J
from clickweave.streaming import reports as R
from clickweave.streaming import visits as V


def _paths(spark: SparkSession, label: str) -> tuple[str, str]:
    root = scratch_path(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def _source(tables: str) -> str:
    return table_path(tables, "messages")


def access_log_clean_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Access log files cleaned as they arrive, appended by day."""
    out, ckpt = _paths(spark, "access_clean_stream")
    J.clean_access_stream(spark, table_path(tables, "access_log"),
                          table_path(tables, "ip_ranges"), out, ckpt)
    return read_clean(spark, out)


def log_to_reports_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The daily video reports, kept current from raw log files."""
    out, ckpt = _paths(spark, "log_reports")
    R.log_to_reports(spark, table_path(tables, "access_log"), table_path(tables, "ip_ranges"), out, ckpt)
    return R.read_log_reports(spark, out)


def course_click_counters_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Lasting per-day course click counters fed by the click stream."""
    out, ckpt = _paths(spark, "course_click_counters")
    J.course_click_counters(spark, _source(tables), out, ckpt)
    return J.read_course_click_counters(spark, out)


def traffic_counters_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Page-view and visitor counters fed by the beacon stream."""
    out, ckpt = _paths(spark, "traffic_counters")
    J.traffic_counters(spark, _source(tables), out, ckpt)
    return J.read_traffic_counters(spark, out)


def route_clicks_by_status(spark: SparkSession, tables: str) -> DataFrame:
    """Click records routed by status, one target per route."""
    out, ckpt = _paths(spark, "routed_clicks")
    J.route_clicks(spark, _source(tables), out, ckpt)
    return spark.read.schema("ip string, time string, request string, status_code int, "
                             "referer string, route string").parquet(out).select(
        "route", "ip", "time", "request", "status_code", "referer")


def people_ingest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Person lines ingested as typed documents."""
    out, ckpt = _paths(spark, "people_collection")
    J.ingest_people(spark, _source(tables), out, ckpt, starting="earliest", max_per_trigger=1)
    return spark.read.schema("name string, country string, age int").parquet(out)


def route_people_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Person JSON messages routed to collections by name."""
    out, ckpt = _paths(spark, "routed_people")
    J.route_people(spark, _source(tables), out, ckpt)
    return spark.read.schema("value string, route string").parquet(out).select("route", "value")


def city_metrics_enrich_stream(spark: SparkSession, tables: str) -> DataFrame:
    """City metrics enriched with ids from a dimension reread per batch."""
    out, ckpt = _paths(spark, "city_metrics")
    cities = table_path(tables, "cities")
    J.enrich_city_metrics(spark, _source(tables), lambda: spark.read.parquet(cities), out, ckpt)
    return spark.read.schema("city string, city_id int, five int, four int, three int, "
                             "two double, one double, batch_id bigint").parquet(out).drop("batch_id")


def json_events_select_stream(spark: SparkSession, tables: str) -> DataFrame:
    """JSON messages selected into three text columns with streaming SQL."""
    out, ckpt = _paths(spark, "json_events")
    J.select_json_events(spark, _source(tables), out, ckpt)
    return spark.read.schema("a string, b string, c string").parquet(out)


def people_group_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Person JSON counts by name and age, complete output per trigger."""
    out, ckpt = _paths(spark, "people_group_counts")
    J.people_group_counts(spark, _source(tables), out, ckpt)
    return spark.read.schema("name string, age int, cnt bigint").parquet(out)


def batch_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts of each micro-batch, tagged with its batch id."""
    out, ckpt = _paths(spark, "batch_word_counts")
    J.batch_word_counts(spark, _source(tables), out, ckpt)
    return spark.read.schema("word string, count bigint, batch_id bigint").parquet(out).select(
        "batch_id", "word", "count")


def running_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Cumulative word counts, the whole table on each trigger."""
    out, ckpt = _paths(spark, "running_word_counts")
    J.running_word_counts(spark, _source(tables), out, ckpt)
    return spark.read.schema("word string, count bigint").parquet(out)


def word_count_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """A timestamped snapshot of every word's running total per batch."""
    out, ckpt = _paths(spark, "word_count_snapshots")
    J.word_count_snapshots(spark, _source(tables), out, ckpt)
    return spark.read.schema("time timestamp, word string, total bigint, batch_id bigint") \
        .parquet(out).select("batch_id", "time", "word", "total")


def offset_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Offset range and row count read per topic and partition."""
    out, ckpt = _paths(spark, "offset_ledger")
    J.offset_ledger(spark, _source(tables), out, ckpt)
    return J.read_ledger(spark, out)


def resume_from_saved_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Messages consumed from the saved per-partition positions."""
    out, ckpt = _paths(spark, "resumed")
    J.resume_from_saved(spark, _source(tables), read_table(spark, tables, "saved_offsets"), out, ckpt)
    return spark.read.schema("key string, value string, topic string, partition int, "
                             "offset bigint, timestamp timestamp, batch_id bigint") \
        .parquet(f"{out}/rows").drop("batch_id")


def rolling_word_totals_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Running word totals per occurrence, carried across micro-batches."""
    out, ckpt = _paths(spark, "rolling_word_totals")
    J.rolling_word_totals(spark, _source(tables), out, ckpt)
    return J.read_rolling_word_totals(spark, out)


def windowed_word_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts per 5-second window of message time, from a stream."""
    out, ckpt = _paths(spark, "windowed_word_counts")
    J.windowed_word_counts(spark, _source(tables), out, ckpt)
    return spark.read.schema("window_start timestamp, window_end timestamp, word string, count bigint") \
        .parquet(out)


def windowed_number_sums_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Sums of integers per 5-second window of message time, from a stream."""
    out, ckpt = _paths(spark, "windowed_number_sums")
    J.windowed_number_sums(spark, _source(tables), out, ckpt)
    return spark.read.schema("window_start timestamp, window_end timestamp, total bigint").parquet(out)


def gateway_health_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Each gateway's daily readings, alerts and warnings, fed by the device log."""
    out, ckpt = _paths(spark, "gateway_health")
    J.gateway_health(spark, _source(tables), out, ckpt)
    return J.read_gateway_health(spark, out)


def messages_without_retries_stream(spark: SparkSession, tables: str, delay: int = 60) -> DataFrame:
    """All messages but the retries of their producers."""
    out, ckpt = _paths(spark, "messages_once")
    V.messages_without_retries(spark, _source(tables), out, ckpt, delay)
    return spark.read.schema(V.MESSAGE_ROWS + ", batch_id bigint").parquet(f"{out}/messages").drop("batch_id")


def course_starts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Starts of courses with the visit of the course's page that led to them."""
    out, ckpt = _paths(spark, "course_starts")
    V.course_starts(spark, _source(tables), out, ckpt)
    return V.read_course_starts(spark, out)


def heavy_clients_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Client addresses with an outsize share of a day's requests."""
    out, ckpt = _paths(spark, "heavy_clients")
    V.heavy_clients(spark, table_path(tables, "access_log"), out, ckpt)
    return V.read_heavy_clients(spark, out)
