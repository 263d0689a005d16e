"""Retries, course starts, heavy clients, visitors' steps, device alerts, document versions and
text search: against statements of the same rules, and as streams over several batches."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from clickweave.operators.access import format_access_log
from clickweave.operators.search import build_index, search_index
from clickweave.plans import audience_sql, messages, streams
from clickweave.sources.files import read_table
from clickweave.sources.messages import MESSAGE_SCHEMA
from clickweave.streaming import visits as V
from tests.conftest import lines_df
from tests.test_streams import drop_last_commit, write_file

CASES = [
    (streams.messages_without_retries_stream, audience_sql.MESSAGES_ONCE_SQL),
    (streams.course_starts_stream, audience_sql.COURSE_STARTS_SQL),
    (messages.course_funnel, audience_sql.COURSE_FUNNEL_SQL),
    (messages.alerts_with_last_reading, audience_sql.ALERTS_WITH_LAST_READING_SQL),
    (messages.people_history, audience_sql.PEOPLE_HISTORY_SQL),
    (messages.conversation_search_ranked, audience_sql.RANKED_CONVERSATIONS_SQL),
]


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("messages", "devices", "conversations"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'")
    return con


@pytest.fixture(scope="module")
def arriving(spark, tables, tmp_path_factory):
    """The message log in five files, in order of timestamp."""
    folder = tmp_path_factory.mktemp("arriving")
    log = read_table(spark, tables, "messages").orderBy("timestamp").collect()
    step = len(log) // 5 + 1
    for i in range(5):
        part = spark.createDataFrame(log[i * step:(i + 1) * step], MESSAGE_SCHEMA)
        write_file(part, str(folder), f"b{i}")
    return folder


def run_with_restart(job, folder, tmp_path, *args):
    """Reads four files one by one, runs the last batch again after its commit was lost, then reads the fifth."""
    source, target, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    source.mkdir()
    for i in range(4):
        os.link(folder / f"b{i}.parquet", source / f"b{i}.parquet")
        os.utime(source / f"b{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    job(str(source), target, ckpt, *args)
    drop_last_commit(ckpt)
    os.link(folder / "b4.parquet", source / "b4.parquet")
    job(str(source), target, ckpt, *args)
    return target


def test_a_chain_of_retries_ends_with_a_longer_pause(spark):
    seconds = [0, 60, 119, 180, 240, 301, 301, 1000]
    rows = [("t", i % 2, i, None, b"again", s) for i, s in enumerate(seconds)] + [("u", 0, 9, None, b"again", 10), ("t", 0, 10, b"k", b"again", 10)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, s long")
    log = log.select("topic", "partition", "offset", F.timestamp_seconds("s").alias("timestamp"), "key", "value")
    seen = spark.createDataFrame([("u", None, b"again")], "topic string, key binary, value binary").withColumn("last", F.timestamp_seconds(F.lit(-50)))
    # Offsets 4 and 5 are 61 seconds apart; 5 and 6 come together, where the lower partition is first.
    assert {r.offset for r in V.first_of_retries(log, seen, 60).collect()} == {0, 3, 6, 7, 10}


def test_heavy_clients_are_found_within_bounds(spark, tables, tmp_path):
    log = read_table(spark, tables, "access_log")
    lines = [r.value for r in log.collect()]
    # A made-up client with a twentieth of the lines of the log's first day.
    lines += [lines[0].replace(lines[0].split(" ")[0], "10.9.9.9", 1)] * (len(lines) // 20)
    (tmp_path / "in").mkdir()
    for i in range(3):
        write_file(lines_df(spark, lines[i::3]), str(tmp_path / "in"), f"b{i}")
    V.heavy_clients(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    got = {(r.day, r.ip): r.approx_requests for r in V.read_heavy_clients(spark, str(tmp_path / "out")).collect()}
    exact = Counter((r.time[:10], r.ip) for r in format_access_log(lines_df(spark, lines)).select("time", "ip").collect())
    days = Counter()
    for (day, _), n in exact.items():
        days[day] += n
    assert {k for k, n in exact.items() if n >= 0.02 * days[k[0]]} <= got.keys()
    assert all(exact[k] >= 0.01 * days[k[0]] and abs(n - exact[k]) <= 0.1 * exact[k] for k, n in got.items())
    assert any(ip == "10.9.9.9" for _, ip in got)


def test_a_query_reads_only_its_terms(spark, tmp_path):
    # Made-up texts.
    rows = [(1, "Über uns: über-all!"), (1, None), (2, "uber alles 42"), (3, None), (4, "42 42")]
    build_index(spark.createDataFrame(rows, "id bigint, words string"), "id", "words", str(tmp_path / "index"))
    assert [r.id for r in search_index(spark, str(tmp_path / "index"), "ÜBER").collect()] == [1]
    found = search_index(spark, str(tmp_path / "index"), "42, nothing")
    assert [(r["rank"], r.id) for r in found.collect()] == [(1, 4), (2, 2)]
    assert "PushedFilters: [In(term" in found._jdf.queryExecution().toString()
    assert search_index(spark, str(tmp_path / "index"), "...").count() == 0
