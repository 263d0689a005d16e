"""Streams over several micro-batches, with a restart and a replayed batch."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from clickweave.operators import clicks as K
from clickweave.operators import words as W
from clickweave.sources.messages import MESSAGE_SCHEMA
from clickweave.streaming import jobs as J
from tests.conftest import bag


def envelopes(spark, topic, values, start_offset=0):
    t0 = datetime(2026, 3, 5, 10, 0, 0)
    rows = [(None, v.encode(), topic, i % 3, start_offset + i, t0 + timedelta(seconds=start_offset + i))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def write_file(df, folder, name):
    # One Parquet file per intended micro-batch.
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_stage_{name}")
    part = [f for f in os.listdir(f"{folder}/_stage_{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/_stage_{name}/{part}", f"{folder}/{name}.parquet")


def click(path, day="05"):
    # A made-up click-log line.
    return f'10.0.0.1\t2026-03-{day} 10:11:12\t"GET {path} HTTP/1.1"\t200\t-'


def drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_counters_survive_restart_and_replay(spark, tmp_path):
    source, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(source)
    batches = [[click("/class/1.html"), click("/class/2.html")],
               [click("/class/1.html", "06"), click("/learn/3")],
               [click("/class/1.html")]]
    write_file(envelopes(spark, "course_clicks", batches[0]), source, "b0")
    write_file(envelopes(spark, "course_clicks", batches[1], 10), source, "b1")
    J.course_click_counters(spark, source, target, ckpt, max_per_trigger=1)
    # Replay the last batch: forget its commit, restart, and add a new file.
    drop_last_commit(ckpt)
    write_file(envelopes(spark, "course_clicks", batches[2], 20), source, "b2")
    J.course_click_counters(spark, source, target, ckpt, max_per_trigger=1)
    got = dict(J.read_course_click_counters(spark, target).collect())
    everything = spark.createDataFrame([(v,) for b in batches for v in b], "value string")
    expect = dict(K.daily_course_clicks(K.course_clicks(everything)).collect())
    assert got == expect == {"20260305_1": 2, "20260305_2": 1, "20260306_1": 1}


def test_traffic_counters_commit_offsets_together(spark, tmp_path):
    source, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(source)
    # Made-up beacons; one visitor appears in two batches.
    first = ["2026-03-05T08:01:02|~|200|~|/hit?uid=1&site=4", "2026-03-05T08:05:00|~|200|~|/hit?uid=2&site=4"]
    second = ["2026-03-05T09:01:02|~|200|~|/hit?uid=1&site=5", "bad"]
    write_file(envelopes(spark, "pageviews", first), source, "b0")
    write_file(envelopes(spark, "pageviews", second, 10), source, "b1")
    J.traffic_counters(spark, source, target, ckpt, max_per_trigger=1)
    assert J.compact_traffic_counters(spark, target) == 1
    drop_last_commit(ckpt)
    J.traffic_counters(spark, source, target, ckpt, max_per_trigger=1)
    got = dict(J.read_traffic_counters(spark, target).collect())
    assert got == {"pv_2026-03-05-08": 2, "pv_2026-03-05-09": 1, "site_pv_4_2026-03-05-08": 2,
                   "site_pv_5_2026-03-05-09": 1, "uv_2026-03-05": 2}
    ends = {(r["topic"], r["partition"]): r["until_offset"] for r in J.read_committed_offsets(spark, target).collect()}
    assert ends == {("pageviews", 0): 11, ("pageviews", 1): 12}


def test_running_counts_equal_batch_counts(spark, tmp_path):
    source, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    os.makedirs(source)
    parts = [["a b", "b"], ["c,a", ""], ["a"]]
    for i, p in enumerate(parts):
        write_file(envelopes(spark, "words", p, 10 * i), source, f"b{i}")
    running, snaps, per_batch = (str(tmp_path / n) for n in ("running", "snaps", "per_batch"))
    J.running_word_counts(spark, source, running, ckpt + "1", max_per_trigger=1)
    J.word_count_snapshots(spark, source, snaps, ckpt + "2", max_per_trigger=1)
    J.batch_word_counts(spark, source, per_batch, ckpt + "3", max_per_trigger=1)
    everything = spark.createDataFrame([(v,) for p in parts for v in p], "value string")
    assert bag(spark.read.parquet(running).collect()) == bag(W.word_count(everything).collect())
    snap = spark.read.parquet(snaps)
    assert sorted(r["batch_id"] for r in snap.select("batch_id").distinct().collect()) == [0, 1, 2]
    assert dict(snap.where("batch_id = 2").select("word", "total").collect()) == {"a": 3, "b": 2, "c": 1}
    batch1 = spark.read.parquet(per_batch).where("batch_id = 1")
    assert dict(batch1.select("word", "count").collect()) == {"c": 1, "a": 1}


def test_ledger_and_resume(spark, tmp_path):
    source, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    os.makedirs(source)
    write_file(envelopes(spark, "t", [str(i) for i in range(6)]), source, "b0")
    write_file(envelopes(spark, "t", [str(i) for i in range(6, 9)], 6), source, "b1")
    J.offset_ledger(spark, source, str(tmp_path / "ledger"), ckpt, max_per_trigger=1)
    ledger = {(r["partition"]): (r["from_offset"], r["until_offset"], r["rows"])
              for r in J.read_ledger(spark, str(tmp_path / "ledger")).collect()}
    assert ledger == {0: (0, 7, 3), 1: (1, 8, 3), 2: (2, 9, 3)}
    saved = spark.createDataFrame([("t", 0, 4), ("t", 0, 4), ("gone", 0, 7)],
                                  "topic string, partition int, until_offset long")
    out = str(tmp_path / "resumed")
    J.resume_from_saved(spark, source, saved, out, str(tmp_path / "ckpt2"))
    offsets = sorted(r["offset"] for r in spark.read.parquet(f"{out}/rows").collect())
    assert offsets == [1, 2, 4, 5, 6, 7, 8]


def test_enrichment_rereads_dimension(spark, tmp_path):
    source, dim_path = str(tmp_path / "in"), str(tmp_path / "dim")
    os.makedirs(source)
    cities = spark.createDataFrame([("A", 1), ("B", 0), ("B", 2)], "city string, city_id int")
    cities.write.parquet(dim_path)
    write_file(envelopes(spark, "city_metrics", ["A,1,2,3,1.0,2.0", "B,1,2,3,1.0,2.0", "C,1,2,3,1.0,2.0"]),
               source, "b0")
    target = str(tmp_path / "out")
    J.enrich_city_metrics(spark, source, lambda: spark.read.parquet(dim_path), target, str(tmp_path / "ckpt"))
    got = bag((r["city"], r["city_id"]) for r in spark.read.parquet(target).collect())
    assert got == bag([("A", 1), ("B", None), ("B", 2), ("C", None)])


def test_stream_running_totals_match_batch(spark, tmp_path):
    source = str(tmp_path / "in")
    os.makedirs(source)
    parts = [["a b a", "b"], ["a,c", ""], ["c c a"]]
    for i, p in enumerate(parts):
        write_file(envelopes(spark, "words", p, 10 * i), source, f"b{i}")
    out = str(tmp_path / "totals")
    J.rolling_word_totals(spark, source, out, str(tmp_path / "ckpt"), max_per_trigger=1)
    drop_last_commit(str(tmp_path / "ckpt"))
    J.rolling_word_totals(spark, source, out, str(tmp_path / "ckpt"), max_per_trigger=1)
    got = bag(J.read_rolling_word_totals(spark, out).collect())
    every = envelopes(spark, "words", parts[0]).unionByName(envelopes(spark, "words", parts[1], 10)) \
        .unionByName(envelopes(spark, "words", parts[2], 20)).withColumn("value", F.col("value").cast("string"))
    occ = W.tokens(every, keep=("timestamp", "partition", "offset"), position="position")
    batch = W.rolling_totals(occ, "word", ["timestamp", "partition", "offset", "position"])
    assert got == bag(batch.select("partition", "offset", "position", "word", "total").collect())
    assert sorted(r["total"] for r in J.read_rolling_word_totals(spark, out).where("word = 'a'").collect()) == [
        1, 2, 3, 4]
    windows = str(tmp_path / "windows")
    J.windowed_word_counts(spark, source, windows, str(tmp_path / "ckpt2"), max_per_trigger=1)
    assert bag(spark.read.parquet(windows).collect()) == bag(
        W.windowed_counts(W.tokens(every, keep=("timestamp",))).collect())


def test_stream_window_sums_match_batch(spark, tmp_path):
    source = str(tmp_path / "in")
    os.makedirs(source)
    parts = [["1,2", "x,,3"], ["4", ""], ["5, 6"]]
    for i, p in enumerate(parts):
        write_file(envelopes(spark, "numbers", p, 3 * i), source, f"b{i}")
    out = str(tmp_path / "sums")
    J.windowed_number_sums(spark, source, out, str(tmp_path / "ckpt"), max_per_trigger=1)
    every = spark.createDataFrame(
        [(r["timestamp"], r["value"]) for i, p in enumerate(parts)
         for r in envelopes(spark, "numbers", p, 3 * i).selectExpr("timestamp", "cast(value as string) value")
         .collect()], "timestamp timestamp, value string")
    expect = W.windowed_sums(W.integers(every, keep=("timestamp",)))
    assert bag(spark.read.parquet(out).collect()) == bag(expect.collect())
    assert sum(r["total"] for r in expect.collect()) == 21


def test_saved_positions_seed_a_broker_start(spark):
    import json

    from clickweave.operators.offsets import starting_offsets_json

    saved = spark.createDataFrame([("course_clicks", 0, 40), ("course_clicks", 0, 40), ("people", 1, 30),
                                   ("retired_topic", 0, 7)], "topic string, partition int, until_offset long")
    seeded = json.loads(starting_offsets_json(saved, ["course_clicks", "people", "words"],
                                              {"course_clicks": [0, 1, 2], "words": [0]}))
    assert seeded == {"course_clicks": {"0": 40, "1": -2, "2": -2}, "people": {"1": 30}, "words": {"0": -2}}


def test_compaction_keeps_totals(spark, tmp_path):
    source, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(source)
    write_file(envelopes(spark, "course_clicks", [click("/class/1.html"), click("/class/2.html")]), source, "b0")
    J.course_click_counters(spark, source, target, ckpt, max_per_trigger=1)
    assert J.compact_course_click_counters(spark, target) == 0
    write_file(envelopes(spark, "course_clicks", [click("/class/1.html")], 10), source, "b1")
    J.course_click_counters(spark, source, target, ckpt, max_per_trigger=1)
    assert dict(J.read_course_click_counters(spark, target).collect()) == {"20260305_1": 2, "20260305_2": 1}
    assert J.compact_course_click_counters(spark, target) == 1
    drop_last_commit(ckpt)
    J.course_click_counters(spark, source, target, ckpt, max_per_trigger=1)
    assert dict(J.read_course_click_counters(spark, target).collect()) == {"20260305_1": 2, "20260305_2": 1}


def test_projection_works_on_a_stream(spark, tmp_path):
    from clickweave.sources.messages import project_messages, read_message_stream
    from clickweave.streaming.runner import run_until_read

    source = str(tmp_path / "in")
    os.makedirs(source)
    write_file(envelopes(spark, "t", ["é", "b"]), source, "b0")
    out = str(tmp_path / "out")
    projected = project_messages(read_message_stream(spark, source))
    run_until_read(projected.writeStream.format("parquet").option("path", out), str(tmp_path / "ckpt"))
    assert bag(spark.read.parquet(out).collect()) == bag([(None, "é", "t", 0, 0), (None, "b", "t", 1, 1)])


def test_clean_stream_restart_neither_loses_nor_repeats(spark, tmp_path):
    from clickweave.operators.access import clean_access_log

    site = "http://www.coursehub.example/"

    def line(day, path):
        # A made-up access-log line.
        return (f'10.1.2.3 - - [{day}/Mar/2026:10:00:00 +0000] "GET /{path} HTTP/1.1" 200 10 '
                f'www.coursehub.example "{site}{path}" "agent" 0.1')

    logs, ranges = tmp_path / "logs", str(tmp_path / "ranges")
    logs.mkdir()
    spark.createDataFrame([(167837696, 167903231, "Beta")], "ip_start long, ip_end long, city string") \
        .write.parquet(ranges)
    files = [[line("02", "video/1"), line("02", "video/1"), "broken"], [line("03", "article/2")],
             [line("03", "video/3")]]

    def add(i):
        df = spark.createDataFrame([(v,) for v in files[i]], "value string")
        write_file(df, str(logs), f"log{i}")

    add(0)
    add(1)
    out, ckpt = str(tmp_path / "clean"), str(tmp_path / "ckpt")
    J.clean_access_stream(spark, str(logs), ranges, out, ckpt, max_files_per_trigger=1)
    add(2)
    drop_last_commit(ckpt)
    J.clean_access_stream(spark, str(logs), ranges, out, ckpt, max_files_per_trigger=1)
    from clickweave.plans.access import read_clean

    got = bag(read_clean(spark, out).select("cms_id", "day", "city").collect())
    every = spark.createDataFrame([(v,) for f in files for v in f], "value string")
    expect = bag(clean_access_log(every, spark.read.parquet(ranges)).select("cms_id", "day", "city").collect())
    assert got == expect == bag([(1, "20260302", "Beta"), (1, "20260302", "Beta"), (2, "20260303", "Beta"),
                                 (3, "20260303", "Beta")])


def test_person_files_are_picked_up_once(spark, tmp_path):
    # Made-up documents, one with a line break inside, and text that is no document.
    arrivals = [['{"id":1,"name":"Ann","age":"30",\n"version":2}', "{broken"], ['{"id":1,"name":"Ann","age":30}', '{"id":2,"name":" Bo ","age":1.5}']]
    inbox, out, counts, checkpoint = (str(tmp_path / n) for n in ("inbox", "out", "counts", "checkpoint"))
    for n, texts in enumerate(arrivals):
        (tmp_path / "inbox").mkdir(exist_ok=True)
        (tmp_path / "inbox" / f"{n}.json").write_text("".join(t + "\x1e" for t in texts))
        for _ in range(2):  # a restart without new files changes nothing
            J.ingest_people_files(spark, inbox, out, counts, checkpoint, separator="\x1e")
    assert bag(spark.read.parquet(out).select("id", "name", "age", "version").collect()) == bag(
        [(1, "Ann", 30, 2), (1, "Ann", 30, None), (2, " Bo ", None, None)])
    assert bag(spark.read.parquet(counts).select("name", "age", "cnt").collect()) == bag([("Ann", 30, 2), (" Bo ", None, 1)])
