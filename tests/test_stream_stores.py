"""Streams that hand their rows to a caller's store, that run on at an interval, and
that turn log files into reports."""

import os
import time

from clickweave.streaming import jobs, reports
from tests.conftest import bag
from tests.test_streams import click, drop_last_commit, envelopes, write_file

RANGES = "ip_start long, ip_end long, city string"


def log_line(day, video, ip="1.0.0.1", size=10):
    # A made-up access-log line.
    return (f'{ip} - - [{day}/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 {size} www.coursehub.example '
            f'"http://www.coursehub.example/video/{video}" "agent" 0.1')


def write_log(spark, folder, name, lines):
    write_file(spark.createDataFrame([(v,) for v in lines], "value string"), folder, name)


def test_a_store_gets_each_batch_once_per_id(spark, tmp_path):
    source, held = str(tmp_path / "in"), {}
    os.makedirs(source)
    write_file(envelopes(spark, "people", ["ann:fr:30", "bob:de:40"]), source, "b0")
    write_file(envelopes(spark, "people", ["cid:fr:50"], 10), source, "b1")

    def store(rows, batch_id):
        held[batch_id] = [r.name for r in rows.collect()]

    query = jobs.ingest_people(spark, source, str(tmp_path / "unused"), str(tmp_path / "ckpt"), max_per_trigger=1, store=store)
    assert not query.isActive and not os.path.exists(tmp_path / "unused")
    drop_last_commit(str(tmp_path / "ckpt"))
    jobs.ingest_people(spark, source, str(tmp_path / "unused"), str(tmp_path / "ckpt"), max_per_trigger=1, store=store)
    assert sorted(sum(held.values(), [])) == ["ann", "bob", "cid"]


def test_complete_results_reach_a_store(spark, tmp_path):
    source, held = str(tmp_path / "in"), []
    os.makedirs(source)
    write_file(envelopes(spark, "words", ["a b", "a"]), source, "b0")
    jobs.running_word_counts(spark, source, "", str(tmp_path / "ckpt"), store=lambda rows, _: held.append(bag(rows.collect())))
    assert held[-1] == {("a", 2): 1, ("b", 1): 1}


def test_a_stream_with_an_interval_goes_on(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(source)
    write_file(envelopes(spark, "course_clicks", [click("/class/1.html")]), source, "b0")
    query = jobs.course_click_counters(spark, source, target, str(tmp_path / "ckpt"), interval="1 second")
    try:
        query.processAllAvailable()
        write_file(envelopes(spark, "course_clicks", [click("/class/1.html")], 5), source, "b1")
        until = time.time() + 60
        while time.time() < until and dict(jobs.read_course_click_counters(spark, target).collect()) != {"20260305_1": 2}:
            time.sleep(0.5)
        assert query.isActive
        assert dict(jobs.read_course_click_counters(spark, target).collect()) == {"20260305_1": 2}
    finally:
        query.stop()


def test_late_lines_change_the_reports_of_their_day_only(spark, tmp_path):
    logs, target, ckpt = str(tmp_path / "logs"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    ranges, told = str(tmp_path / "ranges"), {}
    os.makedirs(logs)
    spark.createDataFrame([(16777216, 16777471, "Lyon")], RANGES).write.parquet(ranges)

    def run(**more):
        reports.log_to_reports(spark, logs, ranges, target, ckpt, max_files_per_trigger=1, n=1, **more)
        return bag(reports.read_log_reports(spark, target).collect())

    write_log(spark, logs, "l0", ["", "broken"])
    assert run() == {}
    write_log(spark, logs, "l1", [log_line("05", 1), log_line("06", 2, ip="9.9.9.9"), "broken"])
    first = run()
    assert first[("city_top", "20260305", "Lyon", 1, 1, 1)] == 1 and first[("city_top", "20260306", None, 2, 1, 1)] == 1
    # Video 7 takes the place of video 1; an attempt repeated after a failure adds nothing.
    write_log(spark, logs, "l2", [log_line("05", 7), log_line("05", 7, size=5)])
    run()
    drop_last_commit(ckpt)
    assert run() == {("views", "20260305", None, 1, 1, None): 1, ("views", "20260305", None, 7, 2, None): 1,
                     ("traffic", "20260305", None, 1, 10, None): 1, ("traffic", "20260305", None, 7, 15, None): 1,
                     ("city_top", "20260305", "Lyon", 7, 2, 1): 1, ("views", "20260306", None, 2, 1, None): 1,
                     ("traffic", "20260306", None, 2, 10, None): 1, ("city_top", "20260306", None, 2, 1, 1): 1}
    rejected = spark.read.parquet(f"{target}/rejected")
    assert sorted(r.value for r in rejected.collect()) == ["", "broken", "broken"]
    write_log(spark, logs, "l3", [log_line("06", 3)])
    run(store=lambda rows, batch_id: told.update({batch_id: {r.day for r in rows.collect()}}))
    assert list(told.values()) == [{"20260306"}]


def test_reports_hold_no_log_lines_in_memory(spark, tmp_path):
    logs, ranges, held = str(tmp_path / "logs"), str(tmp_path / "ranges"), []
    os.makedirs(logs)
    spark.createDataFrame([(16777216, 16777471, "Lyon")], RANGES).write.parquet(ranges)
    write_log(spark, logs, "l0", [log_line("05", 1), "broken"])

    def kept():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    before = kept()
    reports.log_to_reports(spark, logs, ranges, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                           store=lambda rows, batch_id: held.append(kept() - before))
    assert held == [set()]
