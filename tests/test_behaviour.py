"""Sessions, retention, related courses, search terms, backlogs, alert episodes,
gateway health and collection merges."""

from collections import Counter
from datetime import datetime

import duckdb
import numpy as np
import pytest

from clickweave.operators.access import clean_access_log
from clickweave.operators.behaviour import visitor_retention
from clickweave.operators import behaviour, records
from clickweave.plans import access, access_sql, behaviour_sql, messages, models, streams
from clickweave.streaming import jobs

from tests.conftest import lines_df

CASES = [
    (access.access_log_city_traffic, behaviour_sql.CITY_TRAFFIC_SQL),
    (access.client_sessions, behaviour_sql.CLIENT_SESSIONS_SQL),
    (messages.consumer_backlog, behaviour_sql.CONSUMER_BACKLOG_SQL),
    (messages.device_alert_episodes, behaviour_sql.ALERT_EPISODES_SQL),
    (messages.related_courses, behaviour_sql.RELATED_COURSES_SQL),
    (messages.courses_for_visitors, behaviour_sql.RECOMMENDED_COURSES_SQL),
    (streams.log_to_reports_stream, access_sql.DAILY_REPORTS_SQL),
    (messages.search_terms_to_courses, behaviour_sql.SEARCH_TERMS_SQL),
    (messages.visitor_retention, behaviour_sql.VISITOR_RETENTION_SQL),
]


def expected_influence(hits, gap=1800, follow=0.85):
    """The same shares from plain lists and a dense matrix."""
    moves, contents = Counter(), set()
    for ip in {h.ip for h in hits}:
        before, last = None, None
        for time, *content in sorted((h.time, h.cms_type, h.cms_id) for h in hits if h.ip == ip):
            now = datetime.fromisoformat(time)
            if last and (now - last).total_seconds() > gap:
                before = None
            last, content = now, tuple(content)
            if content != ("", 0):
                contents.add(content)
                if before and before != content:
                    moves[before, content] += 1
                before = content
    place = {c: i for i, c in enumerate(sorted(contents))}
    steps = np.zeros((len(place), len(place)))
    for (a, b), n in moves.items():
        steps[place[a], place[b]] = n
    leaving = steps.sum(axis=1, keepdims=True)
    chance = np.where(leaving > 0, follow * steps / np.maximum(leaving, 1) + (1 - follow) / len(place), 1 / len(place))
    shares = np.linalg.matrix_power(chance, 1 << 10)[0]
    return {c: (int(steps[:, i].sum()), shares[i]) for c, i in place.items()}


def check_influence(hits):
    found = {(r.cms_type, r.cms_id): (r.moves_in, r.influence) for r in behaviour.content_influence(hits).collect()}
    expected = expected_influence(hits.collect())
    assert {c: n for c, (n, _) in found.items()} == {c: n for c, (n, _) in expected.items()}
    assert all(found[c][1] == pytest.approx(share, rel=0.01) for c, (_, share) in expected.items())
    assert sum(share for _, share in found.values()) == pytest.approx(1)


def test_influence_follows_moves_within_sessions(spark):
    # Slots, sessions and ties: pauses of exactly and just over the gap, hits without content, equal times, repeats.
    hits = [("a", "2026-03-01 23:50:00", "video", 1), ("a", "2026-03-02 00:05:00", "", 0), ("a", "2026-03-02 00:35:00", "video", 2),
            ("a", "2026-03-02 01:05:01", "code", 3), ("a", "2026-03-02 01:05:01", "code", 3), ("a", "2026-03-02 01:05:01", "article", 3),
            ("b", "2026-03-01 10:00:00", "video", 1), ("b", "2026-03-01 10:00:05", "video", 2), ("b", "2026-03-01 10:40:00", "video", 9),
            ("c", "2026-03-01 10:00:00", "video", 2), ("c", "2026-03-01 10:20:00", "video", 1), ("c", "2026-03-01 10:50:00", "", 7)]
    hits = spark.createDataFrame(hits, "ip string, time string, cms_type string, cms_id long")
    check_influence(hits)
    assert behaviour.content_influence(hits.limit(0)).collect() == []


def test_influence_reads_the_hits_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(hit):
        read.add(1)
        return hit

    hits = [("a", "2026-03-01 10:00:00", "video", 1), ("a", "2026-03-01 10:50:00", "video", 2), ("a", "2026-03-01 11:00:00", "video", 1)]
    hits = spark.createDataFrame(spark.sparkContext.parallelize(hits, 2).map(counted), "ip string, time string, cms_type string, cms_id long")
    assert behaviour.content_influence(hits).count() == 2
    assert read.value == 3


def test_influence_of_the_sites_contents(spark, tables):
    log = spark.read.parquet(f"{tables}/access_log.parquet").select("value")
    check_influence(clean_access_log(log).select("ip", "time", "cms_type", "cms_id"))


def test_episodes_go_on_across_hours_until_a_calm_reading(spark):
    readings = spark.createDataFrame(
        [(i, 1, 3600 * h + i, t, 20) for i, (h, t) in enumerate([(0, 11), (1, 12), (3, 13), (3, 5), (3, 14), (4, None), (5, 15)])],
        "id long, device_id long, s long, temp long, signal long").selectExpr("*", "timestamp_seconds(s) AS timestamp")
    found = records.alert_episodes(readings).select("start_id", "readings", "max_temp").collect()
    assert sorted(map(tuple, found)) == [(0, 3, 13), (4, 1, 14), (6, 1, 15)]


def test_gateway_health_counts_a_repeated_batch_once(spark, tmp_path):
    # Log lines made up for this test.
    lines = ['2026-03-01 10:00:00 WARN gw-1 reading {"temp": 20, "signal": 16} ack=1', "2026-03-01 11:00:00 INFO gw-1 idle",
             '2026-03-01 12:00:00 INFO gw-1 reading {"temp": 30.5, "signal": 16}', "2026-02-30 10:00:00 WARN gw-1 x", "short"]
    log = lines_df(spark, lines).selectExpr("CAST(NULL AS BINARY) AS key", "CAST(value AS BINARY) AS value", "'device_log' AS topic",
                                            "0 AS partition", "0L AS offset", "timestamp_seconds(0) AS timestamp")
    source, target = str(tmp_path / "log"), str(tmp_path / "out")
    log.write.parquet(source)
    for checkpoint in ("first", "replayed"):  # both start at batch 0
        jobs.gateway_health(spark, source, target, str(tmp_path / checkpoint))
    assert [tuple(r) for r in jobs.read_gateway_health(spark, target).collect()] == [("gw-1", "2026-03-01", 3, 1, 2, 1, 20)]


def test_gateway_health_over_the_log(spark, tables):
    rows = streams.gateway_health_stream(spark, tables).collect()
    assert rows and all(r["alerts"] <= r["readings"] <= r["lines"] for r in rows)


def test_evaluation_accounts_for_every_labelled_row(spark, tables):
    rows = models.flower_model_evaluation(spark, tables).collect()
    for species in {r["species"] for r in rows}:
        own = [r for r in rows if r["species"] == species]
        assert sum(r["rows"] for r in own) == own[0]["species_rows"] > 0
    assert sum(r["rows"] for r in rows if r["species"] == r["predicted_label"]) >= 0.9 * sum(r["rows"] for r in rows)


def test_first_days_do_not_depend_on_the_session_zone(spark):
    views = spark.createDataFrame([("2026-03-01-10", "u"), ("2026-02-30-10", "u")], "hour string, user_id string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert [r.first_day for r in visitor_retention(views).collect()] == ["2026-03-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_recommendations_leave_out_seen_courses_and_break_ties_by_id(spark):
    seen = {"a": [1, 2, 3], "b": [1], "c": [4], "d": [1, 2, 3], "e": [2, 3, 2]}
    clicks = spark.createDataFrame([(ip, c) for ip, courses in seen.items() for c in courses], "ip string, course_id int")
    got = [tuple(r) for r in behaviour.recommended_courses(clicks).orderBy("ip", "rank").collect()]
    # Courses 2 and 3 have the same visitors; 1 shares two of four with either.
    assert got == [("b", 1, 2, 0.5), ("b", 2, 3, 0.5), ("e", 1, 1, 1.0)]


def test_recommendations_of_one_visitor_can_be_looked_up(spark, tmp_path):
    clicks = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "ip string, course_id int")
    messages.store_recommendations(clicks, str(tmp_path / "out"))
    assert [r.course_id for r in messages.recommendations_for(spark, str(tmp_path / "out"), "b").collect()] == [2]
    assert messages.recommendations_for(spark, str(tmp_path / "out"), "a").count() == 0
