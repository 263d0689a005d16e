"""Jobs without a SQL statement, against plain-Python versions of their rules
on the smallest sample."""

import json
import re
from collections import Counter, defaultdict
from datetime import timezone

import pytest

from clickweave.plans import messages, streams
from clickweave.sources.files import read_table


@pytest.fixture(scope="module")
def envelopes(spark, tables):
    rows = read_table(spark, tables, "messages").collect()
    by_topic = defaultdict(list)
    for r in rows:
        by_topic[r["topic"]].append(r)
    return by_topic


def text(r):
    return None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")


def obj(s):
    try:
        value = json.loads(s)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def as_int(v, bits=64):
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def tokens(s):
    return [] if s is None else [t for t in re.split("[ ,]", s) if t]


def test_rolling_word_totals(spark, tables, envelopes):
    occ = []
    for r in envelopes["words"]:
        for pos, word in enumerate(tokens(text(r)), 1):
            occ.append((r["timestamp"], r["partition"], r["offset"], pos, word))
    occ.sort()
    seen = Counter()
    expect = Counter()
    for _, part, off, pos, word in occ:
        seen[word] += 1
        expect[(part, off, pos, word, seen[word])] += 1
    assert Counter(tuple(r) for r in messages.rolling_word_totals(spark, tables).collect()) == expect
    assert Counter(tuple(r) for r in streams.rolling_word_totals_stream(spark, tables).collect()) == expect


def test_windows(spark, tables, envelopes):
    def start(ts):
        sec = int(ts.replace(tzinfo=timezone.utc).timestamp())
        return sec - sec % 5

    words = Counter()
    for r in envelopes["words"]:
        for w in tokens(text(r)):
            words[(start(r["timestamp"]), w)] += 1
    got = {(int(r["window_start"].replace(tzinfo=timezone.utc).timestamp()), r["word"]): r["count"]
           for r in messages.windowed_word_counts(spark, tables).collect()}
    assert got == dict(words)
    sums = Counter()
    for r in envelopes["numbers"]:
        if text(r) is None:
            continue
        for piece in text(r).split(","):
            if re.fullmatch(r"[+-]?[0-9]+", piece.strip(" ")):
                sums[start(r["timestamp"])] += int(piece.strip(" "))
    got = {int(r["window_start"].replace(tzinfo=timezone.utc).timestamp()): r["total"]
           for r in messages.windowed_number_sums(spark, tables).collect()}
    assert got == sums


def test_person_json_jobs(spark, tables, envelopes):
    docs = []
    for r in envelopes["people_json"]:
        o = obj(text(r))
        if o is None:
            continue
        age = o.get("age")
        if isinstance(age, str) and re.fullmatch(r"[+-]?[0-9]+", age):
            age = int(age)
        age = as_int(age, 32)
        docs.append((as_int(o.get("id")), o.get("name") if isinstance(o.get("name"), str) else None, age,
                     o.get("country") if isinstance(o.get("country"), str) else None, as_int(o.get("version")),
                     r["timestamp"], r["offset"]))
    got = Counter(tuple(r) for r in messages.people_json_documents(spark, tables).collect())
    assert got == Counter(d[:5] for d in docs)
    newest = {}
    for d in docs:
        if d[0] is None:
            continue
        rank = (d[4] is not None, d[4] or 0, d[5], d[6])
        if d[0] not in newest or rank > newest[d[0]][0]:
            newest[d[0]] = (rank, d[:5])
    latest = {r["id"]: tuple(r) for r in messages.people_latest_versions(spark, tables).collect()}
    assert latest == {k: v[1] for k, v in newest.items()}
    blades = {k for k, v in latest.items()
              if any("blade" in re.split(r"[^\w]|_", (f or "").lower()) for f in (v[1], v[3]))}
    assert {r["id"] for r in messages.search_people_documents(spark, tables).collect()} == blades
    names = []
    for r in envelopes["people_json"]:
        o = obj(text(r))
        name = None if o is None else o.get("name")
        names.append("" if name is None else name if isinstance(name, str) else json.dumps(name))
    assert Counter(r["name"] for r in messages.people_json_name_lookup(spark, tables).collect()) == Counter(names)
    routes = {"Ardent Blade": "blades", "Troll Warden": "wardens"}
    expect = Counter((routes[obj(text(r))["name"]], text(r)) for r in envelopes["people_json"]
                     if obj(text(r)) is not None and obj(text(r)).get("name") in routes)
    assert Counter(tuple(r) for r in streams.route_people_by_name(spark, tables).collect()) == expect


def test_json_events_and_group_counts(spark, tables, envelopes):
    def as_text(v):
        return None if v is None else v if isinstance(v, str) else json.dumps(v)

    expect = Counter()
    for r in envelopes["json_events"]:
        o = obj(text(r))
        expect[tuple(None if o is None else as_text(o.get(k)) for k in "abc")] += 1
    assert Counter(tuple(r) for r in streams.json_events_select_stream(spark, tables).collect()) == expect
    groups = Counter()
    for r in envelopes["people_json"]:
        o = obj(text(r)) or {}
        name = o.get("name") if isinstance(o.get("name"), str) else None
        groups[(name, as_int(o.get("age"), 32))] += 1
    got = {(r["name"], r["age"]): r["cnt"] for r in streams.people_group_counts_stream(spark, tables).collect()}
    assert got == dict(groups)


def test_city_metrics_and_device_log(spark, tables, envelopes):
    cities = [tuple(r) for r in read_table(spark, tables, "cities").collect()]
    expect = Counter()
    for r in envelopes["city_metrics"]:
        if text(r) is None:
            continue
        f = text(r).split(",")
        if len(f) < 6:
            continue
        ints = [int(x) if re.fullmatch(r"[+-]?[0-9]+", x) else None for x in f[1:4]]
        try:
            dbl = [float(x) for x in f[4:6]]
        except ValueError:
            continue
        if None in ints:
            continue
        ids = [cid for c, cid in cities if c == f[0]] or [None]
        for cid in ids:
            expect[(f[0], None if cid == 0 else cid, *ints, *dbl)] += 1
    assert Counter(tuple(r) for r in streams.city_metrics_enrich_stream(spark, tables).collect()) == expect
    cut = Counter()
    for r in envelopes["device_log"]:
        m = re.search(r"\{[^}]*\}", text(r) or "")
        if m:
            cut[m.group(0)] += 1
    assert Counter(r["json"] for r in messages.device_log_extract_json(spark, tables).collect()) == cut


def test_devices_and_sensors(spark, tables):
    fields = ["device_id", "device_type", "ip", "cca3", "cn", "temp", "signal", "battery_level", "c02_level"]
    expect = Counter()
    for r in read_table(spark, tables, "devices").collect():
        o = obj(r["device"])
        if o is None:
            continue
        vals = [o.get(f) if f in ("device_type", "ip", "cca3", "cn") and isinstance(o.get(f), str)
                else as_int(o.get(f)) if f not in ("device_type", "ip", "cca3", "cn") else None for f in fields]
        ts = as_int(o.get("timestamp"))
        expect[(r["id"], *vals, ts)] += 1
    got = Counter()
    for r in messages.device_readings_parse(spark, tables).collect():
        t = r["timestamp"]
        got[(*tuple(r)[:-1], None if t is None else int(t.replace(tzinfo=timezone.utc).timestamp()))] += 1
    assert got == expect
    flat = Counter()
    for r in read_table(spark, tables, "sensor_docs").collect():
        o = obj(r["doc"])
        if o is None or not isinstance(o.get("source"), dict):
            continue
        for name, s in o["source"].items():
            geo = s.get("geo") or {}
            flat[(o.get("dc_id"), name, s.get("ip"), as_int(s.get("id")), as_int(s.get("c02_level")),
                  as_int(s.get("temp")), geo.get("lat"), geo.get("long"))] += 1
    assert Counter(tuple(r) for r in messages.sensor_alerts_flatten(spark, tables).collect()) == flat


def test_any_rows_are_sub_multisets(spark, tables):
    every = Counter((r["name"], r["country"], r["age"]) for r in streams.people_ingest_stream(spark, tables).collect())
    first = Counter(tuple(r) for r in messages.first_people_rows(spark, tables).collect())
    assert sum(first.values()) == min(5, sum(every.values())) and not first - every
    groups = defaultdict(Counter)
    for (name, country, age), n in every.items():
        groups[country][(name, age)] += n
    picked = defaultdict(Counter)
    for r in messages.any_people_per_country(spark, tables).collect():
        picked[r["country"]][(r["name"], r["age"])] += 1
    assert set(picked) == set(groups)
    for country, rows in picked.items():
        assert sum(rows.values()) == min(2, sum(groups[country].values())) and not rows - groups[country]


def test_stream_scores_equal_table_scores(spark, tables):
    from clickweave.plans import models

    table = Counter(tuple(r) for r in models.score_flower_table(spark, tables).collect())
    stream = Counter(tuple(r) for r in models.score_flower_stream(spark, tables).collect())
    assert table == stream and sum(table.values()) > 0
