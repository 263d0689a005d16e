"""Estimating jobs against brute-force answers computed in Python."""

import math
from collections import defaultdict

from clickweave.plans import access, messages


def test_percentiles_are_present_values_near_target_rank(spark, tables):
    rows = access._videos(spark, tables).select("day", "traffic").collect()
    by_day = defaultdict(list)
    for r in rows:
        by_day[r["day"]].append(r["traffic"])
    got = {r["day"]: (r["p50"], r["p95"]) for r in access.daily_traffic_percentiles_approx(spark, tables).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        for estimate, p in zip(got[day], (0.5, 0.95)):
            assert estimate in values
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (day, p)


def test_distinct_estimates_within_bound(spark, tables):
    sets = defaultdict(set)
    for r in access._videos(spark, tables).select("day", "cms_id", "ip").collect():
        sets[(r["day"], r["cms_id"])].add(r["ip"])
    got = {(r["day"], r["cms_id"]): r["approx_ips"]
           for r in access.daily_video_distinct_ips_approx(spark, tables).collect()}
    assert set(got) == set(sets)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in sets.items())
    users = defaultdict(set)
    for r in messages.pageviews_clean(spark, tables).collect():
        users[r["hour"][:10]].add(r["user_id"])
    approx = {r["day"]: r["approx_visitors"] for r in messages.daily_visitors_approx(spark, tables).collect()}
    assert set(approx) == set(users)
    assert all(abs(approx[d] - len(u)) <= 0.05 * len(u) for d, u in users.items())
