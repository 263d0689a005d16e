import pytest

from clickweave.operators import access as A
from clickweave.plans import access as plans
from tests.conftest import bag, lines_df

SITE = "http://www.coursehub.example/"


def log_line(ip="10.1.2.3", when="02/Mar/2026:08:02:40 +0800", traffic="130", path="video/7",
             extra=True):
    # A made-up access-log line in the site's format.
    tail = ' "agent x" 0.016' if extra else ""
    return (f'{ip} - - [{when}] "GET /{path} HTTP/1.1" 200 {traffic} www.coursehub.example '
            f'"{SITE}{path}"{tail}')


RANGES = [(167772160, 167837695, "Alpha"),    # 10.0.0.0 - 10.0.255.255
          (167837696, 167903231, "Beta"),     # 10.1.0.0 - 10.1.255.255
          (167838208, 167838463, "Nested"),   # 10.1.2.0 - 10.1.2.255, inside Beta
          (3232235520, 3232301055, "Zone")]   # 192.168.0.0 - 192.168.255.255


def ranges(spark):
    return spark.createDataFrame(RANGES, "ip_start long, ip_end long, city string")


def test_format_and_clean_rules(spark):
    lines = [
        log_line(),                                                  # good, +0800 moves day back
        log_line(when="02/Mar/2026:00:01:00 +0800"),                 # previous UTC day
        log_line(when="31/Feb/2026:10:00:00 +0000"),                 # unreal time
        log_line(traffic="-"),                                       # bytes not an integer
        log_line(path="video/"),                                     # one part → ('', 0)
        log_line(path="video/7/chapter-2"),                          # extra part ignored
        log_line(path="video/7?t=3"),                                # id not an integer
        log_line(path="Video/9"),                                    # case kept
        log_line(path="video/99999999999999999999"),                 # id too large for a long
        log_line(path=""),                                           # root page → ('', 0)
        log_line(extra=False).replace(SITE, "http://elsewhere.example/"),  # foreign host
        "10.1.2.3 - - [02/Mar/2026:08:02:40 +0800] short",           # too few tokens
        "",
        log_line(ip="fe80::1"),                                      # IPv6 → null city
        log_line(ip="10.300.2.3"),                                   # octet above 255
        log_line(ip="10.1.2.3"),                                     # nested range wins
    ]
    df = lines_df(spark, lines)
    clean = A.clean_access_log(df, ranges(spark)).collect()
    got = bag(clean)
    url = SITE + "video/7"
    expect = bag([
        (url, "video", 7, 130, "10.1.2.3", "Nested", "2026-03-02 00:02:40", "20260302"),
        (url, "video", 7, 130, "10.1.2.3", "Nested", "2026-03-01 16:01:00", "20260301"),
        (SITE + "video/", "", 0, 130, "10.1.2.3", "Nested", "2026-03-02 00:02:40", "20260302"),
        (SITE + "video/7/chapter-2", "video", 7, 130, "10.1.2.3", "Nested", "2026-03-02 00:02:40", "20260302"),
        (SITE + "Video/9", "Video", 9, 130, "10.1.2.3", "Nested", "2026-03-02 00:02:40", "20260302"),
        (SITE, "", 0, 130, "10.1.2.3", "Nested", "2026-03-02 00:02:40", "20260302"),
        (url, "video", 7, 130, "fe80::1", None, "2026-03-02 00:02:40", "20260302"),
        (url, "video", 7, 130, "10.300.2.3", None, "2026-03-02 00:02:40", "20260302"),
        (url, "video", 7, 130, "10.1.2.3", "Nested", "2026-03-02 00:02:40", "20260302"),
    ])
    assert got == expect
    bad = A.bad_access_lines(df).collect()
    assert len(bad) + len(clean) == len(lines)
    assert {r["value"] for r in bad} >= {lines[2], lines[3], lines[6], lines[8], lines[10], lines[11], ""}
    formatted = A.format_access_log(df).collect()
    assert len(formatted) == len(lines) - 3  # unreal time, short line, empty line
    assert formatted[0]["traffic"] == "130" and formatted[0]["url"] == url


def test_on_error_policies(spark):
    df = lines_df(spark, [log_line(), log_line(traffic="x")])
    kept = A.clean_access_log(df, on_error="keep").collect()
    assert sorted(r["error"] is None for r in kept) == [False, True]
    try:
        A.clean_access_log(df, on_error="fail").collect()
    except Exception as err:
        assert "traffic not an integer" in str(err)
    else:
        raise AssertionError("a bad line must fail the job")


def test_ip_segments_pick_largest_start(spark):
    ips = spark.createDataFrame([("10.1.2.0",), ("10.1.1.255",), ("10.1.3.0",), ("10.0.0.0",),
                                 ("10.2.0.0",), ("192.168.10.1",), ("x",)], "ip string")
    got = dict(A.attach_city(ips, ranges(spark)).select("ip", "city").collect())
    assert got == {"10.1.2.0": "Nested", "10.1.1.255": "Beta", "10.1.3.0": "Beta",
                   "10.0.0.0": "Alpha", "10.2.0.0": None, "192.168.10.1": "Zone", "x": None}


def test_top_content_ties_go_to_lower_id(spark):
    views = spark.createDataFrame(
        [("d", "c", 5, 3), ("d", "c", 4, 3), ("d", "c", 3, 3), ("d", "c", 2, 3), ("d", None, 1, 1)],
        "day string, city string, cms_id long, times long")
    top = A.top_content_by_city(views).collect()
    assert sorted((r["city"], r["cms_id"], r["times_rank"]) for r in top if r["city"]) == [
        ("c", 2, 1), ("c", 3, 2), ("c", 4, 3)]
    assert [r["cms_id"] for r in top if r["city"] is None] == [1]


def test_daily_refresh_is_rerunnable_and_scoped(spark, tmp_path):
    log = tmp_path / "log"
    lines = [log_line(when="15/Mar/2026:10:00:00 +0000")] * 3 + \
            [log_line(when="16/Mar/2026:10:00:00 +0000", path="video/8")]
    lines_df(spark, lines).write.parquet(str(log))
    rng = tmp_path / "ranges"
    ranges(spark).write.parquet(str(rng))
    plans.clean_job(spark, str(log), str(rng), str(tmp_path / "clean"))
    target = str(tmp_path / "reports")
    for day in ("20260315", "20260316", "20260315"):
        plans.refresh_daily_reports(spark, str(tmp_path / "clean"), day, target)
    reports = bag(plans.read_reports(spark, target).collect())
    assert reports == bag([
        ("views", "20260315", None, 7, 3, None), ("traffic", "20260315", None, 7, 390, None),
        ("city_top", "20260315", "Nested", 7, 3, 1),
        ("views", "20260316", None, 8, 1, None), ("traffic", "20260316", None, 8, 130, None),
        ("city_top", "20260316", "Nested", 8, 1, 1)])
    # A day with no rows any more empties that day only.
    lines_df(spark, lines[3:]).write.mode("overwrite").parquet(str(log))
    plans.clean_job(spark, str(log), str(rng), str(tmp_path / "clean"))
    plans.refresh_daily_reports(spark, str(tmp_path / "clean"), "20260315", target)
    days = {r["day"] for r in plans.read_reports(spark, target).collect()}
    assert days == {"20260316"}


def test_clean_table_is_day_partitioned_and_pruned(spark, tmp_path):
    log = tmp_path / "log"
    lines_df(spark, [log_line(), log_line(when="05/Mar/2026:10:00:00 +0000")]).write.parquet(str(log))
    rng = tmp_path / "ranges"
    ranges(spark).write.parquet(str(rng))
    out = str(tmp_path / "clean")
    plans.clean_job(spark, str(log), str(rng), out)
    table = plans.read_clean(spark, out)
    assert dict(table.dtypes)["day"] == "string"
    plan = A.filter_content(table, "20260305")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "20260305" in plan
    assert [r["day"] for r in A.filter_content(table, "20260305").collect()] == ["20260305"]


def test_relational_refresh_replaces_one_day(spark, tmp_path):
    log = tmp_path / "log"
    lines = [log_line(when="15/Mar/2026:10:00:00 +0000")] * 2 + [log_line(when="16/Mar/2026:10:00:00 +0000")]
    lines_df(spark, lines).write.parquet(str(log))
    rng = tmp_path / "ranges"
    ranges(spark).write.parquet(str(rng))
    plans.clean_job(spark, str(log), str(rng), str(tmp_path / "clean"))
    url = "jdbc:derby:memory:clickweave_reports;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for day in ("20260315", "20260316", "20260315"):
        plans.refresh_daily_reports_jdbc(spark, str(tmp_path / "clean"), day, url, properties=props)
    views = spark.read.jdbc(url, "DAY_VIDEO_VIEWS", properties=props)
    assert bag(views.select("day", "cms_id", "times").collect()) == bag([("20260315", 7, 2), ("20260316", 7, 1)])
    top = spark.read.jdbc(url, "DAY_CITY_TOP_VIDEOS", properties=props)
    assert bag(top.select("day", "city", "times_rank").collect()) == bag([("20260315", "Nested", 1),
                                                                          ("20260316", "Nested", 1)])


def test_refresh_raises_instead_of_printing(spark, tmp_path):
    with pytest.raises(Exception):
        plans.refresh_daily_reports(spark, str(tmp_path / "no_such_table"), "20260315", str(tmp_path / "out"))
    with pytest.raises(Exception):
        plans.refresh_daily_reports_jdbc(spark, str(tmp_path / "no_such_table"), "20260315",
                                         "jdbc:derby:memory:clickweave_missing;create=true",
                                         properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
