from clickweave.operators import clicks as K
from tests.conftest import bag, lines_df


def click(path, status="200", time="2026-03-05 10:11:12", referer="-"):
    # A made-up click-log line.
    return f'10.0.0.1\t{time}\t"GET {path} HTTP/1.1"\t{status}\t{referer}'


def test_course_click_rules(spark):
    lines = [click("/class/146.html"), click("/classic/5.html", status="404"),
             click("/class/7.html?from=ad"), click("/class/5"), click("/class/0.html"),
             click("/class/lesson-3.html"), click("/learn/4"), click("/class/9.html", status="x"),
             click("/class/9.html", time="2026-02-30 10:00:00"), "a\tb\tc", ""]
    got = bag(K.course_clicks(lines_df(spark, lines)).collect())
    assert got == bag([("10.0.0.1", "20260305101112", 146, 200, "-"),
                       ("10.0.0.1", "20260305101112", 5, 404, "-"),
                       ("10.0.0.1", "20260305101112", 7, 200, "-")])
    daily = dict(K.daily_course_clicks(K.course_clicks(lines_df(spark, lines))).collect())
    assert daily == {"20260305_146": 1, "20260305_5": 1, "20260305_7": 1}


def test_click_lookup_fills_zero(spark):
    clicks = spark.createDataFrame([("x", "20260301000000", 1, 200, "-"), ("x", "20260302000000", 2, 200, "-"),
                                    ("x", "20260302000001", 2, 200, "-")],
                                   "ip string, time string, course_id int, status_code int, referer string")
    got = bag(K.course_click_lookup(clicks).collect())
    assert got == bag([("20260301", 1, 1), ("20260301", 2, 0), ("20260302", 1, 0), ("20260302", 2, 2)])


def test_route_by_status(spark):
    lines = [click("/a", "200"), click("/b", "404"), click("/c", "500"), click("/d", "302"), click("/e", "ok")]
    got = [(r["route"], r["request"]) for r in K.route_clicks_by_status(lines_df(spark, lines)).collect()]
    assert sorted(got) == [("people1", '"GET /a HTTP/1.1"'), ("people2", '"GET /b HTTP/1.1"'),
                           ("people3", '"GET /c HTTP/1.1"')]


def test_pageview_rules_and_visitors(spark):
    # Made-up page-view beacons.
    lines = ["2026-03-05T08:01:02|~|200|~|/hit?uid=46&site=4",
             "2026-03-05T09:01:02|~|200|~|/hit?site=4&uid=46",       # swapped parameters swap
             "2026-03-05T09:01:02|~|200|~|/hit?uid=46&site=",        # empty site
             "2026-03-06T09:01:02|~|200|~|/hit?uid=46",              # no site → too few parts
             "2026-03-05|~|200|~|/hit?uid=1&site=2",                 # short time
             "2026-03-05T10:00:00|~|200",                            # two fields
             "2026-03-05T10:00:00|~|200|~|/hit?uid=47&site=5|~|extra"]
    views = K.pageviews(lines_df(spark, lines))
    assert bag(views.collect()) == bag([("2026-03-05-08", "46", "4"), ("2026-03-05-09", "4", "46"),
                                        ("2026-03-05-09", "46", ""), ("2026-03-05-10", "47", "5")])
    assert bag(K.daily_visitors(views).collect()) == bag([("2026-03-05", 3)])
    assert dict(K.hourly_pageviews(views).collect())["2026-03-05-09"] == 2
    approx = K.daily_visitors_approx(views).collect()[0]
    assert approx["approx_visitors"] == 3.0
