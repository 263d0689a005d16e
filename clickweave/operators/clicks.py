"""Clickstream topics: course clicks, click routing and page-view beacons.

Course clicks are tab-separated ``ip, time, "GET PATH HTTP/1.1", status,
referer``; page-view beacons are ``TIME|~|STATUS|~|/hit?uid=U&site=S``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.text import int_or_null, split_keep
from clickweave.functions.times import digits_of, parse_utc, wall_clock
from clickweave.operators.common import apply_on_error, distinct_hashed, first_error, keep_where

CLICK_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
COURSE_PREFIX = "/class"
# Status code to click-log route.
STATUS_ROUTES = {200: "people1", 404: "people2", 500: "people3"}


def parse_click_fields(values: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``ip, click_time, request, status_code, referer`` of a
    tab-separated click line and ``field_error`` for short lines or a
    non-integer status."""
    f = split_keep(F.col(value), "\t")
    return (values.withColumn("_f", f)
            .withColumns({
                "ip": F.get(F.col("_f"), 0),
                "click_time": F.get(F.col("_f"), 1),
                "request": F.get(F.col("_f"), 2),
                "status_code": int_or_null(F.get(F.col("_f"), 3), "int"),
                "referer": F.get(F.col("_f"), 4),
            })
            .withColumn("field_error", first_error(
                (F.size(F.col("_f")) >= 5, "fewer than 5 fields"),
                (F.col("status_code").isNotNull(), "status not an integer")))
            .drop("_f"))


def parse_course_clicks(values: DataFrame, prefix: str = COURSE_PREFIX,
                        value: str = "value") -> DataFrame:
    """Adds the course-click columns ``ip, time, course_id, status_code,
    referer`` and ``error`` (null for a course click).

    The path is the second word of the request. It must start with
    ``prefix`` (so ``/classic/5.html`` counts too); the course id is its
    third ``/`` segment cut before the last dot, a non-zero integer. The time
    is kept to the second as ``yyyyMMddHHmmss``.
    """
    fields = parse_click_fields(values, value)
    stamp = parse_utc(F.col("click_time"), CLICK_TIME_PATTERN)
    path = F.get(split_keep(F.col("request"), " "), 1)
    segment = F.get(split_keep(path, "/"), 2)
    course = int_or_null(F.regexp_extract(segment, r"^(.*)\.", 1), "int")
    return (fields
            .withColumns({"time": digits_of(wall_clock(stamp)), "course_id": course})
            .withColumn("error", F.coalesce(F.col("field_error"), first_error(
                (stamp.isNotNull(), "unreadable time"),
                (path.startswith(prefix), "not a course page"),
                (F.instr(segment, ".") > 0, "course segment has no dot"),
                (F.col("course_id").isNotNull(), "course id not an integer"),
                (F.col("course_id") != 0, "course id 0")))))


def course_clicks(values: DataFrame, prefix: str = COURSE_PREFIX, on_error: str = "drop",
                  value: str = "value") -> DataFrame:
    """``ip, time, course_id, status_code, referer`` for course-page clicks."""
    return apply_on_error(parse_course_clicks(values, prefix, value), "error",
                          ["ip", "time", "course_id", "status_code", "referer"],
                          on_error=on_error, raw=value, what="click message")


def course_visits(values: DataFrame, value: str = "value") -> DataFrame:
    """``values`` with ``kind``, ``ip``, ``course_id`` and ``time`` (a timestamp) of the clicks on the way to a
    course: ``list`` for the course list, ``view`` for a course page, ``start`` for ``/learn/ID``."""
    parsed = parse_course_clicks(values, value=value)
    path = F.get(split_keep(F.col("request"), " "), 1)
    stamp = parse_utc(F.col("click_time"), CLICK_TIME_PATTERN)
    learned = int_or_null(F.regexp_extract(path, r"^/learn/([0-9]+)\z", 1), "int")
    kind = (F.when(F.col("error").isNull(), "view").when(path == "/course/list", "list")
            .when(path.rlike(r"^/learn/[0-9]+\z"), "start"))
    known = F.when(F.col("field_error").isNull() & stamp.isNotNull(), kind)
    return (keep_where(parsed.withColumns({"kind": known, "stamp": stamp, "learned": learned}), F.col("kind").isNotNull())
            .select(*values.columns, "kind", "ip", F.when(F.col("kind") == "start", F.col("learned"))
                    .when(F.col("kind") == "view", F.col("course_id")).alias("course_id"), F.col("stamp").alias("time")))


def daily_course_clicks(clicks: DataFrame) -> DataFrame:
    """``day_course, click_count`` keyed ``yyyyMMdd_courseid``; a late click
    counts toward the day of its own time."""
    key = F.concat_ws("_", F.substring("time", 1, 8), F.col("course_id").cast("string"))
    return clicks.groupBy(key.alias("day_course")).agg(F.count("*").alias("click_count"))


def lookup_counts(keys: DataFrame, counters: DataFrame, on: list[str], count: str) -> DataFrame:
    """The counter value of every key, 0 where the key has none."""
    return (keys.join(counters, on, "left")
            .withColumn(count, F.coalesce(F.col(count), F.lit(0).cast("bigint"))))


def course_click_lookup(clicks: DataFrame) -> DataFrame:
    """``day, course_id, click_count`` for every pair of an observed day and
    an observed course, 0 where the course had no clicks that day.

    The observed days are gathered into one row, which every distinct course
    meets and explodes; the counts are then left-joined on ``(day, course_id)``.
    """
    with_day = clicks.select(F.substring("time", 1, 8).alias("day"), "course_id")
    counts = with_day.groupBy("day", "course_id").agg(F.count("*").alias("click_count"))
    days = counts.agg(F.collect_set("day").alias("days")).withColumn("one", F.lit(1))
    courses = counts.select("course_id", F.lit(1).alias("one")).distinct()
    # One row of calendar days, whatever the number of clicks.
    grid = courses.join(F.broadcast(days), "one").select(F.explode("days").alias("day"), "course_id")
    return lookup_counts(grid, counts, ["day", "course_id"], "click_count").select(
        "day", "course_id", "click_count")


def route_clicks_by_status(values: DataFrame, routes: dict[int, str] | None = None,
                           value: str = "value") -> DataFrame:
    """``route, ip, time, request, status_code, referer``: each click with a
    routed status gets its target; other statuses and bad lines give no row."""
    routes = routes or STATUS_ROUTES
    table = F.create_map(*[x for k, v in routes.items() for x in (F.lit(k), F.lit(v))])
    fields = parse_click_fields(values, value)
    return (fields.where(F.col("field_error").isNull())
            .withColumn("route", F.element_at(table, F.col("status_code")))
            .where(F.col("route").isNotNull())
            .select("route", "ip", F.col("click_time").alias("time"), "request",
                    "status_code", "referer"))


def parse_pageviews(values: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``hour, user_id, site_id`` of a beacon and ``error``.

    The hour is the first 13 characters of field 0 with ``T`` made ``-``.
    Field 2 is split on any of ``=``, ``|`` and ``&``; parts 1 and 3 are the
    user and the site, whatever the parameter names are.
    """
    f = split_keep(F.col(value), "|~|")
    f0 = F.get(f, 0)
    params = F.split(F.get(f, 2), "[=|&]", -1)
    return (values.withColumns({
                "hour": F.replace(F.substring(f0, 1, 13), F.lit("T"), F.lit("-")),
                "user_id": F.get(params, 1),
                "site_id": F.get(params, 3),
                "error": first_error(
                    (F.size(f) >= 3, "fewer than 3 fields"),
                    (F.length(f0) >= 13, "time shorter than 13 characters"),
                    (F.size(params) >= 4, "fewer than 4 parameter parts"))}))


def pageviews(values: DataFrame, on_error: str = "drop", value: str = "value") -> DataFrame:
    """``hour, user_id, site_id`` of each good beacon."""
    return apply_on_error(parse_pageviews(values, value), "error", ["hour", "user_id", "site_id"],
                          on_error=on_error, raw=value, what="page-view beacon")


def hourly_pageviews(views: DataFrame) -> DataFrame:
    """``hour, pv``: page views per hour across all sites."""
    return views.groupBy("hour").agg(F.count("*").alias("pv"))


def site_hourly_pageviews(views: DataFrame) -> DataFrame:
    """``site_id, hour, pv``: page views per site and hour."""
    return views.groupBy("site_id", "hour").agg(F.count("*").alias("pv"))


def day_of_hour(hour: Column) -> Column:
    return F.substring(hour, 1, 10)


def visitor_members(views: DataFrame) -> DataFrame:
    """The set of ``(day, user_id)`` members: who visited on which day."""
    return views.select(day_of_hour(F.col("hour")).alias("day"), "user_id").dropDuplicates()


def daily_visitors(views: DataFrame) -> DataFrame:
    """``day, visitors``: exact distinct users per day over all sites. The
    members are deduplicated first (with map-side partial dedup, so a hot
    visitor costs little), then counted per day."""
    return visitor_members(views).groupBy("day").agg(F.count("*").alias("visitors"))


def daily_visitors_approx(views: DataFrame) -> DataFrame:
    """``day, approx_visitors``: distinct users per day counted on 64-bit
    hashes of the user ids (see ``distinct_hashed``)."""
    days = views.select(day_of_hour(F.col("hour")).alias("day"), "user_id")
    return distinct_hashed(days, ["day"], "user_id", "approx_visitors")
