"""Web access logs: raw lines to a clean, day-partitioned table and reports.

A raw line looks like::

    IP - - [dd/MMM/yyyy:HH:mm:ss +ZZZZ] "GET /path HTTP/1.1" STATUS BYTES HOST "PAGE_URL" "AGENT" SECS

Split on single spaces and counted from 0, the IP is token 0, the time is
tokens 3 and 4, the bytes token 9 and the page URL token 11. Pages of the
site are ``SITE_PREFIX`` followed by ``TYPE/ID``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.net import BLOCK, ipv4_number, ipv4_prefix
from clickweave.functions.text import int_or_null, split_keep
from clickweave.functions.times import digits_of, parse_zoned, wall_clock
from clickweave.operators.common import (DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, apply_on_error, distinct_hashed,
                                        first_error, keep_where)

# Pages of the course site; the path after it is TYPE/ID.
SITE_PREFIX = "http://www.coursehub.example/"
# The bracketed access-log time, e.g. 02/Mar/2026:08:02:40 +0800.
LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
MIN_TOKENS = 12

CLEAN_COLUMNS = ["url", "cms_type", "cms_id", "traffic", "ip", "city", "time", "day"]
CLEAN_SCHEMA = ("url string, cms_type string, cms_id bigint, traffic bigint, ip string, "
                "city string, time string, day string")


def _tokens(value: str = "value") -> Column:
    """The space-separated tokens the rules read: tokens 0 to 11 (a line with
    fewer gives all of its tokens, so the 12-token test is unchanged). The
    split runs on the text up to the 12th space, found natively, so the long
    user agent after it is not decoded into a string once per field read."""
    head = F.substring_index(F.col(value), " ", MIN_TOKENS)
    return split_keep(head, " ")


def parse_access_fields(lines: DataFrame, zone: str = "UTC", value: str = "value") -> DataFrame:
    """Adds the raw fields of each line: ``ip``, ``time`` (text in ``zone``),
    ``day``, ``traffic_text``, ``url`` and ``format_error`` (null when the
    line has at least 12 tokens and a real time)."""
    tok = _tokens(value)
    stamp = parse_zoned(F.translate(F.concat_ws(" ", F.get(tok, 3), F.get(tok, 4)), "[]", ""),
                        LOG_TIME_PATTERN)
    return (lines
            .withColumn("_tok", tok)
            .withColumn("_ts", stamp)
            .withColumns({
                "ip": F.get(F.col("_tok"), 0),
                "time": wall_clock(F.col("_ts"), zone),
                "day": digits_of(F.substring(wall_clock(F.col("_ts"), zone), 1, 10)),
                "traffic_text": F.get(F.col("_tok"), 9),
                "url": F.replace(F.get(F.col("_tok"), 11), F.lit('"'), F.lit("")),
                "format_error": first_error(
                    (F.size(F.col("_tok")) >= MIN_TOKENS, "too few tokens"),
                    (F.col("_ts").isNotNull(), "unreal time")),
            }))


def format_access_log(lines: DataFrame, zone: str = "UTC", value: str = "value") -> DataFrame:
    """Raw lines to ``time, url, traffic, ip`` text records; bad lines (too
    few tokens, unreal time) are dropped."""
    parsed = parse_access_fields(lines, zone, value)
    return (keep_where(parsed, F.col("format_error").isNull())
            .select("time", "url", F.col("traffic_text").alias("traffic"), "ip"))


def parse_access_log(lines: DataFrame, zone: str = "UTC", site: str = SITE_PREFIX,
                     value: str = "value") -> DataFrame:
    """All typed columns of the clean table except ``city``, plus ``error``
    (null for a good line) and the raw ``value``."""
    parsed = parse_access_fields(lines, zone, value)
    rest = F.regexp_replace(F.substr("url", F.lit(len(site) + 1)), "/+$", "")
    parts = F.split(rest, "/", -1)
    has_two = F.size(parts) >= 2
    cms_id_text = F.get(parts, 1)
    return (parsed
            .withColumns({
                "traffic": int_or_null(F.col("traffic_text")),
                "cms_type": F.when(has_two, F.get(parts, 0)).otherwise(F.lit("")),
                "cms_id": F.when(has_two, int_or_null(cms_id_text)).otherwise(F.lit(0).cast("bigint")),
            })
            .withColumn("error", F.coalesce(F.col("format_error"), first_error(
                (F.col("traffic").isNotNull(), "traffic not an integer"),
                (F.col("url").startswith(site), "not a page of the site"),
                (F.col("cms_id").isNotNull(), "content id not an integer"))))
            .drop("_tok", "_ts"))


def ip_segments(ranges: DataFrame) -> DataFrame:
    """Resolve an IPv4 range table into non-overlapping segments.

    Each range is cut at block boundaries, so all later work is keyed by
    block. Within a block, the start and end+1 of every piece split the
    addresses into elementary segments; each segment takes the city of the
    covering range with the largest ``ip_start``. The result,
    ``prefix, seg_start, seg_end, city``, maps every address to at most one
    city, so joining it never multiplies rows.
    """
    pieces = (ranges.where(F.col("ip_start") <= F.col("ip_end"))
              .select("ip_start", "ip_end", "city",
                      F.explode(F.sequence(ipv4_prefix(F.col("ip_start")),
                                           ipv4_prefix(F.col("ip_end")))).alias("prefix"))
              .withColumns({
                  "lo": F.greatest(F.col("ip_start"), F.col("prefix") * BLOCK),
                  "hi": F.least(F.col("ip_end"), F.col("prefix") * BLOCK + BLOCK - 1)}))
    bounds = (pieces.select("prefix", F.explode(F.array(F.col("lo"), F.col("hi") + 1)).alias("b"))
              .distinct())
    segments = (bounds.withColumn("seg_end", F.lead("b").over(
                    Window.partitionBy("prefix").orderBy("b")) - 1)
                .where(F.col("seg_end").isNotNull())
                .withColumnRenamed("b", "seg_start"))
    covering = segments.join(
        pieces.select(F.col("prefix").alias("p"), "lo", "hi", "ip_start", "city"),
        (F.col("prefix") == F.col("p")) & (F.col("lo") <= F.col("seg_start"))
        & (F.col("hi") >= F.col("seg_start")))
    return (covering.groupBy("prefix", "seg_start", "seg_end")
            .agg(F.max_by("city", "ip_start").alias("city")))


def segment_bound(ranges: DataFrame) -> tuple[int, int]:
    """Upper bounds on the rows and bytes of ``ip_segments(ranges)``: a block with k
    range pieces has at most 2k boundaries, hence fewer than 2k segments, each with three
    numbers and a city. One aggregate over the range table, without building the segments."""
    pieces, longest = (ranges.where(F.col("ip_start") <= F.col("ip_end"))
                       .agg(F.sum(ipv4_prefix(F.col("ip_end")) - ipv4_prefix(F.col("ip_start")) + 1),
                            F.max(F.octet_length("city"))).first())
    rows = 2 * int(pieces or 0)
    return rows, rows * (32 + (longest or 0))


def attach_city(df: DataFrame, ranges: DataFrame, ip: str = "ip", city: str = "city",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join each row's IPv4 address to its city; addresses that are not
    valid IPv4 or lie in no range get a null city. Rows are never dropped or
    multiplied. The segment table is broadcast when ``segment_bound`` proves
    it small, so the fact side is not shuffled; otherwise both sides are
    shuffled on the address block, and adaptive execution splits a hot block."""
    segs = ip_segments(ranges)
    rows, size = segment_bound(ranges)
    if rows <= max_broadcast_rows and size <= DEFAULT_BROADCAST_BYTES:
        segs = F.broadcast(segs)
    # Addresses without a number match nothing; spread over keys below 0, they don't share one task.
    spare = -1 - F.pmod(F.xxhash64(ip), F.lit(4096))
    facts = df.withColumn("_ipn", ipv4_number(F.col(ip))).withColumn(
        "_ipp", F.coalesce(ipv4_prefix(F.col("_ipn")), spare))
    joined = facts.join(segs, (F.col("_ipp") == F.col("prefix"))
                        & F.col("_ipn").between(F.col("seg_start"), F.col("seg_end")), "left")
    out = joined.drop("_ipn", "_ipp", "prefix", "seg_start", "seg_end")
    return out if city == "city" else out.withColumnRenamed("city", city)


def locate_ips(lines: DataFrame, ranges: DataFrame, value: str = "value") -> DataFrame:
    """One row per distinct client address (first token of each non-empty
    line) with its city."""
    ips = (lines.where(F.col(value) != "")
           .select(F.get(_tokens(value), 0).alias("ip")).distinct())
    return attach_city(ips, ranges).select("ip", "city")


def clean_access_log(lines: DataFrame, ranges: DataFrame | None = None, zone: str = "UTC",
                     site: str = SITE_PREFIX, on_error: str = "drop",
                     value: str = "value") -> DataFrame:
    """Raw lines to the clean table ``url, cms_type, cms_id, traffic, ip,
    city, time, day``. Without ``ranges`` the city is null. ``on_error`` is
    ``drop`` (default), ``keep`` (adds ``raw_value`` and ``error``) or ``fail``."""
    parsed = parse_access_log(lines, zone, site, value)
    good = apply_on_error(parsed, "error",
                          ["url", "cms_type", "cms_id", "traffic", "ip", "time", "day"],
                          on_error=on_error, raw=value, what="access line")
    if ranges is None:
        located = good.withColumn("city", F.lit(None).cast("string"))
    else:
        located = attach_city(good, ranges)
    extra = ["raw_" + value, "error"] if on_error == "keep" else []
    return located.select(*CLEAN_COLUMNS, *extra)


def bad_access_lines(lines: DataFrame, zone: str = "UTC", site: str = SITE_PREFIX,
                     value: str = "value") -> DataFrame:
    """The lines the cleaning job rejects, exactly as read, with the reason."""
    parsed = parse_access_log(lines, zone, site, value)
    return keep_where(parsed, F.col("error").isNotNull()).select(F.col(value).alias("value"), "error")


def video_rows(clean: DataFrame, content_type: str = "video") -> DataFrame:
    """Rows of one content type (exact, case-sensitive)."""
    return clean.where(F.col("cms_type") == content_type)


def filter_content(clean: DataFrame, day: str, content_type: str = "video") -> DataFrame:
    """One day of one content type; on a day-partitioned table the day test
    prunes partitions."""
    return clean.where((F.col("day") == day) & (F.col("cms_type") == content_type))


def content_views(clean: DataFrame, n: int | None = None) -> DataFrame:
    """``day, cms_id, times``: views per content item and day, most first."""
    out = (clean.groupBy("day", "cms_id").agg(F.count("*").alias("times"))
           .orderBy(F.desc("times")))
    return out.limit(n) if n else out


def content_traffic(clean: DataFrame, n: int | None = None) -> DataFrame:
    """``day, cms_id, traffics``: bytes served per item and day, most first."""
    out = (clean.groupBy("day", "cms_id").agg(F.sum("traffic").alias("traffics"))
           .orderBy(F.desc("traffics")))
    return out.limit(n) if n else out


def city_content_views(clean: DataFrame) -> DataFrame:
    """``day, city, cms_id, times``: views per item, day and city; a null
    city is its own group."""
    return clean.groupBy("day", "city", "cms_id").agg(F.count("*").alias("times"))


def top_content_by_city(city_views: DataFrame, n: int = 3, value: str = "times",
                        rank: str = "times_rank") -> DataFrame:
    """The ``n`` most viewed items of each day and city, ties to the lower
    ``cms_id``. The rank bound is a literal, so Spark applies it per task
    before the shuffle (a group limit), which keeps hot groups cheap."""
    w = Window.partitionBy("day", "city").orderBy(F.desc(value), F.asc("cms_id"))
    return (city_views.withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= n))


def content_views_by_type(clean: DataFrame) -> DataFrame:
    """``day, cms_type, views, contents, traffics`` for every content type."""
    return clean.groupBy("day", "cms_type").agg(
        F.count("*").alias("views"),
        F.count_distinct("cms_id").alias("contents"),
        F.sum("traffic").alias("traffics"))


def distinct_ips_approx(clean: DataFrame) -> DataFrame:
    """``day, cms_id, approx_ips``: distinct client addresses per item and
    day, counted on 64-bit address hashes (see ``distinct_hashed``)."""
    return distinct_hashed(clean, ["day", "cms_id"], "ip", "approx_ips")


def traffic_percentiles_approx(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``day, p50, p95`` of bytes per request, from mergeable quantile
    summaries; rank error is at most 1/accuracy of the day's rows."""
    q = F.percentile_approx("traffic", [0.5, 0.95], accuracy)
    return (clean.groupBy("day").agg(q.alias("_q"))
            .select("day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))
