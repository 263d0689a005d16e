"""How visitors use the site: sessions, returning visitors, courses with the
same audience, and the search terms that lead to courses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.times import parse_utc
from clickweave.operators.clicks import CLICK_TIME_PATTERN, day_of_hour
from clickweave.operators.common import DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, value_bytes
from clickweave.session import scratch_path

SESSION_GAP = 1800
SEARCH_TERM = r"[?&]q=([^&#]*)"


def _seconds(time: str | Column) -> Column:
    return F.unix_seconds(parse_utc(F.col(time) if isinstance(time, str) else time, CLICK_TIME_PATTERN))


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the session's shared one and read back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def session_starts(slots: DataFrame, gap: int, *keep: str) -> DataFrame:
    """``ip, slot, session_start`` of each client's slots of ``gap`` seconds, given the
    times of their ``first`` and ``last`` hits, and the columns to ``keep``."""
    order = Window.partitionBy("ip").orderBy("slot")
    pause = _seconds("first") - _seconds(F.lag("last").over(order))
    return (slots.withColumn("opens", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("first")))
            .select("ip", "slot", F.max("opens").over(order).alias("session_start"), *keep))


def client_sessions(hits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """``ip, session_start, session_end, hits, contents, traffics``: each client's
    hits in runs with at most ``gap`` seconds between neighbours.

    Hits in the same slot of ``gap`` seconds always share a session, so only slots
    are put in order: a client with very many hits has no more slots than others.
    """
    items = hits.groupBy("ip", F.floor(_seconds("time") / gap).alias("slot"), "cms_type", "cms_id").agg(
        F.min("time").alias("first"), F.max("time").alias("last"),
        F.count("*").alias("n"), F.sum("traffic").alias("bytes"))
    slots = items.groupBy("ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    starts = session_starts(slots, gap)
    content = F.when((F.col("cms_type") != "") | (F.col("cms_id") != 0), F.struct("cms_type", "cms_id"))
    return items.join(starts, ["ip", "slot"]).groupBy("ip", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("hits"),
        F.count_distinct(content).alias("contents"), F.sum("bytes").alias("traffics"))


def content_moves(hits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """``source, target, moves``: how often readers go from one content straight to another
    within a session. Contents are structs of ``cms_type`` and ``cms_id``.

    Each content also has a row with itself as ``target`` and no moves. Hits are put in order
    within slots of ``gap`` seconds, then the ends of neighbouring slots are joined up, so
    that a client with very many hits is spread over its slots. Equal hits count once,
    since no move lies between them. The ordered hits are written to the session's shared
    folder, so that ``hits`` are computed and shuffled once only.
    """
    content = F.when((F.col("cms_type") != "") | (F.col("cms_id") != 0), F.struct("cms_type", "cms_id"))
    order = Window.partitionBy("ip", "slot", F.isnull("source")).orderBy("time", "source")
    ordered = _written(
        hits.select("ip", F.floor(_seconds("time") / gap).alias("slot"), "time", "cms_type", "cms_id")
        .repartition("ip", "slot").dropDuplicates().select("ip", "slot", "time", content.alias("source"))
        .select("*", F.isnull(F.lag("source").over(order)).alias("enters"), F.lead("source").over(order).alias("target")),
        "content-hits")
    slots = ordered.where("ip IS NOT NULL AND slot IS NOT NULL").groupBy("ip", "slot").agg(
        F.min("time").alias("first"), F.max("time").alias("last"),
        F.max(F.when(F.col("enters"), F.col("source"))).alias("enters"),
        F.max(F.when(F.isnull("target"), F.col("source"))).alias("leaves"))
    following = F.lead("enters").over(Window.partitionBy("ip", "session_start").orderBy("slot"))
    between = (session_starts(slots, gap, "enters", "leaves").where("enters IS NOT NULL")
               .select(F.col("leaves").alias("source"), following.alias("target")))
    to = F.explode(F.array(F.coalesce("target", "source"), "source"))
    moved = F.count_if(F.col("source") != F.col("target"))
    return (ordered.where("source IS NOT NULL").select("source", "target").unionByName(between)
            .select("source", to.alias("target")).groupBy("source", "target").agg(moved.alias("moves")))


def content_influence(hits: DataFrame, gap: int = SESSION_GAP, follow: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``cms_type, cms_id, moves_in, influence``: the moves that lead to each content, and the
    share of steps that an endless reader spends on it.

    At each step the reader makes one of the moves that leave the content with probability
    ``follow``, and otherwise, or where none leaves it, jumps to any content. A content's
    weight is one jump plus what moves bring from other contents, and its influence is its part of all
    weight. Rounds of four steps go on until none changes a weight by more than ``tolerance`` of it. Each is
    written to the session's shared folder, so a lost executor costs part of one round.
    No hits give no rows.
    """
    moves = _written(content_moves(hits, gap), "content-moves")
    out = moves.groupBy("source").agg(F.sum("moves").alias("moves_out"))
    links = _written(moves.where("moves > 0").join(out, "source")
                     .select("source", F.col("target").alias("content"), (F.col("moves") / F.col("moves_out")).alias("share")),
                     "content-links")
    arrivals = moves.groupBy(F.col("target").alias("source")).agg(F.sum("moves").alias("moves_in"))
    contents = _written(out.join(arrivals, "source").select(F.col("source").alias("content"), "moves_in", "moves_out"), "contents")
    number, size = contents.agg(F.count("*"), F.sum(value_bytes(contents))).first()
    small = number <= DEFAULT_BROADCAST_ROWS and (size or 0) <= DEFAULT_BROADCAST_BYTES
    weights, change = contents.withColumn("weight", F.lit(1.0)), 1.0
    leading = F.sum(F.when(F.col("moves_out") > 0, F.col("weight")).otherwise(0.0))
    total, led_on = weights.agg(F.sum("weight"), leading).first()
    while number and change > tolerance:
        # All weight is one jump to each content plus what moves pass on. Scaled to meet that, weights settle sooner.
        weights = weights.withColumn("weight", F.col("weight") * (number / (total - follow * led_on)))
        refined = weights.select("content", "weight")
        for _ in range(4):
            sources = refined.withColumnRenamed("content", "source")
            led = (links.join(F.broadcast(sources) if small else sources, "source")
                   .groupBy("content").agg(F.sum(F.col("weight") * F.col("share")).alias("led")))
            refined = contents.join(led, "content", "left").select(
                "content", (1 + follow * F.coalesce("led", F.lit(0.0))).alias("weight"))
        weights = _written(weights.withColumnRenamed("weight", "before").join(refined, "content").select(
            "content", "moves_in", "moves_out", "weight", F.abs(1 - F.col("before") / F.col("weight")).alias("change")), "content-weights")
        change, total, led_on = weights.agg(F.max("change"), F.sum("weight"), leading).first()
    return weights.select("content.cms_type", "content.cms_id", "moves_in", (F.col("weight") / F.lit(total or 1.0)).alias("influence"))


def visitor_retention(views: DataFrame) -> DataFrame:
    """``first_day, days_later, new_visitors, returned, retention``: how many of
    each day's new visitors appear on each later day. Days that are no real
    dates are ignored."""
    day = day_of_hour(F.col("hour"))
    date = F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}\z"), day.try_cast("date"))
    seen = views.select("user_id", date.alias("day")).where("day IS NOT NULL").dropDuplicates()
    first = seen.withColumn("first", F.min("day").over(Window.partitionBy("user_id")))
    counts = (first.groupBy("first", F.date_diff("day", "first").alias("days_later"))
              .agg(F.count("*").alias("returned")))
    new = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first"))
    return (counts.withColumn("new_visitors", new)
            .select(F.col("first").cast("string").alias("first_day"), "days_later", "new_visitors", "returned",
                    (F.col("returned") / F.col("new_visitors")).alias("retention")))


def course_sets(clicks: DataFrame) -> DataFrame:
    """``ip, courses``: the sorted distinct courses of each visitor."""
    return (clicks.select("ip", "course_id").dropDuplicates()
            .groupBy("ip").agg(F.sort_array(F.collect_set("course_id")).alias("courses")))


def course_similarity(visitors: DataFrame) -> DataFrame:
    """``course_id, related_id, shared, similarity`` of all courses with a common visitor,
    each course with itself included: common visitors, and their share of the visitors of either.

    Visitors of the same set of courses are counted together before the set is
    turned into pairs, so the pairs grow with the sets, not with the visitors.
    """
    sets = visitors.groupBy("courses").agg(F.count("*").alias("visitors"))
    pairs = (sets.select("courses", "visitors", F.explode("courses").alias("course_id"))
             .select("course_id", "visitors", F.explode("courses").alias("related_id"))
             .groupBy("course_id", "related_id").agg(F.sum("visitors").alias("shared")))
    # A course paired with itself counts all its visitors.
    own = pairs.where("course_id = related_id").select("course_id", F.col("shared").alias("own"))
    either = F.col("own") + F.col("theirs") - F.col("shared")
    return (pairs.join(own, "course_id")
            .join(own.select(F.col("course_id").alias("related_id"), F.col("own").alias("theirs")), "related_id")
            .select("course_id", "related_id", "shared", (F.col("shared") / either).alias("similarity")))


def related_courses(clicks: DataFrame, n: int = 5) -> DataFrame:
    """``course_id, rank, related_id, shared, similarity``: the ``n`` courses whose
    visitors overlap most with a course's own."""
    best = Window.partitionBy("course_id").orderBy(F.desc("similarity"), "related_id")
    return (course_similarity(course_sets(clicks)).where("course_id <> related_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("course_id", "rank", "related_id", "shared", "similarity"))


def recommended_courses(clicks: DataFrame, n: int = 5) -> DataFrame:
    """``ip, rank, course_id, score``: up to ``n`` courses that each visitor has not seen, by
    the sum of their similarities to the courses that it has. Scores that agree to nine
    decimals are ties and go to the lower ``course_id``.

    Visitors of the same courses get the same recommendations, which are computed once.
    """
    visitors = course_sets(clicks)
    keyed = visitors.withColumn("taste", F.sha2(F.array_join("courses", ","), 256))
    tastes = keyed.groupBy("taste").agg(F.any_value("courses").alias("courses"))
    # A course meets itself only where the visitor has seen it.
    scores = (tastes.select("taste", F.explode("courses").alias("course_id")).join(course_similarity(visitors), "course_id")
              .groupBy("taste", "related_id")
              .agg(F.sum("similarity").alias("score"), F.max(F.col("course_id") == F.col("related_id")).alias("seen")))
    best = Window.partitionBy("taste").orderBy(F.desc(F.round("score", 9)), "related_id")
    top = scores.where("NOT seen").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return keyed.select("ip", "taste").join(top, "taste").select("ip", "rank", F.col("related_id").alias("course_id"), "score")


def search_terms(clicks: DataFrame) -> DataFrame:
    """``term, course_id, clicks, share``: the courses that each search term in a
    referer leads to, and their shares of the term's clicks."""
    term = F.lower(F.regexp_extract("referer", SEARCH_TERM, 1))
    counts = (clicks.select(term.alias("term"), "course_id").where(F.col("term") != "")
              .groupBy("term", "course_id").agg(F.count("*").alias("clicks")))
    return counts.withColumn("share", F.col("clicks") / F.sum("clicks").over(Window.partitionBy("term")))
