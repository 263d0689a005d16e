"""Access-log jobs: format, clean, quarantine, locate and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import access as A
from clickweave.operators import behaviour as B
from clickweave.session import scratch_path
from clickweave.sinks.files import (delete_where_jdbc, replace_partition, write_jdbc, write_lines,
                                   write_partitioned)
from clickweave.sources.files import read_partitioned, read_table, spread, table_path

DEFAULT_REPORT_DAY = "20260315"
REPORT_SCHEMAS = {
    "views": "cms_id bigint, times bigint, day string",
    "traffic": "cms_id bigint, traffics bigint, day string",
    "city_top": "city string, cms_id bigint, times bigint, times_rank int, day string",
}


def read_log_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Log lines from text files or from a Parquet table of ``value`` lines."""
    if fmt == "text":
        return spark.read.text(path)
    return spark.read.parquet(path).select("value")


# ---------------------------------------------------------------- jobs

def format_job(spark: SparkSession, log_path: str, output: str, zone: str = "UTC",
               fmt: str = "parquet") -> DataFrame:
    """Write the tab-separated ``time, url, traffic, ip`` records of a raw
    log to ``output`` and return them."""
    records = A.format_access_log(spread(read_log_lines(spark, log_path, fmt)), zone)
    write_lines(records, output, sep="\t")
    return records


def clean_job(spark: SparkSession, log_path: str, ranges_path: str, output: str,
              quarantine: str | None = None, on_error: str = "drop", zone: str = "UTC",
              codec: str = "zstd", fmt: str = "parquet", rebalance: bool = False) -> None:
    """Clean a raw log into a compressed Parquet table partitioned by day,
    replacing any earlier table. Bad lines are dropped, written apart to
    ``quarantine`` with their reason, or make the job fail (``on_error``).

    A log arrives in roughly time order, so each input split holds a day or
    two and writes that many files; no shuffle is spent on the layout. For a
    log in no particular order, ``rebalance`` redistributes rows by day first
    (adaptive execution splits a hot day into several files); it is also
    applied when a narrow scan had to be spread, since that scatters days
    over every task."""
    lines = read_log_lines(spark, log_path, fmt)
    ranges = spark.read.parquet(ranges_path)
    policy = "fail" if on_error == "fail" else "drop"
    spread_lines = spread(lines)
    clean = A.clean_access_log(spread_lines, ranges, zone=zone, on_error=policy)
    write_partitioned(clean, output, ["day"], codec=codec,
                      rebalance=rebalance or spread_lines is not lines)
    if quarantine is not None or on_error == "keep":
        if quarantine is None:
            raise ValueError("on_error='keep' needs a quarantine location")
        A.bad_access_lines(spread(lines), zone).write.mode("overwrite").option(
            "compression", codec).parquet(quarantine)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean table with ``day`` kept as text, columns in table order."""
    return read_partitioned(spark, path, A.CLEAN_SCHEMA).select(*A.CLEAN_COLUMNS)


def day_aggregate(spark: SparkSession, clean_path: str, day: str,
                  content_type: str = "video") -> DataFrame:
    """Views and bytes per ``(city, cms_id)`` for one day, read from the
    day-partitioned clean table (the day test prunes partitions)."""
    day_rows = A.filter_content(read_clean(spark, clean_path), day, content_type)
    return day_rows.groupBy("city", "cms_id").agg(F.count("*").alias("times"),
                                                  F.sum("traffic").alias("traffics"))


def daily_report_frames(per_city: DataFrame, day: str, n: int = 3) -> dict[str, DataFrame]:
    """The day's three reports derived from its ``(city, cms_id)`` aggregate:
    views and traffic per item, and each city's top ``n``; each has ``day``."""
    stamp = F.lit(day).alias("day")
    return {
        "views": per_city.groupBy("cms_id").agg(F.sum("times").alias("times")).select(stamp, "*"),
        "traffic": per_city.groupBy("cms_id").agg(F.sum("traffics").alias("traffics")).select(stamp, "*"),
        "city_top": A.top_content_by_city(per_city.withColumn("day", F.lit(day)), n=n).select(
            "day", "city", "cms_id", "times", "times_rank"),
    }


def refresh_daily_reports(spark: SparkSession, clean_path: str, day: str, target: str,
                          n: int = 3, content_type: str = "video") -> None:
    """Recompute one day's three reports from the clean table and replace
    that day in ``target/views``, ``target/traffic`` and ``target/city_top``.

    One ``(city, cms_id)`` aggregate of the day is built and persisted; the
    per-item views and traffic and the per-city top ``n`` are derived from it.
    Each report's day partition is overwritten, so a rerun gives the same
    tables, an empty day empties that day, and other days are untouched.
    """
    per_city = day_aggregate(spark, clean_path, day, content_type).persist()
    try:
        for report, frame in daily_report_frames(per_city, day, n).items():
            replace_partition(frame, f"{target}/{report}", "day", day)
    finally:
        per_city.unpersist()


def refresh_daily_reports_jdbc(spark: SparkSession, clean_path: str, day: str, url: str,
                               tables: dict[str, str] | None = None,
                               properties: dict[str, str] | None = None, batch_size: int = 1000,
                               n: int = 3) -> None:
    """The relational form of ``refresh_daily_reports``: for each report,
    delete the day's rows in one statement, then append the recomputed rows
    in batches (one transaction per task). Errors raise. A crash between the
    two leaves the day empty until the rerun, which restores it."""
    tables = tables or {"views": "DAY_VIDEO_VIEWS", "traffic": "DAY_VIDEO_TRAFFIC",
                        "city_top": "DAY_CITY_TOP_VIDEOS"}
    per_city = day_aggregate(spark, clean_path, day).persist()
    try:
        for report, frame in daily_report_frames(per_city, day, n).items():
            delete_where_jdbc(spark, url, tables[report], "day", day, properties)
            write_jdbc(frame, url, tables[report], mode="append", batch_size=batch_size,
                       properties={**(properties or {}), "createTableColumnTypes": "day VARCHAR(8)"})
    finally:
        per_city.unpersist()


def read_reports(spark: SparkSession, target: str, day: str | None = None) -> DataFrame:
    """The three report tables as one ``report, day, city, cms_id, value,
    value_rank`` table, optionally for one day."""
    def load(name: str) -> DataFrame:
        df = read_partitioned(spark, f"{target}/{name}", REPORT_SCHEMAS[name])
        return df.where(F.col("day") == day) if day is not None else df

    null_city, null_rank = F.lit(None).cast("string"), F.lit(None).cast("int")
    views = load("views").select(F.lit("views").alias("report"), "day", null_city.alias("city"),
                                 "cms_id", F.col("times").alias("value"), null_rank.alias("value_rank"))
    traffic = load("traffic").select(F.lit("traffic").alias("report"), "day", null_city.alias("city"),
                                     "cms_id", F.col("traffics").alias("value"),
                                     null_rank.alias("value_rank"))
    top = load("city_top").select(F.lit("city_top").alias("report"), "day", "city", "cms_id",
                                  F.col("times").alias("value"), F.col("times_rank").alias("value_rank"))
    return views.unionByName(traffic).unionByName(top)


# ------------------------------------------------- queries over a table folder

def _lines(spark: SparkSession, tables: str) -> DataFrame:
    """The log lines, spread over all cores when the scan is narrow."""
    return spread(read_table(spark, tables, "access_log").select("value"))


def _ranges(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ip_ranges")


def _videos(spark: SparkSession, tables: str, with_city: bool = False) -> DataFrame:
    ranges = _ranges(spark, tables) if with_city else None
    return A.video_rows(A.clean_access_log(_lines(spark, tables), ranges))


def access_log_format(spark: SparkSession, tables: str) -> DataFrame:
    """Raw log → tab-separated time, url, traffic, ip text files."""
    return format_job(spark, table_path(tables, "access_log"), scratch_path(spark, "access_format"))


def access_log_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Raw log → clean day-partitioned table with cities, read back."""
    out = scratch_path(spark, "access_clean")
    clean_job(spark, table_path(tables, "access_log"), table_path(tables, "ip_ranges"), out)
    return read_clean(spark, out)


def access_bad_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines the cleaning job rejects, written apart with their reason."""
    root = scratch_path(spark, "access_quarantine")
    clean_job(spark, table_path(tables, "access_log"), table_path(tables, "ip_ranges"),
              f"{root}/clean", quarantine=f"{root}/bad", on_error="keep")
    return spark.read.schema("value string, error string").parquet(f"{root}/bad")


def locate_ips(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct client address with its city."""
    return A.locate_ips(_lines(spark, tables), _ranges(spark, tables))


def daily_video_views(spark: SparkSession, tables: str) -> DataFrame:
    """Views per video and day, most viewed first."""
    return A.content_views(_videos(spark, tables))


def daily_video_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes per video and day, largest first."""
    return A.content_traffic(_videos(spark, tables))


def daily_city_video_views(spark: SparkSession, tables: str) -> DataFrame:
    """Views per video, day and city."""
    return A.city_content_views(_videos(spark, tables, with_city=True)).select(
        "day", "city", "cms_id", "times")


def daily_city_top_videos(spark: SparkSession, tables: str) -> DataFrame:
    """The three most viewed videos of each day and city."""
    views = A.city_content_views(_videos(spark, tables, with_city=True))
    return A.top_content_by_city(views, n=3).select("day", "city", "cms_id", "times", "times_rank")


def daily_reports_refresh(spark: SparkSession, tables: str, day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Clean the log, refresh one day's reports and return that day's report
    rows (a rerun of the refresh leaves the tables as they are)."""
    root = scratch_path(spark, "daily_reports")
    clean_job(spark, table_path(tables, "access_log"), table_path(tables, "ip_ranges"),
              f"{root}/clean")
    refresh_daily_reports(spark, f"{root}/clean", day, f"{root}/reports")
    return read_reports(spark, f"{root}/reports", day)


def daily_video_distinct_ips_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct client addresses per video and day."""
    return A.distinct_ips_approx(_videos(spark, tables))


def daily_traffic_percentiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated median and 95th percentile of bytes per video request."""
    return A.traffic_percentiles_approx(_videos(spark, tables))


def daily_content_views_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Views, distinct items and bytes per day and content type."""
    return A.content_views_by_type(A.clean_access_log(_lines(spark, tables)))


def access_log_city_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes served per day, city and content type."""
    clean = A.clean_access_log(_lines(spark, tables), _ranges(spark, tables))
    return clean.groupBy("day", "city", "cms_type").agg(F.sum("traffic").alias("traffics"))


def client_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each client's visits to the site."""
    return B.client_sessions(A.clean_access_log(_lines(spark, tables)))


def content_influence(spark: SparkSession, tables: str) -> DataFrame:
    """The site's contents by how readers' moves lead to them."""
    return B.content_influence(A.clean_access_log(_lines(spark, tables)))
