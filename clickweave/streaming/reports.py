"""Finished daily video reports kept current from arriving web-server log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.operators import access as A
from clickweave.sinks.files import batches_in, replace_touched
from clickweave.sources.files import path_exists, read_partitioned, stream_files
from clickweave.streaming.runner import Store, for_each_batch, run_until_read

REPORT_ROWS = "report string, city string, cms_id bigint, value bigint, value_rank int, day string"


def daily_reports(clean: DataFrame, n: int = 3, content_type: str = "video") -> DataFrame:
    """``report, day, city, cms_id, value, value_rank`` of every day in ``clean``: views and
    traffic of each item, and the ``n`` most viewed items of each city."""
    per_city = (A.video_rows(clean, content_type).groupBy("day", "city", "cms_id")
                .agg(F.count("*").alias("views"), F.sum("traffic").alias("traffic")))
    nowhere, unranked = F.lit(None).cast("string").alias("city"), F.lit(None).cast("int").alias("value_rank")
    totals = (per_city.groupBy("day", "cms_id").agg(F.sum("views").alias("views"), F.sum("traffic").alias("traffic"))
              .unpivot(["day", "cms_id"], ["views", "traffic"], "report", "value")
              .select("report", "day", nowhere, "cms_id", "value", unranked))
    top = A.top_content_by_city(per_city, n, "views", "value_rank")
    return totals.unionByName(top.select(F.lit("city_top").alias("report"), "day", "city", "cms_id",
                                         F.col("views").alias("value"), "value_rank"))


def log_to_reports(spark: SparkSession, log_folder: str, ranges_path: str, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, zone: str = "UTC", n: int = 3,
                   interval: str | None = None, store: Store | None = None) -> StreamingQuery:
    """Turn log files into daily reports as they arrive in ``log_folder``.

    Good lines go to the day-partitioned table ``target/clean``, rejected ones with their
    reason to ``target/rejected``. Then the reports of the days that got lines, late ones
    included, are computed anew from all lines of these days; other days stay as they are.
    ``store`` takes these rows and the batch's id and must replace all it holds of their
    days; by default they go to ``target/reports``. Every write replaces that of an earlier
    attempt at the batch. Without an ``interval`` the query ends when all is read.
    """
    lines = stream_files(spark, log_folder, "value string", max_files_per_trigger=max_files_per_trigger)
    ranges = spark.read.parquet(ranges_path)
    keep = store or (lambda reports, batch_id: replace_touched(reports, f"{target}/reports", ["day"]))
    set_aside = batches_in(f"{target}/rejected")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Lines are parsed once for each table: kept in memory, they take many times the room of their files.
        set_aside(A.bad_access_lines(batch, zone), batch_id)
        good = A.clean_access_log(batch, ranges, zone=zone).withColumn("batch_id", F.lit(batch_id))
        replace_touched(good, f"{target}/clean", ["day", "batch_id"])
        clean = read_partitioned(batch.sparkSession, f"{target}/clean", f"{A.CLEAN_SCHEMA}, batch_id bigint")
        days = [row.day for row in clean.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        if days:
            keep(daily_reports(clean.where(F.col("day").isin(days)), n), batch_id)

    return run_until_read(for_each_batch(lines, handle), checkpoint, interval)


def read_log_reports(spark: SparkSession, target: str) -> DataFrame:
    """The current reports of all days; no rows before the first."""
    columns = ["report", "day", "city", "cms_id", "value", "value_rank"]
    if not path_exists(spark, f"{target}/reports"):
        return spark.createDataFrame([], REPORT_ROWS).select(*columns)
    return read_partitioned(spark, f"{target}/reports", REPORT_ROWS).select(*columns)
