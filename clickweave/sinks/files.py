"""Writers. Each takes its destination as an argument and raises on error."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, sep: str = "\t", null_text: str = "") -> None:
    """Delimited text, one line per row. Nulls become ``null_text`` so that
    later fields never shift."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode("overwrite").text(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], codec: str = "zstd",
                      rebalance: bool = False) -> None:
    """Overwrite a compressed Parquet table partitioned by ``by``.

    With ``rebalance`` the rows are redistributed by the partition columns
    first; adaptive execution splits an oversized partition (a hot day) into
    several files instead of one long task, and small days are not spread
    over every task.
    """
    if rebalance:
        df = df.hint("rebalance", *by)
    (df.write.mode("overwrite").option("compression", codec)
     .partitionBy(*by).parquet(path))


def replace_partition(df: DataFrame, table: str, column: str, value: str,
                      codec: str = "zstd") -> None:
    """Replace one partition of a partitioned Parquet table with ``df``.

    The rows are written straight into ``column=value``, so the old rows of
    that partition are replaced even when ``df`` is empty, and every other
    partition is untouched. Rerunning with the same input gives the same table.
    """
    (df.drop(column).write.mode("overwrite").option("compression", codec)
     .parquet(f"{table.rstrip('/')}/{column}={value}"))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               batch_size: int = 1000, max_connections: int = 8,
               properties: dict[str, str] | None = None) -> None:
    """Batched inserts, one transaction per task, with at most
    ``max_connections`` tasks writing at once."""
    (df.write.format("jdbc").mode(mode)
     .option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).option("numPartitions", max_connections)
     .options(**(properties or {})).save())


def save_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Overwrite a catalog table, optionally stored at an explicit location."""
    writer = df.write.mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def write_documents(df: DataFrame, collection: str, fmt: str = "parquet",
                    mode: str = "append", options: dict[str, str] | None = None) -> None:
    """Append records to a document collection, creating it if needed."""
    df.write.format(fmt).mode(mode).options(**(options or {})).save(collection)


def write_routed(df: DataFrame, target: str, route: str = "route",
                 fmt: str = "parquet", mode: str = "append") -> None:
    """Send each row to the collection named by its ``route`` column, in one
    pass over the data (one sub-collection per route value)."""
    df.write.format(fmt).mode(mode).partitionBy(route).save(target)


def write_messages(df: DataFrame, topic: str, target: str | None = None, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> None:
    """Publish ``key``/``value`` text rows to a topic. For a broker pass
    ``fmt="kafka"`` and its options; otherwise the messages are appended to
    the topic's folder under ``target``."""
    out = df.select(F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value"),
                    F.lit(topic).alias("topic"))
    if fmt == "kafka":
        out.write.format("kafka").options(**(options or {})).save()
    else:
        out.write.format(fmt).mode("append").options(**(options or {})).save(
            f"{target.rstrip('/')}/topic={topic}")


def overwrite_batch(df: DataFrame, table: str, batch_id: int, codec: str = "zstd") -> None:
    """Idempotent per-batch output for ``foreachBatch``: the batch's rows
    replace the ``batch_id`` partition, so a replayed batch rewrites its own
    rows instead of adding to them."""
    replace_partition(df.withColumn("batch_id", F.lit(batch_id)), table, "batch_id",
                      str(batch_id), codec=codec)


def replace_touched(df: DataFrame, table: str, by: list[str], codec: str = "zstd") -> None:
    """Replace those partitions of ``table`` that ``df`` has rows of; the others stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", codec)
     .partitionBy(*by).parquet(table))


def batches_in(table: str) -> Callable[[DataFrame, int], None]:
    """A stream's store that keeps each batch in its own partition of ``table``."""
    return lambda rows, batch_id: overwrite_batch(rows, table, batch_id)


def latest_in(table: str) -> Callable[[DataFrame, int], None]:
    """A stream's store that keeps the latest result only, for queries that give their complete result each time."""
    return lambda rows, batch_id: rows.write.mode("overwrite").parquet(table)


def delete_where_jdbc(spark, url: str, table: str, column: str, value: str,
                      properties: dict[str, str] | None = None, quote: str = '"') -> int:
    """Delete the rows of a relational table whose ``column`` equals
    ``value``, in one statement on the driver, and return how many went.
    A missing table deletes nothing; any other error raises."""
    props = dict(properties or {})
    jvm = spark.sparkContext._jvm
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    java_props = jvm.java.util.Properties()
    for key, val in props.items():
        java_props.setProperty(key, val)
    conn = jvm.java.sql.DriverManager.getConnection(url, java_props)
    try:
        meta = conn.getMetaData()
        if not any(meta.getTables(None, None, name, None).next() for name in {table, table.upper()}):
            return 0
        statement = conn.prepareStatement(f"DELETE FROM {table} WHERE {quote}{column}{quote} = ?")
        statement.setString(1, value)
        return int(statement.executeUpdate())
    finally:
        conn.close()
