"""Shared operator plumbing: bad-row policies and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ON_ERROR_CHOICES = ("drop", "keep", "fail")

# A dimension side is broadcast only when measuring it proves it holds at most
# this many rows and bytes; larger sides fall back to a shuffle join.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 << 20


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """``df.where(condition)``, with the columns the condition reads computed
    once per row, in the projection that defines them.

    Left alone, the optimizer pushes a filter below the projection that
    defines its columns, inlining each derived column into the condition;
    a parser's error column then recomputes the whole parse in the filter,
    and the filter can even slide below a preceding round-robin
    repartition into a single scan task. Tagging rows with their task number
    (a non-deterministic column the condition also reads) keeps the filter
    above the projection, where Spark evaluates common subexpressions once.
    """
    tagged = df.withColumn("_task", F.spark_partition_id())
    return tagged.where(condition & (F.col("_task") >= 0)).drop("_task")


def apply_on_error(parsed: DataFrame, error: str, good_columns: list[str | Column],
                   on_error: str = "drop", raw: str = "value", what: str = "row") -> DataFrame:
    """Apply a cleaning job's bad-row policy.

    ``drop`` keeps the good rows only; ``keep`` keeps every row with the raw
    text and an ``error`` column (null for good rows); ``fail`` raises on the
    first bad row, inside the tasks, with its reason.
    """
    if on_error not in ON_ERROR_CHOICES:
        raise ValueError(f"on_error must be one of {ON_ERROR_CHOICES}, not {on_error!r}")
    if on_error == "drop":
        return keep_where(parsed, F.col(error).isNull()).select(*good_columns)
    if on_error == "keep":
        return parsed.select(*good_columns, F.col(raw).alias("raw_" + raw),
                             F.col(error).alias("error"))
    failing = F.when(F.col(error).isNotNull(),
                     F.raise_error(F.concat(F.lit(f"bad {what} ("), F.col(error),
                                            F.lit("): "), F.col(raw).cast("string"))))
    return parsed.where(failing.isNull()).select(*good_columns)


def rejected(parsed: DataFrame, error: str, *keep: str | Column) -> DataFrame:
    """The rows a parser rejects, with their reason as ``error``."""
    return keep_where(parsed, F.col(error).isNotNull()).select(*keep, F.col(error).alias("error"))


def value_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` holds: texts by their length, nested
    values by that of their JSON text, and eight for any other value."""
    size = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType | T.BinaryType):
            size += F.coalesce(F.octet_length(column), F.lit(0))
        elif isinstance(field.dataType, T.StructType | T.ArrayType | T.MapType):
            size += F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0))
    return size


def broadcast_if_small(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``side`` for broadcast when it is proven to hold at most ``max_rows``
    rows and ``max_bytes`` bytes (one cheap aggregate of a dimension-sized input)."""
    rows, size = side.agg(F.count("*"), F.sum(value_bytes(side))).first()
    return F.broadcast(side) if rows <= max_rows and (size or 0) <= max_bytes else side


def first_error(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null when all pass, as one
    flat ``CASE WHEN``. A check that evaluates to null counts as failing."""
    expr = None
    for ok, reason in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def distinct_hashed(df: DataFrame, keys: list[str], col: str, out: str) -> DataFrame:
    """``keys`` plus ``out``: the number of distinct non-null ``col`` values
    per group, counted on 64-bit hashes of the values.

    Duplicates collapse within each task before the shuffle, and only eight
    bytes per value travel. A hash collision (probability about n^2 / 2^65 for
    n values) is the only error, so the count is within any relative bound
    for every group. Per-group HyperLogLog sketches are not used: on many
    small groups they err by whole units (9 read as 8) and each sketch is
    larger than the set it summarises.
    """
    hashed = df.where(F.col(col).isNotNull()).select(*keys, F.xxhash64(F.col(col)).alias("_h"))
    return (hashed.dropDuplicates([*keys, "_h"]).groupBy(*keys)
            .agg(F.count("*").cast("double").alias(out)))
