"""Word and number streams: counts, frequencies, windows and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from clickweave.functions.text import INTEGER_TEXT, split_tokens
from clickweave.operators.common import broadcast_if_small

WORD_SEPARATORS = " ,"


def tokens(lines: DataFrame, sep: str = WORD_SEPARATORS, value: str = "value",
           keep: tuple[str, ...] = (), position: str | None = None) -> DataFrame:
    """One ``word`` row per non-empty piece between separator characters;
    with ``position`` the pieces are numbered from 1 in line order."""
    pieces = split_tokens(F.col(value), sep)
    if position:
        return lines.select(*keep, F.posexplode(pieces).alias("_pos", "word")).select(
            *keep, (F.col("_pos") + 1).alias(position), "word")
    return lines.select(*keep, F.explode(pieces).alias("word"))


def word_count(lines: DataFrame, sep: str = WORD_SEPARATORS, value: str = "value") -> DataFrame:
    """``word, count`` over all lines; empty pieces are dropped. Counting is
    partial per task first, so hot words cost one row per task."""
    return tokens(lines, sep, value).groupBy("word").agg(F.count("*").alias("count"))


def words_by_frequency(lines: DataFrame, sep: str = WORD_SEPARATORS, value: str = "value") -> DataFrame:
    """Word counts in ascending order of count, then word by code point."""
    return word_count(lines, sep, value).orderBy(F.asc("count"), F.asc("word"))


def flag_side_terms(counts: DataFrame, terms: DataFrame, term: str = "term",
                    word: str = "word", flag: str = "watched") -> DataFrame:
    """Adds ``flag``: whether each word equals a term of a small side list
    (exact text). The deduplicated list is broadcast to every task when its
    size is proven small."""
    side = terms.select(F.col(term).alias("_term")).distinct()
    side = broadcast_if_small(side)
    return (counts.join(side, counts[word] == side["_term"], "left")
            .withColumn(flag, F.col("_term").isNotNull()).drop("_term"))


def observe_count(df: DataFrame, name: str = "lines",
                  observation: Observation | None = None) -> tuple[DataFrame, Observation]:
    """Pass rows through unchanged while counting them across all tasks; the
    count is available from the returned observation after an action."""
    observation = observation or Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias(name)), observation


def windowed_counts(words: DataFrame, time: str = "timestamp", size: str = "5 seconds",
                    word: str = "word") -> DataFrame:
    """``window_start, window_end, word, count`` in epoch-aligned tumbling
    windows; late rows still count in their own window."""
    return (words.groupBy(F.window(time, size).alias("w"), word).agg(F.count("*").alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    word, "count"))


def integers(lines: DataFrame, sep: str = ",", value: str = "value",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``n`` per integer piece of each line; pieces are trimmed of spaces
    and empty or non-integer pieces are ignored."""
    pieces = F.transform(F.split(F.col(value), sep, -1), lambda p: F.trim(p))
    return (lines.select(*keep, F.explode(pieces).alias("_p"))
            .where(F.col("_p").rlike(INTEGER_TEXT))
            .select(*keep, F.col("_p").try_cast("bigint").alias("n"))
            .where(F.col("n").isNotNull()))


def windowed_sums(numbers: DataFrame, time: str = "timestamp", size: str = "5 seconds",
                  n: str = "n") -> DataFrame:
    """``window_start, window_end, total`` in epoch-aligned tumbling windows."""
    return (numbers.groupBy(F.window(time, size).alias("w")).agg(F.sum(n).alias("total"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total"))


def rolling_totals(occurrences: DataFrame, key: str, order: list[str],
                   chunk_seconds: int = 60, time: str = "timestamp",
                   total: str = "total") -> DataFrame:
    """Adds ``total``: the number of rows of the same ``key`` up to and
    including this one, under ``order`` (whose first column is ``time``).

    A key's rows are cut into time chunks. Rows are numbered within each
    (key, chunk), and each chunk adds the counts of the key's earlier
    chunks, taken from a small per-chunk count table. A hot key is thus
    spread over many tasks instead of being sorted whole in one.
    """
    chunk = F.floor(F.unix_micros(F.col(time)) / (chunk_seconds * 1_000_000))
    rows = occurrences.withColumn("_chunk", chunk)
    per_chunk = rows.groupBy(key, "_chunk").agg(F.count("*").alias("_n"))
    before = (per_chunk.withColumn("_before", F.coalesce(F.sum("_n").over(
                Window.partitionBy(key).orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_n"))
    within = F.row_number().over(Window.partitionBy(key, "_chunk").orderBy(*order))
    return (rows.withColumn("_within", within)
            .join(before, [key, "_chunk"])
            .withColumn(total, (F.col("_before") + F.col("_within")).cast("bigint"))
            .drop("_chunk", "_within", "_before"))
