"""Spelling variants of a corpus's words, found through permuterm rotations.

A word with an end mark is turned so that each of its characters comes last once.
Words that differ in one replaced character then share all of a rotation but its
last character, and a word that lacks one character of another is that shared part.
Rotations are brought together by this part, so each group is one range of the
sorted rotations, and neighbours are read off the groups without comparing pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import lower_ascii, named, settled

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Stands for the end of a word in its rotations.
END = "$"
# Longer rotations are told apart by a digest, so that one long run of letters does not fill memory with its rotations.
LONGEST_ROTATION = 64


def text_words(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """One row per run of Latin letters in the texts: the ``keep`` columns and ``word``,
    with A-Z lower-cased. Null and empty texts have none; a kept column named ``word`` is replaced."""
    keep = [c for c in keep if c.lower() != "word"]
    runs = F.regexp_extract_all(lower_ascii(named(text_col)), F.lit(LETTERS), F.lit(0))
    return docs.select(*map(named, keep), F.explode(runs).alias("word"))


def word_ranks(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """Distinct words with their count ``n`` and a ``rank`` that rises from the most frequent one; ties by spelling."""
    counts = (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
              .where(F.col("n") >= min_count))
    # The row numbers of a sorted table rise through all its partitions.
    return settled(settled(counts, "word-counts").orderBy(F.desc("n"), "word").withColumn("rank", F.monotonically_increasing_id()),
                   "word-ranks")


def _rotations(words: DataFrame) -> DataFrame:
    """Per word and place: the rotation that starts there (``whole``), and the one that ends with the
    character before it, without that character (``first``: it differs from the one before)."""
    word, at = F.col("word"), F.col("at")

    def part(rotation: Column) -> Column:
        return F.when(F.length(rotation) > LONGEST_ROTATION, F.sha2(rotation, 256)).otherwise(rotation)

    turned = F.concat(F.substr(word, at + 1), F.lit(END), F.left(word, at))
    skipped = F.concat(F.substr(word, at + 1), F.lit(END), F.left(word, at - 1))
    first = (at == 1) | (F.substr(word, at, F.lit(1)) != F.substr(word, at - 1, F.lit(1)))
    kinds = F.array(F.struct(part(turned).alias("part"), F.lit(True).alias("whole"), F.lit(False).alias("first")),
                    F.struct(part(skipped).alias("part"), F.lit(False).alias("whole"), first.alias("first")))
    return (words.select("rank", "word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
            .select("rank", "at", F.explode(kinds).alias("turn")).where("turn.whole OR at > 0")
            .select("rank", "turn.*"))


def near_words(words: DataFrame) -> DataFrame:
    """Per word (by ``rank``) with near words: ``n_near``, how many, and ``best``, the smallest rank among them.

    Words are near if one inserted, deleted or replaced character makes one the other.
    A group holds at most one word per character of the alphabet and one shorter word.
    """
    groups = (_rotations(words).groupBy("part")
              .agg(F.sort_array(F.collect_list(F.when(~F.col("whole"), F.struct("rank", "first")))).alias("longer"),
                   F.min(F.when(F.col("whole"), F.col("rank"))).alias("shorter"))
              .where(F.size("longer") + F.col("shorter").isNotNull().cast("int") > 1))
    # A character that repeats its neighbour can be left out at either place; only the first counts.
    with_insert = F.filter("longer", lambda w: w["first"])

    def from_longer(w: Column) -> Column:
        other = F.when(F.col("longer")[0]["rank"] == w["rank"], F.get("longer", F.lit(1))["rank"]).otherwise(F.col("longer")[0]["rank"])
        shorter = F.when(w["first"], F.col("shorter"))
        return F.struct(w["rank"].alias("rank"), (F.size("longer") - 1 + shorter.isNotNull().cast("int")).alias("n_near"),
                        F.least(other, shorter).alias("best"))

    from_shorter = F.struct(F.col("shorter").alias("rank"), F.size(with_insert).alias("n_near"),
                            F.get(with_insert, F.lit(0))["rank"].alias("best"))
    found = groups.select(F.explode(F.concat(F.transform("longer", from_longer), F.array(from_shorter))).alias("found"))
    return (found.select("found.*").where("rank IS NOT NULL AND n_near > 0")
            .groupBy("rank").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def group_spellings(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Which words are variants of which: per distinct ``word``, its count ``n``, the number
    ``n_near`` of words one edit away, its ``form`` and ``root``.

    ``words`` has a row per occurrence in the column ``word``; nulls and other columns are
    ignored. Words of fewer than ``min_length`` characters or ``min_count`` occurrences take no
    part. The form is the most frequent near word (ties: the first by code points), if it occurs
    at least ``ratio`` times as often; ``form_n`` is its count. The root is where following the
    forms ends. An empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError(f"ratio must be at least 2, not {ratio}")
    ranked = word_ranks(words.select("word"), min_length, min_count)
    others = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = settled(near_words(ranked), "near-words")
    known = settled(
        ranked.join(near, "rank", "left").join(others, "best", "left")
        .withColumn("fits", F.coalesce(F.col("form_n") >= F.col("n") * ratio, F.lit(False)))
        .select("rank", "word", F.when(F.col("fits"), F.col("form")).alias("form"), "n",
                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                F.when(F.col("fits"), F.col("form_n")).alias("form_n"), F.when(F.col("fits"), F.col("best")).alias("next")),
        "word-forms")
    # Counts grow by the ratio with each step, which bounds a chain; every join doubles the steps taken.
    steps = known.where("next IS NOT NULL").select("rank", "next")
    for _ in range(math.ceil(math.log2(63 / math.log2(ratio)))):
        further = steps.select(F.col("rank").alias("next"), F.col("next").alias("beyond"))
        steps = settled(steps.join(further, "next", "left").select("rank", F.coalesce("beyond", "next").alias("next")), "word-roots")
    roots = steps.join(ranked.select(F.col("rank").alias("next"), F.col("word").alias("root")), "next").select("rank", "root")
    return (known.join(roots, "rank", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
