"""Exact deduplication with heavy hitters taken out before the shuffle.

Texts are equal when they are identical after lower-casing A-Z. Frequent
digests are found with a Misra-Gries summary (Spark's ``freqItems``), their
groups are counted exactly, and the few winners are broadcast so that copies
of very common texts are settled where they are read. Only the remaining
digests, none of which is frequent, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.common import columns_but, lower_ascii, named, settled

# A digest that more than this share of the rows carries is always found; the
# summary, the candidates and the broadcast hold at most 1 / SUPPORT digests.
SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, A-Z lower-cased, as lower-case hex; null counts as empty."""
    return F.sha2(F.encode(lower_ascii(F.coalesce(text, F.lit(""))), "UTF-8"), 256)


def frequent_groups(keyed: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``digest``, ``keep_id`` (largest id) and ``group_size`` of every digest
    held by more than ``support`` of the rows of ``keyed`` (``id``, ``digest``).

    The summary may propose rare digests too; the exact count that follows
    makes their rows just as right. At most ``1 / support`` rows.
    """
    candidates = (keyed.stat.freqItems(["digest"], support)
                  .select(F.explode("digest_freqItems").alias("digest")))
    groups = (keyed.join(F.broadcast(candidates), "digest", "left_semi").groupBy("digest")
              .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    return settled(groups, "frequent-digests")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                support: float = SUPPORT) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Of equal texts the row with the largest id stays. Null texts equal empty
    ones. A null id loses to any other; where ids repeat within a group, each
    row with the winning id is marked as kept (``drop_copies`` leaves one).
    An empty table gives an empty result. Other columns are ignored.
    """
    keyed = settled(docs.select(named(id_col).alias("id"), text_digest(named(text_col)).alias("digest")),
                    "text-digests")
    heavy = F.broadcast(frequent_groups(keyed, support))
    common = keyed.join(heavy, "digest")
    group = Window.partitionBy("digest")
    rest = (keyed.join(heavy, "digest", "left_anti")
            .select("digest", "id", F.max("id").over(group).alias("keep_id"),
                    F.count("*").over(group).alias("group_size")))
    return common.unionByName(rest).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                support: float = SUPPORT) -> DataFrame:
    """``docs`` with exactly one row per distinct text, all columns kept.

    The row with the largest id stays (a null id loses to any other); of rows
    that also repeat the id, any one. Copies of frequent texts are removed
    before the shuffle, which then carries no large group.
    """
    keyed = docs.select(F.struct(*map(named, columns_but(docs))).alias("row"), named(id_col).alias("id"),
                        text_digest(named(text_col)).alias("digest"))
    heavy = frequent_groups(keyed.select("id", "digest"), support).drop("group_size")
    left = (keyed.join(F.broadcast(heavy.withColumn("heavy", F.lit(True))), "digest", "left")
            .where(F.col("heavy").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))))
    best = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    return left.withColumn("place", F.row_number().over(best)).where("place = 1").select("row.*")
