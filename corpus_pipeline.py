"""The corpus pipeline: from raw documents to token counts in training order.

Each stage takes all rows that the one before it kept and is written before the
next begins, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.llm import bpe, exact_dedup, jobs, mixing, repetition, simhash
from clickweave.llm.common import settled
from clickweave.sources import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that are too short or repeat themselves."""
    return repetition.drop_repetitive(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group with equal texts."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group with nearly equal texts."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=2)


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeats small sources and lays the documents out in blocks for training."""
    return mixing.lay_out(docs, max_passes=jobs.MAX_PASSES)


def byte_pairs(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encodes and decodes every document."""
    return bpe.encode_and_decode(docs, jobs.vocabulary())


STAGES = [("quality rules", quality_rules), ("exact copies", exact_copies), ("near copies", near_copies),
          ("source mix", source_mix), ("byte pairs", byte_pairs)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
