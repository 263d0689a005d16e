"""Corpus jobs over a folder of ``NAME.parquet`` tables, each a function of
``(spark, tables_folder)`` that reads whole tables and returns one row per input row
(the mix: one per drawn document)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickweave.llm import (bpe, exact_dedup, kneser_ney, mixing, personal_data, pieces, repetition, simhash,
                            token_files, url_filter, warc)
from clickweave.llm.common import settled
from clickweave.sources import read_table

VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
# No source is repeated more than this often, and no document is left out.
MAX_PASSES = 2.0
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mixed_training_order(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents to train on in which order, sources mixed by temperature."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, max_passes=MAX_PASSES).select(
        "document.doc_id", "document.source", "source_weight", "copy", "block", "position")


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents as token files and lists what the files hold."""
    docs = read_table(spark, tables, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, vocabulary(), END_OF_DOCUMENT))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores every document with a model of the word triples in four fifths of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    training = kneser_ney.in_training(docs["doc_id"])
    model = kneser_ney.train_model(docs.where(training), order=3)
    return kneser_ney.score_texts(docs.withColumn("held_out", ~training), model, ["doc_id", "held_out"])


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where documents hold personal data."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return personal_data.summarise_spans(personal_data.find_personal_data(docs))


def archived_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages to web archives and describes the captures read from them."""
    archives = warc.write_archives(read_table(spark, tables, "pages"))
    records = settled(warc.read_records(archives), "archive-records")
    return warc.describe_captures(warc.assemble_captures(records))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages' URLs are allowed, by rule or by the model that learns from the rules."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def repetition_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass the length and repetition rules, and their measures."""
    return repetition.judge_repetition(read_table(spark, tables, "documents"), ["doc_id"])


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are copies of another, and which one of each group stays."""
    return exact_dedup.mark_copies(read_table(spark, tables, "documents"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return simhash.group_near_copies(read_table(spark, tables, "documents"), shingle_words=3, max_bits=2)


def byte_pair_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes every document and decodes it again."""
    return bpe.encode_and_decode(read_table(spark, tables, "documents"), vocabulary())


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes every document into sentence pieces and decodes it again."""
    return pieces.encode_and_decode(read_table(spark, tables, "documents"), vocabulary(name=PIECE_MODEL))
