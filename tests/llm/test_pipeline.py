"""The corpus pipeline on the smallest sample and on odd rows."""

import corpus_pipeline
from clickweave.llm.common import settled


def test_stages_keep_the_columns_and_drop_only_what_they_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = settled(stage(spark, docs, tables), "stage")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns or name == "byte pairs"
    assert left["quality rules"] >= left["exact copies"] >= left["near copies"] == left["source mix"] == left["byte pairs"]


def test_stages_accept_odd_and_empty_tables(spark, odd_docs, tables):
    for docs in (odd_docs, odd_docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, tables).collect()
