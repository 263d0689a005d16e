"""Write, read back, compare: every reader and writer on small made-up tables."""

import json
import os

from pyspark.sql import functions as F

from clickweave import sinks, sources
from clickweave.streaming.runner import run_available
from tests.conftest import bag


def test_lines_keep_fields_in_place(spark, tmp_path):
    df = spark.createDataFrame([("a", None, "c"), ("d", "e", None)], "x string, y string, z string")
    sinks.write_lines(df, str(tmp_path / "t"), sep="\t")
    back = sorted(r["value"] for r in sources.read_lines(spark, str(tmp_path / "t")).collect())
    assert back == ["a\t\tc", "d\te\t"]


def test_csv_readers_bind_by_position(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text("transaction_id,customer_id,item_id,amount_paid\nT1,C1,I1,2.5\nT2,C2,I2,x\n")
    schema = "tid string, cid string, iid string, amount double"
    rows = sources.read_csv_header(spark, str(path), schema).collect()
    assert [tuple(r) for r in rows] == [("T1", "C1", "I1", 2.5), ("T2", "C2", "I2", None)]
    flowers = tmp_path / "flowers.csv"
    flowers.write_text("1.0,2.0,3.0,4.0,vel-alba\n")
    got = sources.read_csv_positional(spark, str(flowers), "c1 double, c2 double, c3 double, c4 double, s string")
    assert [tuple(r) for r in got.collect()] == [(1.0, 2.0, 3.0, 4.0, "vel-alba")]


def test_json_documents_multi_line(spark, tmp_path):
    doc = {"dc_id": "d1", "source": {"a": {"id": 1, "geo": {"lat": 1.0, "long": 2.0}}}}
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "one.json").write_text(json.dumps(doc, indent=2))
    schema = "dc_id string, source map<string, struct<id: long, geo: struct<lat: double, long: double>>>"
    rows = sources.read_json(spark, str(tmp_path / "docs"), schema, multi_line=True).collect()
    assert rows[0]["dc_id"] == "d1" and rows[0]["source"]["a"]["geo"]["long"] == 2.0


def test_partitioned_table_and_partition_replacement(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([("a", "20260301"), ("b", "20260302")], "v string, day string")
    sinks.write_partitioned(df, path, ["day"], codec="gzip")
    table = sources.read_partitioned(spark, path, "v string, day string")
    assert dict(table.dtypes)["day"] == "string"
    sinks.replace_partition(spark.createDataFrame([], "v string, day string"), path, "day", "20260301")
    sinks.replace_partition(spark.createDataFrame([("c", "x")], "v string, day string"), path, "day", "20260302")
    assert bag(sources.read_partitioned(spark, path, "v string, day string").collect()) == bag([("c", "20260302")])


def test_catalog_table_and_collections(spark, tmp_path):
    df = spark.createDataFrame([(1, "Ardent Blade"), (2, "Moss Oracle")], "id long, name string")
    sinks.save_table(df, "people_saved", path=str(tmp_path / "saved"))
    sinks.save_table(df.limit(1), "people_saved", path=str(tmp_path / "saved"))
    assert spark.table("people_saved").count() == 1
    collection = str(tmp_path / "people")
    sinks.write_documents(df, collection)
    sinks.write_documents(df, collection)
    found = sources.read_documents(spark, collection, F.col("name") == "Moss Oracle")
    assert found.count() == 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,Moss Oracle)]" in plan
    routed = spark.createDataFrame([("blades", "x"), ("wardens", "y")], "route string, value string")
    sinks.write_routed(routed, str(tmp_path / "routed"))
    assert {d for d in os.listdir(tmp_path / "routed") if d.startswith("route=")} == {
        "route=blades", "route=wardens"}


def test_messages_round_trip(spark, tmp_path):
    out = spark.createDataFrame([("k", '{"name":"A"}'), (None, "plain")], "key string, value string")
    sinks.write_messages(out, "people_docs", str(tmp_path / "log"))
    back = spark.read.parquet(str(tmp_path / "log"))
    assert bag(back.select("key", "value", "topic").collect()) == bag(
        [("k", '{"name":"A"}', "people_docs"), (None, "plain", "people_docs")])
    envelopes = spark.createDataFrame([(b"k", "vé".encode(), "t", 0, 5, None)], sources.MESSAGE_SCHEMA)
    assert [tuple(r) for r in sources.project_messages(envelopes).collect()] == [("k", "vé", "t", 0, 5)]


def test_file_streams(spark, tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    (folder / "a.json").write_text('{"name": "A", "age": 3}\n{"name": "B"}\n')
    (folder / "b.json").write_text('{"name": "A", "age": 4}\n')
    stream = sources.read_json_stream(spark, str(folder), "name string, age int", max_files_per_trigger=1)
    out = str(tmp_path / "out")
    run_available(stream.writeStream.format("parquet").option("path", out), str(tmp_path / "ckpt"))
    assert bag(spark.read.parquet(out).collect()) == bag([("A", 3), ("B", None), ("A", 4)])
    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "x.txt").write_text("one\ntwo\n")
    text = sources.read_line_stream(spark, str(lines))
    out2 = str(tmp_path / "out2")
    run_available(text.writeStream.format("parquet").option("path", out2), str(tmp_path / "ckpt2"))
    assert sorted(r["value"] for r in spark.read.parquet(out2).collect()) == ["one", "two"]
