"""Inputs that look right but aren't, and settings that must not change results."""

import pytest
from pyspark.sql import functions as F

from clickweave.functions import double_or_null, int_or_null, ipv4_number, is_json_object, json_text, parse_utc, wall_clock
from clickweave.operators import clicks as K
from clickweave.operators import models as M
from clickweave.plans import messages
from clickweave.sources.messages import read_message_stream
from clickweave.streaming import jobs
from tests.conftest import bag, lines_df


def results(spark, values, expression):
    rows = lines_df(spark, values).select("value", expression.alias("out")).collect()
    return {r.value: r.out for r in rows}


def test_only_one_complete_json_object_passes(spark):
    good = ['{"id":1}', '{"a":"it\'s {\\"x\\"}"}', ' {"a":{"b":[1,2]}} ', "{}"]
    bad = ['{"id":1} junk', '{"id":3}{"id":4}', '{"id":3},{"id":4}', "{'id':1}", '{"id":1}] junk', '{"id":1}],[2', '{"id":1}} x', '{"id":1},', '{"id":', "[1]", "", None]
    assert results(spark, good + bad, is_json_object(F.col("value"))) == dict.fromkeys(good, True) | dict.fromkeys(bad, False)


def test_json_numbers_keep_their_digits(spark):
    long = r"1.50, \" and 'x' " * 5000
    texts = {'{"a":1.50}': "1.50", '{"b":"7","a": -1e3 }': "-1e3", '{"a":"1.50"}': "1.50", '{"1":2,"a":12345678901234567890.10}': "12345678901234567890.10",
             '{"a":{"x":1}}': '{"x":1}', '{"a":[1,"2"]}': '[1,"2"]', '{"a":"[1"}': "[1", '{"a":true}': "true", '{"a":null}': None, '{"b":1}': None,
             '{"a":1} 2': None, f'{{"b":"{long}","a":2.0}}': "2.0", "7": None, None: None}
    assert results(spark, list(texts), json_text(F.col("value"), "a")) == texts


def test_numbers_are_whole_plain_texts(spark):
    assert results(spark, ["30", "30\r", "30\n", "-7", "3.0"], int_or_null("value")) == {"30": 30, "30\r": None, "30\n": None, "-7": -7, "3.0": None}
    numbers = {"1.5": 1.5, "-2e3": -2000.0, ".5": 0.5, "NaN": None, "inf": None, "12.5d": None, "0x1p3": None, "1e999": None, "": None, "1\n": None}
    assert results(spark, list(numbers), double_or_null("value")) == numbers
    addresses = {"1.2.3.4": 16909060, "1.2.3.4\n": None, "1.2.3.256": None, "::1": None, "1.2.3": None, "x": None}
    assert results(spark, list(addresses), ipv4_number(F.col("value"))) == addresses


@pytest.mark.parametrize("zone", ["America/New_York", "UTC"])
def test_times_ignore_daylight_saving_of_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = ["2026-03-08 02:30:00", "2026-11-01 06:30:00", "2026-11-01 05:30:00"]
        stamp = parse_utc(F.col("value"), "yyyy-MM-dd HH:mm:ss")
        assert results(spark, times, wall_clock(stamp)) == {t: t for t in times}
        assert results(spark, times[:1], wall_clock(stamp, "Asia/Shanghai")) == {times[0]: "2026-03-08 10:30:00"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_sample_lines_are_read_to_their_end(spark):
    row = M.libsvm_rows(lines_df(spark, ["1 a b c 2:3", "0"]), 2).collect()
    assert bag(row) == bag([(1.0, 0.0, 3.0), (0.0, 0.0, 0.0)])


def test_splits_do_not_depend_on_how_rows_are_packed(spark):
    lines = lines_df(spark, [f"{i % 70}" for i in range(400)])
    one, many = (bag(M.split_train_test(lines.repartition(n)).select("value", "split").collect()) for n in (1, 7))
    assert one == many
    first, second = ([r.value for r in M.shuffle_rows(lines.repartition(n)).collect()] for n in (1, 7))
    assert first == second


def test_compaction_ignores_batches_that_commit_meanwhile(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "counters")

    def commit(batch_id, n):
        row = spark.createDataFrame([("20260302_1", n)], "day_course string, click_count bigint")
        row.write.mode("overwrite").parquet(f"{target}/deltas/batch_id={batch_id}")

    commit(0, 10)
    read = jobs.read_course_click_counters

    def late(*args):
        commit(1, 1)
        return read(*args)

    monkeypatch.setattr(jobs, "read_course_click_counters", late)
    jobs.compact_course_click_counters(spark, target)
    assert read(spark, target).first().click_count == 11


def test_every_day_meets_every_course(spark):
    clicks = spark.createDataFrame([("20260302000000", 1), ("20260302000001", 1), ("20260303000000", 2)], "time string, course_id int")
    assert bag(K.course_click_lookup(clicks).collect()) == bag([("20260302", 1, 2), ("20260302", 2, 0), ("20260303", 1, 0), ("20260303", 2, 1)])
    assert K.course_click_lookup(clicks.limit(0)).count() == 0


def test_stored_people_are_merged_and_tables_overwritten(spark, tables):
    from pyspark.sql import Observation

    stored = messages._latest_collection(spark, tables)
    assert bag(messages.people_latest_versions(spark, tables, stored).collect()) == bag(spark.read.parquet(stored).drop("timestamp", "offset").select("id", "name", "age", "country", "version").collect())
    first = messages.device_log_extract_json(spark, tables, table="cut_json").count()
    assert messages.device_log_extract_json(spark, tables, table="cut_json").count() == first
    seen = Observation("lines")
    assert messages.observe_word_lines(spark, tables, seen).count() == seen.get["lines"]


def test_files_have_no_start_position(spark, tmp_path):
    with pytest.raises(ValueError):
        read_message_stream(spark, str(tmp_path), starting="latest")
