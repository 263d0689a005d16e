import json

from clickweave.operators import records as R
from tests.conftest import bag


def devices(spark, rows):
    return spark.createDataFrame(rows, "id long, device string")


def reading(**kw):
    base = {"device_id": 1, "device_type": "pad", "ip": "10.0.0.1", "cca3": "AAA", "cn": "A",
            "temp": 20, "signal": 20, "battery_level": 1, "c02_level": 810, "timestamp": 1772411535}
    base.update(kw)
    return json.dumps(base)


def test_device_parse_filter_and_ratio(spark):
    # Made-up device readings; the last two are deliberately broken.
    df = devices(spark, [(1, reading()), (2, reading(temp=10)), (3, reading(signal=15)),
                         (4, reading(temp="30")), (5, reading(c02_level=None, temp=40)),
                         (6, reading(temp=20, c02_level=810, loc={"x": 1})),
                         (7, '{"device_id": 1, "temp": 5'), (8, "temp=5 signal=3"), (9, None)])
    parsed = R.device_readings(df)
    assert sorted(r["id"] for r in parsed.collect()) == [1, 2, 3, 4, 5, 6]
    assert [r["temp"] for r in parsed.where("id = 4").collect()] == [None]
    alerts = R.filter_readings(parsed)
    assert sorted(r["id"] for r in alerts.collect()) == [1, 5, 6]
    ranked = R.rank_by_ratio(alerts).collect()
    assert [(r["c02_level"], r["ratio_c02_temperature"]) for r in ranked] == [
        (810, 41.0), (810, 41.0), (None, None)]   # 810 / 20 = 40.5 rounds away from zero
    paths = bag(R.json_paths(df, "device", {"device_type": "$.device_type"}, ["id"]).collect())
    assert paths[(7, None)] == 1 and paths[(1, "pad")] == 1
    js = [json.loads(r["json"]) for r in R.rows_to_json(df).collect()]
    assert js[-1] == {"id": 9} and js[0] == {"id": 1, "device": reading()}


def test_sensor_flatten(spark):
    # Made-up data-centre snapshots; one is pretty-printed over several lines.
    docs = ['{"dc_id": "d1", "source": {"a": {"ip": "1", "id": 1, "temp": 2, "c02_level": 3, '
            '"geo": {"lat": 1.5, "long": -2.5}}, "b": {"id": 2}}}',
            '{\n  "dc_id": "d2",\n  "source": {"c": {"id": 3, "temp": 4}}\n}',
            '{"dc_id": "d3", "source": {}}', '{"dc_id": "d4", "source": null}', '{"dc_id": "d5"}',
            '{"dc_id": "d6", "source": {"x": {"id": 9}}']
    got = bag(R.flatten_sensor_docs(spark.createDataFrame([(d,) for d in docs], "doc string")).collect())
    assert got == bag([("d1", "a", "1", 1, 3, 2, 1.5, -2.5), ("d1", "b", None, 2, None, None, None, None),
                       ("d2", "c", None, 3, None, 4, None, None)])


def test_embedded_json_and_delimited(spark):
    lines = spark.createDataFrame([("t INFO gw reading {\"a\": {\"b\": 1}, \"c\": 2} ack=1",),
                                   ("no json here",), ("open { only",)], "value string")
    assert [r["json"] for r in R.extract_embedded_json(lines).collect()] == ['{"a": {"b": 1}']
    assert [r["json"] for r in R.extract_embedded_json(lines, nested=True).collect()] == [
        '{"a": {"b": 1}, "c": 2}']
    metrics = spark.createDataFrame([("Brellow,1,2,3,1.5,2",), ("x,1,2,3,1.5",), ("y,1,b,3,1.5,2",),
                                     ("z ,1,2,3,1.5,2,9",)], "value string")
    assert bag(R.city_metrics(metrics).collect()) == bag([("Brellow", 1, 2, 3, 1.5, 2.0),
                                                          ("z ", 1, 2, 3, 1.5, 2.0)])
    events = spark.createDataFrame([('{"a": "x", "b": 7, "d": 1}',), ("oops",)], "value string")
    assert bag(R.parse_json_events(events).collect()) == bag([("x", "7", None), (None, None, None)])


def test_cast_columns_and_explode_map(spark):
    df = spark.createDataFrame([("1", "x", {"a": 1}), ("2.5", "7", {})], "a string, b string, m map<string,int>")
    typed = R.cast_columns(df, {"a": "int", "b": "bigint"}).select("a", "b").collect()
    assert [tuple(r) for r in typed] == [(1, None), (None, 7)]
    assert [tuple(r) for r in R.explode_map(df, "m", ["b"]).collect()] == [("x", "a", 1)]
