import json

from pyspark.sql import functions as F

from clickweave.operators import people as P
from tests.conftest import bag, lines_df


def test_people_lines(spark):
    # Made-up person lines.
    lines = ["Ada:Nethra:36", "Bo:Nethra: 41 ", "Cy:Ilvara:old", "Di:Ilvara:30:extra", "Ed:Nethra", "", ":::"]
    got = bag(P.people_records(lines_df(spark, lines)).collect())
    assert got == bag([("Ada", "Nethra", 36), ("Bo", "Nethra", 41), ("Cy", "Ilvara", None),
                       ("Di", "Ilvara", 30), ("", "", None)])


def test_person_json_documents(spark):
    # Made-up person documents, one truncated on purpose.
    lines = ['{"id": 1, "name": "A, b: c", "age": "40", "country": null, "version": 1}',
             '{"id": 1, "name": "A", "age": 41, "country": "X", "version": 2, "extra": {"k": 1}}',
             '{"id": 2, "name": "B", "age": "forty"}', '{"id": 3, "name": "C", "age": 4.5}',
             '{"id": 4, "name": "D"', "not json"]
    docs = P.person_documents(lines_df(spark, lines)).collect()
    assert bag(docs) == bag([(1, "A, b: c", 40, None, 1), (1, "A", 41, "X", 2), (2, "B", None, None, None),
                             (3, "C", None, None, None)])
    names = [r["name"] for r in P.json_field_lookup(lines_df(spark, lines), "name").collect()]
    assert names == ["A, b: c", "A", "B", "C", "", ""]


def test_upsert_keeps_newest_and_is_idempotent(spark):
    schema = "id long, name string, age int, country string, version long, timestamp timestamp, offset long"
    rows = [(1, "old", 1, "X", 1, None, 5), (1, "new", 2, "X", 2, None, 1), (1, "tie-late", 3, "X", 2, None, 9),
            (2, "nullver", 1, "Y", None, None, 50), (2, "hasver", 1, "Y", 1, None, 1)]
    changes = spark.createDataFrame(rows, schema).withColumn("timestamp", F.current_timestamp())
    once = P.upsert_documents(None, changes, columns=["name", "age", "country"])
    twice = P.upsert_documents(once, changes, columns=["name", "age", "country"])
    def pick(df):
        return sorted((r["id"], r["name"]) for r in df.collect())

    assert pick(once) == [(1, "tie-late"), (2, "hasver")]
    assert pick(twice) == pick(once)


def test_search_routes_and_messages(spark):
    docs = spark.createDataFrame([(1, "Ardent Blade", "X"), (2, "bladesmith", "Y"), (3, "Z", "Blade-Town"),
                                  (4, None, None)], "id long, name string, country string")
    hits = sorted(r["id"] for r in P.search_documents(docs, "BLADE", ["name", "country"], ["id"]).collect())
    assert hits == [1, 3]
    msgs = lines_df(spark, ['{"name": "Ardent Blade"}', '{"name": "ardent blade"}', '{"name": "Troll Warden"}',
                            '{"x": 1}', '{"name": "Troll Warden"'])
    routes = bag(P.route_by_json_field(msgs, "name", P.NAME_ROUTES).collect())
    assert routes == bag([("blades", '{"name": "Ardent Blade"}'), ("wardens", '{"name": "Troll Warden"}')])
    people = spark.createDataFrame([("Zoë \"Q\"", "X", None), ("A", "B", 3)], "name string, country string, age int")
    out = [json.loads(r["value"]) for r in P.people_as_messages(people, "t").collect()]
    assert out == [{"name": 'Zoë "Q"', "country": "X"}, {"name": "A", "country": "B", "age": 3}]


def test_group_limits(spark):
    people = spark.createDataFrame([("a", "X", 30), ("b", "X", 40), ("c", "X", 40), ("d", "X", 10),
                                    ("e", None, 5), ("f", None, 6)], "name string, country string, age int")
    top = P.top_n_per_group(people, ["country"], [F.desc("age"), F.asc("name")], 3)
    assert sorted((r["country"] or "", r["rank"], r["name"]) for r in top.collect()) == [
        ("", 1, "f"), ("", 2, "e"), ("X", 1, "b"), ("X", 2, "c"), ("X", 3, "a")]
    anyn = P.first_n_per_group(people, ["country"], 2).collect()
    assert len(anyn) == 4 and all(r in people.collect() for r in anyn)
    assert len(P.first_n(people, 5).collect()) == 5
