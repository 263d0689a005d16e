"""Batch jobs over the message log and the device, sensor, purchase and
cell tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import audience as A
from clickweave.operators import behaviour as B
from clickweave.operators import cells as C
from clickweave.operators import clicks as K
from clickweave.operators import people as P
from clickweave.operators import records as R
from clickweave.operators import words as W
from clickweave.operators.common import rejected
from clickweave.operators.offsets import consumer_backlog as backlog
from clickweave.operators.search import build_index, search_index
from clickweave.session import scratch_path
from clickweave.sinks.files import save_table, write_documents, write_messages, write_partitioned
from clickweave.sources.files import read_table
from clickweave.sources.messages import project_messages, topic_values

DEFAULT_PERSON_NAME = "Ardent Blade"
DEFAULT_SEARCH_TERM = "blade"


def _messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "messages")


def _topic(spark: SparkSession, tables: str, topic: str, *keep: str) -> DataFrame:
    return topic_values(_messages(spark, tables), topic, *keep)


# ------------------------------------------------------------ envelopes

def message_text_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Envelopes as readable text rows with their position."""
    return project_messages(_messages(spark, tables))


def topic_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per topic of the message log."""
    return _messages(spark, tables).groupBy("topic").agg(F.count("*").alias("rows"))


def consumer_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Messages that wait for their consumer, per topic and partition."""
    return backlog(_messages(spark, tables), read_table(spark, tables, "saved_offsets"))


# --------------------------------------------------------------- clicks

def _course_clicks(spark: SparkSession, tables: str) -> DataFrame:
    return K.course_clicks(_topic(spark, tables, "course_clicks"))


def course_clicks_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Course-page clicks with a compact time."""
    return _course_clicks(spark, tables)


def daily_course_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per course and day, keyed yyyyMMdd_courseid."""
    return K.daily_course_clicks(_course_clicks(spark, tables))


def course_click_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Click counts for every observed day and course, 0 where none."""
    return K.course_click_lookup(_course_clicks(spark, tables))


def _pageviews(spark: SparkSession, tables: str) -> DataFrame:
    return K.pageviews(_topic(spark, tables, "pageviews"))


def pageviews_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Page-view beacons as hour, user and site."""
    return _pageviews(spark, tables)


def hourly_pageviews(spark: SparkSession, tables: str) -> DataFrame:
    """Page views per hour."""
    return K.hourly_pageviews(_pageviews(spark, tables))


def site_hourly_pageviews(spark: SparkSession, tables: str) -> DataFrame:
    """Page views per site and hour."""
    return K.site_hourly_pageviews(_pageviews(spark, tables))


def daily_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct visitors per day; the member set is stored next to
    its sizes."""
    root = scratch_path(spark, "daily_visitors")
    members = K.visitor_members(_pageviews(spark, tables))
    write_partitioned(members, f"{root}/members", ["day"], rebalance=True)
    stored = spark.read.schema("user_id string, day string").parquet(f"{root}/members")
    sizes = stored.groupBy("day").agg(F.count("*").alias("visitors"))
    sizes.write.mode("overwrite").parquet(f"{root}/sizes")
    return spark.read.schema("day string, visitors bigint").parquet(f"{root}/sizes")


def daily_visitors_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct visitors per day."""
    return K.daily_visitors_approx(_pageviews(spark, tables))


def update_visitor_summaries(spark: SparkSession, views: DataFrame, stored: str | None = None) -> str:
    """Merge the visitors of ``views`` into the daily summaries at ``stored`` (if any) and return where
    the merged ones are. Beacons that were merged before change nothing."""
    target = scratch_path(spark, "visitor_summaries")
    sketches = A.day_sketches(views)
    if stored:
        sketches = A.merge_sketches(spark.read.schema("day string, visitors binary").parquet(stored), sketches)
    sketches.write.parquet(target)
    return target


def active_visitors_approx(spark: SparkSession, tables: str, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct visitors in the 1, 7 and 30 days up to each day, from stored daily summaries."""
    stored = update_visitor_summaries(spark, _pageviews(spark, tables))
    return A.active_visitors(spark.read.schema("day string, visitors binary").parquet(stored), spans)


def course_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """How far visitors get from the course list over a course page to learning."""
    return A.course_funnel(K.course_visits(_topic(spark, tables, "course_clicks")))


def course_bundles(spark: SparkSession, tables: str, min_share: float = 0.1) -> DataFrame:
    """Sets of courses that many visitors look at together."""
    return A.course_bundles(_course_clicks(spark, tables), min_share)


def related_courses(spark: SparkSession, tables: str) -> DataFrame:
    """The five courses with the most similar audience to each course."""
    return B.related_courses(_course_clicks(spark, tables))


def store_recommendations(clicks: DataFrame, target: str) -> None:
    """Store up to five courses for each visitor, ordered by ``ip`` so that a lookup reads little."""
    B.recommended_courses(clicks).orderBy("ip", "rank").write.mode("overwrite").parquet(target)


def recommendations_for(spark: SparkSession, target: str, ip: str) -> DataFrame:
    """The stored recommendations of one visitor."""
    return spark.read.parquet(target).where(F.col("ip") == ip)


def courses_for_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Courses that each visitor may want to look at next."""
    target = scratch_path(spark, "recommended_courses")
    store_recommendations(_course_clicks(spark, tables), target)
    return spark.read.parquet(target)


def search_terms_to_courses(spark: SparkSession, tables: str) -> DataFrame:
    """Which courses each search term leads to."""
    return B.search_terms(_course_clicks(spark, tables))


def visitor_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many of each day's new visitors come back on later days."""
    return B.visitor_retention(_pageviews(spark, tables))


# --------------------------------------------------------------- people

def _people(spark: SparkSession, tables: str) -> DataFrame:
    return P.people_records(_topic(spark, tables, "people"))


def _person_docs(spark: SparkSession, tables: str, *keep: str) -> DataFrame:
    return P.person_documents(_topic(spark, tables, "people_json", *keep), *keep)


def people_json_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Person JSON documents appended to a collection under fixed types."""
    collection = scratch_path(spark, "people_json_documents")
    write_documents(_person_docs(spark, tables), collection)
    return spark.read.schema("id bigint, name string, age int, country string, version bigint") \
        .parquet(collection)


def _latest_collection(spark: SparkSession, tables: str, stored: str | None = None) -> str:
    """Merge the person documents into the collection at ``stored`` (if any),
    newest version by id, and return the location of the merged one. Merging the
    same documents again changes nothing."""
    collection = scratch_path(spark, "people_latest")
    changes = _person_docs(spark, tables, "timestamp", "offset")
    merged = P.upsert_documents(spark.read.parquet(stored) if stored else None, changes, columns=["name", "age", "country"])
    write_documents(merged.select(*P.DOCUMENT_COLUMNS, "timestamp", "offset"), collection, mode="overwrite")
    return collection


def people_latest_versions(spark: SparkSession, tables: str, stored: str | None = None) -> DataFrame:
    """One newest document per person id, merged into the collection at ``stored``."""
    return spark.read.parquet(_latest_collection(spark, tables, stored)).select(*P.DOCUMENT_COLUMNS)


def people_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each person document with the time span in which it was current."""
    return P.document_history(_person_docs(spark, tables, "timestamp", "offset"))


def merge_into_collection(spark: SparkSession, collection: str, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into the documents stored at ``collection`` and return every
    document with what happened to it.

    The result is written apart first: it replaces the collection only when it is
    whole, and stays there should the replacement be interrupted."""
    merged = P.merge_changes(spark.read.parquet(collection), changes)
    staged = scratch_path(spark, "merged_people")
    merged.write.parquet(staged)
    result = spark.read.schema(merged.schema).parquet(staged)
    write_documents(result.drop("change"), collection, mode="overwrite")
    return result


def people_collection_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Newly arrived person documents merged into the collection kept as cells."""
    collection = scratch_path(spark, "people_collection")
    write_documents(C.people_in_cells(_cells(spark, tables)), collection)
    return merge_into_collection(spark, collection, people_latest_versions(spark, tables))


def people_documents_by_name(spark: SparkSession, tables: str,
                             name: str = DEFAULT_PERSON_NAME) -> DataFrame:
    """Documents of the person collection with one exact name, by SQL; the
    name filter is pushed to the collection's scan."""
    collection = _latest_collection(spark, tables)
    spark.read.parquet(collection).createOrReplaceTempView("people_collection")
    return spark.sql("SELECT id, name, age, country, version FROM people_collection "
                     "WHERE name = :name", args={"name": name})


def search_people_documents(spark: SparkSession, tables: str,
                            term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    """Newest person documents mentioning a term in their name or country."""
    latest = spark.read.parquet(_latest_collection(spark, tables))
    return P.search_documents(latest, term, ["name", "country"], ["id", "name", "country"])


def people_json_name_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """The name of each person JSON message read as a text map, or ''."""
    return P.json_field_lookup(_topic(spark, tables, "people_json"), "name")


def publish_people_messages(spark: SparkSession, tables: str) -> DataFrame:
    """People records published as JSON messages to topic people_docs."""
    target = scratch_path(spark, "published")
    out = P.people_as_messages(_people(spark, tables), "people_docs")
    write_messages(out, "people_docs", target)
    return (spark.read.schema("key string, value string, topic string").parquet(target)
            .select("key", "value", "topic"))


def people_city_join(spark: SparkSession, tables: str) -> DataFrame:
    """People joined to the city dimension on country = city."""
    cities = read_table(spark, tables, "cities")
    joined = P.join_dimension(_people(spark, tables), cities, "country", "city")
    return joined.select("name", "country", "age", "city_id")


def oldest_people_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """The three oldest people of each country."""
    people = _people(spark, tables).where(F.col("age").isNotNull())
    top = P.top_n_per_group(people, ["country"], [F.desc("age"), F.asc("name")], 3)
    return top.select("country", "rank", "name", "age")


def any_people_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """Any two person records of each country."""
    return P.first_n_per_group(_people(spark, tables), ["country"], 2).select(
        "country", "name", "age")


def first_people_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Any five person records."""
    return P.first_n(_people(spark, tables), 5).select("name", "country", "age")


# -------------------------------------------------------------- devices

def _devices(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "devices", spread_rows=True)


def device_readings_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Device JSON as typed readings."""
    return R.device_readings(_devices(spark, tables))


def device_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Readings both warm and well connected."""
    return R.filter_readings(R.device_readings(_devices(spark, tables)))


def device_ratio_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Alerting readings by carbon-dioxide to temperature ratio."""
    return R.rank_by_ratio(R.filter_readings(R.device_readings(_devices(spark, tables))))


def device_alert_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """How long each device stayed in alert."""
    return R.alert_episodes(R.device_readings(_devices(spark, tables)))


def alerts_with_last_reading(spark: SparkSession, tables: str) -> DataFrame:
    """Each alert in the gateway log with the device's last stored reading before it."""
    lines = _topic(spark, tables, "device_log", "partition", "offset")
    return R.with_last_reading(R.logged_alerts(lines), R.device_readings(_devices(spark, tables)))


def device_json_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Three device fields as text, without a schema."""
    return R.json_paths(_devices(spark, tables), "device",
                        {"device_type": "$.device_type", "ip": "$.ip", "cca3": "$.cca3"}, ["id"])


def device_rows_to_json(spark: SparkSession, tables: str) -> DataFrame:
    """Each device row as one JSON string."""
    return R.rows_to_json(_devices(spark, tables).select("id", "device"))


def sensor_alerts_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Data-centre snapshots flattened to one row per sensor."""
    return R.flatten_sensor_docs(read_table(spark, tables, "sensor_docs"))


def device_log_extract_json(spark: SparkSession, tables: str, nested: bool = False,
                            table: str = "device_log_json") -> DataFrame:
    """JSON objects cut from gateway log lines, written as text and over the
    catalog table ``table``."""
    root = scratch_path(spark, "device_log_json")
    objects = R.extract_embedded_json(_topic(spark, tables, "device_log"), nested)
    objects.write.mode("overwrite").text(f"{root}/text")
    save_table(objects, table, path=f"{root}/table")
    return spark.table(table)


# ---------------------------------------------------------- quarantine

# The parser whose rules decide, per topic, which messages are rejected.
QUARANTINE_PARSERS = {
    "course_clicks": K.parse_course_clicks,
    "pageviews": K.parse_pageviews,
    "people": P.parse_people,
    "people_json": P.parse_person_json,
    "city_metrics": R.parse_city_metrics,
    "flower_readings": R.parse_measurements,
    "device_log": R.parse_embedded_json,
}


def rejected_messages(envelopes: DataFrame, parsers: dict | None = None) -> DataFrame:
    """``topic, partition, offset, value, error`` of every message its
    topic's parser rejects. Each topic is parsed in its own branch, filtered
    on ``topic`` at the scan (a log stored partitioned or clustered by topic
    reads only that topic's files); a single branch evaluating every parser
    on every row costs several times more CPU."""
    parsers = parsers or QUARANTINE_PARSERS
    envelope = ("topic", "partition", "offset")
    parts = [rejected(parse(topic_values(envelopes, topic, *envelope)), "error", *envelope, "value")
             for topic, parse in parsers.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def message_parse_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Messages their topic's parser rejects, written to a quarantine table."""
    target = scratch_path(spark, "message_quarantine")
    rejected_messages(_messages(spark, tables)).write.mode("overwrite").partitionBy("topic").parquet(target)
    return spark.read.schema("partition int, offset bigint, value string, error string, topic string") \
        .parquet(target).select("topic", "partition", "offset", "value", "error")


# ---------------------------------------------------------------- words

def _word_lines(spark: SparkSession, tables: str, *keep: str) -> DataFrame:
    return _topic(spark, tables, "words", *keep)


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies over the word topic."""
    return W.word_count(_word_lines(spark, tables))


def words_by_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts, least frequent first."""
    return W.words_by_frequency(_word_lines(spark, tables))


def flag_watched_words(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts flagged when the word is on the watch list."""
    counts = W.word_count(_word_lines(spark, tables))
    flagged = W.flag_side_terms(counts, read_table(spark, tables, "watch_terms"))
    return flagged.select("word", F.col("count").alias("occurrences"), "watched")


def observe_word_lines(spark: SparkSession, tables: str, observation: Observation | None = None) -> DataFrame:
    """Word lines passed through while a ``lines`` metric counts them; pass an
    ``observation`` to read it after the first action."""
    return W.observe_count(_word_lines(spark, tables), "lines", observation)[0]


def rolling_word_totals(spark: SparkSession, tables: str) -> DataFrame:
    """A word's running total at each occurrence, in arrival order."""
    occ = W.tokens(_word_lines(spark, tables, "timestamp", "partition", "offset"),
                   keep=("timestamp", "partition", "offset"), position="position")
    totals = W.rolling_totals(occ, "word", ["timestamp", "partition", "offset", "position"])
    return totals.select("partition", "offset", "position", "word", "total")


def windowed_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts in 5-second windows of message time."""
    words = W.tokens(_word_lines(spark, tables, "timestamp"), keep=("timestamp",))
    return W.windowed_counts(words)


def windowed_number_sums(spark: SparkSession, tables: str) -> DataFrame:
    """Sums of integers in 5-second windows of message time."""
    numbers = W.integers(_topic(spark, tables, "numbers", "timestamp"), keep=("timestamp",))
    return W.windowed_sums(numbers)


# ------------------------------------------------------- purchases, cells

def _sales(spark: SparkSession, tables: str) -> DataFrame:
    from clickweave.operators.sales import purchase_rows

    return purchase_rows(read_table(spark, tables, "purchase_log"))


def purchase_rows_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Typed purchase rows selected by SQL from the ``sales`` view."""
    _sales(spark, tables).createOrReplaceTempView("sales")
    return spark.sql("SELECT transaction_id, customer_id, item_id, amount_paid FROM sales")


def customer_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases and amount paid per customer."""
    from clickweave.operators.sales import customer_spend as spend

    return spend(_sales(spark, tables))


def _cells(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "cells")


def cells_scan(spark: SparkSession, tables: str) -> DataFrame:
    """basic:id, name and age cells as typed rows."""
    return C.scan_cells(_cells(spark, tables), "basic", {"id": "bigint", "name": "string", "age": "int"})


def cells_get(spark: SparkSession, tables: str) -> DataFrame:
    """Visible cells of the row keys ending in 7."""
    cells = _cells(spark, tables)
    return C.visible_cells(cells.where(F.col("row_key").endswith("7"))).select(*C.CELL_COLUMNS)


def cells_delete(spark: SparkSession, tables: str) -> DataFrame:
    """The visible store after deleting every row's basic:age cell."""
    cells = _cells(spark, tables)
    kept = cells.where((F.col("family") != "basic") | (F.col("qualifier") != "age"))
    return C.visible_cells(kept).select(*C.CELL_COLUMNS)


def cells_put(spark: SparkSession, tables: str) -> DataFrame:
    """Person documents appended to a cell store, one cell per field."""
    store = scratch_path(spark, "cells_put")
    docs = _person_docs(spark, tables, "timestamp").where(F.col("id").isNotNull())
    docs = docs.withColumn("version", F.unix_millis("timestamp"))
    cells = C.put_cells(docs, "id", "basic", ["name", "age", "country"], "version")
    write_documents(cells, store)
    return spark.read.schema("row_key string, family string, qualifier string, value string, "
                             "version bigint").parquet(store)


# --------------------------------------------------------- conversations

def conversation_search_ranked(spark: SparkSession, tables: str, query: str = "from this thing") -> DataFrame:
    """The ten conversations that fit a text query best."""
    index = scratch_path(spark, "conversation_index")
    build_index(read_table(spark, tables, "conversations"), "conv_id", "text", index)
    return search_index(spark, index, query).withColumnRenamed("id", "conv_id")
