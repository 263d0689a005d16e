"""Device telemetry and other typed records: JSON readings, nested sensor
snapshots, gateway log lines, city metrics and flower measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.jsonx import is_json_object, json_text
from clickweave.functions.text import double_or_null, int_or_null, split_keep
from clickweave.functions.times import parse_utc
from clickweave.operators.common import apply_on_error, first_error, keep_where

# One device reading as JSON; timestamp is in epoch seconds.
DEVICE_SCHEMA = ("device_id long, device_type string, ip string, cca3 string, cn string, "
                 "temp long, signal long, battery_level long, c02_level long, timestamp timestamp")
DEVICE_COLUMNS = ["id", "device_id", "device_type", "ip", "cca3", "cn", "temp", "signal",
                  "battery_level", "c02_level", "timestamp"]
# A data-centre snapshot: sensor name -> reading.
SENSOR_DOC_SCHEMA = (
    "dc_id string, source map<string, struct<description: string, ip: string, id: long, "
    "temp: long, c02_level: long, geo: struct<lat: double, long: double>>>")
JSON_EVENT_FIELDS = ["a", "b", "c"]
CITY_METRIC_COLUMNS = ["city", "five", "four", "three", "two", "one"]
MEASUREMENTS = ["c1", "c2", "c3", "c4"]


def parse_json_column(df: DataFrame, col: str, schema: str, keep: list[str]) -> DataFrame:
    """Promote the fields of a JSON column; rows whose text is not one
    complete JSON object are dropped. A field of the wrong JSON type is null
    and the rest of the row stays."""
    doc = F.from_json(F.col(col), schema)
    return (df.where(is_json_object(F.col(col)))
            .select(*keep, doc.alias("_doc")).select(*keep, "_doc.*"))


def device_readings(devices: DataFrame) -> DataFrame:
    """Typed device readings: ``id`` plus every field of the reading."""
    return parse_json_column(devices, "device", DEVICE_SCHEMA, ["id"]).select(*DEVICE_COLUMNS)


def filter_readings(readings: DataFrame, min_temp: int = 10, min_signal: int = 15) -> DataFrame:
    """Readings strictly warmer than ``min_temp`` and with a signal strictly
    above ``min_signal``; a null fails."""
    return readings.where((F.col("temp") > min_temp) & (F.col("signal") > min_signal))


def rank_by_ratio(df: DataFrame, num: str = "c02_level", den: str = "temp",
                  out: str = "ratio_c02_temperature") -> DataFrame:
    """``num`` and ``round(num / den)`` (halves away from zero), highest
    ratio first, nulls last. A zero divisor gives null."""
    ratio = F.round(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")))
    return df.select(num, ratio.alias(out)).orderBy(F.desc_nulls_last(out))


def json_paths(df: DataFrame, col: str, paths: dict[str, str], keep: list[str]) -> DataFrame:
    """Fields pulled out as text by JSON path, without a schema; all null
    when the text is not one complete JSON object."""
    ok = is_json_object(F.col(col))
    return df.select(*keep, *[F.when(ok, F.get_json_object(F.col(col), p)).alias(name)
                              for name, p in paths.items()])


def rows_to_json(df: DataFrame) -> DataFrame:
    """``json``: each row as one compact JSON object (null fields left out)."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("json"))


def explode_map(df: DataFrame, col: str, keep: list[str]) -> DataFrame:
    """One ``key, value`` row per map entry; null and empty maps give none."""
    return df.select(*keep, F.explode(F.col(col)))


def flatten_sensor_docs(docs: DataFrame, col: str = "doc") -> DataFrame:
    """One flat row per sensor of each data-centre snapshot:
    ``dc_id, device_type, ip, device_id, c02_level, temp, lat, lon``."""
    parsed = parse_json_column(docs, col, SENSOR_DOC_SCHEMA, [])
    return explode_map(parsed, "source", ["dc_id"]).select(
        "dc_id", F.col("key").alias("device_type"), F.col("value.ip").alias("ip"),
        F.col("value.id").alias("device_id"), F.col("value.c02_level").alias("c02_level"),
        F.col("value.temp").alias("temp"), F.col("value.geo.lat").alias("lat"),
        F.col("value.geo.long").alias("lon"))


def parse_embedded_json(lines: DataFrame, nested: bool = False, value: str = "value") -> DataFrame:
    """Adds ``json``: the text from the first ``{`` through the first ``}``
    after it (through the last ``}`` when ``nested``), and ``error`` when a
    line holds no such object. The default cut truncates nested objects."""
    pattern = r"(?s)(\{.*\})" if nested else r"(\{[^}]*\})"
    cut = F.regexp_extract(F.col(value), pattern, 1)
    return lines.withColumns({
        "json": cut,
        "error": first_error((cut != "", "no JSON object in the line")),
    })


def extract_embedded_json(lines: DataFrame, nested: bool = False, value: str = "value") -> DataFrame:
    """``json`` of every line that holds an object."""
    return keep_where(parse_embedded_json(lines, nested, value), F.col("error").isNull()).select("json")


def parse_json_events(values: DataFrame, value: str = "value") -> DataFrame:
    """``a, b, c`` as text (numbers as written); all null when the value is
    not a JSON object."""
    return values.select(*[json_text(F.col(value), f).alias(f) for f in JSON_EVENT_FIELDS])


def delimited_to_table(lines: DataFrame, sep: str, columns: dict[str, str],
                       value: str = "value") -> DataFrame:
    """Adds typed columns bound to the separated fields by position, and
    ``error`` when a line is short or a field does not parse. Types are
    ``string``, integer type names (strict whole-number text) or ``double``.
    No CSV quoting is applied."""
    f = split_keep(F.col(value), sep)
    typed, checks = {}, [(F.size(f) >= len(columns), f"fewer than {len(columns)} fields")]
    for i, (name, type_name) in enumerate(columns.items()):
        raw = F.get(f, i)
        if type_name == "string":
            typed[name] = raw
            continue
        typed[name] = double_or_null(raw) if type_name == "double" else int_or_null(raw, type_name)
        kind = "a number" if type_name == "double" else "an integer"
        checks.append((F.col(name).isNotNull(), f"{name} is not {kind}"))
    return lines.withColumns(typed).withColumn("error", first_error(*checks))


def parse_city_metrics(values: DataFrame, value: str = "value") -> DataFrame:
    """``city, five, four, three, two, one`` of a comma-separated metric line."""
    return delimited_to_table(values, ",", {"city": "string", "five": "int", "four": "int",
                                            "three": "int", "two": "double", "one": "double"}, value)


def city_metrics(values: DataFrame, on_error: str = "drop", value: str = "value") -> DataFrame:
    return apply_on_error(parse_city_metrics(values, value), "error", CITY_METRIC_COLUMNS,
                          on_error=on_error, raw=value, what="city metric line")


def parse_measurements(values: DataFrame, value: str = "value") -> DataFrame:
    """``c1..c4`` doubles of a ``c1,c2,c3,c4`` line."""
    return delimited_to_table(values, ",", {c: "double" for c in MEASUREMENTS}, value)


def measurements(values: DataFrame, on_error: str = "drop", value: str = "value") -> DataFrame:
    return apply_on_error(parse_measurements(values, value), "error", MEASUREMENTS,
                          on_error=on_error, raw=value, what="measurement line")


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """A typed projection: each named column cast, null where it does not fit."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def alert_episodes(readings: DataFrame, min_temp: int = 10, min_signal: int = 15) -> DataFrame:
    """``device_id, start_id, started_at, ended_at, readings, max_temp``: unbroken
    runs of a device's alerting readings, in order of time and id.

    Runs are found within each hour first. Only an hour's first and last run can
    go on in another hour, so no device's readings are ever sorted as a whole.
    """
    alert = F.coalesce((F.col("temp") > min_temp) & (F.col("signal") > min_signal), F.lit(False))
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    known = (readings.where("device_id IS NOT NULL AND timestamp IS NOT NULL").dropDuplicates(["id"])
             .select("id", "device_id", "timestamp", "temp", alert.alias("alert"), hour.alias("hour")))
    within = Window.partitionBy("device_id", "hour").orderBy("timestamp", "id")
    turns = known.withColumn("turn", (F.col("alert") != F.lag("alert").over(within)).cast("int"))
    runs = (turns.withColumn("run", F.coalesce(F.sum("turn").over(within), F.lit(0)))
            .groupBy("device_id", "hour", "run", "alert")
            .agg(F.min(F.struct("timestamp", "id")).alias("start"), F.max("timestamp").alias("ended_at"),
                 F.count("*").alias("readings"), F.max("temp").alias("max_temp"))
            .withColumn("last", F.max("run").over(Window.partitionBy("device_id", "hour"))))
    inner = (F.col("run") > 0) & (F.col("run") < F.col("last"))
    order = Window.partitionBy("device_id").orderBy("hour", "run")
    goes_on = F.lag("alert").over(order) & (F.lag("hour").over(order) != F.col("hour"))
    edges = (runs.where(~inner).withColumn("opens", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
             .withColumn("episode", F.sum("opens").over(order)).where("alert")
             .groupBy("device_id", "episode")
             .agg(F.min("start").alias("start"), F.max("ended_at").alias("ended_at"),
                  F.sum("readings").alias("readings"), F.max("max_temp").alias("max_temp")).drop("episode"))
    columns = ["device_id", "start", "ended_at", "readings", "max_temp"]
    return runs.where(inner & F.col("alert")).select(*columns).unionByName(edges).select(
        "device_id", F.col("start.id").alias("start_id"), F.col("start.timestamp").alias("started_at"),
        "ended_at", "readings", "max_temp")


def logged_alerts(lines: DataFrame, min_temp: int = 10, min_signal: int = 15, value: str = "value") -> DataFrame:
    """``partition, offset, device_id, alerted_at, temp`` of the gateway log lines whose reading is an
    alert of a known device at a known time; copies of a line count once."""
    text = F.regexp_extract(F.col(value), r"(?s)\{.*\}", 0)
    reading = F.when(is_json_object(text), F.from_json(text, "device_id long, temp long, signal long, timestamp long"))
    return (lines.select("partition", "offset", reading.alias("r")).select("partition", "offset", "r.*")
            .where((F.col("temp") > min_temp) & (F.col("signal") > min_signal))
            .where("device_id IS NOT NULL AND timestamp IS NOT NULL").dropDuplicates(["partition", "offset"])
            .select("partition", "offset", "device_id", F.timestamp_seconds("timestamp").alias("alerted_at"), "temp"))


def with_last_reading(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """``alerts`` with ``last_id, last_at, last_temp`` of the device's latest reading up to the alert (the
    greatest id of several); nulls where there is none.

    Readings and alerts are put in order within each hour of a device. What an hour starts with comes
    from one row per earlier hour, so no device's history is ever sorted as a whole.
    """
    hour = F.floor(F.unix_seconds("at") / 3600).alias("hour")
    known = (readings.where("device_id IS NOT NULL AND timestamp IS NOT NULL").dropDuplicates(["id"])
             .select("device_id", F.col("timestamp").alias("at"), F.struct(F.col("timestamp").alias("at"), "id", "temp").alias("reading")))
    asked = alerts.select("device_id", F.col("alerted_at").alias("at"), F.struct(*alerts.columns).alias("alert"))
    both = known.unionByName(asked, allowMissingColumns=True).select("*", hour)
    within = (Window.partitionBy("device_id", "hour").orderBy("at", F.col("alert").isNotNull(), "reading.id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = Window.partitionBy("device_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("device_id", "hour").agg(F.max("reading").alias("newest"))
               .select("device_id", "hour", F.last("newest", ignorenulls=True).over(before).alias("carried")))
    found = both.withColumn("near", F.last("reading", ignorenulls=True).over(within)).where("alert IS NOT NULL")
    last = F.coalesce("near", "carried")
    return found.join(carried, ["device_id", "hour"]).select(
        "alert.*", last["id"].alias("last_id"), last["at"].alias("last_at"), last["temp"].alias("last_temp"))


def gateway_health(lines: DataFrame, min_temp: int = 10, min_signal: int = 15, value: str = "value") -> DataFrame:
    """``gateway, day, lines, warnings, readings, alerts, max_temp`` of gateway log
    lines; lines without a real time and a gateway are ignored."""
    f = split_keep(F.col(value), " ")
    time = parse_utc(F.concat_ws(" ", F.get(f, 0), F.get(f, 1)), "yyyy-MM-dd HH:mm:ss")
    text = F.regexp_extract(F.col(value), r"(?s)\{.*\}", 0)
    parsed = lines.where((F.size(f) >= 4) & time.isNotNull()).select(
        F.get(f, 3).alias("gateway"), F.get(f, 0).alias("day"), F.get(f, 2).alias("level"),
        F.when(is_json_object(text), F.from_json(text, "temp long, signal long")).alias("r"))
    alert = (F.col("r.temp") > min_temp) & (F.col("r.signal") > min_signal)
    return parsed.groupBy("gateway", "day").agg(
        F.count("*").alias("lines"), F.count_if(F.col("level") == "WARN").alias("warnings"),
        F.count("r").alias("readings"), F.count_if(alert).alias("alerts"), F.max("r.temp").alias("max_temp"))
