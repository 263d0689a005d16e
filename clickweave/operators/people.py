"""Person records: delimited and JSON messages, document collections,
upserts, routing, search and small relational reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.jsonx import is_json_object, json_text
from clickweave.functions.text import int_or_null, split_keep
from clickweave.operators.common import apply_on_error, broadcast_if_small, first_error

PEOPLE_COLUMNS = ["name", "country", "age"]
DOCUMENT_COLUMNS = ["id", "name", "age", "country", "version"]
# Person JSON read as text first, so that quoted numbers can be cast after.
PERSON_JSON_TEXT_SCHEMA = "id long, name string, country string, age string, version long"
# Name to collection for routed person messages.
NAME_ROUTES = {"Ardent Blade": "blades", "Troll Warden": "wardens"}


def parse_people(values: DataFrame, sep: str = ":", value: str = "value") -> DataFrame:
    """Adds ``name, country, age`` of a ``name:country:age`` line and
    ``error`` (fewer than 3 fields). The age is trimmed of spaces and is
    null, not an error, when it is not an integer; later fields are ignored."""
    f = split_keep(F.col(value), sep)
    return values.withColumns({
        "name": F.get(f, 0),
        "country": F.get(f, 1),
        "age": int_or_null(F.trim(F.get(f, 2)), "int"),
        "error": first_error((F.size(f) >= 3, "fewer than 3 fields")),
    })


def people_records(values: DataFrame, on_error: str = "drop", value: str = "value") -> DataFrame:
    """``name, country, age`` of each good person line."""
    return apply_on_error(parse_people(values, value=value), "error", PEOPLE_COLUMNS,
                          on_error=on_error, raw=value, what="person line")


def parse_person_json(values: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``id, name, age, country, version`` of a person JSON document
    and ``error`` when the value is not one complete JSON object. ``age`` may
    be a number or a quoted integer; anything else is null."""
    doc = F.from_json(F.col(value), PERSON_JSON_TEXT_SCHEMA)
    return values.withColumn("_doc", doc).withColumns({
        "id": F.col("_doc.id"),
        "name": F.col("_doc.name"),
        "age": int_or_null(F.col("_doc.age"), "int"),
        "country": F.col("_doc.country"),
        "version": F.col("_doc.version"),
        "error": first_error((is_json_object(F.col(value)), "not a complete JSON object")),
    }).drop("_doc")


def person_documents(values: DataFrame, *keep: str, value: str = "value") -> DataFrame:
    """``id, name, age, country, version`` (plus ``keep`` columns) of every
    complete person JSON document."""
    parsed = parse_person_json(values, value)
    return parsed.where(F.col("error").isNull()).select(*DOCUMENT_COLUMNS, *keep)


def upsert_documents(base: DataFrame | None, changes: DataFrame, id_col: str = "id",
                     order: tuple[str, ...] = ("version", "timestamp", "offset"),
                     columns: list[str] | None = None) -> DataFrame:
    """Merge ``changes`` into ``base`` so that each id keeps only its newest
    document: greatest ``order`` tuple, null versions losing to any version.

    The reduction is a ``max`` of a struct per id, which Spark computes
    partially on each task before the shuffle, so a hot id does not pile up
    in one task. Applying the same changes again gives the same result.
    """
    columns = columns or [c for c in changes.columns if c not in order and c != id_col]
    merged = changes if base is None else base.unionByName(changes, allowMissingColumns=True)
    rank = [F.col(order[0]).isNotNull().alias("_has_order")] + [F.col(c) for c in order]
    newest = F.max(F.struct(*rank, *[F.col(c) for c in columns])).alias("_newest")
    return (merged.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(newest)
            .select(id_col, *[F.col("_newest")[c].alias(c) for c in order + tuple(columns)]))


def document_history(documents: DataFrame) -> DataFrame:
    """``id, version, name, age, country, valid_from, valid_to`` of every version that was ever current.

    A version counts from its first message on, until a greater one arrives; one that arrives with or after a
    greater version never counts. Its fields are those of its latest message (``timestamp``, then ``offset``).
    """
    versions = (documents.where("id IS NOT NULL AND version IS NOT NULL").groupBy("id", "version")
                .agg(F.min("timestamp").alias("valid_from"),
                     F.max(F.struct("timestamp", "offset", "name", "age", "country")).alias("newest")))
    greater = Window.partitionBy("id").orderBy(F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
    return (versions.withColumn("valid_to", F.min("valid_from").over(greater))
            .where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
            .select("id", "version", "newest.name", "newest.age", "newest.country", "valid_from", "valid_to"))


def documents_named(collection: DataFrame, name: str) -> DataFrame:
    """Documents whose name equals ``name`` exactly."""
    return collection.where(F.col("name") == name)


def search_documents(docs: DataFrame, term: str, fields: list[str], keep: list[str]) -> DataFrame:
    """Documents with a field token equal to the lower-cased ``term``. A
    field's tokens are its lower-cased text split on every character that is
    not a letter or digit; there is no scoring or query syntax."""
    wanted = F.lit(term.lower())
    hits = [F.exists(F.split(F.lower(F.col(f)), r"[^\p{L}\p{Nd}]+", -1), lambda t: t == wanted)
            for f in fields]
    cond = hits[0]
    for h in hits[1:]:
        cond = cond | h
    return docs.where(F.coalesce(cond, F.lit(False))).select(*keep)


def json_field_lookup(values: DataFrame, key: str, default: str = "", value: str = "value") -> DataFrame:
    """``key``'s text from a JSON object, numbers as written; the default when
    the key is absent or null or the value is not a complete JSON object."""
    return values.select(F.coalesce(json_text(F.col(value), key), F.lit(default)).alias(key))


def route_by_json_field(values: DataFrame, field: str, routes: dict[str, str],
                        default: str | None = None, value: str = "value") -> DataFrame:
    """``route, value``: each message's target collection chosen from its
    JSON string ``field``, decided per message. Unmatched messages are
    dropped unless ``default`` names a collection for them."""
    table = F.create_map(*[x for k, v in routes.items() for x in (F.lit(k), F.lit(v))])
    picked = F.from_json(F.col(value), f"`{field}` string")[field]
    target = F.when(is_json_object(F.col(value)), F.element_at(table, picked))
    if default is not None:
        target = F.coalesce(target, F.lit(default))
    return (values.select(target.alias("route"), F.col(value).alias("value"))
            .where(F.col("route").isNotNull()))


def people_as_messages(people: DataFrame, topic: str) -> DataFrame:
    """``key, value, topic``: each person as a compact JSON message keyed by
    name; a null field is left out of the JSON."""
    body = F.to_json(F.struct("name", "country", "age"))
    return people.select(F.col("name").alias("key"), body.alias("value"), F.lit(topic).alias("topic"))


def join_dimension(facts: DataFrame, dim: DataFrame, left_on: str, right_on: str,
                   how: str = "inner") -> DataFrame:
    """Equi-join a fact table to a dimension; the dimension is broadcast only
    when its size is proven small. Duplicate dimension keys multiply rows."""
    dim = broadcast_if_small(dim)
    return facts.join(dim, facts[left_on] == dim[right_on], how)


def top_n_per_group(df: DataFrame, keys: list[str], order: list, n: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1.
    With a literal bound Spark limits each group per task before the
    shuffle, so a hot group does not travel whole."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def first_n_per_group(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Any ``n`` rows of each group, chosen repeatably (ordered by the
    remaining columns)."""
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    return top_n_per_group(df, keys, rest, n, rank="_n").drop("_n")


def first_n(df: DataFrame, n: int, order: list | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` under ``order``."""
    return (df.orderBy(*order) if order else df).limit(n)


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Every document of either side, a change replacing the whole stored document
    of its id, with ``change``: ``replaced``, ``added`` or ``kept``. Ids are unique on
    both sides."""
    fields = ["name", "age", "country"]
    old = stored.select("id", F.struct(*fields).alias("old"))
    new = changes.select("id", F.struct(*fields).alias("new"))
    change = (F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "added").otherwise("replaced"))
    return (old.join(new, "id", "full_outer")
            .select("id", F.coalesce("new", "old").alias("doc"), change.alias("change"))
            .select("id", *[f"doc.{f}" for f in fields], "change"))
