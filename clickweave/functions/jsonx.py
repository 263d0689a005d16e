"""JSON validity checks and text as written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string, matched without backtracking.
STRING = r'"(?:[^"\\]++|\\.)*+"'
# The next number outside strings, after everything that is neither.
NUMBER = rf'\G((?:[^"0-9-]++|{STRING})*+)(-?[0-9][0-9.eE+-]*+)'


def is_json_object(c: Column) -> Column:
    """True when the text is one complete JSON object; false otherwise,
    including for null, empty, truncated and non-object JSON text, and for an
    object with more text after it."""
    # Text after the object breaks the array, or closes it early and then breaks the outer object.
    alone = ((F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1)
             & F.json_object_keys(F.concat(F.lit('{"_":'), c, F.lit("}"))).isNotNull())
    # The parser also takes strings in single quotes, which JSON does not have.
    quoted = F.when(F.contains(c, F.lit("'")), F.contains(F.regexp_replace(c, STRING, ""), F.lit("'"))).otherwise(False)
    return F.coalesce(F.json_object_keys(c).isNotNull() & alone & ~quoted, F.lit(False))


def json_text(c: Column, key: str) -> Column:
    """The text of a JSON object's field ``key``: a string's content, a number as it is
    written (``1.50``, ``1e3``), any other value's JSON text. Null when the field is absent
    or null, or the text is not one complete JSON object."""
    field = f"`{key}` string"
    plain = F.from_json(c, field)[key]
    # The parser rewrites numbers but not strings. Nested values keep their own numbers unquoted.
    as_written = F.from_json(F.regexp_replace(c, NUMBER, '$1"$2"'), field)[key]
    return F.when(is_json_object(c), F.when(plain.rlike(r"^[\[{]"), plain).otherwise(as_written))
