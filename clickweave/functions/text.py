"""Text helpers: splitting, strict number parsing and byte decoding."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole-string decimal integer with an optional sign. Casting alone would
# also accept padded text, so the shape is checked first.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number, spaces around it allowed. Casting alone would also accept
# NaN, infinities, type suffixes and hexadecimal text.
DECIMAL_TEXT = r"^ *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_or_null(c: Column | str, type_name: str = "bigint") -> Column:
    """The text as an integer of ``type_name``; null when it is not an
    integer or does not fit the type."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def double_or_null(c: Column | str) -> Column:
    """The text as a double; null when empty or not a finite decimal number."""
    c = _col(c)
    number = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)


def split_keep(c: Column | str, separator: str) -> Column:
    """Split on a literal separator, keeping every empty field."""
    return F.split(_col(c), re.escape(separator), -1)


def split_tokens(c: Column | str, separators: str = " ,") -> Column:
    """Pieces between any of the separator characters, empty pieces dropped."""
    pattern = "[" + re.escape(separators) + "]"
    return F.filter(F.split(_col(c), pattern, -1), lambda t: t != F.lit(""))


def field(parts: Column, index: int) -> Column:
    """Element ``index`` (from 0) of an array, null when it is too short."""
    return F.get(parts, index)


def utf8(c: Column | str) -> Column:
    """Bytes decoded as UTF-8 text; null stays null."""
    return _col(c).cast("string")
