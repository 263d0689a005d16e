"""Column expressions shared by the operators."""

from clickweave.functions.text import (
    int_or_null, double_or_null, split_keep, split_tokens, utf8, field,
)
from clickweave.functions.times import parse_zoned, digits_of, parse_utc, wall_clock
from clickweave.functions.net import ipv4_number, ipv4_prefix
from clickweave.functions.jsonx import is_json_object, json_text

__all__ = [
    "int_or_null", "double_or_null", "split_keep", "split_tokens", "utf8", "field",
    "parse_zoned", "parse_utc", "wall_clock", "digits_of", "ipv4_number", "ipv4_prefix",
    "is_json_object", "json_text",
]
