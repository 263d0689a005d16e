"""IPv4 address arithmetic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Addresses per block; a join within a block tests each address against at most this many segments.
BLOCK = 4096
_DOTTED = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_number(c: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for dotted text with four parts 0..255;
    null for IPv6, out-of-range octets and any other text."""
    parts = F.split(c, r"\.", -1)
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    valid = reduce(lambda a, b: a & b, [o <= 255 for o in octets], c.rlike(_DOTTED))
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(valid, number)


def ipv4_prefix(number: Column) -> Column:
    """The block of ``BLOCK`` addresses that a number lies in, used as an equi-join key."""
    return F.shiftright(number, BLOCK.bit_length() - 1)
