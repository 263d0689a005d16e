"""Near-duplicate documents by SimHash, found through anchor points.

Fingerprints that differ in few bits are brought together by a covering code:
its words are the anchors, and every 64-bit value lies near one. A fingerprint
goes to the anchor of every value within half the allowed distance, so two that
are close enough meet at the anchor of a value between them. Only fingerprints
at the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from clickweave.llm.common import map_batches, map_texts, named, settled
from clickweave.llm.components import connected_components

SEED = 42
# The code is a direct sum of perfect codes: two binary Golay codes over bits 0-22
# and 23-45 (radius 3 each) and six triple-repetition codes over bits 46-63
# (radius 1 each), which makes 2^30 anchors with covering radius 12.
GOLAY_GENERATOR = 0b110001110101
GOLAY_BITS, GOLAY_CHECKS = 23, 11
TRIPLES = range(46, 64, 3)
# Fingerprints and shingles handled at once, to bound memory.
CHUNK = 1 << 14


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and the error that each remainder stands for."""
    def remainder(value: int) -> int:
        for bit in range(GOLAY_BITS - 1, GOLAY_CHECKS - 1, -1):
            if value >> bit & 1:
                value ^= GOLAY_GENERATOR << (bit - GOLAY_CHECKS)
        return value

    upper = np.array([remainder(i << GOLAY_CHECKS) for i in range(1 << (GOLAY_BITS - GOLAY_CHECKS))], np.uint64)
    errors = np.zeros(1 << GOLAY_CHECKS, np.uint64)
    for weight in (1, 2, 3):
        for places in combinations(range(GOLAY_BITS), weight):
            error = sum(1 << p for p in places)
            errors[remainder(error)] = error
    return upper, errors


UPPER_REMAINDER, ERROR = _golay_tables()


def nearest_anchor(values: np.ndarray) -> np.ndarray:
    """The number of the anchor nearest to each 64-bit value."""
    anchors = np.zeros(values.shape, np.int64)
    low = np.uint64((1 << GOLAY_CHECKS) - 1)
    for start in (0, GOLAY_BITS):
        block = values >> np.uint64(start) & np.uint64((1 << GOLAY_BITS) - 1)
        block = block ^ ERROR[UPPER_REMAINDER[block >> np.uint64(GOLAY_CHECKS)] ^ block & low]
        anchors = anchors << 12 | (block >> np.uint64(GOLAY_CHECKS)).astype(np.int64)
    for start in TRIPLES:
        triple = values >> np.uint64(start) & np.uint64(7)
        anchors = anchors << 1 | (np.bitwise_count(triple) > 1)
    return anchors


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z is lower-cased; a text with fewer words than a shingle makes one of them
    all, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    total = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        n = min(CHUNK, total - start)
        hashes = np.fromiter((xxh64_intdigest(s, SEED) for s, _ in zip(shingles, range(n), strict=False)),
                             np.dtype("<u8"), n)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``digest`` (a hash of the whole text) and ``print`` (the fingerprint as a signed long) of every document."""
    def compute(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))]

    text = named(text_col)
    return map_texts(docs.select(named(id_col).alias("id"), F.xxhash64(text).alias("digest"), text.alias("text")), "text",
                     ["id", "digest"], T.StructType([T.StructField("print", T.LongType(), False)]), compute)


def written(value: Column) -> Column:
    """A fingerprint as 16 hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the distinct fingerprints (``print``)
    at most ``max_bits`` bits apart, directly or through others.

    Each anchor returns a star per connected group, never all pairs.
    """
    reach = (max_bits + 1) // 2
    flips = np.array([sum(1 << p for p in places) for n in range(reach + 1) for places in combinations(range(64), n)],
                     np.uint64)
    step = max(1, CHUNK * 64 // len(flips))

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(0)).view(np.uint64)
            for start in range(0, len(values), step):
                part = values[start:start + step]
                anchors = np.sort(nearest_anchor(part[:, None] ^ flips), axis=1)
                new = np.ones(anchors.shape, bool)
                new[:, 1:] = anchors[:, 1:] != anchors[:, :-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[new]), pa.array(np.repeat(part, new.sum(1)).view(np.int64))],
                    names=["anchor", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            anchors = np.concatenate([anchors, np.asarray(batch.column(0))])
            values = np.concatenate([values, np.asarray(batch.column(1)).view(np.uint64)])
            # The last anchor's rows may go on in the next batch.
            whole = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            yield _stars(anchors[:whole], values[:whole], max_bits)
            anchors, values = anchors[whole:], values[whole:]
        yield _stars(anchors, values, max_bits)

    placed = (map_batches(prints, replicate, "anchor long, print long")
              .repartition("anchor").sortWithinPartitions("anchor"))
    return map_batches(placed, compare, "a long, b long").distinct()


def _stars(anchors: np.ndarray, values: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Compares the values at each anchor (rows sorted by anchor) and links every
    value to the first of its connected group."""
    root = np.arange(len(anchors))
    lefts, rights = [], []
    left, apart = root, 1
    while len(left := left[left < len(anchors) - apart]) and len(left := left[anchors[left] == anchors[left + apart]]):
        near = left[np.bitwise_count(values[left] ^ values[left + apart]) <= max_bits]
        lefts.append(near)
        rights.append(near + apart)
        apart += 1
    if lefts:
        a, b = np.concatenate(lefts), np.concatenate(rights)
        while len(a) and (root[a] != root[b]).any():
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], least)
            np.minimum.at(root, root[b], least)
            while (root[root] != root).any():
                root = root[root]
    linked = root != np.arange(len(anchors))
    return pa.RecordBatch.from_arrays([pa.array(values[linked].view(np.int64)),
                                       pa.array(values[root[linked]].view(np.int64))], names=["a", "b"])


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """The documents' ``fingerprints`` with their groups' smallest id as ``component_id``."""
    prints = settled(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    groups = settled(prints.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    linked = settled(connected_components(near_links(groups.select("print"), max_bits))
                     .join(groups, F.col("node") == F.col("print")).select("print", "component", "first_id"),
                     "linked-fingerprints")
    firsts = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = settled(groups.join(linked.join(firsts, "component").select("print", "component_id"), "print", "left")
                     .select("print", F.coalesce("component_id", "first_id").alias("component_id")), "fingerprint-groups")
    return prints.join(labels, "print")


def group_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id reachable over links of at most ``max_bits`` differing bits.

    Empty and null texts share fingerprint zero, which links like any other.
    Repeated rows are grouped like copies; a null id never names a group unless
    all its ids are null. An empty table gives an empty result.
    """
    return _grouped(docs, shingle_words, max_bits, id_col, text_col).select(
        F.col("id").alias(id_col), written(F.col("print")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the
    smallest id. Each row is judged by its own text, also where an id repeats with
    different texts: rows of a group that repeat its smallest id all stay, and so do
    rows without an id. Columns may have any names."""
    dropped = (_grouped(docs, shingle_words, max_bits, id_col, text_col).where("id <> component_id")
               .select("id", "digest").distinct())
    marked = docs.select(F.struct(*map(named, docs.columns)).alias("document"), named(id_col).alias("id"),
                         F.xxhash64(named(text_col)).alias("digest"))
    return marked.join(dropped, ["id", "digest"], "left_anti").select("document.*")
