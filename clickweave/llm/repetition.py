"""Quality rules on repetition within a document, from suffix arrays.

The suffixes of many documents are sorted together, each document's apart, by
prefix doubling on arrays. Common prefixes of neighbouring suffixes give every
repeated run of words; the union of those runs says how much of a text repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickweave.llm.common import map_batches, map_texts, slices, utf8_texts

SYMBOLS = b"#*$%&|<>"
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")


@dataclass(frozen=True)
class RepetitionLimits:
    """When a text is rejected: fewer than ``min_words`` words, more than
    ``max_window_percent`` of them in repeated three-word windows, more than
    ``max_covered_percent`` in repeated runs of at least ``run_words`` words, or a
    single repeated run longer than ``max_run_percent`` of the text."""

    min_words: int = 50
    max_window_percent: int = 50
    run_words: int = 10
    max_covered_percent: int = 40
    max_run_percent: int = 30


def longest_repeats(doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """For each word position, the length of the longest run of words starting
    there that also starts elsewhere in the same document.

    ``doc`` (ascending) and ``word`` number each position's document and word.
    """
    n = len(word)
    key = doc.astype(np.int64) << 32 | word
    order = np.argsort(key, kind="stable")
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1

    def regroup(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Gives the suffixes at the sorted ``places`` the place of their group's
        first member as rank; returns the places still tied."""
        first = np.ones(len(places), bool)
        first[1:] = keys[1:] != keys[:-1]
        rank[order[places]] = places[first][np.cumsum(first) - 1]
        tied = ~first
        tied[:-1] |= ~first[1:]
        return places[tied]

    open_places = regroup(np.arange(n), key[order])
    levels = [rank.astype(np.int32)]
    width = 1
    while len(open_places):
        at = order[open_places]
        keys = rank[at] * (n + 1) + rank[np.minimum(at + width, n)] + 1
        sort = np.argsort(keys, kind="stable")
        order[open_places] = at[sort]
        open_places = regroup(open_places, keys[sort])
        levels.append(rank.astype(np.int32))
        width *= 2
    shared = np.zeros(max(n - 1, 0), np.int64)
    left, right = order[:-1], order[1:]
    for level in range(len(levels) - 1, -1, -1):
        ranks = levels[level]
        same = ranks[np.minimum(left + shared, n)] == ranks[np.minimum(right + shared, n)]
        shared += same.astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    longest[left] = shared
    longest[right] = np.maximum(longest[right], shared)
    return longest


def covered(longest: np.ndarray, least: int, full: bool) -> np.ndarray:
    """Which positions lie in a repeated run of at least ``least`` words: in its
    first ``least`` words, or anywhere in it if ``full``."""
    n = len(longest)
    starts = np.flatnonzero(longest >= least)
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + (longest[starts] if full else least), 1)
    return np.cumsum(edges[:n]) > 0


def measure_repetition(texts: list[bytes], run_words: int) -> list[np.ndarray]:
    """The columns ``FIELDS`` for a list of UTF-8 texts."""
    number: dict[bytes, int] = defaultdict(count().__next__)
    out = np.zeros((len(FIELDS), len(texts)), np.int64)
    words = []
    for i, text in enumerate(texts):
        found = text.split()
        words.append(np.fromiter(map(number.__getitem__, found), np.int64, len(found)))
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        out[:4, i] = (len(found), len(b"".join(found).decode()), len(text) - len(text.translate(None, SYMBOLS)),
                      len(lines) - len(set(lines)))
    docs = np.repeat(np.arange(len(texts)), out[0])
    if len(docs):
        longest = longest_repeats(docs, np.concatenate(words))
        out[4] = np.bincount(docs, covered(longest, 3, full=False), len(texts))
        out[5] = np.bincount(docs, covered(longest, run_words, full=True), len(texts))
        np.maximum.at(out[6], docs, longest)
    return list(out)


def verdicts(measures: list[np.ndarray], limits: RepetitionLimits) -> tuple[np.ndarray, np.ndarray]:
    """Which texts fail on length or repeated windows, and which pass everything."""
    n, *_, windows, runs, longest = measures
    failed = (n < limits.min_words) | (100 * windows > limits.max_window_percent * n)
    repeats = ((100 * runs > limits.max_covered_percent * n)
               | (longest >= limits.run_words) & (100 * longest > limits.max_run_percent * n))
    return failed, ~failed & ~repeats


def judge_repetition(docs: DataFrame, keep: list[str], limits: RepetitionLimits = RepetitionLimits(),
                     text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of ``docs`` with the measures in ``FIELDS``,
    ``base_failed`` (too short, or too many repeated windows) and ``kept``.

    Null and empty texts have no words and are rejected. Columns named like a
    new one are replaced. No shuffle, and no row depends on another.
    """
    fields = T.StructType([*(T.StructField(f, T.LongType(), False) for f in FIELDS),
                           *(T.StructField(f, T.BooleanType(), False) for f in ("base_failed", "kept"))])

    def compute(texts: list[bytes]) -> list[pa.Array]:
        measures = measure_repetition(texts, limits.run_words)
        return [pa.array(x) for x in (*measures, *verdicts(measures, limits))]

    return map_texts(docs, text_col, keep, fields, compute)


def drop_repetitive(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(), text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts pass, with the columns they came with."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, at):
                measures = measure_repetition(utf8_texts(piece.column(at)), limits.run_words)
                yield piece.filter(pa.array(verdicts(measures, limits)[1]))

    return map_batches(docs, run, docs.schema)
