"""Interpolated modified Kneser-Ney model of word sequences, counted in Spark and
served from hash tables that workers map into memory.

Words are 48-bit hashes and sequences 64-bit ones. A sequence's count lives in the shard of its
context (all its words but the last), next to that context's totals, so nothing is
joined to build the model. Shorter sequences are derived from the longer ones, one
length at a time. A text is scored by looking its sequences up in the mapped tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from clickweave.llm.common import map_batches, map_texts, named, settled, slices, utf8_texts
from clickweave.llm.store import make_folder, new_file, open_store, read_bytes
from clickweave.session import scratch_path

# Stand for the start and the end of a document; no word contains white space.
WORD = np.uint64((1 << 48) - 1)
START, END = (np.uint64(xxh64_intdigest(w)) & WORD for w in (b" start", b" end"))
MIX = np.uint64(0x9E3779B97F4A7C15)
# Tokens counted together before they are handed to the shuffle.
COUNTED_TOKENS = 2_000_000
# Keys of a table that share an entry of its index, on average.
BUCKET = 8
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words (A-Z lower-cased) and the end of the document."""
    words = text.lower().split()
    out = np.empty(len(words) + 1, np.uint64)
    out[:-1] = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    out[-1] = END
    return out & WORD


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ first >> np.uint64(31)) * MIX + second
    return (mixed ^ mixed >> np.uint64(29)) * MIX


def with_previous(texts: list[np.ndarray], order: int) -> list[np.ndarray]:
    """All texts' words in a row, after the ``order - 1`` words before each (or the
    start, as often as needed), furthest first."""
    columns = [np.concatenate(texts)]
    starts = np.cumsum([0, *map(len, texts[:-1])])
    for _ in range(order - 1):
        previous = np.empty_like(columns[0])
        previous[1:] = columns[0][:-1]
        previous[starts] = START
        columns.insert(0, previous)
    return columns


def context_and_key(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the sequences without their last word, and of the whole sequences.
    A single word is its own context."""
    context = reduce(pair_hash, words[1:-1], pair_hash(np.uint64(0), words[0]))
    return context, context if len(words) == 1 else pair_hash(context, words[-1])


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Which of the equal ranges of the hash space a hash falls in."""
    return ((hashes >> HALF) * np.uint64(shards) >> HALF).astype(np.int64)


def summed(keys: list[np.ndarray], counts: list[np.ndarray], by: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Rows with equal ``keys`` added up, in the order of ``by``, which equal rows share."""
    order = np.argsort(by, kind="stable")
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    starts = np.flatnonzero(new)
    return [k[starts] for k in keys], [np.add.reduceat(c[order], starts) for c in counts]


def _bytes_by_weight(numbers: np.ndarray) -> bytes:
    """The numbers' lowest bytes together, then the next, and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def packed(words: list[np.ndarray], counts: list[np.ndarray]) -> bytes:
    """Columns of words and counts, compressed: the different words, then rows of their
    positions in ascending order. Words and first column are stored as steps."""
    known, place = np.unique(np.concatenate(words), return_inverse=True)
    rows = place.reshape(len(words), -1)
    order = np.lexsort(rows[::-1])
    first, *others = rows[:, order].astype(np.uint64)
    numbers = np.concatenate([np.diff(first, prepend=np.uint64(0)), *others, *(c[order] for c in counts)])
    data = _bytes_by_weight(np.diff(known, prepend=np.uint64(0))) + _bytes_by_weight(numbers)
    return np.array([len(known), len(numbers)], np.uint64).tobytes() + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, width: int) -> np.ndarray:
    """What ``packed`` was given, in its order: ``width`` columns, the last two of them counts."""
    known, size = map(int, np.frombuffer(data, np.uint64, 2))
    plain = np.frombuffer(pa.decompress(data[16:], 8 * (known + size), "zstd", asbytes=True), np.uint8)
    steps, numbers = (part.reshape(8, -1).T.copy().view(np.uint64) for part in (plain[:8 * known], plain[8 * known:]))
    columns = numbers.reshape(width, -1)
    columns[0] = np.cumsum(columns[0])
    columns[:-2] = np.cumsum(steps)[columns[:-2]]
    return columns


PART_ARROW = [("shard", pa.int32()), ("part", pa.binary())]
# A table's role, address and size, the sums of its counts and of the plain counts, and how many counts are 1, 2, 3 and 4.
NUMBERS = ("rows", "total", "tokens", "ones", "twos", "threes", "fours")
ROW_ARROW = pa.schema([*PART_ARROW, ("role", pa.string()), ("address", pa.string()), *((n, pa.int64()) for n in NUMBERS)])
ROW = "shard int, part binary, role string, address string, " + ", ".join(f"{n} long" for n in NUMBERS)


def _parts(words: list[np.ndarray], counts: list[np.ndarray], shards: int) -> list[dict]:
    """Equal sequences added up, and one row for each shard with its part of them."""
    context, key = context_and_key(words)
    (context, *words), counts = summed([context, *words], counts, context & ~LOW | key >> HALF)
    shard = shard_of(context, shards)
    starts = np.flatnonzero(np.diff(shard, prepend=-1))
    return [{"shard": int(shard[start]), "part": packed([w[start:end] for w in words], [c[start:end] for c in counts])}
            for start, end in zip(starts, [*starts[1:], len(shard)], strict=True)]


def _by_shard(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray | None, list[dict]]]:
    """Gathers the parts of each shard from rows sorted by shard; rows that describe
    a table already written are handed on as they are."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, group in groupby(rows, lambda row: row["shard"]):
        parts, files = [], []
        for row in group:
            if row.get("role"):
                files.append(row)
            else:
                parts.append(unpacked(row["part"], width))
        yield shard, np.concatenate(parts, axis=1) if parts else None, files


def _write_table(folder: str, keys: np.ndarray, *values: np.ndarray, width: int = 3) -> str:
    """Writes a table from hashes to rows of values.

    Keys are sorted by their bucket (the low bits of their upper half) and keep only
    their lowest ``width`` bytes, so that with three of them about one absent key in two
    million is taken for a stored one. Each different row of values is kept once. Most
    keys have the commonest row: they stand in a part of their own, which needs no codes.
    """
    code = np.zeros(len(keys), np.int64)
    for column in values:
        coded = pa.array(column).dictionary_encode()
        code = code * len(coded.dictionary) + coded.indices.to_numpy()
        code = pa.array(code).dictionary_encode().indices.to_numpy().astype(np.int64)
    sample = np.zeros(code.max() + 1, np.int64)
    sample[code] = np.arange(len(code))
    rows = np.array([column[sample] for column in values], np.uint64)
    usual = int(np.bincount(code).argmax())
    address = new_file(folder, ".hashes")
    store, path = open_store(address)
    with store.open_output_stream(path) as file:
        file.write(np.array([width, usual, *rows.shape], np.uint64).tobytes() + rows.tobytes())
        for chosen, coded in ((code == usual, False), (code != usual, True)):
            part, codes = keys[chosen], code[chosen].astype(np.min_scalar_type(len(sample) - 1))
            buckets = 1 << (len(part) // BUCKET).bit_length()
            place = part & (np.uint64(buckets - 1) << HALF | np.uint64((1 << 8 * width) - 1))
            order = np.argsort(place)
            place = place[order]
            ends = np.cumsum(np.bincount((place >> HALF).astype(np.int64), minlength=buckets))
            starts = np.concatenate([[0], ends]).astype(np.uint64 if len(part) > LOW else np.uint32)
            file.write(np.array([len(part), buckets, codes.itemsize if coded else 0], np.uint64).tobytes())
            for array in (starts, place.view(np.uint8).reshape(-1, 8)[:, :width], *([codes[order]] if coded else [])):
                file.write(array.tobytes())
    return address


def train_model(docs: DataFrame, text_col: str = "text", folder: str | None = None, order: int = 3) -> SequenceModel:
    """Counts ``docs`` and writes the model's tables to ``folder`` (a new one in the
    session's shared folder by default).

    ``order`` is the length of the longest sequences, two at least: a word is judged by
    the ``order - 1`` words before it. Every sequence of every text counts; null and
    empty texts are documents without words. The tables are cut into as many shards as
    the session has shuffle partitions, so set those in proportion to the corpus.
    Counts are added up in each task before the shuffle, also those of very frequent words.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    spark = docs.sparkSession
    folder = make_folder(folder or scratch_path(spark, "sequence-model"))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = [], 0
        for batch in batches:
            for piece in slices(batch, 0):
                found = list(map(word_hashes, utf8_texts(piece.column(0))))
                texts += found
                size += sum(map(len, found))
                if size >= COUNTED_TOKENS:
                    yield sequences(texts)
                    texts, size = [], 0
        if texts:
            yield sequences(texts)

    def sequences(texts: list[np.ndarray]) -> pa.RecordBatch:
        words = with_previous(texts, order)
        once = np.ones(len(words[0]), np.uint64)
        return pa.RecordBatch.from_pylist(_parts(words, [once, once], shards), pa.schema(PART_ARROW))

    def store(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Writes the sequences of one length and hands on those that are a word shorter."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, columns, rows in _by_shard(batches, length + 2):
                if columns is not None:
                    rows += tables(shard, list(columns[:length]), columns[length:])
                yield pa.RecordBatch.from_pylist(rows, ROW_ARROW)

        def tables(shard: int, words: list[np.ndarray], counts: np.ndarray) -> list[dict]:
            context, key = context_and_key(words)
            (key, context, *words), (seen, times) = summed([key, context, *words], list(counts), key)
            few = np.bincount(np.minimum(seen, 5).astype(np.int64), minlength=6)[1:5].tolist()
            sizes = dict(zip(NUMBERS, [len(key), int(seen.sum()), int(times.sum()), *few], strict=True))
            values = [seen] if length > 1 else [seen, times]
            rows = [{"shard": shard, "role": f"sequences {length}", "address": _write_table(folder, key, *values, width=3 if length > 1 else 4)} | sizes]
            if length > 1:
                kinds = [(seen == n if n < 3 else seen >= n).astype(np.uint64) for n in (1, 2, 3)]
                (context,), totals = summed([context], [seen, *kinds], context)
                rows.append({"shard": shard, "role": f"contexts {length}", "address": _write_table(folder, context, *totals)})
                # A shorter sequence counts once for each word before it; nothing comes before a start.
                seen = np.where(words[1] == START, seen, np.uint64(1))
                rows += _parts(words[1:], [seen, times], shards)
            return rows

        return run

    stored = map_batches(docs.select(named(text_col)), count, "shard int, part binary")
    for length in range(order, 0, -1):
        stored = map_batches(stored.repartition(shards, "shard").sortWithinPartitions("shard"), store(length), ROW)
    files = settled(stored.drop("part"), "sequence-model-files")
    return SequenceModel(order, shards, tuple(r.asDict() for r in files.collect()))


@dataclass(frozen=True)
class SequenceModel:
    """Where the model's tables are; ``files`` has one entry per shard and role."""

    order: int
    shards: int
    files: tuple[dict, ...]

    def total(self, role: str, field: str) -> int:
        return sum(f[field] for f in self.files if f["role"] == role)

    @property
    def tokens(self) -> int:
        """Training tokens, ends of documents included."""
        return self.total("sequences 1", "tokens")

    def discounts(self, role: str) -> np.ndarray:
        """What is taken off counts of 0, 1, 2, and 3 or more (Chen and Goodman's estimates).
        Where a corpus is too small to estimate one, half the count, 1.5 at most."""
        n = [self.total(role, f) for f in ("ones", "twos", "threes", "fours")]
        out = [0.0, 0.5, 1.0, 1.5]
        if n[0] and n[1]:
            scale = n[0] / (n[0] + 2 * n[1])
            for k in (1, 2, 3):
                guess = k - (k + 1) * scale * n[k] / n[k - 1] if n[k - 1] else 0
                out[k] = guess if 0 < guess < k else out[k]
        return np.array(out)

    def find(self, role: str, owners: np.ndarray, keys: np.ndarray, values: int) -> np.ndarray:
        """The ``values`` numbers stored with each key in its owner's shard; zeros if absent."""
        out = np.zeros((values, len(keys)))
        places = {f["shard"]: f["address"] for f in self.files if f["role"] == role}
        shard = shard_of(owners, self.shards)
        order = np.argsort(shard, kind="stable")
        starts = np.flatnonzero(np.diff(shard[order], prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(order)], strict=True):
            asked = order[start:end]
            if address := places.get(int(shard[asked[0]])):
                hit, found = mapped_table(address).find(keys[asked])
                out[:, asked[hit]] = found
        return out

    def score(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each last word's log10 probability after the ``order - 1`` words before it
        (columns as from ``with_previous``), and its training count."""
        discount = self.discounts("sequences 1")
        distinct, total = self.total("sequences 1", "rows"), max(self.total("sequences 1", "total"), 1)
        # Lowest order: how many different words a word follows, smoothed over all words and one unknown.
        seen, times = self.find("sequences 1", *context_and_key(words[-1:]), 2)
        few = [self.total("sequences 1", f) for f in ("ones", "twos")]
        spare = discount[1:] @ [*few, distinct - sum(few)] if distinct else total
        probability = (seen - discount[np.minimum(seen, 3).astype(int)] + spare / (distinct + 1)) / total
        for length in range(2, self.order + 1):
            discount = self.discounts(f"sequences {length}")
            context, key = context_and_key(words[-length:])
            seen, = self.find(f"sequences {length}", context, key, 1)
            total, *kinds = self.find(f"contexts {length}", context, context, 4)
            spare = np.where(total > 0, discount[1:] @ np.array(kinds), 1)
            probability = (seen - discount[np.minimum(seen, 3).astype(int)] + spare * probability) / np.maximum(total, 1)
        return np.log10(probability), times


class Table:
    """A table as ``_write_table`` lays it out."""

    def __init__(self, data: np.ndarray):
        whole = data

        def take(count: int, kind: str) -> np.ndarray:
            """The next numbers, which need not be aligned."""
            nonlocal data
            size = count * np.dtype(kind).itemsize
            found, data = data[:size].view(kind), data[size:]
            return found

        self.width, self.usual, values, different = map(int, take(4, "u8"))
        self.rows = take(values * different, "u8").reshape(values, different)
        self.parts = []
        for _ in range(2):
            size, buckets, code = map(int, take(3, "u8"))
            starts = take(buckets + 1, "u8" if size > LOW else "u4")
            # Four bytes that end with each key's; those of the key are the upper ones.
            keys = np.ndarray(size, "<u4", whole, len(whole) - len(data) - 4 + self.width, (self.width,))
            take(size * self.width, "u1")
            self.parts.append((starts, keys, take(size, f"u{code}") if code else None))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are stored, and the values of those."""
        hit, code = np.zeros(len(keys), bool), np.full(len(keys), self.usual)
        spare = np.uint32(8 * (4 - self.width))
        low = (keys & np.uint64((1 << 8 * self.width) - 1)).astype(np.uint32)
        for starts, stored_keys, codes in self.parts:
            bucket = (keys >> HALF & np.uint64(len(starts) - 2)).astype(np.int64)
            at, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
            left = np.flatnonzero(~hit & (at < end))
            while len(left):
                stored = stored_keys[at[left]] >> spare
                found = left[stored == low[left]]
                hit[found] = True
                if codes is not None:
                    code[found] = codes[at[found]]
                left = left[stored < low[left]]
                at[left] += 1
                left = left[at[left] < end[left]]
        return hit, self.rows[:, code[hit]]


@lru_cache(maxsize=None)
def mapped_table(address: str) -> Table:
    """A table, mapped into memory where the store is a mounted folder, else loaded."""
    store, path = open_store(address)
    if isinstance(store, LocalFileSystem):
        return Table(np.memmap(path, np.uint8, "r"))
    return Table(np.frombuffer(read_bytes(address), np.uint8))


def score_texts(docs: DataFrame, model: SequenceModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns with ``n_tokens`` (words and one end), ``n_known`` (those seen
    in training), ``train_tokens``, ``base_score`` (log10 probability by word counts
    alone, plus a half each), ``score`` (the model's) and ``perplexity``.

    Null and empty texts consist of an end. No shuffle.
    """
    def compute(texts: list[bytes]) -> list[pa.Array]:
        hashed = [word_hashes(t) for t in texts]
        logs, counts = model.score(with_previous(hashed, model.order))
        starts = np.cumsum([0, *map(len, hashed[:-1])])
        norm = model.tokens + 0.5 * (model.total("sequences 1", "rows") + 1)
        sizes = np.array([len(h) for h in hashed])
        scores = np.add.reduceat(logs, starts)
        return [pa.array(x) for x in (sizes, np.add.reduceat((counts > 0).astype(np.int64), starts),
                                      np.full(len(texts), model.tokens),
                                      np.add.reduceat(np.log10((counts + 0.5) / norm), starts), scores,
                                      10 ** (-scores / sizes))]

    longs, doubles = ("n_tokens", "n_known", "train_tokens"), ("base_score", "score", "perplexity")
    fields = T.StructType([*(T.StructField(n, T.LongType()) for n in longs),
                           *(T.StructField(n, T.DoubleType()) for n in doubles)])
    return map_texts(docs, text_col, keep, fields, compute)


def in_training(doc_id: Column, folds: int = 5, held_out: int = 1) -> Column:
    """Whether a document is for training: all but one of ``folds`` parts by the checksum of its id."""
    return F.crc32(F.encode(F.coalesce(doc_id.cast("string"), F.lit("")), "UTF-8")) % folds != held_out
