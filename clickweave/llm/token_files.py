"""Token ids of a corpus in binary files that serve single documents fast.

A shard holds documents in ascending id order. Each document's ids (32-bit,
little-endian) are one zstandard frame, compressed with a dictionary that all
shards share, so that short documents compress well and still open on their own.

Layout of a shard: the frames; then the arrays ``doc_ids`` (int64), ``has_id``
(uint8), ``tokens`` (uint64, ids before each document and in all) and ``frames``
(uint64, where each frame starts and the last one ends); then ``FOOTER``: number
of documents, first 8 bytes of the dictionary's SHA-256 (zeros without one), magic.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickweave.llm.bpe import WordMemory, distinct_words, laid_out
from clickweave.llm.common import map_batches, named, settled, slices, utf8_texts
from clickweave.llm.store import make_folder, new_file, open_store, read_bytes, write_bytes
from clickweave.session import scratch_path

FOOTER = "<Q8s8s"
MAGIC = b"CWTOKEN1"
LEVEL = 3
# The compression dictionary is fitted on about this many documents, or more of each where
# there are fewer, in pieces of this many bytes. It affects file size only, never content.
SAMPLE_DOCUMENTS, SAMPLE_BYTES, DICTIONARY_BYTES = 2_000, 4_000, 64_000
# Words are split before closing ASCII punctuation, but for the characters that bracket special tokens.
STEM_AND_MARKS = r"""(?s)^(?P<stem>.*[0-9A-Za-z])(?P<marks>[!"#$%&'()*+,\-./:;=?@\[\\\]^_`{}~]+)$"""
# Text encoded together; more of it repeats more words.
SLICE_BYTES = 16 << 20
# Words of letters encoded in one call as one text.
LINE_WORDS = 200


class WordEncoder:
    """Encodes words with the ``tokenizers`` library, many in one call, to little-endian 32-bit ids."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.no_truncation()
        self.library.no_padding()
        # Which tokens end a piece of a word. Without an end-of-word suffix none is known to.
        suffix = getattr(self.library.model, "end_of_word_suffix", None)
        vocabulary = self.library.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word (no white space inside).

        Words of letters are one piece each, so they are encoded in lines of many and the line's
        ids are cut behind each closing token. Where these are not as many as the words, as with letters that
        the library takes apart, the line's words are encoded one by one, like all other words.
        """
        found, single, plain = {}, [], []
        for word in words:
            (plain if word.isalpha() else single).append(word)
        lines = [plain[at:at + LINE_WORDS] for at in range(0, len(plain), LINE_WORDS)]
        for line, encoded in zip(lines, self._ids([" ".join(line) for line in lines]), strict=True):
            ends = 4 * np.flatnonzero(self.closing[np.frombuffer(encoded, "<u4")]) + 4
            if len(ends) == len(line) and ends[-1] == len(encoded):
                ends = ends.tolist()
                found.update(zip(line, [encoded[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))
            else:
                single += line
        found.update(zip(single, self._ids(single), strict=True))
        return found

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _worker_memory(tokenizer_file: str) -> WordMemory:
    """The ids of frequent words, remembered by each worker process."""
    return WordMemory(WordEncoder(tokenizer_file).encode)


def token_bytes(texts: list[bytes], tokenizer_file: str, end_id: int) -> list[bytes]:
    """Each text's ids and ``end_id``, as little-endian 32-bit integers.

    The vocabulary never joins characters across white space, so a text's ids are its
    words' ids in a row. Each different word is encoded once, without its closing
    punctuation, which the vocabulary never joins to a letter or digit and by which alone
    many words differ.
    """
    words, order, bounds = distinct_words(texts)
    parts = pc.extract_regex(words, STEM_AND_MARKS)
    stems, marks = (pc.struct_field(parts, name) for name in ("stem", "marks"))
    split = pc.is_valid(parts)
    coded = pa.concat_arrays([pc.if_else(split, stems, words), pc.if_else(split, marks, "")]).dictionary_encode()
    different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    known = _worker_memory(tokenizer_file).look_up(set(different))
    ids = pa.array([known[p] for p in different], pa.large_binary()).take(coded.indices)
    whole = pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], pa.scalar(b"", pa.large_binary()))
    end = struct.pack("<I", end_id)
    return [b"".join((found, end)) for found in laid_out(whole, order, bounds)]


def train_dictionary(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str,
                     id_col: str, text_col: str) -> str | None:
    """Fits the shared dictionary on about ``SAMPLE_DOCUMENTS`` documents of any length, drawn by hash,
    and saves it in ``folder``; returns its address, None if the corpus is too small to fit one.

    Long documents give their beginnings, so that the sample stays bounded."""
    text, count = named(text_col), max(docs.count(), 1)
    share = min(1.0, SAMPLE_DOCUMENTS / count)
    most = SAMPLE_BYTES * SAMPLE_DOCUMENTS // min(count, SAMPLE_DOCUMENTS)
    sample = (docs.where(F.pmod(F.xxhash64(named(id_col)), F.lit(1 << 40)) < int(share * (1 << 40)))
              .where(F.octet_length(text) > 0)
              .select(F.substring(text, 1, most).alias("text")).limit(2 * SAMPLE_DOCUMENTS).collect())
    ids = token_bytes([r["text"].encode() for r in sample], tokenizer_file, end_id)
    if sum(map(len, ids)) < 10 * DICTIONARY_BYTES:
        return None
    pieces = [i[at:at + SAMPLE_BYTES] for i in ids for at in range(0, len(i), SAMPLE_BYTES)]
    data = zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    address = f"{folder}/{sha256(data).hexdigest()}.dictionary"
    write_bytes(address, data)
    return address


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every text, appends ``end_id`` and writes shards to ``folder`` (a new
    one in the session's shared folder by default) in ascending id order.

    Returns the manifest: ``shard``, ``address``, ``dictionary``, ``documents``, ``tokens``
    and ``start``, the tokens in earlier shards. Null texts are empty; rows without an
    id come first; repeated rows are written each. An empty table has no shards.
    """
    folder = make_folder(folder or scratch_path(docs.sparkSession, "token-files"))
    dictionary = train_dictionary(docs, tokenizer_file, end_id, folder, id_col, text_col)
    ordered = (docs.select(named(id_col).cast("long").alias("id"), named(text_col).alias("text"))
               .repartitionByRange(F.col("id").asc_nulls_first())
               .sortWithinPartitions(F.col("id").asc_nulls_first())
               .withColumn("shard", F.spark_partition_id().cast("long")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prior, digest = _dictionary(dictionary)
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=prior).compress
        ids, tokens, frames, shard = [], [0], [0], None
        address = new_file(folder, ".tokens")
        store, path = open_store(address)
        with store.open_output_stream(path) as file:
            for batch in batches:
                for piece in slices(batch, 1, SLICE_BYTES):
                    shard = shard if shard is not None else piece.column(2)[0].as_py()
                    ids += piece.column(0).to_pylist()
                    for data in token_bytes(utf8_texts(piece.column(1)), tokenizer_file, end_id):
                        frame = compress(data)
                        file.write(frame)
                        tokens.append(tokens[-1] + len(data) // 4)
                        frames.append(frames[-1] + len(frame))
            file.write(np.array([i or 0 for i in ids], "<i8").tobytes())
            file.write(np.array([i is not None for i in ids], "u1").tobytes())
            file.write(np.array(tokens, "<u8").tobytes() + np.array(frames, "<u8").tobytes())
            file.write(struct.pack(FOOTER, len(ids), digest, MAGIC))
        if ids:
            yield pa.RecordBatch.from_pylist([{"shard": shard, "address": address, "dictionary": dictionary,
                                               "documents": len(ids), "tokens": tokens[-1]}])

    schema = "shard long, address string, dictionary string, documents long, tokens long"
    manifest = settled(map_batches(ordered, write, schema), "token-manifest")
    # One row per shard: few enough for one running total.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def _dictionary(address: str) -> tuple[zstandard.ZstdCompressionDict | None, bytes]:
    if not address:
        return None, bytes(8)
    data = read_bytes(address)
    return zstandard.ZstdCompressionDict(data), sha256(data).digest()[:8]


@dataclass
class TokenShard:
    """A shard opened for reading; documents load one at a time."""

    address: str
    dictionary: str = ""

    def __post_init__(self) -> None:
        store, path = open_store(self.address)
        self.file = store.open_input_file(path)
        prior, digest = _dictionary(self.dictionary)
        end = self.file.size() - struct.calcsize(FOOTER)
        n, stored, magic = struct.unpack(FOOTER, self.file.read_at(struct.calcsize(FOOTER), end))
        if magic != MAGIC or stored != digest:
            raise ValueError(f"{self.address} is not a token shard of this dictionary")
        index = self.file.read_at(25 * n + 16, end - 25 * n - 16)
        self.doc_ids = np.frombuffer(index, "<i8", n)
        self.has_id = np.frombuffer(index, "u1", n, 8 * n)
        self.tokens = np.frombuffer(index, "<u8", n + 1, 9 * n)
        self.frames = np.frombuffer(index, "<u8", n + 1, 17 * n + 8)
        self.decompress = zstandard.ZstdDecompressor(dict_data=prior).decompress

    def __len__(self) -> int:
        return len(self.doc_ids)

    def document(self, i: int) -> np.ndarray:
        """The ids of the shard's i-th document, reading only its frame."""
        start, end = int(self.frames[i]), int(self.frames[i + 1])
        return np.frombuffer(self.decompress(self.file.read_at(end - start, start)), "<u4")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``, each read from its own frame."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(row["address"], row["dictionary"])
                sums = [crc32(shard.document(i)) for i in range(len(shard))]
                starts = shard.tokens.astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids, mask=shard.has_id == 0), pa.array(starts[:-1] + row["start"]),
                     pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # As many tasks as shards: the rows are tiny, the files they name are not.
    spread = manifest.select("address", "dictionary", "start").repartition(max(1, manifest.count()))
    return map_batches(spread, read, "doc_id long, start long, n_tokens long, ids_crc32 long")
