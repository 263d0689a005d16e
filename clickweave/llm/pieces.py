"""SentencePiece encoding and decoding through a table of prefixes.

Merging pairs by score gives every prefix of a text one encoding, so each prefix
has one last piece. An automaton finds the pieces that end at a character; the last
one is the piece that fits behind the last piece of the prefix before it. Two
pieces fit if merging their joint text gives back the two. The pieces of the
whole text are then read off the table from its end.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from clickweave.llm.bpe import grouped, laid_out
from clickweave.llm.common import map_texts

SPACE = "▁"
# Pairs of pieces whose fit a worker remembers.
REMEMBERED_PAIRS = 1 << 20
# Text encoded together; more of it repeats more words.
SLICE_BYTES = 16 << 20


class PrefixEncoder:
    """Encodes and decodes as the ``sentencepiece`` library does with the same model.

    The model must be of the merging kind with byte fallback, without pieces of the user's own,
    and its pieces may hold spaces only in front and no line feed. The library
    normalises the text.
    """

    def __init__(self, path: str) -> None:
        self.library = library = SentencePieceProcessor(model_file=path)
        everything = range(library.get_piece_size())
        ordinary = [i for i in everything if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): i for i in ordinary}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {bytes([int(library.id_to_piece(i)[1:-1], 16)]): i for i in everything if library.is_byte(i)}
        if len(self.byte_ids) != 256 or any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError("the model lacks byte fallback or has pieces that reach across words")
        if any(c not in self.ids for p in self.ids for c in p):
            raise ValueError("the model has pieces with characters that are no pieces themselves")
        if len(self.ids) >= 1 << 16:
            raise ValueError("the model has too many pieces")
        # Marks that no piece holds right after a letter or digit: words may be cut there.
        held = {b for p in self.ids for a, b in zip(p, p[1:], strict=False) if a.isascii() and a.isalnum()}
        closing = re.escape("".join(c for c in punctuation if c not in held))
        self.stem_and_marks = f"(?s)^(?P<stem>.*[0-9A-Za-z])(?P<marks>[{closing}]+)$"
        # The table names pieces by their place in this list; 0 stands for no piece.
        self.pieces = ["", *self.ids]
        self.endings = Automaton()
        for number, piece in enumerate(self.pieces[1:], 1):
            self.endings.add_word(piece, (number, len(piece)))
        self.endings.make_automaton()
        self.fitting: dict[int, bool] = {}
        # By number: a piece's ids and what they decode to, and its length in characters.
        self.contents = [([], b""), *(([i], p.replace(SPACE, " ").encode()) for p, i in self.ids.items())]
        self.lengths = np.array([1, *map(len, self.ids)])
        self.strange: dict[str, int] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging neighbours in the order of their scores, leftmost first."""
        parts: list[str] = list(text)
        score = self.scores.get
        never = -np.inf
        found = [score(a + b, never) for a, b in zip(parts, parts[1:], strict=False)]
        while found and (best := max(found)) > never:
            i = found.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del found[i]
            if i:
                found[i - 1] = score(parts[i - 1] + parts[i], never)
            if i < len(found):
                found[i] = score(parts[i] + parts[i + 1], never)
        return parts

    def fits(self, pair: int) -> bool:
        """Whether two pieces (numbers in 16 bits each) stay apart when their joint text is merged."""
        if len(self.fitting) >= REMEMBERED_PAIRS:
            self.fitting.clear()
        parts = [self.pieces[n] for n in (pair >> 16, pair & 0xFFFF) if n]
        self.fitting[pair] = fit = self.merged("".join(parts)) == parts
        return fit

    def cut(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the pieces of all words (without line feeds) in a row, and where each word's begin.

        Characters beyond the vocabulary get numbers of their own, after all pieces.
        """
        chain = "\n".join(words) + "\n"
        last = [0] * len(chain)  # piece of the prefix that ends with each character
        known = self.fitting.get
        for end, (piece, length) in self.endings.iter(chain):
            if not last[end]:
                # Nothing merges with a line feed or another character that no piece holds, so it counts as no piece.
                pair = last[end - length] << 16 | piece
                fit = known(pair)
                if self.fits(pair) if fit is None else fit:
                    last[end] = piece
        ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
        table = np.array(last)
        separate = np.zeros(len(chain), bool)
        separate[ends] = True
        for at in np.flatnonzero((table == 0) & ~separate):
            table[at] = self.number(chain[at])
        # All words are read off from their ends at once, a piece each time.
        at, left, read = ends - 1, np.arange(len(words)), []
        while len(left := left[(at[left] >= 0) & ~separate[at[left]]]):
            read.append((left, table[at[left]]))
            at[left] -= self.lengths[read[-1][1]]
        counts = np.zeros(len(words), np.int64)
        for owner, _ in read:
            counts[owner] += 1
        bounds = np.concatenate([[0], np.cumsum(counts)])
        numbers = np.zeros(bounds[-1], np.int64)
        for turn, (owner, piece) in enumerate(read, 1):
            numbers[bounds[owner + 1] - turn] = piece
        return numbers, bounds

    def number(self, character: str) -> int:
        """The number of a character beyond the vocabulary, which stands for its bytes."""
        if character not in self.strange:
            self.strange[character] = len(self.contents)
            self.contents.append(([self.byte_ids[bytes([b])] for b in character.encode()], character.encode()))
            self.lengths = np.append(self.lengths, 1)
        return self.strange[character]

    def encode_texts(self, texts: list[str]) -> tuple[list[memoryview], list[memoryview]]:
        """Each text's ids (4 bytes each, little-endian) and the text decoded from them, with a space in front."""
        # Words keep the spaces before them. A character that no text holds sets them apart, also from line feeds.
        mark = next(c for c in map(chr, range(1, 0xD800)) if c not in f"\n{SPACE}" and not any(c in t for t in texts))
        texts = [self.library.normalize(t).replace(SPACE, mark + SPACE).replace(SPACE + mark, SPACE)
                 .replace("\n", f"{mark}\n{mark}") for t in texts]
        split = pc.split_pattern(pa.array(texts, pa.large_string()), mark)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        # Words differ most by closing marks, which no piece joins to a letter or digit.
        cut = pc.extract_regex(words, self.stem_and_marks)
        found = pc.is_valid(cut)
        stems, marks = (pc.if_else(found, pc.struct_field(cut, name), other) for name, other in (("stem", words), ("marks", "")))
        parts = pa.concat_arrays([stems, marks]).dictionary_encode()
        line_feed = self.number("\n")
        numbers, bounds = self.cut([p.replace("\n", "") for p in parts.dictionary.to_pylist()])
        out = []
        for i in (0, 1):
            contents = pa.array([np.array(c[0], "<u4").tobytes() if i == 0 else c[1] for c in self.contents], pa.large_binary())
            made = grouped(contents, numbers, bounds)
            made = pc.if_else(pc.equal(parts.dictionary, "\n"), contents[line_feed], made).take(parts.indices)
            whole = pc.binary_join_element_wise(made[:len(words)], made[len(words):], pa.scalar(b"", pa.large_binary()))
            out.append(laid_out(whole, coded.indices.to_numpy(), split.offsets.to_numpy()))
        return out[0], out[1]


@lru_cache(maxsize=2)
def worker_encoder(path: str) -> PrefixEncoder:
    """One encoder per worker process."""
    return PrefixEncoder(path)


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_tokens`` (begin and end included), ``ids_sha256`` (of the
    ids as little-endian 32-bit integers) and ``decoded_sha256`` (of the text decoded from them).

    Null and empty texts have a begin and an end only. Texts of any length, with or
    without spaces, take time in proportion to their length. Rows are independent, also
    repeated ones, there is no shuffle, and other columns are ignored.
    """
    fields = T.StructType([T.StructField("n_tokens", T.LongType(), False), T.StructField("ids_sha256", T.StringType(), False),
                           T.StructField("decoded_sha256", T.StringType(), False)])

    def compute(texts: list[bytes]) -> list[pa.Array]:
        encoder = worker_encoder(model_file)
        begin, end = (np.array([i], "<u4").tobytes() for i in (encoder.library.bos_id(), encoder.library.eos_id()))
        ids, decoded = encoder.encode_texts([t.decode() for t in texts])
        return [pa.array([len(i) // 4 + 2 for i in ids], pa.int64()),
                pa.array([sha256(b"".join((begin, i, end))).hexdigest() for i in ids]),
                pa.array([sha256(t[1:]).hexdigest() for t in decoded])]

    return map_texts(docs, text_col, [id_col], fields, compute, SLICE_BYTES)
