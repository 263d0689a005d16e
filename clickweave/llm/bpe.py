"""Byte-pair encoding and decoding with an index of pair occurrences.

The distinct words of a slice of documents are laid out as one chain of symbols.
An index maps each adjacent pair to all its positions; merges are applied to all
positions of a pair at once, in ascending rank, and only the lists of the
neighbouring pairs change.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from clickweave.llm.common import map_texts

# What a worker remembers of words and their tokens: two generations of about this many bytes.
REMEMBERED_BYTES = 64 << 20
# What a remembered word takes, and what each of its bytes or characters adds with the tokens made of it.
ENTRY_BYTES, TOKEN_BYTES = 250, 12
# Text encoded together; more of it repeats more words.
SLICE_BYTES = 4 << 20
# Characters of different pieces indexed together, which need about a hundred times as much memory.
INDEXED_CHARACTERS = 1 << 20
# Room for a token id in a key that holds a pair of them.
ID_BITS = 24
# Words of printable ASCII characters and the other letters of Latin-1, which normalising only lower-cases,
# and how the vocabulary's split pattern cuts them then.
PLAIN_WORD = "^[!-~À-ÖØ-öø-ÿ]+$"
PLAIN_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+"


class PairIndexEncoder:
    """Encodes words as the ``tokenizers`` library does with the same file.

    The file must hold a BPE vocabulary with one merge per merged token, an
    end-of-word suffix, a normaliser that lower-cases, and a split that never
    joins characters across white space. Its normaliser and splitter are used as they
    are for words with characters beyond Latin-1's letters.
    """

    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        spec = json.loads(Path(path).read_text())
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # By rank: the two symbols of the pair and the symbol they become.
        self.merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        # The same by symbol: ranks of its pairs with each symbol after it, and with each one before it.
        self.followed: dict[int, dict[int, int]] = defaultdict(dict)
        self.preceded: dict[int, dict[int, int]] = defaultdict(dict)
        for rank, (a, b, _) in enumerate(self.merges):
            self.followed[a][b] = self.preceded[b][a] = rank
        # And by both symbols in one number, in ascending order; the last one matches no pair.
        keys = np.array([a << ID_BITS | b for a, b, _ in self.merges], np.int64)
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = np.append(keys[self.pair_ranks], np.iinfo(np.int64).max)
        if len({merged for *_, merged in self.merges}) != len(pairs):
            raise ValueError("the vocabulary merges different pairs into one token")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_text = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        # The vocabulary writes a byte as one character: printable ones of Latin-1 as they are, others from 256 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted(set(range(256)).difference(printable))
        characters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.byte_of = {ord(c): b for b, c in characters.items()}
        # By byte: its symbol within a piece and at the end of one.
        self.inner, self.last = (np.array([self.ids[characters[b] + end] for b in range(256)]) for end in ("", self.suffix))

    def library_pieces(self, words: list[str]) -> list[list[str]]:
        """The parts of each word that merges may not cross, as the library normalises and splits it."""
        cut: list[list[str]] = [[] for _ in words]
        # Words go through the library together, unless they hold white space beyond ASCII.
        joint = [i for i, w in enumerate(words) if len(w.split()) == 1 and not w[0].isspace() and not w[-1].isspace()]
        for group in [joint, *([i] for i in set(range(len(words))).difference(joint))]:
            text = self.library.normalizer.normalize_str(" ".join(words[i] for i in group))
            ends = accumulate(len(w) + 1 for w in (text.split(" ") if group is joint else [text]))
            at, owners = 0, zip(group, ends, strict=True) if group else iter(())
            for piece, (start, _) in self.library.pre_tokenizer.pre_tokenize_str(text):
                while start >= at:
                    owner, at = next(owners)
                cut[owner].append(piece if piece.isascii() else piece.translate(self.byte_of).encode("latin-1").decode())
        return cut

    def cut_words(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces and special tokens of all words (no ASCII white space inside) in a row, and where each word's
        begin (and the last ends). A word without any has an empty piece."""
        other = pc.invert(pc.match_substring_regex(words, PLAIN_WORD))
        for token in self.special:
            other = pc.or_(other, pc.match_substring(words, token))
        spaced = pc.utf8_rtrim(pc.replace_substring_regex(pc.utf8_lower(words), PLAIN_PIECE, r"\0 "), " ")
        # The library cuts the other words, between special tokens.
        rest = words.filter(other).to_pylist()
        texts = [self.special_text.split(w) for w in rest]
        parts = iter(self.library_pieces([t or " " for some in texts for t in some]))
        lines = []
        for word, some in zip(rest, texts, strict=True):
            tokens = [*self.special_text.findall(word), ""]
            lines.append(" ".join(p for token, _ in zip(tokens, some, strict=True) for p in (*next(parts), token) if p))
        cut = pc.split_pattern(pc.replace_with_mask(spaced, other, pa.array(lines, words.type)), " ")
        return cut.flatten(), cut.offsets.to_numpy()

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Token ids (32-bit, little-endian) of each distinct piece or special token."""
        found = {"": b""} | {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        pieces = [p for p in dict.fromkeys(pieces) if p not in found]
        group = np.cumsum([len(p) for p in pieces], dtype=np.int64) // INDEXED_CHARACTERS
        cuts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(pieces)], strict=False):
            found.update(zip(pieces[start:end], self.merge(pieces[start:end]), strict=True))
        return found

    def merge(self, pieces: list[str]) -> list[bytes]:
        """Token ids of each piece (none empty), by merging pairs in all of them at once."""
        data = np.frombuffer("".join(pieces).encode(), np.uint8)
        ends = np.cumsum(np.asarray(pc.binary_length(pa.array(pieces, pa.large_string()))))
        last = np.zeros(len(data), bool)
        last[ends - 1] = True
        row = np.insert(np.where(last, self.last[data], self.inner[data]), ends, -1)
        symbols: list[int] = row.tolist()
        # Pieces are set apart by -1; merged-away symbols become -2 and are skipped by the links.
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        followed, preceded, none = self.followed, self.preceded, {}
        pairs = row[:-1] << ID_BITS | row[1:]  # negative at the end of a piece
        nearest = np.searchsorted(self.pair_keys[:-1], pairs)
        found = np.flatnonzero(self.pair_keys[nearest] == pairs)
        ranks = self.pair_ranks[nearest[found]]
        order = np.argsort(ranks, kind="stable")
        ranks, found = ranks[order], found[order].tolist()
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
        places = {rank: found[a:b] for rank, a, b in zip(ranks[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(found)], strict=False)}
        active = sorted(places)
        while active:
            rank = heappop(active)
            left, right, merged = self.merges[rank]
            rank_after, rank_before = followed.get(merged, none).get, preceded.get(merged, none).get
            found = places.pop(rank)
            for i in sorted(found) if left == right else found:  # only equal symbols can overlap
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue  # an earlier merge took one of the two
                symbols[i], symbols[j] = merged, -2
                after[i] = k = after[j]
                before[k] = i
                h = before[i]
                new = rank_before(symbols[h])
                if new is not None:
                    if new in places:
                        places[new].append(h)
                    else:
                        places[new] = [h]
                        heappush(active, new)
                new = rank_after(symbols[k])
                if new is not None:
                    if new in places:
                        places[new].append(i)
                    else:
                        places[new] = [i]
                        heappush(active, new)
        row = np.array(symbols)
        ids = row[row >= 0].astype("<u4").tobytes()
        bounds = (4 * np.cumsum(row >= 0)[row == -1]).tolist()
        return [ids[a:b] for a, b in zip([0, *bounds], bounds, strict=False)]

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of each distinct word (no ASCII white space inside)."""
        words = list(words)
        parts, cuts = self.cut_words(pa.array(words, pa.large_string()))
        parts = parts.to_pylist()
        known = self.encode_pieces(parts)
        return {word: np.frombuffer(b"".join(known[p] for p in parts[a:b]), "<u4").tolist()
                for word, a, b in zip(words, cuts, cuts[1:], strict=False)}

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' texts joined by spaces, as the library decodes a vocabulary without a decoder."""
        return " ".join(self.tokens[i] for i in ids)


class WordMemory:
    """What a function returns for words, remembered for the frequent ones.

    ``look_up`` fills the memory for a set of words and returns a mapping that
    has them all. Words unused for two generations are forgotten. A generation ends
    when its words and results fill ``limit`` bytes, so that texts without spaces,
    which are one long word each, take no more memory than others.
    """

    def __init__(self, compute, limit: int = REMEMBERED_BYTES) -> None:
        self.compute, self.limit, self.filled = compute, limit, 0
        self.recent: dict[bytes | str, object] = {}
        self.older: dict[bytes | str, object] = {}

    def look_up(self, words: set) -> dict:
        if self.filled > self.limit:
            self.recent, self.older, self.filled = {}, self.recent, 0
        missing = words - self.recent.keys()
        self.filled += ENTRY_BYTES * len(missing) + TOKEN_BYTES * sum(map(len, missing))
        if self.older:
            back = missing & self.older.keys()
            self.recent.update((w, self.older[w]) for w in back)
            missing -= back
        if missing:
            self.recent.update(self.compute(missing))
        return self.recent


def distinct_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of the texts, which of them each word in turn is, and where
    each text's words begin (and the last ends).

    Words lie between ASCII white space, with A-Z lower-cased unless the text may hold a special token.
    """
    lowered = pa.array([t if b"<|" in t else t.lower() for t in texts], pa.large_string())
    split = pc.ascii_split_whitespace(lowered)
    words = split.flatten().dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), split.offsets.to_numpy()


def laid_out(parts: pa.Array, order: np.ndarray, bounds: np.ndarray) -> list[memoryview]:
    """Each text's ``parts`` (long binary) in a row, where ``order`` names the part of every word."""
    _, ends, data = parts.take(pa.array(order)).buffers()
    places = np.frombuffer(ends, np.int64, len(order) + 1)[bounds] if len(order) else np.zeros(len(bounds), np.int64)
    data = memoryview(data or b"")
    return [data[start:end] for start, end in zip(places, places[1:], strict=False)]


def grouped(parts: pa.Array, order: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The ``parts`` (long binary) that ``order`` names, joined from each bound to the next."""
    joined = parts.take(pa.array(order))
    ends = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(joined)))]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends[bounds]), joined.buffers()[2]])


def totals(counts: np.ndarray, order: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the ``counts`` that ``order`` names, from each bound to the next."""
    return np.diff(np.concatenate([[0], np.cumsum(counts[order])])[bounds])


@lru_cache(maxsize=2)
def worker_memory(path: str) -> tuple[PairIndexEncoder, WordMemory, list[pa.Array]]:
    """One encoder per worker process, with the ids of frequent pieces, and each token's id and decoded text.

    Words share most of their pieces: "end", "end." and "end," need one encoding of "end"."""
    encoder = PairIndexEncoder(path)
    every = range(max(encoder.tokens) + 1)
    rendered = [[b"%d " % i for i in every], [encoder.tokens.get(i, "").encode() + b" " for i in every]]
    return encoder, WordMemory(encoder.encode_pieces), [pa.array(r, pa.large_binary()) for r in rendered]


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by spaces) and ``decoded_sha256`` (of the text decoded from them).

    Null and empty texts have no tokens. Rows are independent, there is no
    shuffle, and other columns are ignored.
    """
    fields = T.StructType([T.StructField("n_tokens", T.LongType(), False), T.StructField("ids_sha256", T.StringType(), False),
                           T.StructField("decoded_sha256", T.StringType(), False)])

    def compute(texts: list[bytes]) -> list[pa.Array]:
        encoder, memory, rendered = worker_memory(tokenizer_file)
        words, order, bounds = distinct_words(texts)
        parts, cuts = encoder.cut_words(words)
        parts = parts.dictionary_encode()
        different, parts = parts.dictionary.to_numpy(zero_copy_only=False).tolist(), parts.indices.to_numpy()
        known = memory.look_up(set(different))
        found = [known[p] for p in different]
        counts = np.array([len(i) // 4 for i in found], np.int64)
        ids, ends = np.frombuffer(b"".join(found), "<u4"), np.concatenate([[0], np.cumsum(counts)])
        digests = []
        for tokens in rendered:
            whole = grouped(grouped(tokens, ids, ends), parts, cuts)
            # Every token ends with a space, which the last one of a text loses.
            digests.append(pa.array([sha256(t[:-1]).hexdigest() for t in laid_out(whole, order, bounds)], pa.string()))
        return [pa.array(totals(totals(counts, parts, cuts), order, bounds)), *digests]

    return map_texts(docs, text_col, [id_col], fields, compute, SLICE_BYTES)
