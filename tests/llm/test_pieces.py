"""Sentence pieces against the sentencepiece library, and the memory that encoders share."""

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from clickweave.llm.bpe import WordMemory
from clickweave.llm.pieces import PrefixEncoder, encode_and_decode


@pytest.fixture(scope="session")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_prefix_table_gives_the_library_s_pieces(model):
    encoder = PrefixEncoder(model)
    dice = random.Random(5)
    texts = ["".join(dice.choices("aab bcdethe in  g.,'\"é\n\t_²1中文▁ﬁ①😀", k=dice.randint(0, 30))) for _ in range(3000)]
    texts += ["x" * 20_000, " " * 3000, "中" * 5000, "<s> </s> <0x41>", "", "\n", "\x01\x02"]
    for text, ids, decoded in zip(texts, *encoder.encode_texts(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == (expected := encoder.library.encode(text)), text
        assert bytes(decoded[1:]).decode() == encoder.library.decode(expected), text


def test_whole_documents_round_trip(odd_docs, model):
    library = SentencePieceProcessor(model_file=model)
    rows = encode_and_decode(odd_docs, model).collect()
    expected = []
    for doc in odd_docs.collect():
        ids = library.encode(doc.text or "", add_bos=True, add_eos=True)
        digests = (hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), library.decode(ids).encode()))
        expected.append((doc.doc_id, len(ids), *digests))
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))
    assert encode_and_decode(odd_docs.limit(0), model).count() == 0


def test_long_words_fill_the_memory_by_their_bytes():
    memory = WordMemory(lambda words: {w: w * 2 for w in words}, limit=1_000_000)
    most = 0
    for i in range(300):
        word = f"{i:03}" * 1000
        assert memory.look_up({word, "again"})[word] == word * 2
        most = max(most, sum(3 * len(w) for part in (memory.recent, memory.older) for w in part))
    assert most < 2_500_000 and "again" in memory.recent
