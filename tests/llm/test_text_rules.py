"""Personal data, repetition and byte pairs against plain versions."""

import hashlib
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickweave.llm.bpe import PairIndexEncoder, encode_and_decode
from clickweave.llm.personal_data import find_personal_data, summarise_spans
from clickweave.llm.repetition import drop_repetitive, judge_repetition, longest_repeats


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    def digits(value):
        return re.sub("[^0-9]", "", value)

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)]
    found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern, ok) in enumerate(kinds)
             for m in re.finditer(pattern, text or "") if ok(m[0])]
    return [s for *_, s in sorted(found)]


# Made up for this test; no real person's data.
PRIVATE = ["😀 ann@mail.example.com_bob@x.example y", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.0255", "+1 (988) 555-2485, +12",
           "4111 1111 1111 1111 and 4111-1111-1111-1112é4111111111111111", "a@a" + ".a" * 9000, "1" * 9000, "x@y.z " * 700,
           "my iban DE89 3704 0044 0532 0130 00 AND DE88370400440532013000", "phone 555 123 4567 but part 555 123 4567",
           "@a.b +a 1. 2.3.4.5@c"]


def test_base_spans_match_plain_patterns(spark, odd_docs):
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    for frame in (docs, odd_docs):
        texts = {r.doc_id: r.text for r in frame.collect()}
        rows = summarise_spans(find_personal_data(frame)).collect()
        assert len(rows) == frame.count()
        for row in rows:
            expected = plain_spans(texts[row.doc_id])
            assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
            assert set(expected) <= set(row.spans.split(",")) and row.n_email == sum(s[0] == "e" for s in expected)
    assert find_personal_data(odd_docs.limit(0)).count() == 0


def test_check_digits_and_context_decide_on_further_spans(spark):
    docs = spark.createDataFrame(list(enumerate(PRIVATE[7:9])), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in summarise_spans(find_personal_data(docs)).collect()}
    assert spans == {0: "iban:8:35", 1: "local_phone:6:18,local_phone:28:40"}


def test_account_numbers_end_where_their_country_ends_them(spark):
    # Published example numbers in sentences made up for this test.
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201",
               "PL61 1090 1014 0000 0712 1981 2874", "NO93 8601 1117 947", "DE89370400440532013000"]
    texts = [f"pay {n}{after}" for n in numbers for after in (" EUR 50", " 1000 EUR", " BIC ABCD", ".", "")]
    texts += ["pay " + " ".join(numbers), f"pay AB12 {numbers[0]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "iban"]
             for r in find_personal_data(docs).collect()}
    assert found == {i: [n for n in numbers if n in text] for i, text in enumerate(texts)}


def test_longest_repeats_by_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(150):
        n = int(rng.integers(1, 40))
        doc, word = np.sort(rng.integers(0, 3, n)), rng.integers(0, 3, n)

        def shared(i, j):
            length = 0
            while max(i, j) + length < n and doc[i] == doc[i + length] == doc[j + length] == doc[j] and word[i + length] == word[j + length]:
                length += 1
            return length

        assert longest_repeats(doc, word).tolist() == [max([0, *(shared(i, j) for j in range(n) if j != i)]) for i in range(n)]


def test_repetition_measures_and_verdicts(spark, odd_docs):
    fresh = " ".join(f"w{i}" for i in range(200))
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [fresh, "w " * 49, fresh + "\n" + (passage + "\n") * 9, "# | é\n\n# | é \n# | é", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in judge_repetition(docs, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert rows[i][1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                len(lines) - len(set(lines)), len(repeated))
    assert [rows[i].base_failed for i in range(5)] == [False, True, True, True, True]
    # Nine copies of a passage fail on windows; two copies that make up half the text only on covered words.
    halves = spark.createDataFrame([(1, f"{passage} {fresh[:190]} {passage}", "x"), (2, fresh, None)], "doc_id long, text string, kept string")
    row = judge_repetition(halves.where("doc_id = 1"), ["doc_id"]).first()
    assert row.longest_repeat == 40 and row.n_covered_words == 80 and not row.kept
    assert [tuple(r) for r in drop_repetitive(halves).collect()] == [(2, fresh, None)]
    assert judge_repetition(odd_docs, odd_docs.columns).count() == odd_docs.count()
    assert drop_repetitive(odd_docs.limit(0)).count() == 0


TEXTS = ["a<|endoftext|>b <|ENDOFTEXT|> <|endoftext|>", "'S it's o'clock aaaaaaa 'LL we've", "İstanbul ΣΑΣ é ́x    a\x1cb\x00 ",
         "😀👍🏽 日本語 ﬁ ½ 12٣", " \t\n", "x" * 5000, "<|startoftext|", "K Å ǅ a­b    c d", "", "thentionre, thentionre."]


def test_byte_pairs_match_the_library(spark, vocabulary, odd_docs):
    library = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for frame in (docs, odd_docs):
        texts = {r.doc_id: r.text or "" for r in frame.collect()}
        rows = encode_and_decode(frame, vocabulary).collect()
        assert len(rows) == frame.count()
        for row in rows:
            ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
            assert row.n_tokens == len(ids)
            assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
            assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert encode_and_decode(odd_docs.limit(0), vocabulary).count() == 0


@pytest.mark.parametrize("text", ["aaaa", "banana banana", "the theme of thethe"])
def test_merges_apply_to_all_places_of_a_pair(vocabulary, text):
    encoder, library = PairIndexEncoder(vocabulary), Tokenizer.from_file(vocabulary)
    found = encoder.encode_words(text.split())
    assert [i for w in text.split() for i in found[w]] == library.encode(text, add_special_tokens=False).ids


def test_only_unusual_words_are_cut_by_the_library(vocabulary, monkeypatch):
    encoder, library = PairIndexEncoder(vocabulary), Tokenizer.from_file(vocabulary)
    plain = ["Été's,", "naïve-ÇA!", "ÿß9", "x'll", "--'s", "the"] + [f"w{i}tion" for i in range(50)]
    unusual = ["Łódź", "e\u0301", "µm", "中文", "a<|endoftext|>é", "\xa0"]
    cut = []
    by_library = encoder.library_pieces
    monkeypatch.setattr(encoder, "library_pieces", lambda words: cut.extend(words) or by_library(words))
    monkeypatch.setattr("clickweave.llm.bpe.INDEXED_CHARACTERS", 20)  # so that several groups of pieces are merged
    found = encoder.encode_words(plain + unusual)
    assert found == {w: library.encode(w, add_special_tokens=False).ids for w in plain + unusual}
    assert cut == [*unusual[:4], "a", "é", "\xa0"]
