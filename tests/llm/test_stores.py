"""Mixing, token files, the language model, web archives and the URL filter."""

import base64
import gzip
import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickweave.llm import jobs, warc
from clickweave.llm.kneser_ney import END, START, in_training, packed, score_texts, train_model, unpacked, word_hashes
from clickweave.llm.mixing import choose_mix, lay_out, mix_sources
from clickweave.llm.token_files import TokenShard, WordEncoder, read_token_files, write_token_files
from clickweave.llm.url_filter import judge_urls, lexical_features, longest_rule, train_url_model, url_parts, with_shares


def source_docs(spark):
    sizes = {"a": 400, "b": 60, "c": 20}
    return spark.createDataFrame([(i * 10 + ord(s), s, "w " * (5 + i % 7)) for s, n in sizes.items() for i in range(n)],
                                 "doc_id long, source string, text string")


def test_exponent_is_the_flattest_within_the_limits(spark):
    sources = spark.createDataFrame([(800,), (150,), (50,)], "tokens long")
    mix = choose_mix(sources, max_passes=2.0)
    assert math.isclose((800 / 50) ** (1 - mix.exponent), 2.0, rel_tol=1e-6)
    assert choose_mix(sources, max_passes=1e9).exponent == 0.0
    target = 0.8
    mix = choose_mix(sources, max_passes=1e9, target_entropy=target)
    weights = [(t / 1000) ** mix.exponent / mix.norm for t in (800, 150, 50)]
    assert math.isclose(-sum(w * math.log(w) for w in weights), target, rel_tol=1e-6)
    assert choose_mix(sources, budget=5000, max_passes=2.0).budget == 2000


@pytest.mark.parametrize("budget", [None, 1500])
def test_documents_are_drawn_to_the_weights_and_within_budget(spark, budget):
    docs = source_docs(spark)
    rows = mix_sources(docs, budget=budget, max_passes=3.0, block_tokens=500).collect()
    size = {r.doc_id: len(r.text.split()) + 1 for r in docs.collect()}
    drawn, weight = Counter(), {}
    for r in rows:
        drawn[r.document.source] += size[r.document.doc_id]
        weight[r.document.source] = r.source_weight
    assert math.isclose(sum(weight.values()), 1, rel_tol=1e-9)
    total = budget or sum(drawn.values())
    for source, tokens in drawn.items():
        assert abs(tokens - weight[source] * total) <= 20
        assert budget is None or tokens <= round(weight[source] * budget)
    assert len({(r.document.doc_id, r.copy) for r in rows}) == len(rows)
    if budget is None:
        assert {r.document.doc_id for r in rows} == set(size)
    blocks = Counter()
    for r in rows:
        blocks[r.block] += size[r.document.doc_id]
    assert max(blocks.values()) < 2 * 500 + 200


def test_mixing_odd_documents_keeps_them_all(odd_docs):
    laid = lay_out(odd_docs, max_passes=1.0)
    assert laid.columns == odd_docs.columns and sorted(map(str, laid.collect())) == sorted(map(str, odd_docs.collect()))
    assert lay_out(odd_docs.limit(0)).count() == 0


def test_token_files_hold_what_the_library_encodes(spark, odd_docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame([(3 * i, f"text number {i} " * (i % 9)) for i in range(400)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in docs.collect()}
    manifest = write_token_files(docs, vocabulary, 2)
    rows = {r.doc_id: r for r in read_token_files(manifest).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = [*library.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        row = rows[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    first = manifest.orderBy("shard").first()
    shard = TokenShard(first.address, first.dictionary)
    assert shard.document(4).tolist()[:-1] == library.encode(texts[int(shard.doc_ids[4])], add_special_tokens=False).ids
    assert read_token_files(write_token_files(odd_docs, vocabulary, 2)).count() == odd_docs.count()
    assert read_token_files(write_token_files(odd_docs.limit(0), vocabulary, 2)).count() == 0


def test_words_of_letters_are_encoded_in_few_texts(vocabulary, monkeypatch):
    encoder, library = WordEncoder(vocabulary), Tokenizer.from_file(vocabulary)
    plain = [a + b + c for a in "abcdefgh" for b in ("ou", "é", "ÇA", "ß", "中") for c in ("", "tion", "Łn", "s")]
    # The library takes the first two letters apart: one into a letter and a point, one into a letter and a dot above.
    strange = ["\ufb2ba", "İstanbul", "it's", "x1", "...", "😀"]
    texts = []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda some: texts.extend(some) or ids(some))
    for words, most in ((plain, 1), (plain + strange, 200)):
        texts.clear()
        found = {w: np.frombuffer(i, "<u4").tolist() for w, i in encoder.encode(words).items()}
        assert found == {w: library.encode(w, add_special_tokens=False).ids for w in words}
        assert len(texts) <= most


def test_long_documents_get_a_shared_dictionary(spark, vocabulary):
    rng = np.random.default_rng(5)
    words = np.array([f"{a}{b}" for a in ("over", "under", "water", "house") for b in ("night", "line", "fall", "work", "hold")])
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words, 8_000))) for i in range(40)], "doc_id long, text string")
    manifest = write_token_files(docs, vocabulary, 2)
    assert manifest.where("dictionary is null").count() == 0
    library = Tokenizer.from_file(vocabulary)
    expected = {r.doc_id: zlib.crc32(np.array([*library.encode(r.text, add_special_tokens=False).ids, 2], "<u4").tobytes())
                for r in docs.collect()}
    assert {r.doc_id: r.ids_crc32 for r in read_token_files(manifest).collect()} == expected


@pytest.mark.parametrize("order", [2, 3, 4])
def test_probabilities_follow_from_all_counts_and_add_up_to_one(spark, order):
    texts = ["a b a c", "a b", "", "b a a d e a b c a b", None, "c c c", "A a b", " x a b", "d a b x", "e a b x"] * 3
    model = train_model(spark.createDataFrame([(t,) for t in texts], "text string"), order=order)
    counts = {order: Counter()}
    for text in texts:
        words = ["^"] * (order - 1) + (text or "").lower().split() + ["$"]
        counts[order].update(tuple(words[i:i + order]) for i in range(len(words) - order + 1))
    for length in range(order, 1, -1):
        counts[length - 1] = Counter()
        for words, count in counts[length].items():
            counts[length - 1][words[1:]] += count if words[1] == "^" else 1

    def probability(words):
        discount = model.discounts(f"sequences {len(words)}")
        after = [c for w, c in counts[len(words)].items() if w[:-1] == words[:-1]]
        lower = probability(words[1:]) if len(words) > 1 else 1 / (len(after) + 1)
        if not after:
            return lower
        count = counts[len(words)][words]
        return (count - discount[min(count, 3)] + sum(discount[min(c, 3)] for c in after) * lower) / sum(after)

    every = [*sorted({w[0] for w in counts[1]}), "unseen"]
    hashed = {w: word_hashes(w.encode())[0] for w in every} | {"^": START, "$": END}
    for before in {w[:-1] for w in counts[order]} | {("unseen",) * (order - 1), ("unseen",) * (order - 2) + ("a",)}:
        columns = [np.full(len(every), hashed[w], np.uint64) for w in before] + [np.array([hashed[w] for w in every], np.uint64)]
        found = 10 ** model.score(columns)[0]
        assert np.allclose(found, [probability((*before, w)) for w in every], rtol=1e-9)
        assert math.isclose(found.sum(), 1, rel_tol=1e-9)


def test_scores_match_counts_and_beat_them_on_held_out_texts(spark, tables, odd_docs):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    rows = jobs.language_model_scores(spark, tables).collect()
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    counts = Counter(w for i, found in tokens.items() if not held_out[i] for w in found)
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        found = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in found)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(found), sum(counts[w] > 0 for w in found), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > 0.95 * sum(r.base_score for r in unseen)
    model = train_model(odd_docs.limit(0))
    assert all(math.isfinite(r.score) for r in score_texts(odd_docs, model, ["doc_id"]).collect())
    assert odd_docs.where(in_training(F.col("doc_id"))).count() < odd_docs.count()


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(5, "http://a/\r\nb", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u", "<p>é</p>"), (1, "u", None),
                                   (3, "u", ""), (4, "u", "x\r\n\r\ny" * 9)] + [(10 + i, "u", "hot") for i in range(60)],
                                  "page_id long, url string, html string")
    payloads = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    first = {}
    for page_id, payload in payloads.items():
        first[payload] = min(page_id, first.get(payload, page_id))
    archives = warc.write_archives(pages)
    rows = warc.describe_captures(warc.assemble_captures(warc.read_records(archives))).collect()
    assert len(rows) == len(payloads)
    for r in rows:
        payload = payloads[r.page_id]
        original = first[payload]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))
    small = warc.assemble_captures(warc.read_records(warc.write_archives(pages, revisit_from=5), with_payload=True))
    kept = {int(r.metadata.fields["page_id"]): r.response for r in small.collect()}
    assert kept[3].type == "response" and kept[11].type == "response" and kept[9].type == "revisit"
    assert bytes(kept[4].payload) == payloads[4] and kept[4].target_uri == "u" and kept[9].payload is None
    assert gzip.open(archives.first().address.removeprefix("file:")).readline() == b"WARC/1.1\r\n"
    assert warc.assemble_captures(warc.read_records(warc.write_archives(pages.limit(0)))).count() == 0
    twice = pages.limit(2).union(pages.limit(2)).union(spark.createDataFrame([(None, None, None)], pages.schema))
    assert warc.assemble_captures(warc.read_records(warc.write_archives(twice))).count() == 5


def test_the_longest_rule_decides(spark):
    urls = {"http://Example.COM/en/1": "example.com/en/", "https://www.example.com/en/": "www.example.com/en/",
            "https://m.www.example.com/en/x?y": "www.example.com/en/", "http://a.net/es/": "net/es/", "http://a.net/es": None,
            "http://notexample.com/en/": "com/", "http://com/": "com/", "http://com": None, "x.com/en/": None, None: None,
            "http://a.org?http://b.com/": None}
    host, path = url_parts(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host.alias("h"), path.alias("p"))
    found = {r.url: r.rule for r in rows.withColumn("rule", longest_rule(F.col("h"), F.col("p"), jobs.URL_RULES)).collect()}
    assert found == urls
    assert {r.url: (r.h, r.p) for r in rows.collect()}["http://a.org?http://b.com/"] == ("a.org", "")


def test_trees_learn_how_blocked_urls_are_written(spark):
    pages = spark.range(1200).select(F.col("id").alias("page_id"), F.when(F.col("id") % 3 == 0, F.concat(
        F.lit("http://x"), F.xxhash64("id").cast("string"), F.lit(".org/q?a=1&b=2"))).otherwise(
        F.concat(F.lit("http://news.org/en/"), F.col("id").cast("string"))).alias("url"))
    host, path = url_parts(F.col("url"))
    rows = lexical_features(pages.withColumn("host", host).withColumn("path", path)).withColumn("label", (F.col("page_id") % 3 == 0).cast("double"))
    none = spark.createDataFrame([], "suffix string, suffix_blocked double, suffix_seen double")
    sections = spark.createDataFrame([], "section string, section_blocked double, section_seen double")
    rows = with_shares(rows, none, sections)
    from pyspark.ml.feature import VectorAssembler

    from clickweave.llm.url_filter import FEATURES
    model = train_url_model(rows.where("page_id % 4 > 0"))
    held_out = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where("page_id % 4 = 0")))
    assert held_out.where("prediction = label").count() > 0.98 * held_out.count()


def test_urls_without_labels_are_allowed(spark):
    pages = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "http://a.org/b", None)], "page_id long, url string, verdict string")
    assert [r.verdict for r in judge_urls(pages, {}).collect()] == ["allow"] * 3
    assert judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_a_few_blocked_urls_among_many_still_train_a_model(spark):
    # Made-up URLs: three blocked ones among twenty thousand.
    urls = spark.range(20_000).select(F.concat(F.lit("http://shop.com/"), F.col("id").cast("string")).alias("url"))
    blocked = spark.createDataFrame([(f"http://example.com/en/{i}",) for i in range(3)], "url string")
    host, path = url_parts(F.col("url"))
    rows = lexical_features(urls.unionByName(blocked).select("url", host.alias("host"), path.alias("path")))
    rows = rows.withColumns({n: F.lit(0.0) for n in ("suffix_blocked", "suffix_seen", "section_blocked", "section_seen")})
    assert train_url_model(rows.withColumn("label", (F.col("host") == "example.com").cast("double")), 1000) is not None


def test_packed_sequences_come_back_whole():
    words = [word_hashes(b"to be or not to be to be")] * 2
    words[1] = np.roll(words[1], 1)
    counts = [np.arange(len(words[0]), dtype=np.uint64), np.full(len(words[0]), 1 << 40, np.uint64)]
    back = unpacked(packed(words, counts), 4)
    assert sorted(zip(*back.tolist())) == sorted(zip(*(c.tolist() for c in [*words, *counts])))
