"""Text operators against brute force, exact round trips and held-out labels, on rows made up for the tests."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridspark.llm import (fingerprints, jobs, ngram_join, packing, piece_tokenizer, quality_model, quality_rules,
                           token_files, toxicity, url_rules, warc)
from tests.conftest import data_dir

ODD = [None, "", " ", "a", "The  end.\n\nTwo   spaces ", "naïve ÉTÉ İ ΑΣ 日本 🙂", "<|endoftext|> <s> x", "tab\tnul\x00\r\n", "word " * 3000,
       "one two three four five six seven", "one two three four five six seven"]
SCHEMA = "doc_id long, text string, score double, part int, size int"  # names that the operators use themselves


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(5)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, words):
    rng = random.Random(3)
    texts = [*ODD, *[" ".join(rng.choices(words, k=rng.randint(1, 900))) + "." for _ in range(40)]]
    base = rng.choices(words, k=300)
    texts += [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 300, 30)]  # near copies
    rows = [(i * 3, t, None, 1, None) for i, t in enumerate(texts)] + [(None, "no id here", 0.5, None, 2), (3, "", 1.0, 1, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def _pairs(docs):
    found = [(r.doc_id, r.text) for r in docs.collect()]
    return sorted(found, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))


def _encoded(docs, file, end):
    tokenizer = Tokenizer.from_file(_path(file))
    tokenizer.encode_special_tokens = True
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [end]) for i, t in _pairs(docs)]


def _crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def _same(got, want):
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_token_files_hold_every_token(docs):
    files = token_files.write_token_files(docs, _path("word_bpe_49k.json"), length=64)
    want, at = [], 0
    for i, ids in _encoded(docs, "word_bpe_49k.json", 1):
        want.append((i, at, len(ids), _crc(ids)))
        at += len(ids)
    _same(token_files.read_token_files(files).collect(), want)
    folder, inner = token_files.open_folder(files.first().path)
    table = pa.ipc.open_file(folder.open_input_file(inner)).read_all()
    assert table.schema.field("ids").type.list_size == 64
    assert sum(table["mask"].combine_chunks().flatten().to_pylist()) == files.first().tokens


def test_packing_is_whole_and_tight(docs):
    rows = packing.pack_documents(docs, _path("byte_bpe_50k.json"), capacity=128).collect()
    want = []
    for i, ids in _encoded(docs, "byte_bpe_50k.json", 2):
        cuts = [0, *range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)]
        want += [(i, k, a, b - a, _crc(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    _same([tuple(r)[:5] for r in rows], want)
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= packing.lower_bound(np.array([r.length for r in rows]), 128) * 1.05 + 2


def test_lower_bound_and_best_fit():
    assert packing.lower_bound(np.array([60] * 10), 100) == 10  # no two fit together
    assert packing.lower_bound(np.array([], dtype=int), 100) == 0
    sequence, place, room = packing.best_fit(np.array([50, 70, 30, 50]), 100)
    assert len(room) == 2 and not room.any() and place.tolist() == [0, 0, 70, 50]


def test_quality_counts(docs):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))
    _same([tuple(r)[:7] for r in quality_rules.judge(docs).collect()], [(i, *brute(t)) for i, t in _pairs(docs)])
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_near_duplicates(docs):
    sets = collections.defaultdict(list)
    for i, t in _pairs(docs):
        w = (t or "").lower().split()
        sets[frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()].append(i)
    nodes = list(sets)
    linked = [[j for j, b in enumerate(nodes) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(nodes)]
    assert sum(map(len, linked)) > 10
    want = []
    for i, node in enumerate(nodes):
        reached, todo = {i}, [i]
        while todo:
            new = set(linked[todo.pop()]) - reached
            reached |= new
            todo += new
        first = min((x for j in reached for x in sets[nodes[j]] if x is not None), default=None)
        want += [(d, first, len(linked[i]), len(sets[node])) for d in sets[node]]
    _same(ngram_join.near_duplicates(docs).collect(), want)
    kept = ngram_join.keep_first(docs)
    assert kept.columns == docs.columns and kept.count() == len({(w[1]) for w in want})


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = sorted(map(tuple, ngram_join.near_duplicates(docs).collect()), key=repr)
    monkeypatch.setattr(ngram_join, "BLOCK", 3)
    monkeypatch.setattr(ngram_join, "BUCKET", 3)
    assert sorted(map(tuple, ngram_join.near_duplicates(docs).collect()), key=repr) == whole


def test_texts_that_share_a_passage_are_not_verified(spark):
    passage = " ".join(f"shared{k}" for k in range(60))
    texts = [f"{passage} " + " ".join(f"own{i}x{k}" for k in range(60)) for i in range(400)]
    texts.append(texts[7] + " more")
    nodes = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signed = ngram_join.signed(nodes)
    shared = ngram_join.banded(signed).groupBy("band").count().where("count > 2")
    assert shared.count() > 0  # many texts agree on a band
    assert ngram_join.probable_links(signed).selectExpr("least(a, b)", "greatest(a, b)").distinct().count() == 1
    linked = ngram_join.near_duplicates(nodes).where("n_links > 0").collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in linked) == [(7, 7, 1), (400, 7, 1)]


def test_fingerprints_of_edited_texts(docs):
    rows, want = _pairs(docs), []
    for (i, own), (_, following) in zip(rows, rows[1:] + rows[:1]):
        own, following = own or "", following or ""
        cut = len(own) // 4
        edited = own[:len(own) - cut] + following[:cut]
        want.append((i, len(own), hashlib.sha256(edited.encode()).hexdigest(), fingerprints.written(fingerprints.fingerprint(own))))
    got = fingerprints.compare_with_edits(docs).collect()
    _same([tuple(r)[:4] for r in got], want)
    long = [r for r in got if r.n_chars > 2000 and r.doc_id != 24]
    assert long and min(r.near_edited for r in long) > 0.6


def test_gear_hash_forgets_what_lies_far_back():
    data = bytes(range(200))
    assert (fingerprints.gear_hashes(data)[60:] == fingerprints.gear_hashes(data[20:])[40:]).all()
    assert b"".join(fingerprints.chunks(data * 9)) == data * 9


def test_pieces_match_sentencepiece(docs):
    path = _path("piece_bpe_32k.model")
    original = sentencepiece.SentencePieceProcessor(model_file=path)
    got = piece_tokenizer.encode_and_decode(docs, path).collect()
    _same([tuple(r)[:3] for r in got], [(i, len(x := original.encode(t or "")), _crc(x)) for i, t in _pairs(docs)])
    assert all(r.same_text for r in got)


def test_archives(spark):
    rows = [(7, "http://a/x", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://b/ \n", None), (1, "u", ""), (None, "n", "other"), (7, "http://a/x", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    listed = warc.write_archives(pages)
    first = {"<p>é</p>": 3, "": 1, "other": None}
    want = []
    for page, _, html in rows:
        data, original = (html or "").encode(), first[html or ""]
        revisit = original is not None and original != page
        want.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", original if revisit else None))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    _same(warc.read_archives(spark, listed, payload=False).select(columns).collect(), want)
    full = warc.read_archives(spark, listed).where("record_type = 'response'")
    assert sorted(bytes(r.payload).decode() for r in full.collect()) == ["", "<p>é</p>", "other"]
    assert warc.read_archives(spark, listed).where(F.col("page_id").isin(7, 9)).count() == 3


def test_url_rules(spark):
    urls = {None: ("", "", None, "allow"), "no host": ("", "", None, "allow"), "HTTP://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "x://b.net/q#f": ("b.net", "/q", "net/", "block"), "x://b.net": ("b.net", "", None, "allow"), "x://notnet/": ("notnet", "/", None, "allow"),
            "x://spam.com/ads/1": ("spam.com", "/ads/1", None, "block"), "x://spam.com/news/1": ("spam.com", "/news/1", None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    seen = [(f"x://{h}.com/{p}/{i}", h == "spam" and p == "ads") for i in range(30) for h in ("spam", "fine") for p in ("ads", "news")]
    mined = url_rules.mine(spark.createDataFrame(seen, "url string, blocked boolean"), confidence=0.9)
    assert mined == [("host=spam", "path=ads")]
    _same(url_rules.judge(pages, mined).collect(), [(i, *v) for i, v in enumerate(urls.values())])


def test_url_rules_catch_spam_hosts_and_nothing_by_chance(spark):
    base = data_dir("sf0.1")
    host = url_rules.host_of(F.col("url"))
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", host.rlike("casino-win|free-bets|ads-track|spam-farm|cheap-pills|adult-x").alias("spam"))
    free = jobs.url_verdicts(spark, base).where("rule is null").join(pages, "page_id")
    assert {(r.spam, r.verdict) for r in free.select("spam", "verdict").distinct().collect()} == {(True, "block"), (False, "allow")}
    rng = random.Random(4)
    noise = [(f"x://h{rng.randrange(40)}.com/{rng.choice('abcd')}/{i}", rng.random() < 0.25) for i in range(1500)]
    rare = [(f"x://{'bad' if i % 200 == 0 else f'h{i % 40}'}.com/{i}", i % 200 == 0) for i in range(4000)]
    assert url_rules.mine(spark.createDataFrame(noise, "url string, blocked boolean")) == []
    assert url_rules.mine(spark.createDataFrame(rare, "url string, blocked boolean")) == [("host=bad",)]


def test_every_blocked_host_keeps_its_rule(spark):
    """Each of 60 bad hosts has many longer combinations as sure as its own name, and more frequent than rare hosts."""
    tails = [f"{a}/{b}/{c}" for a in ("com", "net") for b in ("en", "de") for c in ("html", "php")]
    rows = [(f"x://{kind}{k}.{tail}/{i}", kind == "bad") for kind in ("bad", "fine") for k in range(60) for tail in tails for i in range(12)]
    rows += [(f"x://rare{k}.com/en/html/{i}", True) for k in range(5) for i in range(20)]
    seen = spark.createDataFrame(rows, "url string, blocked boolean")
    mined = url_rules.mine(seen)
    assert mined == sorted([*((f"host=bad{k}",) for k in range(60)), *((f"host=rare{k}",) for k in range(5))])
    pages = seen.withColumn("page_id", F.monotonically_increasing_id())
    many = [*mined, *((f"host=other{k}",) for k in range(3000))]
    judged = url_rules.judge(pages, many, rules=()).join(pages.select("page_id", "blocked"), "page_id")
    assert judged.where((F.col("verdict") == "block") != F.col("blocked")).isEmpty()


def test_toxicity_on_made_up_insults(spark, words):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        text = rng.choices(words, k=60)
        bad = i % 4 == 0
        rows.append((" ".join([*text, *rng.choices(["zounds", "villain", "knavish"], k=3)] if bad else text), int(bad)))
    model = toxicity.fit([t for t, _ in rows[:400]], [y for _, y in rows[:400]])
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows[400:])] + [(None, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.judge(frame, model).collect()}
    assert np.mean([got[i].predicted == y for i, (_, y) in enumerate(rows[400:])]) > 0.95
    assert got[None].predicted == 0 and toxicity.fit([], []).scores[0] == 0


def test_toxicity_of_words_that_share_only_a_beginning(words):
    """Made-up languages: in one the insult is a word, in the other a beginning with ever new endings."""
    rng = random.Random(2)
    ending = lambda: "".join(rng.choices("klmnoprstu", k=4))
    texts, labels = [], []
    for i in range(900):
        text, bad = rng.choices(words, k=60), i % 8 == 0
        insults = [rng.choice(["zounds", "knavish"]) if i % 16 else "vequ" + ending() for _ in range(3)]
        texts.append(" ".join(text + insults * bad))
        labels.append(int(bad))
    model = toxicity.fit(texts[:600], labels[:600])
    telling = toxicity.TellingWords(model)
    assert telling["vequzzzz"] > 0 and telling["zounds"] > 0 and telling[words[0]] == 0


def test_held_out_toxic_texts_of_every_language(spark):
    base = data_dir("sf0.1")
    facts = spark.read.parquet(f"{base}/labels.parquet").join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    found = jobs.toxicity_scores(spark, base).where("held_out").join(facts.where("toxic = 1").select("doc_id", "lang"), "doc_id")
    recall = {r.lang: r.recall for r in found.groupBy("lang").agg(F.avg("predicted").alias("recall")).collect()}
    assert len(recall) == 4 and min(recall.values()) > 0.75, recall


def test_held_out_scores(spark):
    base = data_dir("sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    for job, label in ((jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")):
        got = job(spark, base).join(labels, "doc_id").where("held_out").select("predicted", label).collect()
        assert len(got) > 50 and np.mean([r[0] == r[1] for r in got]) > 0.9


def test_prior_of_unlabelled_texts():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(2, 1, 4000), rng.normal(-2, 1, 4000)
    assert abs(quality_model.estimate_prior(good[:2000], np.r_[good[2000:], bad[:2000]]) - 0.5) < 0.1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    found = [token_files.read_token_files(token_files.write_token_files(none, _path("word_bpe_49k.json"))),
             packing.pack_documents(none, _path("byte_bpe_50k.json")), quality_rules.judge(none), ngram_join.near_duplicates(none),
             ngram_join.keep_first(none), fingerprints.compare_with_edits(none), url_rules.judge(pages, []),
             piece_tokenizer.encode_and_decode(none, _path("piece_bpe_32k.model")), toxicity.keep_clean(none, toxicity.fit([], []))]
    assert [df.count() for df in found] == [0] * len(found)
    assert warc.read_archives(spark, warc.write_archives(pages)).count() == 0
