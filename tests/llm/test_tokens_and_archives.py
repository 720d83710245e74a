"""Token ids against the tokenizer itself; addresses, revisits and the pipeline."""

from __future__ import annotations

import hashlib
import os
import random
import re
from datetime import datetime

import numpy as np
import pytest
from tokenizers import Tokenizer
from orderlens.llm import queries
from orderlens.llm.filter_cascade import build_levels, listed_in
from orderlens.llm.packing import pack, pack_documents
from orderlens.llm.queries import URL_RULES, word_tokenizer
from orderlens.llm.revisits import resolve_revisits
from orderlens.llm.tokens import decode_documents, encode_documents
from orderlens.llm.url_filter import judge_urls

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")

TEXTS = [None, "", "  ", "a<|endoftext|>b <|startoftext|>", "\u0130\u03a3 e\u0301 \u0301x a\xa0c it's IT'S 12,5 a.,b ...", "Hello, World*** " * 900]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_ids_and_text_are_those_of_the_tokenizer(documents):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    for row in decode_documents(encode_documents(documents, word_tokenizer()), word_tokenizer()).collect():
        ids = tokenizer.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["text"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_packed_pieces_restore_every_document(documents):
    rows = pack_documents(documents, word_tokenizer(), 1, length=64).toPandas()
    encoded = {r["doc_id"]: r["ids"] for r in encode_documents(documents, word_tokenizer()).collect()}
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        assert b"".join(pieces["ids"]) == bytes(encoded[doc_id]) + b"\1\0\0\0"
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() <= 64


def test_packing_leaves_little_padding():
    sizes = np.random.default_rng(0).lognormal(6.5, 1, 2000).astype(int) + 1
    assert sizes.sum() / (2048 * len(pack(sizes.tolist()))) > 0.99


def test_a_filter_cascade_is_exact():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 50_000).astype(np.uint64))
    levels = build_levels(keys[::9], np.delete(keys, np.s_[::9]))
    assert (listed_in(levels, keys) == (np.arange(len(keys)) % 9 == 0)).all()
    assert not listed_in(build_levels(keys[:0], keys), keys).any()


def test_the_longest_rule_judges_an_address(spark):
    wanted = {
        None: ("", "", None, "allow"), "example.org": ("", "", None, "allow"), "http://EXAMPLE.org": ("example.org", "", None, "allow"),
        "x://a.Example.ORG/es/?q": ("a.example.org", "/es/", "example.org/es/", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/en/12#x": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://q.com/de/a?://b": ("q.com", "/de/a", "com/de/", "block"),
    }
    pages = spark.createDataFrame(list(enumerate(wanted)), "page_id long, url string")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(wanted.values()))
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    """Made-up captures of three addresses."""
    def record(name, url, day, kind, tag, digest=None):
        headers = [("ETag", tag), ("Content-Length", name), ("Date", name)] if tag else None
        return name, url, datetime(2024, 1, day) if day else None, kind, headers, digest

    records = spark.createDataFrame([
        record("a1", "http://www.A.org/x#1", 1, "response", "t1", "d1"), record("a2", "https://a.org/x", 3, "response", "t2", "d2"),
        record("r1", "http://a.org/x", 2, "revisit", "W/t1"), record("r2", "http://a.org:80/x", 4, "revisit", "t1"),
        record("r3", "http://a.org/x", 1, "revisit", "t1"), record("r4", "http://b.org/", 5, "revisit", None),
        record("r5", None, None, "revisit", None), record("r6", "http://a.org/x", 5, "revisit", None),
    ], "record_id string, url string, captured_at timestamp, kind string, headers array<struct<name:string,value:string>>, payload_digest string")
    got = {r["record_id"]: r for r in resolve_revisits(records).collect()}
    assert {k: (r["state"], r["response_id"]) for k, r in got.items()} == {
        "r1": ("resolved", "a1"), "r2": ("changed", None), "r3": ("missing", None), "r4": ("missing", None),
        "r5": ("missing", None), "r6": ("unverified", "a2"),
    }
    assert {h["name"]: h["value"] for h in got["r1"]["headers"]} == {"ETag": "W/t1", "Content-Length": "a1", "Date": "r1"}


def _address(url):
    scheme, host, rest = re.match(r"(\w+)://([^/?#]*)([^#]*)", url).groups()
    host = host.lower().removesuffix({"http": ":80", "https": ":443"}[scheme]).removeprefix("www.")
    return host + (rest if rest.startswith("/") else "/" + rest)


def test_revisits_match_a_search_through_all_records(spark):
    """Made-up captures of a few addresses, many at one time."""
    rng = random.Random(5)
    hosts = ["http://www.a.org", "https://A.org:443", "http://a.org:443", "https://a.org", "http://a.org:80"]
    records = []
    for i in range(500):
        headers = [(name, value) for name, value in (("ETag", rng.choice("tu")), ("Last-Modified", rng.choice("vw")), ("X", str(i))) if rng.random() < 0.6]
        records.append((f"r{i:03}", rng.choice(hosts) + rng.choice(["", "/", "/p?q", "?q", "/p#f"]), datetime(2024, 1, 1, rng.randrange(9), rng.choice([0, 30])),
                        rng.choice(["response", "revisit"]), headers or None, rng.choice([None, "d", "e"]), "clashing"))
    expected = {}
    for name, url, at, kind, headers, digest, _ in records:
        if kind == "revisit":
            earlier = [r for r in records if r[3] == "response" and r[2] < at and _address(r[1]) == _address(url)]
            found, state = max(earlier, key=lambda r: (r[2], r[0]), default=None), "missing"
            if found:
                own, other = dict(headers or []), dict(found[4] or [])
                pairs = [(own.get("ETag"), other.get("ETag")), (own.get("Last-Modified"), other.get("Last-Modified")), (digest, found[5])]
                shared = next((p for p in pairs if None not in p), None)
                state = "unverified" if not shared else "resolved" if shared[0] == shared[1] else "changed"
            taken = state in ("resolved", "unverified")
            merged = {**dict(found[4] or []), **dict(headers or [])} if taken else dict(headers or [])
            expected[name] = (state, found[0] if taken else None, merged, (found[5] or digest) if taken else digest)
    schema = ("record_id string, url string, captured_at timestamp, kind string, headers array<struct<name:string,value:string>>, "
              "payload_digest string, state string")
    table = spark.createDataFrame(records, schema)
    got = {r["record_id"]: (r["state"], r["response_id"], {h["name"]: h["value"] for h in r["headers"]}, r["payload_digest"])
           for r in resolve_revisits(table).collect()}
    assert got == expected
    assert resolve_revisits(table.limit(0)).collect() == []


def test_packing_and_encoding_take_odd_tables(spark):
    schema = "doc_id long, text string, ids string, start string, sequence_id string"
    rows = spark.createDataFrame([(1, "same text", "x", "y", "z")] * 3 + [(None, None, None, None, None), (None, "no id", "", "", "")], schema)
    packed = pack_documents(rows, word_tokenizer(), 1).collect()
    assert sorted((r["doc_id"] or 0, r["start"], r["length"] == r["doc_tokens"]) for r in packed) == [(0, 0, True)] * 2 + [(1, 0, True)] * 3
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    assert all(b[1] == a[1] + a[2] for a, b in zip(places, places[1:]) if a[0] == b[0])
    assert pack_documents(rows.limit(0), word_tokenizer(), 1).collect() == []
    assert decode_documents(encode_documents(rows.limit(0), word_tokenizer()), word_tokenizer()).collect() == []


def test_fingerprint_digests_are_those_of_the_edited_texts(spark, tmp_path):
    rng = random.Random(9)
    texts = {i: rng.choice([None, "", "é" * rng.randrange(9), " ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(90)))]) for i in rng.sample(range(999), 60)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    order = sorted(texts)
    for row in queries.fingerprint_likeness(spark, str(tmp_path)).collect():
        own, after = (texts[i] or "" for i in (row["doc_id"], order[(order.index(row["doc_id"]) + 1) % len(order)]))
        edited = own[:len(own) - len(own) // 4] + after[:len(own) // 4]
        assert (row["n_chars"], row["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        assert edited != own or (row["fingerprint"], row["near_edited"]) == (row["edited_fingerprint"], 1)
