"""Secret scans against Python's regular expressions and a plain entropy count.

All keys, tokens and passwords here are made up for the test.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

from orderlens.llm.secret_scan import CLASSES, RULES, places_of, scan_secrets

SCHEMA = "doc_id long, text string, secrets string"


def _made_up_texts():
    rng = random.Random(11)
    key = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    hexadecimal, letters = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts = [
        None, "", "no secrets here, é", "token=secret=abc token = 'x' secret:longenough", "PassWord = \"hunter2hunter2\"",
        "api_key:abcdefgh apikey==1234567 APIKEY==12345678", "AKIA1234 AKIAAKIA" + "Q" * 12, "AKIA" + "Q" * 11, "a" * 31 + " " + "b" * 32,
        "ééé " + key(hexadecimal, 40) + "\n" + key(letters, 40) + " secret=" + key(letters, 30),
        "internationalisation-of-the-application/settings", "1234567890" * 4, "x" * 5000, "ab" * 700,
        "123e4567-e89b-12d3-a456-426614174000", "EXAMPLE" + key(letters, 30),
        " ".join("token=" + key(hexadecimal, rng.randrange(4, 12)) for _ in range(700)),
    ]
    return texts + ["-".join(key(letters[:rng.choice([2, 9, 64])], rng.randrange(1, 50)) for _ in range(20)) for _ in range(30)]


def _ruled(text):
    for rank, rule in enumerate(RULES):
        pattern = {"access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}.get(rule.kind, rule.pattern)
        for m in re.finditer(pattern, text):
            if len(m[1]) >= rule.least:
                yield m.start(), rank, m.end(), rule.kind


def _random(text, allowed):
    for rank, group in enumerate(CLASSES, len(RULES)):
        for m in re.finditer(f"[{group.characters}]{{{group.window},}}", text):
            high = []
            for i in range(len(m[0]) - group.window + 1):
                counts = Counter(m[0][i:i + group.window]).values()
                if sum(-n / group.window * log2(n / group.window) for n in counts) >= group.bits - 1e-9:
                    high.append(i)
            if high and not any(re.search(a, m[0]) for a in allowed):
                yield m.start() + high[0], rank, m.start() + high[-1] + group.window, group.kind


@pytest.mark.parametrize("allowed", [(), ("^[0-9]+$", "(?i)example")])
def test_spans_match_a_plain_scan(spark, allowed):
    texts = dict(enumerate(_made_up_texts()))
    rows = spark.createDataFrame([(i, t, "clashing") for i, t in texts.items()], SCHEMA)
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in scan_secrets(rows, allowed=allowed).collect()}
    assert found == {i: sorted([*_ruled(t or ""), *_random(t or "", allowed)]) for i, t in texts.items()}


def test_harmless_runs_are_let_through(spark):
    rows = spark.createDataFrame([(i, t, "") for i, t in enumerate(_made_up_texts()[10:16])], SCHEMA)
    found = F.exists("secrets", lambda s: s["rank"] >= len(RULES))
    assert [r["doc_id"] for r in scan_secrets(rows).where(found).collect()] == []


def test_no_documents_have_no_spans(spark):
    assert scan_secrets(spark.createDataFrame([], SCHEMA)).collect() == []


def test_places_of_very_many_matches(spark):
    text = "é," + "ab ," * 3000
    found = spark.createDataFrame([(text,)], "text string").select(places_of(F.col("text"), "[a-z]+")).first()[0]
    assert [tuple(m) for m in found] == [(m.start(), m[0]) for m in re.finditer("[a-z]+", text)]
