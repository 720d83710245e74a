"""The prefix tree of conversations against a plain tree of their turns."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlens.llm.conversation_trie import conversation_trie, distinct_beginnings, list_digests

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def _made_up_turns():
    """Turns invented for the test: few texts, so that beginnings repeat."""
    rng = random.Random(3)
    rows = []
    for conversation in [0, 1, 2, 3, 5, 6, 8, 9, 10, 11, 14, 23, 24, 40]:
        for turn in range(rng.choice([1, 2, 4, 4, 7])):
            rows.append((conversation, turn or None, rng.choice([None, "user", "é"]), rng.choice([None, "", "ja", "né"]), "x"))
    rows += [(70 + i, None, "user", "same", "x") for i in range(30)]
    rows += [(50, 3, "user", "again", None), (50, 3, "user", "again", None), (None, 0, "user", "lost", None)]
    rng.shuffle(rows)
    return rows


def _expected(rows, head_of):
    own = collections.defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        if conversation is not None:
            turn_ref = hashlib.sha256(f"{len(role or '')}:{role or ''}{text or ''}".encode()).digest()
            own[conversation].append((turn is not None, turn or 0, turn_ref, (role or "", text or "")))
    turns = {c: [t[-1] for t in sorted(found)] for c, found in own.items()}
    rebuilt = {c: tuple(turns.get(c - c % 5, [])[:head_of(c)] + t[head_of(c):]) for c, t in turns.items()}
    members = collections.defaultdict(list)
    for c in sorted(rebuilt):
        for depth in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:depth]].append(c)
    result = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        is_leaf = lambda n: not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)
        ends = ",".join(str(c) for c in own if rebuilt[c] == node)
        result.add((
            own[0], len(node), members[node[:-1]][0] if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below), sum(map(is_leaf, below)),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return result


def test_rebuilt_conversations_match_a_plain_tree(spark):
    rows = _made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = conversation_trie(turns, F.col("conv_id") - F.col("conv_id") % 5, F.col("conv_id") % 4).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == _expected(rows, lambda c: c % 4)


def test_conversations_of_their_own_match_a_plain_tree(spark):
    rows = _made_up_turns()
    assert set(map(tuple, conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect())) == _expected(rows, lambda c: 0)


def test_no_conversations_make_no_tree(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("other", [(2, b"q", b"t"), (2, b"p", b"u"), (3, b"p", b"t")])
def test_a_shared_fingerprint_is_noticed(spark, other):
    schema = "node binary, conv_id long, turn_bytes long, ends boolean, depth long, parent binary, turn_ref binary"
    same = [(b"n", i, 1, False, 2, b"p", b"t") for i in range(2)]
    assert distinct_beginnings(spark.createDataFrame(same, schema)).count() == 1
    with pytest.raises(PySparkException, match="share a fingerprint"):
        distinct_beginnings(spark.createDataFrame([*same, (b"n", 9, 1, False, *other)], schema)).collect()


def test_long_lists_are_digested_in_order(spark):
    ids = [-5000, -1, 0, 4095, 4096, 10**12, *range(20000, 30000, 7)]
    ends = spark.createDataFrame([(b"n", i) for i in ids] + [(b"m", 3)], "node binary, conv_id long").repartition(5)
    expected = {b"n": ",".join(map(str, sorted(ids))), b"m": "3"}
    assert {bytes(r[0]): r[1] for r in list_digests(ends).collect()} == {
        node: hashlib.sha256(text.encode()).hexdigest() for node, text in expected.items()
    }
