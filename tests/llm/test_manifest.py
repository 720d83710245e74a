"""Merkle manifests against trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from orderlens.llm import manifest as manifests
from orderlens.llm.manifest import checked, digest_of, manifest
from orderlens.llm.places import placed_within

SCHEMA = "key long, kind string, leaf string, root string"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _proofs(leaves):
    """The root over ``leaves`` and for each the runs on its way up, with its place in them."""
    ways, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, way in enumerate(ways):
            first = at[i] // 2 * 2
            way.append((leaves[first:first + 2], at[i] % 2))
            at[i] //= 2
        leaves = [_digest(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
    return leaves[0], ways


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_match_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifests, "LEVELS", levels)
    sizes = {None: 5, "": 1, "a": 37, "b": 2, "é": 16, "Z": 17}
    rows = [(i if i else None, kind, _digest(str(kind), str(i)), "clashing") for kind, n in sizes.items() for i in range(n)]
    rows += [(3, "b", rows[0][2], None)] * 2  # repeated rows
    groups = {}
    for key, kind, leaf, _ in rows:
        groups.setdefault((kind is not None, (kind or "").encode()), []).append((key is not None, key or 0, leaf))
    trees = {name: _proofs([leaf for *_, leaf in sorted(groups[name])]) for name in sorted(groups)}
    root, tops = _proofs([subroot for subroot, _ in trees.values()])
    expected = []
    for (name, (subroot, ways)), top in zip(trees.items(), tops):
        for (*_, leaf), way in zip(sorted(groups[name]), ways):
            siblings = [x for run, place in way + top for i, x in enumerate(run) if i != place]
            expected.append((leaf, subroot, root, _digest(*siblings), root))
    found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), "kind", "key").withColumn("up", checked("digest", "way"))
    assert sorted(map(tuple, found.select("digest", "subroot", "root", "up.proof", "up.root").collect())) == sorted(expected)
    assert sorted(found.select("row.*").collect(), key=str) == sorted(spark.createDataFrame(rows, SCHEMA).collect(), key=str)


def test_another_leaf_does_not_lead_to_the_root(spark):
    rows = spark.createDataFrame([(i, "a", _digest(str(i)), "") for i in range(9)], SCHEMA)
    shown = manifest(rows, "kind", "key").withColumn("up", checked(F.sha2(F.lit("other"), 256), "way"))
    assert shown.where("up.root = root").count() == 0


def test_a_table_without_rows_has_no_leaves(spark):
    assert manifest(spark.createDataFrame([], SCHEMA), "kind", "key").collect() == []


def test_digests_tell_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([(None, "ab", "c"), (None, "a", "bc"), (None, None, "é"), (7, "-", "")], "n long, a string, b string")
    found = [r[0] for r in rows.select(digest_of(F.col("n"), F.col("a"), F.col("b"))).collect()]
    assert found == [_digest(t) for t in ("-2:ab1:c", "-1:a2:bc", "--2:é", "1:71:-0:")]


def test_places_count_on_across_ranges(spark):
    rows = [("a", i) for i in range(500)] + [("b", 1), ("c", 5), ("c", 2)]
    placed = placed_within(spark.createDataFrame(rows, "g string, n long").repartition(4), "g", [F.col("n")])
    assert {tuple(r) for r in placed.select("g", "n", "place", "of").collect()} == {
        *(("a", i, i, 500) for i in range(500)), ("b", 1, 0, 1), ("c", 2, 0, 2), ("c", 5, 1, 2)
    }
