"""Merkle manifests: one digest that vouches for every row of a table.

The rows of a group are the leaves of a binary tree of digests, and the roots of
all groups are the leaves of one more tree. Whoever holds the last root can check
a single row with the siblings on its way up, without the other rows.

Records tie a digest to its children 2 ** ``LEVELS`` nodes apart, so a table of
any size needs few rounds, and no task holds more than one record at a time.
Requests for leaves go down from the root. All leaves below a record share their
way to it, so it is looked up once for all of them and the root is no hot key;
inside a record the binary digits of a leaf's place choose a child at every level,
and the one not chosen is collected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from orderlens.llm.places import placed_within
from orderlens.llm.storage import stored

#: Levels of the binary tree in one record: at most 1024 children.
LEVELS = 10

def digest_of(*fields: Column) -> Column:
    """SHA-256 of the fields, each as ``bytes:value``, or ``-`` for a null."""
    texts = [field.cast("string") for field in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def combined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def tree_levels(digests: Sequence[str], height: int) -> list[list[str]]:
    """The nodes of ``height`` levels over ``digests``, the lowest first."""
    levels = [list(digests)]
    for _ in range(height):
        below = levels[-1]
        levels.append([combined(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def steps_down(levels: list[list[str]], place: int) -> list[str]:
    """What stands left and right of the way from the top to the leaf at ``place``,
    in turn, level by level; empty where nothing does."""
    steps = []
    for height in range(len(levels) - 2, -1, -1):
        at = place >> height
        other = levels[height][at ^ 1] if at ^ 1 < len(levels[height]) else ""
        steps += [other, ""] if at & 1 else ["", other]
    return steps


@F.pandas_udf(StringType())
def _top(digests: pd.Series, height: pd.Series) -> pd.Series:
    return pd.Series([tree_levels(own, h)[-1][0] for own, h in zip(digests, height)], dtype=object)


@F.pandas_udf(StructType().add("proof", StringType()).add("root", StringType()))
def checked(leaf: pd.Series, way: pd.Series) -> pd.DataFrame:
    """The digest of a leaf's siblings, from the leaf up, and the root that follows
    from the leaf and them."""

    def up(leaf, way):
        digest, siblings = leaf, []
        for i in range(len(way) - 2, -1, -2):
            siblings += way[i:i + 2].tolist()
            digest = combined(way[i], digest, way[i + 1])
        return combined(*siblings), digest

    return pd.DataFrame([up(*row) for row in zip(leaf, way)], columns=["proof", "root"])


def records_over(leaves: DataFrame) -> list[DataFrame]:
    """Tables of records (tree, place, of, height, digest, children), from the leaves up.

    ``leaves`` has (tree, place, of, digest, row). The last table has one record for
    each tree, whose digest is the tree's root.
    """
    largest = leaves.agg(F.max("of")).first()[0] or 0
    # a tree of n leaves has as many levels as n - 1 has binary digits
    levels = F.when(F.col("of") > 1, F.length(F.bin(F.col("of") - 1))).otherwise(0)
    tables: list[DataFrame] = []
    while not tables or largest > 1 << LEVELS * len(tables):
        left = levels - LEVELS * len(tables)
        records = (
            leaves.groupBy("tree", "of", F.shiftright("place", LEVELS).alias("record"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("children"))
            .withColumnRenamed("record", "place")
            .withColumn("height", F.greatest(F.lit(0), F.least(F.lit(LEVELS), left)))
            .withColumn("digest", _top("children.digest", "height"))
        )
        tables.append(stored(records, "manifest"))
        leaves = tables[-1].select("tree", "of", "place", "digest", F.lit(None).alias("row"))
    return tables


def ways_down(tables: list[DataFrame], ways: DataFrame) -> DataFrame:
    """(tree, place, digest, row, way, subroot, root) of every leaf.

    ``ways`` has the steps from the root of all to the top of each tree as ``way``,
    and both roots.
    """
    ways = ways.withColumn("place", F.lit(0).cast("long"))
    for records in reversed(tables):
        found = records.select("tree", "place", "height", "children").join(ways, ["tree", "place"]).drop("place")
        child = records.schema["children"].dataType.elementType.simpleString()
        schema = f"tree string, child {child}, way array<string>, subroot string, root string"
        ways = found.mapInArrow(_below, schema).select("tree", "child.*", "way", "subroot", "root")
        if records is not tables[0]:
            ways = ways.drop("digest", "row")
    return ways


def _below(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The children of every record, each with the steps down to it."""
    for batch in batches:
        for i in range(batch.num_rows):
            record = batch.slice(i, 1)
            one = {name: record.column(name)[0].as_py() for name in ("tree", "height", "way", "subroot", "root")}
            children = record.column("children").flatten()
            levels = tree_levels(children.field("digest").to_pylist(), one["height"])
            size = len(children)
            yield pa.record_batch({
                "tree": pa.array([one["tree"]] * size, pa.string()), "child": children,
                "way": pa.array([one["way"] + steps_down(levels, j) for j in range(size)], pa.list_(pa.string())),
                "subroot": pa.array([one["subroot"]] * size, pa.string()), "root": pa.array([one["root"]] * size, pa.string()),
            })


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """(row, digest, subroot, root, way) for every row: the row itself as a struct, its
    digest from ``leaf``, the roots of its group and of all, and the siblings on the
    way down to it, for :func:`checked`.

    Leaves stand in the order of ``order``, nulls first, and rows that tie there in
    that of their digests; groups stand in the order of their names, the null group
    first. Repeated rows are leaves of their own, and an empty table gives none.
    ``rows`` should be narrow: digests of wide rows, not their contents.
    """
    named = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    leaves = rows.select(named.alias("tree"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row"))
    trees = records_over(placed_within(leaves, "tree", [F.col(f"row.{order}").asc_nulls_first(), F.col("digest")]))
    subroots = trees[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("row"))
    top = records_over(placed_within(subroots, "tree", [F.col("row")]))
    root = F.col("digest").alias("root")
    start = top[-1].select("tree", F.array().cast("array<string>").alias("way"), F.lit("").alias("subroot"), root)
    groups = ways_down(top, start).select(F.col("row").alias("tree"), "way", F.col("digest").alias("subroot"), "root")
    return ways_down(trees, groups).select("row", "digest", "subroot", "root", "way")
