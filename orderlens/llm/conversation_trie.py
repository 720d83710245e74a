"""The prefix tree of conversations, some of which go on from the start of others.

A model that answers a batch of conversations can keep its work on every beginning
that several of them share. The tree has a node for each distinct beginning.

A beginning is known by a fingerprint: the product of its turns in a monoid, here
polynomials in ``BASE`` modulo a prime. Products compose, so a conversation that
goes on from another one gets its fingerprints from the product of the other's
first turns and that of its own last ones; no text is copied and put together.
Turns stay where they are and are referred to by digest. Every group of equal
fingerprints has to agree on its last turn and on the beginning before it.

Sums over subtrees need no walk along the tree, whose depth has no bound. Every
node belongs to its smallest member, whose nodes are the last part of its path. So
what lies below a node is what its members own from that depth on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

PRIME = 2**127 - 1
BASE = 0x2F1B5D8E6A90C3471B7E4D2C9A65F083
_WIDTH = 16

#: Conversation ids whose list is joined in one step are equal but for so many bits.
ID_BITS = 12


def _number(value: bytes) -> int:
    return int.from_bytes(value[:_WIDTH], "big") % PRIME


def _bytes(value: int) -> bytes:
    return value.to_bytes(_WIDTH, "big")


def turn_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For turns sorted by conversation and place: the place from 1, the product of
    all turns up to each, that of those behind the first ``head``, and its shift,
    which a product in front of it is multiplied by."""
    before, place, whole, own, shift = None, 0, 0, 0, 1
    for batch in batches:
        columns: dict[str, list] = {"place": [], "whole": [], "own": [], "shift": []}
        for conversation, head, turn in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "head", "turn_ref"))):
            if conversation != before:
                before, place, whole, own, shift = conversation, 0, 0, 0, 1
            place += 1
            whole = (whole * BASE + _number(turn)) % PRIME
            if place > head:
                own, shift = (own * BASE + _number(turn)) % PRIME, shift * BASE % PRIME
            for name, value in (("place", place), ("whole", _bytes(whole)), ("own", _bytes(own)), ("shift", _bytes(shift))):
                columns[name].append(value)
        kinds = {"place": pa.int64(), "whole": pa.binary(), "own": pa.binary(), "shift": pa.binary()}
        made = [pa.array(columns[name], kind) for name, kind in kinds.items()]
        yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *kinds])


def joined_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fingerprint of every beginning, from the products of its two parts, and of
    the one without its last turn."""
    inverse = pow(BASE, -1, PRIME)
    for batch in batches:
        nodes, parents = [], []
        for trunk, own, shift, turn in zip(*(batch.column(n).to_pylist() for n in ("trunk", "own", "shift", "turn_ref"))):
            node = (_number(trunk) * _number(shift) + _number(own)) % PRIME
            nodes.append(_bytes(node))
            parents.append(_bytes((node - _number(turn)) * inverse % PRIME))
        kept = batch.select(["conv_id", "depth", "turn_ref", "turn_bytes"])
        made = [pa.array(nodes, pa.binary()), pa.array(parents, pa.binary())]
        yield pa.RecordBatch.from_arrays([*kept.columns, *made], [*kept.schema.names, "node", "parent"])


def rebuilt_beginnings(conversations: DataFrame, base: Column, head: Column) -> DataFrame:
    """(conv_id, depth, node, parent, turn_ref, turn_bytes, ends) for every beginning
    of every rebuilt conversation, the empty one included."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    turns = (
        conversations.where(F.col("conv_id").isNotNull())
        .select(
            "conv_id", base.cast("long").alias("base"), F.coalesce(head, F.lit(0)).cast("long").alias("head"), "turn",
            turn.alias("turn_ref"), F.octet_length(text).cast("long").alias("turn_bytes"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "turn_ref")
    )
    schema = """conv_id long, base long, head long, turn_ref binary, turn_bytes long,
        place long, whole binary, own binary, shift binary"""
    products = stored(turns.drop("turn").mapInArrow(turn_products, schema), "turn_products")
    forks = products.where("place = 1").select("conv_id", "base", "head")
    bases = products.select(F.col("conv_id").alias("base"), "place", "whole", "turn_ref", "turn_bytes")
    heads = forks.join(bases, "base").where(F.col("place") <= F.col("head"))
    trunks = heads.groupBy("conv_id").agg(F.max("place").alias("before"), F.max_by("whole", "place").alias("trunk"))
    nothing, one = F.lit(_bytes(0)), F.lit(_bytes(1))
    columns = ["conv_id", "depth", "trunk", "own", "shift", "turn_ref", "turn_bytes"]
    first = heads.withColumns({"depth": F.col("place"), "trunk": F.col("whole"), "own": nothing, "shift": one})
    last = products.where(F.col("place") > F.col("head")).join(trunks, "conv_id", "left").withColumns({
        "depth": F.col("place") - F.col("head") + F.coalesce("before", F.lit(0)),
        "trunk": F.coalesce("trunk", nothing),
    })
    empty = forks.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), nothing.alias("turn_ref"), F.lit(0).cast("long").alias("turn_bytes"),
        nothing.alias("node"), F.lit(None).cast("binary").alias("parent"),
    )
    made = first.select(columns).unionByName(last.select(columns)).mapInArrow(
        joined_products, "conv_id long, depth long, turn_ref binary, turn_bytes long, node binary, parent binary"
    )
    deepest = F.max("depth").over(Window.partitionBy("conv_id"))
    return stored(made.unionByName(empty).withColumn("ends", F.col("depth") == deepest), "beginnings")


def distinct_beginnings(rows: DataFrame) -> DataFrame:
    """A row for each ``node``; fails where unlike beginnings have one fingerprint."""
    same = lambda name: F.min(name).eqNullSafe(F.max(name))
    smallest = F.when(same("turn_ref") & same("parent") & same("depth"), F.min("conv_id"))
    return rows.groupBy("node").agg(
        smallest.otherwise(F.raise_error(F.lit("two beginnings share a fingerprint"))).alias("conv_id"),
        F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("turn_bytes").alias("turn_bytes"),
        F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"),
    )


def _list_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each node, joined by commas, from rows in their order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for now, text in zip(batch.column("node").to_pylist(), batch.column("listed").to_pylist()):
            if now == node:
                digest.update(b",")
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = now, hashlib.sha256()
            digest.update(text.encode())
        yield _digest_batch(done)
    if digest:
        yield _digest_batch([(node, digest.hexdigest())])


def _digest_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch({
        "node": pa.array([r[0] for r in rows], pa.binary()), "ends_sha256": pa.array([r[1] for r in rows], pa.string()),
    })


def list_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): a checksum of the ascending ``conv_id`` of every node.

    Neighbouring ids are joined first, so a node with very many of them comes to its
    last task as few long texts, which are read one after the other.
    """
    part = F.shiftright("conv_id", ID_BITS)
    listed = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = ends.groupBy("node", part.alias("part")).agg(listed.alias("listed"))
    return (
        parts.repartition("node").sortWithinPartitions("node", "part")
        .select("node", "listed").mapInArrow(_list_digests, "node binary, ends_sha256 string")
    )


def conversation_trie(
    conversations: DataFrame, base: Column | None = None, head: Column | None = None
) -> DataFrame:
    """A row for every distinct beginning of the conversations.

    ``conversations`` has (conv_id, turn, role, text); turns follow one another by
    ``turn``, nulls first, and tied ones in the order of their digests. ``base`` and
    ``head`` are the same in all rows of a conversation, which then consists of the
    first ``head`` turns of conversation ``base`` and its own turns behind its first
    ``head``. Without them, or where they are null, it has its own turns alone. One
    that has no turns left still is a member of the root. A null role or text counts
    as empty, repeated rows are turns of their own, rows without ``conv_id`` are left
    out, other columns are ignored, and an empty table gives no node.

    The result has (conv_id, depth), the smallest member and the number of turns,
    which tell nodes apart; the parent's smallest member; ``n_convs`` members,
    ``n_children`` and ``n_leaves``; ``saved_tokens``, the bytes of text that the
    members of the subtree need not repeat; and a checksum of the members that end
    at the node.
    """
    own = F.lit(None).cast("long"), F.lit(0)
    rows = rebuilt_beginnings(conversations, *(x if given is None else given for x, given in zip(own, (base, head))))
    nodes = stored(distinct_beginnings(rows), "trie_nodes")
    # what a node is worth stands at its place on the path of its smallest member
    worth = nodes.select(
        "conv_id", "depth", F.lit(None).cast("binary").alias("node"),
        ((F.col("n_convs") - 1) * F.col("turn_bytes")).alias("saved"),
        (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaves"),
    )
    zero = F.lit(0).cast("long")
    paths = rows.select("conv_id", "depth", "node", zero.alias("saved"), zero.alias("leaves")).unionByName(worth)
    deeper = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    below = (
        paths.withColumns({"saved": F.sum("saved").over(deeper), "leaves": F.sum("leaves").over(deeper)})
        .where(F.col("node").isNotNull())
        .groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    known = nodes.join(below, "node").join(children, "node", "left").join(list_digests(rows.where("ends")), "node", "left")
    return known.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
