"""Linking documents whose word shingles overlap by a given share.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. No link between different texts is lost:

1. Sets are ordered from rare to common shingles. Two similar sets must share
   one of their first few, so documents meet over these keys only, and a
   passage that very many documents share brings none of them together.
   Keys that only one document has, nearly all, are dropped where they arrive.
2. Documents that meet compare parity bitmaps of their sets. Bitmaps never
   differ in more bits than the sets differ in shingles, so only pairs that
   cannot link are dropped. The rest form neighbourhoods.
3. Within one, documents are put into groups of similar ones. A matrix of
   shingles by groups holds each group's union. Summing the rows of a
   document's shingles bounds its overlap with any member, and only groups
   that can hold a partner, and are not linked to the document yet, are opened.
4. A neighbourhood too large for one task is cut into blocks. All blocks are
   first compared with one of them, which links most copies of a text at the
   cost of reading them twice. Documents linked by then are not compared with
   each other again, only with those outside their group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.frequencies import levels_of, shingle_levels
from orderlens.llm.storage import stored
from orderlens.llm.words import LOWER_ASCII, Words, blocks, by_key, mixed, shingles, split_words, whole_keys

GROUP = 32
#: Documents with one key that compare bitmaps; beyond, all are neighbours.
MOST_COMPARED = 4096
#: Documents of a block that meet by one key; beyond, all are neighbours of the first.
MOST_IN_BLOCK = 32
#: Shingles in a block; one task compares two blocks at most.
BLOCK_SHINGLES = 4_000_000


def shingle_sets(words: Words, n: int, levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(offsets, hashes, identity): the distinct shingles of every document,
    from rare to common if ``levels`` are given, and a hash of each whole set."""
    document, hashes = shingles(words, n)
    rank = levels_of(hashes, levels).astype(np.int64) if levels is not None else 0
    order = np.lexsort((hashes, document * 256 + rank))
    document, hashes = document[order], hashes[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    document, hashes = document[first], hashes[first]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(document, minlength=len(words.offsets) - 1))]).astype(np.int64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes), dtype=np.uint64)])
    identity = mixed(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)
    return offsets, hashes, identity


def parity_bitmaps(offsets: np.ndarray, hashes: np.ndarray) -> list[bytes]:
    """Per set the parity of its shingles' counts by their last bits.

    Bitmaps have at least 256 bits and half a bit for each shingle, always a
    power of two, so a larger one folds to the size of a smaller.
    """
    sizes = np.diff(offsets)
    bits = np.maximum(256, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64) - 1)
    starts = np.concatenate([[0], np.cumsum(bits)])
    width = np.repeat(bits, sizes)
    at = np.repeat(starts[:-1], sizes) + (hashes & (width - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(at, minlength=int(starts[-1])) & 1).astype(np.uint8)).tobytes()
    return [packed[a // 8:b // 8] for a, b in zip(starts[:-1], starts[1:])]


def repeated(values: np.ndarray) -> np.ndarray:
    """Whether a value stands earlier in the array too."""
    again = np.ones(len(values), bool)
    again[np.unique(values, return_index=True)[1]] = False
    return again


def meeting_keys(
    offsets: np.ndarray, hashes: np.ndarray, first: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(keys, owners, crowded, links) of a block's sets, from the ``first`` shingles
    of each.

    Of more than ``most`` sets with one key only the first keeps it, as a crowded
    one. The others are linked to it, as pairs of indices: a key that very many
    documents share then reaches no task with a row for each.
    """
    ends = np.concatenate([[0], np.cumsum(first)])
    keys = hashes[np.repeat(offsets[:-1] - ends[:-1], first) + np.arange(int(ends[-1]))]
    owner = np.repeat(np.arange(len(first)), first)
    _, lead, group, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    lead = lead[group]
    crowded = counts[group] > most
    led = crowded & (lead != np.arange(len(keys)))
    links = np.unique(np.stack([owner[led], owner[lead[led]]]), axis=1)
    return keys[~led], owner[~led], crowded[~led], links


def listed(owner: np.ndarray, values: np.ndarray, size: int) -> pa.Array:
    """The values of each of ``size`` owners, from rows sorted by owner."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=size))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64()))


def neighbours(sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> np.ndarray:
    """Per set an index of a set that it leads to over pairs which may link."""
    component = np.arange(len(sizes))
    if len(sizes) == 2:
        width = min(len(b) for b in bitmaps) // 8
        both = [np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, width)) for b in bitmaps]
        apart, total = int(np.bitwise_count(both[0] ^ both[1]).sum()), int(sizes.sum())
        return np.array([0, 0 if 100 * (total - apart) >= percent * (total + apart) else 1])
    widths = np.array([len(b) for b in bitmaps])
    for width in np.unique(widths):
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        maps = np.zeros((len(rows), width // 8), np.uint64)
        for i, row in enumerate(rows):
            parts = np.frombuffer(bitmaps[row], np.uint64).reshape(-1, width // 8)
            maps[i] = np.bitwise_xor.reduce(parts)
        for i in range(1, len(rows)):
            earlier, own = rows[:i], rows[i]
            apart = np.bitwise_count(maps[:i] ^ maps[i]).sum(axis=1, dtype=np.int64)
            both = sizes[earlier] + sizes[own]
            # sets that differ in d shingles share (both - d) / 2 and hold (both + d) / 2
            near = earlier[(100 * (both - apart) >= percent * (both + apart)) & (component[earlier] != component[own])]
            near = near[(100 * sizes[near] >= percent * sizes[own]) & (100 * sizes[own] >= percent * sizes[near])]
            if len(near):
                joined = np.append(np.unique(component[near]), component[own])
                component[np.isin(component, joined)] = joined.min()
    return component


def link_sets(sets: list[np.ndarray], percent: int, left: int | None = None) -> np.ndarray:
    """Per set the smallest index of a set that links lead to.

    With ``left``, only links between the first ``left`` sets and the rest count.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    side = np.arange(len(sets)) >= (len(sets) if left is None else left)
    order = np.lexsort((sizes, [int(s.min()) for s in sets], side))
    sizes, side = sizes[order], side[order]
    tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(len(sets)) // GROUP
    groups = int(group[-1]) + 1
    # the token-group matrix, by token: which groups hold it
    cells = np.unique(tokens * groups + np.repeat(group, sizes))
    holders = cells % groups
    rows = np.searchsorted(cells // groups, np.arange(int(tokens.max()) + 2))
    component = np.arange(len(sets))
    mark = np.zeros(len(rows), bool)
    for q in range(1, len(sets)):
        if left is not None and not side[q]:
            continue
        own = tokens[starts[q]:starts[q + 1]]
        counts = rows[own + 1] - rows[own]
        at = np.repeat(rows[own] - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
        bound = np.bincount(holders[at], minlength=groups)
        possible = 100 * bound >= percent * sizes[q]
        others = np.flatnonzero(possible[group[:q]] & (component[:q] != component[q]))
        if left is not None:
            others = others[~side[others]]
        others = others[(100 * sizes[others] >= percent * sizes[q]) & (100 * sizes[q] >= percent * sizes[others])]
        if not len(others):
            continue
        mark[own] = True
        ends = np.cumsum(sizes[others])
        at = np.repeat(starts[others] - (ends - sizes[others]), sizes[others]) + np.arange(int(ends[-1]))
        shared = np.add.reduceat(mark[tokens[at]].astype(np.int64), ends - sizes[others])
        mark[own] = False
        linked = others[100 * shared >= percent * (sizes[q] + sizes[others] - shared)]
        if len(linked):
            joined = np.append(np.unique(component[linked]), component[q])
            component[np.isin(component, joined)] = joined.min()
    least = np.full(len(sets), len(sets))
    np.minimum.at(least, component, order)
    result = np.empty(len(sets), np.int64)
    result[order] = least[component]
    return result


def first_cells(members: DataFrame, *carry: str) -> DataFrame:
    """(node, cell, right): which documents one task compares at first.

    ``members`` has ``component`` (the neighbourhood), ``node`` and ``parts``,
    the number of blocks. Every block meets the first one. The columns named in
    ``carry`` follow unchanged.
    """
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts"))
    met = F.when(part == 0, F.sequence(F.least(F.lit(1), F.col("parts") - 1), F.col("parts") - 1)).otherwise(F.array(part))
    return members.select("node", "component", *carry, F.explode(met).alias("met")).select(
        "node", F.xxhash64("component", "met").alias("cell"), F.lit(False).alias("right"), *carry
    )


def cells_left(members: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, cell, right): what is left to compare once ``classes`` are linked.

    A class larger than a block has blocks of its own, which are never compared
    with each other; all smaller classes of a neighbourhood share blocks.
    """
    known = classes.withColumnRenamed("component", "class")
    placed = members.join(known, "node", "left").withColumn("class", F.coalesce("class", "node"))
    held = placed.groupBy("component", "class").agg(F.sum("size").alias("held"))
    several = held.groupBy("component").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1").drop("classes")
    home = F.when(F.col("held") > BLOCK_SHINGLES, F.col("class"))
    homes = held.join(several, "component").withColumn("home", home)
    shares = homes.groupBy("component", "home").agg(F.ceil(F.sum("held") / BLOCK_SHINGLES).alias("shares"))
    block = F.xxhash64("component", F.coalesce("home", F.lit(0)), F.col("home").isNull(), "share")
    own = shares.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).select(
        "component", "home", block.alias("block")
    )
    other = own.select("component", F.col("home").alias("other_home"), F.col("block").alias("other"))
    apart = F.col("home").isNull() | ~F.col("home").eqNullSafe(F.col("other_home"))
    cells = own.join(other, "component").where((F.col("block") <= F.col("other")) & apart)
    ends = cells.select(F.xxhash64("block", "other").alias("cell"), F.explode(F.array_distinct(F.array(
        F.struct(F.col("block"), F.lit(False).alias("right")),
        F.struct(F.col("other").alias("block"), (F.col("block") != F.col("other")).alias("right")),
    ))).alias("end")).select("cell", "end.*")
    blocks_of = (
        placed.join(homes.select("component", "class", "home"), ["component", "class"])
        .join(shares.withColumnRenamed("home", "of"), "component").where(F.col("home").eqNullSafe(F.col("of")))
        .withColumn("share", F.pmod(F.xxhash64("node", F.lit(2)), F.col("shares")))
        .select("node", block.alias("block"))
    )
    return blocks_of.join(ends, "block").select("node", "cell", "right")


def similar_documents(
    documents: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``,
    ``component``, ``text_hash``.

    Words are compared without regard to the case of A to Z. Documents link
    when 100 * shared shingles >= ``percent`` * shingles in either;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included. A document with fewer words than a shingle has its
    whole word sequence as its only one. A null, empty or blank text has none
    and links with nothing. Repeated rows stay, with equal results; a null
    ``doc_id`` never names a component that has another. Other input columns
    are ignored, and an empty table gives an empty result.

    ``component`` is one number for all linked documents, null without words. It
    tells components apart where one id stands for several texts, and
    ``text_hash``, Spark's ``xxhash64`` of the text, those texts.
    """
    spark = documents.sparkSession
    chosen = documents.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("text_hash")
    )
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    levels = spark.sparkContext.broadcast(shingle_levels(chosen, words, LOWER_ASCII))

    def keys_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            offsets, hashes, identity = shingle_sets(split_words(block.column("text"), LOWER_ASCII), words, levels.value)
            sizes = np.diff(offsets)
            first = np.where(sizes > 0, sizes + (-percent * sizes // 100) + 1, 0)
            first[repeated(identity)] = 0
            keys, owner, crowded, (led, leader) = meeting_keys(offsets, hashes, first, MOST_IN_BLOCK)
            keys = keys.view(np.int64)
            yield pa.record_batch({
                "doc_id": block.column("doc_id"), "text_hash": block.column("text_hash"), "n_shingles": sizes, "node": identity,
                "bitmap": parity_bitmaps(offsets, hashes), "keys": listed(owner[~crowded], keys[~crowded], len(sizes)),
                "crowds": listed(owner[crowded], keys[crowded], len(sizes)), "leaders": listed(led, identity[leader], len(sizes)),
            })

    lists = "keys array<long>, crowds array<long>, leaders array<long>"
    schema = f"doc_id {id_type}, text_hash long, n_shingles long, node long, bitmap binary, {lists}"
    sets = stored(chosen.mapInArrow(keys_of, schema), "shingle_keys")
    # nearly all keys have one document, so they are shuffled once and only the others stay
    same_key = Window.partitionBy("key")
    uses = {"leader": F.min("node"), "last": F.max("node"), "uses": F.count(F.lit(1)), "crowded": F.max("crowded")}
    keys = [sets.select(F.explode(name).alias("key"), "node", F.lit(name == "crowds").alias("crowded")) for name in ("keys", "crowds")]
    meetings = stored(
        keys[0].unionByName(keys[1])
        .withColumns({name: use.over(same_key) for name, use in uses.items()})
        .where(F.col("leader") != F.col("last")).drop("last"),
        "shared_keys",
    )
    maps = sets.groupBy("node").agg(F.max("n_shingles").alias("size"), F.max("bitmap").alias("bitmap"))

    def pairs_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "key"):
            key, size = table.column("key").to_numpy(), table.column("size").to_numpy()
            # most documents share a key by chance, with none of a like size
            pair = (key[1:] == key[:-1]) & (100 * size[:-1] >= percent * size[1:])
            some = np.flatnonzero(np.append(pair, False) | np.insert(pair, 0, False))
            key, size, node = key[some], size[some], table.column("node").to_numpy()[some]
            maps = table.column("bitmap").take(pa.array(some)).to_pylist()
            borders = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            found = [np.zeros((2, 0), np.int64)]
            for start, end in zip(borders[:-1], borders[1:]):
                leads = neighbours(size[start:end], maps[start:end], percent)
                moved = np.flatnonzero(leads != np.arange(end - start))
                found.append(np.stack([node[start + moved], node[start + leads[moved]]]))
            a, b = np.concatenate(found, axis=1)
            yield pa.record_batch({"a": a, "b": b})

    compares = ~F.col("crowded") & (F.col("uses") <= MOST_COMPARED)
    few = meetings.where(compares).select("key", "node")
    pairs = few.distinct().join(maps, "node").repartition("key").sortWithinPartitions("key", "size").mapInArrow(
        pairs_of, "a long, b long"
    )
    # the documents of a very common key are never gathered: each leads to the first
    many = meetings.where(~compares).select(F.col("node").alias("a"), F.col("leader").alias("b"))
    led = many.unionByName(sets.select(F.col("node").alias("a"), F.explode("leaders").alias("b")))
    near = connected_components(pairs.unionByName(led))

    # one row stands for all with equal sets
    one = F.coalesce(F.min_by("text_hash", "doc_id"), F.min("text_hash"))
    members = stored(
        sets.where("n_shingles > 0").groupBy("node")
        .agg(F.min("doc_id").alias("member_id"), one.alias("member_hash"), F.max("n_shingles").alias("size"))
        .join(near, "node"),
        "neighbourhoods",
    )
    parts = members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("parts"))
    members = members.join(parts, "component")

    def sets_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            offsets, hashes, _ = shingle_sets(split_words(block.column("text"), LOWER_ASCII), words)
            yield pa.record_batch({
                **{name: block.column(name) for name in block.schema.names if name != "text"},
                "shingles": [hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])],
            })

    def links_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in by_key(batches, "cell"):
            nodes, at = np.unique(cell.column("node").to_numpy(), return_index=True)
            cell = cell.take(pa.array(at[np.argsort(cell.column("right").to_numpy()[at], kind="stable")]))
            nodes, right = cell.column("node").to_numpy(), cell.column("right").to_numpy()
            held = [np.frombuffer(s, np.uint64) for s in cell.column("shingles").to_pylist()]
            linked = link_sets(held, percent, int((~right).sum()) if right.any() else None)
            moved = np.flatnonzero(linked != np.arange(len(nodes)))
            yield pa.record_batch({"a": nodes[moved], "b": nodes[linked[moved]]})

    def with_sets(own: DataFrame, *carry: str) -> DataFrame:
        same = chosen["doc_id"].eqNullSafe(own["member_id"]) & (chosen["text_hash"] == own["member_hash"])
        schema = ", ".join(f"{name} {own.schema[name].dataType.simpleString()}" for name in carry)
        # always by a shuffle: memory and disk then grow alike at every size
        return chosen.join(own.hint("merge"), same).select("text", *carry).mapInArrow(sets_of, f"{schema}, shingles binary")

    def compared(cells: DataFrame) -> DataFrame:
        return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(links_of, "a long, b long")

    placed = with_sets(members.drop("size"), "node", "component", "parts")
    links = stored(compared(first_cells(placed, "shingles")), "similar_pairs")
    classes = connected_components(links)
    large = members.where("parts > 2")  # two blocks have met in full
    if not large.isEmpty():
        cells = cells_left(large, classes).groupBy("node").agg(F.collect_list(F.struct("cell", "right")).alias("cells"))
        left = with_sets(large.select("node", "member_id", "member_hash").join(cells, "node"), "node", "cells")
        classes = connected_components(links.unionByName(compared(left.select("node", "shingles", F.inline("cells")))))

    placed = stored(
        sets.select("doc_id", "text_hash", "n_shingles", "node").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")),
        "similar_documents",
    )
    named = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(named, "component", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("component")).alias("component"), "text_hash",
    )
