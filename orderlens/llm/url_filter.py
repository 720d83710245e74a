"""Judging page addresses by allow and block lists of hosts and paths.

A list entry fits its host and all subdomains, for paths that start as its own.
An address therefore has a few candidate keys: each end of its host with each
start of its path. Two filter cascades over the candidates of all pages, one
for each list, tell exactly which of them are listed. No page is shuffled or
joined with a list, however long the lists are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.filter_cascade import BloomFilter, build_cascade, listed_in, shard_count
from orderlens.llm.storage import stored

#: Filters sent to the executors at once; longer lists are applied in turns.
SENT_BYTES = 64 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url):
    """(host, path) columns of an address; both empty if it is null or has no ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring({0}, locate('://', {0}) + 3)".format(f"`{url}`")))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def candidate_rules(host: str, path: str, shapes: list[tuple[int, int]]) -> list[str]:
    """All list entries that would fit, the longest first, with longer hosts before shorter.

    ``shapes`` has the number of host labels and path characters of every entry of
    the lists, so a host of very many labels has no more candidates than another.
    """
    parts = host.rsplit(".", max((labels for labels, _ in shapes), default=0))
    found = [
        (".".join(parts[-labels:]), path[:size]) for labels, size in shapes
        if host and labels <= len(parts) and size <= len(path)
    ]
    found.sort(key=lambda r: (-len(r[0]) - len(r[1]), -len(r[0])))
    return [h + p for h, p in found]


def _key(rule: str) -> int:
    return xxhash.xxh3_64_intdigest(rule.encode())


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    ``rules`` has ``host``, ``path`` (not empty) and ``verdict`` (allow or
    block). The longest fitting rule decides; listed both ways it blocks. A
    page that no rule fits, an empty or null address included, is on no list
    and allowed, with a null ``rule``. Repeated rows stay; other columns are
    ignored; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    labels = F.size(F.split("host", r"\."))
    shapes = [tuple(r) for r in rules.select(labels, F.length("path")).distinct().collect()]
    host, path = host_and_path(url)
    found = stored(
        pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path")), "page_addresses"
    )

    def keys_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {
                _key(rule) for h, p in set(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()))
                for rule in candidate_rules(h, p, shapes)
            }
            yield pa.record_batch({"key": np.fromiter(keys, np.uint64, len(keys)).view(np.int64)})

    def rule_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_key(rule) for rule in batch.column("rule").to_pylist()]
            yield pa.record_batch({"key": np.array(keys, np.uint64).view(np.int64), "verdict": batch.column("verdict")})

    universe = stored(found.select("host", "path").mapInArrow(keys_of, "key long").distinct(), "candidate_keys")
    entries = rules.select(F.concat("host", "path").alias("rule"), "verdict").mapInArrow(rule_keys, "key long, verdict string")
    size = universe.count()
    for verdict in ("allow", "block"):
        listed = entries.where(F.col("verdict") == verdict).select("key", F.lit(True).alias("listed"))
        # a listed key that no page has needs no place in the filters
        listed = listed.join(universe, "key", "left_semi")
        cascade = stored(build_cascade(universe.withColumn("listed", F.lit(False)).unionByName(listed), size), "url_cascade")
        found = _look_up(found, cascade, shard_count(size), shapes, verdict)
    longest = F.greatest(F.length("allow"), F.length("block"))
    blocked = F.coalesce(F.length("block") == longest, F.lit(False))
    return found.select(
        "page_id", "host", "path", F.when(blocked, F.col("block")).otherwise(F.col("allow")).alias("rule"),
        F.when(blocked, "block").otherwise("allow").alias("verdict"),
    )


def _look_up(found: DataFrame, cascade: DataFrame, shards: int, shapes: list[tuple[int, int]], name: str) -> DataFrame:
    """Add the longest listed candidate of every row as column ``name``."""
    spark = found.sparkSession
    found = found.withColumn(name, F.lit(None).cast("string"))
    sizes = cascade.groupBy("shard").agg(F.sum(F.length("bits")).alias("size")).orderBy("shard").collect()
    turns: list[list[int]] = []
    held = SENT_BYTES + 1
    for row in sizes:  # one for each shard
        if held + row["size"] > SENT_BYTES:
            turns.append([])
            held = 0
        turns[-1].append(row["shard"])
        held += row["size"]
    for turn in turns:
        own = cascade.where(F.col("shard").between(turn[0], turn[-1])).orderBy("shard", "level").collect()
        levels: dict[int, list[BloomFilter]] = {}
        for row in own:
            levels.setdefault(row["shard"], []).append(
                BloomFilter(np.frombuffer(row["bits"], np.uint8), row["probes"], row["level"])
            )
        sent = spark.sparkContext.broadcast(levels)

        def test(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best = batch.column(name).to_pylist()
                rules = [
                    candidate_rules(h, p, shapes)
                    for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())
                ]
                flat = [(i, rule) for i, own in enumerate(rules) for rule in own]
                keys = np.fromiter((_key(rule) for _, rule in flat), np.uint64, len(flat))
                shard = np.mod(keys.view(np.int64), shards)
                listed = np.zeros(len(flat), bool)
                for number, own_levels in sent.value.items():
                    at = np.flatnonzero(shard == number)
                    listed[at] = listed_in(own_levels, keys[at])
                for i in np.flatnonzero(listed):
                    row, rule = flat[i]
                    if best[row] is None or len(rule) > len(best[row]):
                        best[row] = rule
                at = batch.schema.get_field_index(name)
                yield batch.set_column(at, name, pa.array(best, pa.string()))

        found = found.mapInArrow(test, found.schema)
        if turn is not turns[-1]:
            found = stored(found, "judged_addresses")
    return found
