"""Exact set membership from a cascade of Bloom filters.

The first filter holds the listed keys. The second holds those keys of the
known universe that the first lets through by mistake, the third the listed
keys that the second lets through, and so on until none is left. For a key of
the universe, the first filter that lacks it tells for sure whether it is
listed. Keys are 64-bit hashes, dealt into shards of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import mixed

#: Keys in a shard, on average.
SHARD_KEYS = 1_000_000


@dataclass
class BloomFilter:
    bits: np.ndarray
    probes: int
    seed: int

    def _places(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return mixed(keys + np.uint64((self.seed * 64 + probe + 1) * 0x9E3779B9)) % np.uint64(len(self.bits) * 8)

    def add(self, keys: np.ndarray) -> None:
        for probe in range(self.probes):
            at = self._places(keys, probe)
            np.bitwise_or.at(self.bits, (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for probe in range(self.probes):
            at = self._places(keys, probe)
            found &= self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
        return found


def bloom_filter(keys: np.ndarray, mistakes: float, seed: int) -> BloomFilter:
    """A filter of ``keys`` that lets through about that share of other keys."""
    a_key = -np.log2(min(0.5, mistakes))
    made = BloomFilter(np.zeros(int(len(keys) * a_key * 1.45) // 8 + 8, np.uint8), max(1, round(a_key)), seed)
    made.add(keys)
    return made


def build_levels(listed: np.ndarray, others: np.ndarray) -> list[BloomFilter]:
    """The cascade that tells ``listed`` from ``others``; none if nothing is listed."""
    levels: list[BloomFilter] = []
    inside, outside = listed, others
    while len(inside):
        share = len(inside) / max(1, 2 * len(outside)) if not levels else 0.5
        levels.append(bloom_filter(inside, share, len(levels)))
        inside, outside = outside[levels[-1].has(outside)], inside
    return levels


def listed_in(levels: list[BloomFilter], keys: np.ndarray) -> np.ndarray:
    """Whether each key of the universe is a listed one."""
    result = np.full(len(keys), len(levels) % 2 == 1)
    open_ = np.arange(len(keys))
    for depth, level in enumerate(levels):
        has = level.has(keys[open_])
        result[open_[~has]] = depth % 2 == 1
        open_ = open_[has]
    return result


def build_cascade(keys: DataFrame, universe_size: int) -> DataFrame:
    """(shard, level, probes, bits) from (key long, listed boolean).

    ``keys`` is the whole universe, repeated keys allowed; a key is listed if
    any of its rows is. There are ``shard_count(universe_size)`` shards.
    """
    shards = shard_count(universe_size)

    def build(shard: pa.Table) -> pa.Table:
        key = shard.column("key").to_numpy().view(np.uint64)
        listed = shard.column("listed").to_numpy()
        levels = build_levels(key[listed], key[~listed])
        return pa.table({
            "shard": pa.array([shard.column("shard")[0].as_py()] * len(levels), pa.int64()),
            "level": pa.array(range(len(levels)), pa.int32()),
            "probes": pa.array([x.probes for x in levels], pa.int32()),
            "bits": pa.array([x.bits.tobytes() for x in levels], pa.binary()),
        })

    return (
        keys.groupBy("key").agg(F.max("listed").alias("listed"))
        .withColumn("shard", F.pmod("key", F.lit(shards)))
        .groupBy("shard").applyInArrow(build, "shard long, level int, probes int, bits binary")
    )


def shard_count(universe_size: int) -> int:
    return max(1, -(-universe_size // SHARD_KEYS))
