"""A modified Kneser-Ney model of running text, in sorted arrays of n-grams.

An n-gram is a run of UTF-8 bytes that goes on across the borders between words,
so every script keeps its own characters and the order of words counts. The
number of n-grams grows with the corpus. They are counted and scored in shards,
and each bundle of documents gets back the scores of its own n-grams only.

A run is scored by what stands elsewhere: one use of it, the one that is judged,
is taken from all counts first. Otherwise noise would predict itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import KEEP_CASE, WHITE_SPACE, blocks, mixed, text_array, text_bytes, translated

#: Bytes of an n-gram; with a document's number in a slice it fills 64 bits.
ORDER = 6
#: Bytes of the shortest n-gram. The two before its last one choose the shard, so
#: that all a longer n-gram is compared with is in the same one.
SHORTEST = 3
SHARDS = 256
#: Bytes of text in a bundle of documents.
BUNDLE_BYTES = 16 << 20
#: Bytes of text read at once, and of those whose n-grams are sorted at once: an
#: n-gram takes many times the room of its letter.
PART_BYTES = 1 << 20
SLICE_BYTES = 512 << 10
#: N-grams that are gathered, at least, before equal ones are added up.
LEAST_ADDED = 256 << 10
#: Different n-grams that a task counts before it passes them on.
MOST_COUNTED = 2 << 20

_DOCUMENT_BITS = np.uint64(16)
_BYTE = np.uint64(8)
_SPACES = KEEP_CASE.translate(bytes(32 if b in WHITE_SPACE else b for b in range(256)))
_BORDER = pa.scalar("\0" * (ORDER - 1), pa.large_string())


def _runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(number of the first document, n-grams, their starts, documents after it), in slices.

    The documents are sorted by n-gram; those of n-gram ``i`` begin at ``starts[i]``.
    White space counts as one space, and NUL characters are not predicted.
    """
    for first in range(0, len(column), 1 << int(_DOCUMENT_BITS)):
        texts = text_array(column.slice(first, 1 << int(_DOCUMENT_BITS)))
        offsets, data = text_bytes(translated(pc.binary_join_element_wise(_BORDER, texts, pa.scalar("", pa.large_string())), _SPACES))
        kept = np.ones(len(data), bool)
        kept[1:] = (data[1:] != 32) | (data[:-1] != 32)
        offsets, data = np.concatenate([[0], np.cumsum(kept)])[offsets], data[kept]
        for start in range(0, len(data) - ORDER + 1, SLICE_BYTES):
            end = min(start + SLICE_BYTES, len(data) - ORDER + 1)
            runs = np.zeros(end - start, np.uint64)
            for j in range(ORDER):
                runs <<= _BYTE
                runs |= data[start + j:end + j]
            runs <<= _DOCUMENT_BITS
            runs |= np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(np.clip(offsets, start, end)))
            runs = np.sort(runs[data[start + ORDER - 1:end + ORDER - 1] != 0])
            if len(runs):
                grams = runs >> _DOCUMENT_BITS
                starts = np.concatenate([[0], np.flatnonzero(grams[1:] != grams[:-1]) + 1])
                yield first, grams[starts], starts, (runs & np.uint64(0xFFFF)).astype(np.int64)


def _added(grams: list[np.ndarray], uses: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams, sorted, with the sum of their uses."""
    found = np.concatenate(grams)
    order = np.argsort(found, kind="stable")
    found = found[order]
    starts = np.concatenate([[0], np.flatnonzero(found[1:] != found[:-1]) + 1])
    return found[starts], np.add.reduceat(np.concatenate(uses)[order], starts)


def _to_bytes(grams: np.ndarray) -> bytes:
    """Steps between sorted n-grams, like bytes together: these compress well."""
    return np.diff(grams, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def in_bundles(documents: DataFrame) -> tuple[DataFrame, int]:
    """The rows with the number of their ``bundle``, which depends on ``doc_id`` and
    ``text`` alone, and how many bundles there are."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bundles = size // BUNDLE_BYTES + 1
    return documents.withColumn("bundle", F.pmod(F.xxhash64("doc_id", "text"), F.lit(bundles)).cast("int")), bundles


def _in_shards(bundle: int, kinds: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    shard = (mixed(kinds >> _BYTE & np.uint64(0xFFFF)) % np.uint64(SHARDS)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    borders = np.searchsorted(shard[order], np.arange(SHARDS + 1))
    own = [(i, order[a:b]) for i, (a, b) in enumerate(zip(borders[:-1], borders[1:])) if b > a]
    return pa.record_batch({
        "bundle": pa.array([bundle] * len(own), pa.int32()), "shard": pa.array([i for i, _ in own], pa.int32()),
        "grams": [_to_bytes(kinds[x]) for _, x in own], "uses": [counts[x].tobytes() for _, x in own],
    })


def count_bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of the one bundle that a task reads, in bounded memory."""
    bundle, grams, uses, most = None, [], [], LEAST_ADDED
    for block in blocks(batches, limit=PART_BYTES):
        bundle = block.column("bundle")[0].as_py() if block.num_rows else bundle
        for _, kinds, starts, places in _runs(block.column("text")):
            grams.append(kinds)
            uses.append(np.diff(starts, append=len(places)))
            if sum(map(len, grams)) > most:
                grams, uses = ([x] for x in _added(grams, uses))
                if len(grams[0]) > MOST_COUNTED:
                    yield _in_shards(bundle, grams[0], uses[0])
                    grams, uses = [], []
                most = LEAST_ADDED + 3 * sum(map(len, grams)) // 2
    if grams:
        yield _in_shards(bundle, *_added(grams, uses))


def count_grams(documents: DataFrame, bundles: int) -> DataFrame:
    """(bundle, shard, grams, uses) over the whole texts of all documents: the
    n-grams of each bundle as sorted arrays.

    A bundle with very many different n-grams has several rows for a shard, whose
    uses add up.
    """
    dealt = documents.select("bundle", "text").repartitionById(bundles, F.col("bundle"))
    return dealt.mapInArrow(count_bundle, "bundle int, shard int, grams binary, uses binary")


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken from n-grams with no, one, two, and three or more uses."""
    of_counts = [max(1, int((counts == c).sum())) for c in (1, 2, 3, 4)]
    y = of_counts[0] / (of_counts[0] + 2 * of_counts[1])
    found = [c - (c + 1) * y * of_counts[c] / of_counts[c - 1] for c in (1, 2, 3)]
    return np.concatenate([[0.0], np.clip(found, 0.1, [0.9, 1.8, 2.7])])


def gram_scores(grams: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """Natural log of the probability of each n-gram's last byte, from all other uses.

    ``grams`` are all the sorted n-grams of a shard. Shorter orders count the distinct
    bytes seen before them instead of uses; below the shortest all bytes are alike.
    """
    levels = []
    keys, counts, of = grams, uses, np.arange(len(grams))
    gone = np.ones(len(grams), np.int64)
    for order in range(ORDER, SHORTEST - 1, -1):
        if order < ORDER:
            keys, up, counts = np.unique(keys & np.uint64(256 ** order - 1), return_inverse=True, return_counts=True)
            of = up[of]
        discounts = _discounts(counts)
        histories, history = np.unique(keys >> _BYTE, return_inverse=True)
        taken = discounts[np.minimum(counts, 3)]
        total = np.bincount(history, counts, len(histories))[history[of]] - gone
        left = counts[of] - gone
        own = discounts[np.minimum(left, 3)]
        spare = np.bincount(history, taken, len(histories))[history[of]] - taken[of] + own
        levels.append((left - own, spare, total))
        gone = gone * (left == 0)
    chance = np.full(len(grams), 1 / 256)
    for kept, spare, total in reversed(levels):
        chance = np.where(total > 0, (kept + spare * chance) / np.maximum(total, 1), chance)
    return np.log(chance)


def score_grams(counted: DataFrame) -> DataFrame:
    """(bundle, grams, scores): the n-grams of every bundle with their scores over all bundles.

    Scores are half-precision numbers, whose sums are exact in any order.
    """

    def score(rows: pa.Table) -> pa.Table:
        grams = [_from_bytes(x) for x in rows.column("grams").to_pylist()]
        kinds, uses = _added(grams, [np.frombuffer(x, np.int64) for x in rows.column("uses").to_pylist()])
        scores = gram_scores(kinds, uses).astype(np.float16)
        return pa.table({
            "bundle": rows.column("bundle"), "grams": rows.column("grams"),
            "scores": [scores[np.searchsorted(kinds, x)].tobytes() for x in grams],
        })

    return counted.groupBy("shard").applyInArrow(score, "bundle int, grams binary, scores binary")


class BundleScores:
    """The scores of one bundle's n-grams."""

    def __init__(self, grams: list[bytes], scores: list[bytes]):
        found = np.concatenate([np.zeros(0, np.uint64), *map(_from_bytes, grams)])
        order = np.argsort(found)
        self.grams = found[order]
        self.scores = np.frombuffer(b"".join(scores), np.float16)[order]

    def surprise(self, column: pa.Array) -> np.ndarray:
        """Per text the mean negative log probability of a byte; NaN for an empty text."""
        total, symbols = np.zeros(len(column)), np.zeros(len(column))
        for first, kinds, starts, places in _runs(column):
            scores = np.repeat(self.scores[np.searchsorted(self.grams, kinds)], np.diff(starts, append=len(places)))
            sums = np.bincount(places, scores)
            total[first:first + len(sums)] += sums
            symbols[first:first + len(sums)] += np.bincount(places)
        with np.errstate(invalid="ignore", divide="ignore"):
            return -total / symbols
