"""How common shingles are over all documents, in a table of fixed size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.words import KEEP_CASE, blocks, shingles, split_words

#: Counters; shingles share them by hash, so the table never grows.
COUNTER_BITS = 20
_A_ROW = 1 << 12


def shingle_levels(documents: DataFrame, words: int, table: bytes = KEEP_CASE) -> np.ndarray:
    """Per counter the level of its count over all rows of ``text``: six levels
    to a doubling.

    The level of a shingle hash is ``levels[hash >> (64 - COUNTER_BITS)]``. It
    depends on the hash alone, so it gives all tasks one order from rare to
    common.
    """
    size = 1 << COUNTER_BITS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for block in blocks(batches):
            _, hashes = shingles(split_words(block.column("text"), table), words)
            total += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=size)
        if total.any():
            parts = total.reshape(-1, _A_ROW)
            yield pa.record_batch({"part": np.arange(len(parts)), "counts": [x.tobytes() for x in parts]})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
        if totals:
            yield pa.record_batch({"part": list(totals), "counts": [x.tobytes() for x in totals.values()]})

    schema = "part long, counts binary"
    added = documents.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    levels = np.zeros(size, np.uint8)
    for row in added.collect():  # one row for each 4096 counters
        counts = np.frombuffer(row["counts"], np.int64)
        levels[row["part"] * _A_ROW:(row["part"] + 1) * _A_ROW] = np.round(6 * np.log2(counts + 1.0))
    return levels


def levels_of(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return levels[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
