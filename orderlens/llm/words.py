"""Words, word hashes and shingles of whole documents, in Arrow blocks.

Tasks see documents as Arrow record batches. A block's texts are split by
Arrow's compute kernels, so a word costs no Python object: it is a code into
the block's vocabulary, and everything counted per word is computed once per
vocabulary entry and looked up by code.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text handled at once; a longer document is a block of its own.
BLOCK_BYTES = 6 << 20

WHITE_SPACE = b" \t\n\v\f\r"
KEEP_CASE = bytes(range(256))
LOWER_ASCII = bytes(range(256)).lower()

_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of a block: document ``i`` has codes[offsets[i]:offsets[i + 1]]."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def documents(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, equal for equal words in any task."""
        own = np.fromiter(
            (xxhash.xxh3_64_intdigest(w) for w in self.vocabulary.cast(pa.large_binary()).to_pylist()),
            np.uint64,
            len(self.vocabulary),
        )
        return own[self.codes] if len(own) else np.zeros(0, np.uint64)


def text_array(column: pa.Array) -> pa.Array:
    """The column as large strings in one buffer, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pa.concat_arrays([pc.fill_null(column.cast(pa.large_string()), "")])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a :func:`text_array`, without a copy."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """Every byte replaced by its entry in ``table``, which may change ASCII bytes only."""
    _, data = text_bytes(texts)
    return pa.LargeStringArray.from_buffers(
        len(texts), texts.buffers()[1], pa.py_buffer(data.tobytes().translate(table)), offset=texts.offset
    )


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each holds at most ``limit`` bytes of text or one document."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)


def whole_keys(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The batches, sorted by ``key``, regrouped so that no key is in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by it."""
    for table in whole_keys(batches, key):
        keys = table.column(key).to_numpy()
        borders = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in zip([0, *borders.tolist()], [*borders.tolist(), len(keys)]):
            if end > start:
                yield table.slice(start, end - start)


def split_words(column: pa.Array, table: bytes = KEEP_CASE) -> Words:
    """Split every text after replacing its bytes by ``table``."""
    spaces = table.translate(bytes(32 if b in WHITE_SPACE else b for b in range(256)))
    lists = pc.split_pattern(translated(text_array(column), spaces), " ")
    flat, offsets = lists.values, lists.offsets.to_numpy()
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(real)])
    encoded = flat.filter(pa.array(real)).dictionary_encode()
    codes = encoded.indices.to_numpy() if len(encoded) else np.zeros(0, np.int32)
    return Words(before[offsets], codes, encoded.dictionary)


def without_words(column: pa.Array, words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked in ``gone`` and the white space behind them.

    Everything else stays to the byte; nulls become empty texts.
    """
    texts = text_array(column)
    if not gone.any():
        return texts
    offsets, data = text_bytes(texts)
    offsets, data = offsets - offsets[0], data[offsets[0]:offsets[-1]]
    space = np.isin(np.arange(256), list(WHITE_SPACE))[data]
    begins = ~space
    begins[1:] &= space[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(space))]
    begins[inner] = ~space[inner]  # a text can begin right behind another one's last word
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(space))
    last = words.offsets[1:][words.counts > 0] - 1
    ends[last] = offsets[1:][words.counts > 0]
    edges = np.zeros(len(space) + 1, np.int8)
    edges[starts[gone]] += 1
    np.subtract.at(edges, ends[gone], 1)
    kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
    before = np.concatenate([[0], np.cumsum(kept)])
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(before[offsets]), pa.py_buffer(data[kept]))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on, across document borders too."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    last = len(hashes) - n + 1
    total = hashes[:last].copy()
    for j in range(1, n):
        total *= _ODD
        total += hashes[j:last + j]
    return mixed(total)


def within(offsets: np.ndarray, n: int) -> np.ndarray:
    """Whether the ``n`` words from each position on lie in one document."""
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(int(offsets[-1]))
    return left[:max(0, len(left) - n + 1)] >= n


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(document index, hash) of every ``n``-word shingle, in text order.

    A document with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    hashes, documents = words.hashes(), words.documents()
    own = ngram_hashes(hashes, n)
    inside = within(words.offsets, n)
    found, values = documents[:len(own)][inside], own[inside]
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        whole = []
        for i in short:
            total = np.uint64(words.counts[i])
            for h in hashes[words.offsets[i]:words.offsets[i + 1]]:
                total = np.uint64((int(total) * int(_ODD) + int(h)) & 0xFFFFFFFFFFFFFFFF)
            whole.append(total)
        found = np.concatenate([found, short])
        values = np.concatenate([values, mixed(np.array(whole, np.uint64))])
    return found, values
