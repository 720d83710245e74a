"""Packing documents into training sequences of one length with little padding.

Documents fall at random into groups of bounded size, and each group is packed
on its own by first-fit decreasing: the longest document first, each into the
first sequence with room for it. A tournament tree over the room left in the
sequences finds that one in a logarithmic number of steps. Documents longer
than a sequence give whole sequences first, and only their rest is packed.
Last, the emptiest sequences are cut up to fill the gaps in the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tokens import TOKEN_BLOCK_BYTES, block_encoder, read_definition, slices
from orderlens.llm.words import blocks, by_key

SEQUENCE = 2048
#: Documents in a group, on average.
GROUP_DOCUMENTS = 4096
#: Gaps smaller than this stay padding, so that no text is cut into crumbs.
LEAST_PIECE = 16


class RoomTree:
    """A tournament tree: every node holds the most room of the bins below it."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def first_with(self, size: int) -> int:
        node = 1
        while node < self.leaves:
            node *= 2
            if self.most[node] < size:
                node += 1
        return node - self.leaves

    def take(self, at: int, size: int) -> None:
        node = at + self.leaves
        self.most[node] -= size
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])


def pack(sizes: list[int], length: int = SEQUENCE, least_piece: int = LEAST_PIECE) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document index, start in the document, size).

    Every token of every document lies in exactly one piece; empty documents
    have none. Equal sizes keep their order.
    """
    full, rests = [], []
    for i, size in enumerate(sizes):
        whole = size // length * length
        full += [[(i, start, length)] for start in range(0, whole, length)]
        if size > whole:
            rests.append((i, whole, size - whole))
    rests.sort(key=lambda piece: -piece[2])
    tree = RoomTree(len(rests), length)
    bins: list[list[tuple[int, int, int]]] = [[] for _ in rests]
    for piece in rests:
        at = tree.first_with(piece[2])
        tree.take(at, piece[2])
        bins[at].append(piece)
    return full + _fill_gaps([b for b in bins if b], length, least_piece)


def _fill_gaps(bins: list[list[tuple[int, int, int]]], length: int, least_piece: int) -> list[list[tuple[int, int, int]]]:
    room = [length - sum(size for _, _, size in b) for b in bins]
    order = sorted(range(len(bins)), key=lambda b: room[b])
    low, high = 0, len(order) - 1
    while low < high:
        to, source = order[low], order[high]
        if room[to] < least_piece:
            low += 1
        elif not bins[source]:
            high -= 1
        else:
            document, start, size = bins[source].pop()
            moved = min(size, room[to])
            bins[to].append((document, start, moved))
            room[to] -= moved
            room[source] += size
            if size > moved:
                bins[source].append((document, start + moved, size - moved))
                room[source] -= size - moved
    return [b for b in bins if b]


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, length: int = SEQUENCE,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id``, ``offset`` (the piece's place in the sequence, from 0 on
    without gaps). Every document is encoded whole and ends with ``end_id``, so
    a null or empty text still has that one id. Repeated rows are packed each
    for itself; other input columns are ignored; an empty table gives none.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))
    chosen = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    groups = max(1, round(documents.count() / GROUP_DOCUMENTS))
    id_type = chosen.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = block_encoder(definition.value)
        width = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        for block in blocks(batches, limit=TOKEN_BLOCK_BYTES):
            offsets, ids = encoder.encode(block.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            yield pa.record_batch({
                "doc_id": block.column("doc_id"), "bucket": block.column("bucket"),
                "width": np.full(block.num_rows, width.itemsize, np.int32),
                "ids": slices(offsets + np.arange(len(offsets)), ids.astype(width)),
            })

    def place_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches, "bucket"):
            yield from place(group).to_batches()

    def place(group: pa.Table) -> pa.Table:
        bucket = group.column("bucket")[0].as_py()
        ids = [
            np.frombuffer(x, f"<u{w}") for x, w in zip(group.column("ids").to_pylist(), group.column("width").to_pylist())
        ]
        rows = [
            (document, start, size, sequence, offset)
            for sequence, pieces in enumerate(pack([len(x) for x in ids], length))
            for (document, start, size), offset in zip(pieces, np.cumsum([0] + [p[2] for p in pieces]))
        ]
        document, start, size, sequence, offset = np.array(rows, np.int64).T
        return pa.table({
            "doc_id": group.column("doc_id").take(pa.array(document)), "start": start, "length": size,
            "ids": [ids[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(document, start, size)],
            "doc_tokens": np.array([len(x) for x in ids], np.int64)[document],
            "sequence_id": (bucket << 32) + sequence, "offset": offset,
        })

    bucket = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups))
    return (
        chosen.withColumn("bucket", bucket)
        .mapInArrow(encode, f"doc_id {id_type}, bucket long, width int, ids binary")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(
            place_all,
            f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
        )
    )
