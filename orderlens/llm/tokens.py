"""Encoding documents with a given BPE vocabulary, and decoding them again.

A block of documents becomes a table of its distinct words. Each distinct word
is encoded once, and the ids are joined back to the texts by word position, so
the cost follows the vocabulary of a text and not its length. Decoding joins
every id with its piece.

Distinct words are themselves made of fewer distinct parts if the tokenizer
ignores case or never joins letters with punctuation; it is asked for both.

This needs a tokenizer that never carries anything over white space: one whose
pre-tokenizer drops it. Its JSON definition is read where the job is started
and sent to the tasks, which need no file of their own.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import LOWER_ASCII, blocks, split_words, text_array, translated

#: Words that are encoded in one call, held apart by a special token.
WORDS_A_CALL = 2000
#: Words that a worker process remembers with their ids.
WORDS_KNOWN = 300_000
#: Bytes of text or ids handled at once: a token takes more room than its text.
TOKEN_BLOCK_BYTES = 6 << 20


class BlockEncoder:
    """Encodes blocks of texts by way of their distinct words."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = list(special)
        self.border, self.border_id = next(iter(special.items()), (None, -1))
        self.known: dict[str, bytes] = {}
        ids = lambda text: self._encode(text).tolist()
        self.ignores_case = ids("Ab") == ids("ab")
        self.parts_punctuation = all(ids(a + b) == ids(a) + ids(b) for a in ("ab", "b1") for b in (",", "...", "*$"))

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word: many in one call, held apart by a special token."""
        if self.border is None or any(token in word for token in self.special for word in words):
            return [self._encode(word).tobytes() for word in words]
        ids = self._encode(self.border.join(words))
        ends = [*(4 * np.flatnonzero(ids == self.border_id)).tolist(), 4 * len(ids)]
        whole = ids.tobytes()
        return [whole[start:end] for start, end in zip([0, *(e + 4 for e in ends[:-1])], ends)]

    def encode_words(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): word ``i`` has ids[offsets[i]:offsets[i + 1]]."""
        # a special token may stand in a word with "<", which stays as it is
        plain = pc.invert(pc.match_substring(vocabulary, "<"))
        simple = vocabulary
        if self.ignores_case:
            simple = translated(text_array(simple), LOWER_ASCII)
        if self.parts_punctuation:
            simple = pc.replace_substring_regex(simple, r"([A-Za-z0-9])([!-&(-/:-@\[-`{-~])", r"\1 \2")
        parts = split_words(pc.if_else(plain, simple, vocabulary))
        offsets, ids = self._encode_parts(parts.vocabulary)
        sizes = np.diff(offsets)[parts.codes]
        return np.concatenate([[0], np.cumsum(sizes)])[parts.offsets], ids[spread(offsets[parts.codes], sizes)]

    def _encode_parts(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = vocabulary.to_pylist()
        found = [self.known.get(word) for word in words]
        new = [i for i, ids in enumerate(found) if ids is None]
        for start in range(0, len(new), WORDS_A_CALL):
            chosen = new[start:start + WORDS_A_CALL]
            for i, ids in zip(chosen, self._encode_words([words[i] for i in chosen])):
                found[i] = ids
                if len(self.known) < WORDS_KNOWN:
                    self.known[words[i]] = ids
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.concatenate([[0], np.cumsum(sizes)]), np.frombuffer(b"".join(found), np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): text ``i`` has ids[offsets[i]:offsets[i + 1]]."""
        words = split_words(column)
        word_offsets, ids = self.encode_words(words.vocabulary)
        sizes = np.diff(word_offsets)[words.codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ends[words.offsets], ids[spread(word_offsets[words.codes], sizes)]


def spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions begins[0], begins[0] + 1, ... of ranges laid end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(begins - before, sizes) + np.arange(int(sizes.sum()))


@lru_cache(maxsize=2)
def block_encoder(definition: str) -> BlockEncoder:
    """The encoder of a task's worker process, built once."""
    return BlockEncoder(definition)


def read_definition(tokenizer_path: str) -> str:
    return Path(tokenizer_path).read_text(encoding="utf-8")


def slices(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Ranges of a number array as binary values."""
    width = values.dtype.itemsize
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer((np.asarray(offsets, np.int64) * width).tobytes()), pa.py_buffer(values.tobytes())],
    ).cast(pa.binary())


def encode_documents(documents: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids) per document; ids are little-endian unsigned 32-bit integers.

    Whole texts are encoded, special tokens that a text names included, none
    added. A null or empty text has no ids. Repeated rows stay and are encoded
    alike; other input columns are ignored; an empty table gives an empty one.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = block_encoder(definition.value)
        for block in blocks(batches, limit=TOKEN_BLOCK_BYTES):
            offsets, ids = encoder.encode(block.column("text"))
            yield pa.record_batch({"doc_id": block.column("doc_id"), "ids": slices(offsets, ids.astype("<u4"))})

    chosen = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(encode, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids, text): the pieces of the ids, in order, joined by a space.

    This is what a tokenizer without a decoder of its own gives back. No ids
    (or null) decode to an empty text; an id outside the vocabulary is an error.
    """
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = block_encoder(definition.value).tokenizer
        pieces = pa.array(
            [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size(with_added_tokens=True))], pa.string()
        )
        for block in blocks(batches, "ids", TOKEN_BLOCK_BYTES):
            ids = pc.fill_null(block.column("ids"), b"").to_pylist()
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
            found = pieces.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found), " ")
            yield pa.record_batch({
                "doc_id": block.column("doc_id"), "ids": block.column("ids"), "text": text,
            })

    chosen = encoded.select("doc_id", "ids")
    return chosen.mapInArrow(decode, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
