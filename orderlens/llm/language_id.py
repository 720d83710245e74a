"""Naming the language of documents with a small byte network.

The network is fitted to a bounded sample of labelled documents where the job is
started. Then every byte of every document is labelled, and a document's score
for a language is the mean of its bytes' probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.byte_network import PADDING, ByteNetwork, cut_segments, train_network
from orderlens.llm.carried import Carried
from orderlens.llm.words import blocks

#: Labelled passages for each language that the network learns from.
SAMPLE_PASSAGES = 500
#: Characters of a passage; every document is a row of them from start to end.
PASSAGE_CHARS = 400
#: Segments labelled side by side.
SIDE_BY_SIDE = 2048
#: Bytes of text held as segments at once.
HELD_BYTES = 4 << 20
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    network: ByteNetwork | None

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """(texts, languages): the mean probabilities of each text's bytes."""
        segments, ends = cut_segments(texts)
        sums = np.zeros((len(self.languages), segments.shape[1]))
        for start in range(0, segments.shape[1], SIDE_BY_SIDE):
            part = segments[:, start:start + SIDE_BY_SIDE]
            sums[:, start:start + SIDE_BY_SIDE] = np.einsum("tcs,ts->cs", self.network.label(part), (part != PADDING).astype(np.float32))
        total = np.concatenate([np.zeros((len(sums), 1)), np.cumsum(sums, axis=1)], axis=1)
        by_text = (total[:, ends[1:]] - total[:, ends[:-1]]).T
        return by_text / np.maximum(by_text.sum(axis=1, keepdims=True), 1e-12)


def learn_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model to ``SAMPLE_PASSAGES`` passages of each language.

    Any passage of any document can be among them, wherever it stands. A hash
    decides, with a limit that follows from the number of a language's passages, so
    the task that picks the sample gets about twice as many, however large the
    corpus is. Rows without a text or language are left out; with no rows left, the
    model knows no language.
    """
    passages = F.ceil(F.length(text) / PASSAGE_CHARS).cast("int")
    rows = labelled.where((F.length(text) > 0) & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), passages.alias("passages"), F.xxhash64(doc_id, text).alias("hash")
    )
    held = {r["lang"]: r["all"] for r in rows.groupBy("lang").agg(F.sum("passages").alias("all")).collect()}
    if not held:
        return LanguageModel([], None)
    # hashes are even, so about twice the wanted number lies below the limit
    limit = {name: int(2**63 * (min(1.0, (2 * SAMPLE_PASSAGES + 50) / count) * 2 - 1)) - 1 for name, count in held.items()}
    limits = F.create_map(*(F.lit(x) for item in limit.items() for x in item))
    order = lambda i: F.xxhash64("hash", i)
    chosen = F.filter(F.sequence(F.lit(0), F.col("passages") - 1), lambda i: order(i) <= limits[F.col("lang")])
    passage = lambda i: F.substring("text", i * PASSAGE_CHARS + 1, F.lit(PASSAGE_CHARS))
    drawn = rows.select("lang", F.explode(F.transform(chosen, lambda i: F.struct(order(i).alias("order"), passage(i).alias("text")))).alias("p"))
    first = Window.partitionBy("lang").orderBy("p.order", "p.text")
    sample = (
        drawn.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= SAMPLE_PASSAGES)
        .select("lang", "p.text").orderBy("lang", "text").collect()
    )
    languages = sorted({row["lang"] for row in sample})
    segments, ends = cut_segments([row["text"].encode() for row in sample])
    classes = np.repeat([languages.index(row["lang"]) for row in sample], np.diff(ends))
    return LanguageModel(languages, train_network(segments, classes, len(languages)))


def identify_languages(
    documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """(doc_id, lang_pred, score) for every document, from its text alone, then
    the columns named in ``carry`` unchanged.

    ``score`` is the language's mean probability over all bytes. A text that is
    null or has no letter, and any text if the model knows no language, gives
    ``und`` and a score of 0. Repeated rows stay; other input columns are
    ignored; an empty table gives an empty result.
    """
    carried = Carried(documents, carry, {"doc_id": doc_id, "text": text})
    chosen = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *carried.columns)
    sent = chosen.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*sent.value.languages, UNKNOWN], object)
        for block in blocks(batches, limit=HELD_BYTES):
            best, score = np.full(block.num_rows, len(names) - 1), np.zeros(block.num_rows)
            read = pc.fill_null(pc.match_substring_regex(block.column("text"), r"\pL"), False).to_numpy(zero_copy_only=False)
            rows = np.flatnonzero(read) if len(names) > 1 else []
            if len(rows):
                scores = sent.value.scores(block.column("text").take(pa.array(rows)).cast(pa.binary()).to_pylist())
                best[rows], score[rows] = scores.argmax(axis=1), scores.max(axis=1)
            yield pa.record_batch({
                "doc_id": block.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": score,
                **carried.of(block),
            })

    schema = f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double{carried.schema}"
    return chosen.mapInArrow(identify, schema).withColumnsRenamed(carried.names)
