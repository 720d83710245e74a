"""Removing passages that already stand earlier in the corpus.

A window is a number of consecutive words. Every word goes that lies in a
window found earlier too: in a document with a smaller id, or earlier in the
same one. No text is compared with all others:

1. Each window names one of its short word sequences as its anchor, the rarest
   by a table of fixed size. Equal windows name equal anchors, and neighbouring
   windows mostly the same, so a document becomes a few passages, each with its
   anchor.
2. Passages meet by anchor. Of equal passages all but the first go whole.
3. Where different passages share an anchor, they form a shard of reference
   text: a suffix automaton grows over them in corpus order, and the matching
   statistics of each against those before show which windows came earlier.
4. An anchor with too many different passages for one automaton, as in tables of
   few distinct words, has its windows compared by hash, each by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.carried import Carried
from orderlens.llm.frequencies import levels_of, shingle_levels
from orderlens.llm.storage import stored
from orderlens.llm.suffix_automaton import SuffixAutomaton
from orderlens.llm.tokens import slices, spread
from orderlens.llm.words import Words, blocks, by_key, mixed, ngram_hashes, split_words, within, without_words

WINDOW = 20
ANCHOR = 6

#: Different passages that one automaton holds at most.
MOST_IN_SHARD = 4096

_ODD = 0x9E3779B97F4A7C15


def _tags(words: Words, hashes: np.ndarray) -> np.ndarray:
    """16 bits of each text, which tell texts apart that share an id."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
    return (mixed(sums[words.offsets[1:]] - sums[words.offsets[:-1]]) >> np.uint64(48)).astype(np.int64)


def _places(starts: np.ndarray, windows: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """First word, number of windows and text tag in one number, sorted by the first word."""
    return starts << 24 | windows << 16 | tags


def passages(words: Words, hashes: np.ndarray, levels: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(first word, windows, anchor, identity) of all passages of a block.

    A passage is a run of windows with one anchor. The anchor is the leftmost
    rarest word sequence in a window, so it depends on the window's words only.
    """
    starts = np.flatnonzero(within(words.offsets, window))
    if not len(starts):
        return starts, starts, starts.astype(np.uint64), starts.astype(np.uint64)
    grams = ngram_hashes(hashes, ANCHOR)
    rank = levels_of(grams, levels).astype(np.uint64) << np.uint64(56) | (grams >> np.uint64(40)) << np.uint64(32)
    least, span = rank | np.arange(len(grams), dtype=np.uint64), 1
    wanted = window - ANCHOR + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(starts)))
    begins, anchor = starts[first], anchor[first]
    ends = begins + windows + window - 1
    # a hash of any range of words, from sums of hashes times powers
    power = np.cumprod(np.full(len(hashes) + 1, _ODD, np.uint64))
    back = np.cumprod(np.full(len(hashes) + 1, pow(_ODD, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:-1], dtype=np.uint64)])
    identity = mixed((sums[ends] - sums[begins]) * back[begins] + windows.astype(np.uint64))
    return begins, windows, grams[anchor], identity


def covered_spans(texts: Iterable[Sequence[int]], window: int) -> Iterator[list[tuple[int, int]]]:
    """Per text the maximal spans (start, length) made of windows that an earlier text has."""
    known = SuffixAutomaton()
    for text in texts:
        spans: list[tuple[int, int]] = []
        for end, length in enumerate(known.matches(text), 1):
            if length >= window:
                start = end - window
                if spans and start <= sum(spans[-1]):
                    start = spans.pop()[0]
                spans.append((start, end - start))
        known.add(text)
        yield spans


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus.

    Columns: ``doc_id``, ``text`` (without the repeated words and the white space
    behind each; the rest is unchanged), ``n_words`` (before), ``n_removed``, then
    the columns named in ``carry`` unchanged. All windows are judged on the input,
    not on what is left.

    A null or empty text has no words and gives an empty text. Rows that repeat
    both id and text count as one document; texts that share an id are judged
    each for itself, in no stated order among them; a null id comes first.
    Extra columns are ignored, and an empty table gives an empty result.
    """
    if not ANCHOR < window < 256:
        raise ValueError(f"a window must have {ANCHOR + 1} to 255 words")
    spark = documents.sparkSession
    carried = Carried(documents, carry)
    chosen = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    levels = spark.sparkContext.broadcast(shingle_levels(chosen, ANCHOR))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            block = block.take(pc.sort_indices(block.column("doc_id"), null_placement="at_start"))
            words = split_words(block.column("text"))
            hashes = words.hashes()
            begins, windows, anchor, identity = passages(words, hashes, levels.value, window)
            document = np.searchsorted(words.offsets, begins, side="right") - 1
            place = _places(begins - words.offsets[document], windows, _tags(words, hashes)[document])
            # all but the first of equal passages in a block are settled here,
            # and spread out, so that a passage everywhere is no hot key
            _, lead, group = np.unique(anchor ^ mixed(identity), return_index=True, return_inverse=True)
            lead = lead[group]
            copy = lead != np.arange(len(lead))
            anchor[copy] = mixed(identity[copy] + begins[copy].astype(np.uint64))
            # a repeated row has no passages of its own
            ids = pc.fill_null(block.column("doc_id").dictionary_encode().indices, -1).to_numpy()[document]
            own = np.flatnonzero(~copy | (ids != ids[lead]) | (place != place[lead]))
            yield pa.record_batch({
                "anchor": anchor[own].view(np.int64), "identity": identity[own].view(np.int64),
                "doc_id": block.column("doc_id").take(pa.array(document[own])), "place": place[own], "copy": copy[own],
            })

    same = Window.partitionBy("anchor", "identity").orderBy("doc_id", "place")
    # rows equal in id and place are one passage of a repeated row
    first = F.rank().over(same) == 1
    found = (
        chosen.mapInArrow(find, f"anchor long, identity long, doc_id {id_type}, place long, copy boolean")
        .repartition("anchor")
        .withColumns({"first": first, "leads": F.row_number().over(same) == 1})
        .withColumn("kinds", F.sum(F.col("leads").cast("int")).over(Window.partitionBy("anchor")))
        .where(F.col("copy") | ~F.col("first") | (F.col("leads") & (F.col("kinds") > 1)))
        .select(
            "anchor", "doc_id", "place", (F.col("copy") | ~F.col("first")).alias("repeated"),
            (F.col("kinds") > MOST_IN_SHARD).alias("crowded"),
        )
    )
    found = stored(found, "repeated_passages")

    def cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block.column("text"))
            hashes = words.hashes()
            wanted = block.column("wanted")
            document = pc.list_parent_indices(wanted).to_numpy()
            anchor, place, crowded = (pc.struct_field(wanted.flatten(), i).to_numpy(zero_copy_only=False) for i in range(3))
            own = np.flatnonzero((place & 0xFFFF) == _tags(words, hashes)[document])
            document, anchor, place, crowded = document[own], anchor[own], place[own], crowded[own]
            sizes = (place >> 16 & 0xFF) + window - 1
            text_of = hashes[spread(words.offsets[document] + (place >> 24), sizes)]
            yield pa.record_batch({
                "anchor": anchor, "crowded": crowded, "doc_id": block.column("doc_id").take(pa.array(document)), "place": place,
                "words": slices(np.concatenate([[0], np.cumsum(sizes)]), text_of),
            })

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in by_key(batches, "anchor"):
            places = shard.column("place").to_pylist()
            texts = (np.frombuffer(w, np.uint64).tolist() for w in shard.column("words").to_pylist())
            rows = [
                (i, ((places[i] >> 24) + start) << 24 | (length - window + 1) << 16 | places[i] & 0xFFFF)
                for i, spans in enumerate(covered_spans(texts, window)) for start, length in spans
            ]
            if rows:
                yield pa.record_batch({
                    "doc_id": shard.column("doc_id").combine_chunks().take(pa.array([r[0] for r in rows])),
                    "place": pa.array([r[1] for r in rows]),
                })

    def windows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("place").to_numpy()
            for i, held in enumerate(batch.column("words").to_pylist()):
                found = ngram_hashes(np.frombuffer(held, np.uint64), window)
                place = _places((places[i] >> 24) + np.arange(len(found)), np.int64(1), places[i] & 0xFFFF)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array([i] * len(found))), "place": place,
                    "window_hash": found.view(np.int64),
                })

    wanted = found.where(~F.col("repeated")).groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "place", "crowded")).alias("wanted")
    ).withColumnRenamed("doc_id", "wanted_id")
    texts = stored(
        chosen.join(wanted, chosen["doc_id"].eqNullSafe(wanted["wanted_id"])).drop("wanted_id")
        .mapInArrow(cut_out, f"anchor long, crowded boolean, doc_id {id_type}, place long, words binary"),
        "passage_words",
    )
    matched = (
        texts.where(~F.col("crowded")).drop("crowded")
        .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "place")
        .mapInArrow(match, f"doc_id {id_type}, place long")
    )
    single = texts.where("crowded").select("doc_id", "place", "words").mapInArrow(
        windows_of, f"doc_id {id_type}, place long, window_hash long"
    )
    at = F.struct("doc_id", "place")
    earliest = single.groupBy("window_hash").agg(F.min(at).alias("earliest"))
    later = single.join(earliest, "window_hash").where(at != F.col("earliest")).select("doc_id", "place")
    gone = found.where("repeated").select("doc_id", "place").unionByName(matched).unionByName(later).groupBy("doc_id").agg(
        F.collect_list("place").alias("gone")
    ).withColumnRenamed("doc_id", "gone_id")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block.column("text"))
            gone = pc.fill_null(block.column("gone"), pa.scalar([], block.column("gone").type))
            document, place = pc.list_parent_indices(gone).to_numpy(), gone.flatten().to_numpy()
            own = (place & 0xFFFF) == _tags(words, words.hashes())[document]
            start, size = words.offsets[document[own]] + (place[own] >> 24), (place[own] >> 16 & 0xFF) + window - 1
            edges = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + size, -1)
            repeated = np.cumsum(edges[:-1]) > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(repeated)])[words.offsets])
            yield pa.record_batch({
                "doc_id": block.column("doc_id"), "text": without_words(block.column("text"), words, repeated).cast(pa.string()),
                "n_words": words.counts, "n_removed": removed, **carried.of(block),
            })

    whole = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *carried.columns)
    left = whole.join(gone, whole["doc_id"].eqNullSafe(gone["gone_id"]), "left").drop("gone_id").mapInArrow(
        remove, f"doc_id {id_type}, text string, n_words long, n_removed long{carried.schema}"
    )
    return left.withColumnsRenamed(carried.names)
