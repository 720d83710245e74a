"""Quality rules: which documents read like running text of their language.

Plain rules reject very short documents and documents that mostly repeat
themselves. The others are judged by their perplexity under a model of the text
of the whole corpus: text far harder to predict than its language's usual
document is noise or words in no order, text far easier is boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.carried import Carried
from orderlens.llm.storage import stored
from orderlens.llm.text_model import PART_BYTES, BundleScores, count_grams, in_bundles, score_grams
from orderlens.llm.words import blocks, mixed, ngram_hashes, split_words, text_array, text_bytes, within

LEAST_WORDS = 20
REPEAT_WINDOW = 8
#: Percent of words that may lie in repeated windows.
MOST_REPEATED = 30
#: Half the width of a language's band, in spreads of its documents.
BAND_SPREADS = 6.0
#: Spreads below this count as this, for languages with few or equal documents.
LEAST_SPREAD = 0.02
#: Documents with fewer words get a band wider by the root of what they lack.
STEADY_WORDS = 300
#: Texts are shuffled in so many turns, so that only a share of them is on the disks at once.
TURNS = 3

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    offsets, flat = lines.offsets.to_numpy(), lines.values
    has_word = pc.greater(pc.binary_length(pc.ascii_trim(flat, " \t\n\v\f\r")), 0).to_numpy(zero_copy_only=False)
    codes = flat.dictionary_encode()
    document = np.repeat(np.arange(len(texts)), np.diff(offsets))
    own = document * (len(codes.dictionary) + 1) + codes.indices.to_numpy()
    again = pd.Series(own).duplicated().to_numpy() & has_word
    return np.bincount(document[again], minlength=len(texts))


def _repeated_words(words, n: int) -> np.ndarray:
    """Words per document covered by an ``n``-word window that it holds more than once."""
    documents = words.documents()
    inside = within(words.offsets, n)
    starts = np.flatnonzero(inside)
    keys = ngram_hashes(words.hashes(), n)[inside] ^ mixed(documents[starts].astype(np.uint64))
    starts = starts[pd.Series(keys).duplicated(keep=False).to_numpy()]
    edges = np.zeros(len(words.codes) + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + n, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return np.bincount(documents[covered], minlength=len(words.offsets) - 1)


def text_measures(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures of every text in a block."""
    texts, words = text_array(column), split_words(column)
    offsets, data = text_bytes(texts)
    symbols = np.flatnonzero(_IS_SYMBOL[data])
    lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    chars = np.concatenate([[0], np.cumsum(lengths[words.codes] if len(words.codes) else [])]).astype(np.int64)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(chars[words.offsets]),
        "n_symbols": np.diff(np.searchsorted(symbols, offsets)),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": _repeated_words(words, REPEAT_WINDOW),
    }


def _of_language(values: dict[str | None, float]) -> Column:
    """The value of the row's ``lang``."""
    named = F.create_map(*(F.lit(x) for lang, value in values.items() if lang is not None for x in (lang, value)))
    return F.when(F.col("lang").isNull(), F.lit(values.get(None)).cast("double")).otherwise(
        F.try_element_at(named.cast("map<string,double>"), "lang")
    )


def perplexity_bands(measured: DataFrame) -> tuple[Column, Column]:
    """The middle of the surprise of all documents in the row's language, and half
    the width of the band for the row's length.

    Middle and spread are medians, so noise has to be half of a language to move them.
    """
    by_language = measured.where("surprise IS NOT NULL").groupBy("lang")
    # one entry for each language
    middle = _of_language(dict(by_language.agg(F.percentile_approx("surprise", 0.5, 10000)).collect()))
    stretch = F.greatest(F.lit(1.0), F.sqrt(F.lit(float(STEADY_WORDS)) / F.greatest(F.lit(1), "n_words")))
    spreads = by_language.agg(F.percentile_approx(F.abs(F.col("surprise") - middle) / stretch, 0.5, 10000)).collect()
    return middle, BAND_SPREADS * stretch * _of_language({lang: max(LEAST_SPREAD, 1.4826 * x) for lang, x in spreads})


def judge_quality(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", carry: Sequence[str] = ()
) -> DataFrame:
    """One row per document with its measures and the verdict ``kept``.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``perplexity`` (per byte; null
    without words), ``lower`` and ``upper`` (the band for the document's
    language and length), ``base_failed``, ``kept``, then the columns named in
    ``carry`` unchanged.

    A null or empty text has no words and is rejected. Documents without a
    language form a group of their own. Repeated rows are judged alike; other
    input columns are ignored; an empty table gives an empty result.
    """
    carried = Carried(documents, carry, {"doc_id": doc_id, "lang": lang, "text": text})
    chosen = documents.select(
        F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text"), *carried.columns
    )
    bundled, bundles = in_bundles(chosen)
    turns = min(TURNS, bundles)

    def in_turns(step: Callable[[DataFrame], DataFrame], rows: DataFrame, name: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            stored(step(rows.where(F.col("bundle") % turns == turn)), name) for turn in range(turns)
        ])

    counted = in_turns(lambda texts: count_grams(texts, bundles), bundled, "gram_counts")
    scores = stored(score_grams(counted), "gram_scores")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, values, known = [], [], None
        for block in blocks(batches, limit=PART_BYTES):
            is_text = pc.is_null(block.column("scores"))
            of_bundle, block = block.filter(pc.invert(is_text)), block.filter(is_text)
            grams += of_bundle.column("grams").to_pylist()
            values += of_bundle.column("scores").to_pylist()
            if not block.num_rows:
                continue
            if known is None:
                known, grams, values = BundleScores(grams, values), [], []
            measures = text_measures(block.column("text"))
            surprise = np.where(measures["n_words"] > 0, known.surprise(block.column("text")), np.nan)
            yield pa.record_batch({
                "doc_id": block.column("doc_id"), "lang": block.column("lang"), **measures,
                "surprise": pa.array(surprise, from_pandas=True), **carried.of(block),
            })

    schema = f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, lang string, "
    schema += "".join(f"{name} long, " for name in _MEASURES) + "surprise double" + carried.schema

    def meet(rows: DataFrame) -> DataFrame:
        # a bundle's scores come before its documents
        dealt = rows.repartitionById(bundles, F.col("bundle")).sortWithinPartitions(F.col("scores").isNull())
        return dealt.mapInArrow(measure, schema)

    measured = in_turns(meet, bundled.unionByName(scores, allowMissingColumns=True), "measured_texts")
    middle, half = perplexity_bands(measured)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = measured.select(
        "doc_id", *_MEASURES, F.exp("surprise").alias("perplexity"), F.exp(middle - half).alias("lower"),
        F.exp(middle + half).alias("upper"), failed.alias("base_failed"), *carried.names,
    )
    kept = ~F.col("base_failed") & F.col("perplexity").between(F.col("lower"), F.col("upper"))
    return judged.select(
        *judged.columns[:len(judged.columns) - len(carried.names)], kept.alias("kept"), *carried.names
    ).withColumnsRenamed(carried.names)
