"""Finding license texts and notices in documents, by a positional word index.

The places of all licence words in a block of documents are listed once, by word.
Each template then takes the list of the word of its key phrase that is rarest over
the whole corpus: every place in it proposes where the template would start, and
the other words are compared at their relative positions. A match counts when
enough of them agree and the key phrase stands whole in its place. A template
whose rarest word a block lacks costs nothing there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import Words, blocks, split_words

#: A to Z lower-cased; ASCII other than letters and digits separates words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Share of a template's words that must agree.
LEAST_SHARE = 0.8


@dataclass(frozen=True)
class Template:
    """A license text; ``phrase`` is the part that must stand word by word."""

    label: str
    text: str
    phrase: str

    @property
    def words(self) -> list[str]:
        return self.text.split()


def notice(label: str, phrase: str) -> Template:
    return Template(label, phrase, phrase)


#: The names by which common licenses are cited.
CITATIONS = (
    notice("mit", "mit license"),
    notice("apache", "apache license"),
    notice("gpl", "general public license"),
)

#: Main paragraphs of license texts, and notices that reserve rights.
LICENSE_TEXTS = (
    Template(
        "mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge",
    ),
    Template(
        "mit", "the above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the software", "this permission notice shall be included in all copies",
    ),
    Template(
        "mit", "in no event shall the authors or copyright holders be liable for any claim damages or other liability",
        "in no event shall the authors or copyright holders be liable",
    ),
    Template(
        "bsd", "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the"
        " following disclaimer", "redistributions of source code must retain",
    ),
    Template(
        "bsd", "this software is provided by the copyright holders and contributors as is and any express or implied"
        " warranties", "provided by the copyright holders and contributors as is",
    ),
    Template(
        "apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        "you may not use this file except in compliance with the license",
    ),
    Template(
        "apache", "unless required by applicable law or agreed to in writing software distributed under the license is"
        " distributed on an as is basis", "software distributed under the license is distributed on an as is basis",
    ),
    Template(
        "gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
        "under the terms of the gnu general public license",
    ),
    Template(
        "gpl", "this program is distributed in the hope that it will be useful but without any warranty",
        "distributed in the hope that it will be useful",
    ),
    Template(
        "isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is"
        " hereby granted", "for any purpose with or without fee is hereby granted",
    ),
    Template(
        "unlicense", "this is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
    Template(
        "cc0", "has waived all copyright and related or neighboring rights to this work",
        "waived all copyright and related or neighboring rights",
    ),
    notice("cc0", "cc0 1 0 universal"),
    notice("cc-by-nc", "cc by nc"),
    notice("cc-by-nc", "creative commons attribution noncommercial"),
    notice("mpl", "mozilla public license"),
    notice("reserved", "all rights reserved"),
)


def _word_use(documents: DataFrame, licence_words: list[str]) -> np.ndarray:
    """In how many rows of ``text`` each licence word stands."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(licence_words), np.int64)
        for block in blocks(batches):
            words = split_words(block.column("text"), WORD_BYTES)
            own = pc.index_in(words.vocabulary.cast(pa.string()), pa.array(licence_words))
            own = pc.fill_null(own, -1).to_numpy(zero_copy_only=False)[words.codes]
            at = np.flatnonzero(own >= 0)
            pairs = np.unique(words.documents()[at] * len(licence_words) + own[at])
            total += np.bincount(pairs % len(licence_words), minlength=len(licence_words))
        yield pa.record_batch({"word": np.arange(len(total)), "uses": total})

    counted = documents.select("text").mapInArrow(count, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    uses = np.zeros(len(licence_words), np.int64)
    for row in counted.collect():  # one for each licence word
        uses[row["word"]] = row["uses"]
    return uses


class WordPlaces:
    """Where the licence words stand in a block of documents."""

    def __init__(self, words: Words, licence_words: pa.Array):
        self.offsets = words.offsets
        own = pc.fill_null(pc.index_in(words.vocabulary.cast(pa.string()), licence_words), -1).to_numpy(zero_copy_only=False)
        #: The number of the licence word at every place, or -1.
        self.numbers = own[words.codes] if len(own) else np.zeros(0, np.int64)
        found = np.flatnonzero(self.numbers >= 0)
        order = np.argsort(self.numbers[found], kind="stable")
        self._found = found[order]
        self._ends = np.searchsorted(self.numbers[self._found], np.arange(len(licence_words) + 1))

    def of(self, number: int) -> np.ndarray:
        return self._found[self._ends[number]:self._ends[number + 1]]


def find_template(places: WordPlaces, words: list[int], phrase: range, rarest: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word of the phrase, share of words that agree) of every match in a block.

    ``words`` has the template's words by number. ``phrase`` tells where in them the
    key phrase stands, and ``rarest`` which of its words is looked up: it is in every
    match, so no match is missed.
    """
    starts = places.of(words[rarest]) - rarest
    document = np.searchsorted(places.offsets, starts + rarest, side="right") - 1
    inside = (starts + phrase.start >= places.offsets[document]) & (starts + phrase.stop <= places.offsets[document + 1])
    starts, document = starts[inside], document[inside]
    for i in phrase:
        same = places.numbers[starts + i] == words[i]
        starts, document = starts[same], document[same]
    agree = np.zeros(len(starts), np.int64)
    for i, number in enumerate(words):
        place = starts + i
        there = (place >= places.offsets[document]) & (place < places.offsets[document + 1])
        agree[there] += places.numbers[place[there]] == number
    share = agree / len(words)
    enough = share >= LEAST_SHARE
    return starts[enough] + phrase.start, share[enough]


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = CITATIONS + LICENSE_TEXTS,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(doc_id, n_words, matches) for every document.

    ``matches`` lists each place of each template as (``template``, its place in
    ``templates``; ``label``; ``start``, the first word of the key phrase, from
    0; ``share``). Whole texts are searched. A null, empty or wordless text has
    no matches. Repeated rows stay; other input columns are ignored; an empty
    table gives an empty result.
    """
    chosen = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    licence_words = sorted({word for t in templates for word in t.words})
    uses, number = _word_use(chosen, licence_words), {word: i for i, word in enumerate(licence_words)}
    labels, known = pa.array([t.label for t in templates]), pa.array(licence_words)
    looked_up = []
    for template in templates:
        own, phrase = [number[word] for word in template.words], [number[word] for word in template.phrase.split()]
        at = next(i for i in range(len(own)) if own[i:i + len(phrase)] == phrase)
        phrase = range(at, at + len(phrase))
        looked_up.append((own, phrase, min(phrase, key=lambda i: uses[own[i]])))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block.column("text"), WORD_BYTES)
            places = WordPlaces(words, known)
            found = [find_template(places, *template) for template in looked_up]
            kind = np.repeat(np.arange(len(found)), [len(starts) for starts, _ in found])
            starts, share = (np.concatenate(x) for x in zip(*found))
            document = np.searchsorted(words.offsets, starts, side="right") - 1
            order = np.lexsort((kind, starts))
            starts, share, kind, document = starts[order], share[order], kind[order], document[order]
            matches = pa.StructArray.from_arrays(
                [pa.array(kind, pa.int32()), labels.take(pa.array(kind)), pa.array(starts - words.offsets[document]), pa.array(share)],
                ["template", "label", "start", "share"],
            )
            ends = np.searchsorted(document, np.arange(block.num_rows + 1))
            yield pa.record_batch({
                "doc_id": block.column("doc_id"), "n_words": words.counts,
                "matches": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), matches),
            })

    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(
        scan, f"doc_id {id_type}, n_words long, matches array<struct<template:int,label:string,start:long,share:double>>"
    )
