"""Document operators against brute force, on made-up texts with odd rows."""

from __future__ import annotations

import collections
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import repeated_passages, similarity_join
from orderlens.llm.byte_network import new_network
from orderlens.llm.carried import Carried
from orderlens.llm.components import connected_components
from orderlens.llm.fingerprints import BINS, fingerprint_documents, likeness, with_next
from orderlens.llm.language_id import UNKNOWN, identify_languages, learn_languages
from orderlens.llm.license_scan import CITATIONS, LICENSE_TEXTS, scan_licenses
from orderlens.llm.quality import judge_quality
from orderlens.llm.repeated_passages import remove_repeated_passages
from orderlens.llm.similarity_join import similar_documents
from orderlens.llm.suffix_automaton import SuffixAutomaton
from orderlens.llm.text_model import count_bundle

SCHEMA = "doc_id long, text string, lang string, n_words string"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _made_up_texts():
    """Families of edited copies, shared passages, repetition, and odd rows."""
    rng = random.Random(5)
    shared = [" ".join(rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(rng.randrange(10, 50))) for _ in range(5)]
    texts = [None, "", " \n\t", "one", "x" * 20000, "it\x1cis\xa0one word", "Same Words here now", "same words HERE now"]
    for _ in range(25):
        base = [rng.choice("ijklmnop") * rng.randrange(1, 4) for _ in range(rng.choice([2, 5, 30, 120]))]
        for _ in range(rng.randrange(1, 8)):
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = rng.choice("QRSTUV")
            texts.append(" ".join(words) + rng.choice(["", "\n"]) + rng.choice(shared))
    return texts + ["q " * 300, "q " * 300, texts[30]]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "aa" if i % 3 else None, "clashing") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_match_a_plain_count(documents, texts):
    for row in judge_quality(documents).collect():
        text, words = texts[row["doc_id"]] or "", _words(texts[row["doc_id"]])
        places = collections.defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        repeated = {i + j for found in places.values() if len(found) > 1 for i in found for j in range(8)}
        lines = text.split("\n")
        again = sum(line in lines[:i] for i, line in enumerate(lines) if _words(line))
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), again, len(repeated)
        )
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert row["kept"] == (not row["base_failed"] and row["lower"] <= row["perplexity"] <= row["upper"])


def test_noise_is_rejected_and_running_text_kept(spark):
    rng = random.Random(1)
    clean = [" ".join(rng.choice(["the", "house", "stands", "near", "a", "river", "and", "trees"]) + rng.choice(["", "s"])
                      for _ in range(200)) for _ in range(60)]
    noise = [" ".join("".join(rng.choice("#$%QZX&*") for _ in range(6)) for _ in range(200)) for _ in range(5)]
    rows = [(i, t, "en", None) for i, t in enumerate(clean + noise)]
    kept = {r["doc_id"] for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == set(range(60))


def _sentences(rng, parts, n):
    """Running text of a small made-up grammar: one word of each part in turn."""
    return " ".join(rng.choice(part.split()) for _ in range(n) for part in parts)


def test_words_in_no_order_are_rejected(spark):
    rng = random.Random(2)
    parts = ["the a this", "old young tall happy", "farmer teacher sailor doctor", "quickly often never",
             "sees finds buys paints", "the a this", "red green small broken", "house boat bridge garden.", "Then But And"]
    clean = [_sentences(rng, parts, 30) for _ in range(120)]
    mixed = [" ".join(rng.sample(text.split(), 270)) for text in clean[:6]]  # the words of real sentences, shuffled
    rows = [(i, t, "en", None) for i, t in enumerate(clean + mixed)]
    judged = judge_quality(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == set(range(120)) and not any(r["base_failed"] for r in judged)


def test_counting_a_bundle_takes_bounded_memory():
    # made-up texts in which hardly any run of six characters comes twice
    letters = np.random.default_rng(5).integers(97, 123, (600, 10_000), dtype=np.uint8)
    batch = pa.record_batch({"bundle": pa.array([0] * 600, pa.int32()), "text": [bytes(x).decode() for x in letters]})
    uses = 0
    tracemalloc.start()
    for rows in count_bundle(iter([batch])):
        uses += sum(int(np.frombuffer(x, np.int64).sum()) for x in rows.column("uses").to_pylist())
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert uses == letters.size
    assert held < 250e6


def test_carried_columns_come_unchanged(spark):
    rows = [(1, "en", "some words", 7), (2, None, None, None), (None, "de", "", 8)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, n long")
    apart = table.toDF("a", "b", "c", "d")
    judged = judge_quality(apart, "a", "c", "b", carry=["a", "b", "c", "d"]).select("a", "b", "c", "d")
    assert sorted(map(tuple, judged.collect()), key=str) == sorted(rows, key=str)
    # what an operator reads itself is not sent to its tasks twice
    assert len(Carried(apart, ["c", "d"], {"text": "c"}).columns) == 1


@pytest.mark.parametrize("in_shard", [4096, 1])
def test_passages_that_stand_earlier_are_removed(documents, texts, monkeypatch, in_shard):
    monkeypatch.setattr(repeated_passages, "MOST_IN_SHARD", in_shard)  # 1 leaves the windows of all shards to hashes
    first, all_words = {}, {i: _words(t) for i, t in texts.items()}
    for i, words in all_words.items():
        for j in range(len(words) - 19):
            first.setdefault(tuple(words[j:j + 20]), (i, j))
    for row in remove_repeated_passages(documents, carry=["n_words"]).drop("n_words").collect():
        words = all_words[row["doc_id"]]
        gone = {j + k for j in range(len(words) - 19) if first[tuple(words[j:j + 20])] != (row["doc_id"], j) for k in range(20)}
        parts = re.findall(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", texts[row["doc_id"]] or "")
        lead = re.match(r"[\x20\x09-\x0D]*", texts[row["doc_id"]] or "")[0]
        assert row["text"] == lead + "".join(part for j, part in enumerate(parts) if j not in gone)
        assert row["n_removed"] == len(gone)


def test_a_repeated_row_is_one_document(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "short")], "doc_id long, text string")
    removed = sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeated_passages(rows).collect())
    assert removed == [(0, 0), (1, 0), (1, 0), (2, 60)]


def test_matching_statistics_of_a_suffix_automaton():
    rng, known, automaton = random.Random(3), [], SuffixAutomaton()
    for _ in range(40):
        text = [rng.choice("ab") for _ in range(rng.randrange(12))]
        longest = [
            max([n for n in range(end + 1) if any(text[end - n:end] == k[s:s + n] for k in known for s in range(len(k)))] + [0])
            for end in range(1, len(text) + 1)
        ]
        assert automaton.matches(text) == longest
        automaton.add(text)
        known.append(text)


@pytest.mark.parametrize("held, compared, in_block", [(4_000_000, 4096, 32), (300, 4096, 32), (300, 3, 32), (300, 4096, 2)])
def test_similar_documents_lose_no_link(documents, texts, monkeypatch, held, compared, in_block):
    monkeypatch.setattr(similarity_join, "MOST_IN_BLOCK", in_block)  # 2 leaves most shared keys to one document
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", held)  # 300 cuts groups into blocks
    monkeypatch.setattr(similarity_join, "MOST_COMPARED", compared)  # 3 makes most shared keys common ones
    sets = {}
    for i, text in texts.items():
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    smallest = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(smallest)
        for i in sets:
            for j in range(i):
                if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and sets[i] and sets[j]:
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
        if smallest == before:
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(documents, 4, 85).collect()}
    assert got == {i: (len(sets[i]), smallest[i]) for i in sets}


def test_copies_of_one_text_are_compared_in_linear_work(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 100)
    members = spark.range(1000).selectExpr("7L component", "id node", "10L size", "100L parts")
    assert similarity_join.first_cells(members).count() < 3000
    linked = spark.range(1000).selectExpr("id node", "0L component")
    assert similarity_join.cells_left(members, linked).count() == 0
    # five documents outside the group meet all others, which do not meet each other
    left = similarity_join.cells_left(members, linked.where("node >= 5")).groupBy("cell").agg(
        F.collect_set("node").alias("nodes")).collect()
    assert sum(len(r["nodes"]) for r in left) < 2000
    assert {n for r in left for n in r["nodes"] if 3 in r["nodes"]} == set(range(1000))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (7, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 51: 50}


def test_fingerprint_likeness_is_near_the_true_similarity(documents, texts):
    order = sorted(texts)
    rows = with_next(fingerprint_documents(documents), "doc_id", ranges=4)
    got = rows.select("doc_id", F.col("next.doc_id").alias("after"), likeness(F.col("bins"), F.col("next.bins")).alias("near"))
    off = []
    for row in got.collect():
        assert row["after"] == order[(order.index(row["doc_id"]) + 1) % len(order)]
        a, b = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or {tuple(w)}
                for w in (_words(texts[row["doc_id"]]), _words(texts[row["after"]])))
        off.append(row["near"] - len(a & b) / len(a | b))
    assert np.sqrt(np.mean(np.square(off))) < 1 / np.sqrt(BINS)


def test_network_gradients_match_differences():
    network, rng = new_network(3, 4), np.random.default_rng(0)
    segments = rng.integers(1, 5, (6, 5)).astype(np.uint8)
    segments[4:, 2] = 0
    classes = np.array([0, 1, 2, 1, 0])
    _, slopes = network.loss(segments, classes)
    for weight, slope in zip(network.weights, slopes):
        at = (1, 2) if weight.ndim == 2 else (1,)
        old, losses = weight[at], []
        for step in (0.01, -0.01):
            weight[at] = old + step
            losses.append(network.loss(segments, classes)[0])
        weight[at] = old
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slope[at], abs=1e-3)


def test_languages_of_documents_never_learned_from(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    named = identify_languages(rows, learn_languages(rows.where(~held_out)))
    right = rows.where(held_out).join(named, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_texts_without_letters_have_no_language(spark, nothing):
    rows = spark.createDataFrame([(1, None), (2, "12 34 !"), (3, "word")], "doc_id long, text string")
    model = learn_languages(nothing)
    assert {r["lang_pred"] for r in identify_languages(rows, model).collect()} == {UNKNOWN}


def test_every_place_of_a_license_citation(spark):
    texts = ["MIT License, mit-license! the GNU General  Public\nLicense", "license mit", None, "",
             "Permission is hereby granted, free of charge, to any body obtaining a copy of this software"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r["doc_id"]: [(m["label"], m["start"]) for m in r["matches"] if m["template"] < len(CITATIONS)] for r in rows}
    assert found == {0: [("mit", 0), ("mit", 2), ("gpl", 6)], 1: [], 2: [], 3: [], 4: []}
    assert [m["label"] for r in rows if r["doc_id"] == 4 for m in r["matches"]] == ["mit"]


@pytest.mark.parametrize("operator", [
    judge_quality, remove_repeated_passages, similar_documents, fingerprint_documents, scan_licenses,
])
def test_an_empty_table_gives_an_empty_result(nothing, operator):
    assert operator(nothing).count() == 0


@pytest.mark.parametrize("ranges", [1, 3, 250])
def test_every_row_meets_the_next_one(spark, ranges):
    keys = [None, *random.Random(1).sample(range(-10**12, 10**12), 600)]
    for own in (keys, keys[1:], keys[1:2], [None]):
        rows = with_next(spark.createDataFrame([(k,) for k in own], "k long").repartition(3), "k", ranges).collect()
        order = sorted(own, key=lambda k: (k is not None, k))
        assert {r["k"]: r["next"]["k"] for r in rows} == dict(zip(order, order[1:] + order[:1])) and len(rows) == len(own)


def test_licenses_are_found_from_any_paragraph(spark):
    rng = random.Random(6)
    noise = lambda n: [rng.choice(["mit", "license", "the", "public", "software", "general", "x"]) for _ in range(n)]
    texts = {}
    for i, template in enumerate(LICENSE_TEXTS):
        words = template.words
        phrase = template.phrase.split()
        at = next(j for j in range(len(words)) if words[j:j + len(phrase)] == phrase)
        if len(words) >= 10 and len(words) > len(phrase):  # one word outside the key phrase is another
            words[next(j for j in range(len(words)) if not at <= j < at + len(phrase))] = "other"
        texts[i] = " ".join(noise(30) + words + noise(30))
    texts |= {100 + i: " ".join(noise(3000)) for i in range(3)}
    rows = scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)).collect()
    cited = [(c.label, c.words) for c in CITATIONS]
    for row in rows:
        words, found = texts[row["doc_id"]].split(), [(m["label"], m["start"]) for m in row["matches"] if m["template"] < len(CITATIONS)]
        assert found == [(label, i) for i in range(len(words)) for label, own in cited if words[i:i + len(own)] == own]
        if row["doc_id"] < 100:
            assert LICENSE_TEXTS[row["doc_id"]].label in {m["label"] for m in row["matches"] if m["template"] >= len(CITATIONS)}
