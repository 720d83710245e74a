"""Ready-to-run jobs over a folder with the tables ``documents`` and ``pages``.

Each job applies one operator of this package to its whole table and returns a
digest of the result: counts, verdicts and checksums in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.conversation_trie import conversation_trie
from orderlens.llm.fingerprints import fingerprint_documents, likeness, minhash_bins, packed, with_next
from orderlens.llm.language_id import identify_languages, learn_languages
from orderlens.llm.license_scan import CITATIONS, scan_licenses
from orderlens.llm.manifest import checked, digest_of, manifest
from orderlens.llm.packing import pack_documents
from orderlens.llm.quality import judge_quality
from orderlens.llm.repeated_passages import remove_repeated_passages
from orderlens.llm.secret_scan import RULES, scan_secrets
from orderlens.llm.similarity_join import similar_documents
from orderlens.llm.tokens import decode_documents, encode_documents
from orderlens.llm.url_filter import judge_urls
from orderlens.sources import table_path

#: Hosts, starts of paths and verdicts for pages; the longest fitting entry decides.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: The id that ends every packed document.
END_ID = 1


def word_tokenizer() -> str:
    """The word-end BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every page's address is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(table_path(base_dir, "pages")), rules)


def fingerprint_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last quarter
    gives way to the start of the next document, with their likeness."""
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next.text", F.lit(1), cut)
    )
    followed = with_next(fingerprint_documents(documents(spark, base_dir)), "doc_id")
    compared = followed.withColumn("edited", edited).withColumn("edited_bins", minhash_bins(F.col("edited")))
    return compared.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        packed(F.col("bins")).alias("fingerprint"), packed(F.col("edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
        likeness(F.col("bins"), F.col("next.bins")).alias("near_next"),
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    return judge_quality(documents(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "perplexity", "lower", "upper",
    )


def passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document stand in passages seen earlier, and a
    checksum of what is left."""
    words = F.trim(F.regexp_replace("text", "[ \\t-\\r]+", " "))
    return remove_repeated_passages(documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    tokenizer = word_tokenizer()
    return decode_documents(encode_documents(documents(spark, base_dir), tokenizer), tokenizer).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(documents(spark, base_dir), word_tokenizer(), END_ID).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return similar_documents(documents(spark, base_dir), words=4, percent=85).select("doc_id", "n_shingles", "component_id")


def language_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    The other third, chosen by a checksum of the id, is never learned from, so
    its labels measure the model.
    """
    rows = documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(rows.where(~held_out))
    return identify_languages(rows, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses that every document cites or contains."""
    cited = F.filter("matches", lambda m: m["template"] < len(CITATIONS))
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(of["label"])), ",")
    return scan_licenses(documents(spark, base_dir)).withColumn("cited", cited).select(
        "doc_id", "n_words", F.size("cited").cast("long").alias("n_base"),
        F.array_min("cited.start").alias("first_word"), F.array_max("cited.start").alias("last_word"),
        labels(F.col("cited")).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.share"), F.lit(0.0)).alias("score"),
    )


def row_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proof for every document that it belongs to the table that one root vouches for.

    Every seventh document, by a checksum of its id, is checked with a length that
    is one too high, so its proof has to fail.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = [F.col("n_chars") + 1 if name == "n_chars" else F.col(name) for name in fields]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = documents(spark, base_dir).select("doc_id", "lang", digest_of(*map(F.col, fields)).alias("leaf"),
                                             F.when(tampered, digest_of(*changed)).alias("shown"))
    proved = manifest(rows, "lang", "doc_id").withColumns({
        "checked": checked("digest", "way"), "shown": F.coalesce("row.shown", "digest"),
    })
    return proved.withColumn("folded", checked("shown", "way")["root"]).select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.col("checked.proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds passwords, keys, tokens or other random strings."""
    named = F.filter("secrets", lambda s: s["rank"] < len(RULES))
    count = lambda kind: F.size(F.filter("named", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return scan_secrets(documents(spark, base_dir)).withColumn("named", named).select(
        "doc_id", *(count(rule.kind) for rule in RULES), F.sha2(listed("named"), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def conversation_beginnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the conversations share, when each goes on from the start of another.

    Five neighbours by id share the first one's start; a checksum of the id fixes
    after how many turns, eight at most, each goes its own way.
    """
    first = F.col("conv_id") - F.col("conv_id") % 5
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    return conversation_trie(spark.read.parquet(table_path(base_dir, "conversations")), first, shared)
