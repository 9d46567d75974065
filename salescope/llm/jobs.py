"""Corpus jobs: each applies one operator to a whole stored table.

Every job takes a session and the folder that holds the Parquet tables, and
returns a DataFrame with one row per document (or page).
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import (exact_dedup, katz, language_id, lexical, merkle, mixing, near_dedup, quality, repeats, secrets_scan, token_files,
                           trie_bpe, warc)
from salescope.llm.tables import Workspace, with_row_number
from salescope.sources.tables import read_table

DOCUMENT_END = 1


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default that in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _remainder(divisor: int) -> Column:
    """Split documents by the CRC-32 of their ids, which any system can repeat."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = secrets_scan.find_secrets(docs, secrets_scan.train(secrets_scan.labelled_samples(docs)))

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, secrets_scan.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{secrets_scan.KINDS[kind]}")

    return found.select("doc_id", *map(count, range(3)), F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, then look every page up and read it back."""
    pages = read_table(spark, tables_dir, "pages")
    archive = warc.write_archive(pages)
    numbered = with_row_number(pages.select("page_id", "url", "html"), "row").select("row", "page_id", "url")
    records = Workspace(spark, "archived-pages").save(warc.read_archive(archive, numbered.select("row", "url")).drop("html"), "read")
    ids = numbered.select("row", "page_id")
    first = ids.select(F.col("row").alias("first"), F.col("page_id").alias("refers_to"))
    return records.join(ids, "row").join(first, "first", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    predicted = language_id.predict(docs, language_id.train(docs, _remainder(5) != 0))
    return predicted.select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 percent or more of their five-word runs."""
    found = near_dedup.label_near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again; digests of both."""
    definition = tokenizer_definition("byte_bpe_50k.json")
    decoded = trie_bpe.decode_documents(trie_bpe.encode_documents(read_table(spark, tables_dir, "documents"), definition), definition)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it stays."""
    found = quality.label_quality(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "surprise", "low", "high")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to compact files and read them back: place, length and checksum."""
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_definition("word_bpe_49k.json"), DOCUMENT_END)
    return token_files.read_token_files(files, checksums=True).withColumnRenamed("ids", "ids_crc32")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents so that the sources' shares follow repeating weights of 1, 2 and 3."""
    chosen = mixing.choose_copies(read_table(spark, tables_dir, "documents"))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, letter case aside, and the one of each that stays."""
    found = exact_dedup.label_identical(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a word model trained on six sevenths of them."""
    return katz.score_documents(read_table(spark, tables_dir, "documents"), _remainder(7) != 2)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against a manifest of the table; a fifth of them arrives with changed letter case."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.when(_remainder(5) == 0, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    copy = merkle.leaf_digest(*(text if name == "text" else F.col(name) for name in merkle.FIELDS))
    found = merkle.prove(merkle.write_manifest(docs, copy))

    def digits(name: str) -> Column:
        return F.lower(F.hex(name))

    return found.select("doc_id", *(digits(name).alias(name) for name in ("leaf", "subroot", "root")), F.sha2(digits("proof"), 256).alias("proof_sha256"),
                        digits("folded_root").alias("folded_root"), (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), top=50)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of twenty words or more that stand elsewhere earlier: word counts and a digest."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
