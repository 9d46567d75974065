"""Prepare a training corpus: filter, deduplicate, mix and tokenise documents.

``STAGES`` lists the steps in order. Each takes the session, the documents the
step before it kept, and the folder of the stored tables. ``run`` applies all
of them to the stored documents and writes each result before the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import exact_dedup, mixing, near_dedup, quality, trie_bpe
from salescope.llm.jobs import tokenizer_definition
from salescope.llm.tables import Workspace
from salescope.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the quality rules or leave their language's perplexity band."""
    return quality.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents with the same text."""
    return exact_dedup.drop_identical(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources reach their shares of the words."""
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    encoded = trie_bpe.encode_documents(docs, tokenizer_definition("byte_bpe_50k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("filter quality", filter_quality),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    space = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = space.save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
