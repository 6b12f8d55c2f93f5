"""Prepares a corpus for training: filter by language, drop near duplicates, cut repeated
passages, drop documents with test items, and encode what is left.

``run(spark, tables_dir)`` takes the table documents through STAGES. Each stage's result
is written to the shared checkpoint folder and read again, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm import byte_pairs
from feedkit.llm.contamination import without_test_items
from feedkit.llm.language import in_known_language
from feedkit.llm.near_duplicates import without_near_duplicates
from feedkit.llm.queries import table, tokenizer_path
from feedkit.llm.repeated_passages import without_repeated_passages
from feedkit.llm.tables import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones teach."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that a document with a smaller doc_id has too."""
    return without_repeated_passages(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the table benchmark."""
    return without_test_items(docs, table(spark, tables_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit integers), n_tokens, and a digest of
    what the ids decode to."""
    vocabulary = byte_pairs.Vocabulary(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    # Written in between, so that a task needs one Python process at a time.
    ids = saved(byte_pairs.encode(docs, vocabulary), "ids")
    return byte_pairs.decode(ids, vocabulary).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("test_items", drop_test_items),
    ("encode", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
