"""The operators bound to a folder of tables, with their production parameters.

Each function takes (spark, tables_dir) and covers the whole table: every row and every
whole text. The folder holds documents, labels, pages, embeddings and benchmark as Parquet.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm import byte_pairs, contamination, host_trust, language, main_text, near_duplicates, piece_counts, repeated_passages, token_files, toxicity
from feedkit.llm import nearest as nearest_vectors
from feedkit.session import fresh_folder

# The word tokenizer has no end-of-document id of its own; its id 2 is used as one.
END_OF_DOCUMENT = 2
URL_RULES = [
    host_trust.Rule("allow", "org", "/"),
    host_trust.Rule("block", "example.org", "/es/"),
    host_trust.Rule("block", "example.org", "/en/1"),
    host_trust.Rule("allow", "com", "/fr/"),
    host_trust.Rule("block", "com", "/de/"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as one token file and index what was written."""
    docs, folder = table(spark, tables_dir, "documents"), fresh_folder(spark, "tokens")
    encoded = token_files.encode_documents(docs, tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT)
    token_files.write_token_file(encoded, folder, docs)
    return token_files.document_index(token_files.read_token_file(spark, folder))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with byte-level BPE and decode them again."""
    vocabulary = byte_pairs.Vocabulary(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    return byte_pairs.round_trip(table(spark, tables_dir, "documents"), vocabulary)


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_vectors.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    return language.identify_languages(table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many unigram tokens every document has."""
    vocabulary = piece_counts.read_pieces(tokenizer_path("piece_bpe_32k.model"))
    return piece_counts.count_tokens(table(spark, tables_dir, "documents"), vocabulary)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return host_trust.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"))


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a test item."""
    return contamination.contained_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(table(spark, tables_dir, "pages"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages that an earlier one has."""
    return repeated_passages.remove_repeated_passages(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learnt from the labels of those that are not held out."""
    scored = toxicity.score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
