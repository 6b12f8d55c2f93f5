"""Test items that leaked into training documents, by containment of shingles.

Size-partitioned MinHash: of each item, the five-word shingles with the smallest hashes
are searched for, a share of them that depends on the item's size. The share is such that
an item of which THRESHOLD percent are in a document is missed with a chance of MISS at
most: nearly all shingles of a short item, a few dozen of a long one. A document's
shingles meet only the sketches, so its own length doesn't matter. What is found this
way is confirmed on the words themselves.

Everything here is made of built-in functions that Spark runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkit.llm.tables import saved, small

SHINGLE_WORDS = 5
THRESHOLD = 75
MISS = 1e-9


def words(text: Column) -> Column:
    """Lower-cased runs of anything but ASCII white space."""
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def shingles(column: str, value: str, shorter: Sequence[int] = ()) -> Column:
    """``value``, an SQL function name and arguments with ``{}`` for the words, of each
    run of SHINGLE_WORDS words. Fewer words make one shingle, and no words none. Runs of
    the lengths in ``shorter`` come on top."""
    run = value.format(f"slice({column}, i, {SHINGLE_WORDS})")
    starts = f"sequence(1, greatest(size({column}) - {SHINGLE_WORDS - 1}, 1))"
    whole = F.expr(f"transform(IF(size({column}) = 0, CAST(array() AS ARRAY<INT>), {starts}), i -> {run})")
    more = [F.expr(f"transform(IF(size({column}) < {n}, CAST(array() AS ARRAY<INT>), sequence(1, greatest(size({column}) - {n - 1}, 1))), "
                   f"i -> {value.format(f'slice({column}, i, {n})')})") for n in shorter]
    return F.concat(whole, *more) if more else whole


def item_sketches(items: DataFrame) -> DataFrame:
    """(item_id, hash) of the shingles to search for."""
    hashed = items.select("item_id", words(F.col("text")).alias("w")).select(
        "item_id", F.array_distinct(shingles("w", "xxhash64({})")).alias("hashes"))
    shared = F.greatest(F.ceil(F.size("hashes") * THRESHOLD / 100), F.lit(1))
    share = 1 - F.pow(F.lit(MISS), 1 / shared)
    rows = hashed.where("size(hashes) > 0").select("item_id", share.alias("share"), F.explode("hashes").alias("hash"))
    # The hash's place among all 64-bit numbers; an item with few shingles keeps them all.
    return rows.where((F.col("share") > 0.99) | (F.col("hash") / 2.0**64 + 0.5 < F.col("share"))).select("item_id", "hash")


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment) for every item of ``items`` (item_id, text) of which
    THRESHOLD percent or more of the distinct shingles are in a document's whole text.

    Items and documents without words, and rows without an id, match nothing. An item of
    fewer than SHINGLE_WORDS words is found wherever its words follow each other.
    Rows that repeat an id give one row with the highest containment."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = items.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    lengths = items.select(F.size(words(F.col("text"))).alias("n")).where(f"n > 0 AND n < {SHINGLE_WORDS}").distinct()
    shorter = sorted(r["n"] for r in lengths.collect())
    sketches = saved(item_sketches(items), "item-sketches")
    hashes = docs.select("doc_id", words(F.col("text")).alias("w")).select(
        "doc_id", F.explode(shingles("w", "xxhash64({})", shorter)).alias("hash"))
    found = saved(hashes.join(small(sketches), "hash").select("doc_id", "item_id").distinct(), "candidates")
    exact = items.select("item_id", words(F.col("text")).alias("v")).select(
        "item_id", F.array_distinct(shingles("v", "array_join({}, ' ')")).alias("item"))
    texts = docs.join(small(found), "doc_id").select("doc_id", "item_id", words(F.col("text")).alias("w"))
    both = texts.join(small(exact), "item_id").select(
        "doc_id", "item_id", F.size("item").alias("n"),
        F.size(F.array_intersect("item", shingles("w", "array_join({}, ' ')", shorter))).alias("common"))
    return (
        both.where(F.col("common") * 100 >= F.col("n") * THRESHOLD)
        .groupBy("doc_id", "item_id").agg(F.max(F.col("common") / F.col("n")).alias("containment"))
    )


def without_test_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a test item."""
    leaks = saved(contained_items(docs, items).select("doc_id").distinct(), "leaks")
    return docs.join(small(leaks), "doc_id", "left_anti").select(docs.columns)
