"""Repeated long passages by a de Bruijn graph over words.

A passage counts as repeated when a window of WINDOW consecutive words also starts in
a document with a smaller doc_id. Windows are the edges of the graph.

* Consecutive windows that share their smallest ANCHOR-word hash form one path. A
  text has about one path per 20 words, and equal windows always share the anchor.
* An anchor whose paths are all alike does not branch: its windows repeat as a whole,
  and one row stands for all of them.
* Where paths of one anchor differ, as at the ends of a repeated passage, the texts
  are read again and those paths are taken apart into single windows.

Removal works on the words themselves: one join takes each document's repeated
paths and windows back to its text, where they are found again before words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkit.llm.tables import saved, short_batches
from feedkit.llm.words import SPACE, RunHash, Splitter, Words, pieces, text_bytes
from feedkit.operators.joins import skew_join

WINDOW = 50
ANCHOR = 10
FILTER_BITS = 1 << 27  # 16 MB


class Paths:
    """Windows and paths of the documents of one piece."""

    def __init__(self):
        self.splitter = Splitter(lower=False)
        self.anchor, self.window = RunHash(0xA0761D6478BD642F), RunHash(0xE7037ED1A0B428DB)

    def read(self, texts: pa.Array) -> Words:
        words = self.splitter.split(texts)
        self.at, before = words.runs(WINDOW)
        self.first = before
        total = len(words.hash)
        self.sums = self.window.sums(words.hash)
        if not len(self.at):
            self.key = np.empty(0, dtype=np.uint64)
            self.start = self.end = np.empty(0, dtype=np.int64)
            return words
        place = np.arange(total - ANCHOR + 1)
        low = self.anchor.of(self.anchor.sums(words.hash), place, place + ANCHOR)
        span, need = 1, WINDOW - ANCHOR + 1
        while span < need:  # minimum over the next `span` anchors
            step = min(span, need - span)
            low = np.minimum(low[:-step], low[step:])
            span += step
        self.key = low[self.at]
        new = np.ones(len(self.at), dtype=bool)
        new[1:] = (self.key[1:] != self.key[:-1]) | (self.at[1:] != self.at[:-1] + 1)
        self.start = np.flatnonzero(new)
        self.end = np.concatenate((self.start[1:], [len(self.at)]))
        return words

    def windows(self, which: np.ndarray) -> np.ndarray:
        return self.window.of(self.sums, self.at[which], self.at[which] + WINDOW)

    def paths(self) -> np.ndarray:
        return self.window.of(self.sums, self.at[self.start], self.at[self.end - 1] + WINDOW)


@short_batches
def path_rows(docs: DataFrame) -> DataFrame:
    """(anchor, path, doc_id) for every path of every document."""
    schema = T.StructType([T.StructField("anchor", T.LongType()), T.StructField("path", T.LongType()),
                           T.StructField("doc_id", docs.schema["doc_id"].dataType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Paths()
        for piece in pieces(batches):
            found.read(piece.column("text"))
            owner = np.searchsorted(found.first, found.start, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.key[found.start].view(np.int64)), pa.array(found.paths().view(np.int64)),
                 piece.column("doc_id").take(pa.array(owner))],
                names=schema.names,
            )

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(run, schema)


@short_batches
def window_rows(docs: DataFrame, branching: Broadcast | None) -> DataFrame:
    """(anchor, window, doc_id) for every window whose anchor has its bit in ``branching``
    or, without that, is in the row's list ``anchors``. Of the anchor, which tells windows with
    equal hashes apart, half the bits are enough."""
    schema = T.StructType([T.StructField("anchor", T.IntegerType()), T.StructField("window", T.LongType()),
                           T.StructField("doc_id", docs.schema["doc_id"].dataType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Paths()
        for piece in pieces(batches):
            found.read(piece.column("text"))
            owner = np.repeat(np.arange(piece.num_rows), np.diff(found.first))
            if branching:
                bit = found.key & np.uint64(FILTER_BITS - 1)
                hit = np.frombuffer(branching.value, np.uint8)[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
            else:
                hit = listed(found.key, owner, piece.column("anchors"))
            which = np.flatnonzero(hit)
            windows = found.windows(which)
            # A text that goes round in circles has few different windows.
            once = np.unique(windows ^ owner[which].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]
            which, windows = which[once], windows[once]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.key[which].astype(np.uint32).view(np.int32)), pa.array(windows.view(np.int64)),
                 piece.column("doc_id").take(pa.array(owner[which]))],
                names=schema.names,
            )

    columns = ["doc_id", "text"] + ([] if branching else ["anchors"])
    return docs.select(*columns).where("doc_id IS NOT NULL").mapInArrow(run, schema)


def anchor_bits(anchors: DataFrame) -> bytes:
    """FILTER_BITS bits, of which each anchor sets the one that its last bits number."""
    bit = F.pmod("anchor", F.lit(FILTER_BITS)) + 1  # Spark's bitmaps number their bits from 1
    placed = anchors.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("bit"))
    bits = bytearray(FILTER_BITS // 8)
    for part, some in placed.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():
        bits[(part - 1) * len(some) : part * len(some)] = some
    return bytes(bits)


def listed(keys: np.ndarray, owner: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each key is in the list of the document that owns it."""
    flat, parents = lists.flatten().to_numpy(zero_copy_only=False), lists.value_parent_indices().to_numpy()
    if not len(flat) or not len(keys):
        return np.zeros(len(keys), dtype=bool)
    salt = np.uint64(0x9E3779B97F4A7C15)
    with_owner = keys ^ (owner.astype(np.uint64) * salt)
    return np.isin(with_owner, flat.astype(np.int64).view(np.uint64) ^ (parents.astype(np.uint64) * salt))


def first_users(rows: DataFrame, keys: list[str], *more) -> DataFrame:
    """Keys that several documents use, with the smallest doc_id among them."""
    return rows.groupBy(*keys).agg(
        F.min("doc_id").alias("origin"), F.max("doc_id").alias("last"), F.count("doc_id").alias("uses"), *more
    ).where("origin < last")


def with_origin(rows: DataFrame, shared: DataFrame, key: str, hot_rows: int = 1_000_000) -> DataFrame:
    """``rows`` joined to ``shared``; a key with many rows is spread over tasks."""
    hot = shared.where(F.col("uses") > hot_rows).select(key, F.ceil(F.col("uses") / hot_rows).cast("int").alias("_salts"))
    return skew_join(shared.drop("last", "uses"), rows, key, hot=hot, large_rows_distinct=True)


def branching_windows(docs: DataFrame, paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """The single windows of every anchor that branches, perhaps with some of other anchors,
    which do no harm: they repeat where their whole path does.

    A filter of FILTER_BITS bits tells tasks which windows to hand over while they read the
    texts. More anchors than it can tell apart are taken to the texts by a join."""
    branching = nodes.where("branches")
    if branching.count() <= FILTER_BITS // 8:
        return window_rows(docs, docs.sparkSession.sparkContext.broadcast(anchor_bits(branching)))
    lists = with_origin(paths, branching, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    return window_rows(docs.select("doc_id", "text").join(lists, "doc_id"), None)


def repeat_marks(docs: DataFrame) -> DataFrame:
    """What repeats in each document that has a repeat: doc_id, ``whole`` (anchors of
    paths that repeat as a whole) and ``windows`` (single windows)."""
    paths = path_rows(docs)
    branches = (F.min("path") != F.max("path")).alias("branches")
    nodes = saved(first_users(paths, ["anchor"], branches), "anchors")
    paths = paths.select("anchor", "doc_id").distinct()
    whole = (
        with_origin(paths, nodes.where("NOT branches"), "anchor")
        .where("doc_id > origin").groupBy("doc_id").agg(F.collect_list("anchor").alias("whole"))
    )
    windows = saved(branching_windows(docs, paths, nodes), "windows")
    edge = F.struct("anchor", "window").alias("edge")
    repeated = first_users(windows, ["anchor", "window"]).select(edge, "origin", "last", "uses")
    late = (
        with_origin(windows.select(edge, "doc_id"), repeated, "edge")
        .where("doc_id > origin").groupBy("doc_id").agg(F.collect_set("edge.window").alias("windows"))
    )
    return whole.join(late, "doc_id", "full")


@short_batches
def cut(docs: DataFrame, keep_clean: bool) -> DataFrame:
    """Drop repeated passages: the columns of ``docs`` but the text as struct ``row``,
    then n_words, n_removed and ``kept``, the words that stay, joined by one space.
    With ``keep_clean``, a text that loses nothing stays as it was written."""
    others = [f for f in docs.schema.fields if f.name != "text"]
    row = F.struct(*[F.col(f"`{f.name}`") for f in others]).alias("row")
    schema = T.StructType([
        T.StructField("row", T.StructType(others)), T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Paths()
        for piece in pieces(batches):
            text = piece.column("text")
            words = found.read(text)
            owner = np.repeat(np.arange(piece.num_rows), np.diff(found.first))
            gone = listed(found.key, owner, piece.column("whole"))
            if len(piece.column("windows").flatten()):
                gone |= listed(found.windows(np.arange(len(owner))), owner, piece.column("windows"))
            edge = np.zeros(len(words.hash) + WINDOW + 1, dtype=np.int64)
            np.add.at(edge, found.at[gone], 1)
            np.add.at(edge, found.at[gone] + WINDOW, -1)
            keep = np.cumsum(edge)[: len(words.hash)] == 0
            n_removed = np.diff(words.first) - np.diff(np.concatenate(([0], np.cumsum(keep)))[words.first])
            kept = joined(words, keep, text_bytes(text)[1])
            if keep_clean:
                kept = pc.if_else(pa.array(n_removed == 0), text.cast(pa.string()), kept)
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), pa.array(np.diff(words.first)), pa.array(n_removed), kept], names=schema.names)

    marks = repeat_marks(docs)
    marked = docs.select(row, "text").join(marks, F.col("row.doc_id") == marks["doc_id"], "left")
    return marked.select("row", "text", "whole", "windows").mapInArrow(run, schema)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and
    kept_text, the words that stay, joined by one space.

    Null texts have no words. Rows without a doc_id lose nothing and cause no loss.
    Rows that repeat a doc_id count as one document, so they don't affect each other.
    """
    return cut(docs.select("doc_id", "text"), keep_clean=False).select(
        "row.doc_id", "n_words", "n_removed", F.col("kept").alias("kept_text"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages. A text that loses words becomes its kept
    words joined by one space, and a document that loses all words goes. Everything
    else stays as it is; n_chars, if present, follows the text."""
    result = cut(docs, keep_clean=True).where("n_removed = 0 OR n_removed < n_words")
    new = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        length = F.length("kept").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(F.col("row.n_chars"))
    return result.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def joined(words: Words, keep: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each document's kept words, joined by one space."""
    start, end = words.start[keep], words.end[keep]
    edge = np.zeros(len(words.data) + 1, dtype=np.int8)
    edge[start] += 1
    edge[end] -= 1
    stay = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    owner = np.searchsorted(offsets, start, side="right")
    later = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    stay[start[later] - 1] = True  # the white space before a word, but not before a document's first
    data = np.where(SPACE[words.data], np.uint8(32), words.data)[stay]
    ends = np.concatenate(([0], np.cumsum(stay)))[offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends), pa.py_buffer(data)).cast(pa.string())
