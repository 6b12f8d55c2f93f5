"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole texts.

1. Each document becomes its set of distinct five-word shingles and a sketch of
   BUCKETS registers. Documents with one set are one class from here on.
2. Runs of BAND_ROWS registers, called bands, are hashed. Documents that share a band
   are candidates.
3. Each candidate is compared with its hub, the smallest document of most of its bands,
   and with the others of its block around that hub. Where n near copies all resemble
   their hub, this joins them in about n / BLOCK_DOCS tasks.
4. Bands whose documents are still apart are compared in full, block by block, but for
   documents that have too many shingles of their own to reach the threshold with any
   other. The work for such a band grows with the square of what is then still apart.
   Every comparison looks at sketch similarity first, corrected for chance, then at the
   full sets. A task returns only links that join what it had not joined yet.
5. Connected components of the links are the groups.

At a similarity of 0.75 a pair misses all 32 bands with a chance of 5 in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkit.llm.hyperminhash import similarity, sketches
from feedkit.llm.tables import components, saved, short_batches, small
from feedkit.llm.words import RunHash, Splitter, Words, pieces

SHINGLE_WORDS = 5
PERCENT = 75
BUCKETS = 128
BAND_ROWS = 4
BLOCK_DOCS = 64
COPY_SALTS = 32


def shingle_sets(words: Words, hasher: RunHash, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every document, sorted by document and hash, and
    where each document's begin. Fewer words than ``length`` make one shingle."""
    count = np.diff(words.first)
    at, before = words.runs(length)
    owner = np.repeat(np.arange(len(count)), np.diff(before))
    short = np.flatnonzero((count > 0) & (count < length))
    start = np.concatenate((at, words.first[short]))
    end = np.concatenate((at + length, words.first[short + 1]))
    owner = np.concatenate((owner, short))
    hashes = hasher.of(hasher.sums(words.hash), start, end)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


@short_batches
def sketch_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, class, registers) per row; class is a digest of the set,
    null when the set is empty."""
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("class", T.BinaryType()),
        T.StructField("registers", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, hasher = Splitter(lower=True), RunHash(0xC2B2AE3D27D4EB4F)
        for piece in pieces(batches):
            hashes, first = shingle_sets(splitter.split(piece.column("text")), hasher, SHINGLE_WORDS)
            n = np.diff(first)
            registers = sketches(hashes, np.repeat(np.arange(len(n)), n), len(n), BUCKETS).astype("<u2")
            data = memoryview(hashes).cast("B")
            digests = [
                hashlib.blake2b(data[8 * a : 8 * b], digest_size=16).digest() if b > a else None
                for a, b in zip(first[:-1].tolist(), first[1:].tolist())
            ]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(n), pa.array(digests, pa.binary()),
                 pa.array([row.tobytes() for row in registers], pa.binary())],
                names=schema.names,
            )

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def shared_bands(classes: DataFrame) -> DataFrame:
    """(doc_id, key, low, least) for each band of registers that a document shares with another;
    ``low`` is the smallest document that has the band, ``least`` the size of its smallest set."""
    width = 2 * BAND_ROWS
    bands = classes.select(
        "doc_id", "n_shingles",
        F.expr(f"posexplode(transform(sequence(0, {BUCKETS // BAND_ROWS - 1}), "
               f"i -> substring(registers, i * {width} + 1, {width}))) AS (band, piece)"),
    ).select("doc_id", "n_shingles", F.xxhash64("band", "piece").alias("key"))
    shared = bands.groupBy("key").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min("n_shingles").alias("least")).where("low < high")
    # Spark's estimate of a size leaves out the rows that exploding adds; without the hint it broadcasts all bands.
    return bands.hint("merge").join(shared.drop("high"), "key").select("doc_id", "key", "low", "least")


def block_links(table: pa.Table) -> pa.Table:
    """Links inside one task's documents that connect what similar sets connect."""
    splitter, hasher = Splitter(lower=True), RunHash(0xC2B2AE3D27D4EB4F)
    ids, parts, sets, registers = [], [], [], []
    for piece in pieces(iter(table.to_batches())):
        hashes, first = shingle_sets(splitter.split(piece.column("text")), hasher, SHINGLE_WORDS)
        n = np.diff(first)
        registers.append(sketches(hashes, np.repeat(np.arange(len(n)), n), len(n), BUCKETS))
        sets += np.split(hashes, first[1:-1])
        ids += piece.column("doc_id").to_pylist()
        parts += piece.column("part").to_pylist()
    size = np.array([len(s) for s in sets])
    registers = np.concatenate(registers)
    group = np.unique(parts, return_inverse=True)[1]
    left, right = [], []
    for i in range(len(ids)):
        others = np.flatnonzero(group != group[i])
        others = others[others > i]
        # Sets further apart in size than the threshold can't reach it.
        others = others[100 * np.minimum(size[others], size[i]) >= PERCENT * np.maximum(size[others], size[i])]
        if not len(others):
            continue
        guess = similarity(registers[others], np.broadcast_to(registers[i], (len(others), BUCKETS)),
                           size[others], np.full(len(others), size[i]))
        # Six standard deviations below the threshold; small sets are always compared.
        least = PERCENT / 100 - 6 * np.sqrt(0.1875 / np.minimum(BUCKETS, np.minimum(size[others], size[i])))
        for j in others[guess >= least]:
            if group[j] != group[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= PERCENT * (size[i] + size[j] - common):
                    group[group == group[j]] = group[i]
                    left.append(ids[i])
                    right.append(ids[j])
    kind = table.schema.field("doc_id").type
    return pa.table({"a": pa.array(left, kind), "b": pa.array(right, kind)})


@short_batches
def compare(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """(a, b): links that connect every two similar documents that ``placed`` puts into
    one task. It has doc_id, group, low, high and part; a task gets the rows that agree in
    the middle three. Documents of one part are known to be connected."""
    kind = docs.schema["doc_id"].dataType
    return (
        docs.select("doc_id", "text").join(small(placed), "doc_id")
        .groupBy("group", "low", "high")
        .applyInArrow(block_links, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))
    )


def around_hubs(shared: DataFrame) -> DataFrame:
    """(doc_id, hub, blocks, block): each document's hub is the smallest document of most
    of its shared bands. A hub's documents are dealt to blocks; hubs of their own have no row."""
    hubs = shared.groupBy("doc_id").agg(F.mode("low", True).alias("hub")).where("doc_id != hub")
    sizes = hubs.groupBy("hub").agg(F.ceil(F.count("doc_id") / F.lit(BLOCK_DOCS)).alias("blocks"))
    return hubs.join(sizes, "hub").select("doc_id", "hub", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))


def split_bands(rows: DataFrame) -> DataFrame:
    """Rows (key, doc_id, part, done and others) of bands whose documents are of different parts, unless
    all are done; of bands with the same documents, one."""
    split = rows.groupBy("key").agg(
        F.min("part").alias("first"), F.max("part").alias("last"), F.bool_and("done").alias("done"),
        F.count("doc_id").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members"),
    ).where("first < last AND NOT done")
    return rows.join(split.groupBy("n", "members").agg(F.min("key").alias("key")).select("key"), "key")


@short_batches
def unshared_shingles(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(doc_id, unshared): how many shingles of each ``chosen`` document no other one has."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, hasher = Splitter(lower=True), RunHash(0xC2B2AE3D27D4EB4F)
        for piece in pieces(batches):
            hashes, first = shingle_sets(splitter.split(piece.column("text")), hasher, SHINGLE_WORDS)
            owner = pa.array(np.repeat(np.arange(piece.num_rows), np.diff(first)))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id").take(owner), pa.array(hashes.view(np.int64))], names=["doc_id", "shingle"])

    texts = docs.select("doc_id", "text").join(small(chosen), "doc_id")
    return (
        texts.mapInArrow(run, f"doc_id {kind}, shingle BIGINT")
        .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")).where("doc_id = last")
        .groupBy("doc_id").agg(F.count("shingle").alias("unshared"))
    )


def with_sizes(chosen: DataFrame, classes: DataFrame) -> DataFrame:
    """``chosen`` with the size of each document's set. It is null where a doc_id stands for several
    texts, which are always compared."""
    sizes = classes.groupBy("doc_id").agg(F.max("n_shingles").alias("size"), F.count("doc_id").alias("texts")).where("texts = 1")
    # The classes are nearly all documents; without the hint Spark broadcasts them while their file is small.
    return chosen.join(sizes.hint("merge"), "doc_id", "left")


def out_of_reach(docs: DataFrame, classes: DataFrame, rows: DataFrame) -> DataFrame:
    """Documents (doc_id) of split bands that can't be similar to any other one.

    Two sets of n and m shingles reach the threshold only with PERCENT * (n + m) / (100 + PERCENT)
    in common, and m is at least PERCENT % of n and the size of the smallest set of all bands."""
    chosen = saved(with_sizes(rows.groupBy("doc_id").agg(F.min("least").alias("least")), classes), "apart")
    other = F.greatest(100 * F.col("least"), PERCENT * F.col("size"))
    common = F.col("size") - F.col("unshared")
    return chosen.join(unshared_shingles(docs, chosen.select("doc_id")), "doc_id").where(
        100 * (100 + PERCENT) * common < PERCENT * (100 * F.col("size") + other)).select("doc_id")


def across_parts(docs: DataFrame, classes: DataFrame, shared: DataFrame, placed: DataFrame, parts: DataFrame) -> DataFrame:
    """What ``compare`` still has to look at: documents that share a band but are of
    different parts, unless one task has compared all documents of that band before.

    The largest part of a band is only compared with the rest, never with itself."""
    known = placed.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "full").select("doc_id", "hub", "blocks", "component")
    rows = shared.join(known, "doc_id", "left").select(
        "key", "doc_id", "least", F.coalesce("component", "doc_id").alias("part"),
        F.coalesce((F.col("doc_id") == F.col("low")) | ((F.col("hub") == F.col("low")) & (F.col("blocks") == 1)), F.lit(False)).alias("done"))
    rows = saved(split_bands(rows), "split-bands")
    gone = saved(out_of_reach(docs, classes, rows), "out-of-reach")
    rows = saved(split_bands(rows.join(small(gone), "doc_id", "left_anti")), "split-bands")
    sizes = rows.groupBy("key", "part").agg(F.count("doc_id").alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("n"),
    ).select("key", F.col("main.part").alias("main"), F.ceil(F.col("main.n") / BLOCK_DOCS).alias("main_blocks"),
             F.ceil((F.col("n") - F.col("main.n")) / BLOCK_DOCS).alias("rest_blocks"))
    # Blocks of the rest come first, then those of the largest part.
    block = F.expr("IF(part = main, rest_blocks + pmod(xxhash64(doc_id), main_blocks), pmod(xxhash64(doc_id), rest_blocks))")
    others = F.expr("filter(sequence(0L, rest_blocks - 1 + IF(part = main, 0L, main_blocks)), b -> b != block)")
    return rows.join(sizes, "key").withColumn("block", block).withColumn("other", F.explode(others)).select(
        "doc_id", F.col("key").alias("group"), F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"), "part")


def links_between(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(a, b): links that connect every two similar documents of ``classes``."""
    shared = saved(shared_bands(classes), "shared-bands")
    placed = saved(around_hubs(shared), "hubs")
    hubs = placed.select("hub", "blocks").distinct().select(
        F.col("hub").alias("doc_id"), "hub", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
    near_hub = placed.select("doc_id", "hub", "block").union(hubs).select(
        "doc_id", F.col("hub").alias("group"), F.col("block").alias("low"), F.col("block").alias("high"), F.col("doc_id").alias("part"))
    links = saved(compare(docs, saved(near_hub, "blocks")), "hub-links")
    return links.union(compare(docs, saved(across_parts(docs, classes, shared, placed, components(links)), "blocks")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles (size of its
    shingle set), component_id (smallest doc_id of its group, itself included) and
    kept (whether it is that document).

    Null and blank texts have an empty set and form groups of their own. Rows without
    a doc_id are never linked; their component_id and kept are null. Rows that repeat
    a doc_id count as one document that is similar to whatever any of them is similar to.
    """
    known = saved(sketch_documents(docs), "sketches")
    classes = saved(
        known.where("class IS NOT NULL AND doc_id IS NOT NULL").groupBy("class")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.first("registers").alias("registers"),
             F.first("n_shingles").alias("n_shingles")),
        "classes",
    )
    groups = components(links_between(docs, classes))
    # Only classes that stand for several documents, or are linked, change anything below.
    # A third of all rows may be of one class: each class is copied for COPY_SALTS tasks.
    named = (
        classes.select("class", "last", F.col("doc_id").alias("node")).join(groups, "node", "left")
        .where("component IS NOT NULL OR last > node")
        .select("class", F.coalesce("component", "node").alias("component"),
                F.explode(F.sequence(F.lit(0), F.lit(COPY_SALTS - 1))).alias("salt"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        known.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(COPY_SALTS)))
        .join(named, ["class", "salt"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates."""
    gone = saved(near_duplicate_groups(docs).where("NOT kept").select("doc_id"), "near-duplicates")
    return docs.join(small(gone), "doc_id", "left_anti").select(docs.columns)
