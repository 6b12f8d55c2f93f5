"""Token ids in binary blocks, with Elias-Fano encoded document boundaries.

A token file is a folder of Parquet files whose rows are blocks. A block holds the ids
of consecutive documents as one array of little-endian unsigned integers, and where
each document ends as an Elias-Fano code: about 2 + log2(tokens per document) bits a
document, from which any boundary can be read without decoding the others. Blocks are
in ascending order of doc_id, by (shard, block). Spark's Parquet writer commits them,
so a lost executor leaves nothing half-written, on any storage that Spark can reach.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from feedkit.llm.tables import short_batches
from feedkit.llm.words import Lexicon, Splitter, pieces

BLOCK_TOKENS = 1 << 18
SHARD_DOCS = 5_000
MAX_SHARDS = 20_000
SAMPLE = 256
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
MARK = np.isin(np.arange(256), [c for c in range(33, 127) if not chr(c).isalnum()])


class EliasFano:
    """A non-decreasing sequence of integers. Each value's low ``width`` bits are kept
    as they are; the rest is a row of bits in which value i sets bit (value >> width) + i.
    The position of every SAMPLE-th set bit is kept too, so one value takes a short scan."""

    def __init__(self, count: int, width: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.width, self.low, self.high, self.samples = count, width, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        width = max(int(values[-1]) // n, 1).bit_length() - 1 if n else 0
        low = (values[:, None] >> np.arange(width)) & 1
        place = (values >> width) + np.arange(n)
        high = np.zeros(int(place[-1]) + 1 if n else 0, dtype=np.uint8)
        high[place] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()
        return cls(n, width, pack(low.ravel()), pack(high), place[::SAMPLE].astype("<u4").tobytes())

    def all(self) -> np.ndarray:
        place = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return ((place - np.arange(self.count)) << self.width) + self._low(0, self.count)

    def select(self, i: int) -> int:
        """Value ``i`` alone."""
        at = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        left, byte = i % SAMPLE, at // 8
        bits = self.high[byte] >> (at % 8) << (at % 8)
        while left >= bits.bit_count():
            left -= bits.bit_count()
            byte += 1
            bits = self.high[byte]
        for _ in range(left):
            bits &= bits - 1
        place = 8 * byte + (bits & -bits).bit_length() - 1
        return ((place - i) << self.width) + int(self._low(i, i + 1)[0])

    def _low(self, a: int, b: int) -> np.ndarray:
        first = a * self.width
        data = np.frombuffer(self.low, np.uint8)[first // 8 : (b * self.width + 7) // 8]
        bits = np.unpackbits(data, bitorder="little")[first % 8 :][: (b - a) * self.width]
        return bits.reshape(b - a, self.width).astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))


class WordEncoder:
    """Encodes whole texts with a tokenizer that treats words apart, as one that drops
    white space and marks word ends does: each distinct word is encoded once.
    ASCII letters followed by ASCII punctuation are taken apart too, and upper-case
    ASCII letters count as lower-case ones; both must be all the same to the tokenizer."""

    MAX_WORDS = 2_000_000

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # a special token's name in a text is text
        self.splitter = Splitter(lower=True, apart=(LETTER, MARK))
        # A word of a-z alone that the normalizer and the pre-tokenizer leave as it is needs
        # only the model, at less than half the cost.
        letters = "abcdefghijklmnopqrstuvwxyz"
        normal = self.tokenizer.normalizer.normalize_str(letters) if self.tokenizer.normalizer else letters
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str(letters) if self.tokenizer.pre_tokenizer else [(letters, None)]
        self.bare = Tokenizer(self.tokenizer.model) if normal == letters and [w for w, _ in split] == [letters] else None
        self.forget()

    def ids_of(self, words: list[str]) -> list[list[int]]:
        plain = [self.bare is not None and w.isascii() and w.isalpha() for w in words]
        bare = iter(self.bare.encode_batch_fast([w.lower() for w, p in zip(words, plain) if p], add_special_tokens=False) if any(plain) else ())
        rest = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [next(bare if p else rest).ids for p in plain]

    def forget(self) -> None:
        self.lexicon, self.ends, self.ids = Lexicon(), np.zeros(1, dtype=np.int64), np.empty(0, dtype="<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin."""
        if len(self.ends) > self.MAX_WORDS:
            self.forget()
        words = self.splitter.split(texts)
        number, new = self.lexicon.look_up(words)
        if new:
            found = self.ids_of(new)
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found])))
            self.ids = np.concatenate((self.ids, np.array(list(chain.from_iterable(found)), "<u4")))
        length = self.ends[number + 1] - self.ends[number]
        ends = np.concatenate(([0], np.cumsum(length)))
        at = np.repeat(self.ends[number] - ends[:-1], length) + np.arange(ends[-1])
        return self.ids[at], ends[words.first]


@lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    """One encoder per Python worker: a task starts with the words that earlier ones met."""
    return WordEncoder(model)


@short_batches
def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(doc_id, ids) per row: the text's ids, then ``end_id``, as little-endian unsigned
    32-bit integers. A null text has the end id alone."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(model.value), np.array([end_id], "<u4").tobytes()
        for piece in pieces(batches):
            ids, first = encoder.encode(piece.column("text"))
            data, first = memoryview(ids).cast("B"), (4 * first).tolist()
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array([bytes(data[a:b]) + end for a, b in zip(first, first[1:])], pa.binary())],
                names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


@short_batches
def write_token_file(encoded: DataFrame, folder: str, doc_ids: DataFrame) -> None:
    """Write (doc_id, ids) as blocks in ascending order of doc_id, a number. Null ids
    come first; rows with one doc_id follow each other in the order of their ids' bytes.

    Shards are ranges of doc_id with SHARD_DOCS rows each, or more if there would be
    over MAX_SHARDS. Their bounds come from ``doc_ids``, the documents before encoding,
    so that nothing is encoded twice; they are all that the driver sees."""
    fields = [("shard", pa.int32()), ("block", pa.int32()), ("offset", pa.int64()), ("n_tokens", pa.int64()),
              ("doc_ids", None), ("ids", pa.binary()), ("id_bytes", pa.int32()), ("width", pa.int32()),
              ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, shard, number, offset, docs, parts, size = None, None, 0, 0, [], [], 0

        def block() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum([len(p) // 4 for p in parts]))
            ids = np.frombuffer(b"".join(parts), "<u4")
            width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
            row = [shard, number, offset, len(ids), docs, ids.astype(f"<u{width}").tobytes(), width,
                   ends.width, ends.low, ends.high, ends.samples]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema=schema)

        for batch in batches:
            schema = pa.schema([(n, t or pa.list_(batch.schema.field("doc_id").type)) for n, t in fields])
            for to, doc, ids in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "ids"))):
                if docs and (to != shard or size >= BLOCK_TOKENS):
                    yield block()
                    number, offset, docs, parts, size = number + 1, offset + size, [], [], 0
                if to != shard:
                    shard, number, offset = to, 0, 0
                docs.append(doc)
                parts.append(ids)
                size += len(ids) // 4
        if docs:
            yield block()

    shards = min(max(doc_ids.count() // SHARD_DOCS, 2), MAX_SHARDS)
    share = [i / shards for i in range(1, shards)]
    cuts = doc_ids.select(F.percentile_approx("doc_id", share, 10 * shards)).first()[0] or [0]
    bounds = [-math.inf, *sorted(set(map(float, cuts))), math.inf]
    low = F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
    kind = encoded.schema["doc_id"].dataType.simpleString()
    (
        Bucketizer(splits=bounds, inputCol="low", outputCol="range").transform(encoded.withColumn("low", low))
        .select(F.col("range").cast("int").alias("shard"), "doc_id", "ids")
        .repartitionById(len(bounds) - 1, "shard").sortWithinPartitions("shard", "doc_id", "ids")
        .mapInArrow(blocks, "shard INT, block INT, offset BIGINT, n_tokens BIGINT, "
                            f"doc_ids ARRAY<{kind}>, ids BINARY, id_bytes INT, width INT, low BINARY, high BINARY, samples BINARY")
        .write.parquet(folder)
    )


def read_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks of a token file, with ``start``, the number of ids before each.

    A block knows how many ids of its shard come before it, so only one row a shard
    (MAX_SHARDS at most) is summed in one task and broadcast."""
    blocks = spark.read.parquet(folder)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    return blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("offset"))


def block_ends(row: dict) -> EliasFano:
    return EliasFano(len(row["doc_ids"]), row["width"], row["low"], row["high"], row["samples"])


def read_document(spark: SparkSession, folder: str, doc_id) -> np.ndarray | None:
    """The ids of one document (the first, if several share the id), or None."""
    rows = spark.read.parquet(folder).where(F.array_contains("doc_ids", doc_id)).orderBy("shard", "block").limit(1).collect()
    if not rows:
        return None
    ends, i = block_ends(rows[0].asDict()), rows[0]["doc_ids"].index(doc_id)
    ids = np.frombuffer(rows[0]["ids"], f"<u{rows[0]['id_bytes']}")
    return ids[ends.select(i - 1) if i else 0 : ends.select(i)]


@short_batches
def document_index(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in a token file's blocks."""
    key = blocks.schema["doc_ids"].dataType.elementType
    schema = T.StructType([T.StructField("doc_id", key), *(T.StructField(c, T.LongType()) for c in ("start", "n_tokens", "ids_crc32"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k].as_py() for c in batch.schema.names if c != "doc_ids"}
                docs = batch.column("doc_ids").slice(k, 1).flatten()
                ends = block_ends(row | {"doc_ids": docs}).all()
                begins = np.concatenate(([0], ends[:-1]))
                ids = memoryview(np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")).cast("B")
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array(begins + row["start"]), pa.array(ends - begins), pa.array(sums, pa.int64())], names=schema.names)

    return blocks.mapInArrow(run, schema)
