"""Byte-level BPE encoding and decoding of whole texts.

Texts of up to CHUNK characters are encoded as they are. Longer ones are cut into
overlapping chunks that different tasks pre-tokenise and encode. A chunk may begin
inside a pre-token, but white space after something else always begins a new one, so
there its pre-tokens agree with its neighbour's again. Each chunk reaches to the first
such place in the next one, and the ids are stitched there.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkit.llm.tables import short_batches
from feedkit.llm.words import pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 32_768
BOUNDARY = re.compile(r"[^\s\x1c-\x1f][ \t\n\r]")


class Vocabulary:
    """A rank file, sent to every executor once: one id per token's bytes."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.shared = spark.sparkContext.broadcast(ranks)

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.shared.value, special_tokens={})

    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens' bytes in one array, and each id's start and length in it."""
        ranks = self.shared.value
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        length = np.array([len(t) for t in tokens])
        return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(length) - length, length


def ids_of(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4")


def boundary(text: str, after: int) -> int:
    """The first sure pre-token boundary behind position ``after``, or the text's end."""
    found = BOUNDARY.search(text, after)
    return found.end() - 1 if found else len(text)


def cut_text(text: str) -> Iterator[tuple[int, str]]:
    """Overlapping chunks as (start, text)."""
    for start in range(0, len(text), CHUNK):
        end = boundary(text, start + CHUNK)
        yield start, text[start:end]
        if end == len(text):
            return


@short_batches
def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids) per row of ``docs`` (doc_id, text); ids are little-endian unsigned
    32-bit integers. A null text is encoded as an empty one."""
    doc_id = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    out = T.StructType([doc_id, T.StructField("ids", T.BinaryType())])
    # Rows that are equal in doc_id and text share a key; stitching returns one for each.
    cut = T.StructType([doc_id, T.StructField("digest", T.LongType()), T.StructField("start", T.LongType()),
                        T.StructField("text", T.StringType())])
    encoded = T.StructType([*cut.fields[:3], T.StructField("ids", T.BinaryType())])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary.encoding()
        for piece in pieces(batches):
            ids = [ids_of(encoding, text or "").tobytes() for text in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(ids, pa.binary())], names=out.names)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            for row in range(piece.num_rows):
                found = list(cut_text(piece.column("text")[row].as_py()))
                at = pa.array([row] * len(found))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(at), piece.column("digest").take(at),
                     pa.array([s for s, _ in found], pa.int64()), pa.array([t for _, t in found])], names=cut.names)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary.encoding()
        for piece in pieces(batches):
            ids = [
                ids_of(encoding, text[boundary(text, 0) if start else 0 :]).tobytes()
                for start, text in zip(piece.column("start").to_pylist(), piece.column("text").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*piece.columns[:3], pa.array(ids, pa.binary())], names=encoded.names)

    def stitch(table: pa.Table) -> pa.Table:
        chunks = dict(sorted(zip(table.column("start").to_pylist(), table.column("ids").to_pylist())))
        copies = table.num_rows // len(chunks)
        return pa.table({"doc_id": table.column("doc_id").slice(0, copies),
                         "ids": pa.array([b"".join(chunks.values())] * copies, pa.binary())})

    long = F.coalesce(F.length("text") > CHUNK, F.lit(False))
    texts = docs.select("doc_id", "text")
    spread = (
        texts.where(long).withColumn("digest", F.xxhash64("text")).select("doc_id", "digest", "text")
        .mapInArrow(chunks, cut).repartition("doc_id", "digest", "start").mapInArrow(encode_chunks, encoded)
    )
    return texts.where(~long).mapInArrow(whole, out).union(
        spread.groupBy("doc_id", "digest").applyInArrow(stitch, out))


@short_batches
def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` (doc_id, ids) with a further column ``decoded``, the bytes that the
    ids stand for. Null ids decode to no bytes."""
    schema = T.StructType([encoded.schema["doc_id"], encoded.schema["ids"], T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, start, length = vocabulary.table()
        for batch in batches:
            decoded = []
            for row in batch.column("ids").to_pylist():
                ids = np.frombuffer(row or b"", "<u4")
                n = length[ids]
                at = np.repeat(start[ids] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                decoded.append(data[at].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=schema.names)

    return encoded.select("doc_id", "ids").mapInArrow(run, schema)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, and digests of the ids and of
    the decoded bytes."""
    both = decode(encode(docs, vocabulary), vocabulary)
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
