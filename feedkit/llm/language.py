"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in Spark; the model is one log-probability for
each of BUCKETS hash buckets and each language, and goes to every task. Scoring adds up
the rows of that matrix that a text's n-grams select, for many texts at once.

The model may be fitted on a sample: about MAX_TRAINING_ROWS labelled rows, chosen by
a hash of doc_id. Every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkit.llm.tables import in_sample, short_batches
from feedkit.llm.words import LOWER, RunHash, mix, pieces, text_bytes

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
LENGTHS = (1, 2, 3)
SMOOTHING = 0.5
MAX_TRAINING_ROWS = 50_000
UNDETERMINED = "und"
NOISE = -14.0  # about a million to one that a text is noise


class NGrams:
    """Hash buckets of the character n-grams of whole texts. ASCII letters are
    lower-cased, and all other ASCII characters count as one."""

    def __init__(self):
        code = LOWER.copy()
        code[[b for b in range(128) if not chr(b).isalpha()]] = 32
        self.code = mix(code.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(1))
        self.hasher = RunHash(0xA0761D6478BD642F)

    def read(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length: the buckets, and where each text's begin."""
        data, offsets = text_bytes(texts)
        sums = self.hasher.sums(self.code[data])
        start = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # of characters
        first = np.searchsorted(start, offsets)
        for n in LENGTHS:
            count = np.maximum(np.diff(first) - (n - 1), 0)
            before = np.concatenate(([0], np.cumsum(count)))
            at = np.arange(before[-1]) + np.repeat(first[:-1] - before[:-1], count)
            yield (self.hasher.of(sums, start[at], start[at + n]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), before


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per bucket, one column per language
    prior: np.ndarray


@short_batches
def count_ngrams(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n) from rows of (text, lang); bucket -1 counts documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = NGrams(), {}
        for piece in pieces(batches):
            codes = piece.column("lang").dictionary_encode()
            names, code = codes.dictionary.to_pylist(), codes.indices.to_numpy()
            total = np.zeros(len(names) * BUCKETS, dtype=np.int64)
            for buckets, before in grams.read(piece.column("text")):
                total += np.bincount(np.repeat(code, np.diff(before)) * BUCKETS + buckets, minlength=len(total))
            for k, name in enumerate(names):
                row = counts.setdefault(name, np.zeros(BUCKETS + 1, dtype=np.int64))
                row[:-1] += total[k * BUCKETS : (k + 1) * BUCKETS]
                row[-1] += np.count_nonzero(code == k)
        for name, row in counts.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at)), pa.array(np.where(at == BUCKETS, -1, at)), pa.array(row[at])],
                names=["lang", "bucket", "n"],
            )

    return labelled.select("text", "lang").mapInArrow(run, "lang STRING, bucket BIGINT, n BIGINT")


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Fit on rows of (doc_id, text, lang); null languages and texts are left out.

    What comes to the driver is at most BUCKETS + 1 counts per language."""
    labelled = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    share = max_rows / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.where(in_sample(share, "doc_id"))
    rows = count_ngrams(labelled).groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(rows["lang"]))
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[rows["bucket"].to_numpy(dtype=np.int64), np.searchsorted(languages, rows["lang"])] = rows["n"]
    weights = np.log(counts[:-1] + SMOOTHING) - np.log(counts[:-1].sum(axis=0) + SMOOTHING * BUCKETS)
    return LanguageModel(languages, weights.astype(np.float32), np.log(counts[-1] / max(counts[-1].sum(), 1)))


@short_batches
def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, evidence) per row: the likeliest language, its probability
    among the known ones, and the logarithm of how many times likelier the text is in that
    language than as noise, in which all n-grams are equally frequent.

    A text that is null or has no letter is ``und`` with score and evidence 0, and so is every text
    when the model knows no language. Ties go to the first language by name."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("evidence", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, known = NGrams(), model
        names = np.array([*known.languages, UNDETERMINED], dtype=object)
        for piece in pieces(batches):
            total = np.tile(known.prior, (piece.num_rows, 1))
            letters = piece.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.full(piece.num_rows, len(names) - 1), np.zeros(piece.num_rows)
            evidence = np.zeros(piece.num_rows)
            if known.languages:
                for buckets, before in grams.read(piece.column("text")):
                    some = np.flatnonzero(np.diff(before))
                    evidence += np.diff(before) * np.log(BUCKETS)
                    if len(some):
                        total[some] += np.add.reduceat(known.weights[buckets], before[some], axis=0, dtype=np.float64)
                top = total.max(axis=1)
                evidence = np.where(letters, evidence + top - known.prior[total.argmax(axis=1)], 0.0)
                best = np.where(letters, total.argmax(axis=1), best)
                score = np.where(letters, 1 / np.exp(total - top[:, None]).sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(evidence)], names=schema.names)

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: about one in four, by its id. Rows
    without an id are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled rows of ``docs`` that are not held out, then predict
    every row: doc_id, held_out, lang_pred, score."""
    model = train(docs.where(~held_out()))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are in none of the languages learnt from them: those
    without a letter, and those that are likelier noise than text of their best language by a
    million to one. If no row has a language, every document with a letter stays."""
    model = train(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id")  # the whole row travels as the id
    found = predict(docs.select(row, "text"), model).where((F.col("lang_pred") != UNDETERMINED) & (F.col("evidence") > NOISE))
    return found.select([F.col(f"doc_id.`{c}`").alias(c) for c in docs.columns])
