"""Toxic spans and document scores by a linear-chain conditional random field.

Labels say which documents are toxic, not where. Learning takes three steps:

1. Words and their beginnings are counted over all labelled documents. One that far more
   toxic documents use than chance explains is suspect. In toxic documents words with a
   suspect part are labelled toxic, all others and all words of other documents clean.
2. The field learns from those tokens, in a bounded sample of documents, how much a word, its
   beginnings, its two neighbours and the state before it speak for a toxic token.
3. Forward-backward gives each token's chance of being toxic. A logistic curve over the
   largest chance, the sum of chances and the length turns them into the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkit.llm.tables import saved, short_batches, small
from feedkit.llm.words import SPACE, Splitter, Words, pieces, text_bytes

# Fitting looks at this many documents of either label at most, each of so many bytes at most.
MAX_TRAINING_DOCS = 2500
MAX_TRAINING_BYTES = 10_000
MAX_SUSPECTS = 5000
SUSPICION = 4.0  # standard deviations above chance
STEPS = 60
RATE = 0.5
RIDGE = 0.1
BEGINNINGS = (4, 5, 6, 7)  # bytes

# Words end at ASCII punctuation as well.
APART = SPACE.copy()
APART[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def multiply(m: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The 2x2 matrices ``m`` times the vectors (2 rows) or matrices (4 rows) ``v``, scaled to sum 1."""
    half = len(v) // 2
    out = np.concatenate((m[0] * v[:half] + m[1] * v[half:], m[2] * v[:half] + m[3] * v[half:]))
    return out / out.sum(axis=0)


def chain(m: np.ndarray) -> np.ndarray:
    """All vectors m[i] ... m[1] m[0] (1, 1), scaled. ``m`` has a column per matrix. Blocks are
    multiplied side by side, so a long text needs about twice the root of its length in steps."""
    n = m.shape[1]
    size = math.isqrt(n) + 1
    blocks = -(-n // size)
    padded = np.zeros((4, blocks * size))
    padded[[0, 3]] = 1
    padded[:, :n] = m
    m = np.ascontiguousarray(padded.reshape(4, blocks, size).transpose(2, 0, 1))
    total = m[0]
    for step in m[1:]:
        total = multiply(step, total)
    v = np.full((2, blocks), 0.5)
    for b in range(1, blocks):
        v[:, b : b + 1] = multiply(total[:, b - 1 : b], v[:, b - 1 : b])
    out = np.empty((size, 2, blocks))
    for i, step in enumerate(m):
        out[i] = v = multiply(step, v)
    return out.transpose(1, 2, 0).reshape(2, -1)[:, :n]


class Tokens:
    """The tokens of some texts, each distinct word once with its features: hashes of the
    word and of its beginnings, so that inflected forms have something in common."""

    def __init__(self, splitter: Splitter, texts: pa.Array):
        self.words = words = splitter.split(texts)
        self.begins = np.zeros(len(words.hash), dtype=bool)
        self.begins[words.first[:-1][np.diff(words.first) > 0]] = True
        _, where, self.word = np.unique(words.hash, return_index=True, return_inverse=True)
        sums = splitter.byte_hash.sums(splitter.code[words.data])
        start, end = words.start[where], words.end[where]
        self.features = np.stack([words.hash[where], *(
            np.where(start + n < end, splitter.byte_hash.of(sums, start, np.minimum(start + n, end)), 0) for n in BEGINNINGS)])

    def shifted(self, values: np.ndarray, by: int) -> np.ndarray:
        """Each token's value from the token before (by=1) or after it (by=-1), 0 without one."""
        out = np.zeros_like(values)
        if by > 0:
            out[1:] = np.where(self.begins[1:], 0, values[:-1])
        else:
            out[:-1] = np.where(self.begins[1:], 0, values[1:])
        return out


@dataclass
class TokenTagger:
    """``weights[k]`` is what feature ``known[k - 1]`` adds to the log odds of a toxic token: as
    one of its own, as the word before and as the word after. Row 0 stands for all other
    features. ``steps[a, b]`` scores state b after state a."""

    known: np.ndarray
    weights: np.ndarray
    bias: float
    steps: np.ndarray
    curve: np.ndarray

    def numbers(self, features: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(features.shape, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.known, features), len(self.known) - 1)
        return np.where(self.known[at] == features, at + 1, 0)

    def tag(self, tokens: Tokens, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's chance of being toxic, and the expected number of each step.
        ``number`` has the numbers of the distinct words' features."""
        if not len(tokens.begins):
            return np.zeros(0), np.zeros((2, 2))
        own = self.weights[number, 0].sum(axis=0)[tokens.word]
        before, after = (self.weights[number[0], k][tokens.word] for k in (1, 2))
        odds = self.bias + own + tokens.shifted(before, 1) + tokens.shifted(after, -1)
        toxic, begins = np.exp(np.clip(odds, -30, 30)), tokens.begins
        (a, b), (c, d) = np.exp(self.steps)
        ones = np.ones(len(toxic))
        # The first token of a document forgets the state before it.
        forth = chain(np.where(begins, [ones, ones, toxic, toxic], [a * ones, c * ones, b * toxic, d * toxic]))
        last, following = np.append(begins[1:], True), np.append(toxic[1:], 1.0)
        back = chain(np.where(last, 1.0, [a * ones, b * following, c * ones, d * following])[:, ::-1])[:, ::-1]
        both = forth * back
        inner = np.flatnonzero(~begins)
        pair = np.stack([forth[s, inner - 1] * w * (toxic[inner] if t else 1.0) * back[t, inner]
                         for s, t, w in ((0, 0, a), (0, 1, b), (1, 0, c), (1, 1, d))])
        return both[1] / both.sum(axis=0), (pair / pair.sum(axis=0)).sum(axis=1).reshape(2, 2)


def evidence(chance: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per document: 1, the log odds of its most toxic token, and the logs of the sum of chances
    and of the number of tokens."""
    some = np.flatnonzero(np.diff(first))
    top, total = np.full(len(first) - 1, 1e-6), np.zeros(len(first) - 1)
    if len(some):
        top[some] = np.maximum.reduceat(chance, first[some]).clip(1e-6, 1 - 1e-6)
        total[some] = np.add.reduceat(chance, first[some])
    return np.stack((np.ones(len(top)), np.log(top / (1 - top)), np.log(total + 1e-3), np.log(np.diff(first) + 1)), axis=1)


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-6, 0.1, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - ridge @ w)
    return w


def fit_tagger(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray, suspects: np.ndarray) -> TokenTagger:
    """Maximise the likelihood of the token labels, with a ridge, by AdaGrad steps."""
    tokens = Tokens(Splitter(lower=True, space=APART), texts)
    times = np.bincount(tokens.word, minlength=tokens.features.shape[1])
    known, place = np.unique(tokens.features, return_inverse=True)
    known = known[(np.bincount(place.ravel(), np.tile(times, len(tokens.features)), len(known)) > 2) & (known > 0)]
    tagger = TokenTagger(known, np.zeros((len(known) + 1, 3)), -3.0, np.zeros((2, 2)), np.zeros(4))
    number = tagger.numbers(tokens.features)
    suspect = np.isin(tokens.features, suspects).any(axis=0)[tokens.word]
    label = suspect & np.repeat(toxic.astype(bool), np.diff(tokens.words.first))
    inner = np.flatnonzero(~tokens.begins)
    seen = np.bincount(2 * label[inner - 1] + label[inner], minlength=4).reshape(2, 2)

    def per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.word, values, len(times))

    past = [1e-8, np.full(tagger.weights.shape, 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(STEPS if len(tokens.begins) else 0):
        chance, steps = tagger.tag(tokens, number)
        wrong = label - chance
        own, size = per_word(wrong), len(tagger.weights)
        slopes = [
            wrong.sum(),
            np.stack([np.bincount(number.ravel(), np.tile(own, len(number)), size),
                      np.bincount(number[0], per_word(tokens.shifted(wrong, -1)), size),
                      np.bincount(number[0], per_word(tokens.shifted(wrong, 1)), size)], axis=1) - RIDGE * tagger.weights,
            seen - steps - RIDGE * tagger.steps,
        ]
        slopes[1][0] = 0
        past = [p + s**2 for p, s in zip(past, slopes)]
        bias, weights, moved = (RATE * s / np.sqrt(p) for s, p in zip(slopes, past))
        tagger.bias, tagger.weights, tagger.steps = tagger.bias + bias, tagger.weights + weights, tagger.steps + moved
    chance = tagger.tag(tokens, number)[0]
    tagger.curve = fit_curve(evidence(chance, tokens.words.first), toxic, weight)
    return tagger


@short_batches
def suspect_features(labelled: DataFrame, n_toxic: int, n_clean: int) -> np.ndarray:
    """The MAX_SUSPECTS words and beginnings at most that toxic documents use most above chance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(lower=True, space=APART)
        for piece in pieces(batches):
            tokens = Tokens(splitter, piece.column("text"))
            doc = np.repeat(np.arange(piece.num_rows), np.diff(tokens.words.first))
            feature, place = np.unique(tokens.features, return_inverse=True)
            place = place.reshape(tokens.features.shape)[:, tokens.word]
            once = np.unique(place * piece.num_rows + doc)  # once per document
            place, doc = once // piece.num_rows, once % piece.num_rows
            toxic = np.bincount(place, piece.column("toxic").to_numpy()[doc], len(feature)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(feature.view(np.int64)), pa.array(toxic), pa.array(np.bincount(place, minlength=len(feature)))],
                names=["feature", "toxic", "n"])

    share = n_toxic / (n_toxic + n_clean)
    found = (
        labelled.select("text", "toxic").mapInArrow(run, "feature BIGINT, toxic BIGINT, n BIGINT")
        .where("feature != 0").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .withColumn("above", (F.col("toxic") - share * F.col("n")) / F.sqrt(share * (1 - share) * F.col("n")))
        .where((F.col("above") >= SUSPICION) & (F.col("toxic") >= 5) & (F.col("toxic") / n_toxic >= 3 * (F.col("n") - F.col("toxic")) / n_clean))
        .orderBy(F.desc("above"), "feature").limit(MAX_SUSPECTS)
    )
    return np.sort(np.array([r.feature for r in found.select("feature").collect()], dtype=np.int64).view(np.uint64))


def train(docs: DataFrame, labels: DataFrame) -> TokenTagger | float:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1). Documents with
    one text and one label count once. A document that any label calls toxic is toxic; null
    labels don't count. Without both kinds of documents there is nothing to tell apart, and
    the result is the score of every document: 1 if all are toxic, else 0."""
    labels = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("bytes"))
    chosen = saved(texts.join(labels, "doc_id").groupBy("hash", "toxic").agg(F.min("doc_id").alias("doc_id"), F.min("bytes").alias("bytes")), "labelled")
    fits = F.count(F.when(F.col("bytes") <= MAX_TRAINING_BYTES, 1))
    counts = {r.toxic: (r.n, r.fits) for r in chosen.groupBy("toxic").agg(F.count("doc_id").alias("n"), fits.alias("fits")).collect()}
    if len(counts) < 2 or not all(fits for _, fits in counts.values()):
        return float(1 in counts and 0 not in counts)
    labelled = saved(docs.select("doc_id", "text").join(small(chosen.select("doc_id", "toxic", "bytes")), "doc_id"), "labelled-texts")
    suspects = suspect_features(labelled, counts[1][0], counts[0][0])
    # The smallest hashes of either label: the same documents for any layout of the files.
    sample = None
    for toxic, (n, _) in counts.items():
        rows = chosen.where((F.col("toxic") == toxic) & (F.col("bytes") <= MAX_TRAINING_BYTES))
        rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCS).select("doc_id", F.lit(n).alias("stands_for"))
        sample = rows if sample is None else sample.union(rows)
    sample = labelled.join(F.broadcast(sample), "doc_id").select("text", "toxic", "stands_for")

    def fit(table: pa.Table) -> pa.Table:
        toxic = table.column("toxic").to_numpy().astype(float)
        share = np.where(toxic > 0, toxic.sum(), len(toxic) - toxic.sum())
        model = fit_tagger(table.column("text").combine_chunks(), toxic, table.column("stands_for").to_numpy() / share, suspects)
        parts = model.known, model.weights, np.concatenate(([model.bias], model.steps.ravel(), model.curve))
        return pa.table({name: pa.array([part.tobytes()], pa.binary()) for name, part in zip(("known", "weights", "rest"), parts)})

    # One task: the sample is bounded. The model is some megabytes at most.
    row = sample.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(fit, "known BINARY, weights BINARY, rest BINARY").first()
    rest = np.frombuffer(row.rest)
    return TokenTagger(np.frombuffer(row.known, dtype=np.uint64), np.frombuffer(row.weights).reshape(-1, 3),
                       rest[0], rest[1:5].reshape(2, 2), rest[5:])


def toxic_spans(words: Words, chance: np.ndarray, begins: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Neighbouring tokens that are rather toxic than not, as one span: (start, end, chance),
    in characters of the document."""
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())])
    hit = np.flatnonzero(chance >= 0.5)
    first = np.ones(len(hit), dtype=bool)
    first[1:] = (np.diff(hit) > 1) | begins[hit[1:]]
    at = np.flatnonzero(first)
    start, end = words.start[hit[at]], words.end[hit[np.append(at[1:], len(hit)) - 1]] if len(hit) else hit
    doc = np.searchsorted(offsets, start, side="right") - 1
    characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    before = characters[offsets[doc]]
    top = np.maximum.reduceat(chance[hit], at) if len(hit) else chance[hit]
    rows = pa.StructArray.from_arrays(
        [pa.array(characters[start] - before, pa.int64()), pa.array(characters[end] - before, pa.int64()), pa.array(top, pa.float64())],
        fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(offsets))).astype(np.int32)), rows)


@short_batches
def score(docs: DataFrame, model: TokenTagger | float) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, score (0 to 1, the chance of a toxic
    label) and spans, an array of (start, end, chance) in characters. A null text is scored like
    an empty one."""
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("chance", T.DoubleType())])
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("score", T.DoubleType()),
                           T.StructField("spans", T.ArrayType(span))])
    if isinstance(model, float):
        return docs.select("doc_id", F.lit(model).alias("score"), F.array().cast(schema["spans"].dataType).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(lower=True, space=APART)
        for piece in pieces(batches):
            tokens = Tokens(splitter, piece.column("text"))
            chance = model.tag(tokens, model.numbers(tokens.features))[0]
            found = 1 / (1 + np.exp(-np.clip(evidence(chance, tokens.words.first) @ model.curve, -30, 30)))
            spans = toxic_spans(tokens.words, chance, tokens.begins, text_bytes(piece.column("text"))[1])
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found), spans], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: about one in five, by its id. Rows without
    an id are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled rows of ``docs`` that are not held out, then score every row:
    doc_id, held_out, score and spans."""
    model = train(docs.where(~held_out()), labels.where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "spans")
