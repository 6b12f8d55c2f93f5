"""Stretches of text that repeat themselves, such as a generator stuck in a loop.

A run is a stretch of words with smallest period q (words q apart are equal) that holds
its period twice at least and that no neighbouring word extends. Every run of
LEAST_WORDS words or more is found, whatever its period:

* Periods below DIRECT: words that far apart are compared.
* Longer periods, at dyadic scales t for periods from 3t up to 6t: a synchronising set
  selects about two positions in t words by a hash minimum, so equal surroundings of 2t
  words select alike. Two selected positions with equal surroundings propose their
  distance as a period, and the words around them decide.
* Surroundings with a period of t/3 or less select nothing, or they would select too
  much. The regions that have one are known from smaller scales. Two ends of such
  regions propose their distance, and two touching regions of one period propose every
  distance at which the second repeats the first.

Equal surroundings lie more than t/3 apart, so each position meets 18 others at most, and
the work grows with the text times the logarithm of its length. A document is held by
one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedkit.llm.repeated_passages import joined
from feedkit.llm.tables import short_batches
from feedkit.llm.words import RunHash, Splitter, mix, pieces, text_bytes

LEAST_WORDS = 12
FIRST_SCALE = 12  # not above LEAST_WORDS: a scale needs all shorter runs of its length
DIRECT = 3 * FIRST_SCALE
NEVER = np.uint64(2**64 - 1)


class Runs:
    """Runs found so far: columns start, end and period; each run once, with its smallest period."""

    def __init__(self):
        self.rows = np.empty((0, 3), dtype=np.int64)

    def add(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        fits = end - start >= np.maximum(LEAST_WORDS, 2 * period)
        rows = np.concatenate((self.rows, np.stack((start, end, period), axis=1)[fits]))
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        # A multiple of the smallest period spans the same words.
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        self.rows = rows[new]

    def up_to(self, period: int, length: int) -> np.ndarray:
        return self.rows[(self.rows[:, 2] <= period) & (self.rows[:, 1] - self.rows[:, 0] >= length)]


def short_periods(items: np.ndarray, runs: Runs) -> None:
    found = []
    for q in range(1, min(DIRECT, len(items))):
        same = np.flatnonzero(items[q:] == items[:-q])
        if len(same) < max(LEAST_WORDS - q, q):
            continue
        first = np.concatenate(([0], np.flatnonzero(np.diff(same) != 1) + 1))
        length = np.diff(np.concatenate((first, [len(same)])))
        fits = length >= max(LEAST_WORDS - q, q)
        start = same[first[fits]]
        found.append((start, start + length[fits] + q, np.full(len(start), q)))
    if found:
        runs.add(*(np.concatenate(column) for column in zip(*found)))


def synchronising_set(ids: np.ndarray, scale: int) -> np.ndarray:
    """Positions i where the least of ids[i .. i + scale] is at one of both ends."""
    low, width = ids, 1
    while 2 * width <= scale + 1:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    rest = scale + 1 - width
    if rest:
        low = np.minimum(low[:-rest], low[rest:])
    return np.flatnonzero((low != NEVER) & ((low == ids[: len(low)]) | (low == ids[scale:])))


def near_pairs(place: np.ndarray, key: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with one key whose places are from ``least`` up to ``most`` apart, as the
    first place and the distance. Rows are sorted by key, then place."""
    at, distance = [], []
    for step in range(1, len(place)):
        apart = place[step:] - place[:-step]
        close = (key[step:] == key[:-step]) & (apart < most)
        if not close.any():
            break
        close &= apart >= least
        at.append(place[:-step][close])
        distance.append(apart[close])
    return np.concatenate(at or [place[:0]]), np.concatenate(distance or [place[:0]])


def touching_regions(regions: np.ndarray, hasher: RunHash, sums: np.ndarray, least: int, most: int):
    """Places and distances at which a periodic region repeats the one that it touches."""
    left, right = regions[:-1], regions[1:]
    pair = (right[:, 0] <= left[:, 1]) & (right[:, 2] == left[:, 2])
    left, right = left[pair], right[pair]
    period = left[:, 2]
    owner = np.repeat(np.arange(len(period)), period)
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(period) - period, period)
    last = left[:, 1] - period  # the last whole period of the left region
    there = right[owner, 0] + shift
    alike = hasher.of(sums, there, there + period[owner]) == hasher.of(sums, last, last + period)[owner]
    pairs, first = np.unique(owner[alike], return_index=True)
    distance = there[alike][first] - last[pairs]
    left, right, period, last = left[pairs], right[pairs], period[pairs], last[pairs]
    limit = np.minimum(left[:, 1] - left[:, 0], right[:, 1] - right[:, 0])
    distance += -((distance - least) // period) * period  # the least one from ``least`` on
    count = np.maximum((np.minimum(limit, most - 1) - distance) // period + 1, 0)
    owner = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return last[owner] - 1, distance[owner] + step * period[owner]


def equal_length(hasher: RunHash, sums: np.ndarray, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many items from ``a`` on (or before it, if ``back``) equal those at ``b``; a < b."""
    low, high = np.zeros(len(a), dtype=np.int64), (a if back else len(sums) - 1 - b).copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        if back:
            same = hasher.of(sums, a - half, a) == hasher.of(sums, b - half, b)
        else:
            same = hasher.of(sums, a, a + half) == hasher.of(sums, b, b + half)
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return low


def long_periods(items: np.ndarray, scale: int, hasher: RunHash, sums: np.ndarray, runs: Runs) -> None:
    """Add the runs with periods from 3 to 6 times ``scale``."""
    least, most = 3 * scale, 6 * scale
    at = np.arange(len(items) - scale + 1)
    ids = hasher.of(sums, at, at + scale)
    periodic = runs.up_to(scale // 3, scale)
    edge = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(edge, periodic[:, 0], 1)
    np.add.at(edge, periodic[:, 1] - scale + 1, -1)
    ids[np.cumsum(edge[:-1]) > 0] = NEVER
    chosen = synchronising_set(ids, scale)
    around = hasher.of(sums, chosen, chosen + 2 * scale)
    order = np.argsort(around, kind="stable")
    proposed = [near_pairs(chosen[order], around[order], least, most)]
    regions = runs.up_to(scale // 3, 3 * scale - 1)
    if len(regions) > 1:
        ends = np.sort(regions[:, 1])
        proposed.append(near_pairs(ends, np.zeros(len(ends)), least, most))
        proposed.append(touching_regions(regions, hasher, sums, least, most))
    place, period = (np.concatenate(column) for column in zip(*proposed))
    inside = place + period < len(items)
    place, period = place[inside], period[inside]
    if len(place):
        start = place - equal_length(hasher, sums, place, place + period, back=True)
        end = place + period + equal_length(hasher, sums, place, place + period, back=False)
        runs.add(start, end, period)


def find_runs(items: np.ndarray, longest: int, hasher: RunHash) -> np.ndarray:
    """Rows (start, end, period) of all runs in ``items``, ordered by start and end. No run is
    longer than ``longest``."""
    runs = Runs()
    short_periods(items, runs)
    scale = FIRST_SCALE
    if 6 * scale <= longest:
        sums = hasher.sums(items)
        while 6 * scale <= longest:
            long_periods(items, scale, hasher, sums, runs)
            scale *= 2
    return runs.rows


def runs_of_documents(hashes: np.ndarray, first: np.ndarray, hasher: RunHash) -> np.ndarray:
    """Rows (document, start, length, period), in that order, for documents whose words are
    ``hashes[first[d] : first[d + 1]]``. Starts count from the document's first word."""
    size = np.diff(first)
    # Documents of about one length share their scales; a word of its own keeps them apart.
    level = np.ceil(np.log2(np.maximum(size, 1) / (6 * FIRST_SCALE) + 1e-9)).clip(0).astype(np.int64)
    level[size < LEAST_WORDS] = -1
    found = [np.empty((0, 4), dtype=np.int64)]
    for one in np.unique(level[level >= 0]):
        docs = np.flatnonzero(level == one)
        begin = np.cumsum(size[docs] + 1) - (size[docs] + 1)
        items = np.empty(begin[-1] + size[docs[-1]] + 1, dtype=np.uint64)
        items[begin + size[docs]] = mix(docs.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D))
        within = np.ones(len(items), dtype=bool)
        within[begin + size[docs]] = False
        items[within] = hashes[np.repeat(level == one, size)]
        rows = find_runs(items, int(size[docs].max()), hasher)
        doc = np.searchsorted(begin, rows[:, 0], side="right") - 1
        found.append(np.stack((docs[doc], rows[:, 0] - begin[doc], rows[:, 1] - rows[:, 0], rows[:, 2]), axis=1))
    rows = np.concatenate(found)
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


@short_batches
def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find every run in each text and keep only its first period.

    One row per row of ``docs`` (doc_id, text): doc_id; runs, an array of (start, length,
    period) in words, ordered by start, then period; and collapsed_text, the words that no
    run holds after its first period, joined by one space. Null and blank texts have no
    words and no runs. Repeated rows and rows without a doc_id are treated like any other.
    """
    run_type = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("runs", T.ArrayType(run_type)),
        T.StructField("collapsed_text", T.StringType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, hasher = Splitter(lower=False), RunHash(0xC2B2AE3D27D4EB4F)
        for piece in pieces(batches):
            words = splitter.split(piece.column("text"))
            doc, start, length, period = runs_of_documents(words.hash, words.first, hasher).T
            edge = np.zeros(len(words.hash) + 1, dtype=np.int64)
            np.add.at(edge, words.first[doc] + start + period, 1)
            np.add.at(edge, words.first[doc] + start + length, -1)
            text = joined(words, np.cumsum(edge[:-1]) == 0, text_bytes(piece.column("text"))[1])
            values = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], names=run_type.names)
            offsets = np.searchsorted(doc, np.arange(piece.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), values), text], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
