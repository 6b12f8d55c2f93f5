"""Words of whole texts as hashes, computed for many documents at once.

A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Every function works on the raw UTF-8 bytes of an
Arrow string column, so a task never builds a Python object per word.

A hash of a run of items is a difference of two prefix sums of
``item * base ** position`` (modulo 2**64), moved back to position 0 and mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RunHash:
    """Hashes of runs of items; ``base`` must be odd."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def sums(self, items: np.ndarray) -> np.ndarray:
        n = len(items) + 1
        if len(self.up) < n:
            self.up, self.down = powers(self.base, n), powers(self.inverse, n)
        out = np.zeros(n, dtype=np.uint64)
        np.cumsum(items * self.up[: n - 1], out=out[1:])
        return out

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive documents: word ``i`` is ``data[start[i]:end[i]]``;
    document ``d`` has words ``first[d]`` up to ``first[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of ``length`` words inside one document starts, and the
        number of such runs before each document."""
        counts = np.maximum(np.diff(self.first) - (length - 1), 0)
        before = np.concatenate(([0], np.cumsum(counts)))
        at = np.arange(before[-1]) + np.repeat(self.first[:-1] - before[:-1], counts)
        return at, before


class Splitter:
    """Cuts text columns into words; keeps its power tables between calls.

    ``lower`` hashes A-Z like a-z. ``apart`` gives two sets of bytes: a word also ends
    where one of the second follows one of the first. ``space`` says which bytes are
    between words."""

    def __init__(self, lower: bool, apart: tuple[np.ndarray, np.ndarray] | None = None, space: np.ndarray = SPACE):
        self.apart, self.space = apart, space
        self.byte_hash = RunHash(0x9E3779B97F4A7C15)
        seen = LOWER if lower else np.arange(256)
        self.code = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))[seen]

    def split(self, texts: pa.Array) -> Words:
        data, offsets = text_bytes(texts)
        word = ~self.space[data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        ends = word.copy()
        ends[:-1] &= ~word[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]  # a document's end ends its last word
        begins[inner] = word[inner]
        ends[inner - 1] = word[inner - 1]
        if self.apart:
            split = np.flatnonzero(self.apart[0][data[:-1]] & self.apart[1][data[1:]])
            ends[split] = begins[split + 1] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes = self.byte_hash.of(self.byte_hash.sums(self.code[data]), start, end)
        return Words(data, start, end, np.searchsorted(start, offsets), hashes)


class Lexicon:
    """Numbers distinct words in the order in which they are first met."""

    def __init__(self):
        self.known = np.empty(0, dtype=np.uint64)  # hashes, sorted
        self.number = np.empty(0, dtype=np.int64)

    def look_up(self, words: Words) -> tuple[np.ndarray, list[str]]:
        """Each word's number, and the texts of those that were new."""
        distinct, where, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        new = np.ones(len(distinct), dtype=bool)
        if len(self.known):
            new = self.known[np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)] != distinct
        place = np.searchsorted(self.known, distinct[new])
        number = len(self.known) + np.arange(len(place))
        self.known, self.number = np.insert(self.known, place, distinct[new]), np.insert(self.number, place, number)
        data = words.data.tobytes() if new.any() else b""
        spans = zip(words.start[where[new]].tolist(), words.end[where[new]].tolist())
        return self.number[np.searchsorted(self.known, distinct)[inverse]], [data[a:b].decode() for a, b in spans]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of about PIECE_BYTES bytes of text, one document at least, so that working
    arrays stay small whatever the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
