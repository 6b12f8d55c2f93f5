"""HyperMinHash sketches of sets of 64-bit hashes.

A set's hashes fall into ``buckets`` by their top bits. Each bucket keeps its
smallest remaining value, and of that only how many zeros it leads with (6 bits)
and the MANTISSA bits after its first one: 16 bits a bucket in all.
Buckets that got no hash copy one that did, chosen by a fixed order of trials that
is the same for every set, so two sets still agree in a bucket about as often as
their Jaccard similarity says, however small they are.
"""

from __future__ import annotations

import numpy as np

from feedkit.llm.words import mix

MANTISSA = 10
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(hashes: np.ndarray, owner: np.ndarray, sets: int, buckets: int) -> np.ndarray:
    """Registers (sets x buckets, unsigned 16-bit) of the sets whose members are
    ``hashes``; ``owner`` numbers each hash's set. An empty set has zeros."""
    bits = np.uint64(buckets.bit_length() - 1)
    low = np.full(sets * buckets, EMPTY)
    np.minimum.at(low, owner * buckets + (hashes >> (np.uint64(64) - bits)).astype(np.int64), hashes << bits)
    low = low.reshape(sets, buckets)
    fill_empty(low)
    return compress(low)


def fill_empty(low: np.ndarray) -> None:
    """Optimal densification: an empty bucket tries the others in a pseudo-random
    order of its own until it meets one that was filled from the start."""
    filled = low != EMPTY
    row, col = np.nonzero(~filled & filled.any(axis=1)[:, None])
    values = low.copy()
    trial = 0
    while len(row):
        trial += 1
        seed = col.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(trial)
        source = (mix(seed) % np.uint64(low.shape[1])).astype(np.int64)
        found = filled[row, source]
        # The copy is mixed with its bucket's number, so that copies of one value differ.
        values[row[found], col[found]] = low[row[found], source[found]]
        row, col = row[~found], col[~found]
    low[:] = values


def compress(low: np.ndarray) -> np.ndarray:
    """Leading zeros in the top 6 bits, then the bits after the first one."""
    exponent = np.frexp((low >> np.uint64(11)).astype(np.float64))[1].astype(np.uint64)  # 53 bits are exact
    zeros = np.uint64(53) - exponent
    after = (low << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA)
    out = ((zeros << np.uint64(MANTISSA)) | after).astype(np.uint16)
    out[low == EMPTY] = 0
    return out


def chance_match(n: np.ndarray, m: np.ndarray, buckets: int) -> np.ndarray:
    """How likely one register of two sets without common members agrees by chance.

    A bucket's minimum is close to exponential with rate n / buckets, and a register
    stands for a cell of width 2 ** -(zeros + 1 + MANTISSA)."""
    a, b = np.maximum(n, 1) / buckets, np.maximum(m, 1) / buckets
    zeros = np.arange(0, 54)[:, None]
    top = 2.0 ** -zeros
    rate = a + b
    return (top / 2 ** (MANTISSA + 1) * (a * b / rate) * (np.exp(-rate * top / 2) - np.exp(-rate * top))).sum(axis=0)


def similarity(x: np.ndarray, y: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of paired sketches, corrected for chance matches."""
    chance = chance_match(n, m, x.shape[1])
    return np.clip(((x == y).mean(axis=1) - chance) / (1 - chance), 0, 1)
