import random

import numpy as np
import pytest

from feedkit.llm.periodic_runs import LEAST_WORDS, collapse_runs, runs_of_documents
from feedkit.llm.words import RunHash, mix
from tests.llm.helpers import documents, words


def plain_runs(w):
    """Every run by comparing all pairs of words, for short texts."""
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j > i and j + q - i >= max(LEAST_WORDS, 2 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((start, q, end - start) for (start, end), q in found.items())


def made_up_texts():
    """Made-up word sequences: loops of many lengths, loops inside loops, words of Fibonacci
    and Thue-Morse, near loops with one word changed."""
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        letters = rng.choice([2, 2, 3, 50])
        base = [rng.randrange(letters) for _ in range(rng.randrange(1, 120))]
        text = [rng.randrange(letters) for _ in range(rng.randrange(30))] + base * rng.randrange(1, 6) + base[: rng.randrange(len(base))]
        if rng.random() < 0.5:
            text[rng.randrange(len(text))] = 99
        texts.append(text)
    for _ in range(300):  # long stretches of a short period, broken at few places
        short = [rng.randrange(3) for _ in range(rng.randrange(1, 7))]
        block = (short * 60)[: rng.randrange(30, 200)]
        text = block + [rng.randrange(3)] * rng.randrange(2) + block[rng.randrange(6):] + block[: rng.randrange(len(block))]
        texts.append(text + block[:rng.randrange(len(block))])
    a, b = [0], [0, 1]
    while len(b) < 900:
        a, b = b, b + a
    texts += [b, [bin(i).count("1") % 2 for i in range(800)], [], [1], [7] * 500, list(range(400)) * 2, list(range(401)) + list(range(400))]
    return texts


def test_runs_equal_those_of_comparing_all_words():
    texts = made_up_texts()
    first = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    hashes = mix(np.concatenate([np.array(t, dtype=np.uint64) for t in texts]) + np.uint64(1))
    found = [[] for _ in texts]
    for doc, start, length, period in runs_of_documents(hashes, first, RunHash(0xC2B2AE3D27D4EB4F)).tolist():
        found[doc].append((start, period, length))
    for text, got in zip(texts, found):
        assert got == plain_runs(text), text


def test_collapsed_documents(spark):
    """Texts with loops, exact repeats of rows, a null id, null and blank texts."""
    rng = random.Random(3)
    rows = [(r[0], r[1]) for r in documents(seed=4, n=20) if len(words(r[1])) < 1000]
    rows += [(1000 + k, "\n ".join([f"w{rng.randrange(99)}" for _ in range(9)] + [f"loop{i}" for i in range(k)] * 7)) for k in range(1, 60)]
    rows += [(2000, "so on " * 30), (2000, "so on " * 30), (None, "a b c " * 12 + "end"), (2001, None), (2002, " \t ")]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").selectExpr("doc_id", "text", "doc_id AS runs").repartition(3)
    got = sorted(((r.doc_id, [(x.start, x.period, x.length) for x in r.runs], r.collapsed_text) for r in collapse_runs(df).collect()), key=repr)
    want = []
    for doc_id, text in rows:
        w = words(text)
        runs = plain_runs(w)
        gone = {i for start, q, length in runs for i in range(start + q, start + length)}
        want.append((doc_id, runs, " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_words(spark, rows):
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    assert [(r.doc_id, r.runs, r.collapsed_text) for r in collapse_runs(df).collect()] == [(i, [], "") for i, _ in rows]
