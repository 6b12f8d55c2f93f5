"""Small made-up documents for the operators' tests."""

import random
import re

SPACES = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def words(text):
    return [w for w in SPACES.split(text or "") if w]


def prose(rng, n, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def shingles(text, n=5):
    w = words(lower(text or ""))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def documents(seed=1, n=60):
    """Exact and near copies, shared passages, repeats inside a text and odd rows."""
    rng = random.Random(seed)
    texts = [" ".join(prose(rng, rng.choice([3, 5, 40, 120, 300]))) for _ in range(n)]
    for k in range(n // 3):
        w = words(texts[k])
        w[rng.randrange(len(w))] = "changed"
        texts.append("\n".join(w) if k % 2 else " ".join(w).upper())
    passage = prose(rng, 75)
    for k in range(8):
        texts.append(" ".join(prose(rng, 20) + passage[k : 75 - k] + prose(rng, 30)))
    line = prose(rng, 7)
    texts += [" ".join(line * 40), " ".join(prose(rng, 9) + line * 30), texts[0], texts[0] + "\t \n", "", " \n", None,
              "one", "One", "É été là", "x" * 5000, " ".join(prose(rng, 9000))]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in zip(ids, texts)]
