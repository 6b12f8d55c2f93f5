import numpy as np

from feedkit.llm import nearest as nn

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def brute(rows, k):
    good = {(i, tuple(v)) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v) and len(v) == 16}
    out = {}
    for q, x in good:
        if q % 20 == 0:
            scores = sorted((-sum(float(a) * float(b) for a, b in zip(x, y)), i) for i, y in good if i != q)
            out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def search(spark, rows, k=20):
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS node", "2 AS list", "3 AS score")
    found = {}
    for r in sorted(nn.nearest(vectors, vectors.where("vec_id % 20 = 0"), k).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nn, "LIST_SIZE", 32)
    monkeypatch.setattr(nn, "BLOCK", 64)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(12, 16))
    data = (centre[rng.integers(0, 12, 2000)] + 0.6 * rng.normal(size=(2000, 16))) * rng.uniform(0.5, 2, (2000, 1))
    data[500:1100] = data[500]  # one vector that many rows share
    rows = [(i, v) for i, v in enumerate(data.astype(np.float32).tolist())]
    found, want = search(spark, rows), brute(rows, 20)
    assert found.keys() == want.keys()
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)
    scores = {i: np.array(v) for i, v in rows}
    assert all(abs(s - scores[q] @ scores[i]) < 1e-9 for q in found for i, s in found[q])


def test_recall_holds_with_many_lists_and_no_clusters(spark, monkeypatch):
    monkeypatch.setattr(nn, "LIST_SIZE", 8)
    data = np.random.default_rng(4).normal(size=(4000, 16))
    data /= np.linalg.norm(data, axis=1)[:, None]
    rows = [(i, v) for i, v in enumerate(data.astype(np.float32).tolist())]
    found, want = search(spark, rows), brute(rows, 20)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)


def test_small_clusters_get_full_answers(spark, monkeypatch):
    monkeypatch.setattr(nn, "LIST_SIZE", 64)
    rng = np.random.default_rng(6)
    centre = rng.normal(size=(24, 16))
    cluster = np.concatenate((np.repeat(np.arange(16), 250), np.repeat(np.arange(16, 24), 10)))
    data = centre[cluster] + 0.1 * rng.normal(size=(len(cluster), 16))
    data /= np.linalg.norm(data, axis=1)[:, None]
    ids = np.where(cluster < 16, np.arange(len(cluster)), 20 * np.arange(len(cluster)))  # all of the small ones ask
    rows = list(zip(ids.tolist(), data.astype(np.float32).tolist()))
    found, want = search(spark, rows), brute(rows, 20)
    assert found.keys() == want.keys() and all(len(f) == 20 for f in found.values())
    small = [q for q in want if q >= 4000]
    for some in (small, want.keys() - set(small)):
        assert sum(len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in some) >= 0.9 * 20 * len(some)


def test_few_and_odd_vectors(spark):
    one = [1.0] + [0.0] * 15
    rows = [(0, one), (1, one), (1, one), (2, [0.5] * 16), (3, None), (4, [0.0] * 16), (5, [float("nan")] * 16), (6, [None] + one[1:]),
            (7, [1.0, 2.0]), (None, one), (20, [float("inf")] * 16), (40, [-1.0] * 16), (9, [])]
    assert search(spark, rows) == brute(rows, 20)
    assert search(spark, rows, 1) == brute(rows, 1)
    assert search(spark, rows[4:5]) == {}
