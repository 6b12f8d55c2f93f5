import numpy as np
import pytest

from feedkit.llm import near_duplicates as nd
from feedkit.llm.hyperminhash import similarity, sketches
from feedkit.llm.words import mix
from tests.helpers import plan_text
from tests.llm.helpers import SCHEMA, documents, prose, shingles


def expected(rows):
    """Groups by comparing every two documents."""
    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_groups_equal_comparing_every_pair(spark):
    rows = documents()
    found = nd.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == expected(rows)
    assert len(found) == len(rows)


def test_a_large_group_of_near_copies_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCS", 8)
    import random

    rng = random.Random(5)
    base = prose(rng, 90)
    rows = []
    for i in range(60):
        w = list(base)
        w[rng.randrange(90)] = f"changed{i}"
        w[rng.randrange(90)] = f"too{i}"
        rows.append((i, " ".join(w), None, None, None))
    found = nd.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == expected(rows)


def test_odd_rows(spark):
    long = " ".join(prose(__import__("random").Random(1), 30))
    rows = [(None, long, None, None, None), (7, long, None, None, None), (7, long, None, None, None),
            (9, long, None, None, None), (4, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS class", "2 AS salt", "3 AS kept")
    found = sorted(map(tuple, nd.near_duplicate_groups(docs).collect()), key=str)
    assert found == sorted([(None, 26, None, None), (7, 26, 7, True), (7, 26, 7, True), (9, 26, 7, False),
                            (4, 0, 4, True)], key=str)
    assert sorted(r.doc_id or 0 for r in nd.without_near_duplicates(docs).collect()) == [0, 4, 7, 7]
    assert nd.without_near_duplicates(docs).columns == docs.columns
    assert nd.near_duplicate_groups(docs.where("false")).collect() == []


@pytest.mark.parametrize("size", [200, 5000])
def test_sketches_estimate_similarity(size):
    a = mix(np.arange(1, size + 1, dtype=np.uint64))
    b = mix(np.arange(1 + size // 4, size + 1 + size // 4, dtype=np.uint64))
    x, y = (sketches(s, np.zeros(size, dtype=np.int64), 1, 1024) for s in (a, b))
    n = np.array([size])
    assert abs(similarity(x, y, n, n)[0] - 0.6) < 0.08
    apart = sketches(mix(a), np.zeros(size, dtype=np.int64), 1, 1024)
    assert similarity(x, apart, n, n)[0] < 0.01


def test_drifting_copies_that_no_longer_resemble_the_first(spark, monkeypatch):
    """Each text differs a little from the one before, so most are unlike their group's first."""
    monkeypatch.setattr(nd, "BLOCK_DOCS", 4)
    import random

    rng = random.Random(8)
    rows = []
    for start in (0, 100):
        w = prose(rng, 120)
        for i in range(40):
            w[rng.randrange(120)] = f"changed{i}"
            rows.append((start + i * 7 % 40, " ".join(w), None, None, None))
    found = nd.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == expected(rows)


def test_bands_are_never_broadcast(spark):
    classes = spark.createDataFrame([(i, 9, bytes(2 * nd.BUCKETS)) for i in range(3)], "doc_id BIGINT, n_shingles BIGINT, registers BINARY")
    shared = nd.shared_bands(classes)
    assert shared.count() == 3 * nd.BUCKETS // nd.BAND_ROWS
    assert "Broadcast" not in plan_text(shared)


def test_set_sizes_are_never_broadcast(spark):
    classes = spark.createDataFrame([(1, 9), (2, 7), (2, 8), (3, 5)], "doc_id BIGINT, n_shingles BIGINT")
    chosen = nd.with_sizes(spark.createDataFrame([(1,), (2,)], "doc_id BIGINT"), classes)
    assert {(r["doc_id"], r["size"]) for r in chosen.collect()} == {(1, 9), (2, None)}
    assert "Broadcast" not in plan_text(chosen)
