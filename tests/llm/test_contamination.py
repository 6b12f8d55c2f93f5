import random

from feedkit.llm import contamination
from tests.llm.helpers import SCHEMA, prose, shingles


def test_equals_containment_of_every_pair(spark):
    rng = random.Random(8)
    items = [(i, " ".join(prose(rng, rng.choice([2, 5, 7, 15, 40, 200])))) for i in range(60)]
    rows = []
    for i in range(120):
        item = items[rng.randrange(60)][1].split()
        part = item[rng.randrange(len(item)) // 3 :] if i % 3 else item
        text = prose(rng, rng.choice([0, 30, 3000])) + part + prose(rng, rng.choice([0, 50]))
        rows.append((i, ("\n" if i % 2 else " ").join(text).upper(), None, None, None))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = contamination.contained_items(docs, spark.createDataFrame(items, "item_id BIGINT, text STRING")).collect()
    sets = {n: {i: shingles(t, n) for i, t, *_ in rows} for n in (2, 5)}
    expected = set()
    for k, text in items:
        item = shingles(text)
        expected |= {(i, k, len(item & s) / len(item)) for i, s in sets[min(len(text.split()), 5)].items() if 100 * len(item & s) >= 75 * len(item)}
    assert {tuple(r) for r in found} == expected and len(expected) > 60


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, "a b c d e f g"), (1, "a b c d e f g"), (2, None), (3, " "), (None, "a b c d e f g"), (4, "x y")],
                                  "item_id BIGINT, text STRING").selectExpr("*", "1 AS doc_id", "2 AS hash")
    text = "z " * 40_000 + "A b\tc d e f g"
    rows = [(1, text, None, None, 1), (1, text, None, None, 1), (None, text, None, None, 1), (2, None, None, None, None),
            (3, "", None, None, 0), (4, " x  Y", None, None, 4), (5, "x y z", None, None, 5)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS item_id", "2 AS hash", "3 AS w")
    found = contamination.contained_items(docs, items).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1.0), (4, 4, 1.0), (5, 4, 1.0)]
    kept = contamination.without_test_items(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3]
    assert contamination.contained_items(docs.where("false"), items).collect() == []
    assert contamination.contained_items(docs, items.where("false")).collect() == []
