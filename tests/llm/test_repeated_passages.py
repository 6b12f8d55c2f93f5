from feedkit.llm import repeated_passages as rp
from tests.llm.helpers import SCHEMA, documents, words


def expected(rows):
    """The rule itself, over a dictionary of every window."""
    first, out = {}, set()
    for i, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - 49):
            key = tuple(w[k : k + 50])
            first[key] = min(first.get(key, i), i)
    for i, text, *_ in rows:
        w = words(text)
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(50)}
        out.add((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def test_words_go_exactly_where_a_window_repeats(spark):
    rows = documents()
    found = rp.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert {tuple(r) for r in found} == expected(rows)
    assert len(found) == len(rows)
    assert sum(r.n_removed > 0 for r in found) > 10


def test_one_long_shared_passage_with_many_ends(spark):
    import random

    from tests.llm.helpers import prose

    rng = random.Random(3)
    passage = prose(rng, 400)
    rows = []
    for i in range(40):
        a = rng.randrange(300)
        rows.append((i, " ".join(prose(rng, 5) + passage[a : a + rng.randrange(45, 200)]), None, None, None))
    found = rp.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == expected(rows)


def test_more_branching_anchors_than_the_filter_holds(spark, monkeypatch):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(rp, "FILTER_BITS", 8)
    assert {tuple(r) for r in rp.remove_repeated_passages(docs).collect()} == expected(rows)


def test_odd_rows_and_other_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text, "en", None, 1), (3, text, None, "s", 2), (3, text, None, None, 3), (5, text + "\nmore", None, None, 4),
            (6, text, None, None, 5), (7, None, None, None, None), (8, "a\n b", None, None, 4)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS windows", "2 AS anchor", "3 AS row", "4 AS kept")
    found = {(r.doc_id, r.n_removed) for r in rp.remove_repeated_passages(docs).collect()}
    assert found == {(None, 0), (3, 0), (5, 60), (6, 60), (7, 0), (8, 0)}
    left = rp.without_repeated_passages(docs)
    assert left.columns == docs.columns
    kept = sorted(((r.doc_id or 0, r.text, r.n_chars) for r in left.collect()), key=str)
    assert kept == sorted([(0, text, 1), (3, text, 2), (3, text, 3), (5, "more", 4), (7, None, None), (8, "a\n b", 4)], key=str)
    assert rp.remove_repeated_passages(docs.where("false")).collect() == []
