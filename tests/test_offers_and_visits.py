import random
from datetime import date, datetime, timedelta

import pytest

from feedkit import queries as q
from feedkit import schemas
from feedkit.operators.samples import group_samples
from feedkit.plans import offers, visits
from feedkit.sources.tables import read_table
from tests.helpers import duckdb_rows, multiset

CASES = {
    "restock_day_offers": (q.restock_day_offers, offers.RESTOCK_DAY_OFFERS_SQL),
    "stock_value_shares": (q.stock_value_shares, offers.STOCK_VALUE_SHARES_SQL),
    "user_sessions": (q.user_sessions, visits.USER_SESSIONS_SQL),
    "purchase_funnel": (q.purchase_funnel, visits.PURCHASE_FUNNEL_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, data_root, name, folder):
    build, sql = CASES[name]
    assert multiset(build(spark, f"{data_root}/{folder}").collect()) == multiset(duckdb_rows(f"{data_root}/{folder}", sql))


def test_offer_of_the_day(spark):
    day = date(2024, 5, 1)
    nan = float("nan")
    products = [(1, "a", "c", p, a, "b", d) for p, a, d in [
        (9.0, "old", None), (5.0, "y", day), (5.0, "x", day), (nan, "w", day), (None, "v", day), (7.0, "new", date(2024, 5, 2))]]
    products += [(2, "a", "c", None, None, "b", day), (2, "a", "c", nan, None, "b", day), (None, "a", "c", 1.0, "z", "b", day)]
    stock = [(1, 5, date(2024, 4, 30), "w"), (1, 5, day, "w"), (1, 5, day, "w"), (1, 5, date(2030, 1, 1), "w"), (1, 5, None, "w"),
             (2, 5, day, "w"), (2, 5, date(2024, 4, 1), "w"), (3, 5, day, "w"), (None, 5, day, "w")]
    got = offers.restock_day_offers(spark.createDataFrame(stock, schemas.INVENTORY), spark.createDataFrame(products, schemas.PRODUCT_FEED))
    new = date(2024, 5, 2)
    want = [(True, None, 9.0, "old"), (True, day, 5.0, "x"), (True, day, 5.0, "x"), (True, new, 7.0, "new"), (False, None, None, None),
            (True, day, nan, None), (False, None, None, None), (False, None, None, None), (False, None, None, None)]
    assert multiset(got.collect()) == multiset([s + w for s, w in zip(stock, want)])


def test_shares_rise_to_one(spark, tables_dir):
    rows = q.stock_value_shares(spark, tables_dir).orderBy("value_rank").collect()
    assert [r.value_rank for r in rows] == list(range(1, len(rows) + 1)) and rows[-1].running_share == 1
    assert all(a.running_share <= b.running_share for a, b in zip(rows, rows[1:]))


def events(spark, rows):
    return spark.createDataFrame([(i, ts, user, kind, 1.0, None) for i, (user, kind, ts) in enumerate(rows)], schemas.EVENTS)


def test_visits_end_after_the_pause(spark):
    t = datetime(2024, 2, 29, 23, 50)
    rows = [(1, "view", t), (1, None, t + timedelta(minutes=30)), (1, "x", t + timedelta(minutes=60, microseconds=1)), (1, "view", t), (None, "view", t), (2, "x", None)]
    df = events(spark, rows)
    got = visits.user_sessions(df.union(df)).orderBy("session_start").collect()
    assert [tuple(r) for r in got] == [(1, t, t + timedelta(minutes=30), 3), (1, rows[2][2], rows[2][2], 1)]


def plain_funnel(rows, within):
    best = {}
    for user, kind, ts in rows:
        if kind != "view" or None in (user, ts):
            continue
        found, at = [(1, ts)], [ts]
        for k, step in ((2, "click"), (3, "purchase")):
            later = sorted(t for u, e, t in rows if u == user and e == step and t and any(a < t <= ts + within for a in at))
            at = later
            if not later:
                break
            found.append((k, later[0]))
        best.setdefault(user, []).extend(found)
    return sorted((u, k, min(t for j, t in f if j == k)) for u, f in best.items() for k in [max(j for j, _ in f)])


def test_funnel_equals_a_plain_search(spark):
    """Times fall on few moments, so ties and exactly one day apart occur."""
    rng = random.Random(6)
    start = datetime(2024, 3, 9, 12)
    rows = [(rng.randrange(80), rng.choice(["view", "click", "purchase", "error", None]), start + timedelta(hours=6 * rng.randrange(16))) for _ in range(500)]
    rows += [(None, "view", start), (90, "view", None), (91, "click", start)]
    got = visits.purchase_funnel(events(spark, rows))
    assert sorted(map(tuple, got.collect())) == plain_funnel(rows, timedelta(days=1))
    with pytest.raises(ValueError):
        visits.purchase_funnel(events(spark, rows), within=timedelta(0))


def test_samples_depend_on_rows_and_seed_alone(spark, data_root):
    products = read_table(spark, f"{data_root}/odd", "product_feed")
    sample = multiset(group_samples(products, ["category"], 5).collect())
    sizes = {r.category: r.n for r in products.distinct().groupBy("category").agg({"*": "count"}).toDF("category", "n").collect()}
    drawn = {}
    for row, times in sample.items():
        assert times == 1
        drawn[row[2]] = drawn.get(row[2], 0) + 1
    assert drawn == {c: min(5, n) for c, n in sizes.items()}
    assert sample == multiset(group_samples(products.union(products).repartition(7), ["category"], 5).collect())
    parts = [group_samples(products.where(f"coalesce(product_id, 0) % 2 = {k}"), ["category"], 5) for k in (0, 1)]
    assert sample == multiset(group_samples(parts[0].union(parts[1]), ["category"], 5).collect())
    assert sample != multiset(group_samples(products, ["category"], 5, seed=1).collect())


def test_samples_are_fair(spark):
    """Rows that differ only in where a null stands are drawn equally often."""
    df = spark.createDataFrame([(0, None, "a"), (0, "a", None), (0, "a", "a"), (0, None, None)], "g INT, x STRING, y STRING")
    drawn = [tuple(group_samples(df, ["g"], 1, seed=s).first()) for s in range(60)]
    assert all(drawn.count(tuple(r)) >= 5 for r in df.collect())
