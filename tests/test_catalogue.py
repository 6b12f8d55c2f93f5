import datetime as dt

import pytest

from feedkit import queries as q
from feedkit import schemas
from feedkit.plans import catalogue, feed_calendar
from tests.helpers import duckdb_rows, multiset, plan_text

CASES = {
    "catalogue_history": (q.catalogue_history, catalogue.CATALOGUE_HISTORY_SQL),
    "catalogue_stock_mismatches": (q.catalogue_stock_mismatches, catalogue.CATALOGUE_STOCK_MISMATCHES_SQL),
    "stock_valuation": (q.stock_valuation, catalogue.STOCK_VALUATION_SQL),
    "feed_calendar": (q.feed_calendar, feed_calendar.FEED_CALENDAR_SQL),
}


def rounded(rows):
    """Sums of floats depend on the order of the rows in their last digits."""
    return [tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row) for row in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, data_root, name, folder):
    build, sql = CASES[name]
    tables = f"{data_root}/{folder}"
    rows = build(spark, tables).collect()
    assert rows
    assert multiset(rounded(rows)) == multiset(rounded(duckdb_rows(tables, sql)))


def day(text):
    return dt.date.fromisoformat(text) if text else None


def product(spark, rows):
    """Rows of (product_id, price, category, availability, last_updated)."""
    return spark.createDataFrame([(i, "n", c, p, a, "b", day(d)) for i, p, c, a, d in rows], schemas.PRODUCT_FEED)


def test_history_in_instalments_equals_one_run(spark, out_dir):
    rows = [(1, 2.0, "x", "in stock", "2024-01-05"), (1, float("nan"), "x", None, None), (1, 3.0, "x", None, "2024-01-05"),
            (1, 2.0, "x", None, "2024-02-01"), (None, 2.0, "x", None, "2024-02-01")]
    whole = multiset(catalogue.catalogue_history(product(spark, rows)).collect())
    for part in (rows[3:], rows[:2], rows, rows):
        catalogue.extend_catalogue(product(spark, part), f"{out_dir}/history")
    assert spark.read.parquet(f"{out_dir}/history").count() == 4
    found = catalogue.read_catalogue_history(spark, f"{out_dir}/history").collect()
    assert multiset(found) == whole
    assert {(r.last_updated, r.valid_to, r.conflicting) for r in found} == {
        (None, day("2024-01-05"), False), (day("2024-01-05"), day("2024-02-01"), True), (day("2024-02-01"), None, False)}


def test_latest_price_values_the_stock(spark):
    products = product(spark, [(1, 2.0, "b", None, "2024-01-05"), (1, 2.0, "a", None, "2024-01-05"), (1, 9.0, "c", None, None),
                               (1, 0.0, "d", None, "2024-03-01"), (2, float("nan"), "a", None, "2024-03-01")])
    stock = spark.createDataFrame([(1, 10, None, " w1"), (1, 5, None, "W1"), (2, 4, None, "W1"), (None, 1, None, "W1"), (1, -3, None, "W1")],
                                  schemas.INVENTORY)
    assert multiset(catalogue.stock_valuation(products, stock).collect()) == multiset(
        [("W1", True, "a", 1, 15, 30.0), ("W1", False, None, 1, 5, 0.0)])
    nothing = catalogue.stock_valuation(products, stock.limit(0))
    assert nothing.collect() == []


def test_calendar_fills_gaps_and_keeps_undated_files(spark):
    at = dt.datetime(2024, 3, 1, 5)
    later = at + dt.timedelta(days=1)
    names = [("in/2024/13/01/2024/03/01/a.csv", at), ("in/2024/13/01/2024/03/01/a.csv", later), ("2024/03/01/b.csv", later),
             ("2024/03/03/c.csv", at), ("x2024/03/09/d.csv", at), ("2024/02/30/e.csv", at)]
    feed = spark.createDataFrame([(n, i, "l", t) for n, t in names for i in (1, 2)], schemas.FEED_LINES)
    assert multiset(feed_calendar.feed_calendar(feed).collect()) == multiset([
        (day("2024-03-01"), 2, 1, 1, later), (day("2024-03-02"), 0, 0, 0, None), (day("2024-03-03"), 1, 0, 0, at), (None, 2, 0, 0, at)])
    assert feed_calendar.feed_calendar(feed.limit(0)).collect() == []


def test_valuation_keeps_no_list_of_products(spark, tables_dir):
    assert "distinct" not in plan_text(q.stock_valuation(spark, tables_dir))
