import datetime as dt

import pytest
from feedkit import schemas
from feedkit.operators.joins import skew_join
from feedkit.plans import stock_report as report
from feedkit.sources.tables import read_table
from tests.helpers import duckdb_rows, multiset, plan_text

D = dt.date


def product(pid=1, price=20.0, category="Toys", availability="in stock", updated=D(2024, 1, 2), name="p", brand="b"):
    return (pid, name, category, price, availability, brand, updated)


def stock(pid=1, qty=50, restock=D(2024, 3, 1), wh="WH-1"):
    return (pid, qty, restock, wh)


def run(spark, products, inventory, **params):
    p = spark.createDataFrame(products, schemas.PRODUCT_FEED)
    i = spark.createDataFrame(inventory, schemas.INVENTORY)
    return report.stock_report(p, i, **params).collect()


def test_base_case(spark):
    rows = run(spark, [product()], [stock()])
    assert len(rows) == 1
    r = rows[0]
    assert r.stock_to_price_ratio == 2.5
    assert r.stock_level == "Medium Stock"
    assert r.adjusted_price == pytest.approx(22.0)
    assert r.adjusted_price == 20.0 * 1.1


@pytest.mark.parametrize(
    "qty,level",
    [(30, None), (None, None), (31, "Low Stock"), (49, "Low Stock"), (50, "Medium Stock"), (100, "Medium Stock"), (101, "High Stock")],
)
def test_quantity_bounds(spark, qty, level):
    rows = run(spark, [product()], [stock(qty=qty)])
    assert [r.stock_level for r in rows] == ([level] if level else [])


@pytest.mark.parametrize("price", [0.0, -1.0, None, float("nan")])
def test_unsellable_prices_drop_without_error(spark, price):
    assert run(spark, [product(price=price)], [stock()]) == []


@pytest.mark.parametrize(
    "change",
    [{"category": "toys"}, {"category": None}, {"category": "Toys "}, {"availability": "In Stock"},
     {"availability": "in stock "}, {"updated": D(2024, 1, 1)}, {"updated": None}],
)
def test_exact_catalogue_filters(spark, change):
    assert run(spark, [product(**change)], [stock()]) == []


def test_exact_repeats_collapse_but_versions_and_warehouses_stay(spark):
    rows = run(
        spark,
        [product(), product(), product(price=25.0)],
        [stock(restock=None), stock(restock=None), stock(wh="WH-2")],
    )
    # two product versions x two distinct stock rows
    assert len(rows) == 4
    assert sorted(r.stock_quantity for r in rows) == [50, 50, 50, 50]


def test_unmatched_and_null_keys_give_no_row(spark):
    assert run(spark, [product(pid=1), product(pid=None)], [stock(pid=2), stock(pid=None)]) == []


def test_order_by_tier_text_then_price_descending(spark):
    rows = run(
        spark,
        [product(pid=1, price=10.0), product(pid=2, price=30.0)],
        [stock(pid=1, qty=31), stock(pid=1, qty=50), stock(pid=1, qty=101), stock(pid=2, qty=60)],
    )
    assert [(r.stock_level, r.price) for r in rows] == [
        ("High Stock", 10.0),
        ("Low Stock", 10.0),
        ("Medium Stock", 30.0),
        ("Medium Stock", 10.0),
    ]


def test_parameters_replace_defaults(spark):
    rows = run(
        spark,
        [product(category="Garden", updated=D(2023, 6, 1))],
        [stock(qty=10)],
        categories=["Garden"],
        cutoff="2023-01-01",
        min_stock=5,
        markup_factor=2.0,
    )
    assert len(rows) == 1 and rows[0].adjusted_price == 40.0


def test_timestamp_cutoff_compares_in_column_type(spark):
    ddl = schemas.PRODUCT_FEED.replace("last_updated DATE", "last_updated TIMESTAMP_NTZ")
    p = spark.createDataFrame(
        [product(updated=dt.datetime(2024, 1, 1, 0, 0)), product(pid=2, updated=dt.datetime(2024, 1, 1, 0, 1))], ddl
    )
    i = spark.createDataFrame([stock(pid=1), stock(pid=2)], schemas.INVENTORY)
    assert [r.product_id for r in report.stock_report(p, i).collect()] == [2]


def test_report_rows_and_order(spark):
    products = [product(pid=1), product(pid=1), product(pid=2)]
    stocks = [stock(pid=1), stock(pid=1), stock(pid=2), stock(pid=3)]
    got = report.stock_report(
        spark.createDataFrame(products, schemas.PRODUCT_FEED), spark.createDataFrame(stocks, schemas.INVENTORY)
    ).collect()
    assert [r.product_id for r in got] == [1, 2]  # repeats collapse, unknown products have no row
    for r in got:
        assert r.adjusted_price == r.price * 1.1 and r.stock_to_price_ratio == r.stock_quantity / r.price
        high, medium = r.stock_quantity > 100, 50 <= r.stock_quantity <= 100
        assert r.stock_level == ("High Stock" if high else "Medium Stock" if medium else "Low Stock")


def test_units_above_64_bits(spark):
    rows = [stock(pid=1, qty=6 * 10**18), stock(pid=2, qty=6 * 10**18)]
    got = report.warehouse_stock_summary(spark.createDataFrame(rows, schemas.INVENTORY)).collect()
    assert [int(r.units) for r in got] == [12 * 10**18]


@pytest.mark.parametrize(
    "name,sql",
    [
        ("eligible", report.ELIGIBLE_PRODUCTS_SQL),
        ("join", report.PRODUCT_INVENTORY_JOIN_SQL),
        ("distinct", report.DISTINCT_STOCK_ROWS_SQL),
        ("levels", report.STOCK_LEVELS_SQL),
        ("metrics", report.PRICE_METRICS_SQL),
    ],
)
def test_report_steps_match_sql(spark, tables_dir, name, sql):
    from feedkit.operators.filters import eligible_products

    p = read_table(spark, tables_dir, "product_feed")
    i = read_table(spark, tables_dir, "inventory")
    df = {
        "eligible": lambda: eligible_products(p),
        "join": lambda: report.product_inventory_join(p, i),
        "distinct": lambda: report.distinct_stock_rows(p, i),
        "levels": lambda: report.stock_levels(i),
        "metrics": lambda: report.price_metrics(p, i),
    }[name]()
    assert multiset(df.collect()) == multiset(duckdb_rows(tables_dir, sql))


def test_price_metrics_edge_values(spark):
    p = spark.createDataFrame(
        [product(pid=1, price=0.0), product(pid=2, price=None), product(pid=3, price=float("nan")), product(pid=4, price=4.0)],
        schemas.PRODUCT_FEED,
    )
    i = spark.createDataFrame([stock(pid=k, qty=8) for k in (1, 2, 3, 4)] + [stock(pid=4, qty=None)], schemas.INVENTORY)
    got = {(r.product_id, r.stock_quantity): r for r in report.price_metrics(p, i).collect()}
    assert got[(1, 8)].stock_to_price_ratio is None
    assert got[(2, 8)].stock_to_price_ratio is None and got[(2, 8)].adjusted_price is None
    assert got[(3, 8)].stock_to_price_ratio != got[(3, 8)].stock_to_price_ratio
    assert got[(4, 8)].stock_to_price_ratio == 2.0
    assert got[(4, None)].stock_to_price_ratio is None


@pytest.mark.parametrize("distinct", [False, True])
def test_salted_join_equals_plain_join_on_hot_key(spark, distinct):
    # one key owns most stock rows, with exact repeats; split it with a tiny threshold
    products = [product(pid=1), product(pid=1, price=21.0), product(pid=2), product(pid=None)]
    inventory = [stock(pid=1, qty=q % 7) for q in range(300)] + [stock(pid=1, qty=3)] * 50
    inventory += [stock(pid=2, qty=5), stock(pid=3, qty=5), stock(pid=None)]
    p = spark.createDataFrame(products, schemas.PRODUCT_FEED)
    i = spark.createDataFrame(inventory, schemas.INVENTORY)
    if distinct:
        p, i = p.distinct(), i.distinct()
    salted = skew_join(p, i, "product_id", hot_rows=10, large_rows_distinct=distinct)
    plain = p.join(i, "product_id")
    assert multiset(salted.collect()) == multiset(plain.select(*salted.columns).collect())


def test_hot_key_rows_are_spread_over_tasks(spark):
    from feedkit.operators.joins import hot_keys

    i = spark.createDataFrame([stock(pid=1, qty=q) for q in range(1000)] + [stock(pid=2)], schemas.INVENTORY)
    hot = {r.product_id: r._salts for r in hot_keys(i, "product_id", 100).collect()}
    assert hot == {1: 10}


def test_plan_pushes_filters_and_prunes_without_cartesian_or_python(spark, tables_dir):
    df = report.stock_report(read_table(spark, tables_dir, "product_feed"), read_table(spark, tables_dir, "inventory"))
    text = plan_text(df)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Python" not in text
    assert "EqualTo(availability,in stock)" in text
    assert "GreaterThan(stock_quantity,30)" in text
    # the hot-key count reads only the columns it needs
    assert "ReadSchema: struct<product_id:bigint,stock_quantity:bigint>" in text


def test_result_does_not_depend_on_partitioning(spark, tables_dir):
    p = read_table(spark, tables_dir, "product_feed")
    i = read_table(spark, tables_dir, "inventory")
    base = multiset(report.stock_report(p, i, ordered=False).collect())
    shuffled = report.stock_report(p.repartition(7), i.repartition(11), ordered=False, hot_rows=50)
    assert multiset(shuffled.collect()) == base


def test_warehouse_summary_matches_sql(spark, tables_dir):
    got = report.warehouse_stock_summary(read_table(spark, tables_dir, "inventory")).collect()
    assert multiset(got) == multiset(duckdb_rows(tables_dir, report.WAREHOUSE_STOCK_SUMMARY_SQL))


def test_warehouse_summary_folds_codes(spark):
    i = spark.createDataFrame(
        [stock(pid=1, qty=120, wh="wh-1 "), stock(pid=1, qty=130, wh=" WH-1"), stock(pid=2, qty=None, wh="WH-1"),
         stock(pid=3, qty=5, wh=None)],
        schemas.INVENTORY,
    )
    got = {(r.warehouse, r.stock_level): (r.stock_rows, r.products, r.units) for r in report.warehouse_stock_summary(i).collect()}
    assert got == {("WH-1", "High Stock"): (2, 1, 250), ("WH-1", "Low Stock"): (1, 1, None), (None, "Low Stock"): (1, 1, 5)}
