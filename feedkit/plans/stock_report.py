"""Stock report: catalogue rows joined to stock rows, filtered, deduplicated,
with a stock-to-price ratio, a stock tier and a marked-up price, sorted.

Plan shape. Both sides are filtered at the scan and deduplicated before the
join: the report keeps one row per distinct combination of the ten input
columns, and since a joined row is exactly a pair (catalogue row, stock row),
the distinct pairs are the pairs of distinct rows. Deduplicating first shrinks
both inputs, removes the aggregate after the join, and lets repeats collapse in
each task before any shuffle. The join splits hot products across tasks
(``feedkit.operators.joins``). The sort is a range-partitioned global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkit.functions.numeric import markup, ratio
from feedkit.functions.tiers import stock_level
from feedkit.operators import filters
from feedkit.operators.dedup import distinct_rows
from feedkit.operators.joins import DEFAULT_HOT_ROWS, hot_keys, skew_join
from feedkit.schemas import PAIR_COLUMNS

# The report's markup on the list price, and its tier bounds.
MARKUP = 1.1
HIGH_ABOVE = 100
MEDIUM_FROM = 50


def product_inventory_join(products: DataFrame, inventory: DataFrame, *, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every pair of a catalogue row and a stock row with equal, non-NULL
    product_id; repeats on either side multiply. Ten columns."""
    return skew_join(products, inventory, "product_id", hot_rows=hot_rows).select(*PAIR_COLUMNS)


def distinct_stock_rows(products: DataFrame, inventory: DataFrame, *, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Each distinct catalogue-to-stock pair once."""
    hot = hot_keys(inventory, "product_id", hot_rows)
    return skew_join(
        distinct_rows(products), distinct_rows(inventory), "product_id", hot=hot, large_rows_distinct=True
    ).select(*PAIR_COLUMNS)


def with_price_metrics(pairs: DataFrame, *, markup_factor: float = MARKUP) -> DataFrame:
    """Add the stock-to-price ratio and the marked-up price to catalogue-to-stock pairs."""
    return pairs.withColumns(
        {
            "stock_to_price_ratio": ratio("stock_quantity", "price"),
            "adjusted_price": markup("price", markup_factor),
        }
    )


def price_metrics(products: DataFrame, inventory: DataFrame, *, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Ratio and marked-up price for every catalogue-to-stock pair, no filter."""
    return with_price_metrics(product_inventory_join(products, inventory, hot_rows=hot_rows)).select(
        "product_id", "warehouse_location", "stock_quantity", "price", "stock_to_price_ratio", "adjusted_price"
    )


def stock_levels(inventory: DataFrame, *, high_above: int = HIGH_ABOVE, medium_from: int = MEDIUM_FROM) -> DataFrame:
    """Every stock row with its tier."""
    return inventory.select(
        "product_id",
        "warehouse_location",
        "stock_quantity",
        stock_level("stock_quantity", high_above=high_above, medium_from=medium_from).alias("stock_level"),
    )


def report_columns(
    pairs: DataFrame, *, markup_factor: float = MARKUP, high_above: int = HIGH_ABOVE, medium_from: int = MEDIUM_FROM
) -> DataFrame:
    """The ten pair columns, then ratio, tier and adjusted price."""
    return pairs.select(
        *PAIR_COLUMNS,
        ratio("stock_quantity", "price").alias("stock_to_price_ratio"),
        stock_level("stock_quantity", high_above=high_above, medium_from=medium_from).alias("stock_level"),
        markup("price", markup_factor).alias("adjusted_price"),
    )


def stock_report(
    products: DataFrame,
    inventory: DataFrame,
    *,
    availability: str = filters.IN_STOCK,
    min_price: float = filters.MIN_PRICE,
    categories: Sequence[str] = filters.REPORT_CATEGORIES,
    cutoff: str = filters.UPDATED_AFTER,
    min_stock: int = filters.MIN_STOCK,
    high_above: int = HIGH_ABOVE,
    medium_from: int = MEDIUM_FROM,
    markup_factor: float = MARKUP,
    hot_rows: int = DEFAULT_HOT_ROWS,
    ordered: bool = True,
) -> DataFrame:
    """The stock report, sorted by tier text (High, Low, Medium) and then by
    adjusted price, highest first. ``ordered=False`` skips the sort."""
    eligible = filters.eligible_products(
        products, availability=availability, min_price=min_price, categories=categories, cutoff=cutoff
    )
    stocked = filters.stock_above(inventory, min_stock)
    pairs = skew_join(
        distinct_rows(eligible),
        distinct_rows(stocked),
        "product_id",
        hot=hot_keys(stocked, "product_id", hot_rows),
        large_rows_distinct=True,
    )
    report = report_columns(pairs, markup_factor=markup_factor, high_above=high_above, medium_from=medium_from)
    return report.orderBy(*report_order()) if ordered else report


def report_order() -> list:
    """Tier text ascending, then adjusted price descending. Ties may come in any
    order; the pair columns break them, so a product with many rows at one
    price is spread over the range partitions of the sort instead of landing in
    one task (the rows are distinct, so the full key never ties)."""
    return [F.col("stock_level"), F.col("adjusted_price").desc(), *[F.col(c) for c in PAIR_COLUMNS]]


# Catalogue rows that pass the report's filter (DuckDB dialect).
ELIGIBLE_PRODUCTS_SQL = """
SELECT * FROM product_feed
WHERE availability = 'in stock' AND price > 0 AND NOT isnan(price)
  AND category IN ('Electronics', 'Clothing', 'Toys') AND last_updated > DATE '2024-01-01'
"""

PRODUCT_INVENTORY_JOIN_SQL = """
SELECT p.*, i.stock_quantity, i.restock_date, i.warehouse_location
FROM product_feed p JOIN inventory i ON p.product_id = i.product_id
"""

DISTINCT_STOCK_ROWS_SQL = """
SELECT DISTINCT p.*, i.stock_quantity, i.restock_date, i.warehouse_location
FROM product_feed p JOIN inventory i ON p.product_id = i.product_id
"""

STOCK_LEVELS_SQL = """
SELECT product_id, warehouse_location, stock_quantity,
       CASE WHEN stock_quantity > 100 THEN 'High Stock'
            WHEN stock_quantity BETWEEN 50 AND 100 THEN 'Medium Stock'
            ELSE 'Low Stock' END AS stock_level
FROM inventory
"""

PRICE_METRICS_SQL = """
SELECT p.product_id, i.warehouse_location, i.stock_quantity, p.price,
       i.stock_quantity / NULLIF(p.price, 0) AS stock_to_price_ratio,
       p.price * 1.1::DOUBLE AS adjusted_price
FROM product_feed p JOIN inventory i ON p.product_id = i.product_id
"""


def warehouse_code(c: str = "warehouse_location"):
    """Warehouse code with case and surrounding spaces folded: ' wh-north-01 ' is WH-NORTH-01."""
    return F.upper(F.trim(F.col(c)))


def warehouse_stock_summary(
    inventory: DataFrame, *, high_above: int = HIGH_ABOVE, medium_from: int = MEDIUM_FROM
) -> DataFrame:
    """Stock rows per warehouse and tier: how many rows, how many distinct
    products, and the units they hold (NULL quantities count as rows but add no
    units). Codes that differ only in case or surrounding spaces are one
    warehouse; a NULL code is its own group.

    One aggregate with partial results per task; the distinct product count is
    planned by Spark as a dedup of (warehouse, tier, product) first, so a hot
    product collapses inside each task before the shuffle.
    """
    return (
        inventory.select(
            warehouse_code().alias("warehouse"),
            stock_level("stock_quantity", high_above=high_above, medium_from=medium_from).alias("stock_level"),
            "product_id",
            "stock_quantity",
        )
        .groupBy("warehouse", "stock_level")
        .agg(
            F.count(F.lit(1)).alias("stock_rows"),
            F.countDistinct("product_id").alias("products"),
            F.sum(F.col("stock_quantity").cast("decimal(19,0)")).cast("decimal(38,0)").alias("units"),
        )
    )


WAREHOUSE_STOCK_SUMMARY_SQL = """
SELECT upper(trim(warehouse_location)) AS warehouse,
       CASE WHEN stock_quantity > 100 THEN 'High Stock'
            WHEN stock_quantity BETWEEN 50 AND 100 THEN 'Medium Stock'
            ELSE 'Low Stock' END AS stock_level,
       count(*) AS stock_rows, count(DISTINCT product_id) AS products,
       CAST(sum(stock_quantity) AS DECIMAL(38,0)) AS units
FROM inventory GROUP BY ALL
"""
