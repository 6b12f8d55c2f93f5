"""The catalogue offer behind each stock row, and where the money in stock is tied up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkit import schemas
from feedkit.operators.running import running_totals


def price_order() -> Column:
    """Sorts the highest price first, then NaN, then NULL."""
    return F.struct(F.col("price").isNull().alias("missing"), F.isnan("price").alias("nan"), (-F.col("price")).alias("negative"))


def restock_day_offers(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Each stock row with the offer that held on its restock day: the catalogue row of its
    product with the latest ``last_updated`` up to that day. NULL is older than any day. On one
    day the highest price holds (NaN below numbers, NULL below NaN), then the first
    availability in code point order. ``found`` is false without such an offer.

    Offers and stock rows are put in one order by day, and each stock row takes the last
    offer before it. A product with many rows spreads over tasks by date.
    """
    stock_columns = [F.col(c) for c in schemas.INVENTORY_COLUMNS]
    best = F.min(F.struct(price_order(), F.col("availability").isNull().alias("none"), "availability", "price")).alias("best")
    offers = products.where("product_id IS NOT NULL").groupBy("product_id", F.col("last_updated").alias("day")).agg(best).select(
        "product_id", "day", F.struct(F.col("day").alias("offer_date"), "best.price", "best.availability").alias("offer"))
    dated = F.col("product_id").isNotNull() & F.col("restock_date").isNotNull()
    # The position in the scan spreads the many stock rows that a product can have on one day.
    stock = inventory.where(dated).select(
        "product_id", F.col("restock_date").alias("day"), F.struct(*stock_columns).alias("stock"),
        F.xxhash64(F.monotonically_increasing_id()).alias("spread"))
    rows = offers.unionByName(stock, allowMissingColumns=True)
    held = running_totals(
        rows, [F.col("day"), F.col("stock").isNotNull(), F.col("spread")], by=["product_id"], latest={"held": F.col("offer")}
    ).where("stock IS NOT NULL")
    found = held.select("stock.*", F.col("held").isNotNull().alias("found"), "held.offer_date", "held.price", "held.availability")
    undated = inventory.where(~dated).select(
        *stock_columns, F.lit(False).alias("found"), F.lit(None).cast("date").alias("offer_date"),
        F.lit(None).cast("double").alias("price"), F.lit(None).cast("string").alias("availability"))
    return found.union(undated)


def stock_value_shares(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Products by the value of their stock, largest first (then by product_id), with their
    rank and the running share of the total.

    A product counts if it has stock rows above zero and a finite price above zero; its price is
    that of the latest ``last_updated``, then the highest. The running sum needs no task that
    sees all products.
    """
    units = inventory.where("product_id IS NOT NULL AND stock_quantity > 0").groupBy("product_id").agg(
        F.sum(F.col("stock_quantity").cast("decimal(19,0)")).cast("decimal(38,0)").alias("units"))
    # NaN sorts above infinity.
    prices = products.where((F.col("price") > 0) & (F.col("price") < float("inf"))).groupBy("product_id").agg(
        F.max(F.struct("last_updated", "price")).alias("latest")).select("product_id", F.col("latest.price").alias("price"))
    valued = units.join(prices, "product_id").withColumn("value", F.col("units").cast("double") * F.col("price"))
    ranked = running_totals(valued, [F.desc("value"), F.col("product_id")], {"value_rank": F.lit(1), "running": F.col("value")})
    total = ranked.agg(F.max("running").alias("total"))
    return ranked.crossJoin(F.broadcast(total)).select(  # the total is one row
        "product_id", "units", "price", "value", "value_rank", (F.col("running") / F.col("total")).alias("running_share"))


RESTOCK_DAY_OFFERS_SQL = """
WITH best AS (
  SELECT product_id, last_updated, price, availability FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, last_updated ORDER BY price IS NULL, isnan(price), price DESC,
                                 availability NULLS LAST) AS place FROM product_feed) WHERE place = 1
), stock AS (SELECT row_number() OVER () AS n, * FROM inventory
), ranked AS (
  SELECT s.*, b.product_id IS NOT NULL AS found, b.last_updated AS offer_date, b.price, b.availability,
         row_number() OVER (PARTITION BY s.n ORDER BY b.last_updated DESC NULLS LAST) AS place
  FROM stock s LEFT JOIN best b ON s.product_id = b.product_id AND s.restock_date IS NOT NULL
   AND (b.last_updated IS NULL OR b.last_updated <= s.restock_date)
)
SELECT product_id, stock_quantity, restock_date, warehouse_location, found, offer_date, price, availability
FROM ranked WHERE place = 1
"""

STOCK_VALUE_SHARES_SQL = """
WITH units AS (
  SELECT product_id, sum(stock_quantity) AS units FROM inventory WHERE product_id IS NOT NULL AND stock_quantity > 0 GROUP BY 1
), prices AS (
  SELECT product_id, price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC NULLS LAST, price DESC) AS place
    FROM product_feed WHERE isfinite(price) AND price > 0) WHERE place = 1
), valued AS (SELECT product_id, units, price, CAST(units AS DOUBLE) * price AS value FROM units JOIN prices USING (product_id))
SELECT *, row_number() OVER ranks AS value_rank, sum(value) OVER ranks / sum(value) OVER () AS running_share
FROM valued WINDOW ranks AS (ORDER BY value DESC, product_id ROWS UNBOUNDED PRECEDING)
"""
