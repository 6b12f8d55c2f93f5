"""Reports on the catalogue over time and against the stock: dated versions of each
product, products whose catalogue entry and stock disagree, and the value of the stock.

A product can own a large share of all stock rows. Stock is therefore summed per product
before it meets the catalogue, which Spark does inside each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedkit.operators.dedup import distinct_rows
from feedkit.operators.filters import IN_STOCK
from feedkit.plans.stock_report import warehouse_code
from feedkit.schemas import PRODUCT_COLUMNS, PRODUCT_FEED
from feedkit.sinks.rows import append_rows, read_target

UNITS = "decimal(38,0)"


def exact_sum(c: str) -> Column:
    """Sum of a BIGINT column that can't overflow."""
    return F.sum(F.col(c).cast("decimal(19,0)")).cast(UNITS)


# --- dated versions ---------------------------------------------------------------


def catalogue_history(products: DataFrame) -> DataFrame:
    """Each distinct catalogue row of a product with the day until which it held.

    ``valid_to`` is the product's next later last_updated, or null; a null last_updated is
    older than any date. Different rows of one product and day all stay and are marked
    ``conflicting``. Rows without a product_id are left out."""
    versions = distinct_rows(products.where("product_id IS NOT NULL"), PRODUCT_COLUMNS)
    # Days are far fewer than rows: the next day is found on them and joined back.
    days = versions.groupBy("product_id", "last_updated").agg((F.count(F.lit(1)) > 1).alias("conflicting"))
    later = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("last_updated"))
    days = days.withColumn("valid_to", F.lead("last_updated").over(later)).select(
        F.col("product_id").alias("_id"), F.col("last_updated").alias("_day"), "valid_to", "conflicting")
    same = (F.col("product_id") == F.col("_id")) & F.col("last_updated").eqNullSafe(F.col("_day"))
    return versions.join(days, same).select(*PRODUCT_COLUMNS, "valid_to", "conflicting")


def extend_catalogue(products: DataFrame, target: str) -> None:
    """Append to ``target``, a folder or table, the distinct rows of ``products`` that it lacks.

    Versions are stored without valid_to, which later rows would change, so nothing is ever
    rewritten and a rerun adds nothing. Runs on one target must not overlap."""
    versions = distinct_rows(products.where("product_id IS NOT NULL"), PRODUCT_COLUMNS)
    append_rows(versions.subtract(_stored(products.sparkSession, target)), target)


def read_catalogue_history(spark: SparkSession, target: str) -> DataFrame:
    """The dated history of all rows that ``extend_catalogue`` has stored in ``target``."""
    return catalogue_history(_stored(spark, target))


def _stored(spark: SparkSession, target: str) -> DataFrame:
    """The versions in ``target``, once each; none if it doesn't exist yet."""
    try:
        return distinct_rows(read_target(spark, target, schema=PRODUCT_FEED), PRODUCT_COLUMNS)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "TABLE_OR_VIEW_NOT_FOUND" in str(err):
            return spark.createDataFrame([], PRODUCT_FEED)
        raise


# --- catalogue against stock ------------------------------------------------------


def catalogue_stock_mismatches(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Products offered without stock, stocked but not offered, or not in the catalogue.

    A product is offered if one of its latest catalogue rows (null is the oldest date) says
    exactly ``in stock``. ``units`` adds up all its stock rows; without any it is 0."""
    stock = inventory.where("product_id IS NOT NULL").groupBy("product_id").agg(
        F.coalesce(exact_sum("stock_quantity"), F.lit(0).cast(UNITS)).alias("units"))
    offered = F.coalesce(F.col("availability") == IN_STOCK, F.lit(False))
    # The largest (day, offered) pair: the latest day, and whether any of its rows offers.
    latest = products.where("product_id IS NOT NULL").groupBy("product_id").agg(
        F.max(F.struct("last_updated", offered.alias("offered"))).alias("latest"))
    units = F.coalesce("units", F.lit(0).cast(UNITS))
    finding = (
        F.when(F.col("latest").isNull(), "not_in_catalogue")
        .when(F.col("latest.offered") & (units <= 0), "offered_without_stock")
        .when(~F.col("latest.offered") & (units > 0), "stock_not_offered")
    )
    return latest.join(stock, "product_id", "full").select(
        "product_id", finding.alias("finding"), units.alias("units")).where("finding IS NOT NULL")


def stock_valuation(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Products, units and value of the stock on hand per warehouse and category.

    The price is that of the product's latest catalogue row with a price above 0; of
    several, the highest price and then the first category count. Stock without such a row
    has ``priced`` false, no category and the value 0."""
    price = F.col("price")
    offers = products.where(F.col("product_id").isNotNull() & (price > 0) & ~F.isnan(price)).groupBy("product_id").agg(
        F.min_by(F.struct("price", "category"), F.struct(
            -F.coalesce(F.unix_date("last_updated"), F.lit(-(2**31) + 1)).cast("bigint"), -price,
            F.col("category").isNull(), "category")).alias("offer"))
    # One row per warehouse and product, however many stock rows a product has.
    stock = inventory.where("stock_quantity > 0").groupBy(warehouse_code().alias("warehouse"), "product_id").agg(
        exact_sum("stock_quantity").alias("units"))
    value = F.coalesce(F.col("units").cast("double") * F.col("offer.price"), F.lit(0.0))
    # A product has one row per warehouse and one offer, so counting rows counts distinct products.
    return (
        stock.join(offers, "product_id", "left")
        .groupBy("warehouse", F.col("offer").isNotNull().alias("priced"), F.col("offer.category").alias("category"))
        .agg(F.count("product_id").alias("products"), F.sum("units").cast(UNITS).alias("units"), F.sum(value).alias("value"))
    )


CATALOGUE_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT * FROM product_feed WHERE product_id IS NOT NULL)
SELECT v.*,
       (SELECT min(n.last_updated) FROM versions n WHERE n.product_id = v.product_id
          AND (v.last_updated IS NULL OR n.last_updated > v.last_updated)) AS valid_to,
       count(*) OVER (PARTITION BY product_id, last_updated) > 1 AS conflicting
FROM versions v
"""

CATALOGUE_STOCK_MISMATCHES_SQL = """
WITH stock AS (
  SELECT product_id, coalesce(sum(stock_quantity), 0) AS units FROM inventory WHERE product_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT product_id, coalesce(availability = 'in stock', false) AS offers,
         rank() OVER (PARTITION BY product_id ORDER BY last_updated DESC NULLS LAST) AS place
  FROM product_feed WHERE product_id IS NOT NULL
), offered AS (
  SELECT product_id, bool_or(offers) AS offered FROM ranked WHERE place = 1 GROUP BY ALL
), both_sides AS (
  SELECT product_id, offered, coalesce(units, 0) AS units FROM offered FULL JOIN stock USING (product_id)
)
SELECT product_id,
       CASE WHEN offered IS NULL THEN 'not_in_catalogue' WHEN offered THEN 'offered_without_stock'
            ELSE 'stock_not_offered' END AS finding,
       CAST(units AS DECIMAL(38,0)) AS units
FROM both_sides WHERE offered IS NULL OR offered = (units <= 0)
"""

# Values are compared after rounding: their sums depend on the order of the rows.
STOCK_VALUATION_SQL = """
WITH ranked AS (
  SELECT product_id, price, category, row_number() OVER (PARTITION BY product_id
           ORDER BY last_updated DESC NULLS LAST, price DESC, category ASC NULLS LAST) AS place
  FROM product_feed WHERE price > 0 AND NOT isnan(price) AND product_id IS NOT NULL
)
SELECT upper(trim(warehouse_location)) AS warehouse, o.product_id IS NOT NULL AS priced, o.category,
       count(DISTINCT i.product_id) AS products, CAST(sum(stock_quantity) AS DECIMAL(38,0)) AS units,
       coalesce(sum(stock_quantity * o.price), 0) AS value
FROM inventory i LEFT JOIN (SELECT * FROM ranked WHERE place = 1) o ON o.product_id = i.product_id
WHERE stock_quantity > 0 GROUP BY ALL
"""
