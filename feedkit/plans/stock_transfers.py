"""Which units to move between warehouses, so that no product runs low in one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkit.functions.text import trim_white_space
from feedkit.plans.stock_report import HIGH_ABOVE, MEDIUM_FROM

UNITS = "decimal(38,0)"


def stock_transfer_plan(inventory: DataFrame, *, keep: int = HIGH_ABOVE, need: int = MEDIUM_FROM) -> DataFrame:
    """One row per product and pair of warehouses between which units move: product_id,
    from_warehouse, to_warehouse, moved_units.

    A warehouse gives what it holds of a product beyond ``keep`` units, and gets what it lacks to
    ``need``. Both sides stand in the order of their codes; the first unit given goes to the first
    one needed, and so on until either side runs out. Codes that differ in case or surrounding
    white space are one warehouse. Rows without a product or a warehouse are left out; rows
    without a quantity add no units.

    Givers and receivers are laid along one line of units each. Where either side changes, a new
    row begins, so a product gives as many rows as it has warehouses at most, and no
    giver is paired with every receiver. Stock rows are summed before the shuffle; the window then
    sorts one row per warehouse of a product.
    """
    if keep < need:
        raise ValueError("a warehouse that gives units must not fall below what it needs")
    code = F.upper(trim_white_space("warehouse_location"))
    held = (
        inventory.where("product_id IS NOT NULL AND warehouse_location IS NOT NULL")
        .groupBy("product_id", code.alias("code"))
        .agg(F.coalesce(F.sum(F.col("stock_quantity").cast("decimal(19,0)")), F.lit(0)).cast(UNITS).alias("held"))
    )
    gives, gets = F.col("held") > keep, F.col("held") < need
    sides = held.where(gives | gets).select(
        "product_id", "code", gives.alias("gives"),
        F.when(gives, F.col("held") - keep).otherwise(need - F.col("held")).cast(UNITS).alias("units"))

    product = Window.partitionBy("product_id")
    until = F.sum("units").over(Window.partitionBy("product_id", "gives").orderBy("code")).cast(UNITS)
    on_line = sides.withColumn("until", until).withColumn("start", (F.col("until") - F.col("units")).cast(UNITS))
    # Receivers follow givers that start at the same unit; the last row there knows both.
    in_order = product.orderBy("start", F.desc("gives"))
    giver, receiver = F.when(F.col("gives"), F.col("code")), F.when(~F.col("gives"), F.col("code"))
    end = F.least(F.max(F.when(F.col("gives"), F.col("until"))).over(product),
                  F.max(F.when(~F.col("gives"), F.col("until"))).over(product))
    moves = on_line.select(
        "product_id",
        F.last(giver, True).over(in_order).alias("from_warehouse"),
        F.last(receiver, True).over(in_order).alias("to_warehouse"),
        (F.least(F.lead("start").over(in_order), end) - F.col("start")).cast(UNITS).alias("moved_units"))
    return moves.where("moved_units > 0 AND from_warehouse IS NOT NULL AND to_warehouse IS NOT NULL")


STOCK_TRANSFER_PLAN_SQL = r"""
WITH held AS (
  SELECT product_id, upper(regexp_replace(warehouse_location, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS code,
         coalesce(sum(stock_quantity), 0) AS held
  FROM inventory WHERE product_id IS NOT NULL AND warehouse_location IS NOT NULL GROUP BY ALL
), givers AS (
  SELECT product_id, code, held - 100 AS units, sum(held - 100) OVER (PARTITION BY product_id ORDER BY code) AS until
  FROM held WHERE held > 100
), receivers AS (
  SELECT product_id, code, 50 - held AS units, sum(50 - held) OVER (PARTITION BY product_id ORDER BY code) AS until
  FROM held WHERE held < 50
)
SELECT product_id, g.code AS from_warehouse, r.code AS to_warehouse,
       least(g.until, r.until) - greatest(g.until - g.units, r.until - r.units) AS moved_units
FROM givers g JOIN receivers r USING (product_id)
WHERE least(g.until, r.until) > greatest(g.until - g.units, r.until - r.units)
"""
