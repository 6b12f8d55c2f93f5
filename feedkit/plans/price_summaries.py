"""Price quantiles for any period from small stored summaries, one or more per day.

A summary is a mergeable quantile sketch. Sales that arrive late for a day add another
summary of that day, so no old sales are read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ranks are off by a quarter of a per cent, and a summary has about 50 kB at most.
SKETCH_SIZE = 2000
SUMMARY = "day DATE, sales BIGINT, prices BINARY"


def add_daily_prices(sales: DataFrame, target: str) -> None:
    """Summarise the unit prices of ``sales`` per ``l_shipdate`` and append that to the folder
    ``target``. Each sale must be added once. Sales without a date or price, or with a
    quantity that isn't above zero, don't count."""
    usable = F.col("l_shipdate").isNotNull() & ~F.isnan("l_extendedprice") & (F.col("l_quantity") > 0) & ~F.isnan("l_quantity")
    prices = sales.where(usable).select(F.col("l_shipdate").alias("day"), (F.col("l_extendedprice") / F.col("l_quantity")).alias("price"))
    daily = prices.where("price IS NOT NULL").groupBy("day").agg(
        F.count("price").alias("sales"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("prices"))
    daily.write.mode("append").parquet(target)


def price_quantiles(spark: SparkSession, target: str, period: Column, name: str = "period", quantiles: tuple[float, ...] = (0.05, 0.5, 0.95)) -> DataFrame:
    """Sales and price quantiles per ``period``, an expression over ``day``, as ``name``, sales,
    p05, p50 and so on. Only stored summaries are read. Days for which ``period`` is NULL are
    left out."""
    merged = spark.read.schema(SUMMARY).parquet(target).withColumn(name, period).where(F.col(name).isNotNull()).groupBy(name).agg(
        F.sum("sales").alias("sales"), F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"))
    return merged.select(name, "sales", *[
        F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(f"p{round(100 * q):02d}") for q in quantiles])
