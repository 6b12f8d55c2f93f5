"""Filters. NULL fails every test, and NaN fails every numeric bound."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Defaults of the stock report's catalogue filter: the availability text, the
# three report categories, the strict price bound and the strict cutoff date.
IN_STOCK = "in stock"
REPORT_CATEGORIES = ("Electronics", "Clothing", "Toys")
MIN_PRICE = 0.0
UPDATED_AFTER = "2024-01-01"
MIN_STOCK = 30


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def above(df: DataFrame, name: str, bound: float) -> Column:
    """``name > bound``; on a floating-point column NaN fails too (Spark orders
    NaN above every number)."""
    cond = F.col(name) > F.lit(bound)
    return cond & ~F.isnan(name) if _is_float(df, name) else cond


def keep_non_negative(df: DataFrame, name: str = "value") -> DataFrame:
    """Rows with ``name >= 0``, zero included; NULL and NaN are dropped."""
    cond = F.col(name) >= 0
    return df.filter(cond & ~F.isnan(name) if _is_float(df, name) else cond)


def keep_negative(df: DataFrame, name: str = "value") -> DataFrame:
    """Rows with ``name < 0``; zero, NULL and NaN are dropped."""
    return df.filter(F.col(name) < 0)


def updated_after(df: DataFrame, name: str, cutoff: str) -> Column:
    """``name`` strictly after ``cutoff``, compared in the column's own type: for a
    DATE the cutoff day fails, for a TIMESTAMP any time after its midnight passes."""
    return F.col(name) > F.lit(cutoff).cast(df.schema[name].dataType)


def eligible_products(
    products: DataFrame,
    *,
    availability: str = IN_STOCK,
    min_price: float = MIN_PRICE,
    categories: Sequence[str] = REPORT_CATEGORIES,
    cutoff: str = UPDATED_AFTER,
) -> DataFrame:
    """Catalogue rows that are available, priced above ``min_price``, in one of
    ``categories`` and updated after ``cutoff``. Comparisons are exact: case and
    trailing spaces matter. Every row that passes is kept, repeats included."""
    return products.filter(
        (F.col("availability") == F.lit(availability))
        & above(products, "price", min_price)
        & F.col("category").isin(list(categories))
        & updated_after(products, "last_updated", cutoff)
    )


def stock_above(inventory: DataFrame, min_stock: int = MIN_STOCK) -> DataFrame:
    """Stock rows holding more than ``min_stock`` units."""
    return inventory.filter(above(inventory, "stock_quantity", min_stock))
