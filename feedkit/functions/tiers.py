"""Stock tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH = "High Stock"
MEDIUM = "Medium Stock"
LOW = "Low Stock"


def stock_level(quantity: Column | str, *, high_above: int = 100, medium_from: int = 50) -> Column:
    """'High Stock' above ``high_above``, 'Medium Stock' from ``medium_from`` to
    ``high_above`` inclusive, otherwise 'Low Stock' (zero, negative and NULL too)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return (
        F.when(q > high_above, F.lit(HIGH))
        .when(q.between(medium_from, high_above), F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )
