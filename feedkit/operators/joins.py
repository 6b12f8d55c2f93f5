"""Equi-join of a catalogue side to a large stock side whose keys are skewed.

One product can own a large share of all stock rows. A plain shuffle join sends
all of that key's rows to one task. Here every key with more than ``hot_rows``
rows on the large side is split: its large-side rows are spread over
``ceil(rows / hot_rows)`` salt values and its rows on the other side are copied
once per salt value, so no task receives more than about ``hot_rows`` rows of
one key. Other keys keep salt 0 and join as usual.

The hot keys come from one aggregate over the large side's key column. There
are at most ``total_rows / hot_rows`` of them, so broadcasting them has a proven
bound. When the catalogue side is small, Spark may still broadcast it and skip
the shuffle of the large side altogether; the salting then costs only the
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more large-side rows than this is split across tasks.
DEFAULT_HOT_ROWS = 1_000_000

_SALT = "_salt"
_SALTS = "_salts"


def hot_keys(df: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``(key, _salts)`` for each non-NULL key with more than ``hot_rows`` rows."""
    if hot_rows < 1:
        raise ValueError("hot_rows must be positive")
    return (
        df.select(key)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > hot_rows)
        .select(key, F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias(_SALTS))
    )


def skew_join(
    small: DataFrame,
    large: DataFrame,
    key: str,
    *,
    hot: DataFrame | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    large_rows_distinct: bool = False,
) -> DataFrame:
    """Inner join on ``key``: every pair of rows with equal, non-NULL keys.

    Output columns: ``key``, the other columns of ``small``, then the other
    columns of ``large``. ``hot`` may be passed when the hot keys are cheaper to
    count on an earlier form of the large side (counts that are too high only
    split a key more than needed).

    The salt of a large-side row must be the same if a lost task recomputes it.
    For rows that are distinct (``large_rows_distinct``) it is a hash of the row;
    otherwise it is a hash of the row's position, which is stable when ``large``
    comes straight from a file scan.
    """
    hot = hot if hot is not None else hot_keys(large, key, hot_rows)
    salts = F.broadcast(hot.select(key, _SALTS))

    large_cols = [c for c in large.columns if c != key]
    if large_rows_distinct:
        spread = F.xxhash64(*[F.col(c) for c in large.columns])
    else:
        spread = F.xxhash64(F.monotonically_increasing_id())
    salted_large = (
        large.filter(F.col(key).isNotNull())
        .join(salts, key, "left")
        .withColumn(_SALT, F.when(F.col(_SALTS).isNull(), F.lit(0)).otherwise(F.pmod(spread, F.col(_SALTS))))
        .drop(_SALTS)
    )
    small_cols = [c for c in small.columns if c != key]
    copied_small = (
        small.filter(F.col(key).isNotNull())
        .join(salts, key, "left")
        .withColumn(
            _SALT,
            F.explode(
                F.when(F.col(_SALTS).isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col(_SALTS) - 1)
                )
            ),
        )
        .drop(_SALTS)
    )
    joined = copied_small.join(salted_large, [key, _SALT], "inner")
    return joined.select(key, *small_cols, *large_cols)
