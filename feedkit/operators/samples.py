"""Repeatable random samples of a fixed size per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_samples(df: DataFrame, by: Sequence[str], size: int, seed: int = 0) -> DataFrame:
    """``size`` distinct rows of each group of rows equal in ``by``, or all if it has fewer.

    A row's place is a hash of its values and the seed, so the sample depends on nothing but the
    rows: not on files, order, repeats or tasks. The sample of a table can be drawn from samples
    of its parts. Each task keeps ``size`` rows of a group before the shuffle.
    """
    # Hashes skip nulls, so which columns are null is hashed as well.
    nulls = F.concat(*[F.col(f"`{c}`").isNull().cast("string") for c in df.columns])
    drawn = F.xxhash64(F.lit(seed), nulls, *[F.col(f"`{c}`") for c in df.columns])
    places = Window.partitionBy(*by).orderBy("_drawn", *[F.col(f"`{c}`") for c in df.columns])
    rows = df.distinct().withColumn("_drawn", drawn).withColumn("_place", F.row_number().over(places))
    return rows.where(F.col("_place") <= size).drop("_drawn", "_place")
