"""Remove exact repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each distinct combination of ``columns`` (all by default) once.

    NULL equals NULL and NaN equals NaN. Spark combines repeats inside each task
    before the shuffle, so even a group of copies holding a large share of the
    rows reaches the final aggregate as one row per task.
    """
    return (df.select(*columns) if columns else df).distinct()
