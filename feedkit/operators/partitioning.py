"""Spread CPU-heavy row work over every core when the input arrives in fewer
splits than the cluster has task slots.

A Parquet file is split at row-group boundaries, so a small table written as one
row group is scanned by one task, and every narrow step after the scan (JSON
parsing, Python checks) runs on one core. ``spread`` adds a round-robin
repartition only in that case; an input already split into at least as many
partitions as task slots, which is the normal case on a large cluster, is
returned unchanged and pays no shuffle.

Use it on table scans only. Counting the partitions of anything that has a shuffle
below it runs that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from feedkit.session import spark_context


def session_slots(spark: SparkSession) -> int:
    """How many tasks the session runs at once (1 when it cannot tell)."""
    sc = spark_context(spark)
    return sc.defaultParallelism if sc is not None else 1


def task_slots(df: DataFrame) -> int:
    """How many tasks the session of ``df`` runs at once."""
    return session_slots(df.sparkSession)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` repartitioned round-robin to ``partitions`` (default: task slots)
    when it has fewer partitions than that; otherwise ``df`` itself. Streaming
    input, and sessions that cannot report partition counts, are left alone."""
    if df.isStreaming:
        return df
    want = partitions or task_slots(df)
    try:
        have = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(want) if have < want else df
