"""Make the result of a caller's SQL query the input of a job.

The query runs inside Spark over tables registered as temporary views, so the
optimizer prunes columns and pushes its filters into the scans. Values reach the
query as named parameters (``:name``), never by pasting text into it.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

DEFAULT_READINGS_QUERY = "SELECT id, value FROM readings"


def read_query(
    spark: SparkSession,
    query: str,
    args: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Register ``tables`` (view name -> DataFrame) and return the query's rows."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args) if args else None)


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """The rows of ``query`` run by an external database over JDBC.

    With ``partition_column`` and bounds, Spark reads ``num_partitions`` ranges
    of that column in parallel tasks. The JDBC source does not accept a query
    together with a partition column, so the query is passed as a derived
    table.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", query).load()
    if None in (lower_bound, upper_bound, num_partitions):
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return (
        reader.option("dbtable", f"({query}) feedkit_query")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )
