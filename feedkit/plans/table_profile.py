"""A profile of every column of a set of tables: gaps, variety and the value that dominates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from feedkit.schemas import TABLES

# Longer values are counted by their SHA-256 digest, so that long texts aren't shuffled.
LONGEST_KEY = 64


def _cells(name: str, table: DataFrame) -> DataFrame:
    """One row per cell: its column, a text that is equal for equal values only, and its length."""
    cells = []
    for field in table.schema:
        value, length = F.col(f"`{field.name}`"), F.lit(None).cast("int")
        if isinstance(field.dataType, StringType):
            length = F.char_length(value)
        elif isinstance(field.dataType, (FloatType, DoubleType)):
            value = value + F.lit(0.0)  # -0.0 becomes 0.0
        text = value.cast("string")
        digest = F.concat(F.lit("#"), F.sha2(text, 256))  # longer than any text kept as it is
        key = F.when(F.octet_length(text) > LONGEST_KEY, digest).otherwise(text)
        cells.append(F.struct(F.lit(field.name).alias("column_name"), key.alias("key"), length.alias("length")))
    return table.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells)), F.lit(1).cast("long").alias("rows"))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of ``tables`` (by name): table_name, column_name, row_count, null_count,
    distinct_count and top_count (rows that hold the most frequent value), without nulls, and
    max_length in characters, NULL for other types than text.

    Counts are exact. Text is compared exactly; NaN is one value, and so are 0.0 and -0.0. An
    empty table has a row per column too. All columns are counted by one grouping on column and
    value, whose partial counts collapse frequent values inside each task.
    """
    spark = next(iter(tables.values())).sparkSession
    cells = reduce(DataFrame.unionByName, [_cells(name, table) for name, table in tables.items()])
    columns = [(name, column, None, None, 0) for name, table in tables.items() for column in table.columns]
    values = cells.union(spark.createDataFrame(columns, cells.schema)).groupBy("table_name", "column_name", "key").agg(
        F.sum("rows").alias("rows"), F.max("length").alias("length"))
    known = F.col("key").isNotNull()
    return values.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.coalesce(F.sum(F.when(~known, F.col("rows"))), F.lit(0)).alias("null_count"),
        F.count("key").alias("distinct_count"),
        F.coalesce(F.max(F.when(known, F.col("rows"))), F.lit(0)).alias("top_count"),
        F.max("length").cast("long").alias("max_length"),
    )


def profile_sql(tables: Mapping[str, str]) -> str:
    """The same profile as an SQL statement with one SELECT per column, for tables declared as
    ``name TYPE, name TYPE``."""
    selects = []
    for table, declared in tables.items():
        for name, kind in (column.split() for column in declared.split(",")):
            length = f"max(length({name}))" if kind == "STRING" else "CAST(NULL AS BIGINT)"
            selects.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count, "
                f"coalesce((SELECT max(n) FROM (SELECT count({name}) AS n FROM {table} GROUP BY {name})), 0) "
                f"AS top_count, {length} AS max_length FROM {table}"
            )
    return "\nUNION ALL\n".join(selects)


RAW_TABLES = ("product_feed", "inventory", "readings", "raw_records", "feed_lines")
RAW_TABLES_PROFILE_SQL = profile_sql({name: TABLES[name] for name in RAW_TABLES})
