"""Square jobs over query results: keep a sign, square exactly, write JSON lines.

Two families:

* typed input (``id``, ``value`` BIGINT from a caller's query): keep values at or
  above zero, or below zero, and square them;
* untyped input (JSON text records): validate the ``value`` member first, set
  invalid records aside with a reason, then keep and square.

Every step is a narrow Column expression, so a job is one scan, one project and
one write with no shuffle. A job that writes two outputs parses its input once:
the compact tagged rows are persisted between the two writes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from collections.abc import Mapping
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.functions.json_member import NULL_VALUE, VALID
from feedkit.functions.numeric import exact_square
from feedkit.operators.filters import keep_negative, keep_non_negative
from feedkit.operators.records import rejected_records, tag_integer_records
from feedkit.session import job_description
from feedkit.sinks.text import write_lines
from feedkit.sources.query import DEFAULT_READINGS_QUERY, read_query

NON_NEGATIVE = "non_negative"
NEGATIVE = "negative"


def square_values(df: DataFrame, name: str = "value") -> DataFrame:
    """Replace ``name`` by its exact square (DECIMAL(38,0)), other columns kept."""
    return df.withColumn(name, exact_square(name))


def non_negative_squares(df: DataFrame) -> DataFrame:
    """``(id, value)``: rows with value >= 0, value squared exactly."""
    return keep_non_negative(df).select("id", exact_square("value").alias("value"))


def negative_squares(df: DataFrame) -> DataFrame:
    """``(id, value)``: rows with value < 0, value squared exactly."""
    return keep_negative(df).select("id", exact_square("value").alias("value"))


def signed_squares(df: DataFrame) -> DataFrame:
    """``(id, value, sign_class)`` for every non-NULL value: its exact square and
    whether the original was non-negative or negative."""
    return df.filter(F.col("value").isNotNull()).select(
        "id",
        exact_square("value").alias("value"),
        F.when(F.col("value") >= 0, F.lit(NON_NEGATIVE)).otherwise(F.lit(NEGATIVE)).alias("sign_class"),
    )


def tag_typed_records(df: DataFrame) -> DataFrame:
    """Outcome of typed rows: a NULL value is ``null_value``, anything else valid."""
    return df.withColumn(
        "outcome", F.when(F.col("value").isNull(), F.lit(NULL_VALUE)).otherwise(F.lit(VALID))
    )


def run_non_negative_squares(
    spark: SparkSession,
    output_path: str,
    *,
    query: str = DEFAULT_READINGS_QUERY,
    args: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    style: str = "json",
) -> None:
    """Run the caller's query, keep values >= 0, square them and replace the
    folder ``output_path`` with one text line per row (JSON, or ``style="dict"``
    for the old dictionary notation)."""
    rows = non_negative_squares(read_query(spark, query, args, tables))
    with job_description(spark, f"non-negative squares to {output_path}"):
        write_lines(rows, output_path, ["id", "value"], style=style)


@dataclass
class ValidatedRun:
    """Where a validated job wrote, and how many rows went where."""

    squares_path: str
    rejects_path: str
    counts: dict[str, int] = field(default_factory=dict)


def run_validated_squares(
    tagged: DataFrame,
    squares_path: str,
    rejects_path: str,
    *,
    keep: str = NEGATIVE,
    reject_columns: tuple[str, ...] = ("id", "payload", "received_at"),
) -> ValidatedRun:
    """Write squares of valid values with the kept sign to ``squares_path`` as
    JSON lines, and invalid rows with ``reject_reason`` to ``rejects_path``
    (JSON lines, NULL members kept). Both folders are replaced. Returns counts of
    written, rejected and dropped (valid, other sign) rows.

    ``tagged`` has ``outcome`` and a BIGINT ``value``
    (``feedkit.operators.records.tag_integer_records`` or ``tag_typed_records``).
    """
    if keep not in (NEGATIVE, NON_NEGATIVE):
        raise ValueError(f"keep must be {NEGATIVE!r} or {NON_NEGATIVE!r}")
    is_valid = F.col("outcome") == VALID
    kept = (F.col("value") < 0) if keep == NEGATIVE else (F.col("value") >= 0)
    # Keep the text columns only on rejected rows; valid rows need id and value.
    slim = tagged.select(
        "id",
        "value",
        "outcome",
        *[F.when(~is_valid, F.col(c)).alias(c) for c in reject_columns if c not in ("id", "value")],
    )
    slim = slim.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spark = tagged.sparkSession
        squares = slim.filter(is_valid & kept).select("id", exact_square("value").alias("value"))
        with job_description(spark, f"validated squares to {squares_path}"):
            write_lines(squares, squares_path, ["id", "value"])
        rejects = rejected_records(slim, keep=reject_columns)
        with job_description(spark, f"validated squares: rejects to {rejects_path}"):
            write_lines(rejects, rejects_path, [*reject_columns, "reject_reason"])
        totals = slim.agg(
            F.count_if(is_valid & kept).alias("written"),
            F.count_if(~is_valid).alias("rejected"),
            F.count_if(is_valid & ~kept).alias("dropped"),
        ).first()
        counts = {k: int(totals[k]) for k in ("written", "rejected", "dropped")}
    finally:
        slim.unpersist()
    return ValidatedRun(squares_path, rejects_path, counts)


def run_validated_negative_squares(
    spark: SparkSession,
    squares_path: str,
    rejects_path: str,
    *,
    query: str = "SELECT id, payload, received_at FROM raw_records",
    args: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    field_name: str = "value",
    keep: str = NEGATIVE,
) -> ValidatedRun:
    """Validate the JSON ``payload`` of the query's rows, square valid values
    below zero (or ``keep="non_negative"``: at or above zero) and write squares
    and rejects."""
    tagged = tag_integer_records(read_query(spark, query, args, tables), text="payload", field=field_name)
    if field_name != "value":
        tagged = tagged.withColumnRenamed(field_name, "value")
    return run_validated_squares(tagged, squares_path, rejects_path, keep=keep)


# Non-negative readings with the exact square (DuckDB dialect).
NON_NEGATIVE_SQUARES_SQL = """
SELECT id, CAST(value AS DECIMAL(38,0)) * CAST(value AS DECIMAL(38,0)) AS value
FROM readings WHERE value >= 0
"""

NEGATIVE_TYPED_SQUARES_SQL = """
SELECT id, CAST(value AS DECIMAL(38,0)) * CAST(value AS DECIMAL(38,0)) AS value
FROM readings WHERE value < 0
"""

KEEP_NON_NEGATIVE_SQL = "SELECT * FROM readings WHERE value >= 0"
KEEP_NEGATIVE_SQL = "SELECT * FROM readings WHERE value < 0"

SQUARE_VALUES_SQL = """
SELECT id, CAST(value AS DECIMAL(38,0)) * CAST(value AS DECIMAL(38,0)) AS value, recorded_at
FROM readings
"""

SIGNED_SQUARES_SQL = """
SELECT id, CAST(value AS DECIMAL(38,0)) * CAST(value AS DECIMAL(38,0)) AS value,
       CASE WHEN value >= 0 THEN 'non_negative' ELSE 'negative' END AS sign_class
FROM readings WHERE value IS NOT NULL
"""

QUERY_SOURCE_SQL = "SELECT id, value FROM readings"

JSON_LINES_SQL = """
SELECT '{"id":' || COALESCE(CAST(id AS VARCHAR), 'null') || ',"value":'
       || COALESCE(CAST(value AS VARCHAR), 'null') || '}' AS line
FROM readings
"""

DICT_LINES_SQL = """
SELECT '{''id'': ' || COALESCE(CAST(id AS VARCHAR), 'None') || ', ''value'': '
       || COALESCE(CAST(value AS VARCHAR), 'None') || '}' AS line
FROM readings
"""

NON_NEGATIVE_SQUARES_DICT_SQL = """
SELECT '{''id'': ' || CAST(id AS VARCHAR) || ', ''value'': '
       || CAST(CAST(value AS DECIMAL(38,0)) * CAST(value AS DECIMAL(38,0)) AS VARCHAR) || '}' AS line
FROM readings WHERE value >= 0
"""

# Readings kept at or above zero with value squared, other columns kept (DuckDB dialect).
CHAINED_NON_NEGATIVE_SQUARES_SQL = """
SELECT id, CAST(value AS DECIMAL(38,0)) * CAST(value AS DECIMAL(38,0)) AS value, recorded_at
FROM readings WHERE value >= 0
"""
