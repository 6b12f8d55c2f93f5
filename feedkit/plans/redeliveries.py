"""What changed when a supplier delivered a file again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkit.functions.text import strip_trailing_cr
from feedkit.operators.joins import hot_keys, skew_join

CHANGED_LINES = (
    "file_name STRING, landed_at TIMESTAMP_NTZ, previous_landed_at TIMESTAMP_NTZ, line STRING, added BIGINT, removed BIGINT"
)


def _deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery of each file, with its number of data lines and its neighbours in time."""
    in_time = Window.partitionBy("file_name").orderBy("landed_at")
    sizes = feed.groupBy("file_name", "landed_at").agg(F.count_if(F.col("line_no") != 1).alias("data_lines"))
    return sizes.withColumns({
        "previous_landed_at": F.lag("landed_at").over(in_time),
        "next_landed_at": F.lead("landed_at").over(in_time),
    })


def changed_lines(feed: DataFrame) -> DataFrame:
    """The data lines that a delivery holds more often (``added``) or less often (``removed``)
    than the delivery of the same file before it, by how much, with both landing times.

    A line's position doesn't matter. Line 1 is the header and no data line; one trailing
    carriage return is ignored. Every line counts for its own delivery and against the next one,
    so two deliveries are compared by one grouping on the line and never joined. A delivery
    with very many lines is spread over tasks.
    """
    delivery = F.struct("file_name", "landed_at").alias("delivery")
    data = feed.where("line_no != 1").select(delivery, strip_trailing_cr("line").alias("line"))
    counts = data.groupBy("delivery", "line").agg(F.count(F.lit(1)).alias("n"))
    neighbours = _deliveries(feed).select(delivery, "previous_landed_at", "next_landed_at")
    lines = skew_join(neighbours, counts, "delivery", hot=hot_keys(data, "delivery"), large_rows_distinct=True)
    sides = F.array(
        F.struct(F.col("delivery.landed_at").alias("landed_at"), F.col("previous_landed_at"), F.col("n").alias("change")),
        F.struct(F.col("next_landed_at").alias("landed_at"), F.col("delivery.landed_at").alias("previous_landed_at"),
                 (-F.col("n")).alias("change")),
    )
    compared = (
        lines.select(F.col("delivery.file_name").alias("file_name"), "line", F.inline(sides))
        .where("landed_at IS NOT NULL AND previous_landed_at IS NOT NULL")
        .groupBy("file_name", "landed_at", "previous_landed_at", "line").agg(F.sum("change").alias("change"))
    )
    return compared.where("change != 0").select(
        "file_name", "landed_at", "previous_landed_at", "line",
        F.greatest("change", F.lit(0)).alias("added"), F.greatest(-F.col("change"), F.lit(0)).alias("removed"))


def run_redelivery_changes(spark: SparkSession, feed: DataFrame, changes_path: str) -> DataFrame:
    """Write the changed lines to ``changes_path`` (replaced on a rerun) and return one row per
    delivery except a file's first: how many data lines it ``kept`` from the delivery before,
    ``added`` and ``removed``. A delivery without changes has a row too."""
    changed_lines(feed).write.mode("overwrite").parquet(changes_path)
    changes = spark.read.schema(CHANGED_LINES).parquet(changes_path)
    sums = changes.groupBy("file_name", "landed_at").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    again = _deliveries(feed).where("previous_landed_at IS NOT NULL")
    added, removed = F.coalesce("added", F.lit(0)), F.coalesce("removed", F.lit(0))
    return again.join(sums, ["file_name", "landed_at"], "left").select(
        "file_name", "landed_at", "previous_landed_at",
        (F.col("data_lines") - added).alias("kept"), added.alias("added"), removed.alias("removed"))


REDELIVERY_CHANGES_SQL = r"""
WITH deliveries AS (
  SELECT file_name, landed_at, lag(landed_at) OVER (PARTITION BY file_name ORDER BY landed_at) AS previous_landed_at
  FROM (SELECT DISTINCT file_name, landed_at FROM feed_lines)
), counts AS (
  SELECT file_name, landed_at, regexp_replace(line, '\r$', '') AS line, count(*) AS n
  FROM feed_lines WHERE line_no <> 1 GROUP BY ALL
), compared AS (
  SELECT d.file_name, d.landed_at, c.line, c.n AS now, 0 AS before
  FROM deliveries d JOIN counts c ON c.file_name = d.file_name AND c.landed_at = d.landed_at
  UNION ALL
  SELECT d.file_name, d.landed_at, c.line, 0, c.n
  FROM deliveries d JOIN counts c ON c.file_name = d.file_name AND c.landed_at = d.previous_landed_at
), lines AS (
  SELECT file_name, landed_at, line, sum(now) AS now, sum(before) AS before FROM compared GROUP BY ALL
)
SELECT d.file_name, d.landed_at, d.previous_landed_at, coalesce(sum(least(now, before)), 0) AS kept,
       coalesce(sum(greatest(now - before, 0)), 0) AS added, coalesce(sum(greatest(before - now, 0)), 0) AS removed
FROM deliveries d LEFT JOIN lines l ON l.file_name = d.file_name AND l.landed_at = d.landed_at
WHERE d.previous_landed_at IS NOT NULL
GROUP BY ALL
"""
