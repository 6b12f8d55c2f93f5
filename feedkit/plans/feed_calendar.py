"""Which supplier files landed for each business day, late or again, and which days have none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def business_day(file_name: str = "file_name") -> Column:
    """The date that the first three successive folders YYYY/MM/DD of a path name, or null."""
    folders = F.regexp_extract_all(file_name, F.lit(r"(?<![^/])([0-9]{4}/[0-9]{2}/[0-9]{2})(?=/)"), 1)
    dates = F.transform(folders, lambda d: F.replace(d, F.lit("/"), F.lit("-")).try_cast("date"))
    return F.get(F.filter(dates, lambda d: d.isNotNull()), F.lit(0))


def feed_calendar(feed: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last business day: files,
    redelivered_files, late_files (first landed on a later date) and complete_at, when the
    last of the day's files had landed. Days without files count 0. Files without a date in
    their path share a row with a null day.

    The lines are reduced to one row per file, and those to one row per day, before days
    are put in order."""
    deliveries = feed.select("file_name", "landed_at").distinct()
    files = deliveries.groupBy("file_name").agg(F.min("landed_at").alias("first"), F.count("landed_at").alias("deliveries"))
    day = F.col("business_day")
    days = files.withColumn("business_day", business_day()).groupBy("business_day").agg(
        F.count("first").alias("files"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered_files"),
        F.count_if(F.to_date("first") > day).alias("late_files"),
        F.max("first").alias("complete_at"),
    )
    following = F.lead("business_day").over(Window.orderBy(F.asc_nulls_last("business_day")))
    until = F.coalesce(F.date_sub(following, 1), day)
    gaps = days.withColumn("until", until).withColumn(
        "day", F.explode(F.when(day.isNull(), F.array(day)).otherwise(F.sequence(day, "until"))))
    landed = F.col("day").eqNullSafe(day)
    counts = [F.when(landed, F.col(c)).otherwise(0).alias(c) for c in ("files", "redelivered_files", "late_files")]
    return gaps.select(F.col("day").alias("business_day"), *counts, F.when(landed, F.col("complete_at")).alias("complete_at"))


FEED_CALENDAR_SQL = r"""
WITH files AS (
  SELECT file_name, min(landed_at) AS first, count(DISTINCT landed_at) AS deliveries,
         list_filter(list_transform(regexp_extract_all('/' || replace(file_name, '/', '//'), '/([0-9]{4}//[0-9]{2}//[0-9]{2})/', 1),
                                    lambda d: TRY_CAST(replace(d, '//', '-') AS DATE)), lambda d: d IS NOT NULL)[1] AS day
  FROM feed_lines GROUP BY file_name
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM files
  UNION ALL SELECT DISTINCT day FROM files WHERE day IS NULL
)
SELECT d.day AS business_day, count(f.file_name) AS files,
       count(*) FILTER (f.deliveries > 1) AS redelivered_files,
       count(*) FILTER (CAST(f.first AS DATE) > d.day) AS late_files, max(f.first) AS complete_at
FROM days d LEFT JOIN files f ON f.day IS NOT DISTINCT FROM d.day
GROUP BY d.day
"""
