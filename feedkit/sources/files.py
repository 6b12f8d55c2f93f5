"""Read landed delimited text files as one row per line.

Each file is read once with Spark's text source, split by byte ranges across tasks, and
written to the shared checkpoint folder with each line's split and position. Line
numbers are rebuilt from there, without moving a line between tasks:

* a line's position comes from ``monotonically_increasing_id``, which counts up without
  a gap inside a split;
* one small aggregate gives each split its first position and line count, and a window
  over the splits of each file (one row per split, never per line) gives the lines in
  the file's earlier splits;
* each line finds its split in a broadcast table of one row per split. The Spark driver
  already holds one entry per split to plan the scan, so this table has the same bound.

Positions and counts come from one scan, so it does not matter how Spark cuts the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkit.operators.partitioning import session_slots
from feedkit.session import fresh_folder, session_settings

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_landed_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Rows ``(file_name, line_no, line, landed_at)`` for every line of ``paths``.

    Lines end at ``\\n`` only, so a carriage return before it stays in the line
    text, where the feed parser drops it. ``landed_at`` is the file's
    modification time.
    """
    # By default Spark lists each folder in a task of its own, which takes longer than the listing.
    with session_settings(spark, {LISTING_TASKS: str(4 * session_slots(spark))}):
        files = spark.read.option("lineSep", "\n").text(list(paths) if not isinstance(paths, str) else paths)
    scanned = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("pos"),
    )
    folder = fresh_folder(spark, "landed-lines")
    scanned.write.parquet(folder)
    raw = spark.read.schema(scanned.schema).parquet(folder)
    split = ["file_name", "block_start"]
    splits = raw.groupBy(*split).agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n_lines"))
    by_file = Window.partitionBy("file_name").orderBy("block_start")
    # line_no = pos + shift: lines in earlier splits, plus the position within this split
    shift = F.sum("n_lines").over(by_file) - F.col("n_lines") - F.col("first_pos") + 1
    located = raw.join(F.broadcast(splits.select(*split, shift.alias("shift"))), split)
    return located.select("file_name", (F.col("pos") + F.col("shift")).alias("line_no"), "line", "landed_at")
