"""Intermediate results kept as Parquet in the cluster's shared checkpoint folder,
so that a lost executor costs one task and not the steps before it."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkit.session import fresh_folder

MAX_BROADCAST_ROWS = 1_000_000
ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def short_batches(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Marks a function whose first argument is a DataFrame of long texts that goes
    through Arrow. It lowers the session's batch size from 64 MB to 2 MB: several batches
    are in memory for each task, in the JVM and in Python."""

    @wraps(operator)
    def limited(df: DataFrame, *args, **options) -> DataFrame:
        df.sparkSession.conf.set(ARROW_BATCH, "2m")
        return operator(df, *args, **options)

    return limited


def in_sample(share: float, column: str) -> Column:
    """Whether a row is in a sample of about ``share`` of all rows, chosen by a hash of ``column``."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 53)) < int(share * (1 << 53))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it from there."""
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has MAX_BROADCAST_ROWS rows at most."""
    return F.broadcast(df) if df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS else df


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``links`` has columns ``a`` and ``b``. The result has one row per linked node,
    (``node``, ``component``), where the component is named by its smallest node.
    Nodes without a link to another node, and links with a null end, give no row.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to the smallest node it knows. The number
    of steps grows with the logarithm of the graph's size, links never outnumber the
    first ones, and no task gathers a node's neighbours.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = saved(edges, "links"), None
    while True:
        ends = edges.union(edges.select("b", "a"))
        low = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        star = ends.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = star.groupBy("a").agg(F.min("b").alias("low"))
        joined = star.join(low, "a")
        star = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        edges = saved(star, "links")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
