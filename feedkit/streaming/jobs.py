"""Streaming forms of the square, feed-cleaning and stock-report jobs.

Sinks. The non-negative squares and feed jobs use Spark's file sink, whose
commit log makes each micro-batch visible exactly once. The validated squares
(two outputs from one parse) and the stock report (the skew-aware batch join)
run inside ``foreachBatch``; each batch overwrites its own ``batch_id=N``
folder, so a replayed batch replaces its earlier attempt instead of adding to
it.

State. ``state_partitions`` sets how many tasks hold a stateful query's state;
it is fixed at the query's first start. Deduplication across the whole stream
(feed lines, stock rows) keeps the
distinct keys in the state store, with no watermark, because a repeat may
arrive at any time. It runs in two steps, first by (row, salt) and then by row,
because a stateful dedup shuffles on its key without combining repeats first:
the salt spreads the copies of one row over several tasks.

New stateful queries keep their state in RocksDB, on the executors' disks, unless the session names
another provider (``spark.sql.streaming.stateStore.providerClass``). Spark's default provider keeps
every key in memory and copies all of them for each micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedkit.functions.json_member import text_members
from feedkit.operators import feed as feed_ops
from feedkit.operators import filters
from feedkit.operators.dedup import distinct_rows
from feedkit.operators.joins import DEFAULT_HOT_ROWS, hot_keys, skew_join
from feedkit.operators.records import rejected_records, tag_integer_records
from feedkit.plans import feed_cleaning
from feedkit.plans.squares import negative_squares, non_negative_squares
from feedkit.plans.stock_report import report_columns
from feedkit.session import cut_lineage, session_settings
from feedkit.sinks.text import render_lines, write_lines

Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the keys costs a look-up for each one written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start a query with ``partitions`` state partitions (default: the session's shuffle
    partitions) and its state in RocksDB. A streaming query reads these settings once, at its
    first start, and keeps them in its checkpoint, so the session is changed only while the
    query starts."""
    wanted = {} if partitions is None else {SHUFFLE_PARTITIONS: str(partitions)}
    if spark.conf.get(STATE_PROVIDER, None) is None:
        wanted |= ROCKSDB
    with session_settings(spark, wanted):
        yield


def _start(
    df: DataFrame, fmt: str, path: str, checkpoint: str, trigger: Trigger | None, state_partitions: int | None = None
) -> StreamingQuery:
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**dict(trigger or AVAILABLE_NOW))
    )
    with _state_settings(df.sparkSession, state_partitions):
        return writer.start()


def start_non_negative_squares(
    readings: DataFrame, output_path: str, checkpoint: str, *, trigger: Trigger | None = None
) -> StreamingQuery:
    """Square readings with value >= 0 as they arrive; JSON text lines."""
    lines = render_lines(non_negative_squares(readings), ["id", "value"])
    return _start(lines, "text", output_path, checkpoint, trigger)


def start_validated_negative_squares(
    records: DataFrame,
    squares_path: str,
    rejects_path: str,
    checkpoint: str,
    *,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Validate JSON records as they arrive: squares of valid negative values to
    ``squares_path``, invalid records with their reason to ``rejects_path``, both
    as JSON lines.

    One query: each micro-batch is parsed once, kept while both outputs are
    written, and each output goes to the batch's own ``batch_id=N`` folder, which
    a replayed batch overwrites.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_integer_records(batch).select("id", "payload", "received_at", "outcome", "value")
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            squares = negative_squares(tagged.filter(F.col("outcome") == "valid"))
            write_lines(squares, f"{squares_path}/batch_id={batch_id}", ["id", "value"])
            write_lines(
                rejected_records(tagged),
                f"{rejects_path}/batch_id={batch_id}",
                ["id", "payload", "received_at", "reject_reason"],
            )
        finally:
            tagged.unpersist()

    return (
        records.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**dict(trigger or AVAILABLE_NOW))
        .start()
    )


def start_clean_feed(
    feed: DataFrame,
    target: str,
    quarantine: str,
    checkpoint: str,
    *,
    trigger: Trigger | None = None,
    copy_salts: int = 32,
    state_partitions: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Clean landed lines as they arrive. Raw three-cell lines are deduplicated
    across the whole stream in the state store; rejected lines go to
    ``quarantine``. A delivery whose header is wrong stops the query."""
    tagged = feed_ops.tag_lines(feed_cleaning.checked_lines(feed), headers_gone=True)
    # Two stateful dedups. The first is keyed by the line and a salt taken from
    # the line's position, so the copies of one line spread over ``copy_salts``
    # tasks however many there are; the second, keyed by the line alone, then
    # sees at most ``copy_salts`` copies of it.
    position = F.xxhash64("file_name", "line_no", "landed_at")
    salted = feed_ops.accepted_lines(tagged).select(
        *feed_ops.FEED_COLUMNS, F.pmod(position, F.lit(copy_salts)).alias("_salt")
    )
    distinct = salted.dropDuplicates([*feed_ops.FEED_COLUMNS, "_salt"]).drop("_salt").dropDuplicates()
    rows = feed_ops.derive(feed_ops.fill_missing(distinct)).select(
        "Column1", "Column2", "Column3", "Calculated", "Transformed", "NewColumn"
    )
    rejects = tagged.filter(F.col("reject_reason").isNotNull()).select(*feed_cleaning.QUARANTINE_COLUMNS)
    return (
        _start(rows, "parquet", target, f"{checkpoint}/rows", trigger, state_partitions),
        _start(rejects, "parquet", quarantine, f"{checkpoint}/rejects", trigger),
    )


def start_stock_report(
    inventory: DataFrame,
    products: DataFrame,
    output_path: str,
    checkpoint: str,
    *,
    trigger: Trigger | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    copy_salts: int = 32,
    state_partitions: int | None = None,
    **report_params: Any,
) -> StreamingQuery:
    """Keep the stock report current while stock rows stream in.

    The catalogue side is filtered, deduplicated and written once to the
    checkpoint folder. Stock rows are filtered and deduplicated across the
    stream; each micro-batch of new distinct rows is joined to the catalogue and
    written to ``output_path/batch_id=N``. The union of those folders is the
    report's rows (unsorted).
    """
    filter_keys = ("availability", "min_price", "categories", "cutoff")
    eligible = filters.eligible_products(products, **{k: v for k, v in report_params.items() if k in filter_keys})
    catalogue = cut_lineage(distinct_rows(eligible))
    column_params = {k: v for k, v in report_params.items() if k not in filter_keys and k != "min_stock"}
    stocked = filters.stock_above(inventory, report_params.get("min_stock", filters.MIN_STOCK)).filter(
        F.col("product_id").isNotNull()
    )
    # Two stateful dedups, as in the feed stream: copies of one row spread over
    # ``copy_salts`` tasks first. The salt may differ on a replayed batch; the
    # second dedup still emits each distinct row in the batch where it first
    # appears.
    distinct = (
        stocked.withColumn("_salt", (F.rand() * copy_salts).cast("int"))
        .dropDuplicates([*stocked.columns, "_salt"])
        .drop("_salt")
        .dropDuplicates()
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Read more than once below; each read would repeat the deduplication.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            pairs = skew_join(
                catalogue, batch, "product_id", hot=hot_keys(batch, "product_id", hot_rows), large_rows_distinct=True
            )
            report_columns(pairs, **column_params).write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = (
        distinct.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**dict(trigger or AVAILABLE_NOW))
    )
    with _state_settings(inventory.sparkSession, state_partitions):
        return writer.start()


def start_daily_record_totals(
    records: DataFrame, output_path: str, checkpoint: str, *, trigger: Trigger | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Keep the number and sum of valid records per event day and source current.

    Each micro-batch delivers the new totals of every day and source that it changed, however
    old, to its own ``batch_id=N`` folder; a replayed batch overwrites its folder.
    ``read_daily_record_totals`` gives the totals as they stand. A record that comes again (same
    id and payload) changes nothing: the state keeps an id and a digest of every record.
    """
    tagged = tag_integer_records(records).where(F.col("outcome") == "valid").select("id", "payload", "value")
    found = text_members(tagged, "payload", ("ts", "source"))
    is_time = F.col("ts").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$")
    day = F.to_date(F.try_to_timestamp(F.when(is_time, F.translate(F.col("ts"), "TZ", " "))))
    rows = found.select("id", F.sha2("payload", 256).alias("digest"), day.alias("event_day"), "source", "value")
    totals = rows.dropDuplicates(["id", "digest"]).groupBy("event_day", "source").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("value").cast("decimal(19,0)")).cast("decimal(38,0)").alias("total"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(**dict(trigger or AVAILABLE_NOW))
    with _state_settings(records.sparkSession, state_partitions):
        return writer.foreachBatch(deliver).start()


def read_daily_record_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest delivered totals: event_day, source, records, total."""
    delivered = spark.read.schema("event_day DATE, source STRING, records BIGINT, total DECIMAL(38,0), batch_id BIGINT").parquet(output_path)
    latest = F.max_by(F.struct("records", "total"), "batch_id").alias("latest")
    return delivered.groupBy("event_day", "source").agg(latest).select("event_day", "source", "latest.*")
