import datetime as dt
import json
import os

from pyspark.sql import functions as F

from feedkit import schemas
from feedkit.operators.records import rejected_records, tag_integer_records
from feedkit.plans import squares
from feedkit.plans import stock_report as report
from feedkit.sources.tables import read_table_stream
from feedkit.streaming import jobs as streams
from tests.helpers import multiset

T = dt.datetime(2024, 1, 1)


def land(df, folder, n):
    """Write ``df`` as ``n`` files, one after another, into ``folder``."""
    parts = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(n))).cache()
    for i in range(n):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    parts.unpersist()


def stream(spark, folder, ddl):
    return spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1).parquet(folder)


def read_json_lines(spark, path, ddl):
    return spark.read.text(path).select(F.from_json("value", ddl).alias("r")).select("r.*")


def test_non_negative_squares_restart_writes_each_row_once(spark, out_dir):
    values = [-3, 0, 4, None, 4, 3037000500, -(2**63), 2**63 - 1, 7, 7, 0, -1]
    df = spark.createDataFrame([(i % 5, v, T) for i, v in enumerate(values)], schemas.READINGS)
    landing, out, ckpt = (os.path.join(out_dir, d) for d in ("in", "out", "ckpt"))
    land(df.limit(6), landing, 2)
    streams.start_non_negative_squares(stream(spark, landing, schemas.READINGS), out, ckpt).awaitTermination()
    # more rows land after the stop; the restarted query takes only those
    land(spark.createDataFrame(df.collect()[6:], schemas.READINGS), landing, 3)
    streams.start_non_negative_squares(stream(spark, landing, schemas.READINGS), out, ckpt).awaitTermination()
    streams.start_non_negative_squares(stream(spark, landing, schemas.READINGS), out, ckpt).awaitTermination()
    got = read_json_lines(spark, out, schemas.SQUARES)
    assert multiset(got.collect()) == multiset(squares.non_negative_squares(df).collect())


def test_validated_negative_squares_stream(spark, out_dir):
    payloads = ['{"value": -3}', '{"value": 0}', '{"value": "-3"}', "{bad", None, '{"value": -3}', '{"value": null}', "{}"]
    df = spark.createDataFrame([(i, p, T) for i, p in enumerate(payloads)], schemas.RAW_RECORDS)
    landing, sq, rj, ckpt = (os.path.join(out_dir, d) for d in ("in", "sq", "rj", "ckpt"))
    land(df.limit(4), landing, 2)
    streams.start_validated_negative_squares(stream(spark, landing, schemas.RAW_RECORDS), sq, rj, ckpt).awaitTermination()
    # the rest lands after a stop; the restarted query takes only the new files
    land(spark.createDataFrame(df.collect()[4:], schemas.RAW_RECORDS), landing, 2)
    streams.start_validated_negative_squares(stream(spark, landing, schemas.RAW_RECORDS), sq, rj, ckpt).awaitTermination()
    streams.start_validated_negative_squares(stream(spark, landing, schemas.RAW_RECORDS), sq, rj, ckpt).awaitTermination()
    assert sorted((r.id, int(r.value)) for r in read_json_lines(spark, sq, schemas.SQUARES).collect()) == [(0, 9), (5, 9)]
    rejects = [json.loads(r.value) for r in spark.read.text(rj).collect()]
    expected = rejected_records(tag_integer_records(df)).collect()
    assert sorted((r["id"], r["reject_reason"]) for r in rejects) == sorted((r.id, r.reject_reason) for r in expected)


def test_stock_report_stream_has_no_repeats_across_batches(spark, out_dir):
    D = dt.date
    products = spark.createDataFrame(
        [(1, "p", "Toys", 20.0, "in stock", "b", D(2024, 2, 1)), (2, "q", "Clothing", 5.0, "in stock", "b", D(2024, 2, 1))],
        schemas.PRODUCT_FEED,
    )
    stock = [(1, 50, D(2024, 3, 1), "WH-1")] * 4 + [(1, 120, None, "WH-2"), (2, 31, None, "WH-1"), (3, 60, None, "WH-1")]
    inventory = spark.createDataFrame(stock + [(2, 31, None, "WH-1")], schemas.INVENTORY)
    landing, out, ckpt = (os.path.join(out_dir, d) for d in ("in", "out", "ckpt"))
    land(inventory, landing, 3)
    streams.start_stock_report(
        stream(spark, landing, schemas.INVENTORY), products, out, ckpt, hot_rows=1
    ).awaitTermination()
    # after a stop, more rows land: repeats of reported rows and one new row
    later = spark.createDataFrame([(1, 50, D(2024, 3, 1), "WH-1"), (2, 40, None, "WH-3")], schemas.INVENTORY)
    land(later, landing, 2)
    streams.start_stock_report(
        stream(spark, landing, schemas.INVENTORY), products, out, ckpt, hot_rows=1
    ).awaitTermination()
    got = spark.read.parquet(out).drop("batch_id")
    everything = inventory.unionByName(later)
    assert multiset(got.collect()) == multiset(report.stock_report(products, everything, ordered=False).collect())


def test_clean_feed_stream_spreads_a_hot_copy_group(spark, out_dir):
    name = "in/2024/01/03/g.csv"
    lines = [" Column1 , Column2 ,Column3"] + ["hot,1,x"] * 300 + ["cold,2,y"]
    df = spark.createDataFrame([(name, i + 1, line, T) for i, line in enumerate(lines)], schemas.FEED_LINES)
    landing, target, quarantine, ckpt = (os.path.join(out_dir, d) for d in ("in", "t", "q", "ckpt"))
    land(df, landing, 2)
    rows_query, rejects_query = streams.start_clean_feed(
        stream(spark, landing, schemas.FEED_LINES), target, quarantine, ckpt, copy_salts=8
    )
    rows_query.awaitTermination()
    rejects_query.awaitTermination()
    assert sorted(r.Column1 for r in spark.read.parquet(target).collect()) == ["cold", "hot"]
    # the line is deduplicated twice: by (line, salt), then by line
    assert len(rows_query.lastProgress["stateOperators"]) == 2


def test_state_partitions_are_set_for_the_query_only(spark, out_dir):
    df = spark.createDataFrame([("n", 1, "Column1,Column2,Column3", T), ("n", 2, "a,1,x", T)], schemas.FEED_LINES)
    landing, target, quarantine, ckpt = (os.path.join(out_dir, d) for d in ("in", "t", "q", "ckpt"))
    land(df, landing, 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows_query, rejects_query = streams.start_clean_feed(
        stream(spark, landing, schemas.FEED_LINES), target, quarantine, ckpt, state_partitions=3
    )
    rows_query.awaitTermination()
    rejects_query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert rows_query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3


def test_small_files_share_a_batch(spark, out_dir):
    df = spark.createDataFrame([(i, i, T) for i in range(40)], schemas.READINGS)
    land(df, f"{out_dir}/readings.parquet", 5)
    query = streams.start_non_negative_squares(read_table_stream(spark, out_dir, "readings"), f"{out_dir}/out", f"{out_dir}/ckpt")
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [40]


def test_state_is_kept_on_disk(spark, out_dir):
    rows = [(1, '{"value": 3}', T), (1, '{"value": 3}', T), (2, '{"value": 4}', T)]
    land(spark.createDataFrame(rows, schemas.RAW_RECORDS), f"{out_dir}/in", 1)
    before = spark.conf.get(streams.STATE_PROVIDER, None)
    query = streams.start_daily_record_totals(stream(spark, f"{out_dir}/in", schemas.RAW_RECORDS), f"{out_dir}/out", f"{out_dir}/ckpt")
    query.awaitTermination()
    assert spark.conf.get(streams.STATE_PROVIDER, None) == before
    assert all("rocksdbPutCount" in s["customMetrics"] for s in query.lastProgress["stateOperators"])
    assert [(r.records, int(r.total)) for r in streams.read_daily_record_totals(spark, f"{out_dir}/out").collect()] == [(2, 7)]
