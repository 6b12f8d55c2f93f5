"""Every job as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding one Parquet file per input table
(``product_feed``, ``inventory``, ``readings``, ``raw_records``,
``feed_lines``, ``events``, ``lineitem``). Jobs that write (text folders, append targets, streaming
sinks) write to a new folder under the session's shared checkpoint folder and
return what they wrote, read back, so the result shows what a downstream reader
sees.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit import schemas
from feedkit.functions.render import positional_values
from feedkit.operators import feed as feed_ops
from feedkit.operators import filters
from feedkit.operators.records import outcome_counts, rejected_records as reject_rows, tag_integer_records
from feedkit.operators.records import valid_records as valid_rows
from feedkit.operators.partitioning import session_slots, spread
from feedkit.operators.samples import group_samples
from feedkit.operators.transform import chain, flat_map
from feedkit.plans import catalogue, name_variants, offers, price_summaries, redeliveries, squares
from feedkit.plans import stock_transfers, table_profile as profiles, visits
from feedkit.plans import feed_calendar as calendar
from feedkit.plans import stock_report as report
from feedkit.session import fresh_folder
from feedkit.sinks.text import write_lines
from feedkit.sources.query import DEFAULT_READINGS_QUERY, read_query
from feedkit.sources.tables import read_table, read_table_stream
from feedkit.streaming import jobs as streams


def _state_tasks(spark: SparkSession) -> int:
    """State partitions for the streaming jobs: one per task slot of the session."""
    return session_slots(spark)


def _read_squares(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SQUARES).json(path)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


# --- stock report ---------------------------------------------------------------


def stock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock report with its default filters, sorted by tier text and adjusted price."""
    return report.stock_report(read_table(spark, tables_dir, "product_feed"), read_table(spark, tables_dir, "inventory"))


def eligible_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows that pass the report's filter, repeats kept."""
    return filters.eligible_products(read_table(spark, tables_dir, "product_feed"))


def product_inventory_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue row paired with every stock row of the same product."""
    return report.product_inventory_join(
        read_table(spark, tables_dir, "product_feed"), read_table(spark, tables_dir, "inventory")
    )


def distinct_stock_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct catalogue-to-stock pair once."""
    return report.distinct_stock_rows(
        read_table(spark, tables_dir, "product_feed"), read_table(spark, tables_dir, "inventory")
    )


def stock_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock row with its High, Medium or Low tier."""
    return report.stock_levels(read_table(spark, tables_dir, "inventory"))


def price_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratio and marked-up price for every catalogue-to-stock pair."""
    return report.price_metrics(read_table(spark, tables_dir, "product_feed"), read_table(spark, tables_dir, "inventory"))


def warehouse_stock_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows, products and units per warehouse and tier."""
    return report.warehouse_stock_summary(read_table(spark, tables_dir, "inventory"))


def catalogue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the catalogue's versions in a new target, in two instalments of which the
    second repeats the first; read their dated history back."""
    products, target = read_table(spark, tables_dir, "product_feed"), fresh_folder(spark, "catalogue_history")
    catalogue.extend_catalogue(products.where("last_updated IS NOT NULL"), target)
    catalogue.extend_catalogue(products, target)
    return catalogue.read_catalogue_history(spark, target)


def catalogue_stock_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose catalogue entry and stock disagree."""
    return catalogue.catalogue_stock_mismatches(
        read_table(spark, tables_dir, "product_feed"), read_table(spark, tables_dir, "inventory")
    )


def stock_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock on hand at current prices, per warehouse and category."""
    return catalogue.stock_valuation(
        read_table(spark, tables_dir, "product_feed"), read_table(spark, tables_dir, "inventory")
    )


def restock_day_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock row with the catalogue offer that held on its restock day."""
    return offers.restock_day_offers(read_table(spark, tables_dir, "inventory"), read_table(spark, tables_dir, "product_feed"))


def stock_value_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by the value of their stock, with the running share of the total."""
    return offers.stock_value_shares(read_table(spark, tables_dir, "inventory"), read_table(spark, tables_dir, "product_feed"))


def category_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 catalogue rows of each category, for checks by hand."""
    return group_samples(read_table(spark, tables_dir, "product_feed"), ["category"], 100)


def stock_report_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report as JSON lines (the folder is replaced) and read it back."""
    out = fresh_folder(spark, "stock_report_json")
    rows = report.stock_report(
        read_table(spark, tables_dir, "product_feed"), read_table(spark, tables_dir, "inventory"), ordered=False
    )
    write_lines(rows, out)
    return spark.read.schema(schemas.STOCK_REPORT).json(out)


def stream_stock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream stock rows against the catalogue until all have been read."""
    out = fresh_folder(spark, "stream_stock_report")
    query = streams.start_stock_report(
        read_table_stream(spark, tables_dir, "inventory"),
        read_table(spark, tables_dir, "product_feed"),
        out,
        fresh_folder(spark, "stream_stock_report_checkpoint"),
        state_partitions=_state_tasks(spark),
    )
    query.awaitTermination()
    return spark.read.schema(schemas.STOCK_REPORT).parquet(out).select(*schemas.struct(schemas.STOCK_REPORT).names)


# --- readings: typed squares ----------------------------------------------------


def _readings_view(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {"readings": read_table(spark, tables_dir, "readings")}


def query_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the default readings query, run over the registered table."""
    return read_query(spark, DEFAULT_READINGS_QUERY, tables=_readings_view(spark, tables_dir))


def keep_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a value of zero or above."""
    return filters.keep_non_negative(read_table(spark, tables_dir, "readings"))


def keep_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a value below zero."""
    return filters.keep_negative(read_table(spark, tables_dir, "readings"))


def square_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with the value replaced by its exact square."""
    return squares.square_values(read_table(spark, tables_dir, "readings"))


def non_negative_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write exact squares of non-negative readings as JSON lines; read them back."""
    out = fresh_folder(spark, "non_negative_squares")
    squares.run_non_negative_squares(spark, out, tables=_readings_view(spark, tables_dir))
    return _read_squares(spark, out)


def non_negative_squares_dict_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write exact squares of non-negative readings in dictionary notation; read the lines back."""
    out = fresh_folder(spark, "non_negative_squares_dict")
    squares.run_non_negative_squares(spark, out, tables=_readings_view(spark, tables_dir), style="dict")
    return _read_lines(spark, out)


def records_to_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every reading as a JSON line; read the lines back."""
    out = fresh_folder(spark, "records_json_lines")
    write_lines(read_table(spark, tables_dir, "readings"), out, ["id", "value"])
    return _read_lines(spark, out)


def records_to_dict_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every reading in dictionary notation; read the lines back."""
    out = fresh_folder(spark, "records_dict_text")
    write_lines(read_table(spark, tables_dir, "readings"), out, ["id", "value"], style="dict")
    return _read_lines(spark, out)


def signed_square_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the non-negative and negative squares to two folders; read both back."""
    tagged = squares.signed_squares(read_table(spark, tables_dir, "readings"))
    parts = []
    for sign in (squares.NON_NEGATIVE, squares.NEGATIVE):
        out = fresh_folder(spark, f"signed_squares_{sign}")
        write_lines(tagged.filter(F.col("sign_class") == sign), out, ["id", "value"])
        parts.append(_read_squares(spark, out).withColumn("sign_class", F.lit(sign)))
    return parts[0].unionByName(parts[1])


def validated_negative_squares_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated negative-squares job on typed readings, where NULL is the only reject."""
    tagged = squares.tag_typed_records(read_table(spark, tables_dir, "readings"))
    run = squares.run_validated_squares(
        tagged,
        fresh_folder(spark, "typed_negative_squares"),
        fresh_folder(spark, "typed_negative_rejects"),
        reject_columns=("id", "value", "recorded_at"),
    )
    return _read_squares(spark, run.squares_path)


def _square_non_negative(record: dict[str, Any]) -> Iterator[dict[str, Any]]:
    """Keep a reading at or above zero and yield it squared."""
    v = record["value"]
    if v is not None and v >= 0:
        yield {"id": record["id"], "value": Decimal(v * v)}


def per_record_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's Python generator over every reading (here: non-negative squares)."""
    return flat_map(read_table(spark, tables_dir, "readings"), _square_non_negative, schemas.SQUARES)


def chained_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings through a caller-chosen chain: keep non-negative, then square."""
    return chain(
        read_table(spark, tables_dir, "readings"),
        [(filters.keep_non_negative, {"name": "value"}), (squares.square_values, {"name": "value"})],
    )


def stream_non_negative_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Square non-negative readings as a stream until all have arrived; read the lines back."""
    out = fresh_folder(spark, "stream_non_negative_squares")
    query = streams.start_non_negative_squares(
        read_table_stream(spark, tables_dir, "readings"),
        out,
        fresh_folder(spark, "stream_non_negative_squares_checkpoint"),
    )
    query.awaitTermination()
    return _read_lines(spark, out).select(F.from_json("line", schemas.SQUARES).alias("r")).select("r.*")


# --- raw records: validated squares ---------------------------------------------


def _tagged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_integer_records(spread(read_table(spark, tables_dir, "raw_records")))


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose value member is a 64-bit integer literal, with that value."""
    return valid_rows(_tagged_records(spark, tables_dir))


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that fail the integer check, with the first failing rule."""
    return reject_rows(_tagged_records(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records per validation outcome, zeros included."""
    return outcome_counts(_tagged_records(spark, tables_dir))


def _validated(spark: SparkSession, tables_dir: str, keep: str) -> DataFrame:
    run = squares.run_validated_negative_squares(
        spark,
        fresh_folder(spark, f"validated_{keep}_squares"),
        fresh_folder(spark, f"validated_{keep}_rejects"),
        tables={"raw_records": spread(read_table(spark, tables_dir, "raw_records"))},
        keep=keep,
    )
    return _read_squares(spark, run.squares_path)


def validated_negative_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate raw records, write squares of valid negative values and the rejects; read the squares back."""
    return _validated(spark, tables_dir, squares.NEGATIVE)


def validated_non_negative_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate raw records, write squares of valid values at or above zero and the rejects; read the squares back."""
    return _validated(spark, tables_dir, squares.NON_NEGATIVE)


def stream_validated_negative_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated negative-squares job as a stream; read the squares back."""
    out = fresh_folder(spark, "stream_validated_squares")
    streams.start_validated_negative_squares(
        read_table_stream(spark, tables_dir, "raw_records"),
        out,
        fresh_folder(spark, "stream_validated_rejects"),
        fresh_folder(spark, "stream_validated_checkpoint"),
    ).awaitTermination()
    return _read_lines(spark, out).select(F.from_json("line", schemas.SQUARES).alias("r")).select("r.*")


# --- feed lines -------------------------------------------------------------------


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed data line with its three raw cells and field count."""
    return feed_ops.split_lines(_feed(spark, tables_dir), keep=("file_name", "line_no", "landed_at"))


def feed_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery's header line with its trimmed names and whether they are right."""
    return feed_ops.header_check(_feed(spark, tables_dir))


def feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw three-cell feed line once."""
    return feed_ops.raw_triples(_feed(spark, tables_dir))


def feed_numeric_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed number column of every feed line with at most three fields."""
    return feed_ops.numeric_cast(_feed(spark, tables_dir))


def feed_fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted feed lines with the number cast and gaps filled."""
    return feed_ops.filled_lines(_feed(spark, tables_dir))


def feed_derived_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled feed lines with Calculated, Transformed and NewColumn."""
    return feed_ops.derive(feed_ops.filled_lines(_feed(spark, tables_dir)))


def feed_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed lines per delivery and reason."""
    return feed_ops.reject_counts(_feed(spark, tables_dir))


def feed_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One load-report row per feed delivery."""
    return feed_ops.delivery_report(_feed(spark, tables_dir))


def feed_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed, late or again for every business day."""
    return calendar.feed_calendar(_feed(spark, tables_dir))


def feed_redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines kept, added and removed by each repeated delivery of a file; the changed lines are written."""
    return redeliveries.run_redelivery_changes(spark, _feed(spark, tables_dir), fresh_folder(spark, "redelivery_changes"))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, variety and dominating values of every column of the raw tables."""
    return profiles.table_profile({name: read_table(spark, tables_dir, name) for name in profiles.RAW_TABLES})


def stock_transfer_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units to move from warehouses with plenty of a product to those that run low."""
    return stock_transfers.stock_transfer_plan(read_table(spark, tables_dir, "inventory"))


def misspelt_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of product names that are one or two edits apart."""
    return name_variants.misspelt_names(read_table(spark, tables_dir, "product_feed"))


def clean_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that cannot be cleaned, with where they came from and why."""
    return feed_ops.rejects(_feed(spark, tables_dir))


def stream_clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the feed as a stream, deduplicating across all batches; read the target back."""
    target = fresh_folder(spark, "stream_clean_feed")
    for q in streams.start_clean_feed(
        read_table_stream(spark, tables_dir, "feed_lines"),
        target,
        fresh_folder(spark, "stream_clean_feed_rejects"),
        fresh_folder(spark, "stream_clean_feed_checkpoint"),
        state_partitions=_state_tasks(spark),
    ):
        q.awaitTermination()
    return spark.read.schema(schemas.CLEAN_FEED).parquet(target)


# --- users and sales ----------------------------------------------------------------


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits: events without a pause of more than 30 minutes."""
    return visits.user_sessions(read_table(spark, tables_dir, "events"))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each user got from viewing through clicking to buying within a day."""
    return visits.purchase_funnel(read_table(spark, tables_dir, "events"))


def sales_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily price summaries, then read monthly quantiles from them."""
    target = fresh_folder(spark, "daily_prices")
    price_summaries.add_daily_prices(read_table(spark, tables_dir, "lineitem"), target)
    return price_summaries.price_quantiles(spark, target, F.trunc("day", "month"), "month")


def stream_daily_record_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw records into daily totals per source until all have been read."""
    out = fresh_folder(spark, "daily_record_totals")
    streams.start_daily_record_totals(
        read_table_stream(spark, tables_dir, "raw_records"),
        out,
        fresh_folder(spark, "daily_record_totals_checkpoint"),
        state_partitions=_state_tasks(spark),
    ).awaitTermination()
    return streams.read_daily_record_totals(spark, out)
