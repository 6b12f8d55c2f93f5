"""Declared column types of the input tables.

Jobs read their inputs through these declarations so that a file written with a
narrower type (INT instead of BIGINT, a timestamp with zone) is cast once at the
scan instead of changing the meaning of comparisons further down.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

PRODUCT_FEED = (
    "product_id BIGINT, product_name STRING, category STRING, price DOUBLE, "
    "availability STRING, brand STRING, last_updated DATE"
)
INVENTORY = "product_id BIGINT, stock_quantity BIGINT, restock_date DATE, warehouse_location STRING"
READINGS = "id BIGINT, value BIGINT, recorded_at TIMESTAMP_NTZ"
RAW_RECORDS = "id BIGINT, payload STRING, received_at TIMESTAMP_NTZ"
FEED_LINES = "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP_NTZ"
EVENTS = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
SALES = "l_quantity DOUBLE, l_extendedprice DOUBLE, l_shipdate DATE"

TABLES = {
    "product_feed": PRODUCT_FEED,
    "inventory": INVENTORY,
    "readings": READINGS,
    "raw_records": RAW_RECORDS,
    "feed_lines": FEED_LINES,
    "events": EVENTS,
    "lineitem": SALES,
}

PRODUCT_COLUMNS = ("product_id", "product_name", "category", "price", "availability", "brand", "last_updated")
INVENTORY_COLUMNS = ("product_id", "stock_quantity", "restock_date", "warehouse_location")
# The ten columns of a catalogue-to-stock pair: product columns, then the stock columns.
PAIR_COLUMNS = PRODUCT_COLUMNS + INVENTORY_COLUMNS[1:]

SQUARES = "id BIGINT, value DECIMAL(38,0)"
CLEAN_FEED = (
    "Column1 STRING, Column2 DOUBLE, Column3 STRING, Calculated DOUBLE, Transformed DOUBLE, NewColumn DOUBLE"
)
CLEAN_FEED_COLUMNS = ("Column1", "Column2", "Column3", "Calculated", "Transformed", "NewColumn")
STOCK_REPORT = (
    PRODUCT_FEED
    + ", stock_quantity BIGINT, restock_date DATE, warehouse_location STRING, "
    "stock_to_price_ratio DOUBLE, stock_level STRING, adjusted_price DOUBLE"
)


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType without a SparkSession."""
    return StructType.fromDDL(ddl)
