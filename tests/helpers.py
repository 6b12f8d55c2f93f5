import collections
import contextlib
import io
import decimal
import math

import duckdb

TABLES = ("product_feed", "inventory", "readings", "raw_records", "feed_lines", "events", "lineitem")


def normalise(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def multiset(rows):
    return collections.Counter(tuple(normalise(v) for v in row) for row in rows)


def duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def plan_text(df):
    """The formatted physical plan, as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
