import collections
import datetime as dt
import os

import pytest

from feedkit import schemas
from feedkit.operators import feed as ops
from feedkit.sources.tables import read_table
from tests.helpers import duckdb_rows, multiset

LANDED = dt.datetime(2024, 1, 2, 3, 0)
HEADER = " Column1 , Column2 ,Column3"
LINES = ["a,2,x", "a,2,x", "a,2.0,x", "b,,y", "c,-1.5", "d, 3 ,", "e,+2,z\r", "f,.55,z", "g,2e0,z", ""]


def feed(spark, lines, header=HEADER, name="in/2024/01/02/f.csv", landed=LANDED):
    rows = [(name, 1, header, landed)] + [(name, i + 2, line, landed) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.FEED_LINES)


@pytest.mark.parametrize(
    "header,ok",
    [(HEADER, True), ("Column1,\tColumn2,Column3\r", True), ("Column1 ,Column2, Column3 ", True),
     ("column1,Column2,Column3", False), ("Column1,Column2", False), ("Column1,Column1,Column3", False),
     ("Column1,Column2,Column3,", False)],
)
def test_header_check(spark, header, ok):
    rows = ops.header_check(feed(spark, ["a,1,x"], header=header)).collect()
    assert [(r.header, r.ok) for r in rows] == [(header, ok)]


def test_dedup_is_idempotent_and_independent_of_partitioning(spark, tables_dir):
    df = read_table(spark, tables_dir, "feed_lines")
    once = ops.raw_triples(df)
    assert multiset(once.collect()) == multiset(once.distinct().collect())
    assert multiset(ops.raw_triples(df.repartition(13)).collect()) == multiset(once.collect())


def test_scan_keeps_text_exactly(spark):
    rows = ops.split_lines(feed(spark, [" a ,1,x\r", "", "a,b"]), keep=("line_no",)).collect()
    assert [(r.Column1, r.Column2, r.Column3, r.n_fields) for r in rows] == [
        (" a ", "1", "x", 3), ("", None, None, 1), ("a", "b", None, 2)
    ]


def test_one_carriage_return_is_dropped(spark):
    rows = ops.split_lines(feed(spark, ["a,1,x\r\r"]), keep=("line_no",)).collect()
    assert rows[0].Column3 == "x\r"


def test_numeric_cast_status(spark):
    df = feed(spark, ["a", "a,", "a, ", "a,2", "a, +2 ", "a,.55", "a,2e0", "a,-3.25", "a,n/a", "a,1d"])
    got = [(r.raw, r.number, r.status) for r in ops.numeric_cast(df).orderBy("line_no").collect()]
    assert got == [
        (None, None, "blank"), ("", None, "blank"), (" ", None, "blank"), ("2", 2.0, "number"),
        (" +2 ", 2.0, "number"), (".55", 0.55, "number"), ("2e0", 2.0, "number"), ("-3.25", -3.25, "number"),
        ("n/a", None, "not_numeric"), ("1d", None, "not_numeric"),
    ]


@pytest.mark.parametrize(
    "build,sql",
    [
        (lambda f: ops.split_lines(f, keep=("file_name", "line_no", "landed_at")), ops.FEED_SCAN_SQL),
        (ops.raw_triples, ops.FEED_DEDUP_SQL),
        (ops.numeric_cast, ops.FEED_NUMERIC_CAST_SQL),
        (ops.filled_lines, ops.FEED_FILL_MISSING_SQL),
        (lambda f: ops.derive(ops.filled_lines(f)), ops.FEED_DERIVED_COLUMNS_SQL),
        (ops.rejects, ops.CLEAN_FEED_REJECTS_SQL),
        (ops.reject_counts, ops.FEED_REJECT_COUNTS_SQL),
        (ops.header_check, ops.FEED_HEADER_CHECK_SQL),
    ],
)
def test_feed_steps_match_sql(spark, tables_dir, build, sql):
    df = read_table(spark, tables_dir, "feed_lines")
    assert multiset(build(df).collect()) == multiset(duckdb_rows(tables_dir, sql))


def test_quoted_split_option(spark):
    from feedkit.functions.text import split_fields

    df = spark.createDataFrame([('"f,g",4,z',), ('a,"say ""hi""",',), ("a,b,c",)], "line STRING")
    got = [r.p for r in df.select(split_fields("line", quoted=True).alias("p")).collect()]
    assert got == [["f,g", "4", "z"], ["a", 'say "hi"', ""], ["a", "b", "c"]]
    plain = [r.p for r in df.select(split_fields("line").alias("p")).collect()]
    assert plain[0] == ['"f', 'g"', "4", "z"]


def test_trim_headers(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` Column1 ` INT, `Column2\t` INT, Column3 INT")
    assert ops.trim_headers(df).columns == ["Column1", "Column2", "Column3"]
    clash = spark.createDataFrame([(1, 2)], "` a` INT, `a ` INT")
    with pytest.raises(ValueError, match="collide"):
        ops.trim_headers(clash)


def test_delivery_report(spark):
    df = feed(spark, ["a,1,x", "a,1,x", "a,1.0,x", "e,abc,z", '"f,g",4,z', ""]).unionByName(
        feed(spark, ["b,2,y"], header="A,B,C", landed=LANDED + dt.timedelta(days=1))
    )
    got = {r.landed_at: r for r in ops.delivery_report(df).collect()}
    first, second = got[LANDED], got[LANDED + dt.timedelta(days=1)]
    assert (first.header_ok, first.data_lines, first.accepted_lines, first.too_many_fields, first.not_numeric,
            first.distinct_accepted) == (True, 6, 4, 1, 1, 3)
    assert (second.header_ok, second.data_lines, second.accepted_lines) == (False, 1, 1)


def test_delivery_report_matches_sql(spark, tables_dir):
    df = read_table(spark, tables_dir, "feed_lines")
    assert multiset(ops.delivery_report(df).collect()) == multiset(duckdb_rows(tables_dir, ops.DELIVERY_REPORT_SQL))


def test_validate_integer_splits_records(spark):
    from feedkit.operators.records import validate_integer

    df = spark.createDataFrame(
        [(1, '{"value": -2}', LANDED), (2, '{"value": "x"}', LANDED)], "id BIGINT, payload STRING, received_at TIMESTAMP_NTZ"
    )
    valid, rejects = validate_integer(df)
    assert [(r.id, r.value) for r in valid.collect()] == [(1, -2)]
    assert [(r.id, r.payload, r.reject_reason) for r in rejects.collect()] == [(2, '{"value": "x"}', "not_integer")]
