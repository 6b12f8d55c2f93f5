import datetime as dt
import decimal
import json
import os

import pytest
from pyspark.sql import functions as F

from feedkit.functions.numeric import exact_square
from feedkit.operators.filters import keep_negative, keep_non_negative
from feedkit.operators.records import tag_integer_records
from feedkit.plans import squares
from feedkit.sinks.text import render_lines, write_lines
from feedkit.sources.query import read_query
from feedkit.sources.tables import read_table
from tests.helpers import duckdb_rows, multiset

READINGS = "id BIGINT, value BIGINT, recorded_at TIMESTAMP_NTZ"
T = dt.datetime(2024, 1, 1)
BIG = 3037000499


def readings(spark, values):
    return spark.createDataFrame([(i, v, T) for i, v in enumerate(values)], READINGS)


def test_sign_filters_split_non_null_rows(spark):
    df = readings(spark, [-3, 0, 4, None, -(2**63), 2**63 - 1, 0])
    non_negative = [r.value for r in keep_non_negative(df).collect()]
    negative = [r.value for r in keep_negative(df).collect()]
    assert sorted(non_negative) == [0, 0, 4, 2**63 - 1]
    assert sorted(negative) == [-(2**63), -3]


def test_float_sign_filter_drops_nan(spark):
    df = spark.createDataFrame([(1, 2.5), (2, float("nan")), (3, -1.0), (4, 0.0)], "id BIGINT, value DOUBLE")
    assert [r.id for r in keep_non_negative(df).orderBy("id").collect()] == [1, 4]


@pytest.mark.parametrize(
    "value,square",
    [
        (-3, 9),
        (0, 0),
        (BIG, 9223372030926249001),
        (-(BIG + 1), 9223372037000250000),
        (94906267, 94906267**2),
        (-(2**63), 85070591730234615865843651857942052864),
        (2**63 - 1, (2**63 - 1) ** 2),
        (None, None),
    ],
)
def test_exact_square(spark, value, square):
    df = readings(spark, [value])
    row = squares.square_values(df).collect()[0]
    assert row.value == (None if square is None else decimal.Decimal(square))
    assert dict(squares.square_values(df).dtypes)["value"] == "decimal(38,0)"


def test_non_negative_squares_job_writes_json_lines_and_replaces(spark, out_dir):
    view = {"readings": readings(spark, [-3, 0, 4, None, 4, BIG + 1])}
    path = os.path.join(out_dir, "squares")
    squares.run_non_negative_squares(spark, path, tables=view)
    squares.run_non_negative_squares(spark, path, tables=view)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == sorted(
        ['{"id":1,"value":0}', '{"id":2,"value":16}', '{"id":4,"value":16}', '{"id":5,"value":9223372037000250000}']
    )


def test_dict_style_lines(spark):
    df = spark.createDataFrame([(1, 9), (None, 4), (2, None)], "id BIGINT, value BIGINT")
    got = [r.line for r in render_lines(df, style="dict").collect()]
    assert got == ["{'id': 1, 'value': 9}", "{'id': None, 'value': 4}", "{'id': 2, 'value': None}"]
    got = [r.line for r in render_lines(df).collect()]
    assert got == ['{"id":1,"value":9}', '{"id":null,"value":4}', '{"id":2,"value":null}']


def test_query_source_binds_parameters(spark):
    view = {"readings": readings(spark, [-3, 0, 4, None])}
    df = read_query(spark, "SELECT id, value FROM readings WHERE value > :low", {"low": -1}, view)
    assert sorted(r.value for r in df.collect()) == [0, 4]
    assert df.dtypes == [("id", "bigint"), ("value", "bigint")]


def test_sink_errors_reach_the_caller(spark, out_dir):
    df = readings(spark, [1]).withColumn("value", F.raise_error(F.lit("broken input")).cast("bigint"))
    with pytest.raises(Exception, match="broken input"):
        write_lines(df, os.path.join(out_dir, "x"), ["id", "value"])


def test_validated_negative_squares_job(spark, out_dir):
    payloads = ['{"value": -3}', '{"value": 0}', '{"value": 4}', '{"value": 2.5}', '{"value": -3.0}', '{"value": null}',
                '{"value": "-3"}', '{"value": true}', "{}", "{bad", '{"value": -3037000499}']
    df = spark.createDataFrame([(i, p, T) for i, p in enumerate(payloads)], "id BIGINT, payload STRING, received_at TIMESTAMP_NTZ")
    sq, rj = os.path.join(out_dir, "sq"), os.path.join(out_dir, "rj")
    run = squares.run_validated_squares(tag_integer_records(df), sq, rj)
    assert run.counts == {"written": 2, "rejected": 7, "dropped": 2}
    assert sorted(r.value for r in spark.read.text(sq).collect()) == sorted(
        ['{"id":0,"value":9}', '{"id":10,"value":9223372030926249001}']
    )
    rejects = {json.loads(r.value)["id"]: json.loads(r.value) for r in spark.read.text(rj).collect()}
    assert {k: v["reject_reason"] for k, v in rejects.items()} == {
        3: "not_integer", 4: "not_integer", 5: "null_value", 6: "not_integer", 7: "not_integer", 8: "missing_field", 9: "malformed"
    }
    assert rejects[9]["payload"] == "{bad" and rejects[9]["received_at"].startswith("2024-01-01")


def test_typed_validated_squares_reject_only_nulls(spark, out_dir):
    df = squares.tag_typed_records(readings(spark, [-3, 0, None, -1]))
    run = squares.run_validated_squares(
        df, os.path.join(out_dir, "s"), os.path.join(out_dir, "r"), reject_columns=("id", "value", "recorded_at")
    )
    assert run.counts == {"written": 2, "rejected": 1, "dropped": 1}
    rej = [json.loads(r.value) for r in spark.read.text(os.path.join(out_dir, "r")).collect()]
    assert rej == [{"id": 2, "value": None, "recorded_at": "2024-01-01T00:00:00.000000", "reject_reason": "null_value"}]


def test_signed_squares_agree_with_non_negative_job(spark, tables_dir):
    df = read_table(spark, tables_dir, "readings")
    signed = squares.signed_squares(df)
    non_neg = signed.filter(F.col("sign_class") == "non_negative").select("id", "value")
    assert multiset(non_neg.collect()) == multiset(squares.non_negative_squares(df).collect())
    assert signed.count() == df.filter(F.col("value").isNotNull()).count()


@pytest.mark.parametrize(
    "build,sql",
    [
        (lambda df: keep_non_negative(df), squares.KEEP_NON_NEGATIVE_SQL),
        (lambda df: keep_negative(df), squares.KEEP_NEGATIVE_SQL),
        (lambda df: squares.square_values(df), squares.SQUARE_VALUES_SQL),
        (lambda df: squares.non_negative_squares(df), squares.NON_NEGATIVE_SQUARES_SQL),
        (lambda df: squares.signed_squares(df), squares.SIGNED_SQUARES_SQL),
        (lambda df: render_lines(df, ["id", "value"]), squares.JSON_LINES_SQL),
        (lambda df: render_lines(df, ["id", "value"], style="dict"), squares.DICT_LINES_SQL),
    ],
)
def test_typed_steps_match_sql(spark, tables_dir, build, sql):
    df = read_table(spark, tables_dir, "readings")
    assert multiset(build(df).collect()) == multiset(duckdb_rows(tables_dir, sql))


def test_square_jobs_are_one_stage_without_shuffle(spark, tables_dir):
    from tests.helpers import plan_text

    text = plan_text(squares.non_negative_squares(read_table(spark, tables_dir, "readings")))
    assert "Exchange" not in text and "Python" not in text
    assert "GreaterThanOrEqual(value,0)" in text


def test_exact_square_of_a_column_expression(spark):
    df = readings(spark, [-7])
    assert df.select(exact_square(F.col("value") - 1).alias("v")).first().v == 64


def test_validated_job_on_another_member(spark, out_dir):
    df = spark.createDataFrame(
        [(1, '{"qty": -4}', T), (2, '{"qty": 3}', T), (3, '{"value": -1}', T)],
        "id BIGINT, payload STRING, received_at TIMESTAMP_NTZ",
    )
    run = squares.run_validated_negative_squares(
        spark, os.path.join(out_dir, "s"), os.path.join(out_dir, "r"), tables={"raw_records": df}, field_name="qty"
    )
    assert run.counts == {"written": 1, "rejected": 1, "dropped": 1}
    assert [r.value for r in spark.read.text(os.path.join(out_dir, "s")).collect()] == ['{"id":1,"value":16}']
