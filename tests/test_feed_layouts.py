"""Results don't depend on how a table or a file is laid out in storage."""

import datetime as dt
import os

import pytest

from feedkit import queries, schemas
from feedkit.functions.text import feed_number_status
from feedkit.sources.files import read_landed_lines
from tests.helpers import multiset, plan_text

T = dt.datetime(2024, 5, 1, 3, 2, 1, 123456)


def test_landed_lines_of_a_file_in_several_splits(spark, out_dir):
    text = [f"line {i}" for i in range(20_000)]
    with open(os.path.join(out_dir, "f.csv"), "w") as file:
        file.write("\n".join(text))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_landed_lines(spark, out_dir)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "70000")
        assert [r.line for r in lines.orderBy("line_no").collect()] == text
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert "Scan text" not in plan_text(lines)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_a_final_line_end_character_is_not_part_of_a_number(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("2\u0085",), ("2\u2028",), ("2 \n",)], "c STRING")
        assert [r[0] for r in df.select(feed_number_status("c")).collect()] == ["not_numeric", "not_numeric", "number"]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_rejects_keep_microseconds(spark, out_dir):
    from feedkit.operators.records import rejected_records, tag_integer_records
    from feedkit.plans.squares import run_validated_squares

    records = spark.createDataFrame([(1, "{}", T), (2, None, T)], schemas.RAW_RECORDS)
    run_validated_squares(tag_integer_records(records), f"{out_dir}/s", f"{out_dir}/r")
    expected = rejected_records(tag_integer_records(records))
    assert multiset(spark.read.schema(expected.schema).json(f"{out_dir}/r").collect()) == multiset(expected.collect())
