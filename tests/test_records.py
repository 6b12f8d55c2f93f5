import datetime as dt

import pytest

from feedkit.functions import json_member
from feedkit.functions.json_member import OUTCOMES, classify_text
from feedkit.operators import records
from feedkit.sources.tables import read_table
from tests.helpers import duckdb_rows, multiset

# Each payload with the outcome and value the check must give.
CASES = [
    ('{"value": -3}', "valid", -3),
    ('{"value":0}', "valid", 0),
    ('{"value": -0}', "valid", 0),
    ('{"ts": "2024-01-01T00:00:00Z", "value": 7, "note": "x"}', "valid", 7),
    ('  {"value": 9223372036854775807}  ', "valid", 9223372036854775807),
    ('{"value": -9223372036854775808}', "valid", -9223372036854775808),
    ('{"value": 9223372036854775808}', "not_integer", None),
    ('{"value": -9223372036854775809}', "not_integer", None),
    ('{"value": 123456789012345678901234567890}', "not_integer", None),
    ('{"value": "-3"}', "not_integer", None),
    ('{"value": -3.0}', "not_integer", None),
    ('{"value": 5.0}', "not_integer", None),
    ('{"value": 12e2}', "not_integer", None),
    ('{"value": true}', "not_integer", None),
    ('{"value": false}', "not_integer", None),
    ('{"value": {"value": 1}}', "not_integer", None),
    ('{"value": [1], "ts": "x"}', "not_integer", None),
    ('{"value": null}', "null_value", None),
    ("{}", "missing_field", None),
    ('{"Value": 3}', "missing_field", None),
    ('{"note": {"value": 1}}', "missing_field", None),
    (None, "malformed", None),
    ("", "malformed", None),
    ("   ", "malformed", None),
    ("null", "malformed", None),
    ("[1, 2]", "malformed", None),
    ('"value"', "malformed", None),
    ("5", "malformed", None),
    ("value=-647", "malformed", None),
    ("{bad", "malformed", None),
    ('{"value": 110, "ts": ', "malformed", None),
    ('{"value": NaN}', "malformed", None),
    ('{"value": 007}', "malformed", None),
    ("{'value': 1}", "malformed", None),
    ('{"value": 1,}', "malformed", None),
    # strict JSON: text after the object, and a repeated checked member
    ('{"value": 1} x', "malformed", None),
    ('{"value": 1}{}', "malformed", None),
    ('{"value": 1},{}', "malformed", None),
    ('{"value": 1, "n": "{"}}', "malformed", None),
    ('{"value": 1, "value": 2}', "malformed", None),
    # a repeated member other than the checked one does not matter
    ('{"a": 1, "a": 2, "value": 3}', "valid", 3),
    ('\n\t{"a": 1, "a": 2, "value": 3}\r\n', "valid", 3),
    ('{"a": 1, "a": 2, "value": "3"}', "not_integer", None),
    ('{"a": 1, "a": 2}', "missing_field", None),
    ('{"val\\u0075e": 4}', "valid", 4),
    ('{"note": "} x {", "value": -5}', "valid", -5),
    ('{"note": "temp\\u00e9rature \\u2713", "value": 2}', "valid", 2),
]


@pytest.mark.parametrize("text,outcome,value", CASES)
def test_python_check(text, outcome, value):
    assert classify_text(text) == (outcome, value)


def test_spark_check_matches_cases(spark):
    received = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(i, t, received) for i, (t, _, _) in enumerate(CASES)], "id BIGINT, payload STRING, received_at TIMESTAMP_NTZ"
    )
    got = {r.id: (r.outcome, r.value) for r in records.tag_integer_records(df).collect()}
    assert got == {i: (o, v) for i, (_, o, v) in enumerate(CASES)}


def test_spark_check_matches_python_on_table(spark, data_root):
    df = read_table(spark, f"{data_root}/odd", "raw_records")
    tagged = records.tag_integer_records(df).select("payload", "outcome", "value").collect()
    mismatched = [r for r in tagged if classify_text(r.payload) != (r.outcome, r.value)]
    assert mismatched == []


def test_long_notes_do_not_exhaust_the_regex_stack(spark):
    note = "calibration \\u00e9 " * 5000
    df = spark.createDataFrame([(1, '{"value": -4, "note": "' + note + '"}')], "id BIGINT, payload STRING")
    assert [(r.outcome, r.value) for r in records.tag_integer_records(df).collect()] == [("valid", -4)]


def test_valid_and_rejected_partition_the_input(spark, tables_dir):
    df = read_table(spark, tables_dir, "raw_records")
    tagged = records.tag_integer_records(df)
    valid = records.valid_records(tagged)
    rejected = records.rejected_records(tagged)
    assert valid.count() + rejected.count() == df.count()
    assert multiset(valid.collect()) == multiset(duckdb_rows(tables_dir, records.VALID_RECORDS_SQL))
    assert multiset(rejected.collect()) == multiset(duckdb_rows(tables_dir, records.REJECTED_RECORDS_SQL))


def test_outcome_counts_cover_every_outcome(spark, tables_dir):
    df = read_table(spark, tables_dir, "raw_records")
    counts = {r.outcome: r.records for r in records.outcome_counts(records.tag_integer_records(df)).collect()}
    assert set(counts) == set(OUTCOMES)
    assert sum(counts.values()) == df.count()
    expected = dict(duckdb_rows(tables_dir, records.REJECT_REASON_COUNTS_SQL))
    assert counts == expected


def test_outcome_counts_report_zero(spark):
    df = spark.createDataFrame([(1, '{"value": 1}')], "id BIGINT, payload STRING")
    counts = {r.outcome: r.records for r in records.outcome_counts(records.tag_integer_records(df)).collect()}
    assert counts == {"valid": 1, "malformed": 0, "missing_field": 0, "null_value": 0, "not_integer": 0}


def test_member_of_another_name(spark):
    df = spark.createDataFrame([(1, '{"qty": 5, "value": "x"}'), (2, '{"qty": 1.5}')], "id BIGINT, payload STRING")
    got = {r.id: (r.outcome, r.qty) for r in records.tag_integer_records(df, field="qty").collect()}
    assert got == {1: ("valid", 5), 2: ("not_integer", None)}
    with pytest.raises(ValueError):
        records.tag_integer_records(df, field="a.b")


def test_very_long_integers_and_text_after_the_object(spark):
    marker = json_member._MARKER
    texts = {
        '{"value": ' + "7" * 5000 + "}": "not_integer",
        '{"value": -' + "7" * 5000 + ', "a": 1, "a": 2}': "not_integer",
        '{"value": 1} {"value": 2}': "malformed",
        '{"value": 1}, {"value": 2}': "malformed",
        '{"value": 1}]': "malformed",
        '{"value": 1},"' + marker + '"],["': "malformed",
        '{"value": 1, "note": "' + marker + '"}': "valid",
        ' \t\r\n{"value": 1, "a": 1, "a": 2} ': "valid",
        "": "malformed",
    }
    df = spark.createDataFrame(list(enumerate(texts)), "id BIGINT, payload STRING")
    assert {r.payload: r.outcome for r in records.tag_integer_records(df).collect()} == texts


def test_tagging_starts_no_job(spark):
    grouped = spark.range(100).selectExpr("id % 7 AS id", "'{}' AS payload").groupBy("id").agg({"payload": "max"})
    spark.sparkContext.setJobGroup("tagging", "")
    records.tag_integer_records(grouped.toDF("id", "payload"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("tagging")


def test_each_record_is_parsed_once_and_checked_in_python_once(spark, tables_dir):
    import contextlib
    import io

    df = records.valid_records(records.tag_integer_records(read_table(spark, tables_dir, "raw_records")))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    text = buf.getvalue()
    assert text.count("parseJson") == 1
    assert text.count("ArrowEvalPython") == 1
