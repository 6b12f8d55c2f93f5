"""Validate untyped records and split them into typed rows and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkit.functions.json_member import OUTCOMES, VALID, tag_integer_member


def tag_integer_records(
    df: DataFrame, *, text: str = "payload", field: str = "value", outcome: str = "outcome"
) -> DataFrame:
    """Add ``outcome`` (see ``feedkit.functions.json_member``) and the member's
    BIGINT ``field`` to every row; the input columns are kept. Parsing is the
    expensive part, so input that arrives in fewer splits than task slots is
    spread first."""
    return tag_integer_member(df, text, field, outcome, field)


def valid_records(tagged: DataFrame, *, keep: tuple[str, ...] = ("id", "value", "received_at")) -> DataFrame:
    """Rows whose outcome is ``valid``, with the typed value."""
    return tagged.filter(F.col("outcome") == VALID).select(*keep)


def rejected_records(
    tagged: DataFrame, *, keep: tuple[str, ...] = ("id", "payload", "received_at")
) -> DataFrame:
    """Rows whose outcome is a reject reason, with the input columns unchanged."""
    return tagged.filter(F.col("outcome") != VALID).select(*keep, F.col("outcome").alias("reject_reason"))


def outcome_counts(tagged: DataFrame) -> DataFrame:
    """One row per outcome, zero included: ``(outcome, records)``.

    A single aggregate with one conditional count per outcome, unpivoted; no
    join and no grouping shuffle beyond one row per task.
    """
    counts = tagged.agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    )
    pairs = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return counts.select(F.expr(f"stack({len(OUTCOMES)}, {pairs}) AS (outcome, records)"))


# Outcome of every raw record stated in SQL (DuckDB dialect): the common part of
# the SQL statements of the record queries.
RECORD_OUTCOMES_SQL = """
WITH parsed AS (
  SELECT id, payload, received_at, CASE WHEN json_valid(payload) THEN payload END AS doc
  FROM raw_records
), objects AS (
  SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS obj FROM parsed
), typed AS (
  SELECT *, len(list_filter(json_keys(obj), lambda k: k = 'value')) AS n_value,
         json_type(obj, '$.value') AS value_type,
         TRY_CAST(json_extract_string(obj, '$.value') AS BIGINT) AS int_value
  FROM objects
), outcomes AS (
  SELECT id, payload, received_at, int_value,
         CASE WHEN obj IS NULL OR n_value > 1 THEN 'malformed'
              WHEN n_value = 0 THEN 'missing_field'
              WHEN value_type = 'NULL' THEN 'null_value'
              WHEN value_type IN ('BIGINT', 'UBIGINT') AND int_value IS NOT NULL THEN 'valid'
              ELSE 'not_integer' END AS outcome
  FROM typed
)
"""

VALID_RECORDS_SQL = RECORD_OUTCOMES_SQL + """
SELECT id, int_value AS value, received_at FROM outcomes WHERE outcome = 'valid'
"""

REJECTED_RECORDS_SQL = RECORD_OUTCOMES_SQL + """
SELECT id, payload, received_at, outcome AS reject_reason FROM outcomes WHERE outcome <> 'valid'
"""

REJECT_REASON_COUNTS_SQL = RECORD_OUTCOMES_SQL + """
SELECT o.outcome, count(r.outcome) AS records
FROM (VALUES ('valid'), ('malformed'), ('missing_field'), ('null_value'), ('not_integer')) o(outcome)
LEFT JOIN outcomes r ON r.outcome = o.outcome
GROUP BY o.outcome
"""

VALIDATED_NEGATIVE_SQUARES_SQL = RECORD_OUTCOMES_SQL + """
SELECT id, CAST(int_value AS DECIMAL(38,0)) * CAST(int_value AS DECIMAL(38,0)) AS value
FROM outcomes WHERE outcome = 'valid' AND int_value < 0
"""

VALIDATED_NON_NEGATIVE_SQUARES_SQL = RECORD_OUTCOMES_SQL + """
SELECT id, CAST(int_value AS DECIMAL(38,0)) * CAST(int_value AS DECIMAL(38,0)) AS value
FROM outcomes WHERE outcome = 'valid' AND int_value >= 0
"""


def validate_integer(
    df: DataFrame, *, text: str = "payload", field: str = "value", keep: tuple[str, ...] = ("id", "received_at")
) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)`` of JSON records: valid rows with ``field`` as BIGINT,
    and rejected rows with the input text and ``reject_reason``. Both come
    from one tagged DataFrame; persist it first if both are written."""
    tagged = tag_integer_records(df, text=text, field=field)
    valid = tagged.filter(F.col("outcome") == VALID).select(*keep[:1], field, *keep[1:])
    rejects = rejected_records(tagged, keep=(*keep[:1], text, *keep[1:]))
    return valid, rejects
