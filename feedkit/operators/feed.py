"""Steps that turn landed comma-separated lines into a typed table.

Input rows are ``(file_name, line_no, line, landed_at)``. A delivery is one
``(file_name, landed_at)``; line 1 of every delivery is its header and every
other line is a data line. A data line loses one trailing carriage return and is
split on every comma, quotes meaning nothing.

Order of the cleaning steps, which matters: reject lines that cannot be parsed,
deduplicate the raw three-cell lines, cast the number, fill gaps, derive. Since
dedup runs before the cast, ``2`` and ``2.0`` stay two rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkit.functions.numeric import divide_by, scale, square
from feedkit.functions.text import (
    WHITE_SPACE,
    feed_number,
    feed_number_status,
    split_fields,
    strip_trailing_cr,
    trim_white_space,
)

# The three names every landed header must trim to, in this order.
FEED_COLUMNS = ("Column1", "Column2", "Column3")
# Cleaned-feed constants: Calculated = Column2 * 2, Transformed = Calculated / 3.1415.
CALCULATED_FACTOR = 2.0
TRANSFORM_DIVISOR = 3.1415

TOO_MANY_FIELDS = "too_many_fields"
NOT_NUMERIC = "not_numeric"
REJECT_REASONS = (TOO_MANY_FIELDS, NOT_NUMERIC)

SOURCE = ("file_name", "line_no", "landed_at")


def trim_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its name without surrounding white space; names
    that collide once trimmed raise."""
    names = [re.sub(f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "", n) for n in df.columns]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"column names collide after trimming: {repeated}")
    return df.toDF(*names)


def is_header(line_no: Column | str = "line_no") -> Column:
    """True for line 1 of a delivery, its header."""
    c = F.col(line_no) if isinstance(line_no, str) else line_no
    return c == 1


def header_names(line: Column | str = "line", sep: str = ",") -> Column:
    """The header split on every separator, each name trimmed of white space."""
    return F.transform(split_fields(line, sep), trim_white_space)


def header_ok(names: Column) -> Column:
    """True when the trimmed names are exactly the expected three, in order."""
    return F.coalesce(names == F.array(*[F.lit(n) for n in FEED_COLUMNS]), F.lit(False))


def header_check(feed: DataFrame) -> DataFrame:
    """One row per delivery: its header line as stored, the trimmed names, ok."""
    names = header_names("line")
    return feed.filter(is_header()).select(
        "file_name", "landed_at", F.col("line").alias("header"), names.alias("names"), header_ok(names).alias("ok")
    )


def split_lines(
    feed: DataFrame, *, keep: tuple[str, ...] = SOURCE + ("line",), headers_gone: bool = False
) -> DataFrame:
    """Data lines with ``Column1..3`` (NULL where the line is shorter) and
    ``n_fields``; header lines are dropped.

    ``headers_gone`` says that ``fail_on_bad_header`` has dropped them. A filter on the
    line number would then let the scan skip files that hold only headers, unchecked."""
    parts = split_fields(strip_trailing_cr("line"))
    return (feed if headers_gone else feed.filter(~is_header())).select(
        *keep,
        *[F.get(parts, i).alias(name) for i, name in enumerate(FEED_COLUMNS)],
        F.size(parts).alias("n_fields"),
    )


def reject_reason() -> Column:
    """Why a split data line cannot be cleaned, or NULL when it can."""
    return F.when(F.col("n_fields") > len(FEED_COLUMNS), F.lit(TOO_MANY_FIELDS)).when(
        feed_number_status("Column2") == "not_numeric", F.lit(NOT_NUMERIC)
    )


def tag_lines(feed: DataFrame, *, headers_gone: bool = False) -> DataFrame:
    """Split data lines with their ``reject_reason``."""
    return split_lines(feed, headers_gone=headers_gone).withColumn("reject_reason", reject_reason())


def rejects(feed: DataFrame, *, headers_gone: bool = False) -> DataFrame:
    """Every data line that cannot be cleaned, as it occurs, with its reason."""
    return (
        tag_lines(feed, headers_gone=headers_gone)
        .filter(F.col("reject_reason").isNotNull())
        .select("file_name", "line_no", "landed_at", "line", "reject_reason")
    )


def reject_counts(feed: DataFrame) -> DataFrame:
    """Rejected lines per delivery and reason."""
    return (
        rejects(feed)
        .groupBy("file_name", "landed_at", "reject_reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def accepted_lines(tagged: DataFrame) -> DataFrame:
    """Tagged data lines without a reject reason."""
    return tagged.filter(F.col("reject_reason").isNull())


def raw_triples(feed: DataFrame) -> DataFrame:
    """Distinct raw ``(Column1, Column2, Column3)`` of lines with at most three
    fields, compared exactly (NULL equals NULL)."""
    return (
        split_lines(feed)
        .filter(F.col("n_fields") <= len(FEED_COLUMNS))
        .select(*FEED_COLUMNS)
        .distinct()
    )


def numeric_cast(feed: DataFrame) -> DataFrame:
    """Every data line with at most three fields: the raw second cell, its
    parsed number and whether it is a number, blank or junk."""
    lines = split_lines(feed).filter(F.col("n_fields") <= len(FEED_COLUMNS))
    return lines.select(
        *SOURCE,
        F.col("Column2").alias("raw"),
        feed_number("Column2").alias("number"),
        feed_number_status("Column2").alias("status"),
    )


def fill_missing(lines: DataFrame) -> DataFrame:
    """Cast ``Column2`` and fill gaps: 0 for the number, the text '0' for missing
    text cells. Empty text stays empty."""
    return lines.withColumns(
        {
            "Column1": F.coalesce(F.col("Column1"), F.lit("0")),
            "Column2": F.coalesce(feed_number("Column2"), F.lit(0.0)),
            "Column3": F.coalesce(F.col("Column3"), F.lit("0")),
        }
    )


def derive(filled: DataFrame) -> DataFrame:
    """Add Calculated, Transformed and NewColumn; every row gets its own square."""
    calculated = scale("Column2", CALCULATED_FACTOR)
    return filled.withColumns(
        {
            "Calculated": calculated,
            "Transformed": divide_by(calculated, TRANSFORM_DIVISOR),
            "NewColumn": square("Column2"),
        }
    )


def filled_lines(feed: DataFrame) -> DataFrame:
    """Accepted data lines, cast and filled, one per line (no dedup)."""
    accepted = accepted_lines(tag_lines(feed))
    return fill_missing(accepted).select(*SOURCE, *FEED_COLUMNS)


def clean(accepted: DataFrame) -> DataFrame:
    """Deduplicate accepted raw lines, cast, fill and derive: the cleaned table."""
    return derive(fill_missing(accepted.select(*FEED_COLUMNS).distinct())).select(
        *FEED_COLUMNS, "Calculated", "Transformed", "NewColumn"
    )


def fail_on_bad_header() -> Column:
    """A condition that is true for data lines, false for good headers, and
    raises for a header whose names are wrong, naming the delivery."""
    names = header_names("line")
    message = F.concat(
        F.lit("feed header of "),
        F.col("file_name"),
        F.lit(" landed "),
        F.col("landed_at").cast("string"),
        F.lit(" does not trim to Column1,Column2,Column3: "),
        F.col("line"),
    )
    return F.when(~is_header(), F.lit(True)).when(header_ok(names), F.lit(False)).otherwise(
        F.raise_error(message).cast("boolean")
    )


def fail_on_reject() -> Column:
    """A condition that is true for a clean line and raises for a rejected one,
    naming the line and its reason."""
    message = F.concat(
        F.lit("feed line "),
        F.col("file_name"),
        F.lit(":"),
        F.col("line_no").cast("string"),
        F.lit(" landed "),
        F.col("landed_at").cast("string"),
        F.lit(" is rejected ("),
        F.col("reject_reason"),
        F.lit("): "),
        F.col("line"),
    )
    return F.when(F.col("reject_reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))


# Data lines split into cells, with the number parsed and the reject reason,
# stated in SQL (DuckDB dialect): the common part of the SQL statements of the
# feed queries.
FEED_CELLS_SQL = r"""
WITH split AS (
  SELECT file_name, line_no, landed_at, line,
         string_split(regexp_replace(line, '\r$', ''), ',') AS parts
  FROM feed_lines WHERE line_no <> 1
), cells AS (
  SELECT file_name, line_no, landed_at, line,
         parts[1] AS Column1, parts[2] AS Column2, parts[3] AS Column3,
         CAST(len(parts) AS INTEGER) AS n_fields,
         regexp_replace(parts[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS trimmed
  FROM split
), parsed AS (
  SELECT *,
         CASE WHEN Column2 IS NULL OR trimmed = '' THEN 'blank'
              WHEN regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'number'
              ELSE 'not_numeric' END AS status
  FROM cells
), tagged AS (
  SELECT *,
         CASE WHEN status = 'number' THEN CAST(trimmed AS DOUBLE) END AS number,
         CASE WHEN n_fields > 3 THEN 'too_many_fields'
              WHEN status = 'not_numeric' THEN 'not_numeric' END AS reject_reason
  FROM parsed
)
"""

FEED_SCAN_SQL = FEED_CELLS_SQL + """
SELECT file_name, line_no, landed_at, Column1, Column2, Column3, n_fields FROM tagged
"""

FEED_DEDUP_SQL = FEED_CELLS_SQL + """
SELECT DISTINCT Column1, Column2, Column3 FROM tagged WHERE n_fields <= 3
"""

FEED_NUMERIC_CAST_SQL = FEED_CELLS_SQL + """
SELECT file_name, line_no, landed_at, Column2 AS raw, number, status FROM tagged WHERE n_fields <= 3
"""

FEED_FILL_MISSING_SQL = FEED_CELLS_SQL + """
SELECT file_name, line_no, landed_at, COALESCE(Column1, '0') AS Column1,
       COALESCE(number, 0.0) AS Column2, COALESCE(Column3, '0') AS Column3
FROM tagged WHERE reject_reason IS NULL
"""

FEED_DERIVED_COLUMNS_SQL = FEED_CELLS_SQL + """
SELECT *, Column2 * 2.0 AS Calculated, Column2 * 2.0 / 3.1415::DOUBLE AS Transformed,
       Column2 * Column2 AS NewColumn
FROM (SELECT file_name, line_no, landed_at, COALESCE(Column1, '0') AS Column1,
             COALESCE(number, 0.0) AS Column2, COALESCE(Column3, '0') AS Column3
      FROM tagged WHERE reject_reason IS NULL)
"""

CLEAN_FEED_REJECTS_SQL = FEED_CELLS_SQL + """
SELECT file_name, line_no, landed_at, line, reject_reason FROM tagged WHERE reject_reason IS NOT NULL
"""

FEED_REJECT_COUNTS_SQL = FEED_CELLS_SQL + """
SELECT file_name, landed_at, reject_reason, count(*) AS lines
FROM tagged WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

CLEANED_FEED_CTE_SQL = FEED_CELLS_SQL + """
, cleaned AS (
  SELECT *, Column2 * 2.0 AS Calculated, Column2 * 2.0 / 3.1415::DOUBLE AS Transformed,
         Column2 * Column2 AS NewColumn
  FROM (SELECT COALESCE(Column1, '0') AS Column1, COALESCE(number, 0.0) AS Column2,
               COALESCE(Column3, '0') AS Column3
        FROM (SELECT DISTINCT Column1, Column2, Column3, number FROM tagged WHERE reject_reason IS NULL))
)
"""

CLEAN_FEED_SQL = CLEANED_FEED_CTE_SQL + "SELECT * FROM cleaned"

# Two appends of the cleaned rows to an empty target.
CLEAN_FEED_APPENDED_TWICE_SQL = CLEANED_FEED_CTE_SQL + "SELECT * FROM cleaned UNION ALL SELECT * FROM cleaned"

FEED_HEADER_CHECK_SQL = r"""
SELECT file_name, landed_at, line AS header, names,
       COALESCE(names = ['Column1', 'Column2', 'Column3'], false) AS ok
FROM (
  SELECT file_name, landed_at, line,
         list_transform(string_split(line, ','),
                        lambda x: regexp_replace(x, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS names
  FROM feed_lines WHERE line_no = 1
)
"""


def delivery_report(feed: DataFrame) -> DataFrame:
    """One row per delivery for the load report: whether its header is right,
    how many data lines it has, how many are accepted or rejected per reason,
    and how many distinct raw lines it accepted.

    Header and data lines are counted in one pass with conditional counts; the
    distinct count is planned by Spark as a dedup of (delivery, line) first.
    """
    names = header_names("line")
    split = split_fields(strip_trailing_cr("line"))
    cells = [F.get(split, i) for i in range(len(FEED_COLUMNS))]
    n_fields = F.size(split)
    status = feed_number_status(cells[1])
    data = ~is_header()
    too_many = data & (n_fields > len(FEED_COLUMNS))
    not_numeric = data & ~too_many & (status == "not_numeric")
    accepted = data & ~too_many & ~not_numeric
    return feed.groupBy("file_name", "landed_at").agg(
        F.coalesce(F.bool_and(F.when(is_header(), header_ok(names))), F.lit(False)).alias("header_ok"),
        F.count_if(data).alias("data_lines"),
        F.count_if(accepted).alias("accepted_lines"),
        F.count_if(too_many).alias(TOO_MANY_FIELDS),
        F.count_if(not_numeric).alias(NOT_NUMERIC),
        F.count_distinct(F.when(accepted, F.struct(*[c.alias(n) for c, n in zip(cells, FEED_COLUMNS)]))).alias(
            "distinct_accepted"
        ),
    )


DELIVERY_REPORT_SQL = FEED_CELLS_SQL + r"""
, headers AS (
  SELECT file_name, landed_at,
         bool_and(COALESCE(list_transform(string_split(line, ','),
                  lambda x: regexp_replace(x, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))
                  = ['Column1', 'Column2', 'Column3'], false)) AS header_ok
  FROM feed_lines WHERE line_no = 1 GROUP BY ALL
), deliveries AS (SELECT DISTINCT file_name, landed_at FROM feed_lines)
SELECT d.file_name, d.landed_at, COALESCE(h.header_ok, false) AS header_ok,
       count(t.line_no) AS data_lines,
       count(t.line_no) FILTER (WHERE t.reject_reason IS NULL) AS accepted_lines,
       count(t.line_no) FILTER (WHERE t.reject_reason = 'too_many_fields') AS too_many_fields,
       count(t.line_no) FILTER (WHERE t.reject_reason = 'not_numeric') AS not_numeric,
       count(DISTINCT CASE WHEN t.reject_reason IS NULL
                           THEN struct_pack(c1 := t.Column1, c2 := t.Column2, c3 := t.Column3) END) AS distinct_accepted
FROM deliveries d
LEFT JOIN headers h USING (file_name, landed_at)
LEFT JOIN tagged t USING (file_name, landed_at)
GROUP BY ALL
"""
