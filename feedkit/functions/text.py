"""Splitting delimited lines and parsing the numbers in them."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from cells and header names: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITE_SPACE = r"[ \t\n\x0B\f\r]"

# A decimal number: optional sign, digits with an optional fraction or a leading
# point, optional exponent. Matches 2, -3.25, +2, .55, 2e0 and 2.; rejects n/a,
# 12a, 1d, 1.2.3, --3 and +-8. Java's own parser would also take 1d, 1f and
# Infinity, so the cast only runs on text that matched. ``\z`` is the very end; ``$``
# would also match before a final line-end character.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(line: Column | str) -> Column:
    """Drop one carriage return at the very end of a line, if there is one."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def split_fields(line: Column | str, sep: str = ",", *, quoted: bool = False) -> Column:
    """Split on every occurrence of ``sep``, keeping empty fields. A blank line
    gives one empty field.

    By default quotes mean nothing, as in the landed feed. With ``quoted=True``
    a separator inside double quotes does not split, and quoted fields lose
    their surrounding quotes, with ``""`` inside read as one quote (CSV rules).
    """
    if not quoted:
        return F.split(_col(line), re.escape(sep), -1)
    outside_quotes = re.escape(sep) + r'(?=(?:[^"]*"[^"]*")*[^"]*$)'
    fields = F.split(_col(line), outside_quotes, -1)
    return F.transform(
        fields,
        lambda f: F.when(
            f.rlike(r'^".*"$'), F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"')
        ).otherwise(f),
    )


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def feed_number_status(cell: Column | str) -> Column:
    """'blank' for a missing, empty or white-space cell, 'number' for a decimal
    number, 'not_numeric' for anything else."""
    t = trim_white_space(cell)
    return (
        F.when(_col(cell).isNull() | (t == ""), F.lit("blank"))
        .when(t.rlike(DECIMAL_PATTERN), F.lit("number"))
        .otherwise(F.lit("not_numeric"))
    )


def feed_number(cell: Column | str) -> Column:
    """The nearest DOUBLE of a decimal-number cell; NULL for blank or junk cells."""
    t = trim_white_space(cell)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
