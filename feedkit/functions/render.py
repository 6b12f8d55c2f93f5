"""Render records as text lines or positional lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)


def json_line(*columns: str) -> Column:
    """One compact JSON object per row, members in the given order, NULL written
    as ``null`` rather than left out; dates as YYYY-MM-DD, times with microseconds."""
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {
            "ignoreNullFields": "false",
            "dateFormat": "yyyy-MM-dd",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        },
    )


_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def _dict_value(name: str, data_type: DataType) -> Column:
    c = F.col(name)
    if isinstance(data_type, _INTEGRAL) or (isinstance(data_type, DecimalType) and data_type.scale == 0):
        text = c.cast("string")
    elif isinstance(data_type, BooleanType):
        text = F.when(c, F.lit("True")).otherwise(F.lit("False"))
    elif isinstance(data_type, StringType):
        escaped = F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), "'", r"\\'")
        text = F.concat(F.lit("'"), escaped, F.lit("'"))
    else:
        raise TypeError(f"dictionary notation supports integer, boolean and text columns, not {data_type}")
    return F.coalesce(text, F.lit("None"))


def dict_line(columns: Sequence[tuple[str, DataType]]) -> Column:
    """Python dictionary notation, ``{'id': 1, 'value': None}``: single-quoted keys,
    a space after each colon and comma, NULL as ``None``, booleans as
    ``True``/``False``. Integers match Python's ``repr`` exactly; text is put in
    single quotes with backslashes and single quotes escaped, which is close to,
    but not always identical with, ``repr`` (that may pick double quotes)."""
    parts = []
    for i, (name, data_type) in enumerate(columns):
        parts.append(F.lit(("" if i == 0 else ", ") + f"'{name}': "))
        parts.append(_dict_value(name, data_type))
    return F.concat(F.lit("{"), *parts, F.lit("}"))


def positional_values(*columns: str) -> Column:
    """The row's values as an ARRAY<STRING> in column order, names dropped.

    Numbers become decimal text that reads back as the same value (``4.0``,
    ``-3.25``), never with grouping separators.
    """
    return F.array(*[F.col(c).cast("string") for c in columns])
