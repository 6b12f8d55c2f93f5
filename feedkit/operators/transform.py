"""Caller-supplied per-record functions and chains of steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedkit import schemas

Record = dict[str, Any]


def flat_map(
    df: DataFrame,
    fn: Callable[[Record], Iterable[Record]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``fn`` to every record (a dict of column values) and keep what it
    yields: zero, one or many records of ``schema`` each.

    Records travel to Python in Arrow batches, one partition at a time, so this
    is for caller logic only; the library's own steps are Column expressions.
    """
    struct = schemas.struct(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)
    names = struct.names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [
                {n: rec.get(n) for n in names}
                for row in batch.to_pylist()
                for rec in fn(row)
            ]
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.mapInArrow(apply, struct)


Step = Callable[..., DataFrame] | tuple[Callable[..., DataFrame], dict[str, Any]]


def chain(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply ``steps`` in order with ``DataFrame.transform``. A step is a function
    of a DataFrame, or a pair of such a function and its keyword parameters."""
    for step in steps:
        fn, params = step if isinstance(step, tuple) else (step, {})
        df = df.transform(fn, **params)
    return df
