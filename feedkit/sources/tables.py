"""Read the input tables with their declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of one Parquet file per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns of ``ddl`` from ``df``, cast to their declared types.

    A cast to the type a column already has is removed by the optimizer, so this
    costs nothing on well-typed input and keeps column pruning intact.
    """
    fields = schemas.struct(ddl).fields
    missing = [f.name for f in fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (one of ``schemas.TABLES``) from ``tables_dir``."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), schemas.TABLES[name])


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, *, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Read table ``name`` as a file stream, whether it is one file or a folder of part
    files: each file is picked up once, in modification order.

    A micro-batch takes files up to ``max_bytes_per_trigger``, and one at least. Every batch has a
    fixed cost, so its size is set in bytes: many small files don't make many batches."""
    reader = spark.readStream.schema(schemas.struct(schemas.TABLES[name])).option("maxBytesPerTrigger", max_bytes_per_trigger)
    # A stream takes a folder or a pattern, not the path of one file; this pattern fits
    # the table's own path alone.
    return conform(reader.parquet(table_path(tables_dir, name)[:-1] + "[t]"), schemas.TABLES[name])
