"""Where jobs keep state and scratch output.

Everything a job writes besides its declared outputs (streaming checkpoints,
delivery logs, lineage cuts) goes under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, so that any executor can read it after another one is
lost. The folder is read from the session; the library never invents one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def spark_context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark_context(spark)
    if not root:
        root = sc.getCheckpointDir() if sc is not None else None
    if not root and sc is not None and sc.master.startswith("local"):
        # One machine: every task shares its file system, so a fresh local folder serves.
        root = tempfile.mkdtemp(prefix="feedkit-checkpoints-")
        sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor shares"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/feedkit/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame
    whose plan starts there, so a lost executor never recomputes the lineage."""
    spark = df.sparkSession
    sc = spark_context(spark)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


@contextmanager
def session_settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Change settings of the session inside the block only."""
    previous = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def job_description(spark: SparkSession, text: str) -> Iterator[None]:
    """Label the Spark jobs started inside the block, so event logs and the
    application's job list say which step of which run each job was."""
    sc = spark_context(spark)
    if sc is None:
        yield
        return
    previous = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(text)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.job.description", previous)
