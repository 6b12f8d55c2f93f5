"""Running totals over rows in a set order, without gathering a group in one task.

A window with running sums sorts each group in a single task, and without groups the
whole table. Here the rows are range-partitioned by group and order first. Each of these
blocks is summed on its own, and every row then gets what earlier blocks of its group add up
to. A block has at most one group that began before it, so there are no more of these sums
than blocks, and they are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkit.session import fresh_folder


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    totals: Mapping[str, Column] | None = None,
    *,
    by: Sequence[str] = (),
    latest: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``df`` with new columns that look back over the rows in ``order``, among rows equal in
    ``by``. Each entry names a column and gives its expression:

    * ``totals``: the sum over the row itself and all rows before it. NULL adds nothing; a sum
      of nothing but NULL is NULL.
    * ``latest``: the last value that isn't NULL, up to the row itself.
    * ``previous``: the last value that isn't NULL, before the row itself.

    Rows that tie in ``order`` follow one another in an unspecified sequence and share a task.
    The rows are written once to the shared checkpoint folder, so later readers see one
    sequence.
    """
    totals, latest, previous = dict(totals or {}), dict(latest or {}), dict(previous or {})
    block, place = "_block", "_place"
    spread = df.repartitionByRange(*[F.col(c) for c in by], *order).withColumn(block, F.spark_partition_id())
    within = Window.partitionBy(block, *by).orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_rows = within.rowsBetween(Window.unboundedPreceding, -1)
    # What a block hands on to later ones: its sums and last values.
    latest_too = latest | {f"_with_{n}": e for n, e in previous.items()}
    folder = fresh_folder(df.sparkSession, "running")
    rows = spread.withColumns(
        {place: F.count(F.lit(1)).over(so_far)}
        | {n: F.sum(e).over(so_far) for n, e in totals.items()}
        | {n: F.last(e, True).over(so_far) for n, e in latest_too.items()}
        | {n: F.last(e, True).over(earlier_rows) for n, e in previous.items()}
    )
    rows.write.parquet(folder)
    rows = df.sparkSession.read.schema(rows.schema).parquet(folder)

    earlier = Window.partitionBy(*by or [F.lit(0)]).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(block, *by).agg(*[F.max_by(n, place).alias(n) for n in [*totals, *latest_too]])
        .select(F.col(block).alias("_b"), *[F.col(c).alias(f"_by_{i}") for i, c in enumerate(by)],
                F.count(F.lit(1)).over(earlier).alias("_blocks"),
                *[F.sum(n).over(earlier).alias(f"_before_{n}") for n in totals],
                *[F.last(n, True).over(earlier).alias(f"_before_{n.removeprefix('_with_')}") for n in latest_too])
        .where("_blocks > 0")
    )
    same = F.col(block) == F.col("_b")
    for i, c in enumerate(by):
        same &= F.col(c).eqNullSafe(F.col(f"_by_{i}"))
    joined = rows.join(F.broadcast(before), same, "left")
    # Either side may be NULL, where all its rows are.
    whole = {n: F.coalesce(F.col(f"_before_{n}") + F.col(n), F.col(n), F.col(f"_before_{n}")) for n in totals}
    whole |= {n: F.coalesce(n, f"_before_{n}") for n in [*latest, *previous]}
    return joined.select(*[F.col(f"`{c}`") for c in df.columns if c not in whole], *[c.alias(n) for n, c in whole.items()])
