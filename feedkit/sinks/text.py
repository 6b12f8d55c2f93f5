"""Write records as text lines into a folder of part files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedkit.functions.render import dict_line, json_line


def render_lines(df: DataFrame, columns: Sequence[str] | None = None, *, style: str = "json") -> DataFrame:
    """One ``line`` per row: ``style="json"`` gives compact JSON objects with NULL
    written as null; ``style="dict"`` gives Python dictionary notation."""
    cols = list(columns or df.columns)
    if style == "json":
        line = json_line(*cols)
    elif style == "dict":
        line = dict_line([(c, df.schema[c].dataType) for c in cols])
    else:
        raise ValueError(f"unknown line style {style!r}")
    return df.select(line.alias("line"))


def write_lines(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    style: str = "json",
    mode: str = "overwrite",
) -> None:
    """Render ``df`` and write it to the folder ``path``, one line per row, in
    no set order. The default mode replaces the folder, so a rerun never
    appends to an earlier run's output. Errors of the job reach the caller."""
    render_lines(df, columns, style=style).write.mode(mode).text(path)
