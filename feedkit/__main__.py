"""Run one job from the command line.

    python -m feedkit --list
    python -m feedkit clean_feed_rejects /data/retail --show 20
    spark-submit feedkit/__main__.py stock_report /data/retail --out /data/reports/stock --format parquet
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from feedkit import queries


def jobs() -> dict:
    """Every function of ``feedkit.queries`` that takes (spark, tables_dir)."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the chosen job and write or show its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="feedkit", description="Run a feedkit job over a folder of tables.")
    parser.add_argument("job", nargs="?", choices=sorted(available), help="job to run")
    parser.add_argument("tables_dir", nargs="?", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--out", help="write the job's result to this path (replaced if present)")
    parser.add_argument("--format", default="parquet", help="output format for --out (parquet, json, csv, ...)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if not args.tables_dir:
        parser.error("tables_dir is required")
    spark = SparkSession.builder.appName(f"feedkit-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
