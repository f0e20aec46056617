"""Run one query over a folder of rental tables from the command line.

    python -m rentlens films_per_category /data/rentals --show 20
    spark-submit --py-files rentlens.zip rentlens/__main__.py top_category_by_revenue /data/rentals --out /data/reports/revenue

With ``--database settings.json`` the tables are read from a PostgreSQL database
instead of a folder; its driver must be on Spark's class path (``--packages``).
``--out`` writes the result as Parquet; otherwise the first rows are shown.
``--list`` prints the query names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from rentlens import jobs
from rentlens.sources import JdbcSource


def available() -> dict:
    """Query name -> job function, for every public ``(spark, folder)`` function in ``jobs``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rentlens", description="Run a rental-analytics query over a folder of tables.")
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet for each rental table")
    parser.add_argument("--database", help="JSON file with host, port, dbname, user and password, instead of a folder")
    parser.add_argument("--slices", type=int, default=8, help="parallel reads per database table")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    queries = available()
    if args.list:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or bool(args.folder) == bool(args.database):
        parser.error("give a query name from --list and either a folder or --database")
    spark = SparkSession.builder.appName(f"rentlens {args.query}").getOrCreate()
    tables = args.folder or JdbcSource.from_file(args.database).catalog(spark, slices=args.slices)
    result = queries[args.query](spark, tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
