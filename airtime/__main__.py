"""Run a named query over a folder of tables and write its result as Parquet.

    python -m airtime latest_ratings /data/tables /data/out/latest_ratings
    python -m airtime --list

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory
and ``spark.checkpoint.dir`` are set the usual way (``PYSPARK_SUBMIT_ARGS`` or
``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from airtime import catalog


def available() -> dict[str, str]:
    """Query names with the first line of their description."""
    out = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            out[name] = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="airtime", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder with <table>.parquet inputs")
    parser.add_argument("out", nargs="?", help="output folder (overwritten)")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        for name, doc in sorted(queries.items()):
            print(f"{name:28s} {doc}")
        return
    if args.query not in queries or not args.tables_dir or not args.out:
        parser.error("give a known query, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"airtime {args.query}").getOrCreate()
    getattr(catalog, args.query)(spark, args.tables_dir).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
