"""Run one query over a data folder from the command line.

    python -m starmart reports.arrivals_by_month_and_visa /data/arrivals-sources
    python -m starmart warehouse.build_warehouse /data/arrivals-sources --output /data/out/summary

The query is named by its module in ``starmart.plans`` and its function. Without ``--output``
the first rows are shown; with it the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    """The query function ``module.function`` of ``starmart.plans``."""
    module_name, _, function = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"name a query as module.function, e.g. reports.arrivals_by_month_and_visa, not {name!r}")
    module = importlib.import_module(f"starmart.plans.{module_name}")
    query = getattr(module, function, None)
    if query is None or not callable(query):
        raise SystemExit(f"no query {function!r} in starmart.plans.{module_name}")
    return query


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starmart", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="module.function in starmart.plans")
    parser.add_argument("data_dir", help="folder holding one Parquet table per source")
    parser.add_argument("--output", help="write the whole result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)
    query = resolve(args.query)
    spark = SparkSession.builder.appName(f"starmart {args.query}").getOrCreate()
    result = query(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
