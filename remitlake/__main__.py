"""Command line: run a named query or the daily job with spark-submit.

    spark-submit --py-files remitlake.zip remitlake/__main__.py query global_metrics \
        --tables /data/payments --out /data/reports/global_metrics
    python -m remitlake run-day --tables /data/payments --warehouse /data/warehouse --day 2025-04-01

``run-day`` reads the staged tables in ``--tables`` as the warehouse's base
on every run; the day tables under ``--warehouse`` hold the days loads have
rewritten since.

The cluster's session settings (master, spark.checkpoint.dir, ...) come from
spark-submit or spark-defaults; nothing is hard-coded here.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from remitlake import queries
from remitlake.plans import daily
from remitlake.session import configure
from remitlake.sources.tables import Tables


def query_names() -> list[str]:
    """Every function of ``remitlake.queries`` taking (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="remitlake")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a named query and write its result as Parquet")
    q.add_argument("name", choices=query_names())
    q.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    q.add_argument("--out", required=True, help="output folder (overwritten)")
    r = sub.add_parser("run-day", help="load one send day into staging and refresh the mart")
    r.add_argument("--tables", required=True, help="folder holding landed_messages, staged_transactions, staged_rates")
    r.add_argument("--warehouse", required=True, help="root of the staging and mart day tables")
    r.add_argument("--day", type=dt.date.fromisoformat, default=None, help="send day (default: yesterday, UTC)")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"remitlake-{args.command}").getOrCreate())
    if args.command == "query":
        getattr(queries, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    else:
        t = Tables(spark, args.tables)
        wh = daily.Warehouse(spark, args.warehouse)
        wh.initialise(t.staged_transactions, t.staged_rates)
        daily.run_day(wh, t.landed_messages, args.day)


if __name__ == "__main__":
    main()
