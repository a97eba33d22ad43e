"""Command line: ``python -m stress_signals daily --tables DIR --out DIR [--as-of YYYY-MM-DD]``.

Runs the weekday job from landed responses and writes every output table.
"""

from __future__ import annotations

import argparse
import datetime as dt

from stress_signals.config import MonitorSettings


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stress_signals")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="run the weekday job from landed API responses")
    daily.add_argument("--tables", required=True, help="folder with <table>.parquet inputs")
    daily.add_argument("--out", required=True, help="folder for the output tables")
    daily.add_argument("--as-of", default=None, help="run date, YYYY-MM-DD")
    daily.add_argument("--include-repo", action="store_true")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from stress_signals.plans.daily import run_daily_job
    from stress_signals.sources import tables

    spark = SparkSession.builder.appName("stress_signals_daily").getOrCreate()
    settings = MonitorSettings(include_repo=args.include_repo)
    if args.as_of:
        settings = settings.with_(as_of=dt.date.fromisoformat(args.as_of))
    run_daily_job(
        spark,
        tables.responses(spark, args.tables),
        tables.catalog(spark, args.tables),
        tables.entities(spark, args.tables),
        tables.subscriptions(spark, args.tables),
        args.out,
        settings,
    )


if __name__ == "__main__":
    main()
