"""Run one job from the command line (also under ``spark-submit``).

    python -m salestrends daily_report /data/tables --out /data/out/daily_report
    python -m salestrends top_genres_day /data/tables --show 20

The job is looked up as ``<name>_job`` in the modules of
:mod:`salestrends.plans`.  With ``--out`` the result is written as Parquet
(overwriting that folder), otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from salestrends.session import use_utc

PLAN_MODULES = ("analytics", "reporting", "alerting", "feed", "ingest", "warehouse", "subscriptions", "streams")


def find_job(name: str):
    for module in PLAN_MODULES:
        job = getattr(importlib.import_module(f"salestrends.plans.{module}"), f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salestrends", description="Run one salestrends job.")
    parser.add_argument("job", help="job name, for example daily_report")
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"salestrends-{args.job}").getOrCreate()
    use_utc(spark)
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
