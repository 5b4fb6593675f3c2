"""Run one job from the command line and store its result as Parquet.

    spark-submit --py-files marketlake.zip marketlake/__main__.py feed.ticker_flatten /data/landing /data/out/flat
    python -m marketlake risk.portfolio_var /data/landing /data/out/var

The job is named ``MODULE.FUNCTION`` of :mod:`marketlake.plans`; it reads the
tables under the base folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="MODULE.FUNCTION of marketlake.plans, e.g. risk.portfolio_var")
    parser.add_argument("base_dir", help="folder holding the input tables")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="write mode (default: errorifexists)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"marketlake.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"marketlake {args.job}").getOrCreate()
    job(spark, args.base_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
