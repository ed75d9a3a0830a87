"""Run one job from the command line.

    python -m cardaudit call_control /data/exports --output-root /shared/audit
    python -m cardaudit missing_first_calls /data/exports --output /shared/audit/mfc
    python -m cardaudit --list

A report job's rows are saved with ``--output`` (Parquet, a new folder) or shown
when no output is given. The whole controls save their reports below ``--output-root`` and
show their verdicts.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from cardaudit import jobs


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and "root" in inspect.signature(fn).parameters
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardaudit", description="Run a card-audit job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("exports", nargs="?", help="folder holding the landed exports")
    parser.add_argument("--output", help="save the job's rows in this new folder as Parquet")
    parser.add_argument("--output-root", help="folder for the reports of a whole control")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = _jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.exports:
        parser.error(f"unknown job or missing exports folder: {args.job}")

    builder = SparkSession.builder.appName(f"cardaudit-{args.job}")
    if not SparkConf().contains("spark.ui.enabled"):
        # A batch job needs no web page; pass --conf spark.ui.enabled=true to get one.
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    fn = available[args.job]
    if "output_root" in inspect.signature(fn).parameters:
        result = fn(spark, args.exports, output_root=args.output_root)
    else:
        result = fn(spark, args.exports)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
