"""Run one job from the command line.

    python -m servicegrid list
    python -m servicegrid executive_summary --root /data/service --show 20
    python -m servicegrid dispatch_board --root DIR --as-of "2026-06-05 12:00:00" --out DIR/board

The job's result is written as Parquet to `--out`, or its first `--show` rows
are printed. Spark settings come from `spark-submit` or the environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from servicegrid.jobs import checks, history, reports, state, triage, writeback

MODULES = (state, reports, triage, writeback, checks, history)


def available_jobs() -> dict:
    """Every job function of the job modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m servicegrid")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--root", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--as-of", dest="as_of", help="reporting instant, UTC")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; try 'list'")
    if not args.root:
        parser.error("--root is required")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"servicegrid-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root, args.as_of)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
