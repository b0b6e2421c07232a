"""Run one job and write its result as Parquet.

    python -m eventide JOB --data DIR --out DIR [--master local[8]]

DIR holds one ``<table>.parquet`` per input table. ``python -m eventide
--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from eventide.plans import backfill, catalog, orders, profiles, purchases, streams, ticks, timed, topic, words
from eventide.session import build_session

MODULES = (purchases, timed, orders, words, topic, profiles, catalog, ticks, streams, backfill)


def available_jobs() -> dict:
    """Public job functions of the plan modules: those taking (spark, data_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder of input tables")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not (args.data and args.out):
        parser.error("--data and --out are required")
    existing = SparkSession.getActiveSession()
    spark = existing or build_session(f"eventide-{args.job}", master=args.master)
    jobs[args.job](spark, args.data).write.mode("errorifexists").parquet(args.out)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
