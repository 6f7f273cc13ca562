"""Run one job from the shell: ``python -m quarry <module>.<job> <data_dir> [<output folder>]``.

``<module>`` is a module of ``quarry.plans`` or ``quarry.streaming`` and
``<job>`` one of its ``(spark, data_dir)`` functions.  Without an output
folder the first rows are shown; with one the result is written as Parquet.
Reports that a job logs, such as NULL counts and coverage, go to standard error.
"""

from __future__ import annotations

import argparse
import importlib
import logging

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, job = name.rpartition(".")
    for package in ("quarry.plans", "quarry.streaming"):
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, job):
            return getattr(mod, job)
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry")
    parser.add_argument("job", help="<module>.<job>, for example cycling.rider_report")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("out", nargs="?", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("quarry").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"quarry {args.job}").getOrCreate()
    df = resolve(args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
