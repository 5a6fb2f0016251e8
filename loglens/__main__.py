"""Run one job from the command line.

    python -m loglens game.next_day_retention /data/landed --show 20
    spark-submit --py-files loglens.zip loglens/__main__.py geo.province_hits_report /data/landed --out /data/provinces

The job is named as ``<module>.<function>`` of ``loglens.plans`` (or
``streaming.<function>`` for the streaming jobs) and is called with the
session and the tables folder.  With ``--out`` the result is written as
Parquet to a new folder; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def resolve(name: str):
    """The job function for ``<module>.<function>``."""
    module_name, _, function = name.rpartition(".")
    if not module_name or not function:
        raise SystemExit(f"name a job as <module>.<function>, got {name!r}")
    package = "loglens.streaming.jobs" if module_name == "streaming" else f"loglens.plans.{module_name}"
    try:
        module = importlib.import_module(package)
    except ModuleNotFoundError as err:
        raise SystemExit(f"no job module {module_name!r}") from err
    job = getattr(module, function, None)
    if job is None or function.startswith("_"):
        raise SystemExit(f"no job {function!r} in {module_name!r}")
    return job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loglens", description="Run one loglens job.")
    parser.add_argument("job", help="job as <module>.<function>, e.g. geo.province_hits_report")
    parser.add_argument("tables_dir", help="folder holding the landed <name>.parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"loglens {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
