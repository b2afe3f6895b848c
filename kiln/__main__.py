"""Run one job from the command line.

    python -m kiln <module>.<job> <root> [--show N] [--write PATH]

``<module>`` is a module of ``kiln.plans`` (for example ``stations``) and
``<job>`` one of its job functions (for example ``top_routes``); ``<root>``
is the folder holding the input tables.  The result is shown, or written as
Parquet to ``PATH``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession


def resolve(target: str):
    """The job function named ``<module>.<job>`` in ``kiln.plans``."""
    module_name, _, job_name = target.partition(".")
    module = importlib.import_module(f"kiln.plans.{module_name}")
    job = getattr(module, job_name, None)
    if not inspect.isfunction(job) or job.__module__ != module.__name__ or job_name.startswith("_"):
        raise SystemExit(f"no job {job_name!r} in kiln.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kiln", description="Run one kiln job.")
    parser.add_argument("job", help="<module>.<job>, e.g. stations.top_routes")
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--write", help="write the result as Parquet to this path instead")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"kiln {args.job}").getOrCreate()
    result = job(spark, args.root)
    if args.write:
        result.write.parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
