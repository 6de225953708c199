"""Command line: run one job over a tables folder and store its result.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/aerolume \
        -m aerolume top_routes /data/tables /data/out/top_routes

or, on one machine, ``python -m aerolume top_routes /data/tables /tmp/top_routes``.
The result is written as Parquet (or JSON Lines with ``--format json``),
replacing what is at the output path.  ``--set NAME=VALUE`` passes a job's own
options, such as ``--set carrier=GLO`` or ``--set out_dir=/data/published``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from aerolume import jobs
from aerolume.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aerolume", description="Run an air-traffic statistics job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding traffic_raw.parquet, traffic_feed.parquet, airports.parquet")
    parser.add_argument("output", help="where the result is written (replaced)")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the job")
    args = parser.parse_args(argv)
    options = dict(option.split("=", 1) for option in args.set)

    existing = SparkSession.getActiveSession()
    spark = existing or build_session(master=args.master, app_name=f"aerolume-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables, **options)
    writer = result.write.mode("overwrite")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output)
    else:
        writer.parquet(args.output)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
