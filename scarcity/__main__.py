"""Run a job from the command line.

    python -m scarcity list
    python -m scarcity top_manufacturers /data/medicine-supply --show 15
    python -m scarcity manufacturer_scorecard /data/medicine-supply --out /reports/scorecard --format parquet

The session comes from ``SparkSession.builder.getOrCreate()``, so settings are
taken from ``spark-submit`` or the cluster's defaults. The exit code is 1 when a check
reports FAIL or could not run.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scarcity import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "enriched"
    )


def reports_failure(result: DataFrame) -> bool:
    """Whether a table of check results holds a FAIL, an error, or an ALERT for its latest month."""
    signs = {"result": F.col("result") == "FAIL", "error": F.col("error").isNotNull()}
    if {"month", "result"} <= set(result.columns):
        months = result.groupBy("month").agg(F.bool_or(F.col("result") == "ALERT").alias("alert"))
        latest = months.orderBy(F.desc("month")).first()
        if latest and latest["alert"]:
            return True
    return any(not result.where(sign).isEmpty() for column, sign in signs.items() if column in result.columns)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m scarcity", description="Run a scarcity job.")
    parser.add_argument("job", help="job name, or 'list' to list the jobs")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--store-root", help="store folder for jobs that publish tables")
    args = parser.parse_args(argv)

    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job name from 'list' and the data folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"scarcity-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.store_root and "store_root" in inspect.signature(fn).parameters:
        kwargs["store_root"] = args.store_root
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return int(reports_failure(result))


if __name__ == "__main__":
    sys.exit(main())
