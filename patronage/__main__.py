"""Run one job over a dataset folder.

    python -m patronage <job> <data_dir> [--output DIR] [--show N]
    spark-submit --py-files patronage.zip -m patronage <job> <data_dir> --output DIR

``<job>`` is any job function name in ``patronage.plans`` or
``patronage.streaming.jobs`` (for example ``promotion_points``,
``run_subscription_reports`` or ``stream_customer_spend``).  With
``--output`` the result is written there as Parquet; otherwise the first
rows are shown.  Under ``spark-submit`` the cluster's settings are used.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from patronage.plans import (
    billing_reports,
    estimates,
    incremental,
    insight_reports,
    load_jobs,
    loyalty_reports,
    runs,
    subscription_reports,
)
from patronage.streaming import jobs as streams

JOB_MODULES = (
    loyalty_reports,
    subscription_reports,
    billing_reports,
    insight_reports,
    load_jobs,
    estimates,
    runs,
    incremental,
    streams,
)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="patronage", description="Run a customer-lifecycle job over a dataset folder.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"patronage {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
