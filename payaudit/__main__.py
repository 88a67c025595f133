"""Command line: run one job over the tables in a folder and write or show its result.

    python -m payaudit quality_report s3://bank/tables --set report_path=s3://bank/reports/quality
    python -m payaudit audit_report /data/bank --show 10
    python -m payaudit stream_payment_ingest /data/bank --set folder=/data/ingest

--set gives a job's own parameters; a stream job started again with the same folder goes on where it
stopped. The daily job records its rows and then exits with status 1 when a quality rule failed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from payaudit import jobs
from payaudit.sources.sinks import replace_table


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def parameters(job: str, settings: list[str]) -> dict[str, object]:
    """Job parameters from name=value texts, whole and decimal numbers as the parameter's default has them."""
    known = inspect.signature(getattr(jobs, job)).parameters
    values = {}
    for name, _, value in (s.partition("=") for s in settings):
        if name not in list(known)[2:]:
            raise SystemExit(f"{job} has no parameter {name}")
        kind = type(known[name].default)
        values[name] = kind(value) if kind in (int, float) else value
    return values


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m payaudit", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding the eight banking tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder, in the place of an earlier result")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"payaudit-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables, **parameters(args.job, args.set))
    if args.out:
        replace_table(result, args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if args.job == "daily_quality_audit_run" and not result.filter("Stage = 'quality' AND Status = 'FAIL'").isEmpty():
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
