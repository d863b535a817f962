"""Run one job over a data directory: ``python -m monsoon JOB DATA_DIR [options]``.

Under ``spark-submit`` the session takes the cluster's settings; the shared checkpoint folder
comes from ``spark.checkpoint.dir`` unless ``--checkpoint-dir`` names one.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from monsoon.jobs import JOBS
from monsoon.session import ensure_checkpoint_dir, shared_root


def summary_line(job) -> str:
    """First docstring line of a job, else of the analysis it runs (``run_x`` runs ``x``)."""
    doc = job.__doc__
    if not doc:
        analysis = getattr(sys.modules[job.__module__], job.__name__.removeprefix("run_"), None)
        doc = getattr(analysis, "__doc__", None) or ""
    lines = [line.strip() for line in doc.strip().split("\n\n")[0].splitlines()]
    return " ".join(lines)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m monsoon", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name; omit with --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and written tables")
    parser.add_argument("--output", help="also write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in JOBS.items():
            print(f"{name:42s} {summary_line(fn)}")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR (see --list)")
    spark = SparkSession.builder.appName(f"monsoon {args.job}").getOrCreate()
    if args.checkpoint_dir:
        ensure_checkpoint_dir(spark, args.checkpoint_dir)
    shared_root(spark)  # fail early when no shared folder is configured
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
