"""Run one job from the command line and write its result.

    python -m tickerflow JOB TABLES_DIR OUT_DIR [--master local[8]] [--format parquet] [--folder KEPT]
    python -m tickerflow --list

The result is written in full to a new folder ``OUT_DIR/JOB``; the command
fails if that folder already exists, so a previous result is never replaced.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from tickerflow.plans import jobs
from tickerflow.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickerflow", description="Run a tickerflow job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder of the landed tables")
    parser.add_argument("out_dir", nargs="?", help="folder that receives OUT_DIR/JOB")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--folder", default=None, help="where a job that goes on from earlier runs keeps its tables")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.out_dir):
        parser.error("JOB, TABLES_DIR and OUT_DIR are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master, app_name=f"tickerflow-{args.job}")
    kept = {"folder": args.folder} if args.folder else {}
    result = getattr(jobs, args.job)(spark, args.tables_dir, **kept)
    result.write.format(args.format).mode("errorifexists").save(os.path.join(args.out_dir, args.job))
    return 0


if __name__ == "__main__":
    sys.exit(main())
