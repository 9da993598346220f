"""Run one job from the command line.

    python -m dabba JOB DATA_DIR [--out DIR] [--show N] [--master URL]

Without ``--out`` the result is shown; with it, the result is written there
as a Parquet table (jobs that write several tables write them under it).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dabba import jobs
from dabba.session import get_session
from dabba.sources.writers import replace_table


def available_jobs() -> dict:
    found = {n: f for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == "dabba.jobs"}
    found.update({f.__name__: f for f in jobs.STREAMING_JOBS})
    return found


def main(argv: list[str] | None = None) -> int:
    runnable = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m dabba", description="Run one analysis job.")
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="output folder; without it the result is shown")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output folder is given")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[*]")
    args = parser.parse_args(argv)

    spark = get_session(args.master) if args.master else get_session()
    job = runnable[args.job]
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, args.data_dir, args.out)
        result.show(args.show, truncate=False)
    elif args.out:
        n = replace_table(job(spark, args.data_dir), args.out)
        print(f"{args.job}: {n} rows written to {args.out}")
    else:
        job(spark, args.data_dir).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
