"""Run one named job over a folder of tables and write its result as Parquet.

    python -m shoplens top_categories /data/shop --out /data/reports/top_categories
    python -m shoplens category_session_report /data/shop --condition '{startDate: "2026-10-05", startAge: 20}' --jdbc-url jdbc:mysql://db/reports
    python -m shoplens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplens.jobs import ALL_JOBS
from shoplens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the result as Parquet; shown when omitted")
    parser.add_argument("--condition", help="cohort or profile condition as JSON, for jobs that take one")
    parser.add_argument("--jdbc-url", help="database that the job's report is written to, for jobs that take one")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; taken from spark-submit when omitted")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(ALL_JOBS)))
        return 0
    if args.job not in ALL_JOBS or not args.folder:
        parser.error("give a known job name and the input folder")
    job = ALL_JOBS[args.job]
    options = {k: v for k, v in {"condition": args.condition, "jdbc_url": args.jdbc_url}.items() if v is not None}
    if unknown := set(options) - set(inspect.signature(job).parameters):
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    spark = build_session(f"shoplens-{args.job}", master=args.master)
    result = job(spark, args.folder, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
