"""Command line: ``list`` the jobs, ``run`` one over a folder of tables, or work on files: ``rank-files`` and ``report-files``."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from laborlens.plans.catalog import JOBS
from laborlens.plans.labor import labor_market_report_from_files
from laborlens.plans.ranking import rank_skills_from_files
from laborlens.sources.tables import skill_dictionary


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="laborlens", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and show its result")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--rows", type=int, default=50, help="rows to show")
    run.add_argument("--output", help="also write the result as Parquet to this new folder")
    rank = sub.add_parser("rank-files", help="rank the skills in JSON Lines feed files")
    rank.add_argument("files", help="a path, a glob, or several separated by commas")
    rank.add_argument("output", help="new folder for the (score,term) lines")
    rank.add_argument("--scoring", choices=["positional", "term"], default="positional")
    report = sub.add_parser("report-files", help="supply and demand report from text files")
    report.add_argument("graduations", help="path or glob of completions files")
    report.add_argument("employment", help="path or glob of employment files")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    spark = SparkSession.builder.appName(f"laborlens-{getattr(args, 'name', args.command)}").getOrCreate()
    if args.command == "rank-files":
        rank_skills_from_files(spark, args.files, skill_dictionary(spark), args.output, args.scoring).show(100, truncate=False)
        return 0
    if args.command == "report-files":
        labor_market_report_from_files(spark, args.graduations, args.employment).show(truncate=False)
        return 0
    result = JOBS[args.name](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
