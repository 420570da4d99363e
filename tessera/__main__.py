"""Command line: run one warehouse job over a bronze folder.

    python -m tessera list
    python -m tessera run JOB BRONZE_FOLDER [--output PATH] [--show N]

With ``--output`` the result is written as Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tessera.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding the bronze tables as <name>.parquet")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            doc = (job.run.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    df = JOBS[args.job].run(spark, args.folder)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
