"""Command line: run a report over a warehouse folder, or publish it.

    python -m fitledger.cli list
    python -m fitledger.cli show  REPORT --data DIR [--rows N]
    python -m fitledger.cli save  REPORT --data DIR --out PATH
    python -m fitledger.cli publish JOB --data DIR --out PATH

``save`` writes the report as Parquet (replacing ``PATH``); ``publish`` runs a
storing job (period partitions, quarantines, keyed-table merges).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .catalog import REPORTS
from .publish import JOBS


def build_session(app: str = "fitledger") -> SparkSession:
    """A session with adaptive execution on; master, memory and the shared
    checkpoint folder come from the cluster's own configuration."""
    return (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> int:
    """Parse ``argv`` and run the chosen command; returns the exit status."""
    parser = argparse.ArgumentParser(prog="fitledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    show = sub.add_parser("show")
    show.add_argument("report", choices=sorted(REPORTS))
    show.add_argument("--data", required=True)
    show.add_argument("--rows", type=int, default=20)
    save = sub.add_parser("save")
    save.add_argument("report", choices=sorted(REPORTS))
    save.add_argument("--data", required=True)
    save.add_argument("--out", required=True)
    publish = sub.add_parser("publish")
    publish.add_argument("job", choices=sorted(JOBS))
    publish.add_argument("--data", required=True)
    publish.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("reports:", " ".join(sorted(REPORTS)))
        print("jobs:", " ".join(sorted(JOBS)))
        return 0
    spark = build_session()
    if args.command == "show":
        REPORTS[args.report](spark, args.data).show(args.rows, truncate=False)
    elif args.command == "save":
        REPORTS[args.report](spark, args.data).write.mode("overwrite").parquet(args.out)
    else:
        JOBS[args.job](spark, args.data, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
