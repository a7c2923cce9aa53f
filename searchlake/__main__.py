"""Command line: normalise Python-literal logs, run the load, or print a report.

    python -m searchlake normalize --raw LOGS --out JSON_OUT --rejects REJECT_OUT
    python -m searchlake load --logs JSON_LOGS --out LAKE \\
        (--geography-jdbc URL --jdbc-driver CLASS | --geography-sqlite FILE | --geography-parquet PATH)
    python -m searchlake report NAME --tables TABLES

Log folders hold one sub-folder per log file (``file=<name>/``). The session
is taken from ``spark-submit``; set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from searchlake import jobs
from searchlake.plans import lake
from searchlake.plans.normalize import run_normalize
from searchlake.sources.database import read_db_table
from searchlake.sources.sqlite import read_sqlite_table
from searchlake.sources.text_lines import scan_text_lines


def _geography(spark: SparkSession, args: argparse.Namespace):
    if args.geography_jdbc:
        return read_db_table(
            spark, args.geography_jdbc, args.geography_table, "geographyId", args.jdbc_driver, args.partitions
        )
    if args.geography_sqlite:
        return read_sqlite_table(spark, args.geography_sqlite, args.geography_table, num_partitions=args.partitions)
    return spark.read.parquet(args.geography_parquet)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="searchlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    norm = sub.add_parser("normalize", help="Python-literal log folders to JSON-lines folders")
    norm.add_argument("--raw", required=True)
    norm.add_argument("--out", required=True)
    norm.add_argument("--rejects", required=True)

    load = sub.add_parser("load", help="JSON-lines logs and the geography to clean and enriched Parquet")
    load.add_argument("--logs", required=True)
    load.add_argument("--out", required=True)
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--geography-jdbc")
    source.add_argument("--geography-sqlite")
    source.add_argument("--geography-parquet")
    load.add_argument("--jdbc-driver", default="org.sqlite.JDBC")
    load.add_argument("--geography-table", default="geography")
    load.add_argument("--partitions", type=int, default=8)

    report = sub.add_parser("report", help="print one report over a folder of input tables")
    report.add_argument("name")
    report.add_argument("--tables", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"searchlake-{args.command}").getOrCreate()
    if args.command == "normalize":
        run_normalize(scan_text_lines(spark, args.raw), args.out, args.rejects)
    elif args.command == "load":
        paths = lake.load_search_lake(spark, args.logs, _geography(spark, args), args.out)
        lake.lake_summary(spark, paths).orderBy("dataset", "country").show(truncate=False)
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name}")
        job(spark, args.tables).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
