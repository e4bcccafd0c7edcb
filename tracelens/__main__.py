"""Command line: run the trace report, convert raw shards, or check quality.

    python -m tracelens report  --root TABLES --out FOLDER
    python -m tracelens convert --raw RAW --out FOLDER [--manifest FILE]
    python -m tracelens quality --root TABLES --out FOLDER

TABLES holds one Parquet file or folder per trace table (`<name>.parquet`),
RAW one folder of headerless gzip CSV shards per table. The session comes
from `spark-submit` or, when run with plain Python, is a local one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from tracelens.session import local_session

    return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tracelens")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="the twelve analyses as one CSV table")
    rep.add_argument("--root", required=True)
    rep.add_argument("--out", required=True)
    conv = sub.add_parser("convert", help="raw CSV shards to day-partitioned Parquet")
    conv.add_argument("--raw", required=True)
    conv.add_argument("--manifest", help="the trace's manifest, if its folders hold other files, too")
    conv.add_argument("--out", required=True)
    qual = sub.add_parser("quality", help="fault counts, clean and quarantined rows")
    qual.add_argument("--root", required=True)
    qual.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "report":
        from tracelens.plans.report import save_trace_report, trace_report
        from tracelens.sources.tables import read_table

        tables = [read_table(spark, args.root, t) for t in ("machine_events", "job_events", "task_events", "task_usage")]
        save_trace_report(trace_report(*tables), args.out).show(200, truncate=False)
    elif args.command == "convert":
        from tracelens.sources.convert import convert_trace_tables, convert_with_manifest

        if args.manifest:
            convert_with_manifest(spark, args.raw, args.manifest, args.out)
        else:
            convert_trace_tables(spark, args.raw, args.out)
    else:
        from tracelens.plans.quality import read_trace, trace_quality_check

        trace_quality_check(read_trace(spark, args.root), args.out).show(100, truncate=False)


if __name__ == "__main__":
    main()
