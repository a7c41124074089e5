"""Command line for the lake pipeline: one stage for one month, or a year's backfill.

    python -m tripflow.cli ingest   LAKE_ROOT SOURCE_PATTERN YEAR [--min-bytes N]
    python -m tripflow.cli clean    LAKE_ROOT YYYY-MM
    python -m tripflow.cli rollup   LAKE_ROOT YYYY-MM
    python -m tripflow.cli load     LAKE_ROOT WAREHOUSE YYYY-MM [--keep-strays]
    python -m tripflow.cli backfill LAKE_ROOT WAREHOUSE YEAR

``--s3-endpoint URL`` before the command points ``s3a://`` paths at an S3-compatible store; the keys
come from the environment variables AWS_ACCESS_KEY_ID and AWS_SECRET_ACCESS_KEY.

The month is validated before a session starts. Any error ends the process
with exit code 1, so a scheduler marks the task failed and can retry it.
"""

from __future__ import annotations

import argparse
import logging
import os
import sys

from tripflow.functions import validate_month


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripflow")
    parser.add_argument("--s3-endpoint", help="S3-compatible store behind s3a:// paths")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest")
    ingest.add_argument("lake_root")
    ingest.add_argument("source_pattern", help="source path of a month, with a {month} placeholder")
    ingest.add_argument("year", type=int)
    ingest.add_argument("--min-bytes", type=int, default=1_000_000,
                        help="smallest acceptable landed file (default 1,000,000)")
    for name in ("clean", "rollup"):
        p = sub.add_parser(name)
        p.add_argument("lake_root")
        p.add_argument("month")
    load = sub.add_parser("load")
    load.add_argument("lake_root")
    load.add_argument("warehouse")
    load.add_argument("month")
    load.add_argument("--keep-strays", action="store_true",
                      help="insert rows dated outside the month too (reruns then duplicate them)")
    backfill = sub.add_parser("backfill")
    backfill.add_argument("lake_root")
    backfill.add_argument("warehouse")
    backfill.add_argument("year", type=int)
    return parser


def store_settings(endpoint: str | None) -> dict[str, str]:
    """Session settings for the store at ``endpoint``, with keys from the environment; none without one."""
    if not endpoint:
        return {}
    from tripflow.sources.lake import object_store_settings

    return object_store_settings(endpoint, os.environ["AWS_ACCESS_KEY_ID"], os.environ["AWS_SECRET_ACCESS_KEY"],
                                 ssl=endpoint.startswith("https://"))


def run(args: argparse.Namespace) -> None:
    from pyspark.sql import SparkSession

    from tripflow.plans import lake_jobs

    if getattr(args, "month", None) is not None:
        validate_month(args.month)
    spark = (SparkSession.builder.appName(f"tripflow-{args.command}")
             .config(map=store_settings(args.s3_endpoint)).getOrCreate())
    try:
        if args.command == "ingest":
            lake_jobs.ingest_lake_months(spark, args.lake_root, args.source_pattern, args.year,
                                         min_landed_bytes=args.min_bytes).show(12)
        elif args.command == "clean":
            print(lake_jobs.clean_lake_month(spark, args.lake_root, args.month))
        elif args.command == "rollup":
            print(lake_jobs.roll_up_lake_month(spark, args.lake_root, args.month))
        elif args.command == "load":
            print(lake_jobs.load_lake_month(spark, args.lake_root, args.warehouse, args.month,
                                            quarantine=not args.keep_strays))
        else:
            print(lake_jobs.backfill_lake(spark, args.lake_root, args.warehouse, args.year).count())
    finally:
        spark.stop()


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    try:
        args = _parser().parse_args(argv)
    except SystemExit as exc:
        return int(exc.code or 0) and 1
    try:
        run(args)
    except Exception as exc:
        print(f"ERROR: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
