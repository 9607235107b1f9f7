"""Command line: run one job over a folder of raw tables and write or show its result.

    python -m clvforge list
    python -m clvforge run customer_lifetime_value /data/raw --out /data/reports/clv
    python -m clvforge run audit_orphan_orders /data/raw --show 20
    python -m clvforge refresh /data/raw /data/published --fallback /data/fallback
"""

from __future__ import annotations

import argparse
import logging
import sys

from clvforge.plans import etl, jobs
from clvforge.session import build_session


def available_jobs() -> dict:
    return {name[: -len("_job")]: getattr(jobs, name) for name in sorted(dir(jobs)) if name.endswith("_job")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clvforge", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding raw_customers, customer_feed, raw_orders, exchange_rates")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    refresh = sub.add_parser("refresh", help="full refresh of the published star schema")
    refresh.add_argument("data_dir")
    refresh.add_argument("target")
    refresh.add_argument("--fallback", help="CSV location used when the target cannot be written")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)

    if args.command == "list":
        print("\n".join(available_jobs()))
        return 0
    spark = build_session(master=args.master)
    if args.command == "refresh":
        result = etl.etl_full_refresh(spark, args.data_dir, args.target, args.fallback)
        result.stage_dataframe(spark).show(truncate=False)
        return 0
    job = available_jobs().get(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    df = job(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
