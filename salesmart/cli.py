"""Command line for the warehouse jobs, for use with spark-submit.

    spark-submit --py-files salesmart.zip -m salesmart.cli bootstrap --landing L --warehouse W
    python -m salesmart.cli load-day --landing L --warehouse W [--date 2023-04-15] [--quarantine]
    python -m salesmart.cli backfill --landing L --warehouse W --from 2023-04-01 --to 2023-04-30
    python -m salesmart.cli publish-day --landing L --warehouse W --date 2023-04-10

With `--csv`, the landing folder holds `feed_files.parquet` and the CSV files
that it lists.  The session comes from `SparkSession.builder.getOrCreate()`, so cluster
settings (master, `spark.checkpoint.dir`, memory) come from spark-submit.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from salesmart import jobs
from salesmart.sources.csv_landing import CsvLanding
from salesmart.sources.landing import Landing
from salesmart.warehouse import Warehouse


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="salesmart", description="Retail sales data mart jobs")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("bootstrap", "load-day", "backfill", "publish-day"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--landing", required=True, help="folder with feed_files and the feed tables")
        cmd.add_argument("--csv", action="store_true", help="read the landed CSV files that feed_files lists, not the feed tables")
        cmd.add_argument("--warehouse", required=True, help="root folder of the stage and mart tables")
        if name in ("bootstrap", "load-day"):
            cmd.add_argument("--quarantine", action="store_true", help="set rejected order rows aside")
        if name in ("load-day", "publish-day"):
            cmd.add_argument("--date", help="report date, YYYY-MM-DD (load-day: yesterday by default)")
        if name == "backfill":
            cmd.add_argument("--from", dest="start", required=True)
            cmd.add_argument("--to", dest="end", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"salesmart-{args.command}").getOrCreate()
    landing = (CsvLanding if args.csv else Landing).open(spark, args.landing)
    wh = Warehouse(spark, args.warehouse)
    if args.command == "bootstrap":
        jobs.bootstrap(landing, wh, quarantine=args.quarantine).show(truncate=False)
    elif args.command == "load-day":
        jobs.load_day(landing, wh, args.date, quarantine=args.quarantine).show(truncate=False)
    elif args.command == "backfill":
        jobs.backfill(landing, wh, args.start, args.end)
    elif args.command == "publish-day":
        if not args.date:
            raise SystemExit("publish-day needs --date")
        print(jobs.publish_facts(wh, args.date))


if __name__ == "__main__":
    main()
