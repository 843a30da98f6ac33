"""Command line: refresh a stored warehouse, run a job, or keep the streams running.

    python -m wardflow refresh --raw RAW_FOLDER --store STORE_FOLDER
    python -m wardflow job kpi_noshows --raw RAW_FOLDER [--store STORE_FOLDER] [--out OUT_FOLDER]
    python -m wardflow stream --raw RAW_FOLDER --store STORE_FOLDER --every "1 minute"
    python -m wardflow ingest --landing LANDING --raw RAW_FOLDER --checkpoints FOLDER
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wardflow import warehouse as wh
from wardflow.session import build_session


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(wh, inspect.isfunction)
            if fn.__module__ == wh.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters) == ["spark", "root"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wardflow")
    parser.add_argument("--master", default=None, help="Spark master; the cluster's by default")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="apply pending raw files to the stored warehouse")
    refresh.add_argument("--raw", required=True, help="folder of the raw feed tables")
    refresh.add_argument("--store", required=True, help="folder of the stored warehouse")
    refresh.add_argument("--consumed", help="folder holding consumed_files of an earlier system")

    job = sub.add_parser("job", help="run one job and show or write its result")
    job.add_argument("name", choices=sorted(_jobs()))
    job.add_argument("--raw", required=True)
    job.add_argument("--store", help="read the warehouse that refresh keeps in this folder")
    job.add_argument("--out", help="write the result here as parquet instead of showing it")

    stream = sub.add_parser("stream", help="clean the five feeds continuously")
    stream.add_argument("--raw", required=True)
    stream.add_argument("--store", required=True)
    stream.add_argument("--every", default="1 minute", help="trigger interval")

    ingest = sub.add_parser("ingest", help="load landed CSV files into the raw tables")
    ingest.add_argument("--landing", required=True, help="folder with one sub-folder per feed")
    ingest.add_argument("--raw", required=True)
    ingest.add_argument("--checkpoints", required=True)
    ingest.add_argument("--every", help="keep running on this interval instead of draining once")

    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.command == "refresh":
        from wardflow.plans.refresh import Warehouse
        from wardflow.sources.raw import RawTables, read_consumed_files
        earlier = read_consumed_files(spark, args.consumed) if args.consumed else None
        outcome = Warehouse(spark, args.store).refresh(RawTables(spark, args.raw),
                                                       earlier_consumed=earlier)
        print("skipped: nothing pending" if outcome.skipped else f"committed run {outcome.run}",
              outcome.pending_rows)
    elif args.command == "job":
        if args.store:
            spark.conf.set(wh.STORE_CONF, args.store)
        df = _jobs()[args.name](spark, args.raw)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "ingest":
        from wardflow.sources.csv_files import ingest_feed_files
        for q in ingest_feed_files(spark, args.landing, args.raw, args.checkpoints,
                                   processing_time=args.every):
            q.awaitTermination()
    else:
        from wardflow.schemas import FEEDS
        from wardflow.streaming.feeds import run_feed_stream
        queries = [run_feed_stream(spark, args.raw, feed, args.store, processing_time=args.every)[0] for feed in FEEDS]
        for q in queries:
            q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
