"""Loading landed CSV lines into the raw feed tables as a stream.

The stream drops lines that came before: Spark keeps file and line number of each
in the query's state, so that a file landed twice loads once and its lines may
arrive in several micro-batches. Each micro-batch parses its lines (see
sources.csv_lines), appends the accepted rows of each feed to that feed's raw
table with the file's landing time as load_ts and its path as src_file, and
records a per-file summary. Parts are written under the micro-batch id and
committed last, so a replay after a stop rewrites its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans.store import TableStore
from wardflow.schemas import FEEDS, LANDED_LINES_SCHEMA
from wardflow.sources import csv_lines as cl
from wardflow.streaming.sources import stream_table


class LineLoader:
    """foreachBatch handler appending parsed landed lines to the raw tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        lines = batch.persist()
        try:
            accepted = cl.parse_lines(lines).filter("accepted")
            for feed in FEEDS:
                store.write(cl.feed_rows(accepted, feed), FEEDS[feed].raw_table, batch_id)
            store.write(cl.ingest_summary(lines), "ingest_summary", batch_id)
            store.commit(batch_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        finally:
            lines.unpersist()

    def raw(self, feed: str) -> DataFrame | None:
        return self.store.read_parts(FEEDS[feed].raw_table)

    def summary(self) -> DataFrame | None:
        """One row per file: its lines loaded and skipped over all micro-batches."""
        parts = self.store.read_parts("ingest_summary")
        return None if parts is None else parts.groupBy("feed", "src_file").agg(
            F.max("load_ts").alias("load_ts"), F.sum("rows_loaded").alias("rows_loaded"),
            F.sum("rows_skipped").alias("rows_skipped"))


def ingest_landed_lines(spark: SparkSession, landing_root: str, work: str,
                        max_files_per_trigger: int | None = None) -> LineLoader:
    """Drain the landed lines into raw tables under `work`; return the loader."""
    loader = LineLoader(spark, work)
    source = stream_table(spark, landing_root, "landed_lines", LANDED_LINES_SCHEMA,
                          max_files_per_trigger)
    query = (source.dropDuplicates(["file_path", "line_no"]).writeStream.foreachBatch(loader)
             .option("checkpointLocation", f"{work}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return loader
