"""Reading landed CSV files of the five feeds.

Files land under `{landing}/{feed}/...`. They are read as text and go through
the one line parser of sources.csv_lines, so a file and its landed lines load
the same rows. Lines that break the grammar or have another number of fields
are skipped, and so is the header, the line with the feed's column names.

As a stream, each feed is one query with its own checkpoint writing to its
raw table through the parquet file sink, which commits every file's rows
exactly once, also across restarts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.schemas import FEEDS, Feed
from wardflow.sources.csv_lines import split_fields

def _qualified(spark: SparkSession, path: str) -> str:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toString().rstrip("/")


def _raw_rows(lines: DataFrame, feed: Feed, landing_uri: str) -> DataFrame:
    """Accepted lines as raw rows with load time and relative path."""
    path = F.col("_metadata.file_path")
    rows = lines.where(F.col("value") != ",".join(feed.fields)).select(
        split_fields(F.col("value")).alias("fields"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("load_ts"),
        F.regexp_replace(path, "^" + re.escape(landing_uri) + "/", "").alias("src_file"))
    return (rows.where(F.size("fields") == len(feed.fields))
            .select(*[F.col("fields")[i].alias(c) for i, c in enumerate(feed.fields)], "load_ts", "src_file"))


def read_feed_files(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    """All landed files of one feed as raw rows (batch)."""
    f = FEEDS[feed]
    uri = _qualified(spark, landing)
    df = spark.read.option("recursiveFileLookup", True).text(f"{uri}/{feed}")
    return _raw_rows(df, f, uri)


def ingest_feed_files(spark: SparkSession, landing: str, raw_root: str, checkpoints: str,
                      feeds=tuple(FEEDS), available_now: bool = True,
                      processing_time: str | None = None) -> list:
    """Start one stream per feed from its landing folder into its raw table.

    Returns the started queries; with `available_now` they stop once every
    landed file has been loaded.
    """
    uri = _qualified(spark, landing)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = jvm_path(uri).getFileSystem(spark._jsc.hadoopConfiguration())
    queries = []
    for feed in feeds:
        f = FEEDS[feed]
        folder = jvm_path(f"{uri}/{feed}")
        if not fs.exists(folder):
            # A feed folder that nothing has landed in yet; the stream waits on it.
            fs.mkdirs(folder)
        stream = _raw_rows(spark.readStream.option("recursiveFileLookup", True).text(f"{uri}/{feed}"), f, uri)
        writer = (stream.writeStream.format("parquet")
                  .option("path", f"{raw_root.rstrip('/')}/{f.raw_table}.parquet")
                  .option("checkpointLocation", f"{checkpoints.rstrip('/')}/{feed}"))
        writer = writer.trigger(processingTime=processing_time) if processing_time \
            else writer.trigger(availableNow=available_now)
        queries.append(writer.start())
    return queries
