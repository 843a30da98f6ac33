"""Landed CSV files load into raw tables like the line parser reads them."""

import os
import tempfile

from pyspark.sql import functions as F

from wardflow.schemas import FEEDS
from wardflow.sources import csv_lines as cl
from wardflow.sources.csv_files import ingest_feed_files, read_feed_files
from wardflow.sources.raw import read_landed_lines, read_raw

from tests.conftest import data_dir


def _write_files(lines, landing, paths):
    """Write the landed lines of some files back out as CSV files."""
    for path in paths:
        rows = sorted((r.line_no, r.line) for r in lines.filter(F.col("file_path") == path).collect())
        target = os.path.join(landing, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as out:
            out.write("\n".join(line for _, line in rows) + "\n")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_files_load_once_like_the_line_parser(spark):
    lines = read_landed_lines(spark, data_dir("sf0.001"))
    paths = sorted(r.file_path for r in lines.select("file_path").distinct().collect())
    landing = tempfile.mkdtemp(prefix="wardflow-csv-")
    raw = tempfile.mkdtemp(prefix="wardflow-raw-")
    checkpoints = tempfile.mkdtemp(prefix="wardflow-ck-")
    _write_files(lines, landing, paths[: len(paths) // 2])
    for q in ingest_feed_files(spark, landing, raw, checkpoints):
        q.awaitTermination()
    _write_files(lines, landing, paths[len(paths) // 2:])
    for q in ingest_feed_files(spark, landing, raw, checkpoints):
        q.awaitTermination()
    accepted = cl.parse_lines(lines).filter("accepted")
    for feed in FEEDS:
        want = cl.feed_rows(accepted, feed).drop("load_ts")
        if want.count() == 0:
            continue
        got = read_raw(spark, raw, feed).drop("load_ts")
        assert _same(got, want), feed
        batch = read_feed_files(spark, landing, feed).drop("load_ts")
        assert _same(batch, want), feed
