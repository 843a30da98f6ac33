"""Streams survive a stop and a failed micro-batch without loss or repeats."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from wardflow.plans import validate as va
from wardflow.schemas import FEEDS
from wardflow.sources.raw import RawTables
from wardflow.streaming import feeds as sf
from wardflow.streaming.feeds import FeedCleaner

from tests.conftest import data_dir


def _split_feed(spark, src_root, feed, out_root, pieces=4):
    """Write a raw table as several files, cutting inside load_ts batches.

    Rows are ordered by load_ts and split by row position, so at least one
    batch is spread over two files and hence over two micro-batches.
    """
    f = FEEDS[feed]
    df = RawTables(spark, src_root)[feed]
    rows = df.orderBy("load_ts", *f.fields).collect()
    folder = os.path.join(out_root, f"{f.raw_table}.parquet")
    size = max(1, len(rows) // pieces + 1)
    for i in range(0, len(rows), size):
        part = spark.createDataFrame(rows[i:i + size], f.raw_schema)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"piece={i:06d}"))
    return folder


def _pieces(folder):
    return sorted(p for p in os.listdir(folder) if p.startswith("piece="))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_sources(spark):
    src = data_dir("sf0.001")
    full = tempfile.mkdtemp(prefix="wardflow-split-")
    for feed in ("patients", "appointments", "billing", "medical"):
        _split_feed(spark, src, feed, full)
    return src, full


@pytest.mark.parametrize("feed", ["patients", "appointments", "billing", "medical"])
def test_stream_restart_and_failed_batch(spark, split_sources, feed, monkeypatch):
    src, full = split_sources
    table = FEEDS[feed].raw_table
    landing = tempfile.mkdtemp(prefix="wardflow-landing-")
    src_folder = os.path.join(full, f"{table}.parquet")
    dst_folder = os.path.join(landing, f"{table}.parquet")
    os.makedirs(dst_folder)
    pieces = _pieces(src_folder)
    half = len(pieces) // 2
    for p in pieces[:half]:
        shutil.copytree(os.path.join(src_folder, p), os.path.join(dst_folder, p))
    work = tempfile.mkdtemp(prefix="wardflow-stream-")

    # First run: the first half of the files, one file per micro-batch.
    q, _ = sf.run_feed_stream(spark, landing, feed, work, max_files_per_trigger=1)
    q.awaitTermination()

    # More files land; the next micro-batch fails after writing part of its output.
    for p in pieces[half:]:
        shutil.copytree(os.path.join(src_folder, p), os.path.join(dst_folder, p))
    original = FeedCleaner.__call__
    calls = {"n": 0}

    def failing(self, batch, batch_id):
        calls["n"] += 1
        if calls["n"] == 1:
            self.store.write(batch.select(*FEEDS[feed].fields, "load_ts"), self.table, batch_id)
            raise RuntimeError("stopped in the middle of a micro-batch")
        return original(self, batch, batch_id)

    monkeypatch.setattr(FeedCleaner, "__call__", failing)
    q, _ = sf.run_feed_stream(spark, landing, feed, work, max_files_per_trigger=1)
    with pytest.raises(Exception):
        q.awaitTermination()
    monkeypatch.setattr(FeedCleaner, "__call__", original)

    # Restart from the checkpoint and drain.
    q, cleaner = sf.run_feed_stream(spark, landing, feed, work, max_files_per_trigger=1)
    q.awaitTermination()

    raw = RawTables(spark, src)[feed]
    expected = {"patients": va.clean_patients, "appointments": va.clean_appointments,
                "billing": va.clean_billing, "medical": va.clean_medical}[feed](raw)
    assert _same(cleaner.validated(), expected)
    if feed in sf.ERROR_FEEDS:
        got = cleaner.errors().select("table_name", "error_type", "record_data")
        want = sf.ERROR_FEEDS[feed](raw).select("table_name", "error_type", "record_data")
        assert _same(got, want)


def test_error_stream_restart(spark, split_sources):
    src, full = split_sources
    landing = tempfile.mkdtemp(prefix="wardflow-landing-")
    table = FEEDS["appointments"].raw_table
    src_folder = os.path.join(full, f"{table}.parquet")
    dst_folder = os.path.join(landing, f"{table}.parquet")
    os.makedirs(dst_folder)
    pieces = _pieces(src_folder)
    work = tempfile.mkdtemp(prefix="wardflow-errors-")
    out, ck = os.path.join(work, "rows"), os.path.join(work, "_checkpoint")
    for chunk in (pieces[:2], pieces[2:]):
        for p in chunk:
            shutil.copytree(os.path.join(src_folder, p), os.path.join(dst_folder, p))
        sf.error_stream(spark, landing, "appointments", out, ck, 1).awaitTermination()
    got = spark.read.parquet(out).select("table_name", "error_type", "record_data")
    want = sf.ERROR_FEEDS["appointments"](RawTables(spark, src).appointments) \
        .select("table_name", "error_type", "record_data")
    assert _same(got, want)
    assert got.filter(F.col("error_type") != "INVALID_DATE").count() == 0


def test_derived_streams_equal_batch(spark):
    from wardflow import warehouse as wh
    from wardflow.plans import anomalies as an
    folder = data_dir("odd")
    raw = RawTables(spark, folder)
    overload = wh.stream_doctor_overload(spark, folder)
    want = an.overloaded_days(va.clean_appointments(raw.appointments)) \
        .select("doctor_id", "appointment_date", F.col("appointments").cast("bigint"))
    assert _same(overload, want)
    totals = wh.stream_billing_month_totals(spark, folder)
    bills = va.clean_billing(raw.billing)
    want = bills.groupBy(F.year("billing_date").alias("year"), F.month("billing_date").alias("month")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("bills"), F.sum("amount").alias("amount"))
    assert _same(totals, want)


def test_ingest_loads_each_file_once(spark):
    from wardflow.sources import csv_lines as cl
    from wardflow.sources.raw import read_landed_lines
    from wardflow.streaming.ingest import ingest_landed_lines
    lines = read_landed_lines(spark, data_dir("sf0.001"))
    files = sorted(r.file_path for r in lines.select("file_path").distinct().collect())
    landing = tempfile.mkdtemp(prefix="wardflow-landed-")
    folder = os.path.join(landing, "landed_lines.parquet")
    work = tempfile.mkdtemp(prefix="wardflow-ingest-")

    def land(i, path):
        lines.filter(F.col("file_path") == path).coalesce(1).write.parquet(
            os.path.join(folder, f"arrival={i:04d}"))

    for i, path in enumerate(files[:2]):
        land(i, path)
    ingest_landed_lines(spark, landing, work, max_files_per_trigger=1)
    for i, path in enumerate(files[2:], start=2):
        land(i, path)
    land(len(files), files[0])          # the first file lands a second time
    loader = ingest_landed_lines(spark, landing, work, max_files_per_trigger=1)

    got = loader.summary().select("feed", "src_file", "load_ts", "rows_loaded", "rows_skipped")
    assert _same(got, cl.ingest_summary(lines))
    for feed, f in FEEDS.items():
        expected = cl.feed_rows(cl.parse_lines(lines).filter("accepted"), feed)
        assert _same(loader.raw(feed).select(*expected.columns), expected), feed


@pytest.mark.parametrize("merge_every", [32, 2])
def test_totals_follow_the_changes_of_many_batches(spark, split_sources, monkeypatch, merge_every):
    from wardflow.plans import anomalies as an
    monkeypatch.setattr(sf, "MERGE_EVERY", merge_every)
    src, full = split_sources
    raw = RawTables(spark, src)
    work = tempfile.mkdtemp(prefix="wardflow-derived-")
    q, cleaner = sf.run_feed_stream(spark, full, "appointments", work + "/a", sf.doctor_days(), max_files_per_trigger=1)
    q.awaitTermination()
    assert _same(cleaner.validated(), va.clean_appointments(raw.appointments))
    want = an.overloaded_days(va.clean_appointments(raw.appointments)) \
        .select("doctor_id", "appointment_date", F.col("appointments").cast("bigint"))
    assert _same(sf.overloaded_days(cleaner), want)
    q, cleaner = sf.run_feed_stream(spark, full, "billing", work + "/b", sf.billing_months(), max_files_per_trigger=1)
    q.awaitTermination()
    want = va.clean_billing(raw.billing).groupBy(F.year("billing_date").alias("year"), F.month("billing_date").alias("month")) \
        .agg(F.count(F.lit(1)).alias("bills"), F.sum("amount").alias("amount"))
    assert _same(cleaner.totals.read(cleaner.store), want)


def _land(spark, feed, root, name, rows):
    f = FEEDS[feed]
    spark.createDataFrame(rows, f.raw_schema).coalesce(1).write.parquet(os.path.join(root, f"{f.raw_table}.parquet", name))


def test_a_late_first_load_takes_the_old_value_back(spark):
    """The bill's first load arrives last: its amount and month replace the old ones."""
    early, late = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 2)
    root, work = tempfile.mkdtemp(prefix="wardflow-land-"), tempfile.mkdtemp(prefix="wardflow-late-")

    def totals():
        q, cleaner = sf.run_feed_stream(spark, root, "billing", work, sf.billing_months(), max_files_per_trigger=1)
        q.awaitTermination()
        return sorted(tuple(r) for r in cleaner.totals.read(cleaner.store).collect()), cleaner

    _land(spark, "billing", root, "part=0", [("B1", "P1", "2026-02-01", "50", None, late, "x"), ("B2", "P1", "2026-02-01", "7", None, late, "x")])
    assert totals()[0] == [(2026, 2, 2, 57.0)]
    _land(spark, "billing", root, "part=1", [("B1", "P1", "2026-01-03", "20", None, early, "y"), ("B2", "P1", "2026-02-01", "7", None, late, "z")])
    found, cleaner = totals()
    assert found == [(2026, 1, 1, 20.0), (2026, 2, 1, 7.0)]
    part = spark.read.parquet(cleaner.store.path("billing", 1))
    assert [r.billing_id for r in part.collect()] == ["B1"]   # the copy of B2 changes nothing


def test_a_file_split_over_two_batches_loads_in_full(spark):
    from wardflow.sources.raw import read_landed_lines
    from wardflow.streaming.ingest import ingest_landed_lines

    lines = read_landed_lines(spark, data_dir("sf0.001"))
    totals = []
    for parts in (["true"], ["line_no % 2 = 0", "line_no % 2 = 1 or line_no < 5"]):
        landing = tempfile.mkdtemp(prefix="wardflow-landed-")
        for i, part in enumerate(parts):
            lines.where(part).coalesce(1).write.parquet(os.path.join(landing, "landed_lines.parquet", f"arrival={i}"))
        loader = ingest_landed_lines(spark, landing, tempfile.mkdtemp(prefix="wardflow-lines-"), max_files_per_trigger=1)
        totals.append(sorted((r.src_file, r.rows_loaded, r.rows_skipped) for r in loader.summary().collect()))
    assert totals[0] == totals[1]
