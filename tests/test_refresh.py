"""The stored refresh: replay changes nothing, a stop before commit heals,
and many small refreshes equal one big one."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wardflow import warehouse as wh
from wardflow.plans import curate as cu
from wardflow.plans import refresh as rf
from wardflow.plans import validate as va
from wardflow.plans.store import TableStore
from wardflow.schemas import FEEDS
from wardflow.sources.raw import RawTables, read_consumed_files

from tests.conftest import data_dir

ALL = rf.VALIDATED_TABLES + ["error_log"] + rf.CURATED_TABLES + ["anomaly_log"]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _snapshot(w):
    out = {}
    for t in ALL:
        df = w.table(t)
        if t == "error_log":
            df = df.select("table_name", "error_type", "record_text")
        elif t == "anomaly_log":
            df = df.drop("detected_at")
        elif t == "fact_healthcare":
            df = df.drop("fact_sk")   # numbered afresh by every rebuild
        out[t] = df
    return out


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def full_run(spark, folder):
    w = rf.Warehouse(spark, tempfile.mkdtemp(prefix="wardflow-full-"))
    w.refresh(RawTables(spark, folder))
    return w


def test_gate_skips_replay(spark, folder, full_run):
    before = {t: df.count() for t, df in _snapshot(full_run).items()}
    outcome = full_run.refresh(RawTables(spark, folder))
    assert outcome.skipped and not any(outcome.pending_rows.values())
    after = {t: df.count() for t, df in _snapshot(full_run).items()}
    assert before == after


def test_stored_tables_equal_queries(spark, folder, full_run):
    raw = RawTables(spark, folder)
    assert _same(full_run.table("dim_patient").drop("start_ts"), cu.dim_patient(raw.patients))
    assert _same(full_run.table("dim_doctor"), cu.dim_doctor(va.clean_doctors(raw.doctors)))
    assert _same(full_run.table("dim_diagnosis"), wh.dim_diagnosis(spark, folder))
    assert _same(full_run.table("patients"), va.clean_patients(raw.patients))
    assert _same(full_run.table("medical_records"), va.clean_medical(raw.medical))
    fact = full_run.table("fact_healthcare")
    assert fact.select("fact_sk").distinct().count() == fact.count()
    total = fact.agg(F.sum("appointment_count")).first()[0]
    rec = wh.fact_reconciliation(spark, folder).first()
    assert total == rec["fact_appointments"]


def test_many_runs_equal_one(spark, folder, full_run):
    """Applying the loads in four runs, with a stop inside one, gives the
    same tables and the same dimension keys as one run over everything."""
    raw = RawTables(spark, folder)
    files = (raw.patients.select("src_file", "load_ts")
             .unionByName(raw.appointments.select("src_file", "load_ts"))
             .unionByName(raw.billing.select("src_file", "load_ts"))
             .unionByName(raw.doctors.select("src_file", "load_ts"))
             .unionByName(raw.medical.select("src_file", "load_ts"))
             .distinct())
    cuts = ["2024-09-01", "2025-06-01", "2026-03-01"]
    w = rf.Warehouse(spark, tempfile.mkdtemp(prefix="wardflow-steps-"))
    lower = None
    for cut in cuts + [None]:
        chunk = files
        if cut is not None:
            chunk = chunk.filter(F.col("load_ts") < F.lit(cut).cast("timestamp_ntz"))
        if lower is not None:
            chunk = chunk.filter(F.col("load_ts") >= F.lit(lower).cast("timestamp_ntz"))
        lower = cut
        only = chunk.select(F.col("src_file").alias("file_path"))
        if cut == "2025-06-01":
            original = TableStore.commit

            def broken(self, run, run_ts, note=""):
                raise RuntimeError("stopped before the commit")

            TableStore.commit = broken
            try:
                with pytest.raises(RuntimeError):
                    w.refresh(raw, only_files=only)
            finally:
                TableStore.commit = original
        w.refresh(raw, only_files=only)
    got, want = _snapshot(w), _snapshot(full_run)
    for t in ALL:
        assert _same(got[t], want[t]), t


def test_incremental_refresh_after_earlier_runs(spark, folder, full_run):
    """Consumed files replayed first, then the scheduled refresh: same end state."""
    raw = RawTables(spark, folder)
    w = rf.Warehouse(spark, tempfile.mkdtemp(prefix="wardflow-incr-"))
    first = w.refresh(raw, only_files=read_consumed_files(spark, folder))
    second = w.refresh(raw)
    assert not first.skipped and not second.skipped
    assert sum(second.pending_rows.values()) > 0
    got, want = _snapshot(w), _snapshot(full_run)
    for t in ALL:
        assert _same(got[t], want[t]), t


def test_incremental_refresh_without_pending_files(spark, folder, full_run, tmp_path):
    """With every file consumed earlier, the fact and the anomaly log are built too."""
    for feed in FEEDS.values():
        os.symlink(f"{folder}/{feed.raw_table}.parquet", tmp_path / f"{feed.raw_table}.parquet")
    files = full_run.store.read_parts("consumed_files").select("file_path")
    files.write.parquet(str(tmp_path / "consumed_files.parquet"))
    got = wh.incremental_refresh(spark, str(tmp_path))
    assert _same(got, full_run.row_counts(ALL))


def test_small_refreshes_write_little_and_merge_their_parts(spark, folder, full_run, monkeypatch):
    """A refresh writes only the patients it brings, and many refreshes leave few folders."""
    monkeypatch.setattr(rf, "MERGE_EVERY", 3)
    raw = RawTables(spark, folder)
    w = rf.Warehouse(spark, tempfile.mkdtemp(prefix="wardflow-small-"))
    loads = [r[0] for r in raw.patients.select("load_ts").distinct().orderBy("load_ts").collect()]
    cuts = loads[-7:]
    for cut in cuts:
        files = [r[0] for r in raw.patients.where(F.col("load_ts") <= F.lit(str(cut)).cast("timestamp_ntz")).select("src_file").distinct().collect()]
        before = w.store.last_committed() or 0
        w.refresh(raw, only_files=spark.createDataFrame([(f,) for f in files], "file_path string"), build_fact=False, detect=False)
        if before and (before + 1) % 3:
            part = spark.read.parquet(w.store.path("patients", before + 1))
            brought = raw.patients.where(F.col("load_ts") == F.lit(str(cut)).cast("timestamp_ntz")).select("patient_id").distinct()
            assert part.count() == brought.where("patient_id is not null").count()
    assert _same(w.table("patients"), va.clean_patients(raw.patients))
    assert w.store.read_parts("consumed_files").count() == len(files)
    for table in ("patients", "error_log", "consumed_files", "dim_patient"):
        assert len(os.listdir(os.path.join(w.store.root, table))) <= 5, table


def test_a_later_session_reads_what_the_refresh_left(spark, folder, full_run):
    later = spark.newSession()
    later.conf.set(wh.STORE_CONF, full_run.store.root)
    before = sorted(os.path.join(d, f) for d, _, files in os.walk(full_run.store.root) for f in files)
    report = wh.kpi_noshows(later, "no raw tables needed")
    scans = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert len(scans) == 2 and any("fact_healthcare" in s for s in scans) and any("dim_doctor" in s for s in scans)
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, wh.kpi_noshows(spark, folder).collect()))
    assert sorted(os.path.join(d, f) for d, _, files in os.walk(full_run.store.root) for f in files) == before


def test_a_refresh_reads_recent_loads_only(spark, folder):
    """After a full refresh, later ones skip older row groups, yet find a late file."""
    raw = RawTables(spark, folder)
    w = rf.Warehouse(spark, tempfile.mkdtemp(prefix="wardflow-recent-"))
    w.refresh(raw, build_fact=False, detect=False)
    newest = dt.datetime.fromisoformat(w.store.note(1))
    assert newest == max(raw[feed].agg(F.max("load_ts")).first()[0] for feed in FEEDS)
    plan = w.pending_files(raw, since=w.store.note(1))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "_raw" in line]
    assert len(scans) == 5 and all("GreaterThanOrEqual(load_ts" in s for s in scans)
    late = spark.createDataFrame([("P-new", "Ann", "F", "30", "Bonn", newest - dt.timedelta(days=2), "patients/late.csv")], raw.patients.schema)
    more = {feed: raw[feed].unionByName(late) if feed == "patients" else raw[feed] for feed in FEEDS}
    outcome = w.refresh(more, build_fact=False, detect=False)
    assert outcome.pending_rows == {feed: int(feed == "patients") for feed in FEEDS}
    assert w.table("patients").where("patient_id = 'P-new'").count() == 1
    assert w.refresh(more).skipped
