"""Physical plans keep the properties the jobs rely on at scale."""

import inspect
import tempfile

import pytest
from pyspark.sql import functions as F

from wardflow import warehouse as wh
from wardflow.operators.keys import assign_keys
from wardflow.plans import analytics as al
from wardflow.plans import curate as cu
from wardflow.plans import kpis as kp
from wardflow.plans import refresh as rf
from wardflow.plans import validate as va
from wardflow.plans.store import RUN, TableStore
from wardflow.sources.raw import RawTables, read_consumed_files

from tests.conftest import data_dir

# Jobs that run streams, write stores or train a model while being built.
EAGER = {"clean_warehouse", "load_curated", "incremental_refresh", "stream_clean_feeds",
         "stream_error_log", "stream_doctor_overload", "stream_billing_month_totals",
         "ingest_feeds", "noshow_propensity", "change_feed",
         "clean_patients_literal"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    return sorted(name for name, fn in inspect.getmembers(wh, inspect.isfunction)
                  if fn.__module__ == wh.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "root"]
                  and name not in EAGER)


@pytest.mark.parametrize("name", _jobs())
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(wh, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_picks_combine_before_the_shuffle(spark):
    plan = _plan(va.clean_appointments(RawTables(spark, data_dir("sf0.001")).appointments))
    assert "partial_max" in plan
    assert "isnotnull(appointment_id" in plan.split("FileScan")[1]


def test_pending_rows_prune_the_scan(spark):
    folder = data_dir("sf0.01")
    w = rf.Warehouse(spark, tempfile.mkdtemp(prefix="wardflow-plan-"))
    raw = RawTables(spark, folder)
    files = w.pending_files(raw, read_consumed_files(spark, folder)).checkpoint()
    starts = {r["feed"]: r["start"] for r in
              files.groupBy("feed").agg(F.min("load_ts").alias("start")).collect()}
    plan = _plan(w.pending(raw, files, starts)["appointments"])
    scan = [line for line in plan.splitlines() if "FileScan" in line and "appointments_raw" in line]
    assert scan and "GreaterThanOrEqual(load_ts" in scan[0]


def test_fact_has_no_key_window_over_patients(spark):
    """The fact's windows are per patient-day and per patient disease list,
    never a numbering over whole tables."""
    v = va.validate_all(RawTables(spark, data_dir("sf0.001")))
    assert "row_number" not in _plan(cu.build_fact(v, cu.dim_date(spark)))


def test_visits_are_counted_below_the_doctor_join(spark):
    """A doctor with a tenth of all visits is joined by groups, not by visits."""
    v = va.validate_all(RawTables(spark, data_dir("sf0.001")))
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(cu.build_fact(v, cu.dim_date(spark)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    lines = plan.splitlines()
    joins = [i for i, line in enumerate(lines) if "LeftSemi" in line and "doctor_id" in line]
    counts = [i for i, line in enumerate(lines) if "Aggregate" in line and "no_show_count" in line or "partial_sum(CASE WHEN (status" in line]
    assert joins and counts and min(counts) > max(joins)


def test_kpis_scan_the_fact_and_one_dimension(spark):
    plan = _plan(wh.kpi_patient_360(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2 and sum("appointment_count" in s for s in scans) == sum("is_current" in s for s in scans) == 1


def _where(plan: str, *words: str) -> list[int]:
    """Lines of a plan with all the words; deeper steps have greater numbers."""
    return [i for i, line in enumerate(plan.splitlines()) if all(w in line for w in words)]


def test_visits_and_bills_move_by_patient_once(spark):
    days = spark.sql("select 'A1' appointment_id, 'P1' patient_id, 'D1' doctor_id, date'2025-01-06' appointment_date, 'NO_SHOW' status")
    bills = spark.sql("select 'P1' patient_id, date'2025-01-06' billing_date, 5D amount")
    v = va.Validated(days.select("patient_id"), days.select("doctor_id"), days, bills, days.selectExpr("patient_id", "'Flu' disease"))
    fact = cu.build_fact(v, cu.dim_date(spark))
    assert not _where(_plan(fact), "Exchange hashpartitioning(", "appointment_date")
    assert [(r.appointment_count, r.no_show_count, r.billing_amount) for r in fact.collect()] == [(1, 1, 5)]


def test_pending_rows_stay_where_they_are(spark):
    folder = data_dir("sf0.001")
    w = rf.Warehouse(spark, tempfile.mkdtemp(prefix="wardflow-plan-"))
    raw = RawTables(spark, folder)
    files = w.pending_files(raw).checkpoint()
    start = files.agg(F.min("load_ts")).first()[0]
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(w.pending(raw, files, {"appointments": start})["appointments"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    assert not _where(plan, "Exchange hashpartitioning(")


def test_measures_are_summed_below_the_dimension_join(spark):
    fact = spark.createDataFrame([(1, 1, 1, 1, 0)], "doctor_sk long, patient_sk long, appointment_count long, no_show_count long, billing_amount int")
    doctors = spark.createDataFrame([(1, "Lee")], "doctor_sk long, doctor_name string")
    patients = spark.createDataFrame([(1, "P1", "Ann")], "patient_sk long, patient_id string, name string")
    for report, dimension, key in ((kp.missed, doctors, "doctor_sk"), (kp.noshows, doctors, "doctor_sk"), (kp.patient_360, patients, "patient_sk")):
        plan = _plan(report(fact, dimension))
        assert max(_where(plan, "Aggregate", f"keys=[{key}")) > min(_where(plan, "Join"))


def test_monthly_summaries_move_once(spark):
    visits = spark.sql("select 'D1' doctor_id, 'P1' patient_id, date'2025-01-06' appointment_date")
    panels = spark.createDataFrame(al.monthly_panels(visits).collect(), "doctor_id string, month date, patients binary")
    plan = _plan(al.panel_size(panels))
    assert min(_where(plan, "Exchange")) > max(_where(plan, "Generate"))


def test_estimates_use_summaries_that_grow_with_the_patients(spark):
    visits = spark.sql("select 'D1' doctor_id, 'P1' patient_id, date'2025-01-06' appointment_date")
    estimates = al.approx_distinct_patients_by_doctor_month(visits)
    assert _where(_plan(estimates), "ObjectHashAggregate")
    assert [tuple(r) for r in estimates.collect()] == [("D1", 2025, 1, 1)]


def test_patient_states_move_by_patient_once(spark):
    rows = spark.sql("select 'P1' patient_id, 'Ann' name, 'F' gender, '30' age, 'Loya' city, timestamp_ntz'2025-01-06 02:00:00' load_ts")
    states = cu.run_patient_states(rows, rows.select("patient_id", "gender"))
    assert not _where(_plan(states), "Exchange hashpartitioning(", "load_ts")
    kept = []
    dim = cu.merge_dim_patient(None, states, lambda versions: kept.append(versions) or versions)
    assert len(kept) == 1 and [(r.patient_sk, r.patient_id, r.age) for r in dim.collect()] == [(1, "P1", 30)]


def test_rows_are_numbered_once_for_their_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "name string, batch int")
    keyed = assign_keys(rows, "sk", ["name"], batch="batch")
    assert len(_where(_plan(keyed), "Window [row_number()")) == 1
    assert sorted(tuple(r) for r in keyed.select("name", "sk").collect()) == [("a", 1), ("b", 2)]


def test_a_single_part_is_read_without_grouping(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wardflow-plan-"))
    for run, name in ((1, "Ann"), (2, "Eve")):
        store.write(spark.createDataFrame([("P1", name, run)], f"patient_id string, name string, {RUN} long"), "patients", run)
        latest = store.read_latest("patients", "patient_id", as_of=run)
        assert bool(_where(_plan(latest), "Aggregate")) == (run == 2)
        assert [tuple(r) for r in latest.collect()] == [("P1", name)]
