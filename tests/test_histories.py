"""Reports through time: periods of validity, numbered sequences, restated months."""

import datetime as dt
import random

from pyspark.sql import functions as F

from wardflow import warehouse as wh
from wardflow.operators.sequences import number_in_parts
from wardflow.plans import histories as hs
from wardflow.sources.raw import RawTables, read_consumed_files

from tests.conftest import data_dir, normalized_rows


def day(text):
    return dt.date.fromisoformat(text)


def test_values_hold_from_their_first_day_until_the_next_version(spark):
    visits = [("A1", "P1", "D1", day("2026-01-04")), ("A2", "P1", "D1", day("2026-01-05")), ("A3", "P1", "D1", day("2026-01-11")),
              ("A4", "P1", "D1", day("2026-01-12")), ("A5", "P1", "D9", day("2027-01-01")), ("A6", None, None, day("2026-01-12")),
              ("A7", "p1", "D1", day("2026-01-20"))]
    patients = [("P1", 40, "Bonn", day("2026-01-05"), day("2026-01-12")),
                ("P1", 41, "Bonn", day("2026-01-12"), day("2026-01-12")),   # closed on the day it began
                ("P1", 41, "Köln", day("2026-01-12"), None)]
    doctors = [("D1", "GEN", day("2026-01-01"), day("2026-01-11")), ("D1", "ENT", day("2026-01-11"), None)]
    found = hs.visits_as_they_were(
        spark.createDataFrame([(*v, "COMPLETED") for v in visits],
                              "appointment_id string, patient_id string, doctor_id string, appointment_date date, status string"),
        spark.createDataFrame(patients, "patient_id string, age long, city string, start_date date, end_date date"),
        spark.createDataFrame(doctors, "doctor_id string, specialization string, start_date date, end_date date"))
    assert found.columns == ["appointment_id", "appointment_date", "status", "age", "city", "specialization"]
    assert {r.appointment_id: tuple(r)[3:] for r in found.collect()} == {
        "A1": (None, None, "GEN"), "A2": (40, "Bonn", "GEN"), "A3": (40, "Bonn", "ENT"), "A4": (41, "Köln", "ENT"),
        "A5": (41, "Köln", None), "A6": (None, None, None), "A7": (None, None, "ENT")}


def test_later_changes_leave_earlier_visits_alone(spark):
    folder = data_dir("sf0.001")
    full = wh.point_in_time_visits(spark, folder)
    assert full.count() == wh.clean_appointments(spark, folder).count()
    cut = F.lit(dt.date(2025, 6, 2))
    closed = wh.dim_patient(spark, folder).where(F.col("start_date") < cut)
    doctors = wh.doctor_specialization_history(spark, folder).where(F.col("start_date") < cut)
    before = hs.visits_as_they_were(wh.clean_appointments(spark, folder).where(F.col("appointment_date") < cut),
                                    closed.withColumn("end_date", F.when(F.col("end_date") < cut, F.col("end_date"))),
                                    doctors.withColumn("end_date", F.when(F.col("end_date") < cut, F.col("end_date"))))
    assert normalized_rows(before.collect()) == normalized_rows(full.where(F.col("appointment_date") < cut).collect())


def test_numbers_carry_on_from_part_to_part(spark):
    """One key has most rows, spread over a hundred parts with some repeated rows."""
    rng = random.Random(3)
    rows = [("big" if rng.random() < 0.8 else f"k{rng.randrange(50)}", rng.randrange(100), rng.choice([None, "a", "b", "c"])) for _ in range(5000)]
    table = spark.createDataFrame(rows, "k string, part int, v string")
    found = sorted(tuple(r) for r in number_in_parts(table, "k", "part", ["v"], "n", "before").select("k", "n", "part", "before", "v").collect())
    wanted = []
    for key in {r[0] for r in rows}:
        last = None
        for n, (_, part, v) in enumerate(sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2] or "")), 1):
            wanted.append((key, n, part, last, v))
            last = part
    assert found == sorted(wanted)


def test_timeline_by_hand(spark):
    loaded = dt.datetime(2026, 1, 5, 2)
    visits = spark.createDataFrame([("A2", "P1", day("2026-01-05"), "NO_SHOW"), ("A1", "P1", day("2026-01-05"), "COMPLETED"),
                                    ("A3", None, day("2026-01-05"), "COMPLETED"), ("A4", "P2", day("2026-02-01"), "COMPLETED")],
                                   "appointment_id string, patient_id string, appointment_date date, status string")
    bills = spark.createDataFrame([("B1", "P1", day("2026-01-15"), 80.0), ("B2", "P1", day("2026-01-01"), -5.0)],
                                  "billing_id string, patient_id string, billing_date date, amount double")
    records = spark.createDataFrame([(None, "P1", "FLU", loaded), (None, "P1", "FLU", loaded), ("R1", "P1", "GOUT", loaded)],
                                    "record_id string, patient_id string, disease string, load_ts timestamp_ntz")
    found = hs.patient_timeline(visits, bills, records).orderBy("patient_id", "event_no").collect()
    assert [tuple(r) for r in found] == [
        ("P1", 1, day("2026-01-01"), "BILL", "B2", None, -5.0, None),
        ("P1", 2, day("2026-01-05"), "DIAGNOSIS", None, "FLU", None, 4),
        ("P1", 3, day("2026-01-05"), "DIAGNOSIS", None, "FLU", None, 0),
        ("P1", 4, day("2026-01-05"), "DIAGNOSIS", "R1", "GOUT", None, 0),
        ("P1", 5, day("2026-01-05"), "VISIT", "A1", "COMPLETED", None, 0),
        ("P1", 6, day("2026-01-05"), "VISIT", "A2", "NO_SHOW", None, 0),
        ("P1", 7, day("2026-01-15"), "BILL", "B1", None, 80.0, 10),
        ("P2", 1, day("2026-02-01"), "VISIT", "A4", "COMPLETED", None, None)]


def test_restated_months_agree_with_the_fact(spark):
    folder = data_dir("sf0.001")
    found = wh.refresh_restatement(spark, folder)
    rows = found.collect()
    assert len({(r.year, r.month) for r in rows}) == len(rows)
    fact = hs.monthly_figures(wh.fact_healthcare(spark, folder)).collect()
    after = [(r.year, r.month, r.visits_after, r.no_shows_after, r.revenue_after) for r in rows]
    assert normalized_rows(fact) == normalized_rows(after)
    assert any(r.visits_before != r.visits_after for r in rows)


def test_nothing_is_restated_without_pending_files(spark):
    folder = data_dir("sf0.001")
    raw, calendar = RawTables(spark, folder), wh.dim_date(spark, folder)
    files = read_consumed_files(spark, folder)
    settled = {feed: raw[feed].join(files, F.col("src_file") == F.col("file_path"), "left_semi")
               for feed in ("patients", "doctors", "appointments", "billing", "medical")}
    rows = hs.restatement(settled, files, calendar).collect()
    assert rows and all((r.visits_before, r.no_shows_before, r.revenue_before) == (r.visits_after, r.no_shows_after, r.revenue_after)
                        for r in rows)


def test_a_new_patient_brings_in_visits_of_old_months(spark):
    """The visit was loaded in January; its patient arrives with the pending file."""
    old, new = dt.datetime(2026, 1, 5), dt.datetime(2026, 3, 2)
    raw = {
        "patients": spark.createDataFrame([("P1", "Ann", "F", "30", "Bonn", new, "p2")],
                                          "patient_id string, name string, gender string, age string, city string, load_ts timestamp_ntz, src_file string"),
        "doctors": spark.createDataFrame([("D1", "Bo", "GEN", old, "d1")],
                                         "doctor_id string, doctor_name string, specialization string, load_ts timestamp_ntz, src_file string"),
        "appointments": spark.createDataFrame(
            [("A1", "P1", "D1", "2026-01-03", "NO_SHOW", None, old, "a1"), ("A2", "P1", "D1", "2026-03-01", None, None, new, "a2")],
            "appointment_id string, patient_id string, doctor_id string, appointment_date string, status string, visit_type string, load_ts timestamp_ntz, src_file string"),
        "billing": spark.createDataFrame([("B1", "P1", "2026-01-03", "99.6", None, old, "b1")],
                                         "billing_id string, patient_id string, billing_date string, amount string, payment_method string, load_ts timestamp_ntz, src_file string"),
        "medical": spark.createDataFrame([], "record_id string, patient_id string, disease string, severity string, chronic_flag string, load_ts timestamp_ntz, src_file string")}
    files = spark.createDataFrame([("d1",), ("a1",), ("b1",), ("a1",)], "file_path string")
    found = hs.restatement(raw, files, wh.dim_date(spark, "")).collect()
    assert normalized_rows(found) == [(2026, 1, 0, 1, 0, 1, 0.0, 100.0), (2026, 3, 0, 1, 0, 0, 0.0, 0.0)]
