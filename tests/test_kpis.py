"""The KPI views on a small fact, with results worked out by hand."""

from decimal import Decimal as D

import pytest

from wardflow.plans import kpis as kp


@pytest.fixture(scope="module")
def tables(spark):
    """Two doctors share a name; P3 has no fact row; P2 was once called Bob."""
    fact = spark.createDataFrame(
        [(1, 1, 20250131, 3, 1, D("6000.00")), (1, 2, 20250201, 0, 0, D("0.00")), (1, 2, 20260105, 6, 2, D("4000.01")),
         (3, 3, 20260105, 4, 0, D("-20.00")), (4, 4, 20260105, 0, 0, D("5000.00")), (5, 3, 20260106, 1, 1, D("0.00"))],
        "patient_sk long, doctor_sk long, date_sk int, appointment_count long, no_show_count long, billing_amount decimal(12,2)")
    patients = spark.createDataFrame(
        [(1, "P1", "Ann", True), (2, "P2", "Bob", False), (3, "P2", "Rob", True), (4, "P4", "Eve", True), (5, "P5", "Ann", True), (6, "P3", "Joe", True)],
        "patient_sk long, patient_id string, name string, is_current boolean")
    doctors = spark.createDataFrame([(1, "Lee", True), (2, "Lee", True), (3, "Kim", True), (4, "Poe", True), (5, "Ray", True)],
                                    "doctor_sk long, doctor_name string, is_current boolean")
    dates = spark.createDataFrame([(20250131, 2025, 1), (20250201, 2025, 2), (20260105, 2026, 1), (20260106, 2026, 1), (20260301, 2026, 3)],
                                  "date_sk int, year int, month int")
    return fact, patients, doctors, dates


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_patients(tables):
    fact, patients, _, _ = tables
    assert sorted(rows(kp.patient_360(fact, patients))) == [
        ("P1", "Ann", 9, D("10000.01"), 3, D("33.33")), ("P2", "Rob", 4, D("-20.00"), 0, D("0.00")),
        ("P4", "Eve", 0, D("5000.00"), 0, None), ("P5", "Ann", 1, D("0.00"), 1, D("100.00"))]
    assert sorted(rows(kp.risk_index(fact, patients))) == [
        ("P1", "Ann", "HIGH"), ("P2", "Rob", "MEDIUM"), ("P4", "Eve", "LOW"), ("P5", "Ann", "LOW")]
    assert sorted(rows(kp.risk_tier_distribution(fact, patients))) == [
        ("HIGH", 1, D("10000.01")), ("LOW", 2, D("5000.00")), ("MEDIUM", 1, D("-20.00"))]


def test_months(tables):
    fact, _, _, dates = tables
    assert rows(kp.revenue(fact, dates)) == [(2025, 1, D("6000.00")), (2025, 2, D("0.00")), (2026, 1, D("8980.01"))]
    assert sorted(rows(kp.month_revenue(fact, dates))) == [(1, D("14980.01")), (2, D("0.00"))]


def test_doctors(tables):
    fact, _, doctors, _ = tables
    assert rows(kp.noshows(fact, doctors)) == [("Poe", 0, 0, None), ("Lee", 9, 3, D("33.33")), ("Kim", 5, 1, D("20.00"))]
    assert sorted(rows(kp.missed(fact, doctors))) == [("Kim", 1), ("Lee", 3), ("Poe", 0)]


def test_single_fact_rows(tables):
    fact, patients, _, _ = tables
    assert sorted(rows(kp.patient_rows(fact, patients))) == [
        ("Ann", 0, D("0.00")), ("Ann", 1, D("0.00")), ("Ann", 3, D("6000.00")), ("Ann", 6, D("4000.01")), ("Eve", 0, D("5000.00")), ("Rob", 4, D("-20.00"))]
    assert sorted(rows(kp.row_risk(fact, patients))) == [
        ("Ann", "HIGH"), ("Ann", "LOW"), ("Ann", "LOW"), ("Ann", "LOW"), ("Eve", "LOW"), ("Rob", "LOW")]


def test_views_are_published(spark, tables):
    fact, _, _, dates = tables
    found = kp.publish("revenue_by_hand", kp.revenue(fact, dates))
    assert rows(found) == rows(spark.sql("select * from revenue_by_hand")) and len(rows(found)) == 3
