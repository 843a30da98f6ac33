"""The visit fact on small rows, with every resulting row worked out by hand.

All ids, names and values below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from wardflow import warehouse as wh
from wardflow.plans import curate as cu
from wardflow.plans import reconcile as rc
from wardflow.plans import validate as va
from wardflow.schemas import FEEDS

from tests.conftest import data_dir

T1, T2 = dt.datetime(2026, 1, 5, 2), dt.datetime(2026, 1, 12, 2)
THIRD, FOURTH = dt.date(2026, 1, 3), dt.date(2026, 1, 4)

ROWS = {
    "patients": [("P1", "Ann", "F", "30", "Oslo", T1), ("P2", "Bob", "M", "40", "Rome", T1), ("P2", "Bob", "M", "40", "Nice", T2)],
    "doctors": [("D1", "Dr A", "Gen", T1), ("D2", "Dr B", "Gen", T1)],
    "appointments": [
        ("A1", "P1", "D2", "2026-01-03", "COMPLETED", "OUTPATIENT", T1),
        ("A1", "P1", "D2", "2026-01-03", "NO_SHOW", "OUTPATIENT", T2),      # sent again: the first row stays
        ("A2", "P1", "D2", "03-Jan-2026", "NO_SHOW", "OUTPATIENT", T1),
        ("A3", "P1", "D1", "01/03/2026", "COMPLETED", "INPATIENT", T1),
        ("A4", "P2", "D1", "2026-01-04", "NO_SHOW", "OUTPATIENT", T1),
        ("A5", "P9", "D1", "2026-01-04", "NO_SHOW", "OUTPATIENT", T1),      # nobody knows this patient,
        ("A6", "P2", "D9", "2026-01-04", "COMPLETED", "OUTPATIENT", T1),    # nor this doctor
        ("A7", "P2", "D1", "2030-01-01", "COMPLETED", "OUTPATIENT", T1)],   # after the calendar's end
    "billing": [("B1", "P1", "2026-01-03", "100", "CARD", T1), ("B2", "P1", "2026-01-03", "50.5", "CASH", T1),
                ("B3", "P2", "2026-01-05", "70", "CARD", T1), ("B4", "P2", "2026-01-04", "n/a", "CARD", T1)],
    "medical": [("R1", "P1", "Flu", "LOW", "NO", T1), ("R2", "P1", "Flu", "HIGH", "NO", T2), ("R3", "P1", "Asthma", "LOW", "YES", T1)],
}
FACT = [
    ("P1", "D1", THIRD, "Asthma", 1, 0, D("151.00")),   # the day's bills stand once, with the first doctor
    ("P1", "D1", THIRD, "Flu", 0, 0, D("0.00")),
    ("P1", "D2", THIRD, "Asthma", 2, 1, D("0.00")),
    ("P1", "D2", THIRD, "Flu", 0, 0, D("0.00")),
    ("P2", "D1", FOURTH, None, 1, 1, D("0.00")),
]


@pytest.fixture(scope="module")
def tables(spark):
    raw = {feed: spark.createDataFrame([(*r, "f.csv") for r in rows], FEEDS[feed].raw_schema) for feed, rows in ROWS.items()}
    return raw, va.validate_all(raw)


def test_fact_rows(spark, tables):
    _, validated = tables
    assert sorted(map(tuple, cu.build_fact(validated, cu.dim_date(spark)).collect())) == FACT


def test_stored_keys_lead_back_to_the_same_rows(spark, tables):
    raw, validated = tables
    dims = (cu.dim_patient(raw["patients"]), cu.dim_doctor(validated.doctors), cu.dim_diagnosis(validated.medical), cu.dim_date(spark))
    keyed = cu.keyed_fact(cu.build_fact(validated, dims[3]), *dims)
    assert sorted(map(tuple, cu.named_fact(keyed, *dims).collect())) == FACT
    current = {r.patient_sk for r in dims[0].where("is_current").collect()}
    assert {r.patient_sk for r in keyed.collect()} == current


def test_what_the_fact_leaves_out(spark, tables):
    _, validated = tables
    row = rc.fact_reconciliation(validated.appointments, validated.billing, cu.build_fact(validated, cu.dim_date(spark))).first()
    assert row.asDict() == {
        "validated_appointments": 7, "fact_appointments": 4, "validated_no_shows": 3, "fact_no_shows": 2,
        "validated_amount": D("221.00"), "fact_amount": D("151.00")}


def test_published_views_have_the_rows_of_their_reports(spark):
    folder = data_dir("sf0.001")
    found = {r.view_name: r.rows for r in wh.named_views(spark, folder).collect()}
    assert found == {name: getattr(wh, name)(spark, folder).count()
                     for name in ("kpi_patient_360", "kpi_risk_index", "kpi_revenue", "kpi_noshows")}
    assert min(found.values()) > 0
