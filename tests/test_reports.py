"""Doctor history and bill attribution on small rows and against plain loops."""

import datetime as dt

from wardflow import warehouse as wh
from wardflow.plans import curate as cu

from tests.conftest import data_dir


def test_a_changed_specialization_opens_a_version(spark):
    loads = [dt.datetime(2026, 1, d, 2) for d in (5, 12, 19, 26)]
    rows = [("D1", "Ann", "GEN", loads[0]), ("D1", "Ann B", "GEN", loads[1]), ("D1", "Ann B", "gen", loads[2]),
            ("D1", None, None, loads[2]), ("D1", "Ann B", None, loads[3]), (None, "X", "GEN", loads[0]), ("D2", None, None, loads[1])]
    table = spark.createDataFrame(rows, "doctor_id string, doctor_name string, specialization string, load_ts timestamp_ntz")
    found = cu.doctor_specialization_history(table).orderBy("doctor_id", "start_date").collect()
    day = lambda k: loads[k].date()
    assert [tuple(r)[1:] for r in found] == [
        ("D1", "Ann", "GEN", day(0), day(2), False), ("D1", "Ann B", "gen", day(2), day(3), False),
        ("D1", "Ann B", "GENERAL", day(3), None, True), ("D2", "UNKNOWN", "GENERAL", day(1), None, True)]
    assert len({r.doctor_sk for r in found}) == 4


def test_bills_follow_the_latest_visit(spark):
    folder = data_dir("sf0.001")
    visits = {}
    for a in wh.clean_appointments(spark, folder).collect():
        if a.patient_id is not None and a.appointment_date is not None:
            visits.setdefault(a.patient_id, []).append(a)
    bills = {b.billing_id: b for b in wh.clean_billing(spark, folder).collect()}
    found = wh.bill_visit_attribution(spark, folder).collect()
    assert len(found) == len(bills)
    for r in found:
        b = bills[r.billing_id]
        earlier = [a for a in visits.get(b.patient_id, []) if b.billing_date and a.appointment_date <= b.billing_date]
        best = min(earlier, key=lambda a: (-a.appointment_date.toordinal(), a.doctor_id is None, a.doctor_id or "", a.appointment_id), default=None)
        expected = (best.appointment_id, best.doctor_id, (b.billing_date - best.appointment_date).days) if best else (None,) * 3
        assert (r.appointment_id, r.doctor_id, r.days_after, r.amount) == (*expected, b.amount)


def test_estimated_distinct_patients(spark):
    """2,000 patients with three visits each for one doctor, one patient for another."""
    from wardflow.plans import analytics as al

    day = dt.date(2026, 3, 4)
    rows = [("D1", f"P{i % 2000}", day) for i in range(6000)] + [("D2", "P1", day)] * 4 + [("D1", None, day), (None, "P1", day)]
    table = spark.createDataFrame(rows, "doctor_id string, patient_id string, appointment_date date")
    found = {tuple(r)[:3]: r.patients for r in al.approx_distinct_patients_by_doctor_month(table).collect()}
    assert found.keys() == {("D1", 2026, 3), ("D2", 2026, 3)}
    assert abs(found["D1", 2026, 3] - 2000) <= 100 and found["D2", 2026, 3] == 1


def test_estimated_amount_quantiles(spark):
    """Amounts 1 to 1,000 in one month and a single bill in the next."""
    from wardflow.plans import analytics as al

    rows = [(dt.date(2026, 3, 1 + i % 31), float(i)) for i in range(1, 1001)] + [(dt.date(2026, 4, 1), 7.0)]
    table = spark.createDataFrame(rows, "billing_date date, amount double")
    march, april = sorted(tuple(r) for r in al.approx_billing_amount_quantiles(table).collect())
    assert march[:3] == (2026, 3, 1000) and abs(march[3] - 500) <= 10 and abs(march[4] - 950) <= 10
    assert april == (2026, 4, 1, 7.0, 7.0)


def test_panels_of_any_run_of_months(spark):
    """D1 sees 3,000 patients, a third of them in two months; D2 one patient once."""
    from wardflow.plans import analytics as al

    rows = [("D1", f"P{i % 3000}", dt.date(2025, 1 + i // 1000, 3)) for i in range(4000)] * 2
    rows += [("D2", "P1", dt.date(2024, 2, 29)), (None, "P1", dt.date(2026, 1, 1)), ("D2", None, dt.date(2026, 1, 1))]
    panels = al.monthly_panels(spark.createDataFrame(rows, "doctor_id string, patient_id string, appointment_date date"))
    for months in (12, 3):
        exact = {}
        for doctor, patient, day in rows:
            for k in range(months) if doctor and patient else ():
                at = day.year * 12 + day.month - 1 + k
                if at <= 2025 * 12 + 3:
                    exact.setdefault((doctor, at // 12, at % 12 + 1), set()).add(patient)
        found = {tuple(r)[:3]: r.patients for r in al.panel_size(panels, months).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[k] - len(exact[k])) <= 0.05 * len(exact[k]) for k in exact)


def test_panel_sizes_of_the_stored_visits(spark):
    folder = data_dir("sf0.001")
    exact = {}
    visits = [a for a in wh.clean_appointments(spark, folder).collect() if a.doctor_id and a.patient_id]
    last = max(a.appointment_date.year * 12 + a.appointment_date.month for a in visits)
    for a in visits:
        at = a.appointment_date.year * 12 + a.appointment_date.month
        for k in range(at, min(at + 12, last + 1)):
            exact.setdefault((a.doctor_id, (k - 1) // 12, (k - 1) % 12 + 1), set()).add(a.patient_id)
    found = {tuple(r)[:3]: r.patients for r in wh.doctor_panel_size(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(exact[k])) <= 0.05 * len(exact[k]) for k in exact)
