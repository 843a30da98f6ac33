"""Rules of the warehouse on small hand-made rows, edge cases included.

All ids, names and values below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wardflow.functions import is_numeric, json_payload, parse_date, pct, whole_number
from wardflow.operators.keys import assign_keys
from wardflow.plans import anomalies as an
from wardflow.plans import curate as cu
from wardflow.plans import kpis as kp
from wardflow.plans import validate as va
from wardflow.schemas import FEEDS
from wardflow.sources import csv_lines as cl

T1 = dt.datetime(2026, 1, 5, 2, 0)
T2 = dt.datetime(2026, 1, 12, 2, 0)
T3 = dt.datetime(2026, 1, 19, 2, 0)


def raw(spark, feed, rows):
    f = FEEDS[feed]
    full = [tuple(r) + ("f.csv",) for r in rows]
    return spark.createDataFrame(full, f.raw_schema)


def test_numbers(spark):
    vals = ["20.0", "20.5", "-2.5", "abc", " 42", "1e3", "1,250.00", "$300", None, "N/A", "+7"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = df.select("s", is_numeric("s").alias("ok"), whole_number("s").alias("n")).collect()
    res = {r.s: (r.ok, r.n) for r in got}
    assert res["20.0"] == (True, 20.0)
    assert res["20.5"] == (True, 21.0)
    assert res["-2.5"] == (True, -3.0)
    assert res[" 42"] == (True, 42.0)
    assert res["1e3"] == (True, 1000.0)
    assert res["+7"] == (True, 7.0)
    for bad in ("abc", "1,250.00", "$300", None, "N/A"):
        assert res[bad] == (False, None)


def test_dates(spark):
    vals = ["2025-02-28", "2025-02-30", "2025-3-4", " 2025-06-01", "04-Mar-2026", "04-MAR-2026",
            "02/28/2025", "31/12/2025", "TBD", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    res = {r.s: r.d for r in df.select("s", parse_date("s").alias("d")).collect()}
    assert res["2025-02-28"] == dt.date(2025, 2, 28)
    assert res["04-Mar-2026"] == dt.date(2026, 3, 4)
    assert res["02/28/2025"] == dt.date(2025, 2, 28)
    for bad in ("2025-02-30", "2025-3-4", " 2025-06-01", "04-MAR-2026", "31/12/2025", "TBD", None):
        assert res[bad] is None


def test_payload_and_rates(spark):
    df = spark.createDataFrame([("P7", "abc"), (None, None), ('P"8', None)], "a string, b string")
    got = [r[0] for r in df.select(json_payload(patient_id="a", age="b")).collect()]
    assert got == ['{"patient_id":"P7","age":"abc"}', "{}", '{"patient_id":"P\\"8"}']
    nd = spark.createDataFrame([(1, 32), (0, 0), (1, 3), (2, 3), (1, 8), (5, 5)], "n int, d int")
    rates = [r[0] for r in nd.select(pct("n", "d")).collect()]
    assert rates == [Decimal("3.13"), None, Decimal("33.33"), Decimal("66.67"),
                     Decimal("12.50"), Decimal("100.00")]


def test_patient_upsert(spark):
    rows = [
        ("P1", "Ann", "F", "30.0", "Oslo", T1),
        ("P1", "Ann", "F", "30.0", "Oslo", T1),      # exact copy in the same batch
        ("P1", "Ann", "f", "31", None, T2),          # new gender ignored, city defaults
        ("P2", "Bob", None, "abc", "Rome", T1),
        ("P2", "Bo", "M", "20.5", "Rome", T1),       # same batch: the greatest row wins
        (None, "Nobody", "M", "50", "Nice", T1),     # null id is dropped
    ]
    out = {r.patient_id: r for r in va.clean_patients(raw(spark, "patients", rows)).collect()}
    assert set(out) == {"P1", "P2"}
    assert (out["P1"].gender, out["P1"].city, out["P1"].age, out["P1"].load_ts) == \
        ("F", "UNKNOWN", 31, T2)
    # "Bob" sorts after "Bo", so the first row is the batch's greatest.
    assert (out["P2"].name, out["P2"].gender, out["P2"].age) == ("Bob", None, 0)


def test_insert_only_and_medical(spark):
    bills = [("B1", "P1", "2026-01-04", "100.0", "CARD", T1),
             ("B1", "P1", "2026-01-04", "900.0", "CARD", T2),   # re-sent amount ignored
             ("B2", "P1", "2026-02-30", "n/a", None, T2)]       # bad date and amount
    out = {r.billing_id: r for r in va.clean_billing(raw(spark, "billing", bills)).collect()}
    assert out["B1"].amount == 100.0
    assert (out["B2"].billing_date, out["B2"].amount) == (T2.date(), 0.0)
    med = [(None, "P1", "Flu", None, None, T1), (None, "P1", "Flu", None, None, T1),
           ("R1", None, "Flu", "LOW", "NO", T1), ("R1", "P2", "asthma", "HIGH", "yes", T2)]
    rows = va.clean_medical(raw(spark, "medical", med)).collect()
    assert len(rows) == 3
    r1 = [r for r in rows if r.record_id == "R1"][0]
    assert (r1.patient_id, r1.disease, r1.chronic_flag, r1.load_ts) == ("P2", "asthma", "yes", T2)


def _history(spark, cities, names=None):
    names = names or ["Ann"] * len(cities)
    ts = [T1, T2, T3]
    rows = [("P1", n, "F", "30.0", c, t) for n, c, t in zip(names, cities, ts)]
    return cu.dim_patient(raw(spark, "patients", rows)).orderBy("start_date").collect()


def test_scd2_versions(spark):
    abc = _history(spark, ["A", "B", "C"])
    assert [r.city for r in abc] == ["A", "B", "C"]
    assert [r.is_current for r in abc] == [False, False, True]
    assert abc[0].end_date == abc[1].start_date == T2.date()
    aba = _history(spark, ["A", "B", "A"])
    assert len(aba) == 3 and sum(r.is_current for r in aba) == 1
    same = _history(spark, ["A", "A", "A"], names=["Ann", "Anna", "Annie"])
    assert len(same) == 1 and same[0].name == "Ann"
    keys = [r.patient_sk for r in abc]
    assert len(set(keys)) == 3


def test_fact_counts_once(spark):
    pats = raw(spark, "patients", [("P1", "Ann", "F", "30", "Oslo", T1)])
    docs = raw(spark, "doctors", [("D1", "Dr A", "Gen", T1), ("D2", "Dr B", "Gen", T1)])
    appts = raw(spark, "appointments", [
        ("A1", "P1", "D1", "2026-01-03", "COMPLETED", "OUTPATIENT", T1),
        ("A2", "P1", "D2", "2026-01-03", "NO_SHOW", "OUTPATIENT", T1),
        ("A3", "P1", "D1", "2026-09-26", "COMPLETED", "OUTPATIENT", T1),
        ("A4", "P1", "D1", "2026-09-27", "COMPLETED", "OUTPATIENT", T1)])
    bills = raw(spark, "billing", [("B1", "P1", "2026-01-03", "100.0", "CARD", T1)])
    med = raw(spark, "medical", [("R1", "P1", "Flu", "LOW", "YES", T1),
                                 ("R2", "P1", "Asthma", "LOW", "NO", T1)])
    v = va.validate_all({"patients": pats, "doctors": docs, "appointments": appts,
                         "billing": bills, "medical": med})
    fact = cu.build_fact(v, cu.dim_date(spark))
    rows = fact.collect()
    assert len(rows) == 6                      # 3 visit groups x 2 diseases
    assert sum(r.appointment_count for r in rows) == 3   # 2026-09-27 is past the calendar
    assert sum(r.no_show_count for r in rows) == 1
    assert sum(r.billing_amount for r in rows) == Decimal("100.00")
    billed = [r for r in rows if r.billing_amount > 0][0]
    assert (billed.doctor_id, billed.disease_name) == ("D1", "Asthma")


def test_thresholds(spark):
    bills = spark.createDataFrame([("B1", 10000.0), ("B2", 10001.0)], "billing_id string, amount double")
    assert [r.record_id for r in an.high_billing(bills).collect()] == ["B2"]
    appts = spark.createDataFrame(
        [("D1", dt.date(2026, 1, 1), f"P{i}") for i in range(5)] +
        [("D2", dt.date(2026, 1, 1), f"P{i}") for i in range(6)] +
        [("D3", dt.date(2026, 1, i + 1), "P10") for i in range(10)] +
        [("D3", dt.date(2026, 2, i + 1), "P11") for i in range(11)],
        "doctor_id string, appointment_date date, patient_id string")
    assert [r.record_id for r in an.doctor_overload(appts).collect()] == ["D2"]
    assert [r.record_id for r in an.high_risk(appts).collect()] == ["P11"]


def test_risk_tiers(spark):
    fact = spark.createDataFrame(
        [("P3", 3, 0, Decimal("0")), ("P4", 4, 0, Decimal("0")), ("P8", 8, 0, Decimal("0")),
         ("P9", 9, 0, Decimal("0")), ("PR", 1, 0, Decimal("10000.01")),
         ("PL", 3, 0, Decimal("10000"))],
        "patient_sk string, appointment_count bigint, no_show_count bigint, "
        "billing_amount decimal(12,2)")
    pats = spark.createDataFrame([(p, p, p.lower()) for p in ("P3", "P4", "P8", "P9", "PR", "PL")],
                                 "patient_sk string, patient_id string, name string")
    got = {r.patient_id: r.risk_level for r in kp.risk_index(fact, pats).collect()}
    assert got == {"P3": "LOW", "P4": "MEDIUM", "P8": "MEDIUM", "P9": "HIGH", "PR": "HIGH",
                   "PL": "LOW"}


def test_csv_lines(spark):
    # Made-up landed lines, including malformed ones.
    lines = [("patients/x.csv", 1, "patient_id,name,gender,age,city"),
             ("patients/x.csv", 2, 'P1,"Doe, Jane",F,NULL,""'),
             ("patients/x.csv", 3, 'P2,"say ""hi""",M,40,null'),
             ("patients/x.csv", 4, "P3,Ann,F,30"),
             ("patients/x.csv", 5, '"P4,Ann,F,30,Oslo'),
             ("patients/x.csv", 6, 'P5,Ann,F,30,"Oslo"\r'),
             ("patients/x.csv", 7, 'P6,A"nn,F,30,Oslo'),
             ("doctors/y.csv", 2, "D1,Dr A,Gen")]
    df = spark.createDataFrame([(a, b, c, T1) for a, b, c in lines],
                               "file_path string, line_no int, line string, landed_ts timestamp_ntz")
    ok = {(r.file_path, r.line_no): r.fields for r in cl.csv_scan(df).collect()}
    assert ok == {("patients/x.csv", 2): ["P1", "Doe, Jane", "F", None, None],
                  ("patients/x.csv", 3): ["P2", 'say "hi"', "M", "40", None],
                  ("doctors/y.csv", 2): ["D1", "Dr A", "Gen"]}
    bad = {r.line_no: r.field_count for r in cl.malformed_lines(df).collect()}
    assert bad == {4: 4, 5: None, 6: None, 7: None}
    summary = {r.src_file: (r.rows_loaded, r.rows_skipped) for r in cl.ingest_summary(df).collect()}
    assert summary == {"patients/x.csv": (2, 4), "doctors/y.csv": (1, 0)}


def test_keys_stable_when_batches_are_added(spark):
    early = [(f"K{i}", T1) for i in range(50)]
    late = [(f"N{i}", T2) for i in range(30)]
    schema = "k string, load_ts timestamp_ntz"
    first = {r.k: r.sk for r in assign_keys(spark.createDataFrame(early, schema), "sk", ["k"],
                                            batch="load_ts").collect()}
    both = {r.k: r.sk for r in assign_keys(spark.createDataFrame(early + late, schema), "sk", ["k"],
                                           batch="load_ts").collect()}
    assert sorted(both.values()) == list(range(1, 81))
    assert all(both[k] == v for k, v in first.items())
    added = {r.k: r.sk for r in assign_keys(spark.createDataFrame(late, schema), "sk", ["k"],
                                            batch="load_ts", start=50).collect()}
    assert all(both[k] == v for k, v in added.items())


def test_results_do_not_depend_on_the_session_zone(spark):
    from wardflow import warehouse as wh
    from tests.conftest import data_dir
    folder = data_dir("sf0.001")
    before = {n: sorted(map(tuple, getattr(wh, n)(spark, folder).collect()))
              for n in ("clean_patients", "clean_appointments", "dim_patient")}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = {n: sorted(map(tuple, getattr(wh, n)(spark, folder).collect())) for n in before}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_ages_are_rounded_once_and_stay_exact(spark):
    ages = {"0.4999999999999999999": 0, "9007199254740993": 9007199254740993, "-2.5": -3, "1e2": 100, "x": 0, None: 0,
            "9" * 30: 0}
    df = spark.createDataFrame([(a,) for a in ages], "age string")
    assert {r.age: r.n for r in df.select("age", va.whole_age(F.col("age")).alias("n")).collect()} == ages


def test_error_rules_log_exactly_the_faulty_rows(spark):
    # Made-up rows with deliberate faults.
    from wardflow.plans import errors as er

    patients = raw(spark, "patients", [("P1", "A", "F", "30", "X", T1), (None, "B", "F", "30", "X", T1), ("P3", "C", "F", None, "X", T1),
                                       ("P4", "D", "F", "abc", "X", T1), ("P4", "D", "F", "abc", "X", T1), ("P5", None, None, "1.5", None, T1)])
    visits = raw(spark, "appointments", [("A1", "P1", "D1", "2026-01-05", "S", "V", T1), ("A2", "P1", "D1", None, "S", "V", T1),
                                         ("A3", "P1", "D1", "2025-02-30", "S", "V", T1), (None, "P1", "D1", "05-Jan-2026", "S", "V", T1)])
    bills = raw(spark, "billing", [("B1", "P1", "junk", "10", "CARD", T1), ("B2", "P1", "2026-01-05", None, "CARD", T1),
                                   ("B3", "P1", "2026-01-05", "$300", "CARD", T1)])
    rows = er.error_log(patients, visits, bills).collect()
    count = {}
    for r in rows:
        count[r.table_name] = count.get(r.table_name, 0) + 1
    assert sorted(count.values()) == [2, 2, 4]
    text = " ".join(r.record_data for r in rows)
    assert all(k in text for k in ("P3", "P4", "A2", "A3", "B2", "B3")) and not any(f'"{k}"' in text for k in ("A1", "B1", "P5"))


def test_reports_come_in_their_order(spark):
    fact = spark.createDataFrame([(1, 20250105, 2, 0, Decimal("5")), (2, 20240105, 2, 2, Decimal("7")), (3, 20240205, 0, 0, Decimal("1"))],
                                 "doctor_sk long, date_sk int, appointment_count long, no_show_count long, billing_amount decimal(12,2)")
    days = spark.createDataFrame([(20250105, 2025, 1), (20240105, 2024, 1), (20240205, 2024, 2)], "date_sk int, year int, month int")
    doctors = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "doctor_sk long, doctor_name string")
    assert [(r.year, r.month) for r in kp.revenue(fact, days).collect()] == [(2024, 1), (2024, 2), (2025, 1)]
    assert [r.doctor_name for r in kp.noshows(fact, doctors).collect()] == ["c", "b", "a"]
