"""Jobs over one warehouse folder, each a function of (spark, root).

`root` is a folder holding the raw feed tables (patients_raw, doctors_raw,
appointments_raw, billing_raw, medical_raw), landed_lines and consumed_files
as parquet. Every job returns its result as a DataFrame.

Jobs on tables that the warehouse keeps (validated feeds, logs, dimensions,
fact and KPIs) bring the stored warehouse of the folder up to date and read
it; the others build their plan from the raw tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans import analytics as al
from wardflow.plans import anomalies as an
from wardflow.plans import curate as cu
from wardflow.plans import errors as er
from wardflow.plans import histories as hs
from wardflow.plans import kpis as kp
from wardflow.plans import literal as lt
from wardflow.plans import profile as pr
from wardflow.plans import reconcile as rc
from wardflow.plans import refresh as rf
from wardflow.plans import validate as va
from wardflow.plans.store import TableStore
from wardflow.sources import csv_lines as cl
from wardflow.session import fresh_dir
from wardflow.sources.raw import RawTables, read_consumed_files, read_landed_lines
from wardflow.streaming import feeds as sf
from wardflow.streaming import ingest as si


def _raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables(spark, root)


def _validated(spark: SparkSession, root: str) -> va.Validated:
    return va.validate_all(_raw(spark, root))


def _curated(spark: SparkSession, root: str) -> tuple[va.Validated, cu.Curated]:
    raw = _raw(spark, root)
    v = va.validate_all(raw)
    return v, cu.curate_all(spark, raw.patients, v)


_stored: dict[tuple[str, str], rf.Warehouse] = {}
STORE_CONF = "spark.wardflow.warehouse"   # the folder of a warehouse that outlasts the session


def _stored_warehouse(spark: SparkSession, root: str) -> rf.Warehouse:
    """The stored warehouse of a raw folder.

    If the session names a folder for it, reports read what the last refresh left
    there; only an empty one is built first. Otherwise the session keeps its own:
    the first call writes every table to the shared work folder, later calls apply
    the batches that have come since, or nothing.
    """
    lasting = spark.conf.get(STORE_CONF, None)
    if lasting:
        w = rf.Warehouse(spark, lasting)
        if w.store.last_committed() is None:
            w.refresh(_raw(spark, root))
        return w
    key = (spark.sparkContext.applicationId, root)
    if key not in _stored:
        _stored[key] = rf.Warehouse(spark, fresh_dir(spark, "warehouse"))
    _stored[key].refresh(_raw(spark, root))
    return _stored[key]


def _stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return _stored_warehouse(spark, root).table(name)


# ----------------------------------------------------------- validation

def clean_patients(spark: SparkSession, root: str) -> DataFrame:
    """Validated patients after every batch of the patient feed."""
    return _stored_table(spark, root, "patients")


def clean_doctors(spark: SparkSession, root: str) -> DataFrame:
    """Validated doctors: first batch's row per doctor, defaults applied."""
    return _stored_table(spark, root, "doctors")


def clean_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Validated appointments: typed dates, defaults, first batch per id."""
    return _stored_table(spark, root, "appointments")


def clean_billing(spark: SparkSession, root: str) -> DataFrame:
    """Validated bills: typed date, whole-number amount, first batch per id."""
    return _stored_table(spark, root, "billing")


def clean_medical(spark: SparkSession, root: str) -> DataFrame:
    """Validated medical records; id-less records load every time."""
    return _stored_table(spark, root, "medical_records")


# ------------------------------------------------------------ error log

def errors_patients(spark: SparkSession, root: str) -> DataFrame:
    """Error rows for raw patients without an id or with a missing or non-numeric age."""
    return er.patient_errors(_raw(spark, root).patients)


def errors_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Error rows for raw appointments whose date is missing or does not parse."""
    return er.appointment_errors(_raw(spark, root).appointments)


def errors_billing(spark: SparkSession, root: str) -> DataFrame:
    """Error rows for raw bills whose amount is missing or not numeric."""
    return er.billing_errors(_raw(spark, root).billing)


def error_log(spark: SparkSession, root: str) -> DataFrame:
    """The whole error log: each run's error rows are appended, copies kept."""
    return _stored_table(spark, root, "error_log").select(
        "table_name", "error_type", F.col("record_text").alias("record_data"), "error_time")


# ------------------------------------------------------------ star schema

def dim_patient(spark: SparkSession, root: str) -> DataFrame:
    """Patient history, versioned on validated city and age."""
    return _stored_table(spark, root, "dim_patient").drop("start_ts")


def dim_patient_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every patient, without validity columns."""
    return (cu.dim_patient(_raw(spark, root).patients).filter("is_current")
            .select("patient_id", "name", "gender", "age", "city", "start_date"))


def patient_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: history versions, distinct cities held, first start."""
    return (cu.dim_patient(_raw(spark, root).patients).groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("city").alias("cities"),
                 F.min("start_date").alias("first_start")))


def dim_doctor(spark: SparkSession, root: str) -> DataFrame:
    """Doctor dimension: one version per validated doctor, opened by its first load."""
    return _stored_table(spark, root, "dim_doctor")


def dim_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis dimension: one row per disease with the flag of its first load."""
    return cu.dim_diagnosis(va.clean_medical(_raw(spark, root).medical))


def dim_diagnosis_literal(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis rows per (disease, flag) pair of the disease's first batch."""
    return cu.dim_diagnosis_pairs(va.clean_medical(_raw(spark, root).medical))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The 1,000-day calendar dimension from 2024-01-01."""
    return cu.dim_date(spark)


def fact_healthcare(spark: SparkSession, root: str) -> DataFrame:
    """The visit fact by natural keys, measures counted once."""
    w = _stored_warehouse(spark, root)
    return cu.named_fact(*(w.table(t) for t in ("fact_healthcare", "dim_patient", "dim_doctor", "dim_diagnosis", "dim_date")))


def fact_healthcare_keyed(spark: SparkSession, root: str) -> DataFrame:
    """The visit fact as stored, with the keys of its dimensions."""
    return _stored_table(spark, root, "fact_healthcare")


# ------------------------------------------------------------------ KPIs

def _view(spark: SparkSession, root: str, name: str, of, dimension: str) -> DataFrame:
    """Publishes a report on the stored fact and one dimension under its name."""
    w = _stored_warehouse(spark, root)
    return kp.publish(name, of(w.table("fact_healthcare"), w.table(dimension)))


def kpi_patient_360(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: visits, revenue, no-shows and no-show rate."""
    return _view(spark, root, "kpi_patient_360", kp.patient_360, "dim_patient")


def kpi_risk_index(spark: SparkSession, root: str) -> DataFrame:
    """Per patient risk tier from total visits and revenue."""
    return _view(spark, root, "kpi_risk_index", kp.risk_index, "dim_patient")


def kpi_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar year and month, in date order."""
    return _view(spark, root, "kpi_revenue", kp.revenue, "dim_date")


def kpi_noshows(spark: SparkSession, root: str) -> DataFrame:
    """Per doctor name: appointments, missed visits and rate, highest first."""
    return _view(spark, root, "kpi_noshows", kp.noshows, "dim_doctor")


def kpi_patient_360_v1(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row with the patient's name, visit count and amount."""
    return _view(spark, root, "kpi_patient_360_v1", kp.patient_rows, "dim_patient")


def kpi_risk_index_v1(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row marked HIGH above 5000 billed, else LOW."""
    return _view(spark, root, "kpi_risk_index_v1", kp.row_risk, "dim_patient")


def kpi_revenue_v1(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month number, all years together."""
    return _view(spark, root, "kpi_revenue_v1", kp.month_revenue, "dim_date")


def kpi_noshows_v1(spark: SparkSession, root: str) -> DataFrame:
    """Missed visits per doctor name."""
    return _view(spark, root, "kpi_noshows_v1", kp.missed, "dim_doctor")


def risk_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Patients and revenue in each risk tier."""
    return _view(spark, root, "risk_tier_distribution", kp.risk_tier_distribution, "dim_patient")


# ------------------------------------------------------------- anomalies

def anomaly_high_billing(spark: SparkSession, root: str) -> DataFrame:
    """Validated bills above 10000."""
    return an.high_billing(va.clean_billing(_raw(spark, root).billing))


def anomaly_doctor_overload(spark: SparkSession, root: str) -> DataFrame:
    """Doctors with more than five appointments on a day, once per day."""
    return an.doctor_overload(va.clean_appointments(_raw(spark, root).appointments))


def anomaly_high_risk(spark: SparkSession, root: str) -> DataFrame:
    """Patients with more than ten validated appointments."""
    return an.high_risk(va.clean_appointments(_raw(spark, root).appointments))


def run_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The anomaly log: high bills, overloaded doctor-days, high-visit patients."""
    return _stored_table(spark, root, "anomaly_log")


def anomaly_chronic_high_risk(spark: SparkSession, root: str) -> DataFrame:
    """Patients with more than ten visits and a chronic diagnosis."""
    raw = _raw(spark, root)
    return an.chronic_high_risk(va.clean_appointments(raw.appointments),
                                va.clean_medical(raw.medical))


def anomaly_schedule_clash(spark: SparkSession, root: str) -> DataFrame:
    """Patient-days booked with two or more different doctors."""
    return an.schedule_clash(va.clean_appointments(_raw(spark, root).appointments))


# -------------------------------------------------------- reconciliation

def orphan_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Appointments whose patient or doctor is not validated."""
    v = _validated(spark, root)
    return rc.orphan_appointments(v.appointments, v.patients, v.doctors)


def billing_without_visit(spark: SparkSession, root: str) -> DataFrame:
    """Bills with no appointment of the patient on the bill's date."""
    raw = _raw(spark, root)
    return rc.billing_without_visit(va.clean_billing(raw.billing),
                                    va.clean_appointments(raw.appointments))


def appointments_outside_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Appointments dated outside the calendar dimension."""
    return rc.appointments_outside_calendar(va.clean_appointments(_raw(spark, root).appointments))


def fact_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """One row comparing validated totals with what the fact keeps."""
    v, c = _curated(spark, root)
    return rc.fact_reconciliation(v.appointments, v.billing, c.fact)


def ignored_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Keys of insert-only feeds re-sent later with other values."""
    return rc.ignored_corrections_all(_raw(spark, root))


# ------------------------------------------------------------- analytics

def doctor_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Appointments, completions and no-shows per doctor and day."""
    return al.doctor_daily_load(va.clean_appointments(_raw(spark, root).appointments))


def patient_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: visits, no-shows, doctors, first and last date."""
    return al.patient_visit_counts(va.clean_appointments(_raw(spark, root).appointments))


def noshow_rate_by_specialization_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly no-show rate per specialization."""
    raw = _raw(spark, root)
    return al.noshow_rate_by_specialization_month(
        va.clean_appointments(raw.appointments), cu.dim_doctor(va.clean_doctors(raw.doctors)))


def revenue_by_city_month(spark: SparkSession, root: str) -> DataFrame:
    """Billed revenue per patient city and month."""
    raw = _raw(spark, root)
    return al.revenue_by_city_month(va.clean_billing(raw.billing), va.clean_patients(raw.patients))


def disease_prevalence_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients and records per city and disease."""
    raw = _raw(spark, root)
    return al.disease_prevalence_by_city(va.clean_medical(raw.medical),
                                         va.clean_patients(raw.patients))


def visit_type_mix_by_doctor(spark: SparkSession, root: str) -> DataFrame:
    """Appointments per doctor and visit type."""
    return al.visit_type_mix_by_doctor(va.clean_appointments(_raw(spark, root).appointments))


def severity_by_disease(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct patients per disease and severity."""
    return al.severity_by_disease(va.clean_medical(_raw(spark, root).medical))


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar day: appointments, no-shows, bills and amount billed."""
    raw = _raw(spark, root)
    return al.daily_activity(cu.dim_date(spark), va.clean_appointments(raw.appointments),
                             va.clean_billing(raw.billing))


def weekday_noshow_rate(spark: SparkSession, root: str) -> DataFrame:
    """No-show rate per weekday among completed or missed visits."""
    return al.weekday_noshow_rate(va.clean_appointments(_raw(spark, root).appointments))


def chronic_patient_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per chronic disease: carrying patients and their billed revenue."""
    raw = _raw(spark, root)
    return al.chronic_patient_revenue(va.clean_medical(raw.medical), va.clean_billing(raw.billing))


def approx_distinct_patients_by_doctor_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct patients per doctor and month."""
    return al.approx_distinct_patients_by_doctor_month(
        va.clean_appointments(_raw(spark, root).appointments))


def approx_billing_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Bill count, approximate median and 95th percentile per month."""
    return al.approx_billing_amount_quantiles(va.clean_billing(_raw(spark, root).billing))


# ------------------------------------------------------------ raw profile

def raw_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and distinct values per raw feed column."""
    return pr.raw_profile(_raw(spark, root))


def duplicate_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows, distinct rows and exact copies."""
    return pr.duplicate_raw_rows(_raw(spark, root))


def category_values(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of the coded raw columns with row counts."""
    return pr.category_values(_raw(spark, root))


def unparseable_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw values of typed columns that fail their rule, with counts."""
    return pr.unparseable_values(_raw(spark, root))


def resend_rate_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: keys, keys sent in several loads, and their share."""
    return pr.resend_rate_by_feed(_raw(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Raw appointment rows loaded more than four weeks after the visit."""
    return pr.late_arrivals(_raw(spark, root).appointments)


def latest_appointment_status(spark: SparkSession, root: str) -> DataFrame:
    """The last status sent per appointment and how often it was sent."""
    return pr.latest_appointment_status(_raw(spark, root).appointments)


def error_rate_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and load: rows, error rows and their share."""
    return pr.error_rate_by_batch(_raw(spark, root))


def ingest_status(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: loaded files, rows and the latest load time."""
    return pr.ingest_status(_raw(spark, root))


def pending_changes(spark: SparkSession, root: str) -> DataFrame:
    """Raw files with rows cleaning has not consumed yet."""
    return pr.pending_changes(_raw(spark, root), read_consumed_files(spark, root))


def has_data_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and overall: pending raw rows and whether to refresh."""
    return pr.has_data_gate(_raw(spark, root), read_consumed_files(spark, root))


# --------------------------------------------------------- landed files

def stage_listing(spark: SparkSession, root: str) -> DataFrame:
    """Landed files with feed, lines, bytes and landing time."""
    return pr.stage_listing(read_landed_lines(spark, root))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Accepted landed CSV lines split into their field values."""
    return cl.csv_scan(read_landed_lines(spark, root))


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed data lines the load skips, with their field count."""
    return cl.malformed_lines(read_landed_lines(spark, root))


# ----------------------------------------------------- stored warehouse

def _fresh_warehouse(spark: SparkSession, name: str) -> rf.Warehouse:
    return rf.Warehouse(spark, fresh_dir(spark, name))


def clean_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Clean every raw batch into a new stored warehouse; rows per table."""
    w = _fresh_warehouse(spark, "clean-warehouse")
    w.refresh(_raw(spark, root), curate=False, detect=False)
    return w.row_counts(rf.VALIDATED_TABLES + ["error_log"])


def load_curated(spark: SparkSession, root: str) -> DataFrame:
    """Clean and curate every raw batch into a new stored warehouse; rows of
    the dimensions, calendar and fact."""
    w = _fresh_warehouse(spark, "load-curated")
    w.refresh(_raw(spark, root), curate=True, detect=False)
    return w.row_counts(rf.CURATED_TABLES)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled refresh on top of the earlier ones.

    The files listed in consumed_files were cleaned by earlier refreshes, so
    they are replayed first as one run; the scheduled refresh then applies
    only the files that are still pending, behind the has-data gate. The fact
    and the anomaly log are built once, by the last run that has files.
    """
    w = _fresh_warehouse(spark, "incremental-refresh")
    raw = _raw(spark, root)
    earlier = read_consumed_files(spark, root)
    last = w.pending_files(raw, earlier).isEmpty()
    w.refresh(raw, only_files=earlier, detect=last, build_fact=last)
    w.refresh(raw)
    return w.row_counts(rf.VALIDATED_TABLES + ["error_log"] + rf.CURATED_TABLES + ["anomaly_log"])


# ------------------------------------------------------------ streaming

def stream_clean_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Clean the five raw feeds as streams; rows per validated table and errors."""
    cleaners = sf.clean_feeds(spark, root, fresh_dir(spark, "stream-clean-feeds"))
    return sf.feed_counts(spark, cleaners)


def stream_error_log(spark: SparkSession, root: str) -> DataFrame:
    """The error log built by three exactly-once streams over the raw feeds."""
    work = fresh_dir(spark, "stream-error-log")
    outs = []
    for feed in ("patients", "appointments", "billing"):
        out = f"{work}/{feed}/rows"
        sf.error_stream(spark, root, feed, out, f"{work}/{feed}/_checkpoint").awaitTermination()
        outs.append(out)
    parts = [spark.read.parquet(o) for o in outs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "error_type", "record_data", "error_time")


def stream_doctor_overload(spark: SparkSession, root: str) -> DataFrame:
    """Overloaded doctor-days kept up to date as appointment rows stream in."""
    query, cleaner = sf.run_feed_stream(spark, root, "appointments", fresh_dir(spark, "stream-doctor-overload"), sf.doctor_days())
    query.awaitTermination()
    return sf.overloaded_days(cleaner)


def stream_billing_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bill counts and amounts kept up to date as bills stream in."""
    query, cleaner = sf.run_feed_stream(spark, root, "billing", fresh_dir(spark, "stream-billing-month-totals"), sf.billing_months())
    query.awaitTermination()
    return cleaner.totals.read(cleaner.store)


def ingest_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed CSV lines into raw tables; one summary row per file."""
    loader = si.ingest_landed_lines(spark, root, fresh_dir(spark, "ingest-feeds"))
    return loader.summary().select("feed", "src_file", "load_ts", "rows_loaded", "rows_skipped")


def noshow_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Train a no-show model on visits before 2026 and score the 2026 visits."""
    from wardflow.plans import propensity as pp
    raw = _raw(spark, root)
    model_path = f"{fresh_dir(spark, 'noshow-model')}/model"
    return pp.train_and_score(va.clean_appointments(raw.appointments),
                              va.clean_patients(raw.patients), model_path)


# ------------------------------------- as the legacy procedures compute

def clean_patients_literal(spark: SparkSession, root: str) -> DataFrame:
    """Patients cleaned with the legacy merge rules."""
    return lt.clean_patients_literal(_raw(spark, root).patients)


def clean_insert_only_literal(spark: SparkSession, root: str) -> DataFrame:
    """Doctors, visits, bills and medical records with every copy that the legacy
    merge inserts: writes the four typed tables and lists their records."""
    store = TableStore(spark, fresh_dir(spark, "legacy-tables"))
    tables = lt.insert_only_literal(_raw(spark, root)).as_tables()
    return lt.stored_records({name: store.write(table, name, 0) for name, table in tables.items()
                              if name != "patients"})


def dim_patient_literal(spark: SparkSession, root: str) -> DataFrame:
    """Patient history with the legacy re-insert rule."""
    return lt.dim_patient_literal(_raw(spark, root).patients)


def fact_healthcare_literal(spark: SparkSession, root: str) -> DataFrame:
    """The visit fact with the legacy repeated measures."""
    raw = _raw(spark, root)
    return lt.fact_literal(spark, lt.dim_patient_literal(raw.patients), lt.insert_only_literal(raw))


def kpi_patient_360_literal(spark: SparkSession, root: str) -> DataFrame:
    """The patient KPI over the legacy fact and patient history."""
    raw = _raw(spark, root)
    history = lt.dim_patient_literal(raw.patients)
    return lt.patient_360_literal(lt.fact_literal(spark, history, lt.insert_only_literal(raw)), history)


# ------------------------------------------------------ building blocks

def ingest_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted landed lines as the raw rows a load appends: feed, the file as
    src_file, its landing time stamped as load_ts, line number and key."""
    lines = read_landed_lines(spark, root)
    accepted = cl.parse_lines(lines).filter("accepted")
    return accepted.select("feed", F.col("file_path").alias("src_file"),
                           F.col("landed_ts").alias("load_ts"), "line_no",
                           F.col("fields")[0].alias("record_key"))


KPI_VIEWS = ("kpi_patient_360", "kpi_risk_index", "kpi_revenue", "kpi_noshows")


def named_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the four KPI views by name, then read each back through the
    catalog: view name and row count."""
    for job in (kpi_patient_360, kpi_risk_index, kpi_revenue, kpi_noshows):
        job(spark, root)
    parts = [spark.table(v).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(v).alias("view_name"), "rows") for v in KPI_VIEWS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def change_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw rows each feed's change stream delivers since its checkpoint:
    per feed and source file, the rows handed on and their load time."""
    work = fresh_dir(spark, "change-feed")
    outs = []
    for feed in sf.FEEDS:
        out = f"{work}/{feed}/rows"
        f = sf.FEEDS[feed]
        stream = sf.stream_table(spark, root, f.raw_table, f.raw_schema) \
            .withColumn("feed", F.lit(feed))
        (stream.select("feed", "src_file", "load_ts").writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", f"{work}/{feed}/_checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
        outs.append(out)
    # One reader for each stream: only then are uncommitted files left out.
    rows = reduce(DataFrame.unionByName, [spark.read.parquet(out) for out in outs])
    return rows.groupBy("feed", "src_file").agg(F.max("load_ts").alias("load_ts"),
                                                F.count(F.lit(1)).cast("bigint").alias("rows"))


def readmission_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Completed inpatient stays followed by another within 30 days, per month."""
    return al.readmission_rate_by_month(va.clean_appointments(_raw(spark, root).appointments))


def noshow_rate_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """No-show rate of completed or missed visits per patient age decade."""
    raw = _raw(spark, root)
    return al.noshow_rate_by_age_band(va.clean_appointments(raw.appointments),
                                      va.clean_patients(raw.patients))


def doctor_specialization_history(spark: SparkSession, root: str) -> DataFrame:
    """Doctor versions by specialization, as every doctor batch sends it."""
    return cu.doctor_specialization_history(_raw(spark, root).doctors)


def bill_visit_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every validated bill with the visit it follows."""
    w = _stored_warehouse(spark, root)
    return rc.attribute_bills(w.table("billing"), w.table("appointments"))


# ------------------------------------------------------- through time

def point_in_time_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every visit with the patient's age and city and the doctor's specialization
    as they stood on its date."""
    w = _stored_warehouse(spark, root)
    return hs.visits_as_they_were(w.table("appointments"), w.table("dim_patient"), doctor_specialization_history(spark, root))


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's visits, bills and diagnoses as one numbered sequence."""
    w = _stored_warehouse(spark, root)
    return hs.patient_timeline(w.table("appointments"), w.table("billing"), w.table("medical_records"))


def refresh_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly visits, no-shows and revenue before and after the next refresh."""
    return hs.restatement(_raw(spark, root), read_consumed_files(spark, root), cu.dim_date(spark))


def doctor_panel_size(spark: SparkSession, root: str) -> DataFrame:
    """About how many different patients each doctor had in the twelve months up to
    each month. Stores a summary for each doctor and month and answers from those."""
    store = TableStore(spark, fresh_dir(spark, "doctor-panels"))
    return al.panel_size(store.write(al.monthly_panels(_stored_table(spark, root, "appointments")), "monthly_panels", 1))
