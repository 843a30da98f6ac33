"""The star schema: patient and doctor history, diagnoses, calendar, fact.

Dimensions follow the validated tables as curation runs after every batch:
a batch's load date is the date a new version starts or an old one ends.
Everything is derived from the validated tables' per-batch history in one
pass, so the result equals running curation after each batch in turn.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.operators.history import scd2_versions
from wardflow.operators.keys import assign_keys
from wardflow.operators.picks import batch_order
from wardflow.plans.validate import DEFAULT_SPECIALIZATION, UNKNOWN, Validated, whole_age

# The calendar dimension: 1,000 consecutive days from 2024-01-01.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_DAYS = 1000


# ------------------------------------------------------------ dim_patient

def patient_states(patients_raw: DataFrame) -> DataFrame:
    """The validated patient after each batch that touched it.

    One row per (patient_id, load_ts): the batch's used row with defaults,
    and the gender set when the patient was first inserted.
    """
    rows = patients_raw.filter(F.col("patient_id").isNotNull())
    per_batch = rows.groupBy("patient_id", "load_ts").agg(
        F.max(F.struct("name", "gender", "age", "city")).alias("r"))
    w = Window.partitionBy("patient_id").orderBy("load_ts") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select(
        "patient_id", "load_ts",
        F.coalesce(F.col("r.name"), F.lit(UNKNOWN)).alias("name"),
        F.first(F.col("r.gender")).over(w).alias("gender"),
        whole_age(F.col("r.age")).alias("age"),
        F.coalesce(F.col("r.city"), F.lit(UNKNOWN)).alias("city"))


def patient_history(patients_raw: DataFrame) -> DataFrame:
    """Patient versions (without surrogate keys), with the opening batch's load_ts."""
    return scd2_versions(patient_states(patients_raw), "patient_id", ["city", "age"])


def dim_patient(patients_raw: DataFrame) -> DataFrame:
    """Patient history: a new version whenever the validated city or age changes."""
    keyed = assign_keys(patient_history(patients_raw), "patient_sk", ["patient_id"],
                        batch="load_ts", materialize=True)
    return keyed.select("patient_sk", "patient_id", "name", "gender", "age", "city",
                        "start_date", "end_date", "is_current")


# ------------------------------------------------------------- dim_doctor

def dim_doctor(doctors: DataFrame) -> DataFrame:
    """Doctor history on specialization.

    Validated doctors are insert-only and never change, so each doctor has
    exactly one version, opened by the batch that first validated it.
    """
    versions = doctors.select(
        "doctor_id", "doctor_name", "specialization", "load_ts",
        F.to_date("load_ts").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"))
    keyed = assign_keys(versions, "doctor_sk", ["doctor_id"], batch="load_ts")
    return keyed.select("doctor_sk", "doctor_id", "doctor_name", "specialization",
                        "start_date", "end_date", "is_current")


def doctor_specialization_history(doctors_raw: DataFrame) -> DataFrame:
    """Doctor history fed by every batch: a doctor sent again with another
    specialization gets a new version, which the insert-only cleaning hides."""
    states = (doctors_raw.where("doctor_id is not null").groupBy("doctor_id", "load_ts")
              .agg(F.max(F.struct("doctor_name", "specialization")).alias("r"))
              .select("doctor_id", "load_ts", F.coalesce("r.doctor_name", F.lit(UNKNOWN)).alias("doctor_name"),
                      F.coalesce("r.specialization", F.lit(DEFAULT_SPECIALIZATION)).alias("specialization")))
    keyed = assign_keys(scd2_versions(states, "doctor_id", ["specialization"]), "doctor_sk", ["doctor_id"],
                        batch="load_ts")
    return keyed.select("doctor_sk", "doctor_id", "doctor_name", "specialization",
                        "start_date", "end_date", "is_current")


# ---------------------------------------------------------- dim_diagnosis

def dim_diagnosis(medical: DataFrame) -> DataFrame:
    """One row per disease name, with the greatest chronic flag of the batch
    that first validated it."""
    keyed = assign_keys(dim_diagnosis_rows(medical), "diagnosis_sk", ["disease_name"],
                        batch="load_ts")
    return keyed.select("diagnosis_sk", "disease_name", "chronic_flag")


def dim_diagnosis_pairs(medical: DataFrame) -> DataFrame:
    """The diagnosis rows inserted when every (disease, flag) pair of a
    disease's first batch becomes its own row: a disease first seen with
    both flags gets two rows."""
    # Pre-aggregated to one row per (disease, flag) first, so the window
    # holds a disease's few flags rather than its records.
    pair_first = medical.groupBy("disease", "chronic_flag").agg(F.min("load_ts").alias("load_ts"))
    disease_first = F.min("load_ts").over(Window.partitionBy("disease"))
    pairs = (pair_first.withColumn("_disease_first", disease_first)
             .filter(F.col("load_ts") == F.col("_disease_first"))
             .select(F.col("disease").alias("disease_name"), "chronic_flag", "load_ts"))
    keyed = assign_keys(pairs, "diagnosis_sk", ["disease_name", "chronic_flag"], batch="load_ts")
    return keyed.select("diagnosis_sk", "disease_name", "chronic_flag")


# --------------------------------------------------------------- dim_date

def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             days: int = CALENDAR_DAYS) -> DataFrame:
    """The calendar: yyyyMMdd key, date, day, month, year, three-letter weekday."""
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("full_date"))
            .select(F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_sk"),
                    "full_date",
                    F.dayofmonth("full_date").alias("day"),
                    F.month("full_date").alias("month"),
                    F.year("full_date").alias("year"),
                    F.date_format("full_date", "EEE").alias("weekday")))


# ------------------------------------------------------------------ fact

def build_fact(validated: Validated, calendar: DataFrame, parts: int | None = None) -> DataFrame:
    """The visit fact by natural keys, one row per (patient, doctor, date, disease).

    1. An appointment joins when its patient and doctor have current
       dimension rows (every validated patient and doctor has exactly one)
       and its date is in the calendar; others drop out.
    2. Each (patient, doctor, date) counts its appointments and no-shows.
    3. It fans out to one row per distinct disease of the patient (or one row
       with no disease). Counts go on the row with the smallest disease, so
       nothing is counted twice.
    4. The patient's bills of that day are summed once and go on the
       patient-day's row with the smallest (doctor_id, disease).

    Visits and bills are dealt out by patient together, into `parts` partitions if
    given; every later step on patients or their days finds its rows in place.
    """
    by_patient = ([parts] if parts else []) + ["patient_id"]
    patients = validated.patients.select("patient_id")
    doctors = validated.doctors.select("doctor_id")
    # The calendar has a fixed 1,000 rows, so broadcasting it is always safe.
    cal = F.broadcast(calendar.select(F.col("full_date").alias("appointment_date")))

    visits = validated.appointments.where("doctor_id is not null").select(
        "patient_id", "doctor_id", "appointment_date",
        (F.col("status") == "NO_SHOW").cast("int").alias("_missed"), F.lit(None).cast("double").alias("_amount"))
    # A bill is a row without a doctor.
    bills = validated.billing.select(
        "patient_id", F.lit(None).cast("string").alias("doctor_id"), F.col("billing_date").alias("appointment_date"),
        F.lit(None).cast("int").alias("_missed"), F.col("amount").alias("_amount"))
    rows = (visits.unionByName(bills).where("patient_id is not null")
            .join(cal, "appointment_date", "left_semi").repartition(*by_patient))
    # Validated appointment ids are unique, so a row count is the number of
    # distinct appointments without a second aggregation pass.
    day = Window.partitionBy("patient_id", "appointment_date")
    groups = rows.groupBy("patient_id", "doctor_id", "appointment_date").agg(
        F.count(F.lit(1)).alias("appointment_count"),
        F.coalesce(F.sum("_missed"), F.lit(0)).alias("no_show_count"),
        F.sum("_amount").alias("_amount")).withColumn("_day_amount", F.sum("_amount").over(day))
    # Counted before the joins: a doctor who sees a tenth of all visits never
    # has them in one task.
    groups = (groups.where("doctor_id is not null").drop("_amount")
              .join(doctors, "doctor_id", "left_semi").join(patients, "patient_id", "left_semi"))
    # The patient-day's smallest doctor, and the patient's smallest disease:
    # one window holds a patient-day's doctors, the other a patient's diseases.
    groups = groups.withColumn("_min_doctor", F.min("doctor_id").over(day))
    diseases = (validated.medical.select("patient_id", F.col("disease").alias("disease_name"))
                .where("patient_id is not null").repartition(*by_patient).distinct()
                .withColumn("_min_disease",
                            F.min("disease_name").over(Window.partitionBy("patient_id"))))

    fanned = groups.join(diseases, "patient_id", "left")
    counts_here = F.col("disease_name").eqNullSafe(F.col("_min_disease"))
    bill_here = counts_here & (F.col("doctor_id") == F.col("_min_doctor"))
    return fanned.select(
        "patient_id", "doctor_id", F.col("appointment_date").alias("full_date"), "disease_name",
        F.when(counts_here, F.col("appointment_count")).otherwise(0)
        .cast("bigint").alias("appointment_count"),
        F.when(counts_here, F.col("no_show_count")).otherwise(0)
        .cast("bigint").alias("no_show_count"),
        F.when(bill_here, F.coalesce("_day_amount", F.lit(0.0))).otherwise(0.0)
        .cast("decimal(12,2)").alias("billing_amount"))


def keyed_fact(fact: DataFrame, dim_pat: DataFrame, dim_doc: DataFrame,
               dim_diag: DataFrame, calendar: DataFrame) -> DataFrame:
    """The fact as stored: surrogate keys of the current dimension rows, the
    calendar and the diagnosis, plus fact_sk numbered afresh at each rebuild."""
    cur_pat = dim_pat.filter("is_current").select("patient_id", "patient_sk")
    cur_doc = dim_doc.filter("is_current").select("doctor_id", "doctor_sk")
    cal = F.broadcast(calendar.select("full_date", "date_sk"))
    diag = dim_diag.select("disease_name", "diagnosis_sk")
    joined = (fact.join(cur_pat, "patient_id").join(cur_doc, "doctor_id").join(cal, "full_date")
              .join(diag, "disease_name", "left"))
    # A rebuilt fact only needs unique keys, so no row moves for its number.
    return joined.select(F.monotonically_increasing_id().alias("fact_sk"), "patient_sk", "doctor_sk", "date_sk", "diagnosis_sk",
                        "appointment_count", "no_show_count", "billing_amount")


def named_fact(fact: DataFrame, dim_pat: DataFrame, dim_doc: DataFrame,
               dim_diag: DataFrame, calendar: DataFrame) -> DataFrame:
    """The stored fact with the ids, dates and names that its keys stand for."""
    return (fact.join(dim_pat.select("patient_sk", "patient_id"), "patient_sk")
            .join(dim_doc.select("doctor_sk", "doctor_id"), "doctor_sk")
            .join(F.broadcast(calendar.select("date_sk", "full_date")), "date_sk")
            .join(dim_diag.select("diagnosis_sk", "disease_name"), "diagnosis_sk", "left")
            .select("patient_id", "doctor_id", "full_date", "disease_name",
                    "appointment_count", "no_show_count", "billing_amount"))


@dataclass
class Curated:
    """Star schema tables; `fact` carries natural keys, `patients` is the
    keyless patient history the KPIs read current names from."""

    patients: DataFrame
    doctors: DataFrame
    dim_date: DataFrame
    fact: DataFrame


def curate_all(spark: SparkSession, patients_raw: DataFrame, validated: Validated) -> Curated:
    """Patient history, doctors, calendar and the natural-key fact."""
    cal = dim_date(spark)
    return Curated(patient_history(patients_raw), validated.doctors, cal,
                   build_fact(validated, cal))


# ------------------------------------------------- incremental curation
#
# A refresh applies new raw batches to stored dimensions. Existing rows keep
# their surrogate keys; new rows are numbered after the previous maximum in
# (batch, md5, identity) order, so the stored tables equal the one-shot
# history functions above.

def _max_key(dim: DataFrame | None, key: str) -> int:
    """The largest surrogate key in use: one scalar, read on the driver."""
    if dim is None:
        return 0
    row = dim.agg(F.max(key)).first()
    return int(row[0]) if row and row[0] is not None else 0


def run_patient_states(patients_raw: DataFrame, validated_patients: DataFrame) -> DataFrame:
    """Per (patient, batch) of the run's rows: the validated state after that
    batch. Gender never changes after insert, so it comes from the validated
    table after the run."""
    # Dealt out by patient once, for the batches, the join and the history after it.
    rows = patients_raw.filter(F.col("patient_id").isNotNull()).repartition("patient_id")
    per_batch = rows.groupBy("patient_id", "load_ts").agg(
        F.max(F.struct("name", "gender", "age", "city")).alias("r"))
    genders = validated_patients.select("patient_id", "gender")
    return per_batch.join(genders, "patient_id").select(
        "patient_id", "load_ts",
        F.coalesce(F.col("r.name"), F.lit(UNKNOWN)).alias("name"),
        "gender",
        whole_age(F.col("r.age")).alias("age"),
        F.coalesce(F.col("r.city"), F.lit(UNKNOWN)).alias("city"))


STORED_PATIENT_COLUMNS = ["patient_sk", "patient_id", "name", "gender", "age", "city",
                          "start_date", "end_date", "is_current", "start_ts"]


def merge_dim_patient(dim: DataFrame | None, states: DataFrame, keep=lambda versions: versions) -> DataFrame:
    """Apply the run's patient states to the stored patient dimension.

    Only patients touched by the run are re-versioned: their current row is
    put in front of their new states and the history rule runs over that
    short sequence. The stored dimension keeps `start_ts`, the load time of
    the batch that opened each version. Numbering reads the new versions more than
    once; `keep` may store them for that and return them read back.
    """
    fresh = states.withColumn("patient_sk", F.lit(None).cast("bigint"))
    if dim is None:
        combined = fresh
        untouched = None
    else:
        touched = states.select("patient_id").distinct()
        current = dim.filter("is_current").join(touched, "patient_id", "left_semi")
        combined = current.select("patient_id", F.col("start_ts").alias("load_ts"), "name",
                                  "gender", "age", "city", "patient_sk").unionByName(fresh)
        untouched = dim.join(current.select("patient_sk"), "patient_sk", "left_anti")
    versions = keep(scd2_versions(combined, "patient_id", ["city", "age"])
                    .withColumnRenamed("load_ts", "start_ts"))
    kept = versions.filter(F.col("patient_sk").isNotNull())
    new = assign_keys(versions.filter(F.col("patient_sk").isNull()).drop("patient_sk"),
                      "patient_sk", ["patient_id"], batch="start_ts",
                      start=_max_key(dim, "patient_sk"))
    new = new.select(*STORED_PATIENT_COLUMNS)
    if untouched is None:
        return new
    return untouched.select(*STORED_PATIENT_COLUMNS).unionByName(kept.select(*STORED_PATIENT_COLUMNS)).unionByName(new)


STORED_DOCTOR_COLUMNS = ["doctor_sk", "doctor_id", "doctor_name", "specialization",
                         "start_date", "end_date", "is_current"]


def merge_dim_doctor(dim: DataFrame | None, doctors: DataFrame) -> DataFrame:
    """Add a version for every validated doctor without one. Validated doctors
    are insert-only, so an existing doctor's specialization never differs."""
    new = doctors if dim is None else doctors.join(dim.select("doctor_id"), "doctor_id", "left_anti")
    rows = new.select("doctor_id", "doctor_name", "specialization", "load_ts",
                      F.to_date("load_ts").alias("start_date"),
                      F.lit(None).cast("date").alias("end_date"), F.lit(True).alias("is_current"))
    keyed = assign_keys(rows, "doctor_sk", ["doctor_id"], batch="load_ts",
                        start=_max_key(dim, "doctor_sk")).select(*STORED_DOCTOR_COLUMNS)
    return keyed if dim is None else dim.select(*STORED_DOCTOR_COLUMNS).unionByName(keyed)


def merge_dim_diagnosis(dim: DataFrame | None, new_medical: DataFrame) -> DataFrame:
    """Add diseases first seen among the run's newly validated medical rows."""
    first = dim_diagnosis_rows(new_medical)
    if dim is not None:
        first = first.join(dim.select("disease_name"), "disease_name", "left_anti")
    keyed = assign_keys(first, "diagnosis_sk", ["disease_name"], batch="load_ts",
                        start=_max_key(dim, "diagnosis_sk"))
    cols = ["diagnosis_sk", "disease_name", "chronic_flag"]
    return keyed.select(*cols) if dim is None else dim.select(*cols).unionByName(keyed.select(*cols))


def dim_diagnosis_rows(medical: DataFrame) -> DataFrame:
    """Per disease: its first batch and the greatest flag among that batch's rows."""
    first = medical.groupBy("disease").agg(
        F.max(F.struct(batch_order(earliest_first=True).alias("o"),
                       F.col("chronic_flag"), F.col("load_ts"))).alias("f"))
    return first.select(F.col("disease").alias("disease_name"),
                        F.col("f.chronic_flag").alias("chronic_flag"),
                        F.col("f.load_ts").alias("load_ts"))
