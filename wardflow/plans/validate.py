"""Cleaning raw feed rows into typed, defaulted validated tables.

Raw batches (a feed's rows sharing one load_ts) apply in load order. Within a
batch one row per key is used: the greatest by the feed's other fields, code
point order, null lowest. Patients are upserted; the other four feeds are
insert-only, so a key keeps the row of the first batch that held it.

Each function takes raw rows (any number of batches: the whole history, or
one streaming micro-batch) and optionally the validated table as it stood
before those rows, and returns the validated table after them. Applying all
batches at once gives the same table as applying them one at a time, because
the outcome per key is an aggregate over its batches (see operators.picks).
The insert-only functions take the rule for a key's rows as `pick`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import exact_whole_number, parse_date, whole_number
from wardflow.operators.picks import batch_order, first_batch_rows
from wardflow.schemas import VALIDATED_SCHEMAS

# Defaults written in place of missing values.
UNKNOWN = "UNKNOWN"
DEFAULT_SPECIALIZATION = "GENERAL"
DEFAULT_STATUS = "UNKNOWN"
DEFAULT_VISIT_TYPE = "OUTPATIENT"
DEFAULT_SEVERITY = "LOW"
DEFAULT_CHRONIC_FLAG = "NO"


def _conform(df: DataFrame, table: str) -> DataFrame:
    schema = VALIDATED_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def whole_age(raw_age: Column) -> Column:
    """Validated age: the number rounded half away from zero, else 0."""
    return F.coalesce(exact_whole_number(raw_age).try_cast("bigint"), F.lit(0).cast("bigint"))


def whole_amount(raw_amount: Column) -> Column:
    """Validated amount: a whole number (cents are rounded away), else 0."""
    return F.coalesce(whole_number(raw_amount), F.lit(0.0))


def _insert_new(existing: DataFrame | None, new_rows: DataFrame, key: str) -> DataFrame:
    """Insert-only merge: rows of keys the target lacks; existing rows never change."""
    if existing is None:
        return new_rows
    fresh = new_rows.join(existing.select(key), key, "left_anti")
    return existing.unionByName(fresh)


# ---------------------------------------------------------------- patients

PATIENT_FIELDS = ("name", "gender", "age", "city")


def clean_patients(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert patients: gender is set once at insert; name, age, city and
    load_ts follow the latest batch, defaults included."""
    rows = raw.filter(F.col("patient_id").isNotNull())
    fields = [F.col(c) for c in PATIENT_FIELDS]
    picked = rows.groupBy("patient_id").agg(
        F.max(F.struct(batch_order(earliest_first=True).alias("o"), *fields)).alias("first"),
        F.max(F.struct(F.col("load_ts"), *fields)).alias("last"))
    batch_state = picked.select(
        "patient_id",
        F.coalesce(F.col("last.name"), F.lit(UNKNOWN)).alias("name"),
        F.col("first.gender").alias("gender"),
        whole_age(F.col("last.age")).alias("age"),
        F.coalesce(F.col("last.city"), F.lit(UNKNOWN)).alias("city"),
        F.col("last.load_ts").alias("load_ts"))
    if existing is None:
        return _conform(batch_state, "patients")
    old = existing.alias("t")
    new = batch_state.alias("s")
    merged = old.join(new, F.col("t.patient_id") == F.col("s.patient_id"), "full_outer")
    has_new = F.col("s.patient_id").isNotNull()
    has_old = F.col("t.patient_id").isNotNull()
    out = merged.select(
        F.coalesce(F.col("t.patient_id"), F.col("s.patient_id")).alias("patient_id"),
        *[F.when(has_new, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
          for c in ("name", "age", "city", "load_ts")],
        F.when(has_old, F.col("t.gender")).otherwise(F.col("s.gender")).alias("gender"))
    return _conform(out, "patients")


# ----------------------------------------------------------------- doctors

def clean_doctors(raw: DataFrame, existing: DataFrame | None = None,
                  pick=first_batch_rows) -> DataFrame:
    """Insert-only doctors with name and specialization defaults."""
    first = pick(raw, "doctor_id", ["doctor_name", "specialization"])
    typed = first.select(
        "doctor_id",
        F.coalesce("doctor_name", F.lit(UNKNOWN)).alias("doctor_name"),
        F.coalesce("specialization", F.lit(DEFAULT_SPECIALIZATION)).alias("specialization"),
        "load_ts")
    return _conform(_insert_new(existing, typed, "doctor_id"), "doctors")


# ------------------------------------------------------------ appointments

APPOINTMENT_FIELDS = ("patient_id", "doctor_id", "appointment_date", "status", "visit_type")


def clean_appointments(raw: DataFrame, existing: DataFrame | None = None,
                       pick=first_batch_rows) -> DataFrame:
    """Insert-only appointments; an unparseable date becomes the load date."""
    first = pick(raw, "appointment_id", list(APPOINTMENT_FIELDS))
    typed = first.select(
        "appointment_id", "patient_id", "doctor_id",
        F.coalesce(parse_date("appointment_date"), F.to_date("load_ts")).alias("appointment_date"),
        F.coalesce("status", F.lit(DEFAULT_STATUS)).alias("status"),
        F.coalesce("visit_type", F.lit(DEFAULT_VISIT_TYPE)).alias("visit_type"),
        "load_ts")
    return _conform(_insert_new(existing, typed, "appointment_id"), "appointments")


# ----------------------------------------------------------------- billing

BILLING_FIELDS = ("patient_id", "billing_date", "amount", "payment_method")


def clean_billing(raw: DataFrame, existing: DataFrame | None = None,
                  pick=first_batch_rows) -> DataFrame:
    """Insert-only bills; whole-number amounts, load date for a bad date.

    payment_method only decides which copy is used; it is not kept.
    """
    first = pick(raw, "billing_id", list(BILLING_FIELDS))
    typed = first.select(
        "billing_id", "patient_id",
        F.coalesce(parse_date("billing_date"), F.to_date("load_ts")).alias("billing_date"),
        whole_amount(F.col("amount")).alias("amount"),
        "load_ts")
    return _conform(_insert_new(existing, typed, "billing_id"), "billing")


# ----------------------------------------------------------------- medical

MEDICAL_FIELDS = ("patient_id", "disease", "severity", "chronic_flag")


def _medical_defaults(df: DataFrame) -> DataFrame:
    return df.select(
        "record_id", "patient_id",
        F.coalesce("disease", F.lit(UNKNOWN)).alias("disease"),
        F.coalesce("severity", F.lit(DEFAULT_SEVERITY)).alias("severity"),
        F.coalesce("chronic_flag", F.lit(DEFAULT_CHRONIC_FLAG)).alias("chronic_flag"),
        "load_ts")


def clean_medical(raw: DataFrame, existing: DataFrame | None = None,
                  pick=first_batch_rows) -> DataFrame:
    """Medical records: rows without a patient are dropped; a record id is
    inserted once, while rows without a record id load every time they come."""
    rows = raw.filter(F.col("patient_id").isNotNull())
    keyed = _medical_defaults(pick(rows, "record_id", list(MEDICAL_FIELDS)))
    unkeyed = _medical_defaults(rows.filter(F.col("record_id").isNull()))
    if existing is None:
        return _conform(keyed.unionByName(unkeyed), "medical_records")
    fresh = keyed.join(existing.filter(F.col("record_id").isNotNull()).select("record_id"),
                       "record_id", "left_anti")
    return _conform(existing.unionByName(fresh).unionByName(unkeyed), "medical_records")


# --------------------------------------------------------------- all feeds

# The cleaning function of each feed, by feed name.
CLEANERS = {
    "patients": clean_patients,
    "doctors": clean_doctors,
    "appointments": clean_appointments,
    "billing": clean_billing,
    "medical": clean_medical,
}


@dataclass
class Validated:
    """The five validated tables."""

    patients: DataFrame
    doctors: DataFrame
    appointments: DataFrame
    billing: DataFrame
    medical: DataFrame

    def as_tables(self) -> dict[str, DataFrame]:
        return {"patients": self.patients, "doctors": self.doctors,
                "appointments": self.appointments, "billing": self.billing,
                "medical_records": self.medical}


def validate_all(raw) -> Validated:
    """Validated tables from every batch of the five raw feeds.

    `raw` maps feed names ('patients', 'doctors', ...) to raw DataFrames.
    """
    return Validated(
        patients=clean_patients(raw["patients"]),
        doctors=clean_doctors(raw["doctors"]),
        appointments=clean_appointments(raw["appointments"]),
        billing=clean_billing(raw["billing"]),
        medical=clean_medical(raw["medical"]),
    )


__all__ = ["clean_patients", "clean_doctors", "clean_appointments", "clean_billing",
           "clean_medical", "CLEANERS", "Validated", "validate_all"]
