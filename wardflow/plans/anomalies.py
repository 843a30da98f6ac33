"""Anomaly rules over the validated tables. Thresholds are strict."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.plans.errors import run_time

# A bill above this amount is flagged.
HIGH_BILLING_LIMIT = 10000
# A doctor with more than this many appointments on one day is flagged.
DOCTOR_DAY_LIMIT = 5
# A patient with more than this many appointments is flagged.
PATIENT_VISIT_LIMIT = 10


def _log(df: DataFrame, kind: str, id_col: str, description: str,
         run_ts: dt.datetime | None) -> DataFrame:
    return df.select(F.lit(kind).alias("anomaly_type"), F.col(id_col).alias("record_id"),
                     F.lit(description).alias("description"),
                     run_time(run_ts).alias("detected_at"))


def high_billing(billing: DataFrame, run_ts: dt.datetime | None = None,
                 limit: int = HIGH_BILLING_LIMIT) -> DataFrame:
    return _log(billing.filter(F.col("amount") > limit), "HIGH_BILLING", "billing_id",
                f"Amount > {limit}", run_ts)


def overloaded_days(appointments: DataFrame, limit: int = DOCTOR_DAY_LIMIT) -> DataFrame:
    """(doctor_id, appointment_date) groups with more than `limit` rows.

    A null doctor_id forms its own group; every status counts.
    """
    return (appointments.groupBy("doctor_id", "appointment_date")
            .agg(F.count(F.lit(1)).alias("appointments"))
            .filter(F.col("appointments") > limit))


def doctor_overload(appointments: DataFrame, run_ts: dt.datetime | None = None,
                    limit: int = DOCTOR_DAY_LIMIT) -> DataFrame:
    """One row per overloaded doctor-day; the date is not shown."""
    return _log(overloaded_days(appointments, limit), "DOCTOR_OVERLOAD", "doctor_id",
                f"More than {limit} appointments/day", run_ts)


def busy_patients(appointments: DataFrame, limit: int = PATIENT_VISIT_LIMIT) -> DataFrame:
    return (appointments.groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits"))
            .filter(F.col("visits") > limit))


def high_risk(appointments: DataFrame, run_ts: dt.datetime | None = None,
              limit: int = PATIENT_VISIT_LIMIT) -> DataFrame:
    """Patients with many appointments. Despite its description, chronic
    flags are not read; see chronic_high_risk for the rule it describes."""
    return _log(busy_patients(appointments, limit), "HIGH_RISK", "patient_id",
                "Chronic + high visits", run_ts)


def anomaly_log(billing: DataFrame, appointments: DataFrame,
                run_ts: dt.datetime | None = None) -> DataFrame:
    """The whole anomaly log: the bag union of the three rules."""
    return (high_billing(billing, run_ts)
            .unionByName(doctor_overload(appointments, run_ts))
            .unionByName(high_risk(appointments, run_ts)))


def chronic_high_risk(appointments: DataFrame, medical: DataFrame,
                      limit: int = PATIENT_VISIT_LIMIT) -> DataFrame:
    """Patients with more than `limit` visits and a chronic ('YES') diagnosis."""
    chronic = (medical.filter(F.col("chronic_flag") == "YES")
               .groupBy("patient_id")
               .agg(F.count_distinct("disease").alias("chronic_diseases")))
    return (busy_patients(appointments.filter(F.col("patient_id").isNotNull()), limit)
            .join(chronic, "patient_id")
            .select("patient_id", F.col("visits").cast("bigint").alias("visits"),
                    F.col("chronic_diseases").cast("bigint").alias("chronic_diseases")))


def schedule_clash(appointments: DataFrame) -> DataFrame:
    """Patient-days booked with two or more different doctors."""
    rows = appointments.filter(F.col("patient_id").isNotNull() & F.col("doctor_id").isNotNull())
    return (rows.groupBy("patient_id", "appointment_date")
            .agg(F.count_distinct("doctor_id").alias("doctors"),
                 F.count(F.lit(1)).alias("appointments"))
            .filter(F.col("doctors") >= 2)
            .select("patient_id", "appointment_date",
                    F.col("doctors").cast("bigint").alias("doctors"),
                    F.col("appointments").cast("bigint").alias("appointments")))
