"""Where validated rows go missing on the way to the fact, and why."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.picks import first_batch_rows
from wardflow.plans.curate import CALENDAR_DAYS, CALENDAR_START
from wardflow.plans.validate import APPOINTMENT_FIELDS, BILLING_FIELDS, MEDICAL_FIELDS


def orphan_appointments(appointments: DataFrame, patients: DataFrame,
                        doctors: DataFrame) -> DataFrame:
    """Appointments whose patient or doctor is not a validated entity."""
    known_p = patients.select("patient_id", F.lit(True).alias("_p"))
    known_d = doctors.select("doctor_id", F.lit(True).alias("_d"))
    t = (appointments.select("appointment_id", "patient_id", "doctor_id")
         .join(known_p, "patient_id", "left").join(known_d, "doctor_id", "left"))
    no_p = F.col("_p").isNull()
    no_d = F.col("_d").isNull()
    return (t.filter(no_p | no_d)
            .select("appointment_id", "patient_id", "doctor_id",
                    F.when(no_p & no_d, "BOTH").when(no_p, "PATIENT").otherwise("DOCTOR")
                    .alias("missing")))


def billing_without_visit(billing: DataFrame, appointments: DataFrame) -> DataFrame:
    """Bills with no appointment of the same patient on the bill's date."""
    visit_days = (appointments.filter(F.col("patient_id").isNotNull())
                  .select("patient_id", F.col("appointment_date").alias("billing_date"))
                  .distinct())
    return (billing.join(visit_days, ["patient_id", "billing_date"], "left_anti")
            .select("billing_id", "patient_id", "billing_date", "amount"))


def appointments_outside_calendar(appointments: DataFrame,
                                  start: dt.date = CALENDAR_START,
                                  days: int = CALENDAR_DAYS) -> DataFrame:
    """Appointments dated outside the calendar dimension."""
    last = start + dt.timedelta(days=days - 1)
    d = F.col("appointment_date")
    return (appointments.filter((d < F.lit(start)) | (d > F.lit(last)))
            .select("appointment_id", "appointment_date", "status"))


def fact_reconciliation(appointments: DataFrame, billing: DataFrame, fact: DataFrame) -> DataFrame:
    """One row comparing validated totals with what the fact retains.

    The three inputs are stacked into one column set and summed by a single
    global aggregate, which combines partially on every partition.
    """
    dec = "decimal(20,2)"
    none_l = F.lit(None).cast("bigint")
    none_d = F.lit(None).cast(dec)
    a = appointments.select(
        F.lit(1).cast("bigint").alias("va"),
        F.when(F.col("status") == "NO_SHOW", 1).otherwise(0).cast("bigint").alias("vns"),
        none_d.alias("vamt"), none_l.alias("fa"), none_l.alias("fns"), none_d.alias("famt"))
    b = billing.select(
        none_l.alias("va"), none_l.alias("vns"), F.col("amount").cast(dec).alias("vamt"),
        none_l.alias("fa"), none_l.alias("fns"), none_d.alias("famt"))
    f = fact.select(
        none_l.alias("va"), none_l.alias("vns"), none_d.alias("vamt"),
        F.col("appointment_count").cast("bigint").alias("fa"),
        F.col("no_show_count").cast("bigint").alias("fns"),
        F.col("billing_amount").cast(dec).alias("famt"))
    zero = F.lit(0)
    return a.unionByName(b).unionByName(f).agg(
        F.coalesce(F.sum("va"), zero).cast("bigint").alias("validated_appointments"),
        F.coalesce(F.sum("fa"), zero).cast("bigint").alias("fact_appointments"),
        F.coalesce(F.sum("vns"), zero).cast("bigint").alias("validated_no_shows"),
        F.coalesce(F.sum("fns"), zero).cast("bigint").alias("fact_no_shows"),
        F.coalesce(F.sum("vamt"), zero).cast("decimal(22,2)").alias("validated_amount"),
        F.coalesce(F.sum("famt"), zero).cast("decimal(22,2)").alias("fact_amount"))


# The insert-only feeds and the columns a correction is compared on.
CORRECTABLE = {
    "doctors": ("doctor_id", ("doctor_name", "specialization")),
    "appointments": ("appointment_id", APPOINTMENT_FIELDS),
    "billing": ("billing_id", BILLING_FIELDS),
    "medical": ("record_id", MEDICAL_FIELDS),
}


def ignored_corrections(raw: dict, feed: str) -> DataFrame:
    """Keys of one insert-only feed re-sent in later batches with other values.

    The kept row per key is the one validation chose (medical rows need a
    patient). Later raw rows of the key that differ in any feed column,
    null-safe, count once per later batch.
    """
    key, fields = CORRECTABLE[feed]
    rows = raw[feed].filter(F.col(key).isNotNull())
    eligible = rows.filter(F.col("patient_id").isNotNull()) if feed == "medical" else rows
    kept = first_batch_rows(eligible, key, list(fields)).select(
        key, *[F.col(c).alias(f"_k_{c}") for c in fields], F.col("load_ts").alias("_k_ts"))
    same = None
    for c in fields:
        eq = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        same = eq if same is None else same & eq
    later = (rows.join(kept, key)
             .filter((F.col("load_ts") > F.col("_k_ts")) & ~same))
    return (later.groupBy(key).agg(F.count_distinct("load_ts").alias("corrections"))
            .select(F.lit(feed).alias("feed"), F.col(key).alias("record_id"),
                    F.col("corrections").cast("bigint").alias("corrections")))


def ignored_corrections_all(raw: dict) -> DataFrame:
    out = None
    for feed in CORRECTABLE:
        part = ignored_corrections(raw, feed)
        out = part if out is None else out.unionByName(part)
    return out


__all__ = ["orphan_appointments", "billing_without_visit", "appointments_outside_calendar",
           "fact_reconciliation", "ignored_corrections_all"]


def attribute_bills(billing: DataFrame, appointments: DataFrame) -> DataFrame:
    """Each bill with the visit it follows: the patient's latest on or before the
    bill's date, and of that day the one with the smallest doctor and id.

    Visits and bills of a patient pass one after the other in order of date, so
    no bill is ever paired with all earlier visits.
    """
    pick = F.min(F.struct(F.col("doctor_id").isNull(), "doctor_id", "appointment_id"))
    days = (appointments.where("patient_id is not null and appointment_date is not null")
            .groupBy("patient_id", F.col("appointment_date").alias("day")).agg(pick.alias("visit"))
            .withColumn("visit", F.struct("day", "visit.doctor_id", "visit.appointment_id")))
    bill = F.struct("billing_id", "patient_id", "billing_date", "amount").alias("bill")
    placed = F.col("patient_id").isNotNull() & F.col("billing_date").isNotNull()
    dated = billing.where(placed).select("patient_id", F.col("billing_date").alias("day"), bill)
    so_far = (Window.partitionBy("patient_id").orderBy("day", F.col("bill").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (days.unionByName(dated, allowMissingColumns=True)
             .withColumn("visit", F.last("visit", ignorenulls=True).over(so_far)).where("bill is not null"))
    rest = billing.where(~placed).select(bill)
    return found.select("bill", "visit").unionByName(rest, allowMissingColumns=True).select(
        "bill.*", "visit.appointment_id", "visit.doctor_id", F.date_diff("bill.billing_date", "visit.day").alias("days_after"))
