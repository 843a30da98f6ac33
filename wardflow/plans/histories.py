"""Reports that follow patients and doctors through time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.periods import values_on_day
from wardflow.operators.sequences import number_in_parts
from wardflow.plans.curate import build_fact
from wardflow.plans.validate import validate_all
from wardflow.schemas import FEEDS


def visits_as_they_were(appointments: DataFrame, patients: DataFrame, doctors: DataFrame) -> DataFrame:
    """Every visit with the patient's age and city and the doctor's specialization
    on its date. `patients` and `doctors` hold all versions, closed ones too."""
    visits = appointments.select("appointment_id", "patient_id", "doctor_id", "appointment_date", "status")
    visits = values_on_day(visits, "patient_id", "appointment_date", patients, ["age", "city"])
    visits = values_on_day(visits, "doctor_id", "appointment_date", doctors, ["specialization"])
    return visits.select("appointment_id", "appointment_date", "status", "age", "city", "specialization")


def patient_timeline(appointments: DataFrame, billing: DataFrame, medical: DataFrame) -> DataFrame:
    """Visits, bills and diagnoses of each patient as one numbered sequence.

    Diagnoses are dated by their load, as records hold no date. Events of a day go
    by type, id and detail.
    """
    none = F.lit(None)

    def events(table: DataFrame, kind: str, record_id: str, date, detail=none, amount=none) -> DataFrame:
        return table.where("patient_id is not null").select(
            "patient_id", F.to_date(date).alias("event_date"), F.lit(kind).alias("event_type"), F.col(record_id).alias("record_id"),
            detail.cast("string").alias("detail"), amount.cast("double").alias("amount"))

    every = reduce(DataFrame.unionByName, [
        events(appointments, "VISIT", "appointment_id", "appointment_date", detail=F.col("status")),
        events(billing, "BILL", "billing_id", "billing_date", amount=F.col("amount")),
        events(medical, "DIAGNOSIS", "record_id", "load_ts", detail=F.col("disease"))])
    numbered = number_in_parts(every, "patient_id", "event_date", ["event_type", "record_id", "detail"], "event_no", "_previous")
    return numbered.select("patient_id", "event_no", "event_date", "event_type", "record_id", "detail", "amount",
                           F.datediff("event_date", "_previous").alias("days_since_previous"))


def monthly_figures(fact: DataFrame) -> DataFrame:
    """Visits, no-shows and revenue of the fact for each month that has a row in it."""
    return (fact.groupBy(F.year("full_date").alias("year"), F.month("full_date").alias("month"))
            .agg(F.sum("appointment_count").alias("visits"), F.sum("no_show_count").alias("no_shows"),
                 F.sum("billing_amount").cast("decimal(22,2)").alias("revenue")))


def restatement(raw, consumed_files: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly figures of the fact before and after the files that are still to be
    cleaned. Only reads: the fact is built from the raw rows of both sets of files."""
    known = consumed_files.select(F.col("file_path").alias("src_file")).distinct()
    earlier = {feed: raw[feed].join(known, "src_file", "left_semi") for feed in FEEDS}
    before, after = (monthly_figures(build_fact(validate_all(rows), calendar)) for rows in (earlier, raw))
    names = ["visits", "no_shows", "revenue"]
    both = (before.withColumnsRenamed({n: f"{n}_before" for n in names})
            .join(after.withColumnsRenamed({n: f"{n}_after" for n in names}), ["year", "month"], "full_outer"))
    return both.fillna(0).select("year", "month", *[f"{n}_{when}" for n in names for when in ("before", "after")])
