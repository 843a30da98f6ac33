"""Operational reports over the validated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import pct

NO_SHOW = "NO_SHOW"
COMPLETED = "COMPLETED"


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def doctor_daily_load(appointments: DataFrame) -> DataFrame:
    """Appointments, completions and no-shows per (doctor_id, date)."""
    return appointments.groupBy("doctor_id", "appointment_date").agg(
        F.count(F.lit(1)).alias("appointments"),
        _count_if(F.col("status") == COMPLETED).alias("completed"),
        _count_if(F.col("status") == NO_SHOW).alias("no_shows"))


def patient_visit_counts(appointments: DataFrame) -> DataFrame:
    """Per patient: visits, no-shows, distinct doctors, first and last date."""
    return (appointments.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"),
        _count_if(F.col("status") == NO_SHOW).alias("no_shows"),
        F.count_distinct("doctor_id").alias("doctors"),
        F.min("appointment_date").alias("first_date"),
        F.max("appointment_date").alias("last_date")))


def noshow_rate_by_specialization_month(appointments: DataFrame,
                                        dim_doctor: DataFrame) -> DataFrame:
    """Monthly no-show rate per specialization of the doctor's current row."""
    cur = dim_doctor.filter("is_current").select("doctor_id", "specialization")
    t = (appointments.join(cur, "doctor_id")
         .groupBy("specialization", F.year("appointment_date").alias("year"),
                  F.month("appointment_date").alias("month"))
         .agg(F.count(F.lit(1)).alias("appointments"),
              _count_if(F.col("status") == NO_SHOW).alias("no_shows")))
    return t.withColumn("no_show_rate", pct("no_shows", "appointments"))


def revenue_by_city_month(billing: DataFrame, patients: DataFrame) -> DataFrame:
    """Billed revenue per patient city and month; bills of unknown patients drop."""
    return (billing.join(patients.select("patient_id", "city"), "patient_id")
            .groupBy("city", F.year("billing_date").alias("year"),
                     F.month("billing_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("bills"), F.sum("amount").alias("revenue")))


def disease_prevalence_by_city(medical: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct patients and records per (city, disease)."""
    return (medical.join(patients.select("patient_id", "city"), "patient_id")
            .groupBy("city", "disease")
            .agg(F.count_distinct("patient_id").alias("patients"),
                 F.count(F.lit(1)).alias("records")))


def visit_type_mix_by_doctor(appointments: DataFrame) -> DataFrame:
    """Appointments per (doctor_id, visit_type)."""
    return (appointments.filter(F.col("doctor_id").isNotNull())
            .groupBy("doctor_id", "visit_type").agg(F.count(F.lit(1)).alias("appointments")))


def severity_by_disease(medical: DataFrame) -> DataFrame:
    """Records and distinct patients per (disease, severity)."""
    return medical.groupBy("disease", "severity").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("patient_id").alias("patients"))


def daily_activity(calendar: DataFrame, appointments: DataFrame, billing: DataFrame) -> DataFrame:
    """Per calendar day, idle days included: appointments, no-shows, bills, billed."""
    visits = appointments.groupBy(F.col("appointment_date").alias("full_date")).agg(
        F.count(F.lit(1)).alias("appointments"),
        _count_if(F.col("status") == NO_SHOW).alias("no_shows"))
    bills = billing.groupBy(F.col("billing_date").alias("full_date")).agg(
        F.count(F.lit(1)).alias("bills"), F.sum("amount").alias("billed"))
    # Both sides are pre-aggregated to at most one row per day, and the
    # calendar is a fixed 1,000 rows, so these joins stay small.
    return (calendar.select("full_date", "weekday")
            .join(visits, "full_date", "left").join(bills, "full_date", "left")
            .select("full_date", "weekday",
                    F.coalesce("appointments", F.lit(0)).cast("bigint").alias("appointments"),
                    F.coalesce("no_shows", F.lit(0)).cast("bigint").alias("no_shows"),
                    F.coalesce("bills", F.lit(0)).cast("bigint").alias("bills"),
                    F.coalesce("billed", F.lit(0.0)).alias("billed")))


def weekday_noshow_rate(appointments: DataFrame) -> DataFrame:
    """No-show rate per weekday among completed or missed visits."""
    t = (appointments.filter(F.col("status").isin(COMPLETED, NO_SHOW))
         .groupBy(F.date_format("appointment_date", "EEE").alias("weekday"))
         .agg(F.count(F.lit(1)).alias("visits"),
              _count_if(F.col("status") == NO_SHOW).alias("no_shows")))
    return t.withColumn("no_show_rate", pct("no_shows", "visits"))


def chronic_patient_revenue(medical: DataFrame, billing: DataFrame) -> DataFrame:
    """Per chronic disease: carrying patients and the revenue billed to them.

    Bills are summed per patient first, so each bill is counted once per
    disease the patient carries and the join never fans out bill rows.
    """
    carriers = (medical.filter(F.col("chronic_flag") == "YES")
                .select("disease", "patient_id").distinct())
    per_patient = billing.filter(F.col("patient_id").isNotNull()) \
        .groupBy("patient_id").agg(F.sum("amount").alias("_billed"))
    return (carriers.join(per_patient, "patient_id", "left")
            .groupBy("disease")
            .agg(F.count(F.lit(1)).alias("patients"),
                 F.coalesce(F.sum("_billed"), F.lit(0.0)).alias("revenue")))


SKETCH_BITS = 14   # 2 ** 14 registers: a standard error of 0.8 %


def approx_distinct_patients_by_doctor_month(appointments: DataFrame) -> DataFrame:
    """Estimated distinct patients per (doctor_id, year, month), by HyperLogLog sketches.

    With a standard error of 0.8%, estimates fall well inside 5% of the exact
    count. The sketches merge map-side, so a busy doctor never gathers its patient
    ids in one place, and each grows with its patients: approx_count_distinct would
    hold all registers for every doctor and month, however few patients there are.
    """
    return monthly_panels(appointments).select(
        "doctor_id", F.year("month").alias("year"), F.month("month").alias("month"),
        F.hll_sketch_estimate("patients").alias("patients"))


def monthly_panels(appointments: DataFrame) -> DataFrame:
    """A mergeable summary of the patients each doctor saw in each month."""
    rows = appointments.where("doctor_id is not null and patient_id is not null")
    return (rows.groupBy("doctor_id", F.trunc("appointment_date", "month").alias("month"))
            .agg(F.hll_sketch_agg("patient_id", F.lit(SKETCH_BITS)).alias("patients")))


def panel_size(panels: DataFrame, months: int = 12) -> DataFrame:
    """About how many different patients each doctor had in the `months` up to each
    month, from monthly summaries alone.

    Months without visits appear as long as an earlier one counts; none after the
    last month of all summaries does. `panels` has one summary per doctor and month,
    which moves once: each month's window reads it where the doctor's months lie.
    """
    number = F.year("month") * 12 + F.month("month") - 1
    last = panels.agg(F.max(number)).first()[0]
    in_order = Window.partitionBy("doctor_id").orderBy("seen")
    until = F.least(F.lead("seen").over(in_order) - 1, F.col("seen") + months - 1, F.lit(last))
    every_month = (panels.select("doctor_id", "patients", number.alias("seen")).withColumn("until", until)
                   .select("doctor_id", "patients", "seen", F.explode(F.sequence("seen", "until")).alias("at"))
                   .select("doctor_id", "at", F.when(F.col("at") == F.col("seen"), F.col("patients")).alias("patients")))
    window = Window.partitionBy("doctor_id").orderBy("at").rangeBetween(1 - months, 0)
    return (every_month.withColumn("patients", F.hll_union_agg("patients").over(window))
            .select("doctor_id", F.floor(F.col("at") / 12).cast("int").alias("year"),
                    (F.col("at") % 12 + 1).cast("int").alias("month"),
                    F.hll_sketch_estimate("patients").alias("patients")))


def approx_billing_amount_quantiles(billing: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact bill count and approximate median and 95th percentile per month.

    percentile_approx returns an amount of the group whose rank error is at
    most 1/accuracy of the group size, inside the 1% allowed.
    """
    return billing.groupBy(F.year("billing_date").alias("year"),
                           F.month("billing_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.percentile_approx("amount", 0.5, accuracy).alias("p50"),
        F.percentile_approx("amount", 0.95, accuracy).alias("p95"))


# A completed inpatient stay counts as readmitted when the same patient has
# another completed inpatient stay this many days later or sooner.
READMISSION_DAYS = 30
INPATIENT = "INPATIENT"


def readmission_rate_by_month(appointments: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Per (year, month) of a completed inpatient stay: stays, stays followed
    by another within `days` days, and the readmission rate.

    Stays are counted per patient-day first, so the window that finds the
    next stay holds one row per day of a patient, not one per visit.
    """
    stays = (appointments.filter((F.col("visit_type") == INPATIENT) &
                                 (F.col("status") == COMPLETED) & F.col("patient_id").isNotNull())
             .groupBy("patient_id", "appointment_date").agg(F.count(F.lit(1)).alias("stays")))
    nxt = F.lead("appointment_date").over(
        Window.partitionBy("patient_id").orderBy("appointment_date"))
    flagged = stays.withColumn("_gap", F.datediff(nxt, F.col("appointment_date")))
    t = flagged.groupBy(F.year("appointment_date").alias("year"),
                        F.month("appointment_date").alias("month")).agg(
        F.sum("stays").cast("bigint").alias("stays"),
        F.sum(F.when(F.col("_gap") <= days, F.col("stays")).otherwise(0)).cast("bigint")
        .alias("readmitted"))
    return t.withColumn("readmission_rate", pct("readmitted", "stays"))


def noshow_rate_by_age_band(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """No-show rate of completed-or-missed visits per patient age decade
    (0 for 0-9, 10 for 10-19, ...), by the patient's validated age."""
    ages = patients.select("patient_id", (F.floor(F.col("age") / 10) * 10).cast("int")
                           .alias("age_band"))
    t = (appointments.filter(F.col("status").isin(COMPLETED, NO_SHOW))
         .join(ages, "patient_id")
         .groupBy("age_band").agg(F.count(F.lit(1)).alias("visits"),
                                  _count_if(F.col("status") == NO_SHOW).alias("no_shows")))
    return t.withColumn("no_show_rate", pct("no_shows", "visits"))
