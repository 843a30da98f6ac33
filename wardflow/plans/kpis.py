"""KPI views over the fact table.

Each view inner-joins the fact to one dimension on its surrogate key, so an
entity without fact rows does not appear. The four current views and the
four earlier definitions they replaced are both kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import pct

# Risk tiers: HIGH above this many visits or this much revenue; MEDIUM for a
# visit count inside the middle band; LOW otherwise.
RISK_HIGH_VISITS = 8
RISK_HIGH_REVENUE = 10000
RISK_MEDIUM_VISITS = (4, 8)
# The earlier row-level view marks a fact row HIGH above this billing amount.
ROW_RISK_AMOUNT = 5000


def _current(dim: DataFrame) -> DataFrame:
    return dim.filter("is_current") if "is_current" in dim.columns else dim


def _with_patient(fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Fact rows with the id and name of their patient's current dimension row."""
    return fact.join(_current(dim_patient).select("patient_sk", "patient_id", "name"), "patient_sk")


def _with_doctor(fact: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    return fact.join(_current(dim_doctor).select("doctor_sk", "doctor_name"), "doctor_sk")


def _sums(fact: DataFrame, key: str, *columns: str) -> DataFrame:
    """The measures summed per key of a dimension. Summed before the join, a doctor
    with a tenth of all fact rows is one row there."""
    return fact.groupBy(key).agg(*[F.sum(c).alias(c) for c in columns])


def _with_date(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    # The calendar has a fixed 1,000 rows, so broadcasting it is always safe.
    cal = dim_date.select("date_sk", "year", "month")
    return fact.join(F.broadcast(cal), "date_sk")


def _patient_totals(fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    sums = _sums(fact, "patient_sk", "appointment_count", "billing_amount", "no_show_count")
    return _with_patient(sums, dim_patient).groupBy("patient_id", "name").agg(
        F.sum("appointment_count").cast("bigint").alias("total_visits"),
        F.sum("billing_amount").alias("total_revenue"),
        F.sum("no_show_count").cast("bigint").alias("total_no_shows"))


def patient_360(fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Per patient: visits (no-shows included), revenue, no-shows, no-show rate."""
    t = _patient_totals(fact, dim_patient)
    return t.select("patient_id", "name", "total_visits",
                    F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
                    "total_no_shows",
                    pct("total_no_shows", "total_visits").alias("no_show_rate"))


def risk_level(visits, revenue):
    """HIGH, MEDIUM or LOW; the first true branch wins."""
    lo, hi = RISK_MEDIUM_VISITS
    return (F.when((visits > RISK_HIGH_VISITS) | (revenue > RISK_HIGH_REVENUE), "HIGH")
            .when(visits.between(lo, hi), "MEDIUM")
            .otherwise("LOW"))


def risk_index(fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Per patient risk tier from total visits and revenue."""
    t = _patient_totals(fact, dim_patient)
    return t.select("patient_id", "name",
                    risk_level(F.col("total_visits"), F.col("total_revenue")).alias("risk_level"))


def risk_tier_distribution(fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Patients and their summed revenue per risk tier."""
    t = _patient_totals(fact, dim_patient).withColumn(
        "risk_level", risk_level(F.col("total_visits"), F.col("total_revenue")))
    return t.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("revenue"))


def revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per calendar (year, month), in date order."""
    return (_with_date(fact, dim_date).groupBy("year", "month")
            .agg(F.sum("billing_amount").cast("decimal(22,2)").alias("total_revenue"))
            .orderBy("year", "month"))


def noshows(fact: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """Per doctor name: appointments, missed, rate; highest rate first, nulls first."""
    sums = _sums(fact, "doctor_sk", "appointment_count", "no_show_count")
    t = _with_doctor(sums, dim_doctor).groupBy("doctor_name").agg(
        F.sum("appointment_count").cast("bigint").alias("total_appointments"),
        F.sum("no_show_count").cast("bigint").alias("missed"))
    return (t.withColumn("no_show_rate", pct("missed", "total_appointments"))
            .orderBy(F.col("no_show_rate").desc_nulls_first()))


def patient_rows(fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Earlier patient view: each fact row with name, count and amount."""
    return _with_patient(fact, dim_patient).select("name", "appointment_count", "billing_amount")


def row_risk(fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Earlier risk view: each fact row HIGH above 5000 billed, else LOW."""
    return _with_patient(fact, dim_patient).select(
        "name", F.when(F.col("billing_amount") > ROW_RISK_AMOUNT, "HIGH").otherwise("LOW")
        .alias("risk"))


def month_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Earlier revenue view: per month number, all years added together."""
    return _with_date(fact, dim_date).groupBy("month").agg(
        F.sum("billing_amount").cast("decimal(22,2)").alias("rev"))


def missed(fact: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """Earlier no-show view: missed visits per doctor name."""
    return _with_doctor(_sums(fact, "doctor_sk", "no_show_count"), dim_doctor).groupBy("doctor_name").agg(
        F.sum("no_show_count").cast("bigint").alias("missed"))


def publish(name: str, df: DataFrame) -> DataFrame:
    """Publishes a result as a named view of the session and reads it back from there."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
