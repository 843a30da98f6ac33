"""The warehouse as the legacy stored procedures compute it.

The corrected jobs elsewhere remove double counting; these reproduce the
legacy procedures' own figures, for reconciliation with reports that are
still built on them.

* Patient cleaning inserts every copy of a key the first time it is seen,
  and a batch in which a known patient arrives twice makes the patient merge
  ambiguous: that batch's patient merge fails and changes nothing.
* The other feeds, too, store every copy that the first batch has of a key, so
  a bill or a missed visit sent twice in it counts twice.
* The patient history re-inserts a changed patient once per stored copy and
  earlier row that differs from the new values, so repeated changes leave
  several current rows. Their number can double with each change; here a row
  stands for all its copies and says how many there are.
* The diagnosis dimension keeps one row per (disease, flag) pair first seen
  together, and the fact joins diagnoses by name, so such a disease doubles
  its fact rows.
* The fact repeats a visit's counts on every diagnosis row and a patient-
  day's bills on every doctor row, and the KPIs add the repeats up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import pct
from wardflow.operators.keys import assign_keys
from wardflow.operators.picks import first_batch_copies
from wardflow.plans import validate as va
from wardflow.plans.curate import dim_date, dim_diagnosis_pairs, dim_doctor, patient_history
from wardflow.plans.validate import UNKNOWN, Validated, whole_age
from wardflow.session import work_root


# ------------------------------------------------------ patient cleaning

def failed_patient_batches(patients_raw: DataFrame) -> DataFrame:
    """Batches whose patient merge is ambiguous: a known patient arrives twice.

    Whether a patient is known depends on which earlier batches succeeded,
    so the failing batches are the fixed point of: a batch fails when one of
    its twice-sent patients first arrived in an earlier successful batch.
    Only keys that are ever sent twice in one batch take part, and the
    iteration starts from "nothing fails"; after round k the first k batches
    are settled, and it stops as soon as a round changes nothing.
    """
    per_batch = (patients_raw.filter(F.col("patient_id").isNotNull())
                 .groupBy("patient_id", "load_ts").agg(F.count(F.lit(1)).alias("n")))
    twice = per_batch.filter(F.col("n") >= 2)
    involved = per_batch.join(twice.select("patient_id").distinct(), "patient_id", "left_semi") \
        .checkpoint()
    spark = patients_raw.sparkSession
    failed = spark.createDataFrame([], "load_ts timestamp_ntz")
    while True:
        ok = involved.join(failed, "load_ts", "left_anti")
        first_ok = ok.groupBy("patient_id").agg(F.min("load_ts").alias("first_ok"))
        nxt = (involved.filter(F.col("n") >= 2).join(first_ok, "patient_id")
               .filter(F.col("first_ok") < F.col("load_ts"))
               .select("load_ts").distinct().checkpoint())
        changed = nxt.exceptAll(failed).union(failed.exceptAll(nxt)).limit(1).count()
        failed = nxt
        if changed == 0:
            return failed


def clean_patients_literal(patients_raw: DataFrame) -> DataFrame:
    """Validated patients with the legacy merge: copies of new keys are all
    inserted; updates set name, age, city and load_ts on every copy."""
    work_root(patients_raw.sparkSession)
    rows = patients_raw.filter(F.col("patient_id").isNotNull())
    ok = rows.join(failed_patient_batches(patients_raw), "load_ts", "left_anti")
    span = ok.groupBy("patient_id").agg(
        F.min("load_ts").alias("first_ts"),
        F.max(F.struct("load_ts", "name", "age", "city")).alias("last"))
    inserted = ok.join(span, "patient_id").filter(F.col("load_ts") == F.col("first_ts"))
    updated = F.col("last.load_ts") > F.col("first_ts")
    return inserted.select(
        "patient_id",
        F.coalesce(F.when(updated, F.col("last.name")).otherwise(F.col("name")),
                   F.lit(UNKNOWN)).alias("name"),
        "gender",
        whole_age(F.when(updated, F.col("last.age")).otherwise(F.col("age"))).alias("age"),
        F.coalesce(F.when(updated, F.col("last.city")).otherwise(F.col("city")),
                   F.lit(UNKNOWN)).alias("city"),
        F.when(updated, F.col("last.load_ts")).otherwise(F.col("load_ts")).alias("load_ts"))


# ------------------------------------------------------ insert-only feeds

def insert_only_literal(raw) -> Validated:
    """The insert-only tables with all first copies of a key. Patients are left as
    they were sent; clean_patients_literal has the rule for them."""
    return Validated(
        patients=raw["patients"],
        doctors=va.clean_doctors(raw["doctors"], pick=first_batch_copies),
        appointments=va.clean_appointments(raw["appointments"], pick=first_batch_copies),
        billing=va.clean_billing(raw["billing"], pick=first_batch_copies),
        medical=va.clean_medical(raw["medical"], pick=first_batch_copies))


# Per insert-only table: its key, its other strings, its date and its amount.
_STORED = {
    "doctors": ("doctor_id", ["doctor_name", "specialization"], None, None),
    "appointments": ("appointment_id", ["patient_id", "doctor_id", "status", "visit_type"],
                     "appointment_date", None),
    "billing": ("billing_id", ["patient_id"], "billing_date", "amount"),
    "medical_records": ("record_id", ["patient_id", "disease", "severity", "chronic_flag"], None, None),
}


def stored_records(tables: dict[str, DataFrame]) -> DataFrame:
    """The insert-only tables as one list of records in a common shape."""
    def common(name: str) -> DataFrame:
        key, texts, date, amount = _STORED[name]
        return tables[name].select(
            F.lit(name).alias("table_name"), F.col(key).alias("record_id"), F.array(*texts).alias("texts"),
            (F.col(date) if date else F.lit(None).cast("date")).alias("event_date"),
            (F.col(amount) if amount else F.lit(None).cast("double")).alias("amount"), "load_ts")
    return reduce(DataFrame.unionAll, map(common, _STORED))


# -------------------------------------------------------- patient history

# Rows that each version inserts: the first one those of the stored copies, a later
# one as many for each earlier row whose city or age differs from the new values.
_COPIES = """
aggregate(versions, cast(array() as array<struct<city:string,age:bigint,n:decimal(38,0)>>),
  (seen, v) -> concat(seen, array(named_struct('city', v.city, 'age', v.age, 'n', cast(stored * if(size(seen) = 0, 1,
    aggregate(seen, cast(0 as decimal(38,0)),
      (s, x) -> cast(s + if(x.city <> v.city or x.age <> v.age, x.n, 0) as decimal(38,0)))) as decimal(38,0))))),
  seen -> transform(seen, x -> x.n))
"""


def dim_patient_literal(patients_raw: DataFrame) -> DataFrame:
    """Patient history with the legacy re-insert rule: one row for each version,
    with the number of its `copies`, as a decimal of up to 38 digits.

    It follows the legacy patient cleaning: batches whose merge failed change
    nothing, and all rows of a patient's first batch are stored. If those differ,
    the greatest stands for all of them. Each patient's versions (at most one per
    load) are gathered into one array, and the copies follow from a fold over it.
    """
    work_root(patients_raw.sparkSession)
    applied = patients_raw.join(failed_patient_batches(patients_raw), "load_ts", "left_anti")
    versions = patient_history(applied)
    sent = applied.where("patient_id is not null").groupBy("patient_id", "load_ts").agg(F.count(F.lit(1)).alias("n"))
    stored = sent.groupBy("patient_id").agg(F.min_by("n", "load_ts").alias("stored"))
    per_patient = versions.groupBy("patient_id").agg(
        F.sort_array(F.collect_list(F.struct("load_ts", "city", "age"))).alias("versions"))
    copies = (per_patient.join(stored, "patient_id")
              .select("patient_id", F.explode(F.arrays_zip(F.col("versions.load_ts").alias("load_ts"), F.expr(_COPIES).alias("copies"))).alias("c"))
              .select("patient_id", "c.load_ts", "c.copies"))
    keyed = assign_keys(versions.join(copies, ["patient_id", "load_ts"]), "patient_sk", ["patient_id"], batch="load_ts")
    return keyed.select("patient_sk", "patient_id", "name", "gender", "age", "city",
                        "start_date", "end_date", "is_current", "copies")


# ------------------------------------------------------------------ fact

def fact_literal(spark: SparkSession, history: DataFrame, validated: Validated) -> DataFrame:
    """The legacy fact: a visit group's counts stand on every current copy of its
    patient, every stored copy of its doctor and every diagnosis row of the
    patient's diseases, and the day's bills stand on each of these rows again.
    One row stands for all `copies` of the patient, whose `history` is that of
    dim_patient_literal.

    Visits, diseases and bills are each reduced to their own key first; the
    repeats only arise when they are put together.
    """
    visits = (validated.appointments.withColumnRenamed("appointment_date", "full_date")
              .groupBy("patient_id", "doctor_id", "full_date").agg(
                  F.count_distinct("appointment_id").alias("appointment_count"),
                  F.count_if(F.col("status") == "NO_SHOW").alias("no_show_count")))
    day_total = (validated.billing.withColumnRenamed("billing_date", "full_date")
                 .groupBy("patient_id", "full_date").agg(F.sum("amount").alias("billed")))
    names = validated.medical.select("patient_id", F.col("disease").alias("disease_name")).distinct()
    illnesses = names.join(dim_diagnosis_pairs(validated.medical).drop("chronic_flag"), "disease_name", "left")

    copies = history.where("is_current").select("patient_id", "patient_sk", "copies")
    doctors = dim_doctor(validated.doctors).select("doctor_id", "doctor_sk")
    days = F.broadcast(dim_date(spark).select("full_date", "date_sk"))
    rows = (visits.join(days, "full_date").join(doctors, "doctor_id")
            .join(day_total, ["patient_id", "full_date"], "left")
            .join(copies, "patient_id").join(illnesses, "patient_id", "left"))
    return rows.select("patient_sk", "doctor_sk", "date_sk", "diagnosis_sk", "patient_id", "doctor_id",
                       "full_date", "disease_name", "appointment_count", "no_show_count",
                       F.coalesce("billed", F.lit(0.0)).cast("decimal(12,2)").alias("billing_amount"), "copies")


def patient_360_literal(fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Per (patient_id, name) of the joined patient row: the legacy sums over all copies."""
    def total(measure: str, kind: str = "decimal(38,0)"):
        return F.sum((F.col(measure) * F.col("copies")).cast(kind)).cast(kind)

    t = (fact.drop("patient_id").join(dim_patient.select("patient_sk", "patient_id", "name"), "patient_sk")
         .groupBy("patient_id", "name").agg(
             total("appointment_count").alias("total_visits"), total("billing_amount", "decimal(38,2)").alias("total_revenue"),
             total("no_show_count").alias("total_no_shows"),
             F.sum("appointment_count").alias("_visits"), F.sum("no_show_count").alias("_missed")))
    # A patient's current version has one number of copies, so the rate doesn't need them.
    return t.withColumn("no_show_rate", pct("_missed", "_visits")).drop("_missed", "_visits")
