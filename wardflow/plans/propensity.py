"""No-show propensity: learn from past visits, score upcoming ones.

Labelled visits are validated appointments that were either completed
(label 0) or missed (label 1). Features use only what is known before the
visit: its doctor, visit type and date, the patient's validated attributes,
and the patient's earlier visits (strictly earlier days). A logistic
regression is trained on visits before the split date and scores visits on
or after it.

The patient history features come from per-(patient, day) counts and a
cumulative window over earlier days, so a window holds one row per calendar
day of a patient, however many visits that patient has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_SHOW = "NO_SHOW"
COMPLETED = "COMPLETED"
SPLIT_DATE = dt.date(2026, 1, 1)
# Pseudo-counts that pull the no-show rate of a doctor with few training
# visits, or a patient with few earlier visits, toward the overall rate.
DOCTOR_PRIOR = 20.0
PATIENT_PRIOR = 3.0

# The doctor enters through its smoothed training no-show rate rather than a
# one-hot column, so the feature vector does not grow with the staff list.
CATEGORICAL = ["visit_type", "weekday", "gender"]
NUMERIC = ["age", "month", "prior_visits", "prior_no_shows", "prior_rate", "doctor_rate",
           "days_since_last"]


def labelled_visits(appointments: DataFrame) -> DataFrame:
    return (appointments.filter(F.col("status").isin(COMPLETED, NO_SHOW))
            .withColumn("label", (F.col("status") == NO_SHOW).cast("double")))


def history_features(visits: DataFrame) -> DataFrame:
    """Per (patient, day): counts of the patient's labelled visits on earlier days."""
    per_day = (visits.filter(F.col("patient_id").isNotNull())
               .groupBy("patient_id", "appointment_date")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("ns")))
    earlier = Window.partitionBy("patient_id").orderBy("appointment_date") \
        .rowsBetween(Window.unboundedPreceding, -1)
    last_day = F.max("appointment_date").over(earlier)
    return per_day.select(
        "patient_id", "appointment_date",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("double").alias("prior_visits"),
        F.coalesce(F.sum("ns").over(earlier), F.lit(0.0)).alias("prior_no_shows"),
        F.coalesce(F.datediff("appointment_date", last_day), F.lit(9999)).cast("double")
        .alias("days_since_last"))


def feature_table(appointments: DataFrame, patients: DataFrame,
                  split: dt.date = SPLIT_DATE) -> DataFrame:
    """Labelled visits with their features; `train` marks visits before `split`."""
    visits = labelled_visits(appointments)
    train = F.col("appointment_date") < F.lit(split)
    base_rate = visits.filter(train).agg(F.avg("label").alias("r")).first()["r"] or 0.0
    doctor_rates = (visits.filter(train & F.col("doctor_id").isNotNull())
                    .groupBy("doctor_id")
                    .agg(((F.sum("label") + F.lit(DOCTOR_PRIOR * base_rate)) /
                          (F.count(F.lit(1)) + F.lit(DOCTOR_PRIOR))).alias("doctor_rate")))
    people = patients.select("patient_id", F.col("age").cast("double").alias("age"),
                             F.coalesce("gender", F.lit("?")).alias("gender"))
    t = (visits.join(history_features(visits), ["patient_id", "appointment_date"], "left")
         .join(doctor_rates, "doctor_id", "left")
         .join(people, "patient_id", "left"))
    return t.select(
        "appointment_id", "label", train.alias("train"),
        "visit_type",
        F.date_format("appointment_date", "EEE").alias("weekday"),
        F.month("appointment_date").cast("double").alias("month"),
        F.coalesce("gender", F.lit("?")).alias("gender"),
        F.coalesce("age", F.lit(-1.0)).alias("age"),
        F.coalesce("prior_visits", F.lit(0.0)).alias("prior_visits"),
        F.coalesce("prior_no_shows", F.lit(0.0)).alias("prior_no_shows"),
        ((F.coalesce("prior_no_shows", F.lit(0.0)) + F.lit(PATIENT_PRIOR * base_rate)) /
         (F.coalesce("prior_visits", F.lit(0.0)) + F.lit(PATIENT_PRIOR))).alias("prior_rate"),
        F.coalesce("doctor_rate", F.lit(base_rate)).alias("doctor_rate"),
        F.coalesce("days_since_last", F.lit(9999.0)).alias("days_since_last"))


def pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.1, elasticNetParam=0.0, standardization=True),
    ])


def train_and_score(appointments: DataFrame, patients: DataFrame, model_path: str,
                    split: dt.date = SPLIT_DATE) -> DataFrame:
    """Fit on visits before `split`, save the model, score visits from `split` on."""
    features = feature_table(appointments, patients, split).checkpoint()
    model = pipeline().fit(features.filter("train"))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(features.filter(~F.col("train")))
    return scored.select("appointment_id",
                         vector_to_array("probability")[1].alias("p_no_show"))
