"""The no-show model ranks missed visits above kept ones, repeatably."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from wardflow import warehouse as wh
from wardflow.plans import validate as va
from wardflow.sources.raw import RawTables

from tests.conftest import data_dir


def test_auc_and_repeatability(spark):
    folder = data_dir("sf0.01")
    scores = wh.noshow_propensity(spark, folder).persist()
    appts = va.clean_appointments(RawTables(spark, folder).appointments)
    labelled = appts.filter(F.col("status").isin("COMPLETED", "NO_SHOW")
                            & (F.col("appointment_date") >= F.lit("2026-01-01").cast("date")))
    assert scores.count() == labelled.count() == scores.select("appointment_id").distinct().count()
    assert scores.filter((F.col("p_no_show") < 0) | (F.col("p_no_show") > 1)).count() == 0
    joined = scores.join(labelled.select(
        "appointment_id", (F.col("status") == "NO_SHOW").cast("double").alias("label")),
        "appointment_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_no_show", labelCol="label") \
        .evaluate(joined)
    assert auc >= 0.58
    again = wh.noshow_propensity(spark, folder)
    diff = scores.join(again.withColumnRenamed("p_no_show", "p2"), "appointment_id") \
        .filter(F.abs(F.col("p_no_show") - F.col("p2")) > 1e-9)
    assert diff.count() == 0
