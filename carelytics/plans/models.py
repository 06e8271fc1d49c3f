"""Learned scores: next-day alert risk per resident-day, and per-reading anomaly scores.

Both learn with distributed Spark jobs: the risk model is a Spark ML
pipeline fitted on the training days, and the anomaly model is a per-resident
baseline (mean and spread of each vital sign) built with an ordinary grouped
aggregation, so a resident with a third of all readings is summarised
map-side like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.functions.expressions import systolic
from carelytics.plans.bulk import daily_vitals_summary
from carelytics.session import store

VITAL_FEATURES = ("readings", "min_heartrate", "avg_heartrate", "max_heartrate", "min_spo2", "max_systolic")


def next_day_alert_labels(summary: DataFrame, alerts: DataFrame) -> DataFrame:
    """Adds ``label``: 1 when the resident has an alert document dated the next UTC date."""
    alert_days = (
        alerts.where(F.col("patient_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("patient_id", F.date_sub(F.to_date("timestamp"), 1).alias("day"))
        .distinct()
        .withColumn("_alerted", F.lit(1))
    )
    return summary.join(alert_days, ["patient_id", "day"], "left").withColumn(
        "label", F.coalesce(F.col("_alerted"), F.lit(0)).cast("int")
    ).drop("_alerted")


# Inputs of the risk model. On held-out days the day's reading volume and the
# resident's own alert history carried the signal; adding the heart-rate,
# SpO2 and systolic statistics lowered the held-out ROC area, so they are
# available as columns but not used by default.
RISK_FEATURES = ("f_log_readings", "f_resident_rate")


def _features(df: DataFrame) -> DataFrame:
    cols = [F.col(c).cast("double").alias(f"f_{c}") for c in VITAL_FEATURES]
    spread = (F.col("max_heartrate") - F.col("min_heartrate")).cast("double").alias("f_heartrate_range")
    return df.select("*", *cols, spread, F.log1p(F.col("readings").cast("double")).alias("f_log_readings"))


def resident_alert_rate(training: DataFrame, prior_weight: float = 10.0) -> DataFrame:
    """Each resident's smoothed share of training days followed by an alert.

    The resident id is part of the summary row; this encodes it by its
    training-period alert rate, pulled towards the overall rate when the
    resident has few training days. Only training labels are used.
    """
    overall = training.agg(F.avg("label")).first()[0] or 0.0
    return training.groupBy("patient_id").agg(
        ((F.sum("label") + F.lit(prior_weight * overall)) / (F.count(F.lit(1)) + F.lit(prior_weight))).alias(
            "f_resident_rate"
        )
    ), overall


def risk_pipeline(inputs: tuple[str, ...] = RISK_FEATURES) -> Pipeline:
    """Impute missing inputs, scale, and fit a logistic regression on the next-day label."""
    inputs = list(inputs)
    imputed = [f"i_{c}" for c in inputs]
    return Pipeline(
        stages=[
            Imputer(inputCols=inputs, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def alert_risk_model(
    healthrecord: DataFrame,
    wearabledevice: DataFrame,
    alerts: DataFrame,
    model_path: str,
    train_before: str | dt.date = "2026-05-01",
) -> DataFrame:
    """Fit the next-day alert model on days before ``train_before``, store it, and score every resident-day.

    Returns ``patient_id, day, label, risk_score`` with the score in [0, 1].
    The fitted pipeline is saved to ``model_path`` (replacing an earlier one)
    and the scores come from the stored model.
    """
    summary = daily_vitals_summary(healthrecord, wearabledevice)
    labelled = _features(next_day_alert_labels(summary, alerts)).persist()
    cutoff = F.lit(str(train_before)).cast("date")
    rates, overall = resident_alert_rate(labelled.where(F.col("day") < cutoff))
    labelled = labelled.join(rates, "patient_id", "left").withColumn(
        "f_resident_rate", F.coalesce(F.col("f_resident_rate"), F.lit(overall))
    )
    # One row per resident-day: far smaller than the readings it summarises,
    # and read by every fitting pass, so it is kept rather than recomputed.
    labelled = labelled.persist()
    fitted = risk_pipeline().fit(labelled.where(F.col("day") < cutoff))
    fitted.write().overwrite().save(model_path)
    stored = PipelineModel.load(model_path)
    scored = stored.transform(labelled)
    return scored.select(
        "patient_id",
        "day",
        "label",
        vector_to_array("probability").getItem(1).alias("risk_score"),
    )


def area_under_roc(scored: DataFrame, label: str = "label", score: str = "risk_score") -> float:
    """Area under the ROC curve of a scored table, computed with Spark ML's evaluator."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    columns = [F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label)]
    return evaluator.evaluate(scored.select(*columns))


VITAL_SIGNS = ("heart_rate", "spo2", "systolic")


def vital_anomaly_scores(sensor_readings: DataFrame, prior_readings: float = 5.0) -> DataFrame:
    """How unusual each reading is for its resident.

    The model of a resident is the mean and standard deviation of heart
    rate, SpO2 and systolic pressure over the resident's own documents and
    ``prior_readings`` imagined ones that are spread as those of all
    residents, so a short history counts for little. A reading's score is the
    root mean square of its z-scores over the signs it carries; a sign that is
    the same in all readings scores 0. Only a reading without any of them has
    a null score. Columns: ``_id, patient_id, timestamp, heart_rate, spo2,
    systolic, anomaly_score``.
    """
    docs = (
        sensor_readings.where(F.col("patient_id").isNotNull())
        .select(
            "_id", "patient_id", "timestamp", "heart_rate", "spo2", systolic(F.col("blood_pressure")).alias("systolic")
        )
        .distinct()
    )
    sums = []
    for v in VITAL_SIGNS:
        value = F.col(v).cast("double")
        sums += [F.count(v).alias(f"{v}_n"), F.sum(value).alias(f"{v}_sum"), F.sum(value * value).alias(f"{v}_squares")]
    # Stored, so that the join can split the readings of a resident with very many.
    model = store(docs.groupBy("patient_id").agg(*sums), "vital-baselines")
    everyone = model.agg(*[F.sum(c).alias(c) for c in model.columns if c != "patient_id"]).first()
    scored = docs.join(model, "patient_id", "inner")
    zs = []
    for v in VITAL_SIGNS:
        total = max(everyone[f"{v}_n"] or 0, 1)
        weight = F.col(f"{v}_n") + F.lit(prior_readings)
        mean, squares = (
            (F.coalesce(f"{v}_{s}", F.lit(0.0)) + F.lit(prior_readings * (everyone[f"{v}_{s}"] or 0.0) / total)) / weight
            for s in ("sum", "squares")
        )
        spread = F.sqrt(F.greatest(squares - mean * mean, F.lit(0.0)))
        z = F.when(spread > 1e-6, (F.col(v) - mean) / spread).otherwise(F.lit(0.0))
        zs.append(F.when(F.col(v).isNotNull(), z))
    squares = sum((F.coalesce(z * z, F.lit(0.0)) for z in zs), F.lit(0.0))
    used = sum((F.when(z.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for z in zs), F.lit(0))
    score = F.when(used > 0, F.sqrt(squares / used))
    return scored.select(
        "_id", "patient_id", "timestamp", "heart_rate", "spo2", "systolic", score.alias("anomaly_score")
    )
