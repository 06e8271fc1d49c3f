"""Were alerts answered, and readings uploaded, in time?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.sources.documents import READ_SENSOR_READINGS_SQL


def alert_response_sla(
    alert: DataFrame, alertresponse: DataFrame, caregiver: DataFrame, target_minutes: int = 15
) -> DataFrame:
    """Per alert recipient: alerts, how many were answered at all and within ``target_minutes``, and that share.

    An alert's answer is the first response by anyone that is not timed before
    the alert. Alerts without recipient or time are left out; an unknown
    recipient has a null shift.
    """
    sent = alert.where(F.col("recipientcaregiverid").isNotNull() & F.col("timestamp").isNotNull()).select(
        "alertid", F.col("recipientcaregiverid").alias("caregiver_id"), "timestamp"
    )
    responses = alertresponse.select(F.col("alertid").alias("answers"), "responded_at")
    answer = (F.col("alertid") == F.col("answers")) & (F.col("responded_at") >= F.col("timestamp"))
    first = (
        sent.join(responses, answer, "left")
        .groupBy("alertid", "caregiver_id", "timestamp")
        .agg(F.min("responded_at").alias("answered_at"))
    )
    in_time = F.col("answered_at") <= F.col("timestamp") + F.expr(f"INTERVAL {int(target_minutes)} MINUTES")
    counts = first.groupBy("caregiver_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count("answered_at").alias("answered"),
        F.count_if(in_time).alias("answered_in_time"),
    )
    shifts = caregiver.select(F.col("caregiverid").alias("caregiver_id"), "shift")
    return counts.join(shifts, "caregiver_id", "left").select(
        "caregiver_id",
        "shift",
        "alerts",
        "answered",
        "answered_in_time",
        (F.col("answered_in_time") / F.col("alerts")).alias("share_in_time"),
    )


ALERT_RESPONSE_SLA_SQL = """
WITH a AS (SELECT alertid, recipientcaregiverid AS caregiver_id, "timestamp" AS sent,
                  (SELECT min(r.responded_at) FROM alertresponse r
                   WHERE r.alertid = alert.alertid AND r.responded_at >= alert."timestamp") AS answered_at
           FROM alert WHERE recipientcaregiverid IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT caregiver_id, any_value(c.shift) AS shift, count(*) AS alerts, count(answered_at) AS answered,
       count(*) FILTER (answered_at <= sent + INTERVAL 15 MINUTE) AS answered_in_time,
       count(*) FILTER (answered_at <= sent + INTERVAL 15 MINUTE) / count(*) AS share_in_time
FROM a LEFT JOIN caregiver c ON c.caregiverid = a.caregiver_id
GROUP BY caregiver_id
"""


def restated_daily_vitals(sensor_readings: DataFrame) -> DataFrame:
    """Resident-days whose figures changed after the day was first reported, with both sets of figures.

    A UTC day is first reported at the midnight that ends it, from what had
    been uploaded before; the first eight hex digits of a document's id are
    its upload second. Figures are readings, mean heart rate and lowest SpO2.
    """
    docs = (
        sensor_readings.where(F.col("patient_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("_id", "patient_id", "timestamp", "heart_rate", "spo2")
        .distinct()
        .withColumn("day", F.to_date("timestamp"))
    )
    uploaded = F.conv(F.substring("_id", 1, 8), 16, 10).cast("bigint")
    in_time = F.floor(uploaded / F.lit(86400)) <= F.unix_date("day")
    return (
        docs.withColumn("_in_time", in_time)
        .groupBy("patient_id", "day")
        .agg(
            F.count_if("_in_time").alias("readings_first"),
            F.count(F.lit(1)).alias("readings_final"),
            F.avg(F.when(F.col("_in_time"), F.col("heart_rate"))).alias("avg_heart_rate_first"),
            F.avg("heart_rate").alias("avg_heart_rate_final"),
            F.min(F.when(F.col("_in_time"), F.col("spo2"))).alias("min_spo2_first"),
            F.min("spo2").alias("min_spo2_final"),
        )
        .where("readings_first < readings_final")
    )


RESTATED_DAILY_VITALS_SQL = f"""
WITH d AS (SELECT *, "timestamp"::DATE AS day,
                  make_timestamp(('0x' || substr(_id, 1, 8))::BIGINT * 1000000) AS uploaded
           FROM ({READ_SENSOR_READINGS_SQL}) WHERE patient_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT patient_id, day, count(*) FILTER (uploaded < day + INTERVAL 1 DAY) AS readings_first, count(*) AS readings_final,
       avg(heart_rate) FILTER (uploaded < day + INTERVAL 1 DAY) AS avg_heart_rate_first,
       avg(heart_rate) AS avg_heart_rate_final,
       min(spo2) FILTER (uploaded < day + INTERVAL 1 DAY) AS min_spo2_first, min(spo2) AS min_spo2_final
FROM d GROUP BY patient_id, day HAVING count(*) FILTER (uploaded >= day + INTERVAL 1 DAY) > 0
"""
