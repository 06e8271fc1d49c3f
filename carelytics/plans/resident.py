"""Analyses for one resident: recent vitals, alert history, device batteries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.functions.expressions import battery_band
from carelytics.operators.topk import top_n_distinct
from carelytics.plans.common import text_order

VITALS_COLUMNS = ("recordid", "timestamp", "heartrate", "bloodpressure", "spo2", "stepcount", "devicetype")


def patient_recent_vitals(
    healthrecord: DataFrame, wearabledevice: DataFrame, patient_id: int = 1, n: int = 20
) -> DataFrame:
    """The resident's newest ``n`` readings over all their devices, active or not.

    Newest first with null timestamps leading, ties broken by recordid
    descending; readings dated in the future are included. A reading
    delivered twice is shown once.
    """
    devices = wearabledevice.where(F.col("assignedpatientid") == F.lit(patient_id)).select(
        "deviceid", F.col("assignedpatientid").alias("patient_id"), "devicetype"
    )
    rows = healthrecord.select(
        "recordid", "deviceid", "timestamp", "heartrate", "bloodpressure", "spo2", "stepcount"
    ).join(devices, "deviceid")
    top = top_n_distinct(
        rows,
        ["patient_id"],
        [F.col("timestamp").desc_nulls_first(), F.col("recordid").desc()],
        "recordid",
        n,
    )
    return top.orderBy("rank").select(*VITALS_COLUMNS)


PATIENT_RECENT_VITALS_SQL = """
SELECT recordid, "timestamp", heartrate, bloodpressure, spo2, stepcount, devicetype
FROM (SELECT DISTINCT h.*, d.devicetype
      FROM healthrecord h JOIN wearabledevice d ON h.deviceid = d.deviceid
      WHERE d.assignedpatientid = 1)
ORDER BY "timestamp" DESC NULLS FIRST, recordid DESC
LIMIT 20
"""


def patient_alert_history(
    alert: DataFrame,
    healthrecord: DataFrame,
    wearabledevice: DataFrame,
    caregiver: DataFrame,
    patient_id: int = 1,
) -> DataFrame:
    """All alerts raised on the resident's readings, newest first, with the recipient's name.

    An alert whose recipient is missing or unknown stays with a null name; an
    alert with no matching reading drops out.
    """
    devices = wearabledevice.where(F.col("assignedpatientid") == F.lit(patient_id)).select("deviceid")
    reading_ids = healthrecord.select("recordid", "deviceid").join(devices, "deviceid", "left_semi")
    mine = alert.join(reading_ids.select("recordid"), "recordid", "left_semi")
    names = caregiver.select(
        F.col("caregiverid").alias("recipientcaregiverid"), F.col("name").alias("caregiver_name")
    )
    return (
        mine.join(names, "recipientcaregiverid", "left")
        .select("alertid", "alerttype", "timestamp", "alertstatus", "location", "caregiver_name")
        .orderBy(F.col("timestamp").desc_nulls_first(), F.col("alertid").desc())
    )


PATIENT_ALERT_HISTORY_SQL = """
SELECT a.alertid, a.alerttype, a."timestamp", a.alertstatus, a.location, c.name AS caregiver_name
FROM alert a LEFT JOIN caregiver c ON a.recipientcaregiverid = c.caregiverid
WHERE a.recordid IN (SELECT h.recordid FROM healthrecord h
                     JOIN wearabledevice d ON h.deviceid = d.deviceid
                     WHERE d.assignedpatientid = 1)
ORDER BY a."timestamp" DESC NULLS FIRST, a.alertid DESC
"""


def patient_battery_bands(wearabledevice: DataFrame, patient_id: int = 1, collation: str | None = None) -> DataFrame:
    """The resident's active devices per battery band, in label order; empty bands omitted.

    Labels sort in binary order unless a ``collation`` is given.
    """
    return (
        wearabledevice.where(F.col("isactive") & (F.col("assignedpatientid") == F.lit(patient_id)))
        .groupBy(battery_band(F.col("batterylevel")).alias("battery_range"))
        .agg(F.count(F.lit(1)).alias("device_count"))
        .orderBy(text_order("battery_range", collation))
    )


BATTERY_BAND_SQL_EXPR = """CASE WHEN batterylevel >= 80 THEN '80-100%' WHEN batterylevel >= 60 THEN '60-79%'
  WHEN batterylevel >= 40 THEN '40-59%' WHEN batterylevel >= 20 THEN '20-39%' ELSE '<20%' END"""

PATIENT_BATTERY_BANDS_SQL = f"""
SELECT {BATTERY_BAND_SQL_EXPR} AS battery_range, count(*)::BIGINT AS device_count
FROM wearabledevice WHERE isactive AND assignedpatientid = 1
GROUP BY 1 ORDER BY 1
"""
