"""Analyses for one caregiver: unread alerts, residents' steps, today's alert counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.functions.expressions import STATUS_RESPONDED, STATUS_UNREAD, mean_one_decimal
from carelytics.functions.time import midnight_cutoff, on_or_after, reporting_date
from carelytics.plans.common import device_owner, resident_names


def alerts_to_residents(alert: DataFrame, healthrecord: DataFrame, wearabledevice: DataFrame) -> DataFrame:
    """Alerts traced through their reading and device to the device's current resident.

    Adds ``patient_id``; alerts whose reading or device is missing drop out.
    A reading delivered twice would pair an alert twice, so alerts are kept
    once per alertid.
    """
    traced = alert.join(healthrecord.select("recordid", "deviceid"), "recordid", "inner")
    traced = traced.join(device_owner(wearabledevice).select("deviceid", "patient_id"), "deviceid", "inner")
    return traced.where(F.col("patient_id").isNotNull()).select(*alert.columns, "patient_id").distinct()


def caregiver_unread_alerts(
    alert: DataFrame,
    healthrecord: DataFrame,
    wearabledevice: DataFrame,
    patient: DataFrame,
    caregiver_id: int = 1,
) -> DataFrame:
    """Unread alerts sent to the caregiver that trace to an existing resident, newest first.

    The status test is exact: 'unread' or 'UNREAD' are not unread.
    """
    mine = alert.where(
        (F.col("recipientcaregiverid") == F.lit(caregiver_id)) & (F.col("alertstatus") == F.lit(STATUS_UNREAD))
    ).select("alertid", "recordid", "alerttype", "timestamp", "location", "alertstatus")
    readings = healthrecord.select("recordid", "deviceid").join(mine.select("recordid"), "recordid", "left_semi")
    traced = mine.join(readings, "recordid", "inner").join(
        device_owner(wearabledevice).select("deviceid", "patient_id"), "deviceid", "inner"
    )
    named = traced.join(resident_names(patient), "patient_id", "inner").distinct()
    return named.select(
        "alertid", "patient_name", "alerttype", "timestamp", "location", "alertstatus"
    ).orderBy(F.col("timestamp").desc_nulls_first(), F.col("alertid").desc())


CAREGIVER_UNREAD_ALERTS_SQL = """
SELECT DISTINCT a.alertid, p.name AS patient_name, a.alerttype, a."timestamp", a.location, a.alertstatus
FROM alert a
JOIN healthrecord h ON a.recordid = h.recordid
JOIN wearabledevice d ON h.deviceid = d.deviceid
JOIN patient p ON d.assignedpatientid = p.patientid
WHERE a.recipientcaregiverid = 1 AND a.alertstatus = 'Unread'
ORDER BY a."timestamp" DESC NULLS FIRST, a.alertid DESC
"""


def caregiver_patient_avg_steps(
    healthrecord: DataFrame,
    wearabledevice: DataFrame,
    patient: DataFrame,
    patientcaregiverjunction: DataFrame,
    caregiver_id: int = 1,
    as_of=None,
    days: int = 7,
) -> DataFrame:
    """Mean steps per reading since midnight ``days`` days back, per assigned resident's name.

    Every link row counts, active or not, so a link entered twice weighs the
    resident's readings twice; residents sharing a name merge into one row.
    The mean is exact, rounded half away from zero to one decimal.
    """
    links = patientcaregiverjunction.where(F.col("caregiverid") == F.lit(caregiver_id)).select(
        F.col("patientid").alias("patient_id")
    )
    return steps_by_name(healthrecord, wearabledevice, patient, links, as_of, days, []).select(
        "patient_name", "avg_steps"
    ).orderBy(F.col("avg_steps").desc_nulls_first(), F.col("patient_name").asc_nulls_last())


def steps_by_name(
    healthrecord: DataFrame,
    wearabledevice: DataFrame,
    patient: DataFrame,
    links: DataFrame,
    as_of,
    days: int,
    group: list[str],
) -> DataFrame:
    """Shared body of the step averages: recent readings x resident x link rows.

    The devices of linked residents are found first, so for one caregiver
    only their residents' readings are read past the join; the link rows
    multiply the readings last.
    """
    recent = healthrecord.where(on_or_after(healthrecord, midnight_cutoff(as_of, days))).select(
        "recordid", "deviceid", "stepcount"
    )
    devices = device_owner(wearabledevice).select("deviceid", "patient_id").join(
        links.select("patient_id").where(F.col("patient_id").isNotNull()), "patient_id", "left_semi"
    )
    recent = recent.join(devices, "deviceid").distinct()
    named = recent.join(resident_names(patient), "patient_id", "inner")
    linked = named.join(links, "patient_id", "inner")
    return linked.groupBy(*group, "patient_name").agg(mean_one_decimal(F.col("stepcount")).alias("avg_steps"))


CAREGIVER_PATIENT_AVG_STEPS_SQL = """
WITH r AS (SELECT DISTINCT h.recordid, h.stepcount, d.assignedpatientid AS patient_id
           FROM healthrecord h JOIN wearabledevice d ON h.deviceid = d.deviceid
           WHERE h."timestamp" >= TIMESTAMP '2026-05-13 00:00:00')
SELECT p.name AS patient_name,
       CASE WHEN count(r.stepcount) = 0 THEN NULL ELSE
         round(sum(r.stepcount)::DECIMAL(38,6) / count(r.stepcount), 1)::DECIMAL(10,1) END AS avg_steps
FROM r JOIN patient p ON r.patient_id = p.patientid
JOIN patientcaregiverjunction j ON j.patientid = p.patientid
WHERE j.caregiverid = 1
GROUP BY p.name
ORDER BY avg_steps DESC NULLS FIRST, patient_name
"""


def caregiver_today_alert_summary(alert: DataFrame, caregiver_id: int = 1, as_of=None) -> DataFrame:
    """The caregiver's alerts dated on the reporting date: total, responded, unread.

    Always one row. Statuses other than exactly 'Responded' and 'Unread'
    count only in the total.
    """
    mine = alert.where(
        (F.col("recipientcaregiverid") == F.lit(caregiver_id))
        & (F.col("timestamp").cast("date") == reporting_date(as_of))
    )
    return mine.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(F.col("alertstatus") == F.lit(STATUS_RESPONDED)).alias("responded_alerts"),
        F.count_if(F.col("alertstatus") == F.lit(STATUS_UNREAD)).alias("unread_alerts"),
    )


CAREGIVER_TODAY_ALERT_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total_alerts,
       count(*) FILTER (WHERE alertstatus = 'Responded')::BIGINT AS responded_alerts,
       count(*) FILTER (WHERE alertstatus = 'Unread')::BIGINT AS unread_alerts
FROM alert WHERE recipientcaregiverid = 1 AND "timestamp"::DATE = DATE '2026-05-20'
"""
