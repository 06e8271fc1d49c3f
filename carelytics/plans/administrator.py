"""Analyses for administrators: device inventory, fleet batteries, alert types, census, workload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.functions.expressions import battery_band, mean_one_decimal
from carelytics.functions.time import midnight_cutoff, on_or_after
from carelytics.plans.common import text_order
from carelytics.plans.resident import BATTERY_BAND_SQL_EXPR


def device_inventory(wearabledevice: DataFrame, patient: DataFrame) -> DataFrame:
    """Every device, assigned or not, with its state and its resident's name, by deviceid."""
    names = patient.select(F.col("patientid").alias("assignedpatientid"), F.col("name").alias("patient_name"))
    return (
        wearabledevice.join(names, "assignedpatientid", "left")
        .select("deviceid", "devicetype", "batterylevel", "isactive", "patient_name", "lastsynctime")
        .orderBy("deviceid")
    )


DEVICE_INVENTORY_SQL = """
SELECT d.deviceid, d.devicetype, d.batterylevel, d.isactive, p.name AS patient_name, d.lastsynctime
FROM wearabledevice d LEFT JOIN patient p ON d.assignedpatientid = p.patientid
ORDER BY d.deviceid
"""


def fleet_battery_bands(wearabledevice: DataFrame, collation: str | None = None) -> DataFrame:
    """All active devices, assigned or not, per battery band, in label order (binary unless ``collation``)."""
    return (
        wearabledevice.where(F.col("isactive"))
        .groupBy(battery_band(F.col("batterylevel")).alias("battery_range"))
        .agg(F.count(F.lit(1)).alias("device_count"))
        .orderBy(text_order("battery_range", collation))
    )


FLEET_BATTERY_BANDS_SQL = f"""
SELECT {BATTERY_BAND_SQL_EXPR} AS battery_range, count(*)::BIGINT AS device_count
FROM wearabledevice WHERE isactive GROUP BY 1 ORDER BY 1
"""


def alert_type_counts(alert: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Alerts per type since midnight ``days`` days back, most first; a null type is its own group."""
    return (
        alert.where(on_or_after(alert, midnight_cutoff(as_of, days)))
        .groupBy("alerttype")
        .agg(F.count(F.lit(1)).alias("alert_count"))
        .orderBy(F.col("alert_count").desc(), F.col("alerttype").asc_nulls_last())
    )


ALERT_TYPE_COUNTS_SQL = """
SELECT alerttype, count(*)::BIGINT AS alert_count FROM alert
WHERE "timestamp" >= TIMESTAMP '2026-05-13 00:00:00'
GROUP BY alerttype ORDER BY alert_count DESC, alerttype NULLS LAST
"""


def patient_age_summary(patient: DataFrame, elderly_age: int = 80) -> DataFrame:
    """Headcount, exact mean age to one decimal, and residents aged ``elderly_age`` or more.

    Always one row, even for an empty table.
    """
    return patient.agg(
        F.count(F.lit(1)).alias("total_patients"),
        mean_one_decimal(F.col("age")).alias("avg_age"),
        F.count_if(F.col("age") >= F.lit(elderly_age)).alias("elderly_patients"),
    )


PATIENT_AGE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total_patients,
       round(sum(age)::DECIMAL(38,6) / NULLIF(count(age), 0), 1)::DECIMAL(10,1) AS avg_age,
       count(*) FILTER (WHERE age >= 80)::BIGINT AS elderly_patients
FROM patient
"""


def caregiver_workload(caregiver: DataFrame, patientcaregiverjunction: DataFrame) -> DataFrame:
    """Assignment rows per caregiver name, including caregivers with none.

    Inactive and repeated links count; caregivers sharing a name are counted
    together, and a name with trailing spaces is a different name.
    """
    links = patientcaregiverjunction.select("caregiverid", "patientid")
    return (
        caregiver.select("caregiverid", F.col("name").alias("caregiver_name"))
        .join(links, "caregiverid", "left")
        .groupBy("caregiver_name")
        .agg(F.count("patientid").alias("patient_count"))
        .orderBy(F.col("patient_count").desc(), F.col("caregiver_name").asc_nulls_last())
    )


CAREGIVER_WORKLOAD_SQL = """
SELECT c.name AS caregiver_name, count(j.patientid)::BIGINT AS patient_count
FROM caregiver c LEFT JOIN patientcaregiverjunction j ON c.caregiverid = j.caregiverid
GROUP BY c.name ORDER BY patient_count DESC, caregiver_name NULLS LAST
"""
