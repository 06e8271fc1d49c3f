"""Trend and coverage reports built on the dashboard data.

- threshold breach trends: how often each resident breaks each kind of
  threshold per day, to rank deteriorating residents;
- battery drain rates: how fast each sensor's battery falls, to plan
  replacements before devices go silent;
- caregiver shift coverage: how many residents each shift and department
  looks after;
- vital trends: each resident's daily heart rate and SpO2 against the
  trailing week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelytics.plans.clinician import THRESHOLD_PAIRS_SQL, threshold_pairs
from carelytics.plans.common import readings
from carelytics.sources.documents import READ_DEVICE_STATUS_SQL


def threshold_breach_trends(
    healththreshold: DataFrame, patient: DataFrame, healthrecord: DataFrame, wearabledevice: DataFrame
) -> DataFrame:
    """Per resident, metric and calendar date: breaches and distinct readings that breached.

    Built on the same pairing as the breach lists (every threshold of an
    existing resident, any clinician), of which only the number is kept for
    each reading; readings without a timestamp are left out.
    """
    pairs = threshold_pairs(
        healththreshold,
        patient,
        healthrecord,
        wearabledevice,
        ["timestamp", "heartrate", "bloodpressure", "spo2"],
        counted=True,
    )
    return (
        pairs.where(F.col("timestamp").isNotNull())
        .groupBy(
            F.col("patient_id").alias("patientid"), "metrictype", F.col("timestamp").cast("date").alias("day")
        )
        .agg(F.sum("breaches").alias("breaches"), F.count(F.lit(1)).alias("readings_breaching"))
    )


THRESHOLD_BREACH_TRENDS_SQL = (
    THRESHOLD_PAIRS_SQL
    + """
SELECT patient_id AS patientid, metrictype, "timestamp"::DATE AS day, count(*)::BIGINT AS breaches,
       count(DISTINCT recordid)::BIGINT AS readings_breaching
FROM pairs WHERE value IS NOT NULL AND NOT (value >= minvalue AND value <= maxvalue) AND "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
"""
)


def battery_drain_rates(device_status: DataFrame) -> DataFrame:
    """Least-squares battery trend of each sensor's active reports, in percent per hour.

    Reports need a sensor, a timestamp and a battery level. The slope is
    built from running sums (a regression aggregate), so a sensor sending a
    third of all reports is summarised map-side like any other. Sensors with
    a single distinct report time get a null slope. Negative means draining.
    """
    reports = (
        device_status.where(
            F.col("is_active")
            & F.col("sensor_id").isNotNull()
            & F.col("timestamp").isNotNull()
            & F.col("battery_level").isNotNull()
        )
        .select("_id", "sensor_id", "timestamp", "battery_level")
        .distinct()
    )
    hours = F.unix_micros("timestamp") / F.lit(3_600_000_000.0)
    return reports.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("timestamp").alias("first_report"),
        F.max("timestamp").alias("last_report"),
        F.regr_slope(F.col("battery_level").cast("double"), hours).alias("drain_per_hour"),
    )


BATTERY_DRAIN_RATES_SQL = f"""
WITH d AS ({READ_DEVICE_STATUS_SQL})
SELECT sensor_id, count(*)::BIGINT AS reports, min("timestamp") AS first_report, max("timestamp") AS last_report,
       CASE WHEN count(DISTINCT "timestamp") > 1
            THEN regr_slope(battery_level::DOUBLE, epoch_us("timestamp") / 3600000000.0) END AS drain_per_hour
FROM d WHERE is_active AND sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND battery_level IS NOT NULL
GROUP BY sensor_id
"""


def caregiver_shift_coverage(caregiver: DataFrame, patientcaregiverjunction: DataFrame) -> DataFrame:
    """Per shift and department: caregivers, residents with an active link, and residents per caregiver.

    A resident linked to several caregivers of one shift counts once for that
    shift; caregivers without active links still count as staff.
    """
    active = patientcaregiverjunction.where(F.col("is_active") & F.col("patientid").isNotNull()).select(
        "caregiverid", "patientid"
    )
    staffed = caregiver.select("caregiverid", "shift", "department").join(active, "caregiverid", "left")
    return (
        staffed.groupBy("shift", "department")
        .agg(
            F.count_distinct("caregiverid").alias("caregivers"),
            F.count_distinct("patientid").alias("residents"),
        )
        .withColumn("residents_per_caregiver", F.try_divide(F.col("residents").cast("double"), F.col("caregivers")))
    )


CAREGIVER_SHIFT_COVERAGE_SQL = """
SELECT c.shift, c.department, count(DISTINCT c.caregiverid)::BIGINT AS caregivers,
       count(DISTINCT j.patientid)::BIGINT AS residents,
       count(DISTINCT j.patientid) / NULLIF(count(DISTINCT c.caregiverid), 0) AS residents_per_caregiver
FROM caregiver c LEFT JOIN patientcaregiverjunction j
  ON j.caregiverid = c.caregiverid AND j.is_active AND j.patientid IS NOT NULL
GROUP BY 1, 2
"""



def vital_trends(healthrecord: DataFrame, wearabledevice: DataFrame, window_days: int = 7) -> DataFrame:
    """Per resident and day: the day's mean heart rate and lowest SpO2 against the trailing week.

    ``trend_heartrate`` is the mean heart rate over all readings of the
    ``window_days`` dates ending on the day (weighted by readings, not by
    days) and ``heartrate_change`` the day's mean minus it; ``trend_min_spo2``
    is the lowest SpO2 over the same dates. Readings are counted once and
    need a timestamp and an assigned resident. The trailing window runs over
    one summary row per resident and date, so a resident with a third of all
    readings still has only one row per day to order.
    """
    rows = readings(
        healthrecord.where(F.col("timestamp").isNotNull()).select(
            "recordid", "deviceid", "timestamp", "heartrate", "spo2"
        ),
        wearabledevice,
    ).where(F.col("patient_id").isNotNull())
    rows = rows.select(
        "recordid", "patient_id", F.col("timestamp").cast("date").alias("day"), "heartrate", "spo2"
    ).distinct()
    daily = rows.groupBy("patient_id", "day").agg(
        F.sum("heartrate").alias("_hr_sum"),
        F.count("heartrate").alias("_hr_n"),
        F.min("spo2").alias("min_spo2"),
    )
    trailing = Window.partitionBy("patient_id").orderBy(F.unix_date("day")).rangeBetween(-(window_days - 1), 0)
    day_mean = F.try_divide(F.col("_hr_sum"), F.col("_hr_n"))
    trend = F.try_divide(F.sum("_hr_sum").over(trailing), F.sum("_hr_n").over(trailing))
    return daily.select(
        "patient_id",
        "day",
        day_mean.alias("avg_heartrate"),
        trend.alias("trend_heartrate"),
        (day_mean - trend).alias("heartrate_change"),
        "min_spo2",
        F.min("min_spo2").over(trailing).alias("trend_min_spo2"),
    )


VITAL_TRENDS_SQL = """
WITH r AS (SELECT DISTINCT h.recordid, h."timestamp"::DATE AS day, h.heartrate, h.spo2,
                  d.assignedpatientid AS patient_id
           FROM healthrecord h JOIN wearabledevice d ON h.deviceid = d.deviceid
           WHERE h."timestamp" IS NOT NULL AND d.assignedpatientid IS NOT NULL),
daily AS (SELECT patient_id, day, sum(heartrate) AS s, count(heartrate) AS n, min(spo2) AS min_spo2
          FROM r GROUP BY 1, 2),
w AS (SELECT patient_id, day, s / NULLIF(n, 0) AS avg_heartrate,
             sum(s) OVER t / NULLIF(sum(n) OVER t, 0) AS trend_heartrate, min_spo2,
             min(min_spo2) OVER t AS trend_min_spo2
      FROM daily
      WINDOW t AS (PARTITION BY patient_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT patient_id, day, avg_heartrate, trend_heartrate, avg_heartrate - trend_heartrate AS heartrate_change,
       min_spo2, trend_min_spo2
FROM w
"""
