"""Who wore which device when, and whose reading each one is.

The device table knows only the current resident. The handover log tells who
wore the device at any earlier time, so that handing a device on does not
move its past readings to the next resident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelytics.operators.joins import join_spread


def device_assignment_history(deviceassignment: DataFrame) -> DataFrame:
    """One row per stretch in which a resident wears a device: ``deviceid, patientid, worn_from, worn_until``.

    A handover holds until the device's next one, and ``worn_until`` is null
    while there is none. Of handovers at the same instant the last entered
    counts; handing a device to the resident who wears it starts nothing new.
    Handovers without a device or a time are left out.
    """
    handovers = (
        deviceassignment.where(F.col("deviceid").isNotNull() & F.col("assigned_at").isNotNull())
        .groupBy("deviceid", "assigned_at")
        .agg(F.max_by("patientid", "assignmentid").alias("patientid"))
    )
    in_time = Window.partitionBy("deviceid").orderBy("assigned_at")
    changes = handovers.withColumn("_before", F.lag("patientid").over(in_time)).where(
        ~F.col("patientid").eqNullSafe(F.col("_before"))
    )
    return (
        changes.withColumn("worn_until", F.lead("assigned_at").over(in_time))
        .where(F.col("patientid").isNotNull())
        .select("deviceid", "patientid", F.col("assigned_at").alias("worn_from"), "worn_until")
    )


DEVICE_ASSIGNMENT_HISTORY_SQL = """
WITH h AS (SELECT * FROM deviceassignment WHERE deviceid IS NOT NULL AND assigned_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY deviceid, assigned_at ORDER BY assignmentid DESC) = 1),
c AS (SELECT * FROM h
      QUALIFY patientid IS DISTINCT FROM lag(patientid) OVER (PARTITION BY deviceid ORDER BY assigned_at))
SELECT deviceid, patientid, assigned_at AS worn_from, worn_until
FROM (SELECT *, lead(assigned_at) OVER (PARTITION BY deviceid ORDER BY assigned_at) AS worn_until FROM c)
WHERE patientid IS NOT NULL
"""


def attribute_readings_to_wearers(healthrecord: DataFrame, deviceassignment: DataFrame) -> DataFrame:
    """Every reading with the resident who wore its device when it was taken.

    Returns ``recordid, deviceid, timestamp, patient_id``, one row per
    reading; ``patient_id`` is null if nobody wore the device then, or if
    device or time are unknown. Stretches of a device never overlap, so the
    join cannot double a reading.
    """
    readings = healthrecord.select("recordid", "deviceid", "timestamp").distinct()
    worn = (F.col("timestamp") >= F.col("worn_from")) & (
        F.col("worn_until").isNull() | (F.col("timestamp") < F.col("worn_until"))
    )
    return join_spread(readings, device_assignment_history(deviceassignment), "deviceid", "left", where=worn).select(
        "recordid", "deviceid", "timestamp", F.col("patientid").alias("patient_id")
    )


# The last handover before a reading says whose it is.
ATTRIBUTE_READINGS_TO_WEARERS_SQL = """
WITH h AS (SELECT * FROM deviceassignment WHERE deviceid IS NOT NULL AND assigned_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY deviceid, assigned_at ORDER BY assignmentid DESC) = 1),
r AS (SELECT DISTINCT recordid, deviceid, "timestamp" FROM healthrecord)
SELECT r.recordid, r.deviceid, r."timestamp", h.patientid AS patient_id
FROM r ASOF LEFT JOIN h ON r.deviceid = h.deviceid AND r."timestamp" >= h.assigned_at
"""
