"""Building blocks shared by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def device_owner(wearabledevice: DataFrame) -> DataFrame:
    """Devices with their current resident: deviceid, patient_id, devicetype.

    A device stores only its current resident, so a reading belongs to
    whoever wears the device now, including the device's whole history.
    """
    return wearabledevice.select(
        "deviceid", F.col("assignedpatientid").alias("patient_id"), "devicetype"
    )


def readings(healthrecord: DataFrame, wearabledevice: DataFrame) -> DataFrame:
    """Readings joined to their device; readings of unknown devices drop out.

    Copies of a reading (same recordid) are identical and survive the join
    alike; callers remove them after their own filters and projections, so
    the de-duplicating shuffle only carries the rows and columns they need.

    Because copies agree in every column, removing them is a ``distinct()``
    over the projected columns: a hash aggregation keyed on the whole row.
    De-duplicating on the id alone would keep ``first()`` of every other
    column, which Spark can only evaluate for text columns with a slower
    sort-based aggregation.
    """
    return healthrecord.join(device_owner(wearabledevice), "deviceid", "inner")


def resident_names(patient: DataFrame) -> DataFrame:
    """Resident ids and names as ``patient_id, patient_name``."""
    return patient.select(F.col("patientid").alias("patient_id"), F.col("name").alias("patient_name"))



def text_order(name: str, collation: str | None = None):
    """Sort key of a text column: binary order, or the given collation."""
    return F.col(name) if collation is None else F.collate(F.col(name), collation)
