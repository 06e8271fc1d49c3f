"""Analyses over the alerts documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.functions.time import instant_cutoff, on_or_after
from carelytics.sources.documents import READ_ALERTS_COLLECTION_SQL


def recent_alert_summary(alerts: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Count and latest time per alert type in the look-back, most first; null type is its own group."""
    recent = alerts.where(on_or_after(alerts, instant_cutoff(as_of, days=days))).select(
        "_id", "alert_type", "timestamp"
    )
    return (
        recent.distinct()
        .groupBy("alert_type")
        .agg(F.count(F.lit(1)).alias("count"), F.max("timestamp").alias("latest_timestamp"))
        .orderBy(F.col("count").desc(), F.col("alert_type").asc_nulls_last())
    )


RECENT_ALERT_SUMMARY_SQL = f"""
WITH a AS ({READ_ALERTS_COLLECTION_SQL})
SELECT alert_type, count(*)::BIGINT AS count, max("timestamp") AS latest_timestamp FROM a
WHERE "timestamp" >= TIMESTAMP '2026-05-13 12:00:00'
GROUP BY alert_type ORDER BY count DESC, alert_type NULLS LAST
"""


def alert_severity_counts(alerts: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Alerts per severity as stored in the look-back, most first.

    'high' and 'High' differ; an absent and an explicit null severity form one null group.
    """
    recent = alerts.where(on_or_after(alerts, instant_cutoff(as_of, days=days))).select("_id", "severity")
    return (
        recent.distinct()
        .groupBy("severity")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("severity").asc_nulls_last())
    )


ALERT_SEVERITY_COUNTS_SQL = f"""
WITH a AS ({READ_ALERTS_COLLECTION_SQL})
SELECT severity, count(*)::BIGINT AS count FROM a
WHERE "timestamp" >= TIMESTAMP '2026-04-20 12:00:00'
GROUP BY severity ORDER BY count DESC, severity NULLS LAST
"""


def top_alerted_patients(alerts: DataFrame, as_of=None, days: int = 30, n: int = 10) -> DataFrame:
    """The ``n`` residents with the most alert documents in the look-back.

    Ties are broken by patient_id ascending with null first, so the cut at
    the n-th place is deterministic.
    """
    recent = alerts.where(on_or_after(alerts, instant_cutoff(as_of, days=days))).select("_id", "patient_id")
    return (
        recent.distinct()
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("alert_count"))
        .orderBy(F.col("alert_count").desc(), F.col("patient_id").asc_nulls_first())
        .limit(n)
    )


TOP_ALERTED_PATIENTS_SQL = f"""
WITH a AS ({READ_ALERTS_COLLECTION_SQL})
SELECT patient_id, count(*)::BIGINT AS alert_count FROM a
WHERE "timestamp" >= TIMESTAMP '2026-04-20 12:00:00'
GROUP BY patient_id ORDER BY alert_count DESC, patient_id NULLS FIRST LIMIT 10
"""
