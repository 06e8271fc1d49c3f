"""Chart-ready results: heart-rate heatmap, alert treemap, alert-type pie, store overview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.operators import reshape
from carelytics.plans.common import readings
from carelytics.sources.documents import READ_ALERTS_COLLECTION_SQL

HOURS_OF_DAY = list(range(24))


def heart_rate_heatmap(healthrecord: DataFrame, wearabledevice: DataFrame) -> DataFrame:
    """Mean heart rate per device type (rows) and hour of day 0-23 (columns named '0'..'23').

    Readings with a null device type or timestamp are left out; device types
    with no heart rate at all are dropped, as is an hour empty in every row.
    """
    rows = readings(
        healthrecord.select("recordid", "deviceid", "timestamp", "heartrate"), wearabledevice
    ).where(F.col("devicetype").isNotNull() & F.col("timestamp").isNotNull())
    rows = rows.select("recordid", "devicetype", F.hour("timestamp").alias("hour"), "heartrate").distinct()
    matrix = reshape.pivot_mean(rows, "devicetype", "hour", "heartrate", HOURS_OF_DAY)
    return matrix.select("devicetype", *[F.col(f"`{c}`").cast("double").alias(str(c)) for c in matrix.columns[1:]])


HEART_RATE_HEATMAP_SQL = (
    "WITH r AS (SELECT DISTINCT h.recordid, h.\"timestamp\", h.heartrate, d.devicetype "
    "FROM healthrecord h JOIN wearabledevice d ON h.deviceid = d.deviceid "
    "WHERE d.devicetype IS NOT NULL AND h.\"timestamp\" IS NOT NULL) "
    "SELECT devicetype, "
    + ", ".join(f'avg(heartrate) FILTER (WHERE hour("timestamp") = {h}) AS "{h}"' for h in HOURS_OF_DAY)
    + " FROM r GROUP BY devicetype HAVING count(heartrate) > 0"
)


def alert_treemap(alerts: DataFrame) -> DataFrame:
    """Alert documents at each level of alert type > severity > status, all history."""
    docs = alerts.select("_id", "alert_type", "severity", "status").distinct()
    return reshape.hierarchy_totals(docs, ["alert_type", "severity", "status"])


ALERT_TREEMAP_SQL = f"""
WITH a AS ({READ_ALERTS_COLLECTION_SQL})
SELECT 1 AS level, alert_type, NULL::VARCHAR AS severity, NULL::VARCHAR AS status, count(*)::BIGINT AS total
FROM a GROUP BY alert_type
UNION ALL
SELECT 2, alert_type, severity, NULL, count(*)::BIGINT FROM a GROUP BY alert_type, severity
UNION ALL
SELECT 3, alert_type, severity, status, count(*)::BIGINT FROM a GROUP BY alert_type, severity, status
"""


def alert_type_shares(alert: DataFrame) -> DataFrame:
    """Each alert type's count and share of all alerts (a null type is its own label)."""
    return reshape.category_shares(alert, "alerttype")


ALERT_TYPE_SHARES_SQL = """
SELECT alerttype, count(*)::BIGINT AS total, count(*) / sum(count(*)) OVER () AS share
FROM alert GROUP BY alerttype
"""


def document_store_overview(collections: dict[str, DataFrame]) -> DataFrame:
    """Collection count, exact stored rows (repeats included) and stored size of the document store."""
    return reshape.dataset_overview("care_documents", collections)
