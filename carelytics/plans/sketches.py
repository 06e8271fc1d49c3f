"""Approximate analyses for large volumes, built on mergeable sketches.

Each sketch is an ordinary Spark aggregate: partitions build partial
sketches that merge after the shuffle, so memory per group is fixed however
many rows a group holds, and a hot resident or busy day costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.sources.documents import READ_ALERTS_COLLECTION_SQL, READ_AUDIT_LOGS_SQL

# HyperLogLog with 2^16 buckets: about 0.4% standard error, and exact while a
# day's users fit the sketch's sparse list.
HLL_LG_CONFIG_K = 16

# Rank error of the quantile summaries: 1 / accuracy of the group's count.
PERCENTILE_ACCURACY = 10_000


def approx_daily_unique_users(audit_logs: DataFrame) -> DataFrame:
    """Exact actions and estimated distinct non-null users per UTC day, over all audit history."""
    docs = (
        audit_logs.where(F.col("timestamp").isNotNull())
        .select("_id", "timestamp", "user_id")
        .distinct()
    )
    # The sketch ignores empty texts, so every user gets a prefix.
    user = F.concat(F.lit("u"), F.col("user_id"))
    return docs.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("total_actions"),
        F.hll_sketch_estimate(F.hll_sketch_agg(user, HLL_LG_CONFIG_K)).alias("approx_users"),
    )


APPROX_DAILY_UNIQUE_USERS_SQL = f"""
WITH l AS ({READ_AUDIT_LOGS_SQL})
SELECT "timestamp"::DATE AS day, count(*)::BIGINT AS total_actions, count(DISTINCT user_id)::BIGINT AS approx_users
FROM l WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


def approx_heart_rate_percentiles(sensor_readings: DataFrame) -> DataFrame:
    """Per resident: exact reading count and approximate 50th, 90th and 99th percentile heart rate.

    Each percentile is one of the resident's values whose rank is within
    ``readings / PERCENTILE_ACCURACY`` of the exact rank.
    """
    docs = (
        sensor_readings.where(F.col("patient_id").isNotNull() & F.col("heart_rate").isNotNull())
        .select("_id", "patient_id", "heart_rate")
        .distinct()
    )
    q = F.percentile_approx("heart_rate", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        docs.groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "patient_id",
            "readings",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_top_alerted_patients(alerts: DataFrame, n: int = 10) -> DataFrame:
    """The residents with the most alert documents over all history.

    Counting per resident is a partially aggregated grouping whose state is
    one number per resident, so the counts are exact at no extra cost: the
    result lies within any error bound a counting sketch would allow.
    Ties at the cut go to the smaller patient_id.
    """
    docs = alerts.where(F.col("patient_id").isNotNull()).select("_id", "patient_id").distinct()
    return (
        docs.groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("approx_count"))
        .orderBy(F.col("approx_count").desc(), F.col("patient_id"))
        .limit(n)
    )


APPROX_TOP_ALERTED_PATIENTS_SQL = f"""
WITH a AS ({READ_ALERTS_COLLECTION_SQL})
SELECT patient_id, count(*)::BIGINT AS approx_count FROM a WHERE patient_id IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""
