"""New alerts from readings outside a resident's thresholds, one for each episode.

An episode is a run of successive readings out of range, however long it
lasts. Putting all readings of a resident in order would take one task for the
busiest one. Instead each resident's days are ordered by themselves and count
their readings in range. What earlier days counted is added up from one row a
day, and all readings out of range with the same number of readings in range
before them belong to one episode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelytics.functions.expressions import METRIC_HEART_RATE, METRIC_SPO2, METRIC_SYSTOLIC
from carelytics.operators.joins import join_spread
from carelytics.operators.loading import apply_defaults, assign_ids
from carelytics.plans.clinician import THRESHOLD_PAIRS_SQL, checked_value
from carelytics.session import store

METRICS = (METRIC_HEART_RATE, METRIC_SYSTOLIC, METRIC_SPO2)


def resident_limits(healththreshold: DataFrame, patient: DataFrame) -> DataFrame:
    """``patientid, low_0, high_0, …``: the narrowest range of each checked metric of every known resident.

    A value breaks one of several thresholds exactly if it is under the largest
    lower or over the smallest upper bound. Null bounds limit nothing.
    """
    limits = []
    for i, metric in enumerate(METRICS):
        mine = F.col("metrictype") == metric
        limits += [F.max(F.when(mine, F.col("minvalue"))).alias(f"low_{i}"), F.min(F.when(mine, F.col("maxvalue"))).alias(f"high_{i}")]
    known = healththreshold.where(F.col("metrictype").isin(*METRICS)).join(patient.select("patientid"), "patientid", "left_semi")
    return known.groupBy("patientid").agg(*limits)


def threshold_episodes(
    healththreshold: DataFrame, patient: DataFrame, healthrecord: DataFrame, wearabledevice: DataFrame
) -> DataFrame:
    """``recordid, patientid, metrictype, started_at, last_at, readings`` of every episode.

    Readings belong to the device's present resident and are ordered by
    timestamp, then recordid; those without a timestamp or a value of the
    metric are left out, and copies count once.
    """
    limits = resident_limits(healththreshold, patient)
    devices = wearabledevice.select("deviceid", F.col("assignedpatientid").alias("patientid")).join(limits, "patientid")
    taken = healthrecord.where(F.col("timestamp").isNotNull()).select(
        "recordid", "deviceid", "timestamp", "heartrate", "bloodpressure", "spo2"
    )
    rows = join_spread(taken, devices, "deviceid").withColumn("day", F.to_date("timestamp"))
    parts = range(len(METRICS))
    out = []
    for i in parts:
        value = checked_value(F.lit(METRICS[i]))
        beyond = F.coalesce(value < F.col(f"low_{i}"), F.lit(False)) | F.coalesce(value > F.col(f"high_{i}"), F.lit(False))
        out.append(F.when(value.isNotNull(), beyond).alias(f"out_{i}"))
    rows = rows.select("patientid", "day", "timestamp", "recordid", *out)

    in_day = Window.partitionBy("patientid", "day").orderBy("timestamp", "recordid")
    rows = rows.withColumn("first", ~F.lag("recordid").over(in_day).eqNullSafe(F.col("recordid")))
    counted = {f"within_{i}": F.count_if(F.col("first") & ~F.col(f"out_{i}")).over(in_day.rowsBetween(Window.unboundedPreceding, 0)) for i in parts}
    marked = rows.withColumns({**counted, "last": F.lead("recordid").over(in_day).isNull()})
    beyond = F.col("first") & F.greatest(*[F.coalesce(f"out_{i}", F.lit(False)) for i in parts])
    marked = store(marked.where(beyond | F.col("last")), "out-of-range")

    earlier = Window.partitionBy("patientid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = marked.where("last").select(
        F.col("patientid").alias("of"),
        F.col("day").alias("on"),
        *[F.coalesce(F.sum(f"within_{i}").over(earlier), F.lit(0)).alias(f"before_{i}") for i in parts],
    )
    events = [
        F.struct(F.lit(METRICS[i]).alias("metrictype"), (F.col(f"before_{i}") + F.col(f"within_{i}")).alias("run"), F.col(f"out_{i}").alias("out"))
        for i in parts
    ]
    same = (F.col("patientid") == F.col("of")) & (F.col("day") == F.col("on"))
    found = marked.where("first").join(totals, same).select("patientid", "timestamp", "recordid", F.inline(F.array(*events)))
    return (
        found.where("out")
        .groupBy("patientid", "metrictype", "run")
        .agg(F.min(F.struct("timestamp", "recordid")).alias("start"), F.max("timestamp").alias("last_at"), F.count(F.lit(1)).alias("readings"))
        .select("start.recordid", "patientid", "metrictype", F.col("start.timestamp").alias("started_at"), "last_at", "readings")
    )


def raise_alerts(spark: SparkSession, episodes: DataFrame, alert: DataFrame, path: str) -> None:
    """Write one new row of the alert table for each episode, numbered after the last alert.

    The alert has the metric as its type, the first reading and its time, and
    the database's defaults for status and severity.
    """
    batch = episodes.select("recordid", F.col("metrictype").alias("alerttype"), F.col("started_at").alias("timestamp"))
    last = alert.agg(F.max("alertid")).first()[0] or 0
    numbered = assign_ids(spark, batch, last, ["timestamp", "recordid", "alerttype"], "alertid")
    apply_defaults(numbered, "alert").write.parquet(path)


RAISE_THRESHOLD_ALERTS_SQL = (
    THRESHOLD_PAIRS_SQL
    + """,
flags AS (
  SELECT patient_id, metrictype, recordid, "timestamp",
         bool_or(coalesce(NOT (value >= minvalue AND value <= maxvalue), false)) AS beyond
  FROM pairs WHERE value IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL),
runs AS (
  SELECT *, count(*) FILTER (NOT beyond) OVER (PARTITION BY patient_id, metrictype ORDER BY "timestamp", recordid
                                               ROWS UNBOUNDED PRECEDING) AS run
  FROM flags)
SELECT arg_min(recordid, ("timestamp", recordid)) AS recordid, patient_id AS patientid, metrictype,
       min("timestamp") AS started_at, max("timestamp") AS last_at, count(*)::BIGINT AS readings
FROM runs WHERE beyond GROUP BY patient_id, metrictype, run
"""
)
