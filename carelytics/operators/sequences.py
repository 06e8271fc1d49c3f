"""Gaps and sessions in per-entity event sequences, without a per-entity sort.

The textbook form, ``lag`` over a window partitioned by the entity, sends
all of an entity's events to one task; a device or user with a third of all
events then becomes a single enormous task. Both operators here exploit that
a gap longer than ``threshold`` can never fall inside a time bucket of width
``threshold``:

1. group events by (entity, bucket) and keep the first and last instant, the
   event count and whatever per-bucket summary is needed. This is an
   ordinary aggregation with map-side partial aggregation, so hot entities
   are reduced before any shuffle;
2. order the non-empty buckets of each entity (a handful of rows per
   entity and day) and compare each bucket's first instant with the previous
   bucket's last instant.

Consecutive distinct instants more than ``threshold`` apart are exactly
those bucket boundaries, so the results are the same as sorting every event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros(ts: Column) -> Column:
    # Wall-clock (timestamp_ntz) values are read as UTC, which keeps their digits.
    return F.unix_micros(ts.cast("timestamp"))


def _bucketed(df: DataFrame, entity: str, ts: str, threshold_seconds: int) -> DataFrame:
    width = F.lit(threshold_seconds * 1_000_000)
    return df.withColumn("_bucket", F.floor(_micros(F.col(ts)) / width))


def gaps(df: DataFrame, entity: str, ts: str, threshold_seconds: int) -> DataFrame:
    """Pairs of consecutive distinct instants of an entity more than ``threshold_seconds`` apart.

    Returns ``entity, gap_start, gap_end, gap_minutes`` (whole minutes,
    rounded down). Rows with a null entity or instant are ignored; time
    before the first and after the last event is not a gap.
    """
    events = df.where(F.col(entity).isNotNull() & F.col(ts).isNotNull()).select(entity, ts)
    buckets = (
        _bucketed(events, entity, ts, threshold_seconds)
        .groupBy(entity, "_bucket")
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    )
    prev_last = F.lag("_last").over(Window.partitionBy(entity).orderBy("_bucket"))
    edges = buckets.select(entity, prev_last.alias("gap_start"), F.col("_first").alias("gap_end"))
    span = _micros(F.col("gap_end")) - _micros(F.col("gap_start"))
    return edges.where(span > F.lit(threshold_seconds * 1_000_000)).select(
        entity, "gap_start", "gap_end", F.floor(span / F.lit(60_000_000)).cast("bigint").alias("gap_minutes")
    )


def sessions(
    df: DataFrame,
    entity: str,
    ts: str,
    idle_seconds: int,
    distinct_of: str | None = None,
) -> DataFrame:
    """Split each entity's events into sessions separated by more than ``idle_seconds`` of silence.

    Returns ``entity, session_start, session_end, events`` and, when
    ``distinct_of`` names a column, ``distinct_values``: the exact number of
    distinct non-null values of it in the session. Every input row is one
    event (remove copies first).
    """
    events = df.where(F.col(entity).isNotNull() & F.col(ts).isNotNull())
    events = _bucketed(events, entity, ts, idle_seconds)
    buckets = events.groupBy(entity, "_bucket").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    order = Window.partitionBy(entity).orderBy("_bucket")
    prev_last = F.lag("_last").over(order)
    starts = F.when(
        prev_last.isNull()
        | ((_micros(F.col("_first")) - _micros(prev_last)) > F.lit(idle_seconds * 1_000_000)),
        F.lit(1),
    ).otherwise(F.lit(0))
    numbered = buckets.withColumn("_start", starts).withColumn(
        "_session", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    result = numbered.groupBy(entity, "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_n").alias("events")
    )
    if distinct_of is not None:
        values = events.where(F.col(distinct_of).isNotNull()).select(entity, "_bucket", distinct_of).distinct()
        per_session = (
            values.join(numbered.select(entity, "_bucket", "_session"), [entity, "_bucket"], "inner")
            .groupBy(entity, "_session")
            .agg(F.count_distinct(distinct_of).alias("distinct_values"))
        )
        result = result.join(per_session, [entity, "_session"], "left").withColumn(
            "distinct_values", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint")
        )
    return result.drop("_session")
