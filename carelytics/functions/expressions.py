"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Battery bands of the dashboard, first match wins: (lower bound, label).
BATTERY_BANDS = ((80, "80-100%"), (60, "60-79%"), (40, "40-59%"), (20, "20-39%"))
LOW_BATTERY_LABEL = "<20%"

# Systolic histogram: half-open buckets labelled by their lower edge; anything
# outside them (negative, unparseable, 200 or more) falls into "200+".
SYSTOLIC_EDGES = (0, 90, 120, 140, 160, 200)
SYSTOLIC_OVERFLOW_LABEL = "200+"

# Metric names whose thresholds are checked, and the reading value each checks.
METRIC_HEART_RATE = "HeartRate"
METRIC_SYSTOLIC = "BloodPressure_Systolic"
METRIC_SPO2 = "SpO2"
CHECKED_METRICS = (METRIC_HEART_RATE, METRIC_SYSTOLIC, METRIC_SPO2)

STATUS_UNREAD = "Unread"
STATUS_RESPONDED = "Responded"
STATUS_RESOLVED = "Resolved"


def battery_band(level: Column) -> Column:
    """Battery band label; null and negative levels fall into the lowest band."""
    expr = None
    for bound, label in BATTERY_BANDS:
        cond = level >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(LOW_BATTERY_LABEL))


# An optionally signed whole number between any Unicode white space.
_WHOLE_NUMBER = r"(?U)^\s*([+-]?[0-9]+)\s*$"


def has_systolic(pressure: Column) -> Column:
    """True when the text before the first '/' is a whole number, however large."""
    return F.split_part(pressure, F.lit("/"), F.lit(1)).rlike(_WHOLE_NUMBER)


def systolic(pressure: Column) -> Column:
    """Systolic value of a ``systolic/diastolic`` text, or null.

    The text before the first '/' (all of it when there is none), with
    surrounding white space removed, must be an optionally signed integer of
    ASCII digits; anything else (decimals, letters, full-width digits, empty)
    is null, and so is a number too large for an integer.
    """
    head = F.split_part(pressure, F.lit("/"), F.lit(1))
    return F.regexp_extract(head, _WHOLE_NUMBER, 1).try_cast("int")


def systolic_strict(pressure: Column) -> Column:
    """Systolic value that fails the query on malformed text, as an ANSI cast does."""
    head = F.split_part(pressure, F.lit("/"), F.lit(1))
    return F.when(pressure.isNotNull(), F.trim(head).cast("int"))


def systolic_bucket(value: Column) -> Column:
    """Label of the systolic histogram bucket holding ``value``."""
    expr = None
    for low, high in zip(SYSTOLIC_EDGES, SYSTOLIC_EDGES[1:]):
        cond = (value >= F.lit(low)) & (value < F.lit(high))
        expr = F.when(cond, F.lit(str(low))) if expr is None else expr.when(cond, F.lit(str(low)))
    return expr.otherwise(F.lit(SYSTOLIC_OVERFLOW_LABEL))


def systolic_bucket_order(label: Column) -> Column:
    """Sort key of a bucket label: its lower edge, with the overflow bucket last."""
    return F.when(label == F.lit(SYSTOLIC_OVERFLOW_LABEL), F.lit(None).cast("int")).otherwise(
        label.cast("int")
    )


def mean_one_decimal(value: Column) -> Column:
    """Exact mean rounded half away from zero to one decimal, as ``decimal(10,1)``.

    Averaging a wide decimal keeps the mean exact to 16 places, so the final
    rounding is not a second rounding of an already rounded value.
    """
    return F.avg(value.cast("decimal(22,12)")).cast("decimal(10,1)")


def distinct_present_count(value: Column, present: Column) -> Column:
    """Distinct values among rows where the key is present.

    Wrapping the value in a struct makes an explicit null count as one value,
    while rows without the key contribute nothing.
    """
    return F.count_distinct(F.when(present, F.struct(value.alias("v"))))

