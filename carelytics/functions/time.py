"""Look-back cutoffs.

Relational tables hold wall-clock timestamps; their look-backs start at
midnight of the reporting date minus the window. Document collections hold
UTC instants; their look-backs start at the reporting instant minus the
window. Both include the cutoff and have no upper bound, so rows dated after
the reporting instant (device clocks running ahead) still count.

Cutoffs are computed once on the driver and enter the plan as literals, so
Catalyst folds them and pushes the comparison into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The reporting instant the saved dashboard analyses use unless told otherwise.
DEFAULT_AS_OF = "2026-05-20T12:00:00"


def parse_as_of(as_of: str | dt.datetime | None) -> dt.datetime:
    """The reporting instant as a naive datetime (wall clock, or UTC for instants)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        value = as_of
    else:
        value = dt.datetime.fromisoformat(str(as_of).replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def instant(value: dt.datetime) -> Column:
    """A UTC ``timestamp`` literal, independent of the session time zone."""
    return F.lit(value.isoformat() + "Z").cast("timestamp")


def midnight_cutoff(as_of, days: int) -> Column:
    """Midnight of the reporting date minus ``days`` days, as wall clock."""
    start = parse_as_of(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    return wall_clock(start - dt.timedelta(days=days))


def instant_cutoff(as_of, *, days: int = 0, hours: int = 0) -> Column:
    """The reporting instant minus the window, as a UTC instant."""
    return instant(parse_as_of(as_of) - dt.timedelta(days=days, hours=hours))


def reporting_date(as_of) -> Column:
    """The calendar date of the reporting instant, as a ``date`` literal."""
    return F.lit(parse_as_of(as_of).date().isoformat()).cast("date")



# Date columns that tables written by this library are partitioned by.
DATE_PARTITION_COLUMNS = ("reading_date", "doc_date")


def on_or_after(df: DataFrame, cutoff: Column, column: str = "timestamp") -> Column:
    """``column >= cutoff``, repeated on the table's date partition column when it has one.

    A bound on the timestamp alone prunes no date folders; the extra bound on
    the partition date (the same calendar date, so no row changes sides)
    lets Spark skip every folder before the look-back.
    """
    condition = F.col(column) >= cutoff
    for date_column in DATE_PARTITION_COLUMNS:
        if date_column in df.columns:
            condition = condition & (F.col(date_column) >= F.to_date(cutoff))
    return condition
