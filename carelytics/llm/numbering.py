"""Gapless numbering of rows within groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelytics.session import checkpoint_root


def tag_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` with a ``_tag`` unique to each, so that all later passes see the same tags.

    Keep ``rows`` narrow: they are written once.
    """
    checkpoint_root(rows.sparkSession)
    return rows.withColumn("_tag", F.monotonically_increasing_id()).checkpoint()


def number_within(tagged: DataFrame, group: str, number: str, buckets: int = 64) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... within each value of ``group``, in no particular order.

    ``tagged`` comes from tag_rows. Hashing the tag deals a group, however
    large, evenly over ``buckets`` parts; each part is numbered by itself and
    starts after the parts before it.
    """
    dealt = tagged.withColumn("_part", F.pmod(F.xxhash64("_tag"), F.lit(buckets)))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            F.col(group).alias("_group"),
            F.col("_part").alias("_of"),
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"),
        )
    )
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_tag")) - F.lit(1)
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of"))
    return (
        dealt.withColumn("_place", place)
        .join(starts, same)
        .withColumn(number, F.col("_start") + F.col("_place"))
        .drop("_tag", "_part", "_place", "_group", "_of", "_start")
    )
