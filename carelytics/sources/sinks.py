"""Writing tables and results for any front end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Save a table as Parquet, replacing what is there by default.

    ``partition_by`` folders let readers skip whole dates; ``sort_by`` orders
    rows within each file so Parquet statistics let readers skip row groups
    on keys such as resident or device.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_readings_by_date(healthrecord: DataFrame, path: str) -> None:
    """Save the readings, copies removed, in one folder per calendar date of their timestamp.

    Readings without a timestamp go to the null-date folder. Rewriting
    replaces the whole table. Rows are gathered by date with a rebalance
    rather than a plain repartition, so adaptive execution can split a heavy
    date over several writers and merge light ones, instead of sending a
    whole day to one task.
    """
    distinct = healthrecord.distinct().withColumn(
        "reading_date", F.col("timestamp").cast("date")
    )
    arranged = distinct.hint("rebalance", "reading_date").sortWithinPartitions("deviceid", "timestamp")
    arranged.write.mode("overwrite").partitionBy("reading_date").parquet(path)


def write_collection_by_date(documents: DataFrame, path: str) -> None:
    """Save parsed documents (one row per ``_id``) in one folder per UTC date of their timestamp.

    The partition column is ``doc_date``. Parsing the JSON text once and
    querying this table lets the look-back analyses skip every date folder
    before their cutoff instead of parsing the whole collection each time.
    """
    dated = documents.withColumn("doc_date", F.to_date("timestamp"))
    dated.hint("rebalance", "doc_date").write.mode("overwrite").partitionBy("doc_date").parquet(path)


def read_readings_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_readings_by_date``; a filter on reading_date prunes folders."""
    return spark.read.option("basePath", path).parquet(path)


READINGS_BY_DATE_SQL = """
SELECT DISTINCT *, "timestamp"::DATE AS reading_date FROM healthrecord
"""
