"""Time axes for charts: stored documents with their timestamp texts as real timestamps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from carelytics.operators.reshape import convert_timestamps, flatten_documents, timestamp_columns
from carelytics.schemas import DOCUMENT_FIELDS
from carelytics.session import store


def write_with_timestamps(collections: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Flatten each nested collection, convert its timestamp columns and write it to ``out_dir/<name>``.

    Returns one row per collection and text column: ``collection, column_name,
    value_count, timestamp_count, converted``. Documents are parsed once.
    """
    reports = []
    for name, nested in collections.items():
        flat = store(flatten_documents(nested), f"flat-{name}")
        report = store(timestamp_columns(flat).select(F.lit(name).alias("collection"), "*"), f"timestamps-{name}")
        converted = {r["column_name"] for r in report.where("converted").collect()}
        convert_timestamps(flat, converted).write.parquet(f"{out_dir}/{name}")
        reports.append(report)
    return reduce(DataFrame.unionByName, reports)


def _text_columns(collection: str) -> dict[str, str]:
    """JSON path of each flattened text column."""
    paths = {}
    for name, dtype in DOCUMENT_FIELDS[collection]:
        if isinstance(dtype, TimestampType):
            paths[f"{name}.$date"] = f'$."{name}"."$date"'
        elif isinstance(dtype, StringType):
            paths[name] = f'$."{name}"'
    return paths


def _column_sql(collection: str, column: str, value: str) -> str:
    return f"""
SELECT '{collection}' AS collection, '{column}' AS column_name, count(v) AS value_count,
       count(*) FILTER (is_time) AS timestamp_count, count(v) > 0 AND count(v) = count(*) FILTER (is_time) AS converted
FROM (
    SELECT v, regexp_full_match(v, '\\d{{4}}-\\d\\d-\\d\\d([T ]\\d\\d:\\d\\d:\\d\\d([.]\\d+)?(Z|[+-]\\d\\d:\\d\\d)?)?')
              AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL AS is_time
    FROM (SELECT {value} AS v FROM (SELECT DISTINCT oid, doc FROM {collection}) WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
)"""


INFER_TIMESTAMPS_SQL = " UNION ALL ".join(
    _column_sql(collection, column, value)
    for collection in DOCUMENT_FIELDS
    for column, value in {
        "_id.$oid": "oid",
        **{c: f"CASE WHEN json_type(doc, '{p}') = 'VARCHAR' THEN doc->>'{p}' END" for c, p in _text_columns(collection).items()},
    }.items()
)
