"""Reading a relational table from the care database over JDBC, in parallel.

The table is read in ``partitions`` slices of its integer key range, one
query per slice, so executors fetch in parallel instead of one connection
streaming the whole table. The key range comes from a single MIN/MAX query.
Wall-clock columns are read as ``timestamp_ntz`` so they keep their digits
whatever the session time zone, and every column is cast to its declared
type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.schemas import PRIMARY_KEYS, RELATIONAL_SCHEMAS


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    namespace: str = "public",
    partitions: int = 8,
    properties: dict | None = None,
    key: str | None = None,
) -> DataFrame:
    """Read ``namespace.table`` by ranges of its key (default: the primary key), typed as declared."""
    key = key or PRIMARY_KEYS[table]
    qualified = f"{namespace}.{table}"
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {qualified}) key_range", properties=props
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        raw = spark.read.jdbc(url, qualified, properties=props)
    else:
        raw = spark.read.jdbc(
            url,
            qualified,
            column=key,
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=max(1, min(partitions, int(hi) - int(lo) + 1)),
            properties=props,
        )
    lowered = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[
            F.col(f"`{lowered[f.name.lower()]}`").cast(f.dataType).alias(f.name)
            for f in RELATIONAL_SCHEMAS[table].fields
        ]
    )
