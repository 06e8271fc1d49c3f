"""Reading the care data stored as Parquet tables, one folder or file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.schemas import CARE_LOG_SCHEMAS, COLLECTIONS, RAW_DOCUMENT_SCHEMA, RELATIONAL_SCHEMAS, RELATIONAL_TABLES

TYPED_SCHEMAS = RELATIONAL_SCHEMAS | CARE_LOG_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of a table below a data folder: ``<dir>/<name>.parquet`` or ``<dir>/<name>``."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a relational table or care log with its declared schema.

    Columns are selected and cast to the declared types, so a file written
    with narrower integer types still yields the declared ``bigint`` keys. A
    missing column is an error: read as null, it would give empty results.
    """
    schema = TYPED_SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    missing = [c for c in schema.fieldNames() if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks the declared columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_collection(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored document collection as ``(oid, doc)`` rows."""
    if name not in COLLECTIONS:
        raise ValueError(f"unknown collection {name!r}")
    return spark.read.schema(RAW_DOCUMENT_SCHEMA).parquet(table_path(data_dir, name))


class CareData:
    """Lazy access to the care tables, document collections and care logs below one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """One table by name: relational tables typed, collections as ``(oid, doc)``."""
        if name in TYPED_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        return read_raw_collection(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TYPED_SCHEMAS or name in COLLECTIONS:
            return self.table(name)
        raise AttributeError(name)

    def relational(self) -> dict[str, DataFrame]:
        """The eight relational tables by name."""
        return {name: self.table(name) for name in RELATIONAL_TABLES}
