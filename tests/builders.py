"""Small hand-made tables for tests. Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from carelytics.schemas import RAW_DOCUMENT_SCHEMA, RELATIONAL_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A relational table with the declared schema; unspecified columns are null."""
    schema = RELATIONAL_SCHEMAS[name]
    values = []
    for row in rows:
        unknown = set(row) - set(schema.fieldNames())
        assert not unknown, unknown
        values.append(tuple(_coerce(row.get(f.name), f.dataType.simpleString()) for f in schema.fields))
    return spark.createDataFrame(values, schema)


def _coerce(value, type_name: str):
    if value is None:
        return None
    if type_name == "timestamp_ntz" and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if type_name == "date" and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if type_name.startswith("decimal") and not isinstance(value, Decimal):
        return Decimal(str(value))
    return value


_MISSING = object()


def doc(oid: str, **fields) -> tuple[str, str]:
    """A stored document: keys given as None are explicit nulls; instants are wrapped as $date."""
    body = {"_id": {"$oid": oid}}
    for key, value in fields.items():
        if isinstance(value, dt.datetime):
            value = {"$date": value.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"}
        body[key] = value
    return oid, json.dumps(body, ensure_ascii=False)


def oid(n: int, second: int = 1_772_323_200) -> str:
    """A 24-hex-digit id whose first eight digits are the upload second."""
    return f"{second:08x}{n:016x}"


def collection(spark: SparkSession, docs: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(docs, RAW_DOCUMENT_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
