"""Reading document collections stored as one JSON document per row.

A collection arrives as a table ``(oid, doc)``. Parsing applies the fixed
collection schema with ``from_json``: a key that is absent, holds null, or
holds a value of another JSON type (a number sent as text, say) becomes null,
while the other fields of the document survive. Instants arrive wrapped as
``{"$date": "...Z"}`` and are read as UTC. For keys whose presence matters
(an explicit null is not the same as an absent key) a ``has_<key>`` flag is
taken from the document's key list.

Copies of a document share their oid and text, so every row-wise step treats
them alike. Analyses therefore filter and project first and remove copies by
``_id`` last, which keeps the de-duplicating shuffle as narrow as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from carelytics.schemas import DOCUMENT_FIELDS, PRESENCE_FLAGS, RAW_DOCUMENT_SCHEMA, document_schema

_CORRUPT = "_corrupt_record"


def _fields(collection: str, only: list[str] | None) -> list[tuple[str, object]]:
    return [(n, t) for n, t in DOCUMENT_FIELDS[collection] if only is None or n in only]


def _json_schema(collection: str, only: list[str] | None = None) -> StructType:
    fields = []
    for name, dtype in _fields(collection, only):
        if isinstance(dtype, TimestampType):
            dtype = StructType([StructField("$date", StringType(), True)])
        fields.append(StructField(name, dtype, True))
    fields.append(StructField(_CORRUPT, StringType(), True))
    return StructType(fields)


# How numbers, booleans, objects and arrays look once they are read as text.
_NOT_QUOTED = r"^(-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?|true|false|[{\[].*)$"


def _text(value: Column, path: str) -> Column:
    """``value`` where the document holds a text at ``path``, else null."""
    # from_json turns any value into text; only texts that could be another type need a closer look.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("doc"), path, "variant"))
    return F.when(value.rlike(f"(?s){_NOT_QUOTED}"), F.when(kind == "STRING", value)).otherwise(value)


def _field(parsed: Column, name: str, dtype) -> Column:
    value = parsed.getField(name)
    if isinstance(dtype, TimestampType):
        # Without its dashes the text is a number, not an instant.
        instant = value.getField("$date")
        return F.when(instant.contains("-"), instant.try_cast("timestamp"))
    if isinstance(dtype, StringType):
        return _text(value, f"$.{name}")
    return value


def parse_documents(
    raw: DataFrame, collection: str, *, keep_doc: bool = False, only: list[str] | None = None
) -> DataFrame:
    """Parse raw ``(oid, doc)`` rows into the typed collection schema.

    Copies are kept (see the module notes). The result has the typed columns
    of ``document_schema(collection)`` plus ``_valid``: false when the text is
    not a JSON object. ``keep_doc`` also keeps the raw text as ``doc``;
    ``only`` restricts parsing to the named fields (and their flags).
    """
    parsed = F.from_json(
        F.col("doc"),
        _json_schema(collection, only),
        {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowNonNumericNumbers": "false"},
    )
    flags = [k for k in PRESENCE_FLAGS[collection] if only is None or k in only]
    staged = raw.select(
        F.col("oid"),
        F.col("doc"),
        parsed.alias("_p"),
        *([F.json_object_keys("doc").alias("_keys")] if flags else []),
    )
    if flags:
        valid = F.col("_keys").isNotNull()
    else:
        # The key list is only needed to tell a bad value from bad JSON, and
        # only rows that failed some field reach it.
        clean = F.col("_p").isNotNull() & F.col("_p").getField(_CORRUPT).isNull()
        valid = F.when(clean, F.lit(True)).otherwise(F.json_object_keys("doc").isNotNull())
    columns = [F.col("oid").alias("_id")]
    columns += [_field(F.col("_p"), n, t).alias(n) for n, t in _fields(collection, only)]
    columns += [
        F.coalesce(F.array_contains(F.col("_keys"), key), F.lit(False)).alias(f"has_{key}") for key in flags
    ]
    columns.append(valid.alias("_valid"))
    if keep_doc:
        columns.append(F.col("doc"))
    return staged.select(*columns)


def documents(raw: DataFrame, collection: str, only: list[str] | None = None) -> DataFrame:
    """Valid parsed documents, copies still present; remove them after filtering and projecting."""
    return parse_documents(raw, collection, only=only).where(F.col("_valid")).drop("_valid")


def nested_documents(raw: DataFrame, collection: str) -> DataFrame:
    """One row per distinct document, nested as stored: ids as ``_id.$oid`` and instants as ``$date`` texts."""
    parsed = F.from_json("doc", _json_schema(collection), {"allowNonNumericNumbers": "false"})
    columns = [F.struct(F.col("oid").alias("$oid")).alias("_id")]
    for name, dtype in DOCUMENT_FIELDS[collection]:
        if isinstance(dtype, TimestampType):
            instant = _text(F.col("_p").getField(name).getField("$date"), f"$.{name}['$date']")
            columns.append(F.struct(instant.alias("$date")).alias(name))
        else:
            columns.append(_field(F.col("_p"), name, dtype).alias(name))
    valid = raw.where(F.json_object_keys("doc").isNotNull())
    return valid.select("oid", "doc", parsed.alias("_p")).select(*columns).distinct()


def read_collection(raw: DataFrame, collection: str) -> tuple[DataFrame, DataFrame]:
    """One typed row per distinct oid, plus the side output of unparseable documents.

    Returns ``(documents, rejected)``; ``rejected`` holds ``(oid, doc)`` of each
    distinct document whose text is not a JSON object.
    """
    parsed = parse_documents(raw, collection, keep_doc=True)
    good = parsed.where(F.col("_valid")).drop("_valid", "doc").distinct()
    bad = (
        parsed.where(~F.col("_valid"))
        .select(F.col("_id").alias("oid"), "doc")
        .distinct()
    )
    return good.select(*document_schema(collection).fieldNames()), bad


def load_raw_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored ``(oid, doc)`` collection table from Parquet."""
    return spark.read.schema(RAW_DOCUMENT_SCHEMA).parquet(path)


def load_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read documents exported one JSON document per line as ``(oid, doc)`` rows.

    The text is kept as it is, so key presence and explicit nulls survive
    until the collection schema is applied; the oid is taken from
    ``_id.$oid``. Blank lines are skipped. Line files split across tasks.
    """
    lines = spark.read.text(path).where(F.trim(F.col("value")) != F.lit(""))
    return lines.select(F.get_json_object("value", "$._id.$oid").alias("oid"), F.col("value").alias("doc"))


# DuckDB SQL stating what the readers return, over the stored (oid, doc)
# tables: a value counts only when its JSON type matches the field's type.
def _duckdb_field(name: str, dtype) -> str:
    path = f"'$.{name}'"
    type_name = dtype.simpleString()
    if type_name in ("int", "bigint"):
        target = "INTEGER" if type_name == "int" else "BIGINT"
        return f"CASE WHEN json_type(doc, {path}) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(doc->>{path} AS {target}) END"
    if type_name == "double":
        return (
            f"CASE WHEN json_type(doc, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(doc->>{path} AS DOUBLE) END"
        )
    if type_name == "boolean":
        return f"CASE WHEN json_type(doc, {path}) = 'BOOLEAN' THEN (doc->>{path})::BOOLEAN END"
    if type_name == "timestamp":
        inner = f"'$.{name}.$date'"
        return (
            f"CASE WHEN json_type(doc, {inner}) = 'VARCHAR' "
            f"THEN TRY_CAST(replace(doc->>{inner}, 'Z', '') AS TIMESTAMP) END"
        )
    return f"CASE WHEN json_type(doc, {path}) = 'VARCHAR' THEN doc->>{path} END"


def collection_sql(collection: str, table: str | None = None) -> str:
    """DuckDB query returning the typed collection, one row per distinct oid, timestamps as UTC."""
    columns = ["oid AS _id"]
    columns += [f"{_duckdb_field(n, t)} AS {n}" for n, t in DOCUMENT_FIELDS[collection]]
    columns += [f"json_exists(doc, '$.{k}') AS has_{k}" for k in PRESENCE_FLAGS[collection]]
    source = table or collection
    return (
        f"SELECT {', '.join(columns)} FROM (SELECT DISTINCT oid, doc FROM {source}) "
        f"WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'"
    )


READ_SENSOR_READINGS_SQL = collection_sql("sensor_readings")
READ_DEVICE_STATUS_SQL = collection_sql("device_status")
READ_ALERTS_COLLECTION_SQL = collection_sql("alerts")
READ_AUDIT_LOGS_SQL = collection_sql("audit_logs")
