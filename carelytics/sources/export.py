"""Unpacking whole-database JSON exports of the document store.

An export file holds one JSON value
``{"database": ..., "collections": [{"name": ..., "data": [doc, ...]}], "metadata": ...}``
with ids wrapped as ``{"$oid": hex}`` and instants as ``{"$date": "..."}``.
Each file is one value and cannot be split, so exports scale by their
number of files: each file is read whole by one task, its documents are
exploded into rows, and from there on they are ordinary collection rows.
Documents are kept as their JSON text, so an explicit null and an absent key
stay distinguishable until the collection schema is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.sources.documents import read_collection

EXPORT_SCHEMA = "struct<collections: array<struct<name: string, data: array<string>>>>"


def export_documents(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """All documents of the export files as ``(collection, oid, doc)`` rows."""
    files = spark.read.text(paths, wholetext=True)
    collections = files.select(F.explode(F.from_json("value", EXPORT_SCHEMA).getField("collections")).alias("c"))
    docs = collections.select(F.col("c.name").alias("collection"), F.explode("c.data").alias("doc"))
    return docs.select(
        "collection", F.get_json_object("doc", "$._id.$oid").alias("oid"), "doc"
    )


def load_document_export(spark: SparkSession, paths: str | list[str]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Typed collections of the export: ``{name: (documents, rejected)}`` as ``read_collection`` gives them."""
    docs = export_documents(spark, paths)
    names = [r["collection"] for r in docs.select("collection").distinct().collect()]
    return {
        name: read_collection(docs.where(F.col("collection") == F.lit(name)).select("oid", "doc"), name)
        for name in names
        if name is not None
    }
