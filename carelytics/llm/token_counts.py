"""Token counts of documents, with a stored cache of counts by content digest."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.llm.text import slices
from carelytics.llm.tokens import encoder

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def tokenizer_version(tokenizer_file: str) -> str:
    """SHA-256 of the tokenizer file: any change to it makes the stored counts miss."""
    with open(tokenizer_file, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def _stored(spark: SparkSession, cache: str, version: str) -> DataFrame:
    every = spark.read.schema(CACHE_SCHEMA).option("recursiveFileLookup", "true").parquet(cache)
    return every.where(F.col("tokenizer") == version)


def _counter(tokenizer_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = encoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch, "text"):
                counts = [counter.count(t) for t in part.column("text").to_pylist()]
                yield pa.record_batch({"digest": part.column("digest"), "n_tokens": pa.array(counts, pa.int64())})

    return count


def count_tokens(
    docs: DataFrame, cache: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document, encoding only texts whose count is not stored yet.

    ``cache`` is a folder of Parquet tables keyed by tokenizer version and
    content digest; it is made on first use, and this call's new counts are
    added in a folder of their own, so that several jobs can share it. Of each text that is new, one copy is encoded. A null text
    counts as empty. Rows with a null or repeated id get their own counts.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_file)
    content = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        content.alias("text"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )
    keys = texts.select("doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")).checkpoint()
    try:
        known = _stored(spark, cache, version)
    except AnalysisException:
        known = spark.createDataFrame([], CACHE_SCHEMA)
    # The copy to encode: the smallest id of each digest, null ids only where there is no other.
    chosen = keys.groupBy("digest").agg(F.min("doc_id").alias("chosen")).join(known, "digest", "left_anti")
    misses = texts.join(
        chosen.withColumnRenamed("digest", "wanted"),
        (F.col("digest") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("chosen")),
        "left_semi",
    )
    counted = misses.select("digest", "text").mapInArrow(_counter(tokenizer_file), "digest binary, n_tokens bigint")
    added = os.path.join(cache, uuid.uuid4().hex)
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.parquet(added)
    counts = _stored(spark, cache, version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keys.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
