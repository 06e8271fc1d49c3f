"""Assigning records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelytics.llm.numbering import number_within, tag_rows


def shard_score(keys: Sequence[Column], shard: Column, weight: Column) -> Column:
    """A record's draw for one shard: ``-weight / ln(u)`` with u in (0, 1) from the hash of key and shard.

    The largest draw wins, which gives each shard its weight's share.
    """
    bits = F.shiftrightunsigned(F.xxhash64(*keys, shard), 12)
    u = (bits.cast("double") + F.lit(0.5)) / F.lit(float(2**52))
    return -weight / F.ln(u)


def assign_shards(
    docs: DataFrame, keys: Sequence[str], weights: Sequence[float], shard: str = "shard", grown: str | None = None
) -> DataFrame:
    """Add the ``shard`` (0 to len(weights) - 1) of each row, from its key columns alone.

    Every shard draws for every key on its own, so adding a shard takes rows
    only into the new one, and removing one moves only its rows. With
    ``grown``, that column tells the shard after one more of mean weight is
    added. Rows with equal keys share a shard; null is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    key_columns = [F.col(k) for k in keys]
    weight_of = F.array(*[F.lit(float(w)) for w in weights])
    draws = F.transform(
        weight_of, lambda w, i: F.struct(shard_score(key_columns, i, w).alias("score"), i.alias("shard"))
    )
    best = docs.withColumn("_best", F.array_max(draws))
    if grown is not None:
        count, mean = len(weights), sum(weights) / len(weights)
        newcomer = shard_score(key_columns, F.lit(count), F.lit(mean))
        moved = newcomer > F.col("_best.score")
        best = best.withColumn(grown, F.when(moved, F.lit(count)).otherwise(F.col("_best.shard")))
    return best.withColumn(shard, F.col("_best.shard")).drop("_best")


def shard_manifest(docs: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each document goes among equal shards: its shard, its slot there, and what to check it by.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. A
    document's size is its text in UTF-8 plus 16 bytes; a null text counts as
    empty. Slots number a shard's documents from 0 without gaps. Only these
    few values are shuffled, never the texts.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    narrow = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(narrow, ["doc_id"], [1.0] * shards, grown="grown_shard")
    return number_within(tag_rows(placed), "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("bigint").alias("slot"), "grown_shard"
    )
