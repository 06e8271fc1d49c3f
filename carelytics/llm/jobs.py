"""The corpus jobs over the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.llm import alignment, decontamination, linededup, neardup, packing, quality_model, quality_rules, samples
from carelytics.llm import sharding, simhash, token_counts, toxicity, warc
from carelytics.session import checkpoint_root, scratch_path


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC records, then report what the archives hold."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path, captured="2026-05-31T00:00:00Z")
    records = warc.read_archives(spark, path, with_payload=False).where("problem is null")
    return records.select(
        warc.page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document among 40 equal shards."""
    return sharding.shard_manifest(read_table(spark, folder, "documents"), shards=40)


def filter_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and verdict of every document, its host's record included."""
    return quality_rules.judge_documents(read_table(spark, folder, "documents"))


def count_document_tokens(spark: SparkSession, folder: str, limit: int = 1024, cache: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds ``limit``.

    Counts are kept for later runs in the folder ``cache``, by default
    ``token-counts`` below the checkpoint root.
    """
    cache = cache or os.path.join(checkpoint_root(spark), "token-counts")
    counts = token_counts.count_tokens(
        read_table(spark, folder, "documents"), cache, tokenizer_path("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to, and whether it is the one kept."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and whether that contaminates it."""
    return decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def _bucket(buckets: int) -> F.Column:
    """Fixed split of the labelled documents by id; one bucket is held out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % F.lit(buckets)


def score_document_quality(spark: SparkSession, folder: str, per_class: int = 3000) -> DataFrame:
    """Quality score of every document, from up to ``per_class`` labelled documents of each class."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(_bucket(4) == 2, F.lit(False))
    sample = samples.labelled_sample(docs, labels.where(~held_out), "quality", per_class)
    scores = quality_model.score_quality(docs, quality_model.fit(docs, sample))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str, per_class: int = 1500) -> toxicity.ToxicityModel:
    """The toxicity model of a data folder, from up to ``per_class`` labelled documents of each class."""
    labels = read_table(spark, folder, "labels").where(_bucket(5) != 0)
    return toxicity.fit(samples.labelled_sample(docs, labels, "toxic", per_class))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document and the byte spans of its toxic words."""
    docs = read_table(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, docs, folder))
    held_out = F.coalesce(_bucket(5) == 0, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that earlier ones hold, and where those came from."""
    left = linededup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select(
        "doc_id",
        "lines_dropped",
        "copied_from",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("bytes_left"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )


def find_similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of documents with nearly the same one."""
    return simhash.simhash_duplicates(read_table(spark, folder, "documents"))


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and how usual their id pairs are."""
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    return alignment.align_tokenizers(read_table(spark, folder, "documents"), *files)
