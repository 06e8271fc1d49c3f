"""From raw documents to packed training sequences, one stage after the other.

Each stage reads what its predecessor kept, as a Parquet table, so a failed
run can be looked at or taken up at any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.llm import decontamination, jobs, linededup, neardup, packing, toxicity
from carelytics.session import Intermediates, store


def _with_content(docs: DataFrame) -> DataFrame:
    """``docs`` with the digest of each text as ``_content``: what is decided by text alone holds for all its copies."""
    return docs.withColumn("_content", F.sha2("text", 256))


def _without(docs: DataFrame, contents: DataFrame) -> DataFrame:
    """The documents, copies and those without an id included, whose text's digest is not in ``contents``."""
    rejected = store(contents.toDF("_content").distinct(), "rejected")
    return _with_content(docs).join(rejected, "_content", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that have a toxic span."""
    scores = toxicity.score_toxicity(_with_content(docs), jobs.toxicity_model(spark, docs, folder), id_column="_content")
    return _without(docs, scores.where("score >= 0.5").select("doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without repeated lines; a document of which no text remains is dropped, one that had none stays."""
    # Under other names, so that no column of the documents meets one that tells what was dropped.
    own = docs.select(*[F.col(f"`{c}`").alias(f"own_{c}") for c in docs.columns])
    left = linededup.drop_repeated_lines(own, id_column="own_doc_id", text_column="own_text")
    left = left.where((F.col("lines_dropped") == 0) | F.col("own_text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("lines_dropped") > 0, F.length("own_text")).otherwise(F.col("own_n_chars"))
        left = left.withColumn("own_n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return left.select(*[F.col(f"`own_{c}`").alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of similar documents, that with the smallest id, and one of equal rows without words."""
    # Named by its content, a row is found again without a stored copy of all texts.
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = neardup.near_duplicates(rows, id_column="_row").withColumnRenamed("doc_id", "_row").distinct()
    wordless = F.col("n_shingles") == 0
    group = F.when(wordless, F.col("_row")).otherwise(F.col("component_id"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row", "copies")
    members = rows.groupBy("_row", "doc_id").agg(F.count(F.lit(1)).alias("copies")).join(groups, "_row")
    firsts = members.groupBy(wordless.alias("wordless"), group.alias("group")).agg(F.min(place).alias("first"))
    kept = store(firsts.select("first._row", "first.copies"), "kept-rows")
    left = rows.join(kept, "_row", "left_semi")
    if not kept.where("copies > 1").isEmpty():
        left = left.dropDuplicates(["_row"])
    return left.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that hold benchmark passages."""
    found = decontamination.find_contamination(_with_content(docs), jobs.read_table(spark, folder, "benchmark"), id_column="_content")
    return _without(docs, found.where("contaminated").select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each piece of each document in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``.

    Each stage's result is stored in the shared checkpoint folder and deleted
    once the next one is; what a failed run has stored stays.
    """
    docs, tables = jobs.read_table(spark, folder, "documents"), Intermediates()
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, folder), name)
        tables.keep_only(docs)
    return docs
