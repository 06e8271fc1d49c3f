"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pa.Table:
    """``text, label`` of up to ``per_class`` distinct documents of each class, the same ones every time.

    The documents are chosen by a hash of their id among all labelled ones,
    before any text is read. Null labels and texts are left out.
    """
    chosen = None
    for value in (0, 1):
        own = labels.where(F.col(label) == value).select("doc_id", F.col(label).alias("label"))
        own = own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = own if chosen is None else chosen.unionByName(own)
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    table = texts.select("text", "label", F.xxhash64("text").alias("order")).toArrow()
    # Sorted, so that the fit does not depend on how the tasks finish.
    table = table.group_by("text").aggregate([("label", "min"), ("order", "min")]).sort_by("order_min")
    return table.select(["text", "label_min"]).rename_columns(["text", "label"]).combine_chunks()
