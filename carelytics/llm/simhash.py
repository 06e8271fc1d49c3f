"""Near-duplicate documents by SimHash fingerprints, found with pigeonring filtering.

Each bit of a document's 64-bit fingerprint is the majority of that bit over
the hashes of its word shingles, so similar texts differ in few bits. The bits
are cut into a ring of segments. If two fingerprints differ in at most d bits
over m segments, then from some segment on, every chain of k segments differs
in at most k * d / m bits. The first segments of such a chain allow no
difference at all: they are the key under which candidates meet, and the
longer chains discard most of them before all bits are compared.

Documents with equal fingerprints are handled as one. Where very many
different fingerprints meet under one key, as around a text with thousands of
edited copies, they are not paired: two fingerprints within two bits have a
common neighbour within one, so each is linked to the smallest document around
each of its neighbours, which takes as many rows as there are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carelytics.operators.graph import connected_components
from carelytics.session import Intermediates

SHINGLE = 3
SEED = 42
BITS = 64
SEGMENTS = 5
DISTANCE = 2
# Fingerprints under one key up to which all of them are paired.
MOST_PAIRED = 32

_BIT_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None) -> int:
    """64-bit fingerprint of a text; 0 for one without words.

    Words are runs without ASCII white space, A-Z count as a-z, and every
    shingle counts as often as it occurs. A text of fewer words than a
    shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: -SHINGLE] + 1).tolist()]
    hashes = [xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends[min(SHINGLE, len(words)) - 1 :].tolist())]
    each_byte = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + _BYTE_PLACE
    counts = np.bincount(each_byte.ravel(), minlength=2048).reshape(8, 256) @ _BIT_OF_BYTE
    majority = np.packbits((2 * counts > len(hashes)).ravel(), bitorder="little")
    return int(majority.view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64).view(np.int64)
        yield pa.record_batch([batch.column("doc_id"), pa.array(found)], ["doc_id", "bits"])


def _segment_masks() -> list[int]:
    edges = [round(BITS * i / SEGMENTS) for i in range(SEGMENTS + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def _chain_masks(length: int) -> Column:
    """For each segment, the bits of the chain of ``length`` segments that starts there."""
    masks = _segment_masks()
    chains = [sum(masks[(start + i) % SEGMENTS] for i in range(length)) for start in range(SEGMENTS)]
    return F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in chains])


def _within_budgets(left: str, right: str, start: str) -> Column:
    """Whether every chain from ``start`` on stays within its share of the allowed differences."""
    different = F.col(left).bitwiseXOR(F.col(right))
    passed = F.lit(True)
    for length in range(1, SEGMENTS + 1):
        chain = different.bitwiseAND(F.get(_chain_masks(length), F.col(start)))
        passed = passed & (F.bit_count(chain) <= length * DISTANCE // SEGMENTS)
    return passed


def fingerprint_links(prints: DataFrame, tables: Intermediates) -> DataFrame:
    """``a, b``: ids that link all ``id, bits`` rows, of distinct bits, whose bits differ in at most two places."""
    exact = max(n for n in range(1, SEGMENTS) if n * DISTANCE // SEGMENTS == 0)
    start = F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)))
    keyed = prints.select("id", "bits", start.alias("start")).withColumn(
        "key", F.col("bits").bitwiseAND(F.get(_chain_masks(exact), F.col("start")))
    )
    shared = keyed.groupBy("start", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = tables.store(keyed.join(tables.store(shared, "shared-keys"), ["start", "key"]), "key-members")

    few = members.where(F.col("n") <= MOST_PAIRED)
    left = few.select("start", "key", F.col("id").alias("a"), F.col("bits").alias("bits_a"))
    right = few.select("start", "key", F.col("id").alias("b"), F.col("bits").alias("bits_b"))
    paired = left.join(right, ["start", "key"]).where((F.col("bits_a") < F.col("bits_b")) & _within_budgets("bits_a", "bits_b", "start"))

    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << i if i < BITS - 1 else -(1 << i)) for i in range(BITS)])
    crowded = members.where(F.col("n") > MOST_PAIRED).select("id", "bits").distinct()
    around = crowded.select("id", F.explode(F.transform(flips, lambda flip: F.col("bits").bitwiseXOR(flip))).alias("near"))
    nearest = tables.store(around.groupBy("near").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1"), "neighbours")
    met = around.join(nearest, "near").select(F.col("id").alias("a"), "b").where("a <> b")
    return paired.select("a", "b").unionByName(met).distinct()


def simhash_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id``: groups of documents whose fingerprints differ in at most two bits.

    ``fingerprint`` has 16 hexadecimal digits, and ``component_id`` is the
    smallest id that a chain of links reaches. Null, empty and blank texts
    have the fingerprint zero and are linked like any other. Rows are judged
    by their text, so repeated rows share a group; a row without an id is in
    the group of its text, or in none (null) if no row with an id is. Other
    columns are not read.
    """
    tables = Intermediates()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    prints = tables.store(texts.mapInArrow(_fingerprints, f"doc_id {kind}, bits bigint"), "fingerprints")
    classes = tables.store(
        prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("id")), "fingerprint-classes"
    )
    links = tables.store(fingerprint_links(classes, tables), "fingerprint-links")
    # Rows that share an id but not a text are one node of the graph.
    components = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    placed = tables.store(
        classes.join(components, "id", "left").select(F.col("bits").alias("of"), F.coalesce("component", "id").alias("component_id")),
        "fingerprint-components",
    )
    tables.keep_only(prints, placed)
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return prints.join(placed, F.col("bits") == F.col("of"), "left").select(
        "doc_id", digits.alias("fingerprint"), "component_id"
    )
