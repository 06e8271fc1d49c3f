"""Quality scores by a vote of the most similar labelled documents in a latent space.

A document's terms are what its characters look like (runs of three character
classes) and how often a word follows itself, so the space captures form
rather than topic or language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.llm.text import Words, slices

TERMS = 2048
_REPEAT = TERMS - 1

# Lower-case letters and non-ASCII bytes, capitals, digits; every other character is a class of its own.
_CLASS = np.arange(256, dtype=np.int64)
_CLASS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = ord("a")
_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_CLASS[ord("0") : ord("9") + 1] = ord("0")


def term_shares(column: pa.Array) -> np.ndarray:
    """Square roots of each term's share among the terms of each text; zeros for texts too short to have any."""
    words = Words(column)
    kinds = _CLASS[words.data]
    counts = np.zeros((words.rows, TERMS), dtype=np.float32)
    if len(kinds) > 2:
        codes = (kinds[:-2] * 16807 + kinds[1:-1] * 131 + kinds[2:]) * 2654435761 % 4294967296 % (TERMS - 1)
        row = np.repeat(np.arange(words.rows), words.text_lengths + 1)[: len(codes)]
        counts += np.bincount(row * TERMS + codes, minlength=counts.size).reshape(counts.shape)
    hashes = words.hashes
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1]))
    # A repeated word weighs as much as its characters do.
    counts[:, _REPEAT] = 6 * np.bincount(words.row[again], minlength=words.rows)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(TERMS + 1, dtype=np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            total[:TERMS] += (term_shares(part.column("text")) > 0).sum(axis=0)
            total[TERMS] += part.num_rows
    yield pa.record_batch({"term": pa.array(np.arange(TERMS + 1, dtype=np.int32)), "n": pa.array(total)})


@dataclass
class QualityModel:
    """Labelled documents as unit vectors in the latent space, and how to get there from term shares."""

    term_weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 25

    def place(self, column: pa.Array) -> np.ndarray:
        """Unit vectors of the texts; zeros for those without terms."""
        latent = (term_shares(column) * self.term_weights) @ self.basis
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, column: pa.Array) -> np.ndarray:
        """Mean label of the nearest labelled documents by exact cosine, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(column), 0.5)
        similarity = self.place(column) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(similarity, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(similarity, nearest, axis=1), 1e-6) ** 8
        return (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def fit(docs: DataFrame, table: pa.Table, dimensions: int = 48, text_column: str = "text") -> QualityModel:
    """A model from labelled texts (``text, label``); the terms' weights count all of ``docs``."""
    frequencies = (
        docs.select(F.col(text_column).alias("text")).mapInArrow(_document_frequencies, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    )
    n = np.zeros(TERMS + 1)
    for row in frequencies:
        n[row["term"]] = row["n"]
    weights = (np.log((1 + n[TERMS]) / (1 + n[:TERMS])) + 1).astype(np.float32)
    texts = table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string())
    parts = [term_shares(p.column("text")) for p in slices(pa.record_batch({"text": texts}), "text")]
    shares = np.concatenate(parts) * weights if parts else np.zeros((0, TERMS), dtype=np.float32)
    _, vectors = np.linalg.eigh(shares.T @ shares)
    model = QualityModel(weights, np.ascontiguousarray(vectors[:, -dimensions:], dtype=np.float32), None, None)
    latent = shares @ model.basis
    model.vectors = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    model.labels = table.column("label").to_numpy().astype(np.float32)
    return model


def _scorer(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = model.value.score(part.column("text")).astype(np.float64)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(np.clip(scores, 0, 1))})

    return score


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score``: share of good documents, 0 to 1, among those that look most like it. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scorer(shared), f"doc_id {kind}, score double")
