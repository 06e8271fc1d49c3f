"""Rule-based quality filter that also judges the hosts documents come from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.session import store
from carelytics.llm.text import IS_WORD_BYTE, Words, gram_hashes, mix64, slices

REPEAT_WINDOW = 8
_IS_SYMBOL = np.zeros(256, dtype=np.int64)
_IS_SYMBOL[list(b"#*$%&|<>")] = 1
# Bytes that start a character, in words only.
_WORD_CHARACTER = (IS_WORD_BYTE & ((np.arange(256) & 0xC0) != 0x80)).astype(np.int64)

# Each rule is true for a document that fails it.
RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "2 * n_symbols > n_words",
}
BASE_RULES = ["too_short", "repetitive"]


def _repeated(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which items equal another of the same row."""
    keys = hashes ^ mix64(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text: words, characters in words, symbols, lines seen before, and words in repeated windows."""
    words = Words(column, fold_case=False)
    starts, ends = words.text_starts, words.text_starts + words.text_lengths

    def per_text(weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(weights[words.data])))
        return sums[ends] - sums[starts]

    breaks = np.flatnonzero(words.data == 0x0A)
    line_starts = np.union1d(starts, breaks + 1)
    line_ends = np.union1d(ends, breaks)
    line_starts = line_starts[: len(line_ends)]
    words_before = np.searchsorted(words.starts, np.stack([line_starts, line_ends]))
    full = words_before[1] > words_before[0]
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_rows = np.searchsorted(starts, line_starts, side="right") - 1
    line_keys = words.span_hashes(line_starts, line_ends) ^ mix64(line_rows.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(line_keys, return_index=True)
    later = np.ones(len(line_keys), dtype=bool)
    later[first] = False

    grams, at = gram_hashes(words.hashes, words.row, REPEAT_WINDOW)
    hit = at[_repeated(words.row[at], grams)]
    cover = np.zeros(len(words.row) + 1, dtype=np.int64)
    np.add.at(cover, hit, 1)
    np.add.at(cover, hit + REPEAT_WINDOW, -1)
    inside = np.cumsum(cover[:-1]) > 0
    return {
        "n_words": words.counts,
        "word_chars": per_text(_WORD_CHARACTER),
        "n_symbols": per_text(_IS_SYMBOL),
        "n_dup_lines": np.bincount(line_rows[later], minlength=words.rows),
        "n_repeat_words": np.bincount(words.row[inside], minlength=words.rows),
    }


def _measurer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            counts = {n: pa.array(v, pa.int64()) for n, v in measure(part.column("text")).items()}
            yield pa.record_batch({"doc_id": part.column("doc_id"), "host": part.column("host")} | counts)


def host_verdicts(measured: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """``host, host_passes``: whether no rule fails for too large a share of a host's documents.

    Each host's failure rate is shrunk towards the rate of all hosts by a beta
    prior, fitted to the mean and spread of the hosts' rates. A host with few
    documents is thus judged mostly by the prior, a large one by its own record.
    """
    rules = list(RULES)
    hosts = store(
        measured.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.expr(RULES[r]).cast("bigint")).alias(r) for r in rules]),
        "hosts",
    )
    spread = hosts.agg(
        *[F.avg(F.col(r) / F.col("n")).alias(f"{r}_mean") for r in rules],
        *[F.var_pop(F.col(r) / F.col("n")).alias(f"{r}_var") for r in rules],
    ).first()
    passes = F.lit(True)
    for rule in rules:
        mean = min(max(spread[f"{rule}_mean"] or 0.0, 1e-3), 1 - 1e-3)
        variance = max(spread[f"{rule}_var"] or 0.0, 1e-6)
        strength = max(mean * (1 - mean) / variance - 1, 1.0)
        rate = (F.col(rule) + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))
        passes = passes & (rate <= max_failure_rate)
    return hosts.select("host", passes.alias("host_passes"))


def judge_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source"
) -> DataFrame:
    """Measures of every document, whether it fails the base rules, and whether it is kept.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``. A document is kept if it passes the
    base rules and its host passes host_verdicts; one without a host is judged
    by the base rules alone. A null text has no words.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"), F.col(text_column).alias("text")
    )
    schema = texts.drop("text").schema
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
        schema = schema.add(name, "long")
    measured = store(texts.mapInArrow(_measurer, schema), "measures")
    verdicts = store(host_verdicts(measured), "host-verdicts")
    failed = F.lit(False)
    for rule in BASE_RULES:
        failed = failed | F.expr(RULES[rule])
    return (
        measured.join(verdicts, "host", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("host_passes"), F.lit(True)))
        .drop("host", "host_passes")
    )
