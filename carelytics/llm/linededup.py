"""Removing lines that repeat, exactly or within a few edits, anywhere in a corpus.

A line cut into one more segment than the edit threshold shares at least one
whole segment with any line within the threshold. Each distinct line is
indexed by its segments and looks for the segments that lines of its length,
or a little shorter, would have, at the few places where edits can have moved
them. The pairs that meet are compared by a banded bit-parallel edit distance.
Lines with a segment that many lines share, such as numbered templates, are not
paired with all of these: each finds the earliest line it repeats by itself.
Short lines, of which a few edits would make another statement, repeat only
what they equal, so they are found by their digest alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelytics.llm.nearlines import earliest_near_lines
from carelytics.llm.text import IS_WORD_BYTE, Words, mix64, slices
from carelytics.session import Intermediates

_ROW = ["doc_id", "digest"]
# Up to so many lines of one segment are compared in all their pairs.
_CROWD = 32
_PARITY_BIT = (np.uint64(1) << (mix64(np.arange(1, 257, dtype=np.uint64)) % np.uint64(64))).astype(np.uint64)


def edit_distance_within(a: bytes, b: bytes, limit: int) -> int | None:
    """Edit distance of two byte strings, or None if it is above ``limit``.

    Bit ``limit + d`` of ``reached[e]`` says that with e edits the first i bytes
    of b can be made from the first i + d of a; only these diagonals matter.
    """
    same = len(commonprefix([a, b]))
    a, b = a[same:], b[same:]
    if abs(len(a) - len(b)) > limit:
        return None
    band = (1 << (2 * limit + 1)) - 1
    reached = [(1 << (limit + e + 1)) - (1 << limit) for e in range(limit + 1)]
    for i, byte in enumerate(b):
        equal = 0
        for d in range(-limit, limit + 1):
            if 0 <= i + d < len(a) and a[i + d] == byte:
                equal |= 1 << (limit + d)
        before, reached = reached, [reached[0] & equal]
        for e in range(1, limit + 1):
            step = (before[e] & equal) | before[e - 1] | (before[e - 1] >> 1) | (reached[e - 1] << 1)
            reached.append(step & band)
        if not reached[limit]:
            return None
    end = 1 << (limit + len(a) - len(b))
    return next((e for e in range(limit + 1) if reached[e] & end), None)


def segment_keys(texts: Words, starts: np.ndarray, ends: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each line's own segments, and of the substrings where a line at most ``limit`` shorter may have its own."""
    length, count = ends - starts, limit + 1
    spans, own = [], []
    for shorter in range(limit + 1):
        other = length - shorter
        small, longer = other // count, other % count
        for i in range(count):
            # The last ``longer`` segments have one byte more.
            extra = np.maximum(i - (count - longer), 0)
            at, size = i * small + extra, small + (i >= count - longer)
            salt = mix64((other * count + i).astype(np.uint64))
            lowest, highest = max(-i, shorter - (limit - i)), min(i, shorter + (limit - i))
            for shift in range(lowest, highest + 1):
                spans.append((starts + at + shift, starts + at + shift + size, salt))
                own.append(shorter == shift == 0)
    # All spans are hashed at once, as each call goes through the whole texts.
    begins, stops, salts = (np.stack(x, axis=1) for x in zip(*spans))
    keys = mix64(texts.span_hashes(begins.ravel(), stops.ravel()) ^ salts.ravel()).view(np.int64).reshape(salts.shape)
    return keys[:, own], keys[:, np.logical_not(own)]


def _lines_of(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts of ``part``, and each line's first and past-the-end byte, row and number within its text."""
    texts = Words(part.column("text"), fold_case=False)
    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.sort(np.concatenate([texts.text_starts, breaks + 1]))
    ends = np.sort(np.concatenate([texts.text_starts + texts.text_lengths, breaks]))
    row = np.searchsorted(texts.text_starts, starts, side="right") - 1
    return texts, starts, ends, row, np.arange(len(starts)) - np.searchsorted(row, row)


def _line_reader(min_bytes: int):
    """Digest and place of every line that is not blank, or at least ``min_bytes`` long."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, starts, ends, row, number = _lines_of(part)
                filled = np.concatenate(([0], np.cumsum(IS_WORD_BYTE[texts.data])))
                used = np.flatnonzero((ends - starts >= min_bytes) | (filled[ends] > filled[starts]))
                rows = pa.array(row[used])
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id").take(rows),
                        "digest": part.column("digest").take(rows),
                        "number": pa.array(number[used], pa.int32()),
                        "line": pa.array(texts.span_hashes(starts[used], ends[used]).view(np.int64)),
                    }
                )

    return read


def _segment_reader(limit: int, min_bytes: int):
    """Digest, byte parities and segment keys of every long line, once for each slice of the texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, starts, ends, _, _ = _lines_of(part)
                long = np.flatnonzero(ends - starts >= min_bytes)
                line, first = np.unique(texts.span_hashes(starts[long], ends[long]), return_index=True)
                starts, ends = starts[long[first]], ends[long[first]]
                odd = np.concatenate(([np.uint64(0)], np.bitwise_xor.accumulate(_PARITY_BIT[texts.data])))
                lists = []
                for keys in segment_keys(texts, starts, ends, limit):
                    offsets = np.arange(len(line) + 1, dtype=np.int32) * np.int32(keys.shape[1])
                    lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(keys).ravel())))
                columns = [pa.array(line.view(np.int64)), pa.array((odd[ends] ^ odd[starts]).view(np.int64)), *lists]
                yield pa.record_batch(columns, ["line", "parity", "own", "probes"])

    return read


def _line_pairs(texts: DataFrame, limit: int, min_bytes: int, tables: Intermediates, passes: int = 4) -> DataFrame:
    """``a, b``: distinct long lines that share a segment where ``limit`` edits would leave one.

    A line that meets a segment of more than ``_CROWD`` lines is paired with
    itself instead, if ``limit`` is two. The segments are matched in ``passes`` parts by their hash, so that the
    disk holds the shuffled keys of one part at a time.
    """
    schema = "line bigint, parity bigint, own array<bigint>, probes array<bigint>"
    distinct = tables.store(
        texts.select("text").mapInArrow(_segment_reader(limit, min_bytes), schema).dropDuplicates(["line"]), "distinct-lines"
    )
    # An edit changes the parity of at most two byte values' counts.
    close = F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b"))) <= 2 * limit
    found = []
    for part in range(passes):
        here = F.pmod("key", F.lit(passes)) == part
        index = distinct.select(F.col("line").alias("a"), F.col("parity").alias("parity_a"), F.explode("own").alias("key"))
        index = index.where(here).withColumn("crowded", F.lit(False))
        if limit == 2:
            # No more lines of a segment than tell whether it is crowded are shuffled.
            few = index.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("a"))).where(F.col("place") <= _CROWD + 1)
            few = few.withColumn("crowded", F.max("place").over(Window.partitionBy("key")) > _CROWD)
            index = few.where("not crowded or place = 1").drop("place")
        probe = distinct.select(
            F.col("line").alias("b"), F.col("parity").alias("parity_b"), F.explode(F.concat("own", "probes")).alias("key")
        )
        pairs = index.join(probe.where(here), "key").where(F.col("crowded") | (close & (F.col("a") != F.col("b"))))
        pairs = pairs.select(F.when(F.col("crowded"), F.col("b")).otherwise(F.col("a")).alias("a"), "b")
        found.append(tables.store(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs"))
    tables.drop(distinct)
    every = tables.store(reduce(DataFrame.unionByName, found).distinct(), "line-pairs")
    tables.drop(*found)
    return every


def _distances(limit: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist())
            found = pa.array([edit_distance_within(a.encode(), b.encode(), limit) for a, b in texts], pa.int32())
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "distance": found})

    return compare


def repeated_lines(
    docs: DataFrame,
    limit: int = 2,
    min_bytes: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
    tables: Intermediates | None = None,
) -> DataFrame:
    """Every line that an earlier one repeats: ``doc_id, digest, number, first_doc_id, first_number, distance``.

    Lines are what stands between line feeds, numbered from 0, and are ordered
    by document id and number. A line repeats an earlier one if they are equal
    or at most ``limit`` edits of UTF-8 bytes apart. Lines under ``min_bytes``
    repeat only equal ones, and blank ones among them, which separate
    paragraphs, are left alone. ``digest`` is xxhash64 of the text: rows with
    equal id and text count as one document. Null texts have no lines.
    The result reads stored tables, which ``tables`` can delete later on.
    """
    tables = tables or Intermediates()
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("digest"), F.col(text_column).alias("text")
    )
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, digest bigint, number int, line bigint"
    lines = tables.store(texts.mapInArrow(_line_reader(min_bytes), schema), "lines")
    place = F.struct("doc_id", "digest", "number")
    firsts = tables.store(lines.groupBy("line").agg(F.min(place).alias("first")), "first-lines")
    pairs = _line_pairs(texts, limit, min_bytes, tables)
    wanted = tables.store(
        pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(firsts, "line").select("line", "first.*"), "lines-to-compare"
    )
    holders = wanted.select(*_ROW).distinct()
    same = texts["doc_id"].eqNullSafe(holders["doc_id"]) & (texts["digest"] == holders["digest"])
    contents = (
        texts.join(holders, same, "left_semi")
        .dropDuplicates(_ROW)
        .select(*_ROW, F.posexplode(F.split("text", "\n")).alias("number", "content"))
    )
    here = (
        contents["doc_id"].eqNullSafe(wanted["doc_id"])
        & (contents["digest"] == wanted["digest"])
        & (contents["number"] == wanted["number"])
    )
    contents = tables.store(contents.join(wanted, here).select("line", "content"), "line-texts")
    crowd = pairs.where("a = b").select(F.col("a").alias("line"))
    pairs = pairs.where("a <> b")
    if not crowd.isEmpty():
        crowd = contents.join(crowd, "line", "left_semi").join(firsts, "line")
        pairs = pairs.unionByName(earliest_near_lines(crowd, tables))
    compared = (
        pairs.join(contents.select(F.col("line").alias("a"), F.col("content").alias("text_a")), "a")
        .join(contents.select(F.col("line").alias("b"), F.col("content").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_distances(limit), "a bigint, b bigint, distance int")
        .where("distance is not null")
    )
    near = tables.store(compared, "near-lines")
    both = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance"))
    earliest = (
        both.join(firsts.withColumnRenamed("line", "b"), "b")
        .groupBy(F.col("a").alias("line"))
        .agg(F.min(F.struct("first", "distance")).alias("near"))
    )
    targets = tables.store(
        firsts.join(earliest, "line", "left").select(
            "line",
            F.when(F.col("near.first") < F.col("first"), F.col("near")).otherwise(
                F.struct("first", F.lit(0).alias("distance"))
            ).alias("target"),
        ),
        "line-targets",
    )
    tables.keep_only(lines, targets)
    return (
        lines.select("doc_id", "digest", "number", "line")
        .join(targets, "line")
        .where(~place.eqNullSafe(F.col("target.first")))
        .select(
            "doc_id",
            "digest",
            "number",
            F.col("target.first.doc_id").alias("first_doc_id"),
            F.col("target.first.number").alias("first_number"),
            "target.distance",
        )
    )


def drop_repeated_lines(
    docs: DataFrame, limit: int = 2, min_bytes: int = 32, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` without the lines that repeated_lines finds, plus ``lines_dropped`` and ``copied_from``.

    ``copied_from`` lists the ids of the documents that hold the lines' first
    occurrences. Columns of these two names that ``docs`` has already are
    replaced. All other columns and texts stay as they are.
    """
    docs, tables = docs.drop("lines_dropped", "copied_from"), Intermediates()
    repeats = repeated_lines(docs, limit, min_bytes, id_column, text_column, tables)
    by_document = tables.store(
        repeats.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).agg(
            F.collect_set("number").alias("_dropped"), F.sort_array(F.collect_set("first_doc_id")).alias("copied_from")
        ),
        "dropped-lines",
    )
    tables.keep_only(by_document)
    same = docs[id_column].eqNullSafe(by_document["_id"]) & (F.xxhash64(docs[text_column]) == by_document["_digest"])
    joined = docs.join(by_document, same, "left")

    def without_dropped(lines: F.Column) -> F.Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # The array of one element has the text split once, not again for each line.
    left = F.transform(F.array(F.split(text_column, "\n")), without_dropped)[0]
    text = F.when(F.col("_dropped").isNull(), F.col(text_column)).otherwise(left)
    return joined.select(
        *[text.alias(c) if c == text_column else docs[c] for c in docs.columns],
        F.coalesce(F.size("_dropped"), F.lit(0)).alias("lines_dropped"),
        F.coalesce("copied_from", F.array().cast(by_document.schema["copied_from"].dataType)).alias("copied_from"),
    )
