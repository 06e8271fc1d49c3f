"""The earliest line within two edits of each line, for many similar lines, without comparing them in pairs.

Where two lines part, read from the front, stands their first edit, and where
they part, read from the back, their last. Of the lines that agree up to such a
fork, most go on in the usual way. A line that doesn't is written anew with the
edits that could lead it there, or with a wildcard to meet others that leave the
usual way too. Two lines are within two edits if some of their versions are
equal, so the earliest one is a minimum over equal versions. A line leaves the
usual way at most about twice the logarithm of the number of lines often, as at
least half of the lines are left behind every time; that bounds its versions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelytics.llm.text import Words, mix64, shift, slices
from carelytics.session import Intermediates

_END = 256
_WILDCARD = np.uint64(0xA24BAED4963EE407)
_FROM_BACK = np.uint64(0x9FB21C651E98DF25)
_PART_BYTES = 1 << 16

# Kinds of edits: one that leads to the usual way, a wildcard, and two at one place.
_TO_USUAL, _TO_ANY, _DOUBLE = range(3)


def _byte_at(texts: Words, row: np.ndarray, place: np.ndarray, back: bool) -> np.ndarray:
    """The byte at ``place`` of each row's text, counted from its back or front, or the mark for its end."""
    length = texts.text_lengths[row]
    at = texts.text_starts[row] + (length - 1 - place if back else place)
    inside = place < length
    found = np.full(len(row), _END, dtype=np.int64)
    found[inside] = texts.data[at[inside]]
    return found


def _read_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each beginning and end of each line its hash, its length (ends: -1 - length) and the two bytes that go on from it."""
    for batch in batches:
        for part in slices(batch, "content", _PART_BYTES):
            texts = Words(part.column("content"), fold_case=False)
            sizes = texts.text_lengths + 1
            row = np.repeat(np.arange(texts.rows), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            start = texts.text_starts[row]
            end = start + texts.text_lengths[row]
            for back in (False, True):
                key = texts.span_hashes(end - place, end) ^ _FROM_BACK if back else texts.span_hashes(start, start + place)
                way = _byte_at(texts, row, place, back) * (_END + 1) + _byte_at(texts, row, place + 1, back)
                yield pa.record_batch(
                    {
                        "line": part.column("line").take(pa.array(row)),
                        "place": pa.array(-1 - place if back else place, pa.int32()),
                        "key": pa.array(key.view(np.int64)),
                        "way": pa.array(way, pa.int32()),
                    }
                )


def _edits(texts: Words, row: np.ndarray, place: np.ndarray, usual: np.ndarray, back: bool) -> np.ndarray:
    """Edits of lines at their forks: row, place, bytes cut, bytes added, the polynomial of these, and kind."""
    first, second = usual // (_END + 1), usual % (_END + 1)
    rest = texts.text_lengths[row] - place
    leaves = _byte_at(texts, row, place, back) != first
    codes = [texts.codes(np.minimum(x, _END - 1)) for x in (first, second)]
    wildcard, nothing = np.full(len(row), _WILDCARD), np.zeros(len(row), dtype=np.uint64)
    goes_on = leaves & (first < _END)
    choices = [
        (goes_on & (rest >= 1), 1, 1, codes[0], _TO_USUAL),
        (goes_on, 0, 1, codes[0], _TO_USUAL),
        (leaves & (rest >= 1), 1, 0, nothing, _TO_USUAL),
        (leaves, 0, 1, wildcard, _TO_ANY),
        (leaves & (rest >= 1), 1, 1, wildcard, _TO_ANY),
    ]
    if not back:
        both = codes[0] + shift(codes[1], np.ones(len(row), dtype=np.int64))
        choices += [(rest >= 2, 2, 0, nothing, _DOUBLE), (goes_on & (second < _END), 0, 2, both, _DOUBLE)]
    found = []
    for where, cut, added, value, kind in choices:
        n = np.count_nonzero(where)
        same = [np.full(n, x, dtype=np.int64) for x in (cut, added, kind)]
        found.append(np.stack([row[where], place[where], same[0], same[1], value[where].view(np.int64), same[2]], axis=1))
    every = np.concatenate(found)
    return every[np.argsort(every[:, 0], kind="stable")]


def _version_hashes(texts: Words, front: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Hash of each line with an edit of ``front`` and one of ``back``."""
    row, place, cut, added, value, _ = front.T
    _, back_place, back_cut, back_added, back_value, _ = back.T
    start = texts.text_starts[row]
    end = start + texts.text_lengths[row]
    middle, stop = start + place + cut, end - back_place - back_cut
    joined = back_value.view(np.uint64) + shift(texts.span_sums(end - back_place, end), back_added)
    joined = texts.span_sums(middle, stop) + shift(joined, stop - middle)
    joined = value.view(np.uint64) + shift(joined, added)
    joined = texts.span_sums(start, start + place) + shift(joined, place)
    return mix64(joined + (place + added + stop - middle + back_added + back_place).astype(np.uint64))


def _versions(texts: Words, front: np.ndarray, back: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Row and key of every version of every line, and its side: versions of one key and different sides are two edits apart."""

    def keyed(pair: int, ours: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        salt = mix64(np.array([pair + 1], dtype=np.uint64))
        return ours[:, 0], mix64(_version_hashes(texts, ours, theirs) ^ salt)

    def plain(row: np.ndarray) -> np.ndarray:
        none = np.zeros((len(row), 6), dtype=np.int64)
        none[:, 0] = row
        return none

    lines = plain(np.arange(texts.rows))
    usual, wild, double = (front[front[:, 5] == kind] for kind in (_TO_USUAL, _TO_ANY, _DOUBLE))
    back_usual, back_wild = (back[back[:, 5] == kind] for kind in (_TO_USUAL, _TO_ANY))

    def crossed(ours: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every edit of ``ours`` with every one of ``theirs`` of the same line that stands behind it."""
        counts = np.bincount(theirs[:, 0], minlength=texts.rows)
        times = counts[ours[:, 0]]
        one = np.repeat(np.arange(len(ours)), times)
        other = np.arange(len(one)) - np.repeat(np.cumsum(times) - times, times)
        other += (np.cumsum(counts) - counts)[ours[one, 0]]
        ours, theirs = ours[one], theirs[other]
        fits = ours[:, 1] + ours[:, 2] + theirs[:, 1] + theirs[:, 2] <= texts.text_lengths[ours[:, 0]]
        return ours[fits], theirs[fits]

    # Both edits are made by one of the two lines, or one by each of them.
    yield *keyed(0, lines, lines * 0), False
    yield *keyed(0, usual, usual * 0), True
    yield *keyed(0, double, double * 0), True
    yield *keyed(0, *crossed(usual, back_usual)), True
    yield *keyed(1, usual, usual * 0), True
    yield *keyed(1, plain(back_usual[:, 0]), back_usual), False
    # Both lines leave the usual way at the first edit, at the last, or at both.
    for side in (False, True):
        yield *keyed(2, wild, wild * 0), side
    yield *keyed(2, *crossed(wild, back_usual)), True
    yield *keyed(3, plain(back_wild[:, 0]), back_wild), False
    yield *keyed(3, *crossed(usual, back_wild)), True
    for side in (False, True):
        yield *keyed(4, *crossed(wild, back_wild)), side


def _read_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "content", _PART_BYTES):
            texts = Words(part.column("content"), fold_case=False)
            forks = part.column("forks")
            row = np.repeat(np.arange(texts.rows), forks.value_lengths().to_numpy(zero_copy_only=False))
            place, usual = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in forks.flatten().flatten())
            front = place >= 0
            edits = (
                _edits(texts, row[front], place[front], usual[front], False),
                _edits(texts, row[~front], -1 - place[~front], usual[~front], True),
            )
            for rows, keys, side in _versions(texts, *edits):
                rows = pa.array(rows)
                yield pa.record_batch(
                    {
                        "key": pa.array(keys.view(np.int64)),
                        "side": pa.array(np.full(len(keys), side)),
                        "line": part.column("line").take(rows),
                        "first": part.column("first").take(rows),
                    }
                )


def earliest_near_lines(lines: DataFrame, tables: Intermediates) -> DataFrame:
    """``a, b``: for each line b that is within two edits of an earlier one, the earliest such line a.

    ``lines`` has distinct lines as ``line``, their hash, ``content`` and
    ``first``, by which they are ordered.
    """
    ways = lines.select("line", "content").mapInArrow(_read_ways, "line bigint, place int, key bigint, way int")
    usual = (
        ways.groupBy("key", "way")
        .agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("key")
        .agg(F.max(F.struct("lines", "way")).alias("most"), F.count(F.lit(1)).alias("ways"))
        .where("ways > 1")
    )
    usual = tables.store(usual.select("key", F.col("most.way").alias("usual")), "usual-ways")
    forks = ways.join(usual, "key").where("way <> usual").groupBy("line").agg(F.collect_list(F.struct("place", "usual")).alias("forks"))
    none = F.array().cast("array<struct<place:int,usual:int>>")
    first = lines.schema["first"].dataType.simpleString()
    versions = (
        lines.join(forks, "line", "left")
        .select("line", "first", "content", F.coalesce("forks", none).alias("forks"))
        .mapInArrow(_read_versions, f"key bigint, side boolean, line bigint, first {first}")
    )
    alike, one = Window.partitionBy("key"), F.struct("first", "line")
    other = F.when(F.col("side"), F.min(F.when(~F.col("side"), one)).over(alike)).otherwise(
        F.min(F.when(F.col("side"), one)).over(alike)
    )
    earlier = versions.withColumn("other", other).where(F.col("other.first") < F.col("first"))
    found = earlier.groupBy(F.col("line").alias("b")).agg(F.min("other").alias("other"))
    found = tables.store(found.select(F.col("other.line").alias("a"), "b"), "earliest-near-lines")
    tables.drop(usual)
    return found
