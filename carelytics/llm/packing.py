"""Packing tokenized documents into fixed-length training sequences with almost no padding.

Only the histogram of piece lengths reaches the driver, and it has at most as
many rows as a sequence has tokens, however large the corpus. The plan made
from it says how many sequences hold which lengths; Spark then deals the
pieces of each length to their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.llm.numbering import number_within, tag_rows
from carelytics.llm.text import slices
from carelytics.llm.tokens import encoder


class _Gaps:
    """How many pieces of each length are left, and which one, two or three of them fill a gap exactly."""

    def __init__(self, counts: np.ndarray):
        self.left = counts

    def single(self, gap: int) -> list[int] | None:
        return [gap] if self.left[gap] > 0 else None

    def pair(self, gap: int) -> list[int] | None:
        """Two lengths that sum to the gap, the longer as long as possible."""
        low = self.left[1 : gap // 2 + 1]
        high = self.left[gap - 1 : gap - len(low) - 1 : -1]
        fits = (low > 0) & (high > 0)
        if gap % 2 == 0 and len(fits):
            fits[-1] = self.left[gap // 2] > 1
        if not fits.any():
            return None
        short = int(fits.argmax()) + 1
        return [gap - short, short]

    def triple(self, gap: int) -> list[int] | None:
        """Three lengths that sum to the gap, the longest as long as possible."""
        for longest in np.flatnonzero(self.left[: gap - 1])[::-1]:
            if 3 * longest < gap:
                return None
            self.left[longest] -= 1
            rest = self.pair(int(gap - longest))
            self.left[longest] += 1
            if rest:
                return [int(longest), *rest]
        return None

    def fill(self, gap: int) -> list[int] | None:
        return self.single(gap) or self.pair(gap) or self.triple(gap)

    def best_fit(self, gap: int) -> int:
        """The longest length left that fits, or 0."""
        fits = np.flatnonzero(self.left[: gap + 1])
        return int(fits[-1]) if len(fits) else 0


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length in sequences of ``capacity`` tokens.

    The longest piece left opens a sequence. If one, two or three of the
    others fill the gap exactly, they complete it; else the longest that fits
    goes in and the rest of the gap is tried again. The same combination is
    used as often as its lengths last, so the plan stays short.

    Each row is ``length, first rank, first sequence, copies per sequence,
    offset``: pieces of that length from that rank on go there, in turn.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    taken = np.zeros_like(left)
    gaps, places, sequence = _Gaps(left), [], 0
    while longest := gaps.best_fit(capacity):
        content = {longest: 1}
        left[longest] -= 1
        gap = capacity - longest
        while gap:
            exact = gaps.fill(gap)
            length = gaps.best_fit(gap) if exact is None else 0
            if exact is None and not length:
                break
            # While nothing fills the gap exactly, take one piece and look again.
            for item in exact or [length]:
                content[item] = content.get(item, 0) + 1
                left[item] -= 1
                gap -= item
        times = 1 + min(int(left[item]) // n for item, n in content.items())
        offset = 0
        for item, n in content.items():
            places.append((item, taken[item], sequence, n, offset))
            taken[item] += n * times
            left[item] -= n * (times - 1)
            offset += item * n
        sequence += times
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 5)


def _cutter(tokenizer_file: str, capacity: int, end_id: int, keep_ids: bool):
    end = np.array([end_id], dtype=np.uint32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = encode(text or "") + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = np.frombuffer(ids[at : at + 4 * capacity], dtype=np.uint32).astype("<u4")
                        crc = zlib.crc32(own.tobytes())
                        rows.append((doc_id, piece, at // 4, len(own), crc, *([own.astype("i4")] if keep_ids else [])))
                columns = list(zip(*rows))
                kinds = [part.column("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.record_batch({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})

    return cut


def _placer(plan: np.ndarray):
    shift = np.int64(44)
    keys = (plan[:, 0] << shift) | plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, (length << shift) | rank, side="right") - 1
            _, first, sequence, copies, offset = plan[at].T
            turn = rank - first
            kept = {n: batch.column(n) for n in batch.schema.names if n != "_rank"}
            yield pa.record_batch(
                kept | {"sequence_id": pa.array(sequence + turn // copies), "offset": pa.array(offset + turn % copies * length)}
            )

    return place


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    keep_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and then ``end_id``; a null text is empty.
    Only documents longer than ``capacity`` are cut, into pieces of that many
    tokens and a shorter last one. ``start`` counts the document's ids before
    the piece, ``offset`` the sequence's. With ``keep_ids`` the column ``ids``
    holds the piece's token ids.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    pieces = tag_rows(texts.mapInArrow(_cutter(tokenizer_file, capacity, end_id, keep_ids), schema))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    ranked = number_within(pieces, "length", "_rank")
    return ranked.mapInArrow(_placer(plan), f"{schema}, sequence_id bigint, offset bigint")
