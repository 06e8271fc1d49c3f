"""Near-duplicate documents by SetSketch registers over word shingles.

A document's sketch holds, for each of many hash functions, the smallest
value over its shingles on an exponential scale, truncated to 16 bits. The
sketch of a union is the register-wise maximum of two sketches, and two sets
agree in a register about as often as their Jaccard similarity says. Runs of
registers (bands) that agree bring candidates together; the likelihood of the
registers' order, given both set sizes, discards those certain to be below
the threshold; the full shingle sets decide the rest.

No group of similar documents is expanded into all its pairs. Documents with
equal sets are handled as one. A first pass links the members of every band,
in blocks of bounded size, along their most similar pairs. A second pass
compares all members that are then still in different components, so no link
that matters is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelytics.llm.text import Words, gram_hashes, mix64, slices
from carelytics.operators.graph import connected_components
from carelytics.session import Intermediates

SHINGLE = 5
BAND_REGISTERS = 5
BANDS = 51
REGISTERS = BAND_REGISTERS * BANDS
BASE = 1.001
BLOCK = 256
# Candidates are dropped only if their registers are exp(12) times likelier below the threshold than at it.
MAX_LOG_RATIO = 12.0

_RNG = np.random.default_rng(7)
_FLIPS = _RNG.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_FACTORS = _RNG.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of the texts, text by text, and how many each text has.

    A text of fewer words than a shingle has its whole word sequence as its only one.
    """
    words = Words(column)
    hashes = words.hashes
    found, at = gram_hashes(hashes, words.row, SHINGLE)
    rows, values = [words.row[at]], [found]
    for size in range(1, SHINGLE):
        own = np.flatnonzero(words.counts[words.row] == size)
        short, first = gram_hashes(hashes[own], words.row[own], size)
        rows.append(words.row[own][first])
        values.append(mix64(short + np.uint64(size)))
    row, value = np.concatenate(rows), np.concatenate(values)
    order = np.argsort(row, kind="stable")
    row, value = row[order], value[order]
    _, first = np.unique(value ^ mix64(row.astype(np.uint64) + np.uint64(1)), return_index=True)
    first.sort()
    return value[first], np.bincount(row[first], minlength=words.rows)


def registers_of(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sketch of each run of shingle hashes: the exponential scale of its smallest value per hash function."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    smallest = np.empty((REGISTERS, len(starts)), dtype=np.uint32)
    buffer = np.empty_like(short)
    for i in range(REGISTERS):
        np.bitwise_xor(short, _FLIPS[i], out=buffer)
        np.multiply(buffer, _FACTORS[i], out=buffer)
        np.minimum.reduceat(buffer, starts, out=smallest[i])
    exponential = -np.log1p(-(smallest.T + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _sketcher(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values, counts = shingle_sets(part.column("text"))
            full = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[full]
            set_hash = np.zeros((2, len(counts)), dtype=np.int64)
            sketches = [None] * len(counts)
            bands = [None] * len(counts)
            if len(full):
                set_hash[0, full] = np.add.reduceat(values, starts).view(np.int64)
                set_hash[1, full] = np.add.reduceat(mix64(values + np.uint64(1)), starts).view(np.int64)
                registers = registers_of(values, starts)
                keys = np.zeros((len(full), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(BAND_REGISTERS):
                    keys = mix64(keys * np.uint64(65537) + registers[:, i::BAND_REGISTERS])
                for at, sketch, key in zip(full, registers, keys.view(np.int64)):
                    sketches[at], bands[at] = sketch.tobytes(), key
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array(counts, pa.int64()),
                    "set_a": pa.array(set_hash[0]),
                    "set_b": pa.array(set_hash[1]),
                    "sketch": pa.array(sketches, pa.binary()),
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                }
            )


def likely_similarities(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Estimated Jaccard similarity of each left with each right sketch, or -1 where it is surely below ``threshold``.

    The registers' order (larger, smaller, equal) has a known likelihood given
    both set sizes and the similarity; the estimate maximises it.
    """
    # A count of registers fits a byte, which keeps the sums short.
    across = np.ascontiguousarray(right.T)
    same = np.stack([(across == one[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8) for one in left])
    small = np.minimum(left_sizes[:, None], right_sizes)
    large = np.maximum(left_sizes[:, None], right_sizes)
    i, j = np.nonzero((small >= threshold * large) & (same >= (threshold - 0.25) * REGISTERS))
    result = np.full(same.shape, -1.0)
    if not len(i):
        return result
    chosen = [slice(at, at + 4096) for at in range(0, len(i), 4096)]
    larger = np.concatenate([(left[i[c]] > right[j[c]]).sum(axis=1) for c in chosen])
    same = same[i, j].astype(float)
    smaller = REGISTERS - larger - same
    u = left_sizes[i] / (left_sizes[i] + right_sizes[j])
    v = 1 - u

    def likelihood(x):
        p, q = (-np.log1p(-np.maximum(y, 1e-12) * (BASE - 1) / BASE) / np.log(BASE) for y in (u - v * x, v - u * x))
        return larger * np.log(p) + smaller * np.log(q) + same * np.log(np.maximum(1 - p - q, 1e-12))

    # The slope falls in x, so halving finds its zero; with a base this close to 1 its limit form is enough.
    low, high = np.zeros(len(i)), np.minimum(u / v, v / u)
    for _ in range(12):
        x = (low + high) / 2
        rising = same / x > v * larger / np.maximum(u - v * x, 1e-12) + u * smaller / np.maximum(v - u * x, 1e-12)
        low, high = np.where(rising, x, low), np.where(rising, high, x)
    best = (low + high) / 2
    passed = (best >= threshold) | (likelihood(best) - likelihood(threshold) <= MAX_LOG_RATIO)
    result[i[passed], j[passed]] = best[passed]
    return result


GROUP = ["bucket", "block", "other"]


def _by_group(handle: Callable[[pa.Table], Iterator[tuple]], schema: StructType):
    """Apply ``handle`` to each run of rows of one group, collecting its rows; a group may span several batches."""
    out = to_arrow_schema(schema)

    def rows_of(table: pa.Table) -> pa.RecordBatch:
        keys = np.stack([table.column(c).to_numpy() for c in GROUP])
        edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        found = []
        for start, end in zip([0, *edges], [*edges, table.num_rows]):
            found += handle(table.slice(start, end - start))
        columns = list(zip(*found)) if found else [()] * len(out)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, out)], schema=out)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = [batch.column(c)[-1].as_py() for c in GROUP]
            same = np.all([batch.column(c).to_numpy() == v for c, v in zip(GROUP, last)], axis=0)
            cut = 0 if same.all() else batch.num_rows - int(same[::-1].argmin())
            if cut or (held and [held[-1].column(c)[-1].as_py() for c in GROUP] != last):
                yield rows_of(pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks())
                held = []
            held.append(batch.slice(cut))
        if held:
            yield rows_of(pa.Table.from_batches(held).combine_chunks())

    return apply


def _map_groups(rows: DataFrame, handle: Callable[[pa.Table], Iterator[tuple]], schema: str) -> DataFrame:
    together = rows.repartition(*GROUP).sortWithinPartitions(*GROUP)
    return together.mapInArrow(_by_group(handle, StructType.fromDDL(schema)), schema)


def _sketches_of(group: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _spanning_links(threshold: float):
    """Links along the most similar pairs that connect all members likely to be connected."""

    def link(group: pa.Table) -> Iterator[tuple]:
        ids, sizes, sketches = group.column("id").to_pylist(), group.column("n_shingles").to_numpy(), _sketches_of(group)
        similar = likely_similarities(sketches, sketches, sizes, sizes, threshold)
        best, via = similar[0].copy(), np.zeros(len(ids), dtype=np.int64)
        best[0] = -2
        for _ in range(len(ids) - 1):
            current = int(best.argmax())
            if best[current] == -1:
                current = int(np.flatnonzero(best == -1)[0])
            elif ids[current] != ids[via[current]]:
                yield max(ids[current], ids[via[current]]), min(ids[current], ids[via[current]])
            better = (similar[current] > best) & (best > -2)
            best[better], via[better] = similar[current][better], current
            best[current] = -2

    return link


def _likely_partners(threshold: float):
    """For members of side 0, those of side 1 in another component that may be similar; then those partners.

    A pair that shares several bands is reported in the first of them only.
    """

    def find(group: pa.Table) -> Iterator[tuple]:
        ids, sizes, sketches = group.column("id").to_pylist(), group.column("n_shingles").to_numpy(), _sketches_of(group)
        side, component = group.column("side").to_numpy(), np.array(group.column("component").to_pylist())
        key = [group.column(c)[0].as_py() for c in GROUP]
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if not len(left) or not len(right):
            return
        similar = likely_similarities(sketches[left], sketches[right], sizes[left], sizes[right], threshold)
        i, j = np.nonzero((similar >= 0) & (component[left][:, None] != component[right]))
        first = np.zeros(len(i), dtype=np.int64)
        for at in range(0, len(i), 4096):
            equal = sketches[left[i[at : at + 4096]]] == sketches[right[j[at : at + 4096]]]
            first[at : at + 4096] = equal.reshape(-1, BANDS, BAND_REGISTERS).all(axis=2).argmax(axis=1)
        here = first == group.column("band")[0].as_py()
        i, j = i[here], j[here]
        for one, start in zip(*np.unique(i, return_index=True)):
            partners = j[start : np.searchsorted(i, one, side="right")]
            yield *key, ids[left[one]], [ids[x] for x in right[partners]]
        for one in np.unique(j):
            yield *key, ids[right[one]], None

    return find


def _similar_partners(percent: int):
    """The partners whose full shingle sets reach the threshold."""

    def confirm(group: pa.Table) -> Iterator[tuple]:
        sets, wanted = {}, []
        for one, partners, shingles in zip(*(group.column(c) for c in ("id", "partners", "shingles"))):
            sets[one.as_py()] = shingles.values.to_numpy()
            if partners.is_valid:
                wanted.append((one.as_py(), partners.as_py()))
        for one, partners in wanted:
            own = np.sort(sets[one])
            sizes = np.array([len(sets[p]) for p in partners])
            others = np.concatenate([sets[p] for p in partners])
            at = np.minimum(np.searchsorted(own, others), len(own) - 1)
            shared = np.add.reduceat((own[at] == others).astype(np.int64), np.cumsum(sizes) - sizes)
            for p in np.flatnonzero(100 * shared >= percent * (len(own) + sizes - shared)):
                yield max(one, partners[p]), min(one, partners[p])

    return confirm


def _shingler(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values, counts = shingle_sets(part.column("text"))
            offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
            sets = pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))
            yield pa.record_batch({"id": part.column("doc_id"), "shingles": sets})


def _shingles_of(ids: DataFrame, texts: DataFrame, tables: Intermediates) -> DataFrame:
    """``id, shingles`` of the documents in ``ids``."""
    wanted = tables.store(ids.select(F.col("id").alias("doc_id")).distinct(), "candidate-ids")
    kind = texts.schema["doc_id"].dataType.simpleString()
    chosen = texts.join(wanted, "doc_id", "left_semi")
    return tables.store(chosen.mapInArrow(_shingler, f"id {kind}, shingles array<bigint>"), "shingle-sets")


def near_duplicates(
    docs: DataFrame, threshold: float = 0.75, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: groups of documents with similar sets of five-word shingles.

    Documents are linked if their sets' Jaccard similarity reaches
    ``threshold``; ``component_id`` is the smallest id that a chain of links
    reaches, and that document is kept. Texts that are null or without words
    are linked with nothing. Rows that share an id count as one document. A
    row without an id gets no component and is kept.
    """
    tables = Intermediates()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    sketched = tables.store(
        texts.mapInArrow(
            _sketcher,
            f"doc_id {kind}, n_shingles bigint, set_a bigint, set_b bigint, sketch binary, bands array<bigint>",
        ),
        "sketches",
    )
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = tables.store(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")), "set-classes")
    copies = filled.select("doc_id", "set_a", "set_b").join(classes, ["set_a", "set_b"]).where("doc_id <> first")
    chosen = filled.join(
        classes.select(F.col("set_a").alias("a"), F.col("set_b").alias("b"), "first"),
        (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b")) & (F.col("doc_id") == F.col("first")),
        "left_semi",
    )
    banded = chosen.select(F.col("doc_id").alias("id"), F.posexplode("bands").alias("band", "bucket"))
    # Bands with the same members tell the same, so the first of them is enough.
    buckets = (
        banded.groupBy("bucket", "band")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"))
        .where("n > 1")
        .groupBy("n", "members")
        .agg(F.min(F.struct("band", "bucket")).alias("first"))
        .select("n", "first.*")
    )
    grouped = tables.store(banded.join(tables.store(buckets, "buckets"), ["bucket", "band"]), "band-members")
    sketches = chosen.select(F.col("doc_id").alias("id"), "n_shingles", "sketch")
    percent = round(100 * threshold)

    blocks = F.ceil(F.col("n") / F.lit(BLOCK)).cast("int")
    dealt = F.pmod(F.xxhash64("id", "bucket"), blocks).cast("int")
    dealt_out = grouped.join(sketches, "id").select("*", dealt.alias("block"), F.lit(0).alias("other"))
    candidates = tables.store(_map_groups(dealt_out, _spanning_links(threshold), f"a {kind}, b {kind}").distinct(), "candidates")
    sets = _shingles_of(candidates.select(F.explode(F.array("a", "b")).alias("id")), texts, tables)
    pairs = candidates.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    similar = F.lit(100) * shared >= F.lit(percent) * (F.size("of_a") + F.size("of_b") - shared)
    links = tables.store(pairs.where(similar).select("a", "b"), "links")
    components = tables.store(connected_components(links, "a", "b"), "components")
    tables.drop(candidates, sets)

    # Second pass: bands whose members are still apart. Members of a band's largest component meet only the others.
    placed = grouped.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    parts = placed.groupBy("bucket", "band", "component").agg(F.count(F.lit(1)).alias("size"))
    apart = tables.store(
        parts.groupBy("bucket", "band")
        .agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("n"))
        .where("n > main.size")
        .select("bucket", "band", "main.component", (F.col("n") - F.col("main.size")).alias("minor"))
        .withColumnRenamed("component", "main"),
        "unsettled-bands",
    )
    unsettled = placed.join(apart, ["bucket", "band"]).join(sketches, "id")
    minor_blocks = F.ceil(F.col("minor") / F.lit(BLOCK)).cast("int")
    minor_block = F.pmod(F.xxhash64("id", "bucket"), minor_blocks).cast("int")
    left = unsettled.where("component <> main").select(
        "*", minor_block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"), F.lit(0).alias("side")
    )
    right = unsettled.select(
        "*", F.explode(F.sequence(F.lit(0), minor_blocks - 1)).alias("block"), dealt.alias("other"), F.lit(1).alias("side")
    )
    partner_schema = f"bucket bigint, block int, other int, id {kind}, partners array<{kind}>"
    partners = tables.store(_map_groups(left.unionByName(right), _likely_partners(threshold), partner_schema), "partners")
    compared = partners.join(_shingles_of(partners, texts, tables), "id")
    more = tables.store(_map_groups(compared, _similar_partners(percent), f"a {kind}, b {kind}").distinct(), "more-links")
    every = links.unionByName(more).unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    final = tables.store(connected_components(every, "a", "b"), "final-components")
    sizes = tables.store(sketched.select("doc_id", "n_shingles"), "set-sizes")
    tables.keep_only(final, sizes)
    return (
        sizes
        .join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )
