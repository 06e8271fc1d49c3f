"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes at their own places. Where both cut at the
same byte, the text divides into groups of tokens that cover the same bytes.
The cuts are found by divide and conquer: an end that both share is looked for
near the middle of an interval, by bisecting the other side's ends, and then
both halves are treated alike; an interval without such an end is a group.
All intervals of a slice of texts are divided at the same time.

Tokens of the two sides that share a byte are linked. How many documents link
a pair of ids tells which ids stand for each other. The ids are counted per
slice and then over the corpus, and each slice gets back the counts of its own
pairs only, so no table of all pairs is sent to the executors.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from carelytics.llm.text import slices
from carelytics.llm.tokens import byte_level_bytes
from carelytics.session import Intermediates

_A_IDS = 1 << 32


class WordMemory:
    """Token ids of a space and a text, of words between single spaces encoded by themselves and remembered.

    ``encode_all`` encodes a space and each of some texts; ``token_bytes`` has
    the bytes of each id. A text that its tokens don't give back byte for byte
    has no ids.
    """

    def __init__(self, encode_all: Callable[[list[str]], Iterable[Sequence[int]]], token_bytes: list[bytes], most_words: int = 300_000):
        self.encode_all, self.bytes, self.most_words = encode_all, token_bytes, most_words
        self.lengths = np.array([len(x) for x in token_bytes])
        self.known: dict[str, bytes | None] = {}
        self.passing: list[str] = []

    def _checked(self, texts: list[str]) -> Iterator[bytes | None]:
        for text, ids in zip(texts, self.encode_all(texts)):
            same = b"".join(map(self.bytes.__getitem__, ids)) == b" " + text.encode()
            yield array("I", ids).tobytes() if same else None

    def learn(self, words: set[str]) -> None:
        """Remember the ids of these words; once there are many, new ones only until the next call."""
        for word in self.passing:
            del self.known[word]
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, self._checked(new)))
        self.passing = new if len(self.known) > self.most_words else []

    def encode(self, text: str, words: list[str]) -> np.ndarray | None:
        """Ids of a text that consists of these learnt words or, without any, is to be encoded as a whole."""
        found = list(map(self.known.__getitem__, words)) or list(self._checked([text]))
        return None if None in found else np.frombuffer(b"".join(found), np.uint32)


def byte_tokens(tokenizer_file: str) -> WordMemory:
    """Tokens of a byte-level BPE file, special strings counting as plain text."""
    model = Tokenizer.from_file(tokenizer_file)
    model.encode_special_tokens = True
    model.no_padding()
    model.no_truncation()
    entries = sorted(model.get_vocab(with_added_tokens=True).items(), key=lambda entry: entry[1])
    return WordMemory(
        lambda texts: (e.ids for e in model.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)),
        [byte_level_bytes(entry) for entry, _ in entries],
    )


def piece_tokens(model_file: str) -> WordMemory:
    """Tokens of a SentencePiece BPE file, which itself puts a space before a text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any("▁" in p.lstrip("▁") for p in pieces):
        raise ValueError(f"{model_file}: has pieces that span words")
    return WordMemory(
        lambda texts: model.encode(texts, num_threads=1),
        [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
    )


# A space at an end or next to other white space, where words can't be encoded by themselves.
_UNEVEN_SPACE = re.compile(r"\A\s| \s|\s | \Z").search


def words_of(text: str) -> list[str]:
    """The words between single spaces, or none if some spaces do not just separate words."""
    return [] if _UNEVEN_SPACE(text) else text.split(" ")


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, firsts_a: np.ndarray, firsts_b: np.ndarray) -> np.ndarray:
    """Positions in ``ends_a`` of the ends that both sides share, found by divide and conquer.

    The ends rise over all texts together. ``firsts_a`` and ``firsts_b`` hold
    each text's first token; both sides end each text at the same byte.
    """
    cuts = [np.append(firsts_a[1:], len(ends_a)) - 1]
    a0, a1 = firsts_a, np.append(firsts_a[1:], len(ends_a))
    b0, b1 = firsts_b, np.append(firsts_b[1:], len(ends_b))
    while len(a0):
        divisible = (a1 - a0 > 1) & (b1 - b0 > 1)
        a0, a1, b0, b1 = a0[divisible], a1[divisible], b0[divisible], b1[divisible]
        middle, at, match = (a0 + a1) // 2 - 1, np.full(len(a0), -1), np.zeros(len(a0), dtype=np.int64)
        open_, step = np.arange(len(a0)), 0
        while len(open_):
            # The middle first, then the ends around it, ever further away.
            place = middle[open_] + (step + 1) // 2 * (1 if step % 2 else -1)
            inside = (place >= a0[open_]) & (place < a1[open_] - 1)
            asked, place = open_[inside], place[inside]
            other = np.searchsorted(ends_b, ends_a[place])
            hit = ends_b[other] == ends_a[place]
            at[asked[hit]], match[asked[hit]] = place[hit], other[hit]
            step += 1
            open_ = open_[(at[open_] < 0) & (step <= a1[open_] - a0[open_])]
        cut = at >= 0
        a0, a1, b0, b1, at, match = (x[cut] for x in (a0, a1, b0, b1, at, match))
        cuts.append(at)
        a0, a1 = np.concatenate([a0, at + 1]), np.concatenate([at + 1, a1])
        b0, b1 = np.concatenate([b0, match + 1]), np.concatenate([match + 1, b1])
    return np.sort(np.concatenate(cuts))


@lru_cache(maxsize=1)
def _tokenizers(file_a: str, file_b: str) -> tuple[WordMemory, WordMemory, list[str]]:
    """Both sides, and each id behind the marks that can precede it in the text of groups."""
    # Spark runs a worker for each core; threads of their own would only take memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    a, b = byte_tokens(file_a), piece_tokens(file_b)
    # The next token of a side, the first of side B, the first of a group.
    return a, b, [f"{mark}{i}" for mark in ",|;" for i in range(max(len(a.bytes), len(b.bytes)))]


def _before(counts: np.ndarray, kind: type = np.int64) -> np.ndarray:
    """Sum of the counts before each place."""
    sums = np.cumsum(counts, dtype=kind)
    sums -= counts
    return sums


def _code_type(pairs: int) -> type:
    """The smallest type that tells so many pairs apart."""
    return np.uint16 if pairs <= 1 << 16 else np.uint32


def _align(texts: list[str | None], file_a: str, file_b: str, with_groups: bool) -> dict[str, list]:
    """What one slice of texts holds; see _aligner for the columns."""
    side_a, side_b, marked = _tokenizers(file_a, file_b)
    encoded: list[tuple[np.ndarray, np.ndarray]] = []
    used = []
    words_of_rows = [words_of(t) if t else [] for t in texts]
    words = set().union(*words_of_rows)
    side_a.learn(words)
    side_b.learn(words)
    for row, (text, words) in enumerate(zip(texts, words_of_rows)):
        if text:
            a, b = side_a.encode(text, words), side_b.encode(text, words)
            if a is not None and b is not None:
                encoded.append((a, b))
                used.append(row)
    n = np.zeros((4, len(texts)), dtype=np.int64)
    digests, groups = [""] * len(texts), [""] * len(texts)
    pairs = documents = codes = np.zeros(0, dtype=np.int64)
    if used:
        ids_a, ids_b = (np.concatenate([e[side] for e in encoded]).astype(np.int64) for side in (0, 1))
        counts_a, counts_b = (np.array([len(e[side]) for e in encoded]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(side_a.lengths[ids_a]), np.cumsum(side_b.lengths[ids_b])
        firsts_a, firsts_b = _before(counts_a), _before(counts_b)
        cuts = shared_cuts(ends_a, ends_b, firsts_a, firsts_b)

        # One flag for each byte of the texts, which may be long.
        in_a, in_b, in_both = np.zeros((3, ends_a[-1] + 1), dtype=np.int8)
        in_a[ends_a], in_b[ends_b], in_both[ends_a[cuts]] = 1, 1, 1
        group = _before(in_both, np.int32)
        group_a, group_b = group[ends_a], group[ends_b]
        # Between two neighbouring ends of either side lies exactly one pair of overlapping tokens.
        ends = np.flatnonzero(in_a | in_b)
        at_a = _before(in_a, np.int32)[ends]
        at_b = _before(in_b, np.int32)[ends]
        document = np.repeat(np.arange(len(used)), counts_a)[at_a]
        codes, pairs = pd.factorize(ids_a[at_a] * _A_IDS + ids_b[at_b])
        documents = np.bincount(pd.unique(document * len(pairs) + codes) % len(pairs), minlength=len(pairs))

        # Side A of each group, then its side B.
        sizes_a, sizes_b = np.bincount(group_a), np.bincount(group_b)
        order = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
        marks = len(marked) // 3
        order[np.arange(len(ids_a)) + _before(sizes_b)[group_a]] = ids_a + 2 * marks * (np.diff(group_a, prepend=-1) > 0)
        order[np.arange(len(ids_b)) + np.cumsum(sizes_a)[group_b]] = ids_b + marks * (np.diff(group_b, prepend=-1) > 0)
        n[:, used] = (
            counts_a,
            counts_b,
            np.bincount(np.repeat(np.arange(len(used)), counts_a)[cuts]),
            np.bincount(document),
        )
        for row, start, size in zip(used, (firsts_a + firsts_b).tolist(), (counts_a + counts_b).tolist()):
            text = "".join(map(marked.__getitem__, order[start : start + size].tolist()))[1:]
            digests[row] = hashlib.sha256(text.encode()).hexdigest()
            groups[row] = text if with_groups else ""
    return {
        **dict(zip(("n_a", "n_b", "n_groups", "n_links"), n)),
        "groups_sha256": digests,
        "groups": groups,
        "codes": codes.astype(_code_type(len(pairs))).tobytes(),
        "pairs": pairs,
        "documents": documents,
    }


def _aligner(file_a: str, file_b: str, with_groups: bool, schema: pa.Schema):
    """One row for each slice of texts.

    Lists with a value for each document, then the distinct linked pairs of
    the slice, how many of its documents link each, and the links of all
    documents one after the other, as positions among the pairs.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _align(part.column("text").to_pylist(), file_a, file_b, with_groups)
                found["doc_ids"] = part.column("doc_id").to_pylist()
                yield pa.record_batch([pa.array([found[f.name]], f.type) for f in schema], schema=schema)

    return align


def _scorer(schema: pa.Schema):
    """The rows of a slice's documents, with the corpus-wide counts of their links summed."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                counted = row["counted"].values
                documents, best = np.zeros((2, row["n_pairs"].as_py() + 1), dtype=np.int64)
                if counted is not None:
                    place = counted.field("place").to_numpy()
                    documents[place], best[place] = counted.field("documents").to_numpy(), counted.field("best").to_numpy()
                codes = np.frombuffer(row["codes"].as_buffer() or b"", _code_type(row["n_pairs"].as_py()))
                ends = np.cumsum(row["n_links"].values.to_numpy())
                sums = {k: np.append(0, np.cumsum(v[codes]))[ends] for k, v in (("n_best", best), ("count_sum", documents))}
                columns = {k: np.diff(v, prepend=0) for k, v in sums.items()}
                columns["doc_id"] = row["doc_ids"].values
                yield pa.record_batch(
                    [pa.array(columns[f.name], f.type) if f.name in columns else row[f.name].values.cast(f.type) for f in schema], schema=schema
                )

    return score


def align_tokenizers(
    docs: DataFrame, byte_file: str, piece_file: str, with_groups: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers, A and B, correspond in each document; one row for each row of ``docs``.

    A is a byte-level BPE file applied to a space and the text, B a
    SentencePiece BPE file, which adds that space. ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links`` count tokens, groups and links; ``count_sum``
    adds up, over the links, how many documents of the corpus link the same
    two ids, and ``n_best`` counts the links that no other id beats for their
    A id. ``groups_sha256`` is the digest of the groups as text, which
    ``with_groups`` returns as ``groups``. Null and empty texts, and those
    that the tokens don't give back byte for byte, have zeros and empty texts.
    """
    tables = Intermediates()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    per_document = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups_sha256": "string"}
    if with_groups:
        per_document["groups"] = "string"
    schema = ", ".join(
        [f"doc_ids array<{kind}>", *[f"{c} array<{t}>" for c, t in per_document.items()],
         "codes binary, pairs array<bigint>, documents array<bigint>"]
    )
    aligned = texts.mapInArrow(_aligner(byte_file, piece_file, with_groups, to_arrow_schema(StructType.fromDDL(schema))), schema)
    blocks = tables.store(aligned.withColumn("block", F.monotonically_increasing_id()), "aligned-slices")

    linked = blocks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("of")).groupBy(F.col("of.pairs").alias("pair"))
    counts = linked.agg(F.sum("of.documents").alias("documents")).withColumn("a", F.shiftright("pair", 32))
    # An A id has at most as many rows as B has ids.
    best = F.col("documents") == F.max("documents").over(Window.partitionBy("a"))
    counts = tables.store(counts.select("pair", "documents", best.cast("int").alias("best")), "pair-counts")
    wanted = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair")
    back = wanted.groupBy("block").agg(F.collect_list(F.struct("place", "documents", "best")).alias("counted"))
    back = tables.store(back.withColumnRenamed("block", "of"), "counts-of-slices")
    result = StructType.fromDDL(
        ", ".join([f"doc_id {kind}", *[f"{c} {t}" for c, t in per_document.items()], "n_best bigint, count_sum bigint"])
    )
    joined = blocks.withColumn("n_pairs", F.size("pairs")).drop("pairs", "documents").join(back, F.col("block") == F.col("of"), "left")
    tables.keep_only(blocks, back)
    return joined.drop("block", "of").mapInArrow(_scorer(to_arrow_schema(result)), result)
