"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Labels exist for documents only, so the training tokens are labelled first:
a small set of words and word beginnings is chosen that together occur in the
toxic documents and hardly in the others, and their tokens count as toxic.
The field is fitted to these tokens; its transitions let a token's
neighbours speak too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.llm.text import IS_ALPHANUMERIC, Words, mix64, slices

FEATURES = 1 << 20
# Bytes of a word's beginning that make a feature; the last stands for the whole word.
BEGINNINGS = (3, 4, 5, 6, 1 << 30)


def token_features(words: Words) -> np.ndarray:
    """Feature numbers of every token: its beginnings of several lengths, and itself."""
    found = np.empty((len(BEGINNINGS), len(words.starts)), dtype=np.int32)
    for i, length in enumerate(BEGINNINGS):
        hashes = words.span_hashes(words.starts, np.minimum(words.starts + length, words.ends))
        found[i] = mix64(hashes + np.uint64(i)) % np.uint64(FEATURES)
    return found


def label_tokens(words: _Tokens, features: np.ndarray, toxic: np.ndarray, min_documents: int = 2) -> np.ndarray:
    """Which tokens make the toxic texts toxic.

    Features are taken one by one, each time the one that occurs in most toxic
    texts without a chosen one, texts of the other class counting strongly
    against it, until none explains ``min_documents`` more.
    """
    against, found = np.zeros(FEATURES, dtype=np.int64), []
    for kind in features:
        pairs = np.unique(words.row * FEATURES + kind)
        mine = toxic[pairs // FEATURES]
        against += 20 * np.bincount(pairs[~mine] % FEATURES, minlength=FEATURES)
        found.append(pairs[mine])
    pairs = np.concatenate(found)
    row, feature = pairs // FEATURES, pairs % FEATURES
    chosen = np.zeros(FEATURES, dtype=bool)
    while len(row):
        gain = np.bincount(feature, minlength=FEATURES) - against
        best = int(gain.argmax())
        if gain[best] < min_documents:
            break
        chosen[best] = True
        explained = np.zeros(words.rows, dtype=bool)
        explained[row[feature == best]] = True
        left = ~explained[row]
        row, feature = row[left], feature[left]
    return chosen[features].any(axis=0) & toxic[words.row]


def _chain(n: int, factors: Iterator[np.ndarray]) -> np.ndarray:
    """r[t] = (a[t] r[t-1] + b[t]) / (c[t] r[t-1] + d[t]) for all n t, in about 2 sqrt(n) vector steps.

    ``factors`` yields a, b, c and d one by one, so that each is freed once it is laid out in blocks.

    The steps of each block are first composed into one, which tells the value
    every block starts from; then all blocks run side by side.
    """
    width = max(1, int(n**0.5))
    blocks = -(-n // width)

    def laid_out(fill):
        return np.concatenate([next(factors), np.full(blocks * width - n, fill)]).reshape(blocks, width).T.copy()

    a, b, c, d = laid_out(1.0), laid_out(0.0), laid_out(0.0), laid_out(1.0)
    p, q, r, s = np.ones(blocks), np.zeros(blocks), np.zeros(blocks), np.ones(blocks)
    for t in range(width):
        p, q, r, s = a[t] * p + b[t] * r, a[t] * q + b[t] * s, c[t] * p + d[t] * r, c[t] * q + d[t] * s
        scale = 1 / (p + q + r + s)
        p, q, r, s = p * scale, q * scale, r * scale, s * scale
    enter, value = np.empty(blocks), 1.0
    for i, (w, x, y, z) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist())):
        enter[i] = value
        value = (w * value + x) / (y * value + z)
    result = np.empty((width, blocks))
    for t in range(width):
        enter = (a[t] * enter + b[t]) / (c[t] * enter + d[t])
        result[t] = enter
    return result.T.ravel()[:n]


@dataclass
class ToxicityModel:
    """A field with the states clean and toxic: feature weights, and log weights of start and transitions."""

    weights: np.ndarray
    bias: float = -4.0
    start: float = 0.0
    moves: np.ndarray = None

    def odds(self, words: Words | _Tokens, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Odds of toxic over clean for every token: by the token, by what precedes it, and by what follows."""
        own = np.zeros(features.shape[1])
        for kind in features:
            own += self.weights[kind]
        own = np.exp(np.clip(self.bias + own, -30, 30))
        (cc, ct), (tc, tt) = np.exp(self.moves)
        first = np.zeros(len(own), dtype=bool)
        first[words.firsts[words.counts > 0]] = True

        def forwards():
            yield np.where(first, 0, own * tt)
            yield np.where(first, own * np.exp(self.start), own * ct)
            yield np.where(first, 0, tc)
            yield np.where(first, 1, cc)

        def backwards():
            last_first, last_own = first[::-1], own[::-1]
            yield np.where(last_first, 0, last_own * tt)
            yield np.where(last_first, 1, tc)
            yield np.where(last_first, 0, last_own * ct)
            yield np.where(last_first, 1, cc)

        before, after = _chain(len(own), forwards()), _chain(len(own), backwards())[::-1]
        # after[t] is what tokens t, t+1, ... say about token t - 1.
        following = np.append(after[1:], 1.0)
        return own, before, following

    def marginals(self, words: Words, features: np.ndarray) -> np.ndarray:
        """Probability of each token to be toxic, given its whole text."""
        if not len(words.starts):
            return np.zeros(0)
        _, before, following = self.odds(words, features)
        return 1 / (1 + 1 / np.maximum(before * following, 1e-300))


@dataclass
class _Tokens:
    """Which text each token is in, as Words has it, without the texts."""

    row: np.ndarray
    counts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.counts)

    @property
    def firsts(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts


def _training_tokens(table: pa.Table) -> tuple[_Tokens, np.ndarray]:
    """Tokens and features of all texts, read slice by slice so that hashing them takes little memory."""
    batch = pa.record_batch({"text": table.column("text").combine_chunks()})
    read = []
    for part in slices(batch, "text"):
        words = Words(part.column("text"), inside=IS_ALPHANUMERIC)
        read.append((words.counts, token_features(words)))
    counts = np.concatenate([c for c, _ in read])
    return _Tokens(np.repeat(np.arange(len(counts)), counts), counts), np.concatenate([f for _, f in read], axis=1)


def _slopes(
    model: ToxicityModel, words: _Tokens, features: np.ndarray, labels: np.ndarray, follows: np.ndarray, toxic: int
) -> tuple[np.ndarray, float, np.ndarray]:
    """Slopes of the token labels' likelihood by feature and by bias, and how often each transition is expected.

    All that is as long as the training texts is freed on return, so a round of
    the fit holds it once.
    """
    own, before, following = model.odds(words, features)
    error = before * following
    error = (labels - 1 / (1 + 1 / np.maximum(error, 1e-300, out=error))) / toxic
    slope = np.zeros(FEATURES)
    for kind in features:
        slope += np.bincount(kind, error, FEATURES)
    bias_slope = error.sum()
    del error
    (cc, ct), (tc, tt) = np.exp(model.moves)
    own *= following
    del following
    ahead, behind = own[follows], before[follows - 1]
    del own, before
    total = cc + ct * ahead + behind * (tc + tt * ahead)
    expected = [[(cc / total).sum(), (ct * ahead / total).sum()], [(tc * behind / total).sum(), (tt * behind * ahead / total).sum()]]
    return slope, bias_slope, np.array(expected)


def fit(table: pa.Table, rounds: int = 40, rate: float = 0.5, penalty: float = 1e-6) -> ToxicityModel:
    """A model from the columns ``text`` and ``label`` (1: toxic), by gradient ascent on the token labels' likelihood."""
    model = ToxicityModel(np.zeros(FEATURES, dtype=np.float32), moves=np.zeros((2, 2)))
    if not table.num_rows:
        return model
    words, features = _training_tokens(table)
    if not len(words.row):
        return model
    labels = label_tokens(words, features, table.column("label").to_numpy() == 1)
    follows = np.flatnonzero(words.row[1:] == words.row[:-1]) + 1
    seen_moves = np.bincount(2 * labels[follows - 1] + labels[follows], minlength=4).reshape(2, 2)
    toxic = max(1, int(labels.sum()))
    weight_sum, bias_sum, move_sum = np.full(FEATURES, 1e-8), 1e-8, np.full((2, 2), 1e-8)
    for _ in range(rounds):
        slope, bias_slope, expected_moves = _slopes(model, words, features, labels, follows, toxic)
        slope -= penalty * model.weights
        weight_sum += slope**2
        model.weights += (rate * slope / np.sqrt(weight_sum)).astype(np.float32)
        bias_sum += bias_slope**2
        model.bias += rate * bias_slope / np.sqrt(bias_sum)
        move_slope = (seen_moves - expected_moves) / toxic
        move_sum += move_slope**2
        model.moves = model.moves + 0.2 * rate * move_slope / np.sqrt(move_sum)
    return model


def _scorer(model, min_chance: float):
    span_kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), inside=IS_ALPHANUMERIC)
                chance = model.value.marginals(words, token_features(words))
                highest = np.zeros(words.rows)
                np.maximum.at(highest, words.row, chance)
                spans = [[] for _ in range(words.rows)]
                for t in np.flatnonzero(chance >= min_chance):
                    row = words.row[t]
                    at = words.text_starts[row]
                    spans[row].append({"start": int(words.starts[t] - at), "end": int(words.ends[t] - at)})
                kept = {n: part.column(n) for n in part.schema.names if n != "text"}
                yield pa.record_batch(kept | {"score": pa.array(highest), "spans": pa.array(spans, span_kind)})

    return score


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_chance: float = 0.5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, score, spans``: how surely a document has a toxic token, and where its toxic tokens are.

    The score is the largest probability of any of its tokens, whatever the
    document's length; spans are byte ranges of the UTF-8 text. A null text or
    one without words has score 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scorer(shared, min_chance), f"doc_id {kind}, score double, spans array<struct<start:int,end:int>>")
