"""Alignment of two tokenizers against a plain version that compares all tokens of a text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from carelytics.llm import alignment
from tests.llm.test_operators import frame, prose, tokenizer

FILES = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, pieces[: i + 1])) for i in range(len(pieces))]
    return list(zip([0, *ends], ends))


def plain(texts: dict) -> dict:
    """Expected rows by id, from whole encodings, sets of ends and all pairs of tokens."""
    a_side, b_side = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_side.encode_special_tokens = True
    # Byte-level vocabularies write other bytes than printable ones as characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    found, linked = {}, Counter()
    for key, text in texts.items():
        ids_a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b_side.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in a_side.id_to_token(i)) for i in ids_a]
        names = [b_side.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, names)]
        if not text or b"".join(bytes_a) != b" " + text.encode() or b"".join(bytes_b) != b" " + text.encode():
            found[key] = ([], [], [], "")
            continue
        at_a, at_b = spans(bytes_a), spans(bytes_b)
        cuts, start, groups = sorted({e for _, e in at_a} & {e for _, e in at_b}), 0, []
        for end in cuts:
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, at) if start <= s and e <= end) for ids, at in ((ids_a, at_a), (ids_b, at_b))))
            start = end
        links = [(i, j) for i, (s, e) in zip(ids_a, at_a) for j, (t, f) in zip(ids_b, at_b) if s < f and t < e]
        linked.update(set(links))
        found[key] = (ids_a, ids_b, links, ";".join(groups))
    best = {}
    for (i, _), n in linked.items():
        best[i] = max(n, best.get(i, 0))
    return {
        key: (len(a), len(b), len(g.split(";")) if g else 0, len(links), hashlib.sha256(g.encode()).hexdigest() if g else "", g,
              sum(linked[x] == best[x[0]] for x in links), sum(linked[x] for x in links))
        for key, (a, b, links, g) in found.items()
    }


def test_alignment_matches_comparison_of_all_tokens(spark):
    r = random.Random(8)
    parts = ["a", "B", "é", " ", " ", "  ", "\n", "'s", "123", "...", "<|endoftext|>", "<s>", "世界", "́", "▁", "\t", "word", "tokenization", "\x00", "🙂"]
    texts = {i: "".join(r.choice(parts) for _ in range(r.randint(0, 25))) for i in range(300)}
    texts |= {1000: None, 1001: prose(1, 3000), 1002: prose(2, 50), 1003: prose(2, 50), 1004: "x" * 3000, 1005: " "}
    result = alignment.align_tokenizers(frame(spark, texts.items()).repartition(3), *FILES, with_groups=True)
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups", "n_best", "count_sum"]
    assert {row["doc_id"]: tuple(row[c] for c in columns) for row in result.collect()} == plain(texts)


def test_repeated_rows_and_missing_ids_keep_their_rows(spark):
    rows = [(1, "two words"), (1, "two words"), (None, "two words"), (None, None)]
    found = alignment.align_tokenizers(frame(spark, rows), *FILES).collect()
    assert sorted((r["doc_id"] or 0, r["n_a"], r["count_sum"]) for r in found) == [(0, 0, 0), (0, 2, 6), (1, 2, 6), (1, 2, 6)]
    assert alignment.align_tokenizers(frame(spark, []), *FILES).count() == 0


def test_words_that_come_again_are_not_encoded_again():
    encoded = []

    def encode_all(texts):
        encoded.extend(texts)
        return ([0, *text.encode()] for text in texts)

    memory = alignment.WordMemory(encode_all, [b" ", *(bytes([i]) for i in range(1, 128))])
    words = {f"w{i}" for i in range(150_000)}
    for learnt in (words, {"other"}, words):
        memory.learn(learnt)
    assert len(encoded) == len(words) + 1
