"""Fingerprint groups against a comparison of all pairs, on made-up documents."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from carelytics.llm import simhash
from carelytics.session import Intermediates
from tests.llm.test_operators import ODD, WORDS, frame, prose


def majority(text: str | None) -> int:
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes: dict) -> dict:
    """Smallest id reached from each id over fingerprints at most two bits apart."""
    root = {i: i for i in nodes}
    for i in nodes:
        for j in nodes:
            if (nodes[i] ^ nodes[j]).bit_count() <= 2 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_fingerprints_are_the_majority_of_shingle_hashes():
    for text in (None, "", " \n", "One", "ÉCOLE École two", "a b c", prose(1, 4), prose(2, 500), "x y " * 40):
        assert simhash.fingerprint(text) == majority(text)


@pytest.mark.parametrize("most_paired", [32, 2])
def test_groups_match_comparison_of_all_pairs(spark, monkeypatch, most_paired):
    # Whether fingerprints under one key are paired or meet at their neighbours, the groups are the same.
    monkeypatch.setattr(simhash, "MOST_PAIRED", most_paired)
    r, prints = random.Random(3), {}
    for centre in (r.getrandbits(64) for _ in range(8)):
        for _ in range(25):
            flipped = centre
            for _ in range(r.randint(0, 5)):
                flipped ^= 1 << r.randrange(64)
            if flipped not in prints.values():
                prints[len(prints)] = flipped
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "id long, bits long"), Intermediates())
    found = {r["node"]: r["component"] for r in simhash.connected_components(links, "a", "b").collect()}
    assert {i: found.get(i, i) for i in prints} == groups(prints)


def test_documents_group_with_their_edited_copies(spark):
    r, docs = random.Random(9), [(i, t) for i, t in ODD if i is not None]
    for group in range(4):
        words = prose(100 + group, 400).split()
        for _ in range(6):
            words[r.randrange(400)] = r.choice(WORDS)
            docs.append((len(docs) + 10, " ".join(words)))
    rows = simhash.simhash_duplicates(frame(spark, [*docs, (None, docs[-1][1]), (None, prose(7, 9))])).collect()
    expected = groups({i: majority(t) for i, t in docs})
    assert len(rows) == len(docs) + 2
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == expected
    assert sorted((r["component_id"] is None) for r in rows if r["doc_id"] is None) == [False, True]
    assert {r["fingerprint"] for r in rows if r["doc_id"] in (1, 2, 3)} == {"0" * 16}
    assert simhash.simhash_duplicates(frame(spark, [])).count() == 0
