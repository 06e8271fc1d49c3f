"""Corpus operators on small made-up documents: exact results, round trips, and odd or missing input."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carelytics.llm import decontamination, jobs, linededup, neardup, nearlines, packing, quality_model, quality_rules
from carelytics.llm import sharding, token_counts, toxicity, warc
from carelytics.llm.tokens import PieceEncoder
from carelytics.session import Intermediates, checkpoint_root

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "hé") for b in ("lan", "mer", "nis", "pot", "rus", "tak", "vel")]
SCHEMA = "doc_id long, text string, source string, score int, id int, shard int, a int, line int, host int"
MODEL = toxicity.fit(pa.table({"text": ["a vile troll", "a kind word"], "label": [1, 0]}))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "web", 1, 1, 1, 1, 1, 1) for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, prose(1, 60)), (4, prose(1, 60)), (5, prose(1, 60)), (None, prose(2, 40)), (6, prose(3, 30_000))]


def _operators(tmp_path):
    counts = tokenizer("byte_bpe_50k.json")
    return {
        "shards": sharding.shard_manifest,
        "near duplicates": neardup.near_duplicates,
        "rules": quality_rules.judge_documents,
        "token counts": lambda d: token_counts.count_tokens(d, str(tmp_path / "cache"), counts),
        "lines": linededup.drop_repeated_lines,
        "packing": lambda d: packing.pack_documents(d, tokenizer("word_bpe_49k.json")).where("piece = 0"),
        "toxicity": lambda d: toxicity.score_toxicity(d, MODEL),
        "quality": lambda d: quality_model.score_quality(d, quality_model.fit(d, pa.table({"text": ["Fine text."], "label": [1]}))),
        "benchmark": lambda d: decontamination.find_contamination(d, d.selectExpr("doc_id as item_id", "text").limit(0)),
    }


@pytest.mark.parametrize("name", list(_operators(None)))
def test_one_row_per_document_whatever_it_holds(spark, tmp_path, name):
    operator = _operators(tmp_path)[name]
    assert operator(frame(spark, ODD)).count() == len(ODD)
    assert operator(frame(spark, [])).count() == 0


def test_pieces_encode_like_whole_texts():
    r = random.Random(5)
    parts = ["a", "B", "é", " ", "  ", "\n", " \n", "'s", "12", ".", "<|endoftext|>", "世", "́", "ß", "\xa0", "word"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 20))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        own, library = PieceEncoder(tokenizer(name)), Tokenizer.from_file(tokenizer(name))
        for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
            assert np.frombuffer(own.encode(text), np.uint32).tolist() == expected.ids
            assert own.count(text) == len(expected.ids)


def test_later_runs_count_only_new_texts(spark, tmp_path):
    cache, stored = os.path.join(checkpoint_root(spark), "token-counts"), []
    for n in (3, 3, 5):
        folder = str(tmp_path / str(len(stored)))
        frame(spark, [(i, prose(200 + i, 9)) for i in range(n)]).write.parquet(f"{folder}/documents.parquet")
        assert jobs.count_document_tokens(spark, folder).where("n_tokens > 0").count() == n
        stored.append(spark.read.option("recursiveFileLookup", "true").parquet(cache).count())
    assert [s - stored[0] for s in stored] == [0, 0, 2]


def record(i: int, payload: bytes) -> bytes:
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{i}>\r\nContent-Length: {len(payload)}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def intact(data: bytes) -> list[int]:
    return [int(r.headers["warc-record-id"][1:-1]) for r in warc.read_records(data) if not r.problem]


def test_damaged_archives_lose_only_the_damaged_records():
    # Deliberately corrupted bytes: a wrong length, a cut gzip member and noise.
    wrong = record(1, b"x" * 50).replace(b"Length: 50", b"Length: 51")
    cut = gzip.compress(record(3, b"y" * 500))[:-9]
    data = record(0, b"WARC/1.1\r\nnot a record") + wrong + record(2, b"") + cut + gzip.compress(record(4, b"z")) + b"noise"
    found = list(warc.read_records(data))
    assert [r.headers["warc-record-id"] for r in found if not r.problem] == ["<0>", "<2>", "<4>"]
    gaps = [(r.offset, r.length) for r in found if r.problem]
    assert [length for _, length in gaps] == [len(wrong), len(cut), 5]


def test_a_record_cut_in_mid_line_does_not_take_the_next_one_along():
    # Deliberately cut: once within the payload, once within the header.
    for cut in (-20, 30):
        torn = record(1, b"x" * 50)[:cut]
        found = list(warc.read_records(record(0, b"") + torn + record(2, b"y") + record(3, b"")))
        assert [r.headers.get("warc-record-id") for r in found] == ["<0>", None, "<2>", "<3>"]
        assert found[1].length == len(torn)


def test_damaged_gzip_members_keep_their_intact_records():
    def signed(i: int, payload: bytes) -> bytes:
        digest = f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}\r\nContent-Length"
        return record(i, payload).replace(b"Content-Length", digest.encode(), 1)

    # Deliberately corrupted archives of random bytes, each packed as a single member.
    records = [signed(i, random.Random(i).randbytes(30_000)) for i in range(9)]
    wrong = records[4].replace(b"Length: 30000", b"Length: 30001")
    start, inner = sum(map(len, records[:4])), gzip.compress(b"".join([*records[:4], wrong, *records[5:]]))
    assert intact(inner) == [0, 1, 2, 3, 5, 6, 7, 8]
    gap = next(r for r in warc.read_records(inner) if r.problem)
    assert f"bytes {start} to {start + len(wrong)} of" in gap.problem and (gap.offset, gap.length) == (0, len(inner))
    for level in (0, 6):
        whole = gzip.compress(b"".join(records), level)
        middle = len(whole) // 2
        assert intact(whole[:middle] + bytes([whole[middle] ^ 1]) + whole[middle + 1 :]) == [0, 1, 2, 3, 5, 6, 7, 8]
        for cut, n in ((len(whole) - 4, 9), (200_000, 6), (100_000, 3)):
            assert intact(whole[:cut]) == list(range(n))
            assert intact(whole[:cut] + gzip.compress(record(20, b"z")) + gzip.compress(record(21, b""))) == [*range(n), 20, 21]
            last = list(warc.read_records(whole[:cut]))[-1]
            assert last.problem == "gzip member is cut off" and last.offset + last.length == cut and last.length < 30_200


def test_archives_round_trip(spark, tmp_path):
    page = "<html>" + "x" * 200 + "WARC/1.1\r\n</html>"
    rows = [(1, "http://a\n", page), (2, None, page), (3, "http://c", None), (4, "u", "short"), (5, "u", "short")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"), "2026-01-01T00:00:00Z")
    found = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert {k: r["record_type"] for k, r in found.items()} == {
        f"<urn:page:{i}>": "revisit" if i == 2 else "response" for i in range(1, 6)
    }
    assert bytes(found["<urn:page:1>"]["payload"]).decode() == page
    assert found["<urn:page:2>"]["refers_to"] == "<urn:page:1>" and found["<urn:page:2>"]["payload_bytes"] == len(page)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(5000).selectExpr("id as doc_id")
    few = sharding.assign_shards(docs, ["doc_id"], [1.0, 2.0, 1.0], grown="grown")
    many = sharding.assign_shards(few.withColumnRenamed("shard", "old"), ["doc_id"], [1.0, 2.0, 1.0, 4 / 3]).collect()
    assert all(r["shard"] == r["grown"] and r["shard"] in (r["old"], 3) for r in many)
    assert 0.45 < sum(r["old"] == 1 for r in many) / 5000 < 0.55


def test_near_duplicates_match_exact_comparison(spark):
    r, docs = random.Random(9), []
    for group in range(12):
        words = prose(100 + group, 80).split()
        for _ in range(12):
            own = list(words)
            for _ in range(r.randint(0, 4)):
                own[r.randrange(len(own))] = r.choice(WORDS)
            docs.append((len(docs), " ".join(own)))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for _, t in docs]
    root = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    found = {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(frame(spark, docs)).collect()}
    assert found == dict(enumerate(root))


def test_repeated_lines_match_exact_comparison(spark):
    r, docs = random.Random(4), []
    for i in range(60):
        lines = [list(prose(r.randrange(25), 7)) for _ in range(4)]
        for line in lines:
            for _ in range(r.randint(0, 3)):
                line[r.randrange(len(line))] = "x"
        docs.append((i, "\n".join("".join(line) for line in lines)))
    every = [(i, n, line.encode()) for i, t in docs for n, line in enumerate(t.split("\n")) if len(line.encode()) >= 32]
    expected = {
        (i, n) for k, (i, n, line) in enumerate(every) if any(_edits(line, other) <= 2 for _, _, other in every[:k])
    }
    assert {(r["doc_id"], r["number"]) for r in linededup.repeated_lines(frame(spark, docs)).collect()} == expected


def test_many_lines_of_one_template_are_not_compared_in_all_pairs(spark):
    r = random.Random(8)
    numbers = [f"{n:03d}" for n in r.sample(range(1000), 150)] + [f"{r.randrange(10**8):08d}" for _ in range(100)]
    lines = [f"Reading {n} of the ward on the second floor" for n in numbers]
    r.shuffle(lines)
    docs, tables = frame(spark, enumerate(lines)), Intermediates()
    assert linededup._line_pairs(docs.select("text"), 2, 32, tables).count() <= 2 * len(lines)
    expected = {}
    for i, line in enumerate(lines):
        near = ((j, linededup.edit_distance_within(lines[j].encode(), line.encode(), 2)) for j in range(i))
        expected |= {i: x for x in [next((x for x in near if x[1] is not None), None)] if x}
    found = linededup.repeated_lines(docs, tables=tables).collect()
    assert {r["doc_id"]: (r["first_doc_id"], r["distance"]) for r in found} == expected


def test_earliest_near_lines_match_exact_comparison(spark):
    r, lines = random.Random(5), {"", "a", "ab"}
    while len(lines) < 300:
        line = list(r.choice(["abababababab", "aaaaaaaaaa", "abbéabcabca"]))
        for _ in range(r.randint(0, 4)):
            at = r.randrange(len(line))
            line[at : at + r.randint(0, 1)] = r.choice(["", "a", "b", "é"])
        lines.add("".join(line))
    lines = r.sample(sorted(lines), len(lines))
    rows = [(i, line, (i, 0, 0)) for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "line long, content string, first struct<doc_id: long, digest: long, number: int>")
    near = {i: [j for j in range(i) if _edits(lines[j].encode(), line.encode()) <= 2] for i, line in enumerate(lines)}
    found = {r["b"]: r["a"] for r in nearlines.earliest_near_lines(table, Intermediates()).collect()}
    assert found == {i: js[0] for i, js in near.items() if js}


def test_short_lines_repeat_only_equal_ones(spark):
    long = prose(70, 12)
    docs = [(1, f"Share this\n\n{long}\nPage 1"), (2, f"Share this\n\n{long}x\nPage 2\n \nPage 2\n "), (3, "Share this")]
    found = {r["doc_id"]: (r["text"], r["lines_dropped"]) for r in linededup.drop_repeated_lines(frame(spark, docs)).collect()}
    assert found == {1: (docs[0][1], 0), 2: ("\nPage 2\n \n ", 3), 3: ("", 1)}


def _edits(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_benchmark_passages_are_found(spark):
    items = [("long", prose(50, 30)), ("short", "Only four words here")]
    own = prose(60, 40)
    docs = [(1, f"{own} {' '.join(items[0][1].upper().replace('É', 'é').split()[3:17])}, {own}"), (2, f"{own}; only FOUR words here"), (3, own)]
    found = decontamination.find_contamination(frame(spark, docs), spark.createDataFrame(items, "item_id string, text string"))
    assert {r["doc_id"]: (r["n_hit"], r["n_items"]) for r in found.collect()} == {1: (14, 1), 2: (4, 1), 3: (0, 0)}


def test_sequences_are_full_and_gapless(spark):
    docs = frame(spark, [(i, prose(i, 1 + i * 7)) for i in range(120)])
    places = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), capacity=512, keep_ids=True).toPandas()
    for _, one in places.sort_values("offset").groupby("sequence_id"):
        assert one.length.sum() <= 512 and list(one.offset) == [0, *one.length.cumsum()[:-1]]
    assert places.sequence_id.nunique() <= places.length.sum() // 512 + 2
    assert (places.length == places.ids.map(len)).all()


def test_toxicity_fit_holds_each_training_token_once():
    # Made-up texts; only the number of their words matters.
    texts = [" ".join(f"w{(i * 31 + j) % 5000}" for j in range(1000)) + " troll" * (i % 2) for i in range(600)]
    table = pa.table({"text": texts, "label": [i % 2 for i in range(600)]})
    tracemalloc.start()
    try:
        toxicity.fit(table, rounds=2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 220 * 600_000


def test_toxic_words_are_located():
    insults = {1: " Troll!", 3: " How vile."}
    texts = [prose(i, 30) + insults.get(i % 4, " How nice.") for i in range(60)]
    model = toxicity.fit(pa.table({"text": texts, "label": [i % 2 for i in range(60)]}))
    words = toxicity.Words(pa.array(["Such a troll, " + prose(99, 20), prose(98, 20)]), inside=toxicity.IS_ALPHANUMERIC)
    chance = model.marginals(words, toxicity.token_features(words))
    assert chance.argmax() == 2 and chance[2] > 0.5 and chance[words.row == 1].max() < 0.5


def test_line_removal_runs_on_its_own_result_and_leaves_one_table(spark):
    docs = frame(spark, [(i, f"{prose(300, 9)}\n{prose(301 + i, 9)}") for i in range(4)])
    before = set(os.listdir(checkpoint_root(spark)))
    once = linededup.drop_repeated_lines(docs)
    assert [n.rsplit("-", 1)[0] for n in set(os.listdir(checkpoint_root(spark))) - before] == ["dropped-lines"]
    assert once.agg({"lines_dropped": "sum"}).first()[0] == 3
    again = linededup.drop_repeated_lines(once)
    assert again.columns == once.columns and again.agg({"lines_dropped": "sum"}).first()[0] == 0
