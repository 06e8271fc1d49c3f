"""Repair of made-up conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from carelytics.llm.conversations import Repairer, conversation_reports, repair_conversations

TURNS = "conv_id long, turn long, role string, text string"
COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def cheapest(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the best edits of ``(initial, must_go, truncated)`` turns, by trying all of them."""
    found = []
    for n in range(2 * len(rows) + 3):
        for letters in itertools.product("KRDI", repeat=n):
            if n - letters.count("I") != len(rows) or letters.count("I") > 2:
                continue
            left, cost, roles = iter(rows), 0, [""]
            for letter in letters:
                initial, must_go, truncated = ("", False, False) if letter == "I" else next(left)
                cost += COST[letter] + 5 * (truncated and letter != "D")
                if letter != "D":
                    roles = [r + c for r in roles for c in (initial if letter == "K" else "ua")] if not must_go and (initial or letter != "K") else []
            if any(re.fullmatch("(s?(ua)+)?", r) for r in roles):
                found.append((cost, "".join(letters)))
    return min(found)


def test_repairs_are_the_cheapest_and_least():
    r = random.Random(2)
    for _ in range(150):
        rows = [(r.choice("suauat"), r.random() < 0.2, r.random() < 0.2) for _ in range(r.choice([1, 2, 3, 3]))]
        repairer, letters = Repairer(), ""
        for initial, must_go, truncated in rows:
            letters += "".join(e.letter for e in repairer.add(initial, "", must_go, truncated and not must_go))
        letters += "".join(e.letter for e in repairer.finish())
        assert (repairer.cost, letters) == cheapest([(i, m, t and not m) for i, m, t in rows]), rows


def test_open_part_stays_short():
    r, repairer, final, most = random.Random(3), Repairer(), 0, 0
    for i in range(20_000):
        final += sum(1 for _ in repairer.add(r.choice("uuaas"), "", r.random() < 0.1, r.random() < 0.1))
        most = max(most, max(len(repairer._back_from(e)) for _, e in repairer.ways.values()))
    assert final > 19_000 and most < 200


def test_faults_are_counted_and_repaired(spark):
    # Made-up chat turns: a gap, a repeat, a blank and a cut-off turn.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
        (1, 5, "user", "Hi."), (1, 6, "user", "Why?"), (1, 7, "assistant", " \n"), (1, 8, "assistant", "Because"),
        (2, None, "user", None), (2, None, None, "Yes."), (3, 4, "user", "One."), (3, 5, "user", "Two. "), (None, 1, "user", "A."),
    ]
    turns = spark.createDataFrame([(*row, 1) for row in rows], TURNS + ", repeated int").repartition(5)
    named = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4, None)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in conversation_reports(turns, named).collect()}
    digest = {i: hashlib.sha256(t.encode()).hexdigest() for i, t in {
        1: "system:Be kind.\nuser:Hi.\nassistant:Hello.", 2: "", 3: "user:One.\nassistant:Two. "}.items()}
    assert found == {
        1: (2, 1, 2, 1, 3, 10, "KKKDDDDD", digest[1]),
        2: (0, 1, 0, 0, 1, 4, "DD", digest[2]),
        3: (0, 0, 0, 0, 1, 1, "KR", digest[3]),
        4: (0, 0, 0, 0, 0, 0, "", digest[2]),
        None: (0, 0, 0, 0, 0, 2, "D", digest[2]),
    }
    repaired = repair_conversations(turns).where("conv_id = 3").orderBy("number").collect()
    assert [tuple(r)[1:] for r in repaired] == [(0, "K", "user", "One."), (1, "R", "assistant", "Two. ")]
    assert conversation_reports(turns.limit(0)).count() == repair_conversations(turns.limit(0)).count() == 0
