"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

The cheapest edits that make a conversation well formed are found by Viterbi's
algorithm over four states: nothing said yet, after the system's turn, after a
user's, after an assistant's. The best ways into all states form a tree of
edits that point back at each other. Every edit counts the ones behind it;
as soon as all ways share their earliest edit, it is final, is handed on and
forgotten. So a conversation of any length is repaired while it streams by,
and only the open part of it is held. Ways of equal cost are compared over
the whole stretch in which they differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.session import store

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# From which states each role may speak next, by its initial; the conversation ends after an assistant, or empty.
FOLLOWS = {"s": (SYSTEM, (START,)), "u": (USER, (START, SYSTEM, ASSISTANT)), "a": (ASSISTANT, (USER,))}
ENDS = (START, ASSISTANT)


class Edit:
    """One edit on the way into a state, with how many later edits build on it."""

    __slots__ = ("letter", "role", "text", "before", "depth", "users")

    def __init__(self, letter: str, role: str | None, text: str | None, before: Edit | None):
        self.letter, self.role, self.text, self.before, self.users = letter, role, text, before, 0
        self.depth = before.depth + 1 if before else 0
        if before:
            before.users += 1


def _smaller(one: Edit, other: Edit) -> bool:
    """Whether the letters on the way to ``one`` come before those on the way to ``other``, in ASCII order."""
    letters = [[], []]
    while one is not other:
        side = int(other.depth > one.depth)
        if side:
            letters[1].append(other.letter)
            other = other.before
        else:
            letters[0].append(one.letter)
            one = one.before
    return letters[0][::-1] < letters[1][::-1]


class Repairer:
    """Repairs one conversation turn by turn; ``add`` and ``finish`` yield the edits that have become final."""

    def __init__(self):
        self.root = Edit("", None, None, None)
        self.root.users = 1
        self.ways: dict[int, tuple[int, Edit]] = {START: (0, self.root)}
        self.cost = 0

    def _offer(self, ways: dict, state: int, cost: int, letter: str, role: str | None, text: str | None, before: Edit) -> None:
        """Go into ``state`` by this edit if no way found so far is better. A way counts as a user of its last edit."""
        best = ways.get(state)
        if best and best[0] < cost:
            return
        edit = Edit(letter, role, text, before)
        if best and best[0] == cost and not _smaller(edit, best[1]):
            before.users -= 1
            return
        edit.users = 1
        ways[state] = cost, edit
        if best:
            self._release(best[1])

    def _release(self, edit: Edit) -> None:
        """One use less of an edit; those that nothing uses any more are forgotten."""
        edit.users -= 1
        while not edit.users and edit is not self.root:
            edit = edit.before
            edit.users -= 1

    def _with_inserts(self) -> None:
        """Also reach each state by inserting turns."""
        for _ in range(2):
            for state, sources in (FOLLOWS["u"], FOLLOWS["a"]):
                for source in sources:
                    if source in self.ways:
                        cost, before = self.ways[source]
                        self._offer(self.ways, state, cost + COSTS[INSERT], INSERT, ROLES[state], "", before)

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> Iterator[Edit]:
        """The next turn; ``must_go`` if it has to be deleted."""
        self._with_inserts()
        ways: dict[int, tuple[int, Edit]] = {}
        for state, (cost, before) in self.ways.items():
            self._offer(ways, state, cost + COSTS[DELETE], DELETE, None, None, before)
        for initial, (state, sources) in () if must_go else FOLLOWS.items():
            for source in sources:
                if source in self.ways:
                    cost, before = self.ways[source]
                    cost += TRUNCATED_COST * truncated
                    if role[:1] == initial:
                        self._offer(ways, state, cost, KEEP, role, text, before)
                    if state in ROLES:
                        self._offer(ways, state, cost + COSTS[REROLE], REROLE, ROLES[state], text, before)
        self._drop_hopeless(ways)
        replaced, self.ways = self.ways, ways
        for _, edit in replaced.values():
            self._release(edit)
        if self.root.users == 1:
            # All ways begin with the same edit, so any of them shows which.
            for edit in self._back_from(next(iter(ways.values()))[1]):
                if self.root.users != 1:
                    break
                edit.before, self.root = None, edit
                yield edit

    def _drop_hopeless(self, ways: dict) -> None:
        """Drop ways that have said next to nothing and cost more than one that can be continued in the same manner.

        After an assistant, all that can follow the system's turn can follow,
        and all that can follow nothing but a system's turn, which can be deleted.
        """
        free = [cost + (COSTS[INSERT] if state == USER else 0) for state, (cost, _) in ways.items() if state in ROLES]
        for state, more in ((START, COSTS[DELETE]), (SYSTEM, 0)):
            if free and state in ways and ways[state][0] > min(free) + more:
                self._release(ways.pop(state)[1])

    def _back_from(self, edit: Edit) -> list[Edit]:
        """The open edits up to this one, the earliest first."""
        open_ = []
        while edit is not self.root:
            open_.append(edit)
            edit = edit.before
        return open_[::-1]

    def finish(self) -> list[Edit]:
        """The remaining edits; ``cost`` is then that of all."""
        self._with_inserts()
        ends = [self.ways[s] for s in ENDS if s in self.ways]
        self.cost, best = ends[0]
        for cost, edit in ends[1:]:
            if cost < self.cost or cost == self.cost and _smaller(edit, best):
                self.cost, best = cost, edit
        return self._back_from(best)


SPACE = " \t\n\v\f\r"
GOOD_PAIRS = {"su", "ua", "au"}
FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


class _Conversation:
    """Counts the faults of one conversation's turns, which arrive in order, and repairs them."""

    def __init__(self, key):
        self.key, self.repairer, self.faults = key, Repairer(), dict.fromkeys(FAULTS, 0)
        self.last, self.last_number = None, None

    def add(self, number: int | None, role: str, text: str, repeated: bool) -> Iterator[Edit]:
        filled, faults = text.rstrip(SPACE), self.faults
        repeated = repeated or self.last == (number, role, text)
        truncated = bool(filled) and not repeated and filled[-1] not in ".!?"
        faults["blank"] += not filled
        faults["duplicate"] += bool(filled) and repeated
        faults["truncated"] += truncated
        faults["illegal"] += self.last is not None and self.last[1][:1] + role[:1] not in GOOD_PAIRS
        if number is not None:
            # Turns arrive in order, so every step of more than one is a gap.
            faults["gaps"] += max(0, number - self.last_number - 1) if self.last_number is not None else 0
            self.last_number = number
        self.last = number, role, text
        return self.repairer.add(role, text, not filled or repeated, truncated)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, list[Edit], bool]]:
    """Each conversation with the edits that a turn made final; the last time with the rest of them and True."""
    current = None
    for batch in batches:
        for key, number, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or key != current.key:
                if current:
                    yield current, current.repairer.finish(), True
                current = _Conversation(key)
            yield current, list(current.add(number, role, text, repeated)), False
    if current:
        yield current, current.repairer.finish(), True


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, audit, digest, between = [], [], hashlib.sha256(), ""

    def written() -> pa.RecordBatch:
        names = ("conv_id", *FAULTS, "cost", "audit", "repaired_sha256")
        return pa.record_batch([pa.array(c) for c in zip(*rows)], names)

    for conversation, edits, ended in _conversations(batches):
        for edit in edits:
            audit.append(edit.letter)
            if edit.letter != DELETE:
                digest.update(f"{between}{edit.role}:{edit.text}".encode())
                between = "\n"
        if ended:
            faults = conversation.faults.values()
            rows.append((conversation.key, *faults, conversation.repairer.cost, "".join(audit), digest.hexdigest()))
            audit, digest, between = [], hashlib.sha256(), ""
            if len(rows) == 5000:
                yield written()
                rows = []
    if rows:
        yield written()


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, number = [], 0
    names = ("conv_id", "number", "edit", "role", "text")
    for conversation, edits, ended in _conversations(batches):
        for edit in edits:
            if edit.letter != DELETE:
                rows.append((conversation.key, number, edit.letter, edit.role, edit.text))
                number += 1
        number = 0 if ended else number
        if len(rows) >= 1000:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)
            rows = []
    if rows:
        yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation one after the other, with whether an earlier turn has the same role and text.

    Only which turns repeat is found by grouping, without their texts; a
    conversation is then read as a stream, so its length does not matter.
    """
    empty = F.lit("")
    rows = turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    said = [F.xxhash64("role", "text").alias("_said"), F.xxhash64("text", F.lit(1), "role").alias("_also")]
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    repeated = (
        rows.select(F.col("conv_id").alias("_of"), *said, place.alias("place"))
        .groupBy("_of", "_said", "_also")
        .agg(F.min("place").alias("_first"), F.max("place").alias("_last"))
        .where("_first <> _last")
    )
    repeated = store(repeated.withColumnsRenamed({"_said": "_said_first", "_also": "_also_first"}), "repeated-turns")
    same = F.col("conv_id").eqNullSafe(F.col("_of")) & (said[0] == F.col("_said_first")) & (said[1] == F.col("_also_first"))
    marked = rows.join(repeated, same, "left").select(
        "conv_id", "turn", "role", "text", F.coalesce(place > F.col("_first"), F.lit(False)).alias("repeated")
    )
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, number, edit, role, text``: the turns of every conversation after the cheapest repair.

    Conversations are taken from the columns ``conv_id, turn, role, text``, in
    the order of ``turn``, nulls first; turns of the same number are ordered by
    role and text. A repaired conversation has an optional system turn and
    then turns of user and assistant by turns, or is empty. Turns are kept
    (``edit`` K), get another role (R) or are inserted without text (I);
    deleted ones, which include all blank and repeated ones, are left out.
    Null roles and texts count as empty, and the rows without a ``conv_id`` as
    one conversation. Other columns are not read.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _in_order(turns).mapInArrow(_turns, f"conv_id {kind}, number bigint, edit string, role string, text string")


def conversation_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation and how it is repaired: one row for each ``conv_id``.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault, and ``illegal`` neighbours whose
    roles can't follow each other. ``cost`` is that of the cheapest repair,
    ``audit`` has a letter for each of its edits (K, R, D, I), and
    ``repaired_sha256`` is the digest of what repair_conversations returns,
    as lines of role, colon and text. ``conversations`` can name more
    conversations, which get zeros and empty texts if they have no turns.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in (*FAULTS, "cost"))
    reports = _in_order(turns).mapInArrow(_report, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")
    if conversations is None:
        return reports
    nothing = {**dict.fromkeys((*FAULTS, "cost"), 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    named = conversations.select(F.col("conv_id").alias("_of")).distinct()
    joined = named.join(reports, F.col("conv_id").eqNullSafe(F.col("_of")), "left")
    return joined.select(F.col("_of").alias("conv_id"), *[F.coalesce(c, F.lit(v)).alias(c) for c, v in nothing.items()])
