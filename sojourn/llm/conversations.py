"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A good conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. The cheapest edits that lead there are found by a Viterbi pass over the turns in
order. Its survivors, one for each state of the pattern, are leaves of a tree of back pointers with
reference counts. As soon as all of them share an ancestor, the edits up to it are final: they are
emitted and forgotten, so memory holds the unresolved turns only. Survivors that cost the same are
told apart by all their unresolved edits; their ranks carry that comparison from turn to turn.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cost of each edit: K keeps a turn, R changes its role, D deletes it, I inserts an empty one.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
#: Cost of leaving a turn in place whose text is cut off.
TRUNCATED_COST = 3
FAULTS = ("blank", "duplicate", "truncated")

# States: nothing yet, after the system turn, after a user's and after an assistant's turn.
_NEXT = (2, 2, 3, 2)
_COMPLETE = (0, 3)
_ROLES = {2: "user", 3: "assistant"}
_BATCH_ROWS = 5000


@cache
def _steps(state: int, initial: str, fault: str | None) -> tuple[tuple[int, int, str], ...]:
    """(next state, cost, edits) of the ways to take one turn, insertions before it included."""
    found = []
    cut = TRUNCATED_COST if fault == "truncated" else 0
    for inserted in range(3):
        cost, edits = inserted * COSTS["I"], "I" * inserted
        found.append((state, cost + COSTS["D"], edits + "D"))
        if fault not in ("blank", "duplicate"):
            follows = _NEXT[state]
            found.append((follows, cost + COSTS["R"] + cut, edits + "R"))
            if initial == _ROLES[follows][0]:
                found.append((follows, cost + cut, edits + "K"))
            if state == 0 and initial == "s":
                found.append((1, cost + cut, edits + "K"))
        state = _NEXT[state]
    best = {}
    for step in sorted(found, key=lambda x: (x[1], x[2])):
        best.setdefault(step[0], step)
    return tuple(best.values())


class _Node:
    """Edits of one turn behind those of its parent; refs counts children and survivors."""

    __slots__ = ("parent", "edits", "refs")

    def __init__(self, parent: _Node | None, edits: str) -> None:
        self.parent, self.edits, self.refs = parent, edits, 1
        if parent is not None:
            parent.refs += 1

    def release(self) -> None:
        node = self
        while node is not None:
            node.refs -= 1
            if node.refs:
                return
            node = node.parent


class Repair:
    """Takes the turns of one conversation in order and emits the cheapest edits."""

    def __init__(self) -> None:
        self.root = _Node(None, "")
        #: Per state: cost, rank among the survivors' edits, leaf.
        self.survivors = {0: (0, 0, self.root)}

    def take(self, initial: str, fault: str | None) -> list[str]:
        """Edits that became final with this turn, one string for each of the earliest turns."""
        best: dict[int, tuple] = {}
        for state, (cost, rank, leaf) in self.survivors.items():
            for follows, more, edits in _steps(state, initial, fault):
                known = best.get(follows)
                if known is None or (cost + more, rank, edits) < known[:3]:
                    best[follows] = (cost + more, rank, edits, leaf)
        # An assistant's turn allows all that may follow in other states, after one deletion at most.
        if 3 in best:
            enough = best[3][0]
            for state, spare in ((0, COSTS["D"]), (1, 0)):
                if state in best and best[state][0] > enough + spare:
                    del best[state]
        order = sorted(best, key=lambda state: best[state][1:3])
        old = [leaf for _, _, leaf in self.survivors.values()]
        self.survivors = {
            state: (best[state][0], rank, _Node(best[state][3], best[state][2]))
            for rank, state in enumerate(order)
        }
        for leaf in old:
            leaf.release()
        return self._settled() if self.root.refs == 1 else []

    def _settled(self) -> list[str]:
        """The edits between the root and the survivors' last common ancestor, which is the new root."""
        path = [next(iter(self.survivors.values()))[2]]
        while path[-1] is not self.root:
            path.append(path[-1].parent)
        edits = []
        while len(path) > 1 and path[-1].refs == 1:
            path.pop()
            edits.append(path[-1].edits)
            path[-1].parent = None
        self.root = path[-1]
        return edits

    def finish(self) -> list[str]:
        """The remaining edits; the last string holds the insertions behind the last turn."""
        options = []
        for state, (cost, rank, leaf) in self.survivors.items():
            for inserted in range(3):
                if state in _COMPLETE:
                    options.append((cost + inserted * COSTS["I"], rank, "I" * inserted, leaf))
                state = _NEXT[state]
        _, _, last, leaf = min(options, key=lambda x: x[:3])
        edits = [last]
        while leaf is not self.root:
            edits.append(leaf.edits)
            leaf = leaf.parent
        return edits[::-1]


class _Output:
    """Repaired turns of one conversation, in the columns of _EDITS."""

    def __init__(self, conversation: int | None, rows: list[tuple]) -> None:
        self.conversation, self.rows, self.state = conversation, rows, 0

    def add(self, edits: str, waiting: deque) -> None:
        for edit in edits:
            turn = given = fault = role = text = None
            if edit != "I":
                turn, given, fault, text = waiting.popleft()
            if edit == "K":
                role = given
                self.state = 1 if self.state == 0 and given[:1] == "s" else _NEXT[self.state]
            elif edit in "IR":
                self.state = _NEXT[self.state]
                role = _ROLES[self.state]
                text = "" if edit == "I" else text
            self.rows.append((self.conversation, turn, given, fault, edit, role, text))


_EDITS = ("conv_id long, turn long, given_role string, fault string, edit string, role string, "
          "text string")
_ARROW = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("given_role", pa.string()),
                    ("fault", pa.string()), ("edit", pa.string()), ("role", pa.string()),
                    ("text", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    repair, waiting, rows, output = None, deque(), [], None
    for batch in batches:
        for conversation, turn, role, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
            if output is None or output.conversation != conversation:
                if output is not None:
                    for edits in repair.finish():
                        output.add(edits, waiting)
                repair, output = Repair(), _Output(conversation, rows)
            waiting.append((turn, role, fault, text))
            for edits in repair.take(role[:1], fault):
                output.add(edits, waiting)
            if len(rows) >= _BATCH_ROWS:
                yield _batch(rows, _ARROW)
                rows.clear()
    if output is not None:
        for edits in repair.finish():
            output.add(edits, waiting)
    yield _batch(rows, _ARROW)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair each conversation of turns(conv_id, turn, role, text).

    One row for each edit, in order within its conversation: conv_id, turn, given_role, fault, edit
    (K, R, D or I), role and text. The last two hold the repaired turn, role being null for deleted
    ones; inserted turns have neither turn, given_role nor fault. A turn's fault is the first that
    applies: blank (no words), duplicate (role and text occurred before) or truncated (the last
    character that is no white space is none of . ! ?). Blank and duplicate turns are deleted; a
    truncated one costs extra where it stays. Of equally cheap repairs the one whose edits sort first
    is taken. Turns are taken by number, nulls first, then by role and text. Null roles and texts
    are empty. Rows without conv_id form one conversation. Further columns are ignored.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"),
        text.alias("text"),
    ).repartition("conv_id")
    # One shuffle deals out whole conversations; the windows and sorts below work within it.
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.asc_nulls_first("turn"))
    last = F.right(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (
        F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    ordered = (
        rows.withColumn("fault", fault)
        .sortWithinPartitions(F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", "text",
                              (F.col("fault") == "duplicate").asc_nulls_first())
        .select("conv_id", "turn", "role", "fault", "text")
    )
    return ordered.mapInArrow(_repair, _EDITS)


_SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
            "cost long, audit string, repaired_sha256 string")
_SUMMARY_ARROW = pa.schema(
    [("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", *FAULTS, "illegal", "cost")),
     ("audit", pa.string()), ("repaired_sha256", pa.string())]
)


class _Summary:
    """Counts and digests of one conversation's edits, taken in order."""

    def __init__(self, conversation: int | None) -> None:
        self.conversation, self.digest, self.started = conversation, hashlib.sha256(), False
        self.faults, self.illegal, self.cost = dict.fromkeys(FAULTS, 0), 0, 0
        self.turns, self.first, self.last, self.before = 0, None, None, None
        self.audit: list[str] = []

    def add(self, turn, given, fault, edit, role, text) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit]
        if edit != "I":
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
            if self.before is not None and self.before + given[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = given[:1]
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED_COST if fault == "truncated" and edit != "D" else 0
        if edit != "D":
            self.digest.update(f"{'\n' if self.started else ''}{role}:{text}".encode())
            self.started = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost,
                "".join(self.audit), self.digest.hexdigest())


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own, rows = None, []
    for batch in batches:
        for conversation, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if own is None or own.conversation != conversation:
                if own is not None:
                    rows.append(own.row())
                own = _Summary(conversation)
            own.add(*edit)
        yield _batch(rows, _SUMMARY_ARROW)
        rows = []
    if own is not None:
        yield _batch([own.row()], _SUMMARY_ARROW)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation with its faults and its repair.

    gaps counts the turn numbers missing between the first and the last; blank, duplicate and
    truncated count faulty turns; illegal counts neighbours whose roles do not follow each other.
    cost and audit describe the edits of repair_conversations, and repaired_sha256 is the digest of
    the repaired turns, as role:text lines.
    """
    return repair_conversations(turns).mapInArrow(_summarise, _SUMMARY)
