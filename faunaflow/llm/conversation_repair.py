"""Repair conversations to an optional system turn and then user and assistant turns by turns, at the least cost.

A row can be kept, given another role or deleted, and empty turns can be inserted. The cheapest edits are a shortest
path through four states: nothing kept yet, and last turn by the system, the user or the assistant. For each state only
the best path so far survives. The survivors' last steps are leaves of a tree of backpointers whose nodes count their
references; as soon as all survivors share an ancestor, the edits up to it are final and leave memory. So a
conversation is read as a stream, and only its undecided end is held.

Paths of equal cost are ordered by their edits' initials from the first undecided one on. Paths that have read the same
rows differ before either ends, and once they differ their order is settled. A rank for each survivor therefore stands
for the comparison of the whole undecided paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: State after a turn of each role; other turns don't fit there.
NEXT = {
    (NOTHING, SYSTEM): SYSTEM,
    (NOTHING, USER): USER,
    (SYSTEM, USER): USER,
    (ASSISTANT, USER): USER,
    (USER, ASSISTANT): ASSISTANT,
}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Empty turns to insert that finish a conversation in each state.
ENDINGS = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: REPLACES[x][y]: whatever follows state y can also follow state x, at this much more cost at most.
REPLACES = ((0, 0, 5, 0), (10, 0, 5, 10), (7, 5, 0, 5), (2, 0, 5, 0))

SPACE = " \t\n\x0b\x0c\r"
EDITS = "conv_id long, edit string, turn long, given_role string, fault string, role string, text string, cost long"


@dataclass(slots=True)
class Step:
    """A node of the tree: edits that end with one row, the step before them, and how many steps and survivors follow."""

    before: Step | None
    edits: str
    row: tuple | None
    references: int = 0


def _moves() -> dict[tuple[int | None, str], list[tuple[int, str, int, int]]]:
    """For a row's role and fault, all ways to read it: state before, edits, state after, cost."""
    found = {}
    for role in (SYSTEM, USER, ASSISTANT, None):
        for fault in ("", "truncated", "deleted"):
            ways = found[role, fault] = []
            for before in range(4):
                state, inserted = before, ""
                for _ in range(3):
                    cost = INSERT * len(inserted)
                    ways.append((before, inserted + "D", state, cost + DELETE))
                    if fault != "deleted":
                        extra = cost + (TRUNCATED if fault else 0)
                        if (state, role) in NEXT:
                            ways.append((before, inserted + "K", NEXT[state, role], extra + KEEP))
                        other = ASSISTANT if state == USER else USER
                        ways.append((before, inserted + "R", other, extra + REROLE))
                    state, inserted = (ASSISTANT if state == USER else USER), inserted + "I"
    return found


MOVES = _moves()


def cheapest_edits(rows: Iterable[tuple[str, str, str]]) -> Iterator[tuple[str, tuple | None]]:
    """Edits (initials, row) of one conversation in order, each as soon as it is final.

    Rows begin with role, text and fault (none, truncated, blank or duplicate). The initials are some I for inserted
    turns and the row's K, R or D; the last ones, after all rows, come without a row.
    """
    root = Step(None, "", None, 1)
    alive = {NOTHING: (0, 0, root)}
    for row in rows:
        fault = row[2] if row[2] in ("", "truncated") else "deleted"
        best: dict[int, tuple[int, int, str, int]] = {}
        for before, edits, after, cost in MOVES[INITIALS.get(row[0][:1]), fault]:
            if before in alive:
                way = (alive[before][0] + cost, alive[before][1], edits, before)
                if after not in best or way < best[after]:
                    best[after] = way
        best = {y: way for y, way in best.items() if all(other[0] + REPLACES[x][y] >= way[0] for x, other in best.items())}
        least = min(way[0] for way in best.values())
        survivors = {}
        for rank, (state, way) in enumerate(sorted(best.items(), key=lambda item: item[1][1:3])):
            parent = alive[way[3]][2]
            parent.references += 1
            survivors[state] = (way[0] - least, rank, Step(parent, way[2], row, 1))
        for _, _, step in alive.values():
            _release(step)
        alive = survivors
        if root.references == 1:
            path = _path(next(iter(alive.values()))[2], root)
            while path and root.references == 1:
                root = path.pop()
                yield root.edits, root.row
            root.before = None
    _, _, edits, state = min((cost + INSERT * len(ENDINGS[s]), rank, ENDINGS[s], s) for s, (cost, rank, _) in alive.items())
    for step in reversed(_path(alive[state][2], root)):
        yield step.edits, step.row
    if edits:
        yield edits, None


def _release(step: Step | None) -> None:
    """Take one reference away; a step without any releases the one before it."""
    while step is not None:
        step.references -= 1
        if step.references:
            return
        step = step.before


def _path(step: Step, root: Step) -> list[Step]:
    """The steps from ``step`` back to ``root``, which is left out."""
    path = []
    while step is not root:
        path.append(step)
        step = step.before
    return path


def repaired_turns(turns: DataFrame) -> DataFrame:
    """One row per edit of each conversation, in order within its partition.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A conversation is read by turn, a null turn
    first, and rows of one turn by role and text. Null roles and texts count as empty. The first fault of a row counts:
    blank (no text), duplicate (role and text seen earlier), truncated (the last character isn't one of .!?). Blank and
    duplicate rows are always deleted, and keeping a truncated one costs more. Columns: conv_id; edit (keep, rerole,
    delete or insert); turn, given_role and fault of the row, null for an insertion; role and text as repaired, null for a
    deletion; cost. A null conv_id is a conversation of its own.
    """
    return _ordered(turns).mapInArrow(lambda batches: _batches(_edits(batches), EDITS), EDITS)


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, what the repair costs, and checksums of the edits and of the result.

    gaps counts the turn numbers missing between the least and the greatest; blank, duplicate and truncated count
    faults; illegal counts neighbouring rows whose roles don't follow each other; audit has the initials of all edits;
    repaired_sha256 is taken over role:text of the repaired turns, joined by newlines. ``conversations`` (conv_id) may
    name more conversations: without any row, their counts are 0 and their audit and repaired text are empty.
    """
    reports = _ordered(turns).mapInArrow(lambda batches: _batches(_reports(_edits(batches)), REPORT), REPORT)
    if conversations is None:
        return reports
    named = conversations.select(F.col("conv_id").cast("long").alias("named")).distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    columns = [c.split()[0] for c in REPORT.split(", ")]
    joined = named.join(reports, F.col("named").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(F.col("named").alias("conv_id"), *(F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in columns[1:]))


def _ordered(turns: DataFrame) -> DataFrame:
    """Rows with their fault; each conversation lies in one partition and in order. Rows are shuffled once."""
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("seen") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    return rows.withColumn("seen", seen).withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", "seen").select("conv_id", "turn", "role", "text", "fault")


def _edits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of ``EDITS`` for a stream of ordered rows."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("role", "text", "fault", "conv_id", "turn"))))
    for conversation, turns in groupby(rows, itemgetter(3)):
        state = NOTHING
        for edits, row in cheapest_edits(turns):
            for edit in edits:
                other = ASSISTANT if state == USER else USER
                if edit == "I":
                    state = other
                    yield conversation, "insert", None, None, None, ROLES[state], "", INSERT
                    continue
                role, text, fault, _, turn = row
                if edit == "D":
                    yield conversation, "delete", turn, role, fault, None, None, DELETE
                    continue
                extra = TRUNCATED if fault else 0
                if edit == "K":
                    state = NEXT[state, INITIALS[role[:1]]]
                    yield conversation, "keep", turn, role, fault, role, text, KEEP + extra
                else:
                    state = other
                    yield conversation, "rerole", turn, role, fault, ROLES[state], text, REROLE + extra


def _reports(edits: Iterable[tuple]) -> Iterator[tuple]:
    """Rows of ``REPORT`` for a stream of edits."""
    for conversation, steps in groupby(edits, itemgetter(0)):
        faults = dict.fromkeys(("blank", "duplicate", "truncated", ""), 0)
        last = before = None
        missing = illegal = cost = 0
        audit, digest, joint = [], hashlib.sha256(), ""
        for _, edit, turn, given, fault, role, text, price in steps:
            audit.append(edit[0].upper())
            cost += price
            if edit != "insert":
                faults[fault] += 1
                illegal += before is not None and before + given[:1] not in ("su", "ua", "au")
                before = given[:1]
                if turn is not None:
                    missing += 0 if last is None else max(turn - last - 1, 0)
                    last = turn
            if role is not None:
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
        yield conversation, missing, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest()


def _batches(rows: Iterable[tuple], schema: str, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    names, types = zip(*(c.split() for c in schema.split(", ")))
    types = [pa.int64() if t == "long" else pa.string() for t in types]
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*held), types)], names=list(names))

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    if held:
        yield batch()
