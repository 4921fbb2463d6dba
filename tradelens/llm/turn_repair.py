"""Conversations with broken turns, repaired with the least costly edits.

A sound conversation may begin with a system message; after that, user and
assistant take turns until the assistant has the last word. An empty one is
sound too. Roles are told by their first letter. Each row is kept, given the
role that is due, or deleted, and empty messages may be inserted between rows.

The rows of a conversation pass through one task in order of their turns. A
shortest-path search carries at most four costs from row to row and from batch
to batch: that of the best edits so far for each place in the pattern. Beside
each row it writes one small integer, the way back from all four. A second
pass, from the last row to the first, follows that way. Rows and ways wait for
it in Spark's own sort, which spills to disk, so a conversation of any length
needs no more memory than a short one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDITS = DELETE + KEEP + REROLE
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
UNFINISHED = 1  # for each truncated row that stays

# Places in the pattern: nothing yet, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)  # who speaks next, by place
MISSING = (0, 2, 1, 0)  # messages to insert for a sound end, by place
NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
# One deletion and two insertions make up for being in any other place, so a
# place that costs more than that above the cheapest one is given up.
MAX_LEAD = COSTS[DELETE] + 2 * COSTS[INSERT]

State = tuple[tuple[int, int] | None, ...]
FRESH: State = ((0, 0), None, None, None)


@cache
def advance(state: State, speaker: int, removed: bool, unfinished: bool) -> tuple[State, int]:
    """The state after one more row, and the way back from each of its places.

    A state has ``(cost, rank)`` for each place that can be reached, costs less
    the lowest one. Ranks order the edits that lead there as text, which
    settles ties; there are few different states, so most calls are looked up.
    The way back takes a byte for each place: where the row found the
    conversation, how many messages are inserted before it, and its edit.
    """
    found: dict[int, tuple[int, int, str, int]] = {}
    for origin, entry in enumerate(state):
        if entry is None:
            continue
        (cost, rank), place = entry, origin
        for inserted in range(3):
            ways = {DELETE: place}
            if not removed:
                ways[REROLE] = DUE[place]
                if speaker == DUE[place] or (speaker == SYSTEM and place == START):
                    ways[KEEP] = speaker
            for edit, after in ways.items():
                total = cost + COSTS[edit] + (UNFINISHED if unfinished and edit != DELETE else 0)
                way = (total, rank, INSERT * inserted + edit, origin | inserted << 2 | EDITS.index(edit) << 4)
                found[after] = min(way, found.get(after, way))
            place, cost = DUE[place], cost + COSTS[INSERT]
    lowest = min(way[0] for way in found.values())
    found = {place: way for place, way in found.items() if way[0] <= lowest + MAX_LEAD}
    order = sorted(way[1:3] for way in found.values())
    after = tuple((found[p][0] - lowest, order.index(found[p][1:3])) if p in found else None for p in range(4))
    return after, sum(way[3] << 8 * place for place, way in found.items())


@cache
def best_end(state: State) -> int:
    """The place from which the conversation ends best if no more rows follow."""
    return min((e[0] + MISSING[p] * COSTS[INSERT], e[1], p) for p, e in enumerate(state) if e)[2]


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number each conversation's rows and write the ways back."""
    conversation, state, number, before = None, FRESH, 0, None
    for rows in batches:
        found = []
        for conv, speaker, fault in zip(*(rows[c].tolist() for c in ("conv_id", "speaker", "fault"))):
            if conv != conversation:
                conversation, state, number, before = conv, FRESH, 0, None
            state, back = advance(state, speaker, fault in ("blank", "duplicate"), fault == "truncated")
            found.append((number, back, best_end(state), before is not None and (before, speaker) not in LEGAL))
            number, before = number + 1, speaker
        new = pd.DataFrame(found, columns=["number", "back", "end", "illegal"], index=rows.index)
        yield pd.concat([rows.drop(columns="speaker"), new], axis=1)


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide the edits from each conversation's last row to its first."""
    conversation, place = None, START
    for rows in batches:
        edits, roles, added = [], rows["role"].tolist(), []

        def insert(number: int, part: int, place: int, count: int) -> None:
            for n in range(count):
                place = DUE[place]
                added.append((conversation, number, part + n, INSERT, None, NAMES[place], "", None, False))

        for i, (conv, number, back, end) in enumerate(zip(*(rows[c].tolist() for c in ("conv_id", "number", "back", "end")))):
            if conv != conversation:
                conversation, place = conv, end
                insert(number, 3, end, MISSING[end])
            way = back >> 8 * place & 0xFF
            edits.append(EDITS[way >> 4])
            if edits[-1] == REROLE:
                roles[i] = NAMES[place]
            place = way & 3
            insert(number, 0, place, way >> 2 & 3)
        yield rows.assign(part=2, edit=edits, role=roles)[REPAIR_COLUMNS]
        if added:
            yield pd.DataFrame(added, columns=REPAIR_COLUMNS)


REPAIR_COLUMNS = ["conv_id", "number", "part", "edit", "turn", "role", "text", "fault", "illegal"]


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation of ``(conv_id, turn, role, text)`` sound.

    Returns one row for each input row and inserted message, in order of
    ``(number, part)`` within a conversation: ``edit`` (K keep, R other role, D
    delete, I insert), turn, the role after the edit, text, ``fault``
    (``blank``: no visible character; ``duplicate``: role and text seen
    earlier; ``truncated``: no ``.``, ``!`` or ``?`` at the end; else null) and
    whether its role was ``illegal`` after that of the row before. The rows
    with an edit other than D are the repaired conversation.

    Blank and duplicate rows are always deleted. Of equally cheap repairs, the
    one whose edits come first as text is taken. Rows are ordered by turn,
    those without one first, then by role and text. A null text is blank; a
    null or unknown role can't be kept. Rows without a conv_id are left out,
    other columns ignored.
    """
    shown = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(shown == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    speaker = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    rows = (
        turns.where(F.col("conv_id").isNotNull())
        .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
        .repartition("conv_id")
        .withColumns({"fault": fault, "speaker": speaker})
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
        .withColumn("turn", F.col("turn").cast("string"))  # pandas has no long with nulls
    )
    ways = "conv_id long, turn string, role string, text string, fault string, number long, back long, end int, illegal boolean"
    edits = "conv_id long, number long, part int, edit string, turn string, role string, text string, fault string, illegal boolean"
    searched = rows.mapInPandas(_search, ways).sortWithinPartitions("conv_id", F.desc("number"))
    return searched.mapInPandas(_follow, edits).withColumn("turn", F.col("turn").cast("long"))


class _Summary:
    """Counts, edits and checksum of one conversation, row by row."""

    def __init__(self, conv: int):
        self.conv, self.turns, self.first, self.last = conv, 0, None, None
        self.faults, self.illegal, self.cost = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0
        self.edits, self.digest, self.joint = [], hashlib.sha256(), b""

    def add(self, edit: str, turn: str | None, role: str | None, text: str | None, fault: str | None, illegal: bool) -> None:
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.first = turn if self.first is None else self.first
        if fault:
            self.faults[fault] += 1
        self.illegal += illegal
        self.cost += COSTS[edit] + (UNFINISHED if fault == "truncated" and edit != DELETE else 0)
        self.edits.append(edit)
        if edit != DELETE:
            self.digest.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


SUMMARY = {
    "conv_id": "long", "gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long",
    "cost": "long", "audit": "string", "repaired_sha256": "string",
}


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = None
    for rows in batches:
        done = []
        columns = (rows[c].tolist() for c in ("conv_id", "edit", "turn", "role", "text", "fault", "illegal"))
        for conv, *values in zip(*columns):
            if current is None or conv != current.conv:
                if current:
                    done.append(current.row())
                current = _Summary(conv)
            current.add(*values)
        if done:
            yield pd.DataFrame(done, columns=list(SUMMARY))
    if current:
        yield pd.DataFrame([current.row()], columns=list(SUMMARY))


def summarise_repairs(repairs: DataFrame) -> DataFrame:
    """One row for each conversation in the result of :func:`repair_turns`.

    ``gaps`` counts the turns missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the rows with that fault, ``illegal`` those
    whose role may not follow the one before. ``cost`` and ``audit`` are the
    total cost and the initials of all edits in order. ``repaired_sha256`` is
    the checksum of the repaired conversation, a line ``role:text`` for each
    message.
    """
    rows = (
        repairs.repartition("conv_id")
        .sortWithinPartitions("conv_id", "number", "part")
        .withColumn("turn", F.col("turn").cast("string"))
    )
    return rows.mapInPandas(_summarise, ", ".join(f"{name} {kind}" for name, kind in SUMMARY.items()))
