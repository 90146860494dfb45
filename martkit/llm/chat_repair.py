"""Repair of chats whose turns are blank, repeated, cut short or out of order.

A sound chat has an optional system turn, then user and assistant turns by turns, ending with the
assistant's. The cheapest edits that get there are a shortest path in a lattice: a node is a number of
turns read and the role that was written last, an edge is an edit. Two searches, one from the start
and one from the end, each with a heap, meet in the middle. Paths of equal cost are all followed to
their crossings, and the one whose edits come first in the alphabet is taken.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits. A turn that is kept or given a new role although it is cut short costs one more.
KEEP, RENAME, DELETE, INSERT, CUT_SHORT = 0, 2, 3, 2, 1
#: What has been written last: nothing, a system, a user or an assistant turn; and what may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [(NOTHING, "s", SYSTEM), (NOTHING, "u", USER), (SYSTEM, "u", USER), (USER, "a", ASSISTANT), (ASSISTANT, "u", USER)]
ROLES = {USER: "user", ASSISTANT: "assistant"}
SCHEMA = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired array<struct<role:string,text:string>>")


def _edits(turn: tuple[str, bool, bool] | None, initial: str) -> list[tuple[int, str]]:
    """Cost and letter of the edits that write a role from a turn, or from none (an insertion)."""
    if turn is None:
        return [] if initial == "s" else [(INSERT, "I")]
    role, must_go, cut = turn
    if must_go:
        return []
    keep = [(KEEP + cut * CUT_SHORT, "K")] if role == initial else []
    return keep + ([] if initial == "s" else [(RENAME + cut * CUT_SHORT, "R")])


def _steps(turns: tuple, node: tuple[int, int], forward: bool):
    """Edges that leave a node, or that lead to it: the other node, the cost and the edit's letter."""
    read, last = node
    here = (turns[read] if read < len(turns) else None) if forward else (turns[read - 1] if read else None)
    move = 1 if forward else -1
    if here is not None:
        yield (read + move, last), DELETE, "D"
    for before, initial, after in FOLLOWS:
        if last == (before if forward else after):
            other = after if forward else before
            for cost, letter in _edits(None, initial):
                yield (read, other), cost, letter
            if here is not None:
                for cost, letter in _edits(here, initial):
                    yield (read + move, other), cost, letter


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: tuple[tuple[str, bool, bool], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a chat: Keep, Rename, Delete, Insert; ties go to the least letters.

    Each turn is its role's initial, whether it must be deleted, and whether it is cut short.
    """
    if not turns:
        return 0, ""
    end = len(turns)
    # among equal costs the search goes along the turns, so that free edits never come too late
    heaps = [[(0, 0, "", (0, NOTHING))], [(0, 0, "", (end, NOTHING)), (0, 0, "", (end, ASSISTANT))]]
    settled: list[dict] = [{}, {}]
    best = (DELETE * end + 1, "")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best[0]:
        side = 0 if heaps[0][0] <= heaps[1][0] else 1
        cost, _, letters, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost, letters
        for other, more, letter in _steps(turns, node, side == 0):
            if other in settled[1 - side]:
                rest = settled[1 - side][other]
                path = letters + letter + rest[1] if side == 0 else rest[1] + letter + letters
                best = min(best, (cost + more + rest[0], path))
            if other not in settled[side]:
                so_far = letters + letter if side == 0 else letter + letters
                heapq.heappush(heaps[side], (cost + more, other[0] if side == 0 else end - other[0], so_far, other))
    return best


def repair(turns: list[dict]) -> tuple:
    """The fields of ``SCHEMA`` for one chat, whose ``turns`` have ``turn``, ``role`` and ``text`` and are in order."""
    seen, marks, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for t in turns:
        role, text = t["role"] or "", t["text"] or ""
        shown = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        marks.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = cheapest_edits(tuple(marks))
    left, last, out = iter(turns), NOTHING, []
    for letter in audit:
        turn = {"role": "", "text": ""} if letter == "I" else next(left)
        if letter != "D":
            last = SYSTEM if letter == "K" and (turn["role"] or "").startswith("s") else ASSISTANT if last == USER else USER
            out.append({"role": turn["role"] if letter == "K" else ROLES[last], "text": turn["text"] or ""})
    numbers = {t["turn"] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marks, marks[1:]))
    return gaps, *counts.values(), illegal, cost, audit, out


def repair_chats(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per chat: its ``key``, the faults found, the cost and letters of the edits, and the repaired turns.

    ``turns`` has the columns ``key``, ``turn``, ``role`` and ``text``; others are ignored. Turns are taken by
    number, those without one first, then by role and text. A row with neither role nor text is no
    turn, but its chat is listed; a chat without turns has zeros and no edits. Rows without a
    key form one chat. A chat is one row of the result and is repaired in the memory of one task.
    """
    held = F.when(F.col("role").isNotNull() | F.col("text").isNotNull(), F.struct(F.col("turn").cast("bigint").alias("turn"), "role", "text"))
    chats = turns.groupBy(F.col(key).alias("chat")).agg(F.sort_array(F.collect_list(held)).alias("turns"))
    fields = pa.schema([("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
                        ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # few chats at a time, because some are long
                part = batch.slice(at, 256)
                rows = [repair(chat) for chat in part.column("turns").to_pylist()]
                columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), fields)]
                yield pa.RecordBatch.from_arrays([part.column("chat"), *columns], ["chat", *fields.names])

    kind = turns.schema[key].dataType.simpleString()
    return chats.mapInArrow(run, f"chat {kind}, {SCHEMA}").withColumnRenamed("chat", key)
