"""Repair conversations by the cheapest edits that make them alternate properly.

A proper conversation may open with a system turn, then pairs of user and
assistant turns follow; none at all is proper too.  Every row is kept, given
another role or deleted, and turns without text may be inserted.

Iterative-deepening A* looks for the edits: a depth-first search tries them in
ASCII order of their letters and gives up a branch once its cost, and the least
that the rows ahead must cost, exceed a bound.  The bound then rises to the
smallest cost that was cut off.  A table remembers with how much left a state
has failed.  So the first repair found is the cheapest, and of equally cheap
ones the first by its letters.

Null roles and texts count as empty.  Rows sort by turn, null first, then by
role and text.  A conversation is held in the memory of one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from chainsift.llm.groups import map_groups

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

#: Places in a proper conversation: its start, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may come next and the place it leads to.  A system turn may only be kept, and only at the start.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COMPLETE = {START, ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

_VISIBLE = re.compile(r"[^ \t-\r]")
_WHITE = " \t\n\v\f\r"
_PAIRS = {"su", "ua", "au"}


def faults(rows: list[tuple[str, str]]) -> list[str]:
    """Each row's first fault: blank, duplicate, truncated, or none."""
    seen, found = set(), []
    for role, text in rows:
        if not _VISIBLE.search(text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif text.rstrip(_WHITE)[-1] not in ".!?":
            fault = "truncated"
        else:
            fault = ""
        seen.add((role, text))
        found.append(fault)
    return found


def _steps(row: tuple[str, str] | None, place: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits at a place, in ASCII order: letter, cost, rows used, next place."""
    if row is not None:
        yield DELETE, DELETE_COST, 1, place
    yield INSERT, INSERT_COST, 0, NEXT[place]
    if row is not None and row[1] not in ("blank", "duplicate"):
        more = TRUNCATED_COST if row[1] == "truncated" else 0
        role = INITIALS.get(row[0][:1])
        if role == NEXT[place] or (role == SYSTEM and place == START):
            yield KEEP, more, 1, role
        yield REROLE, REROLE_COST + more, 1, NEXT[place]


def _least_ahead(rows: list[tuple[str, str]]) -> list[list[int]]:
    """By row and place, what the rows from there on cost at least: the cost if they might end anywhere."""
    ahead = [[0] * 4]
    for row in reversed(rows):
        after = ahead[-1]
        now = [min(cost + after[to] for _, cost, used, to in _steps(row, place) if used) for place in range(4)]
        # One inserted turn may pay off; a second in a row never does before the end.
        ahead.append([min(now[place], INSERT_COST + now[NEXT[place]]) for place in range(4)])
    return ahead[::-1]


def cheapest_edits(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best repair of (role, fault) rows."""
    ahead = _least_ahead(rows)
    bound = ahead[0][START]
    while True:
        failed: dict[tuple[int, int], int] = {}
        higher = None
        # Each entry of the path: row, place, cost so far, its remaining edits, the letter that led there.
        path = [(0, START, 0, _steps(rows[0] if rows else None, START), "")]
        while path:
            at, place, cost, steps, _ = path[-1]
            if at == len(rows) and place in COMPLETE:
                return cost, "".join(entry[4] for entry in path)
            for letter, price, used, to in steps:
                row, total = at + used, cost + price
                least = total + ahead[row][to]
                if least > bound:
                    higher = least if higher is None else min(higher, least)
                elif failed.get((row, to), -1) < bound - total:
                    path.append((row, to, total, _steps(rows[row] if row < len(rows) else None, to), letter))
                    break
            else:
                failed[at, place] = max(failed.get((at, place), -1), bound - cost)
                path.pop()
        bound = higher


def apply_edits(rows: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    out, place, rest = [], START, iter(rows)
    for letter in edits:
        role, text = (None, "") if letter == INSERT else next(rest)
        if letter == DELETE:
            continue
        place = INITIALS[role[0]] if letter == KEEP else NEXT[place]
        out.append((role if letter == KEEP else ROLES[place], text))
    return out


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per ``conv_id`` of (conv_id, turn, role, text): what was wrong, the edits and the repaired ``turns``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    don't follow each other, ``audit`` holds the letters of the edits.
    """
    repaired = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def solve(key: tuple, group: pa.Table) -> pa.Table:
        numbers, roles, texts = (group[name].to_pylist() for name in ("turn", "role", "text"))
        ordered = sorted((n is not None, n or 0, r or "", t or "") for n, r, t in zip(numbers, roles, texts, strict=True))
        known = {n for present, n, _, _ in ordered if present}
        rows = [(role, text) for _, _, role, text in ordered]
        found = faults(rows)
        initials = [role[:1] for role, _ in rows]
        cost, edits = cheapest_edits([(role, fault) for (role, _), fault in zip(rows, found, strict=True)])
        values = [
            max(known) - min(known) + 1 - len(known) if known else 0,
            *[found.count(name) for name in ("blank", "duplicate", "truncated")],
            sum(a + b not in _PAIRS for a, b in zip(initials, initials[1:], strict=False)),
            cost,
        ]
        result = [{"role": role, "text": text} for role, text in apply_edits(rows, edits)]
        columns = {name: pa.array([value], pa.int64()) for name, value in zip(counts, values, strict=True)}
        return pa.table({"conv_id": group["conv_id"][:1], **columns, "audit": [edits], "turns": pa.array([result], repaired)})

    numbers = ", ".join(f"{name} long" for name in counts)
    schema = f"conv_id long, {numbers}, audit string, turns array<struct<role: string, text: string>>"
    return map_groups(turns.select("conv_id", "turn", "role", "text"), ["conv_id"], solve, schema)


def repaired_digest(turns: str = "turns") -> Column:
    """SHA-256 of the repaired turns as ``role:text`` lines."""
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return F.sha2(F.array_join(lines, "\n"), 256)
