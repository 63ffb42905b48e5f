"""Repairs the turn order of conversations with the fewest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Each turn is kept, given another role or deleted, and
empty turns can be inserted. The cheapest edits are found by depth-first
branch and bound over the turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cost of each edit; a cut-off turn that stays costs more.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
CUT_OFF_STAYS = 5
# What the roles so far allow next: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}
LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
BATCH = 1000
REPAIRED = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role:string,text:string>>")


def first_faults(turns: list[dict]) -> list[str]:
    """Per turn blank, duplicate, truncated or nothing: the first that applies."""
    seen, out = set(), []
    for t in turns:
        last, key = LAST_CHARACTER.search(t["text"]), (t["role"], t["text"])
        out.append("blank" if not last else "duplicate" if key in seen
                   else "truncated" if last[0] not in ".!?" else "")
        seen.add(key)
    return out


def _filled(state: int) -> int:
    """What follows when a user or assistant turn is put in, whichever fits."""
    return ASSISTANT if state == USER else USER


def _edits(initial: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """Ways to deal with the next turn (edit, its cost, what then is allowed), in ASCII order."""
    ways = [("D", COSTS["D"], state)]
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF_STAYS if fault else 0
        if (state, initial) in AFTER:
            ways.append(("K", COSTS["K"] + extra, AFTER[state, initial]))
        ways.append(("R", COSTS["R"] + extra, _filled(state)))
    return ways


def _suffix_bounds(initials: list[str], faults: list[str]) -> list[list[int]]:
    """For each place and state, what the turns from there on cost at least.

    The bounds let a conversation end anywhere, also on a user turn.
    """
    bounds = [[0] * 4]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        after = bounds[-1]
        here = [min(cost + after[then] for _, cost, then in _edits(initial, fault, s)) for s in range(4)]
        for _ in range(2):
            here = [min(here[s], COSTS["I"] + here[_filled(s)]) for s in range(4)]
        bounds.append(here)
    return bounds[::-1]


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and edits (D, I, K, R in order) of the cheapest repair; of equal ones the ASCII-least.

    Branches are taken in ASCII order. So a partial repair that reaches a place and
    state at no lower cost than an earlier one can only be worse, and so can one whose cost and
    bound together reach those of the best repair found.
    """
    n, bounds = len(initials), _suffix_bounds(initials, faults)

    def branches(at: int, state: int) -> list[tuple[str, int, int, int]]:
        ways = [(e, c, at + 1, s) for e, c, s in _edits(initials[at], faults[at], state)] if at < n else []
        return sorted([*ways, ("I", COSTS["I"], at, _filled(state))])

    # A first repair, by always taking the branch that promises most, limits the search.
    at, state, limit = 0, START, 0
    while at < n or state not in COMPLETE:
        _, cost, at, state = min(branches(at, state), key=lambda b: b[1] + bounds[b[2]][b[3]])
        limit += cost
    best, least = None, {}
    stack = [(0, START, 0, None)]
    while stack:
        at, state, cost, trail = stack.pop()
        promised = cost + bounds[at][state]
        if promised > limit or (best and promised == limit) or least.get((at, state), cost + 1) <= cost:
            continue
        least[at, state] = cost
        if at == n and state in COMPLETE:
            limit, best = cost, (trail,)
            continue
        stack += [(then, s, cost + c, (trail, edit)) for edit, c, then, s in reversed(branches(at, state))]
    edits, trail = [], best[0]
    while trail:
        trail, edit = trail
        edits.append(edit)
    return limit, "".join(reversed(edits))


def apply_edits(turns: list[dict], edits: str) -> list[dict]:
    """The repaired turns (role, text)."""
    out, state, left = [], START, iter(turns)
    for edit in edits:
        turn = {"role": "", "text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        state = AFTER[state, turn["role"][:1]] if edit == "K" else _filled(state)
        out.append({"role": turn["role"] if edit == "K" else NAMES[state], "text": turn["text"]})
    return out


def repaired(turns: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation."""
    faults, initials = first_faults(turns), [t["role"][:1] for t in turns]
    cost, audit = cheapest_edits(initials, faults)
    places = {t["turn"] for t in turns} - {None}
    return {"gaps": max(places) - min(places) + 1 - len(places) if places else 0,
            **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired": apply_edits(turns, audit)}


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repairs conversations, one per row, each with its ``turns`` (turn, role, text).

    Other columns are kept, but for those of the result's names. Turns are taken by
    their number, those without one first, and equal ones by role and text. A null role or
    text reads as one space, so such a turn is not kept as it is. A conversation without turns
    costs nothing. Reports missing turn numbers (gaps), turns by their first fault, neighbours
    whose roles do not fit (illegal), the edits with their cost, and the repaired turns. A
    conversation is one row, so its turns must fit into a task's memory.
    """
    turns = F.sort_array(F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        t["turn"].cast("long").alias("turn"), *[F.coalesce(t[c].cast("string"), F.lit(" ")).alias(c)
                                                for c in ("role", "text")])))
    names = {f.split(" ")[0] for f in REPAIRED.split(", ")}
    kept = [c for c in conversations.columns if c != "turns" and c.lower() not in names]
    rows = conversations.select(*kept, turns.alias("turns"))
    out = conversations.sparkSession.createDataFrame([], REPAIRED).toArrow().schema

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                found = pa.RecordBatch.from_pylist(
                    [repaired(t) for t in batch.column("turns").to_pylist()], out)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], *found.columns], [*batch.schema.names[:-1], *found.schema.names])
    given = rows.drop("turns").schema
    return rows.mapInArrow(repair, ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in given] + [REPAIRED]))


def repair_digests(conversations: DataFrame) -> DataFrame:
    """The repair of each conversation with a SHA-256 of the repaired turns in place of these."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(conversations).withColumn(
        "repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
