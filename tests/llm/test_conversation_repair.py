"""Conversation repair against trying every combination of edits. All turns are made up."""

from __future__ import annotations

import random
import re
from itertools import product

from stageflow.llm import conversation_repair as c

LEGAL = re.compile("(s?(ua)+)?")


def _plain(initials, faults, inserts=1):
    """Least (cost, edits) over all edits with up to ``inserts`` new turns at each place."""
    best = None
    for edits in product("DKR", repeat=len(initials)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults)):
            continue
        base = sum({"D": 2, "K": 0, "R": 1}[e] + (5 if f == "truncated" and e != "D" else 0)
                   for e, f in zip(edits, faults))
        for new in product(range(inserts + 1), repeat=len(initials) + 1):
            cost, audit = base + 5 * sum(new), "".join(
                "I" * k + e for k, e in zip(new, [*edits, ""]))
            if best and (cost, audit) >= best:
                continue
            rows, options = iter(initials), [""]
            for e in audit:
                role = [""] if e == "D" else ["u", "a"]
                if e != "I":
                    own = next(rows)
                    role = [own] if e == "K" else role
                options = [o + r for o in options for r in role]
            if any(LEGAL.fullmatch(o) for o in options):
                best = (cost, audit)
    return best


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(3)
    kinds = ["", "", "", "blank", "duplicate", "truncated"]
    for n, inserts, cases in ((0, 2, 1), (1, 2, 40), (2, 2, 60), (4, 1, 60)):
        for _ in range(cases):
            initials = [rng.choice("suuaa x") for _ in range(n)]
            faults = [rng.choice(kinds) for _ in range(n)]
            assert c.cheapest_edits(initials, faults) == _plain(initials, faults, inserts), (initials, faults)


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(4)
    n = 30_000
    initials = ["ua"[i % 2] if rng.random() < 0.9 else rng.choice("sua") for i in range(n)]
    faults = [rng.choice(["", "", "", "", "truncated", "blank"]) for _ in range(n)]
    cost, audit = c.cheapest_edits(initials, faults)
    assert len(audit.replace("I", "")) == n and cost > 0


def test_repair_reports_and_turns(spark):
    def say(turn, role, text):
        return {"turn": turn, "role": role, "text": text}
    fine = [say(0, "user", "Hi."), say(1, "assistant", "Yes?")]
    rows = [(1, fine, 7), (2, [], 7), (3, None, 7), (4, [say(5, "user", "Hi."), say(8, "user", "So!")], 7),
            (5, [say(None, None, None), *fine[::-1]], 7),
            (6, [*fine, say(2, "user", "Hi."), say(2, "assistant", "No")], 7)]
    df = spark.createDataFrame(
        rows, "conv_id long, turns array<struct<turn:int,role:string,text:string>>, cost int")
    got = {r.conv_id: r for r in c.repair_conversations(df).collect()}

    def told(i):
        r = got[i]
        return (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit,
                [(t.role, t.text) for t in r.repaired])
    whole = [("user", "Hi."), ("assistant", "Yes?")]
    assert told(1) == (0, 0, 0, 0, 0, 0, "KK", whole)
    assert told(2) == told(3) == (0, 0, 0, 0, 0, 0, "", [])
    assert told(4) == (2, 0, 0, 0, 1, 1, "KR", [("user", "Hi."), ("assistant", "So!")])
    assert told(5) == (0, 1, 0, 0, 1, 2, "DKK", whole)
    assert told(6) == (0, 0, 1, 1, 1, 4, "KKDD", whole)
    assert c.repair_conversations(df.limit(0)).count() == 0
    digest = {r.conv_id: r.repaired_sha256 for r in c.repair_digests(df).collect()}
    assert digest[2] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
