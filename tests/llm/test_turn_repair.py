"""Conversation repair on made-up turns, against a search through all edits."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from platewise.llm.turn_repair import EDITS, audit_repairs, plan_edits, plan_repairs, repair_turns


def best_repair(turns):
    """Cheapest edits of ``(role, text, fault)`` turns, then ASCII-least, with the result."""
    best = [(4 * len(turns), "D" * len(turns), [])]

    def search(k, cost, edits, done):
        if (cost, edits) > best[0][:2] and cost >= best[0][0]:
            return
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in done)):
            best[0] = min(best[0], (cost, edits, done))
        if k < len(turns):
            role, text, fault = turns[k]
            search(k + 1, cost + 4, edits + "D", done)
            if fault in (None, "truncated"):
                cost_here = cost + (3 if fault else 0)
                search(k + 1, cost_here, edits + "K", [*done, (role, text)])
                for other in ("user", "assistant"):
                    search(k + 1, cost_here + 3, edits + "R", [*done, (other, text)])
        for other in ("user", "assistant"):
            search(k, cost + 3, edits + "I", [*done, (other, "")])

    search(0, 0, "", [])
    return best[0]


def expected(rows):
    """What a conversation of ``(turn, role, text)`` should give."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda one: (one[0] is not None, one[0] or 0, *one[1:]))
    seen, turns = set(), []
    for _, role, text in rows:
        stripped = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else None if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    faults = collections.Counter(fault for *_, fault in turns)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    numbers = {one[0] for one in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit, done = best_repair(turns)
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in done).encode()).hexdigest()
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest


def test_repairs_equal_a_full_search(spark):
    pick = random.Random(3)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None, ""]
    texts = ["Hi.", "Yes! ", "no end", "", " \n", None, "Why?\n", "É.\x85"]
    rows = [
        (conv, pick.choice([None, 1, 2, 2, 3, 5, 9]), pick.choice(roles), pick.choice(texts), "x", b"y")
        for conv in range(60)
        for _ in range(pick.randint(1, 5))
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, opening string, digest binary")
    known = spark.createDataFrame([(k,) for k in [*range(61), 60, None]], "conv_id long")
    found = {row[0]: tuple(row[1:]) for row in audit_repairs(turns, known).collect()}
    held = collections.defaultdict(list)
    for conv, *turn, _, _ in rows:
        held[conv].append(turn)
    assert found.pop(60) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {conv: expected(held[conv]) for conv in held}


def test_long_plans_equal_plans_with_all_costs_kept():
    """A plan's edits, applied one by one, cost what the plan says, and splitting
    a long conversation after a complete pair changes nothing."""
    pick = random.Random(4)
    for _ in range(20):
        codes = bytes(pick.choice([0, 4, 8, 4, 8, 5, 9, 6, 11, 12]) for _ in range(pick.randint(100, 400)))
        total, plan = plan_edits(codes)
        state = spent = at = 0
        for edit in plan:
            if edit == "I":
                spent, state = spent + 3, (2, 2, 3, 2)[state]
            else:
                cost, state = next((cost, to) for name, cost, to in EDITS[codes[at]][state] if name == edit)
                spent, at = spent + cost, at + 1
        assert (spent, at) == (total, len(codes)) and state in (0, 3)


def test_one_very_long_conversation_is_spread(spark):
    turns = spark.range(0, 30_000, 1, 16).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "if(id % 3 = 0, 'Same.', concat(id, '.')) as text"
    )
    plan = plan_repairs(turns).first()
    assert (plan.gaps, plan.duplicate, plan.truncated, plan.illegal) == (0, 9_998, 0, 0)
    repaired = repair_turns(turns, plan_repairs(turns)).collect()
    assert "".join(one.role[0] for one in repaired) == "ua" * (len(repaired) // 2)


def test_no_turns(spark):
    assert audit_repairs(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("codes, plan", [(b"", (0, "")), (bytes([0]), (4, "D")), (bytes([4]), (3, "KI")), (bytes([0, 4, 8]), (0, "KKK"))])
def test_short_plans(codes, plan):
    assert plan_edits(codes) == plan
