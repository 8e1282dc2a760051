"""Repair of the turn structure of conversations.

A conversation should hold an optional system turn and then pairs of a user and
an assistant turn.  Turns are kept, given another role, deleted or inserted at
the least total cost.  The costs of finishing from each state are computed from
the end backwards and stored only at every square-root-th turn; walking forward,
the costs in between are computed again, one block at a time, to pick the edits.

Each turn is first reduced to one byte, on the cluster, so the plan of a very
long conversation still fits in one row.  Texts only stream past their plan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.storage import Workspace, splittable

#: Costs of edits.  A truncated turn that stays costs ``TRUNCATED`` more.
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: What can be wrong with a turn; of several faults the last one here counts.
FAULTS = ("none", "truncated", "duplicate", "blank")

#: What has been written so far: nothing, or a last turn of this role.  A turn's
#: initial is numbered alike, and 3 stands for any other.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "sua"
OTHER = 3
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}


def _edits(code: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn in ASCII order, each with its cost and the next state."""
    initial, fault = divmod(code, len(FAULTS))
    found = [("D", DELETE, state)]
    if FAULTS[fault] in ("none", "truncated"):
        extra, due = TRUNCATED if fault else 0, FOLLOWS[state]
        if initial + 1 == due or (initial + 1 == SYSTEM and state == START):
            found.append(("K", extra, initial + 1))
        found.append(("R", RENAME + extra, due))
    return found


EDITS = [[_edits(code, state) for state in range(4)] for code in range(4 * len(FAULTS))]


def _with_inserts(start: int, system: int, user: int, assistant: int) -> tuple[int, int, int, int]:
    """Costs of finishing from each state if turns may also be inserted first."""
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


#: After the last turn: a conversation may end empty or with an assistant turn.
FINISHED = _with_inserts(0, 2 * INSERT, INSERT, 0)


def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of finishing from each state before a turn, given those after it."""
    return _with_inserts(*[min(cost + after[to] for _, cost, to in edits) for edits in EDITS[code]])


def plan_edits(codes: bytes) -> tuple[int, str]:
    """Least cost and edits of a conversation: ``K`` keeps a turn, ``R`` gives it
    the role that is due, ``D`` deletes it and ``I`` inserts one.  Of equally
    cheap plans, the first in ASCII order is taken."""
    block, costs, stored = isqrt(len(codes)) + 1, FINISHED, {}
    for place in reversed(range(len(codes))):
        if (place + 1) % block == 0 or place + 1 == len(codes):
            stored[place // block] = costs
        costs = _before(codes[place], costs)
    total, state, plan = costs[START], START, []
    for number in range(len(stored)):
        turns = codes[number * block : (number + 1) * block]
        vectors = [stored[number]]
        for code in reversed(turns):
            vectors.append(_before(code, vectors[-1]))
        here = vectors.pop()
        for code in turns:
            after = vectors.pop()
            while True:
                tight = [(edit, to) for edit, cost, to in EDITS[code][state] if here[state] == cost + after[to]]
                # Deleting comes before inserting in ASCII order, and the rest after it.
                if (tight and tight[0][0] == "D") or here[state] != INSERT + here[FOLLOWS[state]]:
                    break
                plan.append("I")
                state = FOLLOWS[state]
            edit, state = tight[0]
            plan.append(edit)
            here = after
    while FINISHED[state]:
        plan.append("I")
        state = FOLLOWS[state]
    return total, "".join(plan)


def _readable(turns: DataFrame) -> DataFrame:
    """Turns with nulls read as one space, and what they are sorted by."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 40).alias("opening"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")
    )


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("opening"), F.col("digest")]


def _codes(turns: DataFrame, work: Workspace) -> DataFrame:
    """``(conv_id, codes)`` with one byte per turn, in order: initial and fault.

    Repeats are found by a minimum and a join, and turns are put in order by
    ranges, so a conversation with very many turns is spread over the tasks."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    kinds = ["conv_id", "turn", "role", "opening", "digest", "blank", "cut"]
    distinct = turns.withColumn("blank", blank).withColumn("cut", cut).groupBy(*kinds).agg(F.count("*").alias("copies"))
    distinct = work.save(distinct.withColumn("place", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")), "distinct")
    first = distinct.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first"))
    repeated = F.col("place") != F.col("first")
    fault = F.when(F.col("blank"), 3).when(repeated, 2).when(F.col("cut"), 1).otherwise(0)
    known = F.instr(F.lit(INITIALS), F.substring("role", 1, 1)) - 1
    initial = F.when((F.col("role") == "") | (known < 0), OTHER).otherwise(known)
    coded = distinct.join(splittable(first), ["conv_id", "role", "digest"]).select(
        "conv_id", "turn", "role", "opening", "digest", "copies", (initial * len(FAULTS) + fault).cast("int").alias("code")
    )
    coded = work.save(coded, "coded")
    ranged = coded.repartitionByRange("conv_id", *_order()).sortWithinPartitions("conv_id", *_order())
    ranged = ranged.select("conv_id", "code", "copies", F.spark_partition_id().alias("piece"))
    kind = coded.schema["conv_id"].dataType.simpleString()
    pieces = ranged.mapInArrow(_join_codes, f"conv_id {kind}, piece int, codes binary")
    joined = F.array_sort(F.collect_list(F.struct("piece", "codes")))
    # Concatenating an array of binaries needs no more memory than the plan itself.
    whole = F.aggregate(joined, F.lit(b""), lambda so_far, one: F.concat(so_far, one["codes"]))
    return pieces.groupBy("conv_id").agg(whole.alias("codes"))


def _join_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a sorted partition."""
    name, piece, held = None, None, bytearray()
    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), ("piece", pa.int32()), ("codes", pa.binary())])
        done = []
        for row in zip(*[batch[one].to_pylist() for one in ("conv_id", "piece", "code", "copies")], strict=True):
            if row[0] != name:
                if held:
                    done.append({"conv_id": name, "piece": piece, "codes": bytes(held)})
                name, piece, held = row[0], row[1], bytearray()
            code, copies = row[2:]
            held.append(code)
            # Further copies of a turn are duplicates, unless they are blank.
            held += bytes([max(code, code // 4 * 4 + 2)]) * (copies - 1)
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if held:
        yield pa.RecordBatch.from_pylist([{"conv_id": name, "piece": piece, "codes": bytes(held)}], schema=schema)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    legal = np.zeros((4, 4), bool)
    for pair in ("su", "ua", "au"):
        legal[INITIALS.index(pair[0]), INITIALS.index(pair[1])] = True
    for batch in batches:
        found = []
        for codes in batch["codes"].to_pylist():
            initial, fault = np.divmod(np.frombuffer(codes, np.uint8), len(FAULTS))
            counts = np.bincount(fault, minlength=len(FAULTS))
            illegal = len(initial) - 1 - int(legal[initial[:-1], initial[1:]].sum())
            found.append((int(counts[3]), int(counts[2]), int(counts[1]), illegal, *plan_edits(codes)))
        columns = list(zip(*found, strict=True)) if found else [()] * 6
        arrays = [pa.array(column, pa.int64()) for column in columns[:5]] + [pa.array(columns[5], pa.string())]
        names = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], *arrays], names)


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation of ``turns(conv_id, turn, role, text)``, and
    the cheapest edits that give it a valid structure.

    One row per ``conv_id``: ``gaps`` (numbers missing between its first and last
    turn), turns whose first fault is ``blank``, ``duplicate`` (role and text
    appeared before) or ``truncated`` (no final ``.``, ``!`` or ``?``), ``illegal``
    neighbours by role, ``cost`` and ``audit``, the edits' initials in order.

    Turns are taken by number, nulls first, then by role and text.  A null role
    or text is read as one space; turns without ``conv_id`` are left out.  Ids
    that only ``conversations`` holds get zeros and no edits."""
    work = Workspace(turns.sparkSession, "turn-repair")
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    plans = _codes(_readable(turns), work).mapInArrow(_plan, f"conv_id {kind}, {counts}")
    numbers = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps"))
    plans = plans.join(numbers, "conv_id")
    if conversations is not None:
        plans = conversations.select("conv_id").where("conv_id is not null").distinct().join(plans, "conv_id", "left")
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    filled = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in names]
    return work.save(plans.select("conv_id", *filled, F.coalesce("audit", F.lit("")).alias("audit")), "plans")


def _apply_plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns of a partition in which each plan comes before its turns."""
    name, plan, at, state, place = None, "", 0, START, 0
    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        done = []

        def write(role: str, text: str, to: int) -> None:
            nonlocal state, place
            done.append({"conv_id": name, "place": place, "role": role, "text": text})
            state, place = to, place + 1

        def insert() -> None:
            nonlocal at
            while plan[at : at + 1] == "I":
                at += 1
                write(ROLES[FOLLOWS[state]], "", FOLLOWS[state])

        for conv_id, role, text, audit in zip(*[batch[one].to_pylist() for one in ("conv_id", "role", "text", "audit")], strict=True):
            if audit is not None:
                name, plan, at, state, place = conv_id, audit, 0, START, 0
            else:
                edit = plan[at]
                at += 1
                if edit == "K":
                    write(role, text, INITIALS.index(role[0]) + 1)
                elif edit == "R":
                    write(ROLES[FOLLOWS[state]], text, FOLLOWS[state])
            # Inserts are due before the next turn, or after the last one.
            insert()
        yield pa.RecordBatch.from_pylist(done, schema=schema)


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns ``(conv_id, place, role, text)`` after the edits of ``plans``, with
    each conversation in order within one partition.  Inserted turns are empty."""
    rows = _readable(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.where("audit <> ''").select("conv_id", "audit")
    rows = rows.unionByName(heads, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = ordered.select("conv_id", "role", "text", "audit")
    return ordered.mapInArrow(_apply_plans, f"conv_id {kind}, place long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, digest = None, None
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if place == 0:
                if digest:
                    done.append({"conv_id": name, "repaired_sha256": digest.hexdigest()})
                name, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        schema = pa.schema([batch.schema.field("conv_id"), ("repaired_sha256", pa.string())])
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if digest:
        yield pa.RecordBatch.from_pylist([{"conv_id": name, "repaired_sha256": digest.hexdigest()}], schema=schema)


def audit_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """:func:`plan_repairs` with ``repaired_sha256``, the digest of the repaired
    turns as lines of ``role:text``.  The digest of a whole conversation can only
    be taken in order, so its turns stream through one task, a batch at a time."""
    plans = plan_repairs(turns, conversations)
    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = repair_turns(turns, plans).mapInArrow(_digest, f"conv_id {kind}, repaired_sha256 string")
    nothing = F.lit(hashlib.sha256().hexdigest())
    found = plans.join(digests, "conv_id", "left")
    return found.select(*plans.columns, F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
