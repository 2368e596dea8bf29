"""Repairing the turn structure of chat conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Every turn is kept (K), given another role (R, 3) or deleted (D, 4), and turns without text
may be inserted anywhere (I, 3). Blank turns and repeats of an earlier turn must be deleted, and a
turn whose text breaks off costs 3 more wherever it stays. Of the cheapest ways to repair a
conversation, the one whose edits come first in alphabetical order is taken.

Spark reduces every turn to one letter, and a conversation to its string of letters. The costs of
repairing the rest of a conversation are computed from its end, but kept for one turn in every
square root of its length; on the way forward each block's costs are computed again when the edits reach it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from math import inf, isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT = 3, 4, 3, 3
SPACE = " \t\n\x0b\f\r"
# One letter for a turn: its role's initial (x for any other), a capital if its text breaks off, a digit if it must go.
SOUND, BROKEN, DOOMED = "suax", "SUAX", "0123"
_INITIALS = str.maketrans(BROKEN + DOOMED, SOUND * 2)
# What a conversation ends with so far: nothing, a system, a user or an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
# Up to so many turn numbers of a conversation are put in order at once.
TURNS_PER_GROUP = 4096

Costs = tuple[float, float, float, float]


def _keep(letter: str) -> tuple[tuple[int | None, ...], int]:
    """Where keeping a turn leads from each state, and what a turn that stays costs."""
    initial = letter.translate(_INITIALS)
    to = {"s": (_SYSTEM, None, None, None), "u": (_USER, _USER, None, _USER), "a": (None, None, _ASSISTANT, None)}
    return to.get(initial, (None,) * 4), CUT * (letter in BROKEN)


_KEEP = {letter: _keep(letter) for letter in SOUND + BROKEN}


def _with_inserts(costs: Costs) -> Costs:
    """The least costs when turns may be inserted first."""
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


_END = _with_inserts((0, inf, inf, 0))


def _options(letter: str, state: int, costs: Costs) -> list[tuple[float, str, int]]:
    """Cost, edit and next state of everything that can be done with a turn, in the order of the edits' letters."""
    options = [(DELETE + costs[state], "D", state)]
    if letter in _KEEP:
        to, extra = _KEEP[letter]
        if to[state] is not None:
            options.append((extra + costs[to[state]], "K", to[state]))
        options.append((RELABEL + extra + costs[_AFTER[state]], "R", _AFTER[state]))
    return options


@lru_cache(maxsize=50_000)
def _before(costs: Costs, letter: str) -> Costs:
    """The least costs of repairing a conversation from a turn on, given those after it."""
    return _with_inserts(tuple(min(_options(letter, state, costs))[0] for state in range(4)))


@lru_cache(maxsize=50_000)
def repair_plan(turns: str) -> tuple[str, int]:
    """The edits that repair a conversation, and their cost."""
    step = isqrt(len(turns)) or 1
    blocks = [turns[at:at + step] for at in range(0, len(turns), step)]
    kept = [_END]
    for block in reversed(blocks):
        kept.append(reduce(_before, reversed(block), kept[-1]))
    cost, state, edits = kept.pop()[_START], _START, []
    for block in blocks:
        costs = [kept.pop()]
        for letter in reversed(block):
            costs.append(_before(costs[-1], letter))
        for letter in block:
            here, after = costs.pop(), costs[-1]
            while True:
                insert = (INSERT + here[_AFTER[state]], "I", _AFTER[state])
                edit, state = min((edit, to) for cost_from, edit, to in [insert, *_options(letter, state, after)]
                                  if cost_from == here[state])
                edits.append(edit)
                if edit != "I":
                    break
    while _END[state]:
        edits.append("I")
        state = _AFTER[state]
    return "".join(edits), int(cost)


def _order() -> list[Column]:
    """Turns in order, nulls first; those of one number by role and text hash."""
    return [F.col("turn"), F.col("role"), F.col("text_hash")]


def _turns(conversations: DataFrame) -> DataFrame:
    role, text = F.coalesce(F.nullif("role", F.lit("")), F.lit(" ")), F.coalesce("text", F.lit(" "))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"),
                                text.alias("text"), F.xxhash64(role, text).alias("text_hash"))


def _letters(turns: DataFrame) -> DataFrame:
    """Each conversation's letters in order with its counts of faults; equal turns are counted before they are sorted."""
    stripped = F.rtrim("text", F.lit(SPACE))
    equal = turns.groupBy("conv_id", *_order()).agg(
        F.first(stripped == "").alias("blank"), F.first(~F.right(stripped, F.lit(1)).isin(*".!?")).alias("cut"),
        F.count("*").alias("n"))
    first = equal.groupBy("conv_id", "text_hash").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    marked = equal.join(first, [equal["conv_id"].eqNullSafe(first["conv_id"]),
                                equal["text_hash"] == first["text_hash"]]).select(
        equal["*"], (F.col("first.turn").eqNullSafe(F.col("turn")) & ~F.col("blank")).alias("new"))
    role = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("role", F.lit(1))), F.lit(0)), F.lit(4))
    letter = F.substr(F.when(~F.col("new"), DOOMED).when(F.col("cut"), BROKEN).otherwise(SOUND), role, F.lit(1))
    rest = F.repeat(F.substr(F.lit(DOOMED), role, F.lit(1)), (F.col("n") - 1).cast("int"))
    part = F.floor(F.col("turn") / TURNS_PER_GROUP).alias("part")
    parts = marked.groupBy("conv_id", part).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(*_order(), F.concat(letter, rest).alias("letters")))),
                                 lambda turn: turn["letters"]), "").alias("letters"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("numbers"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("n") - F.col("new").cast("long"))).alias("duplicate"),
        F.count_if(F.col("new") & F.col("cut")).alias("truncated"))
    return parts.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "letters"))), lambda p: p["letters"]),
                     "").alias("letters"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])


def _planned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        letters = frame.pop("letters")
        initials = [turns.translate(_INITIALS) for turns in letters]
        frame["illegal"] = [len(s) - 1 - sum(map(s.count, ("su", "ua", "au"))) for s in initials]
        plans = [repair_plan(turns) for turns in letters]
        yield frame.assign(audit=[edits for edits, _ in plans], cost=[cost for _, cost in plans])


def audit(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation (``conv_id``, ``turn``, ``role``, ``text``) and how to repair it.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the smallest and the largest), the numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns (each turn's first fault), ``illegal`` (neighbours
    whose roles can't follow each other), ``audit`` (the edits in order) and ``cost``. Null or empty roles and
    null texts count as one space, null turn numbers come first, and turns of one number are ordered by role and a hash
    of the text. Rows without an id form one conversation; an empty table has none. One letter
    per turn of a conversation is held at a time.
    """
    letters = _letters(_turns(conversations))
    ids = letters.schema["conv_id"].dataType.simpleString()
    return letters.mapInPandas(_planned, f"conv_id {ids}, gaps long, blank long, duplicate long, truncated long, "
                                         "illegal long, audit string, cost long")


def _apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Carry out edits; each conversation's edits come before its turns, a batch holds any stretch of them."""
    edits, at, state, place, conv_id = "", 0, _START, 0, None

    def inserts() -> Iterator[tuple]:
        nonlocal at, state, place
        while edits[at:at + 1] == "I":
            at, state, place = at + 1, _AFTER[state], place + 1
            yield conv_id, place - 1, "I", _ROLES[state], ""

    for frame in frames:
        rows = []
        for key, plan, role, text in zip(frame["conv_id"], frame["audit"], frame["role"], frame["text"]):
            if plan is not None:
                rows += inserts()
                edits, at, state, place, conv_id = plan, 0, _START, 0, key
                continue
            rows += inserts()
            edit, at = edits[at], at + 1
            if edit == "D":
                continue
            state = _SYSTEM if state == _START and edit == "K" and role[0] == "s" else _AFTER[state]
            rows.append((conv_id, place, edit, role if edit == "K" else _ROLES[state], text))
            place += 1
        yield pd.DataFrame(rows, columns=["conv_id", "place", "edit", "role", "text"])
    yield pd.DataFrame(list(inserts()), columns=["conv_id", "place", "edit", "role", "text"])


def repair(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``.

    ``audits`` is the result of :func:`audit`. A conversation's turns follow each other in one partition, in order;
    they pass through a task batch by batch, whatever their number. Other columns are left out.
    """
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    plans = audits.select("conv_id", "audit")
    ids = turns.schema["conv_id"].dataType.simpleString()
    return (turns.withColumn("of_turn", F.lit(True))
            .unionByName(plans.withColumn("of_turn", F.lit(False)), allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", "of_turn", *_order())
            .select("conv_id", "audit", "role", "text")
            .mapInPandas(_apply, f"conv_id {ids}, place long, edit string, role string, text string"))
