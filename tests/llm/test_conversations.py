"""The conversations are made up for the tests, many of them deliberately damaged."""

import heapq
import random

from pyspark.sql import types as T

from pitwall.llm import conversations as conv

SCHEMA = T.StructType([T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()),
                       T.StructField("role", T.StringType()), T.StructField("text", T.StringType()),
                       T.StructField("audit", T.StringType()), T.StructField("letters", T.IntegerType())])


def cheapest(turns):
    """Search all edits in order of cost, then of the alphabet."""
    following = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return edits, cost
        for role in set(following[last]) - {"s"}:
            heapq.heappush(heap, (cost + 3, edits + "I", at, role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if fault != "doomed":
                extra = 3 * (fault == "broken")
                if initial in following[last]:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, initial))
                for role in set(following[last]) - {"s"}:
                    heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, role))


LETTER = {"sound": conv.SOUND, "broken": conv.BROKEN, "doomed": conv.DOOMED}


def test_plans_are_the_cheapest_and_first_in_the_alphabet():
    draw = random.Random(3)
    for _ in range(1500):
        turns = [(draw.choice("suuaax"), draw.choice(["sound", "sound", "broken", "doomed"]))
                 for _ in range(draw.randint(0, 9))]
        letters = "".join(LETTER[fault]["suax".index(initial)] for initial, fault in turns)
        assert conv.repair_plan(letters) == cheapest(turns), letters


def test_long_conversations():
    edits, cost = conv.repair_plan("s" + "ua" * 50_000 + "u")
    assert (edits, cost) == ("K" * 100_001 + "KI", 3)


def by_hand(rows):
    """One conversation's audit, turn by turn."""
    rows = [(turn, role or " ", " " if text is None else text) for turn, role, text in rows]
    seen, faults, turns = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, role, text in rows:
        last = text.rstrip(conv.SPACE)[-1:]
        fault = ("blank" if not last else "duplicate" if (role, text) in seen
                 else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append((role[0], {"truncated": "broken", None: "sound"}.get(fault, "doomed")))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    edits, cost = cheapest(turns)
    kept, left = [], iter(rows)
    for edit in edits:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit == "K":
            kept.append((role, text))
        elif edit != "D":
            kept.append(("assistant" if kept and kept[-1][0][0] == "u" else "user", text))
    return {**faults, "gaps": gaps, "illegal": illegal, "audit": edits, "cost": cost}, kept


def test_audits_and_repairs_equal_a_turn_by_turn_version(spark, monkeypatch):
    monkeypatch.setattr(conv, "TURNS_PER_GROUP", 3)
    draw = random.Random(8)
    talks = {}
    for conv_id in [None, *range(60)]:
        number, rows = 0, []
        for _ in range(draw.choice([1, 2, 5, 9])):
            number += draw.choice([1, 1, 1, 2])
            rows.append((number, draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""]),
                         draw.choice([None, "", " \n", "Yes.", "No!", "Why", "Well?  ", f"Turn {number}.", "é…"])))
        if draw.random() < 0.3:
            rows.insert(0, (None, "user", "No number."))
        if draw.random() < 0.3:
            rows.insert(0, rows[0])
        talks[conv_id] = rows
    table = spark.createDataFrame([(conv_id, *row, "extra", 1) for conv_id, rows in talks.items() for row in rows],
                                  SCHEMA).repartition(5)
    audits = conv.audit(table)
    found = {row["conv_id"]: row.asDict() for row in audits.collect()}
    repaired = {conv_id: [] for conv_id in talks}
    for row in sorted(conv.repair(table, audits).collect(), key=lambda row: row["place"]):
        assert row["place"] == len(repaired[row["conv_id"]])
        repaired[row["conv_id"]].append((row["role"], row["text"]))
    assert len(found) == len(talks)
    for conv_id, rows in talks.items():
        expected, kept = by_hand(rows)
        assert found[conv_id] == {"conv_id": conv_id, **expected}
        assert repaired[conv_id] == kept


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conv.audit(empty).count() == conv.repair(empty, conv.audit(empty)).count() == 0
