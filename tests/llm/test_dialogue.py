"""Conversation repair against a search over all edits; turns and damage are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from convolytics.llm.dialogue import repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, part string, codes string"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def cheapest(rows):
    """Lowest (cost, audit) and its turns, from the best way into each state after every row."""
    fill = {0: (2, "user"), 1: (2, "user"), 3: (2, "user"), 2: (3, "assistant")}
    ways = {0: (0, "", ())}

    def offer(into, state, way):
        if state is not None and (state not in into or way[:2] < into[state][:2]):
            into[state] = way

    def insert():
        for _ in range(3):
            for state, (cost, audit, turns) in list(ways.items()):
                offer(ways, fill[state][0], (cost + 5, audit + "I", turns + ((fill[state][1], ""),)))

    for role, text, fault in rows:
        insert()
        after, extra = {}, 5 * (fault == "truncated")
        for state, (cost, audit, turns) in ways.items():
            offer(after, state, (cost + 2, audit + "D", turns))
            if fault not in ("blank", "duplicate"):
                offer(after, NEXT.get((state, role[:1])), (cost + extra, audit + "K", turns + ((role, text),)))
                offer(after, fill[state][0], (cost + 1 + extra, audit + "R", turns + ((fill[state][1], text),)))
        ways = after
    insert()
    return min(ways[s] for s in (0, 3) if s in ways)


def report(rows):
    found, by_conv = {}, defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by_conv[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv, turns in by_conv.items():
        turns.sort(key=lambda t: (*t[:2], t[2].encode(), t[3].encode()))
        seen, checked = set(), []
        for _, _, role, text in turns:
            ink = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = "blank" if not ink else "duplicate" if (role, text) in seen else None if ink[-1] in ".!?" else "truncated"
            seen.add((role, text))
            checked.append((role, text, fault))
        numbers = {t for known, t, *_ in turns if known}
        cost, audit, left = cheapest(checked)
        found[conv] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(f == kind for *_, f in checked) for kind in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(checked, checked[1:])), cost, audit,
            hashlib.sha256("\n".join(":".join(t) for t in left).encode()).hexdigest(),
        )
    return found


def made_up(seed: int):
    rng = random.Random(seed)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 3, 8, 40]) if conv != 7 else 600):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rng.choice([f"Made up {rng.randrange(30)}.", f"cut {turn}", "Yes!", "", " \n", None, "so? \t"])
            rows += [(conv, rng.choice([turn] * 9 + [None]), role, text, "x", "y")] * rng.choice([1] * 9 + [2])
    return rows


@pytest.mark.parametrize("batch", [3, 10_000])
def test_repair_is_the_cheapest_however_conversations_are_split(spark, batch):
    rows = made_up(4)
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, batch)
    try:
        got = {r[0]: tuple(r)[1:] for r in repair_report(turns, turns).collect()}
    finally:
        spark.conf.set(key, before)
    assert got == report(rows)


def test_conversations_without_turns_have_zeros(spark):
    none = spark.createDataFrame([], TURNS)
    row = repair_report(none, spark.createDataFrame([(5,)], "conv_id long")).first()
    assert tuple(row) == (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_repaired_turns(spark):
    rows = [(1, 0, "assistant", "Made up hello.", "", ""), (1, 1, "user", "Hi.", "", ""), (2, 0, "user", "no end", "", "")]
    got = repaired_turns(spark.createDataFrame(rows, TURNS)).orderBy("conv_id", F.col("part"), "place", "i")
    assert [(r.conv_id, r.role, r.text) for r in got.collect()] == [(1, "user", "Made up hello."), (1, "assistant", "Hi.")]
