"""Cheapest repair of conversations whose turns are lost, repeated, cut off or out of order.

A repaired conversation has an optional system turn and then pairs of a user's and an
assistant's turn.  Each turn is kept, given another role or deleted, and empty turns may be
inserted; an audit has one letter for each of these edits.  Among the cheapest audits the
first one in the alphabet counts.

Costs and audits of runs of turns are worked out by doubling.  For a run and each pair of
states before and after it, the lowest cost is known, and the rank of its least audit among
those of the run.  Two neighbouring runs join through the state between them that gives the
lowest cost and then the lowest pair of ranks; this state is kept as a pointer.  After the
last doubling the pointers are followed back down to single turns.  Audits never have to be
compared as texts, and a conversation can be split anywhere: runs that the edge of a batch
cuts are joined in a second step, which sees one row per batch of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import saved, ship_package

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: What may happen to one turn, in alphabetical order, then what may follow the last turn.
EDITS = ("D", "ID", "IID", "IIK", "IIR", "IK", "IR", "K", "R", "", "I", "II")

#: States: nothing yet, after a system turn, after a user's, after an assistant's.
STATES = 4
NEVER = 1 << 40

_FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _filled(state: int) -> int:
    """The state after a turn with the only role that fits, user or assistant."""
    return 3 if state == 2 else 2


def _kinds() -> tuple[np.ndarray, np.ndarray]:
    """Lowest cost and rank of the edit for every kind of turn and pair of states.

    A kind is 4 * initial (s, u, a, other) + 2 * must be deleted + cut off; the last is the end.
    """
    cost, rank = np.full((17, STATES, STATES), NEVER), np.full((17, STATES, STATES), 15)

    def offer(kind: int, before: int, after: int | None, price: int, edit: str) -> None:
        if after is not None and (price, EDITS.index(edit)) < (cost[kind, before, after], rank[kind, before, after]):
            cost[kind, before, after], rank[kind, before, after] = price, EDITS.index(edit)

    for before in range(STATES):
        state = before
        for inserts in range(3):
            price, more = inserts * INSERT, "I" * inserts
            if state in (0, 3):
                offer(16, before, 0, price, more)
            for kind in range(16):
                offer(kind, before, state, price + DELETE, more + "D")
                if not kind & 2:
                    bad = TRUNCATED * (kind & 1)
                    offer(kind, before, _FOLLOWS.get((state, "sua-"[kind >> 2])), price + KEEP + bad, more + "K")
                    offer(kind, before, _filled(state), price + REROLE + bad, more + "R")
            state = _filled(state)
    return cost, rank


_COST, _RANK = _kinds()


class Runs:
    """Runs of turns joined pairwise until every conversation is one; ``of`` numbers its conversation."""

    def __init__(self, cost: np.ndarray, rank: np.ndarray, of: np.ndarray):
        self.steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(of) > 1 and (of[1:] == of[:-1]).any():
            place = np.arange(len(of)) - np.searchsorted(of, of)
            left = np.flatnonzero(place % 2 == 0)
            paired = np.append(of, -1)[left + 1] == of[left]
            a, b = left[paired], left[paired] + 1
            between = cost[a][:, :, :, None] + cost[b][:, None]
            pair = rank[a][:, :, :, None] * 16 + rank[b][:, None]
            state = np.argmin(np.minimum(between, NEVER) * 256 + pair, axis=2)
            at = state[:, :, None]
            between, pair = (np.take_along_axis(x, at, 2)[:, :, 0].reshape(-1, 16) for x in (between, pair))
            cost, rank, of = cost[left], rank[left], of[left]
            cost[paired] = np.minimum(between, NEVER).reshape(-1, STATES, STATES)
            rank[paired] = (pair[:, :, None] > pair[:, None]).sum(2).reshape(-1, STATES, STATES)
            pointers = np.zeros((len(left), STATES, STATES), np.int8)
            pointers[paired] = state
            self.steps.append((left, paired, pointers))
        self.cost, self.rank = cost, rank

    def states(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States before and after every single run, given those of every conversation."""
        for left, paired, pointers in reversed(self.steps):
            between = pointers[np.arange(len(left)), before, after]
            n = len(left) + paired.sum()
            b, a = np.zeros(n, np.int64), np.zeros(n, np.int64)
            b[left], a[left] = before, np.where(paired, between, after)
            b[left[paired] + 1], a[left[paired] + 1] = between[paired], after[paired]
            before, after = b, a
        return before, after


def _codes(kind: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One byte for the edit of a turn and the state that it meets."""
    return (_RANK[kind, before, after] * STATES + before).astype(np.uint8)


def _with_ends(kind: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kinds with an end after each conversation, their conversations, and where the ends are."""
    last = np.flatnonzero(np.append(of[1:] != of[:-1], True)) if len(of) else np.zeros(0, np.int64)
    return np.insert(kind, last + 1, 16), np.insert(of, last + 1, of[last]), last + 1 + np.arange(len(last))


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to sorted turns how they may be edited.

    Conversations that lie within a batch are settled: ``codes`` is one byte, and ``tail`` of
    the last turn the code of the end.  The first and the last run of a batch may go on
    elsewhere: ``codes`` has a byte for each pair of states, and the first turn carries ``run``.
    """
    part, runs, rows, before = TaskContext.get().partitionId(), 0, 0, None
    for batch in batches:
        if not len(batch):
            continue
        turns = batch.to_pandas()
        same = turns[["conv_id", "turn", "role", "mark"]]
        copy = (same.eq(same.shift()) | (same.isna() & same.shift().isna())).all(axis=1).to_numpy().copy()
        first_row = tuple(same.iloc[0].where(same.iloc[0].notna(), None))
        copy[0] = first_row == before
        before = tuple(same.iloc[-1].where(same.iloc[-1].notna(), None))
        fault = np.where(turns["fault"] == "blank", "blank", np.where(copy, "duplicate", turns["fault"]))
        initial = turns["role"].str[:1]
        role = np.select([initial == "s", initial == "u", initial == "a"], [0, 1, 2], 3)
        kind = role * 4 + np.isin(fault, ("blank", "duplicate")) * 2 + (fault == "truncated")
        conv = turns["conv_id"].to_numpy()
        new = np.append(True, conv[1:] != conv[:-1])
        of = np.cumsum(new) - 1
        legal = np.append(False, np.isin(role[:-1] * 4 + role[1:], (1, 6, 9)))
        open_ = (of == 0) | (of == of[-1])

        codes, tails = np.empty(len(turns), object), np.full(len(turns), None, object)
        inner, last = np.flatnonzero(~open_), np.append(new[1:], True)
        if len(inner):
            kinds, ofs, ends = _with_ends(kind[inner], of[inner])
            found = Runs(_COST[kinds], _RANK[kinds], ofs)
            nothing = np.zeros(len(found.cost), np.int64)
            done = _codes(kinds, *found.states(nothing, nothing))
            tails[inner[last[inner]]] = done[ends]
            codes[inner] = [bytes([c]) for c in np.delete(done, ends).tolist()]
        outer = np.flatnonzero(open_)
        found = Runs(_COST[kind[outer]], _RANK[kind[outer]], of[outer])
        ways = [np.full(len(found.cost), s) for s in range(STATES)]
        every = np.stack([_codes(kind[outer], *found.states(b, a)) for b in ways for a in ways], axis=1)
        codes[outer] = [row.tobytes() for row in every]
        heads = np.full(len(turns), None, object)
        bounds = zip(outer[new[outer]].tolist(), outer[last[outer]].tolist(), found.cost, found.rank)
        for start, end, cost, rank in bounds:
            heads[start] = {"cost": cost.ravel().tolist(), "rank": rank.ravel().tolist(), "first": int(role[start]), "last": int(role[end])}
        added = {
            "fault": pa.array(fault, pa.string(), from_pandas=True), "part": pa.array(np.full(len(turns), part, np.int32)),
            "run": pa.array(runs + of), "place": pa.array(rows + np.arange(len(turns))), "illegal": pa.array(~new & ~legal),
            "opens": pa.array(new), "last": pa.array(last), "codes": pa.array(codes, pa.binary()), "tail": pa.array(tails, pa.int32()),
            "head": pa.array(heads, pa.struct([("cost", pa.list_(pa.int64())), ("rank", pa.list_(pa.int64())), ("first", pa.int32()), ("last", pa.int32())])),
        }
        kept = {c: batch.column(batch.schema.get_field_index(c)) for c in ("conv_id", "turn", "role", "text")}
        yield pa.RecordBatch.from_pydict(kept | added)
        runs, rows = runs + int(of[-1]) + 1, rows + len(turns)


_EDITED = (
    "conv_id long, turn long, role string, text string, fault string, part int, run long, place long, illegal boolean, opens boolean, last boolean, "
    "codes binary, tail int, head struct<cost:array<bigint>,rank:array<bigint>,first:int,last:int>"
)


def _join_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """States around the runs of one conversation, from one row per run."""
    runs = runs.sort_values(["part", "run"])
    n = len(runs)
    cost = np.append(np.stack(runs["cost"].to_numpy()).reshape(n, STATES, STATES), _COST[16:], axis=0)
    rank = np.append(np.stack(runs["rank"].to_numpy()).reshape(n, STATES, STATES), _RANK[16:], axis=0)
    start = np.zeros(1, np.int64)
    before, after = Runs(cost, rank, np.zeros(n + 1, np.int64)).states(start, start)
    first, last = runs["first"].to_numpy(), runs["last"].to_numpy()
    legal = np.append(True, np.isin(last[:-1] * 4 + first[1:], (1, 6, 9)))
    end = int(_codes(np.array([16]), before[-1:], after[-1:])[0])
    return pd.DataFrame({
        "part": runs["part"], "run": runs["run"], "way": before[:-1] * STATES + after[:-1],
        "end": [None] * (n - 1) + [end], "broken": ~legal,
    })


def _fault(text: Column, repeated: Column) -> Column:
    end = F.rtrim(text, F.lit(_WHITE_SPACE))
    cut = ~F.right(end, F.lit(1)).isin(".", "!", "?")
    return F.when(end == "", "blank").when(repeated, "duplicate").when(cut, "truncated")


def _lines(code: Column, role: Column, text: Column) -> Column:
    """The turns that an edit leaves, inserted ones included; none for a null code."""
    letters = F.filter(F.split(_letters(code), ""), lambda x: x != "")

    def turn(letter: Column, i: Column) -> Column:
        # Only inserts come before the last letter, and each moves on to the other role.
        fill = F.when(((code % STATES == 2).cast("int") + i) % 2 == 1, "assistant").otherwise("user")
        left = F.struct(F.when(letter == "K", role).otherwise(fill).alias("role"), F.when(letter == "I", "").otherwise(text).alias("text"))
        return F.when(letter != "D", left)

    return F.filter(F.transform(letters, turn), lambda t: t.isNotNull())


def _letters(code: Column) -> Column:
    return F.coalesce(F.get(F.array(*[F.lit(e) for e in EDITS]), F.floor(code / STATES).cast("int")), F.lit(""))


def edit_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with their ``fault``, their ``audit`` letters and the ``lines`` that take their place.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Order is by turn, missing ones first, then by role and text.  A missing role or text counts
    as one space; turns without a conversation are left out.  A fault is ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (no sentence end).  ``part``
    and ``place`` order the rows; ``illegal`` tells that a turn may not follow the one before.
    """
    ship_package(turns.sparkSession)
    space = F.lit(" ")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    ).withColumn("mark", F.md5("text"))
    seen = rows.groupBy("conv_id", "role", "mark").agg(F.bool_or(F.col("turn").isNull()).alias("undated"), F.min("turn").alias("since"))
    repeated = F.col("turn").isNotNull() & (F.col("undated") | (F.col("turn") > F.col("since")))
    rows = rows.join(seen, ["conv_id", "role", "mark"]).select("conv_id", "turn", "role", "text", "mark", _fault(F.col("text"), repeated).alias("fault"))
    ordered = saved(rows, "turns").repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    edited = saved(ordered.mapInArrow(_edit_batches, _EDITED), "edited")

    heads = edited.where("head is not null").select("conv_id", "part", "run", "head.*")
    joined = heads.groupBy("conv_id").applyInPandas(_join_runs, "part int, run long, way int, end int, broken boolean")
    edited = edited.join(saved(joined, "joined"), ["part", "run"], "left")
    code = F.conv(F.hex(F.substring("codes", F.coalesce("way", F.lit(0)) + 1, F.lit(1))), 16, 10).cast("int")
    edited = edited.withColumn("code", code).withColumn("tail", F.when(F.col("last"), F.coalesce("tail", "end")))
    return edited.select(
        "conv_id", "part", "place", "turn", "role", "text", "fault", (F.col("illegal") | (F.col("opens") & F.coalesce("broken", F.lit(False)))).alias("illegal"),
        F.concat(_letters(F.col("code")), _letters(F.col("tail"))).alias("audit"),
        F.concat(_lines(F.col("code"), F.col("role"), F.col("text")), _lines(F.col("tail"), F.lit(""), F.lit(""))).alias("lines"),
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``role`` and ``text``, ordered by ``part``, ``place`` and ``i``."""
    return edit_turns(turns).select("conv_id", "part", "place", F.posexplode("lines").alias("i", "line")).select("conv_id", "part", "place", "i", "line.*")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edited turns in order; only the audit grows with it."""
    now, out = None, []

    def close() -> None:
        if now is not None:
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            out.append((now, gaps, *counts, "".join(audit), digest.hexdigest()))

    for batch in batches:
        for conv, turn, fault, illegal, letters, lines in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != now:
                close()
                now, turns, counts, audit, digest, empty = conv, None, [0] * 5, [], hashlib.sha256(), True
            if turn is not None:
                turns = (turns[0], turn, turns[2] + (turn != turns[1])) if turns else (turn, turn, 1)
            if fault:
                counts[("blank", "duplicate", "truncated").index(fault)] += 1
            counts[3] += illegal
            counts[4] += sum({"D": DELETE, "I": INSERT, "K": KEEP, "R": REROLE}[x] for x in letters)
            counts[4] += TRUNCATED * (fault == "truncated" and "D" not in letters)
            audit.append(letters)
            if lines is not None:
                digest.update(lines.encode() if empty else b"\n" + lines.encode())
                empty = False
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(_REPORT.names, r)) for r in out], _REPORT)
            out.clear()
    close()
    if out:
        yield pa.RecordBatch.from_pylist([dict(zip(_REPORT.names, r)) for r in out], _REPORT)


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per ``conv_id`` of ``conversations``: faults, missing turn numbers, cost and audit of the repair, and a hash of its result.

    The hash is over ``role:text`` of all repaired turns, joined by line ends.  As it depends on
    their order, one task reads all turns of a conversation, one after another and without
    keeping them.  Conversations without turns have zeros and an empty audit.
    """
    written = F.when(F.size("lines") > 0, F.array_join(F.transform("lines", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n"))
    edited = edit_turns(turns).select("conv_id", "part", "place", "turn", "fault", "illegal", "audit", written.alias("written"))
    ordered = edited.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place").drop("part", "place")
    schema = ", ".join(["conv_id long", *(f"{c} long" for c in _COUNTS), "audit string", "repaired_sha256 string"])
    found = conversations.select(F.col("conv_id").cast("long")).distinct().join(ordered.mapInArrow(_reports, schema), "conv_id", "left")
    return found.na.fill(0, _COUNTS).na.fill({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
