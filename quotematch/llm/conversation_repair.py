"""Repair of chat conversations whose turns are lost, blank, repeated, cut off or out of order.

A sound conversation has a system turn or none, and then user and assistant turns in pairs.
A faulty one is brought into that form by the cheapest edits:

| edit | cost | what it does |
| --- | --- | --- |
| K | 0 | keeps a turn |
| R | 2 | gives a turn the role user or assistant |
| D | 3 | deletes a turn; blank and repeated turns must go |
| I | 2 | puts in an empty turn of user or assistant |

A turn that ends without ``.``, ``!`` or ``?`` adds 1 if it stays.

What an edit may do depends on the turn before it alone: none yet, system, user or assistant.
One turn is therefore a table of 4 x 4 least costs, and a row of equal turns is a power of that
table.  Turns are written as symbols for role and fault, equal neighbours are collapsed into
runs, and the least costs to the end are carried over each run by cached binary powers.  The
edits are then read off from the first turn on.

Texts never wait in memory for the end of their conversation: the edits come from the symbols,
and go ahead of the texts when those are read again in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotematch.llm.documents import stored

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
NO = 1 << 60
# What stands before an edit: nothing, system, user, assistant.  Then the state that the next
# user or assistant turn leads to, and the states in which a conversation may end.
STATES = range(4)
FOLLOWS = (2, 2, 3, 2)
SOUND_ENDS = (0, 3)
# Symbols: 0 to 3 for a turn of system, user, assistant or another role, 4 more if it is cut
# off, and one for turns that must go.
ROLES, MUST_GO = "sua", 8
WHITE = r"\x20\x09-\x0D"
# Turns whose edits are read off together.
STEP = 1024

Costs = tuple[int, ...]


def edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """What may be done with a turn after ``state``: the letter, its cost and the next state."""
    found = [("D", DELETE, state)]
    if symbol != MUST_GO:
        role, cut_off = symbol & 3, symbol >> 2
        if role == 0 and state == 0:
            found.append(("K", cut_off * CUT_OFF, 1))
        if role + 1 == FOLLOWS[state]:
            found.append(("K", cut_off * CUT_OFF, FOLLOWS[state]))
        found.append(("R", REROLE + cut_off * CUT_OFF, FOLLOWS[state]))
    return found


def joined(left: list[Costs], right: list[Costs]) -> list[Costs]:
    """Least costs of one step after another."""
    return [tuple(min(a + b for a, b in zip(row, column, strict=True)) for column in zip(*right, strict=True)) for row in left]


def inserted() -> list[Costs]:
    """Least costs from state to state by new turns alone."""
    costs = [[NO] * 4 for _ in STATES]
    for start in STATES:
        at, cost = start, 0
        while cost < costs[start][at]:
            costs[start][at] = cost
            at, cost = FOLLOWS[at], cost + INSERT
    return [tuple(row) for row in costs]


@cache
def power(symbol: int, exponent: int) -> list[Costs]:
    """Least costs over ``2**exponent`` turns of one symbol."""
    if exponent:
        half = power(symbol, exponent - 1)
        return joined(half, half)
    turn = [[min((cost for _, cost, after in edits(symbol, state) if after == end), default=NO) for end in STATES] for state in STATES]
    return joined(inserted(), [tuple(row) for row in turn])


@lru_cache(100_000)
def carried(symbol: int, length: int, ahead: Costs) -> Costs:
    """Least costs to the end before a run of turns, from those after it."""
    exponent = 0
    while length:
        if length & 1:
            ahead = tuple(min(a + b for a, b in zip(row, ahead, strict=True)) for row in power(symbol, exponent))
        length >>= 1
        exponent += 1
    return ahead


@lru_cache(100_000)
def chosen(symbol: int | None, state: int, ahead: Costs) -> tuple[str, int]:
    """The edits that one turn and new turns before it get, and the state after them.

    ``ahead`` has the least costs after the turn; without a symbol, the conversation ends here.
    Of the cheapest edits, those come first in ASCII.
    """
    before = carried(symbol, 1, ahead) if symbol is not None else end_costs()
    letters = ""
    while True:
        options = [("I", INSERT + before[FOLLOWS[state]], FOLLOWS[state])]
        if symbol is not None:
            options += [(letter, cost + ahead[after], after) for letter, cost, after in edits(symbol, state)]
        elif before[state] == 0:
            return letters, state
        letter, _, state = min(option for option in options if option[1] == before[state])
        letters += letter
        if letter != "I":
            return letters, state


@cache
def end_costs() -> Costs:
    return tuple(min(row[end] for end in SOUND_ENDS) for row in inserted())


def cheapest_edits(runs: list[tuple[int, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for runs of (symbol, number of turns)."""
    level, costs, after = 0, end_costs(), []
    for symbol, length in reversed(runs):
        after.append(costs)
        costs = carried(symbol, length, costs)
        least = min(costs)  # kept apart, so that like places have equal costs
        level, costs = level + least, tuple(c - least for c in costs)
    state, letters = 0, []
    for (symbol, length), ahead in zip(runs, reversed(after), strict=True):
        for left in range(length, 0, -STEP):
            size = min(STEP, left)
            steps = [carried(symbol, left - size, ahead)]
            for _ in range(size - 1):
                steps.append(carried(symbol, 1, steps[-1]))
            for costs_after in reversed(steps):
                least = min(costs_after)
                some, state = chosen(symbol, state, tuple(c - least for c in costs_after))
                letters.append(some)
    letters.append(chosen(None, state, end_costs())[0])
    return level + costs[0], "".join(letters)


def marked(turns: DataFrame) -> DataFrame:
    """``place``, ``fault`` and ``symbol`` of every turn.

    Turns are ordered by ``turn``, nulls first, then by role and text.  The first fault counts:
    ``blank``, ``duplicate`` (role and text came before) or ``truncated``.  A null role or text
    is one space.
    """
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    initial = F.substring("role", 1, 1)
    role = F.coalesce(F.nullif(F.instr(F.lit(ROLES), initial) * (initial != "").cast("int"), F.lit(0)) - 1, F.lit(3))
    return (
        turns.withColumns({"place": F.row_number().over(order), "earlier": F.lag(initial).over(order)})
        .withColumn("fault", F.when(~F.col("text").rlike(f"[^{WHITE}]"), "blank").when(again, "duplicate")
                    .when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), "truncated"))
        .withColumn("illegal", ~F.concat("earlier", initial).isin("su", "ua", "au"))
        .withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
                    .otherwise(role + F.when(F.col("fault") == "truncated", 4).otherwise(0)))
        .select("conv_id", "turn", "place", "role", "text", "fault", "illegal", "symbol")
    )


def find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of every conversation, from the symbols in order."""
    now, runs = None, []

    def done(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
            ["conv_id", "cost", "audit"])

    for batch in batches:
        found = []
        for conv_id, symbol in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if conv_id != now or not runs:
                if runs:
                    found.append((now, *cheapest_edits(runs)))
                now, runs = conv_id, []
            if runs and runs[-1][0] == symbol:
                runs[-1] = symbol, runs[-1][1] + 1
            else:
                runs.append((symbol, 1))
        yield done(found)
    if runs:
        yield done([(now, *cheapest_edits(runs))])


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns, from turns in order with each conversation's edits before them."""
    letters, at, state, place = "", 0, 0, 0
    for batch in batches:
        out = []

        def put(role: str, text: str) -> None:
            nonlocal place
            place += 1
            out.append((conv_id, place, role, text))

        def put_new() -> None:
            nonlocal at, state
            while letters[at:at + 1] == "I":
                state, at = FOLLOWS[state], at + 1
                put(("user", "assistant")[state - 2], "")

        for conv_id, audit, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if audit is not None:
                letters, at, state, place = audit, 0, 0, 0
            else:
                letter, at = letters[at], at + 1
                if letter == "K":
                    state = 1 if state == 0 and role[:1] == "s" else FOLLOWS[state]
                    put(role, text)
                elif letter == "R":
                    state = FOLLOWS[state]
                    put(("user", "assistant")[state - 2], text)
            put_new()
        columns = list(zip(*out, strict=True)) or [(), (), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)],
            ["conv_id", "place", "role", "text"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the repaired turns.

    ``turns`` has ``conv_id`` (a long), ``turn``, ``role`` and ``text``; other columns are left
    out.  Rows without a ``conv_id`` are one conversation.

    The report has one row for each ``conv_id``: ``gaps`` (turn numbers missing between the
    first and the last), the numbers of ``blank``, ``duplicate`` and ``truncated`` turns,
    ``illegal`` (neighbours whose roles may not follow each other), the ``cost`` of the repair
    and its edits, ``audit``.  The repaired turns have ``conv_id``, ``place``, ``role`` and
    ``text``; a conversation lies in one partition, in order.
    """
    turns = stored(marked(turns), "marked-turns")
    found = stored(
        turns.select("conv_id", "place", "symbol").repartition("conv_id").sortWithinPartitions("conv_id", "place")
        .select("conv_id", "symbol").mapInArrow(find_edits, "conv_id long, cost long, audit string"),
        "conversation-edits")

    def count(condition: F.Column) -> F.Column:
        return F.count(F.when(condition, 1))

    # Repeated turn numbers are reduced before they are counted.
    numbers = turns.groupBy("conv_id", "turn").agg(
        *(count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")), count(F.col("illegal")).alias("illegal"))
    report = (
        numbers.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
            *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")))
        .join(found.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
    )
    nothing = F.lit(None).cast("string")
    texts = turns.select("conv_id", "place", nothing.alias("audit"), "role", "text")
    repaired = (
        found.select("conv_id", F.lit(0).alias("place"), "audit", nothing.alias("role"), nothing.alias("text")).unionByName(texts)
        .repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "audit", "role", "text")
        .mapInArrow(apply_edits, "conv_id long, place long, role string, text string")
    )
    return report, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the SHA-256 (lowercase hex) of its lines ``role:text``.

    ``repaired`` must hold each conversation in one partition and in order.  Conversations
    without turns are missing.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, hashed = None, None
        for batch in batches:
            out = []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 1:
                    if hashed:
                        out.append((now, hashed.hexdigest()))
                    now, hashed = conv_id, hashlib.sha256()
                else:
                    hashed.update(b"\n")
                hashed.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([o[0] for o in out], pa.int64()), "repaired_sha256": pa.array([o[1] for o in out], pa.string())})
        if hashed:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([now], pa.int64()), "repaired_sha256": [hashed.hexdigest()]})

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")
