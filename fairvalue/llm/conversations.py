"""Repair the turn structure of chat conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, ending with the assistant. For each position and each state of that
pattern, the cost of repairing the rest follows from the position after it. These
backward costs are stored only at checkpoints, about one for every square root of
the length; each block between two checkpoints is recomputed when the walk forward,
which picks the edits, gets there.

Costs need one small mark for each turn. So a conversation is streamed twice through
its task, first as marks and then with its texts, and no text is held. A repeated
turn is found by a grouped minimum over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairvalue.llm.joins import join_groups

DELETE, INSERT, KEEP, REROLE = "DIKR"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START = 0
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
#: The role that a new or changed turn takes in each state, and the state it leads to.
NEW_TURN = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
END_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)
FIRST_TURN = -(1 << 63)


def edits_of(state: int, initial: str, fault: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn in a state: edit, cost, next state."""
    yield DELETE, DELETE_COST, state
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if (state, initial) in KEPT:
            yield KEEP, extra, KEPT[state, initial]
        yield REROLE, REROLE_COST + extra, NEW_TURN[state][1]


@lru_cache(maxsize=None)
def costs_before(after: tuple[int, ...], initial: str, fault: int) -> tuple[int, ...]:
    """Costs of the rest in each state at a turn, from those behind it."""
    costs = [min(cost + after[then] for _, cost, then in edits_of(state, initial, fault)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT_COST + costs[NEW_TURN[state][1]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def reduced(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs above their least, which take few different values, and the least."""
    least = min(costs)
    return tuple(cost - least for cost in costs), least


@lru_cache(maxsize=None)
def tight_edits(after: tuple[int, ...], initial: str, fault: int, state: int) -> tuple[str, int]:
    """The first edits in ASCII order that reach the least cost, up to the one that uses the turn; next state."""
    costs, edits = costs_before(after, initial, fault), ""
    while True:
        options = [*edits_of(state, initial, fault), (INSERT, INSERT_COST, NEW_TURN[state][1])]
        edit, _, then = min(x for x in options if x[1] + (costs if x[0] == INSERT else after)[x[2]] == costs[state])
        edits, state = edits + edit, then
        if edit != INSERT:
            return edits, state


def plan_edits(marks: list[tuple[str, int]]) -> tuple[int, list[str]]:
    """Least cost of a conversation, and the edits at each of its turns and behind the last."""
    stride = isqrt(len(marks)) + 1
    costs, total = END_COSTS, 0
    checkpoints = {len(marks): costs}
    for at in range(len(marks) - 1, -1, -1):
        costs, least = reduced(costs_before(costs, *marks[at]))
        total += least
        if at % stride == 0:
            checkpoints[at] = costs
    total += costs[START]
    state, plan = START, []
    for begin in range(0, len(marks), stride):
        end = min(begin + stride, len(marks))
        block = [checkpoints[end]]
        for at in range(end - 1, begin, -1):
            block.append(reduced(costs_before(block[-1], *marks[at]))[0])
        for at in range(begin, end):
            edits, state = tight_edits(block.pop(), *marks[at], state)
            plan.append(edits)
    return total, [*plan, INSERT * (END_COSTS[state] // INSERT_COST)]


def _apply(plan: list[str], turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every edit; deleted turns keep their own role and text."""
    state = START
    for edits, (role, text) in zip(plan, chain(turns, [("", "")])):
        for edit in edits:
            if edit == KEEP:
                state = KEPT[state, role[:1]]
                yield edit, role, text
            elif edit == DELETE:
                yield edit, role, text
            else:
                new_role, state = NEW_TURN[state]
                yield edit, new_role, text if edit == REROLE else ""


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(id, figures, edits) of each conversation; edits must be read before the next one."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, conversation in groupby(rows, itemgetter(0)):
        marks, previous, text_row = [], None, None
        faults, illegal, turns, bounds = [0] * 4, 0, 0, None
        for row in conversation:
            _, has_text, turn, role, _, text_key, fault, _ = row
            if has_text:
                text_row = row
                break
            same_turn = previous is not None and previous[0] == turn
            if same_turn and previous[1] == text_key and fault != BLANK:
                fault = DUPLICATE
            if marks and marks[-1][0] + role[:1] not in ("su", "ua", "au"):
                illegal += 1
            if turn != FIRST_TURN and not same_turn:
                turns, bounds = turns + 1, (bounds[0] if bounds else turn, turn)
            faults[fault] += 1
            marks.append((role[:1], fault))
            previous = turn, text_key
        cost, plan = plan_edits(marks)
        gaps = bounds[1] - bounds[0] + 1 - turns if bounds else 0
        yield (conv_id, (gaps, *faults[1:], illegal, cost),
               _apply(plan, ((row[3], row[7]) for row in chain([text_row], conversation))))


def _stream(turns: DataFrame, function: Callable, columns: str) -> DataFrame:
    """Apply a function to batches that hold each conversation as marks, then as texts, both in order."""
    text = F.coalesce("text", F.lit(" "))
    role = F.coalesce("role", F.lit(" "))
    rows = turns.select("conv_id", F.coalesce("turn", F.lit(FIRST_TURN)).alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.select("conv_id", "turn", "role", F.left("text", F.lit(64)).alias("beginning"),
                       F.xxhash64("role", "text").alias("text_key"), "text")
    last = F.right(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), F.lit(1))
    marks = rows.select("conv_id", "turn", "role", "beginning", "text_key",
                        F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED).alias("fault"))
    firsts = marks.groupBy("conv_id", "text_key").agg(F.min("turn").alias("first_turn"))
    repeated = (F.col("turn") > F.col("first_turn")) & (F.col("fault") != BLANK)
    named = F.col("conv_id").isNotNull()  # turns of no conversation are taken as one, and are few
    marks = (join_groups(marks.withColumn("conv", F.struct(~named, "conv_id")),
                         firsts.select(F.struct(~named, "conv_id").alias("conv"), "text_key", "first_turn"), ["conv", "text_key"])
             .select("conv_id", F.lit(False).alias("has_text"), "turn", "role", "beginning", "text_key",
                     F.when(repeated, DUPLICATE).otherwise(F.col("fault")).alias("fault"), F.lit(None).cast("string").alias("text")))
    texts = rows.select("conv_id", F.lit(True).alias("has_text"), "turn", "role", "beginning", "text_key",
                        F.lit(0).alias("fault"), "text")
    order = ["conv_id", "has_text", "turn", "role", "beginning", "text_key"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (marks.union(texts).repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(function, f"conv_id {kind}, {columns}"))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, characters: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about so many characters of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, str))
        if size > characters:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation at the least cost, with the turns they give.

    turns: conv_id, turn, role, text; other columns are ignored. Turns are taken by
    number, those without one first, then by role and the first 64 characters. Returns conv_id,
    place (from 0), edit, role, text: kept turns (K), turns with a new role (R), empty
    turns put in (I), and deleted ones (D) as they were. Without the last kind, the rows
    of a conversation are the repaired one. Deleting costs 3, and must befall blank turns
    and repeats of an earlier role and text; a new role and a new turn cost 2; a turn that stays
    without a closing `.`, `!` or `?` adds 1. Of equally cheap repairs, the one whose edits come
    first in ASCII order is taken. A null role or text counts as one space, and a
    null conv_id as a conversation of its own. An empty table gives no rows.
    """
    kind = turns.schema["conv_id"].dataType

    def edit_rows(batches):
        from pyspark.sql.pandas.types import to_arrow_type
        schema = pa.schema([("conv_id", to_arrow_type(kind)), ("place", pa.int64()), ("edit", pa.string()),
                            ("role", pa.string()), ("text", pa.string())])
        yield from _in_batches(((conv_id, place, *edit) for conv_id, _, edits in _conversations(batches)
                                for place, edit in enumerate(edits)), schema)

    return _stream(turns, edit_rows, "place long, edit string, role string, text string")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and a digest of its repair by `repair_conversations`.

    Returns conv_id, gaps (turn numbers missing between the first and the last), the
    counts blank, duplicate, truncated (each turn's first fault) and illegal (neighbours
    whose roles may not follow each other), cost, audit (all edits in order) and
    repaired_sha256 (of the repaired turns as `role:text`, joined by newlines).
    """
    kind = turns.schema["conv_id"].dataType

    def digests(batches):
        from pyspark.sql.pandas.types import to_arrow_type
        figures = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
        schema = pa.schema([("conv_id", to_arrow_type(kind)), *((name, pa.int64()) for name in figures),
                            ("audit", pa.string()), ("repaired_sha256", pa.string())])

        def rows():
            for conv_id, counts, edits in _conversations(batches):
                digest, audit, between = hashlib.sha256(), [], ""
                for edit, role, text in edits:
                    audit.append(edit)
                    if edit != DELETE:
                        digest.update(f"{between}{role}:{text}".encode())
                        between = "\n"
                yield conv_id, *counts, "".join(audit), digest.hexdigest()

        yield from _in_batches(rows(), schema)

    return _stream(turns, digests, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                   "audit string, repaired_sha256 string")
