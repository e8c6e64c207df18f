"""Cheapest repair of conversations whose messages are missing, empty, repeated or out of turn.

A sound conversation is an optional system message and then user and assistant in
turn.  Finding the edits that get there is a shortest path over four states, and
what is left to pay from each state is a vector of four costs that every message
updates from the one behind it.

Messages are range-partitioned by conversation and turn, so a conversation may
span many partitions and none has to hold it.  All partitions work at once: each
starts from a speculative cost vector at its end.  Fix-up passes then rerun those
whose successor found another vector, from the end backwards, until the old and
the new vectors differ only by a constant; from there on nothing changes.  Noise
in a conversation makes that happen within a few messages.  With the costs
stitched, each partition traces the edits for the state its predecessor leaves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursesight.session import checkpoint_root

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs of edits, and of a truncated message that stays
SPACE = " \t\n\x0b\x0c\r"

# States: nothing yet, after system, after user, after assistant.  An inserted or
# reroled message is the assistant's after the user's, else the user's.
_NEXT = (2, 2, 3, 2)
_KEEP = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "o": {}}
_ROLES = {2: "user", 3: "assistant"}
_OF_ONE_MESSAGE = re.compile("I*[DKR](?:I+$)?")
_AT_END = (0, 2 * INSERT, INSERT, 0)  # what is left to pay behind the last message

Costs = tuple[int, int, int, int]


def _choices(code: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a message from a state: letter, cost and next state.

    ``code`` is the first letter of its role (o: another), a capital if the message
    is truncated, or x if it has to go.
    """
    edits = [("D", DELETE, state)]
    if code != "x":
        extra = TRUNCATED if code.isupper() else 0
        if state in (keep := _KEEP[code.lower()]):
            edits.append(("K", extra, keep[state]))
        edits.append(("R", REROLE + extra, _NEXT[state]))
    return edits


@lru_cache(maxsize=None)
def _before(code: str, after: Costs) -> tuple[Costs, int]:
    """Costs before a message from those behind it, less their minimum, and that minimum."""
    costs = [min(cost + after[then] for _, cost, then in _choices(code, state)) for state in range(4)]
    for _ in range(2):  # one or two insertions may come first
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    least = min(costs)
    return tuple(cost - least for cost in costs), least


@lru_cache(maxsize=None)
def _edits(code: str, after: Costs, state: int) -> tuple[str, int]:
    """The first in ASCII order of the cheapest edits up to this message, and the next state."""
    before, least = _before(code, after)
    letters = ""
    while True:
        left = before[state] + least
        options = [(letter, then) for letter, cost, then in _choices(code, state) if cost + after[then] == left]
        if INSERT + before[_NEXT[state]] + least == left:
            options.append(("I", state))
        letter, then = min(options)
        letters += letter
        if letter != "I":
            return letters, then
        state = _NEXT[state]


def costs_before(codes: str, after: Costs) -> Costs:
    """Costs before a run of messages, less their minimum."""
    for code in reversed(codes):
        after = _before(code, after)[0]
    return after


def fixed_up(codes: str, was_after: Costs, after: Costs, was_before: Costs) -> Costs:
    """``costs_before`` for other costs behind the run, up to where both differ by a constant."""
    for code in reversed(codes):
        was_after, after = _before(code, was_after)[0], _before(code, after)[0]
        if was_after == after:
            return was_before
    return after


def trace(codes: str, after: Costs, state: int, last: bool) -> tuple[str, int]:
    """Edits of a run of messages entered in a state, and the state behind it."""
    behind = [after]
    for code in reversed(codes[1:]):
        behind.append(_before(code, behind[-1])[0])
    letters = []
    for code, costs in zip(codes, reversed(behind)):
        edits, state = _edits(code, costs, state)
        letters.append(edits)
    while last and _AT_END[state]:
        letters.append("I")
        state = _NEXT[state]
    return "".join(letters), state


# ---------------------------------------------------------------- on Spark

def _judged(messages: DataFrame) -> DataFrame:
    """Messages in order (``place``), with their first fault and the code of their edits."""
    given = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    said = given.withColumn("content", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))
    repeated = (said.groupBy(F.col("conv_id").alias("c"), F.col("content").alias("k"))
                .agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    found = said.join(repeated, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("content") == F.col("k")), "left")
    # Equal messages of one turn share a range: the first of them needs no other shuffle to be told.
    order = ["conv_id", "turn", "role", "opening", "content"]
    ranged = found.withColumn("opening", F.substring("text", 1, 40)).repartitionByRange(*order)
    nth = F.row_number().over(Window.partitionBy(*order).orderBy("content"))
    end = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(end == "", "blank")
             .when((nth > 1) | (F.struct("turn") > F.col("first")), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    judged = ranged.withColumn("fault", fault).withColumn("place", F.monotonically_increasing_id())
    return judged.select(
        "conv_id", F.shiftright("place", 33).alias("part"), "place", "turn", "role", "text", "fault",
        F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(code))
        .otherwise(code).alias("code"))


def _stitched(runs: DataFrame) -> DataFrame:
    """Adds ``after``, the costs behind each run, found by speculation and fix-up passes."""
    @F.pandas_udf("array<int>")
    def speculate(codes: pd.Series) -> pd.Series:
        return codes.map(lambda c: costs_before(c, _AT_END))

    @F.pandas_udf("array<int>")
    def fix_up(codes: pd.Series, was_after: pd.Series, after: pd.Series, was_before: pd.Series) -> pd.Series:
        return pd.Series([fixed_up(c, *(tuple(map(int, v)) for v in costs))
                          for c, *costs in zip(codes, was_after, after, was_before)], dtype=object)

    at_end = F.array(*map(F.lit, _AT_END))
    in_order = Window.partitionBy("conv_id").orderBy("part")
    runs = runs.withColumns({"after": at_end, "before": speculate("codes")}).checkpoint()
    while True:
        found = runs.withColumn("found", F.coalesce(F.lead("before").over(in_order), at_end))
        if found.where("found <> after").isEmpty():
            return runs
        runs = found.select(
            "conv_id", "part", "codes", F.col("found").alias("after"),
            F.when(F.col("found") == F.col("after"), F.col("before"))
            .otherwise(fix_up("codes", "after", "found", "before")).alias("before")).checkpoint()


def _traced(runs: DataFrame) -> DataFrame:
    """Edits of each run: the letters, the state it is entered in, and how many edits come before."""
    @F.pandas_udf("array<struct<state int, edits bigint>>")
    def exits(codes: pd.Series, after: pd.Series, last: pd.Series) -> pd.Series:
        def of(c, costs, is_last):
            ways = (trace(c, tuple(map(int, costs)), state, is_last) for state in range(4))
            return [{"state": state, "edits": len(letters)} for letters, state in ways]
        return pd.Series([of(*run) for run in zip(codes, after, last)], dtype=object)

    @F.pandas_udf("string")
    def letters(codes: pd.Series, after: pd.Series, last: pd.Series, state: pd.Series) -> pd.Series:
        return pd.Series([trace(c, tuple(map(int, costs)), s, is_last)[0]
                          for c, costs, is_last, s in zip(codes, after, last, state)], dtype=object)

    def follow(so_far, run):
        way = F.get(run["exits"], so_far["state"])
        entry = F.struct(run["part"].alias("part"), so_far["state"].alias("state"), so_far["step"].alias("step"))
        return F.struct(way["state"].alias("state"), (so_far["step"] + way["edits"]).alias("step"),
                        F.concat(so_far["entries"], F.array(entry)).alias("entries"))

    conversation = Window.partitionBy("conv_id")
    runs = runs.withColumns({"last": F.col("part") == F.max("part").over(conversation), "n": F.count("*").over(conversation)})
    # A conversation has one run in each partition at most, so these lists stay short.
    several = runs.where("n > 1").withColumn("exits", exits("codes", "after", "last"))
    start = F.expr("named_struct('state', 0, 'step', 0L, 'entries', cast(array() as array<struct<part: bigint, state: int, step: bigint>>))")
    entries = (several.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "exits"))).alias("runs"))
               .select(F.col("conv_id").alias("c"), F.explode(F.aggregate("runs", start, follow)["entries"]).alias("entry"))
               .select("c", F.col("entry.part").alias("p"), "entry.state", "entry.step"))
    entered = runs.join(entries, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")), "left")
    state, step = F.coalesce("state", F.lit(0)), F.coalesce("step", F.lit(0).cast("long"))
    return entered.select("conv_id", "part", state.alias("state"), step.alias("step"),
                          letters("codes", "after", "last", state).alias("edits"))


def _applied(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for each edit, from rows in order: the letters of a run, then its messages."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["edits"] is not None:
                letters, state, step = iter(_OF_ONE_MESSAGE.findall(row["edits"])), row["state"], row["step"]
                continue
            message = row["turn"], row["role"], row["fault"]
            truncated = TRUNCATED if row["fault"] == "truncated" else 0
            for letter in next(letters):
                if letter in "IR":
                    state = _NEXT[state]
                elif letter == "K":
                    state = _KEEP[row["role"][0]][state]
                role = _ROLES[state] if letter in "IR" else row["role"]
                cost = {"D": DELETE, "I": INSERT, "K": truncated, "R": REROLE + truncated}[letter]
                rows.append((row["conv_id"], step, letter, role, *(("", None, None, None) if letter == "I" else (row["text"], *message)), cost))
                step += 1
        yield _records(rows, schema)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row each.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  They follow each other by turn, nulls first; within a turn by role
    and text.  A null role or text counts as one space, a null ``conv_id`` as a
    conversation of its own, and an empty table has no edits.

    ``step`` numbers a conversation's edits from 0.  ``edit`` is K (keep), R (give
    the other role), D (delete) or I (insert an empty message); of equally cheap
    repairs the one whose letters come first in ASCII order is taken.  ``role`` and
    ``text`` are those after the edit, ``turn`` and ``given_role`` those before.
    ``fault`` is blank, duplicate (same role and text as an earlier message) or
    truncated (no closing sign at the end); the first two must be deleted.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    checkpoint_root(messages.sparkSession)
    judged = _judged(messages).checkpoint()
    codes = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "code"))), lambda m: m["code"]), "")
    runs = _stitched(judged.groupBy("conv_id", "part").agg(codes.alias("codes")))
    both = judged.drop("code").unionByName(_traced(runs), allowMissingColumns=True)
    in_runs = both.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "place")
    schema = messages.select("conv_id").schema.add("step", "long").add("edit", "string").add("role", "string").add("text", "string").add(
        messages.select("turn").schema["turn"]).add("given_role", "string").add("fault", "string").add("cost", "long")
    arrow = to_arrow_schema(schema)
    return in_runs.mapInArrow(lambda batches: _applied(batches, arrow), schema)


SUMMARY = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired_sha256 string")
_LEGAL = {"su", "ua", "au"}


class _Summary:
    """What the edits of one conversation come to, taken in one by one."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.turns, self.first, self.turn = 0, None, None
        self.illegal, self.cost, self.role = 0, 0, None
        self.audit, self.repaired, self.empty = [], hashlib.sha256(), True

    def add(self, edit, role, text, turn, given_role, fault, cost):
        self.audit.append(edit)
        self.cost += cost
        if edit != "D":
            self.repaired.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        self.illegal += self.role is not None and self.role + given_role[:1] not in _LEGAL
        self.role = given_role[:1]
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turns, self.turn = self.turns + 1, turn

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest()


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation from the rows of ``repair_conversations``.

    Faults, missing turns (``gaps``), neighbouring roles that cannot follow each
    other (``illegal``), the cost, the letters of the edits (``audit``), and a
    digest of the repaired ``role:text`` lines.  A digest needs its text in order,
    so it streams through one task per conversation, in constant memory.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = StructType([*edits.select("conv_id").schema, *StructType.fromDDL(SUMMARY)])
    arrow = to_arrow_schema(schema)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary = None, None
        for batch in batches:
            done = []
            for conversation, _, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or conversation != current:
                    if summary:
                        done.append((current, *summary.row()))
                    current, summary = conversation, _Summary()
                summary.add(*edit)
            yield _records(done, arrow)
        yield _records([(current, *summary.row())] if summary else [], arrow)

    in_order = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return in_order.mapInArrow(summarise, schema)


def _records(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
