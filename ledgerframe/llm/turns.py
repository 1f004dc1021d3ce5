"""Repairing conversations: which turns to keep, change, drop or add so that user and assistant alternate.

A repaired conversation is empty, or an optional system turn and then pairs of user and assistant. Keeping
a turn costs nothing; giving it another role or inserting an empty turn costs 3, deleting it 4. Blank turns
and repeated ones must go; a turn that breaks off costs 3 more if it stays. Of the cheapest repairs, the one
whose audit (a letter for each edit: Keep, Rerole, Delete, Insert) sorts first is taken.

Conversations of any length are searched in parallel by the Viterbi method with rank convergence. Each is cut
into chunks of some thousand turns. A chunk works out backwards what the rest of the conversation costs from
each state, starting from a guess of the costs behind it. Then the chunks are compared with their followers:
where the guess was wrong by more than a constant, which changes no decision, the costs are worked out again.
Each of these passes joins twice as many chunks into one run, so that their number stays small even if a
difference travels through the whole conversation. The final costs lead each chunk's audit forwards.

The report holds one digest of each whole repaired text, which can only be made from front to back. So each
conversation is read once in order by a single task, as a stream: it holds the audit, but never the turns.

Odd rows: null roles and texts count as one space. Null turn numbers stand first. Turns with the same number
are ordered by role, then by a hash of the text. An empty table gives an empty report.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators.numbering import ranked
from ledgerframe.session import publish

#: Turns that one chunk holds.
CHUNK = 4096
REROLE, DELETE, INSERT, BROKEN = 3, 4, 3, 3
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The state after a kept turn, by the state before it and the turn's role.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The state after a turn of the only role that may follow.
NEXT = (USER, USER, ASSISTANT, USER)
FAR = 1 << 40
LEGAL = {"su", "ua", "au"}

Costs = tuple[int, int, int, int]


def _edits(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, state after it) of each edit that a turn allows, in the order of the letters.

    ``code``: ``x`` for a turn that must go, else its role's first letter, in upper case if it breaks off.
    """
    yield "D", DELETE, state
    if code != "x":
        extra = BROKEN if code.isupper() else 0
        if (state, code.lower()) in KEPT:
            yield "K", extra, KEPT[state, code.lower()]
        yield "R", REROLE + extra, NEXT[state]


def _with_inserts(costs: list[int]) -> Costs:
    """Costs if turns may be inserted first; after two, a third leads to no other state."""
    return tuple(min(costs[s], INSERT + costs[NEXT[s]], 2 * INSERT + costs[NEXT[NEXT[s]]]) for s in range(4))


#: What is left to pay at the end of a conversation.
AT_END = _with_inserts([0 if s in ENDS else FAR for s in range(4)])
#: What a chunk starts from while the costs behind it are unknown.
GUESS: Costs = (0, 0, 0, 0)


def level(costs: Costs) -> Costs:
    """Costs less their minimum: equal for costs that differ by a constant, and so lead to the same edits."""
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=4096)
def _before(code: str, after: Costs) -> Costs:
    """Costs from each state before a turn, inserts ahead of it included, from those after it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in _edits(code, s)) for s in range(4)])


def costs_before(codes: str, after: Costs) -> Costs:
    """Levelled costs before a chunk of turns from those behind it."""
    for code in reversed(codes):
        after = level(_before(code, after))
    return after


def trace(codes: str, after: Costs, state: int, last: bool) -> tuple[str, int, int]:
    """The first of the cheapest audits of a chunk from ``state`` on, its cost and the state it ends in."""
    behind = [after]
    for code in reversed(codes):
        behind.append(level(_before(code, behind[-1])))
    audit, total = [], 0
    for i, code in enumerate(codes):
        after = behind[len(codes) - 1 - i]
        costs = _before(code, after)
        letter = "I"
        while letter == "I":
            insert = ("I", INSERT, NEXT[state], costs)
            options = sorted([insert, *((*edit, after) for edit in _edits(code, state))])
            letter, cost, to = next(o[:3] for o in options if o[1] + o[3][o[2]] == costs[state])
            audit.append(letter)
            total, state = total + cost, to
    while last and state not in ENDS:
        audit.append("I")
        total, state = total + INSERT, NEXT[state]
    return "".join(audit), total, state


def _fix_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Costs of chunks that come run by run, last chunk first; a chunk whose guess holds keeps its costs."""
    run, carried = None, None
    for batch in batches:
        after, before = [], []
        for conv, part, codes, old, costs, behind in zip(*(batch[c] for c in ("conv", "run", "codes", "after", "before", "behind")), strict=True):
            now = carried if run == (conv, part) else tuple(map(int, behind))
            if costs is None or now != tuple(map(int, old)):
                costs = costs_before(codes, now)
            run, carried = (conv, part), tuple(map(int, costs))
            after.append(list(now))
            before.append(list(carried))
        yield batch.drop(columns=["run", "behind"]).assign(after=after, before=before)


def _converged(chunks: DataFrame) -> DataFrame:
    """Add ``after``, the levelled costs behind each chunk, to the chunks of long conversations."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in chunks.schema)}, after array<long>, before array<long>"

    def costs(values: Costs) -> Column:
        return F.array(*[F.lit(v).cast("long") for v in values])

    now = chunks.withColumn("after", F.lit(None).cast("array<long>")).withColumn("before", F.lit(None).cast("array<long>"))
    spread = 0
    while True:
        follower = now.select(F.col("conv").alias("of"), (F.col("chunk") - 1).alias("ahead"), F.col("before").alias("found"))
        seen = now.join(follower, F.col("conv").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("ahead")), "left")
        seen = seen.withColumn("behind", F.when(F.col("last"), costs(AT_END)).otherwise(F.coalesce("found", costs(GUESS))))
        if seen.where(~F.col("after").eqNullSafe(F.col("behind"))).isEmpty():
            return now.drop("before")
        seen = seen.drop("of", "ahead", "found").withColumn("run", F.shiftright("chunk", spread))
        dealt = seen.repartition("conv", "run").sortWithinPartitions("conv", "run", F.desc("chunk"))
        now = publish(dealt.mapInPandas(_fix_up, schema), "turn_costs")
        spread += 1


WAYS = "array<struct<audit:string,cost:long,state:int>>"


def _ways(codes: pd.Series, after: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
    """Audits of each chunk from every state that it may start in."""
    return pd.Series([
        [trace(c, tuple(map(int, a)), state, end) for state in ([START] if begin else range(4))]
        for c, a, begin, end in zip(codes, after, first, last, strict=True)
    ])


class _Report:
    """One conversation, read in order: its audit by chunks, then its turns."""

    def __init__(self, conv: object):
        self.conv, self.audit, self.cost, self.faults = conv, "", 0, [0, 0, 0]
        self.traced = self.state = START
        self.edits: Iterator[str] = iter(())
        self.text, self.empty = hashlib.sha256(), True
        self.first_turn = self.last_turn = self.initial = None
        self.turns = self.illegal = 0

    def add_chunk(self, ways: list[dict], faults: list[int]) -> None:
        way = ways[self.traced]
        self.audit += way["audit"]
        self.cost += way["cost"]
        self.traced = way["state"]
        self.faults = [a + b for a, b in zip(self.faults, faults)]
        self.edits = iter(self.audit)

    def _write(self, role: str, text: str) -> None:
        self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def _insert(self) -> None:
        self.state = NEXT[self.state]
        self._write("user" if self.state == USER else "assistant", "")

    def add_turn(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        if self.initial is not None and self.initial + role[:1] not in LEGAL:
            self.illegal += 1
        self.initial = role[:1]
        while (edit := next(self.edits)) == "I":
            self._insert()
        if edit == "K":
            self.state = KEPT[self.state, role[0]]
            self._write(role, text)
        elif edit == "R":
            self.state = NEXT[self.state]
            self._write("user" if self.state == USER else "assistant", text)

    def row(self) -> tuple:
        for _ in self.edits:
            self._insert()
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return self.conv, gaps, *self.faults, self.illegal, self.cost, self.audit, self.text.hexdigest()


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _reports(batches: Iterator[pa.RecordBatch], schema: pa.Schema, rows: int = 256) -> Iterator[pa.RecordBatch]:
    now, done = None, []
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            for row in batch.slice(start, rows).to_pylist():
                if now is None or row["conv"] != now.conv:
                    if now:
                        done.append(now.row())
                    now = _Report(row["conv"])
                if row["ways"] is not None:
                    now.add_chunk(row["ways"], [row["blank"], row["duplicate"], row["truncated"]])
                else:
                    now.add_turn(row["turn"], row["role"], row["text"])
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
            done = []
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(now.row(), schema)], schema=schema)


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK) -> DataFrame:
    """conv_id, gaps in its turn numbers, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256.

    ``turns``: conv_id, turn, role, text. The first three faults count a turn once, by the first that it has;
    ``illegal`` counts neighbours whose roles don't follow each other. The digest is that of the repaired
    turns as ``role:text``, joined by line feeds.
    """
    role, text = (F.coalesce(turns[c], F.lit(" ")) for c in ("role", "text"))
    order = ["turn", "role", "text_hash"]
    rows = turns.select(turns["conv_id"].alias("conv"), turns["turn"].cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(""), text).alias("b")).alias("text_hash"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    placed = ranked(rows.select("conv", *order, end.alias("end")), "conv", order, "turn_order")

    same = ["conv", "role", "text_hash"]
    repeated = placed.groupBy(*same).agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last")
    # Written first, so that the join is free to split the rows of a very common turn over many tasks.
    repeated = publish(repeated.select(F.struct(*same).alias("same"), "first"), "turn_repeats")
    judged = placed.join(repeated, F.struct(*same).eqNullSafe(F.col("same")), "left")
    fault = F.when(F.col("end") == "", "blank").when(F.col("rank") > F.col("first"), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    judged = judged.withColumn("fault", F.coalesce(fault, F.lit("")))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    codes = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", code.alias("code")))), lambda x: x["code"]), "")
    chunks = judged.groupBy("conv", F.floor(F.col("rank") / chunk_turns).alias("chunk")).agg(
        codes.alias("codes"),
        (F.max("rank") + 1 == F.max("group_rows")).alias("last"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    chunks = publish(chunks, "turn_chunks")
    alone = (F.col("chunk") == 0) & F.col("last")
    long = chunks.where(~alone)
    short = chunks.where(alone).withColumn("after", F.array(*[F.lit(c).cast("long") for c in AT_END]))
    searched = short if long.isEmpty() else short.unionByName(_converged(long))
    ways = F.pandas_udf(_ways, WAYS)("codes", "after", F.col("chunk") == 0, "last")
    audits = searched.select("conv", "chunk", "blank", "duplicate", "truncated", ways.alias("ways"))

    # Nulls sort first: the turns have a chunk number behind all others.
    stream = audits.unionByName(rows.withColumn("chunk", F.lit((1 << 63) - 1)), allowMissingColumns=True)
    stream = stream.repartition("conv").sortWithinPartitions("conv", "chunk", *order).drop("text_hash")
    conv_type = turns.schema["conv_id"].dataType
    schema = f"conv_id {conv_type.simpleString()}, {REPORT}"
    arrow = turns.sparkSession.createDataFrame([], schema).toArrow().schema
    return stream.mapInArrow(lambda batches: _reports(batches, arrow), schema)
