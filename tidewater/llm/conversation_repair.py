"""Repairing the turn structure of conversations at the least cost.

A sound conversation has an optional system turn followed by user and assistant
turns that alternate and end with the assistant's. Turns may be kept (free), given
the role of user or assistant (3), deleted (4) or inserted with an empty text
(3). Blank turns and repeats must go; a truncated turn that stays costs 3 more.

Every turn is reduced to a symbol for its role and fault. Equal symbols in a row
form a run, and a run changes the least cost from each state of the conversation
by a power of one min-plus matrix, put together from cached binary powers. Edits
are then read off from the front, taking the first letter among equally cheap ones.

Turns come by ``turn``, null first; those of one turn by role and then by a digest
of the text. Null roles and texts count as one space, so such texts are blank.
A null conversation id is an id like any other. An empty table has no
conversations. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
TURNS_PER_PART = 4_096

ROLES, FAULTS = "sua?", ("none", "truncated", "blank", "duplicate")
SYMBOLS = "ABCDEFGHIJKLMNOP"  # one per fault and role, roles first

# States: nothing yet, after the system's turn, after the user's, after the assistant's.
STATES = range(4)
SOUND_END = (0, None, None, 0)
AFTER_NEXT = (2, 2, 3, 2)  # the state after the turn that each state asks for, a user's or an assistant's
NEVER = 1 << 40

Costs = tuple[int, ...]


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of every way to deal with a turn, letters in order."""
    fault, role = divmod(SYMBOLS.index(symbol), 4)
    yield DELETE, DELETE_COST, state
    if fault < 2:
        extra = fault * TRUNCATED_COST
        if role == 0 and state == 0:
            yield KEEP, extra, 1
        if role in (1, 2) and AFTER_NEXT[state] == role + 1:
            yield KEEP, extra, role + 1
        yield REROLE, REROLE_COST + extra, AFTER_NEXT[state]


def _with_inserts(costs: Costs) -> Costs:
    """Least costs from each state when turns may be inserted first."""
    for _ in STATES:
        costs = tuple(min(costs[s], INSERT_COST + costs[AFTER_NEXT[s]]) for s in STATES)
    return costs


END = _with_inserts(tuple(NEVER if c is None else c for c in SOUND_END))


def _before(symbol: str, after: Costs) -> Costs:
    """Least costs from each state before a turn, from those after it."""
    return _with_inserts(tuple(min(cost + after[s] for _, cost, s in _edits(symbol, state)) for state in STATES))


@cache
def power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Least costs of 2 ** exponent equal turns, from each state to each."""
    if exponent == 0:
        columns = [_before(symbol, tuple(0 if s == end else NEVER for s in STATES)) for end in STATES]
        return tuple(zip(*columns))
    half = power(symbol, exponent - 1)
    return tuple(tuple(min(row[s] + half[s][end] for s in STATES) for end in STATES) for row in half)


def advanced(symbol: str, length: int, after: Costs) -> Costs:
    """Least costs before a run, from those after it."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = tuple(min(row[s] + after[s] for s in STATES) for row in power(symbol, exponent))
    return after


@lru_cache(100_000)
def _chosen(symbol: str, state: int, after: Costs) -> tuple[str, int]:
    """First letters among the cheapest edits of one turn, insertions before it included, and the state they lead to."""
    before, letters = _before(symbol, after), ""
    while True:
        ways = [(letter, s) for letter, cost, s in _edits(symbol, state) if cost + after[s] == before[state]]
        if before[AFTER_NEXT[state]] + INSERT_COST == before[state]:
            ways.append((INSERT, AFTER_NEXT[state]))
        letter, state = min(ways)
        letters += letter
        if letter != INSERT:
            return letters, state


def _unrolled(symbol: str, length: int, state: int, after: Costs) -> tuple[str, int]:
    """Letters of a run, half by half."""
    if length == 1:
        least = min(after)
        return _chosen(symbol, state, tuple(c - least for c in after))
    first, state = _unrolled(symbol, length // 2, state, advanced(symbol, length - length // 2, after))
    second, state = _unrolled(symbol, length - length // 2, state, after)
    return first + second, state


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Least cost of making a conversation sound, and the letters of its edits in order."""
    # Turns that must go are alike whatever their role.
    runs = [(s, sum(1 for _ in same)) for s, same in groupby(SYMBOLS[8] if s >= SYMBOLS[8] else s for s in symbols)]
    after = [END]
    for symbol, length in reversed(runs):
        after.append(advanced(symbol, length, after[-1]))
    cost, state, letters = after.pop()[0], 0, []
    for symbol, length in runs:
        found, state = _unrolled(symbol, length, state, after.pop())
        letters.append(found)
    return cost, "".join(letters) + INSERT * (END[state] // INSERT_COST)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with the columns that put them in order: turn, role and digest."""
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return turns.withColumn("digest", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))))


def _symbol(fault: Column) -> Column:
    """Symbol of a turn with the fault of this number."""
    role = F.position(F.substring("role", 1, 1), F.lit(ROLES[:3]))
    role = F.when((role == 0) | (F.col("role") == ""), 4).otherwise(role)
    return F.substring(F.lit(SYMBOLS), fault * 4 + role, F.lit(1))


def _marked(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``symbols`` of its turns in order and ``gaps`` in their numbers.

    Repeats are found per conversation and text, and symbols are joined per
    stretch of turns first, so a conversation of any length is spread over tasks.
    """
    last = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    fault = F.when(last == "", 2).when(last.isin(".", "!", "?"), 0).otherwise(1)
    same = _ordered(turns).select("conv_id", "turn", "role", "digest", fault.alias("fault")).groupBy(
        "conv_id", "turn", "role", "digest", "fault").agg(F.count("*").cast("int").alias("copies"))
    place = F.struct(F.col("turn").alias("first"))  # a struct, since the least of bare values would pass over nulls
    repeated = same.groupBy(F.col("conv_id").alias("c"), F.col("digest").alias("d")).agg(
        F.min(place).alias("at"), F.count("*").alias("places")).where("places > 1").select("c", "d", "at")
    known = same.join(repeated, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("digest") == F.col("d")), "left")
    later = F.col("at").isNotNull() & ~F.col("at.first").eqNullSafe(F.col("turn"))
    first = _symbol(F.when((F.col("fault") != 2) & later, 3).otherwise(F.col("fault")))
    others = _symbol(F.when(F.col("fault") == 2, 2).otherwise(3))
    marked = known.select("conv_id", "turn", "role", "digest", F.concat(first, F.repeat(others, F.col("copies") - 1)).alias("symbols"))

    listed = F.array_sort(F.collect_list(F.struct("turn", "role", "digest", "symbols")))
    parts = marked.groupBy("conv_id", F.floor(F.col("turn") / TURNS_PER_PART).alias("part")).agg(
        F.array_join(F.transform(listed, lambda t: t.symbols), "").alias("symbols"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("numbers"))
    return parts.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "symbols"))), lambda p: p.symbols), "").alias("symbols"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation: ``gaps``, turns by fault, ``illegal`` neighbours, ``cost`` of the repair and its letters (``audit``).

    ``turns`` has conv_id, turn, role and text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for symbols in batch.column(2).to_pylist():
                fault, role = zip(*(divmod(SYMBOLS.index(s), 4) for s in symbols))
                legal = sum(pair in ((0, 1), (1, 2), (2, 1)) for pair in zip(role, role[1:]))
                rows.append((*(fault.count(k) for k in (2, 3, 1)), len(role) - 1 - legal, *cheapest_edits(symbols)))
            if rows:
                yield pa.record_batch([batch.column(0), batch.column(1), *map(pa.array, zip(*rows))],
                                      ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _marked(turns).select("conv_id", "gaps", "symbols").mapInArrow(
        run, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: conv_id, ``place`` from 0, role and text.

    A conversation's rows lie together and in order. They stream past their plan,
    so memory holds one text and one plan at a time.
    """
    texts = _ordered(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", "text")
    heads = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.lit(None).cast("binary").alias("digest"), F.col("audit").alias("text"))
    rows = heads.union(texts).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation, letters, at, place, asked = None, "", 0, 0, "user"
        def inserted() -> Iterator[tuple]:
            nonlocal at, place, asked
            while letters[at:at + 1] == INSERT:
                yield conversation, place, asked, ""
                at, place, asked = at + 1, place + 1, "assistant" if asked == "user" else "user"
        for batch in batches:
            for conv_id, kind, role, text in zip(*(batch.column(k).to_pylist() for k in range(4))):
                yield from inserted()
                if kind == 0:
                    conversation, letters, at, place, asked = conv_id, text, 0, 0, "user"
                    continue
                letter, at = letters[at], at + 1
                if letter != DELETE:
                    role = asked if letter == REROLE else role
                    yield conversation, place, role, text
                    place, asked = place + 1, "assistant" if role[0] == "u" else "user"
        yield from inserted()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in edited(batches):
            held.append(row)
            size += len(row[3]) + 50
            if size > 4_000_000:
                yield _columns(held, names)
                held, size = [], 0
        if held:
            yield _columns(held, names)

    names = ["conv_id", "place", "role", "text"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "kind", "role", "text").mapInArrow(run, f"conv_id {kind}, place long, role string, text string")


def digests(repaired_turns: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation's ``role:text`` lines, from rows that lie together as ``repaired`` gives them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield _columns(done, ["conv_id", "sha256"])
        if state:
            yield _columns([(current, state.hexdigest())], ["conv_id", "sha256"])

    kind = repaired_turns.schema["conv_id"].dataType.simpleString()
    return repaired_turns.select("conv_id", "place", "role", "text").mapInArrow(run, f"conv_id {kind}, sha256 string")


def _columns(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch(list(map(pa.array, zip(*rows))), names)
