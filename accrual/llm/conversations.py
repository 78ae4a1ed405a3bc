"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. The cheapest edits that get there
are found by a search over runs of turns with the same role and fault: a run is
advanced by powers of its transition costs, however long it is, and afterwards
unrolled into one choice per turn. Turns flow through sorted partitions, so a
conversation's texts are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.session import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
FAULTS = ["blank", "duplicate", "truncated"]
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# The initial of the last role so far (none at the start), and which may come next.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = list(NEXT)
ENDS = {"", "a"}
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
NEVER = float("inf")
BATCH_ROWS = 10_000

Costs = tuple[float, ...]  # by state
# A turn's symbol: the initial of its role and that of its fault, each empty or one character.
Symbol = tuple[str, str]


def placed_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation by ``position``, each with its first ``fault`` or null.

    Also tells where a turn begins a new number (``new_turn``) and where its
    role can't follow the one before it (``illegal``).
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(order), initial)
    placed = rows.select("*", F.row_number().over(order).cast("long").alias("position"),
                         (~pair.isin("su", "ua", "au")).alias("illegal"),
                         (~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position")) > 1
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    return placed.withColumn("fault", F.when(end == "", "blank").when(seen, "duplicate").when(
        ~end.isin(".", "!", "?"), "truncated"))


def inserted() -> list[Costs]:
    """Cost of getting from one state to another by inserting user and assistant turns alone."""
    table = []
    for state in STATES:
        costs, at = {state: 0}, state
        while (at := NEXT[at][-1]) not in costs:
            costs[at] = COSTS["I"] * len(costs)
        table.append(tuple(costs.get(other, NEVER) for other in STATES))
    return table


def choices(symbol: Symbol, state: str) -> dict[str, tuple[str, float]]:
    """What can be done with a turn: the state after each edit, and its cost."""
    role, fault = symbol
    found = {"D": (state, COSTS["D"])}
    if fault not in ("b", "d"):
        if role and role in NEXT[state]:
            found["K"] = role, COSTS["K"] + (fault == "t")
        found["R"] = NEXT[state][-1], COSTS["R"] + (fault == "t")
    return found


def combine(first: list[Costs], then: list[Costs]) -> list[Costs]:
    """The least cost from state to state of one transition and then the other."""
    return [tuple(min(a + b for a, b in zip(row, column)) for column in zip(*then)) for row in first]


@lru_cache(maxsize=None)  # a few symbols and the binary digits of a length
def power(symbol: Symbol, doublings: int) -> list[Costs]:
    """Transition costs of 2^doublings turns with the same symbol."""
    if doublings:
        return combine(power(symbol, doublings - 1), power(symbol, doublings - 1))
    turn = [[NEVER] * len(STATES) for _ in STATES]
    for row, state in zip(turn, STATES):
        for after, cost in choices(symbol, state).values():
            row[STATES.index(after)] = min(row[STATES.index(after)], cost)
    return combine(inserted(), [tuple(row) for row in turn])


def before(symbol: Symbol, length: int, after: Costs) -> Costs:
    """The least remaining cost before a run, from the one after it."""
    for doublings in range(length.bit_length()):
        if length >> doublings & 1:
            after = tuple(min(map(sum, zip(row, after))) for row in power(symbol, doublings))
    return after


def unroll(symbol: Symbol, length: int, state: str, after: Costs) -> Iterator[tuple[str, str]]:
    """The cheapest edits of a run and the state after each; of equal ones the first in the alphabet."""
    if length > 1:
        half = 1 << (length - 1).bit_length() - 1
        for edit, state in unroll(symbol, half, state, before(symbol, length - half, after)):
            yield edit, state
        yield from unroll(symbol, length - half, state, after)
        return
    left = before(symbol, 1, after)
    edit = "I"
    while edit == "I":
        options = choices(symbol, state)
        total = {e: cost + after[STATES.index(to)] for e, (to, cost) in options.items()}
        options["I"] = NEXT[state][-1], COSTS["I"]
        total["I"] = COSTS["I"] + left[STATES.index(NEXT[state][-1])]
        edit = min(e for e in total if total[e] == left[STATES.index(state)])
        state = options[edit][0]
        yield edit, state


def edits_of(symbols: Iterable[Symbol]) -> Iterator[tuple[int, str, str]]:
    """The cheapest edits of a conversation, as the position of a turn, edit and state after it.

    Turns inserted at the end stand after the last position.
    """
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    closing = inserted()
    left = [tuple(min(cost for cost, to in zip(row, STATES) if to in ENDS) for row in closing)]
    for symbol, length in reversed(runs):
        left.append(before(symbol, length, left[-1]))
    position, state = 1, ""
    for (symbol, length), after in zip(runs, left[-2::-1]):
        for edit, state in unroll(symbol, length, state, after):
            yield position, edit, state
            position += edit != "I"
    while state not in ENDS:
        state = NEXT[state][-1]
        yield position, "I", state


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(*[column.to_pylist() for column in batch.slice(start, BATCH_ROWS).columns])


Step = Callable[[Iterator[tuple]], Iterator[tuple]]


def by_conversation(rows: DataFrame, order: list[str], use: Step, /, **columns: pa.DataType) -> DataFrame:
    """Pass each conversation's rows, in order, through ``use``, which gives these columns after conv_id.

    Rows stream through the sorted partitions; Spark sorts on disk what memory can't hold.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field("conv_id"), *columns.items()])
            for some in batched(use(rows_of(chain([first], batches))), BATCH_ROWS):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema=schema)

    types = {pa.int64(): "long", pa.string(): "string"}
    returned = ", ".join(f"{name} {types[kind]}" for name, kind in columns.items())
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(
        run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {returned}")


def plan(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Number every conversation's edits, from its turns' symbols."""
    for conversation, rows in groupby(turns, key=itemgetter(0)):
        found = edits_of((role, fault) for _, _, role, fault in rows)
        for step, (position, edit, state) in enumerate(found, start=1):
            yield conversation, position, step, edit, state


def edited(placed: DataFrame) -> DataFrame:
    """The turns, and below each (as further steps) the edits made before and on it."""
    initial = F.substring("role", 1, 1)
    symbols = placed.select("conv_id", "position", F.when(initial.isin(*ROLES), initial).otherwise("").alias("role"),
                            F.coalesce(F.substring("fault", 1, 1), F.lit("")).alias("fault"))
    edits = by_conversation(symbols, ["position"], plan, position=pa.int64(), step=pa.int64(),
                            edit=pa.string(), state=pa.string())
    turns = placed.select("conv_id", "position", F.lit(0).cast("long").alias("step"), "role", "text", "fault",
                          *[F.lit(None).cast("string").alias(name) for name in ("edit", "state")])
    return turns.unionByName(edits, allowMissingColumns=True)


def apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each edit with its place, and the role and text it leaves; a deleted turn keeps its own."""
    for conversation, position, step, *turn, edit, state in rows:
        if step == 0:
            role, text, fault = turn
        elif edit == "I":
            yield conversation, step, position, edit, ROLES[state], "", None
        else:
            yield conversation, step, position, edit, ROLES[state] if edit == "R" else role, text, fault


def summarize(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Cost, edits and digest of every repaired conversation."""
    for conversation, edits in groupby(apply(rows), key=itemgetter(0)):
        cost, audit, digest, between = 0, [], hashlib.sha256(), ""
        for _, _, _, edit, role, text, fault in edits:
            cost += COSTS[edit] + (fault == "truncated" and edit != "D")
            audit.append(edit)
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        yield conversation, cost, "".join(audit), digest.hexdigest()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn after the repair, and the deleted ones.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; they are taken
    by turn, nulls first, then role and text. A null role or text counts as one
    space. Blank and repeated turns are deleted (``edit`` D); others are kept
    (K), given another role (R) or deleted, and empty ones inserted (I),
    whichever costs least. ``step`` orders the edits of a conversation and
    ``position`` is the turn they were made on or before.
    """
    return by_conversation(edited(materialize(placed_turns(turns), "placed-turns")), ["position", "step"], apply,
                           step=pa.int64(), position=pa.int64(), edit=pa.string(), role=pa.string(),
                           text=pa.string(), fault=pa.string())


def repair_report(turns: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text of every conversation.

    The repair is that of ``repaired_turns``. ``gaps`` counts missing turn
    numbers between the first and the last, ``illegal`` neighbours whose roles
    can't follow each other. The digest is that of ``role:text`` lines.
    Conversations of ``every`` (a table with ``conv_id``) that have no turns get
    zeros, no edits and the digest of an empty text. Null is an id like others.
    """
    placed = materialize(placed_turns(turns), "placed-turns")
    summary = by_conversation(edited(placed), ["position", "step"], summarize,
                              cost=pa.int64(), audit=pa.string(), repaired_sha256=pa.string())
    turn = F.col("turn")
    counts = placed.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.sum((F.col("new_turn") & turn.isNotNull()).cast("long")),
                   F.lit(0)).alias("gaps"),
        *[F.count(F.when(F.col("fault") == fault, 1)).alias(fault) for fault in FAULTS],
        F.count(F.when(F.col("illegal"), 1)).alias("illegal"))
    ids = (placed if every is None else every.select("conv_id").unionByName(placed.select("conv_id"))).select(
        "conv_id").distinct()
    zeros = {name: 0 for name in ["gaps", *FAULTS, "illegal", "cost"]}
    found = ids
    for part in (counts, summary):
        found = found.alias("ids").join(part.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(
            F.col("_id")), "left").drop("_id")
    return found.fillna(zeros | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).select(
        "conv_id", *zeros, "audit", "repaired_sha256")
