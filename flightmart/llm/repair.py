"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by user and assistant turns in
pairs.  Turns may be kept, given another role, deleted, or inserted; the cheapest edits are wanted.
Each turn is one symbol (its role and fault) and each symbol one min-plus transition between four
states.  Runs of equal symbols are collapsed and advanced through cached binary powers of their
transition; then the choices are unrolled from the first turn on.

Transitions can be joined in any order, which keeps conversations of any length divisible: turns are
sorted into slices over all conversations, and of a conversation that spans several slices, each slice
sends its transition and later its ends, sixteen and four numbers, before its choices are unrolled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from flightmart.session import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

# States: nothing yet, after a system, a user and an assistant turn; the role that each expects next.
NEXT_ROLE = "uuau"
STATE_AFTER = {"u": 2, "a": 3}
STATES = range(4)
ROLE_NAMES = {"u": "user", "a": "assistant"}

# Symbols: s, u, a and o (any other role), in upper case when cut off; b for blank and d for duplicate
# turns, in upper case for further copies of the same row.
MUST_GO = "bdBD"

SLICE_ROWS = 500_000
BLOCK = 4096
WHITE_SPACE = " \t\n\x0b\f\r"

EDITS = "audit string, cost long, turns array<struct<item: int, role: string>>"

Vector = tuple[float, ...]


# One conversation -------------------------------------------------------------------


def _state_after_keeping(symbol: str, state: int) -> int | None:
    role = symbol.lower()
    if role == "s" and state == 0:
        return 1
    return STATE_AFTER[role] if role == NEXT_ROLE[state] else None


def _cost_of_inserts() -> list[Vector]:
    """Cheapest inserted turns from each state to each other."""
    rows = []
    for state in STATES:
        costs, spent = [float("inf")] * len(STATES), 0.0
        while costs[state] > spent:
            costs[state] = spent
            state, spent = STATE_AFTER[NEXT_ROLE[state]], spent + INSERT
        rows.append(tuple(costs))
    return rows


INSERTS = _cost_of_inserts()
# Cost of ending in each state: nothing at all, or after an assistant's turn.
END: Vector = tuple(min(row[0], row[3]) for row in INSERTS)


def _before(transition: Iterable[Vector], after: Vector) -> Vector:
    """Costs before a transition, from the costs after it."""
    return tuple(min(map(float.__add__, row, after)) for row in transition)


@lru_cache(None)
def _power(symbol: str, exponent: int) -> tuple[Vector, ...]:
    """Min-plus transition of ``2 ** exponent`` turns of one symbol, inserted turns before each included."""
    if exponent:
        half = _power(symbol, exponent - 1)
        columns = [_before(half, column) for column in zip(*half)]
        return tuple(zip(*columns))
    turn = []
    for state in STATES:
        costs = [float("inf")] * len(STATES)
        costs[state] = float(DELETE)
        if symbol not in MUST_GO:
            more = TRUNCATED * symbol.isupper()
            changed, kept = STATE_AFTER[NEXT_ROLE[state]], _state_after_keeping(symbol, state)
            costs[changed] = min(costs[changed], REROLE + more)
            if kept is not None:
                costs[kept] = min(costs[kept], KEEP + more)
        turn.append(tuple(map(float, costs)))
    columns = [_before(INSERTS, column) for column in zip(*turn)]
    return tuple(zip(*columns))


def advance(symbol: str, length: int, after: Vector) -> Vector:
    """Costs before a run of ``length`` turns with the same symbol."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = _before(_power(symbol, exponent), after)
    return after


class Choice(NamedTuple):
    letters: str  # inserts before the turn, then what happens to it
    state: int
    cost: int


@lru_cache(1 << 16)
def _choose(symbol: str, after: Vector, state: int) -> Choice:
    """The cheapest edits up to and with one turn; of equals, the letters that sort first."""
    before = _before(_power(symbol, 0), after)
    letters, cost = "", 0
    while before[state] != DELETE + after[state]:
        following = STATE_AFTER[NEXT_ROLE[state]]
        if before[state] == INSERT + before[following]:
            letters, state, cost = letters + "I", following, cost + INSERT
            continue
        more = TRUNCATED * symbol.isupper()
        kept = _state_after_keeping(symbol, state)
        if kept is not None and before[state] == KEEP + more + after[kept]:
            return Choice(letters + "K", kept, cost + KEEP + more)
        return Choice(letters + "R", following, cost + REROLE + more)
    return Choice(letters + "D", state, cost + DELETE)


def unroll(symbols: str, after: Vector, state: int) -> Iterator[Choice]:
    """The choice for each turn, from ``state`` before the first; ``after`` are the costs behind the last."""
    runs = [(run[0][0], len(run[0])) for run in re.finditer(r"(.)\1*", symbols)]
    behind = [after]
    for symbol, length in reversed(runs):
        behind.append(advance(symbol, length, behind[-1]))
    for (symbol, length), after_run in zip(runs, behind[-2::-1]):
        for start in range(0, length, BLOCK):
            stop = min(start + BLOCK, length)
            costs = [advance(symbol, length - stop, after_run)]
            while len(costs) < stop - start:
                costs.append(_before(_power(symbol, 0), costs[-1]))
            for following in reversed(costs):
                least = min(following)
                choice = _choose(symbol, tuple(c - least for c in following), state)
                state = choice.state
                yield choice


def _repair(symbols: str, after: Vector, state: int, last: bool) -> dict:
    """Audit letters, cost and remaining turns of a slice of a conversation."""
    audit, cost, turns, item = [], 0, [], -1
    for symbol, choice in zip(symbols, unroll(symbols, after, state)):
        item += symbol not in "BD"
        audit.append(choice.letters)
        cost += choice.cost
        for letter in choice.letters:
            if letter == "D":
                continue
            role = None if letter == "K" else ROLE_NAMES[NEXT_ROLE[state]]
            turns.append({"item": None if letter == "I" else item, "role": role})
            state = choice.state if letter != "I" else STATE_AFTER[NEXT_ROLE[state]]
        state = choice.state
    while last and END[state]:
        turns.append({"item": None, "role": ROLE_NAMES[NEXT_ROLE[state]]})
        audit.append("I")
        state, cost = STATE_AFTER[NEXT_ROLE[state]], cost + INSERT
    return {"audit": "".join(audit), "cost": cost, "turns": turns}


# All conversations ------------------------------------------------------------------


class Repaired(NamedTuple):
    conversations: DataFrame
    turns: DataFrame


def _same_row() -> F.Column:
    return F.md5(F.to_json(F.struct("conv_id", "turn", "role", "text"))).alias("row")


def _symbols(turns: DataFrame) -> DataFrame:
    """One row for each distinct turn: its place in order, ``symbols`` and role ``initials``, one letter a copy."""
    said = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    initial = F.left("role", F.lit(1))
    rows = turns.select(
        "conv_id",
        "turn",
        "role",
        _same_row(),
        F.md5(F.to_json(F.struct("role", "text"))).alias("said"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        (said == "").alias("blank"),
        (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    rows = rows.groupBy(rows.columns).agg(F.count("*").cast("int").alias("copies"))
    first = rows.groupBy("conv_id", "said").agg(F.min(F.struct("turn", "role", "row")).alias("first"))
    marked = rows.join(first.select(F.col("first.row").alias("first_row")), F.col("row") == F.col("first_row"), "left")
    symbol = (
        F.when(F.col("blank"), "b")
        .when(F.col("first_row").isNull(), "d")
        .when(F.col("truncated"), F.upper("initial"))
        .otherwise(F.col("initial"))
    )
    copy = F.when(F.col("blank"), "B").otherwise("D")
    return marked.select(
        "conv_id",
        "turn",
        "role",
        "row",
        F.concat(symbol, F.repeat(copy, F.col("copies") - 1)).alias("symbols"),
        F.repeat("initial", F.col("copies")).alias("initials"),
    )


def _slices(turns: DataFrame, slice_rows: int) -> DataFrame:
    """Each conversation's turns in order, in one piece for each slice of all turns that it lies in."""
    marked = stored(_symbols(turns), "turn_symbols")
    least = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = max(least, -(-marked.count() // slice_rows))
    order = ["conv_id", "turn", "role", "row"]
    placed = marked.repartitionByRange(count, *order).withColumn("slice", F.spark_partition_id())
    items = F.sort_array(F.collect_list(F.struct("turn", "role", "row", "symbols", "initials")))
    pieces = placed.groupBy("conv_id", "slice").agg(items.alias("items"))
    numbers = F.filter("items.turn", lambda t: t.isNotNull())
    pieces = pieces.select(
        "conv_id",
        "slice",
        F.col("items.row").alias("rows"),
        F.array_join("items.symbols", "").alias("symbols"),
        F.array_join("items.initials", "").alias("initials"),
        F.array_min(numbers).alias("first_turn"),
        F.array_max(numbers).alias("last_turn"),
        F.size(F.array_distinct(numbers)).alias("distinct_turns"),
    )
    return stored(pieces, "conversation_slices")


def _transition(symbols: pd.Series) -> pd.Series:
    """Transition of a whole slice, row by row."""

    def whole(text: str) -> list[float]:
        columns = []
        for end in STATES:
            costs = tuple(0.0 if state == end else float("inf") for state in STATES)
            for run in re.finditer(r"(.)\1*", text[::-1]):
                costs = advance(run[0][0], len(run[0]), costs)
            columns.append(costs)
        return [cost for row in zip(*columns) for cost in row]

    return symbols.map(whole)


def _ends(symbols: pd.Series, after: pd.Series) -> pd.Series:
    """State behind a slice for each state before it."""

    def states(text: str, costs: Iterable[float]) -> list[int]:
        ends = []
        for state in STATES:
            for choice in unroll(text, tuple(costs), state):
                state = choice.state
            ends.append(state)
        return ends

    return pd.Series(map(states, symbols, after))


def _borders(pieces: DataFrame) -> DataFrame:
    """For conversations in several slices: each slice's ``state`` before it, costs ``after`` it, and ``last``."""
    several = pieces.groupBy("conv_id").agg(F.count("*").alias("slices")).where("slices > 1")
    own = several.select(F.col("conv_id").alias("own_id"))
    cut = stored(pieces.join(own, F.col("conv_id").eqNullSafe(F.col("own_id")), "left_semi"), "cut_conversations")
    key = f"conv_id {pieces.schema['conv_id'].dataType.simpleString()}"

    def costs_after(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("slice", ascending=False)
        after, costs = [], END
        for cells in group.pop("transition"):
            after.append(list(costs))
            costs = _before([tuple(cells[i : i + 4]) for i in range(0, 16, 4)], costs)
        return group.assign(after=after, last=[i == 0 for i in range(len(group))])

    def states_before(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("slice")
        before, state = [], 0
        for ends in group.pop("ends"):
            before.append(state)
            state = ends[state]
        return group.assign(state=before)

    costs = cut.select("conv_id", "slice", pandas_udf(_transition, "array<double>")("symbols").alias("transition")).groupBy("conv_id")
    costs = stored(costs.applyInPandas(costs_after, f"{key}, slice int, after array<double>, last boolean"), "slice_costs")
    to = costs.toDF("to_id", "to_slice", "after", "last")
    both = cut.join(to, F.col("conv_id").eqNullSafe(F.col("to_id")) & (F.col("slice") == F.col("to_slice")))
    ways = both.select("conv_id", "slice", "after", "last", pandas_udf(_ends, "array<int>")("symbols", "after").alias("ends")).groupBy("conv_id")
    return ways.applyInPandas(states_before, f"{key}, slice int, after array<double>, last boolean, state int")


def _repaired(symbols: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.DataFrame:
    columns = ["audit", "cost", "turns"]
    return pd.DataFrame([_repair(s, tuple(a), q, end) for s, a, q, end in zip(symbols, after, state, last)], columns=columns)


def repair_conversations(turns: DataFrame, slice_rows: int = SLICE_ROWS) -> Repaired:
    """The cheapest repair of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns follow each other by ``turn`` (nulls first), then role.  The first fault of a turn counts:
    blank, duplicate (role and text seen earlier) or truncated (no ``.``, ``!`` or ``?`` at its end).
    Blank and duplicate turns are deleted, for 4; another role costs 3, an inserted empty turn 3, and a
    truncated turn that stays 3.

    ``conversations`` has one row each: ``conv_id``, ``gaps`` (numbers missing between the first and
    the last turn), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring turns whose roles
    don't follow each other), ``cost`` and ``audit``, the edits in order as letters: Keep, Rerole,
    Delete, Insert; of equally cheap ones, those that sort first.  ``turns`` has the repaired turns:
    ``conv_id``, ``slice`` and ``place`` (which order them), ``role``, ``text``.

    A null id is a conversation of its own; null roles are none of the three, null texts are blank,
    repeated rows are duplicates.  Conversations and texts may have any length, other columns are
    ignored, and an empty table gives empty results.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    pieces = _slices(turns, slice_rows)
    borders = _borders(pieces).withColumnsRenamed({"conv_id": "own_id", "slice": "own_slice"})
    met = F.col("conv_id").eqNullSafe(F.col("own_id")) & (F.col("slice") == F.col("own_slice"))
    edits = pieces.join(borders, met, "left").withColumn(
        "edits",
        pandas_udf(_repaired, EDITS)(
            "symbols",
            F.coalesce("after", F.lit(list(END))),
            F.coalesce("state", F.lit(0)),
            F.coalesce("last", F.lit(True)),
        ),
    )
    edits = stored(edits.select(*pieces.columns, "edits"), "conversation_edits")
    return Repaired(_summary(edits), _repaired_turns(edits, turns))


def _summary(edits: DataFrame) -> DataFrame:
    def times(letters: str, pattern: str) -> F.Column:
        return F.regexp_count(F.col(letters), F.lit(pattern)).cast("long")

    legal = times("initials", "su") + times("initials", "ua") + times("initials", "au")
    part = F.struct(
        "slice",
        F.col("edits.audit").alias("audit"),
        F.left("initials", F.lit(1)).alias("first"),
        F.right("initials", F.lit(1)).alias("last"),
        "first_turn",
        "last_turn",
    )
    whole = edits.groupBy("conv_id").agg(
        F.sum(times("symbols", "[bB]")).alias("blank"),
        F.sum(times("symbols", "[dD]")).alias("duplicate"),
        F.sum(times("symbols", "[SUAO]")).alias("truncated"),
        F.sum(F.length("initials") - 1 - legal).alias("illegal"),
        F.sum("edits.cost").alias("cost"),
        (F.max("last_turn") - F.min("first_turn") + 1 - F.sum("distinct_turns")).alias("gaps"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    )
    # What meets at the border of two slices.
    before, after = F.expr("slice(parts, 1, size(parts) - 1)"), F.expr("slice(parts, 2, size(parts))")
    pairs = F.zip_with(before, after, lambda a, b: F.concat(a["last"], b["first"]))
    shared = F.zip_with(before, after, lambda a, b: a["last_turn"] == b["first_turn"])
    return whole.select(
        "conv_id",
        F.coalesce(F.col("gaps") + F.size(F.filter(shared, lambda same: same)), F.lit(0)).cast("long").alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        (F.col("illegal") + F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au")))).cast("long").alias("illegal"),
        "cost",
        F.array_join("parts.audit", "").alias("audit"),
    )


def _repaired_turns(edits: DataFrame, turns: DataFrame) -> DataFrame:
    placed = edits.select("conv_id", "slice", "rows", F.posexplode("edits.turns").alias("place", "turn")).select(
        "conv_id", "slice", "place", F.col("turn.role").alias("new_role"), F.get("rows", F.col("turn.item")).alias("row")
    )
    texts = turns.groupBy(_same_row()).agg(F.first("role").alias("role"), F.first("text").alias("text"))
    stay = placed.where(F.col("row").isNotNull()).join(texts, "row")
    added = placed.where(F.col("row").isNull())
    return stay.select("conv_id", "slice", "place", F.coalesce("new_role", "role").alias("role"), "text").union(
        added.select("conv_id", "slice", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line feeds.

    A digest can only be built in order, so one task reads a conversation; it holds one line at a time.
    """
    lines = repaired.select("conv_id", "slice", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "slice", "place")
    return ordered.select("conv_id", "line").mapInArrow(_digests, ordered.select("conv_id", F.lit("").alias("sha256")).schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        ids, digests = [], []
        for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
            if digest is not None and conv_id == current:
                digest.update(b"\n")
            else:
                if digest is not None:
                    ids.append(current)
                    digests.append(digest.hexdigest())
                current, digest = conv_id, hashlib.sha256()
            digest.update(line.encode())
        id_type = batch.schema.field("conv_id").type
        yield pa.record_batch([pa.array(ids, id_type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
    if digest is not None:
        yield pa.record_batch([pa.array([current], id_type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])
