"""Repairing the structure of conversations with the fewest edits.

A sound conversation is an optional system turn and then user and assistant turns in
pairs. Turns may be kept, given another role, deleted or inserted; each edit has a
price, and the cheapest plan is the shortest path through a graph whose states say
which role may come next.

A path's weight is one integer. Its high digits hold the price. Below them every turn
has a slot of three digits for the initials of its edits: up to two inserted turns and
the turn itself, filled up with zeros. A slot's last initial is never an insertion, so
comparing slots compares the written plans, and the smallest integer is the cheapest
plan, of equally cheap ones the first in alphabetical order.

Long conversations are cut into blocks. Each block's weights between any two states are
computed on their own; only those are then put together per conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.operators.selection import global_rank

#: Prices of the edits; a kept or re-roled turn that breaks off costs one more.
REROLE_PRICE, DELETE_PRICE, INSERT_PRICE, BROKEN_PRICE = 2, 3, 2, 1
#: Initials of the edits (delete, insert, keep, re-role) by their digit; zero fills up.
INITIALS = "0DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
BITS = 3
SLOT = 3 * BITS
#: Most turns of a block.
BLOCK = 256
#: What the last turn was: nothing yet, a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state after a new or re-roled turn.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Blank characters: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


@cache
def _moves(initial: str, state_of_text: str) -> list[tuple[int, int, int, int]]:
    """``(from, to, price, slot)``: the best edits at one turn between any two states."""
    found: dict[tuple[int, int], list[tuple[int, int]]] = {}
    broken = BROKEN_PRICE * (state_of_text == "~")
    for begin in STATES:
        state, price, slot = begin, 0, 0
        for place in (2, 1, 0):
            ends = [(state, DELETE, DELETE_PRICE)]
            if state_of_text != "-":
                ends.append((NEXT[state], REROLE, REROLE_PRICE + broken))
                if initial == "s" and state == START:
                    ends.append((SYSTEM, KEEP, broken))
                elif initial == ROLES[NEXT[state]][0]:
                    ends.append((NEXT[state], KEEP, broken))
            for end, edit, more in ends:
                found.setdefault((begin, end), []).append((price + more, slot + (edit << BITS * place)))
            state, price, slot = NEXT[state], price + INSERT_PRICE, slot + (INSERT << BITS * place)
    return [(*ends, *min(ways)) for ends, ways in found.items()]


@lru_cache(maxsize=20_000)
def block_weights(initials: str, texts: str) -> dict[tuple[int, int], int]:
    """The least weight of a block's edits between any two states.

    ``initials`` has the first letter of each turn's role and ``texts`` what its text
    is: ``-`` must go, ``~`` breaks off, ``.`` is sound.
    """
    high = SLOT * len(texts)
    best = {(state, state): 0 for state in STATES}
    for i in reversed(range(len(texts))):
        earlier: dict[tuple[int, int], int] = {}
        for begin, middle, price, slot in _moves(initials[i], texts[i]):
            weight = (price << high) + (slot << high - SLOT * (i + 1))
            for end in STATES:
                if (middle, end) in best:
                    total = weight + best[middle, end]
                    earlier[begin, end] = min(total, earlier.get((begin, end), total))
        best = earlier
    return best


def join_blocks(blocks: list[tuple[int, dict[tuple[int, int], int]]]) -> tuple[int, list[int]]:
    """Price of the cheapest plan and the state after each block (of ``turns, weights``).

    What follows a block counts by its price and its place among the four endings.
    """
    # Endings: nothing to add, an assistant turn, or a user and an assistant turn.
    price, order = [0, 2 * INSERT_PRICE, INSERT_PRICE, 0], [0, 2, 1, 0]
    chosen = []
    for turns, weights in reversed(blocks):
        high = SLOT * turns + 2
        best = [
            min(((weights[a, b] << 2) + (price[b] << high) + order[b], b) for b in STATES if (a, b) in weights)
            for a in STATES
        ]
        chosen.append([b for _, b in best])
        price = [total >> high for total, _ in best]
        plans = [total & ((1 << high) - 1) for total, _ in best]
        order = [sorted(set(plans)).index(plan) for plan in plans]
    states, state = [], START
    for after in reversed(chosen):
        state = after[state]
        states.append(state)
    return price[START], states


def _edits(initials: str, weight: int, state: int) -> tuple[str, list[str]]:
    """The plan of a block, and what becomes of each turn.

    That is ``k`` (kept), ``d`` (deleted), ``u`` or ``a`` (now user or assistant), after
    ``U`` and ``A`` for user and assistant turns inserted before it.
    """
    plan, turns = "", []
    for i, initial in enumerate(initials):
        slot, turn = weight >> SLOT * (len(initials) - 1 - i), ""
        for place in (2, 1, 0):
            edit = (slot >> BITS * place) & 7
            if edit:
                plan += INITIALS[edit]
            if edit == KEEP and initial == "s":
                state, turn = SYSTEM, turn + "k"
            elif edit in (INSERT, KEEP, REROLE):
                state = NEXT[state]
                role = ROLES[state][0]
                turn += {INSERT: role.upper(), KEEP: "k", REROLE: role}[edit]
            elif edit == DELETE:
                turn += "d"
        turns.append(turn)
    return plan, turns


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each block's weights between states as bytes."""
    for batch in batches:
        weights = []
        for initials, texts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            size, found = (SLOT * len(texts)) // 8 + 8, block_weights(initials, texts)
            weights.append([found[a, b].to_bytes(size, "big") if (a, b) in found else None for a in STATES for b in STATES])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), batch.column(2), pa.array(weights, type=pa.list_(pa.binary()))],
            names=["conv_id", "first", "initials", "weights"],
        )


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's plan from the weights of its blocks."""
    legal = {"su", "ua", "au"}
    for batch in batches:
        rows = []
        for blocks in batch.column(1).to_pylist():
            weights = [
                {(i // 4, i % 4): int.from_bytes(w, "big") for i, w in enumerate(block["weights"]) if w is not None} for block in blocks
            ]
            price, states = join_blocks([(len(b["initials"]), w) for b, w in zip(blocks, weights)])
            audit, turns = "", []
            for block, weight, begin, end in zip(blocks, weights, [START, *states], states):
                plan, edited = _edits(block["initials"], weight[begin, end], begin)
                audit, turns = audit + plan, turns + edited
            closing = {START: "", SYSTEM: "UA", USER: "A", ASSISTANT: ""}[states[-1]]
            turns[-1] += closing
            said = "".join(block["initials"] for block in blocks)
            illegal = sum(a + b not in legal for a, b in zip(said, said[1:]))
            rows.append((blocks[0]["first"], illegal, price, audit + "I" * len(closing), ",".join(turns)))
        first, illegal, price, audit, turns = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(first, pa.int64()), pa.array(illegal, pa.int64()), pa.array(price, pa.int64()), pa.array(audit, pa.string()), pa.array(turns, pa.string())],
            names=["conv_id", "first", "illegal", "cost", "audit", "turns"],
        )


def find_faults(turns: DataFrame) -> DataFrame:
    """``rank, conv_id, turn, role, text, fault``: every turn in order with its first fault.

    Faults are ``blank``, ``duplicate`` (role and text stood earlier in the conversation)
    and ``truncated`` (the last visible character is not ``.``, ``!`` or ``?``).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"))
    ranked = global_rank(rows, ["conv_id", "turn", "role", "text"])
    firsts = ranked.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("rank").alias("rank")).select("rank", F.lit(True).alias("new"))
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = F.when(last == "", "blank").when(F.col("new").isNull(), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return ranked.join(firsts, "rank", "left").select("rank", "conv_id", "turn", "role", "text", fault.alias("fault"))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """``conv_id, first, illegal, cost, audit, turns``: the cheapest edits of each conversation.

    ``faults`` comes from ``find_faults``. ``first`` is the rank of the first turn,
    ``illegal`` counts neighbouring turns whose roles may not follow each other, and
    ``turns`` tells what becomes of each turn.
    """
    letter = F.substring("role", 1, 1)
    initial = F.when(letter.isin("s", "u", "a"), letter).otherwise("x")
    state = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault").isNotNull(), "~").otherwise(".")
    block = F.floor(F.col("rank") / BLOCK)
    rows = F.array_sort(F.collect_list(F.struct("rank", initial.alias("initial"), state.alias("state"))))

    def line(field: str) -> Column:
        return F.array_join(F.transform("rows", lambda row: row[field]), "").alias(field)

    blocks = faults.groupBy("conv_id", block.alias("block")).agg(rows.alias("rows")).select(
        "conv_id", F.col("rows")[0]["rank"].alias("first"), line("initial"), line("state")
    )
    weighed = blocks.mapInArrow(_weigh, "conv_id bigint, first bigint, initials string, weights array<binary>")
    whole = weighed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "initials", "weights"))).alias("blocks"))
    return whole.mapInArrow(_plan, "conv_id bigint, first bigint, illegal bigint, cost bigint, audit string, turns string")


def apply_repairs(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, rank, part, role, text``: the turns of the repaired conversations, in order of the middle two."""
    each = plans.select("first", F.posexplode(F.split("turns", ",")).alias("at", "edits")).select(
        (F.col("first") + F.col("at")).alias("rank"), F.posexplode(F.split("edits", "")).alias("part", "edit")
    )
    edit = F.col("edit")
    role = F.when(edit == "k", F.col("role")).when(F.lower("edit") == "u", ROLES[USER]).otherwise(ROLES[ASSISTANT])
    text = F.when(edit == F.lower("edit"), F.col("text")).otherwise("")
    return faults.join(each.where(edit.isin("k", "u", "a", "U", "A")), "rank").select("conv_id", "rank", "part", role.alias("role"), text.alias("text"))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): faults, plan and digest.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank, duplicate, truncated`` (turns by their first fault), ``illegal``, ``cost``,
    ``audit`` (initials of the edits in order) and ``repaired_sha256`` (of the repaired
    turns as ``role:text``, joined by line feeds).

    Turns are ordered by number (nulls first), role and text. A null role or text counts
    as empty, turns without a conversation form one of their own, rows that repeat a turn
    are duplicates, other columns are ignored, and an empty table gives no rows.
    """
    faults = find_faults(turns)
    plans = plan_repairs(faults).checkpoint()

    def count(fault: str) -> Column:
        return F.count(F.when(F.col("fault") == fault, 1)).alias(fault)

    counts = faults.groupBy("conv_id", "turn").agg(count("blank"), count("duplicate"), count("truncated"), F.min("rank").alias("first")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *(F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.min("first").alias("first"),
    )
    lines = apply_repairs(faults, plans).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "part", F.concat("role", F.lit(":"), "text").alias("line")))).alias("lines"),
    )
    digests = lines.select(F.col("conv_id").alias("own"), F.sha2(F.array_join(F.transform("lines", lambda x: x["line"]), "\n"), 256).alias("digest"))
    joined = counts.join(plans.drop("conv_id"), "first").join(digests, F.col("conv_id").eqNullSafe(F.col("own")), "left")
    return joined.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
