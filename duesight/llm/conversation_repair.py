"""Cheapest repair of conversations whose turns are lost, blank, repeated, cut off or given to the wrong role.

A repaired conversation is empty or has an optional system turn and then user and
assistant in turn, an assistant last. Turns can be kept, given to another role or
deleted, and empty turns inserted. Among equally cheap repairs the one whose edits
(D, I, K, R) come first in the alphabet is taken.

Turns are stored in order and cut into blocks of 4096, whatever their conversations.
In a block, costs to the end are found backwards, and the arcs that lie on a cheapest
repair are ranked by the next 1, 2, 4, ... edits that follow from them. Conversations
that cross blocks are joined through small tables: what a block adds to the cost for
each state on its edges, and which state its repair leaves for each one it is entered in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.llm.tables import keep

SPACES = " \t\n\v\f\r"
BLOCK_BITS = 12
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
EDITS = np.array(["D", "I", "K", "R"])
OTHER, SYSTEM, USER, ASSISTANT = range(4)
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
FAULTS = ("", "blank", "duplicate", "truncated")

# States: nothing yet, then the role of the last turn. After a user comes an assistant, else a user.
STATES = 4
NEXT = np.array([USER, USER, ASSISTANT, USER])
# The state after keeping a turn of each role in each state; -1 where it may not stand.
KEPT = np.array([[-1, -1, -1, -1], [SYSTEM, -1, -1, -1], [USER, USER, -1, USER], [-1, -1, ASSISTANT, -1]])
FAR = 10**9
END = (0, 2 * INSERT, INSERT, 0)

EDGES = "block long, run int, first boolean, last boolean, exits array<long>, earlier int, origin long"
STEPS = "at long, step int, edit string, role string, illegal boolean, block long, entry int, origin long, leaves int"


@lru_cache(maxsize=100_000)
def _costs_before(after: tuple[int, ...], role: int, fault: int) -> tuple[tuple[int, ...], int]:
    """Costs to the end before a turn, given those after it: above the least, and the least."""
    late, costs = CUT_OFF * (fault == TRUNCATED), [DELETE + after[s] for s in range(STATES)]
    if fault not in (BLANK, DUPLICATE):
        for state in range(STATES):
            costs[state] = min(costs[state], REROLE + late + after[NEXT[state]])
            if KEPT[role, state] >= 0:
                costs[state] = min(costs[state], late + after[KEPT[role, state]])
    costs = [min(costs[s], INSERT + costs[NEXT[s]], 2 * INSERT + costs[NEXT[NEXT[s]]]) for s in range(STATES)]
    least = min(costs)
    return tuple(min(c - least, FAR) for c in costs), least


def _costs(roles: list[int], faults: list[int], after: tuple[int, ...]) -> np.ndarray:
    """Costs to the end before each turn and after the last, for every state."""
    out, total = [np.array(after)], 0
    for role, fault in zip(reversed(roles), reversed(faults)):
        after, least = _costs_before(after, role, fault)
        total += least
        out.append(np.array(after) + total)
    return np.array(out[::-1])


def _runs(table: pa.Table) -> np.ndarray:
    """Where the conversations of a sorted block begin, and its end."""
    starts = table["starts"].to_numpy()
    return np.unique([0, *np.flatnonzero(starts), len(starts)])


def _edge_costs(table: pa.Table) -> pa.Table:
    """For a block's first and last conversation: costs on entry in each state, by the state on leaving."""
    table = table.sort_by("at")
    cuts, roles, faults = _runs(table), table["letter"].to_pylist(), table["fault"].to_pylist()
    rows = []
    for run in sorted({0, len(cuts) - 2}):
        part = slice(cuts[run], cuts[run + 1])
        exits = [tuple(0 if s == state else FAR for s in range(STATES)) for state in range(STATES)]
        through = [np.minimum(_costs(roles[part], faults[part], x)[0], FAR).tolist() for x in exits]
        rows.append((table["conv_id"][int(cuts[run])].as_py(), table["block"][0].as_py(), run, through, roles[part][-1]))
    kinds = {"conv_id": table["conv_id"].type, "block": pa.int64(), "run": pa.int32(), "through": pa.list_(pa.list_(pa.int64())), "ends_with": pa.int32()}
    return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), zip(*rows))})


def _chain_costs(parts: pa.Table) -> pa.Table:
    """Costs to the end after each block of one conversation that crosses blocks."""
    rows, after, out = parts.sort_by("block").to_pylist(), np.array(END), []
    for i in range(len(rows) - 1, -1, -1):
        row, earlier = rows[i], rows[i - 1]["ends_with"] if i else None
        out.append((row["block"], row["run"], i == 0, i == len(rows) - 1, after.tolist(), earlier, rows[0]["block"]))
        after = (np.array(row["through"]) + after[:, None]).min(0)
        after = np.minimum(after - after.min(), FAR)
    out = out if len(rows) > 1 else []
    names = ["block", "run", "first", "last", "exits", "earlier", "origin"]
    kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.bool_(), pa.list_(pa.int64()), pa.int32(), pa.int64()]
    return pa.table({n: pa.array([r[i] for r in out], k) for i, (n, k) in enumerate(zip(names, kinds))})


@dataclass
class Arcs:
    """Edits that lie on a cheapest repair, as nodes: each points to the edit that follows it."""

    source: np.ndarray
    edit: np.ndarray
    target: np.ndarray


def _optimal_arcs(costs: np.ndarray, level: np.ndarray, role: np.ndarray, fault: np.ndarray, open_levels: np.ndarray) -> Arcs:
    """Arcs between (level, state) nodes; a turn leads to the next level, an inserted one stays on its level."""
    state = np.tile(np.arange(STATES), len(level))
    at, who, what = (np.repeat(x, STATES) for x in (level, role, fault))
    free, late = (what != BLANK) & (what != DUPLICATE), CUT_OFF * (what == TRUNCATED)
    stay = np.repeat(open_levels, STATES)
    inserting = np.tile(np.arange(STATES), len(open_levels))
    kept = KEPT[who, state]
    kinds = [
        (0, at, state, at + 1, state, np.full(len(at), DELETE), np.ones(len(at), bool)),
        (1, stay, inserting, stay, NEXT[inserting], np.full(len(stay), INSERT), np.ones(len(stay), bool)),
        (2, at, state, at + 1, kept, late, free & (kept >= 0)),
        (3, at, state, at + 1, NEXT[state], REROLE + late, free),
    ]
    parts = []
    for edit, here, before, there, after, price, allowed in kinds:
        fits = np.flatnonzero(allowed & (costs[here, before] == price + costs[there, after]))
        parts.append(np.stack([here * STATES + before, np.full(len(here), edit), there * STATES + after])[:, fits])
    source, edit, target = np.concatenate(parts, 1)
    order = np.lexsort((edit, source))
    return Arcs(source[order], edit[order], target[order])


def _ranked(arcs: Arcs, nodes: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The arc each node's least audit begins with, and for each arc the ones 1, 2, 4, ... edits on.

    Number ``len(arcs.edit)`` stands for the end.
    """
    end = len(arcs.edit)
    first = np.searchsorted(arcs.source, np.arange(nodes))
    first = np.where(np.append(arcs.source, -1)[first] == np.arange(nodes), first, end)
    rank, jump = np.append(arcs.edit + 1, 0), np.append(first[arcs.target], end)
    jumps = [jump]
    while (jump != end).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
        jumps.append(jump)
    order = np.lexsort((rank[:-1], arcs.source))
    best = np.full(nodes, end)
    best[arcs.source[order][::-1]] = order[::-1]
    return best, jumps


def _block_repairs(table: pa.Table, edges: pa.Table) -> pa.Table:
    """The edits of a block's turns; for a conversation that comes from an earlier block, one repair for each state."""
    table = table.sort_by("at")
    cuts, block = _runs(table), table["block"][0].as_py()
    at, role, fault = (table[c].to_numpy() for c in ("at", "letter", "fault"))
    run_of = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    known = {e["run"]: e for e in edges.to_pylist()}
    # Every conversation has one level more than turns.
    level, ends = np.arange(len(at)) + run_of, cuts[1:] + np.arange(len(cuts) - 1)
    costs = np.concatenate([
        _costs(role[a:b].tolist(), fault[a:b].tolist(), tuple(known[r]["exits"]) if r in known else END)
        for r, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ])
    closed = [r for r, e in known.items() if not e["last"]]
    arcs = _optimal_arcs(costs, level, role, fault, np.concatenate([level, np.delete(ends, closed)]))
    best, jumps = _ranked(arcs, costs.shape[0] * STATES)

    earlier = np.append(-1, role[:-1])
    earlier[cuts[:-1]] = -1
    entered = 0 in known and not known[0]["first"]
    if entered:
        earlier[0] = known[0]["earlier"]
    allowed = ((earlier == SYSTEM) & (role == USER)) | ((earlier == USER) & (role == ASSISTANT)) | ((earlier == ASSISTANT) & (role == USER))
    illegal = (earlier >= 0) & ~allowed
    row_of = np.zeros(costs.shape[0], np.int64)
    row_of[ends], row_of[level] = cuts[1:] - 1, np.arange(len(at))

    parts, leaving = [], []
    for entry in range(STATES if entered else 1):
        starts = (cuts[:-1] + np.arange(len(cuts) - 1)) * STATES
        starts[0] += entry
        starts = starts if entry == 0 else starts[:1]
        seen = np.zeros(len(arcs.edit) + 1, bool)
        seen[best[starts]] = True
        for jump in jumps:
            seen[jump[np.flatnonzero(seen)]] = True
        on = np.flatnonzero(seen[:-1])
        here, edit, after = arcs.source[on] // STATES, arcs.edit[on], arcs.target[on] % STATES
        order = np.lexsort((after, edit != 1, here))  # inserted turns come before the turn itself
        on, here, edit, after = (x[order] for x in (on, here, edit, after))
        row, turn = row_of[here], edit != 1
        parts.append({
            "at": at[row], "step": np.arange(len(on)), "edit": EDITS[edit],
            "role": np.where((edit == 1) | (edit == 3), np.where(after == USER, "user", "assistant"), ""),
            "illegal": illegal[row] & turn, "entered": (run_of[row] == 0) & entered, "entry": np.full(len(on), entry),
        })
        for run, edge in known.items():
            if entry == 0 or run == 0:
                left = arcs.target[on][arcs.target[on] // STATES == ends[run]]
                leaving.append((block, entry, edge["origin"], int(left[0] % STATES) if len(left) and not edge["last"] else -1))
    joined = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
    n, m = len(joined["at"]), len(leaving)
    blocks = pa.array(np.full(n, block), mask=~joined["entered"]).to_pylist()
    columns = [joined[c].tolist() + [None] * m for c in ("at", "step", "edit", "role", "illegal")]
    columns += [blocks + [x[0] for x in leaving], joined["entry"].tolist() + [x[1] for x in leaving]]
    columns += [[None] * n + [x[2] for x in leaving], [None] * n + [x[3] for x in leaving]]
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int32(), pa.int64(), pa.int32()]
    names = [x.split()[0] for x in STEPS.split(", ")]
    return pa.table({name: pa.array(c, k) for name, c, k in zip(names, columns, kinds)})


def _chain_states(moves: pa.Table) -> pa.Table:
    """The state in which a conversation enters each of its blocks."""
    leaves = {(m["block"], m["entry"]): m["leaves"] for m in moves.to_pylist()}
    state, blocks, entries = 0, sorted({b for b, _ in leaves}), []
    for block in blocks:
        entries.append(state)
        state = leaves[block, state]
    return pa.table({"block": pa.array(blocks[1:], pa.int64()), "entry": pa.array(entries[1:], pa.int32())})


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns with their place in the order, role class and fault."""
    space = F.lit(" ")
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
    ).withColumns({"mark": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    order = ["conv_id", "turn", "role", "mark", "row"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ended = F.rtrim("text", F.lit(SPACES))
    initial = F.left("role", F.lit(1))
    rows = keep(rows.drop("mark", "row").withColumns({
        "at": F.monotonically_increasing_id(),
        "blank": ended == "",
        "truncated": ~F.right(ended, F.lit(1)).isin(".", "!", "?"),
        "letter": F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER),
    }), "ordered_turns")
    seen = rows.filter("not blank").groupBy("conv_id", "role", F.md5("text")).agg(F.min("at").alias("at"))
    marked = rows.join(seen.select("at", F.lit(True).alias("new")), "at", "left")
    fault = F.when(F.col("blank"), BLANK).when(F.col("new").isNull(), DUPLICATE).when(F.col("truncated"), TRUNCATED)
    return keep(marked.withColumn("fault", fault.otherwise(SOUND)).drop("blank", "truncated", "new"), "marked_turns")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, one row for each edit in the order (at, step).

    ``turns`` has conv_id, turn, role and text; other columns are left out. Turns are
    ordered by number (none first), then role and a hash of the text. A null role or text
    counts as one space. The result has the turn as it was with its fault ('', blank, duplicate
    or truncated), ``illegal`` (its role may not follow that of the turn before), the edit
    and the new role and text; these are null for a deleted turn. Inserted turns have no number or fault.
    """
    marked = _ordered_turns(turns)
    # A conversation starts where its least place is.
    starts = marked.groupBy("conv_id").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("starts"))
    light = marked.select("at", "conv_id", F.col("letter").cast("int").alias("letter"), F.col("fault").cast("int").alias("fault"))
    light = light.join(starts, "at", "left").withColumns({
        "starts": F.coalesce("starts", F.lit(False)), "block": F.shiftright("at", BLOCK_BITS),
    })
    blocks = keep(light, "turn_blocks")
    conv_type = marked.schema["conv_id"].dataType.simpleString()
    through = blocks.groupBy("block").applyInArrow(
        _edge_costs, f"conv_id {conv_type}, block long, run int, through array<array<long>>, ends_with int"
    )
    edges = through.groupBy("conv_id").applyInArrow(_chain_costs, EDGES)

    def repair(block: pa.Table, edges: pa.Table) -> pa.Table:
        return _block_repairs(block, edges)

    steps = keep(blocks.groupBy("block").cogroup(edges.groupBy("block")).applyInArrow(repair, STEPS), "repair_steps")
    entries = steps.filter("origin is not null").groupBy("origin").applyInArrow(_chain_states, "block long, entry int")
    edits = steps.filter("origin is null")
    chosen = edits.filter("block is null").unionByName(edits.filter("block is not null").join(entries, ["block", "entry"], "left_semi"))

    inserted, deleted = F.col("edit") == "I", F.col("edit") == "D"
    fault = F.element_at(F.array(*map(F.lit, FAULTS)), F.col("fault") + 1)
    return chosen.select("at", "step", "edit", F.col("role").alias("new"), "illegal").join(marked, "at").select(
        "conv_id", "at", "step", F.when(~inserted, F.col("turn")).alias("turn"), F.when(~inserted, fault).alias("fault"), "illegal", "edit",
        F.when(~deleted, F.when(F.col("new") == "", F.col("role")).otherwise(F.col("new"))).alias("role"),
        F.when(inserted, "").when(~deleted, F.col("text")).alias("text"),
    )


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and edits of its repair, and a checksum of the repaired text.

    Gaps are turn numbers missing between the least and the greatest. The audit and the
    checksum are single values of a whole conversation, which must fit one row.
    """
    edits = repair_conversations(turns)
    count = lambda condition: F.count_if(condition).alias
    price = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT).when(F.col("edit") == "R", REROLE).otherwise(0)
    price += F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), CUT_OFF).otherwise(0)
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    whole = edits.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in FAULTS[1:]),
        F.count_if("illegal").alias("illegal"), F.sum(price).alias("cost"),
        F.sort_array(F.collect_list(F.struct("at", "step", "edit", line.alias("line")))).alias("edits"),
    )
    lines = F.concat_ws("\n", F.col("edits.line"))
    return whole.select(
        "conv_id", "gaps", *FAULTS[1:], "illegal", "cost",
        F.concat_ws("", F.col("edits.edit")).alias("audit"), F.sha2(lines, 256).alias("repaired_sha256"),
    )
