"""Pack token pieces into few fixed-size sequences by linear grouping and best fit.

Large lengths are sorted and cut into groups of equal cardinality; every length
is rounded up to the largest of its group. For those few sizes a linear program
picks how often to use each combination of sizes (configuration). Real pieces
then take the places of the rounded ones, and the remaining pieces go, longest
first, where they fit best.

All of this works on the number of pieces per length, so the plan depends on the
sequence length and not on the number of documents. It comes out as patterns: a
range of sequences that hold the same lengths. Spark numbers the pieces of each
length and looks up their places.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesight.llm.tables import keep, read
from duesight.llm.tokens import MEMO_WORDS, default_tokenizer, encoder

CAPACITY = 4096
GROUPS = 24
SALTS = 64


def configurations(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[float, np.ndarray]]:
    """How often to use each combination of ``sizes`` (falling): the linear program, by column generation."""
    k = len(sizes)
    columns = np.diag([float(capacity // s) for s in sizes])
    need, lengths = np.array(counts, float), np.array(sizes)
    ascending = lengths[::-1]
    for _ in range(60 * k):
        used = np.linalg.solve(columns, need)
        value = np.linalg.solve(columns.T, np.ones(k))
        # The most valuable combination: an unbounded knapsack over the capacity.
        best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(sizes[-1], capacity + 1):
            fits = k - int(np.searchsorted(ascending, room, side="right"))
            gain = best[room - lengths[fits:]] + value[fits:]
            i = int(gain.argmax())
            best[room], last[room] = (gain[i], i + fits) if gain[i] > best[room - 1] + 1e-12 else (best[room - 1], -1)
        if best[capacity] <= 1 + 1e-7:
            break
        new, room = np.zeros(k), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                new[last[room]] += 1
                room -= sizes[last[room]]
        change = np.linalg.solve(columns, new)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        columns[:, int(np.argmin(ratio))] = new
    return [(max(0.0, n), columns[:, j]) for j, n in enumerate(np.linalg.solve(columns, need))]


def plan_patterns(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple[int, list[int]]]:
    """Patterns (number of sequences, lengths in each) that hold ``counts`` pieces of each length."""
    left = {n: c for n, c in counts.items() if c}
    patterns: list[tuple[int, list[int]]] = [(left.pop(capacity), [capacity])] if capacity in left else []
    large = sorted((n for n in left if n > capacity // 8), reverse=True)
    total = sum(left[n] for n in large)
    queues: list[list[list[int]]] = [[] for _ in range(groups)]
    if total >= 8 * groups:
        each, g, held = -(-total // groups), 0, 0
        for n in large:
            rest = left.pop(n)
            while rest:
                got = min(rest, each - held)
                queues[g].append([n, got])
                rest, held = rest - got, held + got
                if held == each:
                    g, held = g + 1, 0
    queues = [q for q in queues if q]
    if queues:
        # Equal maxima are one size.
        merged: dict[int, list[list[int]]] = defaultdict(list)
        for q in queues:
            merged[q[0][0]] += q
        sizes = sorted(merged, reverse=True)
        stock = [merged[s] for s in sizes]
        for times, column in configurations(sizes, [sum(c for _, c in q) for q in stock], capacity):
            places = [i for i, n in enumerate(column) for _ in range(round(n))]
            rest = int(times + 1e-6)
            rest = min([rest, *(sum(c for _, c in stock[i]) // places.count(i) for i in set(places))])
            while rest:  # as many sequences as take the same real lengths
                run, lengths = rest, []
                for i in set(places):
                    m, q = places.count(i), stock[i]
                    if q[0][1] >= m:
                        run = min(run, q[0][1] // m)
                    else:
                        run = 1
                for i in places:
                    q = stock[i]
                    lengths.append(q[0][0])
                    taken = run if q[0][1] >= run else 1
                    q[0][1] -= taken
                    if not q[0][1]:
                        q.pop(0)
                patterns.append((run, lengths))
                rest -= run
        for q in stock:
            for n, c in q:
                left[n] = left.get(n, 0) + c
    # Best fit, longest first; sequences with equal room move together.
    rooms: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for n, lengths in patterns:
        rooms[capacity - sum(lengths)].append((n, lengths))
    open_rooms = sorted(rooms)
    heapq.heapify(open_rooms)
    for size in sorted(left, reverse=True):
        rest = left[size]
        for room in sorted(r for r in rooms if r >= size and rooms[r]):
            while rest and rooms[room]:
                n, lengths = rooms[room].pop()
                fit = room // size
                if full := min(n, rest // fit):
                    rooms[room - fit * size].append((full, lengths + [size] * fit))
                    rest, n = rest - full * fit, n - full
                if n and 0 < rest < fit:
                    rooms[room - rest * size].append((1, lengths + [size] * rest))
                    rest, n = 0, n - 1
                if n:
                    rooms[room].append((n, lengths))
        if rest:
            fit = capacity // size
            if rest // fit:
                rooms[capacity - fit * size].append((rest // fit, [size] * fit))
            if rest % fit:
                rooms[capacity - rest % fit * size].append((1, [size] * (rest % fit)))
    return [p for held in rooms.values() for p in held]


def places(patterns: list[tuple[int, list[int]]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Lookup rows (length, first rank, end rank, pieces a sequence, first sequence, offset)."""
    rank: dict[int, int] = defaultdict(int)
    first = 0
    for n, lengths in patterns:
        offset = 0
        for size in dict.fromkeys(lengths):
            each = lengths.count(size)
            yield size, rank[size], rank[size] + n * each, each, first, offset
            rank[size] += n * each
            offset += each * size
        first += n


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, remembered: int = MEMO_WORDS) -> DataFrame:
    """Encode whole texts and cut those longer than ``capacity`` ids.

    Returns doc_id, piece, start, length and ids (little-endian unsigned 32-bit).
    A null or empty text has one piece that holds the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer, remembered)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = words.encode(text.as_py())
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        held = ids[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(held) // 4, held))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"]
                )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (length from 1 to ``capacity``, any other columns).

    The pieces are written once to fix their numbering. Repeated rows are separate
    pieces; an empty table stays empty.
    """
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int")
    rows = keep(pieces.withColumns({"_salt": salt, "_row": F.monotonically_increasing_id()}), "token_pieces")
    cells = rows.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("n"))
    cells = [(r.length, r["_salt"], r.n) for r in cells.collect()]  # capacity x SALTS rows at most
    counts: dict[int, int] = defaultdict(int)
    skips = []
    for length, part, n in sorted(cells):
        skips.append((length, part, counts[length]))
        counts[length] += n
    spark = pieces.sparkSession
    skip = spark.createDataFrame(skips, "length long, _salt int, _skip long")
    plan = list(places(plan_patterns(counts, capacity, groups)))
    slots = spark.createDataFrame(plan, "_length long, _low long, _high long, _each long, _first long, _offset long")
    local = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("_row")) - 1
    ranked = rows.withColumn("_at", local).join(F.broadcast(skip), ["length", "_salt"])
    ranked = ranked.withColumn("_rank", F.col("_at") + F.col("_skip"))
    found = ranked.join(
        F.broadcast(slots),
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high")),
    )
    nth = F.col("_rank") - F.col("_low")
    return found.select(
        *pieces.columns,
        (F.col("_first") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + F.pmod(nth, F.col("_each")) * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, remembered: int = MEMO_WORDS) -> DataFrame:
    """Every piece of ``docs`` with its ids and its place in a sequence.

    Each Python worker remembers the ids of up to ``remembered`` words: more take less time and more memory.
    """
    return pack_pieces(token_pieces(docs, tokenizer, capacity, remembered), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids, with a checksum for each piece's ids."""
    packed = pack_documents(read(spark, tables_dir, "documents"), default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
