"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring. A row belongs to the
next point clockwise from its hash. A shard takes rows up to its capacity; rows
beyond it continue clockwise to the next shard with room. Capacities add up to
the number of rows, so shard sizes differ by one row at most, while most rows
stay where the ring puts them.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesight.llm.tables import keep, read

POINTS = 128
# The ring has this many places, whatever the number of shards.
PLACES = 16_384
SALTS = 8


def ring_owners(shards: int, points: int) -> list[int]:
    """The shard that owns each place: that of the next point clockwise.

    A shard's points depend on its number alone, so a new shard takes places from
    others and moves none between them.
    """
    at: dict[int, tuple[bytes, int]] = {}
    for shard in range(shards):
        for point in range(points):
            key = sha256(f"{shard}/{point}".encode()).digest()
            place = int.from_bytes(key[:8]) % PLACES
            at[place] = min(at.get(place, (key, shard)), (key, shard))
    owners, owner = [0] * PLACES, at[min(at)][1]
    for place in range(PLACES - 1, -1, -1):
        owner = at.get(place, (b"", owner))[1]
        owners[place] = owner
    return owners


def place_counts(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each place go: (place, first rank, end rank, shard, first slot).

    Works on counts per place, so its size depends on the ring and not on the rows.
    """
    total = sum(counts.values())
    free = {s: total // shards + (s < total % shards) for s in range(shards)}
    used: dict[int, int] = defaultdict(int)
    out = []

    def take(place: int, rank: int, n: int, shard: int) -> int:
        got = min(n, free[shard])
        if got:
            out.append((place, rank, rank + got, shard, used[shard]))
            free[shard] -= got
            used[shard] += got
        return got

    waiting = []
    for place, owner in enumerate(owners):
        n = counts.get(place, 0)
        if (got := take(place, 0, n, owner)) < n:
            waiting.append((place, got, n))
    for place, rank, end in waiting:
        at = place
        while rank < end:
            at = (at + 1) % len(owners)
            rank += take(place, rank, end - rank, owners[at])
    return out


def shard_rows(docs: DataFrame, shards: int, points: int = POINTS) -> DataFrame:
    """``docs`` with the shard of every row and its slot there.

    All rows and columns stay. Null and repeated ids are placed like any other row,
    an empty table stays empty. The salt splits the rows of an id that repeats often.
    """
    spark = docs.sparkSession
    owners = ring_owners(shards, points)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(len(owners))).cast("int")
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int")
    rows = keep(docs.withColumns({"_place": place, "_salt": salt}), "ring_rows")
    cells = rows.groupBy("_place", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_place").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    cells = keep(cells.withColumn("_skip", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), "ring_cells")
    # One row for each place of the ring at most.
    counts = {r["_place"]: r.n for r in cells.groupBy("_place").agg(F.sum("_n").alias("n")).collect()}
    moves = spark.createDataFrame(
        place_counts(counts, owners, shards), "_from int, _low long, _high long, _shard int, _first long"
    )
    order = Window.partitionBy("_place", "_salt").orderBy("doc_id", F.xxhash64("text"))
    ranked = rows.withColumn("_at", F.row_number().over(order) - 1)
    ranked = ranked.join(F.broadcast(cells.select("_place", "_salt", "_skip")), ["_place", "_salt"])
    ranked = ranked.withColumn("_rank", F.col("_at") + F.col("_skip"))
    placed = ranked.join(
        F.broadcast(moves),
        (F.col("_place") == F.col("_from")) & (F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high")),
    )
    return placed.select(
        *(F.col(f"`{c}`") for c in docs.columns),
        F.col("_shard").alias("shard"),
        (F.col("_first") + F.col("_rank") - F.col("_low")).alias("slot"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most.

    Texts are given by size (UTF-8 bytes plus 16) and checksum; a null text counts as empty.
    """
    placed = shard_rows(read(spark, tables_dir, "documents"), 40)
    text = F.coalesce(F.col("text"), F.lit(""))
    return placed.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
