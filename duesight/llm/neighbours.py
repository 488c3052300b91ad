"""Approximate nearest neighbours by collision counting.

Every vector is projected on random lines, and each line keeps its projections
sorted. A query opens a window around its own projection on every line; a vector
inside many windows is probably near and gets its exact distance computed. Windows
widen (virtual rehashing: no second index) until the nearest found are so near
that nearer ones would have been counted already.

Vectors are dealt into blocks of bounded size, queries too, and each pair of blocks
is searched on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesight.llm.tables import keep, read

LINES = 64
THRESHOLD = 0.68  # share of the lines on which a candidate must collide
REACH = 1.4  # a vector at distance d collides on 84 % of the lines once windows reach 1.4 d
WIDEN = 1.3
BLOCK = 8_192
QUERY_BLOCK = 2_048


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, seed: int = 5):
    """For each query the ``k`` nearest found: (query number, vector id, distance)."""
    lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
    projected = vectors @ lines
    order = np.argsort(projected, axis=0, kind="stable")
    sorted_lines = np.take_along_axis(projected, order, axis=0)
    order, centre = order.T.copy(), queries @ lines
    wanted, first = max(2, int(THRESHOLD * LINES)), sorted_lines[-1] - sorted_lines[0]
    base = max(float(first.mean()) / 16, 1e-12)
    for q in range(len(queries)):
        counts = np.zeros(len(vectors), np.int64)
        distance = np.full(len(vectors), np.inf)
        width, low, high = base, None, None
        while True:
            lo = np.array([np.searchsorted(sorted_lines[:, j], centre[q, j] - width) for j in range(LINES)])
            hi = np.array([np.searchsorted(sorted_lines[:, j], centre[q, j] + width, side="right") for j in range(LINES)])
            if low is None:
                parts = [order[j, lo[j] : hi[j]] for j in range(LINES)]
            else:
                parts = [x for j in range(LINES) for x in (order[j, lo[j] : low[j]], order[j, high[j] : hi[j]])]
            counts += np.bincount(np.concatenate(parts), minlength=len(vectors))
            low, high = lo, hi
            new = np.flatnonzero((counts >= wanted) & np.isinf(distance))
            distance[new] = np.sqrt(((vectors[new] - queries[q]) ** 2).sum(axis=1))
            others = np.where(ids == own[q], np.inf, distance)
            everything = bool((hi - lo == len(vectors)).all())
            if everything or (len(vectors) > k and np.partition(others, k - 1)[k - 1] * REACH <= width):
                break
            width *= WIDEN
        best = np.lexsort((ids, others))[:k]
        yield from ((q, int(ids[i]), float(others[i])) for i in best if np.isfinite(others[i]))


def usable(vector: Column) -> Column:
    """Neither null nor empty nor zero, and every component finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of each query's ``k`` nearest found.

    ``vectors`` has vec_id and embedding. Unusable vectors take no part, vectors of
    another length are not compared, a query never finds its own id, and ties go to
    the smaller id. A repeated vec_id is found once, at its smallest distance.
    """
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("q"))
    good = keep(good.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).withColumn("size", F.size("embedding")), "vectors")
    totals = good.agg(F.count(F.lit(1)).alias("n"), F.count_if("q").alias("q")).first()
    blocks, query_blocks = max(1, -(-totals.n // BLOCK)), max(1, -(-totals.q // QUERY_BLOCK))
    deal = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = good.select("size", deal(blocks).alias("block"), every(query_blocks).alias("q_block"), "vec_id", "embedding")
    asked = good.filter("q").select("size", every(blocks).alias("block"), deal(query_blocks).alias("q_block"), "vec_id", "embedding")

    def matrix(t: pa.Table) -> np.ndarray:
        return t["embedding"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            own = right["vec_id"].to_numpy()
            rows = [(int(own[q]), i, d) for q, i, d in search_block(matrix(left), left["vec_id"].to_numpy(), matrix(right), own, k)]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    keys = ("size", "block", "q_block")
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
