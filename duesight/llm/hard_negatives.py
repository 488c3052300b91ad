"""Hard negatives: rows of another label that score close to, but clearly below, an anchor's positives.

Scores are inner products of whole-number vectors. Every row stores its angles to a
few reference directions. By the triangle inequality, an anchor's angles to the same
directions bound its angle to the row, hence the cosine, and with the norms the
score. Rows lie in windows of similar angles; a window is scored only if its bounds
overlap the scores that are still wanted.

Rows are stored in blocks ordered by label and angle. Positives are sought in the
blocks that hold the anchor's label, negatives in all, a block and a batch of
anchors at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesight.llm.tables import keep

REFERENCES = 16
BLOCK_BITS = 15
WINDOW = 512
ANCHORS = 1024
ANY = (-(2**63), 2**63 - 1)

ROWS = "vec_id long, label long, codes array<long>, norm double, angles array<double>"
FOUND = "anchor_id long, span int, vec_id long, score long"


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _measure(rows: DataFrame, size: int, scale: int) -> DataFrame:
    """Whole-number vectors with their norms and their angles to reference directions taken from the rows."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).collect()
    directions = np.array([r.vector for r in sample], float).reshape(len(sample), size)
    lengths = np.linalg.norm(directions, axis=1, keepdims=True)
    directions = directions / np.where(lengths > 0, lengths, 1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.floor(scale * _matrix(batch.column("vector"), float))
            norms = np.sqrt((codes**2).sum(1))
            fits = norms < 2.0**31  # then every score fits a long
            codes, norms = codes[fits], norms[fits]
            angles = np.arccos(np.clip(codes @ directions.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))
            keys = [batch.column(name).filter(pa.array(fits)) for name in ("vec_id", "label")]
            lists = [pa.array(list(codes.astype(np.int64)), pa.list_(pa.int64())), pa.array(norms), pa.array(list(angles), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*keys, *lists], ["vec_id", "label", "codes", "norm", "angles"])

    return rows.mapInArrow(measure, ROWS)


def score_bounds(norm: np.ndarray, angles: np.ndarray, norms: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of each anchor (norm, angles) with any row of a window."""
    low, high = window.min(0), window.max(0)
    nearest = np.maximum(0, np.maximum(low - angles, angles - high)).max(1)
    # Two angles to a direction add up to the greatest angle between them, measured the short way round.
    widest = np.where((angles + low <= np.pi) & (angles + high >= np.pi), np.pi, np.pi - np.minimum(abs(np.pi - angles - low), abs(np.pi - angles - high)))
    least, most = np.cos(widest.min(1)), np.cos(nearest)
    slack = 1 + 1e-6 * norm * norms.max()
    return (
        norm * least * np.where(least < 0, norms.max(), norms.min()) - slack,
        norm * most * np.where(most > 0, norms.max(), norms.min()) + slack,
    )


def _best(found: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` rows (anchor, span, -score, vec_id) of each anchor and span."""
    found = found[np.lexsort(found.T[::-1])]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    start = np.maximum.accumulate(np.where(first, np.arange(len(found)), 0))
    return found[np.arange(len(found)) - start < count]


def _search(block: pa.Table, anchors: pa.Table, same_label: bool, count: int) -> np.ndarray:
    """The best rows of a block within each anchor's spans of scores."""
    ids, labels, norms = (block[c].to_numpy() for c in ("vec_id", "label", "norm"))
    codes, angles = (_matrix(block[c].combine_chunks(), float) for c in ("codes", "angles"))
    own_ids, own_labels, own_norms = (anchors[c].to_numpy() for c in ("vec_id", "label", "norm"))
    own_codes, own_angles = (_matrix(anchors[c].combine_chunks(), float) for c in ("codes", "angles"))
    if norms.max() * own_norms.max() >= 2.0**52:  # beyond what doubles add up exactly
        codes, own_codes = codes.astype(np.int64), own_codes.astype(np.int64)
    spans = anchors["spans"].to_pylist()
    width = max(map(len, spans))
    # A missing span wants scores from 0 to -1: none.
    wanted = np.array([[*map(tuple, (s.values() for s in x)), *[(0, -1)] * (width - len(x))] for x in spans], np.int64)
    low, high = wanted[:, :, 0].copy(), wanted[:, :, 1]
    found = np.zeros((0, 4), np.int64)
    for start in range(0, len(ids), WINDOW):
        part = slice(start, start + WINDOW)
        least, most = score_bounds(own_norms, own_angles, norms[part], angles[part])
        held = (own_labels >= labels[part].min()) & (own_labels <= labels[part].max()) if same_label else labels[part].min() != own_labels
        if not same_label:
            held |= labels[part].max() != own_labels
        near = np.flatnonzero(held & ((most[:, None] >= low) & (least[:, None] <= high)).any(1))
        if not len(near):
            continue
        scores = (own_codes[near] @ codes[part].T).astype(np.int64)
        fits = (own_labels[near, None] == labels[part]) == same_label
        fits &= own_ids[near, None] != ids[part]
        for span in range(width):
            who, what = np.nonzero(fits & (scores >= low[near, span, None]) & (scores <= high[near, span, None]))
            new = np.column_stack([near[who], np.full(len(who), span), -scores[who, what], ids[part][what]])
            found = np.concatenate([found, new])
        found = _best(found, count)
        # From now on only scores that can still be among the best.
        last = np.flatnonzero(np.bincount(found[:, 0] * width + found[:, 1], minlength=low.size) == count)
        ends = np.searchsorted(found[:, 0] * width + found[:, 1], last, "right") - 1
        low.flat[last] = -found[ends, 2]
    found[:, 0] = own_ids[found[:, 0]]
    return found


def _scan(blocks: DataFrame, anchors: DataFrame, tasks: int, same_label: bool, count: int) -> DataFrame:
    """The best rows for every anchor and span in each block the anchor is sent to.

    ``anchors`` has the columns of ``blocks`` and the wanted spans. A task reads a
    block, then the anchors sent to it batch by batch.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rows = None, []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            numbers, asks = table["block"].to_numpy(), table["asks"].to_numpy()
            cuts = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(numbers)]):
                if numbers[start] != at:
                    at, rows = numbers[start], []
                if not asks[start]:
                    rows.append(table.slice(start, end - start))
                    continue
                for first in range(start, end, ANCHORS):
                    if not rows:
                        continue
                    found = _search(pa.concat_tables(rows), table.slice(first, min(ANCHORS, end - first)), same_label, count)
                    columns = [found[:, 0], found[:, 1].astype(np.int32), found[:, 3], -found[:, 2]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "span", "vec_id", "score"])

    none = F.lit(None).cast("array<struct<low:long,high:long>>")
    both = blocks.withColumns({"asks": F.lit(0), "spans": none}).unionByName(anchors.withColumn("asks", F.lit(1)))
    found = both.repartition(tasks, "block").sortWithinPartitions("block", "asks").mapInArrow(scan, FOUND)
    order = Window.partitionBy("anchor_id", "span").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 3, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels
    that score between 50 % and 95 % of it.

    ``vectors`` has vec_id, label and embedding; other columns are left out. Components
    become floor(scale * x); scores are their inner products, ties go to the smaller
    vec_id. Rows without an id, a label or a vector, with a null or non-finite component,
    of another length than most vectors, or longer than 2^31 after scaling take no part.
    Rows that repeat an id are candidates of their own, but never for that id; of anchors that repeat an
    id the least by label and vector counts. Without any pair the result is empty.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).filter("vec_id is not null and label is not null and size(vector) > 0")
    rows = rows.filter(F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual.n if usual else 1
    rows = rows.filter(F.size("vector") == size)
    chosen = rows.filter("is_anchor").select("vec_id").distinct()

    nearest = F.array_min("angles")
    measured = _measure(rows.drop("is_anchor"), size, scale)
    ordered = measured.repartitionByRange("label", F.array_position("angles", nearest), nearest, "vec_id")
    ordered = ordered.sortWithinPartitions("label", F.array_position("angles", nearest), nearest, "vec_id")
    blocks = keep(ordered.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)), "vector_blocks")
    labelled = keep(blocks.select("label", "block").distinct(), "label_blocks")
    numbers = labelled.select("block").distinct()
    tasks = max(1, numbers.count())

    least = F.min(F.struct("label", "codes", "norm", "angles")).alias("a")
    anchors = keep(blocks.join(chosen, "vec_id", "left_semi").groupBy("vec_id").agg(least).select("vec_id", "a.*"), "anchors")
    span = lambda low, high: F.struct(low.alias("low"), high.alias("high"))
    anywhere = F.array(span(*map(F.lit, ANY)))
    near = _scan(blocks, anchors.join(labelled, "label").withColumn("spans", anywhere), tasks, True, positives)
    near = keep(near.select("anchor_id", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # 50 % rounded up and 95 % rounded down, in whole numbers. Below zero no score lies between them.
    wanted = span(F.expr("(positive_score + positive_score % 2) div 2"), F.expr("positive_score - (positive_score + 19) div 20"))
    ranked = near.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
    spans = ranked.agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", wanted.alias("span")))), lambda x: x.span).alias("spans"))
    # Every anchor against every block: the anchors are the stated query set.
    everywhere = F.broadcast(numbers.agg(F.collect_list("block").alias("blocks")))
    asked = anchors.join(spans, "vec_id").join(everywhere).withColumn("block", F.explode("blocks")).drop("blocks")
    far = _scan(blocks, asked, tasks, False, negatives)
    pairs = far.withColumn("nth", F.col("span") + 1).join(near.withColumnRenamed("rank", "nth"), ["anchor_id", "nth"])
    return pairs.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
