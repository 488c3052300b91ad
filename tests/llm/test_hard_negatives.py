"""Hard negatives against a plain search, and the bounds that decide what is scored."""

from __future__ import annotations

from math import floor, isfinite

import numpy as np
import pytest

from duesight.llm import hard_negatives
from duesight.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, block string, norm int"


def plain(rows, every):
    kept = [(i, lab, [floor(256 * x) for x in v]) for i, lab, v in rows
            if lab is not None and v and all(x is not None and isfinite(x) for x in v)]
    out = []
    for i, lab, v in kept:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, l) for j, l, w in kept if j != i)
        for score, j, _ in [x for x in scored if x[2] == lab][:5]:
            fits = [x for x in scored if x[2] != lab and 50 * -score <= 100 * -x[0] <= 95 * -score][:3]
            out += [(i, j, n, k, -score, -s) for n, (s, k, _) in enumerate(fits, 1)]
    return sorted(out)


def clustered(seed, n, size=6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, size))
    vectors = centres[rng.integers(0, 5, n)] + 0.3 * rng.normal(size=(n, size))
    return [(i, int(rng.integers(0, 3)), np.float32(v).tolist()) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("size", [6, 1])
def test_equals_a_plain_search(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_BITS", 5)
    monkeypatch.setattr(hard_negatives, "WINDOW", 8)
    rows = clustered(1, 300, size)
    rows += [(1000, None, rows[0][2]), (1001, 1, None), (1002, 1, [None] * size), (1003, 1, [float("inf")] * size), (1004, 1, [])]
    rows += [(1010 + i, i % 3, [0.0] * size) for i in range(8)] + [(1050 + i, i % 2, rows[3][2]) for i in range(60)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = mine_hard_negatives(df, df.vec_id % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10)


def test_no_rows_and_long_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, empty.vec_id >= 0).count() == 0
    # Beyond exact doubles, whole numbers are multiplied; a vector too long for them takes no part.
    rows = [(i, i % 2, [1e5 * (i + 1), 3e5 + i]) for i in range(30)]
    df = spark.createDataFrame([(*r, "x", 1) for r in [*rows, (31, 1, [1e30, 1.0])]], SCHEMA.replace("float", "double"))
    assert sorted(map(tuple, mine_hard_negatives(df, df.vec_id % 10 == 0).collect())) == plain(rows, 10)


def test_bounds_hold_for_every_row():
    rng = np.random.default_rng(2)
    rows, anchors, directions = rng.normal(size=(40, 4)), rng.normal(size=(50, 4)), rng.normal(size=(3, 4))
    length = lambda x: np.linalg.norm(x, axis=1)
    angles = lambda x: np.arccos((x @ directions.T) / length(x)[:, None] / length(directions))
    scores = anchors @ rows.T
    for start in range(0, 40, 4):
        part = slice(start, start + 4)
        low, high = hard_negatives.score_bounds(length(anchors), angles(anchors), length(rows[part]), angles(rows[part]))
        assert (scores[:, part] >= low[:, None]).all() and (scores[:, part] <= high[:, None]).all()
