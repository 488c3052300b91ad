"""Removal of shared lines against a plain version, on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from duesight.llm import cuckoo, line_index

SPACES = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string, owner string, keys int"


def plain(docs):
    """(id, lines left, lines before) of each document."""
    held = defaultdict(list)
    cleaned = [[x.strip(SPACES).translate({c: c + 32 for c in range(65, 91)}) for x in (t or "").split("\n")] for _, t in docs]
    for (doc_id, _), keys in zip(docs, cleaned):
        for key in set(keys):
            held[key].append(doc_id)
    out = []
    for (doc_id, text), keys in zip(docs, cleaned):
        lines = (text or "").split("\n")
        last = {k: max((x for x in held[k] if x is not None), default=None) for k in keys}
        kept = [x for x, k in zip(lines, keys) if len(k) < 20 or len(held[k]) < 3 or last[k] == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines)))
    return sorted(out, key=repr)


def result(spark, docs, index):
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA)
    left = line_index.drop_shared_lines(rows, index).collect()
    assert all((r.owner, r["keys"]) == ("x", 1) for r in left)
    return sorted(((r.doc_id, r.text or "", r.n_lines) for r in left), key=repr)


def made_up(seed, ids):
    rng = random.Random(seed)
    lines = [f"A made-up Line with number {i:03}" for i in range(60)] + ["", "short", " \t", "É" * 20, "é" * 20, "É" * 19]
    text = lambda: "\n".join(rng.choice(["", " ", "\x0b"]) + rng.choice([x, x.upper()]) for x in rng.choices(lines, k=rng.randint(0, 12)))
    return [(i, text()) for i in ids]


def index_of(spark, docs):
    return line_index.new_index(spark.createDataFrame(docs, "doc_id long, text string"))


def test_shared_lines_go_from_all_but_the_last_document(spark):
    docs = made_up(1, range(80)) + [(80, None), (81, ""), (None, "A made-up Line with number 001"), (82, "\n" * 50_000)]
    docs += [(x, "Only documents without an id hold this") for x in [None] * 3]
    assert result(spark, docs, index_of(spark, docs)) == plain(docs)
    assert result(spark, [], index_of(spark, [])) == []


def test_added_and_removed_documents_leave_no_trace(spark, monkeypatch):
    monkeypatch.setattr(line_index, "SHARD_LINES", 50)
    first, second = made_up(2, range(40)), made_up(3, range(40, 90)) + [(None, "A made-up Line with number 002")]
    index = line_index.add_documents(index_of(spark, first), spark.createDataFrame(second, "doc_id long, text string"))
    assert result(spark, first + second, index) == plain(first + second)

    gone = [*range(0, 90, 3), None]
    index = line_index.remove_documents(index, spark.createDataFrame([(i,) for i in gone], "doc_id long"))
    rest = [d for d in first + second if d[0] not in gone]
    assert result(spark, rest, index) == plain(rest)
    again = index_of(spark, rest)
    assert sorted(map(tuple, index.counts.collect())) == sorted(map(tuple, again.counts.select(*index.counts.columns).collect()))
    entries = lambda x: sum(int((np.frombuffer(r.slots, np.uint16) > 0).sum()) for r in x.filters.collect())
    assert entries(index) == entries(again) == again.counts.count()


def test_cuckoo_filter_keeps_all_and_forgets_what_is_removed():
    hashes = np.random.default_rng(1).integers(0, 2**64, 60_000, dtype=np.uint64)
    table = cuckoo.new_filter(50_000)
    assert cuckoo.add(table, hashes[:50_000])
    assert cuckoo.contains(table, hashes[:50_000]).all()
    assert cuckoo.contains(table, hashes[50_000:]).mean() < 0.001
    assert cuckoo.remove(table, hashes[:1000]).all()
    assert cuckoo.contains(table, hashes[:1000]).mean() < 0.01
    assert cuckoo.contains(table, hashes[1000:50_000]).all()
    assert not cuckoo.add(cuckoo.new_filter(0), hashes)
