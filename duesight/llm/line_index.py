"""Reversible removal of lines that many documents share.

An index holds which documents have which lines. Exact tables hold every pair of
line and document, and how many documents hold each line. Sharded cuckoo filters
stand before the counts: a line that its shard's filter does not know is new, so
its count is stored without looking it up. Documents can be added and taken out
at any time; the index is then the same as one built from the remaining ones.

Lines are compared without surrounding white space and without regard to the case
of A-Z, by a 128-bit hash. Lines under 20 characters are never removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from duesight.llm import cuckoo
from duesight.llm.tables import keep, read, unused

LEAST_CHARACTERS = 20
# Lines a shard's filter is meant for; an index gets so many shards when it is made.
SHARD_LINES = 250_000


@dataclass(frozen=True)
class LineIndex:
    """Stored tables: ``refs`` (key, doc_id), ``counts`` (key, n_docs, last_doc) and ``filters`` (shard, slots)."""

    refs: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def line_key(line: str) -> bytes | None:
    """What equal lines have in common; None for a line too short to be removed."""
    text = line.strip(" \t\n\v\f\r")
    return blake2b(text.encode().lower(), digest_size=16).digest() if len(text) >= LEAST_CHARACTERS else None


def line_refs(docs: DataFrame) -> DataFrame:
    """One row (key, doc_id) for each document and each different line in it."""
    schema = StructType([StructField("key", BinaryType()), StructField("doc_id", docs.schema["doc_id"].dataType)])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(batch.column("text")):
                own = {line_key(line) for line in (text.as_py() or "").split("\n")} - {None}
                found.extend(own)
                rows.extend([row] * len(own))
            doc_ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), doc_ids], ["key", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(keys, schema)


def _count(refs: DataFrame) -> DataFrame:
    return refs.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _hashes(keys: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


def _shard(shards: int) -> F.Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _filters(keys: DataFrame, filters: DataFrame, shards: int, change) -> DataFrame:
    """Let ``change(hashes, tables)`` judge each shard's keys and replace its filters.

    Returns rows (key, known) for keys and rows (shard, slots) for filters in one table.
    """

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        shard = (left if left.num_rows else right)["shard"][0].as_py()
        tables = [np.frombuffer(x, np.uint16).reshape(-1, cuckoo.SLOTS).copy() for x in right["slots"].to_pylist()]
        known, tables = change(_hashes(left["key"]), tables)
        n, m = left.num_rows, len(tables)
        return pa.table({
            "shard": pa.array([shard] * (n + m), pa.int32()),
            "key": pa.array(left["key"].to_pylist() + [None] * m, pa.binary()),
            "known": pa.array(known.tolist() + [None] * m, pa.bool_()),
            "slots": pa.array([None] * n + [t.tobytes() for t in tables], pa.binary()),
        })

    by_shard = keys.select("key").withColumn("shard", _shard(shards)).groupBy("shard")
    met = by_shard.cogroup(filters.groupBy("shard")).applyInArrow(meet, "shard int, key binary, known boolean, slots binary")
    return keep(met, "line_filters")


def _learn(hashes: np.ndarray, tables: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which hashes are known already; the others go into a filter of their own beside the shard's."""
    known = reduce(np.logical_or, [cuckoo.contains(t, hashes) for t in tables], np.zeros(len(hashes), bool))
    new, room = hashes[~known], int((~known).sum())
    while room:
        table = cuckoo.new_filter(room)
        if cuckoo.add(table, new):
            return known, [*tables, table]
        room *= 2
    return known, tables


def _forget(hashes: np.ndarray, tables: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    found = np.zeros(len(hashes), bool)
    for table in tables:
        left = np.flatnonzero(~found)
        found[left] = cuckoo.remove(table, hashes[left])
    return found, [t for t in tables if t.any()]


def new_index(docs: DataFrame) -> LineIndex:
    """The index of ``docs``, with shards for their number of lines."""
    refs = keep(line_refs(docs), "line_refs")
    spark, doc_type = docs.sparkSession, docs.schema["doc_id"].dataType
    counts = StructType([StructField("key", BinaryType()), StructField("n_docs", LongType()), StructField("last_doc", doc_type)])
    empty = LineIndex(
        spark.createDataFrame([], refs.schema),
        spark.createDataFrame([], counts),
        spark.createDataFrame([], "shard int, slots binary"),
        1 + refs.count() // SHARD_LINES,
    )
    return _add_refs(empty, refs)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with ``docs`` added. Rows that share an id count as documents of their own."""
    return _add_refs(index, keep(line_refs(docs), "line_refs"))


def _add_refs(index: LineIndex, refs: DataFrame) -> LineIndex:
    added = keep(_count(refs), "line_counts")
    met = _filters(added, index.filters, index.shards, _learn)
    judged = added.join(met.filter("key is not null").select("key", "known"), "key")
    # Only what a filter knows can have a count; false alarms have none and stay as they are.
    looked_up = index.counts.unionByName(judged.filter("known").drop("known")).groupBy("key")
    merged = looked_up.agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
    counts = merged.unionByName(judged.filter("not known").drop("known"))
    return LineIndex(
        index.refs.unionByName(refs), keep(counts, "line_counts"), met.filter("key is null").select("shard", "slots"), index.shards
    )


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents whose ids ``doc_ids`` lists in its column doc_id."""
    listed = doc_ids.select(F.col("doc_id").alias("_gone")).distinct()
    gone = F.col("doc_id").eqNullSafe(F.col("_gone"))
    refs = keep(index.refs.join(listed, gone, "left_anti"), "line_refs")
    touched = keep(index.refs.join(listed, gone, "left_semi").select("key").distinct(), "touched_lines")
    again = _count(refs.join(touched, "key", "left_semi"))
    counts = keep(index.counts.join(touched, "key", "left_anti").unionByName(again), "line_counts")
    met = _filters(touched.join(counts, "key", "left_anti"), index.filters, index.shards, _forget)
    return LineIndex(refs, counts, met.filter("key is null").select("shard", "slots"), index.shards)


def drop_shared_lines(docs: DataFrame, index: LineIndex, min_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` indexed documents hold.

    Such a line stays in the document with the largest id among them, as often as
    it is there. Null ids are the smallest, and a line that only they hold stays.
    A null text stays null and counts as one empty line. Columns n_lines (before)
    and n_dropped are added, in place of input columns of these names.
    """
    shared = index.counts.filter(F.col("n_docs") >= min_docs)
    lost = index.refs.join(shared, "key").filter(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    docs = docs.drop("n_lines", "n_dropped")
    names, (owner, keys) = docs.columns, unused(docs, "owner", "keys")
    lost = lost.groupBy(F.col("doc_id").alias(owner)).agg(F.collect_set("key").alias(keys))
    known = docs.join(lost, F.col("doc_id").eqNullSafe(F.col(owner)), "left").select(*(F.col(f"`{c}`") for c in names), keys)
    schema = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, lose in zip(batch.column("text"), batch.column(keys)):
                text, lose = text.as_py(), set(lose.as_py() or ())
                lines = (text or "").split("\n")
                kept = [x for x in lines if line_key(x) not in lose] if lose else lines
                texts.append(text if len(kept) == len(lines) else "\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            columns = {name: batch.column(name) for name in names}
            columns |= {"text": pa.array(texts, pa.string()), "n_lines": pa.array(before, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns | {"n_dropped": pa.array(dropped, pa.int64())})

    return known.mapInArrow(rebuild, schema)


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the checksum of what is left of every document, once repeated lines are gone."""
    docs = read(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    left = drop_shared_lines(docs, new_index(docs))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
