"""Merge the small bronze files of many refreshes into one file a day (more for days of much data).

Every refresh leaves files of its own. A compaction writes the days they touch anew,
together with what earlier compactions hold of those days, and then logs which
attempts the new ones replace. Readers go by the logs, so they see either the old
or the new files, and a job that stops before logging has changed nothing.
Replaced files stay on disk, for readers that have begun with them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.plans.incremental import COMPACTION_LOG_SCHEMA, TRACKED_FEEDS, FeedState, refresh_feed
from duesight.sources import store

FILE_BYTES = 128 * 1024 * 1024
# Attempts written here start with this letter and end with the day they hold.
MERGED = "c"


def load_date() -> F.Column:
    return F.to_date(F.to_utc_timestamp("_etl_loaded_at", F.current_timezone()))


def compact(state: FeedState, file_bytes: int = FILE_BYTES) -> list[str]:
    """Merge what refreshes have appended since the last compaction; returns the attempts written."""
    live = state.live_attempts()
    small = [a for a in live if not a.startswith(MERGED)]
    rows = state.read_attempts(small).select(load_date().alias("day")) if small else None
    if rows is None or rows.isEmpty():
        return []
    # One row per day.
    touched = {str(r["day"]) for r in rows.distinct().collect()}
    old = [*small, *(a for a in live if a.startswith(MERGED) and a.split("_")[1] in touched)]
    rows = state.read_attempts(old).drop("attempt")

    counts = {str(r["day"]): r["n"] for r in rows.groupBy(load_date().alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()}
    size = sum(length for a in old for _, length, _ in store.list_files(state.spark, f"{state.bronze_path}/attempt={a}"))
    row_bytes = size / sum(counts.values())
    files = [(day, ceil(n * row_bytes / file_bytes)) for day, n in counts.items()]
    prefix = f"{MERGED}{uuid.uuid4().hex}_"
    split = F.broadcast(state.spark.createDataFrame(files, "_day string, _files int"))
    # Helper columns start with '_': a feed may have a column 'name' of its own.
    placed = rows.withColumn("_day", F.coalesce(load_date().cast("string"), F.lit("None"))).join(split, "_day")
    placed = placed.withColumns({
        "attempt": F.concat(F.lit(prefix), "_day"), "_part": F.pmod(F.xxhash64("updated_at", "source_file"), F.col("_files")),
    })
    placed = placed.repartition(max(sum(n for _, n in files), 1), "attempt", "_part").sortWithinPartitions("attempt", "batch_id", "updated_at")
    placed.drop("_day", "_files", "_part").write.mode("append").partitionBy("attempt").parquet(state.bronze_path)

    new, now = [f"{prefix}{day}" for day in counts], dt.datetime.now(dt.timezone.utc)
    # Each replaced attempt is named once; further new ones replace nothing.
    pairs = [(new[min(i, len(new) - 1)], old[i] if i < len(old) else None, now) for i in range(max(len(new), len(old)))]
    state.spark.createDataFrame(pairs, COMPACTION_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(state.compactions_path)
    return new


def bronze_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run what is pending, compact all bronze tables and report rows, runs and files of every load day."""
    out = None
    for feed in TRACKED_FEEDS:
        refresh_feed(spark, tables_dir, feed)
        state = FeedState(spark, tables_dir, feed)
        compact(state)
        if not state.live_attempts():
            continue
        rows = state.read_attempts(state.live_attempts()).select("batch_id", load_date().alias("load_date"), F.col("_metadata.file_path").alias("file"))
        part = rows.groupBy(F.lit(feed).alias("feed"), "load_date").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("batch_id").alias("batches"), F.count_distinct("file").alias("files_after")
        )
        out = part if out is None else out.unionByName(part)
    return out if out is not None else spark.createDataFrame([], "feed string, load_date date, rows long, batches long, files_after long")
