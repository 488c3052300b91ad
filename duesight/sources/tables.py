"""Locate and read the input tables.

Every feed is one Parquet table named ``<name>.parquet`` in a tables folder
given by the caller. Columns are read as stored: feed values are raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Short feed name -> table name.
FEED_TABLES = {
    "loans": "loan_feed",
    "payments": "payment_feed",
    "calls": "call_feed",
    "messages": "message_feed",
    "crm": "crm_feed",
    "tts": "tts_feed",
}

# Short feed name -> the column that identifies a record of that feed.
FEED_KEYS = {
    "loans": "loan_id",
    "payments": "payment_id",
    "calls": "call_id",
    "messages": "message_id",
    "crm": "customer_id",
    "tts": "tts_id",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table by name (``loan_feed``, ``agents``, ...)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Read a feed by its short name (``loans``, ``calls``, ...).

    A feed delivered as one large row group reads as a single split, which
    would run all parsing in one task. When a read yields fewer splits than
    the cluster's default parallelism, rows are hash-distributed on the feed
    key (the layout the per-key version selection needs anyway, so no second
    exchange follows). Large multi-file feeds already have more splits than
    cores and are read as they are.
    """
    df = read_table(spark, tables_dir, FEED_TABLES[feed])
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        df = df.repartition(parallelism, FEED_KEYS[feed])
    return df
