"""Jobs move only the rows they need: micro-batches what they change, marts what was stored for them."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from duesight.operators.numbering import sequence_within
from duesight.plans import  silver
from duesight.sources import store

# Call versions made up for these tests.
CALL = "call_id string, loan_id string, agent_id string, call_start_time string, call_status string, call_duration_sec string, " \
    "transcript string, _etl_loaded_at timestamp, updated_at timestamp"


@pytest.fixture()
def fresh_workspace(spark):
    spark.conf.set(store.NAMESPACE_CONF, uuid.uuid4().hex)
    yield
    spark.conf.unset(store.NAMESPACE_CONF)


def calls(spark, load, *rows):
    made = spark.createDataFrame([(*r, "COMPLETED", "60", "Hello") for r in rows], CALL.split(", _etl")[0])
    stamp = F.lit(f"2026-01-0{load} 00:00:00").cast("timestamp")
    return made.withColumns({"_etl_loaded_at": stamp, "updated_at": stamp})


def test_numbering_without_a_hot_group_shuffles_once(spark):
    rows = spark.range(100).select(F.col("id"), (F.col("id") % 7).cast("string").alias("g"))
    numbered = sequence_within(rows, "g", [F.col("id")], F.col("id"), "n")
    assert numbered._jdf.queryExecution().sparkPlan().toString().count("Window [") == 1


def test_published_calls_are_numbered_and_clustered_by_one_shuffle(spark):
    rows = calls(spark, 1, ("a", "L1", "g", "2026-01-01 10:00:00"), ("b", "L1", "g", "2026-01-01 09:00:00"), ("c", "L2", "g", None))
    made = silver.calls_analyzed(rows, ranged=True)
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and plan.count("Exchange ") == 2
    assert {(r.call_id, r.contact_attempt_seq) for r in made.collect()} == {("b", 1), ("a", 2), ("c", 1)}
    hot = silver.calls_analyzed(rows, hot_rows=1, ranged=True)
    assert {(r.call_id, r.contact_attempt_seq) for r in hot.collect()} == {("b", 1), ("a", 2), ("c", 1)}


def test_current_versions_are_chosen_without_a_copy_of_their_text(spark):
    rows = calls(spark, 1, ("a", "L1", "g", None), ("a", "L1", "h", None), ("a", None, "k", None))
    latest = silver.latest_feed_version(rows, "call_id")
    assert "struct(" not in latest._jdf.queryExecution().optimizedPlan().toString()
    assert [r.agent_id for r in latest.collect()] == ["h"]
