"""Jobs over the bundled tables: restarts, replays, equivalences and invariants."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from duesight.plans import analytics, gold, quality, silver
from duesight.sources import store
from duesight.sources.tables import read_feed


@pytest.fixture()
def fresh_workspace(spark):
    """Give one test its own namespace in the shared folder."""
    spark.conf.set(store.NAMESPACE_CONF, uuid.uuid4().hex)
    yield
    spark.conf.unset(store.NAMESPACE_CONF)


def _keys(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_versioned_table_publishes_latest(spark, fresh_workspace):
    t = store.table(spark, "scratch", "t")
    assert not t.exists()
    t.write(spark.createDataFrame([(1,)], "x int"))
    t.write(spark.createDataFrame([(2,), (3,)], "x int"))
    assert sorted(r.x for r in t.read().collect()) == [2, 3]


def test_validation_report_summary_counts_error_rows(spark, sf001):
    report = quality.validation_report(spark, sf001)
    star = report.filter("rule = '*'")
    feeds_files = sum(read_feed(spark, sf001, f).select("source_file").distinct().count() for f in quality.FEEDS)
    assert star.count() == feeds_files
    bad = star.filter(~F.col("valid"))
    assert bad.filter("failed_rows = 0").count() == 0
    assert report.filter(F.size("sample_keys") > 25).count() == 0
    assert report.filter(F.size("sample_keys") != F.least(F.col("failed_rows"), F.lit(25))).count() == 0


def test_mart_principal_equals_silver_principal(spark, sf01):
    s = silver.build_silver(spark, sf01)
    mart = gold.lender_portfolio_summary(s["loans_clean"], s["payments_clean"])
    a = mart.agg(F.sum("total_principal_disbursed")).first()[0]
    b = s["loans_clean"].agg(F.sum("principal_amount")).first()[0]
    assert a == b


def test_worklist_has_one_row_per_agent_and_loan(spark, sf01):
    s = silver.build_silver(spark, sf01)
    agents = spark.read.parquet(os.path.join(sf01, "agents.parquet"))
    w = gold.agent_assigned_loans(s["loans_clean"], s["calls_analyzed"], agents, read_feed(spark, sf01, "crm"))
    assert w.count() == w.select("agent_id", "loan_id").distinct().count()
    assert w.select("loan_id").distinct().count() == s["loans_clean"].count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    feed = read_feed(spark, sf001, "calls")
    a = silver.calls_analyzed(feed)
    b = silver.calls_analyzed(feed.repartition(7, "agent_id"))
    cols = a.columns
    assert _keys(a, *cols) == _keys(b, *cols)


def test_roll_rate_shares_sum_to_100(spark, sf01):
    rr = analytics.bucket_roll_rates(read_feed(spark, sf01, "loans"))
    sums = rr.groupBy("from_month_end", "from_bucket").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 100.0) < 1e-6 for r in sums)
