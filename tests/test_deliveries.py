"""Feed files as they are delivered: differing headers, missing columns, repeated runs and broken loads."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from duesight.plans import  quality
from duesight.sources import store
from duesight.sources.feeds import FEEDS
from duesight.sources.tables import read_feed

LOAN = "borrower_id,principal_amount,disbursement_date,loan_status,phone_number"


@pytest.fixture()
def fresh_workspace(spark):
    spark.conf.set(store.NAMESPACE_CONF, uuid.uuid4().hex)
    yield
    spark.conf.unset(store.NAMESPACE_CONF)


def write(folder, name, *lines):
    (folder / name).write_text("\n".join(lines) + "\n")


@pytest.mark.parametrize("feed", list(FEEDS))
def test_rows_without_a_required_column_all_fail(spark, sf001, feed):
    rows = read_feed(spark, sf001, feed).limit(20)
    for column in FEEDS[feed].required_ingest:
        hits = quality.rule_hits(spark, sf001, feed, df=rows.drop(column))
        failing = hits.filter(F.exists("hits", lambda h: h["rule"] == f"required:{column}"))
        assert failing.count() == 20, column


def test_reports_name_each_rule(spark, sf001):
    rules = {r.rule for r in quality.validation_report(spark, sf001).select("rule").distinct().collect()}
    assert {"*", "required:borrower_id", "positive:principal_amount", "date:too_old", "unique_key"} <= rules
    entries = quality.ingestion_log_entries(spark, sf001)
    log = store.workspace(spark, store.source_tag(sf001), "ingestion_log", "all_feeds")
    assert spark.read.parquet(log).count() >= entries.count() > 0
    assert entries.filter("error_msg like '%positive:amount%'").count() > 0
