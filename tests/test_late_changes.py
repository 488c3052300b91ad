"""Loan versions over time, and changes that arrive after the refresh has moved on."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from duesight.plans import history, silver
from duesight.sources import store
from duesight.sources.tables import read_feed


@pytest.fixture()
def fresh_workspace(spark):
    spark.conf.set(store.NAMESPACE_CONF, uuid.uuid4().hex)
    yield
    spark.conf.unset(store.NAMESPACE_CONF)


def rows(df, columns=None):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def utc(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_equal_stamps_are_decided_by_the_first_differing_field(spark):
    schema = "loan_id string, borrower_id string, loan_status string, updated_at timestamp, _etl_loaded_at timestamp, source_file string"
    feed = spark.createDataFrame([
        ("L1", None, "z", utc(1), utc(2), "f"), ("L1", "", "a", utc(1), utc(2), "f"),  # no value is lower than ''
        ("L2", "b", "a", utc(1), utc(2), "f"), ("L2", "ab", "z", utc(1), utc(2), "f"),  # as text, 'b' is above 'ab'
        ("L3", "x", "a", utc(1), utc(2), "f"), ("L3", "a", "b", utc(1), utc(3), "f"),  # a later load comes first
    ], schema)
    found = {r.loan_id: r.loan_status for r in silver.latest_feed_version(feed, "loan_id").collect()}
    assert found == {"L1": "a", "L2": "a", "L3": "b"}


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_history_gives_silver_loans_of_any_past_time(spark, request, table):
    feed = read_feed(spark, request.getfixturevalue(table), "loans")
    periods = store.table(spark, "scratch", f"history_{table}").write_and_read(history.loan_history(feed))
    columns = ["loan_id", *history.TRACKED]
    for time in (dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), utc(9, 7), utc(31), dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)):
        expected = silver.loans_clean(feed.filter(F.col("_etl_loaded_at") <= F.lit(time)))
        assert rows(history.loans_at(periods, time), columns) == rows(expected, columns)
    repeated = periods.groupBy("loan_id", *history.TRACKED, "valid_from").count().filter("count > 1")
    assert repeated.isEmpty() and rows(history.loan_history(feed.unionByName(feed))) == rows(periods)


def test_a_value_that_returns_starts_a_new_period(spark):
    schema = "loan_id string, borrower_id string, loan_status string, total_paid string, updated_at timestamp, _etl_loaded_at timestamp"
    feed = [("L1", "C1", status, None, utc(day), utc(day)) for day, status in enumerate(["active", "Active", "npa", "active"], 1)]
    found = history.loan_history(spark.createDataFrame(feed, schema)).orderBy("valid_from").collect()
    days = [(r.loan_status, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in found]
    assert days == [("ACTIVE", 1, 3, False), ("NPA", 3, 4, False), ("ACTIVE", 4, None, True)]
