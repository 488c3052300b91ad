"""Parsing and business rules on hand-built values, boundaries included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from duesight.functions import (
    aging_bucket,
    blank_as_null,
    call_success,
    days_past_due,
    followup_due,
    is_plain_number,
    npa_flag,
    partial_payment,
    payment_efficiency,
    payment_status,
    to_decimal,
    to_iso_date,
    to_utc_timestamp,
    to_whole,
    utc_date,
    utc_hour,
    within_contact_hours,
)

UTC = dt.timezone.utc


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_blank_and_plain_numbers(spark):
    vals = [None, "", "  ", "\t", "12", " 12.50 ", "-3", "2,50,000", "N/A", "1e5", ".5"]
    assert one_col(spark, vals, blank_as_null) == [None, None, None, None, "12", " 12.50 ", "-3", "2,50,000", "N/A", "1e5", ".5"]
    assert one_col(spark, vals, is_plain_number) == [False, False, False, False, True, True, True, False, False, False, False]


def test_decimal_and_whole(spark):
    vals = ["598000", " 12.345 ", "12.344", "abc", "", None, "-7.5", "99999999999999"]
    assert one_col(spark, vals, to_decimal) == [
        Decimal("598000.00"), Decimal("12.35"), Decimal("12.34"), None, None, None, Decimal("-7.50"), None,
    ]
    assert one_col(spark, ["36", "36.0", "36.5", "-1", "n/a", "", "7201"], to_whole) == [36, 36, None, -1, None, None, 7201]


def test_iso_dates(spark):
    vals = ["2026-03-31", " 2026-02-28 ", "2026-02-30", "15/02/2026", "2026-13-01", "2026", "", None]
    assert one_col(spark, vals, to_iso_date) == [
        dt.date(2026, 3, 31), dt.date(2026, 2, 28), None, None, None, None, None, None,
    ]


def test_timestamps_are_utc_instants(spark):
    vals = [
        "2026-01-01 06:14:17",
        "2026-01-01T06:14:17",
        "2026-01-01T06:14:17Z",
        "2026-01-01T11:44:17+05:30",
        "31/01/2026 10:15",
        "",
        None,
    ]
    got = one_col(spark, vals, to_utc_timestamp)
    expect = dt.datetime(2026, 1, 1, 6, 14, 17)
    assert got[:4] == [expect] * 4
    assert got[4:] == [None, None, None]
    hours = one_col(spark, vals[:4], lambda c: utc_hour(to_utc_timestamp(c)))
    assert hours == [6, 6, 6, 6]
    dates = one_col(spark, ["2026-01-01T23:30:00-01:00"], lambda c: utc_date(to_utc_timestamp(c)))
    assert dates == [dt.date(2026, 1, 2)]


def test_days_past_due_and_buckets(spark):
    rows = [
        ("ACTIVE", dt.date(2026, 3, 31)),
        ("ACTIVE", dt.date(2026, 3, 1)),
        ("ACTIVE", dt.date(2026, 2, 28)),
        ("ACTIVE", dt.date(2025, 12, 31)),
        ("ACTIVE", dt.date(2025, 12, 30)),
        ("CLOSED", dt.date(2025, 1, 1)),
        ("NPA", None),
        (None, dt.date(2026, 4, 10)),
    ]
    df = spark.createDataFrame(rows, "status string, due date")
    out = df.select(
        days_past_due("status", "due", dt.date(2026, 3, 31)).alias("dpd"),
    ).withColumn("bucket", aging_bucket("dpd"))
    got = [(r.dpd, r.bucket) for r in out.collect()]
    assert got == [
        (0, "CURRENT"),
        (30, "1-30 DPD"),
        (31, "31-60 DPD"),
        (90, "61-90 DPD"),
        (91, "NPA"),
        (0, "CURRENT"),
        (0, "CURRENT"),
        (0, "CURRENT"),
    ]
    flags = df.select(npa_flag(days_past_due("status", "due", dt.date(2026, 3, 31)), "status")).collect()
    assert [r[0] for r in flags] == [False, False, False, False, True, False, True, False]


def test_payment_status_words(spark):
    vals = ["success", "Succeeded", "ok", "PAID", "fail", "Error", "failed", "bounce", "return", "NSF",
            "bounced", "pending", "in_process", "reversed", "", None, " paid", "returned"]
    assert one_col(spark, vals, payment_status) == [
        "SUCCESS", "SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "FAILED", "FAILED", "BOUNCED", "BOUNCED",
        "BOUNCED", "BOUNCED", "PENDING", "PENDING", "PENDING", "PENDING", "PENDING", "PENDING", "PENDING",
    ]


def test_partial_and_efficiency(spark):
    df = spark.createDataFrame(
        [(Decimal("50"), Decimal("100")), (Decimal("100"), Decimal("100")), (None, Decimal("100")),
         (Decimal("10"), None), (Decimal("1000"), Decimal("100"))],
        "a decimal(15,2), e decimal(15,2)",
    )
    got = df.select(partial_payment("a", "e"), payment_efficiency("a", "e")).collect()
    assert [tuple(r) for r in got] == [(True, 50.0), (False, 100.0), (True, 0.0), (False, 0.0), (False, 1000.0)]


def test_call_success_and_hours(spark):
    df = spark.createDataFrame(
        [("COMPLETED", 31), ("COMPLETED", 30), (" COMPLETED ", 300), (None, 100), ("BUSY", 100)],
        "s string, d bigint",
    )
    assert [r[0] for r in df.select(call_success("s", "d")).collect()] == [True, False, False, False, False]
    times = [
        dt.datetime(2026, 1, 1, 7, 59, 59, tzinfo=UTC),
        dt.datetime(2026, 1, 1, 8, 0, 0, tzinfo=UTC),
        dt.datetime(2026, 1, 1, 19, 59, 59, tzinfo=UTC),
        dt.datetime(2026, 1, 1, 20, 0, 0, tzinfo=UTC),
        None,
    ]
    assert one_col(spark, times, within_contact_hours, "timestamp") == [False, True, True, False, None]


def test_followup_due(spark):
    as_of = dt.datetime(2026, 3, 31, 23, 59, 59, tzinfo=UTC)
    df = spark.createDataFrame(
        [
            ("ACTIVE", None),
            ("ACTIVE", dt.datetime(2026, 3, 30, 23, 59, 58, tzinfo=UTC)),
            ("ACTIVE", dt.datetime(2026, 3, 30, 23, 59, 59, tzinfo=UTC)),
            ("CLOSED", None),
            (None, None),
        ],
        "s string, t timestamp",
    )
    assert [r[0] for r in df.select(followup_due("s", "t", as_of)).collect()] == [True, True, False, False, False]
