"""Row rules at their boundaries, on hand-built raw values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from duesight.plans import quality


def broken(spark, schema, rows, rule_or_rules):
    df = spark.createDataFrame(rows, schema)
    rules = rule_or_rules if isinstance(rule_or_rules, list) else [rule_or_rules]
    out = df.select(*[F.coalesce(r.broken, F.lit(False)).alias(f"r{i}") for i, r in enumerate(rules)])
    return [tuple(r) if len(rules) > 1 else r[0] for r in out.collect()]


def test_positive_amounts(spark):
    vals = ["100", " 0.01 ", "0", "-5", "", None, "N/A", "2,50,000", "1e3", "12.5.1"]
    got = broken(spark, "principal_amount string", [(v,) for v in vals], quality.positive_rule("principal_amount"))
    assert got == [False, False, True, True, True, True, True, True, True, True]


def test_interest_rate_range(spark):
    vals = ["0", "100", "100.01", "-0.5", "abc", "", "  ", None, "12.5"]
    got = broken(spark, "interest_rate string", [(v,) for v in vals], quality.interest_rate_rule())
    assert got == [False, False, True, True, True, False, False, False, False]


def test_call_duration_range_uses_either_header(spark):
    rows = [
        ("0", ""), ("7200", ""), ("7201", ""), ("-1", ""), ("328.0", ""), ("", "45"), ("", ""),
        (None, None), ("n/a", "10"), ("", "7201"),
    ]
    df = spark.createDataFrame(rows, "call_duration_sec string, duration_seconds string")
    got = broken(spark, df.schema, rows, quality.duration_rule(df))
    assert got == [False, False, True, True, False, False, True, True, True, True]


def test_disbursement_window(spark):
    vals = ["2010-01-01", "2009-12-31", "2026-03-31", "2026-04-01", "2026-02-30", "not a date", "", None, " 2020-05-05 "]
    got = broken(
        spark, "disbursement_date string", [(v,) for v in vals], quality.disbursement_rules(dt.date(2026, 3, 31))
    )
    assert got == [
        (False, False, False),
        (False, False, True),
        (False, False, False),
        (False, True, False),
        (True, False, False),
        (True, False, False),
        (True, False, False),
        (True, False, False),
        (False, False, False),
    ]


def test_status_domain_and_transcript(spark):
    vals = [" active ", "Written_Off", "npa", "restructured", "", None]
    got = broken(spark, "loan_status string", [(v,) for v in vals], quality.status_domain_rule())
    assert got == [False, False, False, True, True, True]
    rows = [(" completed ", None), ("COMPLETED", "  "), ("COMPLETED", "hello"), ("busy", None), (None, None)]
    got = broken(spark, "call_status string, transcript string", rows, quality.transcript_rule())
    assert got == [True, True, False, False, False]
