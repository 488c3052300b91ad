"""Operators against brute-force versions on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from duesight.operators.latest import latest_version
from duesight.operators.numbering import sequence_within
from duesight.operators.rules import ERROR, Rule, flag_rows, repeated_key_flag

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)


def test_latest_version_prefers_greatest_order_and_handles_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, 5, "x"), ("a", 2, 1, "y"), ("a", 2, 3, "z"), ("b", None, 1, "n"), ("b", 1, None, "m")],
        "k string, load int, upd int, v string",
    )
    got = {r.k: r.v for r in latest_version(df, ["k"], ["load", "upd"]).collect()}
    assert got == {"a": "z", "b": "m"}


def test_sequence_within_matches_plain_row_number_with_hot_groups(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        g = rnd.choice(["hot", "hot", "hot", None, None, "a", "b", "c"])
        t = None if rnd.random() < 0.1 else T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 30))
        rows.append((f"id{i:04d}", g, t))
    df = spark.createDataFrame(rows, "id string, g string, t timestamp")
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    bucket = F.coalesce(F.floor(F.unix_seconds("t") / 3600), F.lit(2**62).cast("bigint"))
    got = sequence_within(df, "g", order, bucket, "n", hot_rows=20)
    expect = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("id", "n").collect())) == sorted(map(tuple, expect.select("id", "n").collect()))


def _utc(t):
    """Collected time stamps are naive UTC (the session zone); compare as aware."""
    return None if t is None else t.replace(tzinfo=UTC)


def _feed(spark, rows):
    return spark.createDataFrame(
        [(i, b, u, T0 + dt.timedelta(hours=b)) for i, b, u in rows],
        "id string, batch_id bigint, updated_at timestamp, _etl_loaded_at timestamp",
    )


def _random_rows(seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(60):
        b = rnd.randint(1, 12)
        # late rows: change time earlier than their batch; ties on purpose
        u = T0 + dt.timedelta(hours=b - rnd.choice([0, 0, 1, 3, 6]), minutes=rnd.choice([0, 0, 10]))
        rows.append((f"r{i}", b, u))
    return rows


def test_flag_rows_and_repeated_keys(spark):
    df = spark.createDataFrame(
        [("f1", "a", None), ("f1", "a", "x"), ("f1", "", "y"), ("f1", "", "y"), ("f2", "a", "z")],
        "source_file string, key string, v string",
    )
    keyed = df.withColumn("_k", F.when(F.col("key") != "", F.col("key")))
    flagged = repeated_key_flag(keyed, ["source_file"], "_k", "dup")
    rules = [Rule("required:v", ERROR, F.col("v").isNull()), Rule("unique_key", ERROR, F.col("dup"))]
    out = flag_rows(flagged, rules, ["source_file", "key"])
    got = sorted((r.source_file, r.key, r.rule) for r in out.collect())
    assert got == [("f1", "a", "required:v"), ("f1", "a", "unique_key"), ("f1", "a", "unique_key")]


def test_contact_effectiveness_matches_brute_force(spark):
    import datetime as _dt

    from duesight.plans.analytics import agent_contact_effectiveness

    rnd = random.Random(11)
    calls, pays = [], []
    for i in range(150):
        start = T0 + dt.timedelta(days=rnd.randint(0, 40), hours=rnd.randint(0, 23))
        calls.append((f"c{i}", rnd.choice(["A1", "A2", None]), rnd.choice(["L1", "L2", "L3", None]), start))
    for i in range(60):
        day = (T0 + dt.timedelta(days=rnd.randint(0, 45))).date()
        pays.append((rnd.choice(["L1", "L2", "L3", None]), day, rnd.choice(["SUCCESS", "FAILED", "SUCCESS"])))
    cdf = spark.createDataFrame(calls, "call_id string, agent_id string, loan_id string, call_start_time timestamp")
    pdf = spark.createDataFrame(pays, "loan_id string, payment_date date, payment_status string")
    got = {
        (r.agent_id, r.week_start): (r.calls, r.followed_by_payment)
        for r in agent_contact_effectiveness(cdf, pdf).collect()
    }
    expect: dict = {}
    for _, agent, loan, start in calls:
        if agent is None or loan is None:
            continue
        d = start.astimezone(UTC).date()
        week = d - _dt.timedelta(days=d.weekday())
        hit = any(p[0] == loan and p[2] == "SUCCESS" and d <= p[1] <= d + _dt.timedelta(days=3) for p in pays)
        n, f = expect.get((agent, week), (0, 0))
        expect[(agent, week)] = (n + 1, f + int(hit))
    assert got == expect
