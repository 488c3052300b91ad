"""How likely each open loan is to see a successful payment in the coming month.

A logistic regression learns from the month before the cut-off: what was known
about each loan at that month's start, and whether a payment followed. The same
facts at the cut-off give the scores. Only rows loaded by the cut-off are used.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesight.functions import utc_date
from duesight.plans.silver import current_calls, loans_clean, messages_clean, payments_clean
from duesight.sources import store
from duesight.sources.tables import read_feed

CUT_OFF = dt.datetime(2026, 2, 28, 23, 59, 59, tzinfo=dt.timezone.utc)
RECENT_DAYS = 30
FACTS = (
    "overdue", "days_overdue", "month_overdue", "non_performing", "paid_before", "payments", "failed_payments",
    "days_since_payment", "instalment", "share_paid", "calls", "answered_calls", "messages_read",
)
SCORE_BINS = 10_000


def month_end_before(time: dt.datetime) -> dt.datetime:
    """The last second of the month before that of ``time``."""
    return time.replace(day=1, hour=23, minute=59, second=59, microsecond=0) - dt.timedelta(days=1)


def month_after(time: dt.datetime) -> tuple[dt.date, dt.date]:
    """First and last day of the month that follows ``time``, itself at the end of a month."""
    first = time.date() + dt.timedelta(days=1)
    return first, first.replace(day=calendar.monthrange(first.year, first.month)[1])


def loan_facts(feeds: dict[str, DataFrame], time: dt.datetime) -> DataFrame:
    """What was known at ``time`` about every loan then open; each feed is reduced per loan before it is joined."""
    day = F.lit(time.date())
    known = {name: feed.filter(F.col("_etl_loaded_at") <= F.lit(time)) for name, feed in feeds.items()}
    loans = loans_clean(known["loans"], time.date())
    recent = lambda date: (date <= day) & (date > F.date_sub(day, RECENT_DAYS))
    success = F.col("payment_status") == "SUCCESS"
    paid = payments_clean(known["payments"], loans).filter(F.col("payment_date") <= day).groupBy("loan_id").agg(
        F.count_if(success & recent(F.col("payment_date"))).alias("payments"),
        F.count_if(~success & recent(F.col("payment_date"))).alias("failed_payments"),
        F.datediff(day, F.max(F.when(success, F.col("payment_date")))).alias("days_since_payment"),
    )
    started = utc_date("call_start_time")
    called = current_calls(known["calls"]).filter(recent(started)).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("call_success_flag").alias("answered_calls")
    )
    read = messages_clean(known["messages"]).filter(recent(utc_date("sent_time")) & (F.col("delivery_status") == "READ"))
    read = read.groupBy(F.col("customer_id").alias("borrower_id")).agg(F.count(F.lit(1)).alias("messages_read"))

    open_loans = loans.filter(F.coalesce(F.col("loan_status") != "CLOSED", F.lit(True)))
    facts = open_loans.join(paid, "loan_id", "left").join(called, "loan_id", "left").join(read, "borrower_id", "left")
    log = lambda column: F.log1p(F.greatest(F.coalesce(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0)))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return facts.select(
        "loan_id",
        flag(F.col("dpd_days") > 0).alias("overdue"), log("dpd_days").alias("days_overdue"),
        flag(F.col("dpd_days") > 30).alias("month_overdue"), flag("npa_flag").alias("non_performing"),
        flag(F.col("days_since_payment").isNotNull()).alias("paid_before"),
        *(log(c).alias(c) for c in ("payments", "failed_payments", "days_since_payment")), log("emi_amount").alias("instalment"),
        F.coalesce(F.try_divide(F.col("total_paid").cast("double"), F.col("principal_amount").cast("double")), F.lit(0.0)).alias("share_paid"),
        *(log(c).alias(c) for c in ("calls", "answered_calls", "messages_read")),
    )


def with_outcome(facts: DataFrame, payments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Add ``paid``: a successful payment on the loan is dated from ``first`` to ``last``."""
    dated = payments.filter((F.col("payment_status") == "SUCCESS") & F.col("payment_date").between(F.lit(first), F.lit(last)))
    paid = dated.select("loan_id").distinct().withColumn("paid", F.lit(True))
    return facts.join(paid, "loan_id", "left").withColumn("paid", F.coalesce("paid", F.lit(False)))


def train(examples: DataFrame) -> PipelineModel:
    """Learn from loans with their facts and outcome."""
    stages = [
        VectorAssembler(inputCols=list(FACTS), outputCol="facts"),
        StandardScaler(inputCol="facts", outputCol="scaled", withMean=True),
        LogisticRegression(featuresCol="scaled", labelCol="label", regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(examples.withColumn("label", F.col("paid").cast("double")))


def right_order_share(scored: DataFrame) -> DataFrame:
    """Of all pairs of a paid and an unpaid loan, the share in which the paid one scores higher (ties count half).

    Scores are compared to four places, so the final window sees at most 10,001 rows.
    """
    bins = scored.groupBy(F.floor(F.col("score") * SCORE_BINS).alias("bin")).agg(
        F.count_if("paid").alias("paid"), F.count_if(~F.col("paid")).alias("unpaid")
    )
    lower = F.coalesce(F.sum("unpaid").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = bins.withColumn("won", F.col("paid") * (lower + F.col("unpaid") / 2))
    pairs = F.sum("paid").cast("double") * F.sum("unpaid")
    return won.agg(F.sum(F.col("paid") + F.col("unpaid")).alias("loans"), F.sum("paid").alias("paid"), F.try_divide(F.sum("won"), pairs).alias("right_order"))


def score_loans(feeds: dict[str, DataFrame], cut_off: dt.datetime, model_path: str) -> DataFrame:
    """Scores of the loans open at ``cut_off``; the model is stored at ``model_path``.

    Without any earlier example every loan scores one half.
    """
    known = {name: feed.filter(F.col("_etl_loaded_at") <= F.lit(cut_off)) for name, feed in feeds.items()}
    start = month_end_before(cut_off)
    outcomes = payments_clean(known["payments"], loans_clean(known["loans"], cut_off.date()))
    examples = with_outcome(loan_facts(known, start), outcomes, *month_after(start))
    examples = store.VersionedTable(feeds["loans"].sparkSession, f"{model_path}-examples").write_and_read(examples)
    now = loan_facts(known, cut_off)
    if examples.select("paid").distinct().count() < 2:
        return now.select("loan_id", F.lit(0.5).alias("score"))
    model = train(examples)
    model.save(model_path)
    return model.transform(now).select("loan_id", vector_to_array("probability")[1].alias("score"))


def payment_likelihood(spark: SparkSession, tables_dir: str, cut_off: dt.datetime = CUT_OFF) -> DataFrame:
    """Score every open loan, store the model and report how well its order fits what was paid afterwards."""
    source = store.source_tag(tables_dir)
    feeds = {name: read_feed(spark, tables_dir, name) for name in ("loans", "payments", "calls", "messages")}
    scores = score_loans(feeds, cut_off, store.workspace(spark, source, "models", "payment_likelihood", store.new_version_name()))
    later = payments_clean(feeds["payments"], loans_clean(feeds["loans"]))
    scored = store.table(spark, source, "gold", "payment_likelihood").write_and_read(with_outcome(scores, later, *month_after(cut_off)))
    store.table(spark, source, "reports", "payment_likelihood").write(right_order_share(scored))
    return scored.select("loan_id", "score", "paid")
