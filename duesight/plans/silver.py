"""Silver tables: the current, typed version of every loan, call, payment and message.

Each builder takes the raw feed (text as received, several versions per key,
replays included) and returns one row per key with parsed fields and the
derived business facts. Blank text (NULL, '' or white space) is NULL from
here on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from duesight.functions import (
    aging_bucket,
    blank_as_null,
    call_success,
    days_past_due,
    npa_flag,
    partial_payment,
    payment_efficiency,
    payment_status,
    to_decimal,
    to_iso_date,
    to_utc_timestamp,
    to_whole,
    utc_hour,
    within_contact_hours,
)
from duesight.operators.latest import latest_version
from duesight.operators.numbering import sequence_within
from duesight.sources import store
from duesight.sources.tables import read_feed

# Business clock of the bundled feeds: the last second of the first quarter of 2026.
DEFAULT_AS_OF = dt.datetime(2026, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
DEFAULT_AS_OF_DATE = DEFAULT_AS_OF.date()

# Version order of feed rows: the load stamp, then the source's change time.
VERSION_ORDER = ("_etl_loaded_at", "updated_at")

LOANS_COLUMNS = [
    "loan_id", "borrower_id", "lender_id", "principal_amount", "emi_amount", "tenure_months",
    "loan_status", "due_date", "disbursement_date", "total_paid", "dpd_days",
    "loan_aging_bucket", "npa_flag", "overdue_amount", "_etl_loaded_at",
]
CALLS_COLUMNS = [
    "call_id", "loan_id", "agent_id", "call_start_time", "call_duration_sec", "call_status",
    "transcript", "call_success_flag", "call_hour", "is_within_hours", "contact_attempt_seq",
    "_etl_loaded_at",
]
PAYMENTS_COLUMNS = [
    "payment_id", "loan_id", "customer_id", "amount", "emi_amount", "payment_date",
    "payment_status", "bounce_flag", "partial_pay_flag", "collection_efficiency", "_etl_loaded_at",
]
MESSAGES_COLUMNS = [
    "message_id", "customer_id", "channel", "sent_time", "delivery_status", "message_body",
    "sent_hour", "within_business_hours", "_etl_loaded_at",
]


# Free-text columns left out of the version tie-break: they are the widest
# columns of their feeds, and reading them for every query that needs only
# the current version's short fields would defeat column pruning.
FREE_TEXT = ("transcript", "address", "notes")


def short_text(df: DataFrame) -> list[str]:
    """The names of the short text fields from left to right."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in FREE_TEXT]


def row_text(df: DataFrame) -> Column:
    """The row's short text fields from left to right: the last tie-break between versions sharing both stamps.

    The first field that differs decides, and no value is the lowest. So the
    chosen version does not depend on partitioning and file order.
    """
    return F.struct(*short_text(df))


def latest_feed_version(feed: DataFrame, key: str, free_text: tuple[str, ...] = ()) -> DataFrame:
    """The current version of each key of a feed.

    ``free_text`` names wide columns that the caller outputs; they break the
    ties that remain after every short field. The order is that of ``row_text``, by
    its fields: a struct of them would be sorted and shuffled as a second copy.
    """
    extra = [c for c in free_text if c in feed.columns]
    return latest_version(feed, [key], [*VERSION_ORDER, *short_text(feed), *extra])


def _present(df: DataFrame, name: str):
    """The column if the feed has it, else a typed NULL (feeds may omit optional fields)."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def loan_fields(
    feed: DataFrame, as_of_date: dt.date | Column = DEFAULT_AS_OF_DATE, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Parse loan versions and derive delinquency; one output row per input row.

    ``keep`` names further input columns to carry through unchanged.
    """

    def money(c: str):
        return F.coalesce(to_decimal(_present(feed, c)), F.lit(0).cast("decimal(15,2)"))

    status = F.upper(blank_as_null("loan_status"))
    due = F.coalesce(to_iso_date(_present(feed, "due_date")), to_iso_date(_present(feed, "next_due_date")))
    paid_txt = blank_as_null(_present(feed, "total_paid"))
    total_paid = F.when(
        paid_txt.isNotNull(), F.coalesce(to_decimal(paid_txt), F.lit(0).cast("decimal(15,2)"))
    )
    out = feed.select(
        F.col("loan_id"),
        blank_as_null("borrower_id").alias("borrower_id"),
        blank_as_null(_present(feed, "lender_id")).alias("lender_id"),
        money("principal_amount").alias("principal_amount"),
        money("emi_amount").alias("emi_amount"),
        F.coalesce(to_whole(_present(feed, "tenure_months")).try_cast("int"), F.lit(12)).alias("tenure_months"),
        status.alias("loan_status"),
        due.alias("due_date"),
        to_iso_date(_present(feed, "disbursement_date")).alias("disbursement_date"),
        total_paid.alias("total_paid"),
        F.col("_etl_loaded_at"),
        *[F.col(c) for c in keep],
    )
    dpd = days_past_due("loan_status", "due_date", as_of_date)
    return (
        out.withColumn("dpd_days", dpd)
        .withColumn("loan_aging_bucket", aging_bucket("dpd_days"))
        .withColumn("npa_flag", npa_flag("dpd_days", "loan_status"))
        .withColumn(
            "overdue_amount",
            # NULL when the difference exceeds the type, so one extreme row cannot stop the job.
            (F.col("principal_amount") - F.coalesce("total_paid", F.lit(0))).try_cast("decimal(15,2)"),
        )
        .select(*LOANS_COLUMNS, *keep)
    )


def loans_clean(loan_feed: DataFrame, as_of_date: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Latest version of each loan with parsed fields, DPD, bucket, NPA flag and overdue amount."""
    latest = latest_feed_version(loan_feed, "loan_id")
    return loan_fields(latest, as_of_date)


def call_duration(feed: DataFrame):
    """First of the two duration fields holding a non-negative whole number, else 0."""
    cands = [to_whole(_present(feed, c)) for c in ("call_duration_sec", "duration_seconds")]
    chosen = [F.when(c >= 0, c) for c in cands]
    return F.coalesce(*chosen, F.lit(0).cast("bigint"))


def call_fields(feed: DataFrame) -> DataFrame:
    """Parse call versions; one output row per input row (no attempt number)."""
    start = to_utc_timestamp(_present(feed, "call_start_time"))
    return (
        feed.select(
            F.col("call_id"),
            blank_as_null("loan_id").alias("loan_id"),
            blank_as_null("agent_id").alias("agent_id"),
            start.alias("call_start_time"),
            call_duration(feed).alias("call_duration_sec"),
            F.upper(blank_as_null("call_status")).alias("call_status"),
            blank_as_null(_present(feed, "transcript")).alias("transcript"),
            F.col("_etl_loaded_at"),
        )
        .withColumn("call_success_flag", call_success("call_status", "call_duration_sec"))
        .withColumn("call_hour", utc_hour("call_start_time"))
        .withColumn("is_within_hours", within_contact_hours("call_start_time"))
    )


def number_attempts(
    calls: DataFrame, hot_rows: int | None = None, versions: DataFrame | None = None, ranged: bool = False
) -> DataFrame:
    """Number each loan's calls from 1 by start time (NULL starts last), ties by call id.

    Calls without a loan id form one group. Hot groups are numbered in hourly
    slices so that no single task sorts them whole. ``versions`` are the call
    versions that ``calls`` was chosen from; counting them is cheaper than
    choosing twice. With ``ranged`` tasks hold ranges of loans.
    """
    order = [F.col("call_start_time").asc_nulls_last(), F.col("call_id").asc()]
    hour_slot = F.coalesce(
        F.floor(F.unix_seconds("call_start_time") / 3600), F.lit(2**62).cast("bigint")
    )
    kwargs = {} if hot_rows is None else {"hot_rows": hot_rows}
    counted = None if versions is None else versions.select(blank_as_null("loan_id").alias("loan_id"))
    return sequence_within(calls, "loan_id", order, hour_slot, "contact_attempt_seq", counted=counted, ranged=ranged, **kwargs)


def calls_analyzed(call_feed: DataFrame, hot_rows: int | None = None, ranged: bool = False) -> DataFrame:
    """Latest version of each call, parsed, with success, contact-hour check and attempt number.

    With ``ranged`` tasks hold ranges of loans, as the published table's files do.
    """
    latest = latest_feed_version(call_feed, "call_id", free_text=("transcript",))
    return number_attempts(call_fields(latest), hot_rows, call_feed, ranged).select(*CALLS_COLUMNS)


def payment_fields(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse payment versions (no EMI yet); one output row per input row.

    ``keep`` names further raw columns of the same version to carry along.
    """
    return feed.select(
        F.col("payment_id"),
        blank_as_null("loan_id").alias("loan_id"),
        blank_as_null(_present(feed, "customer_id")).alias("customer_id"),
        to_decimal(_present(feed, "amount")).alias("amount"),
        to_iso_date(_present(feed, "payment_date")).alias("payment_date"),
        payment_status(_present(feed, "payment_status")).alias("payment_status"),
        F.col("_etl_loaded_at"),
        *[_present(feed, c).alias(c) for c in keep],
    )


def with_instalment(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Attach the loan's EMI and the measures that depend on it; orphan payments stay."""
    emi = loans.select("loan_id", F.col("emi_amount"))
    return (
        payments.join(emi, "loan_id", "left")
        .withColumn("bounce_flag", F.col("payment_status") == F.lit("BOUNCED"))
        .withColumn("partial_pay_flag", partial_payment("amount", "emi_amount"))
        .withColumn("collection_efficiency", payment_efficiency("amount", "emi_amount"))
    )


def payments_clean(payment_feed: DataFrame, loans: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Latest version of each payment with amount, date, EMI, status and payment measures."""
    latest = latest_feed_version(payment_feed, "payment_id")
    return with_instalment(payment_fields(latest, keep), loans).select(*PAYMENTS_COLUMNS, *keep)


def message_fields(feed: DataFrame) -> DataFrame:
    """Parse message versions; one output row per input row."""
    sent = to_utc_timestamp(_present(feed, "sent_time"))
    status = F.coalesce(
        blank_as_null(_present(feed, "delivery_status")),
        blank_as_null(_present(feed, "status")),
        F.lit("UNKNOWN"),
    )
    body = F.coalesce(
        blank_as_null(_present(feed, "message_body")), blank_as_null(_present(feed, "message_text"))
    )
    return feed.select(
        F.col("message_id"),
        blank_as_null(_present(feed, "customer_id")).alias("customer_id"),
        F.upper(blank_as_null(_present(feed, "channel"))).alias("channel"),
        sent.alias("sent_time"),
        F.upper(status).alias("delivery_status"),
        body.alias("message_body"),
        utc_hour(sent).alias("sent_hour"),
        within_contact_hours(sent).alias("within_business_hours"),
        F.col("_etl_loaded_at"),
    )


def messages_clean(message_feed: DataFrame) -> DataFrame:
    """Latest version of each message with channel, send time, delivery status and body."""
    latest = latest_feed_version(message_feed, "message_id")
    return message_fields(latest).select(*MESSAGES_COLUMNS)


# Sort keys that cluster each silver table on disk, so key and date ranges skip files.
SILVER_LAYOUT = {
    "loans_clean": ["loan_id"],
    "calls_analyzed": ["loan_id", "call_start_time"],
    "payments_clean": ["loan_id", "payment_date", "payment_id"],
    "messages_clean": ["customer_id", "sent_time", "message_id"],
}


def clustered(df: DataFrame, name: str, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort a silver table by its layout keys before writing.

    Each output file then covers a narrow, disjoint key range, and Parquet
    min/max statistics let readers skip files for key and date filters. Without
    ``partitions``, Spark sizes the ranges by volume, so that each is sorted in memory.
    """
    keys = SILVER_LAYOUT[name]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def silver_table(spark: SparkSession, tables_dir: str, name: str) -> store.VersionedTable:
    """Where a silver table of the feeds in ``tables_dir`` is published."""
    return store.table(spark, store.source_tag(tables_dir), "silver", name)


def publish_silver(
    spark: SparkSession, tables_dir: str, name: str, df: DataFrame, run_at: dt.datetime | None = None, ranged: bool = False
) -> DataFrame:
    """Write a silver table (clustered, stamped with the run time) and return it read back.

    ``ranged`` says that each task of ``df`` already holds a range of the layout keys.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    stamped = df.withColumn("_silver_updated_at", F.lit(run_at))
    stamped = stamped.sortWithinPartitions(*SILVER_LAYOUT[name]) if ranged else clustered(stamped, name)
    return silver_table(spark, tables_dir, name).write_and_read(stamped)


def publish_calls(spark: SparkSession, tables_dir: str, call_feed: DataFrame) -> DataFrame:
    """Choose, number and publish silver calls; numbering and clustering share one shuffle."""
    return publish_silver(spark, tables_dir, "calls_analyzed", calls_analyzed(call_feed, ranged=True), ranged=True)


def current_calls(call_feed: DataFrame) -> DataFrame:
    """Latest version of each call, parsed, without attempt numbers.

    What the marts and analyses need: numbering costs a shuffle of its own
    and carries the transcript, so only silver itself computes it.
    """
    return call_fields(latest_feed_version(call_feed, "call_id")).drop("transcript")


def build_silver(
    spark: SparkSession,
    tables_dir: str,
    as_of_date: dt.date = DEFAULT_AS_OF_DATE,
    lean: bool = True,
) -> dict[str, DataFrame]:
    """Silver frames for the four feeds (lazy, not written).

    With ``lean`` (the default for marts and analyses) calls come without
    attempt numbers and transcripts; the silver jobs pass ``lean=False``.
    """
    loans = loans_clean(read_feed(spark, tables_dir, "loans"), as_of_date)
    calls_feed = read_feed(spark, tables_dir, "calls")
    return {
        "loans_clean": loans,
        "calls_analyzed": current_calls(calls_feed) if lean else calls_analyzed(calls_feed),
        "payments_clean": payments_clean(read_feed(spark, tables_dir, "payments"), loans),
        "messages_clean": messages_clean(read_feed(spark, tables_dir, "messages")),
    }


def mart_inputs(
    spark: SparkSession, tables_dir: str, as_of_date: dt.date = DEFAULT_AS_OF_DATE, frames: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Silver loans, calls and payments as ``build_silver`` gives them, computed once and stored.

    For jobs that read them several times: choosing the current versions of a
    feed moves all its text, the stored frames hold only what marts need. ``frames``
    may give silver frames that are already built.
    """

    def stored(name: str, df: DataFrame) -> DataFrame:
        return store.table(spark, store.source_tag(tables_dir), "mart_inputs", name).write_and_read(df)

    if frames is not None:
        return {name: stored(name, frames[name]) for name in ("loans_clean", "calls_analyzed", "payments_clean")}
    loans = stored("loans_clean", loans_clean(read_feed(spark, tables_dir, "loans"), as_of_date))
    return {
        "loans_clean": loans,
        "calls_analyzed": stored("calls_analyzed", current_calls(read_feed(spark, tables_dir, "calls"))),
        "payments_clean": stored("payments_clean", payments_clean(read_feed(spark, tables_dir, "payments"), loans)),
    }


# ---- jobs: read the feed tables, write silver, return the published rows ----


def loans_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver loans from the loan feed and publish it."""
    df = loans_clean(read_feed(spark, tables_dir, "loans"))
    return publish_silver(spark, tables_dir, "loans_clean", df).select(*LOANS_COLUMNS)


def calls_analyzed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver calls from the call feed and publish it."""
    return publish_calls(spark, tables_dir, read_feed(spark, tables_dir, "calls")).select(*CALLS_COLUMNS)


def payments_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver loans, then silver payments (which need each loan's EMI), and publish both."""
    loans = publish_silver(spark, tables_dir, "loans_clean", loans_clean(read_feed(spark, tables_dir, "loans")))
    df = payments_clean(read_feed(spark, tables_dir, "payments"), loans)
    return publish_silver(spark, tables_dir, "payments_clean", df).select(*PAYMENTS_COLUMNS)


def messages_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver messages from the message feed and publish it."""
    df = messages_clean(read_feed(spark, tables_dir, "messages"))
    return publish_silver(spark, tables_dir, "messages_clean", df).select(*MESSAGES_COLUMNS)


def clustered_silver_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all four silver tables clustered by their sort keys; one row per table with its rows."""
    loans = publish_silver(spark, tables_dir, "loans_clean", loans_clean(read_feed(spark, tables_dir, "loans")))
    tables = {
        "loans_clean": loans,
        "calls_analyzed": publish_calls(spark, tables_dir, read_feed(spark, tables_dir, "calls")),
        # The published loans give the instalments; they are not chosen from the feed again.
        "payments_clean": publish_silver(spark, tables_dir, "payments_clean", payments_clean(read_feed(spark, tables_dir, "payments"), loans)),
        "messages_clean": publish_silver(spark, tables_dir, "messages_clean", messages_clean(read_feed(spark, tables_dir, "messages"))),
    }
    rows = []
    for name, published in tables.items():
        rows.append(
            published.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(SILVER_LAYOUT[name])).alias("sort_keys"),
                "row_count",
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
