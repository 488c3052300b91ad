"""Declarative feed specifications.

A feed is described by data, not code: its table, key, header aliases, the
columns required at ingest and at change extract, and the landing columns.
Adding a source means adding a ``FeedSpec`` (and, if it needs them, extra
``Rule`` objects); the common load, validate, upsert and log path is reused.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.functions import is_blank


@dataclass(frozen=True)
class FeedSpec:
    name: str
    table: str
    key: str
    landing_columns: tuple[str, ...]
    required_ingest: tuple[str, ...]
    required_extract: tuple[str, ...] = ()
    # canonical column -> header variants, in order of preference after the canonical name
    aliases: dict[str, tuple[str, ...]] = field(default_factory=dict)
    # columns that order versions of a key within one file (greatest wins)
    version_order: tuple[str, ...] = ("updated_at",)
    # column that orders the loads of the feed (a file's load time)
    load_time: str = "_etl_loaded_at"
    # numeric text columns whose values must convert to a number
    numeric_columns: tuple[str, ...] = ()


LOANS = FeedSpec(
    name="loans",
    table="loan_feed",
    key="loan_id",
    landing_columns=(
        "loan_id", "borrower_id", "lender_id", "principal_amount", "emi_amount", "tenure_months",
        "interest_rate", "loan_status", "due_date", "next_due_date", "disbursement_date",
        "total_paid", "phone_number", "source_file",
    ),
    required_ingest=("loan_id", "borrower_id", "principal_amount", "disbursement_date"),
    required_extract=("loan_id", "borrower_id", "principal_amount", "updated_at"),
    aliases={
        "loan_id": ("LoanID", "loanid"),
        "borrower_id": ("BorrowerID", "CustomerID", "customer_id"),
        "principal_amount": ("Amt", "Principal", "loan_amount"),
        "disbursement_date": ("DisbursementDate",),
        "loan_status": ("LoanStatus",),
    },
    numeric_columns=("principal_amount", "emi_amount", "total_paid", "interest_rate", "tenure_months"),
)

PAYMENTS = FeedSpec(
    name="payments",
    table="payment_feed",
    key="payment_id",
    landing_columns=(
        "payment_id", "loan_id", "customer_id", "amount", "payment_date", "payment_method",
        "transaction_id", "payment_status", "gateway_status", "status", "source_file",
    ),
    required_ingest=("payment_id", "loan_id", "amount", "payment_date", "status"),
    required_extract=("payment_id", "loan_id", "amount", "payment_date", "updated_at"),
    numeric_columns=("amount",),
)

CALLS = FeedSpec(
    name="calls",
    table="call_feed",
    key="call_id",
    landing_columns=(
        "call_id", "loan_id", "customer_id", "agent_id", "call_start_time", "call_end_time",
        "call_duration_sec", "call_status", "transcript", "phone_number", "call_direction",
        "source_file",
    ),
    required_ingest=("call_id", "loan_id", "agent_id", "call_start_time"),
    required_extract=("call_id", "loan_id", "agent_id", "call_start_time", "updated_at"),
    aliases={
        "call_id": ("CallID",),
        "loan_id": ("LoanID",),
        "agent_id": ("AgentID",),
        "call_duration_sec": ("duration_seconds",),
    },
    numeric_columns=("call_duration_sec", "duration_seconds"),
)

MESSAGES = FeedSpec(
    name="messages",
    table="message_feed",
    key="message_id",
    landing_columns=(
        "message_id", "customer_id", "loan_id", "channel", "message_body", "sent_time",
        "delivered_time", "read_time", "status", "delivery_status", "source_file",
    ),
    required_ingest=("message_id", "customer_id", "channel", "sent_time", "status"),
    required_extract=("message_id", "customer_id", "message_type", "sent_at", "updated_at"),
    aliases={"message_body": ("message_text",)},
)

CRM = FeedSpec(
    name="crm",
    table="crm_feed",
    key="customer_id",
    landing_columns=(
        "customer_id", "crm_id", "name", "phone_number", "email", "address", "risk_category",
        "interaction_type", "notes", "source_file", "last_updated",
    ),
    required_ingest=("customer_id", "name", "phone_number"),
    required_extract=("crm_id", "customer_id", "interaction_type", "updated_at"),
)

TTS = FeedSpec(
    name="tts",
    table="tts_feed",
    key="tts_id",
    landing_columns=(
        "tts_id", "customer_id", "message_text", "language", "delivery_time", "status", "source_file",
    ),
    required_ingest=("tts_id", "customer_id", "delivery_time", "status"),
    version_order=("ingested_at",),
    load_time="ingested_at",
)

FEEDS: dict[str, FeedSpec] = {s.name: s for s in (LOANS, PAYMENTS, CALLS, MESSAGES, CRM, TTS)}


def merge_aliases(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rename header variants to canonical names; when several are present the
    first non-blank one (canonical name first) supplies the value."""
    out = df
    for canonical, variants in spec.aliases.items():
        present = [c for c in (canonical, *variants) if c in out.columns]
        if not present:
            continue
        value = F.col(present[-1])
        for c in reversed(present[:-1]):
            value = F.when(~is_blank(c), F.col(c)).otherwise(value)
        out = out.withColumn(canonical, value).drop(*[c for c in present if c != canonical])
    return out


def landing_view(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """The feed's landing columns as text, absent ones as NULL."""
    cols = []
    for c in spec.landing_columns:
        if c in df.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return df.select(*cols)
