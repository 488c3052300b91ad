"""Column functions: raw-text parsing and the business rules of collections."""

from duesight.functions.parse import (
    blank_as_null,
    is_blank,
    is_plain_number,
    strip,
    to_decimal,
    to_double,
    to_iso_date,
    to_utc_timestamp,
    to_whole,
    utc_date,
    utc_hour,
)
from duesight.functions.rules import (
    aging_bucket,
    call_success,
    days_past_due,
    followup_due,
    npa_flag,
    partial_payment,
    payment_efficiency,
    payment_status,
    ratio_pct,
    within_contact_hours,
)

__all__ = [
    "aging_bucket",
    "blank_as_null",
    "call_success",
    "days_past_due",
    "followup_due",
    "is_blank",
    "is_plain_number",
    "npa_flag",
    "partial_payment",
    "payment_efficiency",
    "payment_status",
    "ratio_pct",
    "strip",
    "to_decimal",
    "to_double",
    "to_iso_date",
    "to_utc_timestamp",
    "to_whole",
    "utc_date",
    "utc_hour",
    "within_contact_hours",
]
