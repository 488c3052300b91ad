"""Reference SQL (DuckDB dialect) for the silver tables, marts and analyses.

Each constant is a complete query over the raw tables registered as views
under their own names (``loan_feed``, ``call_feed``, ...). They restate the
business rules independently of the DataFrame code so tests can compare the
two; time stamps are handled in UTC throughout.
"""

from __future__ import annotations

# A value is blank when NULL, '' or only white space.
_BLANK = "({c} IS NULL OR regexp_matches({c}, '^\\s*$'))"
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_PLAIN = "^[+-]?[0-9]+(\\.[0-9]+)?$"


def _blank(c: str) -> str:
    return _BLANK.format(c=c)


def _trim(c: str) -> str:
    return _TRIM.format(c=c)


def _nullif_blank(c: str) -> str:
    return f"CASE WHEN {_blank(c)} THEN NULL ELSE {c} END"


def _decimal(c: str) -> str:
    t = _trim(c)
    return (
        f"TRY_CAST(CASE WHEN regexp_matches({t}, '{_PLAIN}') THEN TRY_CAST({t} AS DECIMAL(38,10)) END "
        "AS DECIMAL(15,2))"
    )


def _whole(c: str) -> str:
    d = f"TRY_CAST(CASE WHEN regexp_matches({_trim(c)}, '{_PLAIN}') THEN TRY_CAST({_trim(c)} AS DECIMAL(38,10)) END AS DECIMAL(38,10))"
    return f"CASE WHEN {d} = floor({d}) THEN TRY_CAST(floor({d}) AS BIGINT) END"


def _date(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({t} AS DATE) END"


def _ts(c: str) -> str:
    t = _trim(c)
    naive = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
    zoned = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"
    return (
        f"CASE WHEN regexp_matches({t}, '{naive}') THEN TRY_CAST(replace({t}, 'T', ' ') || '+00:00' AS TIMESTAMPTZ) "
        f"WHEN regexp_matches({t}, '{zoned}') THEN TRY_CAST(replace(replace({t}, 'T', ' '), 'Z', '+00:00') AS TIMESTAMPTZ) END"
    )


def _utc_hour(ts: str) -> str:
    return f"CAST(floor(epoch({ts}) / 3600) AS BIGINT) % 24"


def _utc_date(ts: str) -> str:
    return f"CAST(DATE '1970-01-01' + CAST(floor(epoch({ts}) / 86400) AS INTEGER) AS DATE)"


# Short text columns of each feed, in table order: the last tie-break between equal versions.
TEXT_COLUMNS = {
    "loan_feed": ("loan_id", "borrower_id", "lender_id", "principal_amount", "emi_amount", "tenure_months",
                  "interest_rate", "loan_status", "due_date", "next_due_date", "disbursement_date",
                  "total_paid", "phone_number", "source_file"),
    "payment_feed": ("payment_id", "loan_id", "customer_id", "amount", "payment_date", "payment_method",
                     "transaction_id", "payment_status", "gateway_status", "status", "source_file"),
    "call_feed": ("call_id", "loan_id", "customer_id", "agent_id", "call_start_time", "call_end_time",
                  "call_duration_sec", "duration_seconds", "call_status", "phone_number",
                  "call_direction", "source_file"),
    "tts_feed": ("tts_id", "customer_id", "message_text", "language", "delivery_time", "status", "source_file"),
    "message_feed": ("message_id", "customer_id", "loan_id", "channel", "message_text", "message_body",
                     "sent_time", "delivered_time", "read_time", "status", "delivery_status", "source_file"),
}


def _content(table: str) -> str:
    """Stored columns left to right, no value lowest."""
    return ", ".join(f"{c} DESC NULLS LAST" for c in TEXT_COLUMNS[table])


def _latest_order(table: str) -> str:
    return f"_etl_loaded_at DESC, updated_at DESC, {_content(table)}"


AS_OF_DATE = "DATE '2026-03-31'"
AS_OF = "TIMESTAMPTZ '2026-03-31 23:59:59+00:00'"

LOANS_CTE = f"""
loan_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id
      ORDER BY {_latest_order('loan_feed')}) AS rn
    FROM loan_feed) WHERE rn = 1
),
loan_parsed AS (
  SELECT loan_id,
    {_nullif_blank('borrower_id')} AS borrower_id,
    {_nullif_blank('lender_id')} AS lender_id,
    coalesce({_decimal('principal_amount')}, 0) AS principal_amount,
    coalesce({_decimal('emi_amount')}, 0) AS emi_amount,
    coalesce(TRY_CAST({_whole('tenure_months')} AS INTEGER), 12) AS tenure_months,
    upper({_nullif_blank('loan_status')}) AS loan_status,
    coalesce({_date('due_date')}, {_date('next_due_date')}) AS due_date,
    {_date('disbursement_date')} AS disbursement_date,
    CASE WHEN {_blank('total_paid')} THEN NULL ELSE coalesce({_decimal('total_paid')}, 0) END AS total_paid,
    _etl_loaded_at
  FROM loan_latest
),
loans_clean AS (
  SELECT *,
    CASE WHEN dpd_days <= 0 THEN 'CURRENT' WHEN dpd_days <= 30 THEN '1-30 DPD'
         WHEN dpd_days <= 60 THEN '31-60 DPD' WHEN dpd_days <= 90 THEN '61-90 DPD' ELSE 'NPA' END
      AS loan_aging_bucket,
    (dpd_days > 90 OR coalesce(loan_status = 'NPA', false)) AS npa_flag,
    CAST(principal_amount - coalesce(total_paid, 0) AS DECIMAL(15,2)) AS overdue_amount
  FROM (
    SELECT *, CAST(CASE WHEN coalesce(loan_status = 'CLOSED', false) OR due_date IS NULL THEN 0
                   ELSE greatest({AS_OF_DATE} - due_date, 0) END AS INTEGER) AS dpd_days
    FROM loan_parsed)
)"""

PAYMENTS_CTE = f"""
pay_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id
      ORDER BY {_latest_order('payment_feed')}) AS rn
    FROM payment_feed) WHERE rn = 1
),
pay_parsed AS (
  SELECT payment_id,
    {_nullif_blank('loan_id')} AS loan_id,
    {_nullif_blank('customer_id')} AS customer_id,
    {_decimal('amount')} AS amount,
    {_date('payment_date')} AS payment_date,
    CASE WHEN upper(payment_status) IN ('SUCCESS','SUCCEEDED','OK','PAID') THEN 'SUCCESS'
         WHEN upper(payment_status) IN ('FAILED','FAIL','ERROR') THEN 'FAILED'
         WHEN upper(payment_status) IN ('BOUNCE','RETURN','NSF','BOUNCED') THEN 'BOUNCED'
         ELSE 'PENDING' END AS payment_status,
    payment_method, transaction_id,
    _etl_loaded_at
  FROM pay_latest
),
payments_clean AS (
  SELECT p.*, l.emi_amount,
    p.payment_status = 'BOUNCED' AS bounce_flag,
    (coalesce(l.emi_amount, 0) > 0 AND coalesce(p.amount, 0) < coalesce(l.emi_amount, 0)) AS partial_pay_flag,
    CASE WHEN coalesce(l.emi_amount, 0) > 0
         THEN 100.0 * CAST(coalesce(p.amount, 0) AS DOUBLE) / CAST(l.emi_amount AS DOUBLE) ELSE 0.0 END
      AS collection_efficiency
  FROM pay_parsed p LEFT JOIN loans_clean l ON p.loan_id = l.loan_id
)"""

CALLS_CTE = f"""
call_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY call_id
      ORDER BY {_latest_order('call_feed')}, transcript DESC NULLS LAST) AS rn
    FROM call_feed) WHERE rn = 1
),
call_parsed AS (
  SELECT call_id,
    {_nullif_blank('loan_id')} AS loan_id,
    {_nullif_blank('agent_id')} AS agent_id,
    {_ts('call_start_time')} AS call_start_time,
    coalesce(
      CASE WHEN {_whole('call_duration_sec')} >= 0 THEN {_whole('call_duration_sec')} END,
      CASE WHEN {_whole('duration_seconds')} >= 0 THEN {_whole('duration_seconds')} END,
      0) AS call_duration_sec,
    upper({_nullif_blank('call_status')}) AS call_status,
    {_nullif_blank('transcript')} AS transcript,
    _etl_loaded_at
  FROM call_latest
),
calls_analyzed AS (
  SELECT *,
    coalesce(call_status = 'COMPLETED' AND call_duration_sec > 30, false) AS call_success_flag,
    {_utc_hour('call_start_time')} AS call_hour,
    {_utc_hour('call_start_time')} BETWEEN 8 AND 19 AS is_within_hours,
    row_number() OVER (PARTITION BY loan_id ORDER BY call_start_time ASC NULLS LAST, call_id ASC)
      AS contact_attempt_seq
  FROM call_parsed
)"""

LOANS_CLEAN_SQL = f"WITH {LOANS_CTE} SELECT * FROM loans_clean"

PAYMENTS_CLEAN_SQL = f"""WITH {LOANS_CTE}, {PAYMENTS_CTE}
SELECT payment_id, loan_id, customer_id, amount, emi_amount, payment_date, payment_status,
  bounce_flag, partial_pay_flag, collection_efficiency, _etl_loaded_at FROM payments_clean"""

CALLS_ANALYZED_SQL = f"WITH {CALLS_CTE} SELECT * FROM calls_analyzed"

MESSAGES_CTE = f"""
msg_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id
      ORDER BY {_latest_order('message_feed')}) AS rn
    FROM message_feed) WHERE rn = 1
),
msg_parsed AS (
  SELECT message_id, {_nullif_blank('customer_id')} AS customer_id,
    upper({_nullif_blank('channel')}) AS channel,
    {_ts('sent_time')} AS sent_time,
    upper(coalesce({_nullif_blank('delivery_status')}, {_nullif_blank('status')}, 'UNKNOWN')) AS delivery_status,
    coalesce({_nullif_blank('message_body')}, {_nullif_blank('message_text')}) AS message_body,
    _etl_loaded_at
  FROM msg_latest),
messages_clean AS (
  SELECT message_id, customer_id, channel, sent_time, delivery_status, message_body,
    {_utc_hour('sent_time')} AS sent_hour, {_utc_hour('sent_time')} BETWEEN 8 AND 19 AS within_business_hours,
    _etl_loaded_at FROM msg_parsed)"""

MESSAGES_CLEAN_SQL = f"WITH {MESSAGES_CTE} SELECT * FROM messages_clean"

LENDER_PORTFOLIO_SUMMARY_SQL = f"""WITH {LOANS_CTE}, {PAYMENTS_CTE},
today AS (SELECT loan_id, sum(amount) AS collected FROM payments_clean
          WHERE payment_date = {AS_OF_DATE} AND loan_id IS NOT NULL GROUP BY loan_id)
SELECT coalesce(l.lender_id, 'unknown') AS lender_id, l.loan_aging_bucket,
  count(*) AS total_loans_count,
  CAST(coalesce(sum(l.principal_amount), 0) AS DECIMAL(25,2)) AS total_principal_disbursed,
  count(*) FILTER (WHERE l.npa_flag) AS npa_count,
  CAST(coalesce(sum(l.principal_amount) FILTER (WHERE l.npa_flag), 0) AS DECIMAL(25,2)) AS npa_amount,
  CAST(coalesce(sum(t.collected), 0) AS DECIMAL(25,2)) AS total_collected_today,
  CASE WHEN coalesce(sum(l.principal_amount), 0) = 0 THEN 0.0
       ELSE 100.0 * CAST(sum(coalesce(l.total_paid, 0)) AS DOUBLE) / CAST(sum(l.principal_amount) AS DOUBLE) END
    AS collection_efficiency_pct
FROM loans_clean l LEFT JOIN today t ON l.loan_id = t.loan_id
GROUP BY 1, 2"""

DAILY_COLLECTIONS_SQL = f"""WITH {LOANS_CTE}, {PAYMENTS_CTE}
SELECT coalesce(l.lender_id, 'unknown') AS lender_id, p.payment_date,
  count(*) AS payments,
  CAST(coalesce(sum(p.amount), 0) AS DECIMAL(25,2)) AS total_amount,
  CAST(coalesce(sum(p.amount) FILTER (WHERE p.payment_status = 'SUCCESS'), 0) AS DECIMAL(25,2)) AS successful_amount,
  count(*) FILTER (WHERE p.bounce_flag) AS bounced
FROM payments_clean p LEFT JOIN loans_clean l ON p.loan_id = l.loan_id
WHERE p.payment_date IS NOT NULL
GROUP BY 1, 2"""

HR_AGENT_PERFORMANCE_DAILY_SQL = f"""WITH {LOANS_CTE}, {PAYMENTS_CTE}, {CALLS_CTE},
c AS (SELECT *, {_utc_date('call_start_time')} AS report_date FROM calls_analyzed
      WHERE agent_id IS NOT NULL AND call_start_time IS NOT NULL),
activity AS (
  SELECT c.agent_id, c.report_date, count(*) AS total_calls,
    count(*) FILTER (WHERE c.call_status = 'COMPLETED') AS calls_completed,
    sum(c.call_duration_sec) / 60.0 AS total_talk_time_min,
    avg(c.call_duration_sec) FILTER (WHERE c.call_duration_sec > 0) AS avg_call_duration_sec,
    count(*) FILTER (WHERE l.loan_status = 'CLOSED') AS loans_resolved
  FROM c LEFT JOIN loans_clean l ON c.loan_id = l.loan_id
  GROUP BY 1, 2),
day_pay AS (SELECT loan_id, payment_date, sum(amount) AS collected FROM payments_clean
            WHERE loan_id IS NOT NULL AND payment_date IS NOT NULL GROUP BY 1, 2),
called AS (SELECT DISTINCT agent_id, report_date, loan_id FROM c WHERE loan_id IS NOT NULL),
coll AS (SELECT k.agent_id, k.report_date, sum(d.collected) AS amount_collected
         FROM called k JOIN day_pay d ON k.loan_id = d.loan_id AND k.report_date = d.payment_date
         GROUP BY 1, 2)
SELECT a.agent_id, a.report_date, a.total_calls, a.calls_completed,
  100.0 * a.calls_completed / a.total_calls AS call_success_rate,
  a.total_talk_time_min, a.avg_call_duration_sec,
  CAST(coalesce(k.amount_collected, 0) AS DECIMAL(25,2)) AS amount_collected, a.loans_resolved
FROM activity a LEFT JOIN coll k ON a.agent_id = k.agent_id AND a.report_date = k.report_date"""

NPA_ALERTS_SQL = f"""WITH {LOANS_CTE}
SELECT CAST(row_number() OVER (ORDER BY dpd_days DESC, loan_id ASC) AS INTEGER) AS rank,
  loan_id, borrower_id, dpd_days, overdue_amount, loan_aging_bucket, due_date
FROM loans_clean WHERE loan_aging_bucket = 'NPA'
ORDER BY dpd_days DESC, loan_id ASC LIMIT 50"""

LOAN_PAYMENT_HISTORY_SQL = f"""WITH {LOANS_CTE}, {PAYMENTS_CTE},
per_loan AS (SELECT loan_id, count(*) AS payments,
    count(*) FILTER (WHERE payment_status = 'SUCCESS') AS successful,
    count(*) FILTER (WHERE bounce_flag) AS bounced,
    count(*) FILTER (WHERE partial_pay_flag) AS partial,
    sum(amount) FILTER (WHERE payment_status = 'SUCCESS') AS amount_paid,
    max(payment_date) FILTER (WHERE payment_status = 'SUCCESS') AS last_success_date
  FROM payments_clean WHERE loan_id IS NOT NULL GROUP BY loan_id)
SELECT l.loan_id, l.principal_amount, l.emi_amount,
  coalesce(p.payments, 0) AS payments, coalesce(p.successful, 0) AS successful,
  coalesce(p.bounced, 0) AS bounced, coalesce(p.partial, 0) AS partial,
  CAST(coalesce(p.amount_paid, 0) AS DECIMAL(25,2)) AS amount_paid, p.last_success_date
FROM loans_clean l LEFT JOIN per_loan p ON l.loan_id = p.loan_id"""

BOUNCE_RATE_BY_METHOD_SQL = f"""WITH {LOANS_CTE}, {PAYMENTS_CTE}
SELECT CASE WHEN {_blank('payment_method')} THEN 'UNKNOWN' ELSE upper({_trim('payment_method')}) END AS payment_method,
  count(*) AS payments, count(*) FILTER (WHERE bounce_flag) AS bounced,
  count(*) FILTER (WHERE payment_status = 'FAILED') AS failed,
  100.0 * count(*) FILTER (WHERE bounce_flag) / count(*) AS bounce_rate,
  CAST(coalesce(sum(amount) FILTER (WHERE bounce_flag), 0) AS DECIMAL(25,2)) AS bounced_amount
FROM payments_clean GROUP BY 1"""

CONTACT_HOUR_COMPLIANCE_SQL = f"""WITH {CALLS_CTE}
SELECT coalesce(agent_id, 'unassigned') AS agent_id, {_utc_date('call_start_time')} AS call_date,
  count(*) AS total_calls,
  count(*) FILTER (WHERE NOT is_within_hours) AS outside_hours,
  100.0 * count(*) FILTER (WHERE NOT is_within_hours) / count(*) AS outside_pct,
  min(call_start_time) FILTER (WHERE NOT is_within_hours) AS first_outside_at
FROM calls_analyzed WHERE call_start_time IS NOT NULL GROUP BY 1, 2"""

FOLLOWUP_DUE_LOANS_SQL = f"""WITH {LOANS_CTE}, {CALLS_CTE},
per_loan AS (SELECT loan_id, max(call_start_time) AS last_call_at, count(*) AS calls_total
             FROM calls_analyzed WHERE loan_id IS NOT NULL GROUP BY loan_id)
SELECT l.loan_id, l.borrower_id, l.dpd_days, l.loan_aging_bucket, p.last_call_at,
  coalesce(p.calls_total, 0) AS calls_total
FROM loans_clean l LEFT JOIN per_loan p ON l.loan_id = p.loan_id
WHERE l.loan_status = 'ACTIVE'
  AND (p.last_call_at IS NULL OR p.last_call_at < {AS_OF} - INTERVAL 24 HOUR)"""

COMPOSITE_KEY_SURPLUS_SQL = """
SELECT 'loan_feed' AS feed, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT loan_id, batch_id FROM loan_feed)) AS distinct_keys,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT loan_id, batch_id FROM loan_feed)) AS surplus FROM loan_feed
UNION ALL
SELECT 'payment_feed', count(*), (SELECT count(*) FROM (SELECT DISTINCT payment_id, batch_id FROM payment_feed)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT payment_id, batch_id FROM payment_feed)) FROM payment_feed
UNION ALL
SELECT 'call_feed', count(*), (SELECT count(*) FROM (SELECT DISTINCT call_id, batch_id FROM call_feed)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT call_id, batch_id FROM call_feed)) FROM call_feed
UNION ALL
SELECT 'message_feed', count(*), (SELECT count(*) FROM (SELECT DISTINCT message_id, batch_id FROM message_feed)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT message_id, batch_id FROM message_feed)) FROM message_feed
UNION ALL
SELECT 'crm_feed', count(*), (SELECT count(*) FROM (SELECT DISTINCT customer_id, last_updated FROM crm_feed)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, last_updated FROM crm_feed)) FROM crm_feed"""

TTS_DELIVERY_SUMMARY_SQL = f"""WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tts_id
                   ORDER BY ingested_at DESC, source_file DESC, {_content('tts_feed')}) AS rn
                 FROM tts_feed) WHERE rn = 1)
SELECT CASE WHEN {_blank('language')} THEN 'unknown' ELSE lower({_trim('language')}) END AS language,
  CASE WHEN regexp_matches({_trim('delivery_time')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z$')
       THEN {_utc_date(_ts('delivery_time'))} END AS delivery_date,
  count(*) AS reminders,
  count(*) FILTER (WHERE lower({_trim('status')}) = 'delivered') AS delivered,
  count(*) FILTER (WHERE lower({_trim('status')}) = 'failed') AS failed,
  count(*) FILTER (WHERE lower({_trim('status')}) = 'pending') AS pending
FROM r GROUP BY 1, 2"""

MANAGER_BRANCH_SUMMARY_SQL = f"""WITH {LOANS_CTE}, {PAYMENTS_CTE}, {CALLS_CTE},
ag AS (SELECT agent_id, CASE WHEN {_blank('branch_id')} THEN 'unknown' ELSE {_trim('branch_id')} END AS branch_id
       FROM agents),
c AS (SELECT ca.*, coalesce(ag.branch_id, 'unknown') AS branch_id, {_utc_date('call_start_time')} AS day
      FROM calls_analyzed ca LEFT JOIN ag ON ca.agent_id = ag.agent_id),
today AS (SELECT branch_id, count(DISTINCT agent_id) AS agents_active_today, count(*) AS total_calls_made,
            count(*) FILTER (WHERE call_success_flag) AS calls_successful, avg(call_duration_sec) AS avg_call_duration
          FROM c WHERE day = {AS_OF_DATE} GROUP BY 1),
pending AS (SELECT c.branch_id, count(*) AS n FROM c JOIN loans_clean l ON c.loan_id = l.loan_id
            WHERE c.day < {AS_OF_DATE} - INTERVAL 1 DAY AND l.loan_status = 'ACTIVE' GROUP BY 1),
called AS (SELECT DISTINCT c.branch_id, c.loan_id FROM c JOIN loans_clean l ON c.loan_id = l.loan_id),
pay AS (SELECT loan_id, sum(amount) AS collected FROM payments_clean
        WHERE payment_date = {AS_OF_DATE} AND loan_id IS NOT NULL GROUP BY 1),
coll AS (SELECT k.branch_id, sum(p.collected) AS collection_today FROM called k JOIN pay p ON k.loan_id = p.loan_id
         GROUP BY 1)
SELECT t.branch_id, {AS_OF_DATE} AS report_date, t.agents_active_today, t.total_calls_made, t.calls_successful,
  CAST(coalesce(k.collection_today, 0) AS DECIMAL(25,2)) AS collection_today,
  CAST(0 AS DECIMAL(25,2)) AS collection_target, 0.0 AS target_achievement_pct, t.avg_call_duration,
  coalesce(p.n, 0) AS followups_pending
FROM today t LEFT JOIN pending p ON t.branch_id = p.branch_id LEFT JOIN coll k ON t.branch_id = k.branch_id"""

AGENT_ASSIGNED_LOANS_SQL = f"""WITH {LOANS_CTE}, {CALLS_CTE},
crm AS (SELECT customer_id, name FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC NULLS LAST,
            _etl_loaded_at DESC, updated_at DESC, batch_id DESC, crm_id DESC) AS rn FROM crm_feed) WHERE rn = 1),
c AS (SELECT ca.*, CASE WHEN ag.agent_id IS NOT NULL THEN ca.agent_id ELSE 'unassigned' END AS agent_key
      FROM calls_analyzed ca JOIN loans_clean l ON ca.loan_id = l.loan_id
      LEFT JOIN agents ag ON ca.agent_id = ag.agent_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY loan_id, agent_key
             ORDER BY call_start_time DESC NULLS LAST, call_id DESC) AS rn FROM c),
pair AS (SELECT loan_id, agent_key, max(call_start_time) AS last_call_at,
           count(*) FILTER (WHERE {_utc_date('call_start_time')} = {AS_OF_DATE}) AS calls_today
         FROM c GROUP BY 1, 2),
latest AS (SELECT loan_id, agent_key, call_status, call_duration_sec FROM ranked WHERE rn = 1)
SELECT coalesce(p.agent_key, 'unassigned') AS agent_id, l.loan_id,
  coalesce(crm.name, l.borrower_id) AS borrower_name, l.dpd_days, l.overdue_amount, l.loan_aging_bucket,
  p.last_call_at, CASE WHEN t.loan_id IS NULL THEN '' ELSE t.call_status END AS last_call_status,
  CAST(coalesce(t.call_duration_sec, 0) AS BIGINT) AS last_call_duration,
  (coalesce(l.loan_status = 'ACTIVE', false)
     AND (p.last_call_at IS NULL OR p.last_call_at < {AS_OF} - INTERVAL 24 HOUR)) AS followup_due,
  coalesce(p.calls_today, 0) AS calls_today
FROM loans_clean l
LEFT JOIN crm ON l.borrower_id = crm.customer_id
LEFT JOIN pair p ON l.loan_id = p.loan_id
LEFT JOIN latest t ON p.loan_id = t.loan_id AND p.agent_key = t.agent_key"""


MESSAGE_DELIVERY_FUNNEL_SQL = f"""WITH {MESSAGES_CTE}
SELECT CASE WHEN {_blank('channel')} THEN 'UNKNOWN' ELSE upper({_trim('channel')}) END AS channel,
  {_utc_date('sent_time')} AS sent_date, count(*) AS sent,
  count(*) FILTER (WHERE {_trim('delivery_status')} IN ('DELIVERED', 'READ')) AS delivered,
  count(*) FILTER (WHERE {_trim('delivery_status')} = 'READ') AS read,
  count(*) FILTER (WHERE {_trim('delivery_status')} = 'FAILED') AS failed,
  count(*) FILTER (WHERE {_trim('delivery_status')} = 'PENDING') AS pending,
  count(*) FILTER (WHERE NOT within_business_hours) AS outside_hours
FROM messages_clean WHERE sent_time IS NOT NULL GROUP BY 1, 2"""

NPA_BY_RISK_CATEGORY_SQL = f"""WITH {LOANS_CTE},
crm AS (SELECT customer_id, risk_category FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC NULLS LAST,
            _etl_loaded_at DESC, updated_at DESC, batch_id DESC, crm_id DESC) AS rn FROM crm_feed) WHERE rn = 1),
r AS (SELECT l.*, coalesce(CASE WHEN {_blank('c.risk_category')} THEN NULL ELSE lower({_trim('c.risk_category')}) END,
                           'unknown') AS risk
      FROM loans_clean l LEFT JOIN crm c ON l.borrower_id = c.customer_id)
SELECT risk AS risk_category, count(*) AS loans, count(*) FILTER (WHERE npa_flag) AS npa_loans,
  100.0 * count(*) FILTER (WHERE npa_flag) / count(*) AS npa_rate,
  CAST(coalesce(sum(principal_amount), 0) AS DECIMAL(25,2)) AS principal,
  CAST(coalesce(sum(principal_amount) FILTER (WHERE npa_flag), 0) AS DECIMAL(25,2)) AS npa_principal
FROM r GROUP BY 1"""

ORPHAN_PAYMENTS_SQL = f"""WITH {LOANS_CTE}, {PAYMENTS_CTE}
SELECT payment_id, loan_id, customer_id, amount, payment_date, payment_status,
  CASE WHEN loan_id IS NULL THEN 'missing_loan_id' ELSE 'unknown_loan' END AS reason
FROM payments_clean p
WHERE p.loan_id IS NULL OR NOT EXISTS (SELECT 1 FROM loan_feed f WHERE f.loan_id = p.loan_id)"""

DUPLICATE_TRANSACTION_IDS_SQL = f"""WITH {LOANS_CTE}, {PAYMENTS_CTE},
t AS (SELECT payment_id, amount, {_trim('transaction_id')} AS transaction_id FROM payments_clean
      WHERE NOT {_blank('transaction_id')})
SELECT transaction_id, count(DISTINCT payment_id) AS payments, list_sort(list(DISTINCT payment_id)) AS payment_ids,
  CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
FROM t GROUP BY 1 HAVING count(DISTINCT payment_id) > 1"""

CUSTOMER_CONTACT_COUNTS_SQL = f"""WITH {CALLS_CTE}, {MESSAGES_CTE},
raw_calls AS (SELECT customer_id, {_utc_date(_ts('call_start_time'))} AS d, 1 AS k FROM call_latest),
msgs AS (SELECT customer_id, {_utc_date('sent_time')} AS d, 2 AS k FROM messages_clean),
rem AS (SELECT customer_id, CASE WHEN regexp_matches({_trim('delivery_time')},
          '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z$')
          THEN {_utc_date(_ts('delivery_time'))} END AS d, 3 AS k
        FROM (SELECT *, row_number() OVER (PARTITION BY tts_id
                ORDER BY ingested_at DESC, source_file DESC, {_content('tts_feed')}) AS rn FROM tts_feed)
        WHERE rn = 1),
allc AS (SELECT * FROM raw_calls UNION ALL SELECT * FROM msgs UNION ALL SELECT * FROM rem)
SELECT customer_id, d AS contact_date, count(*) FILTER (WHERE k = 1) AS calls,
  count(*) FILTER (WHERE k = 2) AS messages, count(*) FILTER (WHERE k = 3) AS reminders, count(*) AS contacts
FROM allc WHERE NOT {_blank('customer_id')} AND d IS NOT NULL GROUP BY 1, 2"""


TOP_BRANCH_AGENTS_SQL = f"""WITH {CALLS_CTE},
ag AS (SELECT agent_id, name, CASE WHEN {_blank('branch_id')} THEN 'unknown' ELSE {_trim('branch_id')} END AS branch_id
       FROM agents),
per_agent AS (
  SELECT ag.branch_id, c.agent_id, ag.name, count(*) AS calls_made,
    count(*) FILTER (WHERE c.call_success_flag) AS calls_successful,
    round_even(avg(c.call_duration_sec), 2) AS avg_duration
  FROM calls_analyzed c JOIN ag ON c.agent_id = ag.agent_id
  WHERE {_utc_date('c.call_start_time')} = {AS_OF_DATE}
  GROUP BY 1, 2, 3)
SELECT branch_id, CAST(rank AS INTEGER) AS rank, agent_id, name, calls_made, calls_successful, avg_duration FROM (
  SELECT *, row_number() OVER (PARTITION BY branch_id
    ORDER BY calls_successful DESC, calls_made DESC, agent_id ASC) AS rank FROM per_agent)
WHERE rank <= 5"""


_AGENT_TOTALS = f"""SELECT agent_id, sum(total_calls) AS total_calls, avg(call_success_rate) AS success_rate,
  sum(total_talk_time_min) AS talk_time, CAST(sum(amount_collected) AS DECIMAL(35,2)) AS collections
FROM ({HR_AGENT_PERFORMANCE_DAILY_SQL}) GROUP BY agent_id"""

HR_LEADERBOARD_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY total_calls DESC, agent_id ASC) AS INTEGER) AS rank,
  agent_id, total_calls, success_rate, talk_time, collections
FROM ({_AGENT_TOTALS}) ORDER BY total_calls DESC, agent_id ASC LIMIT 50"""

HR_TOTALS_SQL = f"""SELECT count(*) AS total_agents, coalesce(sum(total_calls), 0) AS total_calls,
  avg(success_rate) AS avg_success_rate, CAST(coalesce(sum(collections), 0) AS DECIMAL(35,2)) AS total_collections
FROM ({_AGENT_TOTALS})"""

PORTFOLIO_TOTALS_SQL = f"""SELECT lender_id,
  CAST(sum(total_principal_disbursed) AS DECIMAL(35,2)) AS total_disbursed,
  sum(total_loans_count) AS total_loans,
  CAST(sum(npa_amount) AS DECIMAL(35,2)) AS npa_amount,
  CASE WHEN sum(total_principal_disbursed) > 0
       THEN 100.0 * CAST(sum(npa_amount) AS DOUBLE) / CAST(sum(total_principal_disbursed) AS DOUBLE) ELSE 0.0 END
    AS npa_ratio,
  avg(collection_efficiency_pct) AS collection_efficiency,
  CAST(sum(total_collected_today) AS DECIMAL(35,2)) AS collected_today
FROM ({LENDER_PORTFOLIO_SUMMARY_SQL}) GROUP BY lender_id"""


def _flags(table: str, feed: str, key: str, rule: str, condition: str, extra: str = "") -> str:
    return f"SELECT '{feed}' AS feed, source_file, {key} AS record_id, '{rule}' AS rule{extra} FROM {table} WHERE {condition}"


def _plain_number(c: str) -> str:
    return f"coalesce(regexp_matches({_trim(c)}, '{_PLAIN}'), false)"


def _number(c: str) -> str:
    return f"CASE WHEN {_plain_number(c)} THEN TRY_CAST({_trim(c)} AS DOUBLE) END"


_REQUIRED = {
    ("loan_feed", "loans", "loan_id"): ("loan_id", "borrower_id", "principal_amount", "disbursement_date"),
    ("payment_feed", "payments", "payment_id"): ("payment_id", "loan_id", "amount", "payment_date", "status"),
    ("call_feed", "calls", "call_id"): ("call_id", "loan_id", "agent_id", "call_start_time"),
    ("message_feed", "messages", "message_id"): ("message_id", "customer_id", "channel", "sent_time", "status"),
    ("crm_feed", "crm", "customer_id"): ("customer_id", "name", "phone_number"),
    ("tts_feed", "tts", "tts_id"): ("tts_id", "customer_id", "delivery_time", "status"),
}

BLANK_REQUIRED_VALUES_SQL = "\nUNION ALL\n".join(
    _flags(t, f, k, f"required:{c}", _blank(c)) for (t, f, k), cols in _REQUIRED.items() for c in cols
)

NON_POSITIVE_AMOUNTS_SQL = "\nUNION ALL\n".join([
    _flags("loan_feed", "loans", "loan_id", "positive:principal_amount",
           f"NOT {_plain_number('principal_amount')} OR {_number('principal_amount')} <= 0"),
    _flags("payment_feed", "payments", "payment_id", "positive:amount",
           f"NOT {_plain_number('amount')} OR {_number('amount')} <= 0"),
])

_DURATION_TEXT = f"CASE WHEN NOT {_blank('call_duration_sec')} THEN call_duration_sec ELSE duration_seconds END"

RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join([
    _flags("loan_feed", "loans", "loan_id", "range:interest_rate",
           f"NOT {_blank('interest_rate')} AND coalesce(NOT ({_number('interest_rate')} BETWEEN 0 AND 100), true)"),
    _flags("call_feed", "calls", "call_id", "range:call_duration_sec",
           f"coalesce(NOT ({_number(_DURATION_TEXT)} BETWEEN 0 AND 7200), true)"),
])

DATE_WINDOW_VIOLATIONS_SQL = "\nUNION ALL\n".join([
    _flags("loan_feed", "loans", "loan_id", "date:unparseable", f"{_date('disbursement_date')} IS NULL"),
    _flags("loan_feed", "loans", "loan_id", "date:future", f"{_date('disbursement_date')} > {AS_OF_DATE}"),
    _flags("loan_feed", "loans", "loan_id", "date:too_old", f"{_date('disbursement_date')} < DATE '2010-01-01'"),
])

LOAN_STATUS_DOMAIN_SQL = _flags(
    "loan_feed", "loans", "loan_id", "allowed:loan_status",
    f"NOT coalesce(upper({_trim('loan_status')}) IN ('ACTIVE', 'CLOSED', 'NPA', 'WRITTEN_OFF'), false)",
    ", loan_status AS value",
)

COMPLETED_CALL_TRANSCRIPT_SQL = _flags(
    "call_feed", "calls", "call_id", "transcript_required",
    f"coalesce(upper({_trim('call_status')}) = 'COMPLETED', false) AND {_blank('transcript')}",
)

MISSING_PHONE_WARNINGS_SQL = _flags("loan_feed", "loans", "loan_id", "warning:phone_number", _blank("phone_number"))

ORPHAN_CALL_LOANS_SQL = _flags(
    "call_feed c", "calls", "call_id", "unknown_loan",
    f"NOT {_blank('c.loan_id')} AND NOT EXISTS (SELECT 1 FROM loan_feed l WHERE l.loan_id = c.loan_id)",
    ", loan_id",
)

_NUMERIC = {
    "loan_feed": ("principal_amount", "emi_amount", "total_paid", "interest_rate", "tenure_months"),
    "payment_feed": ("amount",),
    "call_feed": ("call_duration_sec", "duration_seconds"),
}

NUMERIC_COERCIBILITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {_blank(c)}) AS blank, "
    f"count(*) FILTER (WHERE NOT {_blank(c)} AND NOT {_plain_number(c)}) AS not_coercible FROM {t}"
    for t, cols in _NUMERIC.items()
    for c in cols
)


# Query name -> reference SQL.
REFERENCE_SQL = {
    "loans_clean": LOANS_CLEAN_SQL,
    "payments_clean": PAYMENTS_CLEAN_SQL,
    "calls_analyzed": CALLS_ANALYZED_SQL,
    "messages_clean": MESSAGES_CLEAN_SQL,
    "lender_portfolio_summary": LENDER_PORTFOLIO_SUMMARY_SQL,
    "daily_collections": DAILY_COLLECTIONS_SQL,
    "hr_agent_performance_daily": HR_AGENT_PERFORMANCE_DAILY_SQL,
    "npa_alerts": NPA_ALERTS_SQL,
    "loan_payment_history": LOAN_PAYMENT_HISTORY_SQL,
    "bounce_rate_by_method": BOUNCE_RATE_BY_METHOD_SQL,
    "contact_hour_compliance": CONTACT_HOUR_COMPLIANCE_SQL,
    "followup_due_loans": FOLLOWUP_DUE_LOANS_SQL,
    "composite_key_surplus": COMPOSITE_KEY_SURPLUS_SQL,
    "tts_delivery_summary": TTS_DELIVERY_SUMMARY_SQL,
    "manager_branch_summary": MANAGER_BRANCH_SUMMARY_SQL,
    "agent_assigned_loans": AGENT_ASSIGNED_LOANS_SQL,
    "message_delivery_funnel": MESSAGE_DELIVERY_FUNNEL_SQL,
    "npa_by_risk_category": NPA_BY_RISK_CATEGORY_SQL,
    "orphan_payments": ORPHAN_PAYMENTS_SQL,
    "duplicate_transaction_ids": DUPLICATE_TRANSACTION_IDS_SQL,
    "customer_contact_counts": CUSTOMER_CONTACT_COUNTS_SQL,
    "top_branch_agents": TOP_BRANCH_AGENTS_SQL,
    "hr_leaderboard": HR_LEADERBOARD_SQL,
    "hr_totals": HR_TOTALS_SQL,
    "portfolio_totals": PORTFOLIO_TOTALS_SQL,
    "blank_required_values": BLANK_REQUIRED_VALUES_SQL,
    "non_positive_amounts": NON_POSITIVE_AMOUNTS_SQL,
    "range_violations": RANGE_VIOLATIONS_SQL,
    "date_window_violations": DATE_WINDOW_VIOLATIONS_SQL,
    "loan_status_domain": LOAN_STATUS_DOMAIN_SQL,
    "completed_call_transcript": COMPLETED_CALL_TRANSCRIPT_SQL,
    "missing_phone_warnings": MISSING_PHONE_WARNINGS_SQL,
    "orphan_call_loans": ORPHAN_CALL_LOANS_SQL,
    "numeric_coercibility": NUMERIC_COERCIBILITY_SQL,
}
