"""Independent DuckDB reference SQL for the final results of the streaming queries."""

from loanlake.analytics.sql import WATCHLIST, segment_join_condition
from loanlake.operators.sql import IS_KEPT, KEPT_ROWS, RISK_BUCKET, ROUNDED_DEFAULT_RATE

_REPORTS_DEFAULT = "change_type <> 'delete' AND loan_status = 1"

DAILY_INTAKE = f"""
    SELECT reported_at::DATE AS report_day, count(*) AS loan_count,
           count(*) FILTER (received_at > reported_at + INTERVAL 7 DAYS) AS late_loans,
           count(*) FILTER ({IS_KEPT}) AS kept_loans,
           coalesce(sum(loan_amnt) FILTER ({IS_KEPT}), 0)::BIGINT AS kept_amount
    FROM (SELECT DISTINCT * FROM loans) WHERE reported_at IS NOT NULL GROUP BY ALL"""

ROLLING_DEFAULT_FLAGS = f"""
    SELECT window_start, loan_grade, risk_bucket, count(*) AS total_loans,
           {ROUNDED_DEFAULT_RATE} AS default_rate_pct,
           coalesce(default_rate_pct >= 25, false) AS high_default_flag
    FROM (SELECT *, date_trunc('week', reported_at)::DATE - unnest([0, 7, 14, 21]) AS window_start
          FROM ({KEPT_ROWS}) WHERE reported_at IS NOT NULL)
    GROUP BY window_start, loan_grade, risk_bucket"""

LATEST_LOAN_STATES = f"""
    SELECT loan_id, update_id AS last_update_id, reported_at AS last_reported_at,
           change_type = 'delete' AS is_deleted,
           if(is_deleted, NULL, u.loan_grade) AS loan_grade,
           if(is_deleted, NULL, u.loan_status) AS loan_status,
           if(is_deleted, NULL, u.loan_amnt) AS loan_amnt,
           if(is_deleted, NULL, u.loan_int_rate) AS loan_int_rate,
           min(reported_at) FILTER ({_REPORTS_DEFAULT}) OVER (PARTITION BY loan_id)
               AS first_default_at
    FROM loan_updates u
    QUALIFY row_number() OVER (
        PARTITION BY loan_id ORDER BY reported_at DESC, update_id DESC) = 1"""

WATCHLIST_ALERTS = f"""
    SELECT DISTINCT update_id, loan_id, reported_at, u.loan_grade, u.risk_bucket, u.loan_intent,
           loan_amnt, default_rate_pct AS segment_default_rate_pct
    FROM (SELECT *, {RISK_BUCKET} AS risk_bucket FROM loan_updates
          WHERE {_REPORTS_DEFAULT} AND {IS_KEPT}) u
    JOIN ({WATCHLIST}) w ON {segment_join_condition("u", "w")}"""

EARLY_DEFAULTS = f"""
    SELECT DISTINCT update_id, loan_id, l.originator_id, l.loan_grade,
           u.reported_at AS defaulted_at,
           date_sub('day', l.reported_at, u.reported_at)::INT AS days_to_default
    FROM loans l JOIN (FROM loan_updates WHERE {_REPORTS_DEFAULT}) u USING (loan_id)
    WHERE l.loan_status = 0
      AND u.reported_at BETWEEN l.reported_at AND l.reported_at + INTERVAL 90 DAYS"""
