"""Independent DuckDB SQL reference implementations of this package's exact queries."""

from itertools import combinations

from loanlake.operators.sql import (
    CLEAN_LOANS,
    GOLD_SUMMARY,
    KEPT_LOANS,
    KEPT_ROWS,
    OUTCOMES,
    ROUNDED_DEFAULT_RATE,
    SEGMENT,
    band,
    gold,
    merged_book_sql,
    rounded_quotient,
    rounded_mean,
)
from loanlake.schema import GRADES, NUMERIC_CORE_COLUMNS, PURPOSES, SEGMENT_KEYS


def segment_join_condition(left: str, right: str) -> str:
    """Build a null-safe join condition on the segment keys."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in SEGMENT_KEYS
    )


def _default_rate_by(key: str) -> str:
    return f"""
        SELECT *, (row_number() OVER (ORDER BY default_rate_pct DESC, total_loans DESC, {key}))::INT
                      AS risk_rank
        FROM (SELECT {key}, count(*) AS total_loans, sum(loan_status)::BIGINT AS defaulted_loans,
                     {rounded_quotient("100 * sum(loan_status)", "count(*)", 2)} AS default_rate_pct
              FROM ({KEPT_ROWS}) GROUP BY {key})"""


_CLEAR_DEFAULT_PCT = "100 * avg(loan_status) FILTER (loan_status IN (0, 1))"

DEFAULT_RATE_BY_GRADE = _default_rate_by("loan_grade")
DEFAULT_RATE_BY_PURPOSE = _default_rate_by("loan_intent")

INTEREST_BY_SEGMENT = f"""
    SELECT loan_grade, risk_bucket, count(*) AS total_loans,
           avg(loan_int_rate) AS avg_interest_rate, min(loan_int_rate) AS min_interest_rate,
           max(loan_int_rate) AS max_interest_rate
    FROM ({CLEAN_LOANS}) GROUP BY ALL"""

EXPOSURE_CONCENTRATION = f"""
    SELECT {SEGMENT}, total_loan_amount, (row_number() OVER ranked)::INT AS exposure_rank,
           100 * total_loan_amount / nullif(sum(total_loan_amount) OVER (), 0) AS share_pct,
           100 * sum(total_loan_amount) OVER ranked / nullif(sum(total_loan_amount) OVER (), 0)
               AS running_share_pct
    FROM ({GOLD_SUMMARY}) WINDOW ranked AS (ORDER BY total_loan_amount DESC, {SEGMENT})"""

INCOME_VS_RISK = f"""
    SELECT {band("person_income", 40000, 60000, 100000)} AS income_band, count(*) AS total_loans,
           sum(loan_status)::BIGINT AS defaulted_loans, {ROUNDED_DEFAULT_RATE} AS default_rate_pct,
           {rounded_mean("loan_percent_income", 4)} AS avg_loan_percent_income
    FROM ({KEPT_ROWS}) GROUP BY income_band"""

WATCHLIST = f"""
    SELECT {SEGMENT}, total_loans, defaulted_loans, default_rate_pct, total_loan_amount,
           (row_number() OVER (ORDER BY total_loan_amount DESC, {SEGMENT}))::INT AS exposure_rank
    FROM ({GOLD_SUMMARY}) WHERE high_default_flag AND total_loans >= 30"""

WATCHLIST_LOANS = f"""
    SELECT loan_id, borrower_id, l.loan_grade, l.risk_bucket, l.loan_intent, loan_amnt,
           default_rate_pct AS segment_default_rate_pct, exposure_rank AS segment_exposure_rank
    FROM ({KEPT_LOANS}) l JOIN ({WATCHLIST}) w ON {segment_join_condition("l", "w")}
    WHERE loan_status IS DISTINCT FROM 1"""

LARGEST_LOANS_PER_SEGMENT = f"""
    SELECT {SEGMENT},
           (row_number() OVER (PARTITION BY {SEGMENT} ORDER BY loan_amnt DESC, loan_id))::INT
               AS amount_rank,
           loan_id, borrower_id, loan_amnt, loan_status
    FROM ({KEPT_LOANS}) WHERE loan_amnt IS NOT NULL QUALIFY amount_rank <= 10"""

_PURPOSE_RATES = ", ".join(
    f"100 * avg(loan_status) FILTER (loan_intent = '{purpose}') AS {purpose.lower()}_pct"
    for purpose in PURPOSES
)

GRADE_PURPOSE_MATRIX = f"""
    SELECT loan_grade, {_PURPOSE_RATES},
           100 * avg(loan_status) FILTER (coalesce(loan_intent, '') NOT IN {PURPOSES}) AS other_pct,
           100 * avg(loan_status) AS all_pct
    FROM ({KEPT_ROWS}) GROUP BY loan_grade"""

COMPARE_GOLD_RUNS = f"""
    SELECT coalesce(o.loan_grade, n.loan_grade) AS loan_grade,
           coalesce(o.risk_bucket, n.risk_bucket) AS risk_bucket,
           coalesce(o.loan_intent, n.loan_intent) AS loan_intent,
           coalesce(o.total_loans, 0) AS old_loans, coalesce(n.total_loans, 0) AS new_loans,
           o.default_rate_pct AS old_rate_pct, n.default_rate_pct AS new_rate_pct,
           o.total_loan_amount AS old_amount, n.total_loan_amount AS new_amount,
           CASE WHEN old_loans = 0 THEN 'appeared'
                WHEN new_loans = 0 THEN 'vanished'
                WHEN n.high_default_flag > o.high_default_flag THEN 'flagged'
                WHEN n.high_default_flag < o.high_default_flag THEN 'cleared'
                WHEN old_loans <> new_loans OR old_rate_pct IS DISTINCT FROM new_rate_pct
                     OR old_amount IS DISTINCT FROM new_amount THEN 'changed'
                ELSE 'same' END AS movement
    FROM ({gold("SELECT DISTINCT * FROM loans")}) o
    FULL JOIN ({gold(merged_book_sql())}) n ON {segment_join_condition("o", "n")}"""

SEGMENT_CUBE = f"""
    SELECT {SEGMENT}, grouping(loan_grade) = 1 AS all_grades,
           grouping(risk_bucket) = 1 AS all_buckets, grouping(loan_intent) = 1 AS all_intents,
           count(*) AS total_loans, count(DISTINCT borrower_id) AS borrower_count,
           sum(loan_status)::BIGINT AS defaulted_loans, 100 * avg(loan_status) AS default_rate_pct,
           sum(loan_amnt)::BIGINT AS total_loan_amount
    FROM ({KEPT_ROWS}) GROUP BY CUBE ({SEGMENT}) HAVING count(*) > 0"""

SEGMENT_PERCENTILES = f"""
    SELECT {SEGMENT}, measure, count(*) AS value_count,
           quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
           quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95
    FROM (UNPIVOT ({KEPT_ROWS}) ON loan_amnt, person_income, loan_int_rate
          INTO NAME measure VALUE value)
    GROUP BY ALL"""

INCOME_DECILE_RISK = f"""
    SELECT income_decile, count(*) AS loan_count, min(person_income) AS min_income,
           max(person_income) AS max_income, sum(loan_amnt)::BIGINT AS total_loan_amount,
           {_CLEAR_DEFAULT_PCT} AS default_rate_pct
    FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY person_income) - 1) // count(*) OVER ())::INT
                        AS income_decile
          FROM ({KEPT_LOANS}) WHERE person_income > 0)
    GROUP BY income_decile"""

BORROWER_CONCENTRATION = f"""
    WITH exposures AS (
        SELECT loan_grade, sum(loan_amnt) AS exposure FROM ({KEPT_LOANS})
        WHERE borrower_id IS NOT NULL AND loan_amnt > 0 GROUP BY loan_grade, borrower_id),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY loan_grade ORDER BY exposure DESC) AS place,
               count(*) OVER (PARTITION BY loan_grade) AS n,
               sum(exposure) OVER (PARTITION BY loan_grade) AS total
        FROM exposures)
    SELECT loan_grade, n AS borrower_count, total::BIGINT AS total_exposure,
           sum((exposure / total) ^ 2) AS hhi,
           sum(exposure) FILTER (place <= ceil(n / 100)) / total AS top_percent_share,
           sum(exposure * (n + 1 - 2 * place)) / (n * total) AS gini
    FROM ranked GROUP BY loan_grade, n, total"""

SEGMENT_DEFAULT_INTERVALS = f"""
    WITH counts AS (
        SELECT {SEGMENT}, count(*) AS n, sum(loan_status)::BIGINT AS d, d / n AS p, 196e-2 AS z,
               p + z * z / (2 * n) AS centre,
               z * sqrt(p * (1 - p) / n + z * z / (4.0 * n * n)) AS reach
        FROM ({OUTCOMES}) GROUP BY {SEGMENT})
    SELECT {SEGMENT}, n AS loan_count, d AS default_count, 100 * p AS default_rate_pct,
           if(d = 0, 0, 100 * (centre - reach) / (1 + z * z / n)) AS lower_pct,
           100 * (centre + reach) / (1 + z * z / n) AS upper_pct,
           CASE WHEN lower_pct >= 25 THEN 'above' WHEN upper_pct < 25 THEN 'below'
                ELSE 'unclear' END AS verdict
    FROM counts"""

SEGMENT_EXPECTED_LOSS = f"""
    SELECT {SEGMENT}, avg(loan_status) AS default_share,
           coalesce(sum(sound), 0)::BIGINT AS sound_amount,
           sound_amount * default_share * 45e-2 AS expected_loss,
           sum(sound * loan_int_rate) / sum(sound) FILTER (loan_int_rate IS NOT NULL)
               AS weighted_interest_rate
    FROM (SELECT *, if(loan_status = 0 AND loan_amnt > 0, loan_amnt, NULL) AS sound
          FROM ({OUTCOMES}))
    GROUP BY {SEGMENT}"""

RATIO_CUTOFF_CURVE = f"""
    SELECT DISTINCT loan_grade, loan_percent_income AS cutoff,
           count(*) OVER approved AS approved_loans,
           coalesce(sum(loan_amnt) OVER approved, 0)::BIGINT AS approved_amount,
           100 * avg(loan_status) OVER approved AS approved_default_pct,
           100 * (sum(loan_status) OVER grade - sum(loan_status) OVER approved)
               / nullif(count(*) OVER grade - count(*) OVER approved, 0) AS declined_default_pct
    FROM ({OUTCOMES}) WHERE loan_percent_income IS NOT NULL
    WINDOW grade AS (PARTITION BY loan_grade),
           approved AS (PARTITION BY loan_grade ORDER BY loan_percent_income)"""

RISK_RANKING_POWER = f"""
    WITH factors (factor) AS (
        VALUES ('loan_grade'), ('loan_int_rate'), ('loan_percent_income'), ('person_income')),
    scores AS (
        UNPIVOT (SELECT loan_status AS bad, loan_int_rate, loan_percent_income,
                        list_position({list(GRADES)}, loan_grade) AS loan_grade,
                        -person_income::DOUBLE AS person_income
                 FROM ({OUTCOMES}))
        ON COLUMNS(* EXCLUDE (bad)) INTO NAME factor VALUE score),
    ranked AS (
        SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mean_rank,
               sum(bad) OVER up / nullif(sum(bad) OVER whole, 0)
                   - sum(1 - bad) OVER up / nullif(sum(1 - bad) OVER whole, 0) AS gap
        FROM scores
        WINDOW whole AS (PARTITION BY factor), up AS (PARTITION BY factor ORDER BY score))
    SELECT factor, count(bad) AS loan_count, coalesce(sum(bad), 0)::BIGINT AS default_count,
           (sum(bad * mean_rank) - sum(bad) * (sum(bad) + 1) / 2)
               / nullif(sum(bad) * sum(1 - bad), 0) AS auc,
           max(abs(gap)) AS ks
    FROM factors LEFT JOIN ranked USING (factor) GROUP BY factor"""

_VARIABLES = sorted(NUMERIC_CORE_COLUMNS)
_MEAN_RANKS = ", ".join(
    f"(rank() OVER (ORDER BY {name}) + count(*) OVER (ORDER BY {name})) / 2 AS {name}_rank"
    for name in _VARIABLES
)
_PAIRS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS loan_count,
               min({a}) < max({a}) AND min({b}) < max({b}) AS varies,
               corr({a}, {b}) AS pearson, corr({a}_rank, {b}_rank) AS spearman FROM ranked"""
    for a, b in combinations(_VARIABLES, 2)
)

RISK_FACTOR_CORRELATIONS = f"""
    WITH ranked AS MATERIALIZED (
        SELECT *, {_MEAN_RANKS} FROM ({OUTCOMES}) WHERE COLUMNS({_VARIABLES}) IS NOT NULL)
    SELECT column_a, column_b, loan_count, if(varies, pearson, NULL) AS pearson,
           if(varies, spearman, NULL) AS spearman
    FROM ({_PAIRS})"""

ORIGINATOR_SCORECARD = f"""
    WITH expectations AS (
        SELECT *, avg(loan_status) OVER (PARTITION BY {SEGMENT}) AS expected FROM ({OUTCOMES}))
    SELECT originator_id, originator_name, channel, count(loan_id) AS loan_count,
           coalesce(sum(loan_status), 0)::BIGINT AS default_count,
           coalesce(sum(expected), 0) AS expected_defaults,
           default_count / nullif(expected_defaults, 0) AS actual_to_expected
    FROM originators FULL JOIN expectations USING (originator_id)
    GROUP BY originator_id, originator_name, channel"""

MONTHLY_DEFAULT_TREND = f"""
    WITH months AS (
        SELECT loan_grade, date_trunc('month', issue_date)::DATE AS issue_month,
               count(*) AS loan_count, sum(loan_amnt)::BIGINT AS total_loan_amount,
               count(*) FILTER (loan_status = 1) AS bad,
               nullif(count(*) FILTER (loan_status IN (0, 1)), 0) AS clear
        FROM ({KEPT_LOANS}) WHERE issue_date IS NOT NULL GROUP BY ALL)
    SELECT * EXCLUDE (bad, clear), 100 * bad / clear AS default_rate_pct,
           (SELECT 100 * sum(bad) / sum(clear) FROM months o
            WHERE o.loan_grade IS NOT DISTINCT FROM m.loan_grade
              AND date_diff('month', o.issue_month, m.issue_month) BETWEEN 0 AND 11)
               AS trailing_rate_pct,
           (SELECT 100 * bad / clear FROM months o
            WHERE o.loan_grade IS NOT DISTINCT FROM m.loan_grade
              AND date_diff('month', o.issue_month, m.issue_month) = 12) AS prior_year_rate_pct
    FROM months m"""

POPULATION_DRIFT_BY_QUARTER = f"""
    WITH cells AS (
        SELECT date_trunc('quarter', issue_date)::DATE AS issue_quarter,
               unnest(['loan_grade', 'risk_bucket', 'loan_intent']) AS dimension,
               unnest([{SEGMENT}]) AS level
        FROM ({KEPT_LOANS}) WHERE issue_date IS NOT NULL),
    counts AS (SELECT issue_quarter, dimension, level, count(*) AS n FROM cells GROUP BY ALL),
    compared AS (
        SELECT q.issue_quarter, dimension,
               sum(if(c.issue_quarter = q.issue_quarter, n, 0)) AS in_quarter,
               sum(if(year(c.issue_quarter) = 2021, n, 0)) AS in_base
        FROM (SELECT DISTINCT issue_quarter, dimension FROM counts) q
        JOIN counts c USING (dimension) GROUP BY q.issue_quarter, dimension, level),
    shares AS (
        SELECT *, greatest(in_quarter / sum(in_quarter) OVER one, 1e-4) AS q,
               greatest(in_base / nullif(sum(in_base) OVER one, 0), 1e-4) AS b
        FROM compared WINDOW one AS (PARTITION BY issue_quarter, dimension))
    SELECT issue_quarter, dimension, sum(in_quarter)::BIGINT AS loan_count,
           if(sum(in_base) > 0, sum((q - b) * ln(q / b)), NULL) AS psi
    FROM shares GROUP BY ALL"""

BORROWER_RUNNING_EXPOSURE = f"""
    SELECT loan_id, borrower_id, issue_date, (row_number() OVER history)::INT AS loan_no,
           (sum(coalesce(loan_amnt, 0)) OVER history)::BIGINT AS running_amount,
           (issue_date - lag(issue_date) OVER history)::INT AS days_since_previous,
           count(*) OVER (PARTITION BY borrower_id ORDER BY issue_date
                          RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
               AS loans_in_30_days
    FROM ({KEPT_LOANS}) WHERE borrower_id IS NOT NULL AND issue_date IS NOT NULL
    WINDOW history AS (PARTITION BY borrower_id ORDER BY issue_date, loan_id)"""

VINTAGE_DEFAULT_CURVES = f"""
    WITH first_defaults AS (
        SELECT loan_id, min(reported_at) AS defaulted_at
        FROM (FROM loans UNION ALL BY NAME FROM loan_updates WHERE change_type <> 'delete')
        WHERE loan_status = 1 GROUP BY loan_id),
    ages AS (
        SELECT date_trunc('quarter', issue_date)::DATE AS issue_quarter,
               date_diff('month', issue_date, defaulted_at) AS age,
               unnest(range(3, 37, 3))::INT AS months_on_book
        FROM ({KEPT_LOANS}) LEFT JOIN first_defaults USING (loan_id) WHERE issue_date IS NOT NULL)
    SELECT issue_quarter, months_on_book, count(*) AS cohort_loans,
           count(*) FILTER (age <= months_on_book) AS defaulted_so_far,
           100 * defaulted_so_far / cohort_loans AS cumulative_default_pct
    FROM ages GROUP BY issue_quarter, months_on_book"""

GRADE_MIGRATION_MATRIX = f"""
    WITH moves AS (
        SELECT l.loan_grade AS from_grade,
               CASE WHEN b.loan_id IS NULL THEN 'deleted' WHEN b.loan_status = 1 THEN 'default'
                    ELSE 'active' END AS outcome,
               if(outcome = 'active', b.loan_grade, NULL) AS to_grade
        FROM ({KEPT_LOANS}) l LEFT JOIN ({merged_book_sql()}) b ON l.loan_id = b.loan_id
        WHERE l.loan_status = 0)
    SELECT from_grade, outcome, to_grade, count(*) AS loan_count,
           count(*) / sum(count(*)) OVER (PARTITION BY from_grade) AS share
    FROM moves GROUP BY from_grade, outcome, to_grade"""

MONTH_END_EXPOSURE = """
    WITH records AS (
        SELECT * EXCLUDE (loan_note) FROM (FROM loans UNION ALL BY NAME FROM loan_updates)
        WHERE reported_at IS NOT NULL),
    standing AS (
        SELECT * FROM (SELECT DISTINCT last_day(reported_at) AS month_end FROM records)
        JOIN records ON reported_at::DATE <= month_end
        QUALIFY row_number() OVER (
            PARTITION BY month_end, loan_id
            ORDER BY update_id IS NULL, reported_at DESC, update_id DESC) = 1)
    SELECT month_end, loan_grade, count(*) AS loan_count,
           coalesce(sum(loan_amnt), 0)::BIGINT AS total_loan_amount,
           coalesce(sum(loan_amnt) FILTER (loan_status = 1), 0)::BIGINT AS defaulted_amount
    FROM standing WHERE change_type IS DISTINCT FROM 'delete' GROUP BY ALL"""
