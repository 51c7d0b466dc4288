"""Independent DuckDB SQL reference implementations of this package's queries."""

from loanlake.operators.sql import (
    GOLD_SUMMARY,
    HEADERS,
    IS_KEPT,
    KEPT_LOANS,
    KEPT_ROWS,
    SEGMENT,
    SPLIT_RECORDS,
    bucket,
    gold,
    rounded_quotient,
)
from loanlake.schema import CORE_COLUMNS, GRADES, NUMERIC_CORE_COLUMNS, PURPOSES


def _profile(column: str) -> str:
    is_numeric = column in NUMERIC_CORE_COLUMNS
    value = f"nullif({column}::TEXT, 'nan')::DOUBLE" if is_numeric else column
    numeric_value = "value" if is_numeric else "NULL::DOUBLE"
    return f"""
        SELECT '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(value) AS missing_count, count(DISTINCT value) AS distinct_count,
               coalesce(max(equals), 0) AS commonest_count,
               min({numeric_value}) AS min_value, max({numeric_value}) AS max_value,
               avg({numeric_value}) AS mean_value, stddev_samp({numeric_value}) AS stddev_value
        FROM (SELECT {value} AS value, count({value}) OVER (PARTITION BY {value}) AS equals
              FROM loans)"""


CHECK_FILE_HEADERS = f"""
    WITH counts AS (
        SELECT file_name, count(*) AS records, count(*) FILTER (len(fields) <> len(names)) AS ragged
        FROM ({SPLIT_RECORDS}) GROUP BY file_name),
    compared AS (
        SELECT file_name,
               [name FOR name IN {list(CORE_COLUMNS)} IF NOT list_contains(names, name)] AS missing,
               [name FOR name IN list_distinct(names) IF name NOT IN {CORE_COLUMNS}] AS extra
        FROM ({HEADERS}))
    SELECT file_name, coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
           coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
           coalesce(records, 0) AS record_count, coalesce(ragged, 0) AS ragged_records,
           missing = [] AND record_count > 0 AS is_complete
    FROM compared LEFT JOIN counts USING (file_name)"""

LATE_ARRIVAL_REPORT = """
    WITH once AS (
        SELECT loan_id, originator_id, count(*) AS copies,
               date_diff('microsecond', reported_at, received_at) / 1e6 AS seconds
        FROM loans GROUP BY ALL)
    SELECT originator_id,
           coalesce(originator_id IN (SELECT originator_id FROM originators), false) AS is_known,
           count(*) AS loan_count, sum(copies - 1)::BIGINT AS repeated_rows,
           count(*) - count(seconds) AS undated_loans,
           count(*) FILTER (seconds > 7 * 86400) AS late_loans,
           median(seconds) AS median_lag_seconds, max(seconds) AS max_lag_seconds
    FROM once GROUP BY originator_id"""

PROFILE_LOAN_COLUMNS = " UNION ALL ".join(map(_profile, CORE_COLUMNS))

MAP_CATEGORY_SPELLINGS = rf"""
    WITH spellings AS (
        SELECT column_name, raw_value, count(*) AS row_count,
               upper(regexp_replace(strip_accents(raw_value), '[\s\pZ_-]', '', 'g')) AS reduced
        FROM (SELECT unnest(['loan_grade', 'loan_intent']) AS column_name,
                     unnest([loan_grade, loan_intent]) AS raw_value FROM loans)
        GROUP BY ALL)
    SELECT column_name, raw_value,
           CASE WHEN column_name = 'loan_grade' AND reduced IN {GRADES}
                  OR column_name = 'loan_intent' AND reduced IN {PURPOSES}
                THEN reduced END AS standard_value,
           CASE WHEN raw_value IS NULL THEN 'missing'
                WHEN raw_value = standard_value THEN 'standard'
                WHEN standard_value IS NOT NULL THEN 'variant' ELSE 'unknown' END AS verdict,
           row_count
    FROM spellings"""

STANDARDIZED_GOLD = gold(
    f"""
    WITH spellings AS ({MAP_CATEGORY_SPELLINGS})
    SELECT loans.* REPLACE (coalesce(g.standard_value, loan_grade) AS loan_grade,
                            coalesce(i.standard_value, loan_intent) AS loan_intent)
    FROM loans
    LEFT JOIN spellings g ON g.column_name = 'loan_grade' AND g.raw_value = loan_grade
    LEFT JOIN spellings i ON i.column_name = 'loan_intent' AND i.raw_value = loan_intent"""
)

RATIO_MISMATCH_LOANS = f"""
    SELECT loan_id, loan_percent_income AS reported_ratio,
           loan_amnt / person_income AS computed_ratio, risk_bucket AS reported_bucket,
           {bucket("loan_amnt / person_income")} AS computed_bucket
    FROM ({KEPT_LOANS})
    WHERE loan_amnt IS NOT NULL AND person_income > 0
      AND coalesce(abs(TRY_CAST(loan_percent_income AS DECIMAL(24, 12)) * person_income - loan_amnt)
                       > 0.01 * person_income, true)"""

FIND_REBOOKED_LOANS = """
    SELECT loan_id, lag(loan_id) OVER bookings AS earlier_loan_id, borrower_id, loan_amnt,
           (issue_date - lag(issue_date) OVER bookings)::INT AS days_apart
    FROM (SELECT DISTINCT * FROM loans)
    WHERE COLUMNS(['borrower_id', 'loan_amnt', 'loan_intent', 'issue_date']) IS NOT NULL
    WINDOW bookings AS (PARTITION BY borrower_id, loan_amnt, loan_intent
                        ORDER BY issue_date, loan_id)
    QUALIFY days_apart <= 3"""

RATE_OUTLIERS_BY_GRADE = f"""
    WITH placed AS (
        SELECT loan_id, loan_grade, loan_int_rate, loan_int_rate::DECIMAL(24, 12) AS rate,
               row_number() OVER (PARTITION BY loan_grade ORDER BY loan_int_rate) AS place,
               count(*) OVER (PARTITION BY loan_grade) AS n
        FROM ({KEPT_LOANS}) WHERE loan_int_rate IS NOT NULL),
    quartiles AS (
        SELECT *, max(rate) FILTER (place = ceil(n / 4)) OVER grade AS q1,
               max(rate) FILTER (place = ceil(3 * n / 4)) OVER grade AS q3
        FROM placed WINDOW grade AS (PARTITION BY loan_grade))
    SELECT loan_id, loan_grade, loan_int_rate, q1::DOUBLE AS lower_quartile,
           q3::DOUBLE AS upper_quartile, if(rate < q1, 'low', 'high') AS side
    FROM quartiles WHERE greatest(q1 - rate, rate - q3) > 3 * (q3 - q1)"""

CLEANING_RULE_AUDIT = f"""
    SELECT loan_grade, count(*) AS raw_rows, count(*) - count(person_age) AS age_missing,
           count(*) FILTER (person_age NOT BETWEEN 18 AND 100) AS age_out_of_range,
           count(*) FILTER (person_age BETWEEN 18 AND 100 AND NOT kept) AS employment_too_long,
           count(*) FILTER (kept) AS kept_rows,
           count(*) FILTER (kept AND person_emp_length IS NULL) AS employment_filled,
           count(*) FILTER (kept AND loan_int_rate IS NULL) AS rate_imputed,
           count(*) FILTER (kept AND loan_status IS NULL) AS unknown_status_as_paid,
           count(*) FILTER (kept AND loan_percent_income IS NULL) AS unknown_ratio_as_high,
           kept_rows - count(DISTINCT loan_id) FILTER (kept) AS repeated_rows
    FROM (SELECT *, {IS_KEPT} AS kept FROM loans) GROUP BY loan_grade"""

IMPUTATION_BIAS_BY_GRADE = f"""
    SELECT loan_grade, count(*) AS total_loans, count(*) - count(loan_int_rate) AS missing_rates,
           global_mean_rate, avg(loan_int_rate) AS observed_mean_rate,
           avg(coalesce(loan_int_rate, global_mean_rate)) AS filled_mean_rate,
           filled_mean_rate / nullif(observed_mean_rate, 0) AS distortion
    FROM (SELECT *, avg(loan_int_rate) OVER () AS global_mean_rate FROM ({KEPT_ROWS}))
    GROUP BY loan_grade, global_mean_rate"""

AUDIT_GOLD_INVARIANTS = f"""
    SELECT {SEGMENT}, total_loans,
           (defaulted_loans BETWEEN 0 AND total_loans) IS TRUE AS counts_valid,
           (default_rate_pct = {rounded_quotient("100 * defaulted_loans", "total_loans", 2)}) IS TRUE
               AS rate_matches,
           (avg_loan_amount = {rounded_quotient("total_loan_amount", "total_loans", 2)}) IS TRUE
               AS amount_matches,
           avg_loan_percent_income IS NOT NULL
               AND risk_bucket = {bucket("avg_loan_percent_income")} AS ratio_in_bucket,
           counts_valid AND rate_matches AND amount_matches AND ratio_in_bucket AS all_passed
    FROM ({GOLD_SUMMARY})"""
