"""Independent DuckDB SQL reference implementations of this package's queries."""

from loanlake.analytics import sql as analytics
from loanlake.operators.sql import (
    CLEAN_LOANS,
    GOLD_ORDER,
    GOLD_SUMMARY,
    INFER_RAW_SCHEMA,
    IS_KEPT,
    REPORT_COLUMNS,
    SPLIT_RECORDS,
    STANDARDIZE_LOAN_TYPES,
    TOP_SEGMENTS,
    TYPED_FIELDS,
    as_double,
    as_integer,
    cleaned_loans_sql,
    field,
    gold,
    merged_book_sql,
)
from loanlake.schema import CORE_COLUMNS, NUMERIC_CORE_COLUMNS

_GRADE_LAST = "* EXCLUDE (loan_grade), loan_grade"

LAND_RAW = """
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no,
           line_text
    FROM loan_csv_lines"""

LAND_RAW_FILES = """
    SELECT file_name, arg_min(line_text, line_no) AS header_line, count(*) AS line_count,
           sum(strlen(line_text))::BIGINT AS byte_count
    FROM loan_csv_lines GROUP BY file_name"""

SCAN_RAW_CSV = f"SELECT {TYPED_FIELDS} FROM ({SPLIT_RECORDS})"
RAW_TO_PROCESSED = cleaned_loans_sql(SCAN_RAW_CSV)

CARRY_FURTHER_COLUMNS = f"""
    WITH kept AS (
        SELECT * FROM (SELECT file_name, line_no, fields, {TYPED_FIELDS} FROM ({SPLIT_RECORDS}))
        WHERE {IS_KEPT}),
    further AS (
        SELECT * FROM ({INFER_RAW_SCHEMA}) WHERE lower(column_name) NOT IN {CORE_COLUMNS}
        QUALIFY column_no = min(column_no) OVER (PARTITION BY file_name, lower(column_name))),
    carried AS (
        SELECT file_name, line_no, column_name, loan_grade, inferred_type AS column_type,
               fields[column_no] AS text
        FROM kept JOIN further USING (file_name))
    SELECT * EXCLUDE (text),
           if(column_type IN ('int', 'bigint'), {as_integer("text", "BIGINT")}, NULL)
               AS integer_value,
           if(column_type = 'double', {as_double("text")}, NULL) AS double_value,
           if(column_type = 'string', text, NULL) AS text_value
    FROM carried WHERE text <> ''"""

WRITE_PROCESSED = f"""
    SELECT loan_grade, count(*) AS row_count, sum(loan_amnt)::BIGINT AS total_loan_amount,
           avg(loan_int_rate) AS avg_interest_rate
    FROM ({CLEAN_LOANS}) GROUP BY loan_grade"""

SCAN_PROCESSED = f"SELECT {_GRADE_LAST} FROM ({CLEAN_LOANS})"

SCAN_PROCESSED_GRADES = f"""
    SELECT loan_id, loan_grade, loan_intent, loan_amnt, loan_int_rate, loan_status_label,
           risk_bucket
    FROM ({CLEAN_LOANS}) WHERE loan_grade IN ('E', 'F', 'G')"""

WRITE_GOLD = f"""
    SELECT loan_grade, count(*) AS segments, sum(total_loans)::BIGINT AS total_loans
    FROM ({GOLD_SUMMARY}) GROUP BY loan_grade"""

SCAN_GOLD = f"SELECT {_GRADE_LAST} FROM ({GOLD_SUMMARY})"
EXPORT_GOLD_CSV = f"""
    SELECT *, row_number() OVER (ORDER BY {GOLD_ORDER}) AS row_no FROM ({SCAN_GOLD})"""
REFRESH_REPORT_TABLE = f"SELECT *, {REPORT_COLUMNS} FROM ({GOLD_SUMMARY})"
RUN_LAKE_END_TO_END = f"SELECT {_GRADE_LAST} FROM ({gold(SCAN_RAW_CSV)})"

_ANSWERS = " UNION ALL BY NAME ".join(
    f"SELECT '{question}' AS question, * FROM ({statement})"
    for question, statement in {
        "default_rate_by_grade": analytics.DEFAULT_RATE_BY_GRADE,
        "default_rate_by_purpose": analytics.DEFAULT_RATE_BY_PURPOSE,
        "interest_by_segment": analytics.INTEREST_BY_SEGMENT,
        "exposure_concentration": analytics.EXPOSURE_CONCENTRATION,
        "income_vs_risk": analytics.INCOME_VS_RISK,
        "watchlist": analytics.WATCHLIST,
        "top_segments": TOP_SEGMENTS,
    }.items()
)

ANSWER_LAKE_QUESTIONS = f"""
    WITH loans AS MATERIALIZED ({SCAN_RAW_CSV})
    SELECT question, coalesce(risk_rank, exposure_rank, segment_rank) AS answer_rank, loan_grade,
           risk_bucket, loan_intent, income_band, total_loans, paid_loans, defaulted_loans,
           default_rate_pct, avg_loan_amount, total_loan_amount, avg_interest_rate,
           min_interest_rate, max_interest_rate, avg_person_income, avg_loan_percent_income,
           high_default_flag, share_pct, running_share_pct
    FROM ({_ANSWERS})"""

LAYER_ROW_COUNTS = f"""
    WITH totals (layers, row_count, loans, amount, defaults) AS (
        SELECT ['raw'], count(*), count(*), sum(loan_amnt), sum(loan_status)
        FROM ({SCAN_RAW_CSV})
        UNION ALL
        SELECT ['cleaned', 'processed'], count(*), count(*), sum(loan_amnt), sum(loan_status)
        FROM ({RAW_TO_PROCESSED})
        UNION ALL
        SELECT ['gold', 'gold_reread'], count(*), sum(total_loans), sum(total_loan_amount),
               sum(defaulted_loans)
        FROM ({RUN_LAKE_END_TO_END}))
    SELECT unnest(layers) AS layer, row_count, coalesce(loans, 0)::BIGINT AS loan_count,
           coalesce(amount, 0)::BIGINT AS total_loan_amount,
           coalesce(defaults, 0)::BIGINT AS defaulted_loans
    FROM totals"""

LOAD_NEW_FILES = f"""
    WITH contents AS (
        SELECT file_name, list(line_text ORDER BY line_no) AS content
        FROM loan_csv_lines GROUP BY file_name),
    verdicts AS (
        SELECT file_name, nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of
        FROM contents)
    SELECT v.file_name, if(copy_of IS NULL, 'loaded', 'skipped') AS outcome, copy_of,
           count(line_no) AS stored_records, coalesce(sum(loan_amnt), 0)::BIGINT AS stored_amount
    FROM verdicts v
    LEFT JOIN ({STANDARDIZE_LOAN_TYPES}) r ON r.file_name = v.file_name AND copy_of IS NULL
    GROUP BY v.file_name, copy_of"""

_UNREADABLE = " ".join(
    f"WHEN {name} IS NULL AND {field(name)} IS NOT NULL THEN '{name}'"
    for name in NUMERIC_CORE_COLUMNS
)

QUARANTINE_BAD_RECORDS = f"""
    WITH typed AS (SELECT *, {TYPED_FIELDS} FROM ({SPLIT_RECORDS})),
    checked AS (
        SELECT *, CASE WHEN len(fields) <> len(names) THEN NULL {_UNREADABLE} END AS bad_column
        FROM typed)
    SELECT file_name, line_no, line_text,
           CASE WHEN len(fields) <> len(names) THEN 'field_count'
                WHEN bad_column IS NOT NULL THEN 'bad_number'
                WHEN person_age IS NULL THEN 'age_missing'
                WHEN person_age NOT BETWEEN 18 AND 100 THEN 'age_out_of_range'
                WHEN person_emp_length > 60 THEN 'employment_too_long' END AS reason,
           bad_column
    FROM checked WHERE reason IS NOT NULL"""

MERGE_LOAN_UPDATES = merged_book_sql()
REFRESH_GOLD_INCREMENTALLY = gold(MERGE_LOAN_UPDATES)

LOAN_VERSION_HISTORY = """
    WITH records AS (
        SELECT loan_id, 0 AS source, reported_at, 0 AS update_id, false AS deleted,
               loan_grade, loan_status, loan_int_rate
        FROM loans
        UNION
        SELECT loan_id, 1, reported_at, update_id, change_type = 'delete',
               loan_grade, loan_status, loan_int_rate
        FROM loan_updates),
    states AS (
        SELECT *, if(deleted, ['deleted'], [loan_grade, loan_status::TEXT, loan_int_rate::TEXT])
                      AS state,
               row_number() OVER (PARTITION BY loan_id ORDER BY source, reported_at, update_id)
                   AS place
        FROM records),
    starts AS (
        SELECT * FROM states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY loan_id ORDER BY place)),
    versions AS (
        SELECT *, lead(reported_at) OVER loan AS valid_to,
               lead(place) OVER loan IS NULL AS is_current
        FROM starts WINDOW loan AS (PARTITION BY loan_id ORDER BY place))
    SELECT loan_id, (row_number() OVER (PARTITION BY loan_id ORDER BY place))::INT AS version_no,
           loan_grade, loan_status, loan_int_rate, reported_at AS valid_from, valid_to, is_current
    FROM versions WHERE NOT deleted"""
