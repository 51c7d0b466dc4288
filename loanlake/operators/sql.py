"""Independent DuckDB SQL reference implementations of this package's queries.

The statements expect one view per input table. Tests compare each query with its reference SQL,
and the reference SQL in other packages builds on these statements.
"""

from loanlake.schema import GRADES


def rounded_quotient(numerator: str, denominator: str, places: int) -> str:
    """Return SQL that divides two integers, rounding half away from zero."""
    num = f"({numerator})::HUGEINT"
    denom = f"nullif(({denominator})::HUGEINT, 0)"
    scale = 10**places
    return f"(sign({num}) * ((2 * abs({num}) * {scale} + {denom}) // (2 * {denom}))) / {scale}"


def rounded_mean(column: str, places: int) -> str:
    """Return SQL for the exactly rounded mean of a double column, summed at 12 decimal places."""
    scaled_sum = f"sum(round({column} * 1e12)::HUGEINT)"
    return rounded_quotient(scaled_sum, f"count({column})::HUGEINT * {10**12}", places)


def bucket(ratio: str) -> str:
    """Return SQL that maps a ratio to its risk bucket."""
    return f"CASE WHEN {ratio} < 2e-1 THEN 'low' WHEN {ratio} < 4e-1 THEN 'medium' ELSE 'high' END"


def band(value: str, *edges: int) -> str:
    """Return SQL for a value's band index: 1 plus the number of edges at or below it."""
    return "1 + " + " + ".join(f"({value} >= {edge})::INT" for edge in edges)


def cleaned_loans_sql(loans: str) -> str:
    """Return SQL that applies the cleaning rules to a loans subquery."""
    return f"""
        SELECT * REPLACE (
                   coalesce(person_emp_length, 0) AS person_emp_length,
                   coalesce(loan_int_rate, avg(loan_int_rate) OVER ()) AS loan_int_rate),
               {STATUS_LABEL} AS loan_status_label,
               {RISK_BUCKET} AS risk_bucket
        FROM ({loans}) WHERE {IS_KEPT}"""


def gold(loans: str) -> str:
    """Return SQL that builds the gold summary from a subquery of uncleaned loans."""
    return f"""
        SELECT {SEGMENT},
               count(*) AS total_loans,
               (count(*) - sum(loan_status))::BIGINT AS paid_loans,
               sum(loan_status)::BIGINT AS defaulted_loans,
               {ROUNDED_DEFAULT_RATE} AS default_rate_pct,
               {rounded_quotient("sum(loan_amnt)", "count(loan_amnt)", 2)} AS avg_loan_amount,
               sum(loan_amnt)::BIGINT AS total_loan_amount,
               {rounded_mean("loan_int_rate", 2)} AS avg_interest_rate,
               {rounded_quotient("sum(person_income)", "count(person_income)", 2)} AS avg_person_income,
               {rounded_mean("loan_percent_income", 4)} AS avg_loan_percent_income,
               coalesce({ROUNDED_DEFAULT_RATE} >= 25, false) AS high_default_flag
        FROM ({cleaned_loans_sql(loans)}) GROUP BY {SEGMENT}"""


def merged_book_sql(predicate: str = "true") -> str:
    """Return SQL that merges updates into the loan book, filtering both by ``predicate`` first."""
    return f"""
        WITH winners AS (
            SELECT * FROM loan_updates WHERE {predicate}
            QUALIFY row_number() OVER (
                PARTITION BY loan_id ORDER BY reported_at DESC, update_id DESC) = 1)
        SELECT * EXCLUDE (update_id, change_type), update_id AS last_update_id
        FROM winners WHERE change_type <> 'delete'
        UNION ALL
        SELECT DISTINCT *, NULL FROM loans
        WHERE {predicate} AND loan_id NOT IN (SELECT loan_id FROM winners)"""


def as_integer(text: str, sql_type: str = "INT") -> str:
    """Return SQL that casts text to an integer, or null if it is invalid."""
    return f"TRY_CAST(regexp_extract({text}, '^ *([+-]?[0-9]+) *$', 1) AS {sql_type})"


def as_double(text: str) -> str:
    """Return SQL that casts text to a double, or null if it is invalid or infinite."""
    pattern = r"^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *$"
    value = f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN NOT isinf({value}) THEN {value} END"


def field(name: str) -> str:
    """Return SQL that extracts the named column's text from a ``SPLIT_RECORDS`` row."""
    return f"nullif(fields[list_position(names, '{name}')], '')"


SEGMENT = "loan_grade, risk_bucket, loan_intent"
GOLD_ORDER = f"default_rate_pct DESC, total_loans DESC, {SEGMENT}"
IS_KEPT = "person_age BETWEEN 18 AND 100 AND coalesce(person_emp_length, 0) <= 60"
RISK_BUCKET = bucket("loan_percent_income")
STATUS_LABEL = "CASE WHEN loan_status = 1 THEN 'default' ELSE 'paid' END"
ROUNDED_DEFAULT_RATE = rounded_quotient(
    "100 * sum(loan_status)", "count(loan_status)", 2
)

KEPT_ROWS = f"SELECT *, {RISK_BUCKET} AS risk_bucket FROM loans WHERE {IS_KEPT}"
KEPT_LOANS = f"SELECT DISTINCT * FROM ({KEPT_ROWS})"
OUTCOMES = f"SELECT * FROM ({KEPT_LOANS}) WHERE loan_status IN (0, 1)"

SPLIT_LINES = r"""
    SELECT *,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           [CASE WHEN raw LIKE '"%'
                 THEN replace(regexp_replace(raw, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                 ELSE raw END
            FOR raw IN regexp_extract_all(
                ',' || if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
                ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
           ] AS fields
    FROM loan_csv_lines"""

HEADERS = f"""
    SELECT file_name, fields AS written_names, [lower(name) FOR name IN fields] AS names
    FROM ({SPLIT_LINES}) WHERE is_header"""

SPLIT_RECORDS = f"""
    SELECT * FROM ({SPLIT_LINES}) JOIN ({HEADERS}) USING (file_name)
    WHERE NOT is_header AND trim(line_text, ' ') <> ''"""

TYPED_FIELDS = f"""
    {as_integer(field("loan_id"), "BIGINT")} AS loan_id,
    {as_integer(field("person_age"))} AS person_age,
    {as_integer(field("person_income"))} AS person_income,
    {as_double(field("person_emp_length"))} AS person_emp_length,
    {field("loan_intent")} AS loan_intent,
    {field("loan_grade")} AS loan_grade,
    {as_integer(field("loan_amnt"))} AS loan_amnt,
    {as_double(field("loan_int_rate"))} AS loan_int_rate,
    {as_integer(field("loan_status"))} AS loan_status,
    {as_double(field("loan_percent_income"))} AS loan_percent_income,
    {field("housing")} AS housing,
    {field("loan_note")} AS loan_note"""

STANDARDIZE_LOAN_TYPES = (
    f"SELECT file_name, line_no, {TYPED_FIELDS} FROM ({SPLIT_RECORDS})"
)

INFER_RAW_SCHEMA = f"""
    WITH declared AS (
        SELECT file_name, unnest(written_names) AS column_name,
               generate_subscripts(written_names, 1)::INT AS column_no
        FROM ({HEADERS})),
    cells AS (
        SELECT declared.*, line_no, nullif(fields[column_no], '') AS cell
        FROM declared LEFT JOIN ({SPLIT_RECORDS}) USING (file_name))
    SELECT file_name, column_no, column_name,
           CASE count(cell)
               WHEN 0 THEN 'string'
               WHEN count({as_integer("cell")}) THEN 'int'
               WHEN count({as_integer("cell", "BIGINT")}) THEN 'bigint'
               WHEN count({as_double("cell")}) THEN 'double'
               ELSE 'string' END AS inferred_type,
           count(line_no) - count(cell) AS null_count
    FROM cells GROUP BY file_name, column_no, column_name"""

FILTER_AGE = "SELECT * FROM loans WHERE person_age BETWEEN 18 AND 100"
FILTER_EMP_LENGTH = "SELECT * FROM loans WHERE coalesce(person_emp_length, 0) <= 60"
FILL_EMP_LENGTH = """
    SELECT * REPLACE (coalesce(person_emp_length, 0) AS person_emp_length) FROM loans"""
MEAN_INTEREST_RATE = (
    f"SELECT avg(loan_int_rate) AS mean_interest_rate FROM loans WHERE {IS_KEPT}"
)
IMPUTE_INTEREST_RATE = f"""
    SELECT * REPLACE (coalesce(loan_int_rate, ({MEAN_INTEREST_RATE})) AS loan_int_rate)
    FROM loans WHERE {IS_KEPT}"""
LABEL_STATUS = f"SELECT *, {STATUS_LABEL} AS loan_status_label FROM loans"
BUCKET_RISK = f"SELECT *, {RISK_BUCKET} AS risk_bucket FROM loans"
CLEAN_LOANS = cleaned_loans_sql("FROM loans")

GOLD_SUMMARY = gold("FROM loans")
GOLD_AS_OF = gold(merged_book_sql("received_at < TIMESTAMP '2024-01-01'"))
GROUP_SEGMENTS = (
    f"SELECT * EXCLUDE (paid_loans, high_default_flag) FROM ({GOLD_SUMMARY})"
)
TOTAL_LOANS = f"SELECT {SEGMENT}, total_loans FROM ({GOLD_SUMMARY})"
DEFAULTED_LOANS = f"SELECT {SEGMENT}, defaulted_loans FROM ({GOLD_SUMMARY})"
DEFAULT_RATE_PCT = f"SELECT {SEGMENT}, default_rate_pct FROM ({GOLD_SUMMARY})"
AVG_LOAN_AMOUNT = f"SELECT {SEGMENT}, avg_loan_amount FROM ({GOLD_SUMMARY})"
TOTAL_LOAN_AMOUNT = f"SELECT {SEGMENT}, total_loan_amount FROM ({GOLD_SUMMARY})"
AVG_INTEREST_RATE = f"SELECT {SEGMENT}, avg_interest_rate FROM ({GOLD_SUMMARY})"
AVG_PERSON_INCOME = f"SELECT {SEGMENT}, avg_person_income FROM ({GOLD_SUMMARY})"
AVG_LOAN_PERCENT_INCOME = (
    f"SELECT {SEGMENT}, avg_loan_percent_income FROM ({GOLD_SUMMARY})"
)
PAID_LOANS = (
    f"SELECT {SEGMENT}, total_loans, defaulted_loans, paid_loans FROM ({GOLD_SUMMARY})"
)
HIGH_DEFAULT_FLAG = (
    f"SELECT {SEGMENT}, default_rate_pct, high_default_flag FROM ({GOLD_SUMMARY})"
)

RANK_SEGMENTS = f"""
    SELECT (row_number() OVER (ORDER BY {GOLD_ORDER}))::INT AS segment_rank, *
    FROM ({GOLD_SUMMARY})"""
TOP_SEGMENTS = f"SELECT * FROM ({RANK_SEGMENTS}) WHERE segment_rank <= 30"
PREVIEW_GOLD = f"SELECT * FROM ({GOLD_SUMMARY}) ORDER BY {SEGMENT} LIMIT 20"

_GRADE_SORT = f"coalesce(list_position({list(GRADES)}, loan_grade), 8) AS grade_sort"
_RISK_SORT = "list_position(['low', 'medium', 'high'], risk_bucket) AS risk_sort"
_RATE_BAND = f"""
    {band("avg_interest_rate", 10, 15, 20)} AS rate_band_sort,
    ['Under 10%', '10% to under 15%', '15% to under 20%', '20% and over'][rate_band_sort]
        AS rate_band"""
_COUNT_BAND = f"""
    {band("total_loans", 10, 100, 500, 1000)} AS count_band_sort,
    ['Under 10', '10 to under 100', '100 to under 500', '500 to under 1,000',
     '1,000 and over'][count_band_sort] AS count_band"""
_AMOUNT_BAND = f"""
    {band("avg_loan_amount", 10000, 15000, 20000)} AS amount_band_sort,
    ['Under 10,000', '10,000 to under 15,000', '15,000 to under 20,000',
     '20,000 and over'][amount_band_sort] AS amount_band"""
_WORDS = r"lower(trim(regexp_replace(coalesce(loan_intent, ''), '[\s_]+', ' ', 'g')))"
_LABELS = f"""
    CASE {_WORDS}
        WHEN '' THEN 'Not stated'
        WHEN 'debtconsolidation' THEN 'Debt consolidation'
        WHEN 'homeimprovement' THEN 'Home improvement'
        ELSE upper({_WORDS}[1]) || {_WORDS}[2:] END AS purpose_label,
    upper(risk_bucket[1]) || risk_bucket[2:] || ' risk' AS risk_label"""

GRADE_SORT_KEY = f"SELECT *, {_GRADE_SORT} FROM ({GOLD_SUMMARY})"
RISK_SORT_KEY = f"SELECT *, {_RISK_SORT} FROM ({GOLD_SUMMARY})"
INTEREST_RATE_BAND = f"SELECT *, {_RATE_BAND} FROM ({GOLD_SUMMARY})"
LOAN_COUNT_BAND = f"SELECT *, {_COUNT_BAND} FROM ({GOLD_SUMMARY})"
LOAN_AMOUNT_BAND = f"SELECT *, {_AMOUNT_BAND} FROM ({GOLD_SUMMARY})"
REPORT_LABELS = f"SELECT *, {_LABELS} FROM ({GOLD_SUMMARY})"
REPORT_COLUMNS = f"""
    {_GRADE_SORT}, {_RISK_SORT}, {_RATE_BAND}, {_COUNT_BAND}, {_AMOUNT_BAND}, {_LABELS}"""
