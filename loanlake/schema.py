"""Schemas and categorical values for the data lake's tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Standard values of the three segment keys. Grades and buckets are ordered from best to worst.
GRADES = ("A", "B", "C", "D", "E", "F", "G")
RISK_BUCKETS = ("low", "medium", "high")
PURPOSES = (
    "DEBTCONSOLIDATION",
    "EDUCATION",
    "HOMEIMPROVEMENT",
    "MEDICAL",
    "PERSONAL",
    "VENTURE",
)

SEGMENT_KEYS = ("loan_grade", "risk_bucket", "loan_intent")


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# The nine columns required for cleaning and the gold summary. Other columns pass through.
CORE_SCHEMA = StructType(
    _fields(
        person_age=IntegerType(),
        person_income=IntegerType(),
        person_emp_length=DoubleType(),
        loan_intent=StringType(),
        loan_grade=StringType(),
        loan_amnt=IntegerType(),
        loan_int_rate=DoubleType(),
        loan_status=IntegerType(),
        loan_percent_income=DoubleType(),
    )
)
CORE_COLUMNS = tuple(CORE_SCHEMA.names)
NUMERIC_CORE_COLUMNS = tuple(f.name for f in CORE_SCHEMA if f.dataType != StringType())

# One record of a delivered CSV file.
RECORD_SCHEMA = StructType(
    _fields(loan_id=LongType())
    + CORE_SCHEMA.fields
    + _fields(housing=StringType(), loan_note=StringType())
)

# Fields not declared in any schema, keyed by their column names in the source file's header.
EXTRA_COLUMNS_FIELD = StructField(
    "further_columns",
    MapType(StringType(), StructType(_fields(type=StringType(), text=StringType()))),
)

# A cleaned record, and the provenance columns stored with it in the processed layer.
PROCESSED_RECORD_SCHEMA = StructType(
    RECORD_SCHEMA.fields
    + _fields(loan_status_label=StringType(), risk_bucket=StringType())
)
PROVENANCE_SCHEMA = StructType(
    _fields(file_name=StringType(), line_no=LongType()) + [EXTRA_COLUMNS_FIELD]
)

LINES_SCHEMA = StructType(
    _fields(file_name=StringType(), line_no=LongType(), line_text=StringType())
)

LOANS_SCHEMA = StructType(
    _fields(
        loan_id=LongType(),
        borrower_id=LongType(),
        originator_id=LongType(),
        issue_date=DateType(),
        reported_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
    )
    + CORE_SCHEMA.fields
    + _fields(housing=StringType(), loan_note=StringType())
)

UPDATES_SCHEMA = StructType(
    _fields(update_id=LongType(), change_type=StringType()) + LOANS_SCHEMA.fields
)

GUARANTORS_SCHEMA = StructType(
    _fields(loan_id=LongType(), guarantor_id=LongType(), signed_on=DateType())
)

ORIGINATORS_SCHEMA = StructType(
    _fields(
        originator_id=LongType(),
        parent_id=LongType(),
        originator_name=StringType(),
        channel=StringType(),
    )
)

GOLD_SCHEMA = StructType(
    _fields(
        loan_grade=StringType(),
        risk_bucket=StringType(),
        loan_intent=StringType(),
        total_loans=LongType(),
        paid_loans=LongType(),
        defaulted_loans=LongType(),
        default_rate_pct=DoubleType(),
        avg_loan_amount=DoubleType(),
        total_loan_amount=LongType(),
        avg_interest_rate=DoubleType(),
        avg_person_income=DoubleType(),
        avg_loan_percent_income=DoubleType(),
        high_default_flag=BooleanType(),
    )
)
GOLD_COLUMNS = tuple(GOLD_SCHEMA.names)

# The CSV export has the gold columns, with the grade moved to the end.
EXPORT_COLUMNS = (*GOLD_COLUMNS[1:], "loan_grade")
