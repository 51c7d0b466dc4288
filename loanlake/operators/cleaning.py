"""Cleaning: drop invalid loans, impute missing values, and add the status label and risk bucket.

Every step is lazy and leaves all other columns unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.exact import ExactSum
from loanlake.functions.loans import (
    age_within,
    risk_bucket_for_ratio,
    employment_within,
    has_outcome,
    is_kept,
    status_label,
)
from loanlake.rules import DEFAULT_RULES, Rules


def filter_age(
    loans: DataFrame,
    lowest: int = DEFAULT_RULES.min_age,
    highest: int = DEFAULT_RULES.max_age,
) -> DataFrame:
    """Keep loans whose borrower's age is non-null and within the inclusive range."""
    return loans.where(age_within(lowest, highest))


def filter_emp_length(
    loans: DataFrame, longest: float = DEFAULT_RULES.max_emp_length
) -> DataFrame:
    """Drop loans with too long an employment, or NaN. Unknown and negative lengths stay."""
    return loans.where(employment_within(longest))


def fill_emp_length(
    loans: DataFrame, years: float = DEFAULT_RULES.missing_emp_length
) -> DataFrame:
    """Fill null employment lengths with ``years``."""
    return loans.withColumn(
        "person_emp_length", F.coalesce("person_emp_length", F.lit(years))
    )


def mean_interest_rate(loans: DataFrame) -> DataFrame:
    """Return one row with the unrounded mean of the non-null rates, or null if there are none."""
    return loans.agg(ExactSum.over("loan_int_rate").mean().alias("mean_interest_rate"))


def impute_interest_rate(
    loans: DataFrame, mean_rate: Column | None = None
) -> DataFrame:
    """Fill null rates with ``mean_rate``, which defaults to the mean rate of ``loans``."""
    if mean_rate is None:
        mean_rate = mean_interest_rate(loans).scalar()
    return loans.withColumn("loan_int_rate", F.coalesce("loan_int_rate", mean_rate))


def label_status(loans: DataFrame) -> DataFrame:
    """Add ``loan_status_label``: ``default`` for status 1, else ``paid``."""
    return loans.withColumn("loan_status_label", status_label())


def bucket_risk(
    loans: DataFrame, edges: tuple[float, float] = DEFAULT_RULES.risk_edges
) -> DataFrame:
    """Add ``risk_bucket``, based on the reported loan-to-income ratio."""
    return loans.withColumn(
        "risk_bucket", risk_bucket_for_ratio(F.col("loan_percent_income"), edges)
    )


def apply_row_level_cleaning(
    loans: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the row-level cleaning steps (all except rate imputation). Safe for streaming."""
    return (
        loans.transform(filter_age, rules.min_age, rules.max_age)
        .transform(filter_emp_length, rules.max_emp_length)
        .transform(fill_emp_length, rules.missing_emp_length)
        .transform(label_status)
        .transform(bucket_risk, rules.risk_edges)
    )


def clean_loans(
    loans: DataFrame, rules: Rules = DEFAULT_RULES, mean_rate: Column | None = None
) -> DataFrame:
    """Run all cleaning steps. Dropped loans never affect the imputed rate; duplicates are kept."""
    return impute_interest_rate(apply_row_level_cleaning(loans, rules), mean_rate)


def kept_rows(loans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass the cleaning filters, with their risk bucket and no imputation."""
    return bucket_risk(loans.where(is_kept(rules)), rules.risk_edges)


def deduplicate_loans(loans: DataFrame, *columns: str) -> DataFrame:
    """Select and deduplicate ``loan_id`` and the given columns. Only these columns are shuffled."""
    return loans.select("loan_id", *columns).distinct()


def outcomes(loans: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated loans whose status is 0 or 1, with that status and the given columns."""
    return deduplicate_loans(loans.where(has_outcome()), "loan_status", *columns)
