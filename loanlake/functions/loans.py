"""Row-level predicates and labels for loans."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.schema import RISK_BUCKETS


def age_within(min_age: int, max_age: int) -> Column:
    """Check that the borrower's age is in the inclusive range; null if the age is null."""
    return F.col("person_age").between(min_age, max_age)


def employment_within(max_length: float) -> Column:
    """Check that the employment length is null or within the limit. NaN exceeds every limit."""
    emp_length = F.col("person_emp_length")
    return emp_length.isNull() | (emp_length <= max_length)


def is_kept(rules: Rules = DEFAULT_RULES) -> Column:
    """Check that the loan passes the cleaning rules. Supports Parquet predicate pushdown."""
    return age_within(rules.min_age, rules.max_age) & employment_within(
        rules.max_emp_length
    )


def drop_reason(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the first cleaning rule the loan fails, or null if it passes all of them."""
    return (
        F.when(F.col("person_age").isNull(), "age_missing")
        .when(~age_within(rules.min_age, rules.max_age), "age_out_of_range")
        .when(~employment_within(rules.max_emp_length), "employment_too_long")
    )


def is_default() -> Column:
    """The loan has defaulted; null for an unknown status."""
    return F.col("loan_status") == 1


def has_outcome() -> Column:
    """Check whether the loan status is a known outcome: 0 (paid) or 1 (default)."""
    return F.col("loan_status").isin(0, 1)


def is_delete() -> Column:
    """Check whether the change record is a delete."""
    return F.col("change_type").eqNullSafe("delete")


def status_label() -> Column:
    """Return ``default`` for status 1 and ``paid`` for anything else, including null."""
    return F.when(is_default(), "default").otherwise("paid")


def risk_bucket_for_ratio(
    ratio: Column, edges: tuple[float, float] = DEFAULT_RULES.risk_edges
) -> Column:
    """The risk bucket of a loan-to-income ratio. An unknown ratio is taken as high risk."""
    low, medium, high = RISK_BUCKETS
    return F.when(ratio < edges[0], low).when(ratio < edges[1], medium).otherwise(high)
