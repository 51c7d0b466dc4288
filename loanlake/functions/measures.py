"""Aggregate measures for the gold summary. Sums and means ignore nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.functions.exact import ExactSum, rounded_quotient

# Decimal places of the published figures.
DECIMAL_PLACES = 2
RATIO_DECIMAL_PLACES = 4


def total_loans() -> Column:
    """Return the row count."""
    return F.count("*").alias("total_loans")


def defaulted_loans() -> Column:
    """Count defaulted loans by summing ``loan_status``."""
    return F.sum("loan_status").alias("defaulted_loans")


def default_rate_pct() -> Column:
    """Return the mean of the non-null loan statuses as a percentage."""
    rate = rounded_quotient(
        "100 * sum(loan_status)", "count(loan_status)", DECIMAL_PLACES
    )
    return rate.alias("default_rate_pct")


def avg_loan_amount() -> Column:
    """Return the mean principal."""
    return _rounded_integer_mean("loan_amnt").alias("avg_loan_amount")


def total_loan_amount() -> Column:
    """Return the total principal."""
    return F.sum("loan_amnt").alias("total_loan_amount")


def avg_interest_rate() -> Column:
    """Return the mean interest rate, not weighted by loan amount."""
    return (
        ExactSum.over("loan_int_rate")
        .rounded_mean(DECIMAL_PLACES)
        .alias("avg_interest_rate")
    )


def avg_person_income() -> Column:
    """Return the mean borrower income."""
    return _rounded_integer_mean("person_income").alias("avg_person_income")


def avg_loan_percent_income() -> Column:
    """Return the mean of the loan-to-income ratios, not a ratio of sums."""
    mean = ExactSum.over("loan_percent_income").rounded_mean(RATIO_DECIMAL_PLACES)
    return mean.alias("avg_loan_percent_income")


def gold_measures() -> list[Column]:
    """Return all measures in the gold summary."""
    return [
        total_loans(),
        defaulted_loans(),
        default_rate_pct(),
        avg_loan_amount(),
        total_loan_amount(),
        avg_interest_rate(),
        avg_person_income(),
        avg_loan_percent_income(),
    ]


def _rounded_integer_mean(column: str) -> Column:
    return rounded_quotient(f"sum({column})", f"count({column})", DECIMAL_PLACES)
