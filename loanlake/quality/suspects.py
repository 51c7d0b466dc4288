"""Anomaly checks for individual loans that pass cleaning. Each loan is counted once."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.exact import double_to_decimal
from loanlake.functions.loans import risk_bucket_for_ratio
from loanlake.operators.cleaning import deduplicate_loans
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.scale.joins import lookup_join
from loanlake.scale.ordered import OrderedGroups
from loanlake.scale.ranks import cumulative_counts, value_at

# Compare as doubles, falling back to exact decimals when the difference is smaller than this.
_FLOAT_EPSILON = 1e-6


def ratio_mismatch_loans(
    loans: DataFrame, tolerance: float = 0.01, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find loans whose reported loan-to-income ratio is missing or off by over ``tolerance``."""
    amount = F.col("loan_amnt")
    income = F.col("person_income")
    reported = F.col("loan_percent_income")
    computed = F.try_divide(amount, income)
    excess = F.abs(reported - computed) - tolerance
    decimal_mismatch = F.abs(
        double_to_decimal(reported) * income - amount
    ) > income * Decimal(str(tolerance))
    is_mismatch = F.when(F.abs(excess) < _FLOAT_EPSILON, decimal_mismatch).otherwise(
        excess > 0
    )
    return (
        loans.where(
            amount.isNotNull() & (income > 0) & (reported.isNull() | is_mismatch)
        )
        .select(
            "loan_id",
            reported.alias("reported_ratio"),
            computed.alias("computed_ratio"),
            risk_bucket_for_ratio(reported, rules.risk_edges).alias("reported_bucket"),
            risk_bucket_for_ratio(computed, rules.risk_edges).alias("computed_bucket"),
        )
        .distinct()
    )


def find_rebooked_loans(loans: DataFrame, within_days: int = 3) -> DataFrame:
    """Find loans issued shortly after another with the same borrower, amount and purpose."""
    keys = ["borrower_id", "loan_amnt", "loan_intent"]
    bookings = deduplicate_loans(
        loans.dropna(subset=[*keys, "issue_date"]), *keys, "issue_date"
    )
    ordered_bookings = OrderedGroups.of(bookings, keys, ["issue_date", "loan_id"])
    return (
        ordered_bookings.scan(previous={"earlier": F.struct("loan_id", "issue_date")})
        .frame.select(
            "loan_id",
            F.col("earlier.loan_id").alias("earlier_loan_id"),
            "borrower_id",
            "loan_amnt",
            F.datediff("issue_date", "earlier.issue_date").alias("days_apart"),
        )
        .where(F.col("days_apart") <= within_days)
    )


def rate_outliers_by_grade(loans: DataFrame, iqr_scale: float = 3.0) -> DataFrame:
    """Find loans whose rate is more than ``iqr_scale`` IQRs outside their grade's quartiles."""
    rate = F.col("loan_int_rate")
    loan_rates = loans.where(rate.isNotNull()).select("loan_id", "loan_grade", rate)

    def compute_bound(quartile: str, opposite: str) -> Column:
        value = double_to_decimal(F.col(quartile))
        exact = value + (value - double_to_decimal(F.col(opposite))) * Decimal(
            str(iqr_scale)
        )
        approximate = F.col(quartile) + (F.col(quartile) - F.col(opposite)) * iqr_scale
        return F.coalesce(exact.cast("double"), F.nanvl(approximate, F.lit(None)))

    outlier_bounds = (
        cumulative_counts(loan_rates.distinct(), ["loan_grade"], "loan_int_rate")
        .groupBy("loan_grade")
        .agg(
            value_at("loan_int_rate", F.col("count_total") * 0.25).alias(
                "lower_quartile"
            ),
            value_at("loan_int_rate", F.col("count_total") * 0.75).alias(
                "upper_quartile"
            ),
        )
        .withColumn("lowest", compute_bound("lower_quartile", "upper_quartile"))
        .withColumn("highest", compute_bound("upper_quartile", "lower_quartile"))
    )
    side = F.when(rate < F.col("lowest"), "low").when(rate > F.col("highest"), "high")
    return (
        lookup_join(loan_rates, outlier_bounds, ["loan_grade"], match_nulls=True)
        .select(
            *loan_rates.columns, "lower_quartile", "upper_quartile", side.alias("side")
        )
        .where(F.isnotnull("side"))
        .distinct()
    )
