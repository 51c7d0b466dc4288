"""Audits of cleaning rule impact and gold layer consistency. Counts include duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.exact import ExactSum, rounded_quotient
from loanlake.functions.loans import risk_bucket_for_ratio, drop_reason
from loanlake.functions.measures import DECIMAL_PLACES
from loanlake.operators.totals import rate_totals, with_imputed_rates
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.schema import SEGMENT_KEYS

_DROP_REASONS = ("age_missing", "age_out_of_range", "employment_too_long")

# How cleaning handles nulls in each column.
_TREATMENTS = {
    "person_emp_length": "employment_filled",
    "loan_int_rate": "rate_imputed",
    "loan_status": "unknown_status_as_paid",
    "loan_percent_income": "unknown_ratio_as_high",
}


def cleaning_rule_audit(loans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the raw rows that each cleaning rule drops, imputes or labels, per grade."""
    reason = F.col("reason")
    is_valid = reason.isNull()
    duplicate_count = F.count_if(is_valid) - F.count_distinct(
        F.when(is_valid, F.col("loan_id"))
    )
    return (
        loans.withColumn("reason", drop_reason(rules))
        .groupBy("loan_grade")
        .agg(
            F.count("*").alias("raw_rows"),
            *(F.count_if(reason == name).alias(name) for name in _DROP_REASONS),
            F.count_if(is_valid).alias("kept_rows"),
            *(
                F.count_if(is_valid & F.isnull(c)).alias(name)
                for c, name in _TREATMENTS.items()
            ),
            duplicate_count.alias("repeated_rows"),
        )
    )


def imputation_bias_by_grade(loans: DataFrame) -> DataFrame:
    """Measure how global mean imputation shifts each grade's mean rate, for valid loans only."""
    observed_rates = ExactSum.stored("rate")
    return (
        with_imputed_rates(rate_totals(loans, ["loan_grade"]))
        .select(
            "loan_grade",
            "total_loans",
            (F.col("total_loans") - F.col(observed_rates.values)).alias(
                "missing_rates"
            ),
            "global_mean_rate",
            observed_rates.mean().alias("observed_mean_rate"),
            ExactSum.stored("filled").mean().alias("filled_mean_rate"),
        )
        .withColumn(
            "distortion", F.try_divide("filled_mean_rate", "observed_mean_rate")
        )
    )


def audit_gold_invariants(gold: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Check that each segment's measures are consistent. A check with a null operand fails."""
    loan_count = F.col("total_loans")
    default_count = F.col("defaulted_loans")
    ratio = F.col("avg_loan_percent_income")

    def average_per_loan(total: str) -> Column:
        return rounded_quotient(total, "total_loans", DECIMAL_PLACES)

    checks = {
        "counts_valid": default_count.between(0, loan_count),
        "rate_matches": F.col("default_rate_pct")
        == average_per_loan("100 * defaulted_loans"),
        "amount_matches": F.col("avg_loan_amount")
        == average_per_loan("total_loan_amount"),
        "ratio_in_bucket": ratio.isNotNull()
        & (risk_bucket_for_ratio(ratio, rules.risk_edges) == F.col("risk_bucket")),
    }
    flags = (check.eqNullSafe(True).alias(name) for name, check in checks.items())
    return gold.select(*SEGMENT_KEYS, loan_count, *flags).withColumn(
        "all_passed", F.least(*checks)
    )
