"""Compute the gold layer from additive per-segment totals.

Rounded averages cannot be re-aggregated, but their underlying sums can. Totals also allow
deferred imputation: each segment only counts its missing rates, and the global mean is applied at
the end. As a result, raw loans can be aggregated in a single scan, streaming state is limited to a
few values per segment, and a changed loan's previous contribution can be retracted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.exact import ExactSum, rounded_quotient
from loanlake.functions.measures import DECIMAL_PLACES, RATIO_DECIMAL_PLACES
from loanlake.operators.cleaning import kept_rows
from loanlake.operators.summary import add_derived_gold_columns
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.schema import SEGMENT_KEYS

_INTEGER_COLUMNS = ("loan_status", "loan_amnt", "person_income")


def summarize_book(loans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the same rows as ``gold_summary(clean_loans(loans))`` in a single scan."""
    return gold_from_totals(segment_totals(loans, rules), rules)


def segment_totals(
    loans: DataFrame, rules: Rules = DEFAULT_RULES, weight: str = "1"
) -> DataFrame:
    """Aggregate counts and sums per segment for raw loans that pass the cleaning filters.

    Args:
        weight: Column holding each row's weight. A weight of -1 retracts the loan when the
            result is merged into existing totals.
    """
    sum_inputs = {"total_loans": "1"}
    for name in _INTEGER_COLUMNS:
        sum_inputs[f"{name}_values"] = f"int({name} IS NOT NULL)"
        sum_inputs[f"{name}_sum"] = f"coalesce({name}, 0L)"
    weighted_sum = f"sum({{}} * {weight})"
    return (
        kept_rows(loans, rules)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            *(
                F.expr(f"{weighted_sum.format(expr)} AS {name}")
                for name, expr in sum_inputs.items()
            ),
            *ExactSum.of("loan_int_rate").map(weighted_sum).named("rate"),
            *ExactSum.of("loan_percent_income").map(weighted_sum).named("ratio"),
        )
    )


def merge_totals(totals: DataFrame, delta: DataFrame) -> DataFrame:
    """Sum two sets of totals by segment, dropping segments with no remaining loans."""
    sums = (
        F.sum(name).alias(name) for name in totals.columns if name not in SEGMENT_KEYS
    )
    merged = totals.unionByName(delta).groupBy(*SEGMENT_KEYS).agg(*sums)
    return merged.where(F.col("total_loans") > 0)


def gold_from_totals(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derive the gold summary rows from segment totals."""

    def sum_or_null(name: str) -> Column:
        return F.expr(f"if({name}_values > 0, {name}_sum, NULL)")

    def mean(name: str, times: int = 1) -> Column:
        return rounded_quotient(
            f"{times} * {name}_sum", f"{name}_values", DECIMAL_PLACES
        )

    segments = with_imputed_rates(totals).withColumns(
        {
            "defaulted_loans": sum_or_null("loan_status"),
            "default_rate_pct": mean("loan_status", times=100),
            "avg_loan_amount": mean("loan_amnt"),
            "total_loan_amount": sum_or_null("loan_amnt"),
            "avg_interest_rate": ExactSum.stored("filled").rounded_mean(DECIMAL_PLACES),
            "avg_person_income": mean("person_income"),
            "avg_loan_percent_income": ExactSum.stored("ratio").rounded_mean(
                RATIO_DECIMAL_PLACES
            ),
        }
    )
    return add_derived_gold_columns(segments, rules)


def rate_totals(
    loans: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``total_loans``, the exact sum ``rate`` and any extra aggregates per group."""
    sums = ExactSum.over("loan_int_rate").named("rate")
    return loans.groupBy(*keys).agg(
        F.count("*").alias("total_loans"), *sums, *extra_aggs
    )


def with_imputed_rates(totals: DataFrame) -> DataFrame:
    """Impute missing interest rates at the segment level.

    Adds ``global_mean_rate`` and the exact sum ``filled``, which substitutes that mean for each
    missing rate.
    """
    observed_sum = ExactSum.stored("rate")
    global_sum = observed_sum.map("sum({}) OVER ()")
    imputed_sum = ExactSum.of("global_mean_rate").map(
        f"{{}} * (total_loans - {observed_sum.values})"
    )
    with_mean = totals.withColumn("global_mean_rate", global_sum.mean())
    return with_mean.select("*", *observed_sum.plus(imputed_sum).named("filled"))
