"""Exact percentiles, deciles and concentration metrics, computed from value counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.exact import percentage
from loanlake.functions.loans import has_outcome, is_default
from loanlake.operators.cleaning import deduplicate_loans
from loanlake.scale.ranks import cumulative_counts, interpolated_quantile
from loanlake.schema import SEGMENT_KEYS

_MEASURES = ("loan_amnt", "person_income", "loan_int_rate")


def unpivot_measures(loans: DataFrame, *keys: str) -> DataFrame:
    """Unpivot principal, income and rate to keys, ``measure`` and ``value``; drop null values."""
    return loans.unpivot(list(keys), list(_MEASURES), "measure", "value").where(
        F.isnotnull("value")
    )


def segment_percentiles(
    loans: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 95)
) -> DataFrame:
    """Compute interpolated percentiles of principal, income and interest rate per segment.

    Input rows are not deduplicated.
    """
    keys = [*SEGMENT_KEYS, "measure"]
    return (
        cumulative_counts(unpivot_measures(loans, *SEGMENT_KEYS), keys, "value")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("value_count"),
            *(
                interpolated_quantile("value", p / 100).alias(f"p{p}")
                for p in percentiles
            ),
        )
    )


def income_decile_risk(loans: DataFrame) -> DataFrame:
    """Compute default rate and principal per decile of positive income. Ties share a decile."""
    positive_income_df = deduplicate_loans(
        loans.where(F.col("person_income") > 0),
        "person_income",
        "loan_amnt",
        "loan_status",
    )
    income_counts_df = cumulative_counts(
        positive_income_df.withColumn("book", F.lit("all")),
        ["book"],
        "person_income",
        extra=[
            F.sum("loan_amnt").alias("amount"),
            F.count_if(is_default()).alias("defaults"),
            F.count_if(has_outcome()).alias("outcomes"),
        ],
    )
    n_below = F.col("count_upto") - F.col("count")
    decile = F.call_function("div", n_below * 10, F.col("count_total")) + 1
    return income_counts_df.groupBy(decile.cast("int").alias("income_decile")).agg(
        F.sum("count").alias("loan_count"),
        F.min("person_income").alias("min_income"),
        F.max("person_income").alias("max_income"),
        F.sum("amount").alias("total_loan_amount"),
        percentage(F.sum("defaults"), F.sum("outcomes")).alias("default_rate_pct"),
    )


def borrower_concentration(loans: DataFrame) -> DataFrame:
    """Compute the Herfindahl index, top 1% share and Gini index of borrower exposure per grade.

    Gini is defined over all pairs of borrowers, but no self-join is needed: in ascending order, an
    exposure is added once for every smaller one and subtracted once for every larger one.
    """
    eligible_df = loans.where(F.isnotnull("borrower_id") & (F.col("loan_amnt") > 0))
    exposures_df = (
        deduplicate_loans(eligible_df, "loan_grade", "borrower_id", "loan_amnt")
        .groupBy("loan_grade", "borrower_id")
        .agg(F.sum("loan_amnt").alias("exposure"))
    )
    n_tied = F.col("count")
    n_cumulative = F.col("count_upto")
    n_borrowers = F.col("count_total")
    n_below = n_cumulative - n_tied
    n_above = n_borrowers - n_cumulative
    n_top_percent = F.greatest(
        F.lit(0), F.least(n_tied, F.ceil(n_borrowers / 100) - n_above)
    )
    exposure = F.col("exposure").cast("double")
    total = F.sum(n_tied * F.col("exposure"))
    return (
        cumulative_counts(exposures_df, ["loan_grade"], "exposure")
        .groupBy("loan_grade")
        .agg(
            F.sum(n_tied).alias("borrower_count"),
            total.alias("total_exposure"),
            (F.sum(exposure * exposure * n_tied) / total / total).alias("hhi"),
            (F.sum(exposure * n_top_percent) / total).alias("top_percent_share"),
            (
                F.sum(exposure * n_tied * (n_below - n_above)) / F.sum(n_tied) / total
            ).alias("gini"),
        )
    )
