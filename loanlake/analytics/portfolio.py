"""Dashboard reports on defaults, interest rates and exposure. Aggregates include duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanlake.functions import measures
from loanlake.functions.bands import band_number
from loanlake.functions.exact import ExactSum, percentage, rounded_quotient
from loanlake.operators.cleaning import deduplicate_loans
from loanlake.operators.summary import (
    gold_order,
    group_segments,
    high_default_flag,
    key_order,
)
from loanlake.operators.totals import rate_totals, with_imputed_rates
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.scale.joins import lookup_join
from loanlake.scale.ranks import top_n_per_group
from loanlake.schema import PURPOSES, SEGMENT_KEYS

INCOME_EDGES = (40_000, 60_000, 100_000)
WATCHLIST_MIN_LOANS = 30


def segment_defaults(
    loans: DataFrame, keys: Sequence[str] = SEGMENT_KEYS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the gold summary's counts, principal, default rate and high-default flag.

    Columns needed only for averages are not read. The result can be passed as ``gold`` to any
    function in this module.
    """
    aggregations = [
        measures.total_loans(),
        measures.defaulted_loans(),
        measures.default_rate_pct(),
        measures.total_loan_amount(),
    ]
    return high_default_flag(
        group_segments(loans, keys, aggregations), rules.high_default_pct
    )


def default_rate_by(gold: DataFrame, key: str) -> DataFrame:
    """Rank the values of a segment key by pooled default rate, not by the mean of segment rates."""
    rate = rounded_quotient(
        "100 * defaulted_loans", "total_loans", measures.DECIMAL_PLACES
    )
    return (
        gold.groupBy(key)
        .agg(*(F.sum(name).alias(name) for name in ("total_loans", "defaulted_loans")))
        .withColumn("default_rate_pct", rate)
        .withColumn(
            "risk_rank", F.row_number().over(Window.orderBy(*gold_order([key])))
        )
    )


def interest_by_segment(loans: DataFrame) -> DataFrame:
    """Compute mean, min and max interest rate by grade and risk bucket, including imputed rates."""
    keys = ["loan_grade", "risk_bucket"]
    min_max_aggs = F.min("loan_int_rate").alias("lowest"), F.max("loan_int_rate").alias(
        "highest"
    )
    has_missing_rates = F.col(ExactSum.stored("rate").values) < F.col("total_loans")
    imputed_rate = F.when(has_missing_rates, F.col("global_mean_rate"))
    return with_imputed_rates(rate_totals(loans, keys, *min_max_aggs)).select(
        *keys,
        "total_loans",
        ExactSum.stored("filled").mean().alias("avg_interest_rate"),
        F.least("lowest", imputed_rate).alias("min_interest_rate"),
        F.greatest("highest", imputed_rate).alias("max_interest_rate"),
    )


def exposure_concentration(gold: DataFrame) -> DataFrame:
    """Rank segments by principal, with their individual and cumulative shares of the portfolio."""
    amount = F.col("total_loan_amount")
    window = _exposure_window()
    running_total = F.sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    portfolio_total = F.sum(amount).over(Window.partitionBy())
    return gold.select(
        *SEGMENT_KEYS,
        amount,
        F.row_number().over(window).alias("exposure_rank"),
        percentage(amount, portfolio_total).alias("share_pct"),
        percentage(running_total, portfolio_total).alias("running_share_pct"),
    )


def income_vs_risk(
    loans: DataFrame, edges: Sequence[float] = INCOME_EDGES
) -> DataFrame:
    """Compute the default rate and mean loan-to-income ratio per income band."""
    aggregations = [
        measures.total_loans(),
        measures.defaulted_loans(),
        measures.default_rate_pct(),
        measures.avg_loan_percent_income(),
    ]
    banded_df = loans.withColumn(
        "income_band", band_number(F.col("person_income"), edges)
    )
    return group_segments(banded_df, ["income_band"], aggregations)


def watchlist(gold: DataFrame, min_loans: int = WATCHLIST_MIN_LOANS) -> DataFrame:
    """Return high-default segments with at least ``min_loans`` loans, ranked by principal."""
    return gold.where(
        F.col("high_default_flag") & (F.col("total_loans") >= min_loans)
    ).select(
        *SEGMENT_KEYS,
        "total_loans",
        "defaulted_loans",
        "default_rate_pct",
        "total_loan_amount",
        F.row_number().over(_exposure_window()).alias("exposure_rank"),
    )


def watchlist_loans(loans: DataFrame, watchlist_df: DataFrame) -> DataFrame:
    """Return the deduplicated, non-defaulted loans in watchlist segments."""
    segments_df = watchlist_df.select(
        *SEGMENT_KEYS,
        F.col("default_rate_pct").alias("segment_default_rate_pct"),
        F.col("exposure_rank").alias("segment_exposure_rank"),
    )
    non_defaulted_df = loans.where(~F.col("loan_status").eqNullSafe(1))
    return deduplicate_loans(
        lookup_join(non_defaulted_df, segments_df, SEGMENT_KEYS, match_nulls=True),
        "borrower_id",
        *SEGMENT_KEYS,
        "loan_amnt",
        "segment_default_rate_pct",
        "segment_exposure_rank",
    )


def largest_loans_per_segment(loans: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` largest loans per segment, breaking ties by lowest loan ID."""
    detail_cols = ("loan_id", "borrower_id", "loan_amnt", "loan_status")
    candidates_df = loans.where(F.isnotnull("loan_amnt")).select(
        *SEGMENT_KEYS, *detail_cols
    )
    sort_order = [F.desc("loan_amnt"), F.asc("loan_id")]
    top_n_df = top_n_per_group(
        candidates_df, SEGMENT_KEYS, sort_order, n, rank="amount_rank"
    )
    return top_n_df.select(*SEGMENT_KEYS, "amount_rank", *detail_cols)


def grade_purpose_matrix(loans: DataFrame) -> DataFrame:
    """Pivot default rates to one row per grade and a fixed set of purpose columns."""
    intent = F.col("loan_intent")
    conditions = {f"{purpose.lower()}_pct": intent == purpose for purpose in PURPOSES}
    conditions["other_pct"] = intent.isNull() | ~intent.isin(*PURPOSES)
    conditions["all_pct"] = F.lit(True)
    rates = (
        (100 * F.avg(F.when(condition, F.col("loan_status")))).alias(name)
        for name, condition in conditions.items()
    )
    return loans.groupBy("loan_grade").agg(*rates)


def compare_gold(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two gold summaries and classify the change for each segment present in either."""
    compare_cols = (
        "total_loans",
        "default_rate_pct",
        "total_loan_amount",
        "high_default_flag",
    )
    combined_df = old_df.select(
        *SEGMENT_KEYS, F.struct(*compare_cols).alias("old")
    ).unionByName(
        new_df.select(*SEGMENT_KEYS, F.struct(*compare_cols).alias("new")),
        allowMissingColumns=True,
    )
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "appeared")
        .when(after.isNull(), "vanished")
        .when(after.high_default_flag & ~before.high_default_flag, "flagged")
        .when(before.high_default_flag & ~after.high_default_flag, "cleared")
        .when(before != after, "changed")
        .otherwise("same")
    )
    return (
        combined_df.groupBy(*SEGMENT_KEYS)
        .agg(F.max(before).alias("old"), F.max(after).alias("new"))
        .select(
            *SEGMENT_KEYS,
            F.zeroifnull(before.total_loans).alias("old_loans"),
            F.zeroifnull(after.total_loans).alias("new_loans"),
            before.default_rate_pct.alias("old_rate_pct"),
            after.default_rate_pct.alias("new_rate_pct"),
            before.total_loan_amount.alias("old_amount"),
            after.total_loan_amount.alias("new_amount"),
            change_type.alias("movement"),
        )
    )


def _exposure_window() -> WindowSpec:
    return Window.orderBy(F.desc("total_loan_amount"), *key_order())
