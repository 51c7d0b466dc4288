"""Query entry points that run each report on a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlake.analytics import (
    correlations,
    cube,
    distributions,
    estimates,
    lifecycle,
    portfolio,
    risk,
    trends,
)
from loanlake.operators.changes import current_book
from loanlake.operators.cleaning import deduplicate_loans, kept_rows
from loanlake.sources.tables import read_loans, read_originators, read_updates


def default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loan grades by default rate."""
    grades_df = portfolio.segment_defaults(_loans(spark, data_dir), ["loan_grade"])
    return portfolio.default_rate_by(grades_df, "loan_grade")


def default_rate_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loan purposes by default rate."""
    purposes_df = portfolio.segment_defaults(_loans(spark, data_dir), ["loan_intent"])
    return portfolio.default_rate_by(purposes_df, "loan_intent")


def interest_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize interest rates by grade and risk bucket."""
    return portfolio.interest_by_segment(_loans(spark, data_dir))


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's principal, portfolio share and cumulative share."""
    return portfolio.exposure_concentration(_segments(spark, data_dir))


def income_vs_risk(
    spark: SparkSession, data_dir: str, edges: Sequence[float] = portfolio.INCOME_EDGES
) -> DataFrame:
    """Compute the default rate and loan-to-income ratio per income band."""
    return portfolio.income_vs_risk(_loans(spark, data_dir), edges)


def watchlist(
    spark: SparkSession, data_dir: str, min_loans: int = portfolio.WATCHLIST_MIN_LOANS
) -> DataFrame:
    """Return the segments that need extra monitoring, ranked by exposure."""
    return portfolio.watchlist(_segments(spark, data_dir), min_loans)


def watchlist_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-defaulted loans in watchlist segments."""
    return portfolio.watchlist_loans(
        _loans(spark, data_dir), watchlist(spark, data_dir)
    )


def largest_loans_per_segment(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` largest loans per segment."""
    return portfolio.largest_loans_per_segment(_loans(spark, data_dir), n)


def grade_purpose_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot default rates by grade and purpose for a heatmap."""
    return portfolio.grade_purpose_matrix(_loans(spark, data_dir))


def compare_gold_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which segments the change feed adds, removes or moves across the default threshold."""
    loans = read_loans(spark, data_dir)
    updates = read_updates(spark, data_dir)
    required_cols = (
        "person_age",
        "person_emp_length",
        "loan_intent",
        "loan_grade",
        "loan_amnt",
        "loan_status",
        "loan_percent_income",
    )
    snapshots = deduplicate_loans(loans, *required_cols), current_book(
        loans, updates, required_cols
    )
    return portfolio.compare_gold(
        *(portfolio.segment_defaults(kept_rows(df)) for df in snapshots)
    )


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over grade, risk bucket and purpose, with distinct borrower counts."""
    return cube.segment_cube(_loans(spark, data_dir))


def segment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of principal, income and interest rate per segment."""
    return distributions.segment_percentiles(_loans(spark, data_dir))


def income_decile_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and exposure per exact income decile."""
    return distributions.income_decile_risk(_loans(spark, data_dir))


def borrower_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of borrower exposure per grade."""
    return distributions.borrower_concentration(_loans(spark, data_dir))


def segment_default_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence intervals to distinguish high-default segments from small-sample noise."""
    return risk.segment_default_intervals(_loans(spark, data_dir))


def segment_expected_loss(
    spark: SparkSession,
    data_dir: str,
    loss_given_default: float = risk.LOSS_GIVEN_DEFAULT,
) -> DataFrame:
    """Compute each segment's expected loss and the interest income on its performing principal."""
    return risk.segment_expected_loss(_loans(spark, data_dir), loss_given_default)


def ratio_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and default rate per grade at every possible loan-to-income cutoff."""
    return risk.ratio_cutoff_curve(_loans(spark, data_dir))


def risk_ranking_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the discriminatory power of grade, interest rate, loan-to-income ratio and income."""
    return risk.risk_ranking_power(_loans(spark, data_dir))


def risk_factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric loan columns, including default status."""
    return correlations.risk_factor_correlations(_loans(spark, data_dir))


def originator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected defaults for each originator."""
    return risk.originator_scorecard(
        _loans(spark, data_dir), read_originators(spark, data_dir)
    )


def monthly_default_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and default rate by grade and issue month."""
    return trends.monthly_default_trend(_loans(spark, data_dir))


def population_drift_by_quarter(
    spark: SparkSession, data_dir: str, base_year: int = 2021
) -> DataFrame:
    """Measure quarterly drift from a base year in grade, risk bucket and purpose distributions."""
    return trends.population_drift_by_quarter(_loans(spark, data_dir), base_year)


def borrower_running_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's cumulative exposure after each loan."""
    return trends.borrower_running_exposure(_loans(spark, data_dir))


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative defaults by issue quarter and months on book."""
    return lifecycle.vintage_default_curves(
        _loans(spark, data_dir), read_updates(spark, data_dir)
    )


def grade_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count performing loans' transitions between grades, into default or out of the portfolio."""
    return lifecycle.grade_migration_matrix(
        _loans(spark, data_dir), read_updates(spark, data_dir)
    )


def month_end_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan count, principal and defaulted principal per grade at each month end."""
    return lifecycle.month_end_exposure(
        read_loans(spark, data_dir), read_updates(spark, data_dir)
    )


def approx_grade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of income, principal and interest rate per grade."""
    return estimates.approx_grade_quantiles(_loans(spark, data_dir))


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct borrowers per grade."""
    return estimates.approx_distinct_borrowers(_loans(spark, data_dir))


def sampled_default_rates(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each risk bucket's size and default rate from a sample, with a margin of error."""
    return estimates.sampled_default_rates(_loans(spark, data_dir), fraction, seed)


def segment_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of loans, stratified by segment, with sample weights."""
    return estimates.segment_audit_sample(_loans(spark, data_dir), size, seed)


def bootstrap_defaulted_share(
    spark: SparkSession, data_dir: str, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Bootstrap a confidence interval for each grade's defaulted share of principal."""
    return estimates.bootstrap_defaulted_share(_loans(spark, data_dir), resamples, seed)


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_rows(read_loans(spark, data_dir))


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.segment_defaults(_loans(spark, data_dir))
