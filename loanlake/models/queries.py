"""Query entry points that fit a model on a directory of input tables and apply it to that data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanlake.models import (
    calibration,
    default_odds,
    default_scores,
    pockets,
    pricing,
    profiles,
    segment_factors,
)
from loanlake.operators.cleaning import kept_rows
from loanlake.sources.tables import read_loans
from loanlake.storage.scratch import scratch_path

TRAIN_BEFORE = date(2023, 1, 1)


def score_default_probability(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a scorecard on earlier loans, then score every loan's default probability."""
    portfolio = default_scores.split_train_holdout(
        _loans(spark, data_dir), train_before
    )
    model = default_scores.train_scorecard(
        portfolio, model_path or scratch_path(spark, "scorecard")
    )
    scored = default_scores.score_loans(portfolio, model)
    default_scores.holdout_metrics(scored)
    return scored.select("loan_id", "in_training", "default_probability")


def explain_default_scores(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    reasons: int = 3,
) -> DataFrame:
    """Return the top reasons for each loan's default probability, largest absolute effect first."""
    portfolio = default_scores.split_train_holdout(
        _loans(spark, data_dir), train_before
    )
    model = default_scores.train_scorecard(portfolio, scratch_path(spark, "scorecard"))
    return model.explain(portfolio, reasons)


def fit_default_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of grade, risk bucket, purpose and income on the odds of default."""
    return default_odds.fit_default_odds(_loans(spark, data_dir))


def fit_segment_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's defaults with those fitted from its grade, risk bucket and purpose."""
    return segment_factors.fit_segment_risk_factors(_loans(spark, data_dir))


def calibrate_ratio_default_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression of default probability on loan-to-income ratio for each grade."""
    return calibration.calibrate_ratio_default_curve(_loans(spark, data_dir))


def discover_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find short rules for high-default subgroups that the fixed segments do not capture."""
    return pockets.discover_risk_segments(_loans(spark, data_dir))


def impute_rates_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing interest rates with per-loan regression estimates."""
    return pricing.impute_rates(_loans(spark, data_dir))


def predict_loan_grades(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict every loan's grade with a model trained on loans issued before ``train_before``."""
    return pricing.predict_grades(_loans(spark, data_dir), train_before)


def cluster_loan_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 6, model_path: str | None = None
) -> DataFrame:
    """Fit and save a k-means model of borrower profiles, then assign each loan to a cluster."""
    model_path = model_path or scratch_path(spark, "profiles")
    features = profiles.build_profile_features(_loans(spark, data_dir))
    profiles.ProfileClusters.fit(features, clusters).save(spark, model_path)
    return profiles.ProfileClusters.load(spark, model_path).assign(features)


def flag_unusual_loans(
    spark: SparkSession, data_dir: str, threshold: float = 25.0
) -> DataFrame:
    """Flag outlier loans by their squared Mahalanobis distance from the portfolio mean."""
    return profiles.flag_outlier_loans(_loans(spark, data_dir), threshold)


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_rows(read_loans(spark, data_dir))
