"""Scoring job: train on earlier loans, validate on later ones, and score the whole loan book."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.analytics.risk import discrimination_metrics
from loanlake.functions.loans import has_outcome
from loanlake.models.binning import ATTRIBUTES
from loanlake.models.scorecard import Scorecard
from loanlake.operators.cleaning import deduplicate_loans
from loanlake.operators.reporting import grade_sort_key
from loanlake.scale.stored import store

log = logging.getLogger(__name__)


def split_train_holdout(loans: DataFrame, train_before: date) -> DataFrame:
    """Deduplicate loans and add an ``in_training`` flag.

    Training loans are those issued before ``train_before`` that have a known outcome.
    """
    in_training = ((F.col("issue_date") < train_before) & has_outcome()).eqNullSafe(
        True
    )
    flagged_df = loans.withColumn("in_training", in_training)
    return store(
        deduplicate_loans(flagged_df, "in_training", "loan_status", *ATTRIBUTES)
    ).frame


def train_scorecard(split_df: DataFrame, model_path: str) -> Scorecard:
    """Fit a scorecard on the training set, save it, and return the reloaded model."""
    Scorecard.fit(split_df.where("in_training")).save(split_df.sparkSession, model_path)
    return Scorecard.load(split_df.sparkSession, model_path)


def score_loans(split_df: DataFrame, model: Scorecard) -> DataFrame:
    """Score all loans and materialise the result with the columns :func:`holdout_metrics` needs."""
    output_columns = (
        "loan_id",
        "in_training",
        "default_probability",
        "loan_status",
        "loan_grade",
    )
    return store(model.score(split_df).select(*output_columns)).frame


def holdout_metrics(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute AUC and calibration metrics on the holdout set, with a grade-only baseline AUC."""
    holdout_df = grade_sort_key(scored_df.where(~F.col("in_training") & has_outcome()))
    probability = F.col("default_probability")
    scores = {"model": probability, "grade": F.col("grade_sort")}
    calibration_metrics = holdout_df.agg(
        F.count("*").alias("loans"),
        F.avg("loan_status").alias("default_share"),
        F.avg(probability).alias("mean_probability"),
        F.avg((probability - F.col("loan_status")) ** 2).alias("brier_score"),
    ).first()
    auc_metrics = {
        f"{row.factor}_auc": row.auc
        for row in discrimination_metrics(holdout_df, scores).collect()
    }
    log.info("quality outside training: %s", calibration_metrics.asDict() | auc_metrics)
    return calibration_metrics.asDict() | auc_metrics
