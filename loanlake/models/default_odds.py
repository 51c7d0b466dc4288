"""Logistic regression of loan default on grade, risk bucket, purpose and income."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.bands import position_in
from loanlake.models.linear import constant_array
from loanlake.models.newton import Evaluation, minimize
from loanlake.operators.cleaning import outcomes
from loanlake.scale.stored import store
from loanlake.schema import GRADES, PURPOSES, RISK_BUCKETS

BASE_INCOME = 60_000

# Each factor's column and levels. The first level is the reference category.
_FACTORS = {
    "grade": ("loan_grade", GRADES),
    "bucket": ("risk_bucket", RISK_BUCKETS),
    "intent": ("loan_intent", PURPOSES),
}
_TERMS = [
    "intercept",
    *(
        f"{factor}_{level}"
        for factor, (_, levels) in _FACTORS.items()
        for level in levels[1:]
    ),
    "log_income",
]


def fit_default_odds(loans: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge logistic regression with an unpenalised intercept and return its odds ratios.

    Uses only loans with a known outcome, a positive income and a standard grade and purpose.
    Newton's method needs about seven scans, each aggregated to a few sums per standard segment.
    """
    segment_id = F.lit(0)
    for column, levels in _FACTORS.values():
        segment_id = segment_id * len(levels) + position_in(F.col(column), levels) - 1
    valid_loans = loans.withColumn("segment", segment_id).where(
        "segment IS NOT NULL AND person_income > 0"
    )
    counts_df = store(
        outcomes(valid_loans, "segment", "person_income")
        .groupBy("segment", F.log(F.col("person_income") / BASE_INCOME).alias("x"))
        .agg(F.count("*").alias("loans"), F.sum("loan_status").alias("defaults"))
    ).frame

    totals_df = counts_df.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("loans", "defaults"))
    )
    loan_count, default_count = totals_df.first()
    odds_ratios = [None] * len(_TERMS)
    if 0 < default_count < loan_count:
        coefficients = minimize(
            lambda beta: _evaluate(counts_df, beta, penalty), np.zeros(len(_TERMS))
        )
        odds_ratios = np.exp(coefficients).tolist()
    odds_ratio_map = F.map_from_arrays(
        F.lit(_TERMS), F.lit(odds_ratios).cast("array<double>")
    )
    return totals_df.select(
        F.explode(odds_ratio_map).alias("term", "odds_ratio"),
        F.col("loans").alias("loan_count"),
    )


def _segment_design() -> np.ndarray:
    """Build the design matrix: one row per segment, with an intercept and indicator columns."""
    sizes = [len(levels) for _, levels in _FACTORS.values()]
    level_indices = np.indices(sizes).reshape(len(sizes), -1)
    indicators = [
        np.eye(size)[indices][:, 1:] for size, indices in zip(sizes, level_indices)
    ]
    return np.column_stack([np.ones(level_indices.shape[1]), *indicators])


def _evaluate(
    counts_df: DataFrame, coefficients: np.ndarray, penalty: float
) -> Evaluation:
    design = _segment_design()
    parameters = constant_array([*design @ coefficients[:-1], coefficients[-1]])
    log_odds = parameters[F.col("segment")] + parameters[len(design)] * F.col("x")
    sum_exprs = (
        "loans * (greatest(z, 0) + log1p(exp(-abs(z)))) - defaults * z",
        "loans * p - defaults",
        "(loans * p - defaults) * x",
        "loans * p * (1 - p)",
        "loans * p * (1 - p) * x",
        "loans * p * (1 - p) * x * x",
    )
    segment_sums = (
        counts_df.withColumn("z", log_odds)
        .withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
        .groupBy("segment")
        .agg(*(F.sum(F.expr(expr)) for expr in sum_exprs))
    )
    segment_ids, loss, error, error_x, weight, weight_x, weight_xx = np.array(
        segment_sums.collect()
    ).T
    observed_design = design[segment_ids.astype(int)]
    cross_terms = (observed_design.T @ weight_x)[:, None]
    ridge = np.append(0.0, np.full(len(coefficients) - 1, penalty))
    hessian = np.block(
        [
            [observed_design.T * weight @ observed_design, cross_terms],
            [cross_terms.T, weight_xx.sum()],
        ]
    )
    return Evaluation(
        value=loss.sum() + ridge @ coefficients**2 / 2,
        gradient=np.append(observed_design.T @ error, error_x.sum())
        + ridge * coefficients,
        hessian=hessian + np.diag(ridge),
    )
