"""Models of the lender's pricing and grading, used to impute missing rates and grades.

Both models are linear, so they extrapolate rate drift over time, and both are fitted from
moments collected in a single scan.
"""

from datetime import date
from functools import reduce
from math import inf
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.bands import position_in
from loanlake.functions.draws import deterministic_uniform
from loanlake.models.linear import (
    Moments,
    argmax_linear_score,
    moments_by_group,
    weighted_sum,
)
from loanlake.operators.cleaning import deduplicate_loans
from loanlake.scale.stored import store
from loanlake.schema import CORE_COLUMNS, GRADES, PURPOSES

# Rates that differ from the median by more than this factor are placeholders or use another unit.
_PLAUSIBLE_FACTOR = 4.0

# L2 penalty that keeps the linear system solvable when a feature is constant or rare.
_RIDGE = 0.1


def impute_rates(loans: DataFrame) -> DataFrame:
    """Return each loan's reported rate, predicted rate, and the first non-null of the two.

    Uses two-fold cross-fitting: each fold is predicted by a regression fitted on the other.
    This avoids target leakage, so the errors are representative of those on missing rates.
    Loans without a rate have no target to leak and use a model fitted on both folds.
    """
    rate, fold = F.col("loan_int_rate"), F.col("half")
    features = _features() | _one_hot_encode("loan_grade", GRADES)
    df = _deduplicate_loans(loans).withColumns(
        features | {"half": (deterministic_uniform("loan_id") < 0.5).cast("int")}
    )
    rate_count, *medians = df.agg(
        F.count(rate), *(_median_rate(fold == n) for n in (0, 1))
    ).first()
    is_plausible = F.when(fold == 0, _is_plausible_rate(medians[0])).otherwise(
        _is_plausible_rate(medians[1])
    )
    fold_moments = moments_by_group(
        df.where(is_plausible), fold, 2, [*features, "loan_int_rate"]
    )

    def fit_predict(*fold_ids: int) -> Column:
        training_moments = [fold_moments[i] for i in fold_ids if i in fold_moments]
        if not training_moments:
            return F.lit(0.0 if rate_count else None).cast("double")
        moments = reduce(add, training_moments)
        scatter, mean = moments.scatter, moments.mean
        slopes = _solve_ridge(scatter[:-1, :-1], scatter[:-1, -1])
        return weighted_sum(features, slopes, mean[-1] - slopes @ mean[:-1])

    predicted = (
        F.when(rate.isNull(), fit_predict(0, 1))
        .when(fold == 0, fit_predict(1))
        .otherwise(fit_predict(0))
    )
    return df.select(
        "loan_id", rate.alias("reported_rate"), predicted.alias("predicted_rate")
    ).withColumn("filled_rate", F.coalesce("reported_rate", "predicted_rate"))


def predict_grades(loans: DataFrame, train_before: date) -> DataFrame:
    """Predict a standard grade for every loan using linear discriminant analysis of earlier loans.

    The rate is the strongest predictor, so loans without a plausible rate use a separate model.
    """
    grade_index = position_in(F.col("loan_grade"), GRADES) - 1
    in_training = (
        grade_index.isNotNull() & (F.col("issue_date") < train_before)
    ).eqNullSafe(True)
    df = _deduplicate_loans(loans).withColumn("in_training", in_training)
    has_rate = _is_plausible_rate(df.agg(_median_rate(F.col("in_training"))).first()[0])
    features = _features() | {
        "rate": F.when(has_rate, F.col("loan_int_rate")).otherwise(0.0)
    }
    df = df.withColumns(features)

    group_key = grade_index + F.when(has_rate, 0).otherwise(len(GRADES))
    moments = moments_by_group(
        df.where("in_training"), group_key, 2 * len(GRADES), list(features)
    )
    moments_with_rate = {
        GRADES[key]: m for key, m in moments.items() if key < len(GRADES)
    }
    pooled_moments = {
        grade: reduce(add, grade_moments)
        for index, grade in enumerate(GRADES)
        if (
            grade_moments := [
                m for key, m in moments.items() if key % len(GRADES) == index
            ]
        )
    }
    feature_names = list(features)
    predicted = F.coalesce(
        F.when(has_rate, _most_probable_grade(moments_with_rate, feature_names)),
        _most_probable_grade(pooled_moments, feature_names[:-1]),
        F.lit(GRADES[len(GRADES) // 2]),
    )
    return df.select(
        "loan_id", "loan_grade", "in_training", predicted.alias("predicted_grade")
    )


def _deduplicate_loans(loans: DataFrame) -> DataFrame:
    columns = (name for name in CORE_COLUMNS if name != "loan_status")
    return store(deduplicate_loans(loans, "issue_date", *columns)).frame


def _features() -> dict[str, Column]:
    """Build finite, scaled features. Missing or invalid values become 0 and set an indicator."""
    ratio = F.col("loan_percent_income")
    emp_length = F.col("person_emp_length")
    numeric = {
        "years": F.datediff("issue_date", F.lit(date(2020, 1, 1))) / 365.25,
        "ratio": F.when(ratio.between(0, 2), ratio),
        "income": F.log(F.col("person_income") / 50_000),
        "amount": F.log(F.col("loan_amnt") / 10_000),
        "employed": F.when(emp_length.between(0, 100), emp_length / 10),
        "age": F.col("person_age") / 10,
    }
    imputed = {name: F.coalesce(value, F.lit(0.0)) for name, value in numeric.items()}
    missing_flags = {
        f"no_{name}": value.isNull().cast("double") for name, value in numeric.items()
    }
    return imputed | missing_flags | _one_hot_encode("loan_intent", PURPOSES)


def _one_hot_encode(column: str, levels: tuple[str, ...]) -> dict[str, Column]:
    return {
        f"is_{level}": F.col(column).eqNullSafe(level).cast("double")
        for level in levels
    }


def _median_rate(predicate: Column) -> Column:
    rate = F.col("loan_int_rate")
    return F.percentile_approx(F.when(predicate & (F.abs(rate) < inf), rate), 0.5)


def _is_plausible_rate(median: float | None) -> Column:
    if median is None:
        return F.lit(False)
    bounds = sorted((median / _PLAUSIBLE_FACTOR, median * _PLAUSIBLE_FACTOR))
    return F.col("loan_int_rate").between(*bounds).eqNullSafe(True)


def _solve_ridge(scatter: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.linalg.solve(scatter + _RIDGE * np.eye(len(scatter)), targets)


def _most_probable_grade(
    grade_moments: dict[str, Moments], feature_names: list[str]
) -> Column:
    """Predict the grade from the leading features ``feature_names``; null without training data."""
    if not grade_moments:
        return F.lit(None).cast("string")
    num_features = len(feature_names)
    overall = reduce(add, grade_moments.values())
    within_scatter = sum(m.scatter for m in grade_moments.values())[
        :num_features, :num_features
    ]
    overall_mean = overall.mean[:num_features]
    class_means = np.array([m.mean[:num_features] for m in grade_moments.values()])
    weights = (
        overall.count * _solve_ridge(within_scatter, (class_means - overall_mean).T).T
    )
    log_priors = np.log([m.count for m in grade_moments.values()])
    biases = log_priors - (weights * (class_means + overall_mean)).sum(axis=1) / 2
    return F.get(
        F.lit(list(grade_moments)), argmax_linear_score(feature_names, weights, biases)
    )
