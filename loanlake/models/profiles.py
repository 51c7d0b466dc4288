"""Borrower profiling: k-means clustering of loans and multivariate outlier detection."""

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.models.kmeans import (
    Points,
    distance_to_assigned_centroid,
    k_means,
    nearest_centroid,
)
from loanlake.models.linear import weighted_sum
from loanlake.models.saving import load_model, save_model
from loanlake.operators.cleaning import deduplicate_loans, fill_emp_length
from loanlake.scale.stored import store

_FEATURES = ("person_age", "person_emp_length", "log_income", "log_amount")

# Eigenvalues of the correlation matrix below this tolerance are treated as 0.
_SINGULARITY_TOLERANCE = 1e-11


def build_profile_features(loans: DataFrame, *extra_features: str) -> DataFrame:
    """Return age, employment length, log income and log amount for each deduplicated loan.

    Only loans with a positive income and amount are included.
    """
    valid_loans = fill_emp_length(loans).where("person_income > 0 AND loan_amnt > 0")
    log_sources = {"log_income": "person_income", "log_amount": "loan_amnt"}
    columns = (
        log_sources.get(feature, feature) for feature in (*_FEATURES, *extra_features)
    )
    logs = {feature: F.log(column) for feature, column in log_sources.items()}
    return (
        store(deduplicate_loans(valid_loans, *columns))
        .frame.withColumns(logs)
        .drop(*log_sources.values())
    )


@dataclass(frozen=True)
class ProfileClusters:
    """K-means model of :func:`build_profile_features` output, with its standardization parameters.

    Attributes:
        offsets: The mean of each feature.
        factors: The inverse standard deviation of each feature; 0 for a constant feature.
        centres: The centroids. Each standardized point is assigned to the nearest one.
        means: The mean of each cluster's standardized points, from which distances are measured.
    """

    offsets: list[float]
    factors: list[float]
    centres: Points
    means: Points

    @classmethod
    def fit(
        cls, features: DataFrame, clusters: int = 6, seed: int = 0
    ) -> "ProfileClusters":
        """Fit ``clusters`` non-empty clusters, or fewer if there are too few distinct points."""
        stddev_exprs = (
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in _FEATURES
        )
        count, offsets, stddevs = features.agg(
            F.count("*"), F.array(*map(F.avg, _FEATURES)), F.array(*stddev_exprs)
        ).first()
        origin = [0.0] * len(_FEATURES)
        if not count:
            return cls(origin, origin, [origin], [origin])

        model = cls(
            offsets, [1 / stddev if stddev else 0.0 for stddev in stddevs], [], []
        )
        centroids, means = k_means(
            model._scaled(features).select(*_FEATURES), clusters, seed
        )
        return replace(model, centres=centroids, means=means)

    def assign(self, features: DataFrame) -> DataFrame:
        """Return each loan's ``cluster_id`` and its ``distance`` from that cluster's mean."""
        return (
            self._scaled(features)
            .withColumn("cluster_id", nearest_centroid(_FEATURES, self.centres))
            .select(
                "loan_id",
                "cluster_id",
                distance_to_assigned_centroid(_FEATURES, self.means).alias("distance"),
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory so it can be applied to new loans."""
        save_model(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProfileClusters":
        """Load the latest model version from a directory."""
        return cls(**load_model(spark, path))

    def _scaled(self, features: DataFrame) -> DataFrame:
        scaling_params = zip(_FEATURES, self.offsets, self.factors)
        return features.withColumns(
            {
                name: (F.col(name) - offset) * factor
                for name, offset, factor in scaling_params
            }
        )


def flag_outlier_loans(loans: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Flag outliers among loans with a rate by squared Mahalanobis distance from the mean.

    If the covariance matrix is singular, every score is null and no loan is flagged.
    """
    columns = (*_FEATURES, "loan_int_rate")
    features = build_profile_features(
        loans.where(F.isnotnull("loan_int_rate")), "loan_int_rate"
    )
    all_nonconstant, mean, covariance = features.agg(
        F.least(*(F.min(name) < F.max(name) for name in columns)),
        F.array(*map(F.avg, columns)),
        F.array(
            *(
                F.array(*(F.covar_pop(*sorted((a, b))) for b in columns))
                for a in columns
            )
        ),
    ).first()

    score = F.lit(None).cast("double")
    if all_nonconstant and _is_invertible(np.array(covariance)):
        features = features.withColumns(
            {name: F.col(name) - m for name, m in zip(columns, mean)}
        )
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))
        score = sum(weighted_sum(columns, weights) ** 2 for weights in whitening)
    return features.select("loan_id", score.alias("outlier_score")).withColumn(
        "is_unusual", (F.col("outlier_score") > threshold).eqNullSafe(True)
    )


def _is_invertible(covariance: np.ndarray) -> bool:
    stddevs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddevs.all()):
        return False
    return (
        np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0]
        > _SINGULARITY_TOLERANCE
    )
