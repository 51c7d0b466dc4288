"""An explainable credit scorecard: logistic regression on binned attributes.

Each bin of each attribute adds points to the log-odds of default. Because the model is additive, a
loan's deviation from the average log-odds decomposes exactly into one effect per attribute.
"""

import json
import math
from dataclasses import asdict, dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.models.binning import Bins, fit_bins, with_bins
from loanlake.models.linear import constant_array, sum_over_batches
from loanlake.models.newton import Evaluation, minimize
from loanlake.models.saving import load_model, save_model
from loanlake.scale.stored import store

# Debt burden affects renters and owners differently, so this pair also gets an interaction term.
_JOINT_ROWS = "housing"
_JOINT_COLUMNS = "loan_percent_income"

_MAX_BANDS = 16

# L2 regularization strength. Shrinks the points of sparsely populated bins towards 0.
_SHRINKAGE = 8.0

# Fitting stops at the first step whose predicted relative loss reduction is below this value.
_CONVERGENCE_TOLERANCE = 1e-5

_ATTRIBUTE_LABELS = {
    "person_age": "Age",
    "person_income": "Income",
    "person_emp_length": "Years employed",
    "loan_amnt": "Loan amount",
    "loan_int_rate": "Interest rate",
    "loan_percent_income": "Loan-to-income ratio",
    "loan_grade": "Grade",
    "loan_intent": "Purpose",
    "housing": "Housing",
}


@dataclass(frozen=True)
class Scorecard:
    """A fitted scorecard and its preprocessing parameters.

    Attributes:
        bins: The bin definitions for each attribute.
        shares: The fraction of training loans in each bin.
        points: The log-odds contribution of each bin.
        joint_points: The interaction term for each combination of housing and loan-to-income bin.
        intercept: The log-odds before any points are added.
    """

    bins: dict[str, Bins]
    shares: dict[str, list[float]]
    points: dict[str, list[float]]
    joint_points: list[list[float]]
    intercept: float

    @classmethod
    def fit(cls, training: DataFrame) -> "Scorecard":
        """Fit the scorecard on loans with a status of 0 or 1."""
        bins = fit_bins(training, _MAX_BANDS)
        sizes = {name: len(spec.names) for name, spec in bins.items()}
        columns = ("loan_status", *(f"{name}_bin" for name in (*bins, "joint")))
        binned = store(_with_scorecard_bins(training, bins).select(*columns)).frame
        shares, loan_count, default_count = _bin_shares(binned, sizes)

        joint_shape = sizes[_JOINT_ROWS], sizes[_JOINT_COLUMNS]
        intercept, *main_effects, joint = _fit_points(
            binned, [*sizes.values(), math.prod(joint_shape)], loan_count, default_count
        )
        points = {name: weights.tolist() for name, weights in zip(bins, main_effects)}
        return cls(
            bins, shares, points, joint.reshape(joint_shape).tolist(), intercept.item()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory."""
        save_model(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        """Load the latest model version from a directory."""
        params = load_model(spark, path)
        return cls(
            **params | {"bins": {name: Bins(**b) for name, b in params["bins"].items()}}
        )

    @property
    def average_log_odds(self) -> float:
        """The baseline for effects: mean log-odds, weighted by the training bin frequencies."""
        main_effects = sum(
            np.dot(self.shares[name], self.points[name]) for name in self.bins
        )
        joint = np.linalg.multi_dot(
            [self.shares[_JOINT_ROWS], self.joint_points, self.shares[_JOINT_COLUMNS]]
        )
        return float(self.intercept + main_effects + joint)

    def score(self, loans: DataFrame) -> DataFrame:
        """Add ``default_probability``, which is non-null for any input."""
        return self._with_effects(loans).select(*loans.columns, "default_probability")

    def explain(self, loans: DataFrame, reasons: int = 3) -> DataFrame:
        """Return each loan's top ``reasons`` attributes by absolute effect on the log-odds."""
        effects = (
            F.struct(
                (-F.abs(f"{name}_effect")).alias("order"),
                F.lit(name).alias("attribute"),
                F.col(f"{name}_bin").alias("bin"),
                F.col(f"{name}_effect").alias("effect"),
            )
            for name in self.bins
        )
        top_effects = F.slice(F.sort_array(F.array(*effects)), 1, reasons)
        effect = F.col("col.effect")
        reason_labels = {
            name: [f"{_ATTRIBUTE_LABELS[name]}: {bin_name}" for bin_name in bins.names]
            for name, bins in self.bins.items()
        }
        label_map = F.from_json(
            F.lit(json.dumps(reason_labels)), "map<string, array<string>>"
        )
        return (
            self._with_effects(loans)
            .select("loan_id", "default_probability", F.posexplode(top_effects))
            .select(
                "loan_id",
                "default_probability",
                (F.col("pos") + 1).alias("reason_no"),
                "col.attribute",
                label_map[F.col("col.attribute")][F.col("col.bin")].alias("reason"),
                F.when(effect > 0, "raises risk")
                .when(effect < 0, "lowers risk")
                .otherwise("no effect")
                .alias("direction"),
                effect.alias("log_odds_effect"),
                F.exp(effect).alias("odds_factor"),
            )
        )

    def _with_effects(self, loans: DataFrame) -> DataFrame:
        """Add each attribute's Shapley value on the log-odds, and the resulting probability."""
        effects = {
            name: _lookup_bin_value(
                np.subtract(points, np.dot(self.shares[name], points)), name
            )
            for name, points in self.points.items()
        }
        # Split the interaction term between its two attributes: half each, adjusted by half the
        # difference between their conditional expectations.
        joint = np.array(self.joint_points)
        row_mean = (joint @ self.shares[_JOINT_COLUMNS])[:, None]
        col_mean = (self.shares[_JOINT_ROWS] @ joint)[None, :]
        centred = joint - col_mean @ self.shares[_JOINT_COLUMNS]
        for name, diff in (
            (_JOINT_ROWS, row_mean - col_mean),
            (_JOINT_COLUMNS, col_mean - row_mean),
        ):
            effects[name] += _lookup_bin_value(((centred + diff) / 2).ravel(), "joint")

        log_odds = sum(
            (F.col(f"{name}_effect") for name in effects), F.lit(self.average_log_odds)
        )
        return (
            _with_scorecard_bins(loans, self.bins)
            .withColumns({f"{name}_effect": effect for name, effect in effects.items()})
            .withColumn("default_probability", 1 / (1 + F.exp(-log_odds)))
        )


def _with_scorecard_bins(loans: DataFrame, bins: dict[str, Bins]) -> DataFrame:
    width = len(bins[_JOINT_COLUMNS].names)
    joint_bin = F.col(f"{_JOINT_ROWS}_bin") * width + F.col(f"{_JOINT_COLUMNS}_bin")
    return with_bins(loans, bins).withColumn("joint_bin", joint_bin)


def _lookup_bin_value(bin_values: np.ndarray, name: str) -> Column:
    return F.get(constant_array(bin_values), F.col(f"{name}_bin"))


def _bin_shares(
    binned: DataFrame, sizes: dict[str, int]
) -> tuple[dict[str, list[float]], int, int]:
    """Return the fraction of loans in each bin, the loan count and the default count."""
    bin_counts = (
        binned.select(
            "loan_status", F.posexplode(F.array(*(f"{name}_bin" for name in sizes)))
        )
        .groupBy("pos", "col")
        .agg(F.count("*").alias("loans"), F.sum("loan_status").alias("defaults"))
        .collect()
    )
    loan_count = sum(row.loans for row in bin_counts if row.pos == 0)
    default_count = sum(row.defaults for row in bin_counts if row.pos == 0)
    shares = [[0.0] * size for size in sizes.values()]
    for row in bin_counts:
        shares[row.pos][row.col] = row.loans / loan_count
    return dict(zip(sizes, shares)), loan_count, default_count


def _fit_points(
    binned: DataFrame, sizes: list[int], loan_count: int, default_count: int
) -> list[np.ndarray]:
    """Fit the intercept and each bin column's points. Points are 0 unless both classes occur."""
    starts = np.cumsum([0, 1, *sizes[:-1]])
    weights = np.zeros(1 + sum(sizes))
    weights[0] = math.log((default_count + 0.5) / (loan_count - default_count + 0.5))
    if 0 < default_count < loan_count:
        weights = minimize(
            partial(_evaluate_penalised_loss, binned, starts),
            weights,
            _CONVERGENCE_TOLERANCE,
        )
    return np.split(weights, starts[1:])


def _evaluate_penalised_loss(
    binned: DataFrame, starts: np.ndarray, weights: np.ndarray
) -> Evaluation:
    """Compute the L2-penalised log loss, gradient and Hessian in one scan of the labels and bins.

    Newton's method needs about five such scans, whereas a gradient method needs dozens.

    Args:
        starts: Offsets into ``weights`` for the intercept and each bin column.
    """
    size = len(weights)

    def aggregate_batch(batch: np.ndarray) -> np.ndarray:
        labels = batch[0]
        active_indices = np.vstack([np.zeros_like(labels), batch[1:]]) + starts[:, None]
        log_odds = weights[active_indices].sum(axis=0)
        softplus = np.logaddexp(0, log_odds)
        probability = np.exp(log_odds - softplus)
        error = probability - labels
        variance = probability * (1 - probability)
        # Layout: the Hessian's upper triangle, then one row for the gradient and one for the loss.
        sums = np.zeros((size + 2, size))
        for row_indices, col_indices in combinations_with_replacement(
            active_indices, 2
        ):
            np.add.at(sums.ravel(), row_indices * size + col_indices, variance)
        sums[size] = sum(
            np.bincount(indices, error, size) for indices in active_indices
        )
        sums[size + 1, 0] = softplus.sum() - log_odds @ labels
        return sums

    sums = sum_over_batches(binned, aggregate_batch, (size + 2, size))
    ridge = np.append(0.0, np.full(size - 1, _SHRINKAGE))
    return Evaluation(
        value=sums[size + 1, 0] + ridge @ weights**2 / 2,
        gradient=sums[size] + ridge * weights,
        hessian=sums[:size] + np.triu(sums[:size], 1).T + np.diag(ridge),
    )
