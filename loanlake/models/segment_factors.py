"""A multiplicative model of defaults: one factor each for grade, risk bucket and purpose.

Fitted and actual defaults have the same marginal totals for every grade, bucket and purpose. This
is a Poisson regression whose sufficient statistics are the loan and default counts per segment.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loanlake.analytics.risk import default_counts
from loanlake.models.newton import Evaluation, minimize
from loanlake.scale.joins import lookup_join
from loanlake.scale.stored import Stored, store
from loanlake.schema import SEGMENT_KEYS
from loanlake.storage import scratch

# Up to this many segments, solving on the driver avoids dozens of tiny Spark jobs.
_MOST_SOLVED_DIRECTLY = 500

# Fitting converges when an iteration changes no marginal total by more than this fraction.
_TOLERANCE = 1e-7


def fit_segment_risk_factors(loans: DataFrame) -> DataFrame:
    """Compare each segment's actual defaults with those fitted from its three factors."""
    segments = store(default_counts(loans, *SEGMENT_KEYS))
    fits_on_driver = (
        segments.row_count <= _MOST_SOLVED_DIRECTLY and segments.fits_broadcast()
    )
    fitted = (
        _solve_directly(segments.frame)
        if fits_on_driver
        else _iterative_proportional_fit(segments.frame)
    )
    return fitted.withColumn(
        "actual_to_fitted", F.try_divide("default_count", "fitted_defaults")
    )


def _iterative_proportional_fit(segments: DataFrame) -> DataFrame:
    """Scale segments to each marginal total in turn until convergence, without collecting them.

    Plain iteration would take millions of passes when a fitted value tends to 0. Each iteration
    therefore first reapplies the full previous ``step`` as momentum, unless that step overshot.
    """
    initial_state = segments.withColumns(
        {"log_fitted": F.log("loan_count"), "step": F.lit(0.0)}
    )
    state, delta, overshot = _run_fitting_iteration(initial_state, momentum=0)
    while delta > _TOLERANCE:
        previous = state
        state, delta, overshot = _run_fitting_iteration(
            state.frame, momentum=0 if overshot else 1
        )
        previous.release()
    fitted = F.zeroifnull(F.exp("log_fitted")).alias("fitted_defaults")
    return state.frame.select(*segments.columns, fitted)


def _run_fitting_iteration(
    state: DataFrame, momentum: int
) -> tuple[Stored, float, bool]:
    """Return the next state, the maximum absolute log factor, and whether the step overshot.

    ``log_fitted`` is null for a fitted value of 0, as in a level without defaults.
    """
    log_fitted, observations = F.col("log_fitted"), []
    df = state.withColumns(
        {"was": log_fitted, "log_fitted": log_fitted + momentum * state.step}
    )
    with scratch.scope(state.sparkSession) as retained_paths:
        for key in SEGMENT_KEYS:
            ratio = F.try_divide(F.sum("default_count"), F.sum(F.exp(log_fitted)))
            factors = df.groupBy(key).agg(F.log(ratio).alias("log_factor"))
            observations.append(Observation())
            factors = factors.observe(
                observations[-1], F.max(F.abs("log_factor")).alias("most")
            )
            df = lookup_join(df, factors, [key], match_nulls=True)
            df = df.withColumn("log_fitted", log_fitted + df.log_factor).drop(
                "log_factor"
            )
        df = df.withColumn("step", log_fitted - F.col("was")).drop("was")
        slope = F.sum(
            (F.exp(log_fitted) - F.col("default_count")) * F.col("step")
        ).alias("slope")
        next_state = store(df.observe(slope_obs := Observation(), slope))
        retained_paths.add(next_state.path)
    if not next_state.row_count:
        return next_state, 0.0, False
    return (
        next_state,
        max(obs.get["most"] or 0 for obs in observations),
        (slope_obs.get["slope"] or 0) > 0,
    )


def _solve_directly(segments: DataFrame) -> DataFrame:
    """Fit the segment model on the driver using Newton's method."""
    table = segments.toArrow()
    loans, defaults = (
        table[name].to_numpy() for name in ("loan_count", "default_count")
    )
    names = [
        [f"{key}={value!r}" for value in table[key].to_pylist()] for key in SEGMENT_KEYS
    ]
    levels = np.array(names, dtype=object).T
    at_risk = np.isin(levels, levels[defaults > 0]).all(axis=1)
    fitted = np.zeros(len(table))
    if at_risk.any():
        level_ids = np.unique(levels[at_risk], return_inverse=True)[1].reshape(
            -1, len(names)
        )
        fitted[at_risk] = _fit_poisson(level_ids, loans[at_risk], defaults[at_risk])
    return segments.sparkSession.createDataFrame(
        table.append_column("fitted_defaults", pa.array(fitted))
    )


def _fit_poisson(
    levels: np.ndarray, loans: np.ndarray, defaults: np.ndarray
) -> np.ndarray:
    num_levels = levels.max() + 1

    def predict_defaults(log_factors: np.ndarray) -> np.ndarray:
        return loans * np.exp(log_factors[levels].sum(axis=1))

    def evaluate(log_factors: np.ndarray) -> Evaluation:
        fitted = predict_defaults(log_factors)
        gradient = np.zeros(num_levels)
        hessian = np.zeros((num_levels, num_levels))
        np.add.at(gradient, levels, (fitted - defaults)[:, None])
        np.add.at(
            hessian, (levels[:, :, None], levels[:, None, :]), fitted[:, None, None]
        )
        log_ratios = np.log(np.where(defaults > 0, fitted, 1) / np.maximum(defaults, 1))
        deviance = (fitted - defaults).sum() - defaults @ log_ratios
        return Evaluation(deviance, gradient, hessian)

    initial_log_factor = np.log(defaults.sum() / loans.sum()) / len(SEGMENT_KEYS)
    return predict_defaults(minimize(evaluate, np.full(num_levels, initial_log_factor)))
