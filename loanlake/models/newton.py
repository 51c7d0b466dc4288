"""Newton's method, for models with few parameters and an expensive objective function."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_EVALUATIONS = 200

# Relative tolerance: a smaller predicted decrease or observed increase counts as rounding error.
_EPSILON = 1e-13

# Keeps the Hessian invertible when features are collinear.
_HESSIAN_DAMPING = 1e-12


class Evaluation(NamedTuple):
    """The value, gradient and Hessian of a convex function at a point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def minimize(
    objective: Callable[[np.ndarray], Evaluation],
    initial_point: np.ndarray,
    tolerance: float = _EPSILON,
) -> np.ndarray:
    """Return the minimiser of a smooth convex function, halving any step that overshoots."""
    point = initial_point
    current = objective(initial_point)
    step_size = 1.0
    for _ in range(_MAX_EVALUATIONS):
        damped_hessian = current.hessian + _HESSIAN_DAMPING * np.diag(
            current.hessian.diagonal()
        )
        step = np.linalg.solve(damped_hessian, current.gradient)
        abs_tolerance = tolerance * (1 + abs(current.value))
        if step @ current.gradient < abs_tolerance:
            return point - step
        candidate = objective(point - step_size * step)
        if candidate.value <= current.value + abs_tolerance:
            point = point - step_size * step
            current = candidate
            step_size = 1.0
        else:
            step_size /= 2
    raise ArithmeticError("the fit did not converge")
