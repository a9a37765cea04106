"""Shared utilities for iterative model fitting."""

import json
from collections.abc import Callable, Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_STEP = 2.0
_MIN_STEP = 1e-6
# A fit has stalled after more than this many consecutive iterations without improvement.
_MAX_STALLED_ITERATIONS = 20


class ConvergenceError(ArithmeticError):
    """Raised when a fit stops improving before it converges."""


class ConvergenceMonitor:
    """Tracks a fit's log-likelihood to detect stalls. Iterations are unlimited while it improves."""

    def __init__(self):
        self._best, self._idle = -np.inf, 0

    def record(self, value: float) -> None:
        """Record an iteration's log-likelihood; raise ``ConvergenceError`` if the fit stalls."""
        self._idle = 0 if value > self._best else self._idle + 1
        self._best = max(self._best, value)
        if self._idle > _MAX_STALLED_ITERATIONS:
            raise ConvergenceError(
                f"the fit has stalled at a log-likelihood of {self._best}"
            )


def with_parameters(df: DataFrame, *param_sets: Mapping[str, float]) -> DataFrame:
    """Repeat each row once per parameter set, adding the parameter values as columns.

    The values enter the plan as one constant array rather than as inline literals, so every
    iteration of a fit reuses the same expressions and the same generated code.
    """
    schema = f"array<struct<{', '.join(f'{name}: double' for name in param_sets[0])}>>"
    values = [
        {name: float(value) for name, value in params.items()} for params in param_sets
    ]
    return df.select("*", F.inline(F.from_json(F.lit(json.dumps(values)), schema)))


def collect_as_matrix(summary: DataFrame) -> np.ndarray:
    """Collect a numeric summary of bounded size; nulls become NaN."""
    columns = [
        values.to_numpy(zero_copy_only=False) for values in summary.toArrow().columns
    ]
    return np.column_stack(columns).astype(float)


class LikelihoodEvaluation(NamedTuple):
    """A log-likelihood evaluated at one point, with its gradient and negative Hessian."""

    point: np.ndarray
    value: float
    gradient: np.ndarray
    information: np.ndarray


def newton_step(gradient: np.ndarray, information: np.ndarray) -> np.ndarray:
    """Compute a bounded Newton ascent step, even where the Hessian is singular or indefinite."""
    eigenvalues, eigenvectors = np.linalg.eigh(information)
    scale = np.maximum(np.abs(eigenvalues), 1e-12 * max(np.abs(eigenvalues).max(), 1.0))
    step = eigenvectors @ (eigenvectors.T @ gradient / scale)
    return step / max(np.abs(step).max() / _MAX_STEP, 1.0)


def maximise(
    evaluate: Callable[[np.ndarray], LikelihoodEvaluation],
    initial: LikelihoodEvaluation,
    should_stop: Callable[[LikelihoodEvaluation, np.ndarray], bool],
    gain_tolerance: float = 0.0,
) -> LikelihoodEvaluation:
    """Maximise by Newton's method with step halving until ``should_stop(current, next_step)``.

    Args:
        gain_tolerance: the predicted gain attributable to numerical differentiation error. If the
            line search fails and the predicted gain is below this, the fit has converged.

    Raises:
        ConvergenceError: if the optimisation stalls before converging.
    """
    current, monitor = initial, ConvergenceMonitor()
    while not should_stop(
        current, step := newton_step(current.gradient, current.information)
    ):
        rounding_error = 1e-12 * abs(current.value)
        predicted_gain = current.gradient @ step
        while (
            not (trial := evaluate(current.point + step)).value
            >= current.value - rounding_error
        ):
            step = step / 2
            if not np.abs(step).max() >= _MIN_STEP:
                if abs(predicted_gain) < gain_tolerance:
                    return current
                raise ConvergenceError(
                    f"the fit has stalled: no step from {current.point} gains"
                )
        current = trial
        monitor.record(current.value)
    return current


def by_differences(
    values_at: Callable[[list[np.ndarray]], np.ndarray],
    point: np.ndarray,
    width: float = 1e-3,
) -> LikelihoodEvaluation:
    """Estimate the gradient and Hessian by central differences, in one ``values_at`` call."""
    n_params = len(point)
    basis = np.eye(n_params)
    pairs = list(combinations(range(n_params), 2))
    directions = [*basis, *(basis[i] + basis[j] for i, j in pairs)]
    perturbed = [
        point + sign * width * direction for direction in directions for sign in (1, -1)
    ]
    values = values_at([point, *perturbed])
    forward, backward = values[1::2], values[2::2]
    curvatures = (forward + backward - 2 * values[0]) / width**2
    hessian = np.diag(curvatures[:n_params])
    for (i, j), curvature in zip(pairs, curvatures[n_params:], strict=True):
        hessian[i, j] = hessian[j, i] = (curvature - curvatures[i] - curvatures[j]) / 2
    return LikelihoodEvaluation(
        point, values[0], (forward - backward)[:n_params] / (2 * width), -hessian
    )
