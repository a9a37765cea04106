"""A linear mixed model of functional decline, with a random intercept and slope per patient.

Six sums are sufficient statistics for a patient's trajectory, so the fit iterates over one narrow
row per patient. With ``A`` the patient's 2x2 matrix of time sums and ``D`` the covariance of
the random effects in units of the error variance, everything follows in closed form from
``det(I + DA)`` and ``inverse(inverse(D) + A)``. Time is in years, which keeps both effects on a
similar scale.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.models.fitting import (
    LikelihoodEvaluation,
    collect_as_matrix,
    by_differences,
    maximise,
    with_parameters,
)
from cohortline.registry import DEFAULT_PERIOD, Period, Registry
from cohortline.registry.period import DAYS_PER_YEAR
from cohortline.registry.timeline import patient_history_window
from cohortline.sources.storage import materialise

MONTHS_PER_YEAR = 12
MIN_VARIANCE = 1e-8

# Convergence tolerance on the gain in log-likelihood per visit.
_GAIN_TOLERANCE = 1e-11
_GAIN_RESOLUTION = 1e-5
# Totals are integers, so an error variance below this is treated as zero.
_MIN_ERROR_VARIANCE_RATIO = 1e-3


@dataclass(frozen=True)
class PopulationParams:
    """The mean and covariance of the patients' intercepts and slopes, and the error variance."""

    mean: np.ndarray
    covariance: np.ndarray
    error_variance: float

    def parameters(self) -> dict[str, float]:
        """Return the parameter columns required by ``with_posterior``."""
        means = {"mean_0": self.mean[0], "mean_1": self.mean[1]}
        covariance_params = _relative_covariance_params(
            self.covariance / self.error_variance
        )
        return {**means, **covariance_params, "error_variance": self.error_variance}


def _relative_covariance_params(matrix: np.ndarray) -> dict[str, float]:
    entries = {"d00": matrix[0, 0], "d01": matrix[0, 1], "d11": matrix[1, 1]}
    return {**entries, "det_d": max(np.linalg.det(matrix), 0.0)}


def with_time_since_first_visit(daily_totals: DataFrame) -> DataFrame:
    """Add each patient's ``first_day``, the years ``t`` since then, and the total as ``y``."""
    first_day = F.first("fecha_visita").over(patient_history_window())
    years = F.datediff("fecha_visita", first_day) / DAYS_PER_YEAR
    total = F.col("alsfrs_total").cast("double")
    return daily_totals.withColumns({"first_day": first_day, "t": years, "y": total})


def sufficient_stat_aggregates() -> dict[str, Column]:
    """Return the aggregates of ``t`` and ``y`` that form a patient's sufficient statistics."""
    terms = {
        "n": "1D",
        "st": "t",
        "stt": "t * t",
        "sy": "y",
        "sty": "t * y",
        "syy": "y * y",
    }
    return {name: F.sum(F.expr(term)) for name, term in terms.items()}


def _with_shrinkage(stats_df: DataFrame) -> DataFrame:
    """Add ``det``, which is det(I + DA), and the entries ``p..`` of inverse(inverse(D) + A)."""
    return (
        stats_df.selectExpr("*", "n * stt - st * st AS det_a")
        .selectExpr(
            "*", "1 + d00 * n + 2 * d01 * st + d11 * stt + det_d * det_a AS det"
        )
        .selectExpr(
            "*",
            "(d00 + det_d * stt) / det AS p00",
            "(d01 - det_d * st) / det AS p01",
            "(d11 + det_d * n) / det AS p11",
        )
    )


def with_posterior(stats_df: DataFrame) -> DataFrame:
    """Add the posterior means ``line_0`` (intercept) and ``line_1`` (slope).

    The input must have the sufficient statistics and the ``PopulationParams.parameters`` columns.
    The posterior covariance is ``error_variance`` times the added ``p00``, ``p01`` and ``p11``.
    """
    return (
        _with_shrinkage(stats_df)
        .selectExpr(
            "*",
            "sy - n * mean_0 - st * mean_1 AS r0",
            "sty - st * mean_0 - stt * mean_1 AS r1",
        )
        .selectExpr(
            "*",
            "mean_0 + p00 * r0 + p01 * r1 AS line_0",
            "mean_1 + p01 * r0 + p11 * r1 AS line_1",
        )
    )


def _covariance_from_log_cholesky(point: np.ndarray) -> np.ndarray:
    """Build a covariance matrix from log-Cholesky parameters.

    Every entry grows exponentially with its parameter, so the optimiser reaches any scale in few steps.
    """
    factor = np.array([[np.exp(point[0]), 0.0], [np.sinh(point[1]), np.exp(point[2])]])
    return factor @ factor.T


def _profile_likelihood(
    stats_df: DataFrame, points: list[np.ndarray]
) -> list[tuple[float, PopulationParams]]:
    """Return the log-likelihood per visit and optimal means and error variance for each candidate ``D``.

    All candidates share one pass, which aggregates the generalised least squares normal equations.
    """
    candidates = [_covariance_from_log_cholesky(point) for point in points]
    candidate_params = (
        {"candidate": i, **_relative_covariance_params(d)}
        for i, d in enumerate(candidates)
    )
    terms = (
        "n",
        "ln(det)",
        "syy - sy * g0 - sty * g1",
        "sy - n * g0 - st * g1",
        "sty - st * g0 - stt * g1",
        "(n + det_a * d11) / det",
        "(st - det_a * d01) / det",
        "(stt + det_a * d00) / det",
    )
    totals = collect_as_matrix(
        _with_shrinkage(with_parameters(stats_df, *candidate_params))
        .selectExpr("*", "p00 * sy + p01 * sty AS g0", "p01 * sy + p11 * sty AS g1")
        .groupBy("candidate")
        .agg(*(F.expr(f"sum({term})") for term in terms))
    )
    profiles = []
    for relative_cov, row in zip(
        candidates, totals[totals[:, 0].argsort(), 1:], strict=True
    ):
        n_visits, log_det, sum_squares, rhs_0, rhs_1, lhs_00, lhs_01, lhs_11 = row
        mean = np.linalg.pinv([[lhs_00, lhs_01], [lhs_01, lhs_11]]) @ [rhs_0, rhs_1]
        variance = max((sum_squares - mean @ [rhs_0, rhs_1]) / n_visits, MIN_VARIANCE)
        loglik = -(log_det / n_visits + np.log(variance)) / 2
        profiles.append(
            (loglik, PopulationParams(mean, variance * relative_cov, variance))
        )
    return profiles


def fit_population(stats_df: DataFrame) -> PopulationParams:
    """Fit by maximum likelihood to one row of ``sufficient_stat_aggregates`` per patient.

    If each patient's scores are exactly linear in time, the likelihood grows without bound as the
    error variance shrinks, so the fit stops once it is negligible. Raises ``ConvergenceError`` if
    the fit stalls.
    """
    if stats_df.isEmpty():
        return PopulationParams(np.zeros(2), np.eye(2), 1.0)

    params_by_point = {}

    def compute_log_likelihoods(points: list[np.ndarray]) -> np.ndarray:
        profiles = _profile_likelihood(stats_df, points)
        params_by_point[tuple(points[0])] = profiles[0][1]
        return np.array([loglik for loglik, _ in profiles])

    def has_converged(current: LikelihoodEvaluation, step: np.ndarray) -> bool:
        is_exact_fit = (
            params_by_point[tuple(current.point)].error_variance
            < _MIN_ERROR_VARIANCE_RATIO
        )
        return is_exact_fit or current.gradient @ step < _GAIN_TOLERANCE

    evaluate = partial(by_differences, compute_log_likelihoods)
    optimum = maximise(
        evaluate, evaluate(np.array([0.5, 0.0, 0.5])), has_converged, _GAIN_RESOLUTION
    )
    return params_by_point[tuple(optimum.point)]


def mixed_effects_progression(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate each patient's starting score and monthly decline with a linear mixed model.

    The fewer visits a patient has, the more their estimates shrink towards the population mean.
    """
    visits = with_time_since_first_visit(
        Registry(spark, snapshot_dir, period).daily_totals
    )
    stats_df = materialise(
        visits.groupBy("pid").agg(
            *(v.alias(k) for k, v in sufficient_stat_aggregates().items())
        )
    )
    return with_posterior(
        with_parameters(stats_df, fit_population(stats_df).parameters())
    ).select(
        "pid",
        F.col("n").cast("bigint").alias("n_days"),
        F.col("line_0").alias("intercept"),
        (F.col("line_1") / MONTHS_PER_YEAR).alias("slope"),
        F.col("mean_0").alias("mean_intercept"),
        (F.col("mean_1") / MONTHS_PER_YEAR).alias("mean_slope"),
    )
