"""Cox regression of survival on baseline covariates."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.models.features import decades_above_reference_age, baseline_flags
from cohortline.models.fitting import (
    LikelihoodEvaluation,
    collect_as_matrix,
    maximise,
    with_parameters,
)
from cohortline.operators.rows import create_local_df
from cohortline.registry import DEFAULT_PERIOD, Period, Registry
from cohortline.sources.storage import materialise

_STEP_TOLERANCE = 1e-8
# The information matrix is treated as singular if its smallest eigenvalue per death is this low.
_SINGULARITY_TOLERANCE = 1e-11


class _PartialLikelihood:
    """Breslow's partial likelihood.

    Spark aggregates the risk scores and their moments per distinct time, giving at most one row per
    day of follow-up. Risk-set totals are the cumulative sums of those rows.
    """

    def __init__(self, subjects: DataFrame, covariates: Sequence[str]):
        self._subjects = subjects
        self._betas = [f"beta_{name}" for name in covariates]
        self._size = len(covariates)
        self._upper = np.triu_indices(self._size + 1)
        terms = [F.lit(1.0), *map(F.col, covariates)]
        risk = F.col("risk")
        event = F.col("event").cast("double")
        self._risk = F.exp(
            sum(F.col(b) * x for b, x in zip(self._betas, terms[1:], strict=True))
        )
        self._sums = [
            *(F.sum(event * term) for term in terms),
            *(
                F.sum(risk * terms[i] * terms[j])
                for i, j in zip(*self._upper, strict=True)
            ),
        ]

    def __call__(self, beta: np.ndarray) -> LikelihoodEvaluation:
        with_betas = with_parameters(
            self._subjects, dict(zip(self._betas, beta, strict=True))
        )
        by_time = collect_as_matrix(
            with_betas.withColumn("risk", self._risk).groupBy("time").agg(*self._sums)
        )
        by_time = by_time[np.argsort(-by_time[:, 0])]
        deaths = by_time[:, 1]
        event_covariate_sums = by_time[:, 2 : self._size + 2].sum(axis=0)

        rows, columns = self._upper
        moments = np.empty((len(by_time), self._size + 1, self._size + 1))
        risk_set_sums = by_time[:, self._size + 2 :].cumsum(axis=0)
        moments[:, rows, columns] = moments[:, columns, rows] = (
            risk_set_sums / risk_set_sums[:, :1]
        )
        means = moments[:, 0, 1:]
        covariances = moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
        return LikelihoodEvaluation(
            beta,
            event_covariate_sums @ beta - deaths @ np.log(risk_set_sums[:, 0]),
            event_covariate_sums - deaths @ means,
            np.tensordot(deaths, covariances, axes=1),
        )


def fit_cox(subjects: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Fit a Cox model to rows with integer ``time``, boolean ``event`` and numeric covariates.

    Estimates are null if the likelihood has no unique finite maximum, e.g. when a covariate is
    constant or perfectly predicts the order of deaths. A stalled fit raises ``ConvergenceError``.
    """
    subjects = materialise(subjects.select("time", "event", *covariates))
    n_patients, n_deaths = subjects.agg(F.count("*"), F.count_if("event")).first()
    likelihood = _PartialLikelihood(subjects, covariates)

    def is_singular(evaluation: LikelihoodEvaluation) -> bool:
        return (
            np.linalg.eigvalsh(evaluation.information).min()
            <= _SINGULARITY_TOLERANCE * n_deaths
        )

    optimum = maximise(
        likelihood,
        likelihood(np.zeros(len(covariates))),
        lambda current, step: is_singular(current)
        or np.abs(step).max() < _STEP_TOLERANCE,
    )
    estimates = [(None, None, None)] * len(covariates)
    if not is_singular(optimum):
        std_errors = np.sqrt(np.diag(np.linalg.inv(optimum.information)))
        estimates = np.column_stack(
            [optimum.point, np.exp(optimum.point), std_errors]
        ).tolist()
    return create_local_df(
        subjects.sparkSession,
        (
            (name, *estimates[i], n_patients, n_deaths)
            for i, name in enumerate(covariates)
        ),
        "covariate string, coefficient double, hazard_ratio double, std_error double, "
        "n_patients bigint, n_deaths bigint",
    )


def cox_hazard_ratios(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate hazard ratios for age, sex, bulbar onset, the C9 test result and riluzole use."""
    covariates = {"age_decades": decades_above_reference_age(), **baseline_flags()}
    subjects = (
        Registry(spark, snapshot_dir, period)
        .followed_patients.where(F.isnotnull("age_years"))
        .withColumns(
            {"time": F.col("follow_up_days"), "event": F.col("died"), **covariates}
        )
    )
    return fit_cox(subjects, list(covariates))
