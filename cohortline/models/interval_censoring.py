"""Distribution estimates for event times that are interval-censored between two visits."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.models.fitting import collect_as_matrix
from cohortline.operators.rows import create_local_df
from cohortline.registry import DEFAULT_PERIOD, Period, Registry
from cohortline.registry.curation import VISIT_KEYS
from cohortline.registry.summary import latest_patient_records

MONTH_DAYS = 30
# Largest allowed gap between the estimate's mean log-likelihood and the maximum.
LIKELIHOOD_GAP_TOLERANCE = 2e-5


def _estimate_turnbull_masses(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate maximum-likelihood point masses from the fraction of subjects in each interval.

    Each self-consistency (EM) step multiplies each mass by its gradient. The log of the largest
    gradient bounds the gap to the maximum log-likelihood, which gives an exact stopping criterion.
    """
    n_points = ends.max()
    masses = np.full(n_points, 1 / n_points)
    while True:
        cumulative = np.concatenate([[0.0], masses.cumsum()])
        contributions = weights / (cumulative[ends] - cumulative[starts])
        deltas = np.bincount(starts, contributions, n_points + 1) - np.bincount(
            ends, contributions, n_points + 1
        )
        gradient = deltas.cumsum()[:n_points]
        if np.log(gradient.max()) <= LIKELIHOOD_GAP_TOLERANCE:
            return masses
        masses *= gradient


def estimate_onset(intervals: DataFrame) -> DataFrame:
    """Compute the Turnbull estimate from each subject's (``last_no``, ``first_yes``] interval.

    The input has one row per subject, with bounds in whole months. ``first_yes`` is null if the
    event was never observed (right-censored). Spark aggregates the subjects into distinct
    intervals, whose number is bounded by the length of follow-up alone.
    """
    last_no, first_yes, counts = collect_as_matrix(
        intervals.groupBy("last_no", "first_yes").count()
    ).T
    months, last_idx = np.unique(
        np.nan_to_num(first_yes, nan=np.inf), return_inverse=True
    )
    rows = []
    if len(months):
        first_idx = np.searchsorted(months, last_no, side="right")
        masses = _estimate_turnbull_masses(
            first_idx, last_idx + 1, counts / counts.sum()
        )
        cdf_steps = zip(
            months, np.bincount(last_idx, counts), masses.cumsum(), strict=True
        )
        rows = [
            (int(month), int(n), min(cdf, 1.0))
            for month, n, cdf in cdf_steps
            if month < np.inf
        ]
    schema = "month_no int, n_patients bigint, share_indicated double"
    return create_local_df(intervals.sparkSession, rows, schema)


def interval_censored_peg_onset(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the share of patients with a feeding tube indication, by month since diagnosis.

    Onset is interval-censored between the first positive visit and the last negative one before it.
    """
    registry = Registry(spark, snapshot_dir, period)
    diagnoses = latest_patient_records(registry.clinical, "fecha_diagnostico")
    is_indicated = F.col("indicacion_peg")
    days = F.datediff("fecha_visita", "fecha_diagnostico")
    month = F.floor(days / MONTH_DAYS)
    first_yes = F.col("first_yes")
    prior_negative_months = F.filter(
        "no_months", lambda m: first_yes.isNull() | (m < first_yes)
    )
    intervals = (
        registry.nutrition.groupBy(*VISIT_KEYS)
        .agg(F.bool_or(is_indicated).alias("indicacion_peg"))
        .join(diagnoses, "pid")
        .where(period.covers("fecha_diagnostico") & period.covers("fecha_visita"))
        .where(is_indicated.isNotNull() & (days >= 0))
        .groupBy("pid")
        .agg(
            F.min(F.when(is_indicated, month)).alias("first_yes"),
            # The set is bounded: at most one entry per month of the period.
            F.collect_set(F.when(~is_indicated, month)).alias("no_months"),
        )
        .withColumn(
            "last_no", F.coalesce(F.array_max(prior_negative_months), F.lit(-1))
        )
    )
    return estimate_onset(intervals)
