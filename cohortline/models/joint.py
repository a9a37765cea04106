"""A joint model of functional decline and death with shared random effects.

Each patient's true ALSFRS-R total follows a linear trajectory, as in the mixed model, and the log
hazard of death is linear in the trajectory's current value, its slope, age and bulbar onset.
Patients who decline fast die early and have few visits; the joint likelihood accounts for this
informative dropout and the mixed model does not.

The model is fitted by expectation-maximisation (Wulfsohn and Tsiatis, 1997). Random effects are
integrated out by Gauss-Hermite quadrature, centred and scaled by the posterior given the patient's
visits (Rizopoulos, 2012), so a small grid is enough and each iteration is one pass over one row per
patient.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.concurrency import run_concurrently
from cohortline.functions.scores import MAX_TOTAL
from cohortline.models.evaluation import died_within_a_year, evaluate_risk_predictions
from cohortline.models.features import (
    decades_above_reference_age,
    baseline_flags,
    clamp,
)
from cohortline.models.fitting import (
    ConvergenceMonitor,
    collect_as_matrix,
    newton_step,
    with_parameters,
)
from cohortline.models.mixed_effects import (
    MIN_VARIANCE,
    MONTHS_PER_YEAR,
    PopulationParams,
    fit_population,
    with_time_since_first_visit,
    sufficient_stat_aggregates,
    with_posterior,
)
from cohortline.operators.rows import create_local_df
from cohortline.registry import DEFAULT_PERIOD, Period, Registry
from cohortline.registry.period import DAYS_PER_YEAR
from cohortline.registry.timeline import patient_history_window
from cohortline.sources.storage import cached, materialise
from cohortline.sources.tables import Store

FORECAST_MONTHS = (6, 12, 24)
GRID_POINTS = 5
# One in every HOLDOUT_MODULUS patients is held out of training to evaluate the forecasts.
HOLDOUT_MODULUS = 5

# The log-hazard covariates at a patient's time zero, for the trajectory b0 + b1 * t. Scores are
# scaled to units of 12 points, and the current value is the only time-varying covariate.
HAZARD_TERMS = {
    "baseline": "1D",
    "age_decades": "age",
    "bulbar_onset": "bulbar",
    "yearly_slope": "b1 / 12",
    "current_total": "b0 / 12 - 3",
}
_HAZARD_TERM_SLOPES = {"current_total": "b1 / 12"}

# Convergence tolerance on the change in log-likelihood per patient.
_GAIN_TOLERANCE = 1e-5
# The precision of a vague normal prior, which keeps coefficients finite when deaths are few.
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class JointModel:
    """The mixed model's population parameters and the coefficients of ``HAZARD_TERMS``."""

    population: PopulationParams
    hazard: np.ndarray

    def parameters(self) -> dict[str, float]:
        """Return all parameters, keyed by the column names used in the SQL expressions."""
        coefficients = {
            f"c_{t}": c for t, c in zip(HAZARD_TERMS, self.hazard, strict=True)
        }
        return self.population.parameters() | coefficients


def _build_quadrature_grid() -> list[dict[str, float]]:
    points, weights = np.polynomial.hermite_e.hermegauss(GRID_POINTS)
    nodes = list(zip(points, weights / weights.sum(), strict=True))
    return [
        {"z0": z0, "z1": z1, "mass": w0 * w1}
        for (z0, w0), (z1, w1) in product(nodes, nodes)
    ]


def _expand_candidate_trajectories(stats_df: DataFrame, model: JointModel) -> DataFrame:
    """Expand to one row per grid point, with its trajectory and hazard, exp(log_hazard + growth * t)."""
    log_hazard = " + ".join(
        f"c_{name} * ({term})" for name, term in HAZARD_TERMS.items()
    )
    growth = " + ".join(
        f"c_{name} * ({term})" for name, term in _HAZARD_TERM_SLOPES.items()
    )
    cholesky_df = (
        with_posterior(with_parameters(stats_df, model.parameters()))
        .selectExpr("*", "sqrt(greatest(error_variance * p00, 1e-12)) AS l00")
        .selectExpr("*", "error_variance * p01 / l00 AS l10")
        .selectExpr("*", "sqrt(greatest(error_variance * p11 - l10 * l10, 0D)) AS l11")
    )
    return (
        with_parameters(cholesky_df, *_build_quadrature_grid())
        .selectExpr(
            "*", "line_0 + l00 * z0 AS b0", "line_1 + l10 * z0 + l11 * z1 AS b1"
        )
        .selectExpr("*", f"{log_hazard} AS log_hazard", f"{growth} AS growth")
    )


def _cumulative_hazard_sql(years: str) -> str:
    exponent = f"least(growth * ({years}), 50D)"
    return f"exp(log_hazard) * ({years}) * if({exponent} = 0, 1D, expm1({exponent}) / {exponent})"


def _posterior_weight_sql(log_likelihood: str) -> str:
    """Return SQL for a grid point's posterior weight, floored to avoid underflow to zero."""
    return f"mass * exp(greatest({log_likelihood}, -600D))"


def _compute_weighted_means(
    trajectories: DataFrame, keys: list[str], terms: dict[str, str]
) -> DataFrame:
    """Compute each key's total ``weight`` and the weighted mean of each term over its grid points."""
    means = (
        F.expr(f"sum(weight * ({term})) / sum(weight) AS {n}")
        for n, term in terms.items()
    )
    return trajectories.groupBy(*keys).agg(F.sum("weight").alias("evidence"), *means)


def _condition_on_outcome(patients: DataFrame, model: JointModel) -> DataFrame:
    """Weight candidate trajectories by the likelihood of the patient's death or survival at ``years``.

    ``h0``, ``h1`` and ``h2`` are the integrals of the hazard times 1, t and t squared up to then.
    """
    hazard_at_end = "exp(log_hazard + least(growth * years, 50D))"
    is_flat_hazard = "abs(growth * years) < 1e-3"
    log_likelihood = "if(died, least(log_hazard + growth * years, 50D), 0D) - h0"
    return (
        _expand_candidate_trajectories(patients, model)
        .selectExpr(
            "*",
            f"{_cumulative_hazard_sql('years')} AS h0",
            f"{hazard_at_end} * years AS edge",
        )
        .selectExpr(
            "*", f"if({is_flat_hazard}, h0 * years / 2, (edge - h0) / growth) AS h1"
        )
        .selectExpr(
            "*",
            f"if({is_flat_hazard}, h0 * years * years / 3, (edge * years - 2 * h1) / growth) AS h2",
            f"{_posterior_weight_sql(log_likelihood)} AS weight",
        )
    )


def _hazard_derivatives_sql() -> dict[str, str]:
    """Return SQL for the score and upper-triangular information of a trajectory's survival likelihood."""
    terms = [
        (f"({initial})", _HAZARD_TERM_SLOPES.get(name))
        for name, initial in HAZARD_TERMS.items()
    ]
    derivatives = {}
    for i, (x, slope) in enumerate(terms):
        time_varying_term = f" + {slope} * (int(died) * years - h1)" if slope else ""
        derivatives[f"score_{i}"] = f"{x} * (int(died) - h0){time_varying_term}"
    for i, j in zip(*np.triu_indices(len(terms)), strict=True):
        factors = product(enumerate(terms[i]), enumerate(terms[j]))
        derivatives[f"information_{i}_{j}"] = " + ".join(
            f"{a} * {b} * h{m + n}" for (m, a), (n, b) in factors if a and b
        )
    return derivatives


def _squared_errors_sql(a: str, b: str) -> str:
    """Return SQL for a patient's residual sum of squares around the line a + b * t."""
    return f"syy - 2 * ({a} * sy + {b} * sty) + {a} * ({a} * n + 2 * {b} * st) + {b} * {b} * stt"


def _improve(patients: DataFrame, model: JointModel) -> tuple[JointModel, float]:
    """Run one EM iteration. Also return the input model's penalised log-likelihood per patient."""
    explained_ss = "r0 * (p00 * r0 + 2 * p01 * r1) + p11 * r1 * r1"
    terms = {
        "visit_deviance": "ln(det) + n * ln(error_variance)"
        f" + ({_squared_errors_sql('mean_0', 'mean_1')} - ({explained_ss})) / error_variance",
        "n_visits": "n",
        "squares": _squared_errors_sql("b0", "b1"),
        **{
            f"moment_{i}": m
            for i, m in enumerate(("b0", "b1", "b0 * b0", "b0 * b1", "b1 * b1"))
        },
        **_hazard_derivatives_sql(),
    }
    expectations = _compute_weighted_means(
        _condition_on_outcome(patients, model), ["pid"], terms
    )
    totals = collect_as_matrix(
        expectations.agg(F.count("*"), F.sum(F.ln("evidence")), *map(F.sum, terms))
    )[0]
    n_terms = len(HAZARD_TERMS)
    scalar_totals, moments, score, upper_triangle = np.split(
        totals, [5, 10, 10 + n_terms]
    )
    n_patients, log_evidence, deviance, n_visits, residual_ss = scalar_totals

    mean, (m00, m01, m11) = np.split(moments / n_patients, [2])
    covariance = np.array([[m00, m01], [m01, m11]]) - np.outer(mean, mean)
    population = PopulationParams(
        mean, covariance, max(residual_ss / n_visits, MIN_VARIANCE)
    )
    rows, columns = np.triu_indices(n_terms)
    information = np.empty((n_terms, n_terms))
    information[rows, columns] = information[columns, rows] = upper_triangle
    step = newton_step(
        score - _RIDGE_PENALTY * model.hazard,
        information + _RIDGE_PENALTY * np.eye(n_terms),
    )
    penalised_loglik = (
        log_evidence - (deviance + _RIDGE_PENALTY * model.hazard @ model.hazard) / 2
    )
    return JointModel(population, model.hazard + step), penalised_loglik / n_patients


def fit_joint_model(patients: DataFrame, start: PopulationParams) -> JointModel:
    """Fit the joint model to one row per patient, initialised from the mixed model's parameters.

    The input needs ``pid``, the ``sufficient_stat_aggregates``, ``age`` and ``bulbar``, plus
    ``years`` and ``died`` for the end of follow-up. Raises ``ConvergenceError`` if the fit stalls.
    """
    totals = patients.agg(F.count("*"), F.count_if("died"), F.sum("years"))
    n_patients, n_deaths, person_years = totals.first()
    hazard = np.zeros(len(HAZARD_TERMS))
    if not n_patients:
        return JointModel(start, hazard)
    hazard[0] = np.log((n_deaths + 0.5) / (person_years + 1))
    model = JointModel(start, hazard)
    previous_loglik = -np.inf
    monitor = ConvergenceMonitor()
    while True:
        model, loglik = _improve(patients, model)
        if abs(loglik - previous_loglik) < _GAIN_TOLERANCE:
            return model
        monitor.record(loglik)
        previous_loglik = loglik


def decline_rates(
    patients: DataFrame, model: JointModel, uncorrected: PopulationParams
) -> DataFrame:
    """Estimate each patient's monthly slope under the joint model and under the mixed model alone."""
    terms = {"corrected_slope": f"b1 / {MONTHS_PER_YEAR}"}
    corrected_df = _compute_weighted_means(
        _condition_on_outcome(patients, model), ["pid"], terms
    ).drop("evidence")
    uncorrected_df = with_posterior(with_parameters(patients, uncorrected.parameters()))
    return corrected_df.join(
        uncorrected_df.select(
            "pid", (F.col("line_1") / MONTHS_PER_YEAR).alias("uncorrected_slope")
        ),
        "pid",
    )


def forecast_survival(visits: DataFrame, model: JointModel) -> DataFrame:
    """Estimate the trajectory and survival probabilities at each visit, using only data up to that day."""
    cumulative_window = patient_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stats_df = visits.withColumns(
        {
            name: agg.over(cumulative_window)
            for name, agg in sufficient_stat_aggregates().items()
        }
    )
    trajectories = (
        _expand_candidate_trajectories(stats_df, model)
        .selectExpr("*", f"{_cumulative_hazard_sql('t')} AS survived")
        .selectExpr("*", f"{_posterior_weight_sql('-survived')} AS weight")
    )
    terms = {"fitted_total": "b0 + b1 * t", "slope": f"b1 / {MONTHS_PER_YEAR}"}
    for months in FORECAST_MONTHS:
        cumulative_hazard = _cumulative_hazard_sql(f"t + {months / MONTHS_PER_YEAR}D")
        terms[f"survival_{months}_months"] = (
            f"exp(least(survived - {cumulative_hazard}, 0D))"
        )
    means = _compute_weighted_means(
        trajectories, ["pid", "fecha_visita", "alsfrs_total"], terms
    ).drop("evidence")
    return means.withColumn("fitted_total", clamp(F.col("fitted_total"), MAX_TOTAL))


def _build_parameter_table(
    spark: SparkSession, model: JointModel, uncorrected: PopulationParams
) -> DataFrame:
    population = model.population
    intercept_sd, slope_sd = np.sqrt(np.abs(np.diag(population.covariance)))
    estimates = {
        "mean_intercept": population.mean[0],
        "mean_slope": population.mean[1] / MONTHS_PER_YEAR,
        "uncorrected_mean_slope": uncorrected.mean[1] / MONTHS_PER_YEAR,
        "intercept_sd": intercept_sd,
        "slope_sd": slope_sd / MONTHS_PER_YEAR,
        "error_sd": np.sqrt(population.error_variance),
        **{
            f"log_hazard_{t}": c
            for t, c in zip(HAZARD_TERMS, model.hazard, strict=True)
        },
    }
    return create_local_df(
        spark, estimates.items(), "parameter string, estimate double"
    )


def joint_progression_survival(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Model decline and death jointly to produce survival forecasts that update with each visit.

    Returns one row per scored day of a registered patient: the smoothed total, the monthly slope
    and the 6-, 12- and 24-month survival probabilities. A fifth of the patients are ``held_out`` of
    training. Evaluation metrics for their 12-month forecasts are published, along with the model's
    parameters and each patient's decline rate, corrected for dropout by death. Out-of-range totals
    and visits dated after death are excluded.
    """
    registry = Registry(spark, snapshot_dir, period)
    store = Store(spark, output_dir)
    patient_attributes = registry.patient_summary.select(
        "pid",
        "died",
        "end_date",
        decades_above_reference_age().alias("age"),
        baseline_flags()["bulbar_onset"].alias("bulbar"),
    )
    is_valid = F.col("alsfrs_total").between(0, MAX_TOTAL) & F.expr(
        "fecha_visita <= end_date"
    )
    daily_df = registry.daily_totals.select("pid", "fecha_visita", "alsfrs_total").join(
        patient_attributes, "pid"
    )
    visits = materialise(with_time_since_first_visit(daily_df.where(is_valid)))
    follow_up_years = F.datediff("end_date", "first_day") / DAYS_PER_YEAR
    patients = materialise(
        visits.groupBy(
            "pid", "age", "bulbar", "died", follow_up_years.alias("years")
        ).agg(*(agg.alias(name) for name, agg in sufficient_stat_aggregates().items()))
    )

    is_held_out = F.crc32(F.col("pid").cast("binary")) % HOLDOUT_MODULUS == 0
    train_df = patients.where(~is_held_out)
    uncorrected = fit_population(train_df)
    # Partition by patient so that expanding over the grid and re-aggregating needs no shuffle.
    with cached(
        train_df.repartition(len(patients.inputFiles()), "pid")
    ) as partitioned_df:
        model = fit_joint_model(partitioned_df, uncorrected)
    daily_df, *_ = run_concurrently(
        spark,
        lambda: materialise(
            forecast_survival(visits, model).withColumn("held_out", is_held_out)
        ),
        lambda: store.write(
            "joint_model_parameters", _build_parameter_table(spark, model, uncorrected)
        ),
        lambda: store.write(
            "decline_rates", decline_rates(patients, model, uncorrected)
        ),
    )
    test_df = daily_df.where("held_out").join(
        visits.where(is_held_out), ["pid", "fecha_visita"]
    )
    metrics = evaluate_risk_predictions(
        test_df, died_within_a_year(), 1 - F.col("survival_12_months")
    )
    metrics_df = create_local_df(spark, metrics.items(), "metric string, value double")
    store.write("joint_model_quality", metrics_df)
    return daily_df
