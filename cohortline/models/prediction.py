"""Regression models trained and evaluated on a temporal split of the registry."""

import logging
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.functions.scores import MAX_TOTAL, SUBSCORES
from cohortline.models.evaluation import died_within_a_year, evaluate_risk_predictions
from cohortline.models.features import (
    decades_above_reference_age,
    baseline_flags,
    clamp,
)
from cohortline.operators.rows import date_literal, create_local_df
from cohortline.registry import DEFAULT_PERIOD, Period, Registry
from cohortline.registry.curation import VISIT_KEYS
from cohortline.registry.period import DAYS_PER_MONTH
from cohortline.registry.timeline import patient_history_window
from cohortline.sources.storage import materialise
from cohortline.sources.tables import Store

logger = logging.getLogger(__name__)

# Assumed delay from symptom onset to diagnosis. The progression rate is measured from onset.
MONTHS_BEFORE_DIAGNOSIS = 6
# Each patient's slope is shrunk towards a prior slope, which has the same weight as two visits
# about five months apart.
PRIOR_SLOPE = -0.9
PRIOR_SLOPE_WEIGHT = 12.0

_RIDGE_PENALTY = 1e-4
# The penalised logistic loss is strictly convex, so the solver needs no iteration limit.
_MAX_INT = 2**31 - 1


def _train_and_save(
    train_df: DataFrame,
    features: Sequence[str],
    estimator: Estimator,
    default: float,
    models_dir: str,
) -> tuple[PipelineModel, str]:
    """Train on ``label``, save to a new subdirectory, and return the reloaded model and its path.

    If the training set is empty, the model predicts ``default``.
    """
    if train_df.isEmpty():
        logger.warning("no training cases for %s; predicting %s", models_dir, default)
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {default}D AS prediction FROM __THIS__"
            )
        ]
    else:
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            estimator,
        ]
    path = f"{models_dir}/{uuid.uuid4().hex}"
    Pipeline(stages=stages).fit(train_df).save(path)
    return PipelineModel.load(path), path


def _publish_metrics(
    store: Store, name: str, model_path: str, metrics: dict[str, float | None]
) -> None:
    """Publish holdout metrics, recording the model's path in the table's ``model`` property."""
    logger.info("%s: %s", name, metrics)
    metrics_df = create_local_df(
        store.folder.spark, metrics.items(), "metric string, value double"
    )
    store.write(name, metrics_df, properties={"model": model_path})


def _risk_features() -> dict[str, Column]:
    """Build features from baseline characteristics, the visit's subscores and the progression rate."""
    months_since_diagnosis = (
        F.datediff("fecha_visita", "fecha_diagnostico") / DAYS_PER_MONTH
    )
    months_since_onset = (
        F.greatest(months_since_diagnosis, F.lit(0.0)) + MONTHS_BEFORE_DIAGNOSIS
    )
    progression_rate = (
        MAX_TOTAL + 1 - clamp(F.col("alsfrs_total"), MAX_TOTAL)
    ) / months_since_onset
    return {
        **baseline_flags(),
        **{name: clamp(F.col(name), MAX_TOTAL // len(SUBSCORES)) for name in SUBSCORES},
        "age": decades_above_reference_age(),
        "log_months_ill": F.ln(months_since_onset),
        "pace": progression_rate,
        "log_pace": F.ln(progression_rate),
    }


def predict_one_year_death(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    split: date = date(2019, 1, 1),
) -> DataFrame:
    """Predict the risk of death within a year of each assessment.

    A logistic regression is trained on patients diagnosed before ``split`` and scores the rest.
    Where a living patient was followed for a year or less, the outcome is censored and the
    assessment is excluded from training.
    """
    registry = Registry(spark, snapshot_dir, period)
    store = Store(spark, output_dir)
    features = _risk_features()
    features_df = materialise(
        registry.daily_totals.join(registry.diagnosed_patients, "pid")
        .where("fecha_visita <= end_date")
        .select(
            *VISIT_KEYS,
            died_within_a_year().alias("died_in_year"),
            (F.col("fecha_diagnostico") >= date_literal(split)).alias("held_out"),
            *(value.alias(name) for name, value in features.items()),
        )
    ).withColumn("label", F.col("died_in_year").cast("double"))

    train_df = features_df.where(~F.col("held_out") & F.isnotnull("label"))
    models_dir = f"{store.folder.path}/death_risk_models"
    estimator = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, maxIter=_MAX_INT
    )
    model, path = _train_and_save(train_df, list(features), estimator, 0.5, models_dir)
    predictions = model.transform(features_df.where("held_out"))
    if "probability" in predictions.columns:
        predictions = predictions.withColumn(
            "prediction", vector_to_array(F.col("probability"))[1]
        )
    metrics = evaluate_risk_predictions(
        predictions, F.col("died_in_year"), F.col("prediction")
    )
    _publish_metrics(store, "death_risk_quality", path, metrics)
    return predictions.select(
        *VISIT_KEYS, "died_in_year", F.col("prediction").alias("risk")
    )


def _with_history(daily_totals: DataFrame) -> DataFrame:
    """Add aggregates over each patient's strictly earlier scored days, dropping days with no history."""
    preceding_window = patient_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    scores_df = daily_totals.select(
        *VISIT_KEYS,
        "alsfrs_total",
        (F.unix_date("fecha_visita") / DAYS_PER_MONTH).alias("month"),
        clamp(F.col("alsfrs_total"), MAX_TOTAL).alias("score"),
    )
    return scores_df.withColumns(
        {
            "previous_total": F.last("alsfrs_total").over(preceding_window),
            "first_score": F.first("score").over(preceding_window),
            "last_score": F.last("score").over(preceding_window),
            "last_month": F.last("month").over(preceding_window),
            "mean_score": F.avg("score").over(preceding_window),
            "mean_month": F.avg("month").over(preceding_window),
            "sxx": F.regr_sxx("score", "month").over(preceding_window),
            "sxy": F.regr_sxy("score", "month").over(preceding_window),
        }
    ).where(F.isnotnull("previous_total"))


def _change_features() -> dict[str, Column]:
    """Build simple forecasts of the change since the last visit, as features for the model to blend."""
    last_score = F.col("last_score")
    gap_months = F.col("month") - F.col("last_month")
    total_weight = F.col("sxx") + PRIOR_SLOPE_WEIGHT
    slope = (F.col("sxy") + PRIOR_SLOPE_WEIGHT * PRIOR_SLOPE) / total_weight
    trend_score = F.col("mean_score") + slope * (F.col("month") - F.col("mean_month"))
    prior_change = clamp(last_score + PRIOR_SLOPE * gap_months, MAX_TOTAL) - last_score
    weighted_prior_change = prior_change * PRIOR_SLOPE_WEIGHT / total_weight
    baseline_deficit = clamp(MAX_TOTAL - F.col("first_score"), MAX_TOTAL // 3)
    return {
        "to_own_line": clamp(trend_score, MAX_TOTAL) - last_score,
        "at_own_pace": clamp(last_score + slope * gap_months, MAX_TOTAL) - last_score,
        "at_typical_pace": prior_change,
        "borrowed": weighted_prior_change,
        "borrowed_by_severity": weighted_prior_change * baseline_deficit,
        "level": last_score,
    }


def forecast_next_score(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    split: date = date(2021, 1, 1),
) -> DataFrame:
    """Forecast a patient's ALSFRS-R total at their next visit from their earlier visits.

    A linear model of the score change is trained on visits before ``split``, with all patients
    weighted equally, and forecasts the visits on or after it.
    """
    registry = Registry(spark, snapshot_dir, period)
    store = Store(spark, output_dir)
    features = _change_features()
    is_held_out = F.col("fecha_visita") >= date_literal(split)
    n_train_visits = F.count_if(~is_held_out).over(Window.partitionBy("pid"))
    features_df = materialise(
        _with_history(registry.daily_totals).select(
            *VISIT_KEYS,
            "previous_total",
            "alsfrs_total",
            (F.col("score") - F.col("last_score")).alias("label"),
            F.try_divide(F.lit(1), n_train_visits).alias("weight"),
            *(value.alias(name) for name, value in features.items()),
        )
    )

    models_dir = f"{store.folder.path}/next_score_models"
    estimator = GeneralizedLinearRegression(
        family="gaussian", weightCol="weight", regParam=_RIDGE_PENALTY
    )
    model, path = _train_and_save(
        features_df.where(~is_held_out), list(features), estimator, 0.0, models_dir
    )
    forecast = clamp(F.col("level") + F.col("prediction"), MAX_TOTAL)
    predictions = model.transform(features_df.where(is_held_out)).select(
        *VISIT_KEYS, "previous_total", "alsfrs_total", forecast.alias("predicted_total")
    )

    forecast_cols = {
        "mean_absolute_error": "predicted_total",
        "no_change_error": "previous_total",
    }
    actual = F.col("alsfrs_total").cast("double")
    metrics_df = (
        predictions.groupBy("pid")
        .agg(
            *(
                F.avg(F.abs(F.col(name) - actual)).alias(m)
                for m, name in forecast_cols.items()
            )
        )
        .agg(
            F.count("*").alias("n_patients"),
            *(F.avg(m).alias(m) for m in forecast_cols),
        )
    )
    _publish_metrics(store, "next_score_quality", path, metrics_df.first().asDict())
    return predictions
