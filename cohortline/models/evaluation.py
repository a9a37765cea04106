"""Evaluation of mortality predictions against observed outcomes."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RISK_HORIZON_DAYS = 365


def died_within_a_year() -> Column:
    """Return a visit's one-year mortality label, or null if censored within that year."""
    days_to_end = F.datediff("end_date", "fecha_visita")
    return F.when(days_to_end > RISK_HORIZON_DAYS, False).when(F.col("died"), True)


def evaluate_risk_predictions(
    cases: DataFrame, label: Column, risk: Column
) -> dict[str, float | None]:
    """Compute the Brier score and exact ROC AUC over cases with a known outcome."""
    labelled = cases.select(
        label.cast("double").alias("label"), risk.alias("risk")
    ).dropna()
    n_cases, n_deaths, brier = labelled.selectExpr(
        "count(*)", "count_if(label = 1)", "avg(pow(risk - label, 2))"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = evaluator.evaluate(labelled) if 0 < n_deaths < n_cases else None
    return {"n_cases": n_cases, "n_deaths": n_deaths, "brier_score": brier, "auc": auc}
