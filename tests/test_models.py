"""Test models against dense reference implementations, ground truth and held-out data."""

from itertools import cycle

import numpy as np
import pytest

from cohortline.models import clustering, joint
from cohortline.models.clustering import cluster, cluster_progression
from cohortline.models.cox import cox_hazard_ratios, fit_cox
from cohortline.models.fitting import ConvergenceError, LikelihoodEvaluation, maximise
from cohortline.models.imputation import IMPUTED_ITEMS, impute_missing_items
from cohortline.models.interval_censoring import interval_censored_peg_onset
from cohortline.models.mixed_effects import (
    PopulationParams,
    fit_population,
    mixed_effects_progression,
)
from cohortline.models.prediction import forecast_next_score, predict_one_year_death
from cohortline.operators.rows import create_local_df
from cohortline.registry.forms import FUNCTIONAL
from tests.odd_forms import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    assessment,
    run_reference_sql,
    make_nutrition_form,
)


@pytest.fixture(params=["medium_snapshot", "odd_snapshot"])
def data(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    """Convert a Spark DataFrame to pandas, using the same date dtype as DuckDB."""
    pdf = df.toArrow().to_pandas(date_as_object=False)
    return pdf.astype(
        {name: "datetime64[us]" for name, dtype in df.dtypes if dtype == "date"}
    )


def load_daily_scores(snapshot_dir):
    daily_scores = run_reference_sql(snapshot_dir, "daily_scores").filter(
        "alsfrs_total IS NOT NULL"
    )
    return daily_scores.order("pid, fecha_visita").df()


def compute_roc_auc(outcomes, scores):
    positive_ranks = scores.rank()[outcomes]
    n_positive = outcomes.sum()
    return (
        (positive_ranks.sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (~outcomes).sum()
    )


def test_maximise_has_no_iteration_limit():
    def objective(x):
        return LikelihoodEvaluation(x, -((x[0] - 500) ** 2) / 2, 500 - x, np.eye(1))

    assert maximise(
        objective, objective(np.zeros(1)), lambda _, step: abs(step[0]) < 1e-9
    ).point == [500]


@pytest.mark.parametrize(
    "elsewhere", [-2.0, -1.0, np.nan], ids=["downhill", "level", "undefined"]
)
def test_maximise_raises_when_likelihood_does_not_improve(elsewhere):
    def objective(x):
        return LikelihoodEvaluation(
            x, elsewhere if x[0] else -1.0, np.ones(1), np.eye(1)
        )

    with pytest.raises(ConvergenceError, match="stalled"):
        maximise(objective, objective(np.zeros(1)), lambda _, step: abs(step[0]) < 1e-9)


def test_oscillating_joint_fit_and_empty_clusters_raise_convergence_error(
    spark, monkeypatch
):
    likelihoods = cycle([-1.0, -2.0])
    monkeypatch.setattr(joint, "_improve", lambda _, model: (model, next(likelihoods)))
    with pytest.raises(ConvergenceError, match="stalled"):
        initial_params = PopulationParams(np.zeros(2), np.eye(2), 1.0)
        joint.fit_joint_model(spark.sql("SELECT true died, 1D years"), initial_params)
    monkeypatch.setattr(clustering, "_ATTEMPTS", 0)
    with pytest.raises(ConvergenceError, match="clusters"):
        cluster(spark.sql("SELECT 1D x, 1D rank"), ["x"], 4, order_by="rank")


@pytest.mark.parametrize(
    "second", ["1D", "2 * a", "double(time < 5)", "double(NOT event)"]
)
def test_cox_returns_nulls_without_unique_finite_maximum(spark, second):
    subjects_df = spark.range(30).selectExpr(
        "id time", "id % 7 < 6 event", "double(id % 3) a"
    )
    estimates_df = fit_cox(subjects_df.selectExpr("*", f"{second} AS b"), ["a", "b"])
    assert_rows_equal(estimates_df, [(name, None, None, None, 30, 26) for name in "ab"])


@pytest.mark.parametrize(
    "levels", [["4"], ["4", "3"], ["43", "42"], ["444", "444"], ["432", "3"]]
)
def test_mixed_effects_model_fits_sparse_or_noise_free_visits(spark, snapshot, levels):
    snapshot_dir = snapshot(
        datos_antro=[make_nutrition_form(pid, "1-1-2019", "No", "No") for pid in "01"],
        esc_val_ela=[
            assessment(str(pid), f"{1 + 10 * visit_index}-1-2020", f"{level} " * 13)
            for pid, patient_levels in enumerate(levels)
            for visit_index, level in enumerate(patient_levels)
        ],
    )
    estimates = to_pandas(mixed_effects_progression(spark, snapshot_dir))
    assert len(estimates) == len(levels)
    assert estimates.intercept.between(35, 49).all()


def load_one_year_outcomes(snapshot_dir):
    summary = run_reference_sql(snapshot_dir, "patient_summary").df()
    visits = (
        load_daily_scores(snapshot_dir).merge(summary).query("end_date >= fecha_visita")
    )
    follow_up_days = (visits.end_date - visits.fecha_visita).dt.days
    return visits.assign(
        outcome=np.where(follow_up_days > 365, False, np.where(visits.died, True, None))
    )


def test_forecast_does_not_leak_current_or_future_scores(spark, snapshot):
    def get_first_forecasts(future_level):
        levels = {"1-1-2020": 4, "1-5-2020": 4, "1-9-2020": 3}
        levels |= {"1-2-2021": future_level, "1-6-2021": future_level}
        snapshot_dir = snapshot(
            datos_antro=[
                make_nutrition_form(pid, "1-1-2019", "No", "No") for pid in "01234"
            ],
            esc_val_ela=[
                assessment(pid, visit_date, f"{level} " * 12 + pid)
                for pid in "01234"
                for visit_date, level in levels.items()
            ],
        )
        forecasts_df = forecast_next_score(spark, snapshot_dir).where(
            "fecha_visita = '2021-02-01'"
        )
        return forecasts_df.select("pid", "predicted_total").collect()

    assert_rows_equal(get_first_forecasts(3), get_first_forecasts(0))


@pytest.mark.parametrize("n_distinct", [1, 3, 4])
def test_up_to_k_distinct_points_get_separate_clusters(spark, n_distinct):
    values = [0.0] * 200 + [float(n) for n in range(n_distinct)]
    points_df = create_local_df(
        spark, [(x, x) for x in values], "x double, rank double"
    )
    assignments_df, _ = cluster(points_df, ["x"], 4, order_by="rank")
    assert_rows_equal(assignments_df, [(x, x, int(x) + 1, 0.0) for x in values])


def test_masked_items_do_not_affect_imputation(spark, snapshot, odd_snapshot):
    forms = [dict(form) for form in generate_edge_case_tables(seed=1)["esc_val_ela"]]
    for row_no, form in enumerate(forms, start=1):
        masked_column = FUNCTIONAL.raw_name(IMPUTED_ITEMS[row_no % len(IMPUTED_ITEMS)])
        form[masked_column] = {"4": "0", "3": "1"}.get(
            form[masked_column], form[masked_column]
        )
    altered_df = impute_missing_items(spark, snapshot(esc_val_ela=forms))
    assert_rows_equal(
        altered_df.drop("actual"),
        impute_missing_items(spark, odd_snapshot).drop("actual"),
    )


def test_joint_model_corrects_dropout_bias(spark):
    rng = np.random.default_rng(0)
    rows = []
    slopes = []
    for pid in range(3000):
        intercept = rng.normal(42, 3)
        slope = rng.normal(-12, 8)
        age = rng.normal()
        slopes.append(slope)
        initial_hazard = np.exp(-0.5 + 0.3 * age - 2 * (intercept / 12 - 3))
        growth_rate = -2 * slope / 12
        growth_factor = 1 + rng.exponential() * growth_rate / initial_hazard
        years = min(
            np.log(growth_factor) / growth_rate if growth_factor > 0 else np.inf, 3.0
        )
        t = np.arange(0, years, 0.4)
        y = intercept + slope * t + rng.normal(0, 3, len(t))
        sufficient_stats = (len(t), t.sum(), t @ t, y.sum(), t @ y, y @ y)
        rows.append((pid, bool(years < 3), years, age, pid % 2, *sufficient_stats))
    numeric_fields = ", ".join(
        f"{name} double" for name in "years age bulbar n st stt sy sty syy".split()
    )
    patients_df = create_local_df(
        spark, rows, f"pid int, died boolean, {numeric_fields}"
    )

    naive_fit = fit_population(patients_df)
    model = joint.fit_joint_model(patients_df, naive_fit)
    hazard_coefs = dict(zip(joint.HAZARD_TERMS, model.hazard, strict=True))
    assert naive_fit.mean[1] - np.mean(slopes) > 1.5
    assert model.population.mean[1] == pytest.approx(np.mean(slopes), abs=0.5)
    assert hazard_coefs["current_total"] == pytest.approx(-2, abs=0.25)
    assert hazard_coefs["age_decades"] == pytest.approx(0.3, abs=0.1)
