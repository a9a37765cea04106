"""Test analysis and audit jobs against hand-calculated results. All patient data is synthetic."""

import math
from datetime import date, timedelta

import pytest

from cohortline.catalog import discover_jobs
from cohortline.operators.survival import chi_square_p_value
from tests.support import (
    assert_rows_equal,
    assessment,
    make_nutrition_form,
    make_respiratory_form,
    write_snapshot,
)

JOBS = discover_jobs()
JAN_20 = date(2020, 1, 1)
MAR_20 = date(2020, 3, 1)
APR_20 = date(2020, 4, 30)
JUN_20 = date(2020, 6, 1)
JUL_20 = date(2020, 7, 1)
JAN_21 = date(2021, 1, 1)
JAN_22 = date(2022, 1, 1)
FEB_22 = date(2022, 2, 10)
MAR_22 = date(2022, 3, 1)
APR_22 = date(2022, 4, 1)
JUN_22 = date(2022, 6, 1)

# Weeks of remission in the two arms of the Freireich et al. (1963) trial, a standard reference
# dataset for survival analysis. Negative values indicate censored times.
TREATED_SURVIVAL_TIMES = [
    6,
    6,
    6,
    -6,
    7,
    -9,
    10,
    -10,
    -11,
    13,
    16,
    -17,
    -19,
    -20,
    22,
    23,
    -25,
    -32,
    -32,
    -34,
    -35,
]
CONTROL_SURVIVAL_TIMES = [
    1,
    1,
    2,
    2,
    3,
    4,
    4,
    5,
    5,
    8,
    8,
    8,
    8,
    11,
    11,
    12,
    12,
    15,
    17,
    22,
    23,
]


def make_registration(pid, sex=None, born=None, died=None, **fields):
    return {
        "pid": pid,
        "sexo": sex,
        "fecha_nacimiento": born,
        "fecha_exitus": died,
        **fields,
    }


def make_clinical_form(pid, onset=None, c9=None, answer=None, **fields):
    """Build a form with a 2020-01-01 diagnosis; ``answer`` sets riluzole and family history."""
    return {
        "pid": pid,
        "fecha_diagnostico_ela": "01-01-2020",
        "distribucion_al_inicio": onset,
        "resultado_estudio_c9": c9,
        "riluzol": answer,
        "historia_familiar_motoneurona": answer,
        **fields,
    }


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    """Write the shared test snapshot.

    Patient A declines and dies, B is lost to follow-up, C has no visits, and D is unregistered.
    """
    return write_snapshot(
        tmp_path_factory.mktemp("clinic"),
        pacientes=[
            make_registration("A", "Mujer"),
            make_registration("A", "Hombre", "01-01-1960", "01-01-2021", exitus="Sí"),
            make_registration(
                "B", "Mujer", "01-01-1948", exitus="No", nhc="7", cip="X"
            ),
            make_registration("C"),
        ],
        datos_clinicos=[
            make_clinical_form("A", "BULBAR", "Alterado", "Sí"),
            make_clinical_form(
                "B", "MMII", "Normal", "No", estudio_genetico_otro="Kennedy positivo"
            ),
        ],
        esc_val_ela=[
            assessment(
                "A", "01-01-2020", kings="0", total="48", total_bulbar="12", mitos="0"
            ),
            assessment(
                "A", "01-03-2020", "3 4 4 4 4 - 4 4 4 4 4 4 4", kings="1", total="45"
            ),
            assessment(
                "A", "01-03-2020", "2 2 2 4 4 - 4 4 4 4 4 4 4", kings="2", total="43"
            ),
            assessment("A", "30-04-2020", "0 0 0 4 - 4 4 4 4 4 4 4 4", kings="4A"),
            assessment("B", "01-01-2022", "4 4 4 4 4 - 4 4 3 4 4 4 4", kings="1"),
            assessment("B", "10-02-2022", "4 4 4 4 4 - 4 4 1 2 4 4 4", kings="4a"),
            assessment("B", "01-01-3018", "4 4 4 4 - 4 4 4 4 4 4 4 4"),
            assessment("D", "01-06-2022", "5 4 4 4 4 - 4 4 4 4 4 4 4", total="40"),
        ],
        datos_antro=[
            make_nutrition_form("A", "01-01-2020", "No", "No", peso="76"),
            make_nutrition_form(
                "A", "30-04-2020", "Sí", "Sí", peso="72", peso_premorbido="80"
            ),
            make_nutrition_form("A", "01-06-2020", fitted="No"),
            make_nutrition_form("A", "01-07-2020", fitted="Sí"),
            make_nutrition_form("B", "01-01-2022", "No", "No", peso="60"),
        ],
        fun_res=[
            make_respiratory_form(
                "B", "01-03-2022", portador_vmni="Sí", vmni_indicacion="Sí", pim="55"
            ),
            make_respiratory_form(
                "B", "01-04-2022", portador_vmni="Sí", pcf="<60", sao2_media="< 90"
            ),
        ],
    )


@pytest.fixture
def result(spark, clinic):
    """Return a function that runs a job and collects its rows, defaulting to ``clinic`` as input."""
    return lambda job_name, snapshot_dir=clinic: JOBS[job_name](
        spark, snapshot_dir
    ).collect()


def make_follow_up_snapshot(snapshot, **times_by_onset):
    """Build a snapshot from survival times in days per onset region; negative times are censored."""
    tables = {"pacientes": [], "datos_clinicos": [], "fun_res": []}
    for onset, survival_times in times_by_onset.items():
        for index, days in enumerate(survival_times):
            pid = f"{onset}{index}"
            end_date = f"{JAN_20 + timedelta(abs(days)):%d-%m-%Y}"
            tables["pacientes"].append(
                make_registration(pid, "Mujer", died=end_date if days > 0 else None)
            )
            tables["datos_clinicos"].append(make_clinical_form(pid, onset))
            tables["fun_res"].append(make_respiratory_form(pid, end_date))
    return snapshot(**tables)


def test_patient_summary(result):
    attributes = {
        "A": ("Male", True, JAN_20, "Bulbar", "Alterado", True, 60.0),
        "B": ("Female", False, JAN_20, "MMII", "Normal", False, 72.0),
        "C": (None, None, None, None, None, None, None),
    }
    follow_up = {
        "A": (JAN_20, JUL_20, 5, True, JAN_21, 366),
        "B": (JAN_22, APR_22, 4, False, APR_22, 821),
        "C": (None, None, 0, False, None, None),
    }
    assert_rows_equal(
        result("patient_summary"),
        [(pid, *attributes[pid], *follow_up[pid]) for pid in "ABC"],
    )


def test_daily_scores(result):
    expected = [
        ("A", JAN_20, 1, 1, 12, 12, 12, 12, 48, "0", 0),
        ("A", MAR_20, 3, 2, 6, 12, 12, 12, 42, "1", 0),
        ("A", APR_20, 4, 3, 0, 12, 12, 12, 36, "4A", 2),
        ("B", JAN_22, 5, 1, 12, 12, 11, 12, 47, "1", 0),
        ("B", FEB_22, 6, 2, 12, 12, 7, 12, 43, "1", 1),
        ("D", JUN_22, 8, 1, 13, None, 12, 12, None, "0", 0),
    ]
    assert_rows_equal(result("daily_scores"), expected)


def test_progression_slopes_require_three_visit_dates_and_sum_to_total(result):
    (row,) = result("progression_slopes")
    assert_rows_equal([row], [("A", 3, 120, -3.04375, -3.04375, 0.0, 0.0, 0.0)])
    assert sum(row[-4:]) == pytest.approx(row.slope_total)


def test_score_changes_sum_to_total_decline(result):
    rows = result("score_changes")
    expected = [
        ("A", JAN_20, 48, None, None, None, None),
        ("A", MAR_20, 42, 60, -6, 48, 6),
        ("A", APR_20, 36, 60, -6, 48, 12),
        ("B", JAN_22, 47, None, None, None, None),
        ("B", FEB_22, 43, 40, -4, 47, 4),
    ]
    assert_rows_equal(rows, expected)
    assert (
        sum(row.change_since_previous or 0 for row in rows if row.pid == "A") == 36 - 48
    )


def test_monthly_score_grid_interpolates_without_extrapolating(result):
    expected = [
        ("A", 0, JAN_20, 48.0, 0),
        ("A", 1, date(2020, 1, 31), 45.0, 30),
        ("A", 2, MAR_20, 42.0, 0),
        ("A", 3, date(2020, 3, 31), 39.0, 30),
        ("A", 4, APR_20, 36.0, 0),
        ("B", 0, JAN_22, 47.0, 0),
        ("B", 1, date(2022, 1, 31), 44.0, 10),
    ]
    assert_rows_equal(result("monthly_score_grid"), expected)


def test_weight_loss_trajectory(result):
    expected = [
        ("A", JAN_20, 76.0, 80.0, "premorbid", 5.0, None),
        ("A", APR_20, 72.0, 80.0, "premorbid", 10.0, -4 / 120 * 30.4375),
        ("B", JAN_22, 60.0, 60.0, "first_visit", 0.0, None),
    ]
    assert_rows_equal(result("weight_loss_trajectory"), expected)


def test_support_episodes_do_not_overlap(result):
    expected = [
        ("A", "peg", 1, APR_20, APR_20, JUN_20, 1),
        ("A", "peg", 2, JUL_20, JUL_20, None, 1),
        ("B", "vmni", 1, MAR_22, APR_22, None, 2),
    ]
    assert_rows_equal(result("support_episodes"), expected)


def test_time_to_milestones(result):
    expected = [
        ("A", "peg_indicated", True, APR_20, 120),
        ("A", "peg_fitted", True, APR_20, 120),
        ("A", "vmni_indicated", False, JAN_21, 366),
        ("A", "vmni_fitted", False, JAN_21, 366),
        ("A", "death", True, JAN_21, 366),
        ("B", "peg_indicated", False, APR_22, 821),
        ("B", "peg_fitted", False, APR_22, 821),
        ("B", "vmni_indicated", True, MAR_22, 790),
        ("B", "vmni_fitted", True, MAR_22, 790),
        ("B", "death", False, APR_22, 821),
    ]
    assert_rows_equal(result("time_to_milestones"), expected)


def test_lost_to_follow_up(result):
    assert_rows_equal(result("lost_to_follow_up"), [("B", APR_22, 329, 43, FEB_22)])


def test_stage_transition_probabilities_sum_to_one_per_stage(result):
    expected = [
        ("kings", "0", "1", 1, 1, 60.0, 1.0),
        ("kings", "1", "1", 1, 1, 40.0, 0.5),
        ("kings", "1", "4A", 1, 1, 60.0, 0.5),
        ("mitos", "0", "0", 1, 1, 60.0, 1 / 3),
        ("mitos", "0", "1", 1, 1, 40.0, 1 / 3),
        ("mitos", "0", "2", 1, 1, 60.0, 1 / 3),
    ]
    assert_rows_equal(result("stage_transitions"), expected)


def test_stage_forecast(result):
    probabilities = {
        tuple(row[:3]): row.probability for row in result("stage_forecast")
    }
    states = ["0", "1", "2", "3", "4", "dead"]
    assert [9 * probabilities[2, "0", end] for end in states] == pytest.approx(
        [1, 4, 1, 0, 0, 3]
    )
    for start in states:
        death_probs = [probabilities[steps, start, "dead"] for steps in range(1, 13)]
        totals = [
            sum(probabilities[steps, start, end] for end in states)
            for steps in range(1, 13)
        ]
        assert (death_probs, totals) == (sorted(death_probs), pytest.approx([1] * 12))


def test_monthly_caseload_counts_all_patient_days(result):
    caseload_by_month = {
        row.month_start: tuple(row[1:]) for row in result("monthly_caseload")
    }
    assert caseload_by_month[JAN_20] == (2, 0, 2, 62)
    assert caseload_by_month[JAN_21] == (0, 1, 2, 32)
    assert caseload_by_month[APR_22] == (0, 0, 1, 1)
    assert caseload_by_month[JUN_22] == (0, 0, 0, 0)
    assert sum(days for *_, days in caseload_by_month.values()) == 367 + 822


def test_baseline_characteristics_with_subtotals(result):
    groups = [("all", "all", 2, 1, 66.0, 66.0, 0.5)]
    for sex, onset, *metrics in [
        ("Male", "Bulbar", 1, 1, 60.0, 60.0, 1.0),
        ("Female", "MMII", 1, 0, 72.0, 72.0, 0.0),
    ]:
        groups += [
            (sex, onset, *metrics),
            (sex, "all", *metrics),
            ("all", onset, *metrics),
        ]
    expected = [(year, *group) for year in ("2020", "all") for group in groups]
    assert_rows_equal(result("baseline_characteristics"), expected)


def test_genetic_testing_yield(result):
    expected = [
        ("c9", "familial", 1, 1, 1, 1.0),
        ("c9", "sporadic", 1, 1, 0, 0.0),
        ("kennedy", "familial", 1, 0, 0, None),
        ("kennedy", "sporadic", 1, 1, 1, 1.0),
        ("sod1", "familial", 1, 0, 0, None),
        ("sod1", "sporadic", 1, 0, 0, None),
        ("atxn2", "familial", 1, 0, 0, None),
        ("atxn2", "sporadic", 1, 0, 0, None),
    ]
    assert_rows_equal(result("genetic_testing_yield"), expected)


def test_kings_agreement(result):
    chance_agreement = 0.2 * 0.2 + 0.4 * 0.6 + 0.2 * 0.2
    kappa = (0.8 - chance_agreement) / (1 - chance_agreement)
    expected = [
        ("kings_visit", "0", "0", 1, 0.8, kappa),
        ("kings_visit", "1", "1", 2, 0.8, kappa),
        ("kings_visit", "2", "1", 1, 0.8, kappa),
        ("kings_visit", "4A", "4A", 1, 0.8, kappa),
        ("kings_c", "4A", "4A", 1, 1.0, None),
    ]
    assert_rows_equal(result("kings_agreement"), expected)


def test_stored_score_audit_counts_all_visits_per_measure(result):
    expected = [
        ("total", "equal", 1, 0.0, 0),
        ("total", "stored_lower", 1, 2.0, 2),
        ("total", "stored_higher", 1, 1.0, 1),
        ("total", "only_computed", 3, None, None),
        ("total", "only_stored", 1, None, None),
        ("total", "neither", 1, None, None),
        ("total_bulbar", "equal", 1, 0.0, 0),
        ("total_bulbar", "only_computed", 7, None, None),
        ("mitos", "equal", 1, 0.0, 0),
        ("mitos", "only_computed", 7, None, None),
    ]
    assert_rows_equal(result("stored_score_audit"), expected)


def test_score_completeness(result):
    expected = [
        (2020, "scored", 4, 1, 0),
        (2022, "scored", 2, 1, 0),
        (2022, "peg_unknown", 1, 1, 1),
        (3018, "other_cutting_item", 1, 1, 0),
    ]
    assert_rows_equal(result("score_completeness"), expected)


def test_same_day_conflicts(result):
    items = ("lenguaje", "salivacion", "deglucion")
    expected = [("esc_val_ela", "A", MAR_20, item, 2, 2, 3) for item in items]
    assert_rows_equal(result("same_day_conflicts"), expected)


def test_patient_key_audit(result):
    expected = [
        ("A", "repeated_registration", 2, 1, 8),
        ("C", "no_clinical", 1, 0, 0),
        ("C", "no_visits", 1, 0, 0),
        ("D", "unregistered", 0, 0, 1),
        ("D", "no_clinical", 0, 0, 1),
    ]
    assert_rows_equal(result("patient_key_audit"), expected)


def test_respiratory_readings(result):
    expected = [
        (1, "pim", "B", MAR_22, "measured", 55.0),
        (2, "pcf", "B", APR_22, "below_limit", 60.0),
        (2, "sao2_media", "B", APR_22, "unreadable", None),
    ]
    assert_rows_equal(result("respiratory_readings"), expected)


def test_chronology_violations(result, snapshot):
    visit_dates = ["31-12-2009", "01-01-2020", "02-01-2020", "01-01-3018"]
    snapshot_dir = snapshot(
        pacientes=[make_registration("A", born="01-01-2010", died="01-01-2020")],
        fun_res=[
            *(make_respiratory_form("A", day) for day in visit_dates),
            make_respiratory_form("-", "1-1-21"),
        ],
    )
    expected = [
        ("fun_res", 1, "before_registry", "A", date(2009, 12, 31), date(2010, 1, 1)),
        ("fun_res", 1, "before_birth", "A", date(2009, 12, 31), date(2010, 1, 1)),
        ("fun_res", 3, "after_death", "A", date(2020, 1, 2), JAN_20),
        ("fun_res", 4, "after_death", "A", date(3018, 1, 1), JAN_20),
        ("fun_res", 4, "after_snapshot", "A", date(3018, 1, 1), date(2023, 2, 24)),
        ("fun_res", 5, "before_registry", None, date(21, 1, 1), date(2010, 1, 1)),
    ]
    assert_rows_equal(result("chronology_violations", snapshot_dir), expected)


def test_unparseable_and_missing_values(result, snapshot):
    weights = [None, "", "-", "NS/NC", "ns/nc", "70,5", "70", "70,5"]
    snapshot_dir = snapshot(
        datos_antro=[{"peso": weight} for weight in weights], pacientes=[{"sexo": "H"}]
    )
    expected_unparseable = [
        ("datos_antro", "peso", "ns/nc", "double", 1, 5),
        ("datos_antro", "peso", "70,5", "double", 2, 6),
        ("pacientes", "sexo", "H", "category", 1, 1),
    ]
    assert_rows_equal(result("unreadable_values", snapshot_dir), expected_unparseable)
    profile = [
        row
        for row in result("missing_value_profile", snapshot_dir)
        if row[0] == "datos_antro"
    ]
    assert ("datos_antro", "peso", 1, 1, 1, 1, 4, 3) in map(tuple, profile)
    assert {sum(row[2:7]) for row in profile} == {len(weights)}


def test_snapshot_diff(result, snapshot):
    def make_change(row_no, **fields):
        return {
            "snapshot_date": date(2023, 3, 3),
            "deleted": not fields,
            "row_no": row_no,
            **fields,
        }

    changes = [
        make_change(1, pid="B", total=""),
        make_change(2),
        make_change(3, pid="A", updated_datetime="x"),
    ]
    changes += [make_change(4, pid="C"), make_change(5, pid="D"), make_change(5)]
    snapshot_dir = snapshot(esc_val_ela=[{"pid": "A"}] * 3, esc_val_ela_updates=changes)
    expected = [
        (1, "changed", "pid,total", "A", "B"),
        (2, "removed", None, "A", None),
        (4, "added", None, None, "C"),
    ]
    assert_rows_equal(result("snapshot_diff", snapshot_dir), expected)


def test_survival_curves_match_reference_values(result, snapshot):
    rows = sorted(
        result(
            "survival_curves",
            make_follow_up_snapshot(
                snapshot, MMII=TREATED_SURVIVAL_TIMES, BULBAR=CONTROL_SURVIVAL_TIMES
            ),
        )
    )
    treated = [row for row in rows if row.onset == "MMII"]
    assert [
        (*row[1:4], round(row.survival, 3), round(row.std_error, 4)) for row in treated
    ] == [
        (6, 21, 3, 0.857, 0.0764),
        (7, 17, 1, 0.807, 0.0869),
        (10, 15, 1, 0.753, 0.0963),
        (13, 12, 1, 0.690, 0.1068),
        (16, 11, 1, 0.627, 0.1141),
        (22, 7, 1, 0.538, 0.1282),
        (23, 6, 1, 0.448, 0.1346),
    ]
    assert ("Bulbar", 23, 1, 1, 0.0, None) in map(tuple, rows)


def test_log_rank_matches_reference_values(result, snapshot):
    rows = result(
        "log_rank_tests",
        make_follow_up_snapshot(
            snapshot, MMII=TREATED_SURVIVAL_TIMES, BULBAR=CONTROL_SURVIVAL_TIMES
        ),
    )
    stats = {row.level: tuple(row[2:]) for row in rows}
    assert stats["MMII"] == pytest.approx(
        (21, 9, 19.25, 16.79, 16.79, 1, 4.17e-5), rel=1e-3
    )
    assert stats["Bulbar"] == pytest.approx(
        (21, 21, 10.75, 16.79, 16.79, 1, 4.17e-5), rel=1e-3
    )
    assert stats["Female"] == (42, 30, pytest.approx(30), None, None, 0, None)


def test_log_rank_computes_one_joint_statistic_for_three_groups(result, snapshot):
    # For the first two groups: observed - expected = 2/3 and 1/6, variances = 2/9 and 17/36,
    # covariance = -1/9.
    rows = result(
        "log_rank_tests",
        make_follow_up_snapshot(snapshot, BULBAR=[1], MMSS=[2], MMII=[3]),
    )
    joint_stats = {
        tuple(row[-3:]) for row in rows if row.trait == "patron_debilidad_inicial"
    }
    assert_rows_equal(joint_stats, [(2.6, 2, math.exp(-1.3))])


@pytest.mark.parametrize(
    ("degrees", "critical"), [(1, 3.841), (2, 5.991), (3, 7.815), (4, 9.488)]
)
def test_chi_square_p_value_at_five_percent_critical_values(degrees, critical):
    assert chi_square_p_value(critical, degrees) == pytest.approx(0.05, abs=1e-4)


def test_bmi_backfill_ignores_implausible_heights(result, snapshot):
    measurements = [("1.65", "67.2", None), ("165", "70", None), ("1.65", "67.2", None)]
    measurements += [("1.65", "60", "21"), (None, "0", None)]
    forms = [
        make_nutrition_form(
            "A", f"{day}-1-2020", estatura=height, peso=weight, imc_actual=recorded_bmi
        )
        for day, (height, weight, recorded_bmi) in enumerate(measurements, start=1)
    ]
    expected = [
        (67.2, None, None, None),
        (70.0, 165.0, 25.71, "form"),
        (67.2, 165.0, 24.68, "carried_height"),
        (60.0, 165.0, 21.0, "form"),
        (0.0, 165.0, None, None),
    ]
    assert_rows_equal(
        [row[3:] for row in result("bmi_backfill", snapshot(datos_antro=forms))],
        expected,
    )


def test_suggested_date_patches_prefer_entered_year_over_creation_date(
    result, snapshot
):
    expected = [
        ("3-2-19", "03-02-2019", "year_digits"),
        ("3/2/19", "03-02-2019", "year_digits"),
        ("14-06-20018", "14-06-2018", "year_digits"),
        ("20-07-3018", "20-07-2018", "year_digits"),
        ("14-06-202", "14-06-2021", "year_of_entry"),
        ("14-06-201", "14-06-2021", "year_of_entry"),
        ("14-05-9999", "14-05-2022", "year_of_entry"),
    ]
    raw_dates = [*(raw_date for raw_date, *_ in expected), "29-02-2021"]
    forms = [
        make_nutrition_form("A", d, id=d, created_datetime="2022-06-01 09:00:00")
        for d in raw_dates
    ]
    suggested_patches = result("suggest_date_patches", snapshot(datos_antro=forms))
    assert_rows_equal([row[-3:] for row in suggested_patches], expected)
