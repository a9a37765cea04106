"""Tests for timelines, scores and stages, using five synthetic patients and edge-case rows."""

import pytest

from cohortline.plans import visits
from cohortline.registry import Registry
from tests.support import (
    assert_rows_equal,
    assessment,
    make_nutrition_form,
    make_respiratory_form,
    write_snapshot,
)

VISIT_DATE = "01-02-2022"
NO_SYMPTOM_SCORES = "4 4 4 4 4 4 4 4 4 4 4 4 4"


@pytest.fixture(scope="module")
def five_patients(tmp_path_factory):
    diagnosis_dates = {
        "A": "20-01-2022",
        "B": "31-12-2021",
        "C": "01-01-2022",
        "D": "NS/NC",
    }
    return write_snapshot(
        tmp_path_factory.mktemp("five"),
        pacientes=[
            {"pid": p, "nhc": str(n), "cip": f"C{p}"} for n, p in enumerate("ABCD", 1)
        ],
        datos_clinicos=[
            {"pid": pid, "fecha_diagnostico_ela": day}
            for pid, day in {**diagnosis_dates, "E": "31-12-2022"}.items()
        ],
        esc_val_ela=[
            assessment("A", "10-01-2022", "4 4 4 4 4 - 4 4 4 4 4 4 4"),
            assessment("A", "10-04-2022", "3 4 4 3 3 - 3 4 3 2 4 4 4"),
            assessment("A", "10-09-2022", "1 2 1 2 - 1 1 2 2 0 3 3 4"),
            assessment("A", "99-99-9999", "0 1 0 0 - 0 0 0 0 0 1 1 2"),
            assessment("B", "05-02-2022", "4 4 4 4 4 - 4 4 - 4 4 4 4"),
            assessment("C", "01-01-2021", "- - - - - - - - - - - - -"),
            assessment("D", "-", "4 4 4 4 4 - 4 4 3 3 4 4 4"),
            assessment(None, "01-05-2022", "4 4 4 4 4 - 4 4 4 4 4 4 4"),
        ],
        datos_antro=[
            make_nutrition_form("A", "01-03-2022", "No", "No"),
            make_nutrition_form("A", "10-09-2022", "Sí", "No"),
            make_nutrition_form("A", "10-09-2022", "-", "Sí"),
            make_nutrition_form("B", "20-12-2021", "No", "No"),
            make_nutrition_form("D", "NS/NC", "Sí", "No"),
        ],
        fun_res=[
            make_respiratory_form("C", "15-06-2022"),
            make_respiratory_form("A", "10-01-2022"),
            make_respiratory_form("E", "01-07-2022"),
        ],
        exclusions=[{"form_table": "datos_clinicos", "pid": "C"}],
    )


def test_visit_spine_has_one_row_per_patient_day(spark, five_patients):
    day_counts_df = visits.visit_spine(spark, five_patients).groupBy("pid").count()
    assert_rows_equal(day_counts_df, [("A", 5), ("B", 2), ("C", 1), ("D", 1), ("E", 1)])


def test_scores_and_stages_match_hand_calculated_values(spark, five_patients):
    columns = """
        functional_row_no nutrition_row_no indicacion_peg portador_peg alsfrs_bulbar alsfrs_fmotor
        alsfrs_gmotor alsfrs_resp alsfrs_total kings_c kings_visit mitos
    """.split()
    assert_rows_equal(
        Registry(spark, five_patients).scored_visits.select(*columns),
        [
            (1, None, None, None, 12, None, 12, 12, None, "2", "0", 0),
            (2, None, False, False, 11, 9, 9, 12, 41, "3", "3", 0),
            (3, 2, True, False, 4, None, 4, 10, None, "4A", "4A", 3),
            (3, 3, True, True, 4, 4, 4, 10, 22, "4A", "4A", 3),
            (4, None, True, True, 1, 0, 0, 4, 5, "4B", "4B", 4),
            (5, None, False, False, 12, 12, None, 12, None, None, None, None),
            (7, 5, True, False, 12, 12, 10, 12, 46, "4A", "4A", 0),
        ],
    )


def test_second_same_day_assessment_inherits_peg_state_from_first(spark, snapshot):
    snapshot_dir = snapshot(
        esc_val_ela=[assessment("A", VISIT_DATE), assessment("A", VISIT_DATE)],
        datos_antro=[
            make_nutrition_form("A", "01-01-2022", fitted="No"),
            make_nutrition_form("A", VISIT_DATE),
            make_nutrition_form("A", VISIT_DATE, fitted="Sí"),
        ],
    )
    timeline_df = visits.peg_state_timeline(spark, snapshot_dir)
    assert_rows_equal(
        timeline_df.select("functional_row_no", "nutrition_row_no", "portador_peg"),
        [(None, 1, False), (1, 2, False), (1, 3, True), (2, 2, True), (2, 3, True)],
    )


def test_score_sum_is_null_on_int32_overflow(spark, snapshot):
    item_scores = "2147483647 1 -5 2147483647 1 - 1 4 4 4 4 4 4"
    snapshot_dir = snapshot(
        esc_val_ela=[assessment("A", VISIT_DATE, item_scores)],
        datos_antro=[make_nutrition_form("A", VISIT_DATE, "No", "No")],
    )
    row = visits.scored_visits(spark, snapshot_dir).first()
    assert (row.alsfrs_bulbar, row.alsfrs_fmotor, row.alsfrs_total) == (
        2147483643,
        None,
        None,
    )
