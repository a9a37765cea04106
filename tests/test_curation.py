"""Tests for curation and corrections, using synthetic forms."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortline.plans import curation
from cohortline.plans.corrections import (
    apply_patches,
    purge_excluded_patients,
    suggest_date_patches,
    validate_corrections,
)
from cohortline.registry import Registry, vocabulary
from cohortline.sources.schemas import FORM_SCHEMAS
from cohortline.sources.tables import Store
from tests.support import (
    assert_rows_equal,
    assessment,
    make_nutrition_form,
    make_respiratory_form,
    stopped_at,
)

VISIT_DATE = "01-02-2022"


def make_patch(form_id, field, new_value, table="datos_antro"):
    return {"form_table": table, "id": form_id, "field": field, "new_value": new_value}


def make_exclusion(pid, table="datos_clinicos"):
    return {"form_table": table, "pid": pid}


@pytest.fixture
def corrected(snapshot):
    return snapshot(
        datos_clinicos=[{"pid": "A"}, {"pid": "A"}, {"pid": "B"}, {"pid": "-"}],
        datos_antro=[
            make_nutrition_form("A", "99-99-9999", id="twice", peso="70"),
            make_nutrition_form("B", VISIT_DATE, id="twice", peso="71"),
            make_nutrition_form("C", None, id="undated", peso="72"),
        ],
        patches=[
            make_patch("twice", "fecha_visita", "01-01-2000"),
            make_patch("twice", "fecha_visita", "29-02-2015"),
            make_patch("twice", "peso", None),
            make_patch("twice", "imc_actual", "20"),
            make_patch("undated", "fecha_visita", VISIT_DATE),
            make_patch("twice", "pcf", "1", table="fun_res"),
            make_patch("twice", "peso", "1", table="datos_antropo"),
        ],
        exclusions=[
            make_exclusion("A"),
            make_exclusion("A"),
            make_exclusion("-"),
            make_exclusion("B", "pacientes"),
        ],
    )


def test_latest_patch_takes_precedence_and_can_set_null(spark, corrected):
    visits_df = Registry(spark, corrected).nutrition.select(
        "pid", "fecha_visita", "peso"
    )
    assert_rows_equal(
        visits_df, [("A", date(2015, 2, 28), None), ("B", date(2015, 2, 28), None)]
    )


def test_apply_patches_preserves_rows_and_returns_audit_trail(spark, corrected, output):
    audit_df = (
        apply_patches(spark, corrected, output).where("row_no = 1").drop("form_table")
    )
    expected = [
        (1, "fecha_visita", 2, "99-99-9999", "29-02-2015"),
        (1, "peso", 3, "70", None),
    ]
    assert_rows_equal(audit_df, expected)
    patched_df = (
        Store(spark, output)
        .read("patched/datos_antro")
        .select("pid", "fecha_visita", "peso")
    )
    assert_rows_equal(
        patched_df,
        [("A", "29-02-2015", None), ("B", "29-02-2015", None), ("C", None, "72")],
    )


def test_validation_assigns_status_to_each_correction(spark, corrected, output):
    validated_df = validate_corrections(spark, corrected, output)
    assert_rows_equal(
        validated_df.select("patch_no", "record_key", "status", "n_matched"),
        [
            (1, "twice", "superseded", 2),
            (2, "twice", "ok", 2),
            (3, "twice", "ok", 2),
            (4, "twice", "unknown_field", 2),
            (5, "undated", "unmatched", 0),
            (6, "twice", "unmatched", 0),
            (7, "twice", "unknown_table", 0),
            (None, "A", "ok", 2),
            (None, "-", "unmatched", 0),
            (None, "B", "unknown_table", 0),
        ],
    )
    assert Store(spark, output).read("failed_corrections").count() == 6


def test_superseded_patch_does_not_fail_in_strict_mode(spark, snapshot):
    snapshot_dir = snapshot(
        datos_antro=[make_nutrition_form("A", VISIT_DATE, id="f")],
        patches=[make_patch("f", "peso", "60"), make_patch("f", "peso", "61")],
    )
    assert (
        curation.curate_nutrition(spark, snapshot_dir, strict=True).first().peso == 61
    )


def test_suggested_date_patches_can_be_applied(spark, snapshot):
    expected_dates = {
        "07/03/2021": date(2021, 3, 7),
        "2020-3-7": date(2020, 3, 7),
        "20-03-3021": date(2021, 3, 20),
        "22-11-202": date(2020, 11, 22),
        "99-99-9999": None,
        VISIT_DATE: date(2022, 2, 1),
    }
    forms = [
        make_nutrition_form("A", text, id=text, created_datetime="2021-04-01 09:00:00")
        for text in expected_dates
    ]
    suggestions = suggest_date_patches(spark, snapshot(datos_antro=forms)).collect()
    patches = [make_patch(row.id, row.field, row.new_value) for row in suggestions]
    patched_dir = snapshot(datos_antro=forms, patches=patches)
    visits = Registry(spark, patched_dir).nutrition.orderBy("row_no").collect()
    assert [visit.fecha_visita for visit in visits] == list(expected_dates.values())
    assert suggest_date_patches(spark, patched_dir).isEmpty()


def test_exclusions_drop_only_listed_patients(spark, corrected):
    assert_rows_equal(
        Registry(spark, corrected).clinical.select("pid"), [("B",), (None,)]
    )


def test_bmi_is_computed_only_when_missing(spark, snapshot):
    cases = {
        ("20", "70", "175"): 20.0,
        ("-", "70", "175"): 22.86,
        (None, "88.5", "200"): 22.12,
        (None, "70", "0"): None,
        (None, "1e300", "1e-100"): None,
        (None, "70,5", "175"): None,
    }
    forms = [
        make_nutrition_form(
            "A", VISIT_DATE, imc_actual=bmi, peso=weight, estatura=height
        )
        for bmi, weight, height in cases
    ]
    visits_df = Registry(spark, snapshot(datos_antro=forms)).nutrition.orderBy("row_no")
    assert [row.imc for row in visits_df.collect()] == list(cases.values())


def test_respiratory_forms_use_form_specific_missing_value_rules(spark, snapshot):
    fields = {"pcf": "<60", "pim": "55", "sao2_media": "", "cumplimiento_cpap": "-"}
    form = make_respiratory_form("", "29-02-2015", complicacion_vmni_cual="", **fields)
    visit = Registry(spark, snapshot(fun_res=[form])).respiratory.first()
    assert (visit.pid, visit.fecha_visita, visit.sao2_media) == (None, None, None)
    assert (visit.cumplimiento_cpap, visit.complicacion_vmni_cual) == ("-", "")
    assert visit[-3:] == (True, False, None)


def test_unknown_columns_pass_through(spark, snapshot):
    extra_fields = {"nota v1.2": "kept", "otra": "NS/NC"}
    snapshot_dir = snapshot(
        pacientes=[extra_fields],
        datos_clinicos=[extra_fields],
        datos_antro=[
            make_nutrition_form(
                "A", VISIT_DATE, id="f", Fecha_nueva=VISIT_DATE, **extra_fields
            )
        ],
        fun_res=[make_respiratory_form("A", VISIT_DATE, **extra_fields)],
        esc_val_ela=[assessment("A", VISIT_DATE, **extra_fields)],
        patches=[make_patch("f", "Fecha_nueva", "02-02-2022")],
    )
    registry = Registry(spark, snapshot_dir)
    curated_dfs = [registry.patients, registry.clinical, *registry.visit_forms.values()]
    for df in [*curated_dfs, registry.scored_visits]:
        row = df.first()
        assert (row["nota v1.2"], row["otra"]) == ("kept", None)
    assert registry.nutrition.first()["Fecha_nueva"] == date(2022, 2, 2)
    assert curation.union_visit_forms(spark, snapshot_dir).count() == 3


def test_category_levels_are_stored_in_schema_metadata(spark, small_snapshot, output):
    curation.curate_patients(spark, small_snapshot, output)
    schema = spark.read.parquet(f"{output}/curate_patients/v000001").schema
    levels = list(vocabulary.EDUCATION.levels)
    assert schema["estudios"].metadata == {"levels": levels, "ordered": True}
    assert schema["sexo"].metadata == {"levels": ["Male", "Female"], "ordered": False}


def test_visit_tables_are_sorted_across_files(spark, odd_snapshot, output, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    curation.curate_respiratory(spark, odd_snapshot, output)
    files = sorted(Path(output, "curate_respiratory", "v000001").glob("part-*"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [
        (r["pid"] is None, r["pid"], r["fecha_visita"] or date.max, r["row_no"])
        for r in rows
    ]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)


def test_raw_rows_are_curated_or_rejected(spark, odd_snapshot, output):
    registry = Registry(spark, odd_snapshot)
    curation.rejected_forms(spark, odd_snapshot, output)
    for table, curated_df in {
        **registry.visit_forms,
        "datos_clinicos": registry.clinical,
    }.items():
        rejected_df = Store(spark, output).read(f"rejected/{table}").drop("reason")
        assert_rows_equal(
            rejected_df, registry.raw(table).join(curated_df, "row_no", "anti")
        )


def test_purge_removes_excluded_patients_from_all_versions(spark, odd_snapshot, output):
    purge_excluded_patients(spark, odd_snapshot, output)
    for table in FORM_SCHEMAS:
        stored_df = spark.read.parquet(f"{output}/{table}/v*")
        raw_df = Registry(spark, odd_snapshot).raw(table)
        assert_rows_equal(
            stored_df, raw_df.where("pid IS NULL OR pid NOT IN ('p2', '')")
        )


def read_stored_pids(output_dir):
    tables = [pq.read_table(file) for file in Path(output_dir).rglob("*.parquet")]
    return {row["pid"] for table in tables for row in table.to_pylist() if "pid" in row}


def test_purge_is_resumable_and_idempotent(spark, corrected, output):
    with stopped_at("datos_clinicos/v"):
        purge_excluded_patients(spark, corrected, output)
    report_df = purge_excluded_patients(spark, corrected, output).where("n_deleted > 0")
    assert_rows_equal(report_df, [("datos_clinicos", 4, 2, 1, 2)])
    assert read_stored_pids(output) == {"B", "C", "-"}
    assert (
        purge_excluded_patients(spark, corrected, output)
        .where("n_deleted > 0")
        .isEmpty()
    )


def test_purge_reloads_changed_snapshot(spark, snapshot, output):
    for n_rows in (1, 2):
        report_df = purge_excluded_patients(
            spark, snapshot(pacientes=[{"pid": "A"}] * n_rows), output
        )
        assert_rows_equal(
            report_df.where("n_before > 0"), [("pacientes", n_rows, 0, 0, n_rows)]
        )
