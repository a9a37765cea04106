"""Test source-to-report runs, curated table reuse and exports. All patient data is synthetic."""

import csv
import re
from hashlib import sha256
from pathlib import Path

import pytest
from cohortline.plans.impact import correction_impact
from cohortline.plans.research import export_research_extract
from cohortline.plans.workflows import reports_from_curated, source_to_reports
from cohortline.sources.schemas import SCHEMAS, SNAPSHOT_TABLES
from tests.support import assert_rows_equal, assessment, make_nutrition_form

DIAGNOSIS_FIELDS = {"fecha_diagnostico_ela": "01-01-2022"}


def write_raw_export(export_dir, line_terminator, **tables):
    """Write the seven snapshot tables as CSV files, quoting all non-null values."""
    export_dir.mkdir()
    for table in SNAPSHOT_TABLES:
        columns = SCHEMAS[table].names
        with open(
            export_dir / f"{table}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            file.write(",".join(columns) + line_terminator)
            for row_no, row in enumerate(tables.get(table, []), start=1):
                values = [
                    ({"row_no": row_no, "patch_no": row_no} | row).get(c)
                    for c in columns
                ]
                file.write(
                    ",".join("" if v is None else f'"{v}"' for v in values)
                    + line_terminator
                )
    return str(export_dir)


def make_patch(form_id, field, new_value):
    return {
        "form_table": "datos_antro",
        "id": form_id,
        "field": field,
        "new_value": new_value,
    }


def test_missing_source_table_fails_without_writing_output(spark, tmp_path, output):
    export_dir = write_raw_export(tmp_path / "delivery", "\n")
    Path(export_dir, "patches.csv").unlink()
    with pytest.raises(FileNotFoundError, match="no table patches"):
        source_to_reports(spark, export_dir, output)
    assert not Path(output).exists()


def test_patch_changing_table_wide_regions_affects_all_patients(spark, snapshot):
    snapshot_dir = snapshot(
        datos_antro=[make_nutrition_form("A", "02-01-2021", id="f")],
        esc_val_ela=[assessment(pid, "01-01-2021") for pid in "AB"],
        patches=[make_patch("f", "fecha_visita", "01-01-2021")],
    )
    expected = [
        ("visit_spine", "A", 2, 1, 1, 0),
        *(("scored_visits", p, 1, 1, 1, 1) for p in "AB"),
    ]
    assert_rows_equal(correction_impact(spark, snapshot_dir), expected)


def test_research_extract_masks_rare_quasi_identifiers_and_leaks_no_keys(
    spark, snapshot, output
):
    pids = [f"patient-{n}" for n in range(9)]
    snapshot_dir = snapshot(
        pacientes=[
            {
                "pid": pid,
                "sexo": "Mujer" if n < 5 else "Hombre",
                "fecha_nacimiento": "2-1-1960",
            }
            for n, pid in enumerate(pids)
        ],
        datos_clinicos=[{"pid": pid, **DIAGNOSIS_FIELDS} for pid in pids],
        esc_val_ela=[assessment(pids[0], "30-12-2021")],
    )
    extract_df = export_research_extract(
        spark, snapshot_dir, output, salt="made-up-salt"
    )
    subject_ids = [sha256(f"made-up-salt:{pid}".encode()).hexdigest() for pid in pids]
    expected = [(subject_ids[0], -2, "Female", 60, False)]
    expected += [
        (subject_id, None, "Female", 60, False) for subject_id in subject_ids[1:5]
    ]
    expected += [(subject_id, None, None, None, True) for subject_id in subject_ids[5:]]
    assert_rows_equal(
        extract_df.select("subject_id", "day_no", "sexo", "age_band", "masked"),
        expected,
    )
    (csv_path,) = Path(output).rglob("*.csv")
    assert next(csv.reader(csv_path.read_text().splitlines())) == extract_df.columns
    output_bytes = b"".join(
        path.read_bytes() for path in Path(output).rglob("*") if path.is_file()
    )
    assert not re.search(rb"patient-|made-up-salt|202\d-", output_bytes)
