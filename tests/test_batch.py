"""Tests for the full batch run, the yearly reports and the CLI."""

import csv
import shutil

import pyarrow.parquet as pq
import pytest

from cohortline import cli

TABLES = [
    "curate_patients",
    "curate_clinical",
    "curate_nutrition",
    "curate_respiratory",
    "curate_functional",
    "visit_spine",
    "scored_visits",
]


def make_diagnosis(pid, diagnosis_date):
    return {"pid": pid, "fecha_diagnostico_ela": diagnosis_date}


def test_cli_reports_invalid_input(spark, odd_snapshot, output, caplog):
    assert cli.main(["validate_corrections", odd_snapshot, output, "--strict"]) == 1
    assert "cannot apply" in caplog.text
