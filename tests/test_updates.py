"""Tests for merging incremental changes into stored tables."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortline.operators.changes import as_changes, non_deleted_forms
from cohortline.plans.form_quality import repeated_forms
from cohortline.plans.updates import (
    incremental_rescore,
    merge_changes,
    merge_form_updates,
)
from cohortline.registry import Registry
from cohortline.sources.layouts import Parts
from cohortline.sources.schemas import AUDIT_COLUMNS
from cohortline.sources.tables import Store
from cohortline.streaming.forms import stream_form_history
from tests.support import assert_rows_equal, assessment, run_reference_sql, stopped_at

VISIT_DATE = "01-02-2022"
NO_SYMPTOM_SCORES = "4 4 4 4 4 4 4 4 4 4 4 4 4"
IMPAIRED_SCORES = "3 4 4 3 4 4 4 4 4 4 4 4 4"


def change(row_no, form=None):
    metadata = {
        "snapshot_date": date(2023, 3, 3),
        "deleted": form is None,
        "row_no": row_no,
    }
    return metadata | (form or {})


@pytest.mark.parametrize("seed", [0, 1])
def test_merge_is_independent_of_batch_order(spark, odd_snapshot, output, seed):
    forms_df, changes_df = Registry(spark, odd_snapshot).open(
        "esc_val_ela", "esc_val_ela_updates"
    )
    change_numbers = [row.change_no for row in changes_df.collect()]
    random.Random(seed).shuffle(change_numbers)
    table = Store(spark, output).table("forms", Parts.hashed("row_no", 0))
    table.write(as_changes(forms_df))
    for start in range(4):
        merge_changes(
            table, changes_df.where(F.col("change_no").isin(change_numbers[start::4]))
        )
    assert_rows_equal(
        non_deleted_forms(table.read()),
        run_reference_sql(odd_snapshot, "merge_form_updates").fetchall(),
    )


def test_interrupted_merge_leaves_table_readable_and_can_be_rerun(
    spark, odd_snapshot, output
):
    with stopped_at("v000003"):
        merge_form_updates(spark, odd_snapshot, output)
    table = Store(spark, output).table("merged_assessments")
    assert table.version() == "v000002"
    assert table.read().count() == table.read().select("row_no").distinct().count()
    expected = run_reference_sql(odd_snapshot, "merge_form_updates").fetchall()
    assert_rows_equal(merge_form_updates(spark, odd_snapshot, output), expected)
    assert_rows_equal(
        merge_form_updates(spark, odd_snapshot, output, batches=1), expected
    )


def test_changed_snapshot_rebuilds_merged_table(spark, snapshot, output):
    for size in (1, 2):
        snapshot_dir = snapshot(esc_val_ela=[assessment("A", VISIT_DATE)] * size)
        assert merge_form_updates(spark, snapshot_dir, output).count() == size


def test_rescore_restages_all_patients_when_table_wide_regions_change(spark, snapshot):
    snapshot_dir = snapshot(
        esc_val_ela=[
            assessment("A", VISIT_DATE, IMPAIRED_SCORES),
            assessment("B", VISIT_DATE, NO_SYMPTOM_SCORES),
        ],
        esc_val_ela_updates=[change(1)],
    )
    assert_rows_equal(
        incremental_rescore(spark, snapshot_dir).select("pid", "kings_c"), [("B", "0")]
    )


def test_deduplication_keeps_first_occurrence(spark, odd_snapshot, output):
    repeated_forms(spark, odd_snapshot, output)
    for table, raw_df in Registry(spark, odd_snapshot).raw_forms.items():
        dedup_columns = raw_df.drop("row_no", "id", *AUDIT_COLUMNS).columns
        rows = sorted(raw_df.collect(), reverse=True, key=lambda row: row.row_no)
        first_by_key = {tuple(row[name] for name in dedup_columns): row for row in rows}
        assert_rows_equal(
            Store(spark, output).read(f"deduplicated/{table}"), first_by_key.values()
        )
