"""Tests that publishing minimises shuffle and storage volume. All patient data is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortline.operators import sieve
from cohortline.operators.patches import patch_cells
from cohortline.operators.rows import create_local_df
from cohortline.registry import Registry, timeline
from cohortline.registry.scoring import score_visits
from cohortline.sources.storage import materialise
from cohortline.sources.tables import Store
from cohortline.streaming import feed
from cohortline.streaming.patients import stream_scored_visits
from tests.support import assert_rows_equal, assessment, make_nutrition_form


@pytest.fixture
def large_tables(settings):
    """Simulate large tables with a tiny target partition size and broadcast join threshold."""
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.autoBroadcastJoinThreshold": "1",
        }
    )


def count_shuffled_rows(df):
    def sum_shuffle_records(node):
        if "QueryStage" in node.nodeName():
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def read_parquet_metadata(store, table_name):
    (table_dir,) = store.table(table_name).current_folders()
    return [pq.read_metadata(file) for file in Path(table_dir).glob("*.parquet")]


def generate_random_visits(pids):
    """Generate visits on six dates (one unknown) so many days have several forms of both types."""
    choice = random.Random(1).choice
    days = ["NS/NC", *(f"{n}-1-2022" for n in range(1, 6))]
    answers = ["Sí", "No", None, None]
    return {
        "esc_val_ela": [assessment(pid, choice(days)) for pid in pids],
        "datos_antro": [
            make_nutrition_form(p, choice(days), choice(answers), choice(answers))
            for p in pids
        ],
    }


def test_short_histories_are_shuffled_once(spark, snapshot):
    registry = Registry(
        spark, snapshot(**generate_random_visits([str(n // 9) for n in range(450)]))
    )
    form_dfs = materialise(registry.functional), materialise(registry.nutrition)
    assert (
        count_shuffled_rows(timeline.assessments_with_peg_state(*form_dfs, stored=True))
        == 900
    )


@pytest.mark.parametrize(
    ("words", "most_shuffled"), [(sieve.FILTER_WORDS, 500), (1, 3_500)]
)
def test_only_patch_candidates_are_shuffled(
    spark, large_tables, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    ids = [None, "7", *map(str, range(3_000))]
    new_values = {str(n): "new" if n % 2 else None for n in range(-5, 75)}
    forms_df = materialise(
        create_local_df(
            spark, [(form_id, "old") for form_id in ids], "id string, a string"
        )
    )
    patch_rows = [
        (1, form_id, "a", value)
        for form_id, value in [*new_values.items(), (None, "never")]
    ]
    patches_df = create_local_df(
        spark, patch_rows, "patch_no long, id string, field string, new_value string"
    )
    patched_df = patch_cells(forms_df, patches_df, ["a"])
    assert count_shuffled_rows(patched_df) < most_shuffled
    assert_rows_equal(
        patched_df, [(form_id, new_values.get(form_id, "old")) for form_id in ids]
    )


def test_affected_spans_shuffles_short_histories_once(spark, snapshot):
    registry = Registry(
        spark, snapshot(**generate_random_visits([str(n // 9) for n in range(450)]))
    )
    functional_df = materialise(registry.functional)
    nutrition_df = materialise(registry.nutrition)
    spans_df = timeline.affected_spans(
        functional_df, nutrition_df.where("row_no <= 100"), nutrition_df
    )
    assert count_shuffled_rows(spans_df) == 1_000


def test_latest_upsert_rows_are_read_without_shuffle(spark, output, large_tables):
    table = Store(spark, output).table("t")
    table.write(spark.range(3).selectExpr("id AS key", "-1L AS n"))
    table.replace(spark.range(2).selectExpr("id AS key", "-2L AS n"), ["key"])
    table.replace(
        spark.range(0, 1_000, 1, 2).selectExpr("0L AS key", "id AS n"), ["key"]
    )
    assert count_shuffled_rows(table.read()) < 20
    assert_rows_equal(table.read(), [(2, -1), (1, -2), *((0, n) for n in range(1_000))])
