"""Tests that joins with bucketed tables shuffle only the narrow side."""

import re
from pathlib import Path

import pyarrow.parquet as pq

from cohortline.operators.joins import null_safe_join
from cohortline.operators.places import bucketed_join
from cohortline.operators.rows import create_local_df
from cohortline.plans.curation import repatch_stored_forms
from cohortline.plans.workflows import rescore_curated_visits
from cohortline.registry import Registry
from cohortline.registry.layout import BUCKETS
from cohortline.sources.layouts import BucketSpec
from cohortline.sources.tables import Store
from tests.support import assert_rows_equal, assessment, make_nutrition_form, write_rows

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def get_operators_between_join_and_scan(df, capsys):
    """Return the physical plan operator names between the bucketed scan and the join above it."""
    df.explain()
    plan_lines = capsys.readouterr().out.split("== Initial Plan ==")[0].splitlines()
    (scan_index,) = (i for i, line in enumerate(plan_lines) if "Bucketed: true" in line)
    join_index = max(i for i in range(scan_index) if "Join" in plan_lines[i])
    return {
        re.search("[A-Z][A-Za-z]+", line)[0]
        for line in plan_lines[join_index + 1 : scan_index]
    }


def get_largest_bucket_fraction(table):
    (version_dir,) = table.current_folders()
    row_counts = [
        pq.read_metadata(file).num_rows for file in Path(version_dir).glob("*.parquet")
    ]
    return max(row_counts) / sum(row_counts)


def make_patch(form_id, field, new_value):
    return {
        "form_table": "datos_antro",
        "id": form_id,
        "field": field,
        "new_value": new_value,
    }


def run_curation(spark, snapshot_dir, output_dir):
    registry = Registry(spark, snapshot_dir)
    store = Store(spark, output_dir)
    for view in ("functional", "nutrition", "respiratory"):
        table_name = f"curate_{view}"
        store.table(table_name, BUCKETS.get(table_name)).write(getattr(registry, view))
    return store


def test_bucketed_join_matches_shuffle_join_for_each_join_type(
    spark, tmp_path, settings
):
    settings(NO_BROADCAST_CONF)
    keys = [("hot", 1), (None, None), ("hot", None), (None, 1), ("", 0)]
    left_keys = [*keys[:2] * 100, *keys * 2, *((str(n), n) for n in range(90))]
    left_rows = [(row_no, *key, 1) for row_no, key in enumerate(left_keys)]
    left_df = create_local_df(
        spark, left_rows, "row_no long, pid string, day long, `a.b` int"
    )
    right_rows = [
        (*key, n) for n, key in enumerate([*keys, *keys[:2], ("33", 33), ("absent", 1)])
    ]
    right_df = create_local_df(spark, right_rows, "pid string, day int, n int")
    table = Store(spark, str(tmp_path / "it's 100% odd")).table(
        "t", BucketSpec(["pid", "day"])
    )
    assert_rows_equal(table.write(left_df), left_df)
    assert get_largest_bucket_fraction(table) < 0.3
    for how in ("left", "inner", "anti"):
        joined_df = bucketed_join(table.read_in_place(), right_df, ["pid", "day"], how)
        assert_rows_equal(
            joined_df, null_safe_join(left_df, right_df, ["pid", "day"], how)
        )
    assert not spark.catalog.listTables()


def test_new_patches_do_not_rewrite_stored_forms(spark, snapshot, output):
    snapshot_dir = snapshot(
        datos_antro=[make_nutrition_form("A", "1-1-2022", id="f", peso="700")]
    )
    assert repatch_stored_forms(spark, snapshot_dir, output).first().peso == 700
    write_rows(
        Path(snapshot_dir, "patches.parquet"),
        "patches",
        [make_patch("f", "peso", "70")],
    )
    assert repatch_stored_forms(spark, snapshot_dir, output).first().peso == 70
    assert Store(spark, output).table("forms_by_id/datos_antro").version() == "v000001"


def test_skewed_nutrition_join_key_falls_back_to_adaptive_execution(
    spark, snapshot, output, settings, capsys
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"})
    forms = [make_nutrition_form("hot", "1-1-2022", fitted="No")] * 100
    run_curation(
        spark,
        snapshot(esc_val_ela=[assessment("hot", "1-1-2022")], datos_antro=forms),
        output,
    )
    scored_df = rescore_curated_visits(spark, output)
    scored_df.explain()
    assert "_place" not in capsys.readouterr().out
    assert scored_df.count() == 100
