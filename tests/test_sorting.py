"""Tests that sorted tables are evenly range-partitioned using a key sketch and computed once."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cohortline.operators.ranges import range_partition
from cohortline.plans.visits import scored_visits
from cohortline.sources.storage import materialise
from cohortline.sources.tables import Store

SORT_COLUMNS = ["pid", "day", "row_no"]


@pytest.fixture(autouse=True)
def small_tasks(settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})


@pytest.fixture(scope="module")
def forms(spark):
    """Build skewed forms: a third share one patient-day, and patient IDs share a long prefix."""
    pid_expr = "if(id % 50 = 1, NULL, concat('00000000-0000-é-', if(id % 3 = 0, 500, id % 997)))"
    day_expr = (
        "if(id % 3 = 0, NULL, date_add(DATE '0021-01-01', int(id % 11) * 100000))"
    )
    return materialise(
        spark.range(30_000).selectExpr(
            f"{pid_expr} pid", f"{day_expr} day", "id row_no"
        )
    )


def get_sorted_file_row_counts(table_dir, sort_columns):
    tables = [
        pq.read_table(file, columns=list(sort_columns))
        for file in sorted(table_dir.glob("part-*"))
    ]
    combined = pa.concat_tables(tables)
    assert combined.equals(
        combined.sort_by([(name, "ascending") for name in sort_columns])
    )
    return list(map(len, tables))


def test_files_are_balanced_sorted_and_written_once(spark, forms, output, monkeypatch):
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *_: pytest.fail("a scratch table")
    )
    Store(spark, output).write("t", forms, sort_by=SORT_COLUMNS)
    row_counts = get_sorted_file_row_counts(Path(output, "t/v000001"), SORT_COLUMNS)
    assert sum(row_counts) == 30_000 and len(row_counts) > 8
    assert max(row_counts) < 1.3 * sum(row_counts) / len(row_counts)


def test_sketch_evaluates_only_sort_columns(forms):
    failing_df = forms.withColumn("costly", F.raise_error("computed").cast("int"))
    assert (
        range_partition(failing_df, failing_df.select(SORT_COLUMNS)).columns
        == failing_df.columns
    )


@pytest.mark.parametrize("condition", ["row_no < 0", "row_no < 3"])
def test_output_is_sorted_with_empty_or_small_key_sample(
    spark, forms, output, condition
):
    keys_df = forms.where(condition).select("pid")
    Store(spark, output).write("t", forms, sort_by=SORT_COLUMNS, sort_keys=keys_df)
    assert (
        sum(get_sorted_file_row_counts(Path(output, "t/v000001"), SORT_COLUMNS))
        == 30_000
    )
