"""Tests for publishing reports to stable paths and withdrawing patients later. Data is synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortline.operators.rows import create_local_df
from cohortline.plans.releases import release_reports, release_weekly_reports
from cohortline.sources.releases import ReleasedReport
from cohortline.sources.tables import Store
from tests.support import assert_rows_equal, assessment, stopped_at

FIRST = date(2023, 2, 24)
SECOND = date(2023, 3, 3)
HEADER = "pid,nhc,cip,fecha_visita"


def read_output_lines(*path_parts):
    files = sorted(Path(*path_parts).rglob("*.csv"))
    return [line for file in files for line in file.read_text().splitlines()]


def test_late_arriving_form_withdraws_row_from_published_report(
    spark, snapshot, output
):
    late_forms = [
        assessment("A", "1-1-2021", row_no=8),
        assessment("C", "1-1-2022", row_no=9),
    ]
    snapshot_dir = snapshot(
        esc_val_ela=[assessment("A", "3-1-2022"), assessment("B", "2-1-2022")],
        esc_val_ela_updates=[
            {"snapshot_date": SECOND, "deleted": False, **form} for form in late_forms
        ],
    )
    second_release_counts = [("A", 0, 1), ("B", 1, 1), ("C", 1, 0)]
    released_df = release_weekly_reports(spark, snapshot_dir, output).select(
        "pid", "n_now", "n_previous"
    )
    assert_rows_equal(released_df, [("A", 1, 0), ("B", 1, 0), *second_release_counts])
    rerun_df = release_reports(spark, snapshot_dir, output, release_date=SECOND)
    assert_rows_equal(rerun_df.select(released_df.columns), second_release_counts)
    expected_lines = [HEADER, "C,,,2022-01-01", "B,,,2022-01-02"]
    assert read_output_lines(output, "als-firstvisits-2022") == expected_lines
    assert read_output_lines(output, "ame-visits-2022") == [HEADER]
    changes_df = Store(spark, output).read(
        f"release_changes/{SECOND}/als-firstvisits-2022"
    )
    assert_rows_equal(
        changes_df["change", "pid", "n_rows"],
        [("withdrawn", "A", 1), ("added", "C", 1)],
    )


def test_interrupted_or_older_release_does_not_replace_current_report(spark, output):
    report = ReleasedReport(Store(spark, output).folder, "report")
    dfs = {
        label: create_local_df(spark, [(label,)], "pid string")
        for label in ("old", "new", "redone")
    }
    report.publish(dfs["old"], FIRST)
    with stopped_at("drafts"):
        report.publish(dfs["new"], SECOND)
    assert read_output_lines(output, "report") == ["pid", "old"]
    report.publish(dfs["new"], SECOND)
    assert_rows_equal(report.publish(dfs["redone"], FIRST), [("redone",)])
    assert read_output_lines(output, "report") == ["pid", "new"]
    assert_rows_equal(report.before(SECOND, dfs["old"].schema), [("redone",)])
    assert report.before(FIRST, dfs["old"].schema).isEmpty()


def test_publish_refuses_to_overwrite_non_release_directory(spark, output):
    Path(output, "report").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="not a released report"):
        ReleasedReport(Store(spark, output).folder, "report").publish(
            spark.range(1), FIRST
        )


def read_all_output_text(output_dir):
    tables = [
        str(pq.ParquetFile(f).read().to_pylist())
        for f in Path(output_dir).rglob("*.parquet")
    ]
    return " ".join(tables + read_output_lines(output_dir))
