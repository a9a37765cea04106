"""Tests that results are unchanged when tasks fail mid-execution and are retried."""

import subprocess
import sys

from tests.llm import dying_workers
from tests.support import assert_rows_equal


def test_results_are_unchanged_after_every_worker_crashes(
    spark, small_snapshot, tmp_path, pytestconfig
):
    command = [sys.executable, "-m", dying_workers.__name__, small_snapshot, tmp_path]
    subprocess.run(command, cwd=pytestconfig.rootpath, check=True, timeout=600)
    assert len(list((tmp_path / "deaths").iterdir())) > len(dying_workers.JOBS)
    for job in dying_workers.JOBS:
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{job.__name__}"), job(spark, small_snapshot)
        )
