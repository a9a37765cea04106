"""Tests for running a corpus job from the command line."""

import pytest

from cohortline.llm import jobs
from cohortline.llm.__main__ import main
from tests.support import assert_rows_equal


def test_writes_output_and_refuses_to_overwrite(spark, small_snapshot, output, capsys):
    main(["url_verdicts", small_snapshot, output])
    with pytest.raises(SystemExit):
        main(["token_counts", small_snapshot, output])
    assert "exists already" in capsys.readouterr().err
    assert_rows_equal(
        spark.read.parquet(output), jobs.url_verdicts(spark, small_snapshot)
    )
