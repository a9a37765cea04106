"""Tests that compare approximate job results with exact counts."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from cohortline.plans.form_quality import (
    TOKENISED_NOTE_COLUMNS,
    approx_frequent_note_tokens,
)
from cohortline.plans.population import (
    approx_patients_seen,
    approx_score_percentiles,
)


@pytest.fixture(params=["medium_snapshot", "odd_snapshot"])
def data(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, abs=max(2, 0.05 * count))


def assert_frequent_tokens(spark, snapshot_dir):
    rows = approx_frequent_note_tokens(spark, snapshot_dir).collect()
    for field in TOKENISED_NOTE_COLUMNS:
        notes = (
            pq.read_table(f"{snapshot_dir}/datos_clinicos.parquet")[field]
            .drop_null()
            .to_pylist()
        )
        counts = Counter(
            t for n in notes for t in n.split("@", 2) if t not in ("", "-", "NS/NC")
        )
        total, field_rows = counts.total(), [row for row in rows if row.field == field]
        assert {t for t, n in counts.items() if n >= 0.005 * total} <= {
            row.token for row in field_rows
        }
        for _, token, estimate, n_tokens in field_rows:
            assert n_tokens == total
            assert counts[token] >= 0.004 * total
            assert abs(estimate - counts[token]) <= 0.001 * total


def test_finds_frequent_tokens(spark, data):
    assert_frequent_tokens(spark, data)


def test_finds_frequent_tokens_when_cardinality_exceeds_sketch_capacity(
    spark, snapshot
):
    notes = [
        f"once {n}@unique {n}@{'above' if n % 66 == 0 else n % 84}"
        for n in range(60_000)
    ]
    snapshot_dir = snapshot(
        datos_clinicos=[{"distribucion_al_inicio": note} for note in notes]
    )
    assert_frequent_tokens(spark, snapshot_dir)
