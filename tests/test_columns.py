"""Tests for selecting, renaming and reordering columns."""

import pytest
from pyspark.sql import functions as F

from cohortline.operators.columns import (
    MissingColumnsError,
    between,
    drop_columns,
    ends_with,
    all_columns,
    move_columns,
    by_name,
    rename_columns,
    select_columns,
    starts_with,
    transform_columns,
)

COLUMN_NAMES = ["id", "Fecha_a", "fecha_otros", "x.y", "z_OTROS"]


@pytest.fixture
def table(spark):
    return spark.range(1).select(*(F.lit(name).alias(name) for name in COLUMN_NAMES))


@pytest.mark.parametrize(
    ("selector", "expected"),
    [
        (all_columns(), COLUMN_NAMES),
        (by_name("x.y", "id"), ["id", "x.y"]),
        (starts_with("FECHA"), ["Fecha_a", "fecha_otros"]),
        (starts_with("fecha") & ~ends_with("_otros"), ["Fecha_a"]),
        (by_name("id") | ends_with("_otros"), ["id", "fecha_otros", "z_OTROS"]),
        (between("Fecha_a", "x.y"), ["Fecha_a", "fecha_otros", "x.y"]),
        (between("x.y", "fecha_otros"), ["fecha_otros", "x.y"]),
        (starts_with("none"), []),
    ],
)
def test_selectors_preserve_column_order(table, selector, expected):
    assert select_columns(table, selector).columns == expected
    assert drop_columns(table, selector).columns == [
        n for n in COLUMN_NAMES if n not in expected
    ]


def test_error_lists_missing_columns(table):
    with pytest.raises(MissingColumnsError, match="end"):
        between("id", "end")(COLUMN_NAMES)
    with pytest.raises(MissingColumnsError, match="one, two"):
        rename_columns(table, {"one": "a", "id": "b", "two": "c"})


def test_rename_preserves_column_position(table):
    assert rename_columns(table, {"x.y": "ñ"}).columns == [
        *COLUMN_NAMES[:3],
        "ñ",
        COLUMN_NAMES[4],
    ]


@pytest.mark.parametrize(
    ("moved", "anchor", "order"),
    [
        ([4, 1], {}, [4, 1, 0, 2, 3]),
        ([4], {"after": "id"}, [0, 4, 1, 2, 3]),
        ([0], {"before": "z_OTROS"}, [1, 2, 3, 0, 4]),
        ([0, 2, 4], {"after": "fecha_otros"}, [1, 0, 2, 4, 3]),
        ([0, 1], {"after": "z_OTROS"}, [2, 3, 4, 0, 1]),
    ],
)
def test_moves_columns_relative_to_anchor(table, moved, anchor, order):
    result_df = move_columns(table, [COLUMN_NAMES[i] for i in moved], **anchor)
    assert (
        result_df.columns == list(result_df.first()) == [COLUMN_NAMES[i] for i in order]
    )


def test_transforms_only_selected_columns(table):
    result_df = transform_columns(table, by_name("id", "x.y"), F.upper)
    assert list(result_df.first()) == ["ID", "Fecha_a", "fecha_otros", "X.Y", "z_OTROS"]
