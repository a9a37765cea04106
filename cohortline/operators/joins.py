"""Null-safe equi-joins.

No broadcast hints are used, so Spark broadcasts a side only after checking its size. Otherwise
both sides are shuffled for the join itself, which is the plan shape that adaptive query execution
(AQE) needs to split a skewed partition across tasks. Put the skewed side on the left.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inclusive lower and upper bounds of a span.
SPAN_COLUMNS = ("since", "until")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on shared key columns with null-safe equality, keeping the left side's key columns.

    Args:
        how: ``left``, ``inner``, ``semi`` or ``anti``. The first two return one row per match.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"unsupported join type: {how}")
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in right_aliases.items()]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    return (
        joined_df
        if how in ("semi", "anti")
        else joined_df.drop(*right_aliases.values())
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all of its columns."""
    return null_safe_join(df, keys_df.distinct(), keys_df.columns, "semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match no row of ``keys_df`` on all of its columns."""
    return null_safe_join(df, keys_df.distinct(), keys_df.columns, "anti")


def _join_spans(
    df: DataFrame, spans: DataFrame, position: Column, how: str
) -> DataFrame:
    right_aliases = {name: f"_right_{name}" for name in spans.columns}
    key_conditions = [
        F.equal_null(key, alias)
        for key, alias in right_aliases.items()
        if key not in SPAN_COLUMNS
    ]
    is_in_span = position.between(
        *(F.col(right_aliases[bound]) for bound in SPAN_COLUMNS)
    )
    return df.join(
        spans.withColumnsRenamed(right_aliases), [*key_conditions, is_in_span], how
    )


def filter_within_spans(df: DataFrame, spans: DataFrame, position: Column) -> DataFrame:
    """Return each row whose ``position`` falls within any span for its key, without repeating it.

    Args:
        spans: key columns plus ``SPAN_COLUMNS``. Each row is compared with every span for its key,
            so keep the number of spans per key small. A span with a null bound matches nothing.
    """
    return _join_spans(df, spans, position, "semi")


def filter_outside_spans(
    df: DataFrame, spans: DataFrame, position: Column
) -> DataFrame:
    """Return the rows that ``filter_within_spans`` excludes."""
    return _join_spans(df, spans, position, "anti")
