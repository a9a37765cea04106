"""Helpers for filtering, unioning, sorting and deduplicating rows."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortline.operators.columns import quoted
from cohortline.operators.joins import null_safe_join


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


def date_literal(day: date) -> Column:
    """Build a date literal from a string to avoid calendar and time zone conversions."""
    return F.lit(day.isoformat()).cast("date")


def filter_by_year(df: DataFrame, date_col: str, year: int) -> DataFrame:
    """Filter to one calendar year, using a date range to allow predicate pushdown."""
    start_date = date_literal(date(year, 1, 1))
    end_date = date_literal(date(year, 12, 31))
    return df.where(F.col(date_col).between(start_date, end_date))


def all_null(column_names: Iterable[str]) -> Column:
    """Return a condition that is true if all given columns are null. They must share a type."""
    return F.coalesce(*map(quoted, column_names)).isNull()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending ``label_col`` with the name of each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_variants(
    label_col: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build a ``select`` expression that emits one row per variant, named in ``label_col``."""
    structs = (
        F.struct(
            F.lit(variant).alias(label_col),
            *(value.alias(name) for name, value in values.items())
        )
        for variant, values in variants.items()
    )
    return F.inline(F.array(*structs))


def sort_rows(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort ascending, nulls last. Make the last column unique so that skewed keys can be split."""
    return df.orderBy(*map(F.asc_nulls_last, sort_cols))


def latest_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that is highest by ``order_cols``. Nulls rank lowest.

    Uses an aggregate rather than a window, so skewed keys are reduced before the shuffle.
    """
    values = F.struct(*(quoted(name) for name in df.columns if name not in keys))
    sort_key = F.struct(*order_cols)
    return (
        df.groupBy(*keys)
        .agg(F.max_by(values, sort_key).alias("latest"))
        .select(*keys, "latest.*")
    )


def earliest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key by ascending ``order_col``, nulls last, including ties.

    Ranking full rows would send all ties of a skewed key to one task. Instead, only the key and
    order columns are ranked, and each task emits at most ``n`` rows per key (Spark's default for
    ``n`` up to 1,000). The result is joined back to ``df``, where skewed partitions can be split.

    Args:
        rank_col: optional output column for the 1-based rank within the key, with gaps after ties.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(order_col))
    top_n_df = (
        df.select(*keys, order_col)
        .withColumn("_position", F.row_number().over(window))
        .where(F.col("_position") <= n)
        .groupBy(*keys, order_col)
        .agg(F.min("_position").alias(rank_col or "_rank"))
    )
    return null_safe_join(
        df, top_n_df, [*keys, order_col], "inner" if rank_col else "semi"
    )
