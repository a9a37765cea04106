"""Skew-tolerant forward fill and nearest-date joins.

A window partitioned by patient would sort all forms of a catch-all record in a single task. Here
such windows run only over pre-aggregated rows, one per day or block, while the full data is
processed in blocks or through joins that adaptive query execution can split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortline.operators.joins import null_safe_join
from cohortline.operators.rows import union_by_name

BLOCK_COL = "_block"
# Block size and summary row count are balanced when this is near the number of distinct days.
FIRST_BLOCK_SIZE = 4_096

NULL_DATE_ORDER = 2**31 - 1


def day_order_sql(date_column: str) -> str:
    """Return ``day_order`` as a SQL expression, which can be stored with a table."""
    return f"coalesce(unix_date(`{date_column}`), {NULL_DATE_ORDER})"


def day_order(date_column: str) -> Column:
    """Return a non-null integer sort key that orders dates with nulls last."""
    return F.coalesce(F.unix_date(date_column), F.lit(NULL_DATE_ORDER))


def block_id(row_number: str, first_block: int) -> Column:
    """Return a row's block ID, which is non-decreasing in its unique row number.

    Small blocks would produce too many summary rows for a hot key, and large ones too many rows per
    block for a hot day. Block ``k`` ends at ``first_block * (k + 1)**2``, so both grow only as the
    square root of the table's size, which need not be known.
    """
    row_num = F.col(row_number)
    return F.floor(F.signum(row_num) * F.sqrt(F.abs(row_num / first_block))).alias(
        BLOCK_COL
    )


def last_non_null(name: str, order_by: Column | str) -> Column:
    """Aggregate a column to its last non-null value, ordered by ``order_by``."""
    sort_key = F.col(order_by) if isinstance(order_by, str) else order_by
    return F.max_by(name, F.when(F.isnotnull(name), sort_key))


def last_non_null_over(
    name: str, window: WindowSpec, end: int = Window.currentRow
) -> Column:
    """Return the last non-null value from the start of the window to the row offset ``end``."""
    return F.last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, end)
    )


def forward_fill_blocks(
    df: DataFrame, seed_df: DataFrame, block_keys: Sequence[str], row_number: str
) -> DataFrame:
    """Forward-fill nulls within each block, starting from the block's row in ``seed_df``.

    Every non-key column of ``seed_df`` is filled. The seed rows are included in the result and can
    be identified by their null row number.
    """
    block_window = Window.partitionBy(*block_keys).orderBy(
        F.asc_nulls_first(row_number)
    )
    names = [name for name in seed_df.columns if name not in block_keys]
    return union_by_name([df, seed_df]).withColumns(
        {name: last_non_null_over(name, block_window) for name in names}
    )


def forward_fill(
    df: DataFrame,
    names: Sequence[str],
    *,
    key: str,
    date_column: str,
    row_number: str,
    first_block: int = FIRST_BLOCK_SIZE,
) -> DataFrame:
    """Replace each null with the key's last preceding non-null value, independently per column.

    Rows are ordered by date, nulls last, then by their unique row number. Leading nulls remain null.
    """
    block_keys = [key, date_column, BLOCK_COL]
    blocked_df = df.select("*", block_id(row_number, first_block))
    key_window = Window.partitionBy(key).orderBy(day_order(date_column), BLOCK_COL)
    seed_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*(last_non_null(name, row_number).alias(name) for name in names))
        .withColumns(
            {name: last_non_null_over(name, key_window, end=-1) for name in names}
        )
    )
    filled_df = forward_fill_blocks(blocked_df, seed_df, block_keys, row_number)
    return filled_df.where(F.isnotnull(row_number)).drop(BLOCK_COL)


def attach_nearest(
    df: DataFrame,
    sources: dict[str, DataFrame],
    *,
    key: str,
    date_column: str,
    row_number: str,
    within_days: int,
) -> DataFrame:
    """Add one struct column per source, holding the source row with the same key and nearest date.

    Ties go to the earlier date, then to the highest row number. The struct is null if no row lies
    within ``within_days``, and for null keys and dates. Matching runs over distinct days, so the
    cost is linear however many rows a key or a day has.
    """
    day_keys = [key, date_column]
    candidates = (
        source.select(
            *day_keys, row_number, F.struct(*source.drop(key).columns).alias(name)
        )
        for name, source in sources.items()
    )
    daily_df = (
        union_by_name([df.select(*day_keys), *candidates])
        .where(F.isnotnull(key))
        .groupBy(*day_keys)
        .agg(*(last_non_null(name, row_number).alias(name) for name in sources))
    )
    key_window = Window.partitionBy(key).orderBy(date_column)

    def find_nearest(name: str) -> Column:
        earlier = last_non_null_over(name, key_window)
        later = F.expr(f"lead({name}) IGNORE NULLS").over(key_window)
        days_before = F.datediff(date_column, earlier[date_column])
        days_after = F.datediff(later[date_column], date_column)
        min_distance = F.least(days_before, days_after, F.lit(within_days))
        return F.when(days_before == min_distance, earlier).when(
            days_after == min_distance, later
        )

    return null_safe_join(
        df,
        daily_df.withColumns({name: find_nearest(name) for name in sources}),
        day_keys,
    )
