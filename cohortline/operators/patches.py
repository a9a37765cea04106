"""Cell-level corrections, keyed by id and field.

A patch table has the columns ``patch_no``, ``id``, ``field`` and ``new_value``. It grows with the
data, so it is joined like any other table and never collected to the driver.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.operators.columns import column, quoted
from cohortline.operators.places import BUCKET_KEY, bucketed_join
from cohortline.operators.rows import latest_rows, union_by_name
from cohortline.operators.sieve import should_use_bloom_filter, sieve

_NEW_VALUES = "_new_values"


def latest_patches(patches: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the patch with the highest ``patch_no`` per id and field, limited to ``fields``."""
    valid_patches = patches.where(F.isnotnull("id") & F.col("field").isin(*fields))
    cell_patches = valid_patches.select("id", "field", "patch_no", "new_value")
    return latest_rows(cell_patches, ["id", "field"], ["patch_no"])


@cache
def _patched_column(name: str) -> Column:
    new_value = F.try_element_at(_NEW_VALUES, F.lit(name))
    is_patched = F.map_contains_key(_NEW_VALUES, name)
    return F.when(is_patched, new_value).otherwise(column(name)).alias(name)


def patch_cells(df: DataFrame, patches: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Apply patches to ``fields`` in every row with a matching id. A patch may set a cell to null.

    Patches are aggregated into one map per id, with at most one entry per field, so a single join
    applies them all and preserves the row count. ``df`` may be a streaming DataFrame. If it is
    bucketed by id, only the patches are shuffled, regardless of their size. For any other large
    table, a Bloom filter limits the shuffle to rows that may have a patch.
    """
    patch_map = F.map_from_entries(F.collect_list(F.struct("field", "new_value")))
    patches_by_id = (
        latest_patches(patches, fields).groupBy("id").agg(patch_map.alias(_NEW_VALUES))
    )
    column_names = [name for name in df.columns if name != BUCKET_KEY]
    output_cols = [
        _patched_column(name) if name in fields else quoted(name)
        for name in column_names
    ]
    if not should_use_bloom_filter(df):
        return bucketed_join(df, patches_by_id, ["id"]).select(*output_cols)
    candidate_df, unmatched_df = sieve(df, patches.select("id").dropna())
    return union_by_name(
        [
            bucketed_join(candidate_df, patches_by_id, ["id"]).select(*output_cols),
            unmatched_df,
        ]
    )


def patch_trail(df: DataFrame, patches: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return an audit row (``row_no``, old and new value) per cell ``patch_cells`` overwrites."""
    field_index = F.array_position(F.lit(list(fields)), F.col("field")).cast("int")
    old_value = F.element_at(F.array(*map(quoted, fields)), field_index)
    return bucketed_join(df, latest_patches(patches, fields), ["id"], "inner").select(
        "row_no", "field", "patch_no", old_value.alias("old_value"), "new_value"
    )
