"""Range partitioning for a global sort that computes its input only once.

``orderBy`` first computes its whole input, including every column, just to sample the range bounds.
Here the bounds are quantiles from a sketch of the sort keys alone. Any bounds give the correct
order, so the keys may also come from a cheaper table with the same key distribution.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.operators.columns import column
from cohortline.operators.sizes import estimate_input_bytes, advisory_partition_bytes

# Sampling this many keys per range gives an error of about 6% in range size.
KEYS_PER_RANGE = 256
MOST_KEYS = 1_000_000
MAX_RANGES = 50_000

# Stored rows are rarely larger than this, so the resulting sample fraction fills the sketch.
_ROW_BYTES = 256
_KEY, _RANGE = "_sort_key", "_range"


def _sort_key(column_names: Sequence[str]) -> Column:
    """Build a struct that sorts like the given columns, with nulls last."""
    fields = (
        value
        for name in column_names
        for value in (column(name).isNull(), column(name))
    )
    return F.struct(
        *(value.alias(f"field_{i}") for i, value in enumerate(fields))
    ).alias(_KEY)


def key_quantiles(keys_df: DataFrame, num_ranges: int) -> Column:
    """Return a constant array of ``num_ranges - 1`` bounds that split ``keys_df`` into even ranges.

    The sketch is a bottom-k sample: each task keeps the keys with the lowest random values, and
    these are merged into one sketch. Unlike Spark's numeric sketches, it supports keys of any type.
    Its size is bounded, and the quantile error does not depend on the table size.
    """
    sketch_size = min(KEYS_PER_RANGE * num_ranges, MOST_KEYS)
    fraction = min(
        1.0, sketch_size * _ROW_BYTES / max(estimate_input_bytes(keys_df), 1)
    )
    sample_df = keys_df.sample(fraction, seed=0).select(
        _sort_key(keys_df.columns), F.rand(1).alias("lot")
    )
    sketch_df = (
        sample_df.orderBy("lot")
        .limit(sketch_size)
        .agg(F.sort_array(F.collect_list(_KEY)).alias("keys"))
    )

    def get_quantile(index: Column) -> Column:
        return F.get("keys", (index / num_ranges * F.size("keys")).cast("int"))

    quantiles = F.transform(F.sequence(F.lit(1), F.lit(num_ranges - 1)), get_quantile)
    (quantiles_json,) = sketch_df.select(F.to_json(quantiles)).first()
    key_type = sample_df.schema[_KEY].dataType.simpleString()
    return F.sort_array(F.from_json(F.lit(quantiles_json), f"array<{key_type}>"))


def range_partition(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Range-partition ``df`` by the columns of ``keys_df``.

    Sorting within partitions, nulls last, then gives a global sort. The number of ranges scales
    with the input size, and an input well below one task's size skips the sketch. Rows with equal
    keys share a range, so make the last column unique to spread a skewed key across ranges.
    """
    spark = df.sparkSession
    estimated_tasks = estimate_input_bytes(df) / advisory_partition_bytes(spark)
    if estimated_tasks < 0.25:
        return df.repartition(1)
    num_ranges = min(
        max(math.ceil(estimated_tasks), spark.sparkContext.defaultParallelism, 2),
        MAX_RANGES,
    )
    bounds = key_quantiles(keys_df, num_ranges)
    assigned_df = df.select("*", _sort_key(keys_df.columns), F.lit(0).alias(_RANGE))
    # Binary search over the bounds, with one projection per bit of the range id.
    for bit in reversed(range((num_ranges - 1).bit_length())):
        candidate_id = F.col(_RANGE) + (1 << bit)
        meets_lower_bound = F.get(bounds, candidate_id - 1) <= F.col(_KEY)
        assigned_df = assigned_df.withColumn(
            _RANGE, F.when(meets_lower_bound, candidate_id).otherwise(F.col(_RANGE))
        )
    return assigned_df.drop(_KEY).repartitionById(num_ranges, _RANGE).drop(_RANGE)
