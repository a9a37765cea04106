"""Partitioning and bucketing layouts for stored tables."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cohortline.operators.places import BUCKET_KEY, with_bucket_key
from cohortline.operators.ranges import range_partition
from cohortline.operators.sizes import estimate_input_bytes
from cohortline.sources import delimited, skipping
from cohortline.sources.buckets import MAX_BUCKETS, bucket_count, write_buckets
from cohortline.sources.storage import Location

PART_BYTES = 256 << 20
FEWEST_PARTS = 8
# A table is repartitioned once its average partition size exceeds this multiple of ``PART_BYTES``.
MAX_FILL_RATIO = 1.5
# Hexadecimal keys and date strings make up most of a table, and Snappy compresses them poorly.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd"}


def _part_count(table_bytes: float) -> int:
    return max(math.ceil(table_bytes / PART_BYTES), FEWEST_PARTS)


class Parts(NamedTuple):
    """A spec that partitions a table into ``name=value`` directories by an integer SQL expression.

    Attributes:
        count: if set, the expression is a 64-bit hash of the key, split into this many equal
            ranges. Each partition's files are sorted and indexed by that hash.
        order: an integer SQL expression that sorts the rows within each hashed key to support
            range lookups.
    """

    name: str
    expression: str
    count: int | None = None
    order: str | None = None

    @classmethod
    def hashed(
        cls, key_exprs: str, table_bytes: int, order: str | None = None
    ) -> "Parts":
        """Create a spec that hash-partitions by SQL expressions, sized for ``table_bytes``."""
        return cls(
            "hash_part", f"xxhash64({key_exprs})", _part_count(table_bytes), order
        )

    @classmethod
    def hashed_in_runs(
        cls, key_expr: str, run_length: int, table_bytes: int
    ) -> "Parts":
        """Like ``hashed``, but co-locate sorted runs of ``run_length`` keys (a power of two)."""
        hash_expr = f"(xxhash64({key_expr} & {-run_length}) & {-run_length}) + ({key_expr} & {run_length - 1})"
        return cls("hash_part", hash_expr, _part_count(table_bytes))

    def value(self) -> Column:
        """Return the expression for a row's partition value."""
        key = F.expr(self.expression)
        if not self.count:
            return key
        return F.shiftright((F.shiftright(key, 32) + (1 << 31)) * self.count, 32)

    def index_columns(self) -> dict[str, Column]:
        """Return the index columns stored with hash-partitioned rows, in sort order."""
        order_columns = (
            {skipping.KEY_ORDER: F.expr(self.order).cast("long")} if self.order else {}
        )
        return {skipping.KEY_HASH: F.expr(self.expression), **order_columns}

    def scans_for(
        self, keys: DataFrame, row_count: int, bounds: Sequence[str] = ()
    ) -> list[skipping.Scan]:
        """Plan the scans for a batch of keys, or their spans, in a table of ``row_count`` rows."""
        if not self.count:
            return skipping.full_partition_scans(keys, self.value())
        return skipping.plan_scans(
            keys, F.expr(self.expression), self.value(), row_count, bounds
        )

    def are_overfull(self, table_bytes: int) -> bool:
        """Return whether this is a hashed spec with too few partitions for the table size."""
        return (
            bool(self.count) and table_bytes > MAX_FILL_RATIO * PART_BYTES * self.count
        )

    def resized(self, table_bytes: float) -> "Parts":
        """Return a copy of this spec sized for ``table_bytes``."""
        return self._replace(count=self.count and _part_count(table_bytes))


class BucketSpec(NamedTuple):
    """Native Spark bucketing for a wide table with ``row_no`` that is often joined on ``keys``."""

    keys: Sequence[str]

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the bucket key, choosing the bucket count from the estimated input size."""
        return with_bucket_key(
            df, self.keys, min(_part_count(estimate_input_bytes(df)), MAX_BUCKETS)
        )


def write_files(
    df: DataFrame,
    output_dir: Location,
    file_format: str = "parquet",
    parts: Parts | None = None,
    *,
    sort_by: Sequence[str] = (),
    sort_keys: DataFrame | None = None,
    metrics: Mapping[str, Column] | None = None,
    **options,
) -> dict:
    """Write ``df`` to an empty directory, computing it once. Rows with a bucket key are bucketed.

    Args:
        file_format: ``parquet``, or ``csv`` for delimited text with a header.
        sort_by: columns to sort by across all files, nulls last.
        sort_keys: a DataFrame that is cheaper to compute than ``df`` and contains the leading
            ``sort_by`` columns with the same value distribution.
        metrics: integer aggregates to observe during the write.

    Returns:
        The observed metrics plus ``n_rows``. A metric over no rows is 0.
    """
    partition_columns = [parts.name] if parts else []
    sort_columns = list(sort_by)
    if parts:
        df = df.withColumn(parts.name, parts.value())
    if num_buckets := bucket_count(df.schema):
        df = df.repartition(num_buckets, BUCKET_KEY)
    elif sort_by:
        df = range_partition(df, sort_keys or df.select(*partition_columns, *sort_by))
    elif parts:
        # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
        df = df.hint("rebalance", parts.name)
        if parts.count:
            index_columns = parts.index_columns()
            df = df.withColumns(index_columns)
            sort_columns = list(index_columns)
            options = skipping.writer_options() | options

    # Observe in the write stage, where Spark counts a retried task only once.
    observation, metrics = Observation(), {"n_rows": F.count("*"), **(metrics or {})}
    df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    if sort_columns:
        df = df.sortWithinPartitions(
            *partition_columns, *map(F.asc_nulls_last, sort_columns)
        )
    options = (
        delimited.WRITE_OPTIONS if file_format == "csv" else COMPACT_PARQUET_OPTIONS
    ) | options
    if num_buckets:
        write_buckets(df, output_dir.full_path(), **options)
    else:
        df.write.save(
            output_dir.path, file_format, "append", partition_columns, **options
        )
    observed = observation.get
    return {name: observed.get(name) or 0 for name in metrics}
