"""Parquet data skipping for batch key lookups.

A typical batch has a key in nearly every file of a large table, so file-level pruning gains little.
Rows are therefore stored with their key hash and sorted by it, in small row groups and pages, and
the batch's hashes are pushed down to the scan. Parquet then prunes row groups using statistics and
Bloom filters, and pages using the page index. The table is range-partitioned by hash, so a key falls
within the min/max bounds of just one page, regardless of table size.

A skewed catch-all key spans many pages, and more as the table grows. Rows can therefore have a
secondary sort key, such as a date, so that range lookups on it also skip the key's other pages.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_HASH, KEY_ORDER = "_key_hash", "_key_order"
ROWS_PER_PAGE = 256
ROWS_PER_GROUP = 32_768
# Maximum number of keys to collect and push down. Larger batches scan their partitions in full.
MOST_KEYS = 250_000
# Page index filtering needs one equality predicate per key; this many fit in a scan's code.
KEYS_PER_SCAN = 256
# Each range predicate needs three comparisons.
SPANS_PER_SCAN = KEYS_PER_SCAN // 3
MOST_SCANS = 32


class Scan(NamedTuple):
    """The partitions to read for a subset of a batch's keys, with an optional key filter."""

    parts: set[int]
    condition: Column | None = None


class _Span(NamedTuple):
    key_hash: int
    part: int
    since: int
    until: int

    def condition(self) -> str:
        in_range = f"{KEY_ORDER} >= {self.since}L AND {KEY_ORDER} <= {self.until}L"
        return f"({KEY_HASH} = {self.key_hash}L AND {in_range})"


def writer_options() -> dict:
    """Return Parquet writer options for files that are sorted and filtered by ``KEY_HASH``."""
    return {
        # Zstandard is reinitialised for every page, which is costly for pages this small.
        "compression": "snappy",
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
        "parquet.block.row.count.limit": ROWS_PER_GROUP,
        # Parquet does not write Bloom filters for dictionary-encoded columns.
        f"parquet.enable.dictionary#{KEY_HASH}": False,
        f"parquet.bloom.filter.enabled#{KEY_HASH}": True,
        # Each filter is probed for thousands of keys, and one false positive forces a row group read.
        f"parquet.bloom.filter.fpp#{KEY_HASH}": 1e-6,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 8 * ROWS_PER_GROUP,
        f"parquet.bloom.filter.candidates.number#{KEY_HASH}": 7,
    }


def _key_hash_filter(hashes: Sequence[int]) -> Column:
    # IN filters rows and row groups. The equivalent equality predicates enable page skipping.
    in_set = F.expr(
        f"{KEY_HASH} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
    )
    if len(hashes) > KEYS_PER_SCAN:
        return in_set
    return in_set & F.expr(
        " OR ".join(f"{KEY_HASH} = {key_hash}L" for key_hash in hashes)
    )


def full_partition_scans(keys: DataFrame, partition: Column) -> list[Scan]:
    """Plan a single full scan of all partitions that contain the batch's keys."""
    return [Scan({value for (value,) in keys.select(partition).distinct().collect()})]


def _chunk(items: list, size: int) -> list[list]:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _key_scans(keys: list[tuple[int, int]]) -> list[Scan]:
    size = max(KEYS_PER_SCAN, math.ceil(len(keys) / MOST_SCANS))
    chunks = (zip(*chunk, strict=True) for chunk in _chunk(keys, size))
    return [
        Scan(set(partitions), _key_hash_filter(hashes)) for hashes, partitions in chunks
    ]


def _span_scans(spans: list[_Span]) -> list[Scan]:
    """Plan range scans, merging overlaps first as a key's ranges may be split across scans."""
    merged: list[_Span] = []
    for span in spans:
        if (
            merged
            and merged[-1].key_hash == span.key_hash
            and span.since <= merged[-1].until
        ):
            merged[-1] = merged[-1]._replace(until=max(merged[-1].until, span.until))
        else:
            merged.append(span)
    return [
        Scan(
            {span.part for span in chunk},
            F.expr(" OR ".join(map(_Span.condition, chunk))),
        )
        for chunk in _chunk(merged, SPANS_PER_SCAN)
    ]


def plan_scans(
    keys: DataFrame,
    key_hash: Column,
    partition: Column,
    n_table_rows: int,
    bound_columns: Sequence[str] = (),
) -> list[Scan]:
    """Split a batch's keys across a few scans, each reading only the partitions for its keys.

    The scan filters are mutually exclusive. Predicate pushdown is skipped when the batch has more
    keys than the table has pages, as it would prune almost nothing.

    Args:
        bound_columns: optional columns of ``keys`` with the inclusive ``KEY_ORDER`` bounds.
            If there are too many ranges to fit in the scans, all rows for their keys are read.
    """
    max_keys = min(MOST_KEYS, n_table_rows // ROWS_PER_PAGE)
    key_rows = (
        keys.select(key_hash, partition, *bound_columns).distinct().take(max_keys + 1)
        if max_keys
        else None
    )
    if key_rows is None or len(key_rows) > max_keys:
        return full_partition_scans(keys, partition)
    if bound_columns and len(key_rows) <= SPANS_PER_SCAN * MOST_SCANS:
        return _span_scans(sorted(map(_Span._make, key_rows)))
    return _key_scans(sorted({row[:2] for row in key_rows}))
