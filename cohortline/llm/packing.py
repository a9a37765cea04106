"""Packing of tokenised documents into training sequences by hierarchical best-fit bin packing."""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm.arrays import (
    batch_slices,
    from_byte_buffers,
    counts_to_offsets,
    ranges,
)
from cohortline.llm.corpus import select_keyed_texts
from cohortline.llm.tokenizing import ID_BYTES, Encoder
from cohortline.llm.workers import (
    BATCH_BYTES,
    share,
    small_arrow_batches,
    distribute_package,
)
from cohortline.sources.storage import ScratchScope, materialise


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // capacity)
    doc_index = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_index = ranges(0, piece_counts)
    lengths = np.minimum(sizes[doc_index] - piece_index * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": lengths,
            "ids": from_byte_buffers(
                token_ids, ID_BYTES * counts_to_offsets(lengths), pa.binary()
            ),
        }
    )


def split_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    A null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with a
    null id are treated as ordinary documents. Texts are never truncated, and tokenising uses about
    15 bytes of worker memory per input byte.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (the piece's token offset in the document),
        ``length`` and ``ids``, as little-endian unsigned 32-bit integers.
    """
    shared_encoder = share(docs.sparkSession, encoder)

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(batch["text"], BATCH_BYTES):
                token_ids, offsets = shared_encoder.value.encode(batch["text"][chunk])
                terminated_ids = np.insert(token_ids, offsets[1:], end_id)
                yield _build_piece_batch(
                    batch["doc_id"][chunk],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = select_keyed_texts(docs, id_col, text_col).select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenise_and_split, schema)


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in order, in the fullest bin that fits it. Ties go to the last used bin.

    Returns:
        For each item, its bin id (the index of the bin's first item) and its offset in the bin.
    """
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bins, offsets = [], []
    for item, size in enumerate(sizes):
        best_fit = bisect_left(free_sizes, size)
        if best_fit == len(free_sizes):
            bin_id, free_size = item, capacity
        else:
            free_size = free_sizes[best_fit]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if remaining := free_size - size:
            if not bins_by_free_size[remaining]:
                insort(free_sizes, remaining)
            bins_by_free_size[remaining].append(bin_id)
    return bins, offsets


def _pack_groups(items: DataFrame, capacity: int, full: float) -> DataFrame:
    """Pack each group's items by best-fit decreasing. A bin's id is the id of its first item.

    On that item's row, ``open_size`` is the bin's size if the bin is underfull.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        sizes = group["size"].to_numpy()
        bins, offsets = pack_best_fit(sizes.tolist(), capacity)
        bin_sizes = np.bincount(bins, sizes, len(sizes)).astype(np.int64)
        is_closed = (bin_sizes == 0) | (bin_sizes >= full * capacity)
        return pa.table(
            {
                "group": group["group"],
                "item": group["item"],
                "bin": group["item"].take(bins),
                "offset": offsets,
                "open_size": pa.array(bin_sizes, mask=is_closed),
            }
        )

    schema = "group long, item long, bin long, offset long, open_size long"
    return items.groupBy("group").applyInArrow(pack_group, schema)


def _select_mergeable_bins(level: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return a level's underfull bins as items, and their count, excluding any too large to merge."""
    open_bins = level.where(F.isnotnull("open_size")).selectExpr(
        "item", "open_size AS size"
    )
    # Safe to collect: the number of distinct sizes is bounded by the capacity.
    counts_by_size = dict(open_bins.groupBy("size").count().collect())
    max_size = capacity - min(counts_by_size, default=0)
    num_mergeable = sum(
        count for size, count in counts_by_size.items() if size <= max_size
    )
    return open_bins.where(F.col("size") <= max_size), num_mergeable


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve the final sequence id and offset of each lowest-level item through its parent bins."""
    placements = levels[-1]
    for level in reversed(levels[:-1]):
        parents = placements.selectExpr(
            "item AS bin", "bin AS outer_bin", "offset AS outer_offset"
        )
        placements = level.join(parents, "bin", "left").select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.zeroifnull("outer_offset")).alias("offset"),
        )
    return placements.select("item", F.col("bin").alias("sequence_id"), "offset")


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    full: float = 0.995,
    group_size: int = 32_768,
    fan_in: int = 16,
) -> DataFrame:
    """Bin-pack the pieces into sequences of at most ``capacity`` tokens.

    Pieces are hash-partitioned into groups, which are packed by best fit. Nearly full bins are
    final. The others become the items of the next level, which has ``fan_in`` times fewer groups,
    or more if needed to respect ``group_size``. An underfull bin is final only once no open bin
    fits into it, so no two underfull sequences in the result could be merged.

    Every row is placed once, including duplicates. Within a group, pieces of equal length are
    placed in input order. Only sizes, not payloads, are shuffled between levels.

    Args:
        pieces: rows with a ``length`` from 1 to ``capacity``; any other length is an error.
        full: the fraction of ``capacity`` at which a bin counts as nearly full.
        group_size: the approximate number of items that one task packs at a time.

    Returns:
        The input rows with ``sequence_id`` and ``offset``, replacing any columns of those names.
        Pieces within a sequence are contiguous, starting at offset 0.
    """
    if min(fan_in, group_size) < 2:
        raise ValueError("fan_in and group_size must be at least 2")
    distribute_package(pieces.sparkSession)
    length = F.col("length").cast("long")
    length_error = F.raise_error(F.lit(f"every length must be from 1 to {capacity}"))
    # Materialise the item ids so that a task retry cannot assign them differently.
    with small_arrow_batches(pieces.sparkSession):
        indexed = materialise(
            pieces.drop("sequence_id", "offset").select(
                F.monotonically_increasing_id().alias("item"),
                F.when(length.between(1, capacity), length)
                .otherwise(length_error)
                .alias("size"),
                F.struct("*").alias("row"),
            )
        )
    items = indexed.select("item", "size")
    num_items = indexed.count()
    num_groups = 1
    levels = []
    with ScratchScope() as scratch:
        while num_items > 1 or not levels:
            num_groups = max(
                math.ceil(num_groups / fan_in), math.ceil(num_items / group_size)
            )
            item_hash = F.xxhash64("item", F.lit(len(levels)))
            grouped_items = items.withColumn("group", F.pmod(item_hash, num_groups))
            levels.append(scratch.store(_pack_groups(grouped_items, capacity, full)))
            items, num_items = _select_mergeable_bins(levels[-1], capacity)
        placements = materialise(_resolve_placements(levels))
    return indexed.join(placements, "item").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids`` and piece start ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )
