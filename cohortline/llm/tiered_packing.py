"""Sequence packing with multiple window sizes (after Yao et al., "Hierarchical Balance Packing").

Attention costs more in long windows, which short documents do not need. Each document is therefore
assigned to the smallest *tier* (window size) that fits it, and gaps in long windows are filled from
smaller tiers. The sequences are then grouped into training steps that balance load across devices.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm import arrays
from cohortline.llm.corpus import select_keyed_texts
from cohortline.llm.tokenizing import ID_BYTES, Encoder
from cohortline.llm.workers import BATCH_BYTES, share, small_arrow_batches
from cohortline.operators.numbering import with_row_number
from cohortline.operators.rows import union_by_name
from cohortline.sources.storage import materialise

TIERS = (128, 512, 2048)

# A sequence id encodes the packing level, the partition or group within that level, and a counter.
_SHARD_BITS, _NUMBER_BITS = 24, 33


class Segment(NamedTuple):
    """A slice of ``length`` token ids at offset ``start`` in the text with index ``text``."""

    length: int
    text: int
    start: int


class _TierQueues:
    """Queues of unpacked segments, each assigned to the smallest tier that fits it.

    Segments of equal length are dequeued in FIFO order.
    """

    def __init__(self, tiers: Sequence[int]):
        self._tiers = tiers
        self._by_length: dict[int, deque[Segment]] = defaultdict(deque)
        self.lengths: dict[int, list[int]] = {tier: [] for tier in tiers}

    def tier_of(self, length: int) -> int:
        return self._tiers[bisect_left(self._tiers, length)]

    def add(self, segment: Segment) -> None:
        if not self._by_length[segment.length]:
            insort(self.lengths[self.tier_of(segment.length)], segment.length)
        self._by_length[segment.length].append(segment)

    def take(self, length: int) -> Segment:
        if len(self._by_length[length]) == 1:
            self.lengths[self.tier_of(length)].remove(length)
        return self._by_length[length].popleft()

    def fitting(self, tier: int, gap: int) -> int | None:
        """Return the tier's largest length that fills ``gap`` exactly, alone or with a second segment.

        Falls back to the largest length that fits, or None if none does.
        """
        lengths = self.lengths[tier][: bisect_right(self.lengths[tier], gap)]
        for length in reversed(lengths[bisect_left(lengths, gap / 2) :]):
            if length == gap or len(self._by_length.get(gap - length, ())) > (
                2 * length == gap
            ):
                return length
        return lengths[-1] if lengths else None

    def cut(self, gap: int) -> Segment:
        """Split the shortest segment to fill a gap that none fits, and requeue the remainder."""
        length, text_idx, start = self.take(
            min(lengths[0] for lengths in self.lengths.values() if lengths)
        )
        self.add(Segment(length - gap, text_idx, start + gap))
        return Segment(gap, text_idx, start)


def _fill_window(queues: _TierQueues, tiers: Sequence[int]) -> list[Segment]:
    """Pack one window of the largest tier, drawing from that tier first and then from smaller ones."""
    window = [queues.take(queues.lengths[tiers[-1]][-1])]
    gap = tiers[-1] - window[0].length
    for tier in reversed(tiers):
        while length := queues.fitting(tier, gap):
            window.append(queues.take(length))
            gap -= length
    return (
        [*window, queues.cut(gap)] if gap and any(queues.lengths.values()) else window
    )


def plan_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> list[tuple[int, list[Segment]]]:
    """Return the tier and segments of each window for the given text lengths, largest tier first.

    Every window except the last is exactly full. A text is split only if it exceeds the largest
    tier, or to fill a gap that no segment fits.
    """
    queues, plan = _TierQueues(tiers), []
    for text_idx, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            queues.add(Segment(min(length - start, tiers[-1]), text_idx, start))
    for tier_idx in reversed(range(len(tiers))):
        while queues.lengths[tiers[tier_idx]]:
            window = _fill_window(queues, tiers[: tier_idx + 1])
            plan.append(
                (queues.tier_of(sum(segment.length for segment in window)), window)
            )
    return plan


def _pack_pool(
    texts: pa.Table, tiers: Sequence[int], sequence_ids: Iterator[int]
) -> pa.Table:
    """Split and pack rows of ``doc_id``, ``start``, ``ids`` and ``doc_tokens`` into windows."""
    data, byte_offsets = arrays.to_byte_buffers(texts["ids"].combine_chunks())
    plan = plan_windows((np.diff(byte_offsets) // ID_BYTES).tolist(), tiers)
    lengths, text_idx, starts = np.array(
        [segment for _, window in plan for segment in window]
    ).T
    window_offsets = arrays.counts_to_offsets([len(window) for _, window in plan])
    window_idx = arrays.offsets_to_row_indices(window_offsets)
    token_offsets = arrays.counts_to_offsets(lengths)
    window_tiers = np.array([tier for tier, _ in plan])
    byte_starts = byte_offsets[text_idx] + ID_BYTES * starts
    ids = [
        data[start:end]
        for start, end in zip(
            byte_starts, byte_starts + ID_BYTES * lengths, strict=True
        )
    ]
    return pa.table(
        {
            "doc_id": texts["doc_id"].take(text_idx),
            "start": texts["start"].to_numpy()[text_idx] + starts,
            "length": lengths,
            "ids": arrays.from_byte_buffers(
                np.concatenate(ids), ID_BYTES * token_offsets, pa.binary()
            ),
            "doc_tokens": texts["doc_tokens"].take(text_idx),
            "sequence_id": np.fromiter(sequence_ids, np.int64, len(plan))[window_idx],
            "offset": token_offsets[:-1] - token_offsets[window_offsets[window_idx]],
            "tier": window_tiers[window_idx],
            "padding": (window_tiers - np.diff(token_offsets[window_offsets]))[
                window_idx
            ],
        }
    )


def _pack_stream(
    tables: Iterable[pa.Table], tiers: Sequence[int], pool_tokens: int, shard: int
) -> Iterator[pa.RecordBatch]:
    """Pack a stream one pool at a time, carrying each pool's underfull window over to the next."""
    sequence_ids = count(shard << _NUMBER_BITS)
    pool = []
    pooled_bytes = 0
    pieces_per_batch = max(1, BATCH_BYTES // tiers[-1])
    for table in tables:
        pool.append(table)
        pooled_bytes += table["ids"].nbytes
        if pooled_bytes >= ID_BYTES * pool_tokens:
            pieces = _pack_pool(pa.concat_tables(pool), tiers, sequence_ids)
            num_unpadded = np.count_nonzero(pieces["padding"].to_numpy() == 0)
            yield from pieces[:num_unpadded].to_batches(pieces_per_batch)
            pool = [pieces[num_unpadded:].select(table.column_names)]
            pooled_bytes = 0
    if any(map(len, pool)):
        yield from _pack_pool(pa.concat_tables(pool), tiers, sequence_ids).to_batches(
            pieces_per_batch
        )


def _repack_underfull_windows(
    underfull: DataFrame, num_groups: int, tiers: Sequence[int], level: int
) -> DataFrame:
    """Hash-partition underfull windows and repack each group, leaving at most one underfull per group."""

    def pack_group(pieces: pa.Table) -> pa.Table:
        shard = (level << _SHARD_BITS) + pieces["group"][0].as_py()
        sorted_pieces = pieces.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        return _pack_pool(sorted_pieces, tiers, count(shard << _NUMBER_BITS))

    bucketed = underfull.withColumn(
        "group", F.pmod(F.xxhash64("sequence_id"), num_groups)
    )
    return bucketed.groupBy("group").applyInArrow(pack_group, underfull.schema)


def pack_in_tiers(
    docs: DataFrame,
    encoder: Encoder,
    *,
    tiers: Sequence[int] = TIERS,
    end_id: int = 0,
    pool_tokens: int = 1 << 22,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise the documents, append ``end_id`` to each, and pack them into tiered windows.

    Each task packs its documents as it tokenises them, which avoids shuffling their token ids. A
    task leaves at most one underfull window. These are repacked, level by level, until at most one
    sequence in the whole corpus needs padding. Every token belongs to exactly one piece.

    A null or empty text yields only ``end_id``. Duplicate rows and rows with a null id are treated
    as ordinary documents, and texts of equal length are placed in read order. Texts are never
    truncated, and tokenising uses about 15 bytes of worker memory per byte of text.

    Args:
        tiers: the window sizes.
        pool_tokens: roughly how many tokens a task packs at a time. Larger pools mean fewer splits.

    Returns:
        One row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``,
        ``ids`` (little-endian uint32), ``doc_tokens``, ``sequence_id``, ``offset`` (contiguous
        from 0), and its sequence's ``tier`` and ``padding``.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1:
        raise ValueError("there must be a tier, and each must hold at least one id")
    shared_encoder = share(docs.sparkSession, encoder)

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for batch_slice in arrays.batch_slices(batch["text"], BATCH_BYTES):
                ids, offsets = shared_encoder.value.encode(batch["text"][batch_slice])
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                lengths = np.diff(offsets) + 1
                id_bytes = arrays.from_byte_buffers(
                    terminated_ids,
                    ID_BYTES * arrays.counts_to_offsets(lengths),
                    pa.binary(),
                )
                columns = [
                    batch["doc_id"][batch_slice],
                    np.zeros_like(lengths),
                    id_bytes,
                    lengths,
                ]
                yield pa.table(columns, names=["doc_id", "start", "ids", "doc_tokens"])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_stream(
            tokenise_batches(batches),
            tiers,
            pool_tokens,
            TaskContext.get().partitionId(),
        )

    texts = select_keyed_texts(docs, id_col, text_col).select("doc_id", "text")
    schema = f"""doc_id {dict(texts.dtypes)["doc_id"]}, start long, length long, ids binary,
        doc_tokens long, sequence_id long, offset long, tier long, padding long"""
    is_full = F.col("padding") == 0
    windows_per_pool = max(2, pool_tokens // tiers[-1])
    # Materialise each level so that a retried task cannot place its pieces differently.
    with small_arrow_batches(docs.sparkSession):
        completed_levels, current_level = [], materialise(
            texts.mapInArrow(pack_partition, schema), compression="zstd"
        )
    while (
        num_underfull := current_level.where(~is_full & (F.col("offset") == 0)).count()
    ) > 1:
        completed_levels.append(current_level.where(is_full))
        num_groups = math.ceil(num_underfull / windows_per_pool)
        current_level = materialise(
            _repack_underfull_windows(
                current_level.where(~is_full), num_groups, tiers, len(completed_levels)
            )
        )
    return union_by_name([*completed_levels, current_level])


def _choose_permutation_stride(num_steps: int) -> int:
    """Return a stride coprime to ``num_steps`` that maps consecutive step indices far apart."""
    return next(
        n for n in count(round(0.618 * num_steps) or 1) if math.gcd(n, num_steps) == 1
    )


def balance_steps(
    pieces: DataFrame, *, devices: int = 8, device_tokens: int = 2048
) -> DataFrame:
    """Group packed sequences into training steps that balance load across devices.

    A step contains sequences from one tier. Each device gets as many as fit in ``device_tokens``,
    with a minimum of one. Attention does not cross pieces, so a sequence's cost is the sum of its
    squared piece lengths. Sequences are ranked by cost, with ties broken by sequence id, and
    consecutive ones share a step and are assigned to devices in snake order. Only the cheapest step
    of a tier can be incomplete. Steps are numbered contiguously from 0, in an order that
    interleaves tiers and costs.

    Returns:
        One row per sequence with ``sequence_id``, ``attention`` (its cost), ``step`` and ``device``.
    """
    attention_cost = F.sum(F.col("length") * F.col("length")).alias("attention")
    sequences = materialise(pieces.groupBy("tier", "sequence_id").agg(attention_cost))
    num_steps, first_step = 0, F.lit(0)
    for tier, num_sequences in sorted(sequences.groupBy("tier").count().collect()):
        first_step = F.when(F.col("tier") == tier, num_steps).otherwise(first_step)
        num_steps += math.ceil(
            num_sequences / (devices * max(1, device_tokens // tier))
        )

    sort_key = F.struct(-F.col("attention"), "sequence_id")
    ranked = with_row_number(
        sequences.withColumn("cost", sort_key), "tier", "cost", "rank"
    )
    sequences_per_step = devices * F.greatest(
        F.floor(device_tokens / F.col("tier")), F.lit(1)
    )
    position = F.col("rank") - 1
    sequential_step = (first_step + F.floor(position / sequences_per_step)).cast(
        "decimal(19)"
    )
    snake_position = position % sequences_per_step % (2 * devices)
    return ranked.select(
        "sequence_id",
        "attention",
        (sequential_step * _choose_permutation_stride(num_steps) % max(num_steps, 1))
        .cast("long")
        .alias("step"),
        F.least(snake_position, 2 * devices - 1 - snake_position)
        .cast("int")
        .alias("device"),
    )


def assemble_steps(
    pieces: DataFrame, schedule: DataFrame, *, pad_id: int = 0
) -> DataFrame:
    """Assemble packed pieces into one input row per step and device of a ``balance_steps`` schedule.

    A device's sequences are padded to their tier and concatenated in id order, so a row is no
    longer than ``device_tokens`` or the largest tier. A device that is idle in a step has no row.

    Returns:
        ``step``, ``device``, ``tier``, ``ids`` (little-endian uint32) and ``segments`` for building
        the attention mask: each piece's ``doc_id`` and its ``start`` and ``length`` within ``ids``.
        Padding is not part of any segment.
    """

    def collect_sorted(*fields: Column | str) -> Column:
        return F.array_sort(F.collect_list(F.struct(*fields))).alias("parts")

    def shift_segments(sequence_segments: Column, sequence_idx: Column) -> Column:
        shift = sequence_idx * F.col("tier")
        return F.transform(
            sequence_segments,
            lambda piece: piece.withField("start", piece["start"] + shift),
        )

    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    pad_hex = F.lit(pad_id.to_bytes(ID_BYTES, "little").hex())
    padded_ids = F.concat(ids, F.unhex(F.repeat(pad_hex, F.col("padding").cast("int"))))
    segment = F.struct("doc_id", F.col("offset").alias("start"), "length").alias(
        "segment"
    )
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(
            collect_sorted("offset", "ids", segment),
            *(F.max(name).alias(name) for name in ("tier", "padding")),
        )
        .select(
            "sequence_id",
            "tier",
            padded_ids.alias("ids"),
            F.col("parts.segment").alias("own"),
        )
    )
    segments = F.flatten(F.transform("parts.own", shift_segments))
    return (
        sequences.join(schedule.select("sequence_id", "step", "device"), "sequence_id")
        .groupBy("step", "device", "tier")
        .agg(collect_sorted("sequence_id", "ids", "own"))
        .select("step", "device", "tier", ids.alias("ids"), segments.alias("segments"))
    )
