"""Vectorised NumPy and Arrow helpers for batches of text.

A ragged array is stored as a flat values array and an offsets array: the values of row ``i`` are
``values[offsets[i]:offsets[i + 1]]``.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd 64-bit integer nearest to 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    mask = np.zeros(256, bool)
    mask[list(byte_values)] = True
    return mask


WHITESPACE_MASK = build_byte_mask(string.whitespace.encode())
PUNCTUATION_MASK = build_byte_mask(string.punctuation.encode())


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row value counts to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), values[:0].sum().dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def unique_per_row(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each row's sorted distinct values, their counts and the new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values. Runs never span rows."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any span. Spans may overlap."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=size + 1) for bounds in (starts, ends)
    )
    return (start_counts - end_counts).cumsum()[:-1] > 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from ``data`` and its byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def slice_by_offsets(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        max_end = (
            np.searchsorted(offsets, offsets[start] + max_values, side="right") - 1
        )
        end = max(start + 1, int(max_end))
        yield slice(start, end)
        start = end


def batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` each. An oversized text gets its own slice."""
    return slice_by_offsets(to_byte_buffers(texts)[1], max_bytes)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_block(start: np.ndarray, end: np.ndarray, salt: np.ndarray) -> np.ndarray:
        block = block_view[start] & _LOW_BYTE_MASKS.take(end - start, mode="clip")
        return mix64(block + salt.view(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_block(starts, ends, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, extra_blocks)
    block_idx = ranges(1, extra_blocks)
    np.add.at(
        hashes,
        span_idx,
        hash_block(starts[span_idx] + 8 * block_idx, ends[span_idx], -block_idx),
    )
    return hashes


def hash_words(
    texts: pa.Array, separators: np.ndarray = WHITESPACE_MASK
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's lower-cased words, returning the hashes and their offsets."""
    data, offsets = to_byte_buffers(pc.utf8_lower(texts))
    starts, ends = find_runs(~separators[data], offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Hash each row's shingles of ``width`` consecutive words, returning the hashes and offsets.

    A row with fewer than ``width`` words, including an empty row, produces a single shingle.
    """
    sizes = np.diff(offsets)
    padded_offsets = counts_to_offsets(sizes + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[ranges(padded_offsets[:-1], sizes)] = word_hashes
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift - width]
    counts = np.maximum(sizes - width + 1, 1)
    return mix64(
        rolling_hashes[ranges(padded_offsets[:-1], counts)]
    ), counts_to_offsets(counts)
