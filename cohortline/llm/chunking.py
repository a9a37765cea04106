"""Content-defined chunking of text, with boundaries at local maxima of a gear rolling hash.

In every window of ``longest`` consecutive words, the word with the highest hash starts a chunk.
Boundaries depend only on nearby words, so a passage is chunked the same way wherever it appears,
and an insertion affects only adjacent chunks. No chunk exceeds ``longest`` words, so any passage of
about twice that many words contains a complete chunk, regardless of word length. Whitespace only
delimits words, so rewrapping lines does not prevent a match.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from cohortline.llm import arrays

# A gear hash shifts by one bit per byte, so a 16-bit hash depends on the last 16 bytes.
HASH_WINDOW_BYTES = 16
GEAR_TABLE = arrays.mix64(
    np.arange(1, 257, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
).astype(np.uint16)
# Approximate number of characters treated as one word in text without spaces.
PIECE_CHARACTERS = 8

# Maximum number of preceding words that can contribute bytes to a word's hash.
_CONTEXT_WORDS = 2
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(arrays.GOLDEN_RATIO_64), -1, 1 << 64))


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, using recursive doubling."""
    hashes = GEAR_TABLE[data]
    covered = 1
    while covered < HASH_WINDOW_BYTES:
        hashes[covered:] += hashes[:-covered] << np.uint16(covered)
        covered *= 2
    return hashes


def _sliding_window_max(values: np.ndarray, width: int) -> np.ndarray:
    """Return the maximum of each full window of ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.maximum(values[:-step], values[step:])
        covered += step
    return values


def _find_unspaced_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, limit: int
) -> np.ndarray:
    """Return hash-based split points for spans with more than ``limit`` non-ASCII bytes."""
    boundaries = [np.empty(0, np.int64)]
    is_long = ends - starts > limit
    for start, end in zip(starts[is_long], ends[is_long], strict=True):
        span = data[start:end]
        if np.count_nonzero(span >= 0x80) > limit:
            is_candidate = (
                compute_gear_hashes(span[:-1])
                < (1 << HASH_WINDOW_BYTES) // PIECE_CHARACTERS
            )
            boundaries.append(
                start + 1 + np.flatnonzero(is_candidate & (span[1:] & 0xC0 != 0x80))
            )
    return np.concatenate(boundaries)


class Chunks:
    """Chunks of a batch of texts. Every passage of ``min_words`` words contains a complete chunk.

    Word indices are global to the batch. A text without words has no chunks.

    Attributes:
        cuts: the index of each chunk's first word, followed by the total word count.
        offsets: the offsets of each text's chunks.
    """

    def __init__(self, texts: pa.Array, min_words: int, unspaced_bytes: int):
        self._min_words = min_words
        self._context = min(_CONTEXT_WORDS, max(min_words - 2, 0))
        self.longest = max((min_words - self._context) // 2, 1)
        data, self._byte_offsets = arrays.to_byte_buffers(texts)
        is_word_byte = ~arrays.WHITESPACE_MASK[data]
        starts, ends = arrays.find_runs(is_word_byte, self._byte_offsets)
        if len(splits := _find_unspaced_boundaries(data, starts, ends, unspaced_bytes)):
            starts, ends = (
                np.sort(np.append(bounds, splits)) for bounds in (starts, ends)
            )
        self._data = data
        self._starts = starts
        self._ends = ends
        self._text_words = starts.searchsorted(self._byte_offsets)
        self._ink_before = arrays.counts_to_offsets(ends - starts)
        self.cuts = self._highest_words(data[is_word_byte])
        self.offsets = self.cuts.searchsorted(self._text_words)

    def _highest_words(self, word_bytes: np.ndarray) -> np.ndarray:
        """Return chunk boundaries: text starts and the max-hash word per ``longest``-word window."""
        word_indices = np.arange(len(self._starts))
        word_counts = np.diff(self._text_words)
        rolling_hashes = np.append(np.uint16(0), compute_gear_hashes(word_bytes))[
            self._ink_before
        ]
        # Subtract the hash contribution of words outside the context or from another text.
        context_starts = np.maximum(
            word_indices - self._context, np.repeat(self._text_words[:-1], word_counts)
        )
        shift = np.minimum(
            self._ink_before[1:] - self._ink_before[context_starts], HASH_WINDOW_BYTES
        )
        word_hashes = (
            rolling_hashes[1:] - (rolling_hashes[context_starts] << shift)
        ) % (1 << HASH_WINDOW_BYTES)
        window_maxima = _sliding_window_max(
            word_hashes << 32 | word_indices, self.longest
        )
        valid_windows = arrays.ranges(
            self._text_words[:-1], np.maximum(word_counts - self.longest + 1, 0)
        )
        is_boundary = np.zeros(len(word_indices) + 1, bool)
        is_boundary[window_maxima[valid_windows].astype(np.uint32)] = is_boundary[
            self._text_words
        ] = True
        return np.flatnonzero(is_boundary)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial prefix hashes over the words, and the modular inverse of each power."""
        hashes = arrays.hash_spans(self._data, self._starts, self._ends)
        hashes *= np.full(len(hashes), arrays.GOLDEN_RATIO_64).cumprod()
        inverses = np.full(len(hashes), _GOLDEN_RATIO_64_INVERSE).cumprod()
        return np.append(np.uint64(0), hashes.cumsum()), inverses

    def digests_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each word range ``[start, end)``."""
        prefix_sums, inverses = self._polynomial
        return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]

    def sizes_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the number of non-whitespace bytes in each word range ``[start, end)``."""
        return self._ink_before[ends] - self._ink_before[starts]

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's hash and a context hash of its two neighbouring chunks."""
        chunk_hashes = self.digests_of(self.cuts[:-1], self.cuts[1:])
        prev_hashes = np.append(np.uint64(0), chunk_hashes)
        next_hashes = np.append(chunk_hashes, np.uint64(0))
        prev_hashes[self.offsets] = next_hashes[self.offsets] = 0
        return chunk_hashes, arrays.mix64(
            arrays.mix64(prev_hashes[:-1]) + next_hashes[1:]
        )

    def _reach(self, run_starts: np.ndarray, run_ends: np.ndarray) -> np.ndarray:
        """Return the word bounds of any shared passage containing each run of shared chunks.

        A passage extending ``longest`` words past its run would contain another complete chunk.
        """
        text_indices = self.offsets.searchsorted(run_starts, side="right") - 1
        bounds = [
            self.cuts[run_starts] - self.longest - self._context + 1,
            self.cuts[run_ends] + self.longest,
        ]
        return np.clip(
            bounds, self._text_words[text_indices], self._text_words[text_indices + 1]
        )

    def windows_over(
        self, is_selected: np.ndarray, is_shared: np.ndarray
    ) -> np.ndarray:
        """Return the start indices of candidate windows of ``min_words`` words.

        A candidate overlaps a selected shared chunk and could be shared in its entirety.
        """
        run_starts, run_ends = arrays.find_runs(is_shared, self.offsets)
        chunks = np.flatnonzero(is_selected)
        low, high = self._reach(run_starts, run_ends)[
            :, run_starts.searchsorted(chunks, side="right") - 1
        ]
        starts = np.maximum(self.cuts[chunks] - self._min_words + 1, low)
        ends = np.minimum(self.cuts[chunks + 1], high - self._min_words + 1)
        is_valid = starts < ends
        return np.flatnonzero(
            arrays.spans_to_mask(starts[is_valid], ends[is_valid], len(self._starts))
        )

    def spans(
        self, starts: np.ndarray, ends: np.ndarray, **fields: np.ndarray
    ) -> pa.ListArray:
        """Convert sorted word ranges to ``start`` and ``end`` byte offsets, grouped by text.

        Each word includes its trailing whitespace; a text's first word also includes leading
        whitespace.
        """
        text_indices = self._text_words.searchsorted(starts, side="right") - 1
        text_starts = self._byte_offsets[text_indices]
        text_ends = self._byte_offsets[text_indices + 1]
        word_offsets = np.append(self._starts, len(self._data))
        spans = arrays.to_struct_array(
            start=np.where(
                starts == self._text_words[text_indices],
                0,
                word_offsets[starts] - text_starts,
            ),
            end=np.minimum(word_offsets[ends], text_ends) - text_starts,
            **fields,
        )
        return arrays.to_list_array(spans, starts.searchsorted(self._text_words))
