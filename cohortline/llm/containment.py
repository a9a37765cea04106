"""A MinHash index that finds short items inside long texts (after Zhu et al., "LSH Ensemble").

MinHash estimates Jaccard similarity, which says little about containment unless both set sizes are
known. Items are therefore partitioned by size in powers of two. For the partition with sizes up to
``u``, a text is scanned in windows of ``2u`` shingles with stride ``u``. A quoted item falls
entirely within one window, so its containment gives a lower bound on the Jaccard similarity, which
determines how many signature slots must match.

Signatures work poorly in two cases. An item with only a few shingles is smaller than its signature.
Items with common wording have the same MinHash values, so a text with that wording would make all
of them candidates. Both cases use prefix filtering instead: each item's sketch holds its rarest
shingles, enough of them that a text containing none cannot reach the threshold.
"""

import math
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from cohortline.llm import arrays

# Acceptable probability that a contiguous quote exactly at the threshold matches too few slots.
FALSE_NEGATIVE_RATE = 1e-4
# Items are treated as having common wording if more than this many share a MinHash value in a slot.
MAX_ITEMS_PER_KEY = 8

_SMALL_ITEM_SHINGLES = 8
_WINDOW_BATCH_SIZE = 4096
_SHINGLE_BATCH_SIZE = 1 << 20
_SEPARATORS = arrays.WHITESPACE_MASK | arrays.PUNCTUATION_MASK
_PREFILTER_BITS = 24

Candidates = Iterator[tuple[int, np.ndarray]]


def _generate_permutations(n_slots: int) -> np.ndarray:
    """Return an odd multiplier and an offset per slot, defining a permutation of 32-bit integers."""
    coefficients = arrays.mix64(
        np.arange(1, 2 * n_slots + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
    )
    return (coefficients.astype(np.uint32) | 1).reshape(n_slots, 2)


def _min_matching_slots(similarity: np.ndarray, n_slots: int) -> np.ndarray:
    """Return how many slots must match: the binomial quantile at ``FALSE_NEGATIVE_RATE``."""
    k, p = np.arange(n_slots + 1), similarity[:, None]
    log_comb = np.array([math.log(math.comb(n_slots, n)) for n in range(n_slots + 1)])
    pmf = np.exp(log_comb + k * np.log(p) + (n_slots - k) * np.log1p(-p))
    return np.maximum((pmf.cumsum(axis=1) <= FALSE_NEGATIVE_RATE).sum(axis=1), 1)


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the frequency of each element's value in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _group_by_text(text_indices: np.ndarray, values: np.ndarray) -> Candidates:
    """Yield each text index with its distinct values."""
    order = np.argsort(text_indices, kind="stable")
    for start, end in pairwise(
        np.flatnonzero(np.diff(text_indices[order], prepend=-1, append=-1))
    ):
        yield text_indices[order[start]], np.unique(values[order[start:end]])


class _InvertedIndex:
    """Maps hashed keys to items. A bitmap prefilter rejects most absent keys without a search."""

    def __init__(self, keys: np.ndarray, items: np.ndarray):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.owners = items[order].astype(np.int32)
        self.sieve = np.zeros(
            1 << min(len(keys).bit_length() + 6, _PREFILTER_BITS), bool
        )
        self.sieve[self._cells(keys)] = True

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.uint32, copy=False) & np.uint32(len(self.sieve) - 1)

    def sift(self, keys: np.ndarray) -> np.ndarray:
        """Return the positions of keys that may be in the index, based on their low bits."""
        return np.flatnonzero(self.sieve.take(self._cells(keys)))

    def owners_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated posting lists for the keys, and the length of each list."""
        starts = self.keys.searchsorted(keys)
        counts = self.keys.searchsorted(keys, side="right") - starts
        return self.owners[arrays.ranges(starts, counts)], counts


class _SizePartition:
    """MinHash signatures of similarly sized items, indexed by slot."""

    def __init__(
        self, items: np.ndarray, signatures: np.ndarray, min_similarity: np.ndarray
    ):
        n_slots = signatures.shape[1]
        keys = (np.arange(n_slots) << 32 | signatures).reshape(-1)
        self.items = items
        self.postings = _InvertedIndex(keys, np.arange(len(keys)) // n_slots)
        self.needed = _min_matching_slots(min_similarity, n_slots)

    def search(self, windows: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Return a row of text indices and a row of items for windows matching in enough slots."""
        window_idx, slot_idx = np.divmod(self.postings.sift(windows), windows.shape[1])
        hits, hit_counts = self.postings.owners_of(
            slot_idx << 32 | windows[window_idx, slot_idx]
        )
        pairs, match_counts = np.unique_counts(
            np.repeat(window_idx, hit_counts) * len(self.items) + hits
        )
        window_idx, item_idx = np.divmod(pairs, len(self.items))
        is_candidate = match_counts >= self.needed[item_idx]
        return np.stack(
            [texts[window_idx[is_candidate]], self.items[item_idx[is_candidate]]]
        )


class _LshEnsemble:
    """An index for one shingle width. Each item is in a size partition or the sketch index."""

    def __init__(self, texts: pa.Array, threshold: float, width: int):
        self.threshold, self.width = threshold, width
        shingles = arrays.hash_shingles(*arrays.hash_words(texts, _SEPARATORS), width)
        self.shingles, _, self.offsets = arrays.unique_per_row(*shingles)
        self.sizes = np.diff(self.offsets)

        # Items exceed half their partition's size limit, which gives this similarity lower bound.
        min_similarity = threshold / (5 - threshold)
        n_slots = math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-min_similarity))
        self.permutations = _generate_permutations(n_slots)
        shingles32 = self.shingles.astype(np.uint32)
        starts = self.offsets[:-1]
        minhashes = [
            np.minimum.reduceat(shingles32 * a + b, starts)
            for a, b in self.permutations
        ]
        has_hot_key = np.any(
            [_count_occurrences(slot) > MAX_ITEMS_PER_KEY for slot in minhashes], axis=0
        )
        is_sketched = has_hot_key | (self.sizes <= _SMALL_ITEM_SHINGLES)
        self.sketches = self._sketches_of(np.flatnonzero(is_sketched))

        signatures = np.stack(minhashes, axis=1)
        strides = np.where(is_sketched, 0, 1 << np.frexp(self.sizes - 1)[1])
        self.partitions = {}
        for stride in np.unique(strides[strides > 0]).tolist():
            items = np.flatnonzero(strides == stride)
            overlap = threshold * self.sizes[items]
            similarity = overlap / (2 * stride + self.sizes[items] - overlap)
            self.partitions[stride] = _SizePartition(
                items, signatures[items], similarity
            )

    def _sketches_of(self, items: np.ndarray) -> _InvertedIndex:
        """Build the prefix-filter index, ordering each item's shingles by frequency, then hash.

        Each prefix has one more shingle than a matching text is allowed to be missing.
        """
        rarest_first = np.lexsort(
            (
                _count_occurrences(self.shingles),
                arrays.offsets_to_row_indices(self.offsets),
            )
        )
        sizes = self.sizes[items]
        min_overlap = (self.threshold * sizes).astype(np.int64)
        min_overlap += min_overlap / sizes < self.threshold
        prefix_lengths = sizes - min_overlap + 1
        prefix_indices = rarest_first[
            arrays.ranges(self.offsets[items], prefix_lengths)
        ]
        return _InvertedIndex(
            self.shingles[prefix_indices], np.repeat(items, prefix_lengths)
        )

    def _sketch_candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Candidates:
        """Yield prefix-filter candidates.

        Shingles are deduplicated per text, so a text's hits cannot exceed the sketch index size.
        """
        positions = self.sketches.sift(shingles)
        for text_idx, keys in _group_by_text(
            offsets.searchsorted(positions, "right") - 1, shingles[positions]
        ):
            yield text_idx, np.unique(self.sketches.owners_of(keys)[0])

    def _signature_candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Candidates:
        """Yield MinHash candidates, reusing each level's windows as the next level's blocks."""
        if not self.partitions:
            return
        stride, candidates = min(self.partitions), []
        block_counts = -(-np.diff(offsets) // stride)
        text_idx = np.repeat(np.arange(len(block_counts)), block_counts)
        block_idx = arrays.ranges(0, block_counts)
        positions = offsets[text_idx] + block_idx * stride + np.arange(stride)[:, None]
        block_shingles = shingles.astype(np.uint32)[
            np.minimum(positions, offsets[text_idx + 1] - 1)
        ]
        blocks = np.stack(
            [(block_shingles * a + b).min(axis=0) for a, b in self.permutations], axis=1
        )
        while stride <= max(self.partitions):
            next_block = np.arange(len(text_idx)) + np.append(
                text_idx[1:] == text_idx[:-1], False
            )
            windows = np.minimum(blocks, blocks[next_block])
            if partition := self.partitions.get(stride):
                for start in range(0, len(text_idx), _WINDOW_BATCH_SIZE):
                    batch = slice(start, start + _WINDOW_BATCH_SIZE)
                    candidates.append(partition.search(windows[batch], text_idx[batch]))
            is_even = block_idx % 2 == 0
            blocks = windows[is_even]
            text_idx = text_idx[is_even]
            block_idx = block_idx[is_even] // 2
            stride = 2 * stride
        yield from _group_by_text(*np.concatenate(candidates, axis=1))

    def _containments(self, text_shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
        sorted_shingles = np.sort(text_shingles)
        sizes = self.sizes[items]
        overlap = np.zeros(len(items))
        for batch in arrays.slice_by_offsets(
            arrays.counts_to_offsets(sizes), _SHINGLE_BATCH_SIZE
        ):
            item_shingles = self.shingles[
                arrays.ranges(self.offsets[items[batch]], sizes[batch])
            ]
            is_present = (
                sorted_shingles.take(
                    sorted_shingles.searchsorted(item_shingles), mode="clip"
                )
                == item_shingles
            )
            overlap[batch] = arrays.row_sums(
                is_present, arrays.counts_to_offsets(sizes[batch])
            )
        return overlap / sizes

    def matches(self, words: np.ndarray, word_offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, matched items, exact containments). A text may appear twice."""
        shingles, offsets = arrays.hash_shingles(words, word_offsets, self.width)
        searches = self._signature_candidates, self._sketch_candidates
        for text_idx, items in chain.from_iterable(
            search(shingles, offsets) for search in searches
        ):
            scores = self._containments(
                shingles[offsets[text_idx] : offsets[text_idx + 1]], items
            )
            if (is_match := scores >= self.threshold).any():
                yield text_idx, items[is_match], scores[is_match]


class ContainmentIndex:
    """Finds items for which a text contains at least ``threshold`` of their distinct shingles.

    An item with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, threshold: float, shingle_words: int
    ):
        widths = np.minimum(
            np.diff(arrays.hash_words(texts, _SEPARATORS)[1]), shingle_words
        )
        self._item_ids, self._ensembles = item_ids, []
        for width in np.unique(widths[widths > 0]).tolist():
            items = np.flatnonzero(widths == width)
            self._ensembles.append(
                (items, _LshEnsemble(texts.take(items), threshold, width))
            )

    def _matches(self, texts: pa.Array) -> Iterator[tuple]:
        words = arrays.hash_words(texts, _SEPARATORS)
        for items, ensemble in self._ensembles:
            for text_idx, local_indices, scores in ensemble.matches(*words):
                yield text_idx, items[local_indices], scores

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the ``item_id`` and exact ``containment`` of every item found in each text."""
        counts = np.zeros(len(texts), np.int64)
        items = [np.empty(0, np.int64)]
        scores = [[]]
        for text_idx, text_items, text_scores in sorted(
            self._matches(texts), key=lambda match: match[0]
        ):
            counts[text_idx] += len(text_items)
            items.append(text_items)
            scores.append(text_scores)
        item_ids = self._item_ids.take(np.concatenate(items))
        matches = arrays.to_struct_array(
            item_id=item_ids, containment=np.concatenate(scores)
        )
        return arrays.to_list_array(matches, arrays.counts_to_offsets(counts))

    def tally(self, texts: pa.Array) -> pa.StructArray:
        """Return ``n_items`` and the maximum ``containment`` per text (0 if nothing matches)."""
        counts = np.zeros(len(texts), np.int64)
        max_scores = np.zeros(len(texts))
        for text_idx, items, scores in self._matches(texts):
            counts[text_idx] += len(items)
            max_scores[text_idx] = scores.max(initial=max_scores[text_idx])
        return arrays.to_struct_array(n_items=counts, containment=max_scores)
