"""Weighted MinHash signatures for bags (multisets) of shingles (Ertl, "BagMinHash", KDD 2018).

Each unit of an element's weight drives a Poisson process whose points are assigned to random
signature slots, and each slot keeps its minimum point. Two bags match in a slot exactly when that
point comes from weight they share, which happens with probability equal to their weighted Jaccard
similarity. Weights are counts, so integer discretisation adds no bias.

The processes form a hierarchy: one process represents a whole interval of weight levels, and is
split in two only while its next point could still change the signature.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortline.llm import arrays
from cohortline.llm.arrays import GOLDEN_RATIO_64, mix64


class Bags(NamedTuple):
    """The sorted distinct shingles of each text and their counts, stored as ragged arrays."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build a bag of lower-cased word shingles for each text. Bags are never empty."""
        shingles = arrays.hash_shingles(*arrays.hash_words(texts), shingle_size)
        return cls(*arrays.unique_per_row(*shingles))

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return arrays.row_sums(self.weights, self.offsets)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand each bag into a set with one element per occurrence, preserving overlap sizes."""
        occurrence_idx = arrays.ranges(0, self.weights).view(np.uint64)
        elements = (
            np.repeat(self.shingles, self.weights) + occurrence_idx * GOLDEN_RATIO_64
        )
        return elements, arrays.counts_to_offsets(self.sizes())

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per bag. Equal bags have equal digests."""
        weights = self.weights.view(np.uint64)
        hash_variants = (self.shingles, mix64(self.shingles))
        sums = np.stack(
            [
                arrays.row_sums(hashes * weights, self.offsets)
                for hashes in hash_variants
            ],
            axis=1,
        )
        return arrays.from_byte_buffers(
            sums, 16 * np.arange(len(sums) + 1), pa.binary()
        )


class _Processes(NamedTuple):
    """A batch of Poisson processes, each covering the weight levels in ``(low, low + width]``."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    width: np.ndarray
    seed: np.ndarray
    point: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field[indices] for field in self))


def _sample_exponential(seeds: np.ndarray) -> np.ndarray:
    """Sample exponential waiting times with rate 1, using the high 40 bits of each seed."""
    return -np.log(((seeds >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)


def _sample_slots(seeds: np.ndarray, num_slots: int) -> np.ndarray:
    """Sample slot indices, using the low 24 bits of each seed."""
    return ((seeds.view(np.int64) & 0xFFFFFF) * num_slots) >> 24


def _init_root_processes(bags: Bags) -> _Processes:
    """Create a process for each interval (0, 1], (1, 2], (2, 4], (4, 8] ... that a weight reaches."""
    counts = np.frexp(bags.weights - 1)[1] + 1
    interval_idx = arrays.ranges(0, counts)
    low = (1 << interval_idx) >> 1
    width = np.maximum(low, 1)
    seed = mix64(
        np.repeat(bags.shingles, counts)
        + (interval_idx + 1).view(np.uint64) * GOLDEN_RATIO_64
    )
    bag, weight = (
        np.repeat(arr, counts)
        for arr in (arrays.offsets_to_row_indices(bags.offsets), bags.weights)
    )
    return _Processes(bag, weight, low, width, seed, _sample_exponential(seed) / width)


def _split_processes(parents: _Processes) -> _Processes:
    """Bisect each interval. One child inherits the current point; its sibling samples a later one."""
    half_width = parents.width >> 1
    random_bits, child_seed, sibling_seed = (
        mix64(parents.seed + np.uint64(n)) for n in (1, 2, 3)
    )
    shift = half_width * (random_bits.view(np.int64) & 1)
    next_point = parents.point + _sample_exponential(sibling_seed) / half_width
    children = parents._replace(
        low=parents.low + shift, width=half_width, seed=child_seed
    )
    siblings = children._replace(
        low=parents.low + half_width - shift, seed=sibling_seed, point=next_point
    )
    combined = _Processes(*map(np.concatenate, zip(children, siblings, strict=True)))
    return combined.where(combined.low < combined.weight)


def _run_leaf_processes(leaves: _Processes, signatures: np.ndarray) -> None:
    """Update ``signatures`` in place with the points of single-level processes.

    Points are sampled in batches of increasing size until no process can lower a slot's minimum.
    """
    num_slots = signatures.shape[1]
    bag = leaves.bag
    seeds = leaves.seed[None, :]
    points = leaves.point[None, :]
    while len(bag):
        flat_indices = bag * num_slots + _sample_slots(seeds, num_slots)
        np.minimum.at(
            signatures.reshape(-1), flat_indices.reshape(-1), points.reshape(-1)
        )
        active = np.flatnonzero(points[-1] < signatures.max(axis=1)[bag])
        steps = np.arange(1, len(points) * 5 // 4 + 2, dtype=np.uint64)[:, None]
        bag = bag[active]
        seeds = mix64(seeds[-1][active] + steps * GOLDEN_RATIO_64)
        points = points[-1][active] + _sample_exponential(seeds).cumsum(axis=0)


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute a BagMinHash signature of ``num_slots`` 32-bit values for each bag."""
    min_points = np.full((len(bags.offsets) - 1, num_slots), np.inf)
    processes = _init_root_processes(bags)
    while len(processes.bag):
        is_leaf = processes.width == 1
        _run_leaf_processes(processes.where(is_leaf), min_points)
        is_active = processes.point < min_points.max(axis=1)[processes.bag]
        processes = _split_processes(processes.where(~is_leaf & is_active))
    # Round to float32 to hide last-digit differences in ``log`` across CPUs.
    return min_points.astype(np.float32).view(np.uint32)


def compute_band_keys(bags: Bags, num_bands: int, slots_per_band: int) -> np.ndarray:
    """Compute ``num_bands`` signed 64-bit LSH keys per bag, each hashing one band of its signature."""
    num_slots = num_bands * slots_per_band
    indexed_slots = compute_signatures(bags, num_slots) + (
        np.arange(num_slots, dtype=np.uint64) << np.uint64(32)
    )
    return (
        mix64(indexed_slots)
        .reshape(-1, num_bands, slots_per_band)
        .sum(axis=2)
        .view(np.int64)
    )


def weighted_jaccard(left: Bags, right: Bags) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity (multiset intersection over union) row by row."""
    occurrences = (left.occurrences(), right.occurrences())
    sizes = left.sizes(), right.sizes()
    offsets = arrays.counts_to_offsets(sum(sizes))
    merged = np.empty(offsets[-1], np.uint64)
    merged[arrays.ranges(offsets[:-1], sizes[0])] = occurrences[0][0]
    merged[arrays.ranges(offsets[:-1] + sizes[0], sizes[1])] = occurrences[1][0]
    union_sizes = np.diff(arrays.unique_per_row(merged, offsets)[2])
    return (sum(sizes) - union_sizes) / union_sizes
