"""The tokens of the language model, and the units by which its network knows them.

Tokens are the words between ASCII white space, with A-Z lower-cased, and then one end per text. A
token is known by a 64-bit key: a hash of the word, whose lowest bits depend only on its *spelling*,
that is its first two bytes and any closing punctuation. The most common words are units of their
own. All others share units by their spelling, which still tells much about language and syntax.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortline.llm import arrays

END_TOKEN = 0
NUM_SPELLING_BUCKETS = 1 << 12
# Additive smoothing, so that unseen words have a non-zero probability.
SMOOTHING = 0.1

_SLOT_BITS = 22


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return the flattened token keys with per-text offsets."""
    data, byte_offsets = arrays.to_byte_buffers(pc.ascii_lower(texts))
    starts, ends = arrays.find_runs(~arrays.WHITESPACE_MASK.take(data), byte_offsets)
    first, second, last = (
        data.take(idx) for idx in (starts, starts + (ends - starts > 1), ends - 1)
    )
    spelling = (
        first.astype(np.uint32) << 8 | second
    ) << 8 | last * arrays.PUNCTUATION_MASK.take(last)
    keys = arrays.hash_spans(data, starts, ends).view(np.int64) & -NUM_SPELLING_BUCKETS
    keys |= (
        spelling
        * np.uint32(arrays.GOLDEN_RATIO_64 >> 32)
        // ((1 << 32) // NUM_SPELLING_BUCKETS)
    )
    offsets = starts.searchsorted(byte_offsets)
    return np.insert(keys, offsets[1:], END_TOKEN), offsets + np.arange(len(offsets))


def unpack_units(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column produced by ``Lexicon.encode`` into units and offsets."""
    data, offsets = arrays.to_byte_buffers(encoded)
    return data.view("<u2"), offsets // 2


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens.view(np.uint64) >> (64 - _SLOT_BITS)).view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """Frequent tokens and their counts: the end token first, then words by descending count."""

    tokens: np.ndarray
    counts: np.ndarray
    units: int

    @classmethod
    def of(cls, tokens: np.ndarray, counts: np.ndarray, units: int) -> "Lexicon":
        """Build a lexicon. On a hash slot collision, all but the first token are treated as rare."""
        unique_indices = np.sort(np.unique(_slots(tokens), return_index=True)[1])
        return cls(tokens[unique_indices], counts[unique_indices], units)

    @property
    def own_units(self) -> int:
        """The number of leading tokens that have a dedicated unit."""
        return min(self.units // 2, len(self.tokens))

    @cached_property
    def _rank_in_slot(self) -> np.ndarray:
        table = np.zeros(1 << _SLOT_BITS, np.int32)
        table[_slots(self.tokens)] = np.arange(len(self.tokens))
        return table

    @cached_property
    def _log_counts(self) -> np.ndarray:
        return np.append(np.log10(self.counts + SMOOTHING), 0)

    def _shared_units(self) -> np.ndarray:
        return self.own_units + np.arange(NUM_SPELLING_BUCKETS) % (
            self.units - self.own_units
        )

    def unit_masses(
        self, total_counts: np.ndarray, distinct_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each unit's smoothed count from total and distinct counts per spelling bucket.

        Each shared unit reserves mass for one unseen word in addition to the observed ones.
        """
        dedicated_mass = self.counts[: self.own_units] + SMOOTHING
        is_observed = self.counts[: self.own_units] > 0
        assigned_mass = np.bincount(
            self.tokens[: self.own_units] % NUM_SPELLING_BUCKETS,
            dedicated_mass * is_observed,
            NUM_SPELLING_BUCKETS,
        )
        remaining_mass = np.maximum(
            total_counts + SMOOTHING * distinct_counts - assigned_mass, 0
        )
        shared_mass = (
            np.bincount(self._shared_units(), remaining_mass, self.units)[
                self.own_units :
            ]
            + SMOOTHING
        )
        return np.concatenate([dedicated_mass, shared_mass])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as its ``units``, frequent-token statistics and ``rare`` tokens."""
        tokens, offsets = tokens_of(texts)
        ranks = self._rank_in_slot.take(_slots(tokens)).astype(np.intp)
        rare_indices = np.flatnonzero(self.tokens.take(ranks) != tokens)
        ranks[rare_indices], rare_offsets = len(self.tokens), rare_indices.searchsorted(
            offsets
        )
        shared_units = self._shared_units().take(tokens & (NUM_SPELLING_BUCKETS - 1))
        units = np.where(ranks < self.own_units, ranks, shared_units).astype("<u2")
        return arrays.to_struct_array(
            units=arrays.from_byte_buffers(units, 2 * offsets, pa.binary()),
            n_tokens=np.diff(offsets),
            known=np.diff(offsets - rare_offsets) * self.counts.any(),
            log_counts=arrays.row_sums(self._log_counts.take(ranks), offsets),
            rare=arrays.to_list_array(tokens.take(rare_indices), rare_offsets),
        )
