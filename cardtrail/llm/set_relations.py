"""Per-tile Jaccard similarity join that uses set relations to skip work (Wang, Qin, Lin, Zhang, Chang, 2017).

A set is represented by its size and its tokens in ascending order, rarest first. Tokens unique to one set are omitted
from the list, but count towards the size and are ordered before all other tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from cardtrail.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
)

# Maximum number of bits processed per chunk when counting overlaps.
_BITS_PER_CHUNK = 2**22


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity for a match, stored as a fraction so that all bounds are exact."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        """Create a threshold from a similarity, rounded to six decimal places."""
        fraction = Fraction(round(similarity * 10**6), 10**6)
        if not 0 < fraction <= 1:
            raise ValueError(
                f"the similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(fraction.numerator, fraction.denominator)

    def is_met(
        self, overlaps: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether set pairs with the given overlaps and sizes meet the threshold."""
        return self.denominator * overlaps >= self.numerator * (
            size + other_sizes - overlaps
        )

    def smallest_partner(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum size of a matching set for each of ``sizes``."""
        return -(-self.numerator * sizes // self.denominator)

    def reach(self, sizes: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set, given the position of the first common token."""
        return (self.numerator + self.denominator) * (
            sizes - positions
        ) // self.numerator - sizes


class SkippingIndex:
    """Inverted index over set prefixes. Posting lists are split into blocks by set size, each sorted by position.

    A probe scans only blocks that pass the length filter. It stops at the first entry in a block whose position rules
    out sufficient overlap, since all subsequent entries would fail the position filter too.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
        threshold: JaccardThreshold,
    ):
        self.threshold, self.count = threshold, len(sizes)
        set_ids = lengths_to_run_ids(lengths)
        max_sizes = threshold.reach(
            sizes[set_ids], concat_ranges(sizes - lengths, lengths)
        )
        # A set is only probed by sets of equal or greater size, so omit entries that cannot match those.
        postings = np.flatnonzero(max_sizes >= sizes[set_ids])
        postings = postings[
            np.lexsort(
                (-max_sizes[postings], sizes[set_ids[postings]], tokens[postings])
            )
        ]
        self._owners = set_ids[postings]
        self._tokens, list_ids = np.unique(tokens[postings], return_inverse=True)
        self._span = int(max_sizes.max(initial=0)) + 1
        keys = list_ids * self._span + sizes[self._owners]
        self._block_starts, block_lengths = find_runs(keys)
        self._block_keys = keys[self._block_starts]
        self._entry_keys = (
            lengths_to_run_ids(block_lengths).astype(np.int64) * self._span
            - max_sizes[postings]
        )

    def candidates(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Return the indexed sets no larger than the probe that pass the prefix, length and position filters."""
        if size >= self._span or not len(self._tokens):
            return np.zeros(0, np.int64)
        min_size = self.threshold.smallest_partner(size)
        list_ids, is_indexed = _find_in_sorted(
            self._tokens, tokens[: max(len(tokens) - min_size + 1, 0)]
        )
        max_sizes = np.minimum(
            self.threshold.reach(size, size - len(tokens) + np.flatnonzero(is_indexed)),
            size,
        )
        lower_bounds = np.searchsorted(
            self._block_keys, list_ids * self._span + min_size
        )
        upper_bounds = np.searchsorted(
            self._block_keys, list_ids * self._span + max_sizes, "right"
        )
        blocks = concat_ranges(lower_bounds, np.maximum(upper_bounds - lower_bounds, 0))
        starts = self._block_starts[blocks]
        stops = np.searchsorted(self._entry_keys, blocks * self._span - size, "right")
        is_candidate = np.zeros(self.count, bool)
        is_candidate[self._owners[concat_ranges(starts, stops - starts)]] = True
        return np.flatnonzero(is_candidate)


class IncrementalOverlapCounter:
    """Counts overlaps between successive probes and a fixed collection of sets.

    Overlaps are cached for a reference probe (the donor). A similar probe reuses the cached counts and adjusts them
    for added and removed tokens. Any other probe becomes the new reference.
    """

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        self._tokens, token_indices = np.unique(tokens, return_inverse=True)
        self._members = np.zeros((len(lengths) // 8 + 1, len(self._tokens)), np.uint8)
        for set_id, columns in enumerate(
            np.split(token_indices, lengths_to_offsets(lengths)[1:-1])
        ):
            self._members[set_id // 8, columns] |= 1 << set_id % 8
        self._donor = tokens[:0]
        self._known = np.full(len(lengths), -1)
        self.derived = 0

    def of(self, tokens: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of ``tokens`` with each of the ``candidates``."""
        if 2 * min(len(tokens), len(self._donor)) > max(len(tokens), len(self._donor)):
            common_indices, is_common = _find_in_sorted(self._donor, tokens)
            added = tokens[~is_common]
            removed = np.delete(self._donor, common_indices)
            if 2 * (len(added) + len(removed)) < len(tokens):
                self.derived += 1
                return (
                    self._of_donor(candidates)
                    + self._count(added, candidates)
                    - self._count(removed, candidates)
                )
        self._donor = tokens
        self._known[:] = -1
        return self._of_donor(candidates)

    def _of_donor(self, candidates: np.ndarray) -> np.ndarray:
        if len(uncached := candidates[self._known[candidates] < 0]):
            self._known[uncached] = self._count(self._donor, uncached)
        return self._known[candidates]

    def _count(self, tokens: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        columns, _ = _find_in_sorted(self._tokens, tokens)
        groups, group_indices = np.unique(candidates // 8, return_inverse=True)
        counts = np.zeros(8 * len(groups), np.int64)
        chunk_size = _BITS_PER_CHUNK // len(counts) + 1
        for start in range(0, len(columns), chunk_size):
            packed = self._members[groups, columns[start : start + chunk_size, None]]
            counts += np.unpackbits(packed, axis=1, bitorder="little").sum(
                axis=0, dtype=np.int32
            )
        return counts[8 * group_indices + candidates % 8]


def _find_in_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the ``queries`` found in ``sorted_values``, and a mask of which were found."""
    positions = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    is_present = sorted_values[positions] == queries
    return positions[is_present], is_present
