"""Longest-previous-factor arrays from a suffix array (Crochemore and Ilie, 2008), for the suffixes of one shard."""

from __future__ import annotations

import numpy as np

# Number of suffixes compared per batch, sized to fit in the CPU cache.
_COMPARISON_BATCH_SIZE = 1_024


def longest_previous_factors(suffixes: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest common prefix with any earlier suffix.

    ``suffixes`` is a byte matrix with one suffix per row, in text order and truncated to equal length. The best earlier
    match is the nearest one on either side in suffix order: the previous or next smaller value in the suffix array.
    """
    suffix_array = sort_suffixes(suffixes)
    factors = np.zeros(len(suffixes), np.int64)
    for positions in (suffix_array, suffix_array[::-1].copy()):
        nearest = find_previous_smaller(positions)
        can_improve = (nearest >= 0) & (factors[positions] < suffixes.shape[1])
        later = positions[can_improve]
        earlier = positions[nearest[can_improve]]
        factors[later] = np.maximum(
            factors[later], _common_prefix_lengths(suffixes, later, earlier)
        )
    return factors


def sort_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Build the suffix array. Presorting by the leading bytes as integers speeds up the slower full-row sort."""
    count, depth = suffixes.shape
    prefixes = np.zeros((count, 8), np.uint8)
    prefixes[:, :depth] = suffixes[:, :8]
    index_mask = np.uint64(2 ** count.bit_length() - 1)
    sort_keys = (prefixes.view(">u8").ravel() & ~index_mask) | np.arange(
        count, dtype=np.uint64
    )
    prefix_order = (np.sort(sort_keys) & index_mask).astype(np.int32)
    return prefix_order[
        np.argsort(
            suffixes.take(prefix_order, axis=0).view(f"V{depth}").ravel(), kind="stable"
        )
    ]


def find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1 if there is none. Values must be distinct.

    Uses exponential (galloping) search, skipping 1, 2, 4, ... larger values and then halving the step, so each search
    takes at most 2 * log2(distance) steps.
    """
    nearest = np.arange(len(values))
    # minima[k][i] is the minimum of the 2 ** k values ending at index i - 1. A sentinel stops all searches at 0.
    minima = [np.concatenate([np.array([-1], values.dtype), values])]
    active_by_level = [np.flatnonzero(minima[0][:-1] > values)]
    while len(active := active_by_level[-1]):
        step = 2 ** (len(minima) - 1)
        prev_minima = minima[-1]
        nearest[active] -= step
        minima.append(
            np.concatenate(
                [
                    prev_minima[:step],
                    np.minimum(prev_minima[step:], prev_minima[:-step]),
                ]
            )
        )
        active_by_level.append(active[minima[-1][nearest[active]] > values[active]])
    for level in reversed(range(len(minima) - 1)):
        active = active_by_level[level]
        nearest[active] -= 2**level * (minima[level][nearest[active]] > values[active])
    return nearest - 1


def _common_prefix_lengths(
    suffixes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.empty(len(left), np.int64)
    for start in range(0, len(left), _COMPARISON_BATCH_SIZE):
        batch = slice(start, start + _COMPARISON_BATCH_SIZE)
        mismatches = suffixes.take(left[batch], axis=0) != suffixes.take(
            right[batch], axis=0
        )
        first_mismatch = mismatches.argmax(axis=1)
        lengths[batch] = np.where(
            mismatches[:, 0] | (first_mismatch > 0), first_mismatch, suffixes.shape[1]
        )
    return lengths
