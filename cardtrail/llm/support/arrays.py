"""NumPy helpers for ragged arrays and hashed keys."""

from __future__ import annotations

import numpy as np
import zstandard

# The odd constants of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix_hashes(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 keys, so that each output bit depends on every input bit."""
    mixed = (keys ^ (keys >> 30)) * _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix_hashes(first * _GOLDEN + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of values. Empty runs sum to 0."""
    sums = np.zeros(len(lengths), values.dtype)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty]
    )
    return sums


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs in which every column is constant."""
    size = len(columns[0])
    is_run_start = np.zeros(size, bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=size)


def slices_by_weight(weights: np.ndarray, budget: int) -> list[tuple[int, int]]:
    """Return consecutive (start, length) slices, each with total weight below ``budget`` excluding its last element."""
    starts, lengths = find_runs(lengths_to_offsets(weights)[:-1] // budget)
    return list(zip(starts.tolist(), lengths.tolist()))


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort uint64 hashes in ascending order and return them with their original indices.

    A plain sort is several times faster than ``argsort``, so the index is packed into the low bits. A second pass
    reorders the few hashes that differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    sort_keys = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    order = (sort_keys & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if np.any(sorted_hashes[1:] < sorted_hashes[:-1]):
        permutation = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[permutation], order[permutation]
    return sorted_hashes, order


def compress(values: np.ndarray) -> bytes:
    """Compress a numeric array, first grouping bytes by significance (byte shuffle) as high bytes are mostly zero."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress(content: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of ``compress`` into an array of ``dtype``."""
    byte_planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.ascontiguousarray(byte_planes.T).view(dtype).ravel()
