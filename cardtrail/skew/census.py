"""Detection of hot keys, which have too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.frames import stack_columns

# Groups of up to this many rows are never split, since splitting adds seconds of overhead. If unset, the threshold
# defaults to the number of rows per core, clamped to the bounds below.
MIN_HOT_KEY_ROWS_SETTING = "spark.cardtrail.minBusyRows"
_ALWAYS_WHOLE = 50_000
_ALWAYS_WORTH_DIVIDING = 1_000_000

# The slice size is the hot key threshold divided by this factor, so that slices balance evenly across tasks.
SLICES_PER_LIMIT = 8
SAMPLES_PER_SLICE = 32

# A key with more rows than this is hot regardless of how few partitions there are.
MAX_UNSPLIT_ROWS = 16_000_000

# Bounds the data collected or broadcast, which is about one hot key and 8 slices per partition. The partition count is
# capped at this value, or at one per MAX_UNSPLIT_ROWS rows if that is larger.
_MAX_PARTITIONS = 4_096


class SkewStats:
    """Row count and hot key statistics for a DataFrame.

    A key is hot if it has more rows than an average shuffle partition or than ``MAX_UNSPLIT_ROWS``. Null counts as a key.
    The DataFrame is read once for counting, unless an approximate ``count`` is given, and again for sampling, so it should
    be little more than a scan. The statistics also apply to derived DataFrames with the same keys and no more rows.
    """

    def __init__(self, rows: DataFrame, count: int | None = None):
        conf = rows.sparkSession.conf
        num_partitions = min(
            int(conf.get("spark.sql.shuffle.partitions")), _MAX_PARTITIONS
        )
        self.rows = rows
        self.count = rows.count() if count is None else count
        rows_per_core = self.count // rows.sparkSession.sparkContext.defaultParallelism
        default_min_rows = min(
            max(rows_per_core, _ALWAYS_WHOLE), _ALWAYS_WORTH_DIVIDING
        )
        num_partitions = max(num_partitions, math.ceil(self.count / MAX_UNSPLIT_ROWS))
        self.limit = max(
            int(conf.get(MIN_HOT_KEY_ROWS_SETTING, str(default_min_rows))),
            self.count // num_partitions,
        )
        self.slice_rows = math.ceil(self.limit / SLICES_PER_LIMIT)
        self.max_slices = num_partitions * SLICES_PER_LIMIT
        self._busy: dict[tuple[str, ...], dict[int, int]] = {}

    def fraction(self, samples_per_slice: int = SAMPLES_PER_SLICE) -> float:
        """Return the sampling fraction that yields about ``samples_per_slice`` rows per slice."""
        return min(1.0, samples_per_slice / self.slice_rows)

    def busy(self, keys: Sequence[str]) -> dict[int, int]:
        """Return a mapping from the hash of each hot key to its estimated row count."""
        self.find_busy([keys])
        return self._busy.get(tuple(keys), {})

    def is_busy(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        hot_keys = self.busy(keys)
        return F.xxhash64(*keys).isin(list(hot_keys)) if hot_keys else F.lit(False)

    def note_largest(self, keys: Sequence[str], rows: int) -> SkewStats:
        """Skip sampling for ``keys`` if ``rows``, the known size of the largest group, is within the threshold."""
        if rows <= self.limit:
            self._busy[tuple(keys)] = {}
        return self

    def find_busy(self, key_lists: Iterable[Sequence[str]]) -> None:
        """Detect and cache the hot keys for several lists of key columns using a single sample."""
        pending = [
            keys
            for keys in map(tuple, key_lists)
            if keys not in self._busy and not self._is_quiet(keys)
        ]
        if not pending:
            return
        fraction = self.fraction()
        hashes = stack_columns(
            {index: F.xxhash64(*keys) for index, keys in enumerate(pending)},
            "place",
            "key",
        )
        key_counts = (
            self.rows.sample(fraction, seed=0)
            .select(hashes)
            .groupBy("place", "key")
            .count()
        )
        hot_keys = key_counts.filter(F.col("count") > self.limit * fraction).collect()
        for index, keys in enumerate(pending):
            self._busy[keys] = {
                row.key: round(row["count"] / fraction)
                for row in hot_keys
                if row.place == index
            }

    def _is_quiet(self, keys: Sequence[str]) -> bool:
        """Return whether skew can be ruled out without sampling, given that extra key columns can only shrink groups."""
        return self.count <= self.limit or any(
            not hot_keys and set(cols) <= set(keys)
            for cols, hot_keys in self._busy.items()
        )
