"""Compute trailing sums and counts over a partition's sorted Arrow batches, as differences of prefix sums.

Booleans, integers and decimals are summed as unscaled integers to avoid rounding. Between batches a task retains only
the keys, timestamps and values of the rows that can still fall within a later window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardtrail.functions.times import duration_micros
from cardtrail.skew.slices import AT
from cardtrail.skew.timeline import TrailingWindow, Width

# Batches are buffered until their row count reaches the size of the retained state, or this limit.
_MAX_BUFFERED_ROWS = 50_000


class EntityWindows(NamedTuple):
    """Windows partitioned by ``keys``. Each of the ``layers`` may use the output columns of earlier layers."""

    keys: Sequence[str]
    layers: Sequence[Sequence[TrailingWindow]]


class OutputSpec(NamedTuple):
    """Output options that avoid returning unused wide decimals, which cost Spark more than the windows themselves.

    Only rows where the column ``only_with`` is non-null get results. Other rows still contribute to the windows, but
    get nulls, or are dropped with ``drop_others``. ``as_doubles`` casts results to double after all are computed.
    """

    only_with: str | None = None
    drop_others: bool = False
    as_doubles: bool = False


def reach(windows: Iterable[TrailingWindow]) -> tuple[int, int]:
    """Return the maximum look-back of the windows, in rows and in microseconds."""
    widths = [window.width for window in windows]
    max_rows = max((width - 1 for width in widths if isinstance(width, int)), default=0)
    return max_rows, max(
        (duration_micros(width) for width in widths if isinstance(width, str)),
        default=0,
    )


def with_windows(
    batches: Iterable[pa.RecordBatch],
    names: Sequence[str],
    groups: Sequence[str],
    entities: Sequence[EntityWindows],
    results: OutputSpec = OutputSpec(),
) -> Iterator[pa.RecordBatch]:
    """Add window columns to batches sorted by ``groups`` and time. Windows never cross a group boundary.

    ``names`` lists the input columns, followed by the columns to add.
    """
    states = [_WindowState(entity, groups) for entity in entities]
    batches = filter(len, batches)
    for first in batches:
        buffered, rows_needed = [first], min(
            max(state.size for state in states), _MAX_BUFFERED_ROWS
        ) - len(first)
        while rows_needed > 0 and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            rows_needed -= len(batch)
        columns = dict(
            zip(
                names,
                map(pa.concat_arrays, zip(*(batch.columns for batch in buffered))),
            )
        )
        for state in states:
            state.add_windows(columns)
        mask = columns[results.only_with].is_valid() if results.only_with else None
        for name in names[first.num_columns :]:
            values = (
                columns[name].cast(pa.float64(), safe=False)
                if results.as_doubles
                else columns[name]
            )
            columns[name] = (
                values
                if mask is None
                else pc.if_else(mask, values, pa.scalar(None, values.type))
            )
        output = pa.record_batch(
            [columns[name] for name in names], positional_names(names)
        )
        yield (
            output.filter(mask) if results.only_with and results.drop_others else output
        )


def positional_names(names: Sequence[str]) -> list[str]:
    """Return positional aliases, because Spark cannot pass a column with a dot in its name to Python."""
    return [f"c{i}" for i in range(len(names))]


class _WindowState:
    """Rows retained from earlier batches that can still fall within an entity's windows."""

    def __init__(self, entity: EntityWindows, groups: Sequence[str]):
        self._keys, self._groups = entity.keys, groups
        self._windows = [window for layer in entity.layers for window in layer]
        self._kept: Mapping[str, pa.Array] = {}
        self.size = 0

    def add_windows(self, columns: dict[str, pa.Array]) -> None:
        """Add window results to the next batch's ``columns`` in place, then update the retained state."""

        def with_history(name: str) -> pa.Array:
            return (
                pa.concat_arrays([self._kept[name], columns[name]])
                if self.size
                else columns[name]
            )

        new = slice(self.size, None)
        times = with_history(AT).fill_null(0).to_numpy()
        eligible = np.logical_and.reduce(
            [_valid_mask(with_history(name)) for name in (*self._keys, AT)]
        )
        codes = {
            name: _encode_keys(with_history(name))
            for name in dict.fromkeys([*self._groups, *self._keys])
        }
        keyed = _KeyedRows([eligible, *reversed(codes.values())], times)
        ends = keyed.place[new] + 1
        get_starts = cache(lambda width: keyed.window_starts(width)[keyed.place[new]])

        @cache
        def compute_prefix_sums(name: str) -> tuple[np.ndarray, ...]:
            valid = _valid_mask(values := with_history(name)) & eligible
            unscaled = _to_unscaled_ints(values, valid)
            return (
                unscaled[new],
                valid[new],
                keyed.running(unscaled),
                keyed.running(valid),
            )

        for window in self._windows:
            (current, has_current, sums, counts), starts = compute_prefix_sums(
                window.value
            ), get_starts(window.width)
            total = sums[ends] - sums[starts]
            value_type = columns[window.value].type
            if window.earlier:
                columns[window.earlier] = _to_sum_array(
                    total - current, has_current, value_type
                )
            if window.count:
                columns[window.count] = _to_sum_array(
                    counts[ends] - counts[starts], eligible[new], pa.int64()
                )
            if window.total:
                columns[window.total] = _to_sum_array(total, eligible[new], value_type)

        look_back, span = reach(self._windows)
        active = np.logical_and.reduce(
            [eligible, *(codes[name] == codes[name][-1] for name in self._groups)]
        )
        retained = np.flatnonzero(
            active
            & (
                (times > times[-1] - span)
                | (keyed.rows_after()[keyed.place] < look_back)
            )
        )
        state_columns = {*codes, AT, *(window.value for window in self._windows)}
        self._kept, self.size = {
            name: with_history(name).take(retained) for name in state_columns
        }, len(retained)


class _KeyedRows:
    """Time-ordered rows, stably sorted by key. ``place`` maps each input row to its sorted position."""

    def __init__(self, codes: Sequence[np.ndarray], times: np.ndarray):
        self._order = np.lexsort(codes)
        self._places = np.arange(len(times))
        self.place = np.empty_like(self._order)
        self.place[self._order] = self._places
        key_changes = np.logical_or.reduce(
            [np.diff(code[self._order]) != 0 for code in codes]
        )
        self._line = np.concatenate([[0], np.cumsum(key_changes)])
        self._bounds = np.concatenate(
            [[0], np.flatnonzero(key_changes) + 1, [len(times)]]
        )
        self._at = times[self._order]

    def running(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums in sorted order, followed by the grand total."""
        return np.concatenate([[0], np.cumsum(values[self._order])])

    def window_starts(self, width: Width) -> np.ndarray:
        """Return the start index of the window ending at each sorted position."""
        if isinstance(width, int):
            return np.maximum(self._places - (width - 1), self._bounds[self._line])
        # Rank the timestamps so that key index and time fit in a single ascending integer.
        times, rank = np.unique(self._at, return_inverse=True)
        start_rank = np.searchsorted(
            times, times - duration_micros(width), side="right"
        )[rank]
        offset = self._line * len(times)
        return np.searchsorted(offset + rank, offset + start_rank)

    def rows_after(self) -> np.ndarray:
        """Return the number of later rows with the same key, for each sorted position."""
        return self._bounds[self._line + 1] - 1 - self._places


def _valid_mask(values: pa.Array) -> np.ndarray:
    return values.is_valid().to_numpy(zero_copy_only=False)


def _encode_keys(keys: pa.Array) -> np.ndarray:
    return keys.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _to_unscaled_ints(values: pa.Array, valid: np.ndarray) -> np.ndarray:
    """Return unscaled integers where ``valid`` and 0 elsewhere, as Python ints if a sum might overflow 64 bits."""
    if pa.types.is_decimal(values.type):
        words = np.frombuffer(
            values.buffers()[1], np.int64, 2 * len(values), 16 * values.offset
        )
        low = words[::2] * valid
        high = words[1::2] * valid
        if (high != low >> 63).any():
            return (high.astype(object) << 64) + low.view(np.uint64).astype(object)
    else:
        low = values.cast(pa.int64()).fill_null(0).to_numpy() * valid
    return low if np.abs(low.astype(float)).sum() < 2**62 else low.astype(object)


def _to_sum_array(
    sums: np.ndarray, valid: np.ndarray, value_type: pa.DataType
) -> pa.Array:
    """Convert sums of ``_to_unscaled_ints`` to an int64 or 38-digit decimal array. Raises on overflow."""
    sums = np.where(valid, sums, 0)
    validity = pa.py_buffer(np.packbits(valid, bitorder="little"))
    if not pa.types.is_decimal(value_type):
        return pa.Array.from_buffers(
            pa.int64(), len(sums), [validity, pa.py_buffer(sums.astype(np.int64))]
        )
    if sums.dtype != object:
        words = sums, sums >> 63
    elif np.abs(sums).max() < 10**38:
        words = (sums % 2**64).astype(np.uint64).view(np.int64), (sums >> 64).astype(
            np.int64
        )
    else:
        raise OverflowError("the sum of a window has more than 38 digits")
    buffers = [validity, pa.py_buffer(np.column_stack(words).ravel())]
    return pa.Array.from_buffers(
        pa.decimal128(38, value_type.scale), len(sums), buffers
    )
