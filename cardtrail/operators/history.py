"""History features: trailing-window aggregates per account, merchant or other entity for each transaction.

Every window produces a sum and a count, named ``ma`` and ``man`` for row-based windows and ``rw`` and ``rwn`` for
time-based windows. Sums exclude the current row, so a label-derived feature never leaks a transaction's own label.
Counts include the current row. Rows are ordered by time and then by row ID.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame

from cardtrail.functions.columns import named
from cardtrail.functions.frames import only
from cardtrail.operators.calendar import add_calendar
from cardtrail.operators.ordering import max_shift_micros, break_timestamp_ties
from cardtrail.schema import Roles
from cardtrail.skew.census import SkewStats
from cardtrail.skew.overlaps import plan_time_ranges
from cardtrail.skew.running_sums import EntityWindows, OutputSpec
from cardtrail.skew.sweep import supports_arrow_windows, add_arrow_windows
from cardtrail.skew.timeline import Timeline, TrailingWindow, Width, build_timelines
from cardtrail.storage.scratch import materialize

# Name of the composite entity, which is keyed by the key columns of all other entities.
COMBINED = "d2"
SHIFTED_TIME = "shifted_time"


@dataclass(frozen=True)
class FeatureNaming:
    """Name templates for feature columns. ``inner`` applies when a feature is the input to another feature."""

    column: str = "{stat}_{value}_{entity}_{width}"
    inner: str = "{stat}_{value}_{width}"
    row_stats: tuple[str, str] = ("ma", "man")
    time_stats: tuple[str, str] = ("rw", "rwn")

    def stats(self, width: Width) -> tuple[str, str]:
        """Return the names of the sum and count statistics for a window of this width."""
        return self.time_stats if isinstance(width, str) else self.row_stats

    def window(
        self, column: str, alias: str, entity: str, width: Width
    ) -> TrailingWindow:
        """Build a trailing sum and count window over ``column``, using ``alias`` in the output column names."""
        names = (
            self.column.format(stat=stat, value=alias, entity=entity, width=width)
            for stat in self.stats(width)
        )
        return TrailingWindow(column, width, *names)


@dataclass(frozen=True)
class HistorySpec:
    """Specification of the history features to build: every combination of window, outcome and entity.

    ``outcomes`` maps aliases to columns and ``entities`` maps entity names to key columns.

    ``second_order`` adds nested windows on the same entity: each time window aggregates its own outputs, and each
    row window aggregates the outputs of the last time window. ``combined`` adds a composite entity with all the keys,
    which captures, for example, how often an account transacts with a merchant.
    """

    outcomes: Mapping[str, str]
    entities: Mapping[str, Sequence[str]]
    row_windows: Sequence[int] = (3,)
    time_windows: Sequence[str] = ("2d",)
    second_order: bool = False
    combined: bool = False
    naming: FeatureNaming = FeatureNaming()

    @property
    def widths(self) -> list[Width]:
        """The row window widths followed by the time window widths."""
        return [*self.row_windows, *self.time_windows]

    @property
    def keys(self) -> dict[str, list[str]]:
        """The key columns of each entity, including the composite entity if enabled."""
        keys = {entity: list(columns) for entity, columns in self.entities.items()}
        if self.combined:
            keys[COMBINED] = list(
                dict.fromkeys(column for columns in keys.values() for column in columns)
            )
        return keys

    def inputs(self) -> list[str]:
        """Return the key and outcome columns required to compute the features."""
        keys = [column for columns in self.entities.values() for column in columns]
        return list(dict.fromkeys([*keys, *self.outcomes.values()]))

    def first_layer(self, entity: str) -> list[TrailingWindow]:
        """Return an entity's first-order windows, which aggregate the outcome columns."""
        return [
            self.naming.window(column, alias, entity, width)
            for alias, column in self.outcomes.items()
            for width in self.widths
        ]

    def second_layer(self, entity: str) -> list[TrailingWindow]:
        """Return an entity's second-order windows, which aggregate first-order outputs."""
        if not (self.second_order and self.time_windows and entity in self.entities):
            return []
        windows = []
        for (alias, column), inner_width in product(
            self.outcomes.items(), self.time_windows
        ):
            outer_widths = (
                [*self.row_windows, inner_width]
                if inner_width == self.time_windows[-1]
                else [inner_width]
            )
            inner_cols = self.naming.window(
                column, alias, entity, inner_width
            ).columns()
            for stat, inner_col in zip(self.naming.stats(inner_width), inner_cols):
                inner_alias = self.naming.inner.format(
                    stat=stat, value=alias, entity=entity, width=inner_width
                )
                windows += [
                    self.naming.window(inner_col, inner_alias, entity, outer_width)
                    for outer_width in outer_widths
                ]
        return windows

    def columns(self) -> list[str]:
        """Return all feature column names in output order: by layer, entity, outcome and width."""
        layers = [
            layer(entity)
            for layer in (self.first_layer, self.second_layer)
            for entity in self.keys
        ]
        return [
            name for layer in layers for window in layer for name in window.columns()
        ]


def add_trailing(
    df: DataFrame, keys: Sequence[str], *windows: TrailingWindow, roles: Roles = Roles()
) -> DataFrame:
    """Add individual row-based or time-based trailing window aggregates for one entity."""
    return Timeline(df, keys, [window.width for window in windows], roles).add_trailing(
        df, windows
    )


def add_history(
    df: DataFrame,
    spec: HistorySpec,
    roles: Roles = Roles(),
    skew_stats: SkewStats | None = None,
) -> DataFrame:
    """Add the features in ``spec.columns()``. Without hot keys this takes one shuffle per entity in ``spec.entities``."""
    output_cols = _get_output_columns(df, spec)
    timelines = build_timelines(df, spec.keys, spec.widths, roles, skew_stats)

    def add_entity_features(source_df: DataFrame, entity: str) -> DataFrame:
        return timelines[entity].add_trailing(
            source_df, spec.first_layer(entity), spec.second_layer(entity)
        )

    if sum(timeline.is_sliced for timeline in timelines.values()) > 1:
        # Splitting hot keys rescans the rows, so compute each entity from the original input and join the results.
        inputs_df = only(df, [roles.row_id, roles.time, *spec.inputs()])
        for entity in timelines:
            df = df.join(
                add_entity_features(inputs_df, entity).drop(*inputs_df.columns[1:]),
                roles.row_id,
            )
        return only(df, output_cols)

    # The composite entity avoids an extra shuffle when it directly follows an entity whose keys are not split.
    entity_order = sorted(spec.entities, key=lambda entity: timelines[entity].is_sliced)
    if spec.combined:
        entity_order.insert(1, COMBINED)
    return only(reduce(add_entity_features, entity_order, df), output_cols)


def add_cross_history(
    df: DataFrame,
    outcomes: Mapping[str, str],
    entities: Mapping[str, Sequence[str]],
    inner_width: Width = "2d",
    outer_widths: Sequence[Width] = ("2d", 3),
    naming: FeatureNaming = FeatureNaming("{stat}_{value}_by_{entity}"),
    roles: Roles = Roles(),
) -> DataFrame:
    """Add cross-entity history features, such as recent fraud at an account's merchants.

    ``ENTITY_OUTCOME`` is the entity's own trailing sum over ``inner_width``. Every other entity then adds the sum and
    count of that column over each window in ``outer_widths``.
    """
    timelines = build_timelines(df, entities, [inner_width, *outer_widths], roles)

    def build_cross_windows(
        entity: str, other_entities: Sequence[str]
    ) -> list[TrailingWindow]:
        sum_cols = [
            f"{other}_{alias}" for other in other_entities for alias in outcomes
        ]
        return [
            naming.window(column, column, entity, width)
            for column in sum_cols
            for width in outer_widths
        ]

    # Each entity aggregates the preceding entities in the forward pass and the following ones in the backward pass.
    entity_order = list(entities)
    for i, entity in enumerate(entity_order):
        inner_windows = [
            TrailingWindow(column, inner_width, earlier=f"{entity}_{alias}")
            for alias, column in outcomes.items()
        ]
        df = timelines[entity].add_trailing(
            df, inner_windows + build_cross_windows(entity, entity_order[:i])
        )
    for i, entity in reversed(list(enumerate(entity_order[:-1]))):
        df = timelines[entity].add_trailing(
            df, build_cross_windows(entity, entity_order[i + 1 :])
        )
    return df


def feature_table(
    df: DataFrame,
    spec: HistorySpec,
    tie_keys: Sequence[str],
    roles: Roles = Roles(),
    non_null_col: str | None = None,
    as_doubles: bool = False,
) -> DataFrame:
    """Break timestamp ties within ``tie_keys``, then add history and calendar features based on ``shifted_time``.

    All rows contribute to the windows, but if ``non_null_col`` is set, only rows where it is non-null are returned.
    ``as_doubles`` casts the final history features to double. Both are cheaper than filtering or casting afterwards.
    """
    skew_stats = SkewStats(df)
    skew_stats.find_busy([tie_keys, *spec.keys.values()])
    shifted_df = break_timestamp_ties(df, tie_keys, SHIFTED_TIME, roles, skew_stats)
    shifted_roles = replace(roles, time=SHIFTED_TIME)
    windows = {
        e: EntityWindows(keys, [spec.first_layer(e), spec.second_layer(e)])
        for e, keys in spec.keys.items()
    }
    skewed_entities = [
        entity for entity, keys in spec.keys.items() if skew_stats.busy(keys)
    ]
    if windows and all(
        supports_arrow_windows(shifted_df, entity_windows)
        for entity_windows in windows.values()
    ):
        # Plan on the original timestamps to avoid materializing and reshuffling the shifted rows.
        max_shift = max_shift_micros(df, tie_keys) if skewed_entities else 0
        time_ranges = {
            entity: plan_time_ranges(skew_stats, roles.time, windows[entity], max_shift)
            for entity in skewed_entities
        }
        if all(range_plan is not None for range_plan in time_ranges.values()):
            output_cols = _get_output_columns(shifted_df, spec)
            for entities in (sweeps := _plan_sweeps(spec, skewed_entities)):
                output_spec, range_plan = OutputSpec(
                    non_null_col, entities is sweeps[-1], as_doubles
                ), time_ranges.get(entities[0])
                shifted_df = add_arrow_windows(
                    shifted_df,
                    [windows[entity] for entity in entities],
                    shifted_roles,
                    output_spec,
                    range_plan,
                )
            return add_calendar(only(shifted_df, output_cols), SHIFTED_TIME)
    if skewed_entities:
        # Splitting a hot key scans its rows several times, so materialize first.
        shifted_df = materialize(shifted_df, skew_stats.count)
    features_df = add_calendar(
        add_history(shifted_df, spec, shifted_roles, skew_stats), SHIFTED_TIME
    )
    if as_doubles:
        features_df = features_df.withColumns(
            {name: named(name).cast("double") for name in spec.columns()}
        )
    return (
        features_df.filter(named(non_null_col).isNotNull())
        if non_null_col
        else features_df
    )


def _get_output_columns(df: DataFrame, spec: HistorySpec) -> list[str]:
    columns = [*df.columns, *spec.columns()]
    if duplicates := [
        name for name, count in Counter(map(str.lower, columns)).items() if count > 1
    ]:
        raise ValueError(
            f"the naming gives several columns the same name: {', '.join(duplicates)}"
        )
    return columns


def _plan_sweeps(spec: HistorySpec, skewed_entities: Sequence[str]) -> list[list[str]]:
    """Group entities into passes over the data. The composite entity shares a pass with an unskewed entity, if any."""
    sweeps = [
        [entity]
        for entity in sorted(
            spec.entities, key=lambda entity: entity in skewed_entities
        )
    ]
    if not spec.combined:
        return sweeps
    return (
        [[COMBINED], *sweeps]
        if sweeps[0][0] in skewed_entities
        else [[*sweeps[0], COMBINED], *sweeps[1:]]
    )
