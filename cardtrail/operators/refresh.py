"""Incrementally refresh time-window features by recomputing only the rows near a change."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import all_of, all_not_null, named
from cardtrail.functions.frames import union_all
from cardtrail.functions.times import (
    duration_micros,
    epoch_micros,
    micros_to_time_literal,
    period_index,
)
from cardtrail.operators.versions import (
    INSERTED,
    REPLACED,
    UPDATED,
    add_baseline_version,
    newer_versions,
)
from cardtrail.schema import Roles
from cardtrail.skew.census import SkewStats
from cardtrail.skew.joins import (
    broadcast_if_small,
    is_small,
    join_on_keys,
    salted_lookup_join,
)
from cardtrail.skew.timeline import Timeline, TrailingWindow
from cardtrail.storage.scratch import materialize
from cardtrail.storage.table import StoredTable

# Maps each entity's key columns to the time windows to maintain for it.
EntityWindows = Mapping[tuple[str, ...], Sequence[TrailingWindow]]

_PERIOD = "_period"


def mark_affected_rows(
    df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    width: str,
    flag_column: str,
    how: str = "inner",
    roles: Roles = Roles(),
    skew_reference_df: DataFrame | None = None,
) -> DataFrame:
    """Set ``flag_column`` to true for rows whose window may contain a change, and to false for their lookback rows.

    Time is bucketed into periods of length ``width``. A change affects its own period and the next, which need one more
    period of lookback. All other rows are dropped, or flagged null if ``how`` is ``left``. ``df`` is only shuffled if
    the changes are too large to broadcast; hot keys are then detected in ``skew_reference_df``, by default ``df``.
    """

    def get_period(source_df: DataFrame) -> Column:
        return period_index(epoch_micros(source_df, roles.time), duration_micros(width))

    periods_df = materialize(
        changes_df.filter(all_not_null([*keys, roles.time]))
        .select(
            *keys,
            get_period(changes_df).alias(_PERIOD),
            F.explode(F.lit([-1, 0, 1])).alias("_step"),
        )
        .groupBy(*keys, (F.col(_PERIOD) + F.col("_step")).alias(_PERIOD))
        .agg(F.bool_or(F.col("_step") >= 0).alias(flag_column))
    )
    with_period_df = df.withColumn(_PERIOD, get_period(df))
    if is_small(periods_df):
        return join_on_keys(
            with_period_df,
            F.broadcast(periods_df),
            [*keys, _PERIOD],
            how,
            nulls_match=False,
        ).drop(_PERIOD)
    skew_stats = SkewStats(
        (skew_reference_df or df).withColumn(_PERIOD, get_period(df))
    )
    return salted_lookup_join(
        with_period_df,
        periods_df,
        [*keys, _PERIOD],
        roles.row_id,
        how,
        skew_stats,
        nulls_match=False,
    ).drop(_PERIOD)


def add_entity_windows(
    df: DataFrame, entity_windows: EntityWindows, roles: Roles = Roles()
) -> DataFrame:
    """Compute the window features for every entity from scratch."""
    skew_stats = SkewStats(df)
    skew_stats.find_busy(entity_windows)
    for keys, windows in entity_windows.items():
        timeline = Timeline(
            skew_stats.rows,
            keys,
            [window.width for window in windows],
            roles,
            skew_stats,
        )
        df = timeline.add_trailing(df, windows)
    return df


def init_feature_table(
    table: StoredTable,
    history_df: DataFrame,
    entity_windows: EntityWindows,
    roles: Roles = Roles(),
) -> None:
    """Initialize the target table of ``refresh_features`` from the history, unless it already exists."""
    if not table.exists():
        table.replace(
            add_baseline_version(add_entity_windows(history_df, entity_windows, roles))
        )


def refresh_features(
    table: StoredTable,
    feed_df: DataFrame,
    entity_windows: EntityWindows,
    roles: Roles = Roles(),
) -> DataFrame:
    """Upsert the feed's new and corrected transactions into the feature table, matching the result of a full rebuild.

    Returns the rows that are new or whose features changed, distinguished by ``change_kind``. The refresh is
    idempotent: replaying the same feed or an older one changes nothing and returns no rows.
    """
    stored_df = table.read()
    features_by_entity = {
        keys: output_columns(windows) for keys, windows in entity_windows.items()
    }
    feature_columns = [name for names in features_by_entity.values() for name in names]
    input_columns = [name for name in stored_df.columns if name not in feature_columns]
    updates_df = materialize(
        newer_versions(stored_df, feed_df.select(*map(named, input_columns)), roles)
    )

    # A corrected row affects the windows at both its old and its new key and time.
    changes_df = union_all(
        [
            updates_df.drop(REPLACED),
            updates_df.select(f"{REPLACED}.*").select(*map(named, input_columns)),
        ]
    )
    max_widths = {
        keys: max((window.width for window in windows), key=duration_micros)
        for keys, windows in entity_windows.items()
    }
    in_range_df = _filter_to_change_range(
        stored_df, changes_df, 3 * max(map(duration_micros, max_widths.values())), roles
    )
    unchanged_df = in_range_df.join(
        broadcast_if_small(updates_df.select(roles.row_id)), roles.row_id, "left_anti"
    )
    before_image = F.struct(*map(named, stored_df.columns)).alias(REPLACED)
    merged_df = unchanged_df.select(
        *map(named, input_columns), before_image
    ).unionByName(updates_df)

    flag_columns = {keys: f"_affected{i}" for i, keys in enumerate(entity_windows)}
    skew_reference_df = union_all([in_range_df, updates_df])
    for keys in entity_windows:
        merged_df = mark_affected_rows(
            merged_df,
            changes_df,
            keys,
            max_widths[keys],
            flag_columns[keys],
            "left",
            roles,
            skew_reference_df,
        )
    candidates_df = materialize(
        merged_df.filter(
            ~_is_unchanged(input_columns)
            | F.coalesce(*flag_columns.values()).isNotNull()
        )
    )

    # A recomputed value is valid only if the row's entire window was loaded, or if the row has no window.
    feature_exprs = {
        name: F.when(
            F.col(flag_columns[keys]) | ~all_not_null([*keys, roles.time]), named(name)
        ).otherwise(_previous_value(name))
        for keys, names in features_by_entity.items()
        for name in names
    }
    recomputed_df = add_entity_windows(
        candidates_df, entity_windows, roles
    ).withColumns(feature_exprs)
    change_kind = F.when(F.col(REPLACED).isNull(), INSERTED).when(
        ~_is_unchanged(feature_columns), UPDATED
    )
    modified_df = recomputed_df.filter(~_is_unchanged(input_columns + feature_columns))
    upserts_df = materialize(
        modified_df.select(
            *map(named, input_columns + feature_columns),
            change_kind.alias("change_kind"),
        )
    )
    table.upsert(upserts_df.drop("change_kind"))
    return upserts_df.filter(F.col("change_kind").isNotNull())


def output_columns(windows: Sequence[TrailingWindow]) -> list[str]:
    """Return the names of the columns that these time windows add."""
    if not all(isinstance(window.width, str) for window in windows):
        raise ValueError(
            "only time windows can be refreshed; a row window reaches back without limit"
        )
    return [name for window in windows for name in window.columns()]


def _filter_to_change_range(
    stored_df: DataFrame, changes_df: DataFrame, padding_micros: int, roles: Roles
) -> DataFrame:
    """Filter to the time range of the changes, padded on both sides. The bounds are pushed down to the scan."""
    min_time, max_time = changes_df.agg(
        *(agg_func(epoch_micros(changes_df, roles.time)) for agg_func in (F.min, F.max))
    ).first()
    if min_time is None:
        return stored_df.limit(0)
    time_type = stored_df.schema[roles.time].dataType
    return stored_df.filter(
        named(roles.time).between(
            micros_to_time_literal(min_time - padding_micros, time_type),
            micros_to_time_literal(max_time + padding_micros, time_type),
        )
    )


def _previous_value(name: str) -> Column:
    return F.col(REPLACED)[name]


def _is_unchanged(columns: Sequence[str]) -> Column:
    return all_of(named(name).eqNullSafe(_previous_value(name)) for name in columns)
