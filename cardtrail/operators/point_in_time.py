"""Point-in-time window counts, using only the data available when each transaction arrived.

Each version of a transaction contributes to the counts from the time it is sent, and is retracted when the next version
is sent. A window count is then a dominance sum over the entries that are earlier in both event time and arrival time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtrail.functions.columns import all_not_null
from cardtrail.functions.frames import union_all
from cardtrail.functions.times import duration_micros, epoch_micros
from cardtrail.operators.versions import MESSAGE_ID, SENT_AT, add_baseline_version
from cardtrail.schema import Roles
from cardtrail.skew.dominance import PROBE, dominance_sums
from cardtrail.skew.joins import filter_by_keys
from cardtrail.storage.scratch import materialize

AS_OF = "as_of"

_MIN_TIMESTAMP_MICROS = -(2**63)


def point_in_time_counts(
    history_df: DataFrame,
    feed_df: DataFrame,
    entities: Mapping[str, Sequence[str]],
    conditions: Mapping[str, Column],
    width: str = "2d",
    roles: Roles = Roles(),
) -> DataFrame:
    """Return window counts for each new transaction in ``feed_df``, based on its first message, sent at ``as_of``.

    ``ENTITY_NAME`` counts the transactions of the same entity that satisfy ``conditions[NAME]`` and precede this one,
    in time and id order, by less than ``width``. Each is evaluated at its latest version sent strictly before
    ``as_of``; history rows are always available. A transaction with a null key or time gets nulls for that entity.
    """
    width_micros = duration_micros(width)
    row_id = roles.row_id
    keys = list(dict.fromkeys(key for columns in entities.values() for key in columns))

    def select_inputs(df: DataFrame) -> DataFrame:
        flags = (
            condition.eqNullSafe(True).cast("long").alias(f"_{name}")
            for name, condition in conditions.items()
        )
        arrival_time = F.coalesce(
            epoch_micros(df, SENT_AT), F.lit(_MIN_TIMESTAMP_MICROS)
        ).alias("_known")
        event_time = epoch_micros(df, roles.time).alias("_at")
        return df.select(
            row_id, MESSAGE_ID, SENT_AT, *keys, *flags, arrival_time, event_time
        )

    version_window = Window.partitionBy(row_id).orderBy("_known", MESSAGE_ID)
    version_columns = {
        "_replaced": F.lead("_known").over(version_window),
        "_is_first": F.row_number().over(version_window) == 1,
    }
    messages_df = materialize(
        select_inputs(feed_df).distinct().withColumns(version_columns)
    )
    first_messages_df = messages_df.filter("_is_first")
    new_df = materialize(
        first_messages_df.join(
            filter_by_keys(history_df.select(row_id), first_messages_df, [row_id]),
            row_id,
            "left_anti",
        )
    )

    # Most of the history is too old for any window, so filter it out before the shuffle.
    is_recent = (
        F.col("_at")
        > F.lit(new_df.agg(F.min("_at")).first()[0]).cast("long") - width_micros
    )
    replacement_times_df = first_messages_df.select(
        row_id, F.col("_known").alias("_replaced")
    )
    baseline_df = (
        select_inputs(add_baseline_version(history_df))
        .filter(is_recent)
        .join(replacement_times_df, row_id, "left")
    )
    changelog_df = materialize(
        union_all([baseline_df, messages_df.filter(is_recent)])
    ).selectExpr("*", "stack(2, 1L, _known, -1L, _replaced) AS (_sign, _since)")
    weight_columns = [f"_{name}" for name in conditions]
    deltas_df = changelog_df.filter("_since IS NOT NULL").withColumns(
        {name: F.col(name) * F.col("_sign") for name in weight_columns}
    )
    # A window count is the prefix sum before the transaction minus the prefix sum at the window start.
    bounds_expr = (
        f"stack(2, 1L, _at, 0, -1L, _at - {width_micros}L, 1) AS (_sign, _end, _after)"
    )
    probes_df = new_df.selectExpr("*", bounds_expr).withColumns(
        {
            PROBE: F.struct(row_id, "_sign"),
            "_at": F.col("_end"),
            "_since": F.col("_known"),
        }
        | dict.fromkeys(weight_columns, F.lit(0).cast("long"))
    )
    combined_df = union_all([deltas_df.withColumn("_after", F.lit(0)), probes_df])

    result_df = new_df.select(row_id, F.col(SENT_AT).alias(AS_OF))
    for entity, entity_keys in entities.items():
        valid_df = combined_df.filter(all_not_null([*entity_keys, "_at"]))
        partial_sums_df = dominance_sums(
            valid_df, entity_keys, ["_at", "_after", row_id], ["_since"], weight_columns
        )
        sums = (
            F.sum(F.col(f"_{name}") * F.col(PROBE)["_sign"]).alias(f"{entity}_{name}")
            for name in conditions
        )
        result_df = result_df.join(
            partial_sums_df.groupBy(F.col(PROBE)[row_id].alias(row_id)).agg(*sums),
            row_id,
            "left",
        )
    return result_df
